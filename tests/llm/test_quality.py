import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from holdall.llm import queries
from holdall.llm.corpus import held_out, read_corpus
from holdall.llm.quality import fit_log_ratios, score_quality
from tests.comparing import assert_results_equal, collect_records, collect_sorted_tuples
from tests.llm.corpora import (
    add_edge_case_columns,
    corpus,
    make_edge_case_rows,
    get_executed_plan,
    generate_words,
    tokenize,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ZERO_WEIGHTS = np.zeros(16)


def compute_expected_metrics(text: str | None) -> tuple:
    words = tokenize(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#é \n\n\t", k=rng.randrange(400))) for _ in range(100)
    ]
    long_text = " ".join(generate_words(rng, 500_000, "abc"))
    rows = [*enumerate([*random_texts, long_text]), *make_edge_case_rows()]
    scored_df = score_quality(add_edge_case_columns(corpus(spark, rows)), ZERO_WEIGHTS)
    expected = Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert (
        Counter(collect_sorted_tuples(scored_df, "doc_id", *METRIC_COLUMNS)) == expected
    )


def test_base_rules_at_threshold_boundaries(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [words[:49], words[:50], words[:45] + words[:15], words[:44] + words[:16]]
    scored_df = score_quality(
        corpus(spark, enumerate(map(" ".join, texts))), ZERO_WEIGHTS
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_scores_equal_mean_log_ratio_of_corpus_ngram_counts(spark):
    texts = ["good good words", "good words", "spam spam spam words", "words", None]
    docs = add_edge_case_columns(corpus(spark, enumerate(texts)))
    trusted_df = corpus(
        spark, [(0, None), (0, None), (1, None), (None, None), (99, None)]
    )

    def extract_ngrams(text):
        words = tokenize(text)
        return [*words, *zip(words, [*words[1:], None])]

    raw_counts, target_counts = (
        Counter(ngram for text in subset for ngram in extract_ngrams(text))
        for subset in (texts, texts[:2])
    )
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 1) / (raw_counts[ngram] * target_fraction + 1)
        )
        for ngram in raw_counts
    }
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text)))
        / max(len(extract_ngrams(text)), 1)
        for text in texts
    ]

    scored_df = score_quality(docs, fit_log_ratios(docs, trusted_df, smoothing=1))
    assert [
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_handles_empty_trusted_set_and_empty_corpus(spark):
    docs = corpus(spark, make_edge_case_rows())
    empty_df = corpus(spark, [])
    assert not fit_log_ratios(docs, empty_df).any()
    assert score_quality(empty_df, fit_log_ratios(empty_df, docs)).isEmpty()


def test_sample_matches_reference_sql_and_held_out_labels(
    spark, sample_dir, corpus_sql
):
    scored_df = queries.document_quality(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(scored_df)
    assert_results_equal(
        scored_df.select("doc_id", *METRIC_COLUMNS),
        corpus_sql(queries.QUALITY_MEASURES_SQL),
    )

    labels_df = read_corpus(spark, sample_dir, "labels").filter(held_out())
    held_out_rows = collect_records(
        scored_df.filter("NOT base_failed").join(labels_df, "doc_id")
    )
    assert {row["quality"] for row in held_out_rows} == {0, 1}
    assert all(row["kept"] == bool(row["quality"]) for row in held_out_rows)
