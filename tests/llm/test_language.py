import random

import pytest
from pyspark.sql import functions as F

from holdall.llm import queries
from holdall.llm.corpus import held_out, read_corpus
from holdall.llm.language import fit_dictionaries, identify_language
from tests.comparing import collect_records, collect_sorted_tuples
from tests.llm.corpora import (
    add_edge_case_columns,
    corpus,
    make_edge_case_rows,
    generate_words,
)

VOCABULARIES = {name: generate_words(random.Random(name), 300) for name in ("xa", "xb")}


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[language], k=n_words))


@pytest.fixture(scope="module")
def dictionaries(spark):
    languages = ["xa"] * 30 + ["xb"] * 40
    rows = [
        (n, generate_text(language, 60, n + 100), language)
        for n, language in enumerate(languages)
    ]
    edge_case_rows = [
        (100, generate_text("xa", 60), None),
        (101, None, "xc"),
        (102, "12 34", "xc"),
        rows[0],
    ]
    return fit_dictionaries(
        add_edge_case_columns(corpus(spark, rows + edge_case_rows, "lang"))
    )


def test_fit_skips_languages_without_letters_and_orders_by_frequency(dictionaries):
    assert list(dictionaries) == ["xb", "xa"]


def test_classifies_full_text_and_rejects_low_margins(spark, dictionaries):
    texts = [
        generate_text("xa", 20).upper().replace(" ", "!! "),
        f"{generate_text('xa', 2_000)} {generate_text('xb', 400_000)}",
        "ни один словарь этих слов не знает",
    ]
    predictions_df = identify_language(corpus(spark, enumerate(texts)), dictionaries)
    expected = [(0, "xa", "xa"), (1, "xb", "xb"), (2, "xb", "und")]
    assert (
        collect_sorted_tuples(predictions_df, "doc_id", "closest", "language")
        == expected
    )


def test_closest_language_is_undetermined_iff_text_has_no_letters(spark, dictionaries):
    rows = make_edge_case_rows()
    predictions = collect_records(
        identify_language(add_edge_case_columns(corpus(spark, rows)), dictionaries)
    )
    ids_without_letters = {
        doc_id for doc_id, text in rows if not any(map(str.isalpha, text or ""))
    }
    assert len(predictions) == len(rows)
    assert {
        row["doc_id"] for row in predictions if row["closest"] == "und"
    } == ids_without_letters
    assert all(0 <= row["margin"] <= 1 for row in predictions)


def test_handles_zero_one_and_too_many_languages(spark, dictionaries):
    docs_df = corpus(spark, [(1, generate_text("xa", 30), "xa")], "lang")
    empty_df = corpus(spark, [], "lang")
    assert identify_language(empty_df, dictionaries).isEmpty()
    assert collect_sorted_tuples(
        identify_language(docs_df, fit_dictionaries(empty_df))
    ) == [(1, "und", 0, "und")]
    assert collect_sorted_tuples(
        identify_language(docs_df, fit_dictionaries(docs_df)), "language"
    ) == [("xa",)]
    with pytest.raises(ValueError, match="more than 0 languages"):
        fit_dictionaries(docs_df, max_languages=0)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = read_corpus(spark, sample_dir)
    masked_df = docs_df.withColumn(
        "lang", F.when(held_out(), "leak").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))

    predictions_df = queries.document_languages(spark, str(tmp_path))
    assert collect_sorted_tuples(predictions_df) == collect_sorted_tuples(
        queries.document_languages(spark, sample_dir)
    )
    held_out_rows = collect_records(
        predictions_df.filter("held_out").join(docs_df, "doc_id")
    )
    assert (
        sum(row["lang"] == row["lang_pred"] for row in held_out_rows)
        >= 0.98 * len(held_out_rows)
        > 100
    )
