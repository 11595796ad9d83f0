import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdall.llm import queries
from holdall.llm.bag_softmax import Bags, train_bag_softmax
from holdall.llm.corpus import held_out, read_corpus
from holdall.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.comparing import collect_records, collect_sorted_tuples
from tests.llm.corpora import (
    add_edge_case_columns,
    corpus,
    make_edge_case_rows,
    generate_words,
)

# Synthetic insults, plus misspellings that never appear in the training data.
INSULTS = ["blorgwit", "snarfhead"]
MISSPELLED_INSULTS = ["blorgwitt", "Snarfhed!"]
NON_TOXIC_WORDS = generate_words(random.Random(0), 400)


def remark(seed: int, insults: list[str] = (), n_words: int = 40) -> str:
    return " ".join(
        [*random.Random(seed).choices(NON_TOXIC_WORDS, k=n_words), *insults]
    )


def create_labels_df(spark, *rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, remark(n, [INSULTS[n // 5 % 2]] * 2 if n % 5 == 0 else []))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (999, 1), (1000, 0), (1004, 0)]
    return fit_toxicity(
        add_edge_case_columns(corpus(spark, rows + make_edge_case_rows())),
        create_labels_df(spark, *labels, *edge_case_labels),
    )


def test_probabilities_equal_softmax_of_mean_embedding():
    bags = Bags(
        np.array([0, 1, 1, 2]), np.array([0.25, 0.75, 0.5, 0.5]), np.array([2, 0, 2])
    )
    untrained, trained = (
        train_bag_softmax(bags, np.array([1, 0, 0]), 3, steps=n) for n in (0, 50)
    )
    mean_embeddings = (
        np.array([[0.25, 0.75, 0], [0, 0, 0], [0, 0.5, 0.5]]) @ trained.embeddings
    )
    exp_logits = np.exp(mean_embeddings @ trained.weights + trained.bias)

    assert trained.probabilities(bags) == pytest.approx(
        exp_logits / exp_logits.sum(axis=1, keepdims=True)
    )
    assert list(trained.probabilities(bags).argmax(axis=1)) == [1, 0, 0]
    assert not np.allclose(untrained.embeddings, trained.embeddings)
    assert not np.allclose(untrained.weights, trained.weights)


def test_detects_unseen_misspellings_and_insults_at_end_of_long_text(spark, model):
    texts = [
        remark(1000),
        *(remark(1001, [word] * 3) for word in MISSPELLED_INSULTS),
        remark(1002, INSULTS * 12_000, n_words=400_000),
    ]
    scored_df = score_toxicity(corpus(spark, enumerate(texts)), model)
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    docs = add_edge_case_columns(
        corpus(spark, [*make_edge_case_rows(), (1, remark(1, INSULTS))])
    )
    scored_rows = collect_records(score_toxicity(docs, model))
    assert len(scored_rows) == len(make_edge_case_rows()) + 1
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert collect_sorted_tuples(drop_toxic(docs, model)) == collect_sorted_tuples(
        docs.filter("doc_id IS DISTINCT FROM 1")
    )


def test_flags_nothing_for_empty_input_or_without_toxic_training_examples(spark, model):
    docs = corpus(spark, [(1, remark(1, INSULTS))])
    empty_df = corpus(spark, [])
    assert score_toxicity(empty_df, model).isEmpty()
    for train_df, labels_df in [
        (empty_df, create_labels_df(spark)),
        (docs, create_labels_df(spark, (1, 0))),
    ]:
        assert collect_sorted_tuples(
            score_toxicity(docs, fit_toxicity(train_df, labels_df)), "predicted"
        ) == [(0,)]


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_corpus(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus(spark, sample_dir).repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scored_df = queries.document_toxicity(spark, str(tmp_path))
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        queries.document_toxicity(spark, sample_dir)
    )


def test_held_out_precision_and_recall(spark, large_dir):
    scored_df = queries.document_toxicity(spark, large_dir).filter("held_out")
    labels_df = read_corpus(spark, large_dir, "labels")
    held_out_rows = collect_sorted_tuples(
        scored_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    true_positives = held_out_rows.count((1, 1))
    assert true_positives / (true_positives + held_out_rows.count((0, 1))) >= 0.9
    assert true_positives / (true_positives + held_out_rows.count((1, 0))) >= 0.9
