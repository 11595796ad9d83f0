"""A bag-of-subwords toxicity classifier.

Words are split into character n-grams, and each n-gram is hashed to a row of an embedding table.
A text is represented by the mean of its n-gram embeddings and classified by a two-class linear
softmax (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). A misspelt word
shares most n-grams with the correct spelling, so the model generalises to unseen misspellings.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.llm.arrays import (
    group_sums,
    salted_hash,
    sizes_to_offsets,
    sizes_to_group_ids,
    ranges,
    scale,
)
from holdall.llm.bag_softmax import Bags, BagSoftmax, train_bag_softmax
from holdall.llm.corpus import spool
from holdall.llm.words import Words, apply_text_udf, slice_batches
from holdall.sources.folders import temporary_scratch

SUBWORD_SIZES = range(3, 7)
BUCKETS = 1 << 21
THRESHOLD = 0.5
# Number of zero vectors (about sixty words' worth) included in each text's mean embedding. Without
# this padding, a single spurious n-gram could determine the class of a very short text.
PADDING_SUBWORDS = 1000
# Maximum number of embeddings per toxic example, to limit overfitting.
SUBWORDS_PER_TOXIC_TEXT = 10


@dataclass(frozen=True)
class ToxicityModel:
    """`buckets` lists the hashed n-grams that have an embedding. All others are zero vectors."""

    buckets: np.ndarray
    classifier: BagSoftmax

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.classifier.probabilities(_build_ngram_bags(texts, self.buckets))[:, 1]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 8000,
    max_subwords: int = 4000,
    **train_kwargs,
) -> ToxicityModel:
    """Train a model on `labels` (`doc_id`, `toxic` 0 or 1) joined to the texts in `docs`.

    Up to `max_docs_per_class` ids per label are sampled by hash. Spark selects up to `max_subwords`
    n-grams that are over-represented in the toxic texts and counts them per text. Only these counts
    are collected to the driver, regardless of text length.

    Null labels are ignored. An id with both labels is treated as toxic, and an id with several
    texts uses the lexicographic maximum. Identical texts are deduplicated. If there are no toxic
    examples, nothing is predicted toxic.
    """
    with temporary_scratch():
        sample = _sample_per_class(docs, labels, max_docs_per_class)
        subword_limit = (
            SUBWORDS_PER_TOXIC_TEXT * sample.filter(F.col("toxic") == 1).count()
        )
        buckets = _select_discriminative_subwords(
            sample, min(max_subwords, subword_limit)
        )
        bag = apply_text_udf(
            lambda texts: _build_ngram_bags(texts, buckets).to_arrow(), Bags.SPARK_TYPE
        )
        examples = (
            sample.select("draw", "toxic", bag.alias("bag")).toArrow().sort_by("draw")
        )
    bags = Bags.from_arrow(examples["bag"].combine_chunks())
    classifier = train_bag_softmax(
        bags, examples["toxic"].to_numpy(), len(buckets), **train_kwargs
    )
    return ToxicityModel(buckets, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and `predicted` (1 if score >= 0.5) for each row.

    Texts are scored in full, without a shuffle. Null or blank texts get the zero vector's score.
    Null and duplicate ids pass through unchanged, and other columns are ignored.
    """
    scored = docs.select("doc_id", apply_text_udf(model.score, "double").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts toxic, preserving all columns."""
    return docs.filter(apply_text_udf(model.score, "double") < THRESHOLD)


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    unique_docs = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    unique_texts = unique_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return spool(unique_texts.withColumn("draw", F.xxhash64("text")), "toxicity_sample")


def _select_discriminative_subwords(sample: DataFrame, limit: int) -> np.ndarray:
    """Return the top `limit` buckets over-represented in toxic texts, ranked by a G-test."""
    counts = sample.mapInArrow(_count_subwords, "bucket long, clean long, toxic long")
    totals = counts.groupBy("bucket").agg(F.sum("clean"), F.sum("toxic").alias("toxic"))
    totals = spool(totals.toDF("bucket", "clean", "toxic"), "subword_counts")
    total_clean, total_toxic = totals.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_toxic:
        return np.zeros(0, np.int64)
    toxic_rate = total_toxic / (total_clean + total_toxic + 1)
    bucket_total = F.col("clean") + F.col("toxic")

    def g_term(observed: str, expected: Column) -> Column:
        return F.zeroifnull(F.col(observed) * F.log(F.col(observed) / expected))

    g_score = g_term("toxic", bucket_total * toxic_rate) + g_term(
        "clean", bucket_total * (1 - toxic_rate)
    )
    ranked = totals.filter(F.col("toxic") > bucket_total * toxic_rate).orderBy(
        g_score.desc(), "bucket"
    )
    return ranked.select("bucket").limit(limit).toArrow()["bucket"].to_numpy()


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count subwords per class, deduplicating words per text so that no single text dominates."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        buckets, ngrams_per_word = _hash_subwords(words.vocabulary)
        text_indices, codes = np.divmod(
            np.unique(words.owners() << 32 | words.codes), 1 << 32
        )
        labels = batch["toxic"].to_numpy()[text_indices]
        for label in (0, 1):
            doc_freqs = np.bincount(
                codes[labels == label], minlength=len(ngrams_per_word)
            )
            np.add.at(counts[label], buckets, np.repeat(doc_freqs, ngrams_per_word))
    nonzero = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": nonzero, "clean": counts[0, nonzero], "toxic": counts[1, nonzero]}
    )


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram hash buckets and the number of n-grams per word.

    Each word is lowercased, stripped of leading and trailing punctuation, and padded with a space
    on both sides to mark its boundaries.
    """
    normalised = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
    padded = pc.binary_join_element_wise(" ", normalised, " ", "")
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        "".join(padded.to_numpy(False)).encode("utf-32-le"), np.uint32
    )
    remaining = -ranges(-lengths, lengths)
    rolling_hashes = [code_points]
    for step in range(1, SUBWORD_SIZES[-1]):
        rolling_hashes.append(
            salted_hash(rolling_hashes[-1], np.roll(code_points, -step))
        )
    hashes = np.stack([rolling_hashes[size - 1] for size in SUBWORD_SIZES], axis=1)
    in_bounds = remaining[:, None] >= np.array(SUBWORD_SIZES)
    ngrams_per_word = np.maximum(lengths[:, None] - np.array(SUBWORD_SIZES) + 1, 0).sum(
        axis=1
    )
    return scale(hashes[in_bounds], BUCKETS), ngrams_per_word


def _build_ngram_bags(texts: pa.Array, embedded_buckets: np.ndarray) -> Bags:
    """Return each text's embedded n-grams, weighted by count / (total n-grams + padding)."""
    words = Words(texts)
    buckets, ngrams_per_word = _hash_subwords(words.vocabulary)
    bucket_to_row = np.full(BUCKETS, -1, np.int32)
    bucket_to_row[embedded_buckets] = np.arange(len(embedded_buckets))
    rows = bucket_to_row[buckets]
    hits = group_sums(rows >= 0, sizes_to_offsets(ngrams_per_word))
    feature_ids = rows[rows >= 0][
        ranges(sizes_to_offsets(hits)[words.codes], hits[words.codes])
    ]
    pairs, counts = np.unique(
        sizes_to_group_ids(words.total(hits)) << 32 | feature_ids, return_counts=True
    )
    text_indices, feature_ids = np.divmod(pairs, 1 << 32)
    weights = counts / (words.total(ngrams_per_word)[text_indices] + PADDING_SUBWORDS)
    return Bags(feature_ids, weights, np.bincount(text_indices, minlength=len(texts)))
