"""Quality filtering with a hashed n-gram log-likelihood ratio and two heuristic rules.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
fitted on trusted documents and another on the full raw corpus. A document's score is the mean of
log p(trusted) - log p(raw) over its n-grams: the length-normalized importance weight from Xie et
al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.llm.arrays import group_sums, salted_hash, scale
from holdall.llm.corpus import broadcast_if_small
from holdall.llm.words import Words, ngram_hashes, apply_text_udf, slice_batches

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "score double"
)


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 18, smoothing: float = 10.0
) -> np.ndarray:
    """Estimate log p(trusted) - log p(raw) for each bucket from all n-grams in `docs`.

    `trusted` contains the `doc_id`s of the target documents. Counts are pre-aggregated, so each
    task shuffles at most one row per bucket and the driver collects one per bucket. `smoothing` is
    added to each trusted count, and proportionally to each raw count, to keep rare buckets near 0.
    If the trusted documents contain no words, all log ratios are 0.
    """
    trusted_ids = broadcast_if_small(trusted.select("doc_id").distinct())
    labeled_docs = docs.select("doc_id", "text").join(
        trusted_ids.withColumn("trusted", F.lit(True)), "doc_id", "left"
    )
    bucket_counts = (
        labeled_docs.select("text", "trusted")
        .mapInArrow(
            partial(_count_ngrams, buckets), "bucket long, raw long, target long"
        )
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    bucket_ids, raw, target = (column.to_numpy() for column in bucket_counts.columns)
    log_ratios = np.zeros(buckets)
    if target.any():
        expected = raw * (target.sum() / raw.sum())
        log_ratios[bucket_ids] = np.log((target + smoothing) / (expected + smoothing))
    return log_ratios


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = -0.15
) -> DataFrame:
    """Compute quality metrics for each row of `docs` from its text, without a shuffle.

    - `n_words`, `word_chars`: the number of words (split on ASCII whitespace) and their total
      length in code points.
    - `n_symbols`: the number of characters matching `SYMBOLS`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line of the text.
    - `n_repeat_words`: the number of words covered by a trigram that occurs more than once.
    - `base_failed`: true if there are fewer than 50 words, or more than half are repeated.
    - `kept`: true if the base rules pass and `score` is at least `min_score` nats per n-gram.
      Target-quality text scores about 0, so the default is lower to allow for sampling noise.

    Null or blank text gets 0 for every metric and fails. Null and duplicate ids are preserved;
    other columns are ignored.
    """
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)
    metrics = apply_text_udf(
        lambda texts: _compute_metrics(texts, log_ratios_bc.value), _METRICS_SCHEMA
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    metrics_df = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    return metrics_df.select(
        *metrics_df.drop("score").columns,
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("score") >= min_score)).alias("kept"),
        "score",
    )


def _ngram_buckets(
    hashes: np.ndarray, remaining: np.ndarray, buckets: int
) -> np.ndarray:
    """Return unigram and bigram bucket ids as two rows. A last word pairs with the end of text."""
    return scale(np.stack([hashes, ngram_hashes(hashes, remaining, 2)]), buckets)


def _count_ngrams(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, buckets), np.int64)
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        bucket_ids = _ngram_buckets(words.hashes(), words.remaining(), buckets)
        is_trusted = np.repeat(np.asarray(batch["trusted"].is_valid()), words.counts)
        raw += np.bincount(bucket_ids.ravel(), minlength=buckets)
        target += np.bincount(bucket_ids[:, is_trusted].ravel(), minlength=buckets)
    nonzero = np.flatnonzero(raw)
    yield pa.record_batch(
        {"bucket": nonzero, "raw": raw[nonzero], "target": target[nonzero]}
    )


def _compute_metrics(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    words = Words(texts)
    hashes = words.hashes()
    remaining = words.remaining()
    word_scores = log_ratios[_ngram_buckets(hashes, remaining, len(log_ratios))].mean(
        axis=0
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        "n_dup_lines": [
            _count_duplicate_lines(text or b"")
            for text in texts.cast("binary").to_pylist()
        ],
        "n_repeat_words": _count_repeated_words(words, hashes, remaining),
        "score": group_sums(word_scores, words.offsets) / np.maximum(words.counts, 1),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    words: Words, hashes: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(remaining >= REPEAT_WINDOW)
    window_hashes = salted_hash(
        ngram_hashes(hashes, remaining, REPEAT_WINDOW), words.owners()
    )[starts]
    duplicate_starts = starts[pd.Index(window_hashes).duplicated(keep=False)]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[duplicate_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return group_sums(is_repeated, words.offsets)
