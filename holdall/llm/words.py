"""Tokenisation of Arrow text columns, for use inside Spark tasks.

Texts are processed a megabyte at a time, so task memory depends on the longest text rather than
on Spark's batch size. Word-level values are computed once per distinct word.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdall.llm.arrays import (
    group_sums,
    salted_hash,
    sizes_to_offsets,
    sizes_to_group_ids,
    run_offsets,
)

SLICE_BYTES = 1 << 20


class Words:
    """The words of a batch of texts, split on ASCII whitespace, flattened and dictionary-encoded.

    `codes` holds each word's index in `vocabulary`, and `counts` holds each text's word count.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts).cast(pa.string())
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.counts: np.ndarray = (
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        self.offsets: np.ndarray = sizes_to_offsets(self.counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return sizes_to_group_ids(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `vocab_values` (one value per vocabulary entry) over the words of each text."""
        return group_sums(np.asarray(vocab_values)[self.codes], self.offsets)


def ngram_hashes(hashes: np.ndarray, remaining: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating it at the end of its text."""
    ngrams = hashes
    for step in range(1, n):
        ngrams = salted_hash(ngrams, np.roll(hashes, -step) * (remaining > step))
    return ngrams


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `SLICE_BYTES` of `text`, not counting each slice's last row."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // SLICE_BYTES)):
            yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS.

    A Python worker outlives its task and would otherwise hold the memory while the JVM runs.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF."""

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return apply(F.col("text").cast("string"))
