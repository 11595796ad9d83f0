"""Build shingle sets for distinct texts, along with the PartEnum signatures used as join keys.

There are about as many signatures as words, and nearly all occur in only one set. To identify
those without shuffling a row per signature, texts are hash-partitioned into blocks. Each block
sends its distinct signatures, packed and pre-aggregated, to the reducers ("counters") responsible
for them, and receives the global counts in the same order. Counters use truncated hashes. A
collision can only overestimate a count, which may add a candidate but never drops one.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.llm.arrays import group_sums, sizes_to_offsets, run_offsets, scale
from holdall.llm.partenum import PartEnum
from holdall.llm.words import Words, ngram_hashes, release_memory

_BLOCKS_PER_COUNTER = 2
_NODE_BITS = 24


def index_shingles(
    texts: DataFrame, n_blocks: int, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Return one row per distinct `text_key` in `texts`, which must also have a `text` column.

    `node` is the text's numeric id and `n_shingles` is the size of its shingle set. Similar sets
    share at least one value in `signatures`. That array is empty for most rows, in which case
    `shingles`, the set's sorted 64-bit hashes, is null.
    """
    indexer = _Indexer(shingle_words, scheme, math.ceil(n_blocks / _BLOCKS_PER_COUNTER))
    block = F.pmod(F.xxhash64("text_key"), F.lit(n_blocks)).alias("block")
    blocks = texts.select(block, "text_key", "text").groupBy("block")
    partial_counts = blocks.applyInArrow(
        lambda rows: indexer.ask(rows),
        "counter long, block long, keys array<int>, counts array<int>",
    )
    global_counts = partial_counts.groupBy("counter").applyInArrow(
        _count_signature_holders, "counter long, block long, holders array<int>"
    )

    def index_block(rows: pa.Table, signature_counts: pa.Table) -> pa.Table:
        indexed = indexer.index(rows, signature_counts)
        release_memory()
        return indexed

    return blocks.cogroup(global_counts.groupBy("block")).applyInArrow(
        index_block,
        "text_key binary, node long, n_shingles long, signatures array<long>, shingles binary",
    )


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words = Words(pc.ascii_lower(texts))
    remaining = words.remaining()
    is_start = remaining >= np.repeat(np.minimum(words.counts, size), words.counts)
    shingles = ngram_hashes(words.hashes(), remaining, size)[is_start]
    offsets = sizes_to_offsets(group_sums(is_start, words.offsets))
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[offsets[:-1][words.counts > 0]] = True
    return shingles[is_distinct], group_sums(is_distinct, offsets)


@dataclass(frozen=True)
class _Indexer:
    """Indexes a block in two passes. Recomputing its signatures is cheaper than storing them."""

    shingle_words: int
    scheme: PartEnum
    n_counters: int

    def ask(self, rows: pa.Table) -> pa.Table:
        texts = _deduplicate_texts(rows)["text"].combine_chunks()
        signatures = self.scheme.sign(*shingle_sets(texts, self.shingle_words))
        packed_keys, counts = np.unique(
            self._addresses(signatures.values), return_counts=True
        )
        offsets = run_offsets(packed_keys >> 32)
        return pa.table(
            {
                "counter": packed_keys[offsets[:-1]] >> 32,
                "block": pa.repeat(rows["block"][0], len(offsets) - 1),
                "keys": pa.ListArray.from_arrays(offsets, packed_keys.astype(np.int32)),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )

    def index(self, rows: pa.Table, signature_counts: pa.Table) -> pa.Table:
        rows = _deduplicate_texts(rows)
        shingles, sizes = shingle_sets(
            rows["text"].combine_chunks(), self.shingle_words
        )
        signatures = self.scheme.sign(shingles, sizes)
        _, key_indices = np.unique(
            self._addresses(signatures.values), return_inverse=True
        )
        frequencies = _flatten_to_numpy(signature_counts.sort_by("counter")["holders"])[
            key_indices
        ]
        set_indices, prefixes = self.scheme.prefixes(
            signatures, frequencies.reshape(signatures.values.shape)
        )
        prefix_sizes = np.bincount(set_indices, minlength=len(rows))
        sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
        candidate_sets = [
            hashes.tobytes() if prefix_size else None
            for hashes, prefix_size in zip(sets, prefix_sizes)
        ]
        return pa.table(
            {
                "text_key": rows["text_key"],
                "node": (rows["block"][0].as_py() << _NODE_BITS) + np.arange(len(rows)),
                "n_shingles": sizes,
                "signatures": pa.ListArray.from_arrays(
                    sizes_to_offsets(prefix_sizes), prefixes.view("i8")
                ),
                "shingles": pa.array(candidate_sets, pa.binary()),
            }
        )

    def _addresses(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each signature's counter id (high 32 bits) and truncated hash (low 32 bits)."""
        flat = signatures.ravel()
        return scale(flat, self.n_counters) << 32 | flat.astype(np.uint32)


def _count_signature_holders(asked: pa.Table) -> pa.Table:
    _, key_indices = np.unique(_flatten_to_numpy(asked["keys"]), return_inverse=True)
    totals = np.bincount(key_indices, _flatten_to_numpy(asked["counts"])).clip(
        max=np.iinfo(np.int32).max
    )
    offsets = sizes_to_offsets(pc.list_value_length(asked["keys"]).to_numpy())
    frequencies = pa.ListArray.from_arrays(
        offsets, totals.astype(np.int32)[key_indices]
    )
    return asked.select(["counter", "block"]).append_column("holders", frequencies)


def _deduplicate_texts(rows: pa.Table) -> pa.Table:
    """Return one row per `text_key`, sorted by key so the result is independent of input order."""
    return rows.take(np.unique(rows["text_key"].to_numpy(), return_index=True)[1])


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
