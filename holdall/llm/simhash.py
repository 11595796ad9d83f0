"""64-bit SimHash fingerprints of word windows, and a similarity join on Hamming distance.

Each fingerprint bit is the majority value of that bit across the window's word hashes (Charikar,
2002). The 64 per-bit counts are packed into a counter struct of n longs (lanes), so one addition
updates many counts: lane j holds the n-bit counts for bits j, j + n, j + 2n and so on. Counters
are precomputed for chunks of 2, 4, 8 ... words, and each window sums two to four chunks.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.llm.corpus import broadcast_if_small, spool

BLOCKS, BLOCK_BITS = 4, 16

_LANES = 8
# A word's hash is a one-lane counter. Up to four words fit in four lanes, cheaper than using eight.
_LANES_BY_LEVEL = [1, 4, 4, _LANES, _LANES, _LANES]
_BYTE_LSB_MASK = 0x0101010101010101
_MAJORITY_BIT = 6
_MAX_CHUNKS = 4
# Split long texts into spans that overlap by one window, to bound the counters held in memory.
_SPAN_WORDS = 4096


class WindowShape(NamedTuple):
    """A sliding window of `chunks` chunks of 2 ** `level` words, with a stride of one chunk."""

    level: int
    chunks: int

    @property
    def size(self) -> int:
        return self.chunks << self.level

    @property
    def reach(self) -> int:
        """The minimum number of consecutive words that contains a full window at any offset."""
        return self.size + (1 << self.level) - 1


# Window sizes 3, 4, 6, 8, 12 ... 96. Larger windows would overflow the one-byte counts.
_CHUNKS_BY_LEVEL = [(3, 4), (3,), (2, 3, 4), (3, 4), (3, 4), (3,)]
WINDOW_SHAPES = [
    WindowShape(level, n)
    for level, chunks in enumerate(_CHUNKS_BY_LEVEL)
    for n in chunks
]


def fingerprint_all_windows(df: DataFrame) -> DataFrame:
    """Compute a `fingerprint` for the window of `size` at every `position` in a row's `hashes`."""
    passthrough_cols = df.drop("hashes").columns
    starts = F.sequence(F.lit(0), F.size("hashes") - F.col("size"))
    window = F.slice("hashes", F.col("position") + 1, F.col("size"))
    windows = df.withColumn("position", F.explode(starts)).withColumn("hashes", window)
    word_counters = F.transform(
        "hashes", lambda word_hash: _counter_struct(_widen_lanes(word_hash, 1, _LANES))
    )
    bit_counts = F.aggregate(
        word_counters, _zero_counters(), _make_counter_adder(_LANES, _LANES)
    ).alias("tally")
    fingerprint = _majority_bits([F.col("tally")], F.col("size")).alias("fingerprint")
    return windows.select(*passthrough_cols, "position", bit_counts).select(
        *passthrough_cols, "position", fingerprint
    )


def fingerprint_strided_windows(
    df: DataFrame, shapes: Sequence[WindowShape]
) -> DataFrame:
    """Return the `size`, `position` and `fingerprint` of each window of `shapes` over `hashes`."""
    passthrough_cols = df.drop("hashes").columns
    max_size = max(shape.size for shape in shapes)
    spans = df.withColumn(
        "span", F.explode(F.sequence(F.lit(0), F.size("hashes"), F.lit(_SPAN_WORDS)))
    ).withColumn("hashes", F.slice("hashes", F.col("span") + 1, _SPAN_WORDS + max_size))

    levels = sorted({shape.level for shape in shapes})
    spans = spans.withColumnRenamed("hashes", "level0")
    for level in range(1, levels[-1] + 1):
        spans = spans.withColumn(f"level{level}", _sum_adjacent_pairs(level - 1))
    spans = spans.withColumns(
        {f"level{level}": _to_byte_counters(level) for level in levels}
    )

    level, n_chunks, first_chunk = F.col("shape")[0], F.col("shape")[1], F.col("first")
    counters = F.coalesce(*(F.when(level == n, F.col(f"level{n}")) for n in levels))
    chunks_per_span = F.call_function("shiftright", F.lit(_SPAN_WORDS), level)
    last_start = F.least(F.size("tallies") - n_chunks, chunks_per_span - 1)
    windows = (
        spans.withColumn("shape", F.explode(F.lit([list(shape) for shape in shapes])))
        .withColumn("tallies", counters)
        .withColumn(
            "first",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
    )
    chunk_cols = {
        f"chunk{n}": F.when(n < n_chunks, F.get("tallies", first_chunk + n)).otherwise(
            _zero_counters()
        )
        for n in range(_MAX_CHUNKS)
    }
    size = F.call_function("shiftleft", n_chunks, level)
    return windows.withColumns(chunk_cols).select(
        *passthrough_cols,
        size.alias("size"),
        (F.col("span") + F.call_function("shiftleft", first_chunk, level)).alias(
            "position"
        ),
        _majority_bits([F.col(name) for name in chunk_cols], size).alias("fingerprint"),
    )


def hamming_join(probes: DataFrame, indexed: DataFrame, radius: int) -> DataFrame:
    """Join each row of `probes` to every row of `indexed` within `radius` bits, as `match`.

    Both need `size` and `fingerprint` columns; only equal sizes match. Uses multi-index hashing
    (Norouzi, Punjani and Fleet, 2012): in a matching pair, one of the four blocks differs by at
    most a quarter of the radius, so each block is indexed under every value within that distance.
    A pair is emitted once per matching block. The index is broadcast only if its count is small.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    ]
    block_index = (
        _with_block_keys(indexed)
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .select(F.col("key").bitwiseXOR(F.col("flip")).alias("key"), *indexed.columns)
    )
    block_index = spool(block_index, "hamming_index").select(
        "key", F.struct(*indexed.columns).alias("match")
    )
    candidates = _with_block_keys(probes).join(broadcast_if_small(block_index), "key")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("match.fingerprint")))
    return candidates.filter(distance <= radius).select(*probes.columns, "match")


def _with_block_keys(df: DataFrame) -> DataFrame:
    def build_join_key(block: int) -> Column:
        bits = F.shiftright("fingerprint", block * BLOCK_BITS).bitwiseAND(
            (1 << BLOCK_BITS) - 1
        )
        return F.shiftleft(F.col("size") * BLOCKS + block, BLOCK_BITS) + bits

    return df.withColumn("key", F.explode(F.array(*map(build_join_key, range(BLOCKS)))))


def _counter_struct(lanes: Iterable[Column]) -> Column:
    return F.struct(*(lane.alias(f"lane{i}") for i, lane in enumerate(lanes)))


def _zero_counters() -> Column:
    return _counter_struct([F.lit(0).cast("long")] * _LANES)


def _widen_lanes(counter: Column, in_lanes: int, out_lanes: int) -> list[Column]:
    """Repack a counter from `in_lanes` lanes into `out_lanes` lanes, widening each count."""
    lanes = (
        [counter[f"lane{i}"] for i in range(in_lanes)] if in_lanes > 1 else [counter]
    )
    if out_lanes == in_lanes:
        return lanes
    mask = sum(((1 << in_lanes) - 1) << shift for shift in range(0, 64, out_lanes))
    return [
        F.shiftright(lanes[n % in_lanes], n - n % in_lanes).bitwiseAND(mask)
        for n in range(out_lanes)
    ]


def _make_counter_adder(
    in_lanes: int, out_lanes: int
) -> Callable[[Column, Column], Column]:
    return lambda a, b: _counter_struct(
        map(
            add,
            _widen_lanes(a, in_lanes, out_lanes),
            _widen_lanes(b, in_lanes, out_lanes),
        )
    )


def _sum_adjacent_pairs(level: int) -> Column:
    """Sum adjacent pairs of a level's counters, dropping any unpaired trailing counter."""
    counters = F.col(f"level{level}")
    evens = F.filter(counters, lambda _, i: i.bitwiseAND(1) == 0)
    odds = F.filter(counters, lambda _, i: i.bitwiseAND(1) == 1)
    sums = F.zip_with(
        evens, odds, _make_counter_adder(*_LANES_BY_LEVEL[level : level + 2])
    )
    return F.slice(sums, 1, F.shiftright(F.size(counters), 1))


def _to_byte_counters(level: int) -> Column:
    """Widen a level's counters to one byte per count, the width used to sum windows."""
    counters = F.col(f"level{level}")
    n_lanes = _LANES_BY_LEVEL[level]
    if n_lanes == _LANES:
        return counters
    return F.transform(
        counters,
        lambda counter: _counter_struct(_widen_lanes(counter, n_lanes, _LANES)),
    )


def _majority_bits(counters: Sequence[Column], size: Column) -> Column:
    """Build the fingerprint, biasing each byte so a strict majority sets its `_MAJORITY_BIT`."""
    bias = (((1 << _MAJORITY_BIT) - 1) - F.shiftright(size, 1)) * _BYTE_LSB_MASK
    totals = (
        reduce(add, (counter[f"lane{n}"] for counter in counters), bias)
        for n in range(_LANES)
    )
    majority_bits = (
        F.shiftright(total, _MAJORITY_BIT).bitwiseAND(_BYTE_LSB_MASK)
        for total in totals
    )
    shifted_bits = (F.shiftleft(bits, i) for i, bits in enumerate(majority_bits))
    # Keep the result non-nullable, or a join would infer a not-null filter and evaluate it twice.
    return F.coalesce(
        reduce(lambda left, right: left.bitwiseOR(right), shifted_bits), F.lit(0)
    )
