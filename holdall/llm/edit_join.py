"""Segment-based edit-distance self-join (based on Li, Deng, Wang and Feng, "Pass-Join", 2011).

Given k + c non-overlapping segments of a line, any line within k edits contains c of them unchanged
and near their original offsets. Segments are therefore indexed under every length band that could
contain a shorter match, and each line probes its own band with its segment-sized substrings.

A line with enough segments that start with a space is indexed and probes only at spaces. Any other
line probes at every offset and in all its bands, so it finds both kinds of line. Every line is
padded with a leading space, which preserves distances and lets the first word start a segment.

Rare segments produce candidate pairs directly. Pairs are never materialized for frequent segments
(hot keys): those lines are instead compared in blocks of bounded size.
"""

import math
from collections.abc import Callable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdall.llm.corpus import broadcast_if_small, spool
from holdall.llm.edit_distance import (
    split_characters,
    fixed_width_substring,
    to_fixed_width,
    within_band,
    is_within_edit_distance,
)
from holdall.operators.keyed import skew_safe_join
from holdall.session import overriding
from holdall.sources.folders import frees_scratch

_BAND_GROWTH = 1.25
_SEGMENT_CHARS = 13
_SKETCH_CLASSES = 32
_SUMMED_AT_ONCE = 32
# Process the bands of a large input in batches to limit how many probes are on disk at once.
_TURN_BYTES, _TURN_SHARE = 50_000_000, 0.2
# A task holds the segments of about this much text in memory.
_TASK_BYTES = 4_000_000
# Comparing texts is much slower than comparing sketches, so text blocks are smaller.
_TEXT_BLOCK_LINES = 400
# Up to this length, a quadratic-time text comparison is cheap enough for a join condition.
_SHORT_CHARS = 120
_OFFERED_AT_ONCE = 16
# The JVM does not JIT-compile methods above this size, and codegen for a sketch join can exceed it.
_COMPILED_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class _EditTolerance(NamedTuple):
    edits: int
    percent: int

    def limit(self, longer_length: Column) -> Column:
        """Return the edit limit for a pair of lines, given the length of the longer one."""
        return self._share(longer_length, 100)

    def reach(self, length: Column) -> Column:
        """Return the maximum edits between a line of `length` and any match, even a longer one."""
        return self._share(length, 100 - self.percent)

    def segment_size(self, band: Column) -> Column:
        """Return a size that gives even the shortest line indexed in `band` enough segments."""
        band_start = F.floor(F.pow(F.lit(_BAND_GROWTH), band))
        min_length = F.greatest(band_start - self.limit(band_start), F.lit(1))
        max_edits = F.greatest(
            min_length * self.percent / (100 - self.percent), F.lit(self.edits)
        )
        return F.least(
            F.greatest(F.floor(min_length / (max_edits + 1)), F.lit(1)),
            F.lit(_SEGMENT_CHARS),
        )

    def _share(self, length: Column, denominator: int) -> Column:
        relative_limit = (length.cast("long") * self.percent / denominator).cast("int")
        return F.greatest(relative_limit, F.lit(self.edits))


class _BandBatch(NamedTuple):
    lowest: int
    highest: int
    size: int


def with_segments(lines: DataFrame, max_edits: int, edit_percent: int) -> DataFrame:
    """Add each `line`'s `length`, segment `starts`, and whether they align to spaces (`spaced`)."""
    tolerance = _EditTolerance(max_edits, edit_percent)
    length = F.col("length")
    size = F.col("size")
    max_distance = tolerance.reach(length)
    pattern = F.concat(F.lit("(?s) .{"), (size - 1).cast("string"), F.lit("}"))
    contiguous_starts = F.sequence(F.lit(0), F.greatest(length - size, F.lit(0)), size)
    space_starts = _segment_starts(F.col("gaps"), size)
    return (
        lines.withColumn("length", F.length("line"))
        .withColumn("size", tolerance.segment_size(_length_band(length)).cast("int"))
        .withColumn("gaps", F.split(_padded_text(), pattern))
        .withColumn("spaced", F.size("gaps") - 1 > max_distance)
        .withColumn(
            "starts", F.when(F.col("spaced"), space_starts).otherwise(contiguous_starts)
        )
        .drop("size", "gaps")
    )


def find_near_duplicate_lines(
    lines: DataFrame,
    max_edits: int,
    hot_key_threshold: int = 16,
    block_lines: int = 2000,
    edit_percent: int = 0,
) -> DataFrame:
    """Return the `line_id` of every line that has a near-duplicate of lower `rank`.

    Near-duplicates are within `max_edits` edits or `edit_percent` of the longer line's length,
    whichever is greater. `lines` must hold distinct, numbered `line`s longer than `max_edits`
    characters. It is materialized once, unless it is already the stored output of `with_segments`
    for the same limits.

    Lines that collide on a segment with more than `hot_key_threshold` occurrences are grouped into
    buckets, which are searched first by sketch and then by text. Each bucket is split into blocks
    of at most about `block_lines` lines. Neither setting affects the result.
    """
    tolerance = _EditTolerance(max_edits, edit_percent)
    if "starts" not in lines.columns:
        lines = spool(with_segments(lines, max_edits, edit_percent), "segmented_lines")
    threshold = min(hot_key_threshold, block_lines)
    hits = reduce(
        lambda rows, batch_hits: rows.union(batch_hits),
        (
            _find_segment_hits(lines, tolerance, batch, threshold)
            for batch in _plan_band_batches(lines)
        ),
    )
    hot_key_hits = hits.filter(F.col("key").isNotNull())
    hot_keys = broadcast_if_small(
        spool(hot_key_hits.groupBy("key").count(), "crowded_keys")
    )
    hot_segments = _build_segments(lines, tolerance).join(hot_keys, "key")
    hot_segments = hot_segments.select(
        "key", "line_id", "length", "start", "band", "spare", "count"
    )
    hot_segments = spool(hot_segments, "in_crowds")

    pairs = spool(_find_candidate_pairs(hits, hot_segments), "line_pairs")
    collisions = _meetings(hot_key_hits, hot_segments, tolerance)
    paired_ids = pairs.select(
        F.explode(F.array("line_id", "other_id")).alias("line_id")
    )
    candidate_lines = spool(
        _named_in(lines, paired_ids.union(collisions.select("line_id"))),
        "involved_lines",
    )
    sketches = spool(_build_sketches(candidate_lines), "line_sketches")

    matched_ids = _preceded_in_pairs(pairs, candidate_lines, sketches, tolerance)
    if collisions.isEmpty():
        return matched_ids
    return _match_in_hot_buckets(
        collisions, candidate_lines, sketches, matched_ids, tolerance, block_lines
    )


def build_cross_block_tiles(
    blocked_lines: DataFrame, matched: DataFrame, block_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a join that compares unmatched lines with their bucket's other blocks.

    Lines not in `matched` are hashed into separate batches. Each (batch, `block`) pair in a bucket
    gets a new join `key`, so no key has much more than `block_lines` lines on either side.
    """
    unmatched = spool(
        blocked_lines.join(matched, matched.columns, "left_anti"), "searching_lines"
    )
    batch_counts = spool(
        _block_counts(unmatched, block_lines).toDF("key", "batches"), "line_batches"
    )
    block_ids, batch_ids = (
        F.sequence(F.lit(0), F.col(n) - 1) for n in ("blocks", "batches")
    )
    later = (
        skew_safe_join(unmatched, batch_counts, "key")
        .withColumn("batch", _hash_partition_id("batches"))
        .withColumn("block", F.explode(F.array_remove(block_ids, F.col("block"))))
    )
    earlier = skew_safe_join(blocked_lines, batch_counts, "key", "inner").withColumn(
        "batch", F.explode(batch_ids)
    )
    tile_key = F.xxhash64("key", "batch", "block")
    return later.withColumn("key", tile_key), earlier.withColumn("key", tile_key)


def _match_in_hot_buckets(
    collisions: DataFrame,
    lines: DataFrame,
    sketches: DataFrame,
    matched_ids: DataFrame,
    tolerance: _EditTolerance,
    block_lines: int,
) -> DataFrame:
    """Return `matched_ids` plus each `line_id` that collides with a lower-ranked near-duplicate.

    A line's text is shuffled only to buckets where its sketch has a match. Each pair of texts is
    compared once, however many keys they share.
    """
    sketches = sketches.select("line_id", "sketch")
    sketches_match = _passes_sketch_filter(
        tolerance.limit(F.greatest("later.length", "earlier.length"))
    )

    members = _merge_buckets(collisions).withColumn("family", F.col("key"))
    ids_differ = F.col("later.line_id") != F.col("earlier.line_id")
    is_candidate = (
        (F.col("later.is_segment") | F.col("earlier.is_segment"))
        & ids_differ
        & sketches_match
    )
    empty_matches = members.select("family", "line_id", "length").limit(0)
    members = _with_lower_keys(
        _find_earlier_matches(
            members, sketches, is_candidate, empty_matches, block_lines
        )
    )

    def is_earlier_match(
        earlier: Callable[[str], Column], distance_check: Callable[..., Column]
    ) -> Column:
        limit = tolerance.limit(F.greatest("later.length", earlier("length")))
        return (
            (earlier("rank") < F.col("later.rank"))
            & ~F.arrays_overlap("later.lower_keys", earlier("lower_keys"))
            & _passes_sketch_filter(limit, earlier)
            & distance_check(
                F.col("later.line"), earlier("line"), limit, tolerance.edits
            )
        )

    is_short = F.col("later.length") <= _SHORT_CHARS
    match_condition = is_earlier_match(
        _earlier_col, lambda *args: ~is_short | is_within_edit_distance(*args)
    )
    post_filter = is_short | F.exists(
        "others", lambda other: is_earlier_match(other.getField, within_band)
    )
    texts = lines.join(sketches, "line_id")
    block_lines = min(block_lines, _TEXT_BLOCK_LINES)
    return _find_earlier_matches(
        members, texts, match_condition, matched_ids, block_lines, post_filter
    )


def _find_earlier_matches(
    members: DataFrame,
    attributes: DataFrame,
    match_condition: Column,
    matched: DataFrame,
    block_lines: int,
    post_filter: Column | None = None,
) -> DataFrame:
    """Extend `matched` with every other member that has a match under the same `key`.

    `match_condition` refers to the probing line as `later` and the candidate as `earlier`, each
    joined to its `attributes`. A line searches its own block before the others, and stops at the
    first match in a block. If given, `post_filter` must also hold. It can read that block's texts
    from the array column `others`.
    """
    spark = members.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    join_condition = (F.col("later.key") == F.col("earlier.key")) & match_condition

    def find_matches(later: DataFrame, earlier: DataFrame) -> DataFrame:
        # Even small blocks can be CPU-intensive, so prevent broadcasting and partition coalescing.
        earlier = (
            earlier.join(attributes, "line_id")
            .repartition(n_partitions, "key")
            .hint("merge")
        )
        later = later.join(attributes, "line_id")
        matches = later.alias("later").join(
            earlier.alias("earlier"), join_condition, "left_semi"
        )
        if post_filter is not None:
            candidate = F.struct("rank", "length", "lower_keys", "sketch", "line")
            candidates = earlier.groupBy("key").agg(
                F.collect_list(candidate).alias("others")
            )
            matches = matches.join(candidates.hint("merge"), "key").filter(post_filter)
        with overriding(spark, _COMPILED_METHODS):
            return spool(matches.select(*matched.columns).distinct(), "matched_lines")

    n_blocks = F.greatest(F.count("*") / block_lines, F.sum("length") / _TASK_BYTES)
    block_counts = members.groupBy("key").agg(F.ceil(n_blocks).alias("blocks"))
    blocked_lines = skew_safe_join(members, block_counts, "key", "inner").withColumn(
        "block", _hash_partition_id("blocks")
    )
    blocked_lines = spool(blocked_lines, "dealt_lines")
    keyed_by_block = blocked_lines.withColumn("key", F.xxhash64("key", "block"))
    matched = matched.union(
        find_matches(
            keyed_by_block.join(matched, matched.columns, "left_anti"), keyed_by_block
        )
    )
    large_buckets = blocked_lines.filter("blocks > 1")
    if large_buckets.isEmpty():
        return matched
    return matched.union(
        find_matches(*build_cross_block_tiles(large_buckets, matched, block_lines))
    )


def _merge_buckets(collisions: DataFrame) -> DataFrame:
    """Merge buckets that have the same minimum `line_id`, which becomes their `key`.

    Near-duplicates share one bucket per segment, but only a few merged buckets.
    """
    min_ids = collisions.groupBy("key").agg(F.min("line_id").alias("leader"))
    rekeyed = skew_safe_join(collisions, min_ids, "key", "inner").withColumn(
        "key", F.col("leader")
    )
    members = rekeyed.groupBy("key", "line_id", "length").agg(
        F.max("is_segment").alias("is_segment")
    )
    return spool(members, "line_families")


def _with_lower_keys(members: DataFrame) -> DataFrame:
    """Return one row per line and merged bucket (`family`), with the bucket as `key`.

    `lower_keys` lists the line's smaller keys, so pairs already covered there can be skipped.
    """
    return (
        members.groupBy("line_id", "length")
        .agg(F.sort_array(F.collect_set("family")).alias("keys"))
        .select("*", F.posexplode("keys").alias("place", "key"))
        .withColumn("lower_keys", F.slice("keys", 1, F.col("place")))
        .drop("keys", "place")
    )


@frees_scratch
def _preceded_in_pairs(
    pairs: DataFrame, lines: DataFrame, sketches: DataFrame, tolerance: _EditTolerance
) -> DataFrame:
    """Return the distinct `line_id`s of the later line in each pair that is within its `limit`.

    Texts are compared only for pairs that pass the sketch filter.
    """
    sketch_structs = sketches.select(
        "line_id", F.struct("rank", "length", "sketch").alias("later")
    )
    joined = pairs.join(sketch_structs, "line_id").join(
        sketch_structs.toDF("other_id", "earlier"), "other_id"
    )
    is_later = F.col("earlier.rank") < F.col("later.rank")
    ordered_ids = {
        name: F.when(is_later, F.col(name)).otherwise(F.col(other))
        for name, other in [("line_id", "other_id"), ("other_id", "line_id")]
    }
    candidates = (
        joined.filter(_passes_sketch_filter(F.col("limit")))
        .withColumns(ordered_ids)
        .select(*pairs.columns)
    )
    with overriding(lines.sparkSession, _COMPILED_METHODS):
        candidates = spool(candidates, "alike_pairs")
    return _confirmed(candidates, lines, tolerance.edits)


def _confirmed(pairs: DataFrame, lines: DataFrame, few_edits: int) -> DataFrame:
    """Return each `line_id` that is within `limit` edits of a paired `other_id`.

    A line's candidates are checked in small batches, each of which stops at its first match.
    """
    texts = lines.select("line_id", "line")
    candidate_index = (
        F.row_number().over(Window.partitionBy("line_id").orderBy("other_id")) - 1
    )
    candidate_batches = (
        pairs.join(texts.toDF("other_id", "other"), "other_id")
        .withColumn("offer", F.floor(candidate_index / _OFFERED_AT_ONCE))
        .groupBy("line_id", "offer")
        .agg(F.collect_list(F.struct("other", "limit")).alias("others"))
    )

    def is_within_limit(candidate: Column) -> Column:
        return within_band(
            F.col("line"), candidate["other"], candidate["limit"], few_edits
        )

    matches = candidate_batches.join(texts, "line_id").filter(
        F.exists("others", is_within_limit)
    )
    return matches.select("line_id").distinct()


def _named_in(lines: DataFrame, rows: DataFrame) -> DataFrame:
    ids = spool(rows.select("line_id").distinct(), "line_ids")
    filtered = lines.join(broadcast_if_small(ids), "line_id", "left_semi")
    return filtered.select("line_id", "rank", "line")


def _block_counts(entries: DataFrame, block_lines: int) -> DataFrame:
    return entries.groupBy("key").agg(
        F.ceil(F.count("*") / block_lines).alias("blocks")
    )


def _hash_partition_id(count: str) -> Column:
    """Hash `line_id` modulo the column named by `count`, using that name as the salt."""
    return F.pmod(F.xxhash64(F.lit(count), "line_id"), F.col(count))


def _segment_starts(gaps: Column, size: Column) -> Column:
    """Compute each segment's start offset from the `gaps` of text around the segments.

    Appending copies the array, so the offsets of a long line are accumulated in chunks.
    """

    def append_start(starts: Column, gap: Column) -> Column:
        return F.array_append(starts, F.element_at(starts, -1) + size + F.length(gap))

    def append_chunk(starts: Column, offset: Column) -> Column:
        new_starts = F.aggregate(
            F.slice(gaps, offset, _SUMMED_AT_ONCE), F.slice(starts, -1, 1), append_start
        )
        return F.concat(starts, F.slice(new_starts, 2, _SUMMED_AT_ONCE))

    chunk_offsets = F.sequence(F.lit(1), F.size(gaps), F.lit(_SUMMED_AT_ONCE))
    chunked = F.when(
        F.size(gaps) > 2 * _SUMMED_AT_ONCE,
        F.aggregate(chunk_offsets, F.array(-size), append_chunk),
    )
    return F.slice(
        chunked.otherwise(F.aggregate(gaps, F.array(-size), append_start)),
        2,
        F.size(gaps) - 1,
    )


def _plan_band_batches(lines: DataFrame) -> list[_BandBatch]:
    """Group consecutive bands into batches that each hold a bounded fraction of the text.

    Collecting the band sizes is safe because any input has fewer than 100 bands.
    """
    band_sizes = dict(
        lines.groupBy(_length_band(F.col("length"))).agg(F.sum("length")).collect()
    )
    max_batch_size = max(_TURN_BYTES, _TURN_SHARE * sum(band_sizes.values()))
    batches = [_BandBatch(0, 0, 0)]
    for band, size in sorted(band_sizes.items()):
        last = batches[-1]
        if last.size and last.size + size > max_batch_size:
            batches.append(_BandBatch(last.highest + 1, band, size))
        else:
            batches[-1] = _BandBatch(last.lowest, band, last.size + size)
    return batches


def _find_segment_hits(
    lines: DataFrame,
    tolerance: _EditTolerance,
    batch: _BandBatch,
    hot_key_threshold: int,
) -> DataFrame:
    """Probe one batch of bands and return each `line_id`'s hot `key`s and candidate lines.

    A candidate found under a non-hot key is an `other_id`, with the pair's `limit`, the number of
    its segments `found` at a feasible offset, and the number `needed` for a match. A key is hot if
    more than `hot_key_threshold` segments have it. It keeps a single index row to avoid join
    fan-out, and is returned with the `first` and `last` offset at which the line probes it.
    """
    length = F.col("length")
    min_length = int(_BAND_GROWTH**batch.lowest)
    max_length = _BAND_GROWTH ** (batch.highest + 1)
    max_length = F.lit(math.ceil(max_length))
    lines = lines.filter(
        length.between(min_length, max_length + tolerance.reach(max_length))
    )
    # Inlining the batch bounds would recompile the generated segmentation code for every batch.
    # To avoid that, a no-op `coalesce` isolates the filter and the bands are passed as an array.
    lines = lines.coalesce(2**31 - 1)
    in_batch = F.array_contains(
        F.sequence(F.lit(batch.lowest), F.lit(batch.highest)), F.col("band")
    )
    spark = lines.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    n_partitions = max(
        int(spark.conf.get(conf_key)), math.ceil(batch.size / _TASK_BYTES)
    )

    segments = (
        _build_segments(lines, tolerance)
        .filter(in_batch)
        .select(
            "key",
            "line_id",
            _pack_counts("length", "start"),
            _pack_counts("before", "after"),
        )
        .repartition(n_partitions, "key")
    )
    # The aggregation reads every column so that it reuses the same shuffle as the index.
    row_hash = F.xxhash64(*segments.columns)
    key_counts = segments.groupBy("key").agg(
        F.count("*").alias("n"), F.min(row_hash).alias("first")
    )
    index = (
        segments.join(
            key_counts.filter(F.col("n") > hot_key_threshold).hint("shuffle_hash"),
            "key",
            "left",
        )
        .withColumn("crowded", F.col("first").isNotNull())
        .filter(~F.col("crowded") | (row_hash == F.col("first")))
    )
    probes = (
        _build_probes(lines, tolerance)
        .filter(in_batch)
        .withColumn(
            "place", F.col("start").cast("long") * 2 + F.col("spaced").cast("long")
        )
        .select("key", "line_id", _pack_counts("length", "place"))
    )

    line_id = F.col("probe.line_id")
    other_id = F.col("held.line_id")
    is_hot = F.col("crowded")
    length, packed_start = _unpack_counts("length_place")
    start = F.shiftright(packed_start, 1)
    space_aligned = packed_start % 2 == 1
    other_length, other_start = _unpack_counts("held.length_start")
    segments_before, segments_after = _unpack_counts("before_after")
    limit = tolerance.limit(F.greatest(length, other_length))
    # A true match has enough unchanged segments with no more edits than segments on either side.
    edits_before = F.abs(start - other_start)
    edits_after = F.abs((length - start) - (other_length - other_start))
    is_feasible = (
        _should_probe(length, other_length, space_aligned)
        & (edits_before <= segments_before)
        & (edits_after <= segments_after)
        & (edits_before + edits_after <= limit)
    )
    join_condition = (F.col("probe.key") == F.col("held.key")) & (is_hot | is_feasible)
    pair_columns = {
        "other_id": other_id,
        "limit": limit,
        "needed": segments_before + segments_after + 1 - limit,
    }
    hits = probes.alias("probe").join(
        index.hint("shuffle_hash").alias("held"), join_condition
    )
    hits = hits.groupBy(
        line_id,
        space_aligned.alias("spaced"),
        length.cast("int").alias("length"),
        F.when(is_hot, F.col("probe.key")).alias("key"),
        *(F.when(~is_hot, value).alias(name) for name, value in pair_columns.items()),
    ).agg(
        F.count("*").alias("found"),
        F.min(start).alias("first"),
        F.max(start).alias("last"),
    )
    with overriding(spark, {conf_key: str(n_partitions)}):
        return spool(hits, "line_hits")


def _find_candidate_pairs(hits: DataFrame, hot_segments: DataFrame) -> DataFrame:
    """Return the pairs that share enough segments, assuming all hot-key segments are shared."""
    hot_counts = hot_segments.groupBy(
        F.col("line_id").alias("other_id"), "band"
    ).count()
    hot_counts = hot_counts.groupBy("other_id").agg(F.max("count").alias("unseen"))
    return (
        skew_safe_join(hits.filter(F.col("key").isNull()), hot_counts, "other_id")
        .filter(F.col("found") + F.zeroifnull("unseen") >= F.col("needed"))
        .select("line_id", "other_id", "limit")
    )


@frees_scratch
def _meetings(
    probes: DataFrame, segments: DataFrame, tolerance: _EditTolerance
) -> DataFrame:
    """Return each `key` on which a line collides with another at a feasible offset.

    `is_segment` distinguishes indexed segments from probes. Any k + 1 segments are sufficient, so
    a line with `spare` segments drops that many of its most frequent ones.
    """
    frequency_window = Window.partitionBy("line_id", "band").orderBy(
        F.desc("count"), "key"
    )
    index = (
        segments.withColumn("place", F.row_number().over(frequency_window))
        .filter("place > spare")
        .groupBy("key", "line_id", "band", "length")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )
    index = spool(index, "held_segments").alias("held")

    length = F.col("probe.length")
    other_length = F.col("held.length")
    min_shift = F.col("probe.first") - F.col("held.last")
    max_shift = F.col("probe.last") - F.col("held.first")
    # Of all shifts between the two lines' offsets, the one closest to zero needs the fewest edits.
    shift = F.greatest(min_shift, F.least(max_shift, F.lit(0)))
    min_edits = F.abs(shift) + F.abs(length - other_length - shift)
    join_condition = (
        (F.col("probe.key") == F.col("held.key"))
        & _should_probe(length, other_length, F.col("probe.spaced"))
        & (min_edits <= tolerance.limit(F.greatest(length, other_length)))
    )
    probes = spool(
        probes.alias("probe").join(index, join_condition, "left_semi"), "met_probes"
    )
    index = index.join(probes.alias("probe"), join_condition, "left_semi")
    columns = ["key", "line_id", "length"]
    index = index.select(*columns, F.lit(True).alias("is_segment"))
    return index.union(probes.select(*columns, F.lit(False)))


def _should_probe(
    length: Column, other_length: Column, space_aligned: Column
) -> Column:
    """Check whether the `probe` line is responsible for finding the indexed (`held`) line."""
    line_id = F.col("probe.line_id")
    other_id = F.col("held.line_id")
    is_shorter = (length < other_length) | (
        (length == other_length) & (line_id < other_id)
    )
    return (line_id != other_id) & (is_shorter | ~space_aligned)


def _build_segments(lines: DataFrame, tolerance: _EditTolerance) -> DataFrame:
    """Return one row per segment and `band`, with its `key` and `start` offset.

    `before` and `after` count the segments on either side.
    """
    banded = _explode_bands(lines, tolerance).withColumn("last", F.size("starts") - 1)
    return (
        banded.withColumn("spare", F.col("last") - tolerance.reach(F.col("length")))
        .select("*", F.posexplode("starts").alias("before", "start"))
        .withColumns({"key": _segment_key(), "after": F.col("last") - F.col("before")})
    )


def _build_probes(lines: DataFrame, tolerance: _EditTolerance) -> DataFrame:
    """Return the `key` and `start` of each substring that could be a near-duplicate's segment."""
    length = F.col("length")
    probe_all_offsets = ~F.col("spaced")
    offsets = F.sequence(F.lit(0), F.greatest(length + 1 - F.col("size"), F.lit(0)))
    starts_with_space = fixed_width_substring(
        F.col("wide"), F.col("start"), F.lit(1)
    ) == to_fixed_width(F.lit(" "))
    return (
        _explode_bands(lines, tolerance)
        .filter(probe_all_offsets | (F.col("band") == _length_band(length)))
        .withColumn("start", F.explode(offsets))
        .filter(probe_all_offsets | starts_with_space)
        .withColumn("key", _segment_key())
    )


def _length_band(length: Column) -> Column:
    return F.floor(F.log(_BAND_GROWTH, F.greatest(length, F.lit(1))))


def _explode_bands(lines: DataFrame, tolerance: _EditTolerance) -> DataFrame:
    """Explode each line into its own `band` and those of shorter matches, adding segment `size`."""
    length = F.col("length")
    bands = F.sequence(
        _length_band(length - tolerance.limit(length)), _length_band(length)
    )
    return (
        lines.withColumn("band", F.explode(bands))
        .withColumn("size", tolerance.segment_size(F.col("band")).cast("int"))
        .withColumn("wide", to_fixed_width(_padded_text()))
    )


def _padded_text() -> Column:
    """Return `line` with a leading space. All `start` offsets refer to this padded text."""
    return F.concat(F.lit(" "), "line")


def _segment_key() -> Column:
    return F.xxhash64(
        "band", fixed_width_substring(F.col("wide"), F.col("start"), F.col("size"))
    )


def _pack_counts(high: str, low: str) -> Column:
    """Pack two counts into one long, because each column of a shuffled row takes eight bytes."""
    return (
        F.shiftleft(F.col(high).cast("long"), 32)
        .bitwiseOR(F.col(low))
        .alias(f"{high}_{low}")
    )


def _unpack_counts(name: str) -> tuple[Column, Column]:
    return F.shiftright(name, 32), F.col(name).bitwiseAND(2**32 - 1)


def _build_sketches(lines: DataFrame) -> DataFrame:
    """Return each line's `rank`, `length` and `sketch`, a histogram of its character classes.

    Counts are pre-aggregated by character, so only a few rows per line need to be classified.
    """
    char_counts = (
        lines.repartition("line_id")
        .select(
            "line_id", F.explode(split_characters(F.col("line"))).alias("character")
        )
        .groupBy("line_id", "character")
        .count()
    )
    classified = char_counts.withColumn("kind", F.ascii("character") % _SKETCH_CLASSES)
    class_counts = (
        F.sum(F.when(F.col("kind") == char_class, F.col("count")).otherwise(0)).cast(
            "int"
        )
        for char_class in range(_SKETCH_CLASSES)
    )
    sketches = classified.groupBy("line_id").agg(F.array(*class_counts).alias("sketch"))
    line_lengths = lines.select("line_id", "rank", F.length("line").alias("length"))
    return line_lengths.join(sketches, "line_id")


def _earlier_col(name: str) -> Column:
    return F.col(f"earlier.{name}")


def _passes_sketch_filter(
    limit: Column, earlier: Callable[[str], Column] = _earlier_col
) -> Column:
    """Check by `length` and `sketch` whether `later` and `earlier` could be within `limit` edits.

    One edit changes the length and the class counts by at most two in total.
    """
    left = F.col("later.sketch")
    right = earlier("sketch")
    length_diff = F.abs(F.col("later.length") - earlier("length"))
    l1_distance = reduce(
        add, (F.abs(left[i] - right[i]) for i in range(_SKETCH_CLASSES))
    )
    return (length_diff <= limit) & (l1_distance + length_diff <= 2 * limit)
