"""Bounded edit distance as a column expression, banded and bit-parallel.

Implements the automaton of Wu and Manber ("Fast Text Searching Allowing Errors", 1992), indexed by
diagonal. With at most k edits, only 2k + 1 diagonals of the distance matrix matter, and they fit in
one integer. Bit d of row e is set if the text consumed so far is within e edits of the pattern
prefix that ends d - k characters further on. Each character advances all diagonals at once.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdall.llm.corpus import let

MAX_BAND_EDITS = 14
_LONG_TEXT_CHARS, _LONG_TEXT_EDITS = 10_000, 6
_PIECE_CHARS = 40
_ANCHOR_CHARS = 10
_PIECEWISE_CHARS = 1000
_BANDED_METHOD = ("org.apache.commons.lang3.StringUtils", "getLevenshteinDistance")
# Java decodes malformed bytes as U+FFFD and counts code points above U+FFFF as two characters.
_JAVA_UNSAFE_CHARS = r"[\x{FFFD}-\x{10FFFF}]"


def is_within_edit_distance(
    left: Column, right: Column, limit: Column, few_edits: int
) -> Column:
    """Check whether the Levenshtein distance is at most `limit`. Requires `limit >= few_edits`.

    The common prefix and suffix are stripped first. Bands wider than `few_edits` fall back to
    Spark's `levenshtein`. That takes quadratic time, so longer texts are first compared chunk by
    chunk, and very long texts are then also checked with a narrow band.
    """
    return _compare_without_common_affixes(
        left, right, limit, few_edits, _within_levenshtein
    )


def within_band(left: Column, right: Column, limit: Column, few_edits: int) -> Column:
    """Run the same check as `is_within_edit_distance` in O(length * `limit`) time.

    Wide bands use Commons Lang, which ships with Spark, through `java_method`. Spark allows that
    function in a filter, but not in a join condition.
    """
    compare_directly = (limit > few_edits) & (F.length(left) <= _PIECEWISE_CHARS)
    stripped_match = _compare_without_common_affixes(
        left, right, limit, few_edits, _within_banded_early_exit
    )
    return F.when(compare_directly, _within_banded(left, right, limit)).otherwise(
        stripped_match
    )


def _within_levenshtein(left: Column, right: Column, limit: Column) -> Column:
    return F.call_function("levenshtein", left, right, limit) >= 0


def _within_banded(left: Column, right: Column, limit: Column) -> Column:
    distance = F.java_method(
        *map(F.lit, _BANDED_METHOD), left, right, limit.cast("int")
    )
    has_unsafe_chars = left.rlike(_JAVA_UNSAFE_CHARS) | right.rlike(_JAVA_UNSAFE_CHARS)
    return F.when(~has_unsafe_chars, distance != "-1").otherwise(
        _within_levenshtein(left, right, limit)
    )


def _within_banded_early_exit(left: Column, right: Column, limit: Column) -> Column:
    """Run `_within_banded`, checking prefixes first to reject unrelated texts early.

    The distance between equal-length prefixes is at most the distance between the full texts plus
    their difference in length.
    """
    prefix_limit = limit + F.abs(F.length(left) - F.length(right))
    prefixes = (F.left(text, 2 * prefix_limit) for text in (left, right))
    return _within_banded(*prefixes, prefix_limit) & _within_banded(left, right, limit)


def _compare_without_common_affixes(
    left: Column,
    right: Column,
    limit: Column,
    few_edits: int,
    wide_band_check: Callable[..., Column],
) -> Column:
    narrow_limit = min(few_edits, MAX_BAND_EDITS)

    def strip_prefix_and_reverse(pair: Column) -> Column:
        return let(
            _common_prefix_length(pair[0], pair[1]),
            lambda prefix_length: F.transform(
                pair, lambda text: F.reverse(F.substr(text, prefix_length + 1))
            ),
        )

    def is_within_limit(pair: Column) -> Column:
        in_narrow_band = bounded_edit_distance(
            pair[0], pair[1], narrow_limit
        ).isNotNull()
        is_long = F.length(pair[0]) > _LONG_TEXT_CHARS
        long_text_distance = F.when(
            is_long, bounded_edit_distance(pair[0], pair[1], _LONG_TEXT_EDITS)
        )
        use_chunks = F.length(pair[0]) > _PIECEWISE_CHARS
        return (
            F.when(limit == narrow_limit, in_narrow_band)
            .when(
                use_chunks
                & edit_distance_upper_bound(pair[0], pair[1], limit).isNotNull(),
                True,
            )
            .when(long_text_distance <= limit, True)
            .otherwise(wide_band_check(pair[0], pair[1], limit))
        )

    return let(
        let(
            let(F.array(left, right), strip_prefix_and_reverse),
            strip_prefix_and_reverse,
        ),
        is_within_limit,
    )


def edit_distance_upper_bound(left: Column, right: Column, limit: Column) -> Column:
    """Return an upper bound on the Levenshtein distance, or null if the bound exceeds `limit`.

    Splits both texts at matching anchor substrings and sums the distances between the chunks.
    The aggregation state holds each text's offset at the last split and the edit count so far.
    """

    def add_chunk_edits(
        state: Column, left_chunk: Column, right_chunk: Column
    ) -> Column:
        def chunk_distance(pair: Column) -> Column:
            distance = F.call_function(
                "levenshtein", pair[0], pair[1], limit - state[2]
            )
            return F.when(pair[0] == pair[1], 0).otherwise(distance)

        return let(
            let(F.array(left_chunk, right_chunk), chunk_distance),
            lambda n: F.when(n >= 0, state[2] + n),
        )

    def step(state: Column, split_point: Column) -> Column:
        left_size = split_point - state[0]
        anchor = F.substr(left, split_point + 1, F.lit(_ANCHOR_CHARS))
        min_size = F.greatest(left_size - limit, F.lit(0))
        search_window = F.substr(
            right, state[1] + min_size + 1, left_size + limit - min_size + _ANCHOR_CHARS
        )
        realigned_size = let(
            F.position(anchor, search_window),
            lambda pos: F.when(pos > 0, min_size + pos - 1),
        )
        is_aligned = (
            F.substr(right, state[1] + left_size + 1, F.lit(_ANCHOR_CHARS)) == anchor
        )

        def advance_state(right_size: Column) -> Column:
            chunks = F.substr(left, state[0] + 1, left_size), F.substr(
                right, state[1] + 1, right_size
            )
            next_state = F.array(
                split_point, state[1] + right_size, add_chunk_edits(state, *chunks)
            )
            return F.when(right_size.isNull(), state).otherwise(next_state)

        right_size = F.when(is_aligned, left_size).otherwise(realigned_size)
        return F.when(state[2].isNull(), state).otherwise(
            let(right_size, advance_state)
        )

    def finish(state: Column) -> Column:
        suffixes = F.substr(left, state[0] + 1), F.substr(right, state[1] + 1)
        return F.when(state[2].isNotNull(), add_chunk_edits(state, *suffixes))

    last_anchor = F.greatest(F.length(left) - _ANCHOR_CHARS, F.lit(0))
    split_points = F.sequence(F.lit(0), last_anchor, F.lit(_PIECE_CHARS))
    return F.aggregate(split_points, F.lit([0, 0, 0]), step, finish)


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds `max_edits`."""
    if not 0 <= max_edits <= MAX_BAND_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_BAND_EDITS}.")

    def split_suffixes(prefix_length: Column) -> Column:
        return F.array(
            *(
                split_characters(F.substr(text, prefix_length + 1))
                for text in (left, right)
            )
        )

    pair = let(_common_prefix_length(left, right), split_suffixes)
    distance = let(
        pair, lambda suffixes: _run_automaton(suffixes[0], suffixes[1], max_edits)
    )
    return F.when(F.abs(F.length(left) - F.length(right)) <= max_edits, distance)


def split_characters(text: Column) -> Column:
    return F.when(text != "", F.split(text, "")).otherwise(F.array())


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per character) to allow random access to substrings."""
    return F.encode(text, "UTF-32")


def fixed_width_substring(encoded: Column, start: Column, length: Column) -> Column:
    """Return `length` characters of a `to_fixed_width` value from zero-based offset `start`."""
    return F.substring(encoded, start * 4 + 1, length * 4)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the common prefix by binary search.

    Comparing whole prefixes is far cheaper than iterating over characters.
    """
    min_length = F.least(F.length(left), F.length(right))

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        candidate = prefix_length + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.left(left, candidate) == F.left(right, candidate), candidate
        ).otherwise(prefix_length)

    exponents = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0))
    return F.least(F.aggregate(exponents, F.lit(0), extend_prefix), min_length)


def _run_automaton(pattern: Column, text: Column, max_edits: int) -> Column:
    """Compute the bounded edit distance of two character arrays with the Wu-Manber automaton.

    The state holds the number of characters consumed, followed by one bitmask row per edit count.
    """

    def build_match_mask(offset: Column, character: Column) -> Column:
        bits = [
            F.when(
                F.get(pattern, offset + (bit - max_edits)) == character, 1 << bit
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        ]
        return reduce(_bitwise_or, bits)

    def advance_state(state: Column, match_mask: Column) -> Column:
        rows = [state[1].bitwiseAND(match_mask)]
        for edits in range(1, max_edits + 1):
            matched = state[edits + 1].bitwiseAND(match_mask)
            substituted = state[edits]
            inserted = F.shiftright(state[edits], 1)
            deleted = F.shiftleft(rows[-1], 1)
            rows.append(reduce(_bitwise_or, [matched, substituted, inserted, deleted]))
        return F.array(state[0] + 1, *rows)

    def step(state: Column, character: Column) -> Column:
        next_state = let(
            build_match_mask(state[0], character),
            lambda mask: advance_state(state, mask),
        )
        return F.when(state[max_edits + 1] == 0, state).otherwise(next_state)

    def extract_distance(state: Column) -> Column:
        final_diagonal = F.size(pattern) - F.size(text) + max_edits
        accepting = [
            F.getbit(state[edits + 1], final_diagonal) == 1
            for edits in range(max_edits + 1)
        ]
        return F.coalesce(
            *(F.when(is_match, edits) for edits, is_match in enumerate(accepting))
        )

    deletions_only = [((2 << edits) - 1) << max_edits for edits in range(max_edits + 1)]
    return F.aggregate(text, F.lit([0, *deletions_only]), step, extract_distance)


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
