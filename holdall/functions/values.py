"""String, numeric and collection expressions with explicit null handling."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdall.vocabulary import ALL

ColumnLike = Column | str


def as_column(col: ColumnLike) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_non_empty(col: ColumnLike) -> Column:
    """Return a predicate matching non-null, non-empty strings. Whitespace is not trimmed."""
    return as_column(col) != ""


def empty_if_null(col: ColumnLike) -> Column:
    return F.coalesce(col, F.lit(""))


def entry_count(collection: ColumnLike) -> Column:
    """Return the size of a map or array, or 0 if it is null."""
    return F.greatest(F.size(collection), F.lit(0))


def get_attribute(name: str) -> Column:
    """Return a value from a scan's `attributes` map, or null if the key is missing."""
    return F.try_element_at("attributes", F.lit(name))


def map_value(col: ColumnLike, mapping: Mapping, default: object = None) -> Column:
    """Look up a column's value in a small, static mapping using a CASE WHEN expression."""
    first_case, *other_cases = [
        (as_column(col) == key, value) for key, value in mapping.items()
    ]
    result = F.when(*first_case)
    for case in other_cases:
        result = result.when(*case)
    return result.otherwise(default)


def explode_with_rollup(col: ColumnLike) -> Column:
    """Explode each row into one row for its own value and one for the `ALL` rollup."""
    return F.explode(F.array_distinct(F.array(col, F.lit(ALL))))


def clamp_non_negative(col: ColumnLike) -> Column:
    """Clamp negative values to zero, preserving nulls."""
    return F.when(as_column(col) < 0, 0).otherwise(as_column(col))


def integer_divide(dividend: ColumnLike, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function(
        "div", as_column(dividend).cast("long"), F.lit(divisor).cast("long")
    )


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return F.when(as_column(denominator) > 0, F.try_divide(numerator, denominator))


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return a ratio of counts as a percentage, rounded half-even to one decimal (1/16 gives 6.2).

    Scaling before dividing the counts keeps rounding ties free of floating-point error.
    """
    return F.rint(safe_ratio(as_column(numerator) * 1000.0, denominator)) / 10
