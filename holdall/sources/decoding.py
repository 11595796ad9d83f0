"""Strict JSON decoding on top of `from_json`. Malformed input never raises an error.

By default, `from_json` ignores content after the first value, coerces numbers and objects to
strings, and does not distinguish syntax errors from type mismatches. Clean messages are parsed
once here; only ambiguous ones fall back to a second, slower parse.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from holdall.functions.times import parse_time

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Matches strings that Spark may have coerced from a JSON array, object, number or boolean.
_MAYBE_NON_STRING_PATTERN = r"\A(?:[\[{]|(?:-?\d[\d.eE+-]*+|true|false)\z)"
_NUMBER_KINDS = ("BIGINT", "DECIMAL", "DOUBLE")


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, schema: DataType
) -> DataFrame:
    """Parse `json_col` into `output_col`, giving null unless it is one complete JSON value.

    Also adds `is_flawed`, which is true if any part of the input does not match `schema`.
    """
    # Wrap the input in an envelope whose `end` field is reached only without trailing content.
    # That field holds a hash of the input, so the input cannot spoof the end of the envelope.
    envelope = StructType().add("body", ArrayType(schema)).add("end", "long")
    checksum = F.xxhash64(json_col)
    wrapped = F.concat(
        F.lit('{"body":['),
        json_col,
        F.lit('],"end":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(wrapped, envelope.add("flaw", "string"), _STRICT_JSON_OPTIONS)
    is_corrupt = F.isnotnull("_json.flaw")
    is_well_formed = ~is_corrupt | F.try_parse_json(json_col).isNotNull()
    is_complete = (
        (F.col("_json.end") == checksum) & (F.size("_json.body") == 1) & is_well_formed
    )
    new_columns = {
        output_col: F.when(is_complete, F.get("_json.body", 0)),
        "is_flawed": is_corrupt,
    }
    return (
        _with_pushdown_barrier(df, "_json", parsed)
        .withColumns(new_columns)
        .drop("_json")
    )


def decode(
    messages: DataFrame, schema_ddl: str, subset: Sequence[str] | None = None
) -> DataFrame:
    """Decode `message_value` into a column per field in `schema_ddl`, or a `subset` of them.

    Missing, unparseable and mistyped fields are null. `is_object` flags values that are a
    complete JSON object, and `has_bad_field` flags those with an unparseable timestamp or number.
    """
    schema = StructType(
        [f for f in StructType.fromDDL(schema_ddl) if not subset or f.name in subset]
    )
    parsed = with_parsed_json(
        messages, "_quick", "message_value", _parsing_schema(schema, exact=False)
    )
    quick = F.col("_quick")
    exact = F.from_json("message_value", _parsing_schema(schema, exact=True))
    error_conditions = [F.lit(False)]
    for field in schema:
        if isinstance(field.dataType, TimestampType):
            error_conditions.append(
                quick[field.name].isNotNull() & F.col("_typed")[field.name].isNull()
            )
        elif isinstance(field.dataType, NumericType):
            needs_reparse = F.col("is_flawed") & quick[field.name].isNull()
            error_conditions.append(
                needs_reparse
                & ~_variant_type(exact[field.name]).isin("VOID", *_NUMBER_KINDS)
            )
    return _with_pushdown_barrier(
        parsed, "_typed", _typed(quick, exact, schema)
    ).select(
        *messages.columns,
        "_typed.*",
        quick.isNotNull().alias("is_object"),
        reduce(or_, error_conditions).eqNullSafe(True).alias("has_bad_field"),
    )


def _with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column and pass it through a generator to block predicate pushdown.

    With a plain projection, each filter on a parsed field would parse the message again.
    """
    return df.withColumn(output_col, expr).withColumn(
        output_col, F.explode(F.array(output_col))
    )


def _parsing_schema(data_type: DataType, exact: bool) -> DataType:
    """Return the `from_json` schema for `data_type`. With `exact`, variants preserve JSON types."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _parsing_schema(f.dataType, exact)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_parsing_schema(data_type.elementType, exact))
    if exact:
        return VariantType()
    return StringType() if isinstance(data_type, TimestampType) else data_type


def _typed(quick: Column, exact: Column, data_type: DataType) -> Column:
    """Convert a parsed value to `data_type`, returning null if its JSON type does not match."""
    if isinstance(data_type, StructType):
        fields = [
            _typed(quick[f.name], exact[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return F.struct(*fields)
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return F.transform(
            quick, lambda item, index: _typed(item, F.get(exact, index), element_type)
        )
    if isinstance(data_type, TimestampType):
        return parse_time(quick)
    if isinstance(data_type, StringType):
        is_capitalised = (quick >= "A") & (quick < "[")
        is_string = (
            is_capitalised
            | ~quick.rlike(_MAYBE_NON_STRING_PATTERN)
            | (_variant_type(exact) == "STRING")
        )
        return F.when(quick.isNotNull() & is_string, quick)
    if isinstance(data_type, IntegralType):
        is_integral = _variant_type(exact).isin(*_NUMBER_KINDS) & (
            exact.try_cast("double") % 1 == 0
        )
        return F.coalesce(
            quick, F.when(F.col("is_flawed") & is_integral, exact.try_cast(data_type))
        )
    return quick


def _variant_type(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1)
