"""Shared model utilities: a time-based train/test split and the scoring result type."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.functions.times import timestamp_lit
from holdall.functions.values import ColumnLike, as_column

TRAIN = "train"
TEST = "test"


class ScoringResult(NamedTuple):
    """Rows scored by the saved model, and its saved evaluation report."""

    rows: DataFrame
    report: DataFrame


def split_name(time_col: ColumnLike, test_from: datetime) -> Column:
    """Label rows before `test_from` as train and the rest as test, mirroring production use."""
    return (
        F.when(as_column(time_col) < timestamp_lit(test_from), TRAIN)
        .otherwise(TEST)
        .alias("split_name")
    )


def part(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split_name") == split)
