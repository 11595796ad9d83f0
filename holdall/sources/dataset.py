"""Read input tables stored in a data directory as `<name>.parquet` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from holdall.sources.schemas import INPUT_TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )
