"""Small corpora. All their text is made up for the tests."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc row key line lines rank words hashes score kept count size node ticket position first firsts
    original trusted toxic draw part start offset block found n guess measures file n_near
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "12 345 !!! ###",
    "Ünïcode\u00a0non-breaking\u2003spaces İ ß ﬁ e\u0301 😀 中文 \x00 \x1c\x85",
    "  leading and trailing  ",
    "<|endoftext|> inside<|startoftext|>a text",
    "again again again again again again again",
]

PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with up to `n_edits` of them replaced at random."""
    edited = list(words)
    for index in rng.sample(range(len(words)), min(n_edits, len(words))):
        edited[index] = generate_words(rng, 1)[0]
    return edited


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(
    spark: SparkSession,
    rows: Iterable[tuple],
    *extra_columns: str,
    id_name: str = "doc_id",
) -> DataFrame:
    """Create a three-partition DataFrame from rows of an ID, text and any extra string columns."""
    schema = pa.schema(
        {id_name: pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3, id_name)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """The odd texts, a repeated row, two texts under one id, and a row without an id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[-1],
        (first_id + 4, "another text under that id"),
        (None, "it has no id"),
    ]


def add_edge_case_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, a column with a dotted name and a map."""
    extra_columns = {
        name: F.lit(f"my {name}") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    }
    return docs.withColumns(
        {**extra_columns, "meta": F.create_map(F.lit("k"), F.lit(1))}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
