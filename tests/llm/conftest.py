import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from holdall.llm.queries import VOCABULARY
from holdall.llm.tokens import get_vocabulary_path
from tests.llm.corpora import get_executed_plan


@pytest.fixture(scope="session")
def corpus_sql(sample_dir):
    """Run a DuckDB statement over the sample corpus."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        yield lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="session")
def plain_ids():
    """Encode a full text directly with the tokenizer to get reference token IDs."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path(VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
