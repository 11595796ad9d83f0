"""Tests for multi-stage pipelines and the CLI."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from holdall.llm.__main__ import main
from holdall.llm.corpus import run_stages, spool
from holdall.llm.license_templates import TEMPLATES
from holdall.llm.token_store import TokenStore
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import corpus

SPDX, WORDING = TEMPLATES[0]
ROWS = [
    (1, WORDING, "app/LICENSE"),
    (2, "some code", "app/src/main.c"),
    (3, None, "notes.txt"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    corpus(spark, ROWS, "path").write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


@pytest.fixture
def command(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("holdall.llm.__main__.build_session", lambda: spark)

    def run(name: str):
        main([name, "--data-dir", data_dir, "--output", str(tmp_path)])
        return spark.read.parquet(str(tmp_path / "result"))

    return run


def make_filter_step(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


def test_interrupted_pipeline_resumes_after_completed_stages(spark, data_dir, tmp_path):
    first_step = make_filter_step("doc_id > 1")
    failing_step = make_filter_step("raise_error('interrupted') IS NULL")
    with pytest.raises(Exception, match="interrupted"):
        run_stages(
            spark, [("a", first_step), ("b", failing_step)], data_dir, str(tmp_path)
        )
    resumed_stages = [("a", failing_step), ("b", make_filter_step("doc_id < 3"))]
    assert collect_sorted_tuples(
        run_stages(spark, resumed_stages, data_dir, str(tmp_path))
    ) == [ROWS[1]]


def test_pipeline_without_output_dir_deletes_intermediate_results(spark, data_dir):
    intermediate_files = []

    def spool_and_record_files(spark, docs, data_dir):
        spooled_df = spool(docs, "copy")
        intermediate_files.extend([*docs.inputFiles(), *spooled_df.inputFiles()])
        return spooled_df

    stages = [("a", make_filter_step("doc_id > 1")), ("b", spool_and_record_files)]
    assert collect_sorted_tuples(run_stages(spark, stages, data_dir)) == ROWS[1:]
    assert intermediate_files and not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_files
    )


def test_pipeline_handles_empty_stage_output(spark, data_dir):
    result_df = run_stages(
        spark,
        [("a", make_filter_step("false")), ("b", make_filter_step("true"))],
        data_dir,
    )
    assert (result_df.columns, result_df.count()) == (["doc_id", "text", "path"], 0)


def test_cli_detects_licenses_in_corpus_with_paths(command):
    assert collect_sorted_tuples(command("licenses"), "doc_id", "license") == [
        (1, SPDX),
        (2, SPDX),
        (3, None),
    ]


def test_cli_writes_token_store(command, tmp_path, plain_ids):
    assert command("token_store").count() == len(ROWS)
    assert list(TokenStore.open(str(tmp_path / "files")).get(2)) == [
        *plain_ids("some code"),
        1,
    ]
