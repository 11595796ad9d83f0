"""Test that operator output is unchanged when tasks fail late in their first attempt and retry."""

import random

import pytest
from pyspark import TaskContext

from holdall.llm.jaccard_join import near_duplicate_groups
from holdall.llm.packing import HarmonicPacking, pack_documents
from holdall.llm.queries import VOCABULARY
from holdall.llm.sharding import write_shards
from holdall.llm.token_store import write_token_store
from holdall.llm.tokens import DocumentEncoder, get_vocabulary_path
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import corpus, replace_random_words, generate_words


@pytest.fixture
def dying(tmp_path_factory):
    """Yield a batch pass-through that then fails each first attempt. Teardown asserts a task failed."""
    marker_dir = tmp_path_factory.mktemp("deaths")

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise OSError("This failure is made up for the test.")

    yield fail_first_attempt
    assert any(marker_dir.iterdir())


@pytest.fixture
def encoders(dying):
    class FailingEncoder(DocumentEncoder):
        def encode(self, batches):
            return dying(super().encode(batches))

    return [
        encoder_cls(get_vocabulary_path(VOCABULARY), 1)
        for encoder_cls in (DocumentEncoder, FailingEncoder)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    originals = [generate_words(rng, rng.randint(1, 200)) for _ in range(30)]
    return corpus(
        spark,
        enumerate(
            " ".join(replace_random_words(rng, words, 1)) for words in originals * 3
        ),
    )


def test_token_store_is_identical_with_no_temp_files_after_retry(
    docs, encoders, tmp_path
):
    stores = []
    for store_dir, encoder in zip(
        (tmp_path / "calm", tmp_path / "disturbed"), encoders
    ):
        write_token_store(docs, encoder, str(store_dir), shard_text_bytes=20_000)
        stores.append({file.name: file.read_bytes() for file in store_dir.iterdir()})
    assert stores[0] == stores[1]


def test_packed_sequences_are_identical_after_retry(docs, encoders):
    baseline_df, retried_df = (
        pack_documents(docs, encoder, HarmonicPacking(512)) for encoder in encoders
    )
    assert retried_df.collect() == baseline_df.collect()


def test_shard_rows_and_slots_are_identical_after_retry(docs, dying, tmp_path):
    retried_df = write_shards(
        docs.mapInArrow(dying, docs.schema), str(tmp_path / "disturbed"), 4
    )
    assert collect_sorted_tuples(retried_df) == collect_sorted_tuples(
        write_shards(docs, str(tmp_path / "calm"), 4)
    )


def test_near_duplicate_groups_are_identical_after_retry(docs, dying):
    retried_df = near_duplicate_groups(docs.mapInArrow(dying, docs.schema))
    assert collect_sorted_tuples(retried_df) == collect_sorted_tuples(
        near_duplicate_groups(docs)
    )
