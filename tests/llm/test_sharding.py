import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdall.llm import queries
from holdall.llm.sharding import shuffle_into_shards, write_shards
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import add_edge_case_columns, corpus, make_edge_case_rows

NUMBERED_DOCS = [(doc_id, f"text {doc_id}") for doc_id in range(4000)]


def assert_shards_balanced_and_contiguous(sharded_df, n_shards: int) -> None:
    shard_slots = collect_sorted_tuples(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert np.ptp([shard_sizes[shard] for shard in range(n_shards)]) <= 1


def get_doc_ids_in_shard_order(sharded_df) -> list[int]:
    return [
        doc_id
        for *_, doc_id in collect_sorted_tuples(sharded_df, "shard", "slot", "doc_id")
    ]


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_preserves_all_columns_of_edge_case_rows(spark, tmp_path, shards):
    docs = add_edge_case_columns(
        corpus(spark, [*make_edge_case_rows(), (1, "long " * 500_000)])
    )
    name_collision_df = docs.withColumn("slot", docs.text)
    written_df = write_shards(
        name_collision_df, str(tmp_path / "shards"), shards, bucket_bytes=1 << 20
    )
    assert collect_sorted_tuples(written_df, *docs.columns) == collect_sorted_tuples(
        docs
    )
    assert_shards_balanced_and_contiguous(written_df, shards)


def test_shuffle_order_is_uniform_and_depends_only_on_seed(spark):
    docs = corpus(spark, NUMBERED_DOCS)
    baseline_ids, repartitioned_ids, reseeded_ids = (
        get_doc_ids_in_shard_order(
            shuffle_into_shards(df, 7, seed, bucket_bytes=40_000)
        )
        for df, seed in [(docs, -1), (docs.repartition(11), -1), (docs, 2)]
    )
    assert baseline_ids == repartitioned_ids != reseeded_ids
    assert abs(np.corrcoef(baseline_ids, range(4000))[0, 1]) < 0.06
    assert abs(np.mean(np.diff(baseline_ids) > 0) - 0.5) < 0.02


def test_reading_files_by_bucket_number_preserves_shard_order(spark, tmp_path):
    output_dir = tmp_path / "shards"
    written_df = write_shards(
        corpus(spark, NUMBERED_DOCS), str(output_dir), 3, bucket_bytes=40_000
    )
    bucket_dirs = sorted(
        output_dir.glob("shard=1/bucket=*"),
        key=lambda path: int(path.name.split("=")[1]),
    )
    doc_ids = [
        doc_id
        for bucket_dir in bucket_dirs
        for doc_id in pq.read_table(bucket_dir)["doc_id"].to_pylist()
    ]
    assert len(bucket_dirs) > 2
    assert doc_ids == get_doc_ids_in_shard_order(written_df.filter("shard = 1"))


def test_duplicate_and_null_ids_do_not_skew_buckets(spark):
    docs = corpus(
        spark, [*NUMBERED_DOCS[:1000], *[(7, "copy")] * 1000, *[(None, "no id")] * 1000]
    )
    sharded_df = shuffle_into_shards(docs, 5, bucket_bytes=11_000)
    assert max(Counter(collect_sorted_tuples(sharded_df, "bucket")).values()) < 160
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == collect_sorted_tuples(
        docs
    )
    assert_shards_balanced_and_contiguous(sharded_df, 5)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(corpus(spark, []), str(tmp_path / "shards"), 3).isEmpty()


def test_sample_is_distributed_across_forty_shards(spark, sample_dir, corpus_sql):
    sharded_df = queries.shuffled_shards(spark, sample_dir)
    texts = collect_sorted_tuples(
        corpus_sql("SELECT doc_id, encode(text) AS text FROM documents")
    )
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert collect_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert_shards_balanced_and_contiguous(sharded_df, 40)
