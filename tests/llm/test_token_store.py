import random
import zlib
from itertools import accumulate

import numpy as np
import pytest

from holdall.llm import queries
from holdall.llm.perfect_hash import hash_to_buckets, find_pilots, hash_to_slots
from holdall.llm.token_store import TokenStore, write_token_store
from holdall.llm.tokens import ID_TYPE, DocumentEncoder, get_vocabulary_path
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    add_edge_case_columns,
    corpus,
    make_edge_case_rows,
    generate_words,
)


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(get_vocabulary_path(queries.VOCABULARY), end_id=1)


@pytest.fixture(scope="module")
def stored(spark, encoder, plain_ids, tmp_path_factory):
    """Return the path of a store with several shards and index parts, and its expected token IDs in order."""
    rng = random.Random(5)
    store_dir = tmp_path_factory.mktemp("store") / "with space"
    keys = [-(2**63), -7, 2**63 - 1, *range(0, 600, 3)]
    rows = [
        (key, " ".join(generate_words(rng, 20_000 if key == 9 else 30))) for key in keys
    ] + make_edge_case_rows()
    docs = add_edge_case_columns(corpus(spark, rows))
    write_token_store(
        docs, encoder, str(store_dir), shard_text_bytes=30_000, keys_per_part=20
    )
    texts = dict(sorted((key, text or "") for key, text in rows if key is not None))
    return store_dir, {key: [*plain_ids(text), 1] for key, text in texts.items()}


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    random_keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, n_keys)
    for keys in (np.arange(n_keys), random_keys):
        slots = hash_to_slots(
            keys, find_pilots(keys)[hash_to_buckets(keys, n_keys)], n_keys
        )
        assert sorted(slots) == list(range(n_keys))


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([4, 4]))


def test_shards_contain_raw_token_ids_in_document_order(stored):
    store_dir, expected = stored
    shards = sorted(store_dir.glob("tokens-*.bin"))
    assert len(shards) > 2 < len(list(store_dir.glob("index-*.bin")))
    written_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert written_ids.tolist() == [
        token for token_ids in expected.values() for token in token_ids
    ]


def test_get_returns_tokens_for_stored_keys_and_none_for_missing_keys(stored):
    store_dir, expected = stored
    store = TokenStore.open(str(store_dir))
    assert {key: store.get(key).tolist() for key in expected} == expected
    assert all(store.get(key) is None for key in range(1, 600, 3))
    assert store.n_documents == len(expected)


def test_lookup_returns_one_row_per_stored_key(spark, stored):
    store_dir, expected = stored
    keys_df = corpus(spark, [(key, None) for key in [*expected, 3, 4, None]])
    offsets = accumulate(map(len, expected.values()), initial=0)
    assert collect_sorted_tuples(TokenStore.open(str(store_dir)).lookup(keys_df)) == [
        (key, offset, len(token_ids), np.array(token_ids, ID_TYPE).tobytes())
        for (key, token_ids), offset in zip(expected.items(), offsets)
    ]


def test_write_supports_wide_ids_and_empty_corpus_but_rejects_existing_store(
    spark, encoder, tmp_path
):
    docs = corpus(spark, [(1, None)])
    wide_encoder = DocumentEncoder(
        get_vocabulary_path(queries.VOCABULARY), end_id=70_000
    )
    assert write_token_store(docs, wide_encoder, str(tmp_path / "wide")).get(
        1
    ).tolist() == [70_000]

    empty_store = write_token_store(corpus(spark, []), encoder, str(tmp_path / "empty"))
    assert empty_store.get(1) is None
    assert empty_store.lookup(docs).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(docs, encoder, str(tmp_path / "empty"))


def test_sample_round_trips_through_token_store(
    spark, sample_dir, corpus_sql, plain_ids
):
    texts = collect_sorted_tuples(corpus_sql("SELECT doc_id, text FROM documents"))
    token_ids = {
        doc_id: np.array([*plain_ids(text), 1], ID_TYPE) for doc_id, text in texts
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(token_ids[doc_id]), zlib.crc32(token_ids[doc_id]))
        for doc_id, offset in zip(token_ids, offsets)
    ]
    assert collect_sorted_tuples(queries.stored_tokens(spark, sample_dir)) == expected
