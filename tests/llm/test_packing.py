import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdall.llm import queries
from holdall.llm.packing import HarmonicPacking, pack_documents
from holdall.llm.tokens import ID_TYPE, DocumentEncoder, get_vocabulary_path
from tests.comparing import collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_edge_case_columns,
    corpus,
    make_edge_case_rows,
    get_executed_plan,
    generate_words,
)


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(get_vocabulary_path(queries.VOCABULARY), end_id=2)


@pytest.mark.parametrize("vocabulary", [queries.VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(vocabulary):
    rng = random.Random(2)
    path = get_vocabulary_path(vocabulary)
    random_texts = [
        "".join(rng.choices("aaAÉßµΣσ's.!1\u0301\u00a0 \n\t", k=60)) for _ in range(300)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoder = DocumentEncoder(path, end_id=7)
    (encoded,) = encoder.encode([batch])
    assert encoder.by_word == (vocabulary == queries.VOCABULARY)

    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        list(np.frombuffer(ids, ID_TYPE)) for ids in encoded["ids"].to_pylist()
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300), max_size=80),
    st.builds(
        HarmonicPacking, st.integers(1, 128), st.integers(1, 40), st.integers(0, 128)
    ),
)
def test_packs_each_token_once_with_fixed_piece_count_per_size_class(lengths, rules):
    pieces = [
        p for doc_id, n in enumerate(lengths) for p in rules.cut(doc_id, bytes(4 * n))
    ]
    sequences = list(rules.pack(pieces))

    assert (
        sorted(piece for _, sequence_pieces in sequences for piece in sequence_pieces)
        == pieces
    )
    token_positions = [
        (p.doc_id, p.start + offset) for p in pieces for offset in range(p.length)
    ]
    assert token_positions == [
        (doc_id, offset) for doc_id, n in enumerate(lengths) for offset in range(n)
    ]
    for size_class, sequence_pieces in sequences:
        assert 0 < sum(piece.length for piece in sequence_pieces) <= rules.capacity
        if size_class is not None and size_class < rules.classes:
            assert [rules.capacity // piece.length for piece in sequence_pieces] == [
                size_class
            ] * size_class
            assert all(
                rules.capacity // size_class - p.length <= rules.max_gap
                for p in sequence_pieces
            )


def test_splits_documents_only_as_required_by_max_gap():
    def get_piece_lengths(rules, n_tokens):
        return [piece.length for piece in rules.cut(1, bytes(4 * n_tokens))]

    assert get_piece_lengths(HarmonicPacking(), 4070) == [4070]
    assert get_piece_lengths(HarmonicPacking(), 3000) == [2048, 819, 133]
    assert get_piece_lengths(HarmonicPacking(max_gap=4096), 7096) == [4096, 3000]


def test_preserves_token_ids_of_edge_case_and_long_documents(spark, encoder, plain_ids):
    rng = random.Random(3)
    texts = [
        " ".join(generate_words(rng, n))
        for n in [30_000, *rng.choices(range(900), k=80)]
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    sequences = collect_records(
        pack_documents(add_edge_case_columns(corpus(spark, rows)), encoder)
    )

    actual_tokens = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence["ids"], ID_TYPE).tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            piece_tokens = enumerate(ids[piece["offset"] : offset], piece["start"])
            actual_tokens.update(
                (piece["doc_id"], piece["doc_tokens"], *token) for token in piece_tokens
            )
        assert offset == len(ids) <= 4096
    documents = [(doc_id, [*plain_ids(text), 2]) for doc_id, text in rows]
    expected_tokens = [
        (doc_id, len(ids), *token)
        for doc_id, ids in documents
        for token in enumerate(ids)
    ]
    assert actual_tokens == Counter(expected_tokens)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)


def test_packing_is_independent_of_row_order_within_partition(spark, encoder):
    rng = random.Random(4)
    docs_df = corpus(
        spark, [(n, " ".join(generate_words(rng, 200))) for n in range(60)]
    )
    reversed_df = docs_df.mapInArrow(
        lambda batches: (batch[::-1] for batch in batches), docs_df.schema
    )
    assert collect_records(pack_documents(docs_df, encoder)) == collect_records(
        pack_documents(reversed_df, encoder)
    )
    assert pack_documents(corpus(spark, []), encoder).isEmpty()


def test_packs_sample_with_low_padding(spark, sample_dir, corpus_sql, plain_ids):
    rows = collect_records(corpus_sql("SELECT doc_id, text FROM documents"))
    tokens_by_doc = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 2], ID_TYPE) for row in rows
    }
    packed_df = queries.packed_pieces(spark, sample_dir)
    sequence_lengths = defaultdict(int)
    for piece in collect_records(packed_df):
        piece_tokens = tokens_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(piece_tokens)
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(sequence_lengths.values())
        > 0.98 * 4096 * len(sequence_lengths)
    )
    assert "Exchange" not in get_executed_plan(packed_df)
