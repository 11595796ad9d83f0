"""Pack documents into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece in size class k is longer than 1/(k+1) of a sequence and at most 1/k. Any k such pieces fit
together, so a sequence is full at a fixed piece count. No search or shuffle is needed: each task
packs its documents as it tokenizes them, keeping one open sequence per size class.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdall.llm.tokens import ID_TYPE, DocumentEncoder

_PLACEMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "pieces": pa.list_(_PLACEMENT_TYPE),
        "ids": pa.binary(),
    }
)
_TOKENS_PER_BATCH = 1 << 18


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacking:
    """Rules for packing documents into sequences of at most `capacity` tokens.

    Pieces of at most 1/`classes` of a sequence form the last size class, which is packed next-fit.
    A piece that would leave more than `max_gap` tokens of its slot unused is split to exactly fill
    a slot of the next class, and the remainder is handled the same way. With `max_gap=capacity`,
    only documents longer than `capacity` are split.
    """

    capacity: int = 4096
    classes: int = 32
    max_gap: int = 32

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1 or self.max_gap < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_gap not negative."
            )

    def size_class(self, length: int) -> int:
        return min(self.capacity // length, self.classes)

    def cut(self, doc_id: int | None, ids: bytes) -> Iterator[Piece]:
        start = 0
        doc_tokens = len(ids) // ID_TYPE.itemsize
        while start < doc_tokens:
            length = min(doc_tokens - start, self.capacity)
            size_class = self.size_class(length)
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.max_gap
            ):
                length = self.capacity // (size_class + 1)
            token_ids = ids[
                start * ID_TYPE.itemsize : (start + length) * ID_TYPE.itemsize
            ]
            yield Piece(doc_id, start, length, doc_tokens, token_ids)
            start += length

    def pack(self, pieces: Iterable[Piece]) -> Iterator[tuple[int | None, list[Piece]]]:
        """Yield (size class, pieces) per sequence. Leftover pieces are repacked with class None."""
        open_bins: dict[int, list[Piece]] = {}
        last_class_tokens = 0
        for piece in pieces:
            size_class = self.size_class(piece.length)
            if size_class == self.classes:
                last_class_tokens += piece.length
                if last_class_tokens > self.capacity:
                    yield size_class, open_bins.pop(size_class)
                    last_class_tokens = piece.length
            open_bins.setdefault(size_class, []).append(piece)
            if len(open_bins[size_class]) == size_class < self.classes:
                yield size_class, open_bins.pop(size_class)
        for merged in self._first_fit(
            piece for pending in open_bins.values() for piece in pending
        ):
            yield None, merged

    def _first_fit(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        remaining = sorted(pieces, key=lambda piece: -piece.length)
        while remaining:
            free_capacity = self.capacity
            packed = []
            deferred = []
            for piece in remaining:
                if piece.length <= free_capacity:
                    packed.append(piece)
                    free_capacity -= piece.length
                else:
                    deferred.append(piece)
            yield packed
            remaining = deferred


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    rules: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Tokenize and pack `docs` into one row per training sequence, without a shuffle.

    - `sequence_id`: unique, but not consecutive across input partitions.
    - `size_class`: the pieces' size class, or null for the few mixed sequences ending a partition.
    - `pieces`: each piece's `doc_id`, its `start` and `length` within the document's `doc_tokens`
      tokens, and its `offset` in the sequence.
    - `ids`: the concatenated token ids, without padding.

    Each input row is a document, even if its id is null or duplicated. Null or empty text encodes
    to just the end token. Other columns are ignored, and empty input produces no sequences. Each
    partition is sorted first so that task retries produce the same sequences.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            row for batch in encoder.encode(batches) for row in batch.to_pylist()
        )
        sequences = rules.pack(piece for row in documents for piece in rules.cut(**row))
        indexed_sequences = enumerate(sequences, TaskContext.get().partitionId() << 32)
        for chunk in batched(
            indexed_sequences, max(_TOKENS_PER_BATCH // rules.capacity, 1)
        ):
            rows = [
                _sequence_row(sequence_id, *sequence) for sequence_id, sequence in chunk
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def _sequence_row(
    sequence_id: int, size_class: int | None, pieces: list[Piece]
) -> dict:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
        "ids": b"".join(piece.ids for piece in pieces),
    }
