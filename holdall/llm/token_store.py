"""Store a tokenized corpus as raw token id files, with constant-time lookup by document id.

    tokens-000000.bin   concatenated little-endian token ids, with documents sorted by `doc_id`;
                        concatenating the shards in numeric order gives the full corpus
    index-000000.bin    one index partition: its key count, the pilots of a minimal perfect hash,
                        and one `INDEX_ENTRY_DTYPE` record per key
    manifest.json       the token id dtype and counts; written last to mark the store as complete

Tasks write through Arrow file systems, so the folder must be on storage shared by all executors.
Each file is renamed into place only once fully written, and every attempt writes identical bytes.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.llm.arrays import salted_hash, sizes_to_offsets, scale
from holdall.llm.corpus import compute_partition_offsets, spool, text_bytes
from holdall.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    hash_to_buckets,
    find_pilots,
    hash_to_slots,
)
from holdall.llm.tokens import ID_TYPE, DocumentEncoder
from holdall.operators.keyed import skew_safe_join
from holdall.sources.folders import Folder, temporary_scratch

HEADER_DTYPE = np.dtype("<i8")
# `offset` is the document's token offset within its shard; `start` is its offset in the corpus.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
    ]
)

_MANIFEST = "manifest.json"
_PART_SALT, _FINGERPRINT_SALT = 2 << 40, 3 << 40
_TOKENS_PER_READ = 2 << 20


@dataclass(frozen=True)
class TokenStore:
    """A completed token store. `get` needs no Spark session; `lookup` fetches documents in bulk."""

    folder: str
    id_type: str
    index_parts: int
    n_documents: int
    n_tokens: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store at `folder`, which must be a URI or an absolute path."""
        with _open_input(folder, _MANIFEST) as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes four reads at any store size."""
        entries = self._find(pa.table({"doc_id": pa.array([doc_id], pa.int64())}))
        if not len(entries):
            return None
        return np.frombuffer(self._read(entries)["ids"][0].as_py(), ID_TYPE)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` per distinct stored `doc_id` in `keys`.

        Keys are grouped by index partition, then by shard offset range. Tokens are never shuffled.
        """
        doc_ids = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        entries = self._by_part(doc_ids).applyInArrow(
            lambda partition: self._find(partition),
            "doc_id long, start long, offset long, shard int, n_tokens int",
        )
        read_ranges = entries.withColumn(
            "stretch", F.floor(F.col("offset") / _TOKENS_PER_READ)
        )
        return read_ranges.groupBy("shard", "stretch").applyInArrow(
            lambda range_entries: self._read(range_entries),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _parts_of(self, keys: np.ndarray) -> np.ndarray:
        return scale(salted_hash(keys, _PART_SALT), self.index_parts)

    def _by_part(self, df: DataFrame):
        @F.arrow_udf("long")
        def assign_partition(keys: pa.Array) -> pa.Array:
            return pa.array(self._parts_of(keys.to_numpy()))

        return df.withColumn("part", assign_partition("doc_id")).groupBy("part")

    def _index_name(self, keys: np.ndarray) -> str:
        return f"index-{self._parts_of(keys[:1])[0]:06d}.bin"

    def _write_index(self, doc_offsets: pa.Table) -> pa.Table:
        keys = doc_offsets["doc_id"].to_numpy()
        pilots = find_pilots(keys)
        slots = hash_to_slots(keys, pilots[hash_to_buckets(keys, len(keys))], len(keys))
        entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        entries["fingerprint"][slots] = salted_hash(keys, _FINGERPRINT_SALT)
        for field in INDEX_ENTRY_DTYPE.names[1:]:
            entries[field][slots] = doc_offsets[field].to_numpy()
        with _open_atomic_output(self.folder, self._index_name(keys)) as file:
            for section in (np.array([len(keys)], HEADER_DTYPE), pilots, entries):
                file.write(section.tobytes())
        return pa.table({"n_keys": [len(keys)]})

    def _find(self, doc_ids: pa.Table) -> pa.Table:
        """Look up the entries for keys in one index partition. Key fingerprints never collide."""
        keys = doc_ids["doc_id"].to_numpy()
        entries, is_stored = np.zeros(len(keys), INDEX_ENTRY_DTYPE), np.zeros(
            len(keys), bool
        )
        if _exists(self.folder, self._index_name(keys)):
            with _open_input(self.folder, self._index_name(keys)) as file:
                n_keys = int(
                    np.frombuffer(file.read(HEADER_DTYPE.itemsize), HEADER_DTYPE)[0]
                )
                pilots = _read_records(
                    file,
                    HEADER_DTYPE.itemsize,
                    PILOT_TYPE,
                    hash_to_buckets(keys, n_keys),
                )
                table_offset = (
                    HEADER_DTYPE.itemsize + bucket_count(n_keys) * PILOT_TYPE.itemsize
                )
                entries = _read_records(
                    file,
                    table_offset,
                    INDEX_ENTRY_DTYPE,
                    hash_to_slots(keys, pilots, n_keys),
                )
            is_stored = entries["fingerprint"] == salted_hash(keys, _FINGERPRINT_SALT)
        fields = {
            field: entries[field][is_stored] for field in INDEX_ENTRY_DTYPE.names[1:]
        }
        return pa.table({"doc_id": keys[is_stored], **fields})

    def _read(self, entries: pa.Table) -> pa.Table:
        """Fetch the documents for index entries from one shard in a single range read."""
        itemsize = np.dtype(self.id_type).itemsize
        offsets = entries["offset"].to_numpy()
        min_offset = offsets.min()
        ends = offsets + entries["n_tokens"].to_numpy()
        with _open_input(self.folder, _shard_name(entries["shard"][0].as_py())) as file:
            raw = file.read_at(
                (ends.max() - min_offset) * itemsize, min_offset * itemsize
            )
        ids = np.frombuffer(raw, self.id_type, count=ends.max() - min_offset).astype(
            ID_TYPE
        )
        documents = [
            ids[start:end].tobytes()
            for start, end in zip(offsets - min_offset, ends - min_offset)
        ]
        token_cols = {"n_tokens": ends - offsets, "ids": documents}
        return pa.table(
            {"doc_id": entries["doc_id"], "start": entries["start"], **token_cols}
        )


def write_token_store(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    shard_text_bytes: int = 32 << 20,
    keys_per_part: int = 100_000,
) -> TokenStore:
    """Tokenize `docs` into a new store, using 16-bit token ids if the vocabulary allows it.

    Texts are shuffled once, into `doc_id` range partitions of about `shard_text_bytes` each. A null
    or empty text is encoded as just the end token. Rows with a null `doc_id` cannot be looked up
    and are dropped; duplicate ids keep the maximum text. Other columns are ignored, and empty input
    produces an empty store. Raises FileExistsError if `folder` is not empty.
    """
    target = Folder(docs.sparkSession, folder)
    if target.find("*"):
        raise FileExistsError(f"{folder} is not empty.")
    target.create()
    id_type = "<u2" if encoder.max_id < 1 << 16 else ID_TYPE.str
    with temporary_scratch():
        texts = _deduplicate_by_doc_id(docs)
        n_bytes = (
            texts.agg(F.sum(text_bytes() + INDEX_ENTRY_DTYPE.itemsize)).first()[0] or 1
        )
        partitioned = texts.repartitionByRange(
            math.ceil(n_bytes / shard_text_bytes), "doc_id"
        )
        write_results = partitioned.sortWithinPartitions("doc_id").mapInArrow(
            partial(_write_shard, encoder, target.path, id_type),
            "doc_id long, shard long, offset long, n_tokens long",
        )
        doc_offsets = spool(write_results, "token_offsets")
        n_documents, n_tokens = doc_offsets.agg(
            F.count("*"), F.zeroifnull(F.sum("n_tokens"))
        ).first()
        n_index_parts = max(math.ceil(n_documents / keys_per_part), 1)
        store = TokenStore(target.path, id_type, n_index_parts, n_documents, n_tokens)
        entries = skew_safe_join(
            doc_offsets,
            compute_partition_offsets(doc_offsets, "shard", F.col("n_tokens")),
            "shard",
        )
        grouped = store._by_part(
            entries.withColumn("start", F.col("part_start") + F.col("offset"))
        )
        key_counts = grouped.applyInArrow(
            lambda partition: store._write_index(partition), "n_keys long"
        )
        if key_counts.agg(F.zeroifnull(F.sum("n_keys"))).first()[0] != n_documents:
            raise RuntimeError("The index does not cover every stored document.")
    with _open_atomic_output(target.path, _MANIFEST) as file:
        file.write(
            json.dumps(
                {k: v for k, v in asdict(store).items() if k != "folder"}
            ).encode()
        )
    return store


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the maximum text per id, aggregating only duplicates to avoid shuffling other rows."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    duplicate_ids = spool(
        texts.groupBy("doc_id").count().filter("count > 1"), "repeated_ids"
    )
    deduplicated = (
        texts.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    return texts.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)


def _write_shard(
    encoder: DocumentEncoder,
    folder: str,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoded = encoder.encode(batches)
    if (first_batch := next(encoded, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _open_atomic_output(folder, _shard_name(shard)) as file:
        for batch in chain([first_batch], encoded):
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), ID_TYPE)
            file.write(ids.astype(id_type).tobytes())
            offsets = sizes_to_offsets(
                pc.binary_length(batch["ids"]).to_numpy() // ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            tokens_written += len(ids)


def _shard_name(shard: int) -> str:
    return f"tokens-{shard:06d}.bin"


def _read_records(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Fetch the records at `indices` from an array at byte `base_offset` in a single range read."""
    min_index = indices.min()
    count = np.ptp(indices) + 1
    raw = file.read_at(count * dtype.itemsize, base_offset + min_index * dtype.itemsize)
    return np.frombuffer(raw, dtype, count)[indices - min_index]


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(
        _as_uri(f"{folder.rstrip('/')}/{name}").replace("s3a://", "s3://")
    )


def _as_uri(path: str) -> str:
    return quote(f"file://{path}" if path.startswith("/") else path, safe="/:@")


def _exists(folder: str, name: str) -> bool:
    fs, path = _resolve_path(folder, name)
    return fs.get_file_info(path).type == FileType.File


def _open_input(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_path(folder, name)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    fs, temp_path = _resolve_path(folder, f".{name}.{uuid.uuid4().hex}")
    try:
        with fs.open_output_stream(temp_path) as file:
            yield file
        fs.move(temp_path, _resolve_path(folder, name)[1])
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
