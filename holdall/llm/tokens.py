"""Encode texts as token ids using a `tokenizers` vocabulary file.

Token ids are serialized as binary values of concatenated little-endian unsigned 32-bit integers.
"""

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdall.llm.words import Words, slice_batches

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 700_000
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([!#$%&*,.:;?]*)")
_PROBE_TEXT = (
    f" It's  a\ttest,\r\n\n12 (Été)\x0b.\x0c's 中文 {_LATIN_LETTERS} end!#$%&*,.:;? "
)


def get_vocabulary_path(name: str) -> str:
    """Return a vocabulary's path in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes a text without special tokens and appends `end_id`.

    The vocabulary file is read once on the driver and serialized with the tasks. If the tokenizer
    drops whitespace, a text's token ids are the concatenation of its words' ids. Each task then
    encodes each distinct word once, which is several times faster. A probe text checks that this
    matches the tokenizer's own output; if not, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = _pack_ids([end_id])
        tokenizer = self._load()
        self.max_id: int = max(end_id, *tokenizer.get_vocab().values())
        probe = _PROBE_TEXT + " ".join(
            map(str, tokenizer.get_added_tokens_decoder().values())
        )
        encoded_by_word = _WordIdCache(tokenizer).encode(pa.array([probe]))
        self.by_word: bool = encoded_by_word == [_encode(tokenizer, probe)]

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode batches of `doc_id` and `text` into batches of `doc_id` and `ids`, in order."""
        tokenizer = self._load()
        word_cache = _WordIdCache(tokenizer)
        for batch in slice_batches(batches):
            if self.by_word:
                encoded = word_cache.encode(batch["text"])
            else:
                encoded = [
                    _encode(tokenizer, text or "") for text in batch["text"].to_pylist()
                ]
            terminated_ids = pa.array([ids + self._end for ids in encoded], pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})

    def _load(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordIdCache:
    """Caches token ids per word in Arrow arrays, which use a quarter of the memory of a dict.

    Normalization and pre-tokenization dominate tokenizer time. A run of Latin letters needs no
    splitting, so both steps are applied via a per-character lookup before calling the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {ord(letter): self._spelt(letter) for letter in _LATIN_LETTERS}
        self._mark_ids = lru_cache(maxsize=1000)(partial(_encode, tokenizer))
        self._forget()

    def encode(self, texts: pa.Array) -> list[bytes]:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        words = Words(texts)
        # Build the hash table on the small batch vocabulary and probe it with the larger cache.
        vocab_indices = pc.index_in(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._word_ids(word) for word in new_words.to_numpy(zero_copy_only=False)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, pa.binary())])
        ids = self._ids.take(cache_indices).take(words.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _word_ids(self, word: str) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return _encode(self._tokenizer, word)
        tokens = self._model.tokenize(match[1].translate(self._spelling))
        return _pack_ids([token.id for token in tokens]) + self._mark_ids(match[2])

    def _spelt(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    )
