"""Token ids for many texts at once, from a `tokenizers` definition."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tastelink.llm.words import WHITE_SPACE, Words, string_hashes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
REMEMBERED_BYTES = 2**26
HASH_SLOTS = 2**22
WORDS_PER_CALL = 512
# Stands between words that are encoded in one call.
DIVIDER = "\x01"


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a file; by default `DEFAULT_TOKENIZER` in the folder `TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


class Encoder:
    """Encodes texts exactly as the tokenizer does, without special tokens around them.

    A tokenizer that drops white space gives each word the same ids wherever it stands, so words
    are encoded once and remembered, up to `REMEMBERED_BYTES`. Any other is given whole texts.
    """

    def __init__(self, definition: str) -> None:
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids(DIVIDER)
        self._by_word = len(self._divider) == 1 and all(
            self._ids(f"{space}ab{space}c.") == self._ids("ab") + self._ids("c.")
            for space in WHITE_SPACE
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has. Null counts as empty."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        words = Words(texts)
        distinct, codes = words.vocabulary
        places = self._recall(distinct)
        per_word = self._word_ids.take(places[codes])
        counts = words.totals(pc.binary_length(per_word)) // 4
        return np.frombuffer(per_word.buffers()[2], np.uint32, counts.sum()), counts

    def _forget(self) -> None:
        self._places = np.zeros(HASH_SLOTS, np.int32)
        self._words, self._word_ids = _ByteStringBuffer(), _ByteStringBuffer()

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Where distinct words are shelved. A hash only tells where to look."""
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        slots = string_hashes(words) % np.uint64(HASH_SLOTS)
        places = self._places[slots]
        is_new = pc.not_equal(self._words.take(places), words).to_numpy(
            zero_copy_only=False
        )
        places[is_new] = len(self._words) + np.arange(is_new.sum())
        new = words.filter(is_new)
        spelled = new.to_numpy(zero_copy_only=False)
        self._words.extend("".join(spelled).encode(), pc.binary_length(new).to_numpy())
        for ids, lengths in map(self._encode_words, batched(spelled, WORDS_PER_CALL)):
            self._word_ids.extend(ids.tobytes(), 4 * lengths)
        self._places[slots] = places
        return places

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self._ids(f" {DIVIDER} ".join([*words, ""])), np.uint32)
        ends = np.flatnonzero(ids == self._divider[0])
        if len(ends) != len(words):
            return self._encode_each(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts]
        lengths = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class _ByteStringBuffer:
    """Byte strings in one buffer that grows in place. The first of them is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + 8 * len(self)

    def extend(self, data: bytes, lengths: np.ndarray) -> None:
        self._offsets.frombytes(
            (len(self._data) + lengths.cumsum(dtype=np.int64)).tobytes()
        )
        self._data += data

    def take(self, places: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(places)
