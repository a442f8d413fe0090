"""Token ids of texts, from a ``tokenizers`` file.

Byte-level tokenizers cut a text before each space that stands directly before
a word, whatever lies around it.  So a word with the space before it always
gets the same ids: each distinct word of a batch is encoded once, and a worker
process keeps the ids of words it has met.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "byte_bpe_50k.json"
#: A worker forgets its words once it has this many.
CACHED_WORDS = 300_000
#: Texts are encoded this many bytes at a time, or one longer text.
PIECE_BYTES = 1 << 22


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file, which jobs send to their workers.

    ``path`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text(encoding="utf-8")


class TokenIds:
    """Encodes texts as the tokenizer does, special tokens inside texts included."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        size = self.tokenizer.get_vocab_size()
        self.starts_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A space before another white-space character or at the end of a text
        # isn't a place to cut at, and special tokens may hold any character.
        self.uncut = "|".join([r" (?:[\s\p{Z}\x0b\x1c-\x1f\x85]|\z)", *special])
        # Words met after a space; word i has the ids from begin[i] to begin[i + 1].
        self.words = pa.array([], pa.large_string())
        self.ids, self.begin = np.empty(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the known ones; new ones are encoded first."""
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(place))
        if len(self.words) + len(new) > CACHED_WORDS and len(new) < len(words):
            self.words, self.ids, self.begin = self.words[:0], self.ids[:0], self.begin[:1]
            return self._places(words)
        ids, begin = [self.ids], [self.begin]
        for first in range(0, len(new), 1000):
            some = new.slice(first, 1000)
            joined = pc.binary_join(pa.ListArray.from_arrays([0, len(some)], some), pa.scalar(" ", pa.large_string()))[0].as_py()
            own = self._encode([" " + joined])[0]
            begin.append(begin[-1][-1] + np.append(np.flatnonzero(self.starts_word[own])[1:], len(own)))
            ids.append(own)
        place = place.to_numpy(zero_copy_only=False).copy()
        place[np.isnan(place)] = np.arange(len(self.words), len(self.words) + len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids, self.begin = np.concatenate(ids), np.concatenate(begin)
        return place.astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids begin."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, self.uncut)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        count = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        first = np.cumsum(count) - count
        words = split.flatten()
        heads = self._encode(pc.if_else(whole, texts, words.take(pa.array(first))).to_pylist())

        # Only first words can be empty, and those have ids of their own.
        coded = words.dictionary_encode()
        filled = pc.not_equal(coded.dictionary, "")
        place = np.zeros(len(filled), dtype=np.int64)
        place[filled.to_numpy(zero_copy_only=False)] = self._places(coded.dictionary.filter(filled))
        item = place[coded.indices.to_numpy()]
        item[first] = len(self.words) + np.arange(len(texts))
        size = np.concatenate([np.diff(self.begin), [len(x) for x in heads]]).astype(np.int64)
        begin = (np.cumsum(size) - size)[item]
        length = size[item]
        end = np.cumsum(length)
        ids = np.concatenate([self.ids, *heads])[np.repeat(begin - end + length, length) + np.arange(length.sum())]
        return ids, np.append((end - length)[first], len(ids))


@lru_cache(maxsize=2)
def token_ids(content: str) -> TokenIds:
    """The encoder of a worker process for a tokenizer file's content."""
    return TokenIds(content)


def _parts(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Split a column of texts into rows (first, end) of ``limit`` bytes or one longer text."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.append(0, np.cumsum(size, dtype=np.int64))
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(total, total[first] + limit, side="right")) - 1)
        yield first, end
        first = end


def return_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def encoded_pieces(texts: pa.Array, content: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Encode a column of texts as (first row, end row, ids, id offsets).

    Null texts count as empty.
    """
    encoder = token_ids(content)
    for first, end in _parts(texts, PIECE_BYTES):
        ids, bounds = encoder.encode(texts.slice(first, end - first))
        # Freed memory would stay with the worker, which adds up beside the executor's heap.
        return_memory()
        yield first, end, ids, bounds
