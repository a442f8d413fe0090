"""Per-document text statistics for quality filters."""

from __future__ import annotations

import numpy as np

from viewcraft.llm.words import Words, repeated

#: Columns of :func:`feature_matrix`, in order.
FEATURES = (
    "log_words",
    "mean_word_bytes",
    "symbol_share",
    "letter_share",
    "digit_share",
    "upper_share",
    "punctuation_share",
    "newline_share",
    "distinct_word_share",
    "repeated_shingle_share",
    "repeated_line_share",
    "short_word_share",
)


def _byte_mask(characters: bytes) -> np.ndarray:
    mask = np.zeros(256, dtype=bool)
    mask[list(characters)] = True
    return mask


_SYMBOLS = _byte_mask(b"#*$%&|<>")
_DIGITS = _byte_mask(b"0123456789")
_UPPER = _byte_mask(bytes(range(ord("A"), ord("Z") + 1)))
_PUNCTUATION = _byte_mask(b".,;:!?")
_NEWLINE = _byte_mask(b"\n")
_LETTERS = _UPPER | _byte_mask(bytes(range(ord("a"), ord("z") + 1)))
_LETTERS[128:] = True  # bytes of non-ASCII letters
_CONTINUATION = np.zeros(256, dtype=bool)
_CONTINUATION[128:192] = True


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``flags`` between consecutive ``bounds``."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines that hold a word, and those of them that equal
    an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]), kind="stable")
    # A line ends before the next line break or at the end of its text.
    row = np.repeat(np.arange(words.rows), 1 + per_row(words.data == 10, words.offsets))
    end = np.append(start[1:], len(words.data))
    end = np.where(np.append(row[1:] == row[:-1], False), end - 1, words.offsets[row + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, row = start[filled], end[filled], row[filled]
    _, again = repeated(row, words.span_hash(start, end))
    return np.bincount(row, minlength=words.rows), np.bincount(row[again], minlength=words.rows)


def repeated_window_words(words: Words, size: int = 8) -> np.ndarray:
    """For each text, the words inside ``size``-word windows that occur twice
    or more in the text, their first occurrence included."""
    at, hashes = words.windows(size)
    twice, _ = repeated(words.row[at], hashes)
    cover = np.zeros(len(words.hash) + 1, dtype=np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + size, -1)
    return per_row(np.cumsum(cover[:-1]) > 0, words.first)


def rule_counts(words: Words) -> dict[str, np.ndarray]:
    """Counts that the fixed quality rules look at.

    ``word_chars`` counts code points inside words, ``n_symbols`` characters
    of ``#*$%&|<>``, ``n_dup_lines`` repeated lines and ``n_repeat_words`` words
    in repeated 8-word windows.
    """
    characters = ~_CONTINUATION[words.data] & (words.data != 32) & ((words.data < 9) | (words.data > 13))
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_row(characters, words.offsets),
        "n_symbols": per_row(_SYMBOLS[words.data], words.offsets),
        "n_dup_lines": repeated_lines(words)[1],
        "n_repeat_words": repeated_window_words(words),
    }


def feature_matrix(words: Words) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; an empty text gives zeros."""
    size = np.maximum(np.diff(words.offsets), 1)
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    _, again = repeated(words.row, words.hash)
    rows, shingles = words.shingles(5)
    _, shingle_again = repeated(rows, shingles)
    lines, line_again = repeated_lines(words)
    length = words.end - words.start
    share = lambda mask: per_row(mask[words.data], words.offsets) / size
    return np.stack(
        [
            np.log1p(count),
            per_row(length, words.first) / some,
            share(_SYMBOLS),
            share(_LETTERS),
            share(_DIGITS),
            share(_UPPER),
            share(_PUNCTUATION),
            share(_NEWLINE),
            np.where(count > 0, 1 - per_row(again, words.first) / some, 0),
            np.bincount(rows[shingle_again], minlength=words.rows) / some,
            line_again / np.maximum(lines, 1),
            per_row(length <= 3, words.first) / some,
        ],
        axis=1,
    )
