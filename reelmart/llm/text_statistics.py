"""Text statistics used by the quality rules."""

import string
from collections import Counter
from itertools import islice
from typing import NamedTuple

import numpy as np

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

_WHITESPACE = b" \t\n\v\f\r"
# Excluding these from a byte count gives the number of code points.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_UPPERCASE = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()


class TextStatistics(NamedTuple):
    """Counts for a single text. Lines are split on line feeds, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_punctuation: int
    n_exclamations: int


def text_statistics(text: bytes) -> TextStatistics:
    """Compute statistics for a UTF-8 text.

    `word_chars` counts code points, `n_dup_lines` counts lines that duplicate an earlier line, and
    `n_repeat_words` counts words in a repeated 5-gram. Capitals and punctuation are ASCII only.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]

    def count_bytes(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_WHITESPACE + _UTF8_CONTINUATION_BYTES),
        n_symbols=count_bytes(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_ngrams(words),
        n_lines=len(lines),
        n_capitals=count_bytes(_UPPERCASE),
        n_punctuation=count_bytes(_PUNCTUATION),
        n_exclamations=text.count(b"!"),
    )


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    ngrams = list(
        map(b" ".join, zip(*(islice(words, n, None) for n in range(WINDOW_WORDS))))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64)
    return int(np.count_nonzero(np.convolve(counts > 1, np.ones(WINDOW_WORDS, bool))))
