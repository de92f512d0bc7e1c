"""Simple-8b encoding of unsigned integers (Anh and Moffat, "Index compression using 64-bit words").

The top four bits of each word select the count and bit width of the values packed into the other
60 bits, with the first value in the lowest bits. A value that is too large is escaped: its word
holds `ESCAPE`, and the value is stored in a separate array. Each block of `BLOCK_SIZE` values
starts a new word, so blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

PAYLOAD_BITS = 60
ESCAPE = (1 << PAYLOAD_BITS) - 1
BLOCK_SIZE = 1024
WORD_DTYPE = np.dtype("<u8")


class Coded(NamedTuple):
    """Packed words, escaped values, and per-block offsets into both, with the end offsets last."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the offset pair count, the 32-bit offsets, the words and the escapes."""
        parts = (
            np.array([len(self.offsets)], WORD_DTYPE),
            self.offsets,
            self.words,
            self.escapes,
        )
        return b"".join(part.tobytes() for part in parts)

    @classmethod
    def read(cls, buffer: np.ndarray) -> tuple["Coded", np.ndarray]:
        """Parse `to_bytes` output from the start of a uint64 array; return it and the remainder."""
        offsets, remaining = np.split(buffer[1:], [int(buffer[0])])
        offsets = offsets.view("<u4").reshape(-1, 2)
        words, escapes, remaining = np.split(
            remaining, np.cumsum(offsets[-1], dtype=np.int64)
        )
        return cls(words, escapes, offsets), remaining


def encode(values: np.ndarray) -> Coded:
    """Encode unsigned integers, greedily packing as many as fit into each word."""
    values = values.astype(WORD_DTYPE)
    escape_indices = np.flatnonzero(values >= ESCAPE)
    escapes = values[escape_indices]
    values[escape_indices] = ESCAPE
    best_selectors = _densest_selectors(values)
    starts = _find_word_starts(best_selectors, len(values))
    selectors = best_selectors[starts]

    words = np.empty(len(starts), WORD_DTYPE)
    for selector, word_indices in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        width = int(SELECTOR_WIDTHS[selector])
        packed = np.full(len(word_indices), selector << PAYLOAD_BITS, WORD_DTYPE)
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            packed |= values[slot:][group_starts] << (slot * width)
        words[word_indices] = packed
    block_bounds = np.append(np.arange(0, len(values), BLOCK_SIZE), len(values))
    offsets = [
        np.searchsorted(positions, block_bounds)
        for positions in (starts, escape_indices)
    ]
    return Coded(words, escapes, np.column_stack(offsets).astype("<u4"))


def decode(encoded: Coded, first_block: int = 0, end_block: int = -1) -> np.ndarray:
    """Decode the blocks from `first_block` to `end_block` (exclusive), or all blocks by default."""
    (first_word, first_escape), (end_word, end_escape) = encoded.offsets[
        [first_block, end_block]
    ]
    words = encoded.words[first_word:end_word]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    counts = SELECTOR_COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), WORD_DTYPE)
    for selector, word_indices in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        packed = words[word_indices]
        width = int(SELECTOR_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            values[slot:][group_starts] = (packed >> (slot * width)) & (
                (1 << width) - 1
            )
    if end_escape > first_escape:
        values[values == ESCAPE] = encoded.escapes[first_escape:end_escape]
    return values


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values within its block."""
    max_selector = len(SELECTOR_COUNTS) - 1
    best_selectors = np.full(
        (-(-len(values) // BLOCK_SIZE), BLOCK_SIZE), max_selector, np.uint8
    )
    for selector in reversed(range(max_selector)):
        fits = np.zeros(best_selectors.shape, bool)
        fits.ravel()[: len(values)] = values < (1 << int(SELECTOR_WIDTHS[selector]))
        run_length = 1
        while run_length < SELECTOR_COUNTS[selector]:
            step = min(run_length, SELECTOR_COUNTS[selector] - run_length)
            fits = fits[:, :-step] & fits[:, step:]
            run_length = run_length + step
        if not fits.any():
            break
        # Values that fit one selector also fit all higher ones, which pack fewer, wider values.
        best_selectors[:, : fits.shape[1]] -= fits
    return best_selectors.ravel()


def _find_word_starts(best_selectors: np.ndarray, size: int) -> np.ndarray:
    """Return the index of each word's first value, using a scan vectorized across blocks."""
    is_start = np.zeros(size, bool)
    positions = np.arange(0, size, BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[best_selectors[positions]]
        positions = positions[(positions % BLOCK_SIZE > 0) & (positions < size)]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    unique_selectors = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in unique_selectors
    ]
