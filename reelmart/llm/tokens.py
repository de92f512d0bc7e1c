"""Tokenize whole documents using a vocabulary file from the `tokenizers` library."""

import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm.workers import ship_library

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
# Tasks process text in chunks of about this size. Longer documents are never split.
RUN_BYTES = 2 << 20
REMEMBERED_WORDS = 600_000

# Latin and Cyrillic letters, whose normalization does not depend on adjacent letters.
_LETTERS = [c for c in map(chr, (*range(0x180), *range(0x400, 0x460))) if c.isalpha()]
# Sample text used to detect tokenizers whose output depends on context across word boundaries.
_PROBE = "It's  a Test, e.g. of\n\n New York.\tÉtés: 12 345 don't!? <|endoftext|> x \n"

# Callback that takes document ids, their concatenated token ids, and the document offsets.
TokenBatchConsumer = Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch]


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_token_ids(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    consumer: TokenBatchConsumer,
    schema: str,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and convert each chunk to rows with `consumer`.

    Row order is preserved. No special tokens are added, and special token strings in the input are
    treated as plain text. The vocabulary file only needs to exist on the driver.
    """
    ship_library(docs.sparkSession)
    definition = Path(vocabulary_path).read_text(encoding="utf-8")

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition)
        for batch in batches:
            for chunk in _split_batch(batch):
                ids, bounds = encoder.encode(chunk["text"])
                terminated_ids = np.insert(ids, bounds[1:], end_id)
                yield consumer(
                    chunk["doc_id"], terminated_ids, bounds + np.arange(len(bounds))
                )

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        encode_batches, schema
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices between consecutive `bounds`."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    Byte-level tokenizers never merge across the start of a word or between a letter and trailing
    punctuation, so texts are split there and each piece is looked up in the cache. On a cache miss,
    a purely alphabetic word is passed directly to the tokenizer's model, which avoids most of the
    call overhead. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._spellings = {
            c: parts[0] for c in _LETTERS if len(parts := self._spelling(c)) == 1
        }
        self._letters = frozenset(self._spellings)
        self._spellings[" "] = "".join(self._spelling(" a"))[:-1]
        self.works_by_word = _is_byte_level(json.loads(definition)) and np.array_equal(
            self._by_word(pa.array([_PROBE]))[0], self._whole(pa.array([_PROBE]))[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return self._by_word(texts) if self.works_by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        ids = [np.array(encoding.ids, ID) for encoding in encodings]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_bounds = _get_bytes_and_offsets(texts)
        word_bounds = _find_word_boundaries(content, text_bounds)
        dict_encoded = to_binary_array(content, word_bounds).dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED_WORDS:
            self._forget_latest_half()
        cache_lookups = zip(
            unique_words, map(self._known.get, unique_words), strict=True
        )
        ids_per_word = [
            self._learn(word) if ids is None else ids for word, ids in cache_lookups
        ]
        ids = pa.array(ids_per_word, pa.large_binary()).take(dict_encoded.indices)
        id_bytes, id_bounds = _get_bytes_and_offsets(ids)
        return (
            id_bytes.view(ID),
            id_bounds[np.searchsorted(word_bounds, text_bounds)] // ID.itemsize,
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._letters.issuperset(text.removeprefix(" ") or text):
            pre_tokenized = "".join(map(self._spellings.get, text))
            ids = [token.id for token in self._model.tokenize(pre_tokenized)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._known[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def _spelling(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces that the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else []
        )

    def _forget_latest_half(self) -> None:
        """Evict the newest cache entries, since frequent words tend to be cached first."""
        for _ in range(len(self._known) - REMEMBERED_WORDS // 2):
            self._known.popitem()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return this worker's encoder, whose word cache is reused across tasks."""
    return CachingEncoder(definition)


def _is_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    return all(token["special"] for token in definition["added_tokens"]) and any(
        step.get("type") == "ByteLevel" and not step["add_prefix_space"]
        for step in steps
    )


def _find_word_boundaries(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return safe split offsets: before a word's leading space and its trailing comma or period."""
    current_byte = content[:-1]
    next_byte = content[1:]
    # All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    starts_word = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    is_letter = (current_byte >= ord("a")) & (current_byte <= ord("z"))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[: len(current_byte)] = (current_byte == ord(" ")) & starts_word
    is_boundary[1 : len(content)] |= is_letter & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )
    # A trailing space in one text must not be treated as the leading space of the next text.
    is_boundary[text_bounds - 1] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    byte_offsets = _get_bytes_and_offsets(batch["text"])[1][:-1]
    chunk_starts = np.unique(byte_offsets // RUN_BYTES, return_index=True)[1]
    for start, end in pairwise([*chunk_starts, len(batch)]):
        yield batch.slice(start, end - start)
