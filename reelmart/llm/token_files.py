"""Read and write binary files of Simple-8b encoded token ids.

A file is a sequence of frames, each holding complete documents, in little-endian 64-bit words:

    "S8BFRAME", body length in words, CRC-32 of the body, body, "S8B-END\\n"

The body is four encoded arrays (see `simple8b.Coded`): the null mask of the document ids, the
delta-encoded document ids, the token count of each document, and the concatenated token ids.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import simple8b
from reelmart.llm.tokens import ID, to_binary_array, map_token_ids
from reelmart.llm.workers import ship_library
from reelmart.llm.workspace import frugal_settings

FRAME_START = b"S8BFRAME"
FRAME_END = b"S8B-END\n"
# A frame holds about 2 MB of text, and readers load a whole file at a time.
FRAMES_PER_FILE = 8

_FRAME_HEADER = struct.Struct("<8sQQ")
_DOCUMENT_SCHEMA = "doc_id long, file string, position long, n_tokens long, ids binary"


class Frame(NamedTuple):
    """A batch of documents: their ids, token offsets and encoded tokens."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: simple8b.Coded

    def document(self, index: int) -> np.ndarray:
        """Return one document's token ids, decoding only the blocks that contain them."""
        start, end = self.bounds[index : index + 2]
        first_block, offset = divmod(start, simple8b.BLOCK_SIZE)
        ids = simple8b.decode(self.tokens, first_block, -(-end // simple8b.BLOCK_SIZE))
        return ids[offset : offset + end - start]


def write_token_files(
    docs: DataFrame, folder: str, vocabulary_path: str, end_id: int = 0
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new folder, sorted by `doc_id`.

    The sort order continues across files by part number. A null or empty text produces only
    `end_id`. Null ids sort first, and rows with duplicate ids are all written, ordered by text
    hash. Spark's built-in writer commits the files, so task retries leave no partial output.
    """
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    frames = map_token_ids(
        sorted_docs, vocabulary_path, end_id, _encode_frame, "frame binary"
    )
    # The text writer writes string bytes unchanged and appends the line separator.
    writer = frames.select(F.col("frame").cast("string")).write
    with frugal_settings(docs.sparkSession):
        writer.option("maxRecordsPerFile", FRAMES_PER_FILE).text(
            folder, compression="none", lineSep=FRAME_END.decode()
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with `doc_id`, `file`, `position`, `n_tokens` and `ids`.

    `position` is the token offset within the file. A corrupt or truncated file fails the job.
    """
    ship_library(spark)
    files_df = spark.read.load(folder, "binaryFile").select("path", "content")
    return files_df.mapInArrow(_decode_documents, _DOCUMENT_SCHEMA)


def iter_frames(content: bytes | memoryview) -> Iterator[Frame]:
    """Yield the frames of one file. No Spark session is needed, so training jobs can use it too."""
    remaining = memoryview(content).cast("B")
    while remaining:
        magic, length, checksum = _FRAME_HEADER.unpack(
            bytes(remaining[: _FRAME_HEADER.size]).ljust(_FRAME_HEADER.size)
        )
        body = remaining[_FRAME_HEADER.size :][: 8 * length]
        remaining = remaining[_FRAME_HEADER.size :][8 * length :]
        trailer = remaining[: len(FRAME_END)]
        remaining = remaining[len(FRAME_END) :]
        if magic != FRAME_START or trailer != FRAME_END or zlib.crc32(body) != checksum:
            raise ValueError("a token file is damaged")
        words, arrays = np.frombuffer(body, simple8b.WORD_DTYPE), []
        while len(words):
            encoded, words = simple8b.Coded.read(words)
            arrays.append(encoded)
        null_mask, deltas, lengths = (
            simple8b.decode(encoded).view(np.int64) for encoded in arrays[:3]
        )
        doc_ids = pa.array(np.cumsum(deltas), mask=null_mask.astype(bool))
        yield Frame(doc_ids, np.append(0, np.cumsum(lengths)), arrays[3])


def _encode_frame(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    # A negative delta wraps around to a large unsigned value, which is stored as an escape.
    deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
    arrays = null_mask, deltas, np.diff(bounds), ids
    body = b"".join(simple8b.encode(values).to_bytes() for values in arrays)
    header = _FRAME_HEADER.pack(FRAME_START, len(body) // 8, zlib.crc32(body))
    return pa.record_batch({"frame": pa.array([header + body], pa.binary())})


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            position = 0
            for doc_ids, bounds, tokens in iter_frames(content.as_buffer()):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "file": pa.repeat(path.as_py(), len(doc_ids)),
                        "position": position + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            simple8b.decode(tokens).astype(ID), bounds
                        ),
                    }
                )
                position += bounds[-1]
