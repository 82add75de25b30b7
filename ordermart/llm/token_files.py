"""Files of token ids from which single documents can be read.

Every document is a zstandard frame of its own.  After the frames come an index of
document ids and the seek table of the zstandard seekable format: compressed size,
length and checksum of each frame.  A reader finds a document in the index, adds up
the sizes before it and decompresses only that frame.  Other tools for the format
read the files too, and plain ``zstd -d`` gives all ids in a row.

    frames | skippable frame: id width, document ids | skippable frame: seek table

Spark's text writer stores the files, so any storage that Spark writes to will do,
a task that is run again leaves no half-written file, and each row is one such
sequence.  The seek table ends with a fixed magic number, which is written as the
row separator.  A very large partition becomes several sequences in one file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.text_arrays import text_chunks
from ordermart.llm.token_ids import encoder, with_end_id

INDEX_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = struct.pack("<I", 0x8F92EAB1)
WITH_CHECKSUMS = 0x80
NO_ID = -(1 << 63)  # stands for a null document id
SEQUENCE_BYTES = 32 << 20
FRAME = np.dtype([("size", "<u4"), ("length", "<u4"), ("checksum", "<u4")])


def _sequence(frames: list[bytes], table: list[tuple[int, int, int]], ids: list[int], width: int) -> bytes:
    index = struct.pack("<I", width) + np.array(ids, "<i8").tobytes()
    entries = np.array(table, FRAME).tobytes()
    return b"".join([
        *frames, struct.pack("<II", INDEX_MAGIC, len(index)), index,
        struct.pack("<II", TABLE_MAGIC, len(entries) + 9), entries,
        struct.pack("<IB", len(table), WITH_CHECKSUMS)])  # the row separator completes it


def _frames(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int,
            sequence_bytes: int) -> Iterator[pa.RecordBatch]:
    tokenizer = encoder(tokenizer_file)
    width = 2 if max(len(tokenizer.token_lengths), end_id + 1) <= 1 << 16 else 4
    compressor = zstandard.ZstdCompressor(level=3)
    frames, table, ids, size = [], [], [], 0
    for batch in batches:
        doc_ids = batch.column(0).fill_null(NO_ID).to_pylist()
        for texts in text_chunks(batch.column(1)):
            tokens, ends = with_end_id(*tokenizer.encode(texts), end_id)
            raw, start = tokens.astype(f"<u{width}").tobytes(), 0
            for i, end in enumerate((ends * width).tolist()):
                content = raw[start:end]
                frames.append(compressor.compress(content))
                table.append((len(frames[-1]), end - start, xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
                ids.append(doc_ids[texts.first_row + i])
                size, start = size + len(frames[-1]), end
                if size >= sequence_bytes:
                    yield pa.record_batch([pa.array([_sequence(frames, table, ids, width)])], ["value"])
                    frames, table, ids, size = [], [], [], 0
    if frames:
        yield pa.record_batch([pa.array([_sequence(frames, table, ids, width)])], ["value"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = 0, sequence_bytes: int = SEQUENCE_BYTES) -> None:
    """Write the token ids of every document to files below ``path``, in the order of ``doc_id``.

    Each document ends with ``end_id``.  A null text is an empty one, rows with a null
    id come first, repeated rows are written as often as they occur, and no other
    column is read.  ``path`` must not exist.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(lambda batches: _frames(batches, tokenizer_file, end_id, sequence_bytes), "value binary")
     .select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 0).option("compression", "none")
     .option("encoding", "ISO-8859-1").option("lineSep", FOOTER_MAGIC.decode("latin-1")).text(path))


class Sequence:
    """The frames of one sequence inside a file, found without decompressing any."""

    def __init__(self, content: memoryview, end: int):
        if content[end - 4:end] != FOOTER_MAGIC:
            raise ValueError("the file does not end with a seek table")
        count, = struct.unpack("<I", content[end - 9:end - 5])
        table_at = end - 9 - count * FRAME.itemsize
        self.table = np.frombuffer(content[table_at:end - 9], FRAME)
        ids_at = table_at - 8 - count * 8
        self.width, = struct.unpack("<I", content[ids_at - 4:ids_at])
        self.doc_ids = np.frombuffer(content[ids_at:table_at - 8], "<i8")
        self.lengths = self.table["length"].astype(np.int64) // self.width
        frames_end = ids_at - 4 - 8
        ends = np.cumsum(self.table["size"], dtype=np.int64)
        self.start = frames_end - int(ends[-1])
        self.frame_ends = self.start + ends
        self.content = content

    def read(self, i: int) -> np.ndarray:
        """The token ids of the sequence's document number ``i``."""
        entry, end = self.table[i], int(self.frame_ends[i])
        raw = zstandard.ZstdDecompressor().decompress(
            self.content[end - int(entry["size"]):end], max_output_size=int(entry["length"]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {self.doc_ids[i]}: the checksum does not match")
        return np.frombuffer(raw, f"<u{self.width}")


def sequences(content: bytes | pa.Buffer) -> list[Sequence]:
    """All sequences of a file, first to last."""
    view = memoryview(content).cast("B")
    end, found = len(view), []
    while end > 0:
        found.append(Sequence(view, end))
        end = found[-1].start
    return found[::-1]


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .where("length > 0").select("path", "content"))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """One row for each document: ``file``, ``start_in_file`` (ids before it there),
    ``doc_id`` and ``ids`` (its token ids as little-endian unsigned 32-bit integers).

    With ``doc_ids`` only those documents are decompressed.
    """
    wanted = None if doc_ids is None else np.array(doc_ids, np.int64)

    def read(batches):
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                before = 0
                for part in sequences(content.as_buffer()):
                    starts = before + np.cumsum(part.lengths) - part.lengths
                    before += int(part.lengths.sum())
                    chosen = np.arange(len(part.doc_ids)) if wanted is None else \
                        np.flatnonzero(np.isin(part.doc_ids, wanted))
                    for rows in np.array_split(chosen, max(1, len(chosen) // 500)):
                        keys = part.doc_ids[rows]
                        yield pa.record_batch([
                            pa.array([file.as_py()] * len(rows), pa.string()), pa.array(starts[rows]),
                            pa.array(keys, mask=keys == NO_ID),
                            pa.array([part.read(i).astype("<u4").tobytes() for i in rows], pa.binary())],
                            ["file", "start_in_file", "doc_id", "ids"])

    return _files(spark, path).mapInArrow(read, "file string, start_in_file long, doc_id long, ids binary")


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``file_start``, the number of ids in all files before it."""
    def totals(batches):
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                parts = sequences(content.as_buffer())
                yield pa.record_batch([[file.as_py()], [int(parts[0].doc_ids[0])],
                                       [int(sum(p.lengths.sum() for p in parts))]],
                                      ["file", "first_id", "n_ids"])

    files = _files(spark, path).mapInArrow(totals, "file string, first_id long, n_ids long")
    # one row for each file, so a single task orders them at any size of the corpus
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("file_start"))
