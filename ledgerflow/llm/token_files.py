"""Seekable compressed files of token ids.

A file is a run of independent zstandard frames followed by a seek table in a
skippable frame, the layout of the public zstandard seekable format, with a
checksum of every frame.  A frame holds some consecutive documents: their
number, ids, token counts and tokens.  Readers fetch the seek table and then
only the frames they need.

Executors write and read the files through Arrow's file systems, so the folder
may be a shared mount or an object store.  A file name is new for every task
attempt and only names in the returned index count, so repeated or failed
attempts do no harm.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.byte_codec import ship_file
from ledgerflow.llm.storage import new_folder, stored
from ledgerflow.llm.text_arrays import text_slices
from ledgerflow.llm.word_tokens import worker_encoder

#: Magic numbers of the seekable format: the skippable frame, and the table's last four bytes.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
#: Stands for a NULL document id inside a frame.
_NO_ID = -(1 << 63)

#: Frames that a task reads one after another.
FRAMES_PER_TASK = 2048

INDEX_SCHEMA = "file string, frame int, first_id long, last_id long, n_docs long, n_tokens long, file_offset long"


def pack_frame(doc_ids: list[int | None], tokens: list[bytes]) -> bytes:
    """Uncompressed content of a frame."""
    ids = np.array([_NO_ID if d is None else d for d in doc_ids], dtype="<i8")
    counts = np.array([len(t) // 4 for t in tokens], dtype="<u4")
    return struct.pack("<I", len(ids)) + ids.tobytes() + counts.tobytes() + b"".join(tokens)


def unpack_frame(content: bytes) -> list[tuple[int | None, bytes]]:
    (n,) = struct.unpack_from("<I", content)
    ids = np.frombuffer(content, "<i8", n, 4).tolist()
    ends = 4 + 12 * n + 4 * np.cumsum(np.frombuffer(content, "<u4", n, 4 + 8 * n), dtype=np.int64)
    starts = [4 + 12 * n, *ends.tolist()]
    return [(None if d == _NO_ID else d, content[a:b]) for d, a, b in zip(ids, starts, ends.tolist())]


class SeekableWriter:
    """Writes frames to an open binary file, and the seek table on ``close``."""

    def __init__(self, file, level: int = 3):
        self._file = file
        self._zstd = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._table: list[tuple[int, int, int]] = []

    def write(self, content: bytes) -> None:
        packed = self._zstd.compress(content)
        self._file.write(packed)
        self._table.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        entries = b"".join(struct.pack("<III", *e) for e in self._table)
        footer = struct.pack("<IBI", len(self._table), _HAS_CHECKSUMS, _SEEKABLE)
        self._file.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self._file.close()


class SeekableReader:
    """Reads single frames of a seekable file."""

    def __init__(self, file):
        self._file = file
        size = file.size()
        n, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _SEEKABLE or flags != _HAS_CHECKSUMS:
            raise ValueError("the file has no seek table with checksums")
        self._table = np.frombuffer(self._at(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3)
        self._starts = np.concatenate([[0], np.cumsum(self._table[:, 0], dtype=np.int64)])

    def _at(self, position: int, length: int) -> bytes:
        self._file.seek(position)
        return self._file.read(length)

    def frame(self, k: int) -> bytes:
        packed, length, checksum = self._table[k].tolist()
        content = zstandard.ZstdDecompressor().decompress(self._at(int(self._starts[k]), packed), max_output_size=length)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} does not match its checksum")
        return content


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 2, frame_bytes: int = 1 << 15) -> DataFrame:
    """Encode every whole text and write the ids in ascending ``doc_id`` order; returns the index.

    A frame is closed once it holds ``frame_bytes`` of ids, so that reading a
    document unpacks few others.  The index has one row per frame (``INDEX_SCHEMA``); ``file_offset`` counts
    the ids before the frame in its file.  Every document ends with ``end_id``;
    a NULL or empty text is just that id.  Rows without a ``doc_id`` come first
    and repeated rows are all kept.  An empty table gives an empty index.
    """
    spark = docs.sparkSession
    file_name = ship_file(spark, tokenizer_path)
    folder = new_folder(spark, "token-files")
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(file_name)
        rows, held, size, total, writer = [], [], 0, 0, None
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        path = f"{uuid.uuid4().hex}.zst"

        def flush() -> None:
            nonlocal held, size, total
            ids, tokens = zip(*held)
            writer.write(pack_frame(ids, tokens))
            n = sum(map(len, tokens)) // 4
            rows.append((f"{folder}/{path}", len(rows), ids[0], ids[-1], len(ids), n, total))
            held, size, total = [], 0, total + n

        for batch in batches:
            for part in text_slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    if writer is None:
                        system.create_dir(root, recursive=True)
                        writer = SeekableWriter(system.open_output_stream(f"{root}/{path}", compression=None))
                    held.append((doc_id, (encoder.ids(text) if text else b"") + end))
                    size += len(held[-1][1])
                    if size >= frame_bytes:
                        flush()
        if writer:
            if held:
                flush()
            writer.close()
            names = [f.split()[0] for f in INDEX_SCHEMA.split(", ")]
            kinds = [pa.string(), pa.int32(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, INDEX_SCHEMA), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Documents of the frames in ``index``: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before this one in the whole set
    of files, so select documents after reading, or pass an index with a
    ``start`` column of its own.  ``ids`` are little-endian unsigned 32-bit.
    """
    if "start" not in index.columns:
        index = with_frame_starts(index)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    system, path = pyarrow.fs.FileSystem.from_uri(name)
                    reader = SeekableReader(system.open_input_file(path))
                doc_ids, ids = zip(*unpack_frame(reader.frame(row["frame"])))
                starts = row["start"] + np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    run = F.floor(F.col("frame") / FRAMES_PER_TASK)
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, 2 * index.count() // FRAMES_PER_TASK)
    frames = index.select("file", "frame", "start").repartition(tasks, "file", run).sortWithinPartitions("file", "frame")
    return frames.mapInArrow(read, "doc_id long, start long, ids binary")


def read_document(index: DataFrame, doc_id: int) -> DataFrame:
    """``doc_id, start, ids`` of one document, from the frames that may hold it; no row if there is none."""
    frames = with_frame_starts(index).filter((F.col("last_id") >= doc_id) & (F.col("first_id").isNull() | (F.col("first_id") <= doc_id)))
    return read_token_files(frames).filter(F.col("doc_id") == doc_id)


def with_frame_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the ids before each frame over all files, which follow one another by their first ``doc_id``.

    Only the totals of the files, one row for each writing task, are summed in one place.
    """
    files = index.groupBy("file").agg(F.min_by("first_id", "frame").alias("_first"), F.sum("n_tokens").alias("_n"))
    before = Window.orderBy(F.col("_first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return index.join(starts, "file").withColumn("start", F.col("_start") + F.col("file_offset")).drop("_start")
