"""Token-id files that can be read document by document.

A file holds the ids of consecutive documents as little-endian unsigned 32-bit integers in
independent zstandard frames.  A frame ends with a document, once it holds `FRAME_IDS` ids.  Two
skippable frames follow, which other zstandard readers pass over:

- the document index: ids, lengths and frame numbers of the documents;
- the seek table of the seekable zstandard format: compressed size, plain size and checksum (the
  low 32 bits of XXH64 of the plain bytes) of each frame, then the number of frames.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import send_package, stored
from tillroll.llm.token_bytes import token_bytes

FRAME_IDS = 65_536
INDEX_MAGIC, SEEK_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80

MANIFEST = "path string, part long, n_docs long, n_tokens long"


class FrameWriter:
    """Writes one file to an open binary sink."""

    def __init__(self, sink, frame_ids: int = FRAME_IDS):
        import zstandard

        self.sink, self.frame_ids = sink, frame_ids
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.waiting: list[bytes] = []
        self.held = 0
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4, len(self.frames)))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= 4 * self.frame_ids:
            self._end_frame()

    def _end_frame(self) -> None:
        import xxhash

        plain = b"".join(self.waiting)
        packed = self.compressor.compress(plain)
        self.sink.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.waiting, self.held = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        index = self.compressor.compress(b"".join(struct.pack("<qQI", *d) for d in self.docs))
        self.sink.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = b"".join(struct.pack("<III", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), CHECKSUMS, SEEKABLE_MAGIC)
        self.sink.write(struct.pack("<II", SEEK_MAGIC, len(table) + len(footer)) + table + footer)


def read_frames(source, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """(document id, ids before it in the file, its ids) from an open seekable file.

    Only the frames that hold a wanted document are read and unpacked; None wants all.  A frame
    whose checksum is wrong raises ValueError.
    """
    import xxhash
    import zstandard

    size = source.size()
    source.seek(size - 9)
    n_frames, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a file of token frames")
    source.seek(table_at := size - 9 - 12 * n_frames)
    frames = list(struct.iter_unpack("<III", source.read(12 * n_frames)))
    index_at = sum(f[0] for f in frames)
    source.seek(index_at + 8)
    unpack = zstandard.ZstdDecompressor()
    index = unpack.decompress(source.read(table_at - 8 - index_at - 8), max_output_size=1 << 31)

    in_frame: dict[int, list[tuple[int, int]]] = {}
    for doc_id, n_ids, frame in struct.iter_unpack("<qQI", index):
        in_frame.setdefault(frame, []).append((doc_id, n_ids))
    position = before = 0
    for number, (packed, plain_size, checksum) in enumerate(frames):
        members = in_frame.get(number, [])
        if wanted is None or any(doc_id in wanted for doc_id, _ in members):
            source.seek(position)
            plain = unpack.decompress(source.read(packed), max_output_size=plain_size)
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {number} is damaged")
            at = 0
            for doc_id, n_ids in members:
                if wanted is None or doc_id in wanted:
                    yield doc_id, before + at // 4, plain[at : at + 4 * n_ids]
                at += 4 * n_ids
        position += packed
        before += plain_size // 4


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode the texts, write them in ascending `doc_id` order and return the manifest.

    The manifest has a row for each file; `part` gives their order.  It names the files of
    tasks that succeeded only, so what a lost or repeated task left behind is never read.  `folder`
    is a path or URI that all executors reach.

    A null or empty text becomes the end id alone.  Rows without `doc_id` have no place in the
    order and are left out; rows that share a `doc_id` follow each other by text.
    """
    send_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_bytes(tokenizer), end_id.to_bytes(4, "little")
        part = TaskContext.get().partitionId()
        uri = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.ids.zst"
        store, path = pafs.FileSystem.from_uri(uri)
        writer = sink = None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    sink = store.open_output_stream(path, compression=None)
                    writer = FrameWriter(sink)
                writer.add(doc_id, encoder.of(text.as_py()) + end)
        if writer is not None:
            writer.close()
            sink.close()
            row = [[uri], [part], [len(writer.docs)], [sum(d[1] for d in writer.docs)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[0]), *(pa.array(c, pa.int64()) for c in row[1:])],
                ["path", "part", "n_docs", "n_tokens"],
            )

    ordered = (
        docs.select("doc_id", "text")
        .where(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return stored(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_token_files(manifest: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of the documents in the files.

    With `wanted`, a list of document ids, only the frames that hold them are unpacked.
    """
    send_package(manifest.sparkSession)
    only = None if wanted is None else set(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                store, path = pafs.FileSystem.from_uri(file["path"])
                rows, held = [], 0
                with store.open_input_file(path) as source:
                    for doc_id, before, ids in read_frames(source, only):
                        rows.append((doc_id, file["start"] + before, ids))
                        held += len(ids)
                        if held > 16_000_000:
                            yield _documents(rows)
                            rows, held = [], 0
                if rows:
                    yield _documents(rows)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
    spread = files.repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    ids, starts, contents = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(contents, pa.binary())],
        ["doc_id", "start", "ids"],
    )
