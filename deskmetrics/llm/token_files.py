"""Token ids in compressed binary files, written and read in parallel.

A file holds ids in blocks of a fixed size.  A block is turned around into
planes: the lowest bytes (or bits) of all its ids, then the next ones, and so
on, up to the highest that any id uses.  Neighbouring values of one plane are
alike, so each compresses well on its own.

    magic | planes, each compressed with zstandard | chunk index | document index | footer

Both indexes are Arrow streams: the first tells where each block's planes
lie, the second how many ids each document has.  The footer holds the length
of both and the width of a plane.  Any range of ids can be read without the rest.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.common import saved
from deskmetrics.llm.vocabularies import word_encoder

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
#: A file ends with the document that takes it to so many ids.
FILE_IDS = 1 << 26
#: 8 for byte planes, 1 for bit planes.
PLANE_BITS = 8
_FOOTER = struct.Struct("<QQB")


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of a block of ids, lowest first."""
    used = range(0, int(ids.max(initial=0)).bit_length(), bits)
    planes = [(ids >> np.uint32(k) & np.uint32((1 << bits) - 1)).astype(np.uint8) for k in used]
    return [(np.packbits(plane) if bits == 1 else plane).tobytes() for plane in planes]


def from_planes(planes: list[bytes], n_ids: int, bits: int) -> np.ndarray:
    ids = np.zeros(n_ids, "<u4")
    for k, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        ids |= (np.unpackbits(values, count=n_ids) if bits == 1 else values).astype(np.uint32) << np.uint32(k * bits)
    return ids


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


class TokenFileWriter:
    """Writes one file, document by document."""

    def __init__(self, path: str, bits: int = PLANE_BITS) -> None:
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rsplit("/", 1)[0], recursive=True)
        self.out, self.bits, self.zstd = system.open_output_stream(place), bits, zstandard.ZstdCompressor()
        self.out.write(MAGIC)
        self.n_ids, self.waiting, self.held = 0, [], 0
        self.documents, self.chunks = ([], []), ([], [], [])

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents[0].append(doc_id)
        self.documents[1].append(len(ids))
        self.waiting.append(ids)
        self.n_ids, self.held = self.n_ids + len(ids), self.held + len(ids)
        if self.held >= BLOCK_IDS:
            self._write_blocks(self.held // BLOCK_IDS * BLOCK_IDS)

    def _write_blocks(self, upto: int) -> None:
        ids = np.concatenate(self.waiting)
        for start in range(0, upto, BLOCK_IDS):
            block = ids[start : min(start + BLOCK_IDS, upto)]
            planes = [self.zstd.compress(plane) for plane in to_planes(block, self.bits)]
            for column, value in zip(self.chunks, (self.out.tell(), len(block), [len(plane) for plane in planes])):
                column.append(value)
            self.out.write(b"".join(planes))
        self.waiting, self.held = [ids[upto:].copy()], len(ids) - upto

    def close(self) -> None:
        if self.held:
            self._write_blocks(self.held)
        chunks = _stream(pa.table(dict(zip(("offset", "n_ids", "plane_bytes"), map(pa.array, self.chunks, (pa.int64(), pa.int32(), pa.list_(pa.int32())))))))
        documents = _stream(pa.table(dict(zip(("doc_id", "n_ids"), map(pa.array, self.documents, (pa.int64(), pa.int64()))))))
        self.out.write(chunks + documents + _FOOTER.pack(len(chunks), len(documents), self.bits))
        self.out.close()


class TokenFile:
    """Reads a file written by ``TokenFileWriter``."""

    def __init__(self, path: str) -> None:
        system, place = fs.FileSystem.from_uri(path)
        self.source = system.open_input_file(place)
        size = self.source.size()
        chunks, documents, self.bits = _FOOTER.unpack(self.source.read_at(_FOOTER.size, size - _FOOTER.size))
        start = size - _FOOTER.size - chunks - documents
        if self.source.read_at(len(MAGIC), 0) != MAGIC or start < len(MAGIC):
            raise ValueError(f"{path} is no token file")
        self.chunks = pa.ipc.open_stream(self.source.read_at(chunks, start)).read_all()
        self.documents = pa.ipc.open_stream(self.source.read_at(documents, start + chunks)).read_all()
        self._last = (-1, np.zeros(0, "<u4"))

    def _block(self, k: int) -> np.ndarray:
        if self._last[0] != k:
            sizes = self.chunks["plane_bytes"][k].as_py()
            data, ends = self.source.read_at(sum(sizes), self.chunks["offset"][k].as_py()), np.cumsum([0, *sizes])
            planes = [zstandard.decompress(data[a:b]) for a, b in zip(ends, ends[1:])]
            self._last = (k, from_planes(planes, self.chunks["n_ids"][k].as_py(), self.bits))
        return self._last[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop`` or the end, from the blocks that hold them."""
        blocks = range(start // BLOCK_IDS, min(-(-stop // BLOCK_IDS), len(self.chunks)))
        parts = [self._block(k)[max(0, start - k * BLOCK_IDS) : stop - k * BLOCK_IDS] for k in blocks]
        return np.concatenate([np.zeros(0, "<u4"), *parts])


def write_token_files(docs: DataFrame, folder: str, tokenizer_dir: str, end_id: int = 1, bits: int = PLANE_BITS) -> DataFrame:
    """Write the ids of doc_id and text to files in ``folder``, in ascending order of doc_id.

    Each document ends with ``end_id``; a null text counts as empty.  Nulls
    in doc_id come first, repeated ones by text; other columns are ignored.
    Returns file, first (ids in all files before it) and n_ids.  A task that
    is run again writes files of its own, and only those of the run that
    counts are listed.  No rows make no file.
    """

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = word_encoder(tokenizer_dir), np.array([end_id], "<u4")
        out, found = None, []

        def finish() -> None:
            out.close()
            found.append((part, len(found), path, out.n_ids))

        for batch in batches:
            for part, doc_id, text in zip(batch["part"], batch["doc_id"], batch["text"]):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.ids"
                    out = TokenFileWriter(path, bits)
                out.add(None if pd.isna(doc_id) else int(doc_id), np.concatenate([encode(text or ""), end]))
                if out.n_ids >= FILE_IDS:
                    finish()
                    out = None
        if out is not None:
            finish()
        yield pd.DataFrame(found, columns=["part", "place", "file", "n_ids"])

    dealt = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    files = saved(dealt.mapInPandas(written, "part int, place int, file string, n_ids long"))
    return files.select("file", (F.sum("n_ids").over(Window.orderBy("part", "place")) - F.col("n_ids")).alias("first"), "n_ids")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in the files that ``write_token_files`` lists: doc_id, start (ids of all documents before it), ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["file"], batch["first"]):
                source, at, rows, held = TokenFile(path), 0, [], 0
                for doc_id, n_ids in zip(source.documents["doc_id"].to_pylist(), source.documents["n_ids"].to_pylist()):
                    rows.append((doc_id, start + at, source.ids(at, at + n_ids).tobytes()))
                    at, held = at + n_ids, held + n_ids
                    if held >= BLOCK_IDS:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})

    # One task a file: adaptive execution doesn't merge partitions whose number is given.
    return files.repartitionByRange(max(1, files.count()), "first").mapInPandas(read, "doc_id long, start long, ids binary")
