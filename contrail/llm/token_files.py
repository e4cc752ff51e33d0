"""Token ids of documents in binary files, each id in the fewest bits that hold the vocabulary.

A file holds blocks of ids, packed at a fixed width, then the offset of every
block, the documents' ids and ends, and a short trailer. Any range of ids is
read by unpacking only its blocks, with numpy. Spark sorts the documents by id
into ranges, and each task writes the file of its range straight to shared
storage. A file gets its final name when it is complete, so a task that
is run again after a lost executor replaces what it wrote.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.plain_words import by_parts, use_one_thread
from contrail.llm.stored import small_batches
from contrail.llm.text_hashes import slices
from contrail.llm.token_counts import drops_white_space, splits_lower_case_pieces
from contrail.llm.word_pieces import WordEncoder, split_at_spaces

MAGIC = b"TOKENS01"
BLOCK = 1 << 14
_TRAILER = struct.Struct("<QQQI8s")


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as a stream of ``width`` bits each, lowest bit first, filled up to a whole byte."""
    if width % 8 == 0:
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : width // 8].tobytes()
    return np.packbits((ids[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1, bitorder="little").tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=width * count, bitorder="little") if width % 8 else None
    out = np.zeros((count, 4), np.uint8)
    if bits is None:
        out[:, : width // 8] = np.frombuffer(data, np.uint8, count * width // 8).reshape(count, -1)
    else:
        padded = np.zeros((count, 32), np.uint8)
        padded[:, :width] = bits.reshape(count, width)
        out = np.packbits(padded, axis=1, bitorder="little")
    return np.ascontiguousarray(out).view("<u4").ravel()


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class TokenWriter:
    """Writes blocks as ids arrive, so that memory holds one block and the documents' ends."""

    def __init__(self, out, width: int) -> None:
        self.out, self.width, self.at, self.total = out, width, 0, 0
        self.offsets, self.names, self.ends, self.rest = [], [], [], np.zeros(0, np.uint32)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def add(self, names: list[int | None], ids: np.ndarray, ends: np.ndarray) -> None:
        """Documents' names, their ids one after the other, and where each document ends."""
        self.names += names
        self.ends += (ends + self.total).tolist()
        self.total += len(ids)
        ids = np.concatenate([self.rest, ids])
        full = len(ids) // BLOCK * BLOCK
        for a in range(0, full, BLOCK):
            self.offsets.append(self.at)
            self._write(pack(ids[a : a + BLOCK], self.width))
        self.rest = ids[full:]

    def close(self) -> None:
        if len(self.rest):
            self.offsets.append(self.at)
            self._write(pack(self.rest, self.width))
        tables = self.at
        for values, kind in ((self.offsets, "<u8"), ([n or 0 for n in self.names], "<i8"), ([n is None for n in self.names], "u1"), (self.ends, "<u8")):
            self._write(np.array(values, kind).tobytes())
        self.out.write(_TRAILER.pack(tables, len(self.names), self.total, self.width, MAGIC))
        self.out.close()


class TokenFile:
    """Random access to the ids in a file."""

    def __init__(self, file) -> None:
        self.file = file
        size = file.size()
        tables, n, self.total, self.width, magic = _TRAILER.unpack(file.read_at(_TRAILER.size, size - _TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a file of token ids, or cut short")
        data, blocks = file.read_at(size - _TRAILER.size - tables, tables), -(-self.total // BLOCK)
        self.offsets = np.append(np.frombuffer(data, "<u8", blocks), tables).astype(np.int64)
        missing = np.frombuffer(data, "u1", n, 8 * (blocks + n))
        self.names = [None if m else i for i, m in zip(np.frombuffer(data, "<i8", n, 8 * blocks).tolist(), missing.tolist())]
        self.ends = np.frombuffer(data[8 * (blocks + n) + n :], "<u8", n).astype(np.int64)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids number ``first`` up to ``last``, without it."""
        if first >= last:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK, -(-last // BLOCK)
        data = self.file.read_at(int(self.offsets[b] - self.offsets[a]), int(self.offsets[a]))
        return unpack(data, self.width, min(b * BLOCK, self.total) - a * BLOCK)[first - a * BLOCK : last - a * BLOCK]

    def documents(self, at_once: int = 1 << 20) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Name, place of the first id, and ids of every document; about ``at_once`` ids are in memory."""
        starts, first = np.concatenate([[0], self.ends]), 0
        while first < len(self.names):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + at_once, "right")) - 1)
            ids = self.ids(int(starts[first]), int(starts[last]))
            for d in range(first, last):
                yield self.names[d], int(starts[d]), ids[starts[d] - starts[first] : starts[d + 1] - starts[first]]
            first = last


def text_encoder(spec: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encodes texts as the library does for the ``tokenizer.json`` given as text; special strings are ordinary text.

    Where the file drops white space, each distinct word is encoded once. If it
    also lower-cases words and cuts them into letters and marks, words of plain
    letters and marks, nearly all, go straight to its BPE model in that form. All else takes the full way.
    """
    use_one_thread()
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True

    def full(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(full([t.as_py()])[0], np.uint32) for t in texts]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)

    if not drops_white_space(spec.encode()):
        return whole
    by_words = WordEncoder(by_parts(tokenizer, full) if splits_lower_case_pieces(spec.encode()) else full)
    return lambda texts: by_words(split_at_spaces(texts))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents by ascending ``id`` and return the files: path, n_docs, n_tokens and start, in order.

    Every document ends with ``end_id``, so NULL and empty texts have one id. NULL
    ids come first; rows with the same id are ordered by text. The list of files,
    one for each range of documents, is the only thing that comes to the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    sent = docs.sparkSession.sparkContext.broadcast(spec)
    width = max(1, (Tokenizer.from_str(spec).get_vocab_size() - 1).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = text_encoder(sent.value), None
        files, root = storage(folder)
        task = TaskContext.get()
        name = f"{root}/part-{task.partitionId():06d}"
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for first, last in slices(texts):
                ids, bounds = encode(texts.slice(first, last - first))
                if writer is None:
                    files.create_dir(root, recursive=True)
                    writer = TokenWriter(files.open_output_stream(f"{name}.{task.taskAttemptId()}"), width)
                writer.add(batch.column(0).slice(first, last - first).to_pylist(), np.insert(ids, bounds[1:], end_id), bounds[1:] + np.arange(1, len(bounds)))
            pa.default_memory_pool().release_unused()
        if writer:
            writer.close()
            files.move(f"{name}.{task.taskAttemptId()}", f"{name}.tokens")
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "path": [f"{folder}/part-{task.partitionId():06d}.tokens"], "n_docs": [len(writer.names)], "n_tokens": [writer.total]})

    placed = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).repartitionByRange(F.col("id").asc_nulls_first(), "text")
    ordered = placed.sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
    with small_batches(docs.sparkSession):
        parts = sorted(ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long").collect())
    rows, start = [], 0
    for p in parts:
        rows.append((p["path"], p["n_docs"], p["n_tokens"], start))
        start += p["n_tokens"]
    return docs.sparkSession.createDataFrame(rows, "path string, n_docs long, n_tokens long, start long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens and the CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, name = storage(path)
                with system.open_input_file(name) as file:
                    rows = [(i, start + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for i, at, ids in TokenFile(file).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def new_folder(spark: SparkSession, shared: str) -> str:
    """A folder of its own for one set of files, below shared storage."""
    return f"{shared.rstrip('/')}/tokens-{uuid.uuid4().hex}"
