"""Token ids in files of compressed blocks.

Ids are stored in patched frames of reference: a block keeps its smallest id
and the other ids' distances from it, packed at the bit width that holds a
given percentile of them. The upper bits of larger ones are exceptions, listed
after the packed numbers. The file ends with the start of each block and the
documents' ids and lengths, so any document can be read alone.

Layout of a file, in little-endian 32-bit words unless stated otherwise::

    blocks      smallest id, width + 256 * number of exceptions, packed distances,
                exceptions (upper bits), their places in the block (one word each)
    index       block starts, document ids, document lengths (64-bit numbers each)
    end         number of blocks, of documents, of ids, byte offset of the index (64-bit), "TOKBLK01"
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.llm.storage import open_input, replacing
from sirocco.llm.word_tokens import word_tokenizer

BLOCK = 128
PERCENTILE = 95
MAGIC = b"TOKBLK01"
END = struct.Struct("<4Q8s")


def encode_blocks(ids: np.ndarray, percentile: int = PERCENTILE) -> tuple[np.ndarray, np.ndarray]:
    """The words of the blocks of ``ids`` (a multiple of 128 numbers), and each block's number of words."""
    rows = ids.reshape(-1, BLOCK).astype(np.uint32)
    low = rows.min(axis=1)
    rows = rows - low[:, None]
    # The width grows by each bit that more than the allowed exceptions need.
    allowed = BLOCK - 1 - BLOCK * percentile // 100
    width = sum((np.count_nonzero(rows >= 1 << bit, axis=1) > allowed).astype(np.int64)
                for bit in range(int(rows.max(initial=0)).bit_length()))
    width = np.zeros(len(rows), np.int64) + width
    block, place = np.nonzero(rows > (1 << width[:, None]) - 1)
    upper = rows[block, place].astype(np.uint64) >> width[block].astype(np.uint64)
    exceptions = np.bincount(block, minlength=len(rows))
    sizes = 2 + 4 * width + 2 * exceptions
    starts = np.r_[0, np.cumsum(sizes)]
    out = np.zeros(starts[-1], np.uint32)
    out[starts[:-1]], out[starts[:-1] + 1] = low, width + 256 * exceptions
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        lanes = np.ascontiguousarray(rows[mine].T & np.uint32((1 << int(w)) - 1)).astype(np.uint64)
        words = np.zeros((4 * w + 1, len(mine)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * int(w), 32)
            value = lanes[i] << np.uint64(shift)
            words[word] |= value & np.uint64(0xFFFFFFFF)
            words[word + 1] |= value >> np.uint64(32)
        out[starts[mine][:, None] + 2 + np.arange(4 * w)] = words[:-1].T
    order = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    first = starts[block] + 2 + 4 * width[block] + order
    out[first], out[first + exceptions[block]] = upper, place
    return out, sizes


def decode_blocks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``words``."""
    width, exceptions = (words[starts + 1] & 255).astype(np.int64), (words[starts + 1] >> 8).astype(np.int64)
    rows = np.zeros((len(starts), BLOCK), np.uint64)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        packed = np.zeros((4 * w + 1, len(mine)), np.uint64)
        packed[:-1] = words[starts[mine][:, None] + 2 + np.arange(4 * w)].T
        lanes = np.empty((BLOCK, len(mine)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * int(w), 32)
            lanes[i] = (packed[word] | packed[word + 1] << np.uint64(32)) >> np.uint64(shift)
        rows[mine] = (lanes & np.uint64((1 << int(w)) - 1)).T
    block = np.repeat(np.arange(len(starts)), exceptions)
    order = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    first = starts[block] + 2 + 4 * width[block] + order
    rows[block, words[first + exceptions[block]]] |= words[first].astype(np.uint64) << width[block].astype(np.uint64)
    return (rows + words[starts][:, None]).astype(np.uint32).ravel()


class TokenFileWriter:
    """Writes documents' ids to a binary stream, in blocks, holding about ``buffer`` ids at a time."""

    def __init__(self, out, buffer: int = 1 << 20):
        self.out, self.buffer, self.words, self.total = out, buffer, 0, 0
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.starts: list[np.ndarray] = []
        self.documents: list[tuple[int, int]] = []

    def add(self, document: int, ids: np.ndarray) -> None:
        self.documents.append((document, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= self.buffer:
            self._flush(self.held - self.held % BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate([*self.waiting, np.empty(0, np.uint32)])
        self.waiting, self.held = [ids[count:]], len(ids) - count
        if count:
            ids = ids[:count]
            # The last block is filled up with its last id, which costs no width.
            words, sizes = encode_blocks(np.pad(ids, (0, -len(ids) % BLOCK), mode="edge"))
            self.starts.append(self.words + np.cumsum(sizes) - sizes)
            self.words += len(words)
            self.out.write(words.astype("<u4").tobytes())

    def close(self) -> None:
        self._flush(self.held)
        starts = np.concatenate([*self.starts, np.empty(0, np.int64)])
        documents = np.array(self.documents, "<i8").reshape(-1, 2)
        for part in (starts, documents[:, 0], documents[:, 1]):
            self.out.write(part.astype("<i8").tobytes())
        self.out.write(END.pack(len(starts), len(documents), self.total, 4 * self.words, MAGIC))


class TokenFileReader:
    """Reads documents or any range of ids from a seekable file."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, 2)
        blocks, documents, self.total, index, magic = END.unpack(self._read(size - END.size, END.size))
        if magic != MAGIC:
            raise ValueError("not a file of token blocks")
        numbers = np.frombuffer(self._read(index, size - END.size - index), "<i8")
        self.starts = np.r_[numbers[:blocks], index // 4]
        self.documents, self.lengths = numbers[blocks:blocks + documents], numbers[blocks + documents:]
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def _read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` of the whole file, from the blocks that hold them."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, -(-stop // BLOCK)
        begin, end = self.starts[first], self.starts[last]
        words = np.frombuffer(self._read(4 * int(begin), 4 * int(end - begin)), "<u4")
        return decode_blocks(words, self.starts[first:last] - begin)[start - first * BLOCK:stop - first * BLOCK]

    def __iter__(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each document's id, its start in the file and its ids; about a million ids are read at a time."""
        i = 0
        while i < len(self.documents):
            begin = int(self.offsets[i])
            j = max(i + 1, int(np.searchsorted(self.offsets, begin + (1 << 20))))
            ids = self.ids(begin, int(self.offsets[j - 1] + self.lengths[j - 1]))
            for k in range(i, j):
                at = int(self.offsets[k]) - begin
                yield int(self.documents[k]), int(self.offsets[k]), ids[at:at + int(self.lengths[k])]
            i = j


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokenize all texts and write them to files of token blocks in ``folder``, in ascending order of ``key``.

    Each document ends with ``end_id``; a null text counts as empty. Rows that repeat a key stand in the order of
    their texts; rows with a null key are left out. Returns one row per file: ``path``, ``start`` (the ids in all
    files before it), ``documents`` and ``tokens``. ``tokenizer`` is a file that every executor can read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokenizer(tokenizer, 1_500_000), np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{number:06d}.bin"
        first = next(batches, None)
        if first is None:
            return
        with replacing(path) as out:
            writer = TokenFileWriter(out)
            while first is not None:
                for start in range(0, first.num_rows, 1000):
                    for i, t in zip(*(c.to_pylist() for c in first.slice(start, 1000).columns)):
                        writer.add(i, np.frombuffer(words.encode(t) + end, "<u4"))
                first = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_pydict({"number": [number], "path": [path], "documents": [len(writer.documents)],
                                          "tokens": [writer.total]})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    files = sorted(rows.repartitionByRange("id").sortWithinPartitions("id", "text")
                   .mapInArrow(write, "number long, path string, documents long, tokens long").collect())
    starts = np.cumsum([0, *(f["tokens"] for f in files)]).tolist()
    return docs.sparkSession.createDataFrame([(f["path"], s, f["documents"], f["tokens"]) for f, s in zip(files, starts)],
                                             "path string, start long, documents long, tokens long")


def read_documents(files: DataFrame) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document in ``files (path, start)``, decoded from the files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its little-endian ids.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with open_input(path) as file:
                    rows = [(i, base + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                            for i, at, ids in TokenFileReader(file)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     ["id", "start", "n_tokens", "ids_crc32"])

    count = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (files.select("path", "start").repartition(count)
            .mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long"))
