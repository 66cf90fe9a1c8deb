"""Training sequences packed from neighbouring documents along a Hilbert curve.

A document's vector counts its hashed runs of four bytes.  Fixed random signs
project it to a few dimensions, and the place of that point on a Hilbert curve
is its key.  Documents are range-sorted by key, so that similar ones come to
lie side by side, and their tokens fill one sequence after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.tokens import word_encoder

DIMENSIONS, BITS = 4, 8
VECTOR_SIZE = 4096
RESULT = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")
#: Bytes of token ids after which a task passes its finished pieces on.
HELD_BYTES = 16_000_000


def _project(text: bytes, signs: np.ndarray) -> np.ndarray:
    """A text's point in the unit cube, by the direction of its hashed vector."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < 4:
        return np.full(DIMENSIONS, 0.5)
    runs = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    vector = np.sqrt(np.bincount(runs * np.uint32(2654435761) >> np.uint32(20), minlength=VECTOR_SIZE))
    cosines = signs @ vector / np.linalg.norm(vector) / np.sqrt(VECTOR_SIZE)
    # Spread the cosines, most of which are small, over the whole range.
    return 0.5 + 0.5 * np.tanh(3 * np.sqrt(VECTOR_SIZE) * cosines / 8)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates below ``2**bits``, one row each."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    # Skilling's transform: undo the rotations of the curve's cells, from the largest to the smallest.
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            if i:
                x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flips ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= flips
    keys = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (DIMENSIONS, VECTOR_SIZE))
    signs -= signs.mean(axis=1, keepdims=True)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        if texts:
            points = np.array([_project((t or "").encode("utf-8").lower(), signs) for t in texts])
            keys = hilbert_keys(np.minimum(points * 2 ** BITS, 2 ** BITS - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["doc_id", "text", "key"])


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents of one partition, in order, each as soon as its sequence is full."""
    encode, end = word_encoder(tokenizer).encode, np.uint32(end_id).tobytes()
    sequence = TaskContext.get().partitionId() << 40
    used, held, out = 0, 0, []

    def close(parts: list, size: int) -> None:
        nonlocal sequence, held
        offset = 0
        for doc_id, ids, start, total in parts:
            out.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset, size))
            offset += len(ids) // 4
        sequence += 1
        held += 4 * size

    def table() -> pa.RecordBatch:
        nonlocal held
        columns, names = list(zip(*out)) or [[]] * 8, [c.split()[0] for c in RESULT.split(", ")]
        out.clear()
        held = 0
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for c, n in zip(columns, names)], names)

    rest: list[tuple[int, bytes, int, int]] = []  # pieces of the sequence being filled, with their ids
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = encode(text) + end
            total, start = len(ids) // 4, 0
            while start < total:
                n = min(total - start, length - used)
                rest.append((doc_id, ids[4 * start:4 * (start + n)], start, total))
                used, start = used + n, start + n
                if used == length:
                    close(rest, length)
                    rest, used = [], 0
                    if held >= HELD_BYTES:
                        yield table()
        yield table()
    # What is left at the end goes into sequences whose lengths are powers of two, which need no padding.
    while used:
        size = 1 << (used.bit_length() - 1)
        part, rest = _split(rest, size)
        close(part, size)
        used -= size
    yield table()


def _split(parts: list[tuple[int, bytes, int, int]], size: int) -> tuple[list, list]:
    """The parts with the first ``size`` tokens, and the others."""
    for k, (doc_id, ids, start, total) in enumerate(parts):
        n = len(ids) // 4
        if n > size:
            return (parts[:k] + ([(doc_id, ids[:4 * size], start, total)] if size else []),
                    [(doc_id, ids[4 * size:], start + size, total), *parts[k + 1:]])
        size -= n
    return parts, []


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece of a document.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read.  Each document's tokens are followed by ``end_id``; a null or empty
    text is that id alone.  ``ids`` holds the piece's token ids as little-endian
    32-bit integers; a sequence is its pieces' ids in the order of ``offset``.
    Documents are cut where a sequence is full.  Only
    the last few sequences of each partition are shorter, and their lengths are
    powers of two, so that none needs padding.  ``sequence_id`` is unique,
    ``offset`` the piece's place in its sequence.  Repeated rows are packed as
    often as they occur.
    """
    keyed = docs.select("doc_id", "text").mapInArrow(_with_keys, "doc_id long, text string, key long")
    # The id and a hash of the text divide documents of equal key between partitions.
    ordered = keyed.repartitionByRange("key", "doc_id", F.xxhash64("text")).sortWithinPartitions("key", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(lambda batches: _pack(batches, tokenizer, end_id, length), RESULT)
