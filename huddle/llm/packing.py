"""Packs tokenized documents into training sequences of balanced attention cost.

A piece of n tokens costs ``n + quadratic * n * n``. Within a window of documents, pieces go in
descending order to the cheapest sequence that still has room; what fits nowhere whole is cut to
fill the room that is left. Each task packs the documents it reads, so nothing is shuffled, and
only the last window of a task can leave room at the end.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from huddle.llm.words import slices
from huddle.session import ship_package

CAPACITY = 2048
END = 1
WINDOW_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000
QUADRATIC = 1 / 4096
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class WordEncoder:
    """Token ids of texts, word by word, for a tokenizer that lowers case and drops white space.

    Such a tokenizer never joins characters across blanks, so each distinct word is encoded once
    and remembered, up to ``CACHED_WORDS`` words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        core = text.rstrip(".,")
        if len(core) < len(text) and core[-1:].isascii() and core[-1:].isalpha():  # a sentence's end is a token of its own
            return self.one(core.encode()) + self.one(text[len(core) :].encode())
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def one(self, word: bytes) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            ids = self.known[word] = self._encode(word)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
        return np.frombuffer(b"".join(map(self.one, words)), dtype="<u4")


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file."""
    return WordEncoder(path)


def assign(lengths: list[int], capacity: int = CAPACITY, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) for documents of these lengths, all over 0."""
    pieces = [(min(capacity, n - at), doc, at) for doc, n in enumerate(lengths) for at in range(0, n, capacity)]
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    count = -(-sum(lengths) // capacity)
    costs, used = np.zeros(count), np.zeros(count, dtype=np.int64)
    queue = [(0.0, s) for s in range(count)]  # sequences with room, and entries whose cost is out of date
    out = []

    def cheapest() -> int:
        while queue[0][0] != costs[queue[0][1]]:
            heapq.heappop(queue)
        return queue[0][1]

    def put(doc: int, at: int, n: int, s: int) -> None:
        out.append((doc, at, n, s, int(used[s])))
        used[s] += n
        costs[s] += n + quadratic * n * n
        if used[s] < capacity:
            heapq.heappush(queue, (float(costs[s]), s))

    for n, doc, at in pieces:
        s = cheapest()
        if used[s] + n > capacity:
            fits = np.flatnonzero(used + n <= capacity)
            s = int(fits[costs[fits].argmin()]) if fits.size else s
        while n:
            part = min(n, capacity - int(used[s]))
            put(doc, at, part, s)
            at, n = at + part, n - part
            if n:
                s = cheapest()
    return out


def packed(docs: DataFrame, tokenizer: str, checksums: bool = False) -> DataFrame:
    """A row per piece of a document, with its token ids and its place in a sequence.

    With ``checksums``, ``ids_crc32`` stands for ``ids``: the CRC-32 of the ids as little-endian 32-bit numbers.

    A document is its ids followed by ``END``; a null or empty text is ``END`` alone. ``start`` counts
    the document's ids before the piece, ``offset`` those before it in its sequence. A document
    longer than a window is packed in several. Sequence ids are unique, not consecutive.
    """

    ship_package(docs.sparkSession)
    def window(ids: list, texts: list[np.ndarray], base: list[tuple[int, int]], first: int) -> Iterator[pa.RecordBatch]:
        rows = assign([len(t) for t in texts])
        rows.sort(key=lambda r: (r[3], r[4]))
        for k in range(0, len(rows), 2000):
            part = rows[k : k + 2000]
            tokens = [texts[d][at : at + n] for d, at, n, _, _ in part]
            if checksums:
                last = pa.array([zlib.crc32(t.astype("<u4", copy=False).tobytes()) for t in tokens], pa.int64())
            else:
                ends = np.cumsum([0] + [r[2] for r in part], dtype=np.int32)
                last = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[r[0]] for r in part], pa.int64()),
                    pa.array([r[1] + base[r[0]][0] for r in part], pa.int64()),
                    pa.array([r[2] for r in part], pa.int64()),
                    pa.array([base[r[0]][1] for r in part], pa.int64()),
                    pa.array([first + r[3] for r in part], pa.int64()),
                    pa.array([r[4] for r in part], pa.int64()),
                    last,
                ],
                [c.split()[0] for c in schema.split(", ")],
            )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        first = TaskContext.get().partitionId() << 40
        ids, texts, base, held = [], [], [], 0
        for part in slices(batches):
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                tokens = np.append(encode(text), np.uint32(END))
                for at in range(0, len(tokens), WINDOW_TOKENS):
                    ids.append(doc)
                    texts.append(tokens[at : at + WINDOW_TOKENS])
                    base.append((at, len(tokens)))
                    held += len(texts[-1])
                    if held >= WINDOW_TOKENS:
                        yield from window(ids, texts, base, first)
                        first += -(-held // CAPACITY)
                        ids, texts, base, held = [], [], [], 0
        if ids:
            yield from window(ids, texts, base, first)

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, " + ("ids_crc32 long" if checksums else "ids array<int>")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed, each piece with a checksum of its ids. ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packed(docs, tokenizer_file(tokenizer_dir), checksums=True)


def tokenizer_file(folder: str | None = None) -> str:
    import os

    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
