"""Ranked lexical search by blocked matrix products.

Queries and documents meet in dense tiles: a tile of query items against the terms of their own
vocabulary that occur in a tile of documents, times the impact of each such term in each document. All
entries are whole numbers, and sums within one product stay below 2^53, so float64 products from BLAS
are exact in any order. Each task keeps the best documents of every item as tiles go by, equal scores in
order of ``doc_id``, and only these lists are shuffled.

Items come in blocks of about ``BLOCK_BYTES`` of text, so what is sent to the executors has a fixed
size; each block takes two passes over the documents, one to count terms and one to rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.llm.words import slices
from huddle.session import ship_package

TOP = 20
BLOCK_BYTES = 8_000_000
ITEM_TILE = 512
TERM_TILE = 4096
DOC_TILE = 1024
IMPACT = 1_000_000  # no impact is larger
EXACT = (2**53 - 1) // IMPACT  # weights in one product may add up to this
NO_ID = -(2**63)
#: Digits, letters in lower case and all beyond ASCII stay; anything else parts terms.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_CLEAN).split()


@dataclass
class Tile:
    """The terms of some items: sorted distinct ``columns``, and for each item and term a weight."""

    columns: np.ndarray
    item: np.ndarray
    column: np.ndarray
    weight: np.ndarray
    n_items: int


def tiles(items: list[list[bytes]], vocabulary: dict[bytes, int], weights: np.ndarray) -> list[Tile]:
    """Items in order, ``ITEM_TILE`` at a time, each term weighted by how often the item has it."""
    out = []
    for at in range(0, len(items), ITEM_TILE):
        part = [Counter(map(vocabulary.__getitem__, item)) for item in items[at : at + ITEM_TILE]]
        row = np.repeat(np.arange(len(part)), [len(c) for c in part])
        term = np.fromiter(chain.from_iterable(part), dtype=np.int64, count=row.size)
        count = np.fromiter(chain.from_iterable(c.values() for c in part), dtype=np.int64, count=row.size)
        columns, column = np.unique(term, return_inverse=True)
        out.append(Tile(columns, row, column, count * weights[term], len(part)))
    return out


def hits(texts: list[str | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per document, and for each document and term of the vocabulary in it: both numbers and the count."""
    split = [terms(t) for t in texts]
    lengths = np.array([len(s) for s in split], dtype=np.int64)
    found = np.fromiter(map(vocabulary.get, chain.from_iterable(split), repeat(-1)), dtype=np.int64, count=int(lengths.sum()))
    doc = np.repeat(np.arange(len(texts)), lengths)
    pairs, count = np.unique((doc * len(vocabulary) + found)[found >= 0], return_counts=True)
    return lengths, *np.divmod(pairs, max(1, len(vocabulary))), count


def scores(tile: Tile, n_docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
    """The score of each document for each item of a tile, exact in 64 bits."""
    out = np.zeros((tile.n_items, n_docs), dtype=np.int64)
    column = np.searchsorted(tile.columns, term)
    known = np.append(tile.columns, -1)[column] == term
    doc, column, impact = doc[known], column[known], impact[known]
    present = np.unique(column)
    place = np.full(tile.columns.size, -1)
    place[present] = np.arange(present.size)
    shared = place[tile.column] >= 0
    for at in range(0, present.size, TERM_TILE):
        width = min(TERM_TILE, present.size - at)
        mine = shared & (place[tile.column] >= at) & (place[tile.column] < at + width)
        weights = np.zeros((tile.n_items, width), dtype=np.int64)
        weights[tile.item[mine], place[tile.column[mine]] - at] = tile.weight[mine]
        theirs = (place[column] >= at) & (place[column] < at + width)
        impacts = np.zeros((width, n_docs))
        impacts[place[column[theirs]] - at, doc[theirs]] = impact[theirs]
        total = np.cumsum(weights, axis=1)
        for low in range(0, int(total[:, -1].max(initial=0)), EXACT):  # one step, but for extremely long items
            share = np.diff(np.clip(total, low, low + EXACT), axis=1, prepend=low)
            out += (share.astype(np.float64) @ impacts).astype(np.int64)
    return out


class Best:
    """The ``top`` highest scores of each item so far; equal ones by ascending document."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        self.lists = [(np.empty(0, dtype=np.int64),) * 2] * n_items
        self.least = np.ones(n_items, dtype=np.int64)  # what a document must reach

    def add(self, first: int, found: np.ndarray, docs: np.ndarray) -> None:
        least = self.least[first : first + len(found)]
        for row in np.flatnonzero((found.max(axis=1, initial=0) >= least)):
            at = np.flatnonzero(found[row] >= least[row])
            score, doc = (np.concatenate(x) for x in zip(self.lists[first + row], (found[row, at], docs[at]), strict=True))
            order = np.lexsort((doc, -score))[: self.top]
            self.lists[first + row] = score[order], doc[order]
            if order.size == self.top:
                self.least[first + row] = score[order[-1]]


def _counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and the documents that hold each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    size = len(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, dtype=np.int64)
        for part in slices(batches):
            lengths, _, term, _ = hits(part["text"].to_pylist(), shared.value)
            total[:size] += np.bincount(term, minlength=size)
            total[size:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    total = np.zeros(size + 2, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row.term] = row.n
    return int(total[size]), int(total[size + 1]), total[:size]


def _ranked_block(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """The candidates of each task for the items (``item_id``, text) of one block."""
    split = [terms(text) for _, text in items]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    n_docs, n_terms, holding = _counts(docs, vocabulary)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, tiles(split, vocabulary, weights), [i for i, _ in items]))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, blocks, ids = shared.value
        best = Best(len(ids), top)
        for batch in slices(batches):
            for at in range(0, batch.num_rows, DOC_TILE):
                part = batch.slice(at, DOC_TILE)
                lengths, doc, term, count = hits(part["text"].to_pylist(), vocabulary)
                long = 75 + np.array([25 * n * n_docs // max(1, n_terms) for n in lengths.tolist()], dtype=np.int64)
                impact = 1_000_000_000 * count // (1000 * count + 12 * long[doc])
                names = part["doc_id"].fill_null(NO_ID).to_numpy()
                for k, tile in enumerate(blocks):
                    best.add(k * ITEM_TILE, scores(tile, part.num_rows, doc, term, impact), names)
        sizes = [len(s) for s, _ in best.lists]
        score, doc = (np.concatenate(x) for x in zip(*best.lists, strict=True))
        item = np.repeat(np.arange(len(ids)), sizes)
        known = pa.array(ids, pa.int64()).take(pa.array(item))
        yield pa.RecordBatch.from_arrays([known, pa.array(item), pa.array(doc, mask=doc == NO_ID), pa.array(score)], ["item_id", "item", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(rank, "item_id long, item long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) with the highest scores above 0 for each row of ``queries`` (``item_id``, ``text``).

    A term counts more the fewer documents have it, and the more often a document has it for its length.
    Equal scores rank by ``doc_id``, null first. Equal query rows count once; rows of one id with other texts
    are ranked apart. Null texts have no terms; items without terms in common with any document have no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = queries.select("item_id", "text").where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    parts = []
    for block in range(blocks):
        items = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if items:
            parts.append(_ranked_block(docs, [tuple(r) for r in items], top))
    if not parts:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, parts)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest in words to each benchmark item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked(docs, items)
