"""Document fingerprints: sketches that keep every shingle hash below a fixed threshold.

A text's shingles are runs of ``WIDTH`` characters, so languages without blanks work as well. Each has
a 64-bit hash, and the sketch keeps all hashes below ``SHARE`` of the range. As the threshold is the
same for every text, sketches of any size compare and merge: the union of two sketches is the sketch of
both texts, and the part of a short text's hashes found in a long one estimates how much of it the long
one contains. A text too short to have a hash below the threshold is represented by its smallest one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.words import mix, slices, windows
from huddle.session import ship_package

WIDTH = 16
SHARE = 1 / 16
BELOW = int(SHARE * 2**64)
BATCH = 500
COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def sketch(text: str | None) -> np.ndarray:
    """The sorted distinct hashes kept of a text; none for null and empty texts."""
    letters = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not letters.size:
        return letters
    hashes = windows(mix(letters + np.uint64(1)), WIDTH)
    kept = np.unique(hashes[hashes < np.uint64(BELOW)])
    return kept if kept.size else hashes.min(keepdims=True)


def written(hashes: np.ndarray) -> str:
    """A sketch as text: the leading 32 bits of each hash below the threshold, in base 64."""
    return base64.b64encode((hashes >> np.uint64(28)).astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated part of the smaller text that the other contains, 0 to 1. Two empty texts are alike."""
    if not a.size or not b.size:
        return float(a.size == b.size)
    return np.intersect1d(a, b, assume_unique=True).size / min(a.size, b.size)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``sketch`` (array of long) of every row of ``docs``, without a shuffle."""
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [sketch(t).view(np.int64) for t in part["text"].to_pylist()]
            ends = np.cumsum([0] + [len(f) for f in found], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], ["doc_id", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, sketch array<long>")


def merged(rows: DataFrame, *by: str) -> DataFrame:
    """The sketch of all texts of each group, a row per distinct ``hash``, so that no group must fit in a task."""
    hashes = rows.select(*by, F.explode("sketch").alias("hash"))
    return hashes.where(F.col("hash").between(0, BELOW - 1)).distinct()


def contained(rows: DataFrame, whole: DataFrame) -> DataFrame:
    """Per row of ``sketches``, the estimated part ``inside`` of its text found in ``whole``, a merged sketch.

    Texts without a hash below the threshold are too short to tell: null.
    """
    own = rows.withColumn("row", F.monotonically_increasing_id())
    hashes = own.select("row", "doc_id", F.explode_outer("sketch").alias("hash"))
    known = whole.select("hash", F.lit(1).alias("known")).distinct()
    counted = F.col("hash").between(0, BELOW - 1)
    part = F.count(F.when(counted, F.col("known"))) / F.nullif(F.count(F.when(counted, 1)), F.lit(0))
    return hashes.join(known, "hash", "left").groupBy("row", "doc_id").agg(part.alias("inside")).drop("row")


def compared(doc: int | None, text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    """One row of ``compared_with_next``."""
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    changed = sketch(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc, len(text), digest, written(own), written(changed), likeness(own, changed), likeness(own, other)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], [c.split()[0] for c in COMPARED.split(", ")])


def compared_with_next(docs: DataFrame) -> DataFrame:
    """How far each text's fingerprint is from that of the next text and from that of a half edited one.

    The next text is that of the next larger ``doc_id``, and the first after the last. In the edited text
    the last half of the characters gives way to as many from the start of the next. Null texts count as
    empty. Rows of equal ``doc_id`` follow each other; a row without one is followed by itself.

    Texts are dealt into ranges of ``doc_id``, in a single shuffle, and compared as they stream by in order. The first
    row of each range also closes the range before, so that no text misses its next one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = docs.where("doc_id is not null")
    count, least = known.agg(F.count("*"), F.min("doc_id")).first()
    drawn = known.select("doc_id").sample(min(1.0, ranges / max(1, count)), seed=1).collect() if count else []
    starts = np.unique(np.array([r.doc_id for r in drawn] + [least] * (count > 0), dtype=np.int64))

    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        """Twice the number of an id's range; one more where the range starts with it."""
        number = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
        return pd.Series(2 * number + (starts[number] == ids))

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, last = [], None, None
        for batch in slices(batches):
            for number, closing, doc, text in zip(*(batch[c].to_pylist() for c in ("range", "closing", "doc_id", "text")), strict=True):
                if number != last:
                    held, last = None, number
                elif closing and held is None:  # a further row of the id that closed the range
                    continue
                now = (doc, text or "", sketch(text))
                if held is not None:
                    rows.append(compared(*held, *now[1:]))
                held = None if closing else now
                if len(rows) >= BATCH:
                    yield _batch(rows)
                    rows = []
        if rows:
            yield _batch(rows)

    def alone(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _batch([compared(None, t or "", sketch(t), t or "", sketch(t)) for t in batch["text"].to_pylist()])

    here = F.struct(F.expr("place div 2").alias("range"), F.lit(False).alias("closing"))
    before = F.struct(F.expr(f"pmod(place div 2 - 1, {max(1, starts.size)})").alias("range"), F.lit(True).alias("closing"))
    dealt = known.select("doc_id", "text", place("doc_id").alias("place")).select("doc_id", "text", F.explode(F.when(F.col("place") % 2 == 1, F.array(here, before)).otherwise(F.array(here))).alias("to"))
    ordered = dealt.select("to.*", "doc_id", "text").repartition("range").sortWithinPartitions("range", "closing", "doc_id", F.xxhash64("text"))
    return ordered.mapInArrow(stream, COMPARED).unionByName(docs.where("doc_id is null").select("text").mapInArrow(alone, COMPARED))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it tells a half edited text from an unrelated one."""
    return compared_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))
