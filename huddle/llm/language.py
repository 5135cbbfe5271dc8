"""Language identification with error-correcting output codes.

Each language has a codeword of bits; for every bit a linear classifier over hashed byte n-grams
tells from a text whether it is set. A text gets the language whose codeword has the least loss,
each bit weighted by how well its classifier does on the training texts. Where the runner-up is
nearly as close, the answer is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.words import slices
from huddle.session import ship_package

FEATURES = 2048
MOST_ROWS = 4_000
LEAST_ROWS = 50
UNKNOWN = "und"
AMBIGUOUS = 0.1


def features(text: str) -> np.ndarray:
    """Counts of hashed 1- to 3-byte sequences of the whole lower-cased text, damped and of unit length."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    counts = np.bincount(raw, minlength=FEATURES).astype(np.float64)
    pairs = raw[:-1] * np.uint32(257) + raw[1:]
    triples = pairs[:-1] * np.uint32(257) + raw[2:]
    for grams in (pairs, triples):
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of n languages; every two differ in about half of the bits."""
    if n <= 1:
        return np.ones((n, 1))
    if n <= 7:  # every way to part the languages in two
        bits = np.arange(1, 1 << (n - 1))
        return np.where((bits >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    drawn = np.random.default_rng(0)
    best = max((drawn.choice([-1.0, 1.0], (n, 10 * n.bit_length())) for _ in range(200)), key=lambda c: -np.max(c @ c.T - 1e9 * np.eye(n)))
    return best


@dataclass
class LanguageModel:
    """Classifiers by bit (``weights``, the last row is the offset), their ``trust``, and the ``codes``."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per row of features the language's number, its share of certainty, and whether it is ambiguous."""
        margins = values @ self.weights[:-1] + self.weights[-1]
        losses = np.log1p(np.exp(-np.clip(4 * margins[:, None, :] * self.codes[None], -30, 30))) @ self.trust
        near = np.exp(-(losses - losses.min(axis=1, keepdims=True)) * len(self.trust))
        share = near / near.sum(axis=1, keepdims=True)
        order = np.sort(losses, axis=1)
        close = np.zeros(len(values), dtype=bool) if order.shape[1] < 2 else order[:, 1] - order[:, 0] < AMBIGUOUS
        return losses.argmin(axis=1), share.max(axis=1), close


def fit(values: np.ndarray, languages: list[str], ridge: float = 0.3) -> LanguageModel:
    """Ridge classifiers on rows of ``features`` for the codeword bits, each language weighing the same."""
    names = sorted(set(languages))
    which = np.array([names.index(x) for x in languages])
    values = np.column_stack([values, np.ones(len(values), dtype=np.float32)])
    codes = codewords(len(names))
    weight = ((1 / np.bincount(which))[which] * len(which) / len(names)).astype(np.float32)
    gram = (values * weight[:, None]).T @ values + ridge * np.eye(values.shape[1])
    weights = np.linalg.solve(gram, (values * weight[:, None]).T @ codes[which])
    right = np.average(np.sign(values @ weights) == codes[which], axis=0, weights=weight)
    trust = np.log(np.clip(right, 0.51, 0.999) / (1 - np.clip(right, 0.51, 0.999)))
    return LanguageModel(names, codes, weights, trust / trust.sum())


def quota(counts: Iterable[int], most: int) -> int:
    """How many rows each language may have so that all have ``most`` together; ``LEAST_ROWS`` at least."""
    ordered, left = sorted(counts), most
    for i, n in enumerate(ordered):
        even = left // (len(ordered) - i)
        if n > even:
            return max(even, LEAST_ROWS)
        left -= n
    return max(most, LEAST_ROWS)


def training_sample(docs: DataFrame, most: int = MOST_ROWS) -> tuple[np.ndarray, list[str]]:
    """Features and languages of about ``most`` rows that have both text and language, the same at each run.

    Each language has the same ``quota``; one with fewer rows gives all of them, so that every
    language is learned, however rare. The bound holds at any size of ``docs``: a linear model of this width gains little from more rows.
    Features come from whole texts and are made in the tasks; only they reach the driver.
    """
    ship_package(docs.sparkSession)
    order = F.xxhash64("doc_id", F.lit("fit"))
    rows = docs.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return np.zeros((0, FEATURES), dtype=np.float32), []
    each = quota(counts.values(), most)
    # Rows go by their place in units of the language's quota; rows of languages within it come first.
    scale = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, n / each if n > each else 0.0)])
    place = F.pmod(order, F.lit(1 << 40)) / float(1 << 40) * scale[F.col("lang")]
    chosen = rows.select("text", "lang", order.alias("h"), place.alias("place")).where("place < 1.5")
    total = sum(min(n, each) for n in counts.values())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = pa.array([features(t).tobytes() for t in part["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([part["place"], part["h"], part["lang"], made], ["place", "h", "lang", "features"])

    found = chosen.mapInArrow(run, "place double, h long, lang string, features binary").orderBy("place", "h", "lang", "features").limit(total).collect()
    return np.array([np.frombuffer(r["features"], dtype=np.float32) for r in found]).reshape(-1, FEATURES), [r["lang"] for r in found]


def predicted(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``lang_pred``, ``score`` and ``ambiguous``, in one pass without a shuffle.

    A text that is null or has no letter is ``und`` with score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in slices(batches):
            texts = part["text"].to_pylist()
            lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            names, score, close = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            for at in range(0, len(lettered), 512):
                rows = lettered[at : at + 512]
                which, score[rows], close[rows] = known.decode(np.array([features(texts[i]) for i in rows]))
                for i, k in zip(rows, which, strict=True):
                    names[i] = known.languages[k]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(names, pa.string()), pa.array(score), pa.array(close)], [*keep, "lang_pred", "score", "ambiguous"])

    schema = docs.select(keep).schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return docs.select(*keep, "text").mapInArrow(run, schema)


def held_out() -> Column:
    """A third of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, predicted from its text by a model fitted on documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", held_out().alias("held_out"))
    values, languages = training_sample(docs.where(~F.col("held_out")))
    if not languages:
        return docs.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return predicted(docs.drop("lang"), fit(values, languages), ["doc_id", "held_out"])
