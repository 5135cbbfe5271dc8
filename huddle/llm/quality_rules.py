"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Each rule compares one share of a text (symbols, capitals, repeated lines, repeated words) with a
cutoff. Cutoffs are chosen per stratum on labelled documents: the rules are tightened step by step in
a fixed order, and each joint setting is tested with an exact binomial test of "more than ``risk`` of
the good documents are rejected". A rule whose next step fails the test, or alone takes more than its
share of the risk, keeps its cutoff; the others go on at a smaller error probability. All tests
together share the error probability ``delta``, so that with probability ``1 - delta`` no stratum
loses more than ``risk`` of its good documents to these rules. With four strata, 218 good documents
suffice for a stratum to get cutoffs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from huddle.llm.words import slices
from huddle.session import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

#: Rule name: the share it limits, as (part, whole); in the order in which the rules are tightened.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05]
LENIENT = 6
#: Steps as (rule, cutoff) numbers: all rules in turn through the lenient cutoffs, then one rule after the other.
STEPS = [(r, i) for i in range(LENIENT) for r in range(len(RULES))] + [(r, i) for r in range(len(RULES)) for i in range(LENIENT, len(CUTOFFS))]


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; null counts as empty."""
    words = WORD.findall(text or "")
    if not words:
        return (0,) * len(MEASURES)
    windows = np.fromiter(map(hash, zip(words, words[1:], words[2:], strict=False)), dtype=np.int64)
    repeated = 0
    if windows.size > 1:
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        found = times[which] > 1
        covered = np.zeros(len(words), dtype=bool)
        for i in range(3):
            covered[i : i + found.size] |= found
        repeated = int(covered.sum())
    lines = [x for x in text.split("\n") if WORD.search(x)]
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    capitals = int(np.count_nonzero((raw >= 65) & (raw <= 90)))
    symbols = sum(text.count(c) for c in SYMBOLS)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, len(lines), capitals


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (with a ``text``) and a long column for each of ``MEASURES``, in one pass without a shuffle.

    Columns of ``docs`` that bear such a name are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop(*MEASURES)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = np.array([measure(t) for t in part["text"].to_pylist()], dtype=np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, values.T)], [*part.schema.names, *MEASURES])

    schema = StructType([*kept.schema.fields, *(StructField(name, LongType()) for name in MEASURES)])
    return kept.mapInArrow(run, schema)


def base_failed() -> F.Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def share(rule: str) -> F.Column:
    part, whole = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def binomial_tail(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` successes in ``n`` trials of probability ``p``."""
    if k >= n:
        return 1.0
    top = math.lgamma(n + 1)
    return min(1.0, math.fsum(math.exp(top - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k + 1)))


def strictest(passed: np.ndarray, counts: np.ndarray, risk: float, error: float) -> dict[str, float]:
    """The certified cutoff of each rule; a rule without one is missing.

    ``counts`` are numbers of good documents, and ``passed`` has for each of them and each rule how many
    of ``CUTOFFS``, from the first on, the documents pass. Which steps failed before decides what is tested
    next. Each such history has an error probability of its own, and all of them add up to ``error``.
    """
    total, level = int(counts.sum()), 0.99 * error
    setting, stopped = np.full(len(RULES), -1), set()
    for r, i in STEPS:
        if r in stopped:
            continue
        tried = setting.copy()
        tried[r] = i
        alone = counts[passed[:, r] <= i].sum()
        together = int(counts[(passed <= tried).any(axis=1)].sum())
        if alone <= total * risk / len(RULES) and binomial_tail(together, total, risk) <= level:
            setting = tried
        else:
            stopped.add(r)
            level /= 100 * len(STEPS)
    return {rule: CUTOFFS[i] for rule, i in zip(RULES, setting, strict=True) if i >= 0}


def certified_cutoffs(
    measures: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, delta: float = 0.05
) -> dict[str | None, dict[str, float]]:
    """Per stratum and rule, the strictest certified cutoff; a rule without one is missing.

    ``measures`` has ``doc_id``, ``stratum`` and ``MEASURES``; ``labels`` has ``doc_id`` and ``quality``
    (1: good). Only counts reach the driver, a row for each stratum and combination of passed cutoffs:
    strata are meant to be few, such as languages. Null labels are ignored; a null stratum is a stratum
    of its own.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    rows = measures.where(~base_failed()).join(good, "doc_id", "left_semi")
    passed = [sum((share(rule) <= cut).cast("int") for cut in CUTOFFS).alias(rule) for rule in RULES]
    strata: dict[str | None, list] = {}
    for row in rows.select(F.col(stratum).alias("stratum"), *passed).groupBy("stratum", *RULES).count().collect():
        strata.setdefault(row["stratum"], []).append([*(row[rule] for rule in RULES), row["count"]])
    out = {}
    for value, found in strata.items():
        table = np.array(found)
        out[value] = strictest(table[:, :-1], table[:, -1], risk, delta / len(strata))
    return out


def verdict(cutoffs: dict[str | None, dict[str, float]], stratum: str = "lang") -> F.Column:
    """True for rows of ``measured`` that pass the base rules and the cutoffs of their stratum."""
    rejected = F.lit(False)
    for value, cuts in cutoffs.items():
        for rule, cut in cuts.items():
            rejected |= F.col(stratum).eqNullSafe(F.lit(value)) & (share(rule) > cut)
    return ~base_failed() & ~rejected


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, whether it fails the base rules, and whether it is kept.

    The narrow measures are stored once in the shared folder; texts are read once and never shuffled.
    Null and empty texts have no words and fail the base rules. Repeated rows each get a row.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = measured(docs.select("doc_id", "lang", "text")).drop("text").checkpoint()
    cutoffs = certified_cutoffs(rows, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return rows.select("doc_id", *MEASURES[:5], base_failed().alias("base_failed"), verdict(cutoffs).alias("kept"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the rules keep, unchanged. Cutoffs come from the labelled ones among them."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id", "quality").distinct()
    labelled = docs.select("doc_id", "lang", "text").join(labels.select("doc_id"), "doc_id", "left_semi")
    cutoffs = certified_cutoffs(measured(labelled), labels)
    own = {c: f"own {c}" for c in docs.columns if c in MEASURES}
    return measured(docs.withColumnsRenamed(own)).where(verdict(cutoffs)).select([F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])
