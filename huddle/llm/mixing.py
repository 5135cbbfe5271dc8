"""Mixes sources to target weights by pivotal dependent rounding.

A source's target divided by its size gives every document the same expected number of copies. Its
whole part is taken; the fraction is rounded pivotally: two documents at a time trade probability,
weighted by their sizes, until one of them is settled at 0 or 1, and the other goes on. The words a
source gives thus stay the same at every trade. Documents trade in small blocks; the one that each
block leaves open goes up a tree of blocks, until one per source remains, which is drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK = 128
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def uniform(*values: Column | str) -> Column:
    """A number from 0 to below 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *values), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its size, its number of documents and its target in words.

    Sources by code point, null last, weigh 1, 2, 3, repeating, and share the size of all. None is
    asked for more than ``MOST_COPIES`` times its size; the excess is shared by weight among the rest.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    by_room = W.orderBy("room", F.col("source").asc_nulls_last())
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    per = per.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    per = per.withColumn("limit", F.lit(float(MOST_COPIES)) * F.col("source_size")).withColumn("room", F.col("limit") / F.col("weight"))
    before = by_room.rowsBetween(W.unboundedPreceding, -1)
    rest = by_room.rowsBetween(0, W.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    per = per.withColumn("level", left / F.sum("weight").over(rest))
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    target = F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return per.select("source", "source_size", "docs", target.alias("target"))


def _trade(open_: Column, item: Column) -> Column:
    """Two open documents trade until one is settled: a struct of the settled and the open one."""
    p, q, a, b = open_["p"], item["p"], open_["mass"], item["mass"]
    up = F.least(1 - p, q * b / a)  # what p gains if q gives
    down = F.least(p, (1 - q) * b / a)
    rises = uniform(open_["h"], item["h"]) * (up + down) < down
    new_p = F.when(rises, p + up).otherwise(p - down)
    new_q = F.when(rises, q - up * a / b).otherwise(q + down * a / b)
    first_settled = F.when(rises, up >= 1 - p).otherwise(down >= p)
    one, other = open_.withField("p", new_p), item.withField("p", new_q)
    settled = F.when(first_settled, one).otherwise(other)
    return F.struct(settled.withField("p", F.round(settled["p"])).alias("settled"), F.when(first_settled, other).otherwise(one).alias("open"))


def _round_block(items: Column) -> Column:
    """Settles all documents of a block but one: a struct of the settled ones and the open one."""

    def step(state: Column, item: Column) -> Column:
        return F.transform(F.array(_trade(state["open"], item)), lambda t: F.struct(F.concat(state["done"], F.array(t["settled"])).alias("done"), t["open"].alias("open")))[0]

    start = F.struct(F.slice(items, 1, 0).alias("done"), items[0].alias("open"))
    return F.aggregate(F.slice(items, 2, BLOCK * 1000), start, step)


def copies(docs: DataFrame) -> DataFrame:
    """Per distinct (``doc_id``, text, source) of ``docs``: ``size``, ``source_size``, ``target``, ``copies`` and ``repeats``.

    ``size`` counts blank-separated words (null text: 0). Rows alike in all three are rounded as one
    and each get the same ``copies``; ``repeats`` tells how many there are. Reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("h"))
    rows = rows.groupBy("doc_id", "source", "size", "h").agg(F.count("*").alias("repeats")).checkpoint()
    totals = source_targets(rows.withColumn("size", F.col("size") * F.col("repeats"))).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    named = totals.withColumnRenamed("source", "name")
    rated = rows.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("rate", rate)
    blocks = F.ceil(F.col("docs") / BLOCK)
    item = F.struct("h", "doc_id", "size", "repeats", (F.col("rate") - F.floor("rate")).alias("p"), F.greatest(F.col("size") * F.col("repeats"), F.lit(1)).cast("double").alias("mass"))
    level = rated.select("source", F.pmod(F.xxhash64("h", F.lit("block")), blocks).alias("block"), item.alias("item"))
    most = totals.agg(F.max("docs")).first()[0] or 0
    count = -(-most // BLOCK)
    done = []
    while True:
        rounded = level.groupBy("source", "block").agg(F.sort_array(F.collect_list("item")).alias("items"))
        rounded = rounded.select("source", "block", _round_block(F.col("items")).alias("r")).checkpoint()
        done.append(rounded.select("source", F.explode("r.done").alias("item")))
        level = rounded.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("r.open").alias("item"))
        if count <= 1:
            break
        count = -(-count // BLOCK)
    drawn = F.when(uniform("item.h") < F.col("item.p"), 1.0).otherwise(0.0)
    settled = level.select("source", F.col("item").withField("p", drawn).alias("item"))
    for part in done:
        settled = settled.unionByName(part)
    out = settled.join(named, F.col("source").eqNullSafe(F.col("name"))).withColumn("rate", rate)
    n = (F.floor("rate") + F.col("item.p")).cast("long")
    return out.select("item.doc_id", "item.h", "source", "item.size", "source_size", "target", n.alias("copies"), "item.repeats")


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted; a row per document."""
    rows = copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    rows = rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    took = copies(docs).where("copies > 0").select(F.col("h").alias("_h"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
    joined = docs.join(took, (F.xxhash64("doc_id", "text") == F.col("_h")) & F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)
