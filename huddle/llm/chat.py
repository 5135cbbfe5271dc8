"""Chat formatting from every participant's view.

For each participant of a conversation the dialogue is rendered once, with that speaker as the
assistant and the others as named users. A mask marks the turns to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MOST_TURNS = 1000


def perspectives(turns: DataFrame, most_turns: int = MOST_TURNS) -> DataFrame:
    """Dialogues by ``conv_id`` and ``speaker``.

    A conversation of more than ``most_turns`` turns comes in parts of that many, numbered by ``block`` from 0,
    so that none is too long for a row; all others are whole. ``messages`` has each turn's role, name, text and mask;
    ``text`` joins them, and ``mask`` has the start and length, in characters of ``text``, of what the
    speaker said. A row repeated in all of conversation, turn, role and text is said once; other rows
    with equal turns go by role and text. Null texts are empty, null roles are ``unknown``, null
    turns come first; rows without a conversation make one of their own.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    speakers = said.select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    placed = said.withColumn("block", F.floor((place - 1) / most_turns))
    blocks = placed.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))

    def own(t: Column) -> Column:
        return t["role"] == F.col("speaker")

    message = F.transform(
        "said",
        lambda t: F.struct(
            F.when(own(t), "assistant").otherwise("user").alias("role"),
            F.when(~own(t), t["role"]).alias("name"),
            t["text"].alias("text"),
            own(t).alias("mask"),
        ),
    )

    def head(m: Column) -> Column:
        return F.concat(F.lit("<|"), m["role"], F.coalesce(F.concat(F.lit(" "), m["name"]), F.lit("")), F.lit("|>\n"))

    def add(state, m):
        start = state["at"] + F.length(head(m))
        span = F.when(m["mask"], F.array(F.struct(start.alias("start"), F.length(m["text"]).alias("length")))).otherwise(F.slice(state["spans"], 1, 0))
        return F.struct((start + F.length(m["text"]) + 1).alias("at"), F.concat(state["spans"], span).alias("spans"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate("messages", F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    rows = blocks.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn("messages", message)
    text = F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["text"], F.lit("\n"))), "")
    return rows.select("conv_id", "speaker", "block", "messages", text.alias("text"), spans.alias("mask"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from the view of each of their participants."""
    return perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
