"""The stages of the corpus pipeline, one after the other, on a small table with an extra column."""

from __future__ import annotations

import re

import corpus_pipeline
from huddle.llm import pseudonyms
from pyspark.sql import functions as F


def test_all_stages(spark, sf01):
    start = spark.read.parquet(f"{sf01}/documents.parquet")
    docs = start.select("*", F.lit(-7).alias("n_words"), F.col("doc_id").alias("size"))
    known = {r.doc_id: r for r in docs.collect()}
    kept = [known.keys()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf01).checkpoint()
        assert docs.columns == columns, name
        rows = docs.collect()
        assert rows and all(r.n_words == -7 and r.size == r.doc_id for r in rows), name
        kept.append({r.doc_id for r in rows})
        assert kept[-1] <= kept[-2]
        if name in ("quality rules", "similar documents"):
            assert all(r == known[r.doc_id] for r in rows)
        if name == "personal data":
            assert kept[-1] == kept[-2]
            assert not [m for r in rows for m in re.findall(pseudonyms.DATE.replace(r"\p{L}", ""), r.text) if m in known[r.doc_id].text]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == kept[-1]


def test_the_whole_run(spark, sf01):
    assert corpus_pipeline.run(spark, sf01).where("length > 0").count() > 0
