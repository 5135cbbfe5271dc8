"""Spark-native analytics for head-to-head competitions.

Play-by-play event rows become per-team game statistics, leakage-free form,
rest days and Elo ratings; those feed win-probability models that are trained
on time-ordered splits and used to score upcoming matchups against bookmaker
odds.  Every step is a DataFrame transformation, so many leagues and seasons
are processed at once by the cluster.

Layout:

* ``huddle.sources``   -- declared schemas, readers, validation, stored tables
* ``huddle.functions`` -- column expressions (play flags, odds arithmetic)
* ``huddle.operators`` -- DataFrame -> DataFrame building blocks
* ``huddle.plans``     -- whole jobs taking ``(spark, data_dir)``
* ``huddle.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
