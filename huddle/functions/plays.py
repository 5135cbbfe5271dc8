"""Per-play flags as column expressions (JVM-side, code-generated)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_play() -> Column:
    """A real snap: ``play_type`` present and not ``no_play``."""
    return F.coalesce(F.col("play_type") != "no_play", F.lit(False))


def turnover() -> Column:
    """Interception or lost fumble; NULL counts as 0 and both count once."""
    return ((F.coalesce(F.col("interception"), F.lit(0)) != 0)
            | (F.coalesce(F.col("fumble_lost"), F.lit(0)) != 0))


def success() -> Column:
    """Positive expected points added; a missing EPA is a failure, never NULL."""
    return F.coalesce(F.col("epa") > 0, F.lit(False))


def passer() -> Column:
    """Who threw, as the description names them: what stands between the last bracketed
    remark and the first ``pass``; NULL where nothing does."""
    desc = F.col("desc")
    before = F.when(desc.contains(" pass "), F.substring_index(desc, " pass ", 1))
    return F.nullif(F.trim(F.substring_index(before, ") ", -1)), F.lit(""))
