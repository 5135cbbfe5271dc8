"""Price arithmetic and display formats as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def implied_probability(price: str | Column) -> Column:
    """``1 / price`` for a positive decimal price, else NULL (margin kept)."""
    p = _c(price)
    return F.when(p > 0, F.lit(1.0) / p)


def edge(model_prob: str | Column, implied: str | Column) -> Column:
    """Model probability minus implied probability (NULL without a price)."""
    return _c(model_prob) - _c(implied)


def american_odds(price: str | Column) -> Column:
    """US moneyline text of a decimal price; halves round to even.

    ``>= 2``: ``+round((p - 1) * 100)``; between 1 and 2:
    ``-round(100 / (p - 1))``; NULL, 1 or less gives NULL.
    """
    p = _c(price)
    plus = F.concat(F.lit("+"), F.bround((p - 1) * 100, 0).cast("long").cast("string"))
    minus = F.concat(F.lit("-"), F.bround(F.lit(100.0) / (p - 1), 0).cast("long").cast("string"))
    return F.when(p >= 2, plus).when(p > 1, minus)


def to_percent(x: str | Column) -> Column:
    """A probability or edge, possibly stored as text, times 100; text that is
    not a number becomes NULL."""
    return _c(x).try_cast("double") * 100


def percent_text(x: str | Column) -> Column:
    """``x * 100`` with one decimal (halves to even) and a '%'; NULL stays NULL.

    A small negative value keeps its sign: -0.0004 is '-0.0%'.  Text input
    is coerced to a number first (see ``to_percent``).
    """
    v = to_percent(x)
    rounded = F.bround(v, 1)
    plain = F.when(F.abs(rounded) < 1e7, rounded.cast("string")).otherwise(
        F.coalesce(rounded.try_cast("decimal(38,1)").cast("string"), rounded.cast("string")))
    text = F.when((v < 0) & (rounded == 0), F.lit("-0.0")).otherwise(plain)
    return F.when(v.isNotNull(), F.concat(text, F.lit("%")))


def edge_class(x: str | Column) -> Column:
    """'positive', 'negative' or 'none' (zero or NULL), before any rounding."""
    e = _c(x)
    return F.when(e > 0, "positive").when(e < 0, "negative").otherwise("none")
