"""Joins on hotel id that stay fast when one hotel holds much of the data.

The weather and hotel tables are fixed in size for a data set, but that size
still grows with the number of hotels, so they are broadcast only after a
count proves them small. Beyond the bound the join shuffles, and the
hottest hotels are split off: their few dimension rows are broadcast, or, if
even those are too many, the hot keys are salted across many tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# About 60 bytes per projected weather row: a million rows is ~60 MB per
# executor, well inside any executor's memory.
DEFAULT_BROADCAST_ROWS = 1_000_000
# A key holding at least this share of the big side is handled apart.
DEFAULT_HOT_SHARE = 0.01
DEFAULT_SALTS = 64


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Whether a static relation has at most ``max_rows`` rows; each task counts its own."""
    return df.count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``broadcast(df)`` if it is proven small, else ``df`` unchanged."""
    if fits_broadcast(df, max_rows):
        return F.broadcast(df), True
    log.info("relation exceeds %d rows; it will be shuffled, not broadcast", max_rows)
    return df, False


def hot_keys(big: DataFrame, key: str, min_share: float = DEFAULT_HOT_SHARE) -> list:
    """Keys that hold at least ``min_share`` of the rows of ``big``.

    At most ``1 / min_share`` keys can qualify, so the list brought to the
    driver is bounded. Counting is a partial aggregate: each task combines its
    own rows first, so a hot key does not overload one reducer.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    # The total is summed from the per-key counts (null keys included), so the
    # big side is scanned and shuffled once; the subquery reuses that exchange.
    total = counts.select(F.sum("_rows")).scalar()
    rows = (counts.where(F.col(key).isNotNull() & (F.col("_rows") >= total * F.lit(min_share)))
            .select(key).collect())
    return [r[0] for r in rows]


def join_dimension(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   hot_share: float = DEFAULT_HOT_SHARE,
                   salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join a large fact relation to a static relation on one key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys
    never match. The result has the columns of ``big`` followed by the other
    columns of ``small`` (none for semi and anti joins).
    """
    small_b, fits = checked_broadcast(small, max_broadcast_rows)
    if fits:
        return big.join(small_b, key, how)
    if big.isStreaming:  # its keys can't be counted beforehand
        return salted_join(big, small, key, how, salts)
    keys = hot_keys(big, key, hot_share)
    if not keys:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(keys)
    big_hot = big.where(is_hot)
    big_cold = big.where(~is_hot | F.col(key).isNull())
    small_hot = small.where(is_hot)
    small_cold = small.where(~is_hot)
    cold = big_cold.join(small_cold, key, how)
    small_hot_b, hot_fits = checked_broadcast(small_hot, max_broadcast_rows)
    if hot_fits:
        hot = big_hot.join(small_hot_b, key, how)
    else:
        hot = salted_join(big_hot, small_hot, key, how, salts)
    return cold.unionByName(hot)


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Spread each key of ``big`` over ``salts`` tasks.

    Every row of ``big`` takes a salt from a hash of its values; every row of ``small`` is copied once
    per salt, so each pair still meets exactly once. Only for inner, left,
    semi and anti joins, where each row of ``big`` is judged on its own.
    """
    # A retried task gives the same salts, in whatever order it sees its rows.
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salts)).cast("int"))
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
