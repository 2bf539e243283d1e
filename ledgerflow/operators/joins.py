"""Joins of a large, possibly skewed side to a side with few rows per key.

When one key can hold a large share of the big side (a clearing account
carries a tenth of all legs), a plain shuffle join sends all of that key's
rows to one task.  ``skew_split_join`` deals the rows of such keys to several tasks:

1. the big side is counted per key, where the hot key itself is reduced before the shuffle,
   and the counts are stored, so that they cost one scan;
2. a key that holds more than ``hot_share`` of the rows is cut into pieces of
   that share; there are at most ``1 / hot_share`` such keys and twice as many pieces;
3. the small side repeats its rows of hot keys for every piece, and both sides
   join on key and piece in a second scan.

Keys compare NULL-safely, so NULL keys join like any other value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

DEFAULT_HOT_SHARE = 0.001


def _match(left: list[str], right: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)])


def count_keys(big: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n``: the stored number of rows of every key."""
    checkpoint_root(big.sparkSession)
    return big.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).checkpoint()


def hot_keys(counts: DataFrame, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """``_hot_<key>, _pieces`` of the keys that hold more than ``hot_share`` of all rows."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    piece = max(1.0, total * hot_share)
    return counts.where(F.col("n") > piece).select(
        *[F.col(k).alias(f"_hot_{k}") for k in counts.columns if k != "n"], F.ceil(F.col("n") / piece).cast("int").alias("_pieces"))


def skew_split_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: list[str],
    small_keys: list[str],
    how: str = "left",
    hot_share: float = DEFAULT_HOT_SHARE,
    extra: Column | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """``big`` joined to ``small`` on ``big_keys`` = ``small_keys`` (and ``extra``), hot keys in pieces.

    ``small`` should hold few rows per key (one, or a handful of versions).
    ``counts`` are those of ``count_keys``, if they are known already.
    """
    if how not in ("left", "inner"):
        raise ValueError("skew_split_join supports left and inner joins")
    hot = F.broadcast(hot_keys(count_keys(big, big_keys) if counts is None else counts, hot_share))
    names = [f"_hot_{k}" for k in big_keys]
    pieces = F.coalesce(F.col("_pieces"), F.lit(1))
    dealt = big.join(hot, _match(big_keys, names), "left").withColumn("_piece", F.pmod(F.xxhash64(*big.columns), pieces).cast("int"))
    repeated = small.join(hot, _match(small_keys, names), "left").withColumn("_of_piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    cond = _match(big_keys, small_keys) & (F.col("_piece") == F.col("_of_piece"))
    joined = dealt.drop(*names, "_pieces").join(repeated.drop(*names, "_pieces"), cond if extra is None else cond & extra, how)
    return joined.drop("_piece", "_of_piece")
