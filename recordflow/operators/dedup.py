"""Deduplication by key with an explicit order.

Spark's ``dropDuplicates(keys)`` does not promise which row survives, while the
jobs need "the first row in file order". These operators pick that row with a
``min``/``min_by`` over a struct of the order columns. Both are ordinary
aggregates, so Spark combines rows map-side before the shuffle and a key that
holds a large share of the rows never lands whole in one task.
Grouping keys treat NULL as one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the row with the smallest ``order`` per key (the order must be unique within a key)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*payload), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def first_non_null_per_key(
    df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """First non-NULL ``value`` per key in ``order``; NULL when the key has none."""
    rank = F.struct(F.col(value).isNull(), *[F.col(c) for c in order])
    aggs = [F.min_by(F.col(value), rank).alias(value)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows whose key occurs more than once."""
    repeated = key_counts(df, keys).filter("n_rows > 1").drop("n_rows")
    return df.join(repeated, [df[k].eqNullSafe(repeated[k]) for k in keys], "left_semi")


def unique_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs exactly once."""
    repeated = key_counts(df, keys).filter("n_rows > 1").drop("n_rows")
    return df.join(repeated, [df[k].eqNullSafe(repeated[k]) for k in keys], "left_anti")
