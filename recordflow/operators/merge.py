"""Table maintenance without MERGE: inserts, upserts and audited deletes as joins.

Parquet has no MERGE, so each merge is a join that produces the new version of
the target. Conventions shared by all functions here:

* Merge keys compare with plain equality, so a row with a NULL key part never
  matches and a NULL-keyed source row is inserted every time.
* Rows with NULL key parts bypass the join entirely (they only pass through or
  get appended), so they cannot pile up in one join partition.
* The source is grouped into one array per key before the join. A target row
  is emitted once, and a key whose source rows repeat never multiplies target
  rows; the array per key holds that key's source rows only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keys_present(keys: Sequence[str], prefix: str = "") -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{prefix}{k}").isNotNull()
    return cond


def folded(col: Column, default) -> Column:
    return F.coalesce(col, F.lit(default))


def all_differ(t: Column, s: Column, defaults: Mapping[str, object]) -> Column:
    """AND of ``!=`` over the columns, each side's NULL read as that column's default."""
    cond = F.lit(True)
    for c, d in defaults.items():
        cond = cond & (folded(t[c], d) != folded(s[c], d))
    return cond


def any_differs(t: Column, s: Column, defaults: Mapping[str, object]) -> Column:
    """OR of ``!=`` over the columns, each side's NULL read as that column's default."""
    cond = F.lit(False)
    for c, d in defaults.items():
        cond = cond | (folded(t[c], d) != folded(s[c], d))
    return cond


def any_differs_non_null(t: Column, s: Column, cols: Sequence[str]) -> Column:
    """True when some column differs with both sides non-NULL (a change to or from NULL alone does not count)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(t[c] != s[c], F.lit(False))
    return cond


def insert_missing(target: DataFrame, source: DataFrame, cols: Sequence[str], null_as: str = "") -> DataFrame:
    """Append source rows equal to no target row in all ``cols`` (NULL compared as ``null_as``).

    Only the target is compared: source rows repeated within the batch are all appended.
    Stored values keep their NULLs.
    """
    def norm(df: DataFrame) -> DataFrame:
        return df.select(*cols, *[folded(F.col(c), null_as).alias(f"_k{i}") for i, c in enumerate(cols)])

    keys = [f"_k{i}" for i in range(len(cols))]
    new = norm(source).join(norm(target).select(*keys).distinct(), keys, "left_anti").select(*cols)
    return target.select(*cols).unionByName(new)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
    mode: str = "all",
    order: str | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``; returns the new target.

    ``defaults`` maps each copied column to the value its NULL reads as when
    comparing. A source row that matches no target row is inserted, even when
    its key repeats in the source. A matched target row takes the source's
    columns when

    * ``mode='all'``: every column differs; if two source rows would update one
      target row the job fails;
    * ``mode='any'``: at least one column differs from the source row that comes
      last by ``order`` (required for this mode) among the key's source rows.

    No target row is deleted.
    """
    cols = list(defaults)
    if mode not in ("all", "any"):
        raise ValueError("mode must be 'all' or 'any'")
    if mode == "any" and order is None:
        raise ValueError("mode='any' needs an order column to pick the last source row")

    src_rows = F.struct(*[F.col(c) for c in cols])
    aggs = [F.collect_list(src_rows).alias("_src")]
    if mode == "any":
        aggs.append(F.max_by(src_rows, F.col(order)).alias("_last"))

    keyed_src = source.filter(keys_present(keys))
    grouped = keyed_src.groupBy(*keys).agg(*aggs)
    keyed_tgt = target.filter(keys_present(keys)).select(*keys, F.struct(*[F.col(c) for c in cols]).alias("_t"))
    joined = keyed_tgt.join(grouped, list(keys), "full_outer")

    t = F.col("_t")
    if mode == "all":
        updaters = F.filter(F.col("_src"), lambda s: all_differ(t, s, defaults))
        chosen = (
            F.when(F.size(updaters) > 1, F.raise_error(F.lit("upsert: two source rows would update one target row")))
            .when(F.size(updaters) == 1, updaters[0])
            .otherwise(t)
        )
    else:
        last = F.col("_last")
        chosen = F.when(last.isNotNull() & any_differs(t, last, defaults), last).otherwise(t)

    extra = ["_last"] if mode == "any" else []
    matched = joined.filter(t.isNotNull()).select(*keys, F.coalesce(F.col("_src"), F.array()).alias("_src"), t, *extra)
    kept = matched.select(*keys, F.when(F.size("_src") == 0, t).otherwise(chosen).alias("_row"))
    inserted = joined.filter(t.isNull()).select(*keys, F.explode("_src").alias("_row"))
    merged = kept.unionByName(inserted).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])

    passthrough = target.filter(~keys_present(keys)).select(*keys, *cols)
    null_inserts = source.filter(~keys_present(keys)).select(*keys, *cols)
    return merged.unionByName(passthrough).unionByName(null_inserts)


def deleted_audit(
    target: DataFrame, source: DataFrame, keys: Sequence[str], condition: Column, audit_cols: Mapping[str, str]
) -> DataFrame:
    """Target rows whose key plainly equals a source row meeting ``condition``, renamed for review."""
    hits = source.filter(condition).select(*keys).filter(keys_present(keys)).distinct()
    return target.join(hits, list(keys), "left_semi").select(*[F.col(c).alias(a) for c, a in audit_cols.items()])


def delete_matched(target: DataFrame, source: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """Target rows minus those whose key plainly equals a source row meeting ``condition``."""
    hits = source.filter(condition).select(*keys).filter(keys_present(keys)).distinct()
    return target.join(hits, list(keys), "left_anti")
