"""Replaying a sequence of batches into keyed tables, as set operations.

Applying export files one after another to a table is a sequential fold, but
only within a key: a key's outcome depends on that key's own rows alone. So
instead of one Spark job per file, all staged rows are grouped by key into an
array sorted by batch order, and the batches are folded with the built-in
``aggregate`` higher-order function - inside one job, JVM-side, in parallel over
keys. A key's array holds at most one row per batch (staging keeps one row per
file and key), so its length is bounded by the number of batches that mention
the key, not by the data size.

Rows whose key has a NULL part never match under plain equality; they bypass
the fold and are appended (or passed through) directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.merge import any_differs_non_null, keys_present

KIND = "_kind"
KEEP = "keep"
DELETED = "deleted"


def _pick(s: Column, cols: Sequence[str]) -> Column:
    return F.struct(*[s[c].alias(c) for c in cols])


def replay_upsert(
    target: DataFrame, staged: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str
) -> DataFrame:
    """Apply staged rows batch by batch (ascending ``order``) to ``target``.

    Per batch: a matched target row takes all ``cols`` of the staged row when
    at least one of them differs with both sides non-NULL; an unmatched staged
    row is inserted (and matches in later batches). Nothing is deleted. Each
    batch may hold at most one staged row per key.
    """
    cols = list(cols)
    steps = (
        staged.filter(keys_present(keys))
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols]))).alias("_steps"))
    )
    tgt = target.filter(keys_present(keys)).select(*keys, F.struct(*[F.col(c) for c in cols]).alias("_t"))
    joined = tgt.join(steps, list(keys), "full_outer")

    def step(acc: Column, s: Column) -> Column:
        return F.when(any_differs_non_null(acc, s, cols), _pick(s, cols)).otherwise(acc)

    steps_col = F.col("_steps")
    from_target = F.aggregate(F.coalesce(steps_col, F.array()), F.col("_t"), step)
    from_insert = F.aggregate(F.slice(steps_col, 2, F.greatest(F.size(steps_col) - 1, F.lit(0))), _pick(steps_col[0], cols), step)
    final = F.when(F.col("_t").isNotNull(), from_target).otherwise(from_insert)
    folded = joined.select(*keys, final.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])

    passthrough = target.filter(~keys_present(keys)).select(*keys, *cols)
    null_inserts = staged.filter(~keys_present(keys)).select(*keys, *cols)
    return folded.unionByName(passthrough).unionByName(null_inserts)


def replay_status_history_tagged(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    status: str,
    attrs: Sequence[str],
    order: str,
    *,
    id_col: str = "row_id",
    date_col: str = "date_of_status",
    new_id: str = "new_id",
    batch_date: str = "file_date",
    batch_name: str = "export_file",
    active: str = "active_flag",
    stage: str = "application_status",
    skip_stage: str = "pending",
) -> tuple[DataFrame, DataFrame]:
    """Maintain one dated row per key and status while replaying staged batches.

    Per batch and key (one staged row at most):

    1. an active staged row matches the key's rows whose ``status`` equals its
       own, NULL read as ''. A match takes ``attrs`` and the batch date when one
       of ``attrs`` differs with both sides non-NULL. Without a match the row is
       inserted with the batch date and id ``new_id`` - unless its ``stage`` is
       NULL or ``skip_stage``;
    2. a cancelled staged row (``active`` = 0) deletes all of the key's rows.

    Returns one table of both outcomes: rows of the new table (``_kind`` =
    'keep') and deleted rows (``_kind`` = 'deleted', with the batch that
    deleted them in ``batch_name``).
    """
    attrs = list(attrs)
    row_fields = [id_col, status, *attrs, date_col]
    step_fields = [new_id, status, *attrs, batch_date, batch_name, active, stage]
    steps = (
        staged.filter(keys_present(keys))
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in step_fields]))).alias("_steps"))
    )
    rows = (
        target.filter(keys_present(keys))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(*[F.col(c) for c in row_fields])).alias("_rows"))
    )
    joined = rows.join(steps, list(keys), "full_outer")

    row_type = T.StructType([target.schema[c] for c in row_fields])
    del_type = T.StructType([T.StructField("_batch", T.StringType()), *row_type.fields])
    empty_rows = F.array().cast(T.ArrayType(row_type))

    def as_row(values: dict[str, Column]) -> Column:
        return F.struct(*[values[c].alias(c) for c in row_fields])

    def step(acc: Column, s: Column) -> Column:
        cur = acc["rows"]

        def same_status(r: Column) -> Column:
            return F.coalesce(r[status], F.lit("")) == F.coalesce(s[status], F.lit(""))

        matched = F.exists(cur, same_status)
        updated = F.transform(
            cur,
            lambda r: F.when(
                same_status(r) & any_differs_non_null(r, s, attrs),
                as_row({id_col: r[id_col], status: r[status], **{a: s[a] for a in attrs}, date_col: s[batch_date]}),
            ).otherwise(r),
        )
        insertable = ~matched & s[stage].isNotNull() & (s[stage] != F.lit(skip_stage))
        new_row = as_row({id_col: s[new_id], status: s[status], **{a: s[a] for a in attrs}, date_col: s[batch_date]})
        after_active = F.when(insertable, F.concat(updated, F.array(new_row))).otherwise(updated)
        removed = F.transform(cur, lambda r: F.struct(s[batch_name].alias("_batch"), *[r[c].alias(c) for c in row_fields]))
        cancelled = s[active] == F.lit(0)
        return F.struct(
            F.when(cancelled, F.slice(cur, 1, 0)).otherwise(after_active).alias("rows"),
            F.when(cancelled, F.concat(acc["deleted"], removed)).otherwise(acc["deleted"]).alias("deleted"),
        )

    start = F.struct(
        F.coalesce(F.col("_rows"), empty_rows).alias("rows"),
        F.array().cast(T.ArrayType(del_type)).alias("deleted"),
    )
    result = F.aggregate(F.coalesce(F.col("_steps"), F.array()), start, step)
    folded = joined.select(*keys, result.alias("_state"))

    def tagged(kind: str, batch: Column, r: Column) -> Column:
        return F.struct(F.lit(kind).alias(KIND), batch.alias(batch_name), *[r[c].alias(c) for c in row_fields])

    no_batch = F.lit(None).cast("string")
    entries = F.concat(
        F.transform("_state.rows", lambda r: tagged(KEEP, no_batch, r)),
        F.transform("_state.deleted", lambda d: tagged(DELETED, d["_batch"], d)),
    )
    out = folded.select(*keys, F.explode(entries).alias("_e")).select(*keys, "_e.*")
    columns = out.columns

    def as_kept(df: DataFrame) -> DataFrame:
        return df.withColumn(KIND, F.lit(KEEP)).withColumn(batch_name, no_batch).select(*columns)

    passthrough = as_kept(target.filter(~keys_present(keys)).select(*keys, *row_fields))
    null_inserts = as_kept(
        staged.filter(~keys_present(keys) & (F.col(active) == 1) & F.col(stage).isNotNull() & (F.col(stage) != skip_stage))
        .select(F.col(new_id).alias(id_col), *keys, F.col(status), *attrs, F.col(batch_date).alias(date_col))
    )
    return out.unionByName(passthrough).unionByName(null_inserts)


def split_status_history(
    tagged: DataFrame, keys: Sequence[str], row_fields: Sequence[str], batch_name: str = "export_file"
) -> tuple[DataFrame, DataFrame]:
    """The new table and the deleted rows from the output of :func:`replay_status_history_tagged`."""
    new_rows = tagged.filter(F.col(KIND) == KEEP).select(*keys, *row_fields)
    deleted = tagged.filter(F.col(KIND) == DELETED).select(batch_name, *row_fields, *keys)
    return new_rows, deleted


def replay_status_history(target: DataFrame, staged: DataFrame, keys: Sequence[str], status: str,
                          attrs: Sequence[str], order: str, **kw) -> tuple[DataFrame, DataFrame]:
    """:func:`replay_status_history_tagged`, split into the new table and the deleted rows.

    Both results come from one fold; write the tagged output once when both are needed,
    so the fold is not computed twice.
    """
    tagged = replay_status_history_tagged(target, staged, keys, status, attrs, order, **kw)
    id_col, date_col = kw.get("id_col", "row_id"), kw.get("date_col", "date_of_status")
    row_fields = [id_col, status, *attrs, date_col]
    return split_status_history(tagged, keys, row_fields, kw.get("batch_name", "export_file"))


def replay_upsert_all_changed(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    defaults: dict[str, object],
    order: str,
    batch: str,
) -> DataFrame:
    """Apply staged batches (one ``batch`` value per file, ascending ``order``) with the
    all-columns-differ upsert, one batch after the other.

    Per batch and key: when the key has no rows yet, all of the batch's rows for
    it are inserted; otherwise each existing row takes the columns of the one
    batch row whose every column differs from it (NULL read as the column's
    default), and the job fails when two batch rows would update one row.
    Nothing is deleted; NULL-keyed rows are appended by every batch.
    """
    cols = list(defaults)
    per_batch = (
        staged.filter(keys_present(keys))
        .groupBy(*keys, batch)
        .agg(F.first(order).alias("_o"), F.collect_list(F.struct(*[F.col(c) for c in cols])).alias("rows"))
    )
    steps = per_batch.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_o", "rows"))).alias("_steps"))
    rows = (
        target.filter(keys_present(keys))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(*[F.col(c) for c in cols])).alias("_rows"))
    )
    joined = rows.join(steps, list(keys), "full_outer")
    row_type = T.StructType([target.schema[c] for c in cols])

    def all_differ(t: Column, s: Column) -> Column:
        cond = F.lit(True)
        for c, d in defaults.items():
            cond = cond & (F.coalesce(t[c], F.lit(d)) != F.coalesce(s[c], F.lit(d)))
        return cond

    def step(acc: Column, s: Column) -> Column:
        def apply(r: Column) -> Column:
            updaters = F.filter(s["rows"], lambda x: all_differ(r, x))
            return (
                F.when(F.size(updaters) > 1, F.raise_error(F.lit("two source rows would update one target row")))
                .when(F.size(updaters) == 1, updaters[0])
                .otherwise(r)
            )

        return F.when(F.size(acc) == 0, s["rows"]).otherwise(F.transform(acc, apply))

    start = F.coalesce(F.col("_rows"), F.array().cast(T.ArrayType(row_type)))
    result = F.aggregate(F.coalesce(F.col("_steps"), F.array()), start, step)
    folded = joined.select(*keys, F.explode(result).alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
    passthrough = target.filter(~keys_present(keys)).select(*keys, *cols)
    null_inserts = staged.filter(~keys_present(keys)).select(*keys, *cols)
    return folded.unionByName(passthrough).unionByName(null_inserts)
