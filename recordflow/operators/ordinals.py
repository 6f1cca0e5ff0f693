"""Dense 1-based positions within groups, without a whole group in one task.

``row_number()`` over a window sends each group to one task, and a global one
to a single task. Here the order value is cut into fixed-size blocks: rows are
counted per (group, block), block offsets are a running sum over that small
count table, and only a block (at most ``block`` rows when the order value is
unique within the group) is ranked by a window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def ordinal_within(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    name: str,
    block: int = DEFAULT_BLOCK,
    any_in_group: Mapping[str, Column] | None = None,
    of_group: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order``.

    Group columns must be non-NULL; ``order`` must be integral and unique within a group.
    ``any_in_group`` maps new column names to boolean conditions; each new column is
    true on every row of a group where the condition holds for some row. The
    flags ride on the same small per-block count table, so they cost no extra
    pass over the rows. ``of_group`` maps new column names to expressions over the
    group columns alone, which are computed on that table too and not for every row.
    """
    flags = dict(any_in_group or {})
    shared = [c.alias(new) for new, c in (of_group or {}).items()]
    with_block = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)).cast("long"))
    block_aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.max(F.coalesce(cond, F.lit(False))).alias(f"_any_{flag}") for flag, cond in flags.items()
    ]
    counts = with_block.groupBy(*groups, "_blk").agg(*block_aggs)
    running = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = counts.select(
        *groups, "_blk", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"),
        *[F.max(f"_any_{flag}").over(whole).alias(flag) for flag in flags], *shared,
    )
    joined = with_block.join(offsets, [*groups, "_blk"], "inner")
    in_block = Window.partitionBy(*[F.col(g) for g in groups], F.col("_blk")).orderBy(F.col(order))
    return joined.withColumn(name, (F.col("_off") + F.row_number().over(in_block)).cast("long")).drop("_blk", "_off")
