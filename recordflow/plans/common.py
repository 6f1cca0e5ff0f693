"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import run_folder
from recordflow.sources.store import TableStore


def run_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh table store for one run of ``job`` under the session's checkpoint folder."""
    return TableStore(spark, run_folder(spark, job))


def dollars(col: str = "scholarship_amount") -> F.Column:
    """Sum of amounts as DECIMAL(22,2); NULL when no amount is present."""
    return F.sum(F.col(col)).cast("decimal(22,2)")


def count_rows() -> F.Column:
    return F.count(F.lit(1))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left side's key columns."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    others = [right[c] for c in right.columns if c not in keys]
    return left.join(right, cond, how).select(*[left[c] for c in left.columns], *others)
