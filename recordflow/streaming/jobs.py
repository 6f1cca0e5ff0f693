"""Streaming jobs over a folder of tables, each of which is a landing area: one Parquet file or a folder of part files.

``state_dir`` keeps the tables and the log of applied exports between calls, so a second call applies only what
has landed since. Without it, each call starts from the current tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.session import run_folder
from recordflow.sources.tables import read_table, table_path
from recordflow.streaming.loads import aid_stream, alert_stream, application_stream, directory_stream, ingest_audit_stream


def aid_stream_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return aid_stream(
        spark, table_path(tables_dir, "award_exports"), read_table(spark, tables_dir, "award_catalog"),
        read_table(spark, tables_dir, "aid_current"), state_dir or run_folder(spark, "aid_stream"),
    )


def application_stream_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = application_stream(
        spark, table_path(tables_dir, "application_exports"), read_table(spark, tables_dir, "progress_current"),
        read_table(spark, tables_dir, "results_current"), state_dir or run_folder(spark, "application_stream"),
    )
    return state.final("results")


def directory_stream_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return directory_stream(spark, table_path(tables_dir, "college_exports"), state_dir or run_folder(spark, "directory_stream"))


def export_ingest_audit(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return ingest_audit_stream(spark, table_path(tables_dir, "application_exports"), state_dir or run_folder(spark, "ingest_audit"))


def decision_alerts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Which students have a new college decision, each decision once, as the exports land."""
    return alert_stream(spark, table_path(tables_dir, "application_exports"), state_dir or run_folder(spark, "decision_alerts"))
