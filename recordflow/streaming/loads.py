"""Incremental loads: each newly landed export file is applied once.

A file stream (``readStream`` over the landed table, ``trigger(availableNow)``)
hands each micro-batch to ``foreachBatch``. An export may span several part files, which may fall into different
micro-batches, so a batch only says which exports are new. The batch function

1. reads the exports that no earlier batch applied whole from the landed table, skipping what holds none of them. Copies of applied
   exports are ignored; one that has gained records since fails the load, for it can't be applied twice,
2. orders the new files (arrival order: landed_at, then export stamp, then
   name) and applies them with the same per-key folds as the batch jobs,
3. writes the new table state as the version named after the micro-batch and
   logs the files it applied.

Spark re-runs the last micro-batch after a failure; because batch *n* reads
only the state written for batch *n-1* and overwrites only its own outputs, a
re-run produces the same result (the sink is idempotent). The stream's own
checkpoint records which landed files were handed out, so a restart neither
skips nor repeats files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.stamps import file_stamp
from recordflow.operators.replay import replay_upsert_all_changed
from recordflow.plans import aid as aid_plan
from recordflow.plans import applications as app
from recordflow.plans import directory as directory_plan
from recordflow.sources.store import FileSystem
from recordflow.sources.tables import schema_ddl


class StreamState:
    """Per-micro-batch table versions and the applied-file log below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def path(self, table: str, batch: int) -> str:
        return f"{self.root}/{table}/batch={batch:09d}"

    def _batches(self, table: str) -> list[int]:
        names = self.fs.list_dirs(f"{self.root}/{table}")
        done = [int(n.split("=", 1)[1]) for n in names if n.startswith("batch=")]
        return sorted(b for b in done if self.fs.exists(f"{self.path(table, b)}/_SUCCESS"))

    def write(self, table: str, batch: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table, batch))

    def latest_before(self, table: str, batch: int) -> DataFrame | None:
        """The table as written by the newest micro-batch before ``batch`` (-1 is the initial state)."""
        earlier = [b for b in self._batches(table) if b < batch]
        return self.spark.read.parquet(self.path(table, earlier[-1])) if earlier else None

    def applied_before(self, batch: int) -> DataFrame:
        """All exports applied so far; each micro-batch carries the log forward."""
        log = self.latest_before("applied", batch)
        return self.spark.createDataFrame([], "export_file string, n_records bigint, high_water bigint") if log is None else log

    def begin(self, table: str, initial: DataFrame) -> None:
        """Store the state before the first micro-batch, unless an earlier run did."""
        if not self._batches(table):
            self.write(table, -1, initial)

    def all_before(self, table: str, batch: int | None = None) -> DataFrame | None:
        """The rows that all micro-batches before ``batch`` wrote to ``table``, or all micro-batches at all."""
        paths = [self.path(table, b) for b in self._batches(table) if batch is None or b < batch]
        return self.spark.read.parquet(*paths) if paths else None

    def final(self, table: str) -> DataFrame:
        done = self._batches(table)
        if not done:
            raise FileNotFoundError(f"stream produced no version of {table}")
        return self.spark.read.parquet(self.path(table, done[-1]))


def run_file_stream(spark: SparkSession, source: str, schema_name: str, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Run ``process`` over every landed file of the table ``source`` not yet seen, then stop (``availableNow``)."""
    # A file stream takes a folder or a pattern. As a pattern, the path fits a table of one file as well as a folder of part files.
    query = (
        spark.readStream.schema(schema_ddl(schema_name))
        .parquet(f"{source[:-1]}[{source[-1]}]")
        .writeStream.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .start()
    )
    query.awaitTermination()


# Exports of a micro-batch whose names go into the scan one by one; of more, the scan gets the first and the last.
NAMED_EXPORTS = 1000


def whole_exports(table: DataFrame, landed: DataFrame) -> DataFrame:
    """All records of the exports that occur in ``landed``.

    The names are part of the scan's filter, so Parquet row groups of other exports are skipped by their statistics.
    """
    seen = landed.select("export_file").distinct().persist()
    first, last, n = seen.agg(F.min("export_file"), F.max("export_file"), F.count("*")).first()
    if n <= NAMED_EXPORTS:
        names = [r.export_file for r in seen.collect()]
        seen.unpersist()
        return table.filter(F.col("export_file").isin(names))
    return table.filter(F.col("export_file").between(first, last)).join(seen, ["export_file"], "left_semi")


def _new_exports(landed: DataFrame, source: str, schema_name: str, state: StreamState, batch: int) -> DataFrame:
    """The exports that appear in a micro-batch and weren't applied before, with all their records."""
    whole = whole_exports(state.spark.read.schema(schema_ddl(schema_name)).parquet(source), landed)
    applied = state.applied_before(batch)
    now = whole.groupBy("export_file").agg(F.count_distinct("line_no").alias("n_now"))
    grown = now.join(applied, ["export_file"]).filter("n_now > n_records").select("export_file").take(3)
    if grown:
        raise ValueError(f"exports gained records after they were applied: {[r.export_file for r in grown]}")
    return whole.join(applied, ["export_file"], "left_anti")


def _log_applied(state: StreamState, batch: int, rows: DataFrame, high_water: int = 0) -> None:
    files = rows.groupBy("export_file").agg(F.count_distinct("line_no").alias("n_records"))
    log = state.applied_before(batch).unionByName(files.withColumn("high_water", F.lit(high_water).cast("bigint")))
    state.write("applied", batch, log)


def _arrival_order(rows: DataFrame) -> DataFrame:
    landed = rows.groupBy("export_file").agg(F.min("landed_at").alias("_landed"))
    return rows.join(landed, ["export_file"]).withColumn(
        "_order", F.struct("_landed", file_stamp("export_file").alias("_stamp"), "export_file")
    ).drop("_landed")


# --------------------------------------------------------------------------- aid

def aid_stream(
    spark: SparkSession, source: str, catalog: DataFrame, initial: DataFrame, root: str,
) -> DataFrame:
    """Apply each landed award export once, in arrival order, to the aid table; returns the final table."""
    state = StreamState(spark, root)
    state.begin("aid", initial.select(*aid_plan.AID_COLUMNS))

    def process(batch_df: DataFrame, batch_id: int) -> None:
        rows = _new_exports(batch_df, source, "award_exports", state, batch_id)
        staged = aid_plan.build_staging_per_file(rows, catalog)
        ordered = _arrival_order(staged)
        current = state.latest_before("aid", batch_id)
        merged = replay_upsert_all_changed(
            current, ordered, aid_plan.AID_KEYS, aid_plan.AID_COMPARE_DEFAULTS, "_order", "export_file"
        )
        state.write("aid", batch_id, merged.select(*aid_plan.AID_COLUMNS))
        _log_applied(state, batch_id, rows)

    run_file_stream(spark, source, "award_exports", f"{root}/_checkpoint", process)
    return state.final("aid")


# --------------------------------------------------------------------------- applications

def application_stream(
    spark: SparkSession, source: str, progress: DataFrame, results: DataFrame, root: str,
) -> StreamState:
    """Stage and apply each landed application export once, in arrival order.

    Per micro-batch: progress merge, then results merge with deletes of
    cancelled applications; deleted rows are kept per micro-batch for review.
    New results ids continue from a high-water mark that deletes never lower.
    """
    state = StreamState(spark, root)
    state.begin("progress", progress.select(*app.PROGRESS_COLUMNS))
    state.begin("results", results.select(*app.RESULTS_COLUMNS))
    start_mark = app.high_water_mark(results)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        applied = state.applied_before(batch_id)
        rows = _new_exports(batch_df, source, "application_exports", state, batch_id)
        staged = app.stage(app.tokens_cleared(app.landing_rows(rows)))
        accepted = app.batch_order(staged.filter(~F.col("rejected")), arrival=True).cache()
        mark = max(start_mark, int(applied.agg(F.max("high_water")).first()[0] or 0))
        new_progress = app.replay_progress(state.latest_before("progress", batch_id), accepted)
        state.write("progress", batch_id, new_progress)
        # Results and deleted rows come from one fold: store it once, then split.
        tagged = app.replay_results_tagged(state.latest_before("results", batch_id), accepted, mark)
        state.write("results_replay", batch_id, tagged)
        new_results, deleted = app.split_results(spark.read.parquet(state.path("results_replay", batch_id)))
        state.write("results", batch_id, new_results)
        state.write("deleted", batch_id, deleted)
        state.fs.delete(state.path("results_replay", batch_id))
        _log_applied(state, batch_id, app.landing_rows(rows), mark + app.ids_used(accepted))
        accepted.unpersist()

    run_file_stream(spark, source, "application_exports", f"{root}/_checkpoint", process)
    return state


def ingest_audit_stream(
    spark: SparkSession, source: str, root: str
) -> DataFrame:
    """One audit row per landed application export, written when the file is first seen."""
    state = StreamState(spark, root)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        rows = app.landing_rows(_new_exports(batch_df, source, "application_exports", state, batch_id))
        state.write("audit", batch_id, app.ingest_audit(rows))
        _log_applied(state, batch_id, rows)

    run_file_stream(spark, source, "application_exports", f"{root}/_checkpoint", process)
    parts = [state.path("audit", b) for b in state._batches("audit")]
    return spark.read.parquet(*parts) if parts else spark.createDataFrame([], app.INGEST_AUDIT_DDL)


# --------------------------------------------------------------------------- decisions

ALERT_DDL = "local_student_id string, college_id string, decision string, export_file string, landed_at timestamp, previous_decision string"


def new_decisions(rows: DataFrame) -> DataFrame:
    """Each application's decisions in ``rows`` of new exports, each with the first export in arrival order that lists it."""
    kept = app.keep_rows(app.tokens_cleared(app.landing_rows(rows).drop("landed_at"))).dropna(subset=app.KEYS)
    decided = kept.filter((F.col("active_flag") == 1) & app.result_word().isin(app.DECIDED))
    landed = app.landing_rows(rows).groupBy("export_file").agg(F.min("landed_at").alias("landed_at"))
    return (
        decided.join(landed, ["export_file"])
        .groupBy(*app.KEYS, app.result_word().alias("decision"))
        .agg(F.min(F.struct("landed_at", "stamp", "export_file")).alias("seen"))
    )


def alert_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """One alert per application and decision, sent when the first export with it lands; returns all alerts.

    Each micro-batch adds its own alerts. Those of earlier ones are only read, to leave out decisions that had an alert and to tell
    which decision came before. Rows without a student or a college give no alert.
    """
    state = StreamState(spark, root)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        rows = _new_exports(batch_df, source, "application_exports", state, batch_id)
        found = new_decisions(rows).withColumn("batch", F.lit(batch_id).cast("bigint"))
        sent = state.all_before("alerts", batch_id)
        if sent is not None:
            found = found.join(sent, [*app.KEYS, "decision"], "left_anti").unionByName(sent.select(*found.columns))
        before = F.lag("decision").over(Window.partitionBy(*app.KEYS).orderBy("batch", "seen"))
        alerts = found.withColumn("previous_decision", before).filter(F.col("batch") == batch_id)
        state.write("alerts", batch_id, alerts)
        _log_applied(state, batch_id, app.landing_rows(rows))

    run_file_stream(spark, source, "application_exports", f"{root}/_checkpoint", process)
    alerts = state.all_before("alerts")
    if alerts is None:
        return spark.createDataFrame([], ALERT_DDL)
    return alerts.select(*app.KEYS, "decision", "seen.export_file", "seen.landed_at", "previous_decision")


# --------------------------------------------------------------------------- directory

def directory_stream(
    spark: SparkSession, source: str, root: str
) -> DataFrame:
    """Append each landed directory export once, files in name order; returns the final directory."""
    state = StreamState(spark, root)
    state.begin("directory", spark.createDataFrame([], "college_id string, college_name string, ceeb_code string"))

    def process(batch_df: DataFrame, batch_id: int) -> None:
        rows = _new_exports(batch_df, source, "college_exports", state, batch_id)
        current = state.latest_before("directory", batch_id)
        records = directory_plan.directory_records(rows).select("export_file", "line_no", *directory_plan.DIRECTORY_COLUMNS)
        state.write("directory", batch_id, directory_plan.append_new(current, records))
        _log_applied(state, batch_id, rows)

    run_file_stream(spark, source, "college_exports", f"{root}/_checkpoint", process)
    return state.final("directory")

