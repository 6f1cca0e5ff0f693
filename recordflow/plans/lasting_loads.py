"""Loads into tables that last: each call applies the exports that landed since the call before.

A folder holds versions of the tables and a log with one row per applied export. The log is written last and names the
versions that belong together. So a call that fails, at any point, leaves the tables as they were, and a call without new
exports changes nothing.

New versions become current only if no key repeats. There are two ways to get there:

* :func:`application_load` and :func:`aid_load` raise :class:`RefusedLoad`, which holds the repeated keys, and the tables before stay current;
* :func:`application_recovery_load` sets aside the single records that would break the tables, with the reason, and loads the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.merge import keys_present
from recordflow.plans import aid
from recordflow.plans import applications as app
from recordflow.plans.common import run_store
from recordflow.sources.store import TableStore
from recordflow.sources.tables import read_table

LOG_SCHEMA = "export_file string, versions map<string, int>, last_id bigint"


class RefusedLoad(ValueError):
    """New tables with repeated keys, which weren't made current. ``reports`` holds the keys of each table."""

    def __init__(self, reports: dict[str, DataFrame]):
        self.reports = reports
        examples = {name: [tuple(r) for r in report.limit(3).collect()] for name, report in reports.items()}
        super().__init__(f"keys repeat, so the tables before stay current; for example {examples}")


def applied_exports(store: TableStore) -> DataFrame:
    """One row per export that is part of the tables, with the versions that its load left."""
    paths = [store.version_path("applied", v) for v in store.published("applied")]
    return store.spark.read.schema(LOG_SCHEMA).parquet(*paths) if paths else store.spark.createDataFrame([], LOG_SCHEMA)


def _last_load(store: TableStore) -> Row | None:
    version = store.current_version("applied")
    return None if version is None else store.read("applied", version).first()


def _log(store: TableStore, rows: DataFrame, tables: Sequence[str], last_id: int | None = None) -> None:
    """Make the newest versions of ``tables`` current, together with the exports of ``rows``."""
    versions = F.create_map(*[F.lit(x) for name in tables for x in (name, store.versions(name)[-1])])
    files = rows.select("export_file").distinct()
    store.write_and_publish("applied", files.select("export_file", versions.alias("versions"), F.lit(last_id).cast("bigint").alias("last_id")).coalesce(1))


def _of_all_loads(store: TableStore, table: str) -> DataFrame:
    """The rows that the loads wrote to ``table``, each load its own version."""
    versions = [r[0] for r in applied_exports(store).select(F.col("versions")[table]).distinct().collect() if r[0]]
    if not versions:
        raise FileNotFoundError(f"no load wrote {table}")
    return store.spark.read.parquet(*[store.version_path(table, v) for v in sorted(versions)])


# --------------------------------------------------------------------------- records set aside

def _reasons(rows: DataFrame, keys: Sequence[str | Column], best: Sequence[Column]) -> DataFrame:
    """``reason`` why a row can't be in a table of unique keys: an id is missing, or its key has a better row. NULL if it can."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*best, *rows.columns))
    present = rows.filter(keys_present(app.KEYS)).withColumn("reason", F.when(place > 1, "repeated key"))
    return present.unionByName(rows.filter(~keys_present(app.KEYS)).withColumn("reason", F.lit("missing id")))


def _set_aside(rows: DataFrame, source: str) -> DataFrame:
    """The rows with a reason, each as JSON."""
    file = F.col("export_file") if "export_file" in rows.columns else F.lit(None).cast("string")
    record = F.to_json(F.struct(*[c for c in rows.columns if c != "reason"]))
    return rows.filter("reason is not null").select(F.lit(source).alias("source"), file.alias("export_file"), "reason", record.alias("record"))


def records_set_aside(store: TableStore) -> DataFrame:
    """``(source, export_file, reason, record)`` of every record that recovery loads left out, for review."""
    return _of_all_loads(store, "set_aside")


def deleted_results(store: TableStore) -> DataFrame:
    """The results rows that the loads deleted because their application was cancelled, for review."""
    return _of_all_loads(store, "deleted")


# --------------------------------------------------------------------------- applications

class Tables(NamedTuple):
    progress: DataFrame
    results: DataFrame


def load_new_exports(exports: DataFrame, progress: DataFrame, results: DataFrame, store: TableStore, recover: bool = False) -> Tables:
    """Apply the landed exports that ``store`` doesn't have, in batch order, and return the current tables.

    ``progress`` and ``results`` are the tables before the first load. With ``recover``, records that break a table are set aside
    one by one; without it an export with an over-long value is rejected whole, and repeated keys refuse the load.
    """
    last = _last_load(store)
    if last:
        progress, results = (store.read(name, last.versions[name]) for name in Tables._fields)
    new = app.landing_rows(exports).join(applied_exports(store).select("export_file"), "export_file", "left_anti")
    if new.isEmpty():
        return Tables(progress, results)

    scratch = run_store(exports.sparkSession, "staged_exports")
    staged = app.staged_landing(new)
    last_id = max(app.high_water_mark(results), last.last_id if last else 0)
    written = ["progress", "results", "deleted"]
    if recover:
        # Read twice here: once for the records set aside, once for the load, which stores what it gets.
        scratch.write_and_publish("staging", staged)
        staged = scratch.read("staging").withColumn("reason", F.when(~keys_present(app.KEYS), "missing id").when(app.over_limit(), "too long"))
        aside = _set_aside(staged, "application_exports")
        if not last:
            old_progress = _reasons(progress, app.KEYS, [F.desc("active_flag")])
            old_results = _reasons(results, [*app.KEYS, F.coalesce("application_results_status", F.lit(""))], [F.desc("date_of_status"), F.desc("row_id")])
            aside = aside.unionByName(_set_aside(old_progress, "progress")).unionByName(_set_aside(old_results, "results"))
            progress, results = (rows.filter("reason is null").drop("reason") for rows in (old_progress, old_results))
        store.write_and_publish("set_aside", aside)
        written.append("set_aside")
        staged = staged.filter("reason is null").drop("reason").withColumn("rejected", F.lit(False))

    loaded = app.load_applications(exports.sparkSession, staged, progress, results, store, last_id=last_id)
    reports = {"progress": app.progress_key_report(loaded["progress"]), "results": app.results_key_report(loaded["results"])}
    if any(store.current_version(name) != store.versions(name)[-1] for name in reports):
        raise RefusedLoad(reports)
    used = loaded["results"].select("row_id").union(loaded["deleted"].select("deleted_row")).agg(F.max("row_id")).first()[0]
    _log(store, new, written, max(last_id, used or 0))
    if recover:
        scratch.drop("staging")
    return Tables(loaded["progress"], loaded["results"])


def _store(spark: SparkSession, job: str, store_dir: str | None) -> TableStore:
    return TableStore(spark, store_dir) if store_dir else run_store(spark, job)


def _applications(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, t) for t in ("application_exports", "progress_current", "results_current")]


def application_load(spark: SparkSession, tables_dir: str, store_dir: str) -> Tables:
    """Load the new exports into the tables in ``store_dir``, or raise :class:`RefusedLoad`."""
    return load_new_exports(*_applications(spark, tables_dir), TableStore(spark, store_dir))


def application_recovery_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The results table after a load that sets aside only the records that break it."""
    return load_new_exports(*_applications(spark, tables_dir), _store(spark, "application_recovery_load", store_dir), recover=True).results


def _key_check(spark: SparkSession, tables_dir: str, store_dir: str | None, table: str) -> DataFrame:
    report = app.progress_key_report if table == "progress" else app.results_key_report
    try:
        return report(getattr(load_new_exports(*_applications(spark, tables_dir), _store(spark, f"{table}_key_check", store_dir)), table))
    except RefusedLoad as refused:
        return refused.reports[table]


def progress_key_check(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keys that repeat in the new progress table. Only if neither table has any, both become current in ``store_dir``."""
    return _key_check(spark, tables_dir, store_dir, "progress")


def results_key_check(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keys that repeat in the new results table. Only if neither table has any, both become current in ``store_dir``."""
    return _key_check(spark, tables_dir, store_dir, "results")


# --------------------------------------------------------------------------- aid

def aid_load(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Load each cohort's latest award export, where it is new, into the aid table in ``store_dir``, or raise :class:`RefusedLoad`."""
    store = TableStore(spark, store_dir)
    awards, catalog, target = (read_table(spark, tables_dir, t) for t in ("award_exports", "award_catalog", "aid_current"))
    last = _last_load(store)
    target = store.read("aid", last.versions["aid"]) if last else target
    new = aid.latest_file_per_class_year(awards).join(applied_exports(store).select("export_file"), "export_file", "left_anti")
    if new.isEmpty():
        return target
    loaded, report = aid.load_aid(spark, new, catalog, target, store)
    if not report.isEmpty():
        raise RefusedLoad({"aid": report})
    _log(store, new, ["aid"])
    return loaded


def aid_cohort_backfill(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the aid table from one export per class year, replacing all contents of the one in ``store_dir``."""
    store = _store(spark, "aid_backfill", store_dir)
    awards, catalog = (read_table(spark, tables_dir, t) for t in ("award_exports", "award_catalog"))
    chosen = aid.latest_file_per_class_year(awards)
    store.write_and_publish("aid", aid.build_staging(chosen, catalog))
    _log(store, chosen, ["aid"])
    return store.read("aid")
