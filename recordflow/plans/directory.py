"""College directory: directory exports (and stored pages) become an
append-only directory of (college_id, college_name, ceeb_code) rows.

A record is appended unless a row already present equals it in all three
columns, NULL compared as '' and text exact (case and trailing spaces count),
so a renamed college gains a second row. Files apply in file-name order (the
name carries the date). Because "already present" only ever grows, a record of
file *f* is appended exactly when no record of an earlier file has the same
normalized triple - which turns the file-by-file loop into one aggregate: the
first file of each triple, joined back to its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.headers import bind_by_header
from recordflow.plans.common import count_rows, run_store
from recordflow.sources.tables import read_table

DIRECTORY_COLUMNS = ["college_id", "college_name", "ceeb_code"]
DIRECTORY_HEADERS = {"College ID": "college_id", "College Name": "college_name", "CEEB": "ceeb_code", "State": "state"}


def directory_records(exports: DataFrame) -> DataFrame:
    """Records after the title and header, bound by each file's own header names."""
    return bind_by_header(exports, "export_file", "line_no", 2, ["col1", "col2", "col3", "col4"], DIRECTORY_HEADERS)


def _norm(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(""))


def with_triple_key(records: DataFrame) -> DataFrame:
    return records.withColumn("_triple", F.struct(*[_norm(c).alias(c) for c in DIRECTORY_COLUMNS]))


def appended_records(records: DataFrame) -> DataFrame:
    """Records each file appends when files apply in name order to an empty directory."""
    keyed = with_triple_key(records)
    first_file = keyed.groupBy("_triple").agg(F.min("export_file").alias("export_file"))
    return keyed.join(first_file, ["_triple", "export_file"], "left_semi").drop("_triple")


def append_new(target: DataFrame, records: DataFrame) -> DataFrame:
    """Append to ``target`` the records (applied file by file in name order) not already present."""
    known = with_triple_key(target.select(*DIRECTORY_COLUMNS)).select("_triple").distinct()
    fresh = with_triple_key(records).join(known, ["_triple"], "left_anti").drop("_triple")
    return target.select(*DIRECTORY_COLUMNS).unionByName(appended_records(fresh).select(*DIRECTORY_COLUMNS))


def directory_key_report(directory: DataFrame) -> DataFrame:
    return (
        directory.groupBy("college_id")
        .agg(count_rows().alias("n_rows"), F.array_sort(F.collect_set("college_name")).alias("names"))
        .filter("n_rows >= 2")
    )


def load_directory(target: DataFrame, records: DataFrame, store) -> tuple[DataFrame, DataFrame]:
    """Stage the records, append the new ones, check keys and write a new version.

    The version is published only when no college id repeats; it is returned either way.
    """
    store.write_and_publish("directory_staging", records)
    new = append_new(target, store.read("directory_staging"))
    version, report = store.write_and_publish("directory", new, check=directory_key_report)
    store.drop("directory_staging")
    return store.read("directory", version), report


def first_per_college(records: DataFrame, order: list[str]) -> DataFrame:
    """Per non-NULL college_id, the record first by ``order``."""
    row = F.struct(*[F.col(c) for c in records.columns if c != "college_id"])
    return (
        records.filter(F.col("college_id").isNotNull())
        .groupBy("college_id")
        .agg(F.min_by(row, F.struct(*[F.col(c) for c in order])).alias("_r"))
        .select("college_id", "_r.*")
    )


def latest_file_records(records: DataFrame) -> DataFrame:
    latest = records.agg(F.max("export_file").alias("export_file"))
    return records.join(latest, ["export_file"], "left_semi")


# --------------------------------------------------------------------------- jobs

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory_records(read_table(spark, tables_dir, "college_exports"))


def directory_preamble_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def directory_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    empty = spark.createDataFrame([], "college_id string, college_name string, ceeb_code string")
    new, _ = load_directory(empty, _records(spark, tables_dir).select("export_file", "line_no", *DIRECTORY_COLUMNS), run_store(spark, "directory_load"))
    return new


def directory_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    empty = spark.createDataFrame([], "college_id string, college_name string, ceeb_code string")
    _, report = load_directory(empty, _records(spark, tables_dir).select("export_file", "line_no", *DIRECTORY_COLUMNS), run_store(spark, "directory_key_check"))
    return report


def directory_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the latest file whose triple no earlier file holds: its triple's first file is the latest."""
    records = with_triple_key(_records(spark, tables_dir))
    first_file = records.groupBy("_triple").agg(F.min("export_file").alias("_first"))
    return (
        latest_file_records(records)
        .join(first_file, ["_triple"])
        .filter(F.col("_first") == F.col("export_file"))
        .select("line_no", *DIRECTORY_COLUMNS)
    )


def directory_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir).filter(F.col("college_id").isNotNull())
    firsts = (
        records.groupBy("export_file", "college_id")
        .agg(F.min_by(F.struct("college_name", "ceeb_code"), F.col("line_no")).alias("_r"))
        .select("export_file", "college_id", "_r.*")
    )
    files = records.select("export_file").distinct()
    nxt = files.select("export_file", F.lead("export_file").over(Window.orderBy("export_file")).alias("to_file"))
    old = firsts.join(nxt, ["export_file"]).select(
        "college_id", F.col("export_file").alias("from_file"), "to_file",
        F.col("college_name").alias("old_name"), F.col("ceeb_code").alias("old_ceeb"),
    )
    new = firsts.select(
        "college_id", F.col("export_file").alias("to_file"),
        F.col("college_name").alias("new_name"), F.col("ceeb_code").alias("new_ceeb"),
    )
    changed = ~F.col("old_name").eqNullSafe(F.col("new_name")) | ~F.col("old_ceeb").eqNullSafe(F.col("new_ceeb"))
    return old.join(new, ["college_id", "to_file"]).filter(changed).select(
        "college_id", "from_file", "to_file", "old_name", "new_name", "old_ceeb", "new_ceeb"
    )
