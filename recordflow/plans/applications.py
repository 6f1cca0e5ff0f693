"""College applications: landed exports become staged rows, a current-state
progress table, a results history of distinct dated statuses, and an audit of
deleted history.

Staging (per export file): clear missing-value spellings, flag cancelled rows,
keep one row per student and college (the first active row by record number,
else the first row), number the kept rows (cancelled first, then active, each in
record order) and reject a whole file when a kept value breaks a column limit.

Loads replay the accepted files in batch order - export stamp, then file name
(or arrival order for the incremental load) - with the per-key folds of
:mod:`recordflow.operators.replay`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.missing import clear_tokens, is_missing, null_if_token
from recordflow.functions.stamps import archive_period, district, file_stamp, period_start, under_metadata_folder
from recordflow.functions.stamps import file_date as stamp_date
from recordflow.operators.dedup import first_per_key
from recordflow.operators.ordinals import ordinal_within
from recordflow.operators.replay import replay_status_history_tagged, replay_upsert, split_status_history
from recordflow.plans.common import count_rows, run_store
from recordflow.sources.csv import by_file_blocks, csv_export_scan, csv_positional_scan, read_load_layout, write_load_layout
from recordflow.sources.store import TableStore
from recordflow.sources.tables import APPLICATION_TEXT_COLUMNS, empty_table, read_table

TEXT = APPLICATION_TEXT_COLUMNS
KEYS = ["local_student_id", "college_id"]
# Staging column limits, in characters.
LIMITS = {
    "platform_student_id": 15, "local_student_id": 10, "platform_school_id": 15, "local_school_id": 10,
    "college_id": 20, "ceeb_code": 8, "application_status": 50, "application_type": 10,
    "application_results_status": 50, "attending": 50,
}
PROGRESS_COLUMNS = [
    "local_student_id", "college_id", "platform_student_id", "platform_school_id", "local_school_id",
    "ceeb_code", "application_type", "application_status", "active_flag", "attending",
]
PROGRESS_TRACKED = PROGRESS_COLUMNS[2:]
RESULTS_COLUMNS = [
    "row_id", "local_student_id", "college_id", "application_results_status", "platform_student_id",
    "platform_school_id", "local_school_id", "ceeb_code", "application_type", "date_of_status", "attending",
]
RESULTS_TRACKED = ["platform_student_id", "platform_school_id", "local_school_id", "ceeb_code", "application_type", "attending"]
# The twelve fields of a load file, by position.
LOAD_FIELDS = dict.fromkeys(TEXT[:-1], "string") | {"active_flag": "string", "file_date": "date", "attending": "string"}
UPLOAD_COLUMNS = ["export_file", "row_id", *LOAD_FIELDS, "rejected"]
STAGING_COLUMNS = ["export_file", "line_no", "row_id", *TEXT, "active_flag", "file_date", "rejected"]
AUDIT_COLUMNS = {
    "export_file": "export_file", "row_id": "deleted_row", "local_student_id": "deleted_sid",
    "college_id": "deleted_cid", "application_results_status": "deleted_status",
    "date_of_status": "deleted_status_date", "attending": "deleted_attending",
}
# Results that are a college's decision, in lower case.
DECIDED = ["accepted", "denied", "waitlisted", "deferred"]
_ACTIVE_RANK = 1 << 31


# --------------------------------------------------------------------------- inputs

def landing_rows(exports: DataFrame) -> DataFrame:
    return exports.filter(F.col("export_file").startswith("landing/"))


def archive_rows(exports: DataFrame) -> DataFrame:
    """Archived exports, skipping archive-tool metadata folders and everything below them."""
    return exports.filter(F.col("export_file").startswith("archive/") & ~under_metadata_folder("export_file"))


def cleared(rows: DataFrame) -> DataFrame:
    """Identical rows once, missing-value spellings as NULL."""
    return clear_tokens(rows.distinct(), TEXT)


def active_flag() -> F.Column:
    """0 for exactly 'cancelled'; every other stage, NULL included, is active."""
    return F.when(F.col("application_status").eqNullSafe("cancelled"), 0).otherwise(1)


# --------------------------------------------------------------------------- staging

def keep_rows(rows: DataFrame, load_date: F.Column | None = None) -> DataFrame:
    """The row that staging keeps per export file, student and college, with its file's ``stamp``.

    Input: rows with missing-value spellings cleared. An ``active_flag`` that they bring counts as it is.
    """
    kept = _first_rows(rows if load_date is None else rows.withColumn("file_date", load_date))
    return kept.withColumns({name: c for name, c in _of_file().items() if name not in kept.columns})


def _of_file() -> dict[str, F.Column]:
    """What the name of an export file tells."""
    return {"file_date": stamp_date("export_file"), "stamp": file_stamp("export_file")}


def _first_rows(rows: DataFrame) -> DataFrame:
    flagged = rows if "active_flag" in rows.columns else rows.withColumn("active_flag", active_flag())
    return first_per_key(flagged, ["export_file", *KEYS], [F.lit(1) - F.col("active_flag"), F.col("line_no")])


def over_limit() -> F.Column:
    """Whether any value of the row is longer than its column limit."""
    too_long = F.lit(False)
    for c, limit in LIMITS.items():
        too_long = too_long | F.coalesce(F.length(c) > limit, F.lit(False))
    return too_long


def stage(rows: DataFrame, load_date: F.Column | None = None) -> DataFrame:
    """The kept rows of each export file, numbered, with the files to reject marked.

    Columns: the staging layout plus ``stamp`` and the other columns of ``rows``.
    """
    rank = F.col("active_flag").cast("long") * _ACTIVE_RANK + F.col("line_no")
    kept = _first_rows(rows if load_date is None else rows.withColumn("file_date", load_date)).withColumn("_rank", rank)
    # File names are parsed once per block of a file's rows, not for every row.
    of_file = {name: c for name, c in _of_file().items() if name not in kept.columns}
    return ordinal_within(kept, ["export_file"], "_rank", "row_id", any_in_group={"rejected": over_limit()}, of_group=of_file).drop("_rank")


def tokens_cleared(rows: DataFrame) -> DataFrame:
    """Missing-value spellings as NULL; copies of a record are kept.

    Staging needs no ``distinct``: copies of a record share file and record
    number, so keeping one row per file and key already keeps one of them, and
    skipping the extra shuffle over every column matters on large exports.
    """
    return clear_tokens(rows, TEXT)


def staged_landing(exports: DataFrame) -> DataFrame:
    return stage(tokens_cleared(landing_rows(exports)))


def kept_landing(exports: DataFrame) -> DataFrame:
    """The kept rows of the landed exports, for reports that need neither row numbers nor rejections."""
    return keep_rows(tokens_cleared(landing_rows(exports)))


def staged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the exports that landed as CSV files below ``folder``, named by their paths within it.

    Each file's columns are found by its own header, in any order; a missing column fails the job.
    """
    return stage(csv_export_scan(spark, folder, dict.fromkeys(TEXT, "string")))


def upload(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Put the load files below ``folder`` in the place of their earlier rows in the staging table; returns the whole table.

    Fields are taken by position (see :data:`LOAD_FIELDS`). Records whose flag is neither 0 nor 1 are dropped.
    """
    rows = csv_positional_scan(spark, folder, LOAD_FIELDS).filter(F.col("active_flag").isin("0", "1"))
    staged = stage(rows.withColumn("active_flag", F.col("active_flag").cast("int")), F.col("file_date"))
    return replace_staged(store, staged).select(*UPLOAD_COLUMNS)


def limit_violations(staged: DataFrame) -> DataFrame:
    """One row per staged value longer than its column limit."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(limit).alias("limit"))
        for c, limit in LIMITS.items()
    ])).alias("_c")
    return (
        staged.select("export_file", "line_no", cells)
        .select("export_file", "line_no", "_c.column_name", "_c.value", F.length("_c.value").alias("length"), "_c.limit")
        .filter(F.col("length") > F.col("limit"))
        .drop("limit")
    )


# --------------------------------------------------------------------------- replay

def with_new_ids(staged: DataFrame, order: str, high_water: int) -> DataFrame:
    """Give every staged row an id no results row has used: the high-water mark, plus the
    staged rows of earlier files in replay order, plus the row's staging number.

    ``order`` becomes the file's place in replay order: rows are sorted and moved faster with a number than with file names.
    """
    # Every row of a file has the same order. Grouped by its fields, the rows are hashed; to pick a struct they'd be sorted.
    fields = [f"_fo{k}" for k in range(len(staged.schema[order].dataType.fields))]
    values = [F.col(f"{order}.{f.name}").alias(name) for name, f in zip(fields, staged.schema[order].dataType.fields, strict=True)]
    files = staged.groupBy("export_file", *values).agg(F.max("row_id").alias("_n"))
    by_file = Window.orderBy(*fields)
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("export_file", F.row_number().over(by_file).alias(order), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return staged.drop(order).join(offsets, ["export_file"]).withColumn(
        "new_id", (F.lit(high_water) + F.col("_off") + F.col("row_id")).cast("long")
    ).drop("_off")


def ids_used(staged: DataFrame) -> int:
    """How many new ids :func:`with_new_ids` reserves for these staged rows."""
    value = staged.groupBy("export_file").agg(F.max("row_id").alias("_n")).agg(F.sum("_n")).first()[0]
    return int(value or 0)


def high_water_mark(results: DataFrame) -> int:
    value = results.agg(F.max("row_id")).first()[0]
    return int(value or 0)


def batch_order(staged: DataFrame, arrival: bool = False) -> DataFrame:
    """Add ``_order``: (stamp, file) in batch order, or (landed_at, stamp, file) in arrival order."""
    if arrival:
        landed = staged.groupBy("export_file").agg(F.min("landed_at").alias("_landed"))
        staged = staged.join(landed, ["export_file"])
        return staged.withColumn("_order", F.struct("_landed", "stamp", "export_file")).drop("_landed")
    return staged.withColumn("_order", F.struct("stamp", "export_file"))


def replay_progress(progress: DataFrame, staged: DataFrame) -> DataFrame:
    return replay_upsert(progress.select(*PROGRESS_COLUMNS), staged, KEYS, PROGRESS_TRACKED, "_order").select(*PROGRESS_COLUMNS)


RESULT_ROW_FIELDS = ["row_id", "application_results_status", *RESULTS_TRACKED, "date_of_status"]


def replay_results_tagged(results: DataFrame, staged: DataFrame, high_water: int) -> DataFrame:
    """Both outcomes of the results replay in one table (see :func:`split_results`)."""
    numbered = with_new_ids(staged, "_order", high_water)
    return replay_status_history_tagged(
        results.select(*RESULTS_COLUMNS), numbered, KEYS, "application_results_status", RESULTS_TRACKED, "_order"
    )


def split_results(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new results table and the deletion audit."""
    new, deleted = split_status_history(tagged, KEYS, RESULT_ROW_FIELDS)
    audit = deleted.select(
        "export_file", F.lit("DELETE").alias("action"),
        *[F.col(c).alias(a) for c, a in AUDIT_COLUMNS.items() if c != "export_file"],
    )
    return new.select(*RESULTS_COLUMNS), audit


def replay_results(results: DataFrame, staged: DataFrame, high_water: int) -> tuple[DataFrame, DataFrame]:
    return split_results(replay_results_tagged(results, staged, high_water))


def progress_key_report(progress: DataFrame) -> DataFrame:
    return progress.groupBy(*KEYS).agg(count_rows().alias("n_rows")).filter("n_rows >= 2")


def results_key_report(results: DataFrame) -> DataFrame:
    return (
        results.groupBy(*KEYS, F.coalesce(F.col("application_results_status"), F.lit("")).alias("status_key"))
        .agg(count_rows().alias("n_rows"))
        .filter("n_rows >= 2")
    )


def load_applications(
    spark: SparkSession,
    staged: DataFrame,
    progress: DataFrame,
    results: DataFrame,
    store: TableStore,
    arrival: bool = False,
    last_id: int | None = None,
) -> dict[str, DataFrame]:
    """Replay the accepted staged files into progress and results; publish checked versions.

    The staging table of the run is written once (which also cuts the lineage
    of staging before the replays), the merges read it back, and it is dropped
    once the new versions are written. Progress and results versions are published
    only when their key checks are empty; the deleted rows are always kept for
    review. New results ids follow ``last_id``, if given, else the highest in ``results``.
    Returns ``progress``, ``results`` and ``deleted`` as written.
    """
    scratch = run_store(spark, "application_scratch")
    scratch.write_and_publish("staging", staged)
    accepted = batch_order(scratch.read("staging").filter(~F.col("rejected")), arrival)
    tables = {"progress": (replay_progress(progress, accepted), progress_key_report)}
    # The new results and the deleted rows come from one fold: store it once, then split.
    scratch.write_and_publish("results_replay", replay_results_tagged(results, accepted, high_water_mark(results) if last_id is None else last_id))
    new, audit = split_results(scratch.read("results_replay"))
    tables |= {"results": (new, results_key_report), "deleted": (audit, None)}
    out = {name: store.read(name, store.write_and_publish(name, df, check=check)[0]) for name, (df, check) in tables.items()}
    scratch.drop("results_replay")
    scratch.drop("staging")
    return out


INGEST_AUDIT_DDL = (
    "export_file string, landed_at timestamp, n_rows bigint, n_kept bigint, n_cancelled bigint, "
    "rejected boolean, delivered_twice boolean"
)


def ingest_audit(rows: DataFrame) -> DataFrame:
    """Per landed file: rows read (identical rows once), kept, cancelled, rejected and repeated delivery."""
    read = rows.groupBy("export_file").agg(
        F.min("landed_at").alias("landed_at"),
        count_rows().alias("_all"),
        F.count_distinct(F.struct(*rows.columns)).alias("n_rows"),
    )
    staged = keep_rows(tokens_cleared(rows)).groupBy("export_file").agg(
        count_rows().alias("n_kept"),
        F.count(F.when(F.col("active_flag") == 0, 1)).alias("n_cancelled"),
        F.max(over_limit()).alias("rejected"),
    )
    return read.join(staged, ["export_file"], "left").select(
        "export_file", "landed_at", "n_rows", F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
        F.coalesce("n_cancelled", F.lit(0)).cast("bigint").alias("n_cancelled"),
        F.coalesce("rejected", F.lit(False)).alias("rejected"), (F.col("_all") > F.col("n_rows")).alias("delivered_twice"),
    )


# --------------------------------------------------------------------------- latest state

def latest_state(staged: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Each (student, college) as it stood in the latest file listing it (stamp, then file name).

    ``more`` names further columns to take from that file's row.
    """
    cols = ["platform_student_id", "ceeb_code", "application_status", "application_type",
            "application_results_status", "attending", "active_flag", "class_year", *more]
    row = F.struct(*[F.col(c) for c in cols], F.col("export_file").alias("last_file"))
    return (
        staged.filter(F.col("local_student_id").isNotNull() & F.col("college_id").isNotNull())
        .groupBy(*KEYS)
        .agg(F.max_by(row, F.struct("stamp", "export_file")).alias("_r"), count_rows().alias("n_files"))
        .select(*KEYS, *[F.col(f"_r.{c}").alias(c) for c in cols], F.col("_r.last_file").alias("last_file"), "n_files")
    )


def result_word() -> F.Column:
    return F.lower(F.trim(F.col("application_results_status")))


# --------------------------------------------------------------------------- jobs

def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "application_exports")


def application_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clear_tokens(_exports(spark, tables_dir), TEXT)


def applications_for_cohort(spark: SparkSession, tables_dir: str, first_year: int = 2021, last_year: int = 2021) -> DataFrame:
    return _exports(spark, tables_dir).filter(F.col("class_year").between(first_year, last_year))


def replace_staged(store: TableStore, staged: DataFrame) -> DataFrame:
    """Put staged exports in the place of their earlier rows in the staging table; returns the whole table."""
    store.replace_parts("staging", by_file_blocks(staged.select(*STAGING_COLUMNS)), "export_file")
    return store.read_parts("staging", "export_file").select(*STAGING_COLUMNS)


def application_staging_build(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stage every landed export and replace each file's part of the staging table, which lasts in ``store_dir``."""
    store = TableStore(spark, store_dir) if store_dir else run_store(spark, "application_staging")
    return replace_staged(store, staged_landing(_exports(spark, tables_dir)))


def staging_limit_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return limit_violations(kept_landing(_exports(spark, tables_dir)))


def application_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cleared(landing_rows(_exports(spark, tables_dir))).withColumn("active_flag", active_flag())
    keep = F.struct(F.lit(1) - F.col("active_flag"), F.col("line_no"))
    return (
        rows.groupBy("export_file", *KEYS)
        .agg(
            count_rows().alias("n_rows"),
            F.sum(F.lit(1) - F.col("active_flag")).cast("bigint").alias("n_cancelled"),
            F.min_by("line_no", keep).alias("kept_line_no"),
        )
        .filter("n_rows >= 2")
    )


def cancelled_without_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cleared(landing_rows(_exports(spark, tables_dir))).withColumn("active_flag", active_flag())
    active_keys = rows.filter("active_flag = 1").select("export_file", *KEYS).distinct()
    cancelled = rows.filter("active_flag = 0")
    cond = [cancelled[c].eqNullSafe(active_keys[c]) for c in ["export_file", *KEYS]]
    return cancelled.join(active_keys, cond, "left_anti").select("export_file", "line_no", *TEXT)


def load_layout(exports: DataFrame) -> DataFrame:
    """The landed rows with the fields of a load file."""
    rows = clear_tokens(landing_rows(exports), TEXT)
    return rows.select("export_file", "line_no", *TEXT, active_flag().alias("active_flag"), stamp_date("export_file").alias("file_date"))


def application_reformat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-column load layout per landed row, written as one CSV per export file."""
    layout = load_layout(_exports(spark, tables_dir))
    folder = run_store(spark, "application_reformat").root + "/reformatted"
    write_load_layout(layout, folder)
    return read_load_layout(spark, folder)


def application_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_state(kept_landing(_exports(spark, tables_dir)))


def _load(spark: SparkSession, tables_dir: str, job: str) -> dict[str, DataFrame]:
    progress, results = (read_table(spark, tables_dir, t) for t in ("progress_current", "results_current"))
    return load_applications(spark, staged_landing(_exports(spark, tables_dir)), progress, results, run_store(spark, job))


def application_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "application_load")["progress"]


def load_from_csv(spark: SparkSession, folder: str, progress: DataFrame, results: DataFrame, store: TableStore) -> DataFrame:
    """The application load from landed CSV files; returns the new progress table."""
    return load_applications(spark, staged_csv(spark, folder), progress, results, store)["progress"]


def application_results_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "application_results_load")["results"]


def application_deletion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "application_deletion_audit")["deleted"]


def results_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications whose results history skips a stage, after the results load.

    ``submitted`` is missing where a result has no submission row, ``accepted`` where a student attends without
    that result; ``later_since`` is the earliest date of the later stage.
    """
    accepted = batch_order(staged_landing(_exports(spark, tables_dir)).filter(~F.col("rejected")))
    # The report shows no row ids, so new rows need no unique ones.
    replayed = replay_status_history_tagged(
        read_table(spark, tables_dir, "results_current").select(*RESULTS_COLUMNS), accepted.withColumn("new_id", F.col("row_id")),
        KEYS, "application_results_status", RESULTS_TRACKED, "_order",
    )
    history = split_results(replayed)[0].filter("local_student_id is not null and college_id is not null")
    word = F.lower(F.trim("application_results_status"))
    submission = is_missing("application_results_status") | (word == "")
    attends = F.lower(F.trim("attending")).eqNullSafe("yes")
    per = history.groupBy(*KEYS).agg(
        F.max(submission).alias("submitted"),
        F.array_sort(F.collect_set(F.when(~submission, word))).alias("results"),
        F.min(F.when(~submission, F.col("date_of_status"))).alias("result_since"),
        F.max(attends).alias("attends"),
        F.min(F.when(attends, F.col("date_of_status"))).alias("attends_since"),
    )
    gaps = F.array(
        F.when(~F.col("submitted") & (F.size("results") > 0), F.struct(F.lit("submitted").alias("stage"), F.col("result_since").alias("since"))),
        F.when(F.col("attends") & ~F.array_contains("results", "accepted"), F.struct(F.lit("accepted").alias("stage"), F.col("attends_since").alias("since"))),
    )
    return per.select(*KEYS, "results", F.explode(F.array_compact(gaps)).alias("gap")).select(
        *KEYS, F.col("gap.stage").alias("missing_stage"), F.col("gap.since").alias("later_since"), "results"
    )


def progress_change_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staged_landing(_exports(spark, tables_dir)).filter(~F.col("rejected"))
    progress = read_table(spark, tables_dir, "progress_current")
    s = staged.select("export_file", "line_no", *KEYS, *[F.col(c).alias(f"s_{c}") for c in PROGRESS_TRACKED])
    p = progress.select(*KEYS, *[F.col(c).alias(f"p_{c}") for c in PROGRESS_TRACKED])
    changed = F.filter(
        F.array(*[F.when(F.col(f"s_{c}") != F.col(f"p_{c}"), F.lit(c)) for c in sorted(PROGRESS_TRACKED)]),
        lambda x: x.isNotNull(),
    )
    return (
        s.join(p, KEYS, "inner")
        .select("export_file", "line_no", *KEYS, changed.alias("changed_columns"))
        .filter(F.size("changed_columns") > 0)
    )


def historic_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = archive_rows(_exports(spark, tables_dir))
    return rows.select("export_file", "line_no", archive_period("export_file").alias("period"), *TEXT)


def historic_application_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load archived exports in period order into empty progress and results tables."""
    rows = tokens_cleared(archive_rows(_exports(spark, tables_dir)))
    staged = stage(rows, period_start(archive_period("export_file"))).withColumn(
        "stamp", F.struct(archive_period("export_file").alias("period"))
    )
    out = load_applications(
        spark, staged, empty_table(spark, "progress_current"), empty_table(spark, "results_current"),
        run_store(spark, "historic_application_load"),
    )
    return out["progress"]


def export_batch_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = _exports(spark, tables_dir).select(F.lit("application_exports").alias("table"), "export_file", "landed_at")
    awards = read_table(spark, tables_dir, "award_exports").select(F.lit("award_exports").alias("table"), "export_file", "landed_at")
    files = (
        apps.unionByName(awards)
        .filter(F.col("export_file").startswith("landing/"))
        .groupBy("table", "export_file")
        .agg(F.min("landed_at").alias("landed_at"))
        .withColumn("stamp", file_stamp("export_file"))
    )
    by_stamp = Window.partitionBy("table").orderBy("stamp", "export_file")
    later = Window.partitionBy("table").orderBy(F.unix_micros("stamp")).rangeBetween(1, Window.unboundedFollowing)
    return files.select(
        "table", "export_file", "stamp", "landed_at",
        F.row_number().over(by_stamp).cast("bigint").alias("batch_no"),
        F.coalesce(F.min("landed_at").over(later) < F.col("landed_at"), F.lit(False)).alias("late"),
    )


def export_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _exports(spark, tables_dir)
    n_missing = sum(is_missing(c).cast("int") for c in TEXT)
    pair = F.struct(null_if_token("local_student_id").alias("s"), null_if_token("college_id").alias("c"))
    return rows.groupBy("export_file").agg(
        count_rows().alias("n_rows"),
        F.count_distinct(F.struct(*rows.columns)).alias("n_distinct_rows"),
        F.count_distinct(pair).alias("n_pairs"),
        F.sum(n_missing).cast("bigint").alias("n_null_cells"),
        F.min("line_no").alias("min_line_no"),
        F.max("line_no").alias("max_line_no"),
    )


def null_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _exports(spark, tables_dir)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token"), is_missing(c).alias("missing")) for c in TEXT
    ])).alias("_c")
    return (
        rows.select(cells)
        .filter("_c.missing")
        .groupBy(F.col("_c.column_name").alias("column_name"), F.col("_c.token").alias("token"))
        .agg(count_rows().alias("n"))
    )


def late_arrival_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results rows whose count differs between applying exports in stamp order and in arrival order.

    The incremental load applies files in arrival order; replaying the same
    staged files in that order yields its final table, so both orders are
    replayed here from one staging pass instead of running a stream. Row ids
    are left out of the comparison, since new rows get ids in replay order.
    """
    store = run_store(spark, "late_arrival_divergence")
    store.write_and_publish("staging", staged_landing(_exports(spark, tables_dir)))
    accepted = store.read("staging").filter(~F.col("rejected"))
    results = read_table(spark, tables_dir, "results_current")
    mark = high_water_mark(results)
    cols = [c for c in RESULTS_COLUMNS if c != "row_id"]
    counted = []
    for arrival, name in ((False, "n_stamp_order"), (True, "n_arrival_order")):
        final, _ = replay_results(results, batch_order(accepted, arrival), mark)
        counted.append(final.groupBy(*cols).agg(count_rows().alias(name)))
    by_stamp, by_arrival = counted
    cond = [by_stamp[c].eqNullSafe(by_arrival[c]) for c in cols]
    both = by_stamp.join(by_arrival, cond, "full_outer").select(
        *[F.coalesce(by_stamp[c], by_arrival[c]).alias(c) for c in cols],
        F.coalesce("n_stamp_order", F.lit(0)).alias("n_stamp_order"),
        F.coalesce("n_arrival_order", F.lit(0)).alias("n_arrival_order"),
    )
    return both.filter(F.col("n_stamp_order") != F.col("n_arrival_order"))
