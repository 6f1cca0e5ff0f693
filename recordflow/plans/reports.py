"""Reports over the application and aid data: funnels, rates, rankings,
timelines, identity links, code mismatches and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.missing import clear_tokens
from recordflow.functions.stamps import district, file_stamp
from recordflow.operators.components import connected_components
from recordflow.plans import aid as aid_plan
from recordflow.plans import applications as app
from recordflow.plans.common import count_rows, dollars
from recordflow.plans.directory import directory_records
from recordflow.session import checkpoint_root
from recordflow.sources.tables import read_table


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "application_exports")


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app.latest_state(app.kept_landing(_exports(spark, tables_dir)))


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# --------------------------------------------------------------------------- latest state

def college_application_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = app.result_word()
    return _latest(spark, tables_dir).groupBy("college_id").agg(
        count_rows().alias("n_applications"),
        F.count_distinct("local_student_id").alias("n_students"),
        _count_if(F.col("application_status") == "submitted").alias("n_submitted"),
        _count_if(F.col("application_status") == "pending").alias("n_pending"),
        _count_if(F.col("active_flag") == 0).alias("n_cancelled"),
        _count_if(result == "accepted").alias("n_accepted"),
        _count_if(result == "denied").alias("n_denied"),
        _count_if(result == "waitlisted").alias("n_waitlisted"),
        _count_if(F.col("attending") == "yes").alias("n_attending"),
    )


def acceptance_rate_by_college(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = app.result_word()
    decided = _latest(spark, tables_dir).filter((F.col("active_flag") == 1) & result.isin(app.DECIDED))
    return (
        decided.groupBy("college_id", F.upper(F.trim("application_type")).alias("application_type"))
        .agg(count_rows().alias("n_decided"), _count_if(result == "accepted").alias("n_accepted"))
        .withColumn("acceptance_rate", F.col("n_accepted") / F.col("n_decided"))
    )


def students_attending_multiple(spark: SparkSession, tables_dir: str) -> DataFrame:
    attending = _latest(spark, tables_dir).filter(F.lower(F.trim("attending")) == "yes")
    return (
        attending.groupBy("local_student_id")
        .agg(F.count_distinct("college_id").alias("n_colleges"), F.array_sort(F.collect_set("college_id")).alias("colleges"))
        .filter("n_colleges >= 2")
    )


# --------------------------------------------------------------------------- all exports

def college_yield_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort and college: accepted applications, students attending, and the yield.

    From each application's latest state. The yield is the share of accepted
    applications whose student is marked as attending; NULL without acceptances.
    Only cohort and college pairs with an acceptance or an attending student.
    """
    accepted = app.result_word() == "accepted"
    attending = F.lower(F.trim(F.col("attending"))) == "yes"
    counts = _latest(spark, tables_dir).groupBy("class_year", "college_id").agg(
        _count_if(accepted).alias("n_accepted"),
        _count_if(attending).alias("n_attending"),
        _count_if(accepted & attending).alias("n_accepted_attending"),
    )
    return counts.filter("n_accepted > 0 OR n_attending > 0").withColumn(
        "yield_rate", F.when(F.col("n_accepted") > 0, F.col("n_accepted_attending") / F.col("n_accepted"))
    )


def top_colleges_by_cohort(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    rows = clear_tokens(app.landing_rows(_exports(spark, tables_dir)), ["local_student_id", "college_id"])
    scores = (
        rows.filter(F.col("college_id").isNotNull())
        .groupBy("class_year", "college_id")
        .agg(F.count_distinct("local_student_id").alias("n_students"))
    )
    best = Window.partitionBy("class_year").orderBy(F.col("n_students").desc(), F.col("college_id"))
    return (
        scores.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= top)
        .select("class_year", F.col("rank").cast("int"), "college_id", "n_students")
    )


def _ordered_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept staged rows with both ids, with each pair's previous row (by stamp, then file)."""
    staged = app.kept_landing(_exports(spark, tables_dir)).filter(
        F.col("local_student_id").isNotNull() & F.col("college_id").isNotNull()
    )
    per_pair = Window.partitionBy(*app.KEYS).orderBy("stamp", "export_file")
    return staged.select(
        *app.KEYS, "export_file", "stamp", "application_status", "application_results_status",
        F.lag("application_status").over(per_pair).alias("prev_status"),
        F.lag("application_results_status").over(per_pair).alias("prev_result"),
        (F.row_number().over(per_pair) == 1).alias("_first"),
    )


def application_status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _ordered_pairs(spark, tables_dir)
    changed = ~F.col("application_status").eqNullSafe(F.col("prev_status")) | ~F.col(
        "application_results_status"
    ).eqNullSafe(F.col("prev_result"))
    return rows.filter(F.col("_first") | changed).select(
        *app.KEYS, "export_file", "stamp", "application_status", "application_results_status", "prev_status", "prev_result"
    )


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _ordered_pairs(spark, tables_dir).filter(~F.col("_first"))
    return rows.groupBy(F.col("prev_status").alias("from_status"), F.col("application_status").alias("to_status")).agg(
        count_rows().alias("n"), F.count_distinct(F.struct(*app.KEYS)).alias("n_pairs")
    )


def export_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, pairs added, dropped and changed between consecutive files."""
    both_ids = F.col("local_student_id").isNotNull() & F.col("college_id").isNotNull()
    landed = app.landing_rows(_exports(spark, tables_dir))
    # The order of the files needs only their names, so it reads three columns and keeps one row per file.
    names = clear_tokens(landed.select("export_file", *app.KEYS), app.KEYS).filter(both_ids).select("export_file").distinct()
    by_time = Window.partitionBy("district").orderBy(file_stamp("export_file"), "export_file")
    files = names.withColumn("district", district("export_file")).select(
        "export_file", "district",
        F.row_number().over(by_time).alias("file_no"),
        F.lag("export_file").over(by_time).alias("prev_file"),
        F.lead("export_file").over(by_time).alias("next_file"),
    )
    state = F.struct("application_status", "application_type", "application_results_status")
    rows = app.kept_landing(_exports(spark, tables_dir)).filter(both_ids).select("export_file", *app.KEYS, state.alias("state"))
    per_pair = Window.partitionBy("district", *app.KEYS).orderBy("file_no")
    seen = rows.join(files, ["export_file"]).select(
        "export_file", "next_file",
        F.coalesce(F.lag("file_no").over(per_pair) == F.col("file_no") - 1, F.lit(False)).alias("was_there"),
        F.coalesce(F.lead("file_no").over(per_pair) == F.col("file_no") + 1, F.lit(False)).alias("stays"),
        (~F.lag("state").over(per_pair).eqNullSafe(F.col("state"))).alias("differs"),
    )
    # A pair's row tells what it does in its own file and whether the next file drops it.
    events = F.array(
        F.struct(F.col("export_file"), F.when(~F.col("was_there"), "added").when(F.col("differs"), "changed").alias("event")),
        F.struct(F.col("next_file").alias("export_file"), F.when(~F.col("stays"), "dropped").alias("event")),
    )
    counts = seen.select(F.inline(events)).filter("event is not null").groupBy("export_file").agg(
        *[_count_if(F.col("event") == e).alias(f"n_{e}") for e in ("added", "dropped", "changed")]
    )
    return files.filter("prev_file is not null").join(counts, ["export_file"], "left").select(
        "export_file", "prev_file", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_added", "n_dropped", "n_changed")]
    )


def student_id_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity groups of platform and district student ids that appear together on records."""
    checkpoint_root(spark)
    rows = clear_tokens(_exports(spark, tables_dir), ["platform_student_id", "local_student_id"])
    edges = (
        rows.filter(F.col("platform_student_id").isNotNull() & F.col("local_student_id").isNotNull())
        .select(
            F.concat(F.lit("P:"), F.col("platform_student_id")).alias("u"),
            F.concat(F.lit("L:"), F.col("local_student_id")).alias("v"),
        )
        .distinct()
    )
    groups = connected_components(edges)
    sizes = groups.groupBy("component").agg(count_rows().alias("group_size"))
    return groups.join(sizes, ["component"]).select("node", F.col("component").alias("group_id"), "group_size")


def ceeb_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clear_tokens(app.landing_rows(_exports(spark, tables_dir)), app.TEXT).filter(
        F.col("college_id").isNotNull() & F.col("ceeb_code").isNotNull()
    )
    records = directory_records(read_table(spark, tables_dir, "college_exports"))
    latest = records.agg(F.max("export_file").alias("export_file"))
    last_file = records.join(latest, ["export_file"], "left_semi").filter(F.col("college_id").isNotNull())
    directory = last_file.groupBy("college_id").agg(F.min_by("ceeb_code", F.col("line_no")).alias("_code"))
    code = F.trim(F.col("_code"))
    directory = directory.select("college_id", F.when(~code.isin("", "N/A"), code).alias("directory_ceeb"))
    differs = F.col("directory_ceeb").isNull() | (F.col("ceeb_code") != F.col("directory_ceeb"))
    # Counted per code before the join, so a college with very many rows is few rows there.
    per_college = (
        rows.groupBy("college_id", "ceeb_code").agg(count_rows().alias("n"))
        .join(directory, ["college_id"], "left")
        .groupBy("college_id", "directory_ceeb")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("n_mismatch"),
            F.array_sort(F.collect_list("ceeb_code")).alias("app_codes"),
        )
    )
    return per_college.filter(F.col("directory_ceeb").isNull() | (F.col("n_mismatch") > 0)).select(
        "college_id", "directory_ceeb", "n_rows", "n_mismatch", "app_codes"
    )


def approx_distinct_applicants_by_college(spark: SparkSession, tables_dir: str, small: int = 100) -> DataFrame:
    """HyperLogLog++ estimates (1% standard error), replaced by exact counts for small colleges.

    Colleges whose estimate is below a safe margin over ``small`` get an exact
    distinct count computed over their rows only, so the exact pass touches a
    bounded number of students per college.
    """
    rows = clear_tokens(_exports(spark, tables_dir), ["local_student_id", "college_id"]).filter(
        F.col("college_id").isNotNull()
    )
    est = rows.groupBy("college_id").agg(F.approx_count_distinct("local_student_id", 0.01).alias("est"))
    margin = int(small * 1.5) + 10
    small_colleges = est.filter(F.col("est") <= margin).select("college_id")
    exact = (
        rows.join(small_colleges, ["college_id"], "left_semi")
        .groupBy("college_id")
        .agg(F.count_distinct("local_student_id").alias("exact"))
    )
    return est.join(exact, ["college_id"], "left").select(
        "college_id", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("est_students")
    )


def approx_top_colleges(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Colleges holding at least ``share`` of all records.

    Row counts per college are combined map-side, so the shuffle carries one
    partial count per college and task; the shares are exact, which satisfies
    any error bound. The total is a one-row aggregate joined back on a constant.
    """
    rows = clear_tokens(_exports(spark, tables_dir).select("college_id"), ["college_id"])
    per_college = rows.groupBy("college_id").agg(count_rows().alias("n"))
    total = per_college.agg(F.sum("n").alias("_total")).withColumn("_k", F.lit(1))
    return (
        per_college.filter(F.col("college_id").isNotNull())
        .withColumn("_k", F.lit(1))
        .join(total, ["_k"])
        .select("college_id", (F.col("n") / F.col("_total")).alias("est_share"))
        .filter(F.col("est_share") >= share)
    )


# --------------------------------------------------------------------------- applications with aid

def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir)
    apps = latest.groupBy("class_year").agg(
        F.count_distinct("local_student_id").alias("n_students"),
        count_rows().alias("n_applications"),
        _count_if(app.result_word() == "accepted").alias("n_accepted"),
    )
    aid = aid_plan.staging(spark, tables_dir, extras=True).groupBy("class_year").agg(dollars().alias("total_aid"))
    both = apps.join(aid, ["class_year"], "full_outer")
    return both.select(
        "class_year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_students", "n_applications", "n_accepted")],
        "total_aid",
    )


def student_outcomes_with_aid(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir)
    apps = latest.groupBy("local_student_id").agg(
        count_rows().alias("n_applications"),
        _count_if(app.result_word() == "accepted").alias("n_accepted"),
        F.min(F.when(F.lower(F.trim("attending")) == "yes", F.col("college_id"))).alias("attending_college"),
    )
    aid = (
        aid_plan.staging(spark, tables_dir)
        .filter(F.col("local_student_id").isNotNull())
        .groupBy("local_student_id")
        .agg(dollars().alias("total_aid"))
    )
    both = apps.join(aid, ["local_student_id"], "full_outer")
    return both.select(
        "local_student_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_applications", "n_accepted")],
        "attending_college", "total_aid",
    )


# --------------------------------------------------------------------------- season

def season_progress(kept: DataFrame) -> DataFrame:
    """Per cohort and month: how its applications stood when the month ended.

    ``kept`` holds staged rows with their stamps. An application keeps its last state in months whose exports don't
    list it. Only changes of state are counted and then summed up over the months, so rows aren't repeated per month.
    """
    flag = {
        "n_applications": F.lit(True),
        "n_submitted": F.col("application_status") == "submitted",
        "n_accepted": app.result_word() == "accepted",
        "n_attending": F.lower(F.trim("attending")) == "yes",
    }
    active = F.col("active_flag") == 1
    state = F.struct("class_year", F.lit(1).alias("standing"), *[F.coalesce(active & c, F.lit(False)).cast("int").alias(n) for n, c in flag.items()])
    counts = ["standing", *flag]
    monthly = (
        kept.filter("stamp is not null").dropna(subset=app.KEYS)
        .groupBy(*app.KEYS, F.trunc("stamp", "month").alias("month"))
        .agg(F.max_by(state, F.struct("stamp", "export_file")).alias("now"))
        .withColumn("before", F.lag("now").over(Window.partitionBy(*app.KEYS).orderBy("month")))
    )
    left = F.struct(F.col("before.class_year").alias("class_year"), *[(-F.col(f"before.{c}")).alias(c) for c in counts])
    changes = monthly.select("local_student_id", "month", F.explode(F.array("now", F.when(F.col("before").isNotNull(), left))).alias("c"))
    per_student = (
        changes.filter("c is not null").groupBy("c.class_year", "local_student_id", "month")
        .agg(*[F.sum(f"c.{c}").alias(c) for c in counts])
    )
    of_student = Window.partitionBy("class_year", "local_student_id").orderBy("month")
    applies = (F.sum("n_applications").over(of_student.rowsBetween(Window.unboundedPreceding, 0)) > 0).cast("int")
    per_student = per_student.withColumn("applies", applies)
    per_student = per_student.withColumn("n_students", F.col("applies") - F.coalesce(F.lag("applies").over(of_student), F.lit(0)))

    # From here on there is one row per cohort and month.
    counts.append("n_students")
    per_cohort = per_student.groupBy("class_year", "month").agg(*[F.sum(c).alias(c) for c in counts])
    of_cohort = Window.partitionBy("class_year").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(of_cohort), -1), F.max("month").over(Window.partitionBy(F.lit(0))))
    so_far = of_cohort.rowsBetween(Window.unboundedPreceding, 0)
    stood = per_cohort.select("class_year", "month", until.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in counts])
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month")
    return stood.filter("standing > 0").select(
        "class_year", months, "n_applications", "n_students", "n_submitted", "n_accepted", "n_attending"
    )


def cohort_season_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications submitted, accepted and attended per graduation cohort at the end of every month."""
    return season_progress(app.kept_landing(_exports(spark, tables_dir)))
