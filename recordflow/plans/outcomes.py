"""Reports for people outside the data team: schools, counsellors, the aid office and researchers."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.stamps import district
from recordflow.plans import aid
from recordflow.plans import applications as app
from recordflow.plans.common import count_rows, dollars, run_store
from recordflow.sources.tables import read_table


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app.kept_landing(read_table(spark, tables_dir, "application_exports"))


# --------------------------------------------------------------------------- schools

def scorecard(latest: DataFrame, awards: DataFrame) -> DataFrame:
    """Applications, outcomes and aid per school and cohort (level 3), school (2), district (1) and in all (0).

    Every student counts once in each group, aid included, however many schools list the student. So the rows are first
    brought down to one per student and group, and only these are counted.
    """
    groups = ["district", "local_school_id", "class_year"]
    rows = latest.filter("active_flag = 1").withColumn("district", district("last_file"))
    accepted = F.coalesce(app.result_word() == "accepted", F.lit(False))
    attending = F.coalesce(F.lower(F.trim("attending")) == "yes", F.lit(False))
    students = rows.rollup("local_student_id", *groups).agg(
        # Each column that a group leaves out sets one bit; all four are set in the row over all students.
        (F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        count_rows().alias("n"), F.max(accepted).alias("accepted"), F.max(attending).alias("attending"),
    ).filter("level >= 0")
    totals = aid.staging_triples(awards).groupBy("local_student_id").agg(dollars().alias("aid"))
    return students.join(totals, ["local_student_id"], "left").groupBy("level", *groups).agg(
        F.sum("n").alias("n_applications"), count_rows().alias("n_students"),
        F.count_if("accepted").alias("n_accepted"), F.count_if("attending").alias("n_attending"), dollars("aid").alias("total_aid"),
    )


def school_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many students applied, were accepted and will attend, and their aid, for schools, districts and the network."""
    latest = app.latest_state(_kept(spark, tables_dir), more=["local_school_id"])
    return scorecard(latest, read_table(spark, tables_dir, "award_exports"))


# --------------------------------------------------------------------------- counsellors

def decision_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from submission to decision per college, and applications still waiting.

    An application is submitted and decided on the dates of the first exports that say so. Left out are applications
    that were never submitted, or whose decision came first.
    """
    decision = (F.col("active_flag") == 1) & app.result_word().isin(app.DECIDED)
    applications = _kept(spark, tables_dir).dropna(subset=app.KEYS).groupBy(*app.KEYS).agg(
        F.min(F.when(F.col("application_status") == "submitted", F.col("file_date"))).alias("submitted"),
        F.min(F.when(decision, F.col("file_date"))).alias("decided"),
        F.max_by("active_flag", F.struct("stamp", "export_file")).alias("active_flag"),
    )
    days = F.date_diff("decided", "submitted")
    within = [F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY days)").cast("int").alias(name) for share, name in ((0.5, "median_days"), (0.9, "p90_days"))]
    return applications.filter("submitted IS NOT NULL AND (decided IS NULL OR decided >= submitted)").withColumn("days", days).groupBy("college_id").agg(
        F.count("days").alias("n_decided"), F.count_if(F.col("days").isNull() & (F.col("active_flag") == 1)).alias("n_waiting"), *within
    )


def common_applicants(applications: DataFrame) -> DataFrame:
    """Ordered pairs of colleges with the number of students who applied to both, from distinct ``(student, college)`` rows.

    Students with the same colleges are counted together first, so a popular combination is paired once and not per student.
    """
    choices = applications.groupBy("local_student_id").agg(F.array_sort(F.collect_set("college_id")).alias("colleges"))
    choices = choices.groupBy("colleges").agg(count_rows().alias("n"))
    first = choices.select("n", "colleges", F.posexplode("colleges").alias("at", "a"))
    later = F.slice("colleges", F.col("at") + 2, F.size("colleges"))
    pairs = first.select("n", "a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.sum("n").alias("n_common"))
    both = F.array(*[F.struct(F.col(x).alias("college_id"), F.col(y).alias("other_college_id"), "n_common") for x, y in ("ab", "ba")])
    applicants = applications.groupBy("college_id").agg(count_rows().alias("n_applicants"))
    return pairs.select(F.inline(both)).join(applicants, ["college_id"]).select(
        "college_id", "other_college_id", "n_common", "n_applicants", (F.col("n_common") / F.col("n_applicants")).alias("share")
    )


def colleges_applied_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each college, which other colleges its applicants apply to, from applications that aren't cancelled."""
    return common_applicants(app.latest_state(_kept(spark, tables_dir)).filter("active_flag = 1").select(*app.KEYS))


# --------------------------------------------------------------------------- aid office

def aid_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awards whose dollars in the aid table differ from the current exports after the load, or that only one of them holds."""
    store = run_store(spark, "aid_reconciliation")
    exports, catalog, current = (read_table(spark, tables_dir, t) for t in ("award_exports", "award_catalog", "aid_current"))
    loaded, _ = aid.load_aid(spark, exports, catalog, current, store)
    award = ["local_student_id", "scholarship_name"]
    sides = {"production": loaded, "exports": store.read("aid_staging")}
    # One shuffle over both: a row carries its side, and each side is summed up on its own.
    rows = [df.dropna(subset=award).select(*award, "scholarship_amount", F.lit(side).alias("side")) for side, df in sides.items()]
    amount = {side: F.when(F.col("side") == side, F.col("scholarship_amount")) for side in sides}
    awards = rows[0].unionByName(rows[1]).groupBy(*award).agg(
        *[F.count_if(F.col("side") == side).alias(f"n_{side}") for side in sides],
        *[F.coalesce(F.sum(amount[side]), F.lit(0)).cast("decimal(22,2)").alias(f"{side}_total") for side in sides],
    )
    overstated = (F.col("production_total") - F.col("exports_total")).cast("decimal(22,2)")
    return awards.withColumn("overstated", overstated).filter("n_production = 0 OR n_exports = 0 OR overstated <> 0")


# --------------------------------------------------------------------------- researchers

def keyed_token(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under ``secret``, in hexadecimal digits.

    Spark's plans and event logs hold the key, so they need the same protection as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def without_students(latest: DataFrame, secret: str, min_students: int = 10) -> DataFrame:
    """One row per application, with tokens for students, and no group of fewer than ``min_students`` students per class year and college.

    Smaller colleges are hidden: their ``college_id`` is NULL. If those of a class year have fewer students together, their rows are left out.
    """
    # A student has one row per college, so rows count students here.
    colleges = latest.groupBy("class_year", "college_id").agg(count_rows().alias("n"))
    shown = colleges.filter(F.col("n") >= min_students).select("class_year", "college_id", F.lit(True).alias("shown"))
    rows = latest.join(shown, ["class_year", "college_id"], "left")
    hidden = rows.filter("shown IS NULL").groupBy("class_year").agg(F.count_distinct("local_student_id").alias("n"))
    enough = hidden.filter(F.col("n") >= min_students).select("class_year", F.lit(True).alias("enough"))
    return rows.join(enough, ["class_year"], "left").filter("shown OR enough").select(
        keyed_token(F.col("local_student_id"), secret).alias("student_token"), "class_year", F.when(F.col("shown"), F.col("college_id")).alias("college_id"),
        "application_type", "application_status", "application_results_status", "attending",
    )


def research_extract(spark: SparkSession, tables_dir: str, secret: str | None = None, min_students: int = 10) -> DataFrame:
    """The outcome of every application without the students' ids.

    The same ``secret`` gives the same tokens in every extract. Without one, a random secret is used, so nobody can link two extracts.
    """
    return without_students(app.latest_state(_kept(spark, tables_dir)), secret or secrets.token_hex(32), min_students)
