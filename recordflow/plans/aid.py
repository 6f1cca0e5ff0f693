"""Financial aid: award exports plus the award catalog become classified aid rows,
which are then upserted into the production aid table.

Flow: read exports with explicit types -> resolve catalog columns from each
catalog file's header -> one category per award name -> clean and classify each
distinct award name once -> attach to each distinct (student, name, amount)
triple -> merge into the aid table, check keys, publish a new version.

Classification is computed per distinct name, not per award row, so the regular
expressions run once per name and the per-name table stays small however many
awards reference it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions import classify as C
from recordflow.functions.names import clean_label, leading_code, search_text
from recordflow.functions.stamps import district, file_stamp
from recordflow.operators.dedup import first_non_null_per_key, unique_key_rows
from recordflow.operators.headers import bind_by_header
from recordflow.operators.merge import upsert
from recordflow.plans.common import count_rows, dollars, null_safe_join, run_store
from recordflow.sources.csv import csv_export_scan, csv_preamble_scan
from recordflow.sources.jdbc import replace_table
from recordflow.sources.store import TableStore
from recordflow.sources.tables import read_table

AID_COLUMNS = [
    "local_student_id", "scholarship_name", "scholarship_amount", "college_id", "categories",
    "award_name", "primary_aid_type", "sub_type", "source",
]
AID_KEYS = ["local_student_id", "scholarship_name"]
# Value each compared column's NULL reads as in the aid merge's change test.
AID_COMPARE_DEFAULTS = {
    "scholarship_amount": 0, "college_id": "0", "categories": "", "award_name": "",
    "primary_aid_type": "", "sub_type": "", "source": "",
}
AWARD_FIELDS = {"class_year": "int", "local_student_id": "string", "scholarship_name": "string", "scholarship_amount": "decimal(12,2)"}
CATALOG_HEADERS = {"Name": "scholarship_name", "Categories": "categories"}


# --------------------------------------------------------------------------- catalog

def catalog_records(catalog: DataFrame) -> DataFrame:
    """Catalog rows after the two title records and the header, bound by each file's header."""
    return bind_by_header(catalog, "export_file", "line_no", 3, ["col1", "col2", "col3"], CATALOG_HEADERS)


def first_category(records: DataFrame) -> DataFrame:
    """One row per name: the first non-NULL category in catalog order (file, then record)."""
    return first_non_null_per_key(
        records, ["scholarship_name"], "categories", ["export_file", "line_no"], count_as="n_records"
    )


def duplicate_names(records: DataFrame) -> DataFrame:
    """Names on two or more catalog records, with their distinct categories."""
    return (
        records.groupBy("scholarship_name")
        .agg(
            count_rows().alias("n_records"),
            F.count_distinct(F.struct("categories")).alias("n_distinct_records"),
            F.array_sort(F.collect_set("categories")).alias("categories"),
        )
        .filter("n_records >= 2")
    )


# --------------------------------------------------------------------------- names

def name_attributes(names: DataFrame, categories: DataFrame) -> DataFrame:
    """Per distinct raw name: category, code, cleaned label, search text and the three labels."""
    cat = categories.select("scholarship_name", "categories")
    with_cat = null_safe_join(names.select("scholarship_name").distinct(), cat, ["scholarship_name"], "left")
    text = search_text(F.col("award_name"), F.col("categories"))
    return (
        with_cat.withColumn("college_id", leading_code("scholarship_name"))
        .withColumn("award_name", clean_label("scholarship_name"))
        .withColumn("search_text", text)
        .withColumn("primary_aid_type", C.classify_primary("search_text"))
        .withColumn("sub_type", C.classify_subtype("search_text"))
        .withColumn("source", C.classify_source("search_text"))
    )


def staging_triples(awards: DataFrame) -> DataFrame:
    """Distinct (student, name, amount) triples, with the smallest class year carrying each
    and the position of its last occurrence (stamp, then record number)."""
    return awards.groupBy("local_student_id", "scholarship_name", "scholarship_amount").agg(
        F.min("class_year").alias("class_year"),
        F.max(F.struct(file_stamp("export_file").alias("stamp"), F.col("line_no"))).alias("last_seen"),
    )


def build_staging(awards: DataFrame, catalog: DataFrame, extras: bool = False) -> DataFrame:
    """Deduplicated, categorized and classified aid rows ready to merge."""
    return stage_awards(awards, catalog_records(catalog), extras)


def stage_awards(awards: DataFrame, records: DataFrame, extras: bool = False) -> DataFrame:
    """:func:`build_staging` with the catalog's records already bound to their header."""
    attrs = name_attributes(awards.select("scholarship_name"), first_category(records))
    triples = staging_triples(awards)
    staged = null_safe_join(triples, attrs.drop("search_text"), ["scholarship_name"], "left")
    return staged.select(*AID_COLUMNS, *(["class_year", "last_seen"] if extras else []))


def build_staging_per_file(awards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Staging computed over each export file alone: distinct triples per file, with the file's stamp."""
    attrs = name_attributes(awards.select("scholarship_name"), first_category(catalog_records(catalog)))
    triples = awards.groupBy("export_file", "local_student_id", "scholarship_name", "scholarship_amount").agg(
        F.min("landed_at").alias("landed_at")
    )
    staged = null_safe_join(triples, attrs.drop("search_text"), ["scholarship_name"], "left")
    return staged.select("export_file", "landed_at", *AID_COLUMNS)


def latest_file_per_class_year(awards: DataFrame) -> DataFrame:
    """Rows of the latest export file of each class year (latest stamp, ties by larger name)."""
    files = awards.select("export_file", "class_year").distinct()
    latest = files.groupBy("class_year").agg(
        F.max_by("export_file", F.struct(file_stamp("export_file"), F.col("export_file"))).alias("export_file")
    )
    return awards.join(latest.select("export_file"), ["export_file"], "left_semi")


def aid_key_report(aid: DataFrame) -> DataFrame:
    """Keys (NULLs grouped) held by two or more rows."""
    return aid.groupBy(*AID_KEYS).agg(count_rows().alias("n_rows")).filter("n_rows >= 2")


# --------------------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "award_exports"), read_table(spark, tables_dir, "award_catalog")


def catalog_preamble_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_records(read_table(spark, tables_dir, "award_catalog"))


def catalog_first_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_category(catalog_preamble_scan(spark, tables_dir)).select("scholarship_name", "categories", "n_records")


def catalog_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_names(catalog_preamble_scan(spark, tables_dir))


def catalog_certain_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award names with exactly one record in the catalog, copies aside: no other category competes with theirs."""
    return unique_key_rows(catalog_preamble_scan(spark, tables_dir).select("scholarship_name", "categories").distinct(), ["scholarship_name"])


def award_catalog_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    awards, catalog = _inputs(spark, tables_dir)
    cat = first_category(catalog_records(catalog)).select("scholarship_name", "categories")
    rows = awards.select("export_file", "line_no", "local_student_id", "scholarship_name", "scholarship_amount")
    return null_safe_join(rows, cat, ["scholarship_name"], "left")


def _named(spark: SparkSession, tables_dir: str) -> DataFrame:
    awards, catalog = _inputs(spark, tables_dir)
    return name_attributes(awards.select("scholarship_name"), first_category(catalog_records(catalog)))


def award_name_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _named(spark, tables_dir).select("scholarship_name", "categories", "college_id", "award_name", "search_text")


def classify_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _named(spark, tables_dir).select("scholarship_name", "search_text", "primary_aid_type")


def classify_subtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _named(spark, tables_dir).select("scholarship_name", "search_text", "sub_type")


def classify_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _named(spark, tables_dir).select("scholarship_name", "search_text", "source")


def staging(spark: SparkSession, tables_dir: str, extras: bool = False) -> DataFrame:
    awards, catalog = _inputs(spark, tables_dir)
    return build_staging(awards, catalog, extras)


def aid_staging_build(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the aid staging rows and replace the staging table with them, which lasts in ``store_dir``."""
    store = TableStore(spark, store_dir) if store_dir else run_store(spark, "aid_staging")
    store.write_and_publish("aid_staging", staging(spark, tables_dir))
    return store.read("aid_staging")


def aid_totals_by_type_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging(spark, tables_dir).groupBy("primary_aid_type", "source").agg(
        count_rows().alias("n_awards"),
        F.count_distinct("local_student_id").alias("n_students"),
        dollars().alias("total_amount"),
    )


def aid_totals_by_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    def typed(label: str) -> F.Column:
        amount = F.when(F.col("primary_aid_type") == label, F.col("scholarship_amount"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")

    return staging(spark, tables_dir).groupBy("local_student_id").agg(
        count_rows().alias("n_awards"),
        dollars().alias("total_amount"),
        typed("Scholarship").alias("scholarship_amount"),
        typed("Grant").alias("grant_amount"),
        typed("Loan").alias("loan_amount"),
        typed("Work Study").alias("work_study_amount"),
    )


def aid_by_college_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        staging(spark, tables_dir)
        .filter(F.col("college_id").isNotNull())
        .groupBy("college_id")
        .agg(
            count_rows().alias("n_awards"),
            F.count_distinct("local_student_id").alias("n_students"),
            dollars().alias("total_amount"),
            F.count_distinct("scholarship_name").alias("n_names"),
        )
    )


def aid_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aid per district, the district read from the award export's file name.

    Each distinct (student, name, amount) triple counts once per district whose
    exports carry it, so repeated exports of a cohort do not inflate the totals.
    """
    awards = read_table(spark, tables_dir, "award_exports")
    triples = (
        awards.select(district("export_file", "finaid").alias("district"), "local_student_id", "scholarship_name", "scholarship_amount")
        .filter(F.col("district").isNotNull())
        .distinct()
    )
    return triples.groupBy("district").agg(
        count_rows().alias("n_awards"),
        F.count_distinct("local_student_id").alias("n_students"),
        dollars().alias("total_amount"),
    )


def aid_amount_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per primary type (rank error about 1/accuracy of n)."""
    q = F.percentile_approx("scholarship_amount", [0.5, 0.9], accuracy)
    return (
        staging(spark, tables_dir)
        .filter(F.col("scholarship_amount").isNotNull())
        .groupBy("primary_aid_type")
        .agg(count_rows().alias("n"), q.alias("_q"))
        .select(
            "primary_aid_type", "n",
            F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
        )
    )


def awards_missing_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    awards, catalog = _inputs(spark, tables_dir)
    known = catalog_records(catalog).select("scholarship_name").filter(F.col("scholarship_name").isNotNull()).distinct()
    return (
        awards.filter(F.col("scholarship_name").isNotNull())
        .join(known, ["scholarship_name"], "left_anti")
        .groupBy("scholarship_name")
        .agg(
            count_rows().alias("n_rows"),
            F.count_distinct("local_student_id").alias("n_students"),
            dollars().alias("total_amount"),
        )
    )


def unclassified_award_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        staging(spark, tables_dir)
        .filter(F.col("primary_aid_type").isNull() & F.col("scholarship_name").isNotNull())
        .groupBy("award_name")
        .agg(
            count_rows().alias("n_awards"),
            F.count_distinct("scholarship_name").alias("n_names"),
            dollars().alias("total_amount"),
        )
    )


def award_amount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    awards = read_table(spark, tables_dir, "award_exports")
    rows = awards.filter(
        F.col("local_student_id").isNotNull() & F.col("scholarship_name").isNotNull()
        & F.col("scholarship_amount").isNotNull()
    )
    pos = F.struct(file_stamp("export_file"), F.col("line_no"))
    return (
        rows.groupBy("local_student_id", "scholarship_name")
        .agg(
            F.count_distinct("scholarship_amount").alias("n_amounts"),
            F.min_by("scholarship_amount", pos).alias("first_amount"),
            F.max_by("scholarship_amount", pos).alias("last_amount"),
            F.min("scholarship_amount").alias("min_amount"),
            F.max("scholarship_amount").alias("max_amount"),
        )
        .filter("n_amounts >= 2")
    )


def award_renewals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awards that a student holds under one name in two consecutive exports of a cohort, with the change in amount."""
    exports = read_table(spark, tables_dir, "award_exports")
    # Exports of one cohort agree in their names up to the 15 characters of the stamp and the ending.
    cohort = F.expr("substring(export_file, 1, length(export_file) - 19)")
    in_order = Window.partitionBy(cohort).orderBy(file_stamp("export_file"), "export_file")
    files = exports.select("export_file").distinct().withColumn("prev_file", F.lag("export_file").over(in_order))
    award = ["local_student_id", "scholarship_name"]
    amounts = exports.dropna(subset=award).groupBy("export_file", *award).agg(F.sum_distinct("scholarship_amount").cast("decimal(22,2)").alias("amount"))
    before = amounts.select(F.col("export_file").alias("prev_file"), *award, F.col("amount").alias("prev_amount"))
    change = (F.col("amount") - F.col("prev_amount")).cast("decimal(22,2)")
    return amounts.join(files, "export_file").join(before, ["prev_file", *award]).select(
        *award, "export_file", "prev_file", "prev_amount", "amount", change.alias("amount_change")
    )


def award_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    awards = read_table(spark, tables_dir, "award_exports").filter(F.col("scholarship_name").isNotNull())
    per_name = awards.groupBy("scholarship_name").agg(count_rows().alias("n"))
    labelled = per_name.withColumn("norm_label", F.lower(clean_label("scholarship_name")))
    return (
        labelled.groupBy("norm_label")
        .agg(
            F.count(F.lit(1)).alias("n_names"),
            F.array_sort(F.collect_list("scholarship_name")).alias("names"),
            F.sum("n").cast("bigint").alias("n_rows"),
        )
        .filter("n_names >= 2")
    )


def aid_label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production aid rows whose stored labels differ from what the current rules give."""
    aid = read_table(spark, tables_dir, "aid_current")
    text = search_text(clean_label("scholarship_name"), F.col("categories"))
    fresh = aid.select(
        "local_student_id", "scholarship_name",
        F.col("award_name").alias("old_award_name"), clean_label("scholarship_name").alias("new_award_name"),
        F.col("primary_aid_type").alias("old_primary"), C.classify_primary(text).alias("new_primary"),
        F.col("sub_type").alias("old_sub_type"), C.classify_subtype(text).alias("new_sub_type"),
        F.col("source").alias("old_source"), C.classify_source(text).alias("new_source"),
    )
    differs = F.lit(False)
    for what in ("award_name", "primary", "sub_type", "source"):
        differs = differs | ~F.col(f"old_{what}").eqNullSafe(F.col(f"new_{what}"))
    return fresh.filter(differs)


# --------------------------------------------------------------------------- loads

def load_aid(
    spark: SparkSession, awards: DataFrame, catalog: DataFrame, target: DataFrame, store, mode: str = "all"
) -> tuple[DataFrame, DataFrame]:
    """Stage the latest export of each cohort, upsert it into ``target`` and publish if keys are unique.

    Returns the new table (as written) and the key report (empty when published).
    """
    return merge_awards(awards, catalog_records(catalog), target, store, mode)


def merge_awards(awards: DataFrame, records: DataFrame, target: DataFrame, store, mode: str = "all") -> tuple[DataFrame, DataFrame]:
    """:func:`load_aid` with the catalog's records already bound to their header."""
    store.write_and_publish("aid_staging", stage_awards(latest_file_per_class_year(awards), records, extras=True))
    source = store.read("aid_staging")
    merged = upsert(
        target.select(*AID_COLUMNS), source, AID_KEYS, AID_COMPARE_DEFAULTS, mode=mode,
        order="last_seen" if mode == "any" else None,
    )
    version, report = store.write_and_publish("aid", merged.select(*AID_COLUMNS), check=aid_key_report)
    return store.read("aid", version), report


def load_from_csv(spark: SparkSession, awards_folder: str, catalog_folder: str, target: DataFrame, store: TableStore) -> DataFrame:
    """The aid load from landed CSV files: award lists with a header, catalogs with two titles above theirs."""
    awards = csv_export_scan(spark, awards_folder, AWARD_FIELDS)
    records = csv_preamble_scan(spark, catalog_folder, 3, 3, CATALOG_HEADERS, required=True)
    new, _ = merge_awards(awards, records, target, store)
    return new


def aid_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    awards, catalog = _inputs(spark, tables_dir)
    new, _ = load_aid(spark, awards, catalog, read_table(spark, tables_dir, "aid_current"), run_store(spark, "aid_load"))
    return new


def aid_upsert_any_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    awards, catalog = _inputs(spark, tables_dir)
    target = read_table(spark, tables_dir, "aid_current")
    new, _ = load_aid(spark, awards, catalog, target, run_store(spark, "aid_upsert_any"), mode="any")
    return new


def aid_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    awards, catalog = _inputs(spark, tables_dir)
    new, report = load_aid(spark, awards, catalog, read_table(spark, tables_dir, "aid_current"), run_store(spark, "aid_key_check"))
    return report


def aid_staging_db_write(
    spark: SparkSession, tables_dir: str, url: str, table: str, properties: dict[str, str] | None = None,
    batch_size: int = 10000,
) -> DataFrame:
    """Bulk-replace the database staging table with the staged rows of each cohort's latest export.

    Returns the staged rows that were written.
    """
    awards, catalog = _inputs(spark, tables_dir)
    store = run_store(spark, "aid_staging_db")
    store.write_and_publish("aid_staging", build_staging(latest_file_per_class_year(awards), catalog))
    staged = store.read("aid_staging")
    replace_table(staged, url, table, properties, batch_size=batch_size)
    return staged
