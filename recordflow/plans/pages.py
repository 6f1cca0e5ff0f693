"""Stored directory pages: links from the a-z index pages, fields from the
detail pages, and directory rows built by following each link to its page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.names import strip_ws
from recordflow.operators.html import cell_after_label, decoded_text, links_with_class, span_text, url_id
from recordflow.plans.common import run_store
from recordflow.plans.directory import DIRECTORY_COLUMNS, directory_records, first_per_college, latest_file_records
from recordflow.sources.tables import read_table

LINK_CLASS = "dark11"
NAME_CLASS = "collegename"
CODE_LABEL = "CEEB Code"


def index_links(pages: DataFrame) -> DataFrame:
    """One row per classed detail link of each index page, in document order."""
    return (
        pages.filter(F.col("url").contains("/index?letter="))
        .select("page_id", F.posexplode(links_with_class("html", LINK_CLASS)).alias("_pos", "_link"))
        .select(
            "page_id", (F.col("_pos") + 1).cast("int").alias("position"),
            F.col("_link.href").alias("href"), decoded_text(F.col("_link.link_text")).alias("link_text"),
        )
    )


def detail_fields(pages: DataFrame) -> DataFrame:
    """College id (from the URL), name and code of each detail page."""
    code = cell_after_label("html", CODE_LABEL)
    return pages.filter(F.col("url").contains("?cid=")).select(
        "page_id", "url", "fetched_at",
        url_id("url").alias("college_id"),
        span_text("html", NAME_CLASS).alias("college_name"),
        F.when(~code.isin("N/A", ""), code).alias("ceeb_code"),
    )


def follow_links(links: DataFrame, details: DataFrame) -> DataFrame:
    """Each link with the fields of the page stored under its exact URL (latest fetch wins)."""
    latest = details.groupBy("url").agg(
        F.max_by(F.struct("college_name", "ceeb_code"), F.struct("fetched_at", "page_id")).alias("_d")
    )
    joined = links.join(latest, links["href"] == latest["url"], "left")
    return joined.select(
        links["page_id"], links["position"], url_id(links["href"]).alias("college_id"),
        F.col("_d.college_name").alias("college_name"), F.col("_d.ceeb_code").alias("ceeb_code"),
    )


def current_colleges(records: DataFrame, details: DataFrame) -> DataFrame:
    """One row per college of the directory: its latest known name, code and state, and its former names.

    A value comes from the newest directory file that has one. Names and codes that no file has come from the
    college's stored detail pages, the newest first.
    """
    def value(column: str) -> F.Column:
        return F.nullif(strip_ws(column), F.lit("")).alias(column)

    def newest(column: str, *order: F.Column | str) -> F.Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order)))

    place = ("export_file", -F.col("line_no"))
    listed = records.filter("college_id is not null").select("college_id", "export_file", "line_no", *map(value, ("college_name", "ceeb_code", "state")))
    colleges = listed.groupBy("college_id").agg(
        *[newest(c, *place).alias(c) for c in ("college_name", "ceeb_code", "state")],
        F.array_sort(F.collect_set("college_name")).alias("names"),
        F.max("export_file").alias("last_file"),
    )
    key = F.expr("substring(url, instr(url, '?cid=') + 5)").alias("college_id")
    stored = details.select(key, "fetched_at", "page_id", value("college_name"), value("ceeb_code")).groupBy("college_id").agg(
        *[newest(c, "fetched_at", "page_id").alias(f"page_{c}") for c in ("college_name", "ceeb_code")]
    )
    return colleges.join(stored, "college_id", "left").select(
        "college_id", F.coalesce("college_name", "page_college_name").alias("college_name"),
        F.coalesce("ceeb_code", "page_ceeb_code").alias("ceeb_code"), "state",
        F.array_except("names", F.array("college_name")).alias("former_names"), "last_file",
    )


def write_directory_file(rows: DataFrame, path: str, title: str = "College Directory Export") -> None:
    """Write rows as one directory export: a title record, the header record, then the distinct rows in order.

    Repeated rows go first, over the cluster, so the one file holds no more rows than there are colleges.
    """
    names = [F.col(c).alias(f"col{i}") for i, c in enumerate(("college_id", "college_name", "ceeb_code"), 1)]
    body = rows.select(*names).distinct().select(F.lit(2).alias("part"), "*")
    header = rows.sparkSession.createDataFrame([(0, title, None, None), (1, "College ID", "College Name", "CEEB")], body.schema)
    out = header.unionByName(body).coalesce(1).sortWithinPartitions("part", "col1", "col2", "col3").drop("part")
    out.write.mode("errorifexists").options(header="false", escape='"', nullValue="").csv(path)


# --------------------------------------------------------------------------- jobs

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "college_pages")


def index_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_links(_pages(spark, tables_dir))


def detail_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detail_fields(_pages(spark, tables_dir))


def directory_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory rows from the pages, also written as a directory export file."""
    pages = _pages(spark, tables_dir)
    store = run_store(spark, "directory_from_pages")
    store.write_and_publish("rows", follow_links(index_links(pages), detail_fields(pages)))
    rows = store.read("rows")
    write_directory_file(rows.select(*DIRECTORY_COLUMNS), f"{store.root}/directory_export")
    return rows


def pages_vs_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _pages(spark, tables_dir)
    from_pages = first_per_college(
        follow_links(index_links(pages), detail_fields(pages)).select("page_id", "position", *DIRECTORY_COLUMNS),
        ["page_id", "position"],
    ).select("college_id", F.col("college_name").alias("page_name"), F.col("ceeb_code").alias("page_ceeb"))
    records = directory_records(read_table(spark, tables_dir, "college_exports"))
    from_dir = first_per_college(latest_file_records(records).select("line_no", *DIRECTORY_COLUMNS), ["line_no"]).select(
        "college_id", F.col("college_name").alias("directory_name"), F.col("ceeb_code").alias("directory_ceeb")
    )
    both = from_pages.withColumn("_p", F.lit(True)).join(from_dir.withColumn("_d", F.lit(True)), ["college_id"], "full_outer")
    name_differs = ~F.trim(F.col("page_name")).eqNullSafe(F.trim(F.col("directory_name")))
    code_differs = ~F.col("page_ceeb").eqNullSafe(F.col("directory_ceeb"))
    status = (
        F.when(F.col("_d").isNull(), "only_pages")
        .when(F.col("_p").isNull(), "only_directory")
        .when(name_differs & code_differs, "both_differ")
        .when(name_differs, "name_differs")
        .when(code_differs, "ceeb_differs")
        .otherwise("same")
    )
    return both.select("college_id", "page_name", "directory_name", "page_ceeb", "directory_ceeb", status.alias("status"))


def college_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per college, so that reports can show colleges by name."""
    records = directory_records(read_table(spark, tables_dir, "college_exports"))
    return current_colleges(records, detail_fields(_pages(spark, tables_dir)))
