"""Typed access to the record tables kept as Parquet, one folder per data set.

Each table is read with its declared schema: columns are selected by name and
cast to the declared type, so a missing column fails the read and later steps
see stable types whatever the writer inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APPLICATION_TEXT_COLUMNS = [
    "platform_student_id", "local_student_id", "platform_school_id", "local_school_id",
    "college_id", "ceeb_code", "application_status", "application_type",
    "application_results_status", "attending",
]

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "application_exports": [
        ("export_file", "string"), ("line_no", "int"), ("landed_at", "timestamp"), ("class_year", "int"),
    ] + [(c, "string") for c in APPLICATION_TEXT_COLUMNS],
    "award_exports": [
        ("export_file", "string"), ("line_no", "int"), ("landed_at", "timestamp"), ("class_year", "int"),
        ("local_student_id", "string"), ("scholarship_name", "string"), ("scholarship_amount", "decimal(12,2)"),
    ],
    "award_catalog": [
        ("export_file", "string"), ("line_no", "int"), ("col1", "string"), ("col2", "string"), ("col3", "string"),
    ],
    "college_exports": [
        ("export_file", "string"), ("line_no", "int"),
        ("col1", "string"), ("col2", "string"), ("col3", "string"), ("col4", "string"),
    ],
    "college_pages": [
        ("page_id", "bigint"), ("url", "string"), ("fetched_at", "timestamp"), ("html", "string"),
    ],
    "aid_current": [
        ("local_student_id", "string"), ("scholarship_name", "string"), ("scholarship_amount", "decimal(12,2)"),
        ("college_id", "string"), ("categories", "string"), ("award_name", "string"),
        ("primary_aid_type", "string"), ("sub_type", "string"), ("source", "string"),
    ],
    "progress_current": [
        ("local_student_id", "string"), ("college_id", "string"), ("platform_student_id", "string"),
        ("platform_school_id", "string"), ("local_school_id", "string"), ("ceeb_code", "string"),
        ("application_type", "string"), ("application_status", "string"), ("active_flag", "int"),
        ("attending", "string"),
    ],
    "results_current": [
        ("row_id", "bigint"), ("local_student_id", "string"), ("college_id", "string"),
        ("application_results_status", "string"), ("platform_student_id", "string"),
        ("platform_school_id", "string"), ("local_school_id", "string"), ("ceeb_code", "string"),
        ("application_type", "string"), ("date_of_status", "date"), ("attending", "string"),
    ],
}


def schema_ddl(name: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one record table from ``base_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, name)), name)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_ddl(name))
