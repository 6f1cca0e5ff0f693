"""A training-data pipeline: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is stored as Parquet and read again as
the next stage's ``docs``. All but the last stage return the columns of ``docs``.

    run(spark, "/data/tables").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.decontamination import find_contamination
from recordflow.llm.packing import pack_documents
from recordflow.llm.private_data import find_private, redact
from recordflow.llm.quality import judge_quality, remove_boilerplate
from recordflow.llm.queries import table, tokenizer_file
from recordflow.llm.simhash import near_duplicates
from recordflow.llm.tables import store

# Numbers the rows of a stage's input, whose own ids may be null or repeated.
ROW = "row of the stage"


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows read from files are told apart by their place in them; rows of other origin are stored with numbers."""
    try:
        return docs.withColumn(ROW, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return store(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _only(rows: DataFrame, keep: DataFrame) -> DataFrame:
    """The numbered rows whose number is the ``doc_id`` of a row of ``keep``."""
    return rows.join(keep.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").drop(ROW)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents, and take boilerplate lines out of the others."""
    rows = _numbered(docs)
    return remove_boilerplate(rows, judge_quality(rows, id_column=ROW).filter("kept"), id_column=ROW).drop(ROW)


def near_deduplication(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = _numbered(docs)
    return _only(rows, near_duplicates(rows, id_column=ROW).filter("doc_id = component_id"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = _numbered(docs)
    found = find_contamination(rows, table(spark, tables_dir, "benchmark"), id_column=ROW)
    return _only(rows, found.filter("not contaminated"))


def private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    rows = _numbered(docs)
    return redact(rows, find_private(rows, id_column=ROW), id_column=ROW).drop(ROW)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 token ids, related ones together."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("private data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
