"""The operators applied to a folder of tables; each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.context_tree import score_texts
from recordflow.llm.decontamination import find_contamination
from recordflow.llm.jaccard_join import similar_documents
from recordflow.llm.packing import pack_documents
from recordflow.llm.private_data import find_private
from recordflow.llm.quality import judge_quality
from recordflow.llm.simhash import near_duplicates
from recordflow.llm.source_divergence import source_divergence
from recordflow.llm.token_counts import count_tokens
from recordflow.llm.token_files import read_token_files, token_folder, write_token_files


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 1,024 tokens."""
    return count_tokens(table(spark, tables_dir, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge_quality(table(spark, tables_dir, "documents"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word window of a benchmark item, and the items concerned."""
    return find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash and near-duplicate component of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, a hash over the spans of fixed formats, and all spans."""
    found = find_private(table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("found", lambda x: x["kind"] != "id")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_file(), keep_ids=False)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and say what the files hold."""
    docs = table(spark, tables_dir, "documents")
    files = write_token_files(docs, tokenizer_file(), token_folder(docs))
    return read_token_files(files, docs.schema["doc_id"].dataType)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the others, held-out documents included."""
    return score_texts(table(spark, tables_dir, "documents"))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets each source apart from the others of its language, and from the language as a whole."""
    return source_divergence(table(spark, tables_dir, "documents"))


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word runs."""
    return similar_documents(table(spark, tables_dir, "documents"))
