import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import ROWS

# Clashes with names that the operators use inside, and with their results.
EXTRA = "row long, key string, start string, n_words string, fingerprint string, block string"

@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "host" if i != 5 else None, k, *["x"] * 5) for k, (i, t) in enumerate(ROWS)]
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, {EXTRA}").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample(spark, data_dir):
    """The documents of the smallest tables as a DataFrame and as a dict of texts."""
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    return docs, {r.doc_id: r.text or "" for r in docs.collect()}
