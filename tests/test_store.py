"""The versioned table store: publish after a clean check, refuse otherwise and keep the old version."""

import uuid

import pytest
from pyspark.sql import functions as F

from recordflow.session import checkpoint_root
from recordflow.sources.store import TableStore


def repeated_keys(df):
    return df.groupBy("k").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")


def test_refused_publish_keeps_previous_version(spark):
    store = TableStore(spark, f"{checkpoint_root(spark)}/store-test-{uuid.uuid4().hex}")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    v1, report = store.write_and_publish("t", first, check=repeated_keys)
    assert report.count() == 0 and store.current_version("t") == v1

    bad = spark.createDataFrame([("a", 1), ("a", 3)], "k string, v int")
    v2, report = store.write_and_publish("t", bad, check=repeated_keys)
    assert v2 == v1 + 1 and [tuple(r) for r in report.collect()] == [("a", 2)]
    assert store.current_version("t") == v1
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", 1), ("b", 2)]
    assert sorted(tuple(r) for r in store.read("t", v2).collect()) == [("a", 1), ("a", 3)]


def test_reading_an_unpublished_table_fails(spark):
    store = TableStore(spark, f"{checkpoint_root(spark)}/store-test-{uuid.uuid4().hex}")
    with pytest.raises(FileNotFoundError):
        store.read("missing")
