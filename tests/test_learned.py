"""The learned aid-type suggestion: one row per pair, known labels only, held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from recordflow.plans import aid, learned


# The smaller tables have only a few dozen labelled pairs to train on.
@pytest.mark.parametrize("tables, least", [("sf0.01", 0.6), ("sf0.1", 0.85)])
def test_held_out_accuracy_and_shape(spark, data_dir, tables, least):
    tables_dir = f"{data_dir}/{tables}"
    predicted = {(r.award_name, r.categories): r.predicted for r in learned.award_type_learned(spark, tables_dir).collect()}
    rows = learned.labelled_pairs(aid.staging(spark, tables_dir)).collect()
    assert set(predicted) == {(r.award_name, r.categories) for r in rows}
    assert set(predicted.values()) <= set(learned.TYPE_LABELS)
    held = [r for r in rows if r.primary_aid_type in learned.TYPE_LABELS and len(r.award_name) % 2 == 1]
    hits = sum(predicted[(r.award_name, r.categories)] == r.primary_aid_type for r in held)
    assert held and hits / len(held) >= least


def test_training_never_sees_held_out_rows(spark):
    pairs = spark.createDataFrame([("ab", None, "Grant"), ("abc", "x", "Loan")], "award_name string, categories string, primary_aid_type string")
    assert [r.award_name for r in pairs.filter(learned.is_training_row()).collect()] == ["ab"]
    assert pairs.filter(F.length("award_name") % 2 == 1).count() == 1
