"""Column functions on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordflow.functions import classify as C
from recordflow.functions.missing import NULL_TOKENS, null_if_token
from recordflow.functions.names import clean_label, leading_code, search_text
from recordflow.functions.stamps import archive_period, district, file_stamp, under_metadata_folder


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_missing_value_spellings_become_null(spark):
    values = list(NULL_TOKENS) + [None, " ", "N/A ", "0434", "none"]
    got = [r[0] for r in one_column(spark, values).select(null_if_token("v")).collect()]
    assert got == [None] * (len(NULL_TOKENS) + 1) + [" ", "N/A ", "0434", "none"]


@pytest.mark.parametrize(
    "raw, code, label",
    [
        ("12345 TEG", "1234", "5 TEG"),
        (" 7890 Dean Sholarship", None, "Dean Sholarship"),
        ("123-Alumni__Grant", "123", "Alumni Grant"),
        ("12 Club Award", None, "12 Club Award"),
        ("\t2021 -  Pell   Grant ", None, "Pell Grant"),
        ("2021 -  Pell   Grant", "2021", "Pell Grant"),
        ("١٢٣ Beca", "١٢٣", "Beca"),
        ("Fundación Beca ", None, "Fundación Beca"),
        ("1234", "1234", ""),
        (None, None, None),
    ],
)
def test_leading_code_and_clean_label(spark, raw, code, label):
    row = one_column(spark, [raw]).select(leading_code("v").alias("c"), clean_label("v").alias("l")).first()
    assert (row.c, row.l) == (code, label)


def test_search_text_joins_label_and_category(spark):
    df = spark.createDataFrame([("Pell Grant", "Federal "), ("Merit", None), (None, "x")], "l string, c string")
    got = [r[0] for r in df.select(search_text("l", "c")).collect()]
    assert got == ["pell grant federal", "merit", None]


@pytest.mark.parametrize(
    "text, primary, sub, source",
    [
        ("spelling bee scholarship", "Grant", None, "Federal"),
        ("integrity award", None, None, "State"),
        ("spelling bee scholarship private", "Grant", None, "Federal"),
        ("direct subsidized loan", "Loan", "Subsidized", None),
        ("direct unsubsidized loan federal", "Loan", "Unsubsidized", "Federal"),
        ("sub loan", "Loan", "Subsidized", None),
        ("subway club award", None, None, None),
        ("work-study program", "work-study", None, None),
        ("work study program", "Work Study", None, None),
        ("sar review", "sar", "SAR", None),
        ("national merit scholarship", "Scholarship", "National Merit", None),
        ("tpeg scholarship", "Grant", "TPEG", "State"),
        ("parent plus loan", "Loan", "Parent Plus", None),
        ("hazlewood exemption stategrant", "Grant", "Hazlewood Act", "State"),
        ("efc", "EFC", None, None),
        ("üteg award", None, None, "State"),
        (None, None, None, None),
    ],
)
def test_leftmost_keyword_rules(spark, text, primary, sub, source):
    row = one_column(spark, [text]).select(
        C.classify_primary("v").alias("p"), C.classify_subtype("v").alias("s"), C.classify_source("v").alias("f")
    ).first()
    assert (row.p, row.s, row.f) == (primary, sub, source)


def test_rule_order_does_not_decide_but_position_does(spark):
    rules = [("b", "anywhere", "B"), ("a", "anywhere", "A")]
    got = one_column(spark, ["xab", "xba", "x"]).select(C.classify("v", rules)).collect()
    assert [r[0] for r in got] == ["A", "B", None]


def test_export_stamp_reads_day_before_month_and_space_padded_hour(spark):
    files = [
        "landing/appdata_d1_20201109_ 71300.csv",
        "landing/finaid_d1_cls2021_20212201_135959.csv",
        "archive/d1/2019-06/CollegeStatsDataByStudent.csv",
    ]
    rows = one_column(spark, files).select(file_stamp("v").alias("s"), district("v").alias("d")).collect()
    assert rows[0].s == dt.datetime(2020, 9, 11, 7, 13, 0)
    assert rows[1].s == dt.datetime(2021, 1, 22, 13, 59, 59)
    assert rows[2].s is None
    assert [r.d for r in rows] == ["d1", None, None]


def test_archive_period_and_metadata_folders(spark):
    files = [
        "archive/d1/exports 2018-06/CollegeStatsDataByStudent.csv",
        "archive/__MACOSX/d1/exports 2018-06/._CollegeStatsDataByStudent.csv",
        "archive/d1/x_MACOSX/y/CollegeStatsDataByStudent.csv",
    ]
    rows = one_column(spark, files).select(archive_period("v").alias("p"), under_metadata_folder("v").alias("m")).collect()
    assert [r.p for r in rows] == ["2018-06", "2018-06", None]
    assert [r.m for r in rows] == [False, True, True]
