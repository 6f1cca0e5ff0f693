"""One record per college, from directory files and stored pages. All colleges here are made up for the test."""

from datetime import datetime

from recordflow.plans.pages import current_colleges


def test_values_come_from_the_newest_source_that_has_them(spark):
    records = spark.createDataFrame(
        [
            ("d1.csv", 3, "A", "Old Name", "0001", None),
            ("d2.csv", 4, "A", "Second row", None, " "),
            ("d2.csv", 3, "A", " New Name ", None, None),
            ("d2.csv", 3, "A", " New Name ", None, None),
            ("d3.csv", 9, "A", None, None, "TX"),
            ("d1.csv", 4, "B", None, None, None),
            ("d1.csv", 5, "C1234567", " ", None, None),
            ("d1.csv", 6, None, "No id", "0009", "NY"),
            ("d1.csv", 7, "D", None, None, None),
        ],
        "export_file string, line_no int, college_id string, college_name string, ceeb_code string, state string",
    )
    day = [datetime(2020, 1, d) for d in range(1, 4)]
    details = spark.createDataFrame(
        [
            (1, "x?cid=B", day[0], "Page B", "0002"),
            (2, "x?cid=B", day[1], "Later B", None),
            (3, "x?cid=C123456", day[2], "Other", "0003"),
            (4, "x?cid=C1234567", day[1], "Lower id", None),
            (5, "x?cid=C1234567", day[1], "Long id", None),
            (6, "x?cid=A", day[1], "Unused", "0004"),
        ],
        "page_id bigint, url string, fetched_at timestamp, college_name string, ceeb_code string",
    )
    got = {r.college_id: tuple(r)[1:] for r in current_colleges(records, details).collect()}
    assert got == {
        "A": ("New Name", "0001", "TX", ["Old Name", "Second row"], "d3.csv"),
        "B": ("Later B", "0002", None, [], "d1.csv"),
        "C1234567": ("Long id", None, None, [], "d1.csv"),
        "D": (None, None, None, [], "d1.csv"),
    }
