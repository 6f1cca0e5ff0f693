"""DataFrame operators against brute-force versions on small rows built here."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.operators.components import connected_components
from recordflow.operators.dedup import first_non_null_per_key, first_per_key
from recordflow.operators.headers import bind_by_header
from recordflow.operators.html import cell_after_label, decoded_text, links_with_class, span_text, url_id
from recordflow.operators.merge import delete_matched, deleted_audit, insert_missing, upsert
from recordflow.operators.ordinals import ordinal_within
from recordflow.operators.replay import replay_upsert


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_first_non_null_per_key_takes_first_in_order(spark):
    rows = [("a", None, 1), ("a", "Z", 2), ("a", "A", 3), ("b", None, 1), (None, "n", 5), (None, "m", 4)]
    df = spark.createDataFrame(rows, "k string, v string, o int")
    got = {r.k: (r.v, r.n) for r in first_non_null_per_key(df, ["k"], "v", ["o"], count_as="n").collect()}
    assert got == {"a": ("Z", 3), "b": (None, 1), None: ("m", 2)}


def test_first_per_key_prefers_order(spark):
    rows = [("a", 1, 5, "x"), ("a", 0, 7, "y"), ("a", 0, 6, "z"), ("b", 1, 1, "w")]
    df = spark.createDataFrame(rows, "k string, cancelled int, line int, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["cancelled", "line"]).collect()}
    assert got == {"a": "z", "b": "w"}


def test_ordinal_within_numbers_across_blocks(spark):
    rng = random.Random(7)
    orders = rng.sample(range(1, 10_000), 300)
    df = spark.createDataFrame([("g" + str(o % 3), o) for o in orders], "g string, o long")
    got = ordinal_within(df, ["g"], "o", "n", block=64).collect()
    expect = {}
    for g in ("g0", "g1", "g2"):
        for i, o in enumerate(sorted(o for o in orders if "g" + str(o % 3) == g), 1):
            expect[(g, o)] = i
    assert {(r.g, r.o): r.n for r in got} == expect


def test_ordinal_within_adds_columns_of_the_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 200), ("b", 7)], "g string, o long")
    got = ordinal_within(df, ["g"], "o", "n", block=64, of_group={"up": F.upper("g")}).collect()
    assert {(r.g, r.o, r.n, r.up) for r in got} == {("a", 1, 1, "A"), ("a", 200, 2, "A"), ("b", 7, 1, "B")}


AID_DEFAULTS = {"amount": 0, "label": ""}


def test_upsert_all_changed_updates_only_when_every_column_differs(spark):
    target = spark.createDataFrame(
        [("s1", "n1", 10, "A"), ("s2", "n2", 20, "B"), ("s3", "n3", None, None), (None, "n4", 1, "x"), (None, "n4", 1, "x")],
        "sid string, name string, amount int, label string",
    )
    source = spark.createDataFrame(
        [("s1", "n1", 11, "A2"), ("s2", "n2", 21, "B"), ("s3", "n3", 0, ""), ("s5", "n5", 5, "E"), ("s5", "n5", 6, "F"),
         (None, "n4", 1, "x")],
        "sid string, name string, amount int, label string",
    )
    got = bag(upsert(target, source, ["sid", "name"], AID_DEFAULTS).collect())
    assert got == bag([
        ("s1", "n1", 11, "A2"),            # both differ: updated
        ("s2", "n2", 20, "B"),             # label equal: kept
        ("s3", "n3", None, None),          # NULL reads as 0 and '': nothing differs
        ("s5", "n5", 5, "E"), ("s5", "n5", 6, "F"),  # unmatched: all inserted
        (None, "n4", 1, "x"), (None, "n4", 1, "x"), (None, "n4", 1, "x"),  # NULL keys never match
    ])


def test_upsert_all_changed_fails_on_two_updaters(spark):
    target = spark.createDataFrame([("s1", "n1", 10, "A")], "sid string, name string, amount int, label string")
    source = spark.createDataFrame([("s1", "n1", 11, "B"), ("s1", "n1", 12, "C")], "sid string, name string, amount int, label string")
    with pytest.raises(Exception, match="two source rows"):
        upsert(target, source, ["sid", "name"], AID_DEFAULTS).collect()


def test_upsert_any_changed_takes_the_last_source_row(spark):
    target = spark.createDataFrame([("s1", "n1", 10, "A"), ("s1", "n1", 10, "A")], "sid string, name string, amount int, label string")
    source = spark.createDataFrame(
        [("s1", "n1", 11, "A", 1), ("s1", "n1", 12, "A", 2)], "sid string, name string, amount int, label string, o int"
    )
    got = bag(upsert(target, source, ["sid", "name"], AID_DEFAULTS, mode="any", order="o").collect())
    assert got == bag([("s1", "n1", 12, "A"), ("s1", "n1", 12, "A")])


def sequential_upsert(target, batches, cols):
    """Brute force: apply batches one at a time to a list of dict rows."""
    rows = [dict(r) for r in target]
    for batch in batches:
        for s in batch:
            if s["k"] is None:
                rows.append(dict(s))
                continue
            hits = [r for r in rows if r["k"] == s["k"]]
            if not hits:
                rows.append(dict(s))
            for r in hits:
                if any(r[c] is not None and s[c] is not None and r[c] != s[c] for c in cols):
                    for c in cols:
                        r[c] = s[c]
    return Counter((r["k"], *[r[c] for c in cols]) for r in rows)


def test_replay_upsert_equals_applying_batches_in_order(spark):
    rng = random.Random(11)
    vals = [None, "a", "b"]
    target = [{"k": f"k{i}", "x": rng.choice(vals), "y": rng.choice(vals)} for i in range(6)]
    batches = []
    for b in range(5):
        keys = rng.sample([f"k{i}" for i in range(10)], 5) + [None]
        batches.append([{"k": k, "x": rng.choice(vals), "y": rng.choice(vals)} for k in keys])
    staged = spark.createDataFrame(
        [(s["k"], s["x"], s["y"], b) for b, batch in enumerate(batches) for s in batch], "k string, x string, y string, o int"
    )
    tgt = spark.createDataFrame([(r["k"], r["x"], r["y"]) for r in target], "k string, x string, y string")
    got = bag(replay_upsert(tgt, staged, ["k"], ["x", "y"], "o").collect())
    assert got == sequential_upsert(target, batches, ["x", "y"])


def test_insert_missing_folds_null_as_empty(spark):
    target = spark.createDataFrame([("1", "A ", None)], "id string, name string, code string")
    source = spark.createDataFrame([("1", "A ", ""), ("1", "A", None), ("2", "B", "9"), ("2", "B", "9")], "id string, name string, code string")
    got = bag(insert_missing(target, source, ["id", "name", "code"]).collect())
    assert got == bag([("1", "A ", None), ("1", "A", None), ("2", "B", "9"), ("2", "B", "9")])


def test_delete_and_audit_partition_the_target(spark):
    target = spark.createDataFrame([(1, "s1", "c1"), (2, "s1", "c2"), (3, None, "c1")], "id int, sid string, cid string")
    source = spark.createDataFrame([("s1", "c1", 0), ("s1", "c2", 1), (None, "c1", 0)], "sid string, cid string, active int")
    cond = F.col("active") == 0
    kept = {r.id for r in delete_matched(target, source, ["sid", "cid"], cond).collect()}
    gone = {r.deleted for r in deleted_audit(target, source, ["sid", "cid"], cond, {"id": "deleted"}).collect()}
    assert kept == {2, 3} and gone == {1}


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)] + [("n000", "n000")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u string, v string")).collect()}
    assert got == union_find(edges)


def test_bind_by_header_uses_each_files_header(spark):
    rows = [
        ("f1", 1, "Title", None, None), ("f1", 2, "", None, None), ("f1", 3, " Name", "Categories ", None),
        ("f1", 4, "Pell", "Federal", None),
        ("f2", 1, "Title", None, None), ("f2", 2, "x", None, None), ("f2", 3, "Active", "Categories", "Name"),
        ("f2", 4, "yes", "N/A", "Merit "),
    ]
    df = spark.createDataFrame(rows, "f string, l int, col1 string, col2 string, col3 string")
    got = bag(bind_by_header(df, "f", "l", 3, ["col1", "col2", "col3"], {"Name": "name", "Categories": "cat"}).collect())
    assert got == bag([("f1", 4, "Pell", "Federal"), ("f2", 4, "Merit ", None)])


# Pages below are made up for the test: unclosed tags, missing <tbody>, entities and padding.
INDEX_PAGE = (
    '<html><body><p>Colleges<a class="nav" href="/x">Home</a>'
    '<a class="dark11" href="/colleges/view?cid=100001">Able &amp; Baker  </a>'
    "<a class='dark11' href='/colleges/view?cid=100002'><b>Cole</a>"
    '<a class="dark11 big" href="/colleges/view?cid=100003">Other</a>'
    '<a href="/colleges/view?cid=100004" class="dark11">Dunn</a></body></html>'
)
DETAIL_PAGE = (
    '<html><p><span class="collegename">  Able &amp; Baker College </span><table><tr><td><table>'
    "<tr><td><b>CEEB Code</td><td> 0434 </td></tr></table></td></tr></table>"
)
DETAIL_NA = '<span class="collegename">Cole</span><table><tbody><tr><td>CEEB Code</td><td>N/A</td></tr></tbody></table>'


def test_links_of_one_class_in_document_order(spark):
    df = spark.createDataFrame([(INDEX_PAGE,)], "html string")
    links = df.select(F.explode(links_with_class("html", "dark11")).alias("l")).select("l.href", decoded_text("l.link_text").alias("link_text")).collect()
    assert [(x.href, x.link_text) for x in links] == [
        ("/colleges/view?cid=100001", "Able & Baker"),
        ("/colleges/view?cid=100002", "Cole"),
        ("/colleges/view?cid=100004", "Dunn"),
    ]


def test_detail_fields_survive_malformed_markup(spark):
    df = spark.createDataFrame([(DETAIL_PAGE,), (DETAIL_NA,), ("<html></html>",)], "html string")
    got = df.select(span_text("html", "collegename").alias("n"), cell_after_label("html", "CEEB Code").alias("c")).collect()
    assert [(r.n, r.c) for r in got] == [("Able & Baker College", "0434"), ("Cole", "N/A"), (None, None)]


def test_page_fields_survive_long_blanks_open_tags_and_entities(spark):
    blanks = " " * 60_000
    page = (
        f"<a class=nav href='/x'>Menu <a class='dark11' href=\"/view?cid=1&amp;x=2\">Caf&eacute; &#231;a &ndash; <b>one</a>"
        f"<span class='collegename-short'>No</span><span class='collegename'>{blanks}&Eacute;cole{blanks}</span>"
        f"<table><tr><td>{blanks}x{blanks}y<td><b> CEEB Code&nbsp;<td>{blanks}12&#51;4</tr></table>"
    )
    df = spark.createDataFrame([(page,)], "html string")
    link = df.select(F.explode(links_with_class("html", "dark11")).alias("l")).select("l.href", decoded_text("l.link_text").alias("t")).collect()
    assert [tuple(r) for r in link] == [("/view?cid=1&amp;x=2", "Café ça – one")]
    assert tuple(df.select(span_text("html", "collegename"), cell_after_label("html", "CEEB Code")).first()) == ("École", "1234")


def test_url_id_takes_four_to_six_word_characters(spark):
    urls = ["/view?cid=123", "/view?cid=1234", "/view?cid=1234567", "/view?x=123456", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(url_id("u")).collect()]
    assert got == [None, "1234", "123456", None, None]


def test_student_id_linkage_matches_union_find_over_exports(spark, data_dir):
    import pyarrow.parquet as pq

    from recordflow.functions.missing import NULL_TOKENS
    from recordflow.plans.reports import student_id_linkage

    tables_dir = f"{data_dir}/sf0.001"
    cols = ["platform_student_id", "local_student_id"]
    edges = []
    for r in pq.read_table(f"{tables_dir}/application_exports.parquet", columns=cols).to_pylist():
        p, s = r["platform_student_id"], r["local_student_id"]
        if p is not None and s is not None and p not in NULL_TOKENS and s not in NULL_TOKENS:
            edges.append(("P:" + p, "L:" + s))
    groups = union_find(edges)
    sizes = Counter(groups.values())
    want = {node: (root, sizes[root]) for node, root in groups.items()}
    got = {r.node: (r.group_id, r.group_size) for r in student_id_linkage(spark, tables_dir).collect()}
    assert got == want
