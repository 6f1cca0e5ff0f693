"""Streaming loads: the final table equals applying files one at a time, and a restart applies nothing twice."""

import os
import uuid
from collections import Counter

import pytest

from recordflow.functions.stamps import file_stamp
from recordflow.plans import aid as aid_plan
from recordflow.session import checkpoint_root
from recordflow.sources.tables import read_table
from recordflow.streaming import loads
from recordflow.streaming.loads import aid_stream, directory_stream

DEFAULTS = aid_plan.AID_COMPARE_DEFAULTS
COLS = aid_plan.AID_COLUMNS


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return f"{data_dir}/sf0.001"


def fresh_root(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def bag(rows):
    return Counter(tuple(r[c] for c in COLS) for r in rows)


def folded(row, c):
    return DEFAULTS[c] if row[c] is None else row[c]


def sequential_aid(initial, files):
    rows = [dict(r) for r in initial]
    for batch in files:
        index = {}
        for r in rows:
            if r["local_student_id"] is not None and r["scholarship_name"] is not None:
                index.setdefault((r["local_student_id"], r["scholarship_name"]), []).append(r)
        updates = []
        for s in batch:
            key = (s["local_student_id"], s["scholarship_name"])
            hits = index.get(key, []) if None not in key else []
            if not hits:
                rows.append({c: s[c] for c in COLS})
            for r in hits:
                if all(folded(r, c) != folded(s, c) for c in DEFAULTS):
                    updates.append((id(r), r, s))
        assert len({u[0] for u in updates}) == len(updates), "two source rows would update one target row"
        for _, r, s in updates:
            for c in DEFAULTS:
                r[c] = s[c]
    return rows


def test_aid_stream_equals_files_applied_in_arrival_order(spark, tables_dir):
    awards = read_table(spark, tables_dir, "award_exports")
    catalog = read_table(spark, tables_dir, "award_catalog")
    staged = aid_plan.build_staging_per_file(awards, catalog).withColumn("stamp", file_stamp("export_file")).collect()
    files = {}
    for r in staged:
        files.setdefault(r["export_file"], []).append(r.asDict())
    order = sorted(files, key=lambda f: (min(r["landed_at"] for r in files[f]), files[f][0]["stamp"], f))
    initial = [r.asDict() for r in read_table(spark, tables_dir, "aid_current").collect()]
    want = bag(sequential_aid(initial, [files[f] for f in order]))
    got = aid_stream(spark, f"{tables_dir}/award_exports.parquet", catalog, read_table(spark, tables_dir, "aid_current"),
                     fresh_root(spark, "aid-stream-test")).collect()
    assert bag(got) == want


def test_directory_stream_restart_applies_nothing_twice(spark, tables_dir):
    root = fresh_root(spark, "directory-stream-test")
    first = directory_stream(spark, f"{tables_dir}/college_exports.parquet", root).collect()
    again = directory_stream(spark, f"{tables_dir}/college_exports.parquet", root).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, first))
    assert len(first) > 0


def test_application_stream_equals_arrival_order_replay(spark, tables_dir):
    from pyspark.sql import functions as F

    from recordflow.plans import applications as A
    from recordflow.streaming.jobs import application_stream_load

    results = read_table(spark, tables_dir, "results_current")
    staged = A.staged_landing(read_table(spark, tables_dir, "application_exports")).filter(~F.col("rejected"))
    replayed, _ = A.replay_results(results, A.batch_order(staged, arrival=True), A.high_water_mark(results))
    cols = [c for c in A.RESULTS_COLUMNS if c != "row_id"]
    streamed = application_stream_load(spark, tables_dir)
    assert Counter(map(tuple, streamed.select(*cols).collect())) == Counter(map(tuple, replayed.select(*cols).collect()))

    stamp_order = Counter(map(tuple, A.application_results_load(spark, tables_dir).select(*cols).collect()))
    arrival_order = Counter(map(tuple, streamed.select(*cols).collect()))
    want = {k: (stamp_order[k], arrival_order[k]) for k in set(stamp_order) | set(arrival_order)
            if stamp_order[k] != arrival_order[k]}
    got = {tuple(r[c] for c in cols): (r.n_stamp_order, r.n_arrival_order)
           for r in A.late_arrival_divergence(spark, tables_dir).collect()}
    assert got == want


def test_streams_read_folders_of_part_files_and_resume(spark, tables_dir, tmp_path):
    """Exports span part files; a later call with the same state applies only the export that landed since."""
    import shutil

    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from recordflow.streaming import jobs

    stream_of = {
        "award_exports": jobs.aid_stream_load,
        "application_exports": jobs.application_stream_load,
        "college_exports": jobs.directory_stream_load,
    }
    for name in ("award_catalog", "aid_current", "progress_current", "results_current"):
        shutil.copy(f"{tables_dir}/{name}.parquet", tmp_path)
    last = {}
    for name in stream_of:
        rows = pq.read_table(f"{tables_dir}/{name}.parquet")
        # The export applied last comes in a second delivery.
        by = rows.group_by("export_file").aggregate([("landed_at", "min")]) if "landed_at" in rows.column_names else rows
        order = [("landed_at_min", "ascending")] if "landed_at_min" in by.column_names else []
        files = [f for f in by.sort_by([*order, ("export_file", "ascending")])["export_file"].to_pylist() if f.startswith("landing/") or name == "college_exports"]
        later = pc.equal(rows["export_file"], files[-1])
        last[name] = rows.filter(later)
        early = rows.filter(pc.invert(later))
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        for part in range(3):
            pq.write_table(early.filter(pa.array([i % 3 == part for i in range(early.num_rows)])), folder / f"part-{part}.parquet")
    bags = {}
    for name, load in stream_of.items():
        state = fresh_root(spark, f"resume-{name}")
        before = load(spark, str(tmp_path), state).count()
        pq.write_table(last[name], tmp_path / f"{name}.parquet" / "part-3.parquet")
        got = load(spark, str(tmp_path), state)
        columns = [c for c in got.columns if c != "row_id"]
        bags[name] = Counter(map(tuple, got.select(*columns).collect()))
        assert before > 0
        assert bags[name] == Counter(map(tuple, load(spark, tables_dir).select(*columns).collect())), name
    # One more delivery of an applied export with a record that it didn't have.
    extra = last["college_exports"].slice(0, 1)
    extra = extra.set_column(extra.schema.get_field_index("line_no"), "line_no", pa.array([10**6], extra.schema.field("line_no").type))
    pq.write_table(extra, tmp_path / "college_exports.parquet" / "part-4.parquet")
    with pytest.raises(Exception, match="gained records"):
        jobs.directory_stream_load(spark, str(tmp_path), state)


@pytest.mark.parametrize("named", [1000, 2])
def test_scan_skips_exports_that_a_batch_does_not_hold(spark, tables_dir, monkeypatch, capsys, named):
    monkeypatch.setattr(loads, "NAMED_EXPORTS", named)
    table = read_table(spark, tables_dir, "award_exports")
    names = sorted(r[0] for r in table.select("export_file").distinct().collect())[2:5]
    found = loads.whole_exports(table, table.filter(table.export_file.isin(names)))
    assert Counter(found.collect()) == Counter(r for r in table.collect() if r.export_file in names)
    found.explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line and names[0] in line]
    assert pushed and names[2] in pushed[0]
    assert loads.whole_exports(table, table.filter("false")).collect() == []
