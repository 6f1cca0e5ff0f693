"""The replayed application loads against applying each export file in turn, in plain Python."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.plans import applications as A
from recordflow.plans import lasting_loads
from recordflow.sources.tables import read_table


def staged_files(spark, tables_dir):
    """Accepted staged rows grouped per file, in batch order (stamp, then file name)."""
    staged = A.staged_landing(read_table(spark, tables_dir, "application_exports")).filter(~F.col("rejected"))
    rows = [r.asDict() for r in staged.collect()]
    files = {}
    for r in rows:
        files.setdefault((r["stamp"], r["export_file"]), []).append(r)
    return [files[k] for k in sorted(files)]


def differs(a, b, cols):
    return any(a[c] is not None and b[c] is not None and a[c] != b[c] for c in cols)


def sequential_progress(progress, files):
    rows = [dict(r) for r in progress]
    for batch in files:
        index = {}
        for r in rows:
            if r["local_student_id"] is not None and r["college_id"] is not None:
                index.setdefault((r["local_student_id"], r["college_id"]), []).append(r)
        for s in batch:
            key = (s["local_student_id"], s["college_id"])
            hits = index.get(key, []) if None not in key else []
            if not hits:
                rows.append({c: s[c] for c in A.PROGRESS_COLUMNS})
            for r in hits:
                if differs(r, s, A.PROGRESS_TRACKED):
                    for c in A.PROGRESS_TRACKED:
                        r[c] = s[c]
    return rows


def sequential_results(results, files):
    """Final results and deleted rows; new rows carry row_id None (any unused id is allowed)."""
    rows = [dict(r) for r in results]
    deleted = []
    for batch in files:
        index = {}
        for r in rows:
            index.setdefault((r["local_student_id"], r["college_id"], r["application_results_status"] or ""), []).append(r)
        for s in batch:
            if s["active_flag"] != 1:
                continue
            key = (s["local_student_id"], s["college_id"])
            status = s["application_results_status"] or ""
            hits = index.get((*key, status), []) if None not in key else []
            for r in hits:
                if differs(r, s, A.RESULTS_TRACKED):
                    for c in A.RESULTS_TRACKED:
                        r[c] = s[c]
                    r["date_of_status"] = s["file_date"]
            if not hits and s["application_status"] not in (None, "pending"):
                new = {c: s.get(c) for c in A.RESULTS_COLUMNS}
                new["row_id"] = None
                new["date_of_status"] = s["file_date"]
                rows.append(new)
        cancelled = {
            (s["local_student_id"], s["college_id"]) for s in batch
            if s["active_flag"] == 0 and s["local_student_id"] is not None and s["college_id"] is not None
        }
        kept = []
        for r in rows:
            if (r["local_student_id"], r["college_id"]) in cancelled:
                deleted.append({"export_file": batch[0]["export_file"], **r})
            else:
                kept.append(r)
        rows = kept
    return rows, deleted


def bag(rows, cols, old_ids=None):
    def cell(r, c):
        if c in ("row_id", "deleted_row") and old_ids is not None and r[c] not in old_ids:
            return None
        return r[c]
    return Counter(tuple(cell(r, c) for c in cols) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_application_load_equals_sequential_merges(spark, tables_dir):
    files = staged_files(spark, tables_dir)
    progress = [r.asDict() for r in read_table(spark, tables_dir, "progress_current").collect()]
    want = bag(sequential_progress(progress, files), A.PROGRESS_COLUMNS)
    got = bag([r.asDict() for r in A.application_load(spark, tables_dir).collect()], A.PROGRESS_COLUMNS)
    assert got == want


def test_results_load_and_deletion_audit_equal_sequential_merges(spark, tables_dir):
    files = staged_files(spark, tables_dir)
    results = [r.asDict() for r in read_table(spark, tables_dir, "results_current").collect()]
    old_ids = {r["row_id"] for r in results}
    want_rows, want_deleted = sequential_results(results, files)
    got_rows = [r.asDict() for r in A.application_results_load(spark, tables_dir).collect()]
    assert bag(got_rows, A.RESULTS_COLUMNS, old_ids) == bag(want_rows, A.RESULTS_COLUMNS, old_ids)
    new_ids = [r["row_id"] for r in got_rows if r["row_id"] not in old_ids]
    assert len(new_ids) == len(set(new_ids)) and all(i > max(old_ids) for i in new_ids)

    audit = [r.asDict() for r in A.application_deletion_audit(spark, tables_dir).collect()]
    renamed = [
        {"export_file": d["export_file"], "action": "DELETE", "deleted_row": d["row_id"],
         "deleted_sid": d["local_student_id"], "deleted_cid": d["college_id"],
         "deleted_status": d["application_results_status"], "deleted_status_date": d["date_of_status"],
         "deleted_attending": d["attending"]}
        for d in want_deleted
    ]
    cols = list(renamed[0]) if renamed else [c for c in audit[0]] if audit else []
    assert bag(audit, cols, old_ids) == bag(renamed, cols, old_ids)


def key_report(rows, key):
    counts = Counter(key(r) for r in rows)
    return {k: n for k, n in counts.items() if n >= 2}


def test_key_checks_report_repeated_keys_of_the_loaded_tables(spark, tables_dir):
    files = staged_files(spark, tables_dir)
    progress = [r.asDict() for r in read_table(spark, tables_dir, "progress_current").collect()]
    want = key_report(sequential_progress(progress, files), lambda r: (r["local_student_id"], r["college_id"]))
    got = {(r.local_student_id, r.college_id): r.n_rows for r in lasting_loads.progress_key_check(spark, tables_dir).collect()}
    assert got == want

    results = [r.asDict() for r in read_table(spark, tables_dir, "results_current").collect()]
    final, _ = sequential_results(results, files)
    want = key_report(final, lambda r: (r["local_student_id"], r["college_id"], r["application_results_status"] or ""))
    got = {(r.local_student_id, r.college_id, r.status_key): r.n_rows for r in lasting_loads.results_key_check(spark, tables_dir).collect()}
    assert got == want


def test_historic_load_applies_archive_files_in_period_order_from_empty(spark, tables_dir):
    from recordflow.functions.stamps import archive_period, period_start

    exports = read_table(spark, tables_dir, "application_exports")
    period = archive_period("export_file")
    staged = A.stage(A.tokens_cleared(A.archive_rows(exports)), period_start(period)).withColumn("period", period)
    rows = [r.asDict() for r in staged.filter(~F.col("rejected")).collect()]
    assert all("_MACOSX/" not in r["export_file"] for r in rows)
    files = {}
    for r in rows:
        files.setdefault((r["period"], r["export_file"]), []).append(r)
    want = bag(sequential_progress([], [files[k] for k in sorted(files)]), A.PROGRESS_COLUMNS)
    got = bag([r.asDict() for r in A.historic_application_load(spark, tables_dir).collect()], A.PROGRESS_COLUMNS)
    assert got == want


def test_new_ids_follow_the_files_in_replay_order(spark):
    rows = [("b.csv", 1, 1), ("b.csv", 1, 2), ("a.csv", 2, 1), ("c.csv", None, 1)]
    staged = spark.createDataFrame(rows, "export_file string, stamp int, row_id long")
    got = A.with_new_ids(A.batch_order(staged), "_order", 10).collect()
    assert {(r.export_file, r.row_id, r._order, r.new_id) for r in got} == {("c.csv", 1, 1, 11), ("b.csv", 1, 2, 12), ("b.csv", 2, 2, 13), ("a.csv", 1, 3, 14)}
