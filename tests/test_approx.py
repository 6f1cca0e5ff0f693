"""Approximate reports against exact counts computed here."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from recordflow.functions.missing import NULL_TOKENS
from recordflow.plans import aid, reports


def cleared(v):
    return None if v is None or v in NULL_TOKENS else v


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def exports(tables_dir):
    cols = ["college_id", "local_student_id"]
    return pq.read_table(f"{tables_dir}/application_exports.parquet", columns=cols).to_pylist()


def test_distinct_applicants_within_five_percent_and_exact_when_small(spark, tables_dir, exports):
    students = defaultdict(set)
    for r in exports:
        cid, sid = cleared(r["college_id"]), cleared(r["local_student_id"])
        if cid is not None:
            students[cid]
            if sid is not None:
                students[cid].add(sid)
    got = {r.college_id: r.est_students for r in reports.approx_distinct_applicants_by_college(spark, tables_dir).collect()}
    assert set(got) == set(students)
    for cid, ids in students.items():
        exact = len(ids)
        if exact <= 100:
            assert got[cid] == exact, cid
        else:
            assert abs(got[cid] - exact) <= 0.05 * exact, cid


def test_top_colleges_by_share(spark, tables_dir, exports):
    counts = Counter(cleared(r["college_id"]) for r in exports)
    total = sum(counts.values())
    share = {c: n / total for c, n in counts.items() if c is not None}
    got = {r.college_id: r.est_share for r in reports.approx_top_colleges(spark, tables_dir).collect()}
    assert {c for c, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[c] >= 0.005 and abs(got[c] - share[c]) <= 0.002 for c in got)


def test_amount_quantiles_within_rank_error(spark, tables_dir):
    staged = aid.staging(spark, tables_dir).select("primary_aid_type", "scholarship_amount").collect()
    groups = defaultdict(list)
    for r in staged:
        if r.scholarship_amount is not None:
            groups[r.primary_aid_type].append(r.scholarship_amount)
    got = {r.primary_aid_type: r for r in aid.aid_amount_quantiles_approx(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for label, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        assert got[label].n == n
        for q, value in ((0.5, got[label].p50), (0.9, got[label].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (label, q)
