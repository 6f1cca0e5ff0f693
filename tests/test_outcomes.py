"""Reports for schools, counsellors and researchers, where SQL doesn't state the whole result."""

import hashlib
import hmac
import shutil
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.plans import applications as app
from recordflow.plans import outcomes
from recordflow.session import run_folder
from recordflow.sources.tables import read_table
from recordflow.streaming.jobs import decision_alerts


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("secret", ["s", "é" * 32, "long" * 40])
def test_tokens_are_keyed_hashes(spark, secret):
    ids = ["", "17", " 17", "né"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", outcomes.keyed_token(F.col("id"), secret).alias("token")).collect()
    assert {r.id: r.token for r in rows} == {i: hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() for i in ids}


@pytest.mark.parametrize("min_students", [1, 3, 10, 10**6])
def test_extract_hides_small_colleges_and_nothing_else(spark, tables_dir, min_students):
    latest = app.latest_state(app.kept_landing(read_table(spark, tables_dir, "application_exports"))).collect()
    students, hidden = defaultdict(set), defaultdict(set)
    for r in latest:
        students[r.class_year, r.college_id].add(r.local_student_id)
    small = {k for k, v in students.items() if len(v) < min_students}
    for year, college in small:
        hidden[year] |= students[year, college]
    copied = ["application_type", "application_status", "application_results_status", "attending"]
    want = [
        (
            hmac.new(b"made up", r.local_student_id.encode(), hashlib.sha256).hexdigest(), r.class_year,
            None if (r.class_year, r.college_id) in small else r.college_id, *[r[c] for c in copied],
        )
        for r in latest if (r.class_year, r.college_id) not in small or len(hidden[r.class_year]) >= min_students
    ]
    got = [tuple(r) for r in outcomes.research_extract(spark, tables_dir, "made up", min_students).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_extracts_without_a_secret_cannot_be_linked(spark, tables_dir):
    first, second = ({r[0] for r in outcomes.research_extract(spark, tables_dir).select("student_token").collect()} for _ in range(2))
    assert first and not first & second


def test_alerts_resume_without_repeats_or_losses(spark, tables_dir, tmp_path):
    rows = pq.read_table(f"{tables_dir}/application_exports.parquet")
    arrivals = rows.group_by("export_file").aggregate([("landed_at", "min")]).sort_by([("landed_at_min", "ascending"), ("export_file", "ascending")])
    names = [f for f in arrivals["export_file"].to_pylist() if f.startswith("landing/")]
    folder = tmp_path / "application_exports.parquet"
    folder.mkdir()
    state, sent = run_folder(spark, "alerts-test"), []
    thirds = [names[k * len(names) // 3 : (k + 1) * len(names) // 3] for k in range(3)]
    for k, part in enumerate(thirds):
        pq.write_table(rows.filter(pc.is_in(rows["export_file"], pa.array(part))), folder / f"part-{k}.parquet")
        sent.append(set(map(tuple, decision_alerts(spark, str(tmp_path), state).collect())))
    assert sent[0] < sent[1] < sent[2]
    shutil.copy(folder / "part-0.parquet", folder / "again.parquet")
    assert set(map(tuple, decision_alerts(spark, str(tmp_path), state).collect())) == sent[2]
    assert set(map(tuple, decision_alerts(spark, tables_dir).collect())) == sent[2]
