"""Loads that build on the load before, and the reports on renewals and gaps, against plain Python."""

import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from test_loads import bag, sequential_results

from recordflow.functions.missing import NULL_TOKENS, is_missing
from recordflow.functions.stamps import file_stamp
from recordflow.plans import aid, applications, lasting_loads
from recordflow.session import checkpoint_root
from recordflow.sources.store import TableStore
from recordflow.sources.tables import read_table


def rows(df, *without):
    return Counter(map(tuple, df.select(*[c for c in sorted(df.columns) if c not in without]).collect()))


@pytest.fixture
def store(spark):
    return TableStore(spark, f"{checkpoint_root(spark)}/lasting-{uuid.uuid4().hex}")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark, data_dir):
    return [read_table(spark, f"{data_dir}/{request.param}", t) for t in ("application_exports", "progress_current", "results_current")]


def best(records, key, order):
    """The record of each key that comes last by ``order``, without those that lack an id."""
    found = {}
    for r in sorted((r.asDict() for r in records if None not in (r.local_student_id, r.college_id)), key=order):
        found[key(r)] = r
    return list(found.values())


def test_recovery_load_equals_sequential_merges_without_the_records_set_aside(inputs, store):
    exports, progress, results = inputs
    staged = applications.staged_landing(exports).collect()
    files = {}
    for r in staged:
        if None not in (r.local_student_id, r.college_id) and all(len(r[c] or "") <= n for c, n in applications.LIMITS.items()):
            files.setdefault((r.stamp, r.export_file), []).append(r.asDict())
    usable = best(results.collect(), lambda r: (r["local_student_id"], r["college_id"], r["application_results_status"] or ""), lambda r: (r["date_of_status"], r["row_id"]))
    old_ids = {r["row_id"] for r in usable}
    want, deleted = sequential_results(usable, [files[k] for k in sorted(files)])

    loaded = lasting_loads.load_new_exports(exports, progress, results, store, recover=True)
    got = [r.asDict() for r in loaded.results.collect()]
    assert bag(got, applications.RESULTS_COLUMNS, old_ids) == bag(want, applications.RESULTS_COLUMNS, old_ids)
    assert lasting_loads.deleted_results(store).count() == len(deleted)
    assert applications.progress_key_report(loaded.progress).isEmpty() and applications.results_key_report(loaded.results).isEmpty()
    aside = Counter(r.source for r in lasting_loads.records_set_aside(store).collect())
    n_progress = len({(r.local_student_id, r.college_id) for r in progress.collect() if None not in (r.local_student_id, r.college_id)})
    assert aside == Counter(application_exports=len(staged) - sum(map(len, files.values())), progress=progress.count() - n_progress, results=results.count() - len(usable))

    versions = [store.versions(t) for t in ("progress", "results", "applied", "set_aside")]
    again = lasting_loads.load_new_exports(exports, progress, results, store, recover=True)
    assert rows(again.results) == rows(loaded.results) and rows(again.progress) == rows(loaded.progress)
    assert [store.versions(t) for t in ("progress", "results", "applied", "set_aside")] == versions


def test_later_exports_build_on_the_tables_before(spark, inputs, store):
    exports, progress, results = inputs
    stamps = applications.landing_rows(exports).select("export_file", file_stamp("export_file").alias("stamp")).distinct().collect()
    order = [r.export_file for r in sorted(stamps, key=lambda r: (r.stamp, r.export_file))]
    early = exports.filter(exports.export_file.isin(order[: len(order) // 2]))
    lasting_loads.load_new_exports(early, progress, results, store, recover=True)
    assert store.versions("results") == [1]
    later = lasting_loads.load_new_exports(exports, progress, results, store, recover=True)
    assert store.versions("results") == [1, 2] and lasting_loads.applied_exports(store).count() == len(order)
    whole = lasting_loads.load_new_exports(exports, progress, results, TableStore(spark, f"{store.root}-whole"), recover=True)
    assert rows(later.progress) == rows(whole.progress)
    assert rows(later.results, "row_id") == rows(whole.results, "row_id")
    assert later.results.select("row_id").distinct().count() == later.results.count()


def test_refused_load_raises_and_leaves_the_tables_as_they_were(spark, data_dir, store):
    tables = f"{data_dir}/sf0.001"
    exports, progress, results = (read_table(spark, tables, t) for t in ("application_exports", "progress_current", "results_current"))
    names = [r[0] for r in applications.landing_rows(exports).select("export_file").distinct().orderBy("export_file").limit(2).collect()]
    # Made up for the test: the first load starts from tables without repeated keys, the second finds one export that lacks ids.
    clean = exports.filter(exports.export_file == names[0]).dropna(subset=applications.KEYS).filter(~is_missing("local_student_id") & ~is_missing("college_id"))
    first = lasting_loads.load_new_exports(clean, progress.limit(0), results.limit(0), store)
    assert first.progress.count() > 0
    broken = exports.filter(exports.export_file == names[1]).withColumn("local_student_id", F.lit(None).cast("string")).withColumn("college_id", F.concat(F.lit("c"), F.col("line_no") % 2))
    with_two = broken.unionByName(broken.withColumn("export_file", F.concat("export_file", F.lit(".csv")).substr(1, 200)))
    with pytest.raises(lasting_loads.RefusedLoad, match="repeat") as refused:
        lasting_loads.load_new_exports(with_two, progress, results, store)
    assert refused.value.reports["progress"].count() > 0
    assert rows(lasting_loads.load_new_exports(clean, progress, results, store).progress) == rows(first.progress)
    with pytest.raises(lasting_loads.RefusedLoad):
        lasting_loads.application_load(spark, tables, f"{store.root}-given")


def test_checked_load_stores_its_staged_rows_once(spark, data_dir, monkeypatch):
    written, write = [], TableStore.write_version

    def recorded(self, table, *args, **kwargs):
        written.append(table)
        return write(self, table, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write_version", recorded)
    lasting_loads.progress_key_check(spark, f"{data_dir}/sf0.001")
    assert written.count("staging") == 1 and {"progress", "results", "deleted"} <= set(written)


def test_staging_an_export_again_replaces_only_its_rows(spark, data_dir, store):
    exports = read_table(spark, f"{data_dir}/sf0.001", "application_exports")
    staged = applications.staged_landing(exports).cache()
    name = staged.agg(F.min("export_file")).first()[0]
    assert rows(applications.replace_staged(store, staged)) == rows(staged.select(*applications.STAGING_COLUMNS))
    again = staged.filter((F.col("export_file") == name) & (F.col("line_no") % 2 == 0)).withColumn("attending", F.lit("yes"))
    want = staged.filter(F.col("export_file") != name).unionByName(again).select(*applications.STAGING_COLUMNS)
    assert rows(applications.replace_staged(store, again)) == rows(want)


def test_aid_loads_apply_each_export_once(spark, data_dir, tmp_path, store):
    # Without repeated keys, so that the key check lets the new version become current.
    tables = str(tmp_path / "tables")
    for name in ("award_exports", "aid_current"):
        read_table(spark, f"{data_dir}/sf0.001", name).dropna(subset=aid.AID_KEYS).dropDuplicates(aid.AID_KEYS).write.parquet(f"{tables}/{name}.parquet")
    read_table(spark, f"{data_dir}/sf0.001", "award_catalog").write.parquet(f"{tables}/award_catalog.parquet")
    first = lasting_loads.aid_load(spark, tables, store.root)
    assert rows(first) == rows(aid.aid_load(spark, tables))
    assert rows(lasting_loads.aid_load(spark, tables, store.root)) == rows(first) and store.versions("aid") == [1]
    with pytest.raises(lasting_loads.RefusedLoad, match="aid"):
        lasting_loads.aid_load(spark, f"{data_dir}/sf0.001", f"{store.root}-given")
    rebuilt = lasting_loads.aid_cohort_backfill(spark, tables, store.root)
    assert rows(lasting_loads.aid_load(spark, tables, store.root)) == rows(rebuilt)


def test_results_history_gaps(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    history = defaultdict(list)
    for r in applications.application_results_load(spark, tables).collect():
        if r.local_student_id is not None and r.college_id is not None:
            history[r.local_student_id, r.college_id].append(r)
    want = Counter()
    for key, rows in history.items():
        results = [r for r in rows if r.application_results_status not in (None, *NULL_TOKENS) and r.application_results_status.strip(" ")]
        names = sorted({r.application_results_status.strip(" ").lower() for r in results})
        there = [r for r in rows if (r.attending or "").strip(" ").lower() == "yes"]
        if results and len(results) == len(rows):
            want[(*key, "submitted", min(r.date_of_status for r in results), tuple(names))] += 1
        if there and "accepted" not in names:
            want[(*key, "accepted", min(r.date_of_status for r in there), tuple(names))] += 1
    got = Counter((*r[:4], tuple(r[4])) for r in applications.results_history_gaps(spark, tables).collect())
    assert got == want and want


def test_award_renewals(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    amounts, stamps = defaultdict(lambda: defaultdict(set)), {}
    for r in read_table(spark, tables, "award_exports").withColumn("stamp", file_stamp("export_file")).collect():
        stamps[r.export_file] = r.stamp
        if r.local_student_id is not None and r.scholarship_name is not None:
            amounts[r.export_file][r.local_student_id, r.scholarship_name].add(r.scholarship_amount)

    def total(values):
        return sum(values - {None}) if values - {None} else None

    want, last = Counter(), {}
    for file in sorted(stamps, key=lambda f: (f[:-19], stamps[f], f)):
        before = last.get(file[:-19])
        for award, values in amounts[file].items():
            if before and award in amounts[before]:
                old, new = total(amounts[before][award]), total(values)
                want[(*award, file, before, old, new, None if None in (old, new) else new - old)] += 1
        last[file[:-19]] = file
    assert Counter(map(tuple, aid.award_renewals(spark, tables).collect())) == want and want
