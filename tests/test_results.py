"""Stored results: versions that replace each other in one step, and one warehouse for all jobs."""

import os
import shutil

import pytest

from orderlens import entrypoints
from orderlens.plans import deliveries as dl
from orderlens.plans.results import Results
from orderlens.plans.storage import OUTPUT_DIR_CONF
from orderlens.sources.raw import MissingInputError, RawInputs


@pytest.fixture
def stored_at(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "output"))
    yield tmp_path
    spark.conf.unset(OUTPUT_DIR_CONF)


def copied(folder, target, leave_out=()):
    target.mkdir()
    for name in os.listdir(folder):
        if name.endswith(".parquet") and name[:-8] not in leave_out:
            shutil.copyfile(os.path.join(folder, name), target / name)
    return str(target)


def test_a_stopped_write_leaves_the_earlier_version(spark, tmp_path):
    results = Results(spark, str(tmp_path))
    write = lambda n: lambda folder: spark.range(n).write.parquet(folder)
    first = results.publish("numbers", {"n": "3"}, write(3))

    def stopped(folder):
        write(4)(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        results.publish("numbers", {"n": "4"}, stopped)
    (tmp_path / "numbers" / "records" / "000000002").write_text('{"version": "half')
    assert Results(spark, str(tmp_path)).current("numbers") == (first, {"n": "3"}) and spark.read.parquet(first).count() == 3
    assert results.get("numbers", {"n": "3"}, stopped) == first
    second = results.get("numbers", {"n": "5"}, write(5))
    assert results.current("numbers")[0] == second and spark.read.parquet(first).count() == 3
    results.publish("numbers", {}, write(6))
    assert not os.path.exists(first) and os.path.exists(second) and results.replaced("numbers") == []


def test_versions_of_other_runs_are_listed_not_deleted(spark, tmp_path, monkeypatch):
    results = Results(spark, str(tmp_path))
    write = lambda folder: spark.range(1).write.parquet(folder)
    first = results.publish("one", {}, write)
    monkeypatch.setattr(Results, "_own", set())
    results.publish("one", {}, write)
    results.publish("one", {}, write)
    assert results.replaced("one") == [first] and os.path.exists(first)


def test_reports_share_one_warehouse(spark, sf0001, stored_at, monkeypatch):
    loads = []
    load = dl.jobs.build_warehouse
    monkeypatch.setattr(dl.jobs, "build_warehouse", lambda *args: loads.append(args) or load(*args))
    monkeypatch.setattr(dl.jobs, "load_table", lambda *args, f=dl.jobs.load_table: loads.append(args[-1]) or f(*args))
    folder = copied(sf0001, stored_at / "in")
    entrypoints.build_warehouse(spark, folder)
    whole = len(loads)
    for report in ("funnel_report", "review_sentiment_report", "customer_segmentation_report", "run_all_stages", "synthesis_report"):
        assert getattr(entrypoints, report)(spark, folder).count() > 0
    assert len(loads) == whole

    kept = RawInputs(spark, folder).table("purchases").limit(50)
    kept.coalesce(1).write.parquet(str(stored_at / "fewer"))
    (part,) = (stored_at / "fewer").glob("part-*")
    shutil.copyfile(part, os.path.join(folder, "purchases.parquet"))
    os.utime(os.path.join(folder, "purchases.parquet"), (1, 1))  # older than the warehouse
    entrypoints.funnel_report(spark, folder)
    assert len(loads) == 2 * whole
    warehouse = dl.warehouse_folder(Results(spark, entrypoints._run_dir(spark, "warehouse", folder)), RawInputs(spark, folder))
    assert spark.read.parquet(f"{warehouse}/fact_orders").count() <= 50


def test_a_delivery_that_fails_changes_nothing(spark, sf0001, tmp_path):
    results = Results(spark, str(tmp_path / "out"))
    whole = copied(sf0001, tmp_path / "whole")
    changes = dl.load_delivery(results, RawInputs(spark, whole))
    assert {r.change for r in changes.select("change").distinct().collect()} == {"added"}
    before = results.current("warehouse")
    with pytest.raises(MissingInputError):
        dl.load_delivery(results, RawInputs(spark, copied(sf0001, tmp_path / "less", ("sellers",))))
    assert results.current("warehouse") == before
    assert dl.load_delivery(results, RawInputs(spark, whole)).count() == 0


def test_changes_between_made_up_tables(spark):
    rows = [("a", 1, None), ("b", 2, "x"), ("c", 3, "y"), (None, 4, "z")]
    after = [("a", 1, None), ("b", 2, None), ("d", 3, "y"), (None, 5, "zz")]
    table = lambda r: spark.createDataFrame(r, "k string, n int, t string")
    got = {tuple(map(str, r)) for r in dl.table_changes(table(rows), table(after), "k").collect()}
    assert got == {("b", "changed", "['t']"), ("c", "removed", "[]"), ("d", "added", "[]"), ("None", "changed", "['n', 't']")}
