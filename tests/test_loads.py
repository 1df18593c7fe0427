"""Feed typing, upsert, snapshots, run log, quality checks and ad-hoc SQL on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.operators import quality
from carelake.plans import adhoc, ingest
from carelake.schemas import ADMISSION_FEED, ADMISSIONS, LOAD_RUNS
from carelake.session import shared_dir
from carelake.sources.feed import feed_typed_lines
from carelake.sources.store import Store
from carelake.sources.upsert import upsert

T0 = dt.datetime(2024, 1, 2, 3, 4, 5)


def _line(file, line, aid, flag="", charges="100", admit="2024-01-01", arrived=T0, los=" 3 "):
    return (file, arrived, line, aid, "P1", "H1", admit, "", "Emergency", "I10", "desc", los, flag, "Home",
            charges, "0")


def test_flag_spellings_and_text(spark):
    lines = [_line("f", i + 2, f"A{i}", flag=v) for i, v in enumerate([" YES ", "1", "True", "t", "", "N"])]
    typed = feed_typed_lines(spark.createDataFrame(lines, ADMISSION_FEED)).orderBy("line_no").collect()
    assert [r["readmitted_30_days"] for r in typed] == [True, True, True, False, False, False]
    assert typed[0]["los_days"] == 3 and typed[0]["discharge_date"] is None and typed[0]["total_charges"] == Decimal("100.00")


def test_copies_count_once(spark):
    lines = [_line("f", 2, "A1"), _line("f", 2, "A1"), _line("f", 3, "A2")]
    assert feed_typed_lines(spark.createDataFrame(lines, ADMISSION_FEED)).count() == 2


def _stored(spark):
    return spark.createDataFrame([
        ("a", "P1", "H1", dt.date(2023, 1, 1), None, "Elective", "I10", "x", 1, False, "Home", Decimal("1.00"), 0, T0),
        ("b", "P2", "H1", dt.date(2023, 1, 1), None, "Elective", "I10", "x", 1, False, "Home", Decimal("2.00"), 0, T0),
    ], ADMISSIONS)


def test_upsert_overwrites_with_null_and_keeps_first_load_time(spark):
    stored = _stored(spark)
    batch = stored.filter("admission_id = 'b'").withColumn("total_charges", F.lit(None).cast("decimal(12,2)"))
    batch = batch.unionByName(stored.filter("admission_id = 'a'").withColumn("admission_id", F.lit("c")))
    values = [c for c in stored.columns if c not in ("admission_id", "loaded_at")]
    now = dt.datetime(2025, 1, 1)
    out = {r["admission_id"]: r for r in upsert(stored, batch.drop("loaded_at"), "admission_id", values, now).collect()}
    assert set(out) == {"a", "b", "c"}
    assert out["b"]["total_charges"] is None and out["b"]["loaded_at"] == T0
    assert out["c"]["loaded_at"] == now and out["a"]["total_charges"] == Decimal("1.00")


def _store_with_seed(spark, tmp_path):
    seed = str(tmp_path / "seed")
    _stored(spark).write.parquet(f"{seed}/admissions.parquet")
    spark.createDataFrame([(7, "old", "full_load", T0, T0, 1, "success", None, T0)], LOAD_RUNS).write.parquet(
        f"{seed}/load_runs.parquet")
    return Store(spark, shared_dir(spark, "test-store"), seed=seed)


def test_feed_load_is_idempotent_and_logged(spark, tmp_path):
    store = _store_with_seed(spark, tmp_path)
    feed = spark.createDataFrame([_line("f1", 2, "a", charges="5"), _line("f2", 2, "a", charges="6",
                                  arrived=T0 + dt.timedelta(days=1)), _line("f1", 3, "z"),
                                  _line("f1", 4, None), _line("f1", 5, "")], ADMISSION_FEED)
    first = ingest.load_admission_feed(store, feed)
    assert (first.status, first.rows_loaded, first.left_out, first.inserted, first.updated) == ("success", 5, 1, 2, 1)
    after = {r["admission_id"]: r for r in store.read("admissions").collect()}
    assert after["a"]["total_charges"] == Decimal("6.00") and "z" in after and "b" in after
    second = ingest.load_admission_feed(store, feed)
    again = {r["admission_id"]: tuple(r) for r in store.read("admissions").collect()}
    assert again == {k: tuple(v) for k, v in after.items()}
    runs = store.read("load_runs").orderBy("run_id").collect()
    assert [r["run_id"] for r in runs] == [7, 8, 9] and runs[1]["rows_loaded"] == 5
    assert (second.status, second.inserted, second.updated) == ("success", 0, 3)


def test_bad_number_fails_whole_load_and_logs(spark, tmp_path):
    store = _store_with_seed(spark, tmp_path)
    feed = spark.createDataFrame([_line("f1", 2, "a", los="three")], ADMISSION_FEED)
    result = ingest.load_admission_feed(store, feed)
    assert result.status == "failed" and result.error and (result.rows_loaded, result.left_out) == (1, None)
    assert store.versions("admissions") == []
    assert result.run.collect()[0]["status"] == "failed"


def test_row_gate_and_planted_violations(spark):
    tables = {
        "hospitals": spark.range(10).select(F.col("id").cast("string").alias("hospital_id")),
        "patients": spark.range(99).select(F.col("id").cast("string").alias("patient_id")),
        "admissions": spark.range(500).select(F.col("id").cast("string").alias("admission_id")),
        "diagnoses": spark.range(500).select(F.col("id").cast("string").alias("diagnosis_id")),
        "medicare_costs": spark.range(10).select(F.col("id").cast("string").alias("cost_id")),
    }
    gate = {r["table_name"]: r["passed"] for r in quality.row_count_gate(tables).collect()}
    assert gate["hospitals"] and not gate["patients"]
    with pytest.raises(ValueError):
        quality.raise_if_failed(quality.row_count_gate(tables), "gate")
    dup = tables["hospitals"].unionByName(spark.createDataFrame([("3",), ("3",), (None,)], "hospital_id string"))
    found = quality.duplicate_key_check({"hospitals": dup}, {"hospitals": "hospital_id"}).collect()
    assert [(r["key_value"], r["occurrences"]) for r in found] == [("3", 3)]


def test_adhoc_refuses_other_statements_and_tables(spark, tmp_path):
    path = str(tmp_path / "mart")
    spark.createDataFrame([(1, "x")], "n int, s string").write.parquet(path)
    other = str(tmp_path / "other")
    spark.createDataFrame([(2,)], "n int").write.parquet(other)
    marts = {"mart_readmission_analysis": path}
    ok = adhoc.query_marts(spark, marts, "SELECT n FROM mart_readmission_analysis ORDER BY n", 5)
    assert ok.collect()[0]["n"] == 1
    for bad in ["DROP TABLE mart_readmission_analysis", "SELECT 1; DROP TABLE x",
                f"SELECT * FROM parquet.`{other}`", "SELECT * FROM admissions"]:
        with pytest.raises(adhoc.AdhocQueryRefused):
            adhoc.query_marts(spark, marts, bad).collect()
    with pytest.raises(adhoc.AdhocQueryRefused):
        adhoc.query_marts(spark, marts, "SELECT 1", max_rows=501)


def test_rebuild_chosen_layers_only(spark):
    import os

    from carelake.plans import refresh
    from support_data import data_dir

    store = Store(spark, shared_dir(spark, "rebuild-layers"), seed=data_dir("sf0.001"))
    summary = refresh.rebuild_marts(spark, store, layers=("mart_cost_analysis",)).collect()
    assert [r["mart"] for r in summary] == ["mart_cost_analysis"]
    marts_dir = refresh.mart_path(store, "mart_cost_analysis").replace("file:", "").rsplit("/", 2)[0]
    assert sorted(os.listdir(marts_dir)) == ["mart_cost_analysis"]
    assert spark.table("stg_admissions").count() > 0


def test_adhoc_inner_order_survives_the_row_cap(spark, tmp_path):
    path = str(tmp_path / "mart_sorted")
    spark.range(10).selectExpr("CAST(id AS INT) AS n").write.parquet(path)
    got = adhoc.query_marts(spark, {"mart_patient_summary": path},
                            "SELECT n FROM mart_patient_summary ORDER BY n DESC", max_rows=3).collect()
    assert [r["n"] for r in got] == [9, 8, 7]


def test_adhoc_cap_holds_and_only_marts_are_read(spark, tmp_path):
    path = str(tmp_path / "mart_many")
    spark.range(2000).selectExpr("CAST(id AS INT) AS n").write.parquet(path)
    spark.range(3).createOrReplaceGlobalTempView("shared_elsewhere")
    for where in (path, f"file:{path}", f"file://{path}"):
        marts = {"mart_patient_summary": where}
        for good, rows in [("SELECT n FROM mart_patient_summary -- all of them", 5),
                           ("WITH few AS (SELECT n FROM mart_patient_summary WHERE n < 3) SELECT * FROM few;", 3),
                           ("SELECT m.n FROM mart_patient_summary m WHERE n IN (SELECT max(n) FROM mart_patient_summary)", 1)]:
            assert len(adhoc.query_marts(spark, marts, good, 5).collect()) == rows
        for bad in ["SELECT n FROM mart_patient_summary) AS q -- ", "SELECT id FROM global_temp.shared_elsewhere",
                    "SELECT n FROM mart_patient_summary WHERE n IN (SELECT id FROM global_temp.shared_elsewhere)",
                    "INSERT INTO mart_patient_summary VALUES (1)", "SELECT 1; SELECT 2", f"SELECT * FROM parquet.`{path}`"]:
            with pytest.raises(adhoc.AdhocQueryRefused):
                adhoc.query_marts(spark, marts, bad, 5).collect()


def test_tables_named_by_a_query(spark):
    cases = {
        "SELECT \"'UnresolvedRelation [secret]\", 'FROM other' FROM mart": {"mart"},
        "WITH a AS (SELECT * FROM x), b AS (SELECT * FROM a) SELECT * FROM b JOIN A": {"x"},
        "WITH a AS (SELECT * FROM a) SELECT * FROM a": {"a"},
        "SELECT * FROM (WITH a AS (SELECT 1) SELECT * FROM a) JOIN a": {"a"},
        "WITH a AS (SELECT 1) SELECT * FROM other.a WHERE 1 IN (SELECT max(n) FROM y WHERE EXISTS (SELECT * FROM z))":
            {"other.a", "y", "z"},
        "SELECT (SELECT max(n) FROM y) FROM x UNION SELECT * FROM parquet.`/some/file`": {"x", "y", "parquet./some/file"},
    }
    assert {query: adhoc.tables_named(spark, query) for query in cases} == cases


def test_files_of_a_mart_do_not_overlap(spark):
    from carelake.plans import refresh

    store = Store(spark, shared_dir(spark, "ranges"))
    rows = spark.range(0, 20000, 1, 7).selectExpr("id", "CAST(hash(id) AS DECIMAL(22,2)) AS total_lifetime_charges")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    refresh.write_mart(store, "mart_patient_summary", rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    written = refresh.read_mart(spark, store, "mart_patient_summary", rows.schema)
    ranges = written.groupBy(F.input_file_name()).agg(F.min("total_lifetime_charges"), F.max("total_lifetime_charges")).collect()
    ranges = sorted((low, high) for _, low, high in ranges)
    assert len(ranges) == 4 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_empty_mart_and_failed_write(spark):
    from carelake.plans import refresh

    store = Store(spark, shared_dir(spark, "marts-test"))
    rows = spark.createDataFrame([("H1", 2022)], "hospital_id string, year int")
    with_year = rows.withColumn("total_write_off_estimate", F.lit(1.5))
    refresh.write_mart(store, "mart_cost_analysis", with_year.where("false"))
    assert refresh.read_mart(spark, store, "mart_cost_analysis", with_year.schema).count() == 0
    refresh.write_mart(store, "mart_cost_analysis", with_year)
    with pytest.raises(Exception, match="stopped"):
        refresh.write_mart(store, "mart_cost_analysis", with_year.withColumn(
            "total_write_off_estimate", F.when(F.col("year") > 0, F.raise_error(F.lit("stopped"))).cast("double")))
    assert refresh.read_mart(spark, store, "mart_cost_analysis", with_year.schema).collect() == with_year.collect()


def test_daily_refresh_stops_at_the_gate_and_raises_on_failed_assertions(spark):
    from carelake.plans import jobs, refresh
    from support_data import data_dir

    empty = Store(spark, shared_dir(spark, "refresh-gate"))
    with pytest.raises(ValueError, match="row count gate"):
        refresh.daily_refresh(spark, empty, {})
    assert empty.versions("marts/mart_cost_analysis") == []
    assert empty.read("load_runs").first()["status"] == "failed"
    seed = data_dir("sf0.01")
    store = Store(spark, shared_dir(spark, "refresh-strict"), seed=seed)
    with pytest.raises(ValueError, match="quality assertions failed"):
        refresh.daily_refresh(spark, store, jobs._feeds(spark, seed))
    assert store.read("load_runs").orderBy(F.desc("run_id")).first()["status"] == "failed"
    assert refresh.mart_report(spark, store).where("not passed").count() > 0
