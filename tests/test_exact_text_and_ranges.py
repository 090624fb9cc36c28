"""Text survives CSV files exactly, and open, empty and shrunken date ranges
work.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stowage.functions.units import ratio
from stowage.plans import queries as Q
from stowage.plans.replica_export import write_replica_export_range
from stowage.sources.csv_io import read_csv, write_csv
from stowage.sources.schemas import TABLES
from stowage.sources.tables import Tables

DAYS = [dt.date(2017, 2, 27), dt.date(2017, 2, 28)]


def _write_replicas(spark, folder, rows):
    schema = TABLES["replicas"]
    given = ["snapshot_date", "node_name", "dataset_name", "block_name", "block_bytes"]
    full = [tuple(dict(zip(given, r)).get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/replicas.parquet")


def test_csv_keeps_empty_text_null_and_line_breaks(spark, scratch_dir):
    rows = [("", 1), (None, 2), ("a\nb", 3), (' "x", ', 4), ("\r\n", None)]
    df = spark.createDataFrame(rows, "name string, n long")
    back = read_csv(spark, write_csv(df, f"{scratch_dir}/t"), df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_replica_export_keeps_odd_names(spark, scratch_dir):
    names = ["", None, "/a/b\nc/AOD", "/D1//AOD"]
    _write_replicas(spark, scratch_dir, [(DAYS[1], "T1_X", n, f"b{i}", 5) for i, n in enumerate(names)])
    found = Q.replica_export(spark, scratch_dir).select(*[c for c in Q.replica_export(spark, scratch_dir).columns if "dataset" in c])
    assert {r[0] for r in found.collect()} == set(names)


def test_open_ranges_on_an_empty_table(spark, scratch_dir):
    _write_replicas(spark, scratch_dir, [])
    for query in (Q.replica_snapshot, Q.site_usage_daily, Q.replica_export_range, Q.campaign_size_change, Q.replica_churn, Q.campaign_physical_size_daily):
        assert query(spark, scratch_dir).collect() == []


def test_a_bad_bound_fails_before_anything_is_read(spark):
    with pytest.raises(ValueError):
        Q.replica_snapshot(spark, "/no/such/folder", first="20170230")


def test_a_day_that_lost_its_rows_keeps_none(spark, scratch_dir):
    out = f"{scratch_dir}/out"
    _write_replicas(spark, scratch_dir, [(d, "T1_X", "/a/b/c", "b", 5) for d in DAYS])
    tables = Tables(spark, scratch_dir)
    assert len(write_replica_export_range(tables, out, "20170226", "20170228")) == 2
    assert not os.path.exists(f"{out}/2017/02/26")
    _write_replicas(spark, scratch_dir, [(DAYS[1], "T1_X", "/a/b/c", "b", 5)])
    assert len(write_replica_export_range(tables, out, "20170226", "20170228")) == 1
    left = [n for n in os.listdir(f"{out}/2017/02/27") if n.startswith("part-")]
    assert sum(len(open(f"{out}/2017/02/27/{n}").readlines()[1:]) for n in left) == 0


def test_tier_report_keeps_all_pairs_when_asked(spark, sf001):
    pairs = Q.campaign_tier_size(spark, sf001).count()
    assert pairs > 100
    assert Q.campaign_tier_report(spark, sf001, head=0).count() == pairs
    assert Q.campaign_tier_report(spark, sf001, head=110).count() == 110


def test_ratio_of_very_large_sizes_is_exact(spark):
    # 1.005 rounds to the even 1.00; one byte more rounds up
    den = 8 * 10**18
    rows = spark.createDataFrame([(den + den // 200, den), (den + den // 200 + 1, den), (5, 0)], "a long, b long")
    assert [r[0] for r in rows.select(ratio("a", "b")).collect()] == [1.0, 1.01, None]


def test_too_small_an_error_is_refused(spark, sf001):
    with pytest.raises(ValueError):
        Q.site_campaign_count_approx(spark, sf001, relative_error=0.01)
    assert Q.site_campaign_count_approx(spark, sf001, relative_error=0.02).select(F.sum("campaign_count")).first()[0] > 0
