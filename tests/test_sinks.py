"""Exports written as CSV: layout, replacement rules and exact round trips."""

from __future__ import annotations

import glob
import os

import pytest

from stowage.plans import queries as Q
from stowage.plans.catalog_export import write_catalog_export
from stowage.plans.campaigns import write_campaign_export
from stowage.plans.replica_export import (
    compact_replica_export,
    read_replica_export,
    replica_export_rows,
    write_replica_export,
    write_replica_export_range,
)
from stowage.sources import csv_io, schemas
from stowage.sources.csv_io import read_csv, single_csv_file
from stowage.sources.tables import Tables
from tests.golden import FEB27, FEB28, write_golden_tables

# Made-up dataset names with the dirt real names carry: spaces at the ends,
# quotes, a comma, non-ASCII letters, case differences and a NULL.
DIRTY = [
    (FEB28, "T1_A_Disk", "/Prim/Camp-v1/AOD ", 10, 1488240000.0, 1),
    (FEB28, "T1_A_Disk", " /Prim/Camp-v1/aod", 11, 1488240000.0, None),
    (FEB28, "T2_B", '/Pr"im/Ca,mp/RAW', 12, None, 3),
    (FEB28, "T2_B", "/Prïm/Cämp/RÄW", 13, 1488240000.5, 3),
    (FEB28, "T2_B", None, 14, 1488240000.0, 3),
    (FEB28, "T2_B", "/x/y/z", 15, 1488240000.0, 3),
    (FEB28, "T2_B", "/x/y/z", 15, 1488240000.0, 3),
    (FEB27, "T2_B", "/x/y/z", 16, 1488240000.0, 3),
]


@pytest.fixture(scope="module")
def dirty_tables(spark, tmp_path_factory):
    return write_golden_tables(spark, str(tmp_path_factory.mktemp("dirty")), replicas=DIRTY)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_export_round_trip_keeps_text_exactly(spark, dirty_tables, scratch_dir):
    tables = Tables(spark, dirty_tables)
    folder = write_replica_export(tables, scratch_dir, "20170228")
    assert folder.endswith("/2017/02/28")
    back = read_replica_export(spark, folder)
    assert [f.dataType.simpleString() for f in back.schema] == [
        "string", "string", "string", "bigint", "string", "bigint"
    ]
    assert rows(back) == rows(replica_export_rows(tables, "20170228"))
    sizes = {r.dataset: r.size for r in back.collect()}
    assert sizes["/x/y/z"] == 30 and sizes[None] == 14
    assert "/Prim/Camp-v1/AOD " in sizes and " /Prim/Camp-v1/aod" in sizes


def test_rerun_replaces_only_its_own_day(spark, golden, scratch_dir):
    tables = Tables(spark, golden)
    write_replica_export(tables, scratch_dir, "20170227")
    write_replica_export(tables, scratch_dir, "20170228")
    write_replica_export(tables, scratch_dir, "20170228")
    days = sorted(
        os.path.relpath(p, scratch_dir) for p in glob.glob(f"{scratch_dir}/*/*/*") if os.path.isdir(p)
    )
    assert days == ["2017/02/27", "2017/02/28"]
    assert read_replica_export(spark, f"{scratch_dir}/2017/02/28").count() == 6
    assert read_replica_export(spark, f"{scratch_dir}/2017/02/27").count() == 1


def test_invalid_parameters_fail_before_reading(spark, scratch_dir):
    missing = f"{scratch_dir}/no-such-tables"
    with pytest.raises(ValueError):
        Q.replica_export(spark, missing, day="20170229")
    with pytest.raises(ValueError):
        Q.catalog_export(spark, missing, instance="PHYS09")
    with pytest.raises(ValueError):
        Q.replica_snapshot(spark, missing, first="20170228", last="20170221")
    with pytest.raises(ValueError):
        Q.campaign_tier_export(spark, missing, day="2017-02-28")


def test_range_export_writes_one_folder_per_day_with_rows(spark, golden, scratch_dir):
    tables = Tables(spark, golden)
    folders = write_replica_export_range(tables, scratch_dir, "20170220", "20170301")
    assert sorted(os.path.relpath(f, scratch_dir) for f in folders) == ["2017/02/27", "2017/02/28"]
    again = write_replica_export_range(tables, scratch_dir, "20170220", "20170301")
    assert again == folders
    total = read_replica_export(spark, folders).count()
    assert total == 7


def test_compaction_writes_one_file_with_one_header(spark, dirty_tables, scratch_dir):
    tables = Tables(spark, dirty_tables)
    # Many part files, so the merge has several headers to drop.
    rows_df = replica_export_rows(tables, "20170228").repartition(4)
    parts = f"{scratch_dir}/parts"
    rows_df.write.options(header="true", escape='"', ignoreTrailingWhiteSpace="false",
                          ignoreLeadingWhiteSpace="false").csv(parts)
    before = sorted(os.listdir(parts))
    merged = compact_replica_export(spark, parts, f"{scratch_dir}/merged")
    assert sorted(os.listdir(parts)) == before
    path = single_csv_file(spark, merged).removeprefix("file:")
    with open(path, encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines[0] == "date,site,dataset,size,replica_date,groupid"
    assert sum(1 for line in lines if line.startswith("date,")) == 1
    assert rows(read_replica_export(spark, path)) == rows(rows_df)


def test_compaction_keeps_a_data_line_that_looks_like_a_header(spark, scratch_dir):
    # Made-up part files; the first data line deliberately imitates the header.
    parts = f"{scratch_dir}/parts"
    os.makedirs(parts)
    header = "date,site,dataset,size,replica_date,groupid\n"
    with open(f"{parts}/part-00000.csv", "w") as handle:
        handle.write(header + "20170228,site,dataset,1,20170228,2\n")
    with open(f"{parts}/part-00001.csv", "w") as handle:
        handle.write(header + "20170228,T1_A,/a/b/c,3,,\n")
    merged = compact_replica_export(spark, parts, f"{scratch_dir}/merged")
    back = rows(read_replica_export(spark, single_csv_file(spark, merged)))
    assert back == [
        ("20170228", "T1_A", "/a/b/c", 3, None, None),
        ("20170228", "site", "dataset", 1, "20170228", 2),
    ]


def test_compaction_merges_more_rows_than_a_part_file_takes(spark, golden, monkeypatch):
    monkeypatch.setitem(csv_io._WRITE_OPTIONS, "maxRecordsPerFile", "2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60")
    try:
        merged = Q.compact_export_csv(spark, golden)
        assert len(merged.inputFiles()) == 1
        assert merged.rdd.getNumPartitions() > 1
        assert rows(merged) == rows(replica_export_rows(Tables(spark, golden), "20170228"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_catalog_export_replaces_the_folder(spark, golden, scratch_dir):
    tables = Tables(spark, golden)
    write_catalog_export(tables, scratch_dir, "GLOBAL")
    write_catalog_export(tables, scratch_dir, "phys03")
    back = read_csv(spark, scratch_dir, schemas.CATALOG_EXPORT)
    assert rows(back) == [("/D6/CampB/USER", 1, 9, 10)]


def test_campaign_export_writes_leaderboards_with_site_columns(spark, golden, scratch_dir):
    export = write_campaign_export(Tables(spark, golden), scratch_dir, n=1)
    assert export.campaign_count == 2
    assert set(export.folders) == {"profile", "top_physical", "top_logical", "site_campaign_count"}
    physical = spark.read.option("header", "true").csv(export.folders["top_physical"])
    assert physical.columns[-5:] == ["T0_Z", "T1_X_Disk", "T1_X_MSS", "T2_Y", "T3_W"]
    top = physical.collect()
    assert len(top) == 1 and top[0].campaign == "CampA" and top[0]["T1_X_MSS"] == "200"
    assert top[0]["T3_W"] == "0"
    sites = spark.read.option("header", "true").csv(export.folders["site_campaign_count"]).collect()
    assert [(r.site, r.campaign_count, r.rank) for r in sites] == [("T2_Y", "2", "1")]


def test_all_instances_export_has_a_folder_per_instance(spark, golden, scratch_dir):
    Q.catalog_export_all_instances(spark, golden, out=scratch_dir)
    names = sorted(d for d in os.listdir(scratch_dir) if d.startswith("instance="))
    assert names == ["instance=GLOBAL", "instance=PHYS03"]


def test_whole_runs_report_what_they_wrote(spark, golden, scratch_dir):
    summary = {r.output: r.rows for r in Q.storage_tier_reports(spark, golden, out=scratch_dir).collect()}
    assert summary["replica_export"] == 6
    assert summary["catalog_export"] == 5
    assert summary["storage_report"] == 4
    campaign = {r.output: r.rows for r in Q.campaign_reports(spark, golden, out=f"{scratch_dir}/c").collect()}
    assert campaign["campaign_export/profile"] == 2
    assert campaign["campaign_tier_export"] == 3
    assert campaign["site_share_report"] == 8
