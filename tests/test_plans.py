"""Physical plans: no Python evaluation, filters and column pruning reach the
Parquet scans, and file rows are summed before they are joined."""

from __future__ import annotations

import pytest

from stowage.operators.replicas import campaign_bytes_by_site
from stowage.plans import queries as Q
from stowage.sources.tables import Tables
from tests.golden import write_golden_tables

PLAIN = [
    "campaign_tier_size",
    "dataset_reconciliation",
    "campaign_reconciliation",
    "campaign_top_sites",
    "campaign_top_sites_legacy",
    "site_campaign_count",
    "site_tier_report",
    "catalog_tier_report",
    "campaign_report",
    "campaign_tier_report",
    "site_share_report",
    "storage_report",
    "valid_files",
    "campaign_logical_size_legacy",
    "site_usage_daily",
]


@pytest.fixture(autouse=True)
def full_scan_descriptions(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_text(df) -> str:
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def scan_details(plan: str, table: str) -> list[dict[str, str]]:
    """Location, PushedFilters and ReadSchema of every scan of ``table``."""
    scans, current = [], None
    for line in plan.splitlines():
        if line.startswith("Location:"):
            current = {"Location": line}
            if f"/{table}.parquet" in line:
                scans.append(current)
        elif current is not None and ":" in line:
            key, _, value = line.partition(":")
            current.setdefault(key.strip(), value.strip())
    return scans


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_text(getattr(Q, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_snapshot_day_filter_and_pruning_reach_the_scan(spark, sf001):
    scans = scan_details(plan_text(Q.campaign_physical_size(spark, sf001)), "replicas")
    assert len(scans) == 1
    assert "EqualTo(snapshot_date,2017-02-28)" in scans[0]["PushedFilters"]
    assert scans[0]["ReadSchema"] == (
        "struct<snapshot_date:date,node_name:string,dataset_name:string,block_bytes:bigint>"
    )


def test_date_range_reaches_the_scan(spark, sf001):
    df = Q.site_usage_daily(spark, sf001, first="20170222", last="20170224")
    scans = scan_details(plan_text(df), "replicas")
    pushed = scans[0]["PushedFilters"]
    assert "GreaterThanOrEqual(snapshot_date,2017-02-22)" in pushed
    assert "LessThanOrEqual(snapshot_date,2017-02-24)" in pushed


def test_instance_filter_reaches_the_catalog_scans(spark, sf001):
    plan = plan_text(Q.dataset_valid_size(spark, sf001))
    for table in ("catalog_files", "datasets", "access_types"):
        scans = scan_details(plan, table)
        assert scans, table
        for scan in scans:
            assert "EqualTo(instance,GLOBAL)" in scan["PushedFilters"], scan


def test_files_are_summed_before_the_dataset_join(spark, sf001):
    df = Q.dataset_valid_size(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    lines = optimized.splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join Inner" in line)
    below = "\n".join(lines[join_at:])
    assert "Aggregate [instance" in below and "f_dataset_id" in below


def test_day_filter_prunes_a_partitioned_table(spark, tmp_path):
    golden = write_golden_tables(spark, str(tmp_path / "golden"))
    tables = Tables(spark, golden)
    partitioned = str(tmp_path / "replicas")
    tables.table("replicas").write.partitionBy("snapshot_date").parquet(partitioned)
    by_day = Tables(spark, golden, paths={"replicas": partitioned})
    df = campaign_bytes_by_site(by_day.replicas_on("20170228"))
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert "(snapshot_date" in plan and "= 2017-02-28)" in plan
    assert df.count() == 6


@pytest.mark.parametrize("name", ["top_campaigns_physical", "top_campaigns_logical", "campaign_report", "site_share_report"])
def test_campaign_profiles_read_the_replicas_once(spark, sf001, name):
    df = getattr(Q, name)(spark, sf001)
    df.collect()  # the plan as it ran, with shared exchanges named once
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan parquet" in line and "replicas.parquet" in line for line in plan.splitlines()) == 1
