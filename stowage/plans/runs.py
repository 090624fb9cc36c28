"""Whole report runs: every export of a day, then every report table built
from the exports, all written as CSV under one output folder.

Each run returns a small table ``output, folder, rows`` describing what it
wrote; the row counts are taken by the write jobs themselves.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.params import DEFAULT_DAY, DEFAULT_INSTANCE, normalize_instance, parse_day
from stowage.plans import reports as R
from stowage.plans.campaigns import (
    DEFAULT_TOP,
    campaign_export_jobs,
    campaign_inputs,
    campaign_profile,
    campaign_tier_export_rows,
)
from stowage.plans.catalog_export import catalog_export_rows
from stowage.plans.replica_export import read_replica_export, replica_export_rows
from stowage.sources import schemas
from stowage.sources.csv_io import dated_path, read_csv, write_all
from stowage.sources.tables import Tables

_SUMMARY = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def written_summary(
    spark: SparkSession, folders: dict[str, str], rows: dict[str, int]
) -> DataFrame:
    """``output, folder, rows`` for the CSV folders written by a run."""
    records = [(name, folders[name], int(rows[name])) for name in folders]
    return spark.createDataFrame(records, _SUMMARY)


def storage_tier_reports(
    tables: Tables, out: str, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE, head: int = 5
) -> DataFrame:
    """Export a day's disk replicas and one instance's per-dataset catalog
    totals, then build the site-tier, site-totals, catalog-tier and
    storage-location reports from the written exports."""
    spark = tables.spark
    d = parse_day(day)
    name = normalize_instance(instance)
    out = out.rstrip("/")
    exports = {
        "replica_export": (replica_export_rows(tables, d), dated_path(f"{out}/replica_export", d)),
        "catalog_export": (catalog_export_rows(tables, name), f"{out}/catalog_export"),
    }
    rows = write_all(exports)
    groups = read_replica_export(spark, exports["replica_export"][1])
    export = read_csv(spark, exports["catalog_export"][1], schemas.CATALOG_EXPORT)
    reports = {
        "site_tier_report": (
            R.site_tier_report(groups, head).orderBy("site_tier", "rank"),
            f"{out}/site_tier_report",
        ),
        "site_totals_report": (R.site_totals_report(groups).orderBy("site"), f"{out}/site_totals_report"),
        "catalog_tier_report": (
            R.catalog_tier_report(export, head).orderBy("rank"),
            f"{out}/catalog_tier_report",
        ),
        "storage_report": (R.storage_report(tables).orderBy("position"), f"{out}/storage_report"),
    }
    rows.update(write_all(reports))
    folders = {k: v[1] for k, v in {**exports, **reports}.items()}
    return written_summary(spark, folders, rows)


def campaign_reports(
    tables: Tables,
    out: str,
    day=DEFAULT_DAY,
    instances=None,
    instance=DEFAULT_INSTANCE,
    n: int = DEFAULT_TOP,
) -> DataFrame:
    """Build the campaign and campaign-tier exports for one day, then the
    campaign, site, campaign-tier and site-share report tables.

    The per-campaign inputs are computed once and shared by every output, and
    all nine outputs are independent DataFrames written concurrently."""
    spark = tables.spark
    d = parse_day(day)
    name = normalize_instance(instance)
    out = out.rstrip("/")
    inputs = campaign_inputs(tables, d, instances).persist()
    # At most n rows, shared by the export and its report.
    tier_export = campaign_tier_export_rows(tables, d, name, n).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        jobs = {
            f"campaign_export/{k}": v
            for k, v in campaign_export_jobs(inputs, f"{out}/campaign_export", n).items()
        }
        profile = campaign_profile(inputs)
        reports = {
            "campaign_tier_export": tier_export.orderBy("rank"),
            "campaign_report": R.campaign_report(profile).orderBy("ranking", "rank"),
            "site_report": R.site_report(inputs.pairs).orderBy("rank"),
            "campaign_tier_report": R.campaign_tier_report(tier_export).orderBy("rank"),
            "site_share_report": R.site_share_report(profile).orderBy(
                "ranking", "campaign", F.desc("size"), "site"
            ),
        }
        jobs.update({k: (v, f"{out}/{k}") for k, v in reports.items()})
        rows = write_all(jobs)
        folders = {k: path for k, (_, path) in jobs.items()}
        return written_summary(spark, folders, rows)
    finally:
        inputs.unpersist()
        tier_export.unpersist()
