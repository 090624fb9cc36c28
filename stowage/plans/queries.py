"""Named queries over a folder of input tables.

Every function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``), plus keyword parameters with their defaults,
and returns a DataFrame.  Queries that write files (exports, compaction, the
streaming export) write into a new folder under the session's shared
checkpoint folder and return what they wrote, read back with its declared
schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.names import campaign_of, primary_of, tier_of
from stowage.functions.params import (
    DEFAULT_DAY,
    DEFAULT_INSTANCE,
    normalize_instance,
    parse_day,
)
from stowage.operators import campaigns as C
from stowage.operators import catalog as K
from stowage.operators import consistency, copies, forecast, history, intake, placement, storage
from stowage.operators import replicas as P
from stowage.plans import reports as R
from stowage.plans import runs
from stowage.plans.campaigns import (
    DEFAULT_TOP,
    campaign_inputs,
    campaign_profile,
    campaign_tier_size as _campaign_tier_size,
    top_campaigns,
    top_sites as _top_sites,
    write_campaign_export,
    write_campaign_tier_export,
)
from stowage.plans.catalog_export import (
    catalog_export_rows,
    write_catalog_export,
    write_catalog_export_all,
)
from stowage.plans.replica_export import (
    compact_replica_export,
    replica_export_rows,
    read_replica_export,
    write_replica_export,
    write_replica_export_days,
)
from stowage.sources import schemas
from stowage.sources.csv_io import has_line_breaks, read_csv, single_csv_file, write_csv
from stowage.sources.tables import Tables
from stowage.sources.workspace import run_dir
from stowage.streaming.replica_export import read_stream_export, start_replica_export_stream

def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _replicas_between(tables: Tables, first, last) -> DataFrame:
    """Replica rows from ``first`` to ``last``; a bound left out is open."""
    lo = parse_day(first) if first is not None else None
    hi = parse_day(last) if last is not None else None
    if lo and hi:
        return tables.replicas(lo, hi)
    rows = tables.table("replicas").where(F.col("snapshot_date").isNotNull())
    rows = rows.where(F.col("snapshot_date") >= F.lit(lo)) if lo else rows
    return rows.where(F.col("snapshot_date") <= F.lit(hi)) if hi else rows


# -- catalog -----------------------------------------------------------------


def instance_catalog(spark, tables_dir, instance=DEFAULT_INSTANCE) -> DataFrame:
    """File rows of one instance with the declared schema."""
    name = normalize_instance(instance)
    return _tables(spark, tables_dir).instance(name).files


def valid_files(spark, tables_dir, instances=None) -> DataFrame:
    return K.valid_files(_tables(spark, tables_dir).catalog(instances))


def dataset_valid_size(spark, tables_dir, instance=DEFAULT_INSTANCE) -> DataFrame:
    return K.dataset_valid_size(_tables(spark, tables_dir).instance(instance))


def campaign_logical_size(spark, tables_dir, instances=None) -> DataFrame:
    return K.campaign_logical_size(_tables(spark, tables_dir).catalog(instances))


def campaign_logical_size_legacy(spark, tables_dir) -> DataFrame:
    return K.campaign_logical_size_unkeyed(_tables(spark, tables_dir).catalog())


def instance_campaign_logical_size(spark, tables_dir) -> DataFrame:
    return K.campaign_logical_size(_tables(spark, tables_dir).catalog(), by_instance=True)


def catalog_export(spark, tables_dir, instance=DEFAULT_INSTANCE, out=None) -> DataFrame:
    """Write the per-dataset export of one instance and read it back."""
    tables = _tables(spark, tables_dir)
    name = normalize_instance(instance)
    out = out or run_dir(spark, "catalog_export")
    write_catalog_export(tables, out, name)
    return read_csv(spark, out, schemas.CATALOG_EXPORT)


def catalog_export_legacy(spark, tables_dir, instance=DEFAULT_INSTANCE, out=None) -> DataFrame:
    """As ``catalog_export``, with block file counts added per joined file."""
    tables = _tables(spark, tables_dir)
    name = normalize_instance(instance)
    out = out or run_dir(spark, "catalog_export_legacy")
    write_catalog_export(tables, out, name, per_joined_file=True)
    return read_csv(spark, out, schemas.CATALOG_EXPORT)


def catalog_export_all_instances(spark, tables_dir, out=None) -> DataFrame:
    """Write all instances in one pass (a folder per instance), read back."""
    out = out or run_dir(spark, "catalog_export_all_instances")
    write_catalog_export_all(_tables(spark, tables_dir), out)
    schema = T.StructType([*schemas.CATALOG_EXPORT.fields, T.StructField("instance", T.StringType())])
    rows = read_csv(spark, out, schema)
    return rows.select("instance", "dataset", "nfiles", "nevents", "size")


def catalog_tier_usage(spark, tables_dir, instance=DEFAULT_INSTANCE) -> DataFrame:
    return K.catalog_tier_usage(catalog_export_rows(_tables(spark, tables_dir), instance))


def catalog_tier_report(spark, tables_dir, instance=DEFAULT_INSTANCE, head=5) -> DataFrame:
    return R.catalog_tier_report_for(_tables(spark, tables_dir), instance, head)


def dataset_name_parts(spark, tables_dir) -> DataFrame:
    """Distinct dataset names of the catalog and the replicas, split."""
    tables = _tables(spark, tables_dir)
    names = (
        tables.table("datasets")
        .select(F.col("d_dataset").alias("dataset"))
        .unionByName(tables.table("replicas").select(F.col("dataset_name").alias("dataset")))
        .where(F.col("dataset").isNotNull())
        .distinct()
    )
    return names.select(
        "dataset",
        primary_of("dataset").alias("primary_name"),
        campaign_of("dataset").alias("campaign"),
        tier_of("dataset").alias("tier"),
    )


# -- replicas ----------------------------------------------------------------


def replica_snapshot(spark, tables_dir, first=None, last=None) -> DataFrame:
    """Replica rows of a snapshot range (default: every day in the table)."""
    tables = _tables(spark, tables_dir)
    return _replicas_between(tables, first, last)


def disk_replicas(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    return P.disk_replicas(_tables(spark, tables_dir).replicas_on(parse_day(day)))


def replica_size_on_disk(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    return P.replica_size_on_disk(_tables(spark, tables_dir).replicas_on(parse_day(day)))


def dataset_replica_size(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    return P.dataset_replica_size(_tables(spark, tables_dir).replicas_on(parse_day(day)))


def replica_export(spark, tables_dir, day=DEFAULT_DAY, out=None) -> DataFrame:
    """Write one day's disk-replica export and read it back."""
    d = parse_day(day)
    out = out or run_dir(spark, "replica_export")
    folder = write_replica_export(_tables(spark, tables_dir), out, d)
    return read_replica_export(spark, folder)


def replica_export_range(spark, tables_dir, first=None, last=None, out=None) -> DataFrame:
    """Write the export of every day of a range (default: every day in the
    table), one dated folder per day, and read all of them back."""
    tables = _tables(spark, tables_dir)
    rows = _replicas_between(tables, first, last)
    out = out or run_dir(spark, "replica_export_range")
    folders = write_replica_export_days(rows, out, first, last)
    if not folders:
        return spark.createDataFrame([], schemas.REPLICA_EXPORT)
    return read_replica_export(spark, folders)


def replica_export_stream(spark, tables_dir, out=None, checkpoint=None) -> DataFrame:
    """Run the streaming export over the replica table until every present
    row is processed, then read every day folder back."""
    base = run_dir(spark, "replica_export_stream")
    out = out or f"{base}/export"
    checkpoint = checkpoint or f"{base}/checkpoint"
    source = Tables(spark, tables_dir).path("replicas")
    query = start_replica_export_stream(spark, source, out, checkpoint, available_now=True)
    query.awaitTermination()
    return read_stream_export(spark, out)


def read_export_csv(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """Read a written daily export back from its part files."""
    d = parse_day(day)
    folder = write_replica_export(_tables(spark, tables_dir), run_dir(spark, "export"), d)
    return read_replica_export(spark, folder)


def compact_export_csv(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """Merge a written daily export into one CSV file and read that file."""
    d = parse_day(day)
    base = run_dir(spark, "compact_export")
    folder = write_replica_export(_tables(spark, tables_dir), f"{base}/parts", d)
    merged = compact_replica_export(spark, folder, f"{base}/merged")
    line_breaks = has_line_breaks(read_replica_export(spark, folder))
    return read_csv(spark, single_csv_file(spark, merged), schemas.REPLICA_EXPORT, line_breaks)


def site_totals_report(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    return R.site_totals_report(replica_export_rows(_tables(spark, tables_dir), day))


def site_tier_usage(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    return P.site_tier_usage(replica_export_rows(_tables(spark, tables_dir), day))


def site_tier_report(spark, tables_dir, day=DEFAULT_DAY, head=5) -> DataFrame:
    return R.site_tier_report_for(_tables(spark, tables_dir), day, head)


def campaign_physical_size_daily(spark, tables_dir, first=None, last=None) -> DataFrame:
    tables = _tables(spark, tables_dir)
    return P.campaign_daily_size(_replicas_between(tables, first, last))


def site_usage_daily(spark, tables_dir, first=None, last=None) -> DataFrame:
    tables = _tables(spark, tables_dir)
    return P.site_daily_usage(_replicas_between(tables, first, last))


def replica_churn(spark, tables_dir, first=None, last=None) -> DataFrame:
    """Copies appearing and disappearing per site between snapshot days
    (default range: every day in the table)."""
    tables = _tables(spark, tables_dir)
    return consistency.replica_churn(_replicas_between(tables, first, last))


def stale_block_counts(spark, tables_dir, instances=None) -> DataFrame:
    """Catalog blocks whose recorded file count or size disagrees with their
    file rows."""
    return consistency.stale_block_records(_tables(spark, tables_dir).catalog(instances))


def replica_block_mismatch(spark, tables_dir, day=DEFAULT_DAY, instances=None) -> DataFrame:
    """Replica copies of one day whose reported size disagrees with the
    catalog's block record."""
    tables = _tables(spark, tables_dir)
    d = parse_day(day)
    return consistency.replica_block_mismatch(tables.replicas_on(d), tables.catalog(instances))


def dataset_disk_copies(spark, tables_dir, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE):
    """Per dataset of one instance: disk sites holding a complete copy on one
    day, and disk sites holding only part of it."""
    tables = _tables(spark, tables_dir)
    d = parse_day(day)
    cat = tables.instance(normalize_instance(instance))
    return consistency.dataset_disk_copies(tables.replicas_on(d), cat)


def site_disk_headroom(spark, tables_dir) -> DataFrame:
    """Bytes held by each disk site on each snapshot day against its declared
    capacity."""
    tables = _tables(spark, tables_dir)
    return copies.site_disk_headroom(_replicas_between(tables, None, None), tables.table("site_capacities"))


def site_loss_impact(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """What would be lost with each site: blocks and bytes no other site has."""
    return copies.site_loss_impact(_tables(spark, tables_dir).replicas_on(parse_day(day)))


def catalog_replica_audit(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """Data that matching by dataset name loses: valid blocks stored nowhere,
    copies unknown to the catalog, and copies under another dataset name."""
    tables = _tables(spark, tables_dir)
    return copies.catalog_replica_audit(tables.replicas_on(parse_day(day)), tables.catalog())


def lost_blocks(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """Valid blocks that sites held before a day and none holds on it, with
    their last holders."""
    tables, d = _tables(spark, tables_dir), parse_day(day)
    return copies.lost_blocks(tables.table("replicas").where(F.col("snapshot_date") <= F.lit(d)), tables.catalog(), d)


def disk_cleanup_plan(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """Surplus block copies to delete so that over-full disk sites fit their
    capacity again and every block stays readable from disk."""
    tables, d = _tables(spark, tables_dir), parse_day(day)
    capacity = placement.disk_capacity(tables.table("site_capacities"), d)
    return placement.disk_cleanup(placement.block_copies(tables.replicas_on(d)), capacity)


def replication_plan(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """A second copy for every block that only one site holds, at disk sites
    with room."""
    tables, d = _tables(spark, tables_dir), parse_day(day)
    capacity = placement.disk_capacity(tables.table("site_capacities"), d)
    return placement.second_copies(placement.block_copies(tables.replicas_on(d)), capacity)


def replica_history(spark, tables_dir, out=None) -> DataFrame:
    """Write the history of every block copy, one row per unchanged stay at a
    site, and read it back."""
    rows = _tables(spark, tables_dir).table("replicas")
    return history.read_history(spark, history.write_history(rows, out or run_dir(spark, "replica_history")))


def campaign_size_change(spark, tables_dir, first=None, last=None) -> DataFrame:
    """Each campaign's replica bytes against the previous snapshot day, for
    every day of a range after its first (default: every day in the table)."""
    tables = _tables(spark, tables_dir)
    daily = P.campaign_daily_size(_replicas_between(tables, first, last))
    return consistency.campaign_size_change(daily.select("snapshot_date", "campaign", "phedex_size"))


# -- campaigns ---------------------------------------------------------------


def campaign_physical_size(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    return campaign_inputs(_tables(spark, tables_dir), day).physical


def campaign_site_size(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    return campaign_inputs(_tables(spark, tables_dir), day).pairs


def site_campaign_count(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    return P.site_campaign_count(campaign_inputs(_tables(spark, tables_dir), day).pairs)


def site_campaign_count_approx(spark, tables_dir, day=DEFAULT_DAY, relative_error=0.05):
    replicas = _tables(spark, tables_dir).replicas_on(parse_day(day))
    return P.site_campaign_count_estimate(replicas, relative_error)


def common_campaign_count(spark, tables_dir, day=DEFAULT_DAY, instances=None) -> DataFrame:
    inputs = campaign_inputs(_tables(spark, tables_dir), day, instances)
    return C.common_campaign_count(inputs.logical, inputs.physical)


def campaign_reconciliation(spark, tables_dir, day=DEFAULT_DAY, instances=None) -> DataFrame:
    inputs = campaign_inputs(_tables(spark, tables_dir), day, instances)
    return C.reconcile_campaigns(inputs.logical, inputs.physical)


def campaign_top_sites(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    return C.campaign_top_sites(campaign_inputs(_tables(spark, tables_dir), day).pairs)


def campaign_top_sites_legacy(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    pairs = campaign_inputs(_tables(spark, tables_dir), day).pairs
    return C.campaign_top_sites_zero_filled(pairs)


def campaign_site_matrix(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """Each campaign's bytes per site as one wide row, one column per site
    seen in the day's rows."""
    inputs = campaign_inputs(_tables(spark, tables_dir), day)
    return C.campaign_site_matrix(inputs.pairs, inputs.site_names())


def campaign_site_share(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    return C.campaign_site_share(campaign_inputs(_tables(spark, tables_dir), day).pairs)


def significant_sites(spark, tables_dir, day=DEFAULT_DAY, threshold=0.01) -> DataFrame:
    shares = C.campaign_site_share(campaign_inputs(_tables(spark, tables_dir), day).pairs)
    return C.significant_sites(shares, threshold)


def campaign_export(
    spark, tables_dir, day=DEFAULT_DAY, instances=None, n=DEFAULT_TOP, out=None
) -> DataFrame:
    """Write the campaign leaderboards and site counts; return the profile of
    every campaign present in both catalogs."""
    tables = _tables(spark, tables_dir)
    d = parse_day(day)
    export = write_campaign_export(tables, out or run_dir(spark, "campaign_export"), d, instances, n)
    return read_csv(spark, export.folders["profile"], schemas.CAMPAIGN_PROFILE)


def top_campaigns_physical(spark, tables_dir, day=DEFAULT_DAY, instances=None, n=DEFAULT_TOP):
    profile = campaign_profile(campaign_inputs(_tables(spark, tables_dir), day, instances))
    return top_campaigns(profile.drop("holdings"), "phedex_size", n)


def top_campaigns_logical(spark, tables_dir, day=DEFAULT_DAY, instances=None, n=DEFAULT_TOP):
    profile = campaign_profile(campaign_inputs(_tables(spark, tables_dir), day, instances))
    return top_campaigns(profile.drop("holdings"), "dbs_size", n)


def top_sites(spark, tables_dir, day=DEFAULT_DAY, n=DEFAULT_TOP, out=None) -> DataFrame:
    """Write the site leaderboard as CSV and read it back."""
    pairs = campaign_inputs(_tables(spark, tables_dir), day).pairs
    out = out or run_dir(spark, "top_sites")
    write_csv(_top_sites(pairs, n).orderBy("rank"), out)
    return read_csv(spark, out, schemas.SITE_LEADERBOARD)


def dataset_reconciliation(spark, tables_dir, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE):
    tables = _tables(spark, tables_dir)
    d = parse_day(day)
    return C.dataset_reconciliation(
        K.dataset_valid_size(tables.instance(instance)),
        P.dataset_replica_size(tables.replicas_on(d)),
    )


def campaign_tier_size(spark, tables_dir, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE):
    return _campaign_tier_size(_tables(spark, tables_dir), day, instance)


def campaign_tier_export(
    spark, tables_dir, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE, n=DEFAULT_TOP, out=None
) -> DataFrame:
    """Write the top (campaign, tier) pairs as CSV and read them back."""
    d = parse_day(day)
    name = normalize_instance(instance)
    out = out or run_dir(spark, "campaign_tier_export")
    write_campaign_tier_export(_tables(spark, tables_dir), out, d, name, n)
    return read_csv(spark, out, schemas.CAMPAIGN_TIER_EXPORT)


# -- reports -----------------------------------------------------------------


def campaign_report(spark, tables_dir, day=DEFAULT_DAY, instances=None, head=10):
    return R.campaign_report_for(_tables(spark, tables_dir), day, instances, head)


def site_report(spark, tables_dir, day=DEFAULT_DAY, head=10) -> DataFrame:
    return R.site_report_for(_tables(spark, tables_dir), day, head)


def campaign_tier_report(spark, tables_dir, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE, head=20):
    return R.campaign_tier_report_for(_tables(spark, tables_dir), day, instance, head)


def site_share_report(
    spark, tables_dir, day=DEFAULT_DAY, instances=None, head=6, threshold=0.01
) -> DataFrame:
    return R.site_share_report_for(_tables(spark, tables_dir), day, instances, head, threshold)


def storage_report(spark, tables_dir) -> DataFrame:
    return R.storage_report(_tables(spark, tables_dir))


def storage_tier_reports(
    spark, tables_dir, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE, out=None
) -> DataFrame:
    out = out or run_dir(spark, "storage_tier_reports")
    return runs.storage_tier_reports(_tables(spark, tables_dir), out, day, instance)


def campaign_reports(
    spark, tables_dir, day=DEFAULT_DAY, instances=None, instance=DEFAULT_INSTANCE, out=None
) -> DataFrame:
    out = out or run_dir(spark, "campaign_reports")
    return runs.campaign_reports(_tables(spark, tables_dir), out, day, instances, instance)


# -- operations --------------------------------------------------------------


def snapshot_intake(spark, tables_dir, out=None) -> DataFrame:
    """Take all replica rows into clean and quarantined copies; return both."""
    folder = intake.take_in(_tables(spark, tables_dir).replicas(), out or run_dir(spark, "snapshot_intake"))
    return intake.read_intake(spark, folder, "clean").unionByName(intake.read_intake(spark, folder, "quarantine"))


def withdrawn_copies(spark, tables_dir, day=DEFAULT_DAY, labels=copies.WITHDRAWN_LABELS, out=None) -> DataFrame:
    """Write one deletion list per site, replacing all earlier ones, and read them back."""
    tables = _tables(spark, tables_dir)
    rows = copies.withdrawn_copies(tables.replicas_on(parse_day(day)), tables.catalog(), labels)
    out = out or run_dir(spark, "withdrawn_copies")
    write_csv(rows.withColumn("list", F.col("site")), out, ["list"])
    return read_csv(spark, out, schemas.DELETION_LIST).select(*schemas.DELETION_LIST.names)


def site_fill_forecast(spark, tables_dir, day=DEFAULT_DAY, horizon=365) -> DataFrame:
    tables = _tables(spark, tables_dir)
    return forecast.site_fill_forecast(tables.replicas(), tables.table("site_capacities"), parse_day(day), horizon)


def event_size_profile(spark, tables_dir, instance=DEFAULT_INSTANCE) -> DataFrame:
    return K.event_size_profile(_tables(spark, tables_dir).instance(instance))


def stream_archive_gaps(spark, tables_dir) -> DataFrame:
    tables = _tables(spark, tables_dir)
    return storage.archive_gaps(tables.data_streams(), tables.stream_files())
