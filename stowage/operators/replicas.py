"""Replica-side operators over snapshot rows.

Snapshot rows are the largest input.  Every operator here is a filter, a
projection or an aggregation with map-side partial sums, so a hot key (one
disk site holds about a tenth of all rows, one campaign about a tenth of all
blocks) is collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.dates import date_text, epoch_day_text
from stowage.functions.names import campaign_of, tier_of
from stowage.functions.sites import REPORTED_SITE_TIERS, is_disk_site, site_tier


def disk_replicas(replicas: DataFrame) -> DataFrame:
    """Rows at disk sites; tape, buffer and export endpoints are dropped."""
    return replicas.where(is_disk_site("node_name"))


def replica_size_on_disk(replicas: DataFrame) -> DataFrame:
    """``site, dataset, size, size_on_disk``: one row per replica row, with its
    bytes at a disk site and 0 elsewhere (NULL when the size is NULL)."""
    size = F.col("block_bytes")
    return replicas.select(
        F.col("node_name").alias("site"),
        F.col("dataset_name").alias("dataset"),
        size.alias("size"),
        F.when(is_disk_site("node_name"), size)
        .otherwise(F.when(size.isNotNull(), F.lit(0).cast("bigint")))
        .alias("size_on_disk"),
    )


def disk_replica_groups(replicas: DataFrame) -> DataFrame:
    """The daily disk-replica export rows.

    Disk rows are grouped per snapshot day by site, dataset, raw creation time
    and group (NULLs group together) and their bytes summed.  Columns:
    ``date`` (snapshot day as YYYYMMDD), ``site``, ``dataset``, ``size``,
    ``replica_date`` (UTC day of the creation time as YYYYMMDD) and
    ``groupid``.  The creation time is shown only as a day, so rows that look
    equal may repeat.
    """
    grouped = disk_replicas(replicas).groupBy(
        "snapshot_date", "node_name", "dataset_name", "replica_time_create", "br_user_group_id"
    ).agg(F.sum("block_bytes").alias("size"))
    return grouped.select(
        date_text("snapshot_date").alias("date"),
        F.col("node_name").alias("site"),
        F.col("dataset_name").alias("dataset"),
        "size",
        epoch_day_text("replica_time_create").alias("replica_date"),
        F.col("br_user_group_id").alias("groupid"),
    )


def site_totals(groups: DataFrame) -> DataFrame:
    """``site, number_of_sites, sum_size`` over export rows; ``number_of_sites``
    is the number of export rows at the site."""
    return groups.groupBy("site").agg(
        F.count(F.lit(1)).alias("number_of_sites"), F.sum("size").alias("sum_size")
    )


def site_tier_usage(groups: DataFrame, site_tiers=REPORTED_SITE_TIERS) -> DataFrame:
    """``site_tier, tier, tier_count, sum_size`` over export rows of the given
    site tiers; rows without a data tier are dropped."""
    return (
        groups.select(
            site_tier("site").alias("site_tier"), tier_of("dataset").alias("tier"), "size"
        )
        .where(F.col("site_tier").isin(list(site_tiers)) & F.col("tier").isNotNull())
        .groupBy("site_tier", "tier")
        .agg(F.count(F.lit(1)).alias("tier_count"), F.sum("size").alias("sum_size"))
    )


def dataset_replica_size(replicas: DataFrame) -> DataFrame:
    """``dataset, phedex_size, size_on_disk`` per dataset name."""
    bytes_ = F.col("block_bytes")
    return replicas.groupBy(F.col("dataset_name").alias("dataset")).agg(
        F.sum(bytes_).alias("phedex_size"),
        F.sum(F.when(is_disk_site("node_name"), bytes_).otherwise(F.lit(0).cast("bigint"))).alias(
            "size_on_disk"
        ),
    )


def campaign_bytes_by_site(replicas: DataFrame) -> DataFrame:
    """``campaign, site, size`` for every (campaign, site) with rows.  Rows
    without a campaign or a site keep a NULL in that key, so the result
    (one row per campaign and site, small) also knows every site seen; the
    per-campaign operators below drop the NULL groups."""
    return (
        replicas.select(
            campaign_of("dataset_name").alias("campaign"),
            F.col("node_name").alias("site"),
            "block_bytes",
        )
        .groupBy("campaign", "site")
        .agg(F.sum("block_bytes").alias("size"))
    )


def campaign_site_size(site_bytes: DataFrame) -> DataFrame:
    """``campaign, site, size`` for named sites and campaigns only."""
    return site_bytes.where(F.col("campaign").isNotNull() & F.col("site").isNotNull())


def campaign_physical_size(site_bytes: DataFrame) -> DataFrame:
    """``campaign, phedex_size``: replica bytes per campaign over all sites."""
    return (
        site_bytes.where(F.col("campaign").isNotNull())
        .groupBy("campaign")
        .agg(F.sum("size").alias("phedex_size"))
    )


def site_campaign_count(pairs: DataFrame) -> DataFrame:
    """``site, campaign_count`` from (campaign, site) pairs with rows; each pair
    is one distinct campaign at the site."""
    return pairs.groupBy("site").agg(F.count(F.lit(1)).alias("campaign_count"))


#: A smaller error would need sketches of several hundred kilobytes per site and task.
LEAST_RELATIVE_ERROR = 0.02


def site_campaign_count_estimate(replicas: DataFrame, relative_error: float = 0.05) -> DataFrame:
    """``site, campaign_count`` estimated with HyperLogLog++ sketches, merged
    map-side per site without shuffling (site, campaign) pairs.

    The sketch is sized for a standard error of a fifth of the allowed
    relative error, so an estimate beyond that error is a five-sigma event
    (at the default 5% error: 2^14 registers, about 13 KB per site and task).
    Each task shuffles one sketch per site it saw, whatever the number of
    campaigns there, so this beats the exact count when sites carry many
    distinct campaigns (such as per-user campaigns) and loses to it when they
    carry few.  Sketches ignore row order and repeated rows.
    """
    if not LEAST_RELATIVE_ERROR <= relative_error < 1:
        raise ValueError(f"relative_error must lie in [{LEAST_RELATIVE_ERROR}, 1)")
    rsd = relative_error / 5.0
    return (
        replicas.select(
            F.col("node_name").alias("site"), campaign_of("dataset_name").alias("campaign")
        )
        .where(F.col("site").isNotNull() & F.col("campaign").isNotNull())
        .groupBy("site")
        .agg(F.approx_count_distinct("campaign", rsd).cast("bigint").alias("campaign_count"))
    )


def campaign_daily_size(replicas: DataFrame) -> DataFrame:
    """``snapshot_date, campaign, phedex_size, size_on_disk`` per day."""
    bytes_ = F.col("block_bytes")
    return (
        replicas.select(
            "snapshot_date",
            campaign_of("dataset_name").alias("campaign"),
            bytes_,
            F.when(is_disk_site("node_name"), bytes_)
            .otherwise(F.lit(0).cast("bigint"))
            .alias("disk_bytes"),
        )
        .where(F.col("campaign").isNotNull())
        .groupBy("snapshot_date", "campaign")
        .agg(F.sum("block_bytes").alias("phedex_size"), F.sum("disk_bytes").alias("size_on_disk"))
    )


def site_daily_usage(replicas: DataFrame) -> DataFrame:
    """``snapshot_date, site, is_disk, replica_rows, size`` per day and site."""
    return (
        replicas.where(F.col("node_name").isNotNull())
        .groupBy("snapshot_date", F.col("node_name").alias("site"))
        .agg(F.count(F.lit(1)).alias("replica_rows"), F.sum("block_bytes").alias("size"))
        .select("snapshot_date", "site", is_disk_site("site").alias("is_disk"), "replica_rows", "size")
    )
