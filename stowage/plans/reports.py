"""Report tables built on the exports.

Each report is a DataFrame ready to render; the ``head`` parameters keep the
first rows of a ranking (0 keeps all).  Sizes are shown in terabytes, as
``'PB - PiB'`` text or in readable 1024-based units.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.params import DEFAULT_DAY, DEFAULT_INSTANCE, parse_day
from stowage.functions.units import pb_pib_text, ratio, terabytes
from stowage.operators import campaigns as C
from stowage.operators.catalog import catalog_tier_usage
from stowage.operators.ranking import rank_rows, rank_within
from stowage.operators.replicas import site_tier_usage, site_totals
from stowage.operators.storage import storage_report as _storage_report
from stowage.operators.storage import stream_sizes
from stowage.plans.campaigns import (
    DEFAULT_TOP,
    campaign_inputs,
    campaign_profile,
    campaign_tier_export_rows,
    top_campaigns,
    top_sites,
)
from stowage.plans.catalog_export import catalog_export_rows
from stowage.plans.replica_export import replica_export_rows
from stowage.sources.tables import Tables

RANKINGS = (("physical", "phedex_size"), ("logical", "dbs_size"))


def site_totals_report(groups: DataFrame) -> DataFrame:
    """``site, number_of_sites, sum_size`` over daily export rows."""
    return site_totals(groups)


def site_tier_report(groups: DataFrame, head: int = 5) -> DataFrame:
    """Per site tier T1..T3, the data tiers with the most export rows."""
    usage = site_tier_usage(groups)
    ranked = rank_within(
        usage, ["site_tier"], [F.desc("tier_count"), F.asc("tier")], limit=head or None
    )
    return ranked.select(
        "site_tier", "tier", "tier_count", terabytes("sum_size").alias("sum_tb"), "rank"
    )


def catalog_tier_report(export: DataFrame, head: int = 5) -> DataFrame:
    """The data tiers holding the most datasets in a per-dataset export."""
    usage = catalog_tier_usage(export)
    ranked = rank_rows(usage, [F.desc("tier_count"), F.asc("tier")], limit=head or None)
    return ranked.select("tier", "tier_count", terabytes("sum_size").alias("sum_tb"), "rank")


def campaign_report(profile: DataFrame, head: int = 10) -> DataFrame:
    """Top campaigns by physical and by logical bytes, sizes as PB - PiB."""
    boards = [
        top_campaigns(profile, by, head or None).withColumn("ranking", F.lit(name))
        for name, by in RANKINGS
    ]
    rows = reduce(DataFrame.unionByName, boards)
    return rows.select(
        "ranking",
        "rank",
        "campaign",
        pb_pib_text("phedex_size").alias("phedex_pb"),
        pb_pib_text("dbs_size").alias("dbs_pb"),
        ratio("phedex_size", "dbs_size").alias("ratio"),
        "mss_name",
        "second_mss_name",
        pb_pib_text("mss").alias("mss_pb"),
        pb_pib_text("second_mss").alias("second_mss_pb"),
        "sites",
    )


def site_report(pairs: DataFrame, head: int = 10) -> DataFrame:
    """The sites holding replicas of the most distinct campaigns."""
    return top_sites(pairs, head or None).select("rank", "site", "campaign_count")


def campaign_tier_report(export: DataFrame, head: int = 20) -> DataFrame:
    """The first ``head`` ranked (campaign, tier) pairs with PB - PiB sizes."""
    rows = export.where(F.col("rank") <= head) if head else export
    return rows.select(
        "rank",
        "campaign",
        "tier",
        pb_pib_text("dbs_size").alias("dbs_pb"),
        pb_pib_text("phedex_size").alias("phedex_pb"),
        pb_pib_text("size_on_disk").alias("disk_pb"),
        ratio("phedex_size", "dbs_size").alias("ratio"),
    )


def site_share_report(profile: DataFrame, head: int = 6, threshold: float = 0.01) -> DataFrame:
    """Sites above ``threshold`` of the bytes of the ``head`` largest
    campaigns by each ranking; a campaign chosen twice appears under both."""
    chosen = reduce(
        DataFrame.unionByName,
        [top_campaigns(profile, by, head or None).select(F.lit(name).alias("ranking"), "campaign", "holdings") for name, by in RANKINGS],
    )
    kept = C.significant_sites(C.holding_shares(chosen, "ranking"), threshold)
    return kept.select("ranking", "campaign", "site", "size", "share")


def storage_report(tables: Tables) -> DataFrame:
    """Bytes under each named storage location with a grand total."""
    return _storage_report(stream_sizes(tables.data_streams(), tables.stream_files()))


# -- report tables straight from the input tables -------------------------


def site_tier_report_for(tables: Tables, day=DEFAULT_DAY, head: int = 5) -> DataFrame:
    return site_tier_report(replica_export_rows(tables, parse_day(day)), head)


def catalog_tier_report_for(tables: Tables, instance=DEFAULT_INSTANCE, head: int = 5) -> DataFrame:
    return catalog_tier_report(catalog_export_rows(tables, instance), head)


def campaign_report_for(tables: Tables, day=DEFAULT_DAY, instances=None, head: int = 10):
    return campaign_report(campaign_profile(campaign_inputs(tables, day, instances)), head)


def site_report_for(tables: Tables, day=DEFAULT_DAY, head: int = 10) -> DataFrame:
    return site_report(campaign_inputs(tables, day).pairs, head)


def campaign_tier_report_for(
    tables: Tables, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE, head: int = 20
) -> DataFrame:
    return campaign_tier_report(campaign_tier_export_rows(tables, day, instance, head), head)


def site_share_report_for(
    tables: Tables, day=DEFAULT_DAY, instances=None, head: int = 6, threshold: float = 0.01
) -> DataFrame:
    inputs = campaign_inputs(tables, day, instances)
    return site_share_report(campaign_profile(inputs), head, threshold)
