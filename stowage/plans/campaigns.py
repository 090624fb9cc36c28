"""Campaign exports: campaign profiles with leaderboards, and the campaign x
data-tier export.

Campaign profile: every campaign present in both catalogs (VALID catalog
files of the chosen instances, replicas of one snapshot day at any site) with
its logical bytes, physical bytes, number of sites with data and its two
largest sites.  The two catalogs meet only through the campaign segment of
their dataset names.

Campaign x tier: for one instance and day, datasets present in both catalogs
(matched by exact name) rolled up to (campaign, data tier), with the bytes on
disk sites, ranked by logical plus physical bytes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.params import (
    DEFAULT_DAY,
    DEFAULT_INSTANCE,
    normalize_instance,
    normalize_instances,
    parse_day,
)
from stowage.operators import campaigns as C
from stowage.operators.catalog import campaign_logical_size, dataset_valid_size
from stowage.operators.ranking import rank_rows
from stowage.operators.replicas import (
    campaign_bytes_by_site,
    campaign_physical_size,
    campaign_site_size,
    dataset_replica_size,
    site_campaign_count,
)
from stowage.sources.csv_io import write_all, write_csv
from stowage.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_TOP = 100


@dataclass(frozen=True)
class CampaignInputs:
    """The per-campaign inputs shared by every campaign query of one day."""

    logical: DataFrame  # campaign, dbs_size
    site_bytes: DataFrame  # campaign (may be NULL), site (may be NULL), size
    pairs: DataFrame  # campaign, site, size for named sites
    physical: DataFrame  # campaign, phedex_size
    sites: DataFrame  # site: every named site in the day's rows

    def site_names(self) -> list[str]:
        """The day's site names in binary order (one small job); they name
        the columns of the wide layouts."""
        return [r.site for r in self.sites.orderBy("site").collect()]

    def persist(self) -> CampaignInputs:
        self.logical.persist(StorageLevel.MEMORY_AND_DISK)
        self.site_bytes.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.logical.unpersist()
        self.site_bytes.unpersist()


def campaign_inputs(tables: Tables, day=DEFAULT_DAY, instances=None) -> CampaignInputs:
    d = parse_day(day)
    logical = campaign_logical_size(tables.catalog(normalize_instances(instances)))
    site_bytes = campaign_bytes_by_site(tables.replicas_on(d))
    sites = site_bytes.where(F.col("site").isNotNull()).select("site").distinct()
    return CampaignInputs(
        logical=logical,
        site_bytes=site_bytes,
        pairs=campaign_site_size(site_bytes),
        physical=campaign_physical_size(site_bytes),
        sites=sites,
    )


def campaign_profile(inputs: CampaignInputs) -> DataFrame:
    """The profile of every campaign, with its ``holdings`` site by site."""
    return C.campaign_profile(inputs.logical, C.campaign_holdings(inputs.site_bytes))


def top_campaigns(profile: DataFrame, by: str, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` campaigns with the largest ``by`` (``phedex_size`` or
    ``dbs_size``), ties to the smaller campaign, a NULL size last; ``rank``
    counts 1..n."""
    if by not in ("phedex_size", "dbs_size"):
        raise ValueError(f"cannot rank campaigns by {by!r}")
    return rank_rows(profile, [F.desc_nulls_last(by), F.asc("campaign")], limit=n)


def top_sites(pairs: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """``site, campaign_count, rank``: sites with the most distinct campaigns,
    ties to the smaller site name."""
    counts = site_campaign_count(pairs)
    return rank_rows(counts, [F.desc("campaign_count"), F.asc("site")], limit=n)


def leaderboard_with_sites(ranked: DataFrame, pairs: DataFrame, sites: list[str]) -> DataFrame:
    """A campaign leaderboard with one size column per site.

    Only the leaderboard's campaigns are laid out wide, so the wide table has
    at most ``n`` rows whatever the number of campaigns."""
    chosen = pairs.join(ranked.select("campaign"), "campaign", "left_semi")
    board = ranked.join(C.site_cells(chosen), "campaign", "left")
    return board.selectExpr(*[f"`{c}`" for c in ranked.columns], *C.site_column_exprs(sites)).orderBy(
        "rank"
    )


PROFILE_COLUMNS = [
    "campaign",
    "dbs_size",
    "phedex_size",
    "sites",
    "mss",
    "mss_name",
    "second_mss",
    "second_mss_name",
]


@dataclass(frozen=True)
class CampaignExport:
    campaign_count: int
    folders: dict[str, str]
    rows: dict[str, int]


def campaign_export_jobs(
    inputs: CampaignInputs, out: str, n: int = DEFAULT_TOP
) -> dict[str, tuple[DataFrame, str]]:
    """The four outputs of the campaign export and their folders under
    ``out``: ``profile`` (every campaign present in both catalogs),
    ``top_physical`` and ``top_logical`` (the top ``n`` by phedex_size and by
    dbs_size, with one size column per site) and ``site_campaign_count``
    (the top ``n`` sites by distinct campaigns)."""
    sites = inputs.site_names()
    profile = campaign_profile(inputs).select(*PROFILE_COLUMNS)
    jobs = {
        "profile": (profile, f"{out}/profile"),
        "site_campaign_count": (
            top_sites(inputs.pairs, n).orderBy("rank"),
            f"{out}/site_campaign_count",
        ),
    }
    for name, by in (("top_physical", "phedex_size"), ("top_logical", "dbs_size")):
        board = leaderboard_with_sites(top_campaigns(profile, by, n), inputs.pairs, sites)
        jobs[name] = (board, f"{out}/{name}")
    return jobs


def write_campaign_export(
    tables: Tables,
    out: str,
    day=DEFAULT_DAY,
    instances=None,
    n: int = DEFAULT_TOP,
) -> CampaignExport:
    """Write the campaign export under ``out``, replacing each folder.

    Returns the number of campaigns present on both sides (the profile has
    one row per such campaign, counted while it is written), the folders and
    their row counts.  The per-campaign inputs are persisted for the run, so
    the four outputs, written concurrently, share one scan of each table.
    """
    inputs = campaign_inputs(tables, day, instances).persist()
    try:
        jobs = campaign_export_jobs(inputs, out, n)
        rows = write_all(jobs)
        folders = {name: path for name, (_, path) in jobs.items()}
        count = rows["profile"]
        log.info("campaigns present in both catalogs: %d", count)
        return CampaignExport(campaign_count=count, folders=folders, rows=rows)
    finally:
        inputs.unpersist()


def campaign_tier_size(tables: Tables, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE) -> DataFrame:
    d = parse_day(day)
    cat = tables.instance(normalize_instance(instance))
    reconciled = C.dataset_reconciliation(
        dataset_valid_size(cat), dataset_replica_size(tables.replicas_on(d))
    )
    return C.campaign_tier_size(reconciled)


def campaign_tier_ranking(sizes: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` (campaign, tier) pairs with the most logical plus physical
    bytes, ties to the smaller campaign, then tier; ``rank`` counts 1..n."""
    both = F.col("dbs_size").cast("decimal(21,0)") + F.col("phedex_size").cast("decimal(21,0)")
    return rank_rows(
        sizes, [both.desc_nulls_last(), F.asc("campaign"), F.asc("tier")], limit=n
    ).select("campaign", "tier", "dbs_size", "phedex_size", "size_on_disk", "rank")


def campaign_tier_export_rows(
    tables: Tables, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE, n: int = DEFAULT_TOP
) -> DataFrame:
    return campaign_tier_ranking(campaign_tier_size(tables, day, instance), n)


def write_campaign_tier_export(
    tables: Tables, out: str, day=DEFAULT_DAY, instance=DEFAULT_INSTANCE, n: int = DEFAULT_TOP
) -> str:
    rows = campaign_tier_export_rows(tables, day, instance, n).orderBy("rank")
    return write_csv(rows, out)
