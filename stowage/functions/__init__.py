"""Column expressions built from native Spark functions (no Python UDFs)."""

from stowage.functions.dates import date_text, epoch_day_text
from stowage.functions.names import campaign_of, name_piece, primary_of, tier_of
from stowage.functions.params import (
    DEFAULT_DAY,
    DEFAULT_INSTANCE,
    INSTANCES,
    normalize_instance,
    normalize_instances,
    parse_day,
    parse_range,
)
from stowage.functions.sites import NON_DISK_SUFFIXES, is_disk_site, site_tier
from stowage.functions.units import pb_pib_text, ratio, terabytes, with_readable_size

__all__ = [
    "DEFAULT_DAY",
    "DEFAULT_INSTANCE",
    "INSTANCES",
    "NON_DISK_SUFFIXES",
    "campaign_of",
    "date_text",
    "epoch_day_text",
    "is_disk_site",
    "name_piece",
    "normalize_instance",
    "normalize_instances",
    "parse_day",
    "parse_range",
    "pb_pib_text",
    "primary_of",
    "ratio",
    "site_tier",
    "terabytes",
    "tier_of",
    "with_readable_size",
]
