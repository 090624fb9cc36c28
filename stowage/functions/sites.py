"""Site classification.

A site is *non-disk* (tape, buffer or export endpoint) when its name ends,
case-sensitively, in one of the suffixes below; every other name is a disk
site.  Look-alikes such as ``T1_XMSS``, ``T1_X_MSS_Disk`` or ``T1_X_mss`` are
therefore disk sites.  A NULL site is not a disk site.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name endings of non-disk endpoints: tape, buffer and export.
NON_DISK_SUFFIXES = ("_MSS", "_Buffer", "_Export")

# Site tiers kept by the site-tier reports (T0 is left out).
REPORTED_SITE_TIERS = ("T1", "T2", "T3")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_disk_site(site="node_name", suffixes=NON_DISK_SUFFIXES) -> Column:
    """True for a disk site, False for a non-disk endpoint or a NULL name."""
    site = _col(site)
    non_disk = None
    for suffix in suffixes:
        ends = site.endswith(suffix)
        non_disk = ends if non_disk is None else (non_disk | ends)
    return F.coalesce(~non_disk, F.lit(False))


def site_tier(site="site") -> Column:
    """First two characters of a site name (``T0`` .. ``T3``)."""
    return F.substring(_col(site), 1, 2)
