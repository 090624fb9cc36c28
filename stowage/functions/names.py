"""Dataset name segments.

Dataset names look like ``/primary/campaign/tier``.  The name is split at every
``/``; the leading slash makes piece 0 empty, so the primary name is piece 1,
the campaign piece 2 and the data tier piece 3.  A missing piece is NULL (not an
empty string), further pieces are ignored and nothing is trimmed or case-folded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def name_piece(name, index: int) -> Column:
    """Piece ``index`` (0-based) of ``name`` split at '/', NULL when missing."""
    return F.get(F.split(_col(name), "/"), F.lit(index))


def primary_of(name) -> Column:
    return name_piece(name, 1)


def campaign_of(name) -> Column:
    return name_piece(name, 2)


def tier_of(name) -> Column:
    return name_piece(name, 3)
