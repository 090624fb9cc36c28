"""Declared schemas of the input tables and of the exported CSV files.

Every reader in the package passes one of these schemas explicitly, so types
never depend on inference (CSV inference would turn ``20170228`` into a
number).
"""

from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


ACCESS_TYPES = _struct(
    ("instance", _S),
    ("dataset_access_type_id", _L),
    ("dataset_access_type", _S),
)

DATASETS = _struct(
    ("instance", _S),
    ("d_dataset_id", _L),
    ("d_dataset", _S),
    ("d_is_dataset_valid", _L),
    ("d_dataset_access_type_id", _L),
    ("d_creation_date", _D),
    ("d_last_modification_date", _D),
)

BLOCKS = _struct(
    ("instance", _S),
    ("b_block_id", _L),
    ("b_block_name", _S),
    ("b_dataset_id", _L),
    ("b_file_count", _L),
    ("b_block_size", _L),
    ("b_open_for_writing", _L),
    ("b_creation_date", _D),
)

CATALOG_FILES = _struct(
    ("instance", _S),
    ("f_file_id", _L),
    ("f_logical_file_name", _S),
    ("f_block_id", _L),
    ("f_dataset_id", _L),
    ("f_is_file_valid", _L),
    ("f_event_count", _L),
    ("f_file_size", _L),
    ("f_creation_date", _D),
)

SITE_CAPACITIES = _struct(
    ("site", _S),
    ("disk_capacity", _L),
    ("applies_from", T.DateType()),
)

REPLICAS = _struct(
    ("snapshot_date", T.DateType()),
    ("node_name", _S),
    ("dataset_name", _S),
    ("block_name", _S),
    ("block_files", _L),
    ("block_bytes", _L),
    ("br_is_custodial", _S),
    ("br_user_group_id", _L),
    ("replica_time_create", _D),
    ("replica_time_update", _D),
)

DATA_STREAMS = _struct(
    ("stream", _S),
    ("root", _S),
    ("format", _S),
)

STREAM_FILES = _struct(
    ("path", _S),
    ("length", _L),
    ("modification_time", T.TimestampType()),
)

TABLES = {
    "access_types": ACCESS_TYPES,
    "datasets": DATASETS,
    "blocks": BLOCKS,
    "catalog_files": CATALOG_FILES,
    "replicas": REPLICAS,
    "site_capacities": SITE_CAPACITIES,
    "data_streams": DATA_STREAMS,
    "stream_files": STREAM_FILES,
}

# The daily disk-replica export as written to CSV.
REPLICA_EXPORT = _struct(
    ("date", _S),
    ("site", _S),
    ("dataset", _S),
    ("size", _L),
    ("replica_date", _S),
    ("groupid", _L),
)

# The per-dataset catalog export as written to CSV.
CATALOG_EXPORT = _struct(
    ("dataset", _S),
    ("nfiles", _L),
    ("nevents", _L),
    ("size", _L),
)

# The campaign profile as written by the campaign export.
CAMPAIGN_PROFILE = _struct(
    ("campaign", _S),
    ("dbs_size", _L),
    ("phedex_size", _L),
    ("sites", _L),
    ("mss", _L),
    ("mss_name", _S),
    ("second_mss", _L),
    ("second_mss_name", _S),
)

# The campaign x data-tier export as written to CSV.
CAMPAIGN_TIER_EXPORT = _struct(
    ("campaign", _S),
    ("tier", _S),
    ("dbs_size", _L),
    ("phedex_size", _L),
    ("size_on_disk", _L),
    ("rank", T.IntegerType()),
)

# The site leaderboard as written to CSV.
SITE_LEADERBOARD = _struct(
    ("site", _S),
    ("campaign_count", _L),
    ("rank", T.IntegerType()),
)

# The per-site deletion lists as written to CSV.
DELETION_LIST = _struct(
    ("site", _S),
    ("block_name", _S),
    ("dataset", _S),
    ("size", _L),
)
