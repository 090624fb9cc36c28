"""Catalog-side operators: valid files, logical sizes and per-dataset totals.

The catalog keeps datasets, blocks and files per instance, and ids repeat
across instances, so every join below keys on ``instance`` as well as on the
id.  File rows are the largest catalog table: wherever only totals are needed
they are summed per (instance, dataset id) or (instance, block id) *before*
any join, so the join shuffles one row per dataset or block instead of one row
per file, and the sum's partial aggregation runs map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.names import campaign_of, tier_of
from stowage.sources.tables import CatalogTables

# Access-type label of datasets whose files count as valid (exact, case-sensitive).
VALID_LABEL = "VALID"


def valid_datasets(cat: CatalogTables, label: str = VALID_LABEL) -> DataFrame:
    """Datasets whose access type, looked up in their own instance, is exactly
    ``label``: ``instance, dataset_id, dataset``."""
    valid_types = cat.access_types.where(F.col("dataset_access_type") == label).select(
        "instance", F.col("dataset_access_type_id").alias("d_dataset_access_type_id")
    )
    return cat.datasets.join(valid_types, ["instance", "d_dataset_access_type_id"]).select(
        "instance",
        F.col("d_dataset_id").alias("dataset_id"),
        F.col("d_dataset").alias("dataset"),
    )


def valid_files(cat: CatalogTables) -> DataFrame:
    """File rows whose dataset is VALID in its own instance:
    ``instance, f_file_id, dataset, size``; repeated file rows stay repeated."""
    files = cat.files.select(
        "instance",
        "f_file_id",
        F.col("f_dataset_id").alias("dataset_id"),
        F.col("f_file_size").alias("size"),
    )
    return files.join(valid_datasets(cat), ["instance", "dataset_id"]).select(
        "instance", "f_file_id", "dataset", "size"
    )


def file_bytes_by_dataset(files: DataFrame) -> DataFrame:
    """``instance, dataset_id, size``: summed file bytes per dataset id."""
    return files.groupBy("instance", F.col("f_dataset_id").alias("dataset_id")).agg(
        F.sum("f_file_size").alias("size")
    )


def valid_bytes_by_dataset_id(cat: CatalogTables) -> DataFrame:
    """``instance, dataset_id, dataset, size`` for VALID datasets with files."""
    return file_bytes_by_dataset(cat.files).join(valid_datasets(cat), ["instance", "dataset_id"])


def dataset_valid_size(cat: CatalogTables) -> DataFrame:
    """``dataset, dbs_size``: VALID file bytes per dataset name.

    Two ids sharing one name form one row; NULL names form one row.
    """
    return (
        valid_bytes_by_dataset_id(cat)
        .groupBy("dataset")
        .agg(F.sum("size").alias("dbs_size"))
    )


def campaign_logical_size(cat: CatalogTables, by_instance: bool = False) -> DataFrame:
    """``campaign, dbs_size`` (``instance`` first when ``by_instance``): VALID
    file bytes per campaign of the dataset name."""
    keys = ["instance", "campaign"] if by_instance else ["campaign"]
    return (
        valid_bytes_by_dataset_id(cat)
        .withColumn("campaign", campaign_of("dataset"))
        .where(F.col("campaign").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("size").alias("dbs_size"))
    )


def campaign_logical_size_unkeyed(cat: CatalogTables, label: str = VALID_LABEL) -> DataFrame:
    """``campaign, dbs_size`` with files, datasets and access types matched on
    bare ids across all instances of ``cat``.

    Every (file, dataset, VALID access row) combination with matching ids adds
    the file's bytes, so a file whose id matches several datasets or several
    VALID rows counts several times.  The combinations are never materialised:
    files are summed per dataset id, VALID rows counted per access-type id, and
    each dataset row adds ``bytes(id) * valid_rows(type)``.
    """
    bytes_by_id = cat.files.groupBy(F.col("f_dataset_id").alias("id")).agg(
        F.sum("f_file_size").alias("size")
    )
    valid_rows = (
        cat.access_types.where(F.col("dataset_access_type") == label)
        .groupBy(F.col("dataset_access_type_id").alias("type_id"))
        .agg(F.count(F.lit(1)).alias("valid_rows"))
    )
    datasets = cat.datasets.select(
        F.col("d_dataset_id").alias("id"),
        F.col("d_dataset_access_type_id").alias("type_id"),
        campaign_of("d_dataset").alias("campaign"),
    ).where(F.col("campaign").isNotNull())
    return (
        datasets.join(valid_rows, "type_id")
        .join(bytes_by_id, "id")
        .groupBy("campaign")
        .agg(F.sum(F.col("size") * F.col("valid_rows")).alias("dbs_size"))
    )


def dataset_file_totals(
    cat: CatalogTables, per_joined_file: bool = False, by_instance: bool = False
) -> DataFrame:
    """``dataset, nfiles, nevents, size`` per dataset name, reached through
    blocks (file -> block -> dataset, within one instance).

    ``nfiles`` sums each joined block's recorded file count once; with
    ``per_joined_file`` it is added once per joined file row instead.  Files
    are first summed per block, so the joins see one row per block.
    """
    per_block = cat.files.groupBy("instance", F.col("f_block_id").alias("block_id")).agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.sum("f_event_count").alias("nevents"),
        F.sum("f_file_size").alias("size"),
    )
    blocks = cat.blocks.select(
        "instance",
        F.col("b_block_id").alias("block_id"),
        F.col("b_dataset_id").alias("dataset_id"),
        "b_file_count",
    )
    datasets = cat.datasets.select(
        "instance", F.col("d_dataset_id").alias("dataset_id"), F.col("d_dataset").alias("dataset")
    )
    joined = per_block.join(blocks, ["instance", "block_id"]).join(
        datasets, ["instance", "dataset_id"]
    )
    block_files = F.col("b_file_count")
    if per_joined_file:
        block_files = block_files * F.col("file_rows")
    keys = ["instance", "dataset"] if by_instance else ["dataset"]
    return joined.groupBy(*keys).agg(
        F.sum(block_files).alias("nfiles"),
        F.sum("nevents").alias("nevents"),
        F.sum("size").alias("size"),
    )


def catalog_tier_usage(export: DataFrame) -> DataFrame:
    """``tier, tier_count, sum_size`` over per-dataset export rows; rows whose
    name has no tier piece are dropped."""
    return (
        export.withColumn("tier", tier_of("dataset"))
        .where(F.col("tier").isNotNull())
        .groupBy("tier")
        .agg(F.count(F.lit(1)).alias("tier_count"), F.sum("size").alias("sum_size"))
    )


def event_size_profile(cat: CatalogTables) -> DataFrame:
    """``campaign, tier, files, events, mean_size, median_size, p95_size``: bytes
    per event in VALID files with a known size and at least one event.

    The mean weighs every event alike, the quantiles every file.  The quantiles
    come from mergeable summaries and are off by at most 0.01% of the files in
    rank.  Repeated file rows count once; names without both pieces drop out.
    """
    files = (
        cat.files.where((F.col("f_event_count") >= 1) & F.col("f_file_size").isNotNull())
        .select("instance", "f_file_id", F.col("f_dataset_id").alias("dataset_id"), "f_file_size", "f_event_count")
        .distinct()
    )
    datasets = valid_datasets(cat).select(
        "instance", "dataset_id", campaign_of("dataset").alias("campaign"), tier_of("dataset").alias("tier")
    )
    per_event = F.col("f_file_size") / F.col("f_event_count")
    return (
        files.join(datasets.where("campaign IS NOT NULL AND tier IS NOT NULL"), ["instance", "dataset_id"])
        .groupBy("campaign", "tier")
        .agg(
            F.count("*").alias("files"),
            F.sum("f_event_count").alias("events"),
            (F.sum("f_file_size") / F.sum("f_event_count")).alias("mean_size"),
            F.percentile_approx(per_event, [0.5, 0.95], 10_000).alias("quantiles"),
        )
        .select("campaign", "tier", "files", "events", "mean_size", F.col("quantiles")[0].alias("median_size"), F.col("quantiles")[1].alias("p95_size"))
    )
