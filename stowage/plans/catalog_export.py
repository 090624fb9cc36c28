"""The per-dataset catalog export: files, events and bytes per dataset.

Files reach their dataset through their block, within one instance, and no
access-type filter applies.  The result is written as CSV with a header,
replacing the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stowage.functions.params import DEFAULT_INSTANCE, normalize_instance
from stowage.operators.catalog import dataset_file_totals
from stowage.sources.csv_io import write_csv
from stowage.sources.tables import Tables


def catalog_export_rows(
    tables: Tables, instance: str = DEFAULT_INSTANCE, per_joined_file: bool = False
) -> DataFrame:
    """``dataset, nfiles, nevents, size`` for one instance (not written).

    ``per_joined_file`` adds a block's recorded file count once per joined
    file row, as older exports did, instead of once per block.
    """
    cat = tables.instance(normalize_instance(instance))
    return dataset_file_totals(cat, per_joined_file=per_joined_file)


def write_catalog_export(
    tables: Tables, out: str, instance: str = DEFAULT_INSTANCE, per_joined_file: bool = False
) -> str:
    return write_csv(catalog_export_rows(tables, instance, per_joined_file), out)


def catalog_export_all_rows(tables: Tables) -> DataFrame:
    """``instance, dataset, nfiles, nevents, size`` for all instances at once."""
    return dataset_file_totals(tables.catalog(), by_instance=True).select(
        "instance", "dataset", "nfiles", "nevents", "size"
    )


def write_catalog_export_all(tables: Tables, out: str) -> str:
    """Write all instances in one pass, one ``instance=<name>`` folder each."""
    return write_csv(catalog_export_all_rows(tables), out, partition_by=["instance"])
