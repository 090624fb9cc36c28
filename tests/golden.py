"""A hand-sized catalog and replica snapshot whose results are worked out by
hand.  All names and numbers are made up for the tests.

Instances GLOBAL and PHYS03 share dataset id 1 and block id 10, so any join
that forgets the instance picks the wrong partner.  Access type 1 is VALID
and 2 INVALID in every instance.
"""

from __future__ import annotations

import datetime as dt

from stowage.sources import schemas

FEB27, FEB28 = dt.date(2017, 2, 27), dt.date(2017, 2, 28)

DATASETS = [
    ("GLOBAL", 1, "/D1/CampA/AOD", 1),
    ("GLOBAL", 2, "/D2/CampA/RAW", 1),
    ("GLOBAL", 3, "/D3/CampA/AOD", 2),
    ("GLOBAL", 4, "/D4/CampB/AOD", 1),
    ("GLOBAL", 5, "/D5/CampC/RAW", 1),
    ("PHYS03", 1, "/D6/CampB/USER", 1),
]

BLOCKS = [
    ("GLOBAL", 10, 1, 2),
    ("GLOBAL", 20, 2, 1),
    ("GLOBAL", 30, 3, 1),
    ("GLOBAL", 40, 4, 1),
    ("GLOBAL", 50, 5, 1),
    ("PHYS03", 10, 1, 1),
]

FILES = [
    ("GLOBAL", 100, 10, 1, 5, 60),
    ("GLOBAL", 101, 10, 1, 7, 40),
    ("GLOBAL", 102, 20, 2, 3, 200),
    ("GLOBAL", 103, 30, 3, 1, 50),
    ("GLOBAL", 104, 40, 4, 2, 30),
    ("GLOBAL", 105, 50, 5, 4, 70),
    ("PHYS03", 100, 10, 1, 9, 10),
]

REPLICAS = [
    (FEB28, "T1_X_Disk", "/D1/CampA/AOD", 60, 1488240000.0, 1),
    (FEB28, "T1_X_Disk", "/D1/CampA/AOD", 40, 1488243600.0, 1),
    (FEB28, "T1_X_MSS", "/D2/CampA/RAW", 200, 1488153600.0, None),
    (FEB28, "T2_Y", "/D1/CampA/AOD", 60, 1488153600.0, 2),
    (FEB28, "T2_Y", "/D1/CampA/AOD", 40, 1488153600.0, 2),
    (FEB28, "T0_Z", "/D3/CampA/AOD", 4, 1488153600.0, 1),
    (FEB28, "T2_Y", "/D4/CampB/AOD", 30, 1488153600.0, 2),
    (FEB28, "T3_W", "/D7/CampD/AOD", 0, 1488153600.0, None),
    (FEB27, "T2_Y", "/D1/CampA/AOD", 999, 1488153600.0, 2),
]

STREAMS = [
    ("Logs (JSON)", "/data/logs", "json"),
    ("Logs old", "/data/logs/old", "json"),
    ("Empty", "/data/empty", "csv"),
]

STREAM_FILES = [
    ("/data/logs/2017/01/part-0.json", 1000),
    ("/data/logs/2017/01/_SUCCESS", 0),
    ("/data/logs/2017/01/.part-0.json.crc", 24),
    ("/data/logs/old/a.json", 100),
    ("/data/logs_old/b.json", 5000),
    ("/data/other/c.json", 7000),
]


def _widen(rows, schema, names):
    """Place short fixture rows into full-width rows of ``schema``."""
    index = [schema.fieldNames().index(n) for n in names]
    out = []
    for row in rows:
        full = [None] * len(schema.fields)
        for i, value in zip(index, row):
            full[i] = value
        out.append(tuple(full))
    return out


def write_golden_tables(spark, folder: str, replicas=None) -> str:
    """Write the golden tables as Parquet under ``folder``."""
    ts = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
    tables = {
        "datasets": _widen(
            DATASETS,
            schemas.DATASETS,
            ["instance", "d_dataset_id", "d_dataset", "d_dataset_access_type_id"],
        ),
        "blocks": _widen(
            BLOCKS, schemas.BLOCKS, ["instance", "b_block_id", "b_dataset_id", "b_file_count"]
        ),
        "catalog_files": _widen(
            FILES,
            schemas.CATALOG_FILES,
            ["instance", "f_file_id", "f_block_id", "f_dataset_id", "f_event_count", "f_file_size"],
        ),
        "access_types": [
            (inst, type_id, label)
            for inst in ("GLOBAL", "PHYS01", "PHYS02", "PHYS03")
            for type_id, label in ((1, "VALID"), (2, "INVALID"))
        ],
        "replicas": _widen(
            replicas if replicas is not None else REPLICAS,
            schemas.REPLICAS,
            [
                "snapshot_date",
                "node_name",
                "dataset_name",
                "block_bytes",
                "replica_time_create",
                "br_user_group_id",
            ],
        ),
        "data_streams": STREAMS,
        "stream_files": [(p, n, ts) for p, n in STREAM_FILES],
        "site_capacities": [("T1_US_FNAL_Disk", 10_000, dt.date(2017, 1, 1))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
