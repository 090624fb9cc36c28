"""Input sources: CSV tables with declared schemas."""

from __future__ import annotations

from stowage.operators.campaigns import campaign_top_sites
from stowage.plans import queries as Q
from stowage.plans.campaigns import campaign_inputs
from stowage.sources import schemas, write_csv
from stowage.sources.tables import Tables
from tests.golden import write_golden_tables


def test_csv_tables_give_the_same_results(spark, tmp_path):
    parquet = write_golden_tables(spark, str(tmp_path / "parquet"))
    for name in schemas.TABLES:
        df = Tables(spark, parquet).table(name)
        write_csv(df, str(tmp_path / "csv" / f"{name}.csv"))
    csv_tables = Tables(spark, str(tmp_path / "csv"), fmt="csv")
    assert csv_tables.table("replicas").schema == schemas.REPLICAS
    from_csv = campaign_top_sites(campaign_inputs(csv_tables, "20170228").pairs)
    from_parquet = Q.campaign_top_sites(spark, parquet)
    assert sorted(map(tuple, from_csv.collect()), key=repr) == sorted(
        map(tuple, from_parquet.collect()), key=repr
    )
