"""Sources and sinks: stacking export files by name, the partitioned sales
table, the semicolon CSV round trip, and the resumable batch run."""

from __future__ import annotations

import os

import pytest
from retailrec.operators import sales
from retailrec.plans import  quality


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is not None, str(x)) for x in r))


def test_store_years_stacked_by_name(spark, sf001, scratch):
    pos = spark.read.parquet(os.path.join(sf001, "pos_transactions.parquet"))
    p23, p24 = os.path.join(scratch, "y2023"), os.path.join(scratch, "y2024")
    pos.where("source_year = '2023'").drop("till_id").write.parquet(p23)
    pos.where("source_year = '2024'").write.parquet(p24)
    stacked = quality.read_store_years(spark, [p23, p24])
    assert stacked.columns == pos.columns
    assert _bag(quality.store_transactions_profile(spark, sf001, year_files=[p23, p24])) == _bag(
        quality.store_transactions_profile(spark, sf001)
    )
