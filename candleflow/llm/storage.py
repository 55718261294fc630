"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, only the stages
after it run again, and every later read sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleflow.config import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
