"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortclimate.session import new_run_dir


def written(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """``df`` written to a fresh folder of shared storage and read again.

    The copy survives the loss of executors and is computed once however often
    it is read. ``zstd`` suits tables that hold much text: it takes far less room.
    """
    path = new_run_dir(df.sparkSession, "corpus")
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
