"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import new_work_dir


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet``, one file or a folder of part files."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
