"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hotgrid.session import job_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it from there.

    Later steps then don't repeat the work behind it, and lost executors don't either.
    """
    path = job_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
