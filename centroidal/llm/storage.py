"""Tables that an operator writes between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from centroidal.plans.workspace import new_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    Later steps start from the files: nothing before them runs again, and a
    lost executor loses none of their rows.
    """
    path = new_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
