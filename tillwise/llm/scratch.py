"""Tables that cut a job's lineage, written to the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.session import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
