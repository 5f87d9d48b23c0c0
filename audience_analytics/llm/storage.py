"""Intermediate tables in the shared folder of the session.

Executors can be lost at any time, so results that later steps read more than once are
written as Parquet to the folder named by ``spark.checkpoint.dir`` and read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from audience_analytics.plans.lakehouse import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and return a scan of it."""
    path = f"{checkpoint_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
