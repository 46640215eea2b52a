"""Tables that a job writes on its way to a result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ludex.session import checkpoint_dir


def saved(df: DataFrame, *folders_by: str) -> DataFrame:
    """The same rows read back from a table in the shared checkpoint folder, without their lineage.

    A table with a folder for each value of its last columns is read in part by filters on them.
    Spark knows the size of a written table, so it broadcasts a small one and can split a join
    of a large one at its hot keys.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.partitionBy(*folders_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
