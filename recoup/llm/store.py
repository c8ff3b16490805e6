"""Tables that a job writes between its steps.

They lie in the session's shared checkpoint folder, so a lost executor costs
only the tasks it was running. The files stay until that folder is cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recoup.sources.tables import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return it as read back from there."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
