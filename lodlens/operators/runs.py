"""Tables that are brought up to date run by run.

Each run writes into a folder of its own and is entered into the progress table last, so a
run that stops before that leaves no trace in later results.  Earlier runs' folders stay as
they are, for whoever still reads them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

_PROGRESS = "version int, folder string, batch long, seen_until timestamp_ntz"


def finished_runs(spark: SparkSession, root: str) -> list[Row]:
    """The runs that ended, the last one first; one row per run."""
    try:
        return spark.read.schema(_PROGRESS).parquet(root + "/progress").orderBy(F.desc("version")).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def new_run(root: str) -> str:
    """A folder for a new run."""
    return f"{root}/{uuid.uuid4().hex}"


def finish_run(spark: SparkSession, root: str, runs: list[Row], folder: str, batch: int | None = None, seen_until=None) -> None:
    version = runs[0]["version"] + 1 if runs else 1
    (spark.createDataFrame([(version, folder, batch, seen_until)], _PROGRESS).coalesce(1)
     .write.mode("append").parquet(root + "/progress"))
