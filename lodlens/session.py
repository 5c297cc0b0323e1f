"""Session helpers: where reliable intermediate data goes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and jobs that must write an
    intermediate table put it there, so the data survives executor loss.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared directory for one job's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet into the cluster's shared folder and read it back.

    Later passes read only the columns they need, and a lost executor costs no
    recomputation.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def partitioned_checkpoint(df: DataFrame, *cols: str) -> DataFrame:
    """Checkpoint ``df`` hash-partitioned by ``cols``, keeping that layout known.

    Iterative jobs join a large, unchanging table (the edges) with a small,
    changing one every round.  A checkpoint remembers its hash partitioning
    only when it is planned without adaptive execution, so adaptive execution
    is switched off while this one checkpoint is written.  Later joins on
    ``cols`` then shuffle only the small side.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return cut_lineage(df.repartition(parts, *cols))
    finally:
        spark.conf.set(key, before)
