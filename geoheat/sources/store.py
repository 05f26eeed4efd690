"""Where jobs keep the tables, logs and checkpoints they write.

Jobs that persist state (ingested tables, merged counts, streaming checkpoints)
write under the shared folder the session names in ``spark.checkpoint.dir``,
which every executor can reach. Each run takes a fresh, uniquely named
sub-folder, so no run ever deletes or overwrites another run's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/geoheat/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared folder.

    Used inside iterative jobs so each step's plan stays short and a lost
    executor recomputes from the checkpoint, not from the start.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    # Writing a checkpoint recomputes its input; caching it for the write
    # makes the input run once. The cache is dropped once the file is written.
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    For results that several later steps read: they are computed once, the plan
    after them stays short, and a lost executor costs no recomputation.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged_within(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``stage`` for a large table that nothing reads after the block; its folder goes with the block's end."""
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
