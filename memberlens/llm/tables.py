"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from memberlens.sources.storage import storage_root

BATCH_SIZE = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1_000


def use_small_batches(spark: SparkSession) -> None:
    """Hand ``TEXTS_PER_BATCH`` rows at a time to Python, unless the session has a batch size of its own.

    Executor and Python worker both hold a batch whole, several times while
    they copy it; Spark's default suits rows of numbers, not of documents. The
    setting stays, since results are computed after the operator has returned.
    """
    if BATCH_SIZE not in spark.conf.getAll:
        spark.conf.set(BATCH_SIZE, str(TEXTS_PER_BATCH))


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for one run, in the folder that driver and executors share."""
    return f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage: later steps reread the files, also after executors were
    lost, and the planner knows the true size when it picks a join.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
