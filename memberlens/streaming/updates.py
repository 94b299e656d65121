"""Growing tables of partial aggregates, for streams that nothing may reach too late.

A stream groups its rows and only uses aggregates that can be merged by taking
the greatest or smallest value again. Each micro-batch appends the groups that
it changed. Merging all entries of a group gives its present state, whatever
order rows came in, and a batch that runs again after a stop adds entries that
change nothing. So the table needs no updates in place and no markers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from memberlens.settings import TableSettings
from memberlens.sources.storage import storage_root, table_dir


def start_updates(groups: DataFrame, settings: TableSettings, name: str, available_now: bool = True) -> StreamingQuery:
    """Append the groups that each micro-batch changes to table ``name``.

    ``available_now`` reads what has arrived and ends; otherwise the query
    runs on, with a batch a minute. Either way it resumes from its checkpoint.
    """
    spark = groups.sparkSession
    folder = table_dir(spark, settings, name)

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(folder)

    checkpoint = f"{storage_root(spark, settings)}/{settings.schema}/_streams/{settings.folder_name(name)}"
    writer = groups.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_updates(spark: SparkSession, settings: TableSettings, name: str, schema: str) -> DataFrame:
    """All entries of table ``name``; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(table_dir(spark, settings, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
