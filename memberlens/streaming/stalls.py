"""Enrolment journeys left without progress for too long.

Status changes may arrive late and in any order. The stream keeps, for each
journey and day, the first and the last move: a pause longer than a day always
runs from the last move of one day to the first of another, so the moves in
between needn't be kept. That a journey's time is up is no event to wait for:
the report for a date shows each pause that is long enough by then, without a
new row for the journey, and a late row that fills a pause takes it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberlens.functions.dates import utc_date, utc_midnight
from memberlens.plans.affiliation import JOURNEY_CLOSED
from memberlens.settings import TableSettings, resolve_as_of
from memberlens.sources.tables import SCHEMAS
from memberlens.streaming.updates import read_updates, start_updates

TABLE = "journey_days"
JOURNEY = ["ideoppbesn", "refsrcper", "noctrclt"]
DAYS = (
    "ideoppbesn long, refsrcper string, noctrclt string, day date, first timestamp, "
    "last struct<at: timestamp, status: string>, closed timestamp"
)


def journey_days(steps: DataFrame) -> DataFrame:
    """Per journey and day (UTC): first move, last move with its greatest status, first closing."""
    at = F.col("hrdtsttoppbesn")
    moves = steps.where((F.col("typenr") == "PARC") & ~F.col("avenant")).dropna(subset=["ideoppbesn", "refsrcper", "hrdtsttoppbesn"])
    return moves.groupBy(*JOURNEY, utc_date(at).alias("day")).agg(
        F.min(at).alias("first"),
        F.max(F.struct(at.alias("at"), F.col("codsttoppbesn").alias("status"))).alias("last"),
        F.min(F.when(F.col("codsttoppbesn") == JOURNEY_CLOSED, at)).alias("closed"),
    )


def stalled_journeys(moved: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Pauses of more than ``days`` x 24 hours that were over by the end of ``as_of``.

    ``moved`` has entries of :func:`journey_days`. A journey doesn't stall
    once it is closed. ``resumed`` is the next move, NULL if there is none yet.
    """
    if days < 1:
        raise ValueError("a pause lasts at least one day")
    known = moved.where(F.col("day") <= F.lit(as_of)).groupBy(*JOURNEY, "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("closed").alias("closed")
    )
    in_order = Window.partitionBy(*JOURNEY).orderBy("day")
    time_up = F.col("last.at") + F.make_dt_interval(F.lit(days))
    pauses = known.select(
        *JOURNEY, F.col("last.at").alias("stalled_since"), F.col("last.status").alias("codsttoppbesn"),
        F.lead("first").over(in_order).alias("resumed"), F.min("closed").over(in_order).alias("closed"), time_up.alias("time_up"),
    )
    over = F.col("time_up") < utc_midnight(as_of + dt.timedelta(days=1))
    return pauses.where(over & F.col("closed").isNull() & (F.col("resumed").isNull() | (F.col("resumed") > F.col("time_up")))).drop(
        "closed", "time_up"
    ).select(*JOURNEY, "stalled_since", "codsttoppbesn", "resumed")


def start_stalls_stream(
    spark: SparkSession, folder: str, settings: TableSettings | None = None, available_now: bool = True
) -> StreamingQuery:
    """Follow the files of status changes in ``folder``."""
    steps = spark.readStream.schema(SCHEMAS["enrolment_steps"]).parquet(folder)
    return start_updates(journey_days(steps), settings or TableSettings(), TABLE, available_now)


def stalls_result(spark: SparkSession, settings: TableSettings | None = None, as_of=None, days: int = 30) -> DataFrame:
    """Stalled journeys at the end of ``as_of`` (default: today), from all that has arrived."""
    return stalled_journeys(read_updates(spark, settings or TableSettings(), TABLE, DAYS), resolve_as_of(as_of), days)


STALLED_JOURNEYS_SQL = """
WITH moves AS (
  SELECT ideoppbesn, refsrcper, noctrclt, hrdtsttoppbesn AS moved, MAX(codsttoppbesn) AS codsttoppbesn,
         BOOL_OR(codsttoppbesn = 'OPB-STT-FER') AS closes
  FROM enrolment_steps
  WHERE typenr = 'PARC' AND NOT avenant AND ideoppbesn IS NOT NULL AND refsrcper IS NOT NULL
    AND hrdtsttoppbesn IS NOT NULL AND CAST(timezone('UTC', hrdtsttoppbesn) AS DATE) <= DATE '{as_of}'
  GROUP BY 1, 2, 3, 4
), ordered AS (
  SELECT *, LEAD(moved) OVER journey AS resumed, COALESCE(BOOL_OR(closes) OVER journey, FALSE) AS closed
  FROM moves WINDOW journey AS (PARTITION BY ideoppbesn, refsrcper, noctrclt ORDER BY moved)
)
SELECT ideoppbesn, refsrcper, noctrclt, moved AS stalled_since, codsttoppbesn, resumed
FROM ordered
WHERE NOT closed AND (resumed IS NULL OR resumed > moved + INTERVAL 720 HOURS)
  AND CAST(timezone('UTC', moved + INTERVAL 720 HOURS) AS DATE) <= DATE '{as_of}'
"""
