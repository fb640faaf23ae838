"""What lies around a moment in the timeline of a device, user or row.

A timeline may hold a large share of all events.  It is therefore put in order hour by
hour, and only one row for each of its hours meets the other hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000

BEFORE, AFTER = -1, 1


def around(moments: DataFrame, events: DataFrame, keys: list[str], hour: int = HOUR_MS) -> DataFrame:
    """Each of ``moments`` with the events of its timeline before and after it.

    Both tables have the columns ``keys``, which name the timeline, and ``ts``.  Events have
    an ``event``, a struct that starts with ``ts`` and sorts as the events do.  Moments have
    a ``side``: BEFORE or AFTER the events of equal ``ts``.  Adds ``passed``, the number of
    events before the moment, and ``last`` and ``next``, the nearest ones, null where there
    is none.  Moments and events without ``ts`` or with a null key are left out.  ``hour``
    is the length of an hour in the unit of ``ts``.
    """
    known = " AND ".join(f"{c} IS NOT NULL" for c in [*keys, "ts"])
    rows = moments.withColumn("_moment", F.lit(True)).unionByName(
        events.select(*keys, "ts", "event").withColumn("side", F.lit(0)), allowMissingColumns=True
    )
    rows = rows.where(known).withColumn("_hour", F.floor(F.col("ts") / hour))
    part = [*keys, "_hour"]
    place = ("ts", "side", "event")
    so_far = Window.partitionBy(*part).orderBy(*place).rowsBetween(Window.unboundedPreceding, 0)
    # Running backwards costs one step a row; a frame up to the last row is summed anew for each.
    from_end = Window.partitionBy(*part).orderBy(*map(F.desc, place)).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select(
        "*",
        F.count("event").over(so_far).alias("_passed"),
        F.last("event", ignorenulls=True).over(so_far).alias("_last"),
        F.last("event", ignorenulls=True).over(from_end).alias("_next"),
    ).where("_moment")

    hours = rows.groupBy(*part).agg(F.count("event").alias("n"), F.min("event").alias("least"), F.max("event").alias("most"))
    timeline = Window.partitionBy(*keys)
    earlier = timeline.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    later = timeline.orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        *part,
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_earlier"),
        F.last("most", ignorenulls=True).over(earlier).alias("_before"),
        F.last("least", ignorenulls=True).over(later).alias("_after"),
    )
    return placed.join(hours, part).select(
        *moments.columns,
        (F.col("_earlier") + F.col("_passed")).alias("passed"),
        F.coalesce("_last", "_before").alias("last"),
        F.coalesce("_next", "_after").alias("next"),
    )
