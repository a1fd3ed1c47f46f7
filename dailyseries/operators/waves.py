"""Waves in daily series: when they turn, and how high their latest days will be once all reports are in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.operators import cleaning
from dailyseries.operators.regions import with_state
from dailyseries.operators.rollups import DAILY_MEASURES

CASE_MEASURES = ("new_cases", "new_deaths")


def trailing_sums(daily: DataFrame, days: int = 7, by: Sequence[str] = ("uf",), measures: Sequence[str] = DAILY_MEASURES) -> DataFrame:
    """For every calendar day from the ``days``-th of a series to its last, the sums of the ``days`` days ending with it.

    Days without a row add nothing but have a sum of their own. A window holds the calendar of one series.
    """
    spans = daily.groupBy(*by).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = spans.select(*by, "_first", F.explode(F.sequence("_first", "_last")).alias("day"))
    recent = Window.partitionBy(*by).orderBy("day").rowsBetween(1 - days, 0)
    return (calendar.join(daily, [*by, "day"], "left")
            .select(*by, "day", "_first", *[F.coalesce(F.sum(m).over(recent), F.lit(0).cast("bigint")).alias(m) for m in measures])
            .where(F.col("day") >= F.date_add("_first", days - 1)).drop("_first"))


def turning_points(daily: DataFrame, reach: int = 28, days: int = 7, by: Sequence[str] = ("uf",)) -> DataFrame:
    """The days on which the trailing sums of a series peaked or bottomed out, within ``reach`` days on either side.

    A peak is above all values before it and not below any after it, so the first day of a plateau is its peak; a
    trough is the reverse. Days nearer than ``reach`` to an end of the series are neither, and a constant series has none.
    """
    values = trailing_sums(daily, days, by).unpivot([*by, "day"], list(DAILY_MEASURES), "measure", "value")
    series = Window.partitionBy(*by, "measure").orderBy("day")
    before, after = series.rowsBetween(-reach, -1), series.rowsBetween(1, reach)
    value = F.col("value")
    seen = values.withColumns({
        "_whole": (F.count("value").over(before) == reach) & (F.count("value").over(after) == reach),
        "_peak": (value > F.max("value").over(before)) & (value >= F.max("value").over(after)),
        "_trough": (value < F.min("value").over(before)) & (value <= F.min("value").over(after))})
    turn = F.when(F.col("_peak"), "peak").when(F.col("_trough"), "trough")
    return seen.where(F.col("_whole") & turn.isNotNull()).select(*by, "measure", "day", turn.alias("turn"), "value")


def nowcast(files: DataFrame, cases: DataFrame, units: DataFrame, states: DataFrame, ages: int = 60) -> DataFrame:
    """The final cases and deaths to expect for each state's latest ``ages`` days, which late files have yet to complete.

    Every file adds its change to what a unit and day had before, at its delay: the days from that day to its publication.
    Over the older days of a state, the changes up to a delay give the share known by then. What is reported of a
    young day, divided by the share for its age, is the estimate. One pass over the feed serves all delays.
    """
    last = files.agg(F.max("published_on").alias("_last"))
    best = F.max(F.struct("received_at", "file_id", "total_cases", *CASE_MEASURES)).alias("_v")
    # Later delays make no difference between each other.
    delay = F.greatest(F.lit(0), F.least(F.lit(ages), F.datediff("published_on", "day"))).alias("delay")
    lines = cases.join(files.select("file_id", "received_at", "published_on"), ["file_id"]).select("*", delay)
    versions = cleaning.group_placed(lines, ["unit_code"], best, extra=["delay"])
    by_delay = Window.partitionBy("unit_code", "day").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    known = versions.select("unit_code", "day", "delay", F.max("_v").over(by_delay).alias("_v"))
    step = Window.partitionBy("unit_code", "day").orderBy("delay")
    changes = known.select("unit_code", "day", "delay", *[
        (F.col(f"_v.{m}") - F.coalesce(F.lag(f"_v.{m}").over(step), F.lit(0))).alias(m) for m in CASE_MEASURES])
    by_state = (with_state(changes, units, states).groupBy("uf", "day", "delay").agg(*[F.sum(m).alias(m) for m in CASE_MEASURES])
                .crossJoin(F.broadcast(last)).withColumn("age", F.datediff("_last", "day"))  # one row
                .unpivot(["uf", "day", "delay", "age"], list(CASE_MEASURES), "measure", "value"))
    shares = (by_state.where(F.col("age") >= ages).groupBy("uf", "measure", "delay").agg(F.sum("value").alias("value"))
              .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(ages - 1)))).groupBy("uf", "measure", "age")
              .agg(F.try_divide(F.coalesce(F.sum(F.when(F.col("delay") <= F.col("age"), F.col("value"))), F.lit(0)).cast("double"),
                                F.sum("value").cast("double")).alias("known_share")))
    young = by_state.where(F.col("age").between(0, ages - 1)).groupBy("uf", "day", "measure", "age").agg(F.sum("value").alias("reported"))
    return young.join(shares, ["uf", "measure", "age"], "left").select(
        "uf", "day", "measure", "reported", "known_share", F.try_divide(F.col("reported").cast("double"), "known_share").alias("estimate"))
