"""Series per state and municipality, through the unit register.

Daily unit rows are matched to the register by unit code (rows that match no
unit are left out) and then rolled up with the same operators as unit series,
with ``uf`` as the series key. Rollups combine map-side, so a state holding a
large share of the units costs one partial row per task and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.functions.dates import period_key
from dailyseries.operators.ordering import top_n_per_group
from dailyseries.operators.rollups import DAILY_MEASURES, rollup_types, rollup_with_breakdown
from dailyseries.operators.study import correlate_by


def unit_register(units: DataFrame) -> DataFrame:
    """One register row per unit code: a code registered twice resolves to its lowest unit_id.

    Only unit_id is a key of the register, so matching feed rows by code must
    not multiply them when a code repeats.
    """
    best = F.min_by(F.struct("state_id", "unit_name", "municipality"), "unit_id").alias("_u")
    return units.groupBy("unit_code").agg(best).select(
        "unit_code", "_u.state_id", "_u.unit_name", "_u.municipality")


def unit_states(units: DataFrame, states: DataFrame) -> DataFrame:
    """unit_code with its state's id and code, and the unit's name and municipality."""
    return unit_register(units).join(states.select("state_id", "uf"), ["state_id"])


def with_state(df: DataFrame, units: DataFrame, states: DataFrame, columns=("uf",)) -> DataFrame:
    """Rows matched to their unit's state by exact unit code; unmatched rows are left out."""
    register = unit_states(units, states).select("unit_code", *columns)
    return df.join(register, ["unit_code"])


def _state_days(rolled: DataFrame) -> DataFrame:
    return rolled.select("uf", F.col("_period").alias("day"), "new_cases", "new_deaths", "total_doses", "breakdown", "units")


def daily_by_state(daily: DataFrame, units: DataFrame, states: DataFrame) -> DataFrame:
    """One row per state and day: summed measures, dose list re-summed by type, and reporting units."""
    return _state_days(rollup_with_breakdown(with_state(daily, units, states), ["uf"], F.col("day"), row_count="units"))


def daily_types_by_state(type_days: DataFrame, units: DataFrame, states: DataFrame) -> DataFrame:
    """``daily_by_state`` from flat rows by dose type."""
    return _state_days(rollup_types(with_state(type_days, units, states), ["uf"], F.col("day"), row_count="units"))


def monthly_by_state(state_daily: DataFrame) -> DataFrame:
    """One row per state and month from the state's daily rows, dose list re-summed by type."""
    out = rollup_with_breakdown(state_daily, ["uf"], period_key("day", "month"))
    return out.select("uf", F.col("_period").alias("month"), "new_cases", "new_deaths", "total_doses", "breakdown")


def monthly_types_by_state(type_days: DataFrame, units: DataFrame, states: DataFrame) -> DataFrame:
    """``monthly_by_state`` from flat rows by dose type.

    Each unit's month is summed before it is matched to a state, so the join deals out no daily rows.
    """
    measures = ("new_cases", "new_deaths", "doses")
    unit_months = type_days.groupBy("unit_code", "month", "dose_type").agg(*[F.sum(m).alias(m) for m in measures])
    out = rollup_types(with_state(unit_months, units, states), ["uf"], F.col("month"))
    return out.select("uf", F.col("_period").alias("month"), "new_cases", "new_deaths", "total_doses", "breakdown")


def municipality_monthly_totals(daily: DataFrame, units: DataFrame) -> DataFrame:
    """Monthly sums per (state_id, municipality), with the number of distinct units contributing."""
    rows = daily.join(unit_register(units).select("unit_code", "state_id", "municipality"), ["unit_code"])
    keys = ["state_id", "municipality", period_key("day", "month").alias("month")]
    per_unit = rows.groupBy(*keys, "unit_code").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.sum("total_doses").alias("total_doses"))
    return per_unit.groupBy("state_id", "municipality", "month").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.sum("total_doses").alias("total_doses"), F.count(F.lit(1)).alias("units"))


def top_units_by_doses(daily: DataFrame, units: DataFrame, states: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` units with the most doses in each state, ranked 1..n (ties by unit code)."""
    per_unit = daily.groupBy("unit_code").agg(F.sum("total_doses").alias("total_doses"))
    rows = with_state(per_unit, units, states, ("uf", "unit_name"))
    ranked = top_n_per_group(rows, ["uf"], [F.col("total_doses").desc(), F.col("unit_code").asc()], n,
                             salt_on="unit_code")
    return ranked.select("uf", "rank", "unit_code", "unit_name", "total_doses")


def dose_type_first_seen(doses: DataFrame, units: DataFrame, states: DataFrame) -> DataFrame:
    """Per state and dose label: first and last day given, and in how many units."""
    keyed = doses.where(F.col("unit_code").isNotNull() & F.col("dose_type").isNotNull())
    # min and max skip undated rows; a unit with only undated rows of a type is dropped after the
    # aggregation, where the test cannot be pushed below the day parsing.
    per_unit = (keyed.groupBy("unit_code", "dose_type")
                .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
                .where(F.col("first_day").isNotNull()))
    rows = with_state(per_unit, units, states)
    return rows.groupBy("uf", "dose_type").agg(F.min("first_day").alias("first_day"),
                                               F.max("last_day").alias("last_day"),
                                               F.count(F.lit(1)).alias("units"))


def approx_units_reporting(doses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct units reporting doses per state (the feed's own field) and month.

    HyperLogLog++ sketches merge map-side, so the cost does not depend on how
    many units a state has.
    """
    valid = doses.where(F.col("uf").isNotNull() & F.col("day").isNotNull() & F.col("unit_code").isNotNull())
    return (valid.groupBy("uf", period_key("day", "month").alias("month"))
            .agg(F.approx_count_distinct("unit_code", rsd).cast("double").alias("units_estimate")))


def approx_daily_dose_quantiles(daily: DataFrame, units: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per state and month: unit-day rows and approximate median and 90th percentile of their doses.

    The sketch's rank error is at most n / ``accuracy``: 1000 keeps it a tenth
    of a 1% rank tolerance while each group's sketch stays a few thousand
    entries, merged map-side.
    """
    rows = daily.join(unit_register(units).select("unit_code", "state_id"), ["unit_code"])
    q = F.percentile_approx("total_doses", [0.5, 0.9], accuracy)
    out = rows.groupBy("state_id", period_key("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("state_id", "month", "n", F.col("_q")[0].alias("median_doses"),
                      F.col("_q")[1].alias("p90_doses"))


def state_inhabitants(population: DataFrame, states: DataFrame) -> DataFrame:
    """Inhabitants per state code."""
    return population.join(states, ["state_id"]).groupBy("uf").agg(F.sum("inhabitants").alias("inhabitants"))


def share_of_inhabitants(value: Column | str) -> Column:
    """``value`` for each inhabitant; NULL when their number is missing or not positive."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.col("inhabitants") > 0, value.cast("double") / F.col("inhabitants"))


def incidence(state_daily: DataFrame, inhabitants: DataFrame, days: int = 7, per: int = 100_000) -> DataFrame:
    """Sums of the ``days`` calendar days up to each day, for every ``per`` inhabitants.

    Days without a row add nothing. A window holds one state's calendar.
    """
    recent = Window.partitionBy("uf").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    sums = state_daily.select("uf", "day", *[F.sum(m).over(recent).alias(m) for m in DAILY_MEASURES])
    names = {"new_cases": "cases_per_100k", "new_deaths": "deaths_per_100k", "total_doses": "doses_per_100k"}
    return sums.join(inhabitants, ["uf"], "left").select(
        "uf", "day", *[share_of_inhabitants(F.col(m) * per).alias(name) for m, name in names.items()])


LAGGED_PAIRS = (("new_cases", "new_deaths"), ("total_doses", "new_cases"), ("total_doses", "new_deaths"))


def lagged_correlations(state_daily: DataFrame, start: str, lags: int = 60,
                        pairs: Sequence[tuple[str, str]] = LAGGED_PAIRS) -> DataFrame:
    """Pearson's r of x on a day with y ``lag`` days later, for each state and lag from 0 to ``lags``.

    Only days with a row on both ends count; doses count from the month ``start`` on.
    """
    doses = F.when(period_key("day", "month") >= start, F.col("total_doses")).alias("total_doses")
    earlier = state_daily.select("uf", "day", "new_cases", doses, F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("lag"))
    later = state_daily.select("uf", "day", *[F.col(m).alias(f"later_{m}") for m in ("new_cases", "new_deaths")])
    both = earlier.withColumn("day", F.date_add("day", F.col("lag"))).join(later, ["uf", "day"], "left")
    found = correlate_by(both, ["uf", "lag"], [(x, f"later_{y}") for x, y in pairs])
    # Rounding can carry a perfect correlation past 1.
    r = F.when(F.col("r").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r")))
    return found.select("uf", "x", F.replace("y", F.lit("later_"), F.lit("")).alias("y"), "lag", "n", r.alias("r"))


def vaccination_coverage(current_doses: DataFrame, units: DataFrame, states: DataFrame, inhabitants: DataFrame) -> DataFrame:
    """Courses started, completed and boosted in each state up to each month, and as shares of its inhabitants."""
    label = F.replace(F.upper(F.regexp_replace("dose_type", r"^\s+|\s+$", "")), F.lit("°"), F.lit("º"))
    meanings = {"started": ("1º DOSE", "ÚNICA"), "completed": ("2º DOSE", "ÚNICA"), "boosted": ("1º DOSE ADICIONAL",)}
    monthly = (with_state(current_doses, units, states).withColumn("label", label)
               .groupBy("uf", period_key("day", "month").alias("month"))
               .agg(*[F.sum(F.when(F.col("label").isin(*labels), F.col("doses")).otherwise(0)).alias(m) for m, labels in meanings.items()]))
    so_far = Window.partitionBy("uf").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly.select("uf", "month", *[F.sum(m).over(so_far).alias(m) for m in meanings])
    return totals.join(inhabitants, ["uf"], "left").select(
        "uf", "month", *meanings, *[share_of_inhabitants(m).alias(f"{m}_share") for m in meanings])
