"""Cost analytics over the fiscal-year cost fact."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.numeric import ratio_sql
from farebox.plans.master import state_key

MONEY_TOTAL = T.DecimalType(24, 2)


def money_totals() -> list[Column]:
    return [F.sum("fares_fy").cast(MONEY_TOTAL).alias("fares_total"),
            F.sum("ops_exps_fy").cast(MONEY_TOTAL).alias("ops_total")]


def recovery() -> Column:
    return F.expr(ratio_sql("fares_total", "ops_total")).alias("recovery")


def exact_quantiles(df: DataFrame, group: str, value: str,
                    quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Nearest-rank quantiles per group: the value at position ``ceil(q*n)``
    of the ascending non-null values, plus n, min and max.

    Exact and distributed: values are counted per ``(group, value)`` (with a
    partial aggregate, so repeated values collapse before the shuffle), then a
    running count over each group's distinct values finds the ranks. Memory
    per group is bounded by its distinct values, not its rows."""
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(group).orderBy(value)
    running = (counts.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
               .withColumn("_from", F.col("_upto") - F.col("_c") + 1))
    aggs = [F.first("_n").alias("n"), F.min(value).alias("min")]
    for qv in quantiles:
        rank = F.ceil(F.lit(qv) * F.col("_n"))
        name = f"p{int(round(qv * 100))}"
        aggs.append(F.min(F.when((F.col("_from") <= rank) & (rank <= F.col("_upto")), F.col(value))).alias(name))
    aggs.append(F.max(value).alias("max"))
    return running.groupBy(group).agg(*aggs)


def exact_cost_per_trip_quantiles(costs_with_mode: DataFrame) -> DataFrame:
    """Exact quartiles and extremes of average cost per trip per mode group."""
    out = exact_quantiles(costs_with_mode, "mode_id", "avg_cost_per_trip_fy")
    return out.select("mode_id", F.col("n").cast("bigint").alias("n"), "min", "p25", "p50", "p75", "max")


def approx_cost_per_trip_quantiles(costs_with_mode: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per mode group with ``percentile_approx`` (a
    mergeable quantile summary; each result is a data value whose rank is
    within ``n / accuracy`` of the exact rank)."""
    v = F.col("avg_cost_per_trip_fy")
    agg = costs_with_mode.filter(v.isNotNull()).groupBy("mode_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_p"))
    return agg.select("mode_id", F.col("n").cast("bigint").alias("n"),
                      *[F.col("_p")[i].cast(T.DecimalType(10, 2)).alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def agency_cost_summary(costs: DataFrame) -> DataFrame:
    """Totals of fares, operating expenses and passenger miles per agency,
    with its overall cost recovery."""
    agg = costs.groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("cost_rows"), *money_totals(),
        F.sum("rider_miles_fy").cast("bigint").alias("miles_total"))
    return agg.select("agency_id", "cost_rows", "fares_total", "ops_total", "miles_total", recovery())


def cost_recovery_by_org_type(costs: DataFrame, agencies: DataFrame, types: DataFrame) -> DataFrame:
    """Cost recovery per organization type (null for agencies with none)."""
    labelled = (agencies.select("agency_id", "org_type_id")
                .join(F.broadcast(types), "org_type_id", "left").select("agency_id", "org_type"))
    rows = costs.join(labelled, "agency_id")
    agg = rows.groupBy("org_type").agg(F.countDistinct("agency_id").alias("agencies"), *money_totals())
    return agg.select("org_type", "agencies", "fares_total", "ops_total", recovery())


def cost_recovery_by_mode(costs_with_mode: DataFrame) -> DataFrame:
    """Cost recovery per mode group and type of service."""
    agg = costs_with_mode.groupBy("mode_id", "tos").agg(F.count(F.lit(1)).alias("cost_rows"), *money_totals())
    return agg.select("mode_id", "tos", "cost_rows", "fares_total", "ops_total", recovery())


def agency_states(agencies: DataFrame) -> DataFrame:
    """``(agency_id, state)`` with the state trimmed and upper-cased."""
    return agencies.select("agency_id", state_key(F.col("state")).alias("state"))


def cost_per_trip_rank_in_state(costs: DataFrame, agencies: DataFrame) -> DataFrame:
    """Agencies ranked within their state by mean cost per trip, cheapest
    first; equal means share a rank."""
    means = (costs.filter(F.col("avg_cost_per_trip_fy").isNotNull()).groupBy("agency_id")
             .agg((F.sum("avg_cost_per_trip_fy").cast("double") / F.count("avg_cost_per_trip_fy")).alias("avg_cost")))
    rows = means.join(agency_states(agencies), "agency_id")
    w = Window.partitionBy("state").orderBy("avg_cost")
    return rows.select(
        "agency_id", "state", "avg_cost",
        F.rank().over(w).cast("int").alias("cost_rank"),
        F.count(F.lit(1)).over(Window.partitionBy("state")).cast("bigint").alias("state_agencies"))


def service_cost_benchmark(filings: DataFrame) -> DataFrame:
    """What each filed service should cost for its trips and miles, and how far it is off.

    The logarithm of the expenses is fitted by least squares with one slope each for trips and
    miles and a level for every pair of mode and service type. Within each pair the slopes
    only depend on variances and covariances, so one small aggregate per pair replaces any
    pass over single filings. Filings without trips, miles or expenses take no part."""
    complete = " and ".join(f"{c} > 0" for c in ("trips", "vehicle_miles", "operating_expenses"))
    logs = filings.select("filing_id", "mode", "tos", "operating_expenses", *[
        F.expr(f"if({complete}, ln({c}), null)").alias(name) for name, c in (("t", "trips"), ("m", "vehicle_miles"), ("y", "operating_expenses"))])
    pairs = (("t", "t"), ("t", "m"), ("m", "m"), ("t", "y"), ("m", "y"))
    levels = logs.filter("y is not null").groupBy("mode", "tos").agg(
        *[F.avg(c).alias(f"avg_{c}") for c in "tmy"], *[(F.covar_pop(a, b) * F.count("y")).alias(a + b) for a, b in pairs])
    tt, tm, mm, ty, my = levels.agg(*[F.coalesce(F.sum(a + b), F.lit(0.0)) for a, b in pairs]).first()
    slope_t, slope_m = np.linalg.lstsq(np.array([[tt, tm], [tm, mm]]), np.array([ty, my]), rcond=None)[0].tolist()
    means = levels.select(F.struct("mode", "tos").alias("kind"), "avg_t", "avg_m", "avg_y")
    fitted = logs.withColumn("kind", F.struct("mode", "tos")).join(means, "kind", "left")
    expected = F.exp(F.col("avg_y") + slope_t * (F.col("t") - F.col("avg_t")) + slope_m * (F.col("m") - F.col("avg_m")))
    return fitted.withColumn("expected_expenses", expected).select(
        "filing_id", "mode", "tos", "operating_expenses", "expected_expenses",
        (F.col("operating_expenses") / F.col("expected_expenses")).alias("ratio"))
