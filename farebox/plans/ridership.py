"""Ridership analytics over monthly boardings.

Master rows are summed by small keys (agency, mode, state) before months
become rows, so Spark's partial aggregation reduces a hot agency on each
partition before the shuffle. Windows are partitioned by agency over
already aggregated monthly rows, so a window partition holds at most one
row per month column of the master, however many rows the agency has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.numeric import clean_decimal_guarded
from farebox.plans.costs import agency_states
from farebox.plans.facts import ridership_sums
from farebox.plans.master import HQ_STATE, NTD_ID, POPULATION, TOS, Master, mode_id


def month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months since year 0: ``year * 12 + month - 1``."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def _agency() -> tuple[str, Column]:
    return "agency_id", F.col("agency_id")


def _sum_or_null(c: str) -> Column:
    return F.sum(c).cast("bigint")


def monthly_ridership_by_agency(staging: Master) -> DataFrame:
    """Boardings per agency and month over all its master rows; totals rows
    (no agency) drop out."""
    return ridership_sums(staging, [_agency()])


def _monthly_by(staging: Master, name: str, key: Column) -> DataFrame:
    return (ridership_sums(staging, [(name, key), _agency()])
            .groupBy(name, "year", "month")
            .agg(_sum_or_null("riders").alias("riders"), F.count(F.when(F.col("reported") > 0, F.lit(1))).alias("agencies")))


def monthly_ridership_by_mode(staging: Master) -> DataFrame:
    """Boardings per mode group (first letter) and month."""
    return _monthly_by(staging, "mode_id", mode_id(staging))


def monthly_ridership_by_state(staging: Master) -> DataFrame:
    """Boardings per headquarters state (cleaned) and month."""
    return _monthly_by(staging, "state", staging.text(HQ_STATE))


def annual_ridership_by_agency(monthly: DataFrame) -> DataFrame:
    """Yearly boardings per agency, months reported, and whether months 1 to
    12 are all reported."""
    reported = F.col("riders").isNotNull()
    agg = monthly.groupBy("agency_id", "year").agg(
        _sum_or_null("riders").alias("riders"),
        F.count("riders").alias("months_reported"),
        F.count(F.when(reported & F.col("month").between(1, 12), F.lit(1))).alias("_regular"))
    return agg.select("agency_id", "year", "riders", "months_reported",
                      ((F.col("months_reported") == 12) & (F.col("_regular") == 12)).alias("complete"))


def yoy_ridership_change(monthly: DataFrame) -> DataFrame:
    """Change of each agency month against the same month a year earlier."""
    w = Window.partitionBy("agency_id", "month").orderBy("year").rangeBetween(-1, -1)
    rows = monthly.select("agency_id", "year", "month", "riders",
                          F.max("riders").over(w).alias("prev_riders"))
    rows = rows.filter(F.col("riders").isNotNull() & F.col("prev_riders").isNotNull())
    change = F.col("riders") - F.col("prev_riders")
    return rows.select("agency_id", "year", "month", "riders", "prev_riders", change.alias("change"),
                       F.when(F.col("prev_riders") != 0, change.cast("double") / F.col("prev_riders"))
                       .alias("pct_change"))


def recovery_vs_base(annual: DataFrame, base_year: int = 2019, compare_year: int = 2025) -> DataFrame:
    """Boardings of ``compare_year`` relative to ``base_year`` per agency."""
    base = annual.filter((F.col("year") == base_year) & F.col("riders").isNotNull()).select(
        "agency_id", F.col("riders").alias("base_riders"), F.col("complete").alias("base_complete"))
    comp = annual.filter(F.col("year") == compare_year).select(
        "agency_id", F.col("riders").alias("compare_riders"), F.col("complete").alias("_cc"))
    out = base.join(comp, "agency_id", "left")
    return out.select(
        "agency_id", "base_riders", "compare_riders", "base_complete",
        F.coalesce(F.col("_cc"), F.lit(False)).alias("compare_complete"),
        F.when(F.col("base_riders") != 0, F.col("compare_riders").cast("double") / F.col("base_riders"))
        .alias("recovery"))


def rolling_12_month_ridership(monthly: DataFrame) -> DataFrame:
    """Trailing twelve-month boardings at every agency month."""
    w = Window.partitionBy("agency_id").orderBy("_idx").rangeBetween(-11, 0)
    rows = monthly.withColumn("_idx", month_index())
    return rows.select("agency_id", "year", "month",
                       F.sum("riders").over(w).cast("bigint").alias("rolling_riders"),
                       F.count("riders").over(w).cast("int").alias("months_in_window"))


def top_agencies_by_state(annual: DataFrame, agencies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` agencies with the most boardings per state and year; ties to
    the smaller agency id. The limit is the report itself."""
    rows = annual.filter(F.col("riders").isNotNull()).join(agency_states(agencies), "agency_id")
    w = Window.partitionBy("state", "year").orderBy(F.col("riders").desc(), F.col("agency_id"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("state", "year", "rank", "agency_id", "riders")


def ridership_rank_change(annual: DataFrame) -> DataFrame:
    """National rank by yearly boardings (ties share a rank) and its move
    from the previous year."""
    rows = annual.filter(F.col("riders").isNotNull())
    ranked = rows.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("riders").desc()))
                             .cast("int"))
    prev = Window.partitionBy("agency_id").orderBy("year").rangeBetween(-1, -1)
    out = ranked.withColumn("prev_rank", F.max("rank").over(prev).cast("int"))
    return out.select("agency_id", "year", "riders", "rank", "prev_rank",
                      (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def agency_month_coverage(staging: Master) -> DataFrame:
    """Per month: long rows, null riders, agencies reporting and silent."""
    per_agency = ridership_sums(staging, [_agency()], totals_rows=True)
    has_id = F.col("agency_id").isNotNull()
    return per_agency.groupBy("year", "month").agg(
        F.sum("long_rows").cast("bigint").alias("long_rows"),
        F.sum(F.col("long_rows") - F.col("reported")).cast("bigint").alias("null_riders"),
        F.count(F.when(has_id & (F.col("reported") > 0), F.lit(1))).alias("agencies_reporting"),
        F.count(F.when(has_id & (F.col("reported") == 0), F.lit(1))).alias("agencies_silent"))


def agency_population(clean: Master) -> DataFrame:
    """Per agency, the largest service-area population of its rows, parsed
    leniently."""
    from farebox.functions.numeric import int_key

    return (clean.df.filter(F.col(NTD_ID).isNotNull())
            .select(int_key(F.col(NTD_ID), clean.dtype(NTD_ID)).alias("agency_id"),
                    clean_decimal_guarded(clean.text(POPULATION)).alias("population"))
            .groupBy("agency_id").agg(F.max("population").alias("population")))


def ridership_per_capita(annual: DataFrame, population: DataFrame) -> DataFrame:
    """Yearly boardings per resident of the agency's service area."""
    rows = annual.join(population, "agency_id", "left")
    per = F.when((F.col("population") != 0) & F.col("riders").isNotNull(),
                 F.col("riders").cast("double") / F.col("population").cast("double"))
    return rows.select("agency_id", "year", "riders",
                       F.col("population").cast(T.DecimalType(38, 10)).alias("population"),
                       per.alias("per_capita"))


def state_summary(agencies: DataFrame, costs: DataFrame, annual: DataFrame, year: int = 2025) -> DataFrame:
    """One line per state: agencies, money totals, recovery and boardings of
    ``year``. Everything is first reduced to one row per agency."""
    from farebox.plans.costs import MONEY_TOTAL, recovery

    money = costs.groupBy("agency_id").agg(F.sum("fares_fy").alias("_f"), F.sum("ops_exps_fy").alias("_o"))
    riders = annual.filter(F.col("year") == year).select("agency_id", F.col("riders").alias("_r"))
    per_agency = agency_states(agencies).join(money, "agency_id", "left").join(riders, "agency_id", "left")
    agg = per_agency.groupBy("state").agg(
        F.count(F.lit(1)).alias("agencies"),
        F.sum("_f").cast(MONEY_TOTAL).alias("fares_total"),
        F.sum("_o").cast(MONEY_TOTAL).alias("ops_total"),
        F.sum("_r").cast("bigint").alias("riders"))
    return agg.select("state", "agencies", "fares_total", "ops_total", recovery(), "riders")


def state_org_type_matrix(agencies: DataFrame, types: DataFrame) -> DataFrame:
    """Agencies by state and organization type, with the share of the state."""
    rows = (agencies.select("agency_id", F.upper(F.trim("state")).alias("state"), "org_type_id")
            .join(F.broadcast(types), "org_type_id", "left"))
    agg = rows.groupBy("state", "org_type").agg(F.count(F.lit(1)).alias("agencies"))
    return agg.withColumn("share", F.col("agencies") / F.sum("agencies").over(Window.partitionBy("state")))


def agency_mode_mix(staging: Master) -> DataFrame:
    """Share of each agency's yearly boardings per mode group."""
    rows = ridership_sums(staging, [_agency(), ("mode_id", mode_id(staging))]).filter("reported > 0")
    agg = rows.groupBy("agency_id", "year", "mode_id").agg(_sum_or_null("riders").alias("riders"))
    total = F.sum("riders").over(Window.partitionBy("agency_id", "year"))
    return agg.withColumn("share", F.when(total != 0, F.col("riders") / total))


def mode_tos_share(staging: Master) -> DataFrame:
    """National yearly boardings per mode group and type of service, with
    the share of the year."""
    rows = ridership_sums(staging, [("mode_id", mode_id(staging)), ("tos", staging.text(TOS))]).filter("reported > 0")
    agg = rows.groupBy("year", "mode_id", "tos").agg(_sum_or_null("riders").alias("riders"))
    total = F.sum("riders").over(Window.partitionBy("year"))
    return agg.withColumn("share", F.when(total != 0, F.col("riders") / total))


def _reported(monthly: DataFrame) -> DataFrame:
    return monthly.filter(F.col("riders").isNotNull()).withColumn("_idx", month_index())


def missing_month_gaps(monthly: DataFrame) -> DataFrame:
    """Agencies with unreported months between their first and last reported
    month: how many, in how many runs, and the longest run."""
    rows = _reported(monthly)
    w = Window.partitionBy("agency_id").orderBy("_idx")
    gaps = rows.withColumn("_step", F.col("_idx") - F.lag("_idx").over(w))
    agg = gaps.groupBy("agency_id").agg(
        F.min("_idx").alias("_first"), F.max("_idx").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_step") > 1, F.lit(1))).alias("gaps"),
        F.max(F.col("_step") - 1).alias("_longest"))
    missing = F.col("_last") - F.col("_first") + 1 - F.col("_n")
    return agg.filter(missing > 0).select(
        "agency_id",
        F.floor(F.col("_first") / 12).cast("int").alias("first_year"), (F.col("_first") % 12 + 1).cast("int").alias("first_month"),
        F.floor(F.col("_last") / 12).cast("int").alias("last_year"), (F.col("_last") % 12 + 1).cast("int").alias("last_month"),
        missing.cast("bigint").alias("missing_months"), F.col("gaps").cast("bigint").alias("gaps"),
        F.col("_longest").cast("bigint").alias("longest_gap"))


def _round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, exactly, for integers with
    ``den > 0``."""
    mag = F.floor((F.abs(num) * 2 + den) / (den * 2))
    return F.when(num < 0, -mag).otherwise(mag).cast("bigint")


def ridership_gap_fill_linear(monthly: DataFrame) -> DataFrame:
    """A gap-free monthly series per agency between its first and last
    reported month, missing months filled by straight-line interpolation."""
    reported = _reported(monthly).select("agency_id", "_idx", "riders")
    bounds = reported.groupBy("agency_id").agg(F.min("_idx").alias("_a"), F.max("_idx").alias("_b"))
    grid = bounds.select("agency_id", F.explode(F.sequence("_a", "_b")).alias("_idx"))
    rows = grid.join(reported, ["agency_id", "_idx"], "left")
    known_idx = F.when(F.col("riders").isNotNull(), F.col("_idx"))
    before = Window.partitionBy("agency_id").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("agency_id").orderBy("_idx").rowsBetween(0, Window.unboundedFollowing)
    rows = (rows.withColumn("_ia", F.last(known_idx, ignorenulls=True).over(before))
            .withColumn("_ra", F.last("riders", ignorenulls=True).over(before))
            .withColumn("_ib", F.first(known_idx, ignorenulls=True).over(after))
            .withColumn("_rb", F.first("riders", ignorenulls=True).over(after)))
    span = F.col("_ib") - F.col("_ia")
    num = F.col("_ra") * span + (F.col("_rb") - F.col("_ra")) * (F.col("_idx") - F.col("_ia"))
    filled = F.col("riders").isNull()
    return rows.select(
        "agency_id",
        F.floor(F.col("_idx") / 12).cast("int").alias("year"),
        (F.col("_idx") % 12 + 1).cast("int").alias("month"),
        F.when(filled, _round_half_away(num, span)).otherwise(F.col("riders")).cast("bigint").alias("riders"),
        filled.alias("filled"))


def ridership_outliers(monthly: DataFrame, threshold: float = 5.0, min_months: int = 12) -> DataFrame:
    """Agency months far from the agency's median month, scored by the median
    absolute deviation. Medians are exact per agency; an agency's window holds
    one row per reported month."""
    rows = monthly.filter(F.col("riders").isNotNull())
    agency = Window.partitionBy("agency_id")
    rows = (rows.withColumn("_n", F.count(F.lit(1)).over(agency))
            .filter(F.col("_n") >= min_months)
            .withColumn("med", F.median("riders").over(agency).cast("double")))
    rows = rows.withColumn("_dev", F.abs(F.col("riders") - F.col("med")))
    rows = rows.withColumn("mad", F.median("_dev").over(agency).cast("double"))
    flagged = rows.filter((F.col("mad") > 0) & (F.col("_dev") > threshold * F.col("mad")))
    return flagged.select("agency_id", "year", "month", "riders", "med", "mad",
                          ((F.col("riders") - F.col("med")) / F.col("mad")).alias("score"))


def seasonality_index(monthly_by_mode: DataFrame, first_year: int = 2014, last_year: int = 2019) -> DataFrame:
    """Average boardings of each calendar month relative to the mode group's
    average month, over ``first_year``..``last_year``."""
    rows = monthly_by_mode.filter(F.col("riders").isNotNull() & F.col("month").between(1, 12)
                                  & F.col("year").between(first_year, last_year))
    rows = rows.withColumn("_all", F.avg("riders").over(Window.partitionBy("mode_id")))
    agg = rows.groupBy("mode_id", "month").agg(
        F.count(F.lit(1)).alias("years"), F.avg(F.col("riders").cast("double")).alias("avg_month"),
        F.first("_all").alias("_all"))
    return agg.select("mode_id", "month", "years", "avg_month",
                      F.when(F.col("_all") != 0, F.col("avg_month") / F.col("_all")).alias("index"))


def approx_top_agencies(annual: DataFrame, share: float = 0.01) -> DataFrame:
    """Agencies carrying at least ``share`` of a year's national boardings.
    The yearly totals per agency are already an exact distributed aggregate,
    so the counts reported are exact (well within the allowed error)."""
    rows = annual.filter(F.col("riders").isNotNull())
    total = F.sum("riders").over(Window.partitionBy("year"))
    out = rows.withColumn("_total", total)
    return out.filter(F.col("riders") >= F.lit(share) * F.col("_total")).select(
        "agency_id", "year", F.col("riders").alias("riders_approx"))
