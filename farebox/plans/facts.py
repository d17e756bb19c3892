"""Fact products: the long monthly ridership fact and the fiscal-year cost
fact with its metrics view."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.numeric import clean_decimal, clean_integer, currency_sql, int_key, ratio_sql
from farebox.operators.schema import q
from farebox.sources.inference import sql_name
from farebox.plans.master import (
    COST_PER_TRIP,
    FARES,
    FARES_PER_TRIP,
    NTD_ID,
    OPEX,
    PASSENGER_MILES,
    TRIP_LENGTH,
    Master,
)

RIDERSHIP_COLUMNS = ("agency_id", "month", "year", "rider")

# cost fact measures: (output column, master column, kind, precision)
COST_MEASURES = (
    ("avg_trip_length_fy", TRIP_LENGTH, "decimal", 10),
    ("fares_fy", FARES, "decimal", 14),
    ("ops_exps_fy", OPEX, "decimal", 14),
    ("avg_cost_per_trip_fy", COST_PER_TRIP, "decimal", 10),
    ("avg_fares_per_trip_fy", FARES_PER_TRIP, "decimal", 10),
    ("rider_miles_fy", PASSENGER_MILES, "integer", None),
)


# what the metrics view adds to the cost fact: (column, SQL)
METRICS = (
    ("cost_recovery_ratio", ratio_sql("fares_fy", "ops_exps_fy")),
    ("fare_per_mile", ratio_sql("fares_fy", "rider_miles_fy")),
    ("cost_per_mile", ratio_sql("ops_exps_fy", "rider_miles_fy")),
    ("avg_net_cost_per_trip", "cast(avg_cost_per_trip_fy - avg_fares_per_trip_fy as decimal(11,2))"),
    *((f"{c}_fmt", currency_sql(c)) for c in ("fares_fy", "ops_exps_fy", "avg_cost_per_trip_fy", "avg_fares_per_trip_fy")),
)


def ridership_staging(clean: Master) -> Master:
    """The clean master with the integer ``agency_id`` appended (null on
    totals rows; a malformed id fails)."""
    agency_id = F.when(F.col(NTD_ID).isNotNull(), int_key(F.col(NTD_ID), clean.dtype(NTD_ID)))
    return clean.with_df(clean.df.withColumn("agency_id", agency_id.cast(T.IntegerType())))


_MONTH_NAME = re.compile(r"upt_([0-9]{4})_([0-9]{2})")


def rider_value(text: Column, on_error: str = "fail") -> Column:
    """A boardings cell: keep digits and minus signs, empty -> null, strict
    bigint (``1,468`` -> 1468, ``123.5`` -> 1235, ``—`` -> null)."""
    return clean_integer(text, allow_plus=False, what="rider", on_error=on_error)


def ridership_long(staging: Master, extra: Sequence[tuple[str, Column]] = (),
                   on_error: str = "fail", parse: bool = True) -> DataFrame:
    """One row per master row and month column: ``agency_id, month, year``,
    the rider value (or the raw ``rider_text`` when ``parse`` is false) and
    any ``extra`` per-row columns. Nothing is filtered or summed. Plans as
    one ``stack`` generator over the month columns, with no shuffle."""
    months = staging.month_columns
    carried = [("agency_id", F.col("agency_id")), *extra]
    keep = staging.df.select(*[c.alias(n) for n, c in carried], *[q(m) for m in months])
    names = [n for n, _ in carried]
    if not months:
        base = keep.selectExpr(*[sql_name(n) for n in names], "CAST(NULL AS INT) AS month",
                               "CAST(NULL AS INT) AS year", "CAST(NULL AS STRING) AS rider_text").limit(0)
    else:
        # one stack() row per month column: a Generate that streams the
        # month cells of each row without building per-column structs
        args = []
        for name in months:
            year, month = _MONTH_NAME.fullmatch(name).groups()
            args.append(f"{int(month)}, {int(year)}, {staging.text_sql(name)}")
        base = keep.selectExpr(*[sql_name(n) for n in names],
                               f"stack({len(months)}, {', '.join(args)}) AS (month, year, rider_text)")
    if not parse:
        return base
    return base.withColumn("rider", rider_value(F.col("rider_text"), on_error)).drop("rider_text")


def _years(staging: Master) -> dict[int, dict[int, Column]]:
    """The cells of the month columns as text, by year and month."""
    years: dict[int, dict[int, Column]] = {}
    for name in staging.month_columns:
        year, month = map(int, _MONTH_NAME.fullmatch(name).groups())
        years.setdefault(year, {})[month] = staging.text(name)
    return years


def ridership_years(staging: Master, keys: Sequence[tuple[str, Column]], on_error: str = "fail", parse: bool = True) -> DataFrame:
    """One row per master row and year: the ``keys``, ``year`` and a column ``_<month>`` for each
    month that any year has, with the rider value, or the cell's text when ``parse`` is false.

    Every year is read on its own. A scan of twelve month columns runs as compiled code, while
    the code for a row of all months would be too long for the JVM to compile."""
    years = _years(staging)
    months = sorted({m for cells in years.values() for m in cells})
    missing = F.lit(None).cast("bigint" if parse else "string")
    parts = [staging.df.select(*[c.alias(n) for n, c in keys], F.lit(year).alias("year"), *[
        ((rider_value(cells[m], on_error) if parse else cells[m]) if m in cells else missing).alias(f"_{m}") for m in months])
        for year, cells in years.items()]
    return reduce(DataFrame.unionAll, parts)


def _months_as_rows(staging: Master, yearly: DataFrame, names: Sequence[str], values: dict[str, str]) -> DataFrame:
    """A row for each month column from the rows of :func:`ridership_years`. ``values`` maps each
    new column to the prefix of its columns by month."""
    years = _years(staging)
    months = sorted({m for cells in years.values() for m in cells})
    cells = ", ".join(", ".join([str(m), *[f"{prefix}{m}" for prefix in values.values()]]) for m in months)
    out = yearly.selectExpr(*[sql_name(n) for n in names], f"stack({len(months)}, {cells}) AS (month, {', '.join(values)})")
    missing = [100 * y + m for y, c in years.items() for m in months if m not in c]
    return out.filter(~(F.col("year") * 100 + F.col("month")).isin(missing)) if missing else out


def ridership_sums(staging: Master, keys: Sequence[tuple[str, Column]], totals_rows: bool = False) -> DataFrame:
    """Boardings summed by ``keys`` for every month column: ``(keys, year, month, riders,
    long_rows, reported)``, the last two counting master rows and those with a value.

    The same as grouping :func:`ridership_long`, but rows are summed a year at a time before
    months become rows, so what is reshaped shrinks from master rows to groups. Rows without
    an agency are left out unless ``totals_rows`` is set."""
    rows = staging.df if totals_rows else staging.df.filter("agency_id IS NOT NULL")
    names = [sql_name(n) for n, _ in keys]
    years: dict[int, dict[int, str]] = {}
    for column in staging.month_columns:
        year, month = map(int, _MONTH_NAME.fullmatch(column).groups())
        years.setdefault(year, {})[month] = staging.text_sql(column)
    if not years:
        return rows.select(*[c.alias(n) for n, c in keys]).selectExpr(
            *names, "CAST(NULL AS INT) AS year", "CAST(NULL AS INT) AS month", "CAST(NULL AS BIGINT) AS riders",
            "0L AS long_rows", "0L AS reported").limit(0)
    months = sorted({m for cells in years.values() for m in cells})
    cells = ", ".join(f"{y}, array({', '.join(c.get(m, 'CAST(NULL AS STRING)') for m in months)})" for y, c in years.items())
    yearly = (rows.select(*[c.alias(n) for n, c in keys], *[q(m) for m in staging.month_columns])
              .selectExpr(*names, f"stack({len(years)}, {cells}) AS (year, _cells)")
              .select(*names, "year", F.transform("_cells", lambda cell: rider_value(cell)).alias("_values")))
    sums = yearly.groupBy(*names, "year").agg(
        F.count(F.lit(1)).alias("long_rows"),
        *[F.sum(F.col("_values")[i]).alias(f"_sum{m}") for i, m in enumerate(months)],
        *[F.count(F.col("_values")[i]).alias(f"_count{m}") for i, m in enumerate(months)])
    out = sums.selectExpr(*names, "year", "long_rows", f"stack({len(months)}, {', '.join(f'{m}, _sum{m}, _count{m}' for m in months)}) "
                          "AS (month, riders, reported)")
    missing = [100 * y + m for y, c in years.items() for m in months if m not in c]
    if missing:
        out = out.filter(~(F.col("year") * 100 + F.col("month")).isin(missing))
    return out.select(*names, "year", "month", "riders", "long_rows", "reported")


def ridership_unpivoted(staging: Master, on_error: str = "fail") -> DataFrame:
    """The long ridership fact ``(agency_id, month, year, rider)``."""
    if not staging.month_columns:
        return ridership_long(staging, on_error=on_error).select(*RIDERSHIP_COLUMNS)
    yearly = ridership_years(staging, [("agency_id", F.col("agency_id"))], on_error)
    return _months_as_rows(staging, yearly, ["agency_id", "year"], {"rider": "_"}).select(*RIDERSHIP_COLUMNS)


def ridership_clustered(staging: Master) -> DataFrame:
    """The rows of :func:`ridership_unpivoted`, each partition holding a narrow range of agencies
    and years and sorted by agency, year and month.

    Partitions are dealt while a year is still one row, a twelfth of what is sorted later, and
    cells are parsed after that. One number stands for the three keys, as Spark sorts
    a single number much faster than several columns."""
    if not staging.month_columns:
        return ridership_unpivoted(staging)
    texts = ridership_years(staging, [("agency_id", F.col("agency_id"))], parse=False)
    dealt = texts.repartitionByRange("agency_id", "year")
    long = _months_as_rows(staging, dealt, ["agency_id", "year"], {"rider_text": "_"})
    rows = long.select("agency_id", "month", "year", rider_value(F.col("rider_text")).alias("rider"))
    # agencies without an id come first
    agency = F.coalesce(F.col("agency_id").cast("bigint"), F.lit(-(1 << 31) - 1))
    return (rows.withColumn("_key", agency * 1_000_000 + F.col("year") * 100 + F.col("month"))
            .sortWithinPartitions("_key").select(*RIDERSHIP_COLUMNS))


def cost_measure(clean: Master, column: str, kind: str, precision: int | None,
                 on_error: str = "fail") -> Column:
    text = clean.text(column)
    if kind == "integer":
        return clean_integer(text, allow_plus=True, what=column, on_error=on_error)
    return clean_decimal(text, precision, 2, what=column, on_error=on_error)


def cost_rows(clean: Master, agencies: DataFrame, extra: Sequence[tuple[str, Column]] = (), on_error: str = "fail") -> DataFrame:
    """Master rows that belong to a known agency, with their text measures
    still raw. A semi join: the planner broadcasts the agencies at run time
    when they are small and otherwise splits a hot agency across tasks."""
    rows = clean.df.filter(F.col(NTD_ID).isNotNull()).select(
        int_key(F.col(NTD_ID), clean.dtype(NTD_ID), on_error=on_error).alias("agency_id"),
        *[q(c) for _, c, _, _ in COST_MEASURES],
        *[c.alias(n) for n, c in extra])
    return rows.join(agencies.select("agency_id"), "agency_id", "left_semi")


def costs_and_trips(clean: Master, agencies: DataFrame, on_error: str = "fail",
                    extra: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """The fiscal-year cost fact: six cleaned measures for every master row
    of a known agency; repeats kept, nothing aggregated."""
    rows = cost_rows(clean, agencies, extra, on_error)
    typed = clean.with_df(rows)
    measures = [cost_measure(typed, src, kind, p, on_error).alias(out)
                for out, src, kind, p in COST_MEASURES]
    return rows.select("agency_id", *measures, *[n for n, _ in extra])


def costs_and_trips_metrics(costs: DataFrame) -> DataFrame:
    """Cost recovery, per-mile ratios (exact quotients rounded half away from
    zero to 10 decimals), net cost per trip and currency strings."""
    return costs.selectExpr("*", *[f"{sql} AS {name}" for name, sql in METRICS])


def metrics_view_sql(costs: str) -> str:
    """The same as a query over the table or folder ``costs``, to define a view with."""
    return f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in METRICS)} FROM {costs}"
