"""The master: a wide, text-only export with one row per reported agency,
mode and type of service, plus one column per month of boardings.

``load_master`` is the curated load: trim headers, treat null tokens as
missing, type every column by inference, drop empty unnamed columns and
require the seventeen columns the model reads. ``clean_master`` then trims
and upper-cases the headquarters city and state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.text import normalize_text, prefix_code, value_to_text, value_to_text_sql
from farebox.operators.schema import q, require_columns, select_by_name, trim_headers, unnamed_columns
from farebox.session import output_dir
from farebox.sources.inference import ColumnStats, apply_types, as_text, column_stats, remembered_stats, sql_name, with_file_version

NTD_ID = "ntd_id"
AGENCY = "agency"
HQ_CITY = "hq_city"
HQ_STATE = "hq_state"
ORG_TYPE = "organization_type"
STATUS = "status"
MODE_GROUP = "mode_group"
MODE = "mode"
TOS = "tos"
SQ_MILES = "service_area_sq_miles"
POPULATION = "service_area_population"
TRIP_LENGTH = "avg_trip_length_fy"
FARES = "fares_fy"
OPEX = "operating_expenses_fy"
COST_PER_TRIP = "avg_cost_per_trip_fy"
FARES_PER_TRIP = "avg_fares_per_trip_fy"
PASSENGER_MILES = "passenger_miles_fy"

# the columns the model reads; a master without any of them is rejected
REQUIRED_COLUMNS = (
    NTD_ID, AGENCY, HQ_CITY, HQ_STATE, ORG_TYPE, POPULATION, SQ_MILES, TRIP_LENGTH,
    FARES, OPEX, COST_PER_TRIP, FARES_PER_TRIP, PASSENGER_MILES, MODE_GROUP, STATUS, MODE, TOS,
)

# monthly boardings columns: upt_YYYY_MM (the month part is not range-checked)
MONTH_COLUMN = r"upt_[0-9]{4}_[0-9]{2}"


@dataclass(frozen=True)
class Master:
    """A typed master and the inference statistics behind its types."""

    df: DataFrame
    stats: tuple[ColumnStats, ...]

    def dtype(self, name: str) -> T.DataType:
        return self.df.schema[name].dataType

    def text(self, name: str) -> Column:
        """A cell as plain text, whatever type the load gave it."""
        return value_to_text(q(name), self.dtype(name))

    def text_sql(self, name: str) -> str:
        """SQL for :meth:`text`, for building wide projections in one call."""
        return value_to_text_sql(sql_name(name), self.dtype(name))

    def with_df(self, df: DataFrame) -> "Master":
        return Master(df, self.stats)

    @property
    def month_columns(self) -> list[str]:
        return select_by_name(self.df, MONTH_COLUMN)

    def string_columns(self) -> list[str]:
        return [f.name for f in self.df.schema.fields if isinstance(f.dataType, T.StringType)]


def load_master(raw: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS, months: bool = True) -> Master:
    """The curated load of a text master (see module docstring). The counts behind the
    types are kept for each file in the output folder's ``column_counts``, so an unchanged
    master is typed without reading it again, and a new file costs only its own scan.

    ``months=False`` leaves out the month columns, most of a master's width, so that
    products without boardings do not read them to infer their types."""
    df = trim_headers(raw)
    require_columns(df, required, "master")
    spark = df.sparkSession
    columns = [c for c in df.columns if months or c not in select_by_name(df, MONTH_COLUMN)]
    versioned = with_file_version(raw) if all(isinstance(f.dataType, T.StringType) for f in df.schema.fields) else None
    df = as_text(df.select(*map(q, columns)))
    if versioned is None:
        stats = column_stats(df)
    else:
        stats = remembered_stats(versioned.toDF(*trim_headers(raw).columns, "_file"), columns, output_dir(spark, "column_counts"))
    empty_unnamed = {s.name for s in stats if s.name in unnamed_columns(df) and s.n_values == 0}
    kept = tuple(s for s in stats if s.name not in empty_unnamed)
    typed = apply_types(df, list(kept))
    require_columns(typed, required, "master")
    return Master(typed, kept)


def spread(df: DataFrame) -> DataFrame:
    """A table that comes in fewer parts than the cluster has cores, dealt over all of them.
    Larger tables stay as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def clean_master(master: Master) -> Master:
    """Trim spaces around and upper-case ``hq_city`` and ``hq_state``."""
    return master.with_df(master.df.withColumns(
        {c: normalize_text(master.text(c)) for c in (HQ_CITY, HQ_STATE)}))


def mode_id(master: Master) -> Column:
    """First character of the mode group; null when it is null or empty."""
    return prefix_code(master.text(MODE_GROUP))


def state_key(c: Column) -> Column:
    """A state name compared across sources: trimmed of spaces, upper-cased."""
    return normalize_text(c)


def non_null(c: Column) -> Column:
    return c.isNotNull()


def lit_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)
