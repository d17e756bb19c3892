"""Data-quality reports over the master and the model built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.numeric import DECIMAL_TEXT, INTEGER_TEXT
from farebox.functions.text import normalize_text
from farebox.operators.quality import Rule
from farebox.operators.schema import q, trim_headers
from farebox.plans.dimensions import MODE_NAME_WIDTH, agency_rows
from farebox.plans.facts import COST_MEASURES
from farebox.plans.master import NTD_ID, Master
from farebox.sources.inference import NULL_TOKEN_LIST, cells, count_cells, plain_numbers, sql_name, sql_string, stats_table


def numeric_profile(clean: Master) -> DataFrame:
    """For each text column of the cleaned master, the non-null cells and the
    cells that are not plain numbers; only columns with a bad cell, worst
    first."""
    text_cols = clean.string_columns()
    if not text_cols:
        return clean.df.sparkSession.createDataFrame([], "column_name string, bad_rows bigint, total_checked bigint")
    counted = count_cells(clean.df, text_cols, counted=plain_numbers, counts=("total_checked", "bad_rows"))
    return (counted.filter(F.col("bad_rows") > 0).select("column_name", "bad_rows", "total_checked")
            .orderBy(F.col("bad_rows").desc(), F.col("column_name")))


def column_type_inference(raw: DataFrame) -> DataFrame:
    """For each column of the raw text master: values (null tokens excluded),
    integer values, decimal values and the type the load infers."""
    return stats_table(trim_headers(raw)).select(
        "column_name", "n_values", "n_integer", "n_decimal", "inferred_type")


def null_token_profile(raw: DataFrame) -> DataFrame:
    """For each raw column: rows, true nulls, exact null-token cells (the
    empty string included), other blank cells, and token spellings seen."""
    df = trim_headers(raw)
    long = cells(df.selectExpr(*[f"CAST({sql_name(c)} AS STRING) AS {sql_name(c)}" for c in df.columns]))
    is_token = f"cell IN ({NULL_TOKEN_LIST})"
    counted = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.expr("count_if(cell IS NULL)").alias("null_cells"),
        F.expr(f"count_if({is_token})").alias("token_cells"),
        F.expr(f"count_if(NOT ({is_token}) AND regexp_replace(cell, '\\\\s', '') = '')").alias("blank_cells"),
        F.expr(f"count(DISTINCT CASE WHEN {is_token} THEN cell END)").alias("distinct_tokens"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                         ("total_rows", "null_cells", "token_cells", "blank_cells", "distinct_tokens")])


def duplicate_master_rows(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column (nulls equal):
    the group's raw ntd_id and agency and its size. An exact group-by over
    all columns; the partial aggregate merges copies before the shuffle."""
    df = trim_headers(raw)
    counted = df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1).select(
        q(NTD_ID).cast("string").alias("ntd_id"), q("agency").cast("string").alias("agency"), "copies")


def _bad_cell_struct(column: str, raw_sql: str, stripped_sql: str, bad_sql: str) -> str:
    return (f"named_struct('column_name', {sql_string(column)}, 'raw_value', {raw_sql}, "
            f"'stripped_value', {stripped_sql}, 'bad', {bad_sql})")


def _decimal_bad(s: str, precision: int) -> str:
    return (f"({s} IS NOT NULL AND (NOT {s} RLIKE {sql_string(DECIMAL_TEXT)} "
            f"OR try_cast({s} AS DECIMAL({precision},2)) IS NULL))")


def _integer_bad(s: str, pattern: str) -> str:
    return f"({s} IS NOT NULL AND (NOT {s} RLIKE {sql_string(pattern)} OR try_cast({s} AS BIGINT) IS NULL))"


def unparseable_cells(clean: Master, agencies: DataFrame) -> DataFrame:
    """Master cells that would fail the strict casts of the cost fact (on
    the rows it keeps) or of the ridership fact (on all rows): the row's
    ntd_id as loaded, the column, the raw text and the stripped text."""
    ntd = f"try_cast({sql_name(NTD_ID)} AS BIGINT)"
    cost_structs = []
    for _, src, kind, precision in COST_MEASURES:
        raw_sql = clean.text_sql(src)
        if kind == "integer":
            stripped = f"nullif(regexp_replace({raw_sql}, '[^0-9+-]', ''), '')"
            bad = _integer_bad(stripped, INTEGER_TEXT)
        else:
            stripped = f"nullif(regexp_replace({raw_sql}, '[^0-9.+-]', ''), '')"
            bad = _decimal_bad(stripped, precision)
        cost_structs.append(_bad_cell_struct(src, raw_sql, stripped, bad))
    from farebox.functions.numeric import int_key

    kept = (clean.df.filter(F.col(NTD_ID).isNotNull())
            .withColumn("_agency_id", int_key(F.col(NTD_ID), clean.dtype(NTD_ID)))
            .join(agencies.select(F.col("agency_id").alias("_agency_id")), "_agency_id", "left_semi"))
    cost_cells = kept.selectExpr(f"{ntd} AS ntd_id", f"inline(array({', '.join(cost_structs)}))")
    month_structs = []
    for name in clean.month_columns:
        raw_sql = clean.text_sql(name)
        stripped = f"nullif(regexp_replace({raw_sql}, '[^0-9-]', ''), '')"
        month_structs.append(_bad_cell_struct(name, raw_sql, stripped, _integer_bad(stripped, r"^-?[0-9]+$")))
    parts = [cost_cells]
    if month_structs:
        parts.append(clean.df.selectExpr(f"{ntd} AS ntd_id", f"inline(array({', '.join(month_structs)}))"))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.filter("bad").select("ntd_id", "column_name", "raw_value", "stripped_value")


def agency_attribute_conflicts(raw: Master) -> DataFrame:
    """Agencies whose rows disagree on name, city, state (compared after
    trimming and upper-casing), organization type or status."""
    rows = agency_rows(raw)
    counted = rows.groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("agency").alias("n_names"),
        F.countDistinct(normalize_text(F.col("city"))).alias("n_cities"),
        F.countDistinct(normalize_text(F.col("state"))).alias("n_states"),
        F.countDistinct("org_type").alias("n_org_types"),
        F.countDistinct("status").alias("n_statuses"),
    )
    any_conflict = None
    for c in ("n_names", "n_cities", "n_states", "n_org_types", "n_statuses"):
        cond = F.col(c) > 1
        any_conflict = cond if any_conflict is None else any_conflict | cond
    return counted.filter(any_conflict)


def org_type_vote_detail(clean: Master, types: DataFrame) -> DataFrame:
    """Per agency and organization type: votes, share of the agency's votes,
    whether it wins (most votes, ties to the lowest id) and its margin over
    the best other type. One row per agency and type, so the per-agency
    window is bounded by the number of types."""
    from farebox.plans.dimensions import org_type_votes

    votes = org_type_votes(clean, types)
    agency = Window.partitionBy("agency_id")
    ranked = Window.partitionBy("agency_id").orderBy(F.col("votes").desc(), F.col("org_type_id"))
    out = (votes
           .withColumn("_rank", F.row_number().over(ranked))
           .withColumn("_total", F.sum("votes").over(agency))
           .withColumn("_types", F.count(F.lit(1)).over(agency))
           .withColumn("_best", F.max("votes").over(agency))
           .withColumn("_second", F.max(F.when(F.col("_rank") == 2, F.col("votes"))).over(agency)))
    margin = (F.when(F.col("_types") == 1, F.col("votes"))
              .when(F.col("_rank") == 1, F.col("votes") - F.col("_second"))
              .otherwise(F.col("votes") - F.col("_best")))
    return out.select(
        "agency_id", F.col("org_type_id").cast(T.ShortType()).alias("org_type_id"),
        F.col("votes").cast("bigint").alias("votes"),
        (F.col("votes") / F.col("_total")).cast("double").alias("share"),
        (F.col("_rank") == 1).alias("is_winner"),
        margin.cast("bigint").alias("margin"))


def location_collisions(locations: DataFrame) -> DataFrame:
    """City and state pairs split over several location rows, with the
    spread of their service-area figures (compared as numbers)."""
    counted = locations.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.countDistinct("sa_sq_miles").alias("n_sq_miles"),
        F.countDistinct("sa_population").alias("n_population"),
        F.min("sa_sq_miles").alias("min_sq_miles"), F.max("sa_sq_miles").alias("max_sq_miles"),
        F.min("sa_population").alias("min_population"), F.max("sa_population").alias("max_population"))
    return counted.filter(F.col("n_locations") > 1)


#: Every key, not-null, foreign-key and width rule of the model.
MODEL_RULES = (
    Rule("agencies", "not_null", "agency_id"),
    Rule("agencies", "not_null", "agency"),
    Rule("org_types", "not_null", "org_type_id"),
    Rule("org_types", "not_null", "org_type"),
    Rule("modes", "not_null", "mode_id"),
    Rule("agencies", "unique", "agency_id"),
    Rule("org_types", "unique", "org_type"),
    Rule("modes", "unique", "mode_id"),
    Rule("types_of_service", "unique", "tos_id"),
    Rule("locations", "unique", "location_id"),
    Rule("agencies", "foreign_key", "org_type_id", parent=("org_types", "org_type_id")),
    Rule("costs_and_trips", "foreign_key", "agency_id", parent=("agencies", "agency_id")),
    Rule("modes", "max_length", "mode_name", width=MODE_NAME_WIDTH),
)


def implied_trip_consistency(costs: DataFrame) -> DataFrame:
    """Trips implied by fares and by operating expenses for each cost row,
    and whether they agree within 5%."""
    rows = costs.filter(
        F.col("fares_fy").isNotNull() & F.col("ops_exps_fy").isNotNull()
        & F.col("avg_fares_per_trip_fy").isNotNull() & F.col("avg_cost_per_trip_fy").isNotNull()
        & (F.col("avg_fares_per_trip_fy") != 0) & (F.col("avg_cost_per_trip_fy") != 0))
    a = (F.col("fares_fy") / F.col("avg_fares_per_trip_fy")).cast("double")
    b = (F.col("ops_exps_fy") / F.col("avg_cost_per_trip_fy")).cast("double")
    out = rows.select("agency_id", a.alias("trips_from_fares"), b.alias("trips_from_costs"))
    big = F.greatest(F.abs("trips_from_fares"), F.abs("trips_from_costs"))
    gap = F.when(big == 0, F.lit(0.0)).otherwise(F.abs(F.col("trips_from_fares") - F.col("trips_from_costs")) / big)
    return out.withColumn("rel_gap", gap).withColumn("consistent", F.col("rel_gap") <= 0.05)
