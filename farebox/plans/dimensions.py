"""Dimension products: organization types, agencies, modes, types of service
and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.numeric import clean_decimal_guarded, guarded_text, int_key
from farebox.functions.text import blank_to_null, prefix_code
from farebox.operators.dimensions import (
    dense_ids,
    dense_ids_small,
    first_row_per_key,
    label_by_rules,
    pick_most_frequent,
)
from farebox.plans.master import (
    AGENCY,
    HQ_CITY,
    HQ_STATE,
    MODE_GROUP,
    NTD_ID,
    ORG_TYPE,
    POPULATION,
    SQ_MILES,
    STATUS,
    TOS,
    Master,
)

# an organization type id is a smallint
MAX_ORG_TYPES = 32767
# mode names are at most 8 characters wide
MODE_NAME_WIDTH = 8

# descriptions of the three known mode letters
MODE_DESCRIPTIONS = (
    ("F", " includes only Ferryboat mode"),
    ("R", "includes all modes that run along rails, as well as Aerial Tramway"),
    ("B", "all surface transportation modes, including Demand Response mode"),
)

# names of the four known type-of-service suffixes
TOS_NAMES = (
    ("DO", "Directly Operated (DO)"),
    ("PT", "Purchased Transportation — General (PT)"),
    ("TX", "Purchased Transportation – Taxi (TX)"),
    ("TN", "Purchased Transportation — Transportation Network Company (TN)"),
)


def org_types(clean: Master) -> DataFrame:
    """Every distinct non-null organization type label (exact text, totals
    rows included), numbered 1..n in binary order of the label."""
    labels = (clean.df.select(clean.text(ORG_TYPE).alias("org_type"))
              .filter(F.col("org_type").isNotNull()).distinct())
    numbered = dense_ids_small(labels, [F.col("org_type")], "_n", T.LongType())
    org_type_id = F.when(F.col("_n") > MAX_ORG_TYPES,
                         F.raise_error(F.lit(f"more than {MAX_ORG_TYPES} organization types"))
                         ).otherwise(F.col("_n")).cast(T.ShortType())
    return numbered.select(org_type_id.alias("org_type_id"), "org_type")


def agency_rows(raw: Master, on_error: str = "fail") -> DataFrame:
    """Master rows that carry an agency id, keyed by the integer id."""
    df = raw.df.filter(F.col(NTD_ID).isNotNull())
    return df.select(
        int_key(F.col(NTD_ID), raw.dtype(NTD_ID), on_error=on_error).alias("agency_id"),
        raw.text(AGENCY).alias("agency"),
        raw.text(HQ_CITY).alias("city"),
        raw.text(HQ_STATE).alias("state"),
        raw.text(STATUS).alias("status"),
        raw.text(ORG_TYPE).alias("org_type"),
    )


def org_type_votes(raw: Master, types: DataFrame, on_error: str = "fail") -> DataFrame:
    """``(agency_id, org_type_id, votes)``: rows whose label equals a
    published organization type vote for its id. The type table is bounded
    (at most 32,767 rows), so it is broadcast."""
    rows = agency_rows(raw, on_error).select("agency_id", "org_type")
    return (rows.join(F.broadcast(types), "org_type")
            .groupBy("agency_id", "org_type_id").agg(F.count(F.lit(1)).alias("votes")))


def agencies(raw: Master, types: DataFrame, strict: bool = True) -> DataFrame:
    """One row per agency id from the master as loaded (before cleaning):
    the row with an active status first, then by name, city and state
    (binary order, nulls last); plus the agency's most voted organization
    type, ties to the lowest id, null when no row votes."""
    on_error = "fail" if strict else "null"
    rows = agency_rows(raw, on_error)
    inactive = F.when(F.col("status").ilike("active%"), F.lit(0)).otherwise(F.lit(1))
    best = first_row_per_key(rows, ["agency_id"],
                             [inactive, F.col("agency"), F.col("city"), F.col("state")],
                             ["agency", "city", "state"])
    votes = org_type_votes(raw, types, on_error)
    winner = pick_most_frequent(votes, ["agency_id"], "org_type_id", "votes")
    out = best.join(winner, "agency_id", "left")
    agency = F.col("agency")
    if strict:
        agency = F.when(agency.isNull(), F.raise_error(
            F.concat(F.lit("agency name is null for agency_id "), F.col("agency_id").cast("string")))
        ).otherwise(agency).cast("string")
    return out.select("agency_id", agency.alias("agency"), "city", "state",
                      F.col("org_type_id").cast(T.ShortType()).alias("org_type_id"))


def modes(clean: Master, strict: bool = True) -> DataFrame:
    """One row per first character of a non-empty mode group: the smallest
    mode group with that letter as name, fixed descriptions for F, R and B."""
    group = clean.text(MODE_GROUP)
    cand = (clean.df.select(prefix_code(group).alias("mode_id"), group.alias("mode_name"))
            .filter(F.col("mode_id").isNotNull()))
    out = cand.groupBy("mode_id").agg(F.min("mode_name").alias("mode_name"))
    desc = label_by_rules(F.col("mode_id"), [(F.col("mode_id") == k, v) for k, v in MODE_DESCRIPTIONS])
    name = F.col("mode_name")
    if strict:
        name = F.when(F.length(F.rtrim(name)) > MODE_NAME_WIDTH, F.raise_error(
            F.concat(F.lit(f"mode name wider than {MODE_NAME_WIDTH}: "), name))).otherwise(name).cast("string")
    return out.select("mode_id", name.alias("mode_name"), desc.alias("mode_desc"))


def types_of_service(clean: Master) -> DataFrame:
    """Distinct non-null service codes (exact text), named by their suffix."""
    codes = (clean.df.select(clean.text(TOS).alias("tos_id"))
             .filter(F.col("tos_id").isNotNull()).distinct())
    name = label_by_rules(F.col("tos_id"), [(F.col("tos_id").endswith(k), v) for k, v in TOS_NAMES])
    return codes.select("tos_id", name.alias("tos_name"))


def location_texts(clean: Master) -> DataFrame:
    """The four texts a location is made of, before deduplication."""
    return clean.df.select(
        blank_to_null(clean.text(HQ_CITY)).alias("city"),
        blank_to_null(clean.text(HQ_STATE)).alias("state"),
        guarded_text(clean.text(SQ_MILES)).alias("sq_miles_text"),
        guarded_text(clean.text(POPULATION)).alias("population_text"),
    )


def locations(clean: Master) -> DataFrame:
    """Distinct (city, state, stripped area, stripped population) texts,
    parsed leniently afterwards, numbered by city, state and the two texts
    (binary order, nulls last)."""
    distinct = location_texts(clean).distinct()
    order = [F.col(c).asc_nulls_last() for c in ("city", "state", "sq_miles_text", "population_text")]
    numbered = dense_ids(distinct, order, "location_id")
    return numbered.select(
        "location_id", "city", "state",
        clean_decimal_guarded(F.col("sq_miles_text")).alias("sa_sq_miles"),
        clean_decimal_guarded(F.col("population_text")).alias("sa_population"),
    )
