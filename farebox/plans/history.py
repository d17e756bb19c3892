"""Keeping published dimensions over time: incremental inserts, upserts,
change capture and type-2 history against the previous publication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.dimensions import insert_if_absent
from farebox.plans.dimensions import MODE_NAME_WIDTH
from farebox.plans.master import ORG_TYPE, Master

AGENCY_ATTRIBUTES = ("agency", "city", "org_type", "state")


def org_types_incremental(catalog: DataFrame, clean: Master) -> DataFrame:
    """The published type catalogue plus every new label of the master
    (exact text), numbered on from the largest existing id in binary order
    of the labels. Existing rows never change."""
    labels = (clean.df.select(clean.text(ORG_TYPE).alias("org_type"))
              .filter(F.col("org_type").isNotNull()).distinct()
              .join(catalog.select("org_type"), "org_type", "left_anti"))
    top = catalog.agg(F.coalesce(F.max("org_type_id"), F.lit(0)).alias("_top")).first()["_top"]
    # new labels are few compared with the data; a single ordered window numbers them
    numbered = labels.withColumn("_n", F.row_number().over(Window.orderBy("org_type")))
    new = numbered.select((F.lit(top) + F.col("_n")).cast("bigint").alias("org_type_id"), "org_type")
    return catalog.select(F.col("org_type_id").cast("bigint"), "org_type").unionByName(new)


def modes_incremental(catalog: DataFrame, candidates: DataFrame, strict: bool = True) -> DataFrame:
    """The published mode catalogue plus candidates with an unseen mode id;
    catalogue rows stay exactly as they are."""
    new = candidates.join(catalog.select("mode_id"), "mode_id", "left_anti")
    if strict:
        name = F.col("mode_name")
        new = new.withColumn("mode_name", F.when(F.length(F.rtrim(name)) > MODE_NAME_WIDTH, F.raise_error(
            F.concat(F.lit(f"new mode name wider than {MODE_NAME_WIDTH}: "), name))).otherwise(name).cast("string"))
    return insert_if_absent(catalog.select("mode_id", "mode_name", "mode_desc"), new, ["mode_id"])


def _labelled(agencies: DataFrame, types: DataFrame) -> DataFrame:
    """Agencies with the label of their organization type (null if none)."""
    return (agencies.join(F.broadcast(types.select("org_type_id", "org_type")), "org_type_id", "left")
            .select(F.col("agency_id").cast("bigint").alias("agency_id"), "agency", "city", "state", "org_type"))


def _compare(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join of two labelled agency tables on ``agency_id``."""
    p = prior.select("agency_id", *[F.col(c).alias(f"p_{c}") for c in AGENCY_ATTRIBUTES],
                     F.lit(True).alias("_in_prior"), *([F.col("published_at")] if "published_at" in prior.columns else []))
    n = new.select("agency_id", *[F.col(c).alias(f"n_{c}") for c in AGENCY_ATTRIBUTES], F.lit(True).alias("_in_new"))
    return p.join(n, "agency_id", "full")


def _change(joined: DataFrame) -> DataFrame:
    differs = {c: ~F.col(f"p_{c}").eqNullSafe(F.col(f"n_{c}")) for c in AGENCY_ATTRIBUTES}
    any_diff = differs["agency"] | differs["city"] | differs["org_type"] | differs["state"]
    changed_cols = F.concat_ws(",", *[F.when(differs[c], F.lit(c)) for c in AGENCY_ATTRIBUTES])
    change = (F.when(F.col("_in_prior").isNull(), F.lit("insert"))
              .when(F.col("_in_new").isNull(), F.lit("delete"))
              .when(any_diff, F.lit("update")))
    return joined.withColumn("change", change).withColumn(
        "changed_columns", F.when(F.col("change") == "update", changed_cols))


def agency_changes(prior: DataFrame, catalog: DataFrame, agencies: DataFrame, types: DataFrame) -> DataFrame:
    """Agencies that are new, gone or changed (in agency, city, org_type or
    state, compared exactly) since the previous publication."""
    joined = _change(_compare(_labelled(prior, catalog), _labelled(agencies, types)))
    return joined.filter(F.col("change").isNotNull()).select("agency_id", "change", "changed_columns")


def agency_upsert(prior: DataFrame, agencies: DataFrame, types: DataFrame, incremental_types: DataFrame,
                  run_time: dt.datetime) -> DataFrame:
    """Merge the new build into the published agencies: new and changed
    agencies take the build's values (a null overwrites) and ``run_time``;
    unchanged agencies keep their ``published_at``; retired agencies stay."""
    new = (agencies.join(F.broadcast(types.select("org_type_id", "org_type")), "org_type_id", "left")
           .drop("org_type_id")
           .join(F.broadcast(incremental_types.select("org_type", F.col("org_type_id").cast("bigint"))),
                 "org_type", "left")
           .select(F.col("agency_id").cast("bigint").alias("agency_id"), "agency", "city", "state", "org_type_id"))
    cols = ("agency", "city", "state", "org_type_id")
    p = prior.select("agency_id", *[F.col(c).alias(f"p_{c}") for c in cols], "published_at",
                     F.lit(True).alias("_in_prior"))
    n = new.select("agency_id", *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    joined = p.join(n, "agency_id", "full")
    in_new = F.col("_in_new").isNotNull()
    changed = None
    for c in cols:
        d = ~F.col(f"p_{c}").eqNullSafe(F.col(f"n_{c}"))
        changed = d if changed is None else changed | d
    stamp = F.lit(run_time).cast(T.TimestampType())
    published = (F.when(~in_new, F.col("published_at"))
                 .when(F.col("_in_prior").isNull() | changed, stamp)
                 .otherwise(F.col("published_at")))
    return joined.select(
        "agency_id",
        *[F.when(in_new, F.col(f"n_{c}")).otherwise(F.col(f"p_{c}")).alias(c) for c in ("agency", "city", "state")],
        F.when(in_new, F.col("n_org_type_id")).otherwise(F.col("p_org_type_id")).cast("bigint").alias("org_type_id"),
        published.alias("published_at"))


def agency_scd2_history(prior: DataFrame, catalog: DataFrame, agencies: DataFrame, types: DataFrame,
                        run_time: dt.datetime) -> DataFrame:
    """Type-2 history: prior versions (closed at ``run_time`` when changed or
    retired) and new current versions opened at ``run_time``."""
    p = _labelled(prior, catalog).join(prior.select(F.col("agency_id").cast("bigint"), "published_at"), "agency_id")
    joined = _change(_compare(p, _labelled(agencies, types)))
    stamp = F.lit(run_time).cast(T.TimestampType())
    closes = F.col("change").isin("update", "delete")
    old = joined.filter(F.col("_in_prior").isNotNull()).select(
        "agency_id", *[F.col(f"p_{c}").alias(c) for c in ("agency", "city", "state", "org_type")],
        F.col("published_at").alias("valid_from"),
        F.when(closes, stamp).alias("valid_to"),
        F.when(closes, F.lit(False)).otherwise(F.lit(True)).alias("is_current"))
    opened = joined.filter(F.col("change").isin("update", "insert")).select(
        "agency_id", *[F.col(f"n_{c}").alias(c) for c in ("agency", "city", "state", "org_type")],
        stamp.alias("valid_from"), F.lit(None).cast(T.TimestampType()).alias("valid_to"),
        F.lit(True).alias("is_current"))
    return old.unionByName(opened)
