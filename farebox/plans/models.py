"""Statistical products over the ridership and cost facts: forecasts,
an organization-type classifier, seasonal anomaly scores and seasonal
profile clusters.

Per-agency model fits run in ``applyInPandas``: an agency's monthly series
has at most one row per month column of the master, so a group is bounded
however many rows the agency has. The classifier and the clustering use
Spark MLlib over one feature row per agency.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.shipping import pickle_by_value
from farebox.plans.ridership import month_index
from farebox.session import checkpoint_dir

pickle_by_value(__name__)

FORECAST_SCHEMA = ("agency_id int, year int, month int, forecast double, lower double, upper double, "
                   "history_months int")
# two-sided 95% normal quantile for the prediction interval
Z95 = 1.959964


def _forecast_agency(pdf: pd.DataFrame, horizon: int = 12) -> pd.DataFrame:
    """Least-squares trend plus calendar-month effects on log boardings;
    the interval comes from the residual spread."""
    pdf = pdf.sort_values("idx")
    y = np.log1p(pdf["riders"].to_numpy(dtype=float).clip(min=0))
    t = pdf["idx"].to_numpy(dtype=float)
    months = (pdf["idx"].to_numpy() % 12).astype(int)
    agency = int(pdf["agency_id"].iloc[0])
    last = int(t.max())
    future = np.arange(last + 1, last + 1 + horizon)

    def design(tt, mm):
        x = [np.ones_like(tt, dtype=float), (tt - t.mean()) / 12.0]
        if len(y) >= 24:
            x += [(mm == k).astype(float) for k in range(1, 12)]
        return np.column_stack(x)

    if len(y) >= 3:
        coef, *_ = np.linalg.lstsq(design(t, months), y, rcond=None)
        resid = y - design(t, months) @ coef
        sigma = float(np.sqrt(np.sum(resid ** 2) / max(len(y) - len(coef), 1)))
        pred = design(future.astype(float), future % 12) @ coef
    else:
        sigma = 0.0
        pred = np.full(horizon, y.mean())
    return pd.DataFrame({
        "agency_id": agency, "year": future // 12, "month": future % 12 + 1,
        "forecast": np.expm1(pred), "lower": np.expm1(pred - Z95 * sigma).clip(min=0),
        "upper": np.expm1(pred + Z95 * sigma), "history_months": len(y)})


def ridership_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` months of boardings per agency with 95% intervals."""
    rows = monthly.filter(F.col("riders").isNotNull()).select(
        "agency_id", month_index().alias("idx"), F.col("riders").cast("double").alias("riders"))
    return rows.groupBy("agency_id").applyInPandas(lambda p: _forecast_agency(p, horizon), FORECAST_SCHEMA)


def agency_features(annual: DataFrame, costs_with_mode: DataFrame, long: DataFrame) -> DataFrame:
    """One feature row per agency: size, cost profile, mode and service mix."""
    size = annual.groupBy("agency_id").agg(F.log1p(F.avg("riders")).alias("log_riders"))
    money = costs_with_mode.groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("cost_rows"),
        F.avg(F.col("avg_cost_per_trip_fy").cast("double")).alias("cost_per_trip"),
        F.avg(F.col("avg_fares_per_trip_fy").cast("double")).alias("fare_per_trip"),
        *[F.avg((F.col("mode_id") == m).cast("double")).alias(f"mode_{m}") for m in ("B", "R", "F", "O")],
        *[F.avg(F.col("tos").endswith(s).cast("double")).alias(f"tos_{s}") for s in ("DO", "PT", "TX", "TN")])
    feats = size.join(money, "agency_id", "full")
    cols = [c for c in feats.columns if c != "agency_id"]
    return feats.fillna(0.0, cols)


def org_type_classifier(features: DataFrame, agencies: DataFrame, types: DataFrame, seed: int = 7) -> DataFrame:
    """Multinomial logistic regression trained on agencies that have an
    organization type; predicts a type (with its probability) for every
    agency. ``held_out`` marks the fifth of labelled agencies kept out of
    training to measure accuracy."""
    cols = [c for c in features.columns if c != "agency_id"]
    checkpoint_dir(features.sparkSession)
    # every pass of the training reads the features again
    data = features.join(agencies.select("agency_id", "org_type_id"), "agency_id").checkpoint()
    labelled = data.filter(F.col("org_type_id").isNotNull()).withColumn(
        "label", F.col("org_type_id").cast("double"))
    labelled = labelled.withColumn("held_out", F.xxhash64("agency_id", F.lit(seed)) % 5 == 0)
    train = labelled.filter(~F.col("held_out"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")])
    model = pipe.fit(train)
    scored = model.transform(data.withColumn("held_out", F.xxhash64("agency_id", F.lit(seed)) % 5 == 0))
    probs = vector_to_array("probability")
    out = scored.select(
        "agency_id", F.col("org_type_id").alias("known_org_type_id"),
        F.col("prediction").cast("smallint").alias("predicted_org_type_id"),
        F.array_max(probs).alias("probability"), "held_out")
    return out.join(F.broadcast(types.select(F.col("org_type_id").alias("predicted_org_type_id"),
                                             F.col("org_type").alias("predicted_org_type"))),
                    "predicted_org_type_id", "left")


def ridership_anomaly_scores(long: DataFrame) -> DataFrame:
    """Per agency, mode group and month: the deviation of log boardings
    from that calendar month's mean over the years, in standard deviations,
    turned into an anomaly probability ``2 * Phi(|z|) - 1`` (normal CDF by
    a logistic approximation). All built-in aggregates and windows."""
    series = (long.filter(F.col("agency_id").isNotNull() & F.col("rider").isNotNull())
              .groupBy("agency_id", "mode_id", "year", "month").agg(F.sum("rider").alias("riders")))
    y = F.log1p(F.greatest(F.col("riders"), F.lit(0)).cast("double"))
    w = Window.partitionBy("agency_id", "mode_id", "month")
    scored = (series.withColumn("_y", y)
              .withColumn("expected", F.avg("_y").over(w))
              .withColumn("_sd", F.stddev_samp("_y").over(w))
              .withColumn("years", F.count(F.lit(1)).over(w)))
    z = F.when(F.col("_sd") > 0, (F.col("_y") - F.col("expected")) / F.col("_sd"))
    phi = 1.0 / (1.0 + F.exp(-1.702 * F.abs(z)))
    return scored.select("agency_id", "mode_id", "year", "month", "riders",
                         F.expm1("expected").alias("expected_riders"), z.alias("z_score"),
                         (2 * phi - 1).alias("anomaly_probability"), "years")


def agency_profile_clusters(monthly: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of agencies by their seasonal profile (each calendar
    month's share of the agency's average month, from 2014-2019 where it reported
    then) and pandemic recovery (2023-2025 boardings over 2017-2019, zero if it had
    none before). Features are scaled, so no single one decides the clusters."""
    rows = monthly.filter(F.col("riders").isNotNull() & F.col("month").between(1, 12))
    riders = F.col("riders").cast("double")
    usual = F.avg(F.when(F.col("year").between(2014, 2019), riders))
    prof = rows.groupBy("agency_id").pivot("month", list(range(1, 13))).agg(F.coalesce(usual, F.avg(riders)))
    month_cols = [str(m) for m in range(1, 13)]
    mean = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in month_cols) / 12.0
    prof = prof.select("agency_id", *[F.when(mean > 0, F.coalesce(F.col(c), F.lit(0.0)) / mean)
                                      .otherwise(0.0).alias(f"m{c}") for c in month_cols])
    rec = rows.groupBy("agency_id").agg(
        F.try_divide(F.sum(F.when(F.col("year").between(2023, 2025), riders)),
                     F.sum(F.when(F.col("year").between(2017, 2019), riders))).alias("recovery"))
    checkpoint_dir(monthly.sparkSession)
    # every pass of the training reads the features again
    feats = prof.join(rec, "agency_id", "left").fillna(0.0, ["recovery"]).checkpoint()
    cols = [f"m{c}" for c in month_cols] + ["recovery"]
    n = feats.count()
    if n == 0:
        return feats.select("agency_id", F.lit(None).cast("int").alias("cluster"), *cols)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features"),
                            KMeans(k=min(k, n), seed=seed, predictionCol="cluster")])
    model = pipe.fit(feats)
    return model.transform(feats).select("agency_id", F.col("cluster").cast("int"), *cols)
