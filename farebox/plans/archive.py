"""The archive of raw snapshots: which values each monthly figure had over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.plans.feed import SERIES_KEY
from farebox.sources.csv_text import csv_table
from farebox.sources.snapshots import completed

# the order in which snapshots follow each other
FILE_ORDER = ("modification_time", "path", "snapshot_id")


def landed_snapshots(contents: DataFrame, folder: str = "landing") -> DataFrame:
    """The finished snapshots of a landing table, each file once."""
    return contents.filter(completed("path", folder)).dropDuplicates(["snapshot_id"])


def snapshot_change_history(contents: DataFrame) -> DataFrame:
    """For every monthly figure one row per stretch of snapshots in which it had the same
    value: the value, the first and last snapshot and their number.

    If a file repeats a figure, its last record counts. Snapshots that lack a figure do not
    end a stretch. A figure's records are first reduced to one per file, so what is sorted
    together is as long as the archive has files for one month, not as the files are."""
    records = csv_table(landed_snapshots(contents), keep=FILE_ORDER, line="record_number")
    missing = [c for c in ("ntd_id", "mode", "tos", "month", "upt") if c not in records.columns]
    records = records.withColumns({c: F.lit(None).cast("string") for c in missing})
    figures = records.withColumn("month_start", F.try_to_date(F.substring("month", 1, 10), "yyyy-MM-dd")).dropna(subset=list(SERIES_KEY))
    last = F.max(F.struct("record_number", F.col("upt").try_cast("bigint").alias("upt")))
    by_file = figures.groupBy(*SERIES_KEY, F.struct(*FILE_ORDER).alias("file")).agg(last["upt"].alias("upt"))
    over_time = Window.partitionBy(*SERIES_KEY).orderBy("file")
    nth = F.row_number().over(over_time)
    changed = (nth == 1) | ~F.col("upt").eqNullSafe(F.lag("upt").over(over_time))
    stretches = by_file.withColumn("changed", changed.cast("int")).withColumn("stretch", F.sum("changed").over(over_time))
    return stretches.groupBy(*SERIES_KEY, "stretch").agg(
        F.min("file")["snapshot_id"].alias("first_snapshot"), F.max("file")["snapshot_id"].alias("last_snapshot"),
        F.count("*").alias("snapshots"), F.first("upt").alias("upt")).drop("stretch")
