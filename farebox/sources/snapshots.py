"""Raw snapshots of the endpoint download: writing a timestamp-named CSV
snapshot and choosing a recent one to reuse instead of downloading again."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "monthly_ridership_"
SNAPSHOT_ZONE = "America/Chicago"
REUSE_DAYS = 60


def snapshot_name(now: dt.datetime | None = None) -> str:
    """``monthly_ridership_YYYYMMDD_HHMMSS.csv`` in America/Chicago time."""
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return SNAPSHOT_PREFIX + now.astimezone(ZoneInfo(SNAPSHOT_ZONE)).strftime("%Y%m%d_%H%M%S") + ".csv"


def write_csv_snapshot(records: DataFrame, folder: str, now: dt.datetime | None = None) -> tuple[str | None, int]:
    """Write ``records`` as a headed CSV snapshot directory named by the
    writing time; nothing is written for zero rows. Returns the path (or
    None) and the number of rows, observed while they were written."""
    if records.isEmpty():
        return None, 0
    path = f"{folder.rstrip('/')}/{snapshot_name(now)}"
    written = Observation()
    (records.observe(written, F.count(F.lit(1)).alias("n"))
     .write.mode("errorifexists").option("header", True).option("escape", '"').csv(path))
    return path, written.get["n"]


def completed(path: str | Column, folder: str) -> Column:
    """Whether a path is a finished snapshot: a ``.csv`` directly inside ``folder``. Partial
    downloads, pointer files, upper-case copies and subfolders are not."""
    path = F.col(path) if isinstance(path, str) else path
    return path.rlike("^" + folder.rstrip("/").replace(".", "\\.") + r"/[^/]*\.csv$")


def reusable_snapshot(listing: DataFrame, now: dt.datetime, days: int = REUSE_DAYS,
                      folder: str = "raw", columns: tuple[str, ...] = ("length",)) -> DataFrame:
    """From a file listing with ``path`` and ``modification_time``, the newest finished
    snapshot in ``folder`` modified at or after ``now - days`` (inclusive; later times
    qualify too, length does not matter). Ties go to the greater path, then to the greater
    further ``columns``. Zero rows means a new download is due."""
    cutoff = F.lit(now - dt.timedelta(days=days)).cast("timestamp")
    cands = listing.filter(completed("path", folder) & (F.col("modification_time") >= cutoff))
    best = cands.agg(F.max(F.struct("modification_time", "path", *columns)).alias("_b"))
    return best.filter(F.col("_b").isNotNull()).select("_b.path", "_b.modification_time", *[f"_b.{c}" for c in columns])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV snapshot as text columns, with or without a byte
    order mark. Cells may hold line breaks, commas and quotes."""
    from farebox.operators.schema import trim_headers

    return trim_headers(spark.read.option("header", True).option("escape", '"')
                        .option("multiLine", True).csv(path))
