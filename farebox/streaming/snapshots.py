"""Loading raw snapshots into the raw table exactly once as they land.

The landing table gets a row whenever a file is sighted, so a file can arrive twice, and
partial downloads, pointer files and copies in subfolders arrive beside the snapshots. The
query remembers the ids of the snapshots it has loaded in its checkpoint. Every batch writes
a folder of its own by the number of the batch, so a batch that is repeated after a failure
replaces what its first attempt left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.sources.csv_text import csv_table
from farebox.sources.snapshots import completed

#: Added to the columns that the snapshots have.
LINEAGE = ("snapshot_id", "record_number")


def start_snapshot_ingest(spark: SparkSession, landing: str, schema: T.StructType, target: str, checkpoint: str,
                          folder: str = "landing", available_now: bool = True) -> StreamingQuery:
    """Appends the records of each finished snapshot with text to ``target``, as text columns
    with the snapshot's id and the record's number. A snapshot without records gives none."""
    sightings = spark.readStream.schema(schema).parquet(landing)
    finished = sightings.filter(completed("path", folder) & (F.length("content") > 0))
    fresh = finished.dropDuplicates(["snapshot_id"])

    def load(batch: DataFrame, number: int) -> None:
        rows = csv_table(batch.persist(), keep=LINEAGE[:1], line=LINEAGE[1])
        rows.write.mode("overwrite").parquet(f"{target}/batch={number}")
        batch.unpersist()

    writer = fresh.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """All loaded records; snapshots that lack a column give null."""
    return spark.read.option("mergeSchema", "true").parquet(target).drop("batch")
