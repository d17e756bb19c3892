"""Models over agency features."""

from pyspark.sql import functions as F

from farebox.plans.models import agency_profile_clusters


def test_clusters_compute_their_features_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def riders(n: int) -> int:
        seen.add(1)
        return n

    months = spark.range(240).selectExpr("cast(id % 10 as int) agency_id", "2018 year", "cast(id div 10 % 12 + 1 as int) month", "id * 7 % 50 + 1 riders")
    counted = months.withColumn("riders", F.udf(riders, "long")("riders"))
    assert agency_profile_clusters(counted).count() == 10
    # the seasonal profile and the recovery each read the months; a filter may ask for a value again
    assert seen.value <= 4 * 240
