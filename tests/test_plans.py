import os

from farebox import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_unpivot_has_no_shuffle(spark, data_dir):
    df = jobs.ridership_unpivoted(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(df)
    assert "Exchange" not in text and "Generate" in text


def test_products_use_no_python_udf(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("agencies", "locations", "costs_and_trips_metrics", "numeric_profile", "monthly_ridership_by_agency",
                 "feed_latest_values"):
        text = plan(getattr(jobs, name)(spark, root))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_master_scan_prunes_columns(spark, data_dir):
    df = jobs.modes(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(df)
    assert "upt_2014_01" not in text


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(map(tuple, jobs.agencies(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, jobs.agencies(spark, root).collect()))
    assert a == b
