"""Types of text tables, and the counts behind them that are kept for each file."""

from farebox.plans.master import load_master
from farebox.sources import inference


def load(spark, folder, **options):
    return load_master(spark.read.parquet(folder), required=("id",), **options)


def test_counts_are_kept_and_only_new_files_are_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("farebox.plans.master.output_dir", lambda spark, name: f"{tmp_path}/{name}")
    folder, counted = f"{tmp_path}/master", []
    count = inference.count_cells

    def watched(df, columns, by=None):
        counted.append((df.count(), len(columns)))
        return count(df, columns, by)

    monkeypatch.setattr(inference, "count_cells", watched)
    schema = "id string, upt_2024_01 string, ` note` string"
    spark.createDataFrame([("1", "5", "NA"), ("2", None, "7")], schema).coalesce(1).write.parquet(folder)
    assert [t for _, t in load(spark, folder).df.dtypes] == ["bigint"] * 3 and counted == [(2, 3)]
    assert load(spark, folder, months=False).df.columns == ["id", "note"]
    assert load(spark, folder).df.count() == 2 and counted == [(2, 3)]
    spark.createDataFrame([("x", "6.5", None)], schema).coalesce(1).write.mode("append").parquet(folder)
    assert [t for _, t in load(spark, folder).df.dtypes] == ["string", "double", "bigint"] and counted == [(2, 3), (1, 3)]
    spark.createDataFrame([("4", "7", "text")], schema).coalesce(1).write.mode("overwrite").parquet(folder)
    assert [t for _, t in load(spark, folder).df.dtypes] == ["bigint", "bigint", "string"] and counted[2:] == [(1, 3)]


def test_integers_beyond_bigint_stay_text(spark):
    cells = spark.createDataFrame([("99999999999999999999", "1"), ("5", " -9223372036854775808 ")], "a string, b string")
    stats = inference.column_stats(cells)
    assert [s.inferred_type for s in stats] == ["string", "bigint"]
    assert [r.a for r in inference.apply_types(cells, stats).collect()] == ["99999999999999999999", "5"]
    assert {r.column_name: r.inferred_type for r in inference.stats_table(cells).collect()} == {"a": "bigint", "b": "bigint"}


def test_cells_are_counted_by_kind(spark):
    cells = ["12", " -7\n", "+3", "1.5", "2e3", ".5", ".", "1,468", "", "NaN", None, "9223372036854775807", "9223372036854775808", "12 ", "x"]
    table = spark.createDataFrame([(c, "NA") for c in cells], "a string, `b.c` string")
    got = {r.column_name: tuple(r)[1:] for r in inference.count_cells(table, table.columns).collect()}
    assert got == {"a": (12, 6, 9, 1), "b.c": (0, 0, 0, 0)}
