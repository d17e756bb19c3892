"""Reading landed CSV snapshots and refreshing the raw table from them."""

import datetime as dt

import pytest

from farebox import jobs
from farebox.plans.archive import snapshot_change_history
from farebox.sources.csv_text import csv_table
from farebox.streaming import snapshots

HEAD = "ntd_id,mode,tos,month,upt,notes\n"


def at(day):
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def landing_table(spark, *files):
    rows = [(k, f"landing/{name}", at(k + 1), text) for k, (name, text) in enumerate(files)]
    return spark.createDataFrame(rows, "snapshot_id long, path string, modification_time timestamp, content string")


def test_cells_hold_quotes_commas_and_line_breaks(spark):
    # all cells are made up for the test
    text = '\uFEFF,name , note,empty\r\n0,"a, ""b""","line\r\nbreak\n\n,end",\r\n\r\n1,plain "quoted" word,"",\r\n2,"open\n to the end'
    other = "note,name\nn,\n" + "x" * 50_000 + ",long\n"
    rows = csv_table(landing_table(spark, ("a.csv", text), ("b.csv", other), ("c.csv", ""), ("d.csv", None), ("e.csv", "name,note")),
                     keep=["snapshot_id"], line="line")
    assert rows.columns == ["snapshot_id", "line", "name", "note", "empty"]
    found = {(r.snapshot_id, r.name, r.note, r.empty) for r in rows.collect()}
    assert found == {(0, 'a, "b"', "line\r\nbreak\n\n,end", None), (0, 'plain "quoted" word', None, None), (0, "open\n to the end", None, None),
                     (1, None, "n", None), (1, "long", "x" * 50_000, None)}
    with pytest.raises(ValueError):
        csv_table(landing_table(spark, ("a.csv", "snapshot_id\n1")), keep=["snapshot_id"])


def test_long_files_are_cut_into_records(spark):
    text = HEAD + "".join(f'{k},MB,DO,2025-01-01,{k},"two\nlines ""{k}"""\n' for k in range(60_000))
    rows = csv_table(landing_table(spark, ("a.csv", text)))
    assert rows.count() == 60_000 and rows.filter("notes = concat('two\\nlines \"', upt, '\"')").count() == 60_000


def test_history_has_a_row_for_every_stretch_of_equal_values(spark):
    def file(*values):
        return HEAD + "".join(f"1,MB,DO,2025-01-01T00:00:00.000,{v},\n" for v in values)

    contents = landing_table(spark, ("a.csv", file(5)), ("b.csv", file(9, 5)), ("c.csv", HEAD), ("d.csv.part", file(7)), ("e.csv", file("")),
                       ("f.csv", file("N/A")), ("g.csv", file(5)), ("old/h.csv", file(8)), ("i.csv", "month,mode,ntd_id,tos\n2025-01-01,MB,1,DO\nbad,MB,1,DO\n"))
    rows = snapshot_change_history(contents.unionByName(contents)).collect()
    assert sorted((r.first_snapshot, r.last_snapshot, r.snapshots, r.upt) for r in rows) == [(0, 1, 2, 5), (4, 5, 2, None), (6, 6, 1, 5), (8, 8, 1, None)]
    assert {(r.ntd_id, r.mode, r.tos, r.month_start) for r in rows} == {("1", "MB", "DO", dt.date(2025, 1, 1))}
    assert snapshot_change_history(contents.limit(0)).count() == 0


def stored(spark, root, files, records):
    schema = "snapshot_id long, path string, modification_time timestamp, content string"
    spark.createDataFrame(files, schema).write.parquet(f"{root}/snapshot_contents.parquet")
    schema = "fetch_id long, fetched_at timestamp, page_offset long, page_limit int, http_status int, record_index int, record string"
    spark.createDataFrame([(1, at(1), 0, 1000, 200, k, r) for k, r in enumerate(records)], schema).write.parquet(f"{root}/feed_records.parquet")


def test_raw_table_comes_from_a_recent_snapshot_or_a_new_download(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "output_dir", lambda spark, *parts: "/".join([str(tmp_path), "out", *parts]))
    records = ['{"ntd_id": "0012", "upt": 1.50, "notes": ": 5, \\"7.0\\" e9"}', '{"upt": 1e3}', "no object", '{"ntd_id": "7", "upt": null}']
    files = [(1, "landing/a.csv", at(9), ",ntd_id,upt\n0,0012,5\n1,7,5\n1,7,5\n"), (2, "landing/b.csv.part", at(20), "x"), (3, "landing/c.csv", at(2), "old\n1\n")]
    root = f"{tmp_path}/in"
    stored(spark, root, files * 2, records)
    table = jobs.raw_extract_and_load(spark, root, now=at(28), days=20)
    assert table.columns == ["ntd_id", "upt"] and sorted(tuple(r) for r in table.collect()) == [(7, 5), (7, 5), (12, 5)]
    assert not (tmp_path / "out/raw").exists()
    table = jobs.raw_extract_and_load(spark, root, now=at(28), days=5)
    assert {(r.ntd_id, r.upt, r.notes) for r in table.collect()} == {(12, 1.5, ': 5, "7.0" e9'), (None, 1000.0, None), (None, None, None), (7, None, None)}
    assert table.count() == 4 and len(list((tmp_path / "out/raw").iterdir())) == 1

    stored(spark, f"{tmp_path}/empty", [(1, "landing/a.csv", at(9), "")], records)
    with pytest.raises(ValueError, match="no header line"):
        jobs.raw_extract_and_load(spark, f"{tmp_path}/empty", now=at(10))
    rows = jobs.feed_records_table(spark, root).orderBy("record_index").collect()
    assert [(r.record_index, r.upt) for r in rows] == [(0, "1.50"), (1, "1e3"), (3, None)]
    assert [r.record for r in spark.read.parquet(f"{tmp_path}/out/quarantine/feed_lines").collect()] == ["no object"]


def test_every_snapshot_is_loaded_once_by_the_stream(spark, tmp_path):
    landing, target = str(tmp_path / "landed"), str(tmp_path / "raw")
    first = landing_table(spark, ("a.csv", HEAD + "1,MB,DO,m,5,\n"), ("b.csv.part", "x\n1"), ("c.csv", ""))
    first.write.parquet(landing)
    for expected in (1, 1, 3):
        snapshots.start_snapshot_ingest(spark, landing, first.schema, target, str(tmp_path / "state")).awaitTermination()
        assert snapshots.read_ingested(spark, target).count() == expected
        if expected == 1:
            again = landing_table(spark, ("a.csv", HEAD + "1,MB,DO,m,5,\n"), *([("new.csv", "extra,upt\nx,1\ny,2\n")] if (tmp_path / "again").exists() else []))
            (tmp_path / "again").mkdir(exist_ok=True)
            again.write.mode("append").parquet(landing)
    assert {r.extra for r in snapshots.read_ingested(spark, target).collect()} == {None, "x", "y"}
