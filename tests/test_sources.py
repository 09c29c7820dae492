import pytest
from pyspark.sql import functions as F
from tributary.sources import files


def test_consolidate_rejects_empty_input(spark):
    with pytest.raises(ValueError):
        files.consolidate(spark, [])


def test_consolidate_matches_by_name(spark, tmp_path):
    # Made-up extract rows for the test.
    a = spark.createDataFrame([(1, "x"), (1, "x")], "A long, B string")
    b = spark.createDataFrame([("y", 2)], "B string, A long")
    c = spark.createDataFrame([(3,)], "A long")
    paths = []
    for i, df in enumerate((a, b, c)):
        paths.append(str(tmp_path / f"e{i}"))
        df.write.parquet(paths[-1])
    got = sorted(tuple(r) for r in files.consolidate(spark, paths, ["A", "B"]).collect())
    assert got == [(1, "x"), (1, "x"), (2, "y"), (3, None)]


def test_file_inventory_lists_only_matching_files(spark, tmp_path):
    # Made-up files for the test.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.parquet").write_bytes(b"1234")
    (tmp_path / "a" / "y.csv").write_text("z")
    (tmp_path / "b.parquet").write_bytes(b"12")
    rows = {r["path"].split("/")[-1]: r["size_bytes"] for r in files.file_inventory(spark, str(tmp_path), "*.parquet").collect()}
    assert rows == {"x.parquet": 4, "b.parquet": 2}


def test_high_watermark_strictly_newer(spark, tmp_path):
    # Made-up records for the test.
    src = spark.createDataFrame([(1, "2024-01-01 00:00:00"), (2, "2024-01-02 00:00:00"), (3, "2024-01-02 00:00:00"),
                                 (4, "2024-01-03 00:00:00")], "id long, t string").withColumn("t", F.col("t").cast("timestamp"))
    target = str(tmp_path / "t")
    src.where("id <= 2").write.parquet(target)
    out = files.high_watermark_append(spark, target, src, "t")
    assert sorted(r.id for r in out.collect()) == [1, 2, 4]
    again = files.high_watermark_append(spark, target, src, "t")
    assert again.count() == 3


def test_named_view_and_table_sink(spark, tmp_path):
    from tributary.sources.views import MaterializedResult, named_view, table_sink

    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    named_view(df, "vista_teste", cache=True)
    assert spark.sql("SELECT count(*) FROM vista_teste").collect()[0][0] == 2
    spark.sql("UNCACHE TABLE vista_teste")
    t = table_sink(df, "tabela_teste", str(tmp_path / "t"))
    assert sorted(r.id for r in t.collect()) == [1, 2]
    src = tmp_path / "src"
    df.write.parquet(str(src))
    view = MaterializedResult(spark, str(tmp_path / "views"), "n", lambda: spark.read.parquet(str(src)).groupBy().count())
    assert view.refresh().collect()[0][0] == 2
    df.write.mode("append").parquet(str(src))
    assert view.read().collect()[0][0] == 2
    assert view.refresh().collect()[0][0] == 4
    spark.sql("DROP TABLE IF EXISTS tabela_teste")


def test_inferred_csv_keeps_values(spark, tmp_path):
    # Made-up values for the test: codes that look like numbers, and text that needs quoting.
    rows = [("007", "5d", 1, 2.5, ' a, "b"\\', True, None), ("12", "7", -3, 1e10, "x\ny\r\nz\r", False, "a"), ("3", "8", None, 0.1, "", None, "")]
    df = spark.createDataFrame(rows, "code string, size string, n int, x double, note string, ok boolean, `odd name` string")
    df.write.options(**files.QUOTED_CSV).csv(f"{tmp_path}/csv")
    back = files.inferred_csv_scan(spark, f"{tmp_path}/csv")
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_json_files_are_opened_once_and_judged_strictly(spark, tmp_path):
    from tributary.sources import files

    # Made-up contents; every second one is unreadable on purpose.
    contents = [b'{"a": 1}', b'{"a": ', b'[{"a": 1}, {"a": 2}]', b'[{"a": 1}, null]', b"[]", b'{"a": "x\ny"}', b"{}", b'{"a": "\xff"}']
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.json").write_bytes(content)
    found = files.json_files(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1 and "Exchange" not in plan
    assert sorted(r.file_name for r in found.where("doc is not null").collect()) == ["0.json", "2.json", "4.json", "6.json"]
    assert files.json_objects(found).count() == 4
