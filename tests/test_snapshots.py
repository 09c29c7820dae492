from tributary.sources.store import TableStore


def _files(folder):
    return {str(f) for f in folder.rglob("*.parquet")}


def test_one_changed_row_writes_one_bucket(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(1000).selectExpr("id", "if(id = 7, null, 'a') AS x", "if(id = 7, 'a', null) AS y")
    store.commit_changes("t", rows, "id", buckets=8)
    before = _files(tmp_path)
    assert sorted(store.commit_changes("t", rows, "id").collect()) == sorted(rows.collect()) and _files(tmp_path) == before
    # The same values in other columns are a change too.
    moved = store.read("t").selectExpr("id", "if(id = 7, 'a', x) AS x", "if(id = 7, null, y) AS y")
    after = store.commit_changes("t", moved, "id")
    new = _files(tmp_path) - before
    assert len({f.split("key_bucket=")[1][0] for f in new}) == 1 and before < _files(tmp_path)
    assert after.where("y is not null").count() == 0 and after.count() == store.read("t").count() == 1000


def test_buckets_can_empty_and_columns_can_change(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit_changes("t", spark.range(100), "id", buckets=4)
    assert [r.id for r in store.commit_changes("t", store.read("t").where("id = 5"), "id").collect()] == [5]
    assert store.commit_changes("t", store.read("t").limit(0), "id").columns == ["id"] and store.read("t").count() == 0
    assert store.commit_changes("t", spark.range(3).selectExpr("id", "id * 2 AS twice"), "id").where("twice = 4").count() == 1


def test_a_broken_off_snapshot_is_passed_over(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit_changes("t", spark.range(10), "id", buckets=2)
    spark.range(99).write.parquet(str(tmp_path / "t/v=000002/rows"))
    assert store.read("t").count() == 10
    assert store.commit_changes("t", spark.range(11), "id").count() == store.read("t").count() == 11
