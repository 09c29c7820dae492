from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tributary.plans import warehouse as w
from tributary.sources.store import TableStore

from .compare import assert_same

CASES = [
    (w.orders_silver_load, w.ORDERS_SILVER_LOAD_SQL),
    (w.order_items_silver_load, w.ORDER_ITEMS_SILVER_LOAD_SQL),
    (w.products_silver_load, w.PRODUCTS_SILVER_LOAD_SQL),
    (w.customer_scd2_load, w.CUSTOMER_SCD2_LOAD_SQL),
    (w.customer_current_snapshot, w.CUSTOMER_CURRENT_SNAPSHOT_SQL),
    (w.product_dimension_load, w.PRODUCT_DIMENSION_LOAD_SQL),
    (w.date_dimension_build, w.DATE_DIMENSION_BUILD_SQL),
    (w.sales_fact_load, w.SALES_FACT_LOAD_SQL),
    (w.sales_fact_current, w.SALES_FACT_CURRENT_SQL),
    (w.daily_net_sales, w.DAILY_NET_SALES_SQL),
    (w.state_net_revenue, w.STATE_NET_REVENUE_SQL),
    (w.silver_orders_violations, w.SILVER_ORDERS_VIOLATIONS_SQL),
    (w.order_item_key_violations, w.ORDER_ITEM_KEY_VIOLATIONS_SQL),
    (w.raw_orders_profile, w.RAW_ORDERS_PROFILE_SQL),
    (w.customer_quarantine, w.CUSTOMER_QUARANTINE_SQL),
    (w.order_items_contract_check, w.ORDER_ITEMS_CONTRACT_CHECK_SQL),
    (w.customer_change_audit, w.CUSTOMER_CHANGE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files(folder):
    return {str(f) for f in Path(folder).rglob("*.parquet")}


def test_silver_loads_are_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path / "wh")
    first = _rows(w.orders_silver_load(spark, sf001, warehouse_dir=root))
    files = _files(f"{root}/orders_clean")
    second = _rows(w.orders_silver_load(spark, sf001, warehouse_dir=root))
    assert first == second
    items1 = _rows(w.order_items_silver_load(spark, sf001, warehouse_dir=root))
    assert items1 == _rows(w.order_items_silver_load(spark, sf001, warehouse_dir=root))
    assert files and files == _files(f"{root}/orders_clean")


def test_a_change_rewrites_only_its_months(spark, tmp_path):
    store, columns = TableStore(spark, str(tmp_path)), "id long, at timestamp, row_hash string"
    rows = lambda *r: spark.createDataFrame([(i, datetime(2024, m, 5), h) for i, m, h in r], columns)
    assert store.read("t") is None
    store.upsert("t", rows((1, 1, "a"), (2, 2, "b"), (3, 3, "c"), (4, 4, "d")), ["id"], "at")
    before = _files(f"{tmp_path}/t")
    out = store.upsert("t", rows((1, 1, "a"), (2, 3, "x"), (5, 3, "e")), ["id"], "at")
    assert _rows(out) == _rows(store.read("t")) == _rows(rows((1, 1, "a"), (2, 3, "x"), (3, 3, "c"), (4, 4, "d"), (5, 3, "e")))
    kept = {f for f in before if "month=202401" in f or "month=202404" in f}
    assert len(kept) == 2 and _files(f"{tmp_path}/t") & before == kept
    assert _rows(store.upsert("t", rows(), ["id"], "at")) == _rows(store.read("t"))


def test_scd2_history_over_batches_has_no_violations(spark, sf001, tmp_path):
    root = str(tmp_path / "wh")
    for as_of in ["2025-06-01 00:00:00", "2025-09-01 00:00:00", "2026-01-01 00:00:00", "2026-01-01 00:00:00"]:
        history = w.customer_scd2_load(spark, sf001, as_of=as_of, warehouse_dir=root)
        report = w.scd2_violations(history).collect()[0]
        assert report["violations"] == 0, report
    keys = history.select("customer_sk").collect()
    assert len(keys) == len({r[0] for r in keys})
    # Reapplying the same batch changes nothing.
    again = w.customer_scd2_load(spark, sf001, as_of="2026-01-01 00:00:00", warehouse_dir=root)
    assert _rows(again) == _rows(history)


def test_scd2_versions_close_on_change(spark, tmp_path):
    # Made-up customers for the test.
    raw1 = spark.createDataFrame([("C1", "Ana", "a@x.io", "Rio", "RJ", "2025-12-01 10:00:00"),
                                  ("C2", "Bia", "b@x.io", "Lima", "SP", "2025-12-01")],
                                 "customer_id string, customer_name string, email string, city string, "
                                 "state string, last_update_date string")
    h1 = w.customer_history_after(raw1, None, "2026-01-01 00:00:00")
    raw2 = spark.createDataFrame([("C1", "Ana", "a@x.io", "Niterói", "RJ", "2025-12-20 08:00:00"),
                                  ("C2", "Bia", "B@X.IO", "Lima", " sp", "2025-12-21"),
                                  ("C3", "Caio", None, None, None, None)], raw1.schema)
    h2 = w.customer_history_after(raw2, h1, "2026-01-01 00:00:00").orderBy("customer_id", "effective_start")
    rows = h2.collect()
    c1 = [r for r in rows if r["customer_id"] == "C1"]
    assert [r["is_current"] for r in c1] == [False, True]
    assert c1[0]["effective_end"] == c1[1]["effective_start"]
    assert len([r for r in rows if r["customer_id"] == "C2"]) == 1  # same values after normalising
    c3 = [r for r in rows if r["customer_id"] == "C3"][0]
    assert str(c3["effective_start"]) == "2026-01-01 00:00:00"
    assert max(r["customer_sk"] for r in rows) == 4


def test_fact_keeps_item_count(spark, sf001, tmp_path):
    fact = w.sales_fact_load(spark, sf001, warehouse_dir=str(tmp_path / "wh"))
    assert fact.count() == fact.select("order_id", "product_id").distinct().count()


def test_contract_guard_stops_step(spark, sf001):
    from tributary.operators.quality import Contract, ContractViolation, guard

    df = spark.createDataFrame([(1, 5.0), (2, -1.0)], "id long, preco double")
    with pytest.raises(ContractViolation):
        guard(df, Contract(columns={"id": "bigint", "preco": "double"}, ranges={"preco": (0, None)}))


def test_nightly_run_reports_every_table(spark, sf001, tmp_path):
    report = {r["table_name"]: r for r in w.nightly_warehouse_run(spark, sf001, warehouse_dir=str(tmp_path)).collect()}
    assert report["fact_vendas"]["rows"] > 0
    assert report["dim_customer_scd"]["violations"] == 0


def test_strict_nightly_run_stops_before_the_fact(spark, sf001, tmp_path):
    from tributary.operators.quality import ContractViolation

    with pytest.raises(ContractViolation, match="orders_clean|order_items_clean"):
        w.nightly_warehouse_run(spark, sf001, warehouse_dir=str(tmp_path), strict=True)
    assert (tmp_path / "orders_clean").exists() and not (tmp_path / "fact_vendas").exists()


def test_partition_upsert_rewrites_only_touched_partitions(spark, tmp_path):
    import os

    from tributary.sources.store import upsert_partitions

    # Made-up fact rows for the test: key k in date partition d.
    schema = "k long, d int, v string"
    path = str(tmp_path / "fact")
    upsert_partitions(spark, path, spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c")], schema),
                      ["k"], "d", str(tmp_path / "s1"))
    untouched = sorted(os.listdir(tmp_path / "fact" / "d=2"))
    # Key 2 moves to partition 3 and key 1 changes; partition 2 is not touched.
    out = upsert_partitions(spark, path, spark.createDataFrame([(1, 1, "a2"), (2, 3, "b2")], schema),
                            ["k"], "d", str(tmp_path / "s2"))
    assert sorted(tuple(r) for r in out.select("k", "d", "v").collect()) == [(1, 1, "a2"), (2, 3, "b2"), (3, 2, "c")]
    assert sorted(os.listdir(tmp_path / "fact" / "d=2")) == untouched
    again = upsert_partitions(spark, path, spark.createDataFrame([(1, 1, "a2"), (2, 3, "b2")], schema),
                              ["k"], "d", str(tmp_path / "s3"))
    assert sorted(tuple(r) for r in again.select("k", "d", "v").collect()) == [(1, 1, "a2"), (2, 3, "b2"), (3, 2, "c")]


def test_sales_fact_second_run_changes_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "wh")
    first = sorted(tuple(r) for r in w.sales_fact_load(spark, sf001, warehouse_dir=root).collect())
    second = sorted(tuple(r) for r in w.sales_fact_load(spark, sf001, warehouse_dir=root).collect())
    assert first == second and len(first) > 0


def test_second_night_leaves_every_dimension_and_fact_file(spark, sf001, tmp_path):
    tables = ("orders_clean", "order_items_clean", "products_clean", "dim_customer_scd", "dim_cliente", "dim_produto", "dim_tempo",
              "fact_vendas")
    content = lambda: {f: f.stat().st_mtime_ns for t in tables for f in (tmp_path / t).rglob("*.parquet")}
    first = _rows(w.nightly_warehouse_run(spark, sf001, warehouse_dir=str(tmp_path)))
    before = content()
    assert _rows(w.nightly_warehouse_run(spark, sf001, warehouse_dir=str(tmp_path))) == first
    assert before and content() == before


def test_partition_upsert_when_a_partition_empties(spark, tmp_path):
    from tributary.sources.store import upsert_partitions

    # Made-up rows: the only row of partition "a b" moves to partition "c"; one row has no partition value.
    schema = "k long, d string, v string"
    path = tmp_path / "fact"
    upsert_partitions(spark, str(path), spark.createDataFrame([(1, "a b", "a"), (2, "c", "b"), (3, "e", "c"), (4, None, "d")], schema),
                      ["k"], "d", str(tmp_path / "s1"))
    untouched = sorted(p.name for p in (path / "d=e").iterdir())
    for run in ("s2", "s3"):
        out = upsert_partitions(spark, str(path), spark.createDataFrame([(1, "c", "a2"), (5, None, "e")], schema), ["k"], "d",
                                str(tmp_path / run))
        assert sorted(tuple(r) for r in out.select("k", "d", "v").collect()) == [
            (1, "c", "a2"), (2, "c", "b"), (3, "e", "c"), (4, None, "d"), (5, None, "e")]
        assert sorted(p.name for p in (path / "d=e").iterdir()) == untouched


def test_items_guard_names_every_failing_rule(spark):
    from tributary.operators.quality import ContractViolation

    # Made-up landed items for the test: one clean row, one with several defects.
    cols = "order_item_id string, order_id string, product_id string, quantity string, unit_price string, " \
           "discount_amount string, promotion_id string, updated_at string"
    good = spark.createDataFrame([("I1", "O1", "P1", " 3", "12,50", "1.00", None, "2025-12-01")], cols)
    assert w.guard_order_items(good) is good
    bad = spark.createDataFrame([("I2", None, "P1", "x", "-1", "5", None, "31/02/2025")], cols)
    with pytest.raises(ContractViolation) as err:
        w.guard_order_items(good.unionByName(bad))
    for rule in ("null_order_id", "quantity_type", "price_range", "discount_range", "updated_at_type"):
        assert rule in str(err.value)


def test_a_second_audit_run_adds_nothing(spark, sf001, tmp_path):
    first = w.customer_change_audit(spark, sf001, audit_dir=str(tmp_path)).count()
    assert first and w.customer_change_audit(spark, sf001, audit_dir=str(tmp_path)).count() == first
