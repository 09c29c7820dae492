"""Small made-up inputs for results that are easy to get wrong."""

import numpy as np
from pyspark.sql import functions as F
from tributary.plans import shop_marts, warehouse
from tributary.sources import files


def test_files_of_one_name_in_two_folders(spark, tmp_path):
    for folder, text in (("a", '{"n": 1}'), ("b", '{"n": ')):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "x.json").write_text(text)
    assert files.json_objects(files.json_files(spark, str(tmp_path))).count() == 1


def test_percent_is_rounded_once(spark):
    rows = spark.createDataFrame([("100004.99975", "100000"), ("0.00499975", "100"), ("-0.005", "100"), ("1", "3")], "a string, b string")
    typed = rows.select(F.col("a").cast("decimal(28,8)").alias("a"), F.col("b").cast("decimal(28,8)").alias("b"))
    assert [str(r[0]) for r in typed.select(shop_marts.percent_half_up("a", "b")).collect()] == ["100.00", "0.00", "-0.01", "33.33"]


def test_contract_reports_missing_columns_and_odd_numbers(spark):
    rows = [(1, q, p) for q, p in (("5d", "1"), ("3.0", "12f"), (" 3", "NaN"), ("2", "1,50"))]
    items = spark.createDataFrame(rows, "order_item_id int, quantity string, unit_price string")
    found = {r.rule: r.failures for r in warehouse.order_items_checks(items).collect()}
    assert (found["missing_columns"], found["quantity_type"], found["price_type"], found["null_order_id"]) == (5, 1, 2, 0)


def test_quarantine_catches_line_ends_and_tabs(spark):
    row = spark.createDataFrame([("C1", "a@b.co\n", "\t", "SP")], "customer_id string, email string, city string, state string")
    assert warehouse.quarantine(row, warehouse.quarantine_rules()).first().reasons == ["email", "city"]
