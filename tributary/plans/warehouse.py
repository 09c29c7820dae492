"""The nightly warehouse: landed bronze text to silver tables, dimensions, facts and checks.

Bronze tables hold every column as nullable text, as landed.  Silver tables
are typed, deduplicated and carry a change hash; they are merged by hash, so
rerunning a load with the same input changes nothing.  ``as_of`` stands in for
the wall clock everywhere.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import TIMESTAMP_LAYOUTS, hash_text, parse_decimal, parse_timestamp, row_hash, strip_blank
from ..operators.quality import ContractViolation
from ..operators.ranking import newest_per_key
from ..operators.sequence import neighbour_values
from ..operators.warehouse import (OPEN_END, UNKNOWN_START, assign_surrogate_keys, hash_upsert, lookback,
                                   lookback_start, max_key, scd2_apply, with_unknown_member)
from ..session import new_work_dir
from ..sources.store import TableStore, upsert_partitions
from ..tables import Tables

DEFAULT_AS_OF = "2026-01-01 00:00:00"
ORDER_LOOKBACK_DAYS = 60
CUSTOMER_LOOKBACK_DAYS = 90

# Order statuses the silver checks accept (after trim and upper case).
ORDER_STATUSES = ["DELIVERED", "SHIPPED", "PROCESSING", "CANCELLED", "RETURNED"]
# Portuguese names of the date dimension, Monday first and January first.
WEEKDAY_NAMES_MONDAY_FIRST = ["segunda-feira", "terça-feira", "quarta-feira", "quinta-feira",
                              "sexta-feira", "sábado", "domingo"]
MONTH_NAMES = ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto",
               "setembro", "outubro", "novembro", "dezembro"]
# Brazilian state codes accepted by the customer quarantine.
STATE_CODES = ["AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
               "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO"]


def _duck_ts(expr: str) -> str:
    """DuckDB text for the eight accepted date layouts (for the SQL kept beside the jobs)."""
    fmts = [f.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d").replace("HH", "%H")
            .replace("mm", "%M").replace("ss", "%S") for f in TIMESTAMP_LAYOUTS]
    return "coalesce(" + ", ".join(f"try_strptime({expr}, '{f}')" for f in fmts) + ")"


def _store(spark: SparkSession, warehouse_dir: str | None) -> TableStore:
    return TableStore(spark, warehouse_dir or new_work_dir(spark, "warehouse"))


# ------------------------------------------------------------------ silver: orders

def stage_orders(raw: DataFrame, as_of: str) -> DataFrame:
    """Typed, normalised, 60-day, one-row-per-id orders with their change hash."""
    typed = raw.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", parse_timestamp("order_date").alias("order_date"),
        F.upper(F.trim("order_status")).alias("order_status"),
        parse_decimal("total_amount").alias("total_amount"))
    recent = lookback(typed, "order_date", ORDER_LOOKBACK_DAYS, as_of)
    one = newest_per_key(recent, ["order_id"], ["order_date", "customer_id", "order_status", "total_amount"])
    return one.withColumn("row_hash", row_hash([
        hash_text("customer_id"), hash_text("order_date", "date"), hash_text("order_status"),
        hash_text("total_amount", "number")]))


def _merge_orders(store: TableStore, raw: DataFrame, as_of: str) -> DataFrame:
    return store.upsert("orders_clean", stage_orders(raw, as_of), ["order_id"], "order_date")


def orders_silver_load(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                       warehouse_dir: str | None = None) -> DataFrame:
    """Clean landed orders and upsert them into the silver orders table."""
    return _merge_orders(_store(spark, warehouse_dir), Tables(spark, tables_dir).raw_orders, as_of)


ORDERS_SILVER_LOAD_SQL = f"""
WITH t AS (
  SELECT order_id, customer_id, {_duck_ts('order_date')} AS order_date, upper(trim(order_status)) AS order_status,
         TRY_CAST(trim(replace(total_amount, ',', '.')) AS DECIMAL(18,2)) AS total_amount
  FROM raw_orders WHERE order_id IS NOT NULL),
r AS (SELECT * FROM t WHERE order_date >= TIMESTAMP '2026-01-01' - INTERVAL 60 DAY),
d AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn FROM r)
SELECT order_id, customer_id, order_date, order_status, total_amount,
       sha256(coalesce(customer_id, '') || '||' || coalesce(strftime(order_date, '%Y-%m-%d'), '') || '||'
              || coalesce(order_status, '') || '||' || coalesce(CAST(total_amount AS VARCHAR), '0.00')) AS row_hash
FROM d WHERE rn = 1
"""


# ------------------------------------------------------------------ silver: items

def stage_order_items(raw: DataFrame, as_of: str) -> DataFrame:
    """Typed, 60-day, one-row-per-(order, product) items with their change hash."""
    typed = raw.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_item_id", "order_id", "product_id", parse_decimal("quantity").alias("quantity"),
        parse_decimal("unit_price").alias("unit_price"),
        F.coalesce(parse_decimal("discount_amount"), F.lit(0).cast("decimal(18,2)")).alias("discount_amount"),
        "promotion_id", parse_timestamp("updated_at").alias("updated_at"))
    recent = lookback(typed, "updated_at", ORDER_LOOKBACK_DAYS, as_of)
    one = newest_per_key(recent, ["order_id", "product_id"],
                         ["updated_at", "order_item_id", "quantity", "unit_price", "discount_amount",
                          "promotion_id"])
    return one.withColumn("row_hash", row_hash([
        hash_text("quantity", "number"), hash_text("unit_price", "number"),
        hash_text("discount_amount", "number"), hash_text("updated_at", "timestamp")]))


def _merge_items(store: TableStore, raw: DataFrame, as_of: str) -> DataFrame:
    return store.upsert("order_items_clean", stage_order_items(raw, as_of), ["order_id", "product_id"], "updated_at")


def order_items_silver_load(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                            warehouse_dir: str | None = None) -> DataFrame:
    """Clean landed order items and upsert them into the silver items table."""
    return _merge_items(_store(spark, warehouse_dir), Tables(spark, tables_dir).raw_order_items, as_of)


ORDER_ITEMS_SILVER_LOAD_SQL = f"""
WITH t AS (
  SELECT order_item_id, order_id, product_id,
         TRY_CAST(trim(replace(quantity, ',', '.')) AS DECIMAL(18,2)) AS quantity,
         TRY_CAST(trim(replace(unit_price, ',', '.')) AS DECIMAL(18,2)) AS unit_price,
         coalesce(TRY_CAST(trim(replace(discount_amount, ',', '.')) AS DECIMAL(18,2)), 0) AS discount_amount,
         promotion_id, {_duck_ts('updated_at')} AS updated_at
  FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
r AS (SELECT * FROM t WHERE updated_at >= TIMESTAMP '2026-01-01' - INTERVAL 60 DAY),
d AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY updated_at DESC NULLS LAST,
        order_item_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
        discount_amount DESC NULLS LAST, promotion_id DESC NULLS LAST) AS rn FROM r)
SELECT order_item_id, order_id, product_id, quantity, unit_price, CAST(discount_amount AS DECIMAL(18,2))
         AS discount_amount, promotion_id, updated_at,
       sha256(coalesce(CAST(quantity AS VARCHAR), '0.00') || '||' || coalesce(CAST(unit_price AS VARCHAR), '0.00')
              || '||' || coalesce(CAST(discount_amount AS VARCHAR), '0.00') || '||'
              || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S'), '')) AS row_hash
FROM d WHERE rn = 1
"""


# ------------------------------------------------------------------ silver: products

def stage_products(raw: DataFrame) -> DataFrame:
    """Typed one-row-per-product products with their change hash; no look-back."""
    typed = raw.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "category", "subcategory", "brand",
        parse_decimal("cost_price").alias("cost_price"), parse_decimal("list_price").alias("list_price"),
        F.upper("is_active").alias("is_active"), parse_timestamp("last_update").alias("last_update"))
    one = newest_per_key(typed, ["product_id"],
                         ["last_update", "product_name", "category", "subcategory", "brand", "list_price",
                          "cost_price", "is_active"])
    return one.withColumn("row_hash", row_hash([
        hash_text("product_name"), hash_text("category"), hash_text("subcategory"), hash_text("brand"),
        hash_text("cost_price", "number"), hash_text("list_price", "number"), hash_text("is_active"),
        hash_text("last_update", "timestamp")]))


def products_silver_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Clean landed products and upsert them into the silver products table."""
    store = _store(spark, warehouse_dir)
    staged = stage_products(Tables(spark, tables_dir).raw_products)
    return store.commit_changes("products_clean", hash_upsert(store.read("products_clean"), staged, ["product_id"]), "product_id")


PRODUCTS_SILVER_LOAD_SQL = f"""
WITH t AS (
  SELECT product_id, product_name, category, subcategory, brand,
         TRY_CAST(trim(replace(cost_price, ',', '.')) AS DECIMAL(18,2)) AS cost_price,
         TRY_CAST(trim(replace(list_price, ',', '.')) AS DECIMAL(18,2)) AS list_price,
         upper(is_active) AS is_active, {_duck_ts('last_update')} AS last_update
  FROM raw_products WHERE product_id IS NOT NULL),
d AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_update DESC NULLS LAST,
        product_name DESC NULLS LAST, category DESC NULLS LAST, subcategory DESC NULLS LAST,
        brand DESC NULLS LAST, list_price DESC NULLS LAST, cost_price DESC NULLS LAST,
        is_active DESC NULLS LAST) AS rn FROM t)
SELECT product_id, product_name, category, subcategory, brand, cost_price, list_price, is_active, last_update,
       sha256(coalesce(product_name, '') || '||' || coalesce(category, '') || '||' || coalesce(subcategory, '')
              || '||' || coalesce(brand, '') || '||' || coalesce(CAST(cost_price AS VARCHAR), '0.00') || '||'
              || coalesce(CAST(list_price AS VARCHAR), '0.00') || '||' || coalesce(is_active, '') || '||'
              || coalesce(strftime(last_update, '%Y-%m-%d %H:%M:%S'), '')) AS row_hash
FROM d WHERE rn = 1
"""


# ------------------------------------------------------------------ customer history

CUSTOMER_ATTRS = ["customer_name", "email", "city", "state"]


def stage_customers(raw: DataFrame, as_of: str) -> DataFrame:
    """The newest change per customer in the 90-day window, with hash and change time."""
    typed = raw.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_name", F.lower("email").alias("email"), "city",
        F.upper(F.trim("state")).alias("state"), parse_timestamp("last_update_date").alias("_ts"))
    typed = typed.withColumn("change_time", F.coalesce("_ts", F.lit(as_of).cast("timestamp")))
    recent = typed.where(F.col("change_time") >= lookback_start(as_of, CUSTOMER_LOOKBACK_DAYS))
    one = newest_per_key(recent, ["customer_id"], ["_ts", *CUSTOMER_ATTRS, "change_time"])
    return one.drop("_ts").withColumn("row_hash", row_hash([hash_text(c) for c in CUSTOMER_ATTRS]))


def customer_history_after(raw: DataFrame, history: DataFrame | None, as_of: str) -> DataFrame:
    return scd2_apply(history, stage_customers(raw, as_of), "customer_id", "row_hash", "change_time",
                      CUSTOMER_ATTRS, "customer_sk")


def customer_scd2_load(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                       warehouse_dir: str | None = None) -> DataFrame:
    """Apply one batch of landed customer changes to the type-2 customer history."""
    store = _store(spark, warehouse_dir)
    raw = Tables(spark, tables_dir).raw_customers
    return store.commit_changes("dim_customer_scd", customer_history_after(raw, store.read("dim_customer_scd"), as_of), "customer_id")


_CUSTOMER_STAGE_SQL = f"""
t AS (
  SELECT customer_id, customer_name, lower(email) AS email, city, upper(trim(state)) AS state,
         {_duck_ts('last_update_date')} AS ts
  FROM raw_customers WHERE customer_id IS NOT NULL),
r AS (SELECT *, coalesce(ts, TIMESTAMP '2026-01-01') AS change_time FROM t
      WHERE coalesce(ts, TIMESTAMP '2026-01-01') >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY),
d AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC NULLS LAST,
        customer_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) AS rn
      FROM r),
s AS (SELECT customer_id, customer_name, email, city, state, change_time,
             sha256(coalesce(customer_name, '') || '||' || coalesce(email, '') || '||' || coalesce(city, '')
                    || '||' || coalesce(state, '')) AS row_hash FROM d WHERE rn = 1)"""

CUSTOMER_SCD2_LOAD_SQL = f"""
WITH {_CUSTOMER_STAGE_SQL}
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk, customer_id, customer_name, email,
       city, state, row_hash, change_time AS effective_start, TIMESTAMP '9999-12-31 00:00:00' AS effective_end,
       true AS is_current
FROM s
"""


def current_snapshot(history: DataFrame) -> DataFrame:
    """Current versions by natural key, missing hashes backfilled, plus the unknown member."""
    backfill = row_hash([hash_text("customer_name"), hash_text(F.lower("email")), hash_text("city"),
                         hash_text(F.upper(F.trim("state")))])
    current = history.where("is_current").withColumn("row_hash", F.coalesce("row_hash", backfill))
    return with_unknown_member(current, "customer_sk", "customer_id", {
        "effective_start": F.lit(UNKNOWN_START).cast("timestamp"),
        "effective_end": F.lit(OPEN_END).cast("timestamp"), "is_current": F.lit(True)})


def customer_current_snapshot(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                              warehouse_dir: str | None = None) -> DataFrame:
    """Publish the current customer dimension and the full history keyed by surrogate key."""
    store = _store(spark, warehouse_dir)
    history = store.read("dim_customer_scd")
    if history is None:
        history = store.commit_changes("dim_customer_scd",
                                       customer_history_after(Tables(spark, tables_dir).raw_customers, None, as_of), "customer_id")
    store.commit_changes("dim_cliente_scd", with_unknown_member(history, "customer_sk", "customer_id", {
        "effective_start": F.lit(UNKNOWN_START).cast("timestamp"),
        "effective_end": F.lit(OPEN_END).cast("timestamp"), "is_current": F.lit(True)}), "customer_id")
    return store.commit_changes("dim_cliente", current_snapshot(history), "customer_id")


CUSTOMER_CURRENT_SNAPSHOT_SQL = CUSTOMER_SCD2_LOAD_SQL + """
UNION ALL
SELECT 0, '0', NULL, NULL, NULL, NULL, NULL, TIMESTAMP '1900-01-01', TIMESTAMP '9999-12-31', true
"""


# ------------------------------------------------------------------ dimensions

def product_dimension_next(silver: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Type-1 product dimension: attributes overwritten, surrogate keys given once and kept."""
    attrs = [c for c in silver.columns if c != "product_id"]
    if existing is None:
        keyed = assign_surrogate_keys(silver, "product_sk", [("product_id", False)])
        return with_unknown_member(keyed.select("product_sk", "product_id", *attrs), "product_sk", "product_id")
    old_keys = existing.select("product_id", "product_sk")
    updated = silver.join(old_keys, "product_id", "inner").select("product_sk", "product_id", *attrs)
    fresh = silver.join(old_keys, "product_id", "left_anti")
    top = max_key(existing, "product_sk")
    fresh_keyed = (assign_surrogate_keys(fresh, "product_sk", [("product_id", False)])
                   .crossJoin(F.broadcast(top))
                   .withColumn("product_sk", F.col("product_sk") + F.col("_max_key"))
                   .select("product_sk", "product_id", *attrs))
    untouched = existing.join(silver.select("product_id"), "product_id", "left_anti") \
        .select("product_sk", "product_id", *attrs)
    return with_unknown_member(updated.unionByName(fresh_keyed).unionByName(untouched),
                               "product_sk", "product_id")


def product_dimension_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Maintain the type-1 product dimension from silver products."""
    store = _store(spark, warehouse_dir)
    silver = store.read("products_clean")
    if silver is None:
        silver = store.commit_changes("products_clean", stage_products(Tables(spark, tables_dir).raw_products), "product_id")
    return store.commit_changes("dim_produto", product_dimension_next(silver, store.read("dim_produto")), "product_id")


PRODUCT_DIMENSION_LOAD_SQL = f"""
WITH p AS ({PRODUCTS_SILVER_LOAD_SQL})
SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_sk, product_id, product_name, category,
       subcategory, brand, cost_price, list_price, is_active, last_update, row_hash FROM p
UNION ALL
SELECT 0, '0', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
"""


def date_dimension(dates: DataFrame, col: str) -> DataFrame:
    """One row per day from the first to the last date (2019-01-01..2030-12-31 when empty).

    The bounds are a one-row aggregate; the days are generated from them, so
    the dimension grows with the covered time span, not with the facts.
    """
    bounds = dates.agg(F.min(F.to_date(col)).alias("_lo"), F.max(F.to_date(col)).alias("_hi")).select(
        F.coalesce("_lo", F.lit("2019-01-01").cast("date")).alias("_lo"),
        F.coalesce("_hi", F.lit("2030-12-31").cast("date")).alias("_hi"))
    d = F.col("full_date")
    weekday = F.weekday(d) + 1  # Monday 1 .. Sunday 7
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("full_date")).select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), "full_date",
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), weekday.cast("int").alias("weekday"),
        F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES_MONDAY_FIRST]), weekday.cast("int"))
        .alias("weekday_name"),
        F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(d)).alias("month_name"),
        (weekday >= 6).alias("is_weekend"))


def date_dimension_build(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Calendar dimension over the silver order dates."""
    store = _store(spark, warehouse_dir)
    orders = store.read("orders_clean")
    if orders is None:
        orders = _merge_orders(store, Tables(spark, tables_dir).raw_orders, as_of)
    return store.commit_changes("dim_tempo", date_dimension(orders, "order_date"), "date_key")


DATE_DIMENSION_BUILD_SQL = f"""
WITH o AS ({ORDERS_SILVER_LOAD_SQL}),
b AS (SELECT coalesce(min(CAST(order_date AS DATE)), DATE '2019-01-01') AS lo,
             coalesce(max(CAST(order_date AS DATE)), DATE '2030-12-31') AS hi FROM o),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day,
       CAST(isodow(full_date) AS INTEGER) AS weekday,
       ['segunda-feira','terça-feira','quarta-feira','quinta-feira','sexta-feira','sábado','domingo'][isodow(full_date)]
         AS weekday_name,
       ['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro',
        'dezembro'][month(full_date)] AS month_name,
       isodow(full_date) >= 6 AS is_weekend
FROM days
"""


# ------------------------------------------------------------------ facts

FACT_COLUMNS = ["order_id", "product_id", "order_item_id", "date_key", "customer_sk", "product_sk",
                "order_status", "quantity", "unit_price", "discount_amount", "gross_amount", "net_amount"]


def _fact_base(items: DataFrame, orders: DataFrame, dates: DataFrame, products: DataFrame,
               as_of: str) -> DataFrame:
    recent = orders.where(F.col("order_date") >= lookback_start(as_of, ORDER_LOOKBACK_DAYS)).select(
        "order_id", "customer_id", "order_date", "order_status",
        F.date_format("order_date", "yyyyMMdd").cast("int").alias("date_key"))
    base = (items.select("order_id", "product_id", "order_item_id", "quantity", "unit_price", "discount_amount")
            .join(recent, "order_id")
            .join(dates.select("date_key"), "date_key", "left_semi")
            .join(products.where(F.col("product_sk") != 0).select("product_id", "product_sk"), "product_id", "left"))
    gross = (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)")
    return base.withColumn("product_sk", F.coalesce("product_sk", F.lit(0).cast("long"))) \
        .withColumn("gross_amount", gross) \
        .withColumn("net_amount", (gross - F.col("discount_amount")).cast("decimal(38,4)"))


def sales_fact(items: DataFrame, orders: DataFrame, dates: DataFrame, products: DataFrame,
               history: DataFrame, as_of: str) -> DataFrame:
    """Item-grain fact with the customer version valid on the order date.

    The version lookup is a left equi-join on the customer id with the
    half-open validity range ``[start, end)`` as a residual condition; the
    ranges of one key never overlap, so each item matches at most one version.
    """
    base = _fact_base(items, orders, dates, products, as_of)
    versions = history.where(F.col("customer_sk") != 0).select(
        F.col("customer_id").alias("_cid"), "customer_sk", "effective_start", "effective_end")
    cond = ((base.customer_id == versions._cid) & (versions.effective_start <= base.order_date)
            & (base.order_date < versions.effective_end))
    joined = base.join(versions, cond, "left")
    return joined.withColumn("customer_sk", F.coalesce("customer_sk", F.lit(0).cast("long"))).select(*FACT_COLUMNS)


def sales_fact_current_rows(items: DataFrame, orders: DataFrame, dates: DataFrame, products: DataFrame,
                            snapshot: DataFrame, as_of: str) -> DataFrame:
    """Item-grain fact attached to each customer's current version instead."""
    base = _fact_base(items, orders, dates, products, as_of)
    current = (snapshot.where(F.col("customer_sk") != 0)
               .groupBy("customer_id").agg(F.max("customer_sk").alias("customer_sk")))
    joined = base.join(current, "customer_id", "left")
    return joined.withColumn("customer_sk", F.coalesce("customer_sk", F.lit(0).cast("long"))).select(*FACT_COLUMNS)


def _concurrently(steps: dict) -> dict:
    """Run independent table builds as concurrent Spark jobs; the Spark driver only schedules them."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def build_dimensions(spark: SparkSession, tables_dir: str, as_of: str, store: TableStore) -> dict[str, DataFrame]:
    """Silver tables and dimensions for one ``as_of``, each committed to the store.

    Builds that do not depend on each other run as concurrent jobs, in three
    stages: the silver tables and the customer history; then the snapshot,
    product and date dimensions; the caller then loads the fact.
    """
    t = Tables(spark, tables_dir)
    out = _concurrently({
        "orders": lambda: _merge_orders(store, t.raw_orders, as_of),
        "items": lambda: _merge_items(store, t.raw_order_items, as_of),
        "products_clean": lambda: store.commit_changes("products_clean", hash_upsert(
            store.read("products_clean"), stage_products(t.raw_products), ["product_id"]), "product_id"),
        "history": lambda: store.commit_changes("dim_customer_scd", customer_history_after(
            t.raw_customers, store.read("dim_customer_scd"), as_of), "customer_id"),
    })
    out.update(_concurrently({
        "snapshot": lambda: store.commit_changes("dim_cliente", current_snapshot(out["history"]), "customer_id"),
        "products": lambda: store.commit_changes("dim_produto", product_dimension_next(
            out["products_clean"], store.read("dim_produto")), "product_id"),
        "dates": lambda: store.commit_changes("dim_tempo", date_dimension(out["orders"], "order_date"), "date_key"),
    }))
    return out


def sales_fact_load(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Item-grain sales fact of the last 60 days, upserted into the fact partitioned by order date.

    Only the date partitions of new or changed rows are rewritten.
    """
    store = _store(spark, warehouse_dir)
    d = build_dimensions(spark, tables_dir, as_of, store)
    fact = sales_fact(d["items"], d["orders"], d["dates"], d["products"], d["history"], as_of)
    staging = new_work_dir(spark, "fact-staging")
    return upsert_partitions(spark, f"{store.root}/fact_vendas", fact, ["order_id", "product_id"], "date_key",
                             staging).select(*FACT_COLUMNS)


def sales_fact_current(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                       warehouse_dir: str | None = None) -> DataFrame:
    """The same fact attached to the customers' current versions."""
    store = _store(spark, warehouse_dir)
    d = build_dimensions(spark, tables_dir, as_of, store)
    fact = sales_fact_current_rows(d["items"], d["orders"], d["dates"], d["products"], d["snapshot"], as_of)
    return store.commit("fact_vendas_atual", fact, partition_by=["date_key"]).select(*FACT_COLUMNS)


def daily_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    return fact.join(dates.select("date_key", "full_date"), "date_key").groupBy("full_date").agg(
        F.sum("net_amount").cast("decimal(38,4)").alias("net_revenue"),
        F.sum("quantity").cast("decimal(38,2)").alias("units"), F.count("*").alias("line_count"))


def state_revenue(fact: DataFrame, dates: DataFrame, history: DataFrame) -> DataFrame:
    states = history.where(F.col("customer_sk") != 0).select("customer_sk", "state")
    return (fact.join(dates.select("date_key", "full_date"), "date_key")
            .join(states, "customer_sk", "left")
            .groupBy("full_date", "state").agg(F.sum("net_amount").cast("decimal(38,4)").alias("net_revenue"),
                                               F.count_distinct("order_id").alias("order_count")))


def daily_net_sales(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Daily net revenue and units from the sales fact (the dashboard view)."""
    store = _store(spark, warehouse_dir)
    d = build_dimensions(spark, tables_dir, as_of, store)
    fact = sales_fact(d["items"], d["orders"], d["dates"], d["products"], d["history"], as_of)
    return daily_sales(fact, d["dates"])


def state_net_revenue(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Net revenue per day and customer state, by the customer version recorded on the sale."""
    store = _store(spark, warehouse_dir)
    d = build_dimensions(spark, tables_dir, as_of, store)
    fact = sales_fact(d["items"], d["orders"], d["dates"], d["products"], d["history"], as_of)
    return state_revenue(fact, d["dates"], d["history"])


def _fact_sql(customer_match: str) -> str:
    return f"""
WITH o AS ({ORDERS_SILVER_LOAD_SQL}),
i AS ({ORDER_ITEMS_SILVER_LOAD_SQL}),
p AS ({PRODUCT_DIMENSION_LOAD_SQL}),
dd AS ({DATE_DIMENSION_BUILD_SQL}),
h AS ({CUSTOMER_SCD2_LOAD_SQL}),
f AS (
  SELECT i.order_id, i.product_id, i.order_item_id, CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key,
         coalesce(h.customer_sk, 0) AS customer_sk, coalesce(p.product_sk, 0) AS product_sk, o.order_status,
         i.quantity, i.unit_price, i.discount_amount,
         CAST(i.quantity * i.unit_price AS DECIMAL(38,4)) AS gross_amount,
         CAST(i.quantity * i.unit_price - i.discount_amount AS DECIMAL(38,4)) AS net_amount
  FROM i JOIN o ON o.order_id = i.order_id
  LEFT JOIN p ON p.product_id = i.product_id AND p.product_sk <> 0
  LEFT JOIN h ON h.customer_id = o.customer_id {customer_match}
  WHERE o.order_date >= TIMESTAMP '2026-01-01' - INTERVAL 60 DAY
    AND CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) IN (SELECT date_key FROM dd))"""


_FACT_SQL = _fact_sql("AND h.effective_start <= o.order_date AND o.order_date < h.effective_end")

SALES_FACT_LOAD_SQL = _FACT_SQL + "\nSELECT * FROM f\n"

SALES_FACT_CURRENT_SQL = _fact_sql("AND h.is_current") + "\nSELECT * FROM f\n"

DAILY_NET_SALES_SQL = _FACT_SQL + """
SELECT dd.full_date, CAST(sum(f.net_amount) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(f.quantity) AS DECIMAL(38,2)) AS units, count(*) AS line_count
FROM f JOIN dd ON dd.date_key = f.date_key GROUP BY 1
"""

STATE_NET_REVENUE_SQL = _FACT_SQL + """
SELECT dd.full_date, h.state, CAST(sum(f.net_amount) AS DECIMAL(38,4)) AS net_revenue,
       count(DISTINCT f.order_id) AS order_count
FROM f JOIN dd ON dd.date_key = f.date_key LEFT JOIN h ON h.customer_sk = f.customer_sk
GROUP BY 1, 2
"""


# ------------------------------------------------------------------ checks

def orders_violations(orders: DataFrame) -> DataFrame:
    dup = orders.groupBy("order_id").count().where("count > 1").agg(F.count("*").alias("d"))
    rows = orders.agg(
        F.count_if(F.col("order_id").isNull() | F.col("order_date").isNull() | F.col("order_status").isNull()
                   | F.col("total_amount").isNull()).alias("n"),
        F.count_if(F.col("order_status").isNotNull()
                   & ~F.upper(F.trim("order_status")).isin(*ORDER_STATUSES)).alias("b"),
        F.count_if(F.col("total_amount") < 0).alias("neg"))
    return dup.crossJoin(rows).select(F.lit("orders_clean").alias("table_name"), F.col("d").alias("duplicate_groups"),
                                      F.col("n").alias("null_rows"), F.col("b").alias("bad_status"),
                                      F.col("neg").alias("negative_rows"))


def items_violations(items: DataFrame) -> DataFrame:
    dup = items.groupBy("order_id", "product_id").count().where("count > 1").agg(F.count("*").alias("d"))
    rows = items.agg(
        F.count_if(F.col("order_id").isNull() | F.col("product_id").isNull() | F.col("quantity").isNull()
                   | F.col("unit_price").isNull() | F.col("updated_at").isNull()).alias("n"),
        F.count_if((F.col("quantity") < 0) | (F.col("unit_price") < 0) | (F.col("discount_amount") < 0))
        .alias("neg"))
    return dup.crossJoin(rows).select(F.lit("order_items_clean").alias("table_name"),
                                      F.col("d").alias("duplicate_groups"), F.col("n").alias("null_rows"),
                                      F.lit(0).cast("long").alias("bad_status"), F.col("neg").alias("negative_rows"))


def with_alert(df: DataFrame, counts: list[str]) -> DataFrame:
    total = sum((F.col(c) for c in counts[1:]), F.col(counts[0]))
    return df.withColumn("violations", total.cast("long")).withColumn("alert", F.col("violations") >= 1)


def silver_orders_violations(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                             warehouse_dir: str | None = None) -> DataFrame:
    """Violation counts over the silver orders and items tables, alerting at one or more."""
    t = Tables(spark, tables_dir)
    store = _store(spark, warehouse_dir)
    orders = store.read("orders_clean") or _merge_orders(store, t.raw_orders, as_of)
    items = store.read("order_items_clean") or _merge_items(store, t.raw_order_items, as_of)
    both = orders_violations(orders).unionByName(items_violations(items))
    return with_alert(both, ["duplicate_groups", "null_rows", "bad_status", "negative_rows"])


SILVER_ORDERS_VIOLATIONS_SQL = f"""
WITH o AS ({ORDERS_SILVER_LOAD_SQL}), i AS ({ORDER_ITEMS_SILVER_LOAD_SQL}),
c AS (
  SELECT 'orders_clean' AS table_name,
    (SELECT count(*) FROM (SELECT order_id FROM o GROUP BY 1 HAVING count(*) > 1)) AS duplicate_groups,
    (SELECT count(*) FROM o WHERE order_id IS NULL OR order_date IS NULL OR order_status IS NULL
       OR total_amount IS NULL) AS null_rows,
    (SELECT count(*) FROM o WHERE order_status IS NOT NULL AND upper(trim(order_status)) NOT IN
       ('DELIVERED','SHIPPED','PROCESSING','CANCELLED','RETURNED')) AS bad_status,
    (SELECT count(*) FROM o WHERE total_amount < 0) AS negative_rows
  UNION ALL
  SELECT 'order_items_clean',
    (SELECT count(*) FROM (SELECT order_id, product_id FROM i GROUP BY 1, 2 HAVING count(*) > 1)),
    (SELECT count(*) FROM i WHERE order_id IS NULL OR product_id IS NULL OR quantity IS NULL
       OR unit_price IS NULL OR updated_at IS NULL),
    0,
    (SELECT count(*) FROM i WHERE quantity < 0 OR unit_price < 0 OR discount_amount < 0))
SELECT *, duplicate_groups + null_rows + bad_status + negative_rows AS violations,
       duplicate_groups + null_rows + bad_status + negative_rows >= 1 AS alert FROM c
"""


def scd2_violations(history: DataFrame, key: str = "customer_id") -> DataFrame:
    """Counts of broken type-2 invariants over a history table, in one row.

    The overlap check compares each version with the next one of its key;
    the per-key windows hold one key's versions, a small set.
    """
    multi = (history.where("is_current").groupBy(key).count().where("count > 1")
             .agg(F.count("*").alias("multi_current")))
    w = Window.partitionBy(key).orderBy("effective_start", "effective_end")
    nxt = history.select("*", F.lead("effective_start").over(w).alias("_next_start"))
    rows = nxt.agg(
        F.count_if(F.col("effective_start") >= F.col("effective_end")).alias("bad_interval"),
        F.count_if(F.col("_next_start") < F.col("effective_end")).alias("overlaps"),
        F.count_if(F.col("row_hash").isNull()).alias("null_hash"),
        F.count_if(F.col("is_current") & (F.col("effective_end") != F.lit(OPEN_END).cast("timestamp")))
        .alias("bad_open_end"))
    out = multi.crossJoin(rows)
    return with_alert(out, ["multi_current", "bad_interval", "overlaps", "null_hash", "bad_open_end"])


def customer_scd2_violations(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                             warehouse_dir: str | None = None) -> DataFrame:
    """Check the customer type-2 history for broken invariants."""
    store = _store(spark, warehouse_dir)
    history = store.read("dim_customer_scd")
    if history is None:
        history = store.commit_changes("dim_customer_scd",
                                       customer_history_after(Tables(spark, tables_dir).raw_customers, None, as_of), "customer_id")
    return scd2_violations(history)


def order_item_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated item ids and item rows whose order is missing, replacing key constraints."""
    t = Tables(spark, tables_dir)
    items = t.raw_order_items
    dup = (items.where(F.col("order_item_id").isNotNull()).groupBy("order_item_id").count().where("count > 1")
           .select(F.lit("duplicate_key").alias("kind"), F.col("order_item_id").alias("key_value"),
                   F.col("count").alias("row_count")))
    orders = t.raw_orders.where(F.col("order_id").isNotNull()).select("order_id")
    orphan = (items.where(F.col("order_id").isNotNull()).groupBy("order_id").count()
              .join(orders, "order_id", "left_anti")
              .select(F.lit("orphan_order").alias("kind"), F.col("order_id").alias("key_value"),
                      F.col("count").alias("row_count")))
    return dup.unionByName(orphan)


ORDER_ITEM_KEY_VIOLATIONS_SQL = """
SELECT 'duplicate_key' AS kind, order_item_id AS key_value, count(*) AS row_count FROM raw_order_items
WHERE order_item_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'orphan_order', order_id, count(*) FROM raw_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
GROUP BY 2
"""


def profile(df: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct values per column, and whole-row duplicates beyond the first."""
    per_col = df.agg(F.count("*").alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
                     *[F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(df.columns)])
    distinct_rows = df.distinct().agg(F.count("*").alias("_distinct"))
    wide = per_col.crossJoin(distinct_rows)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                              F.col(f"_n{i}").alias("null_count"), F.col(f"_d{i}").alias("distinct_count"),
                              (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows"))
                     for i, c in enumerate(df.columns)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def raw_orders_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the landed orders."""
    return profile(Tables(spark, tables_dir).raw_orders)


RAW_ORDERS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS duplicate_rows FROM raw_orders"
    for c in ["order_id", "customer_id", "order_date", "order_status", "total_amount"])


EMAIL_SHAPE = r"\A[^\s@]+@[^\s@]+\.[^\s@]+\z"


def quarantine_rules() -> list[tuple[str, Column]]:
    """Rule name and failure condition, in reporting order."""
    return [
        ("email", F.col("email").isNull() | ~F.lower("email").rlike(EMAIL_SHAPE)),
        ("state", F.col("state").isNull() | ~F.col("state").isin(*STATE_CODES)),
        ("city", F.col("city").isNull() | (strip_blank("city") == "")),
        ("id", F.col("customer_id").isNull()),
    ]


def quarantine(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    reasons = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]), lambda x: x.isNotNull())
    return df.withColumn("reasons", reasons).select(
        *df.columns, (F.size("reasons") == 0).alias("is_valid"), "reasons")


def customer_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split landed customers into valid and quarantined rows, naming every failed rule."""
    checked = quarantine(Tables(spark, tables_dir).raw_customers, quarantine_rules())
    path = out_dir or new_work_dir(spark, "customer-quarantine")
    # One write splits the rows: valid ones land under is_valid=true (the
    # clean table), quarantined ones with their reasons under is_valid=false.
    checked.write.mode("overwrite").partitionBy("is_valid").parquet(f"{path}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{path}/checked")
    return stored.select(*checked.columns)


CUSTOMER_QUARANTINE_SQL = """
SELECT customer_id, customer_name, email, city, state, last_update_date,
       len(r) = 0 AS is_valid, r AS reasons
FROM (SELECT *, list_filter([
        CASE WHEN email IS NULL OR NOT regexp_full_match(lower(email), '[^\\s@]+@[^\\s@]+\\.[^\\s@]+') THEN 'email' END,
        CASE WHEN state IS NULL OR state NOT IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG',
             'PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO') THEN 'state' END,
        CASE WHEN city IS NULL OR trim(city) = '' THEN 'city' END,
        CASE WHEN customer_id IS NULL THEN 'id' END], lambda x: x IS NOT NULL) AS r
      FROM raw_customers)
"""


ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount",
                "promotion_id", "updated_at"]


def _number(column: str, comma: bool = False) -> Column:
    """Text in plain number form as a double, else null; a bare cast would also take ``NaN``, ``12f`` or ``5d``."""
    text = F.trim(F.replace(F.col(column), F.lit(","), F.lit(".")) if comma else F.col(column))
    return F.when(text.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), text.try_cast("double"))


def order_items_checks(df: DataFrame) -> DataFrame:
    """Every rule of the landed order-items contract with its failure count, in one pass."""
    present = set(df.columns)
    missing = [c for c in ITEM_COLUMNS if c not in present]
    extra = [c for c in df.columns if c not in ITEM_COLUMNS]
    # Rules of an absent column have nothing to count; the column itself is reported.
    df = df.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])
    qty = _number("quantity")
    whole = qty.isNotNull() & (qty == F.floor(qty))
    price, disc = _number("unit_price", comma=True), _number("discount_amount", comma=True)
    rules = [
        *[(f"null_{c}", F.lit(c not in missing) & F.col(c).isNull()) for c in ("order_item_id", "order_id", "product_id")],
        ("quantity_type", F.col("quantity").isNotNull() & ~whole),
        ("quantity_range", whole & ((qty < 1) | (qty > 1000))),
        ("price_type", F.col("unit_price").isNotNull() & price.isNull()),
        ("price_range", price < 0),
        ("discount_range", (disc < 0) | (disc > price)),
        ("updated_at_type", F.col("updated_at").isNotNull() & parse_timestamp("updated_at").isNull()),
    ]
    wide = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules])
    spark = df.sparkSession
    schema_rows = spark.createDataFrame([("missing_columns", len(missing)), ("extra_columns", len(extra))],
                                        "rule string, failures bigint")
    value_rows = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("failures")) for n, _ in rules])).alias("r"))
    return schema_rows.unionByName(value_rows.select("r.*")).withColumn("passed", F.col("failures") == 0)


def guard_order_items(df: DataFrame) -> DataFrame:
    """Stop a load step when any rule of the landed order-items contract fails, naming every failure."""
    from ..operators.quality import ContractViolation

    failed = order_items_checks(df).where(~F.col("passed")).collect()
    if failed:
        raise ContractViolation("; ".join(f"{r['rule']}: {r['failures']}" for r in failed))
    return df


def order_items_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed order items against the declared contract; all failures reported together."""
    return order_items_checks(Tables(spark, tables_dir).raw_order_items)


def _duck_items_rule(name: str, cond: str) -> str:
    return f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS failures FROM raw_order_items"


_Q = "TRY_CAST(trim(quantity) AS DOUBLE)"
_P = "TRY_CAST(trim(replace(unit_price, ',', '.')) AS DOUBLE)"
_D = "TRY_CAST(trim(replace(discount_amount, ',', '.')) AS DOUBLE)"
ORDER_ITEMS_CONTRACT_CHECK_SQL = "SELECT rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (" + \
    " UNION ALL ".join([
        "SELECT 'missing_columns' AS rule, 0 AS failures", "SELECT 'extra_columns', 0",
        _duck_items_rule("null_order_item_id", "order_item_id IS NULL"),
        _duck_items_rule("null_order_id", "order_id IS NULL"),
        _duck_items_rule("null_product_id", "product_id IS NULL"),
        _duck_items_rule("quantity_type", f"quantity IS NOT NULL AND NOT ({_Q} IS NOT NULL AND {_Q} = floor({_Q}))"),
        _duck_items_rule("quantity_range", f"{_Q} IS NOT NULL AND {_Q} = floor({_Q}) AND ({_Q} < 1 OR {_Q} > 1000)"),
        _duck_items_rule("price_type", f"unit_price IS NOT NULL AND {_P} IS NULL"),
        _duck_items_rule("price_range", f"{_P} < 0"),
        _duck_items_rule("discount_range", f"{_D} < 0 OR {_D} > {_P}"),
        _duck_items_rule("updated_at_type", f"updated_at IS NOT NULL AND {_duck_ts('updated_at')} IS NULL"),
    ]) + ")"


def change_audit(df: DataFrame, key: str, ts: Column, col: str) -> DataFrame:
    """One row per update of ``col``: old and new value and time, unchanged values included.

    Rows of a key are ordered by time and then all columns (nulls first); the
    first row is the insert.  A key that holds very many rows is cut into pieces
    rather than sorted in one window.
    """
    rows = df.withColumn("_t", ts).where(F.col(key).isNotNull() & F.col("_t").isNotNull())
    spec = [(F.col("_t"), False)] + [(F.col(c), False) for c in df.columns]
    seq = neighbour_values(rows, [key], spec, col, "old_value", None, position="seq")
    return seq.where("seq > 1").select(key, "seq", "old_value", F.col(col).alias("new_value"),
                                       F.col("_t").alias("changed_at"))


def customer_change_audit(spark: SparkSession, tables_dir: str, column: str = "city",
                          audit_dir: str | None = None) -> DataFrame:
    """Audit trail of updates to a customer column; updates that the audit table lacks are appended to it."""
    raw = Tables(spark, tables_dir).raw_customers
    audit = change_audit(raw, "customer_id", parse_timestamp("last_update_date"), column)
    store = TableStore(spark, audit_dir or new_work_dir(spark, "audit"))
    return store.append(f"customer_{column}_audit", audit, ["customer_id", "seq"])


CUSTOMER_CHANGE_AUDIT_SQL = f"""
WITH r AS (SELECT *, {_duck_ts('last_update_date')} AS t FROM raw_customers
           WHERE customer_id IS NOT NULL AND {_duck_ts('last_update_date')} IS NOT NULL),
s AS (SELECT customer_id, t, city, row_number() OVER w AS seq, lag(city) OVER w AS old_value FROM r
      WINDOW w AS (PARTITION BY customer_id ORDER BY t, customer_id NULLS FIRST, customer_name NULLS FIRST,
                   email NULLS FIRST, city NULLS FIRST, state NULLS FIRST, last_update_date NULLS FIRST))
SELECT customer_id, CAST(seq AS INTEGER) AS seq, old_value, city AS new_value, t AS changed_at FROM s WHERE seq > 1
"""


# ------------------------------------------------------------------ the nightly run

def nightly_warehouse_run(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                          warehouse_dir: str | None = None, strict: bool = False) -> DataFrame:
    """The whole nightly load for one ``as_of``, with quality checks, as a run report.

    Order: silver orders, items and products and the customer history, then
    the current snapshot, product and date dimensions, then the fact and its
    views.  The silver and history checks run before the fact is published.
    With ``strict`` any violation raises :class:`ContractViolation` there, and
    the fact and its views stay as they were; otherwise violations are only
    reported.  Returns one row per published table with its row count and the
    violations found on it.
    """
    store = _store(spark, warehouse_dir)
    d = build_dimensions(spark, tables_dir, as_of, store)
    checks = silver_orders_violations(spark, tables_dir, as_of, store.root).collect()
    scd = scd2_violations(d["history"]).collect()[0]
    alerts = {r["table_name"]: r["violations"] for r in checks}
    alerts["dim_customer_scd"] = scd["violations"]
    if strict and any(alerts.values()):
        found = ", ".join(f"{name}: {count}" for name, count in alerts.items() if count)
        raise ContractViolation(f"violations before publishing the sales fact: {found}")
    fact = upsert_partitions(spark, f"{store.root}/fact_vendas",
                             sales_fact(d["items"], d["orders"], d["dates"], d["products"], d["history"], as_of),
                             ["order_id", "product_id"], "date_key", new_work_dir(spark, "fact-staging"))
    daily = store.commit("vw_vendas_diarias", daily_sales(fact, d["dates"]))
    by_state = store.commit("vw_receita_por_estado", state_revenue(fact, d["dates"], d["history"]))
    tables = {"orders_clean": d["orders"], "order_items_clean": d["items"], "products_clean": d["products_clean"],
              "dim_customer_scd": d["history"], "dim_cliente": d["snapshot"], "dim_produto": d["products"],
              "dim_tempo": d["dates"], "fact_vendas": fact, "vw_vendas_diarias": daily,
              "vw_receita_por_estado": by_state}
    report = None
    for name, df in tables.items():
        part = df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(alerts.get(name)).cast("long").alias("violations"))
        report = part if report is None else report.unionByName(part)
    return report
