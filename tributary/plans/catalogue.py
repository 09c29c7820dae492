"""Everyday catalogue and order questions: searches, per-group figures beside rows, pages and tags.

Each is one declarative plan over the part, customer and order tables; the
predicates reach the Parquet scans and per-group figures are aggregated once
and joined back rather than computed in a window per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import ratio
from ..tables import Tables
from .order_reports import customer_revenue as revenue_per_customer_key


def part_catalogue_search(spark: SparkSession, tables_dir: str, name_like: str = "%RING%",
                          brands: tuple[str, ...] = ("Brand#2", "Brand#4", "Brand#17"),
                          sizes: tuple[int, int] = (5, 30), type_pattern: str = "ECONOMY|SMALL") -> DataFrame:
    """Parts whose name matches a pattern (ignoring case), of some brands, in a size range and
    whose type matches a whole-string pattern, with a price band (above 1500, above 1000, else)."""
    p = Tables(spark, tables_dir).part
    cond = (F.lower("p_name").like(name_like.lower()) & F.col("p_brand").isin(*brands)
            & F.col("p_size").between(*sizes) & F.col("p_type").rlike(rf"\A(?:{type_pattern})\z"))
    band = F.when(F.col("p_retailprice") > 1500, "alto").when(F.col("p_retailprice") > 1000, "medio") \
        .otherwise("baixo")
    return p.where(cond).select("p_partkey", "p_name", "p_brand", "p_type", "p_size", "p_retailprice",
                                band.alias("faixa_preco"))


PART_CATALOGUE_SEARCH_SQL = """
SELECT p_partkey, p_name, p_brand, p_type, p_size, p_retailprice,
       CASE WHEN p_retailprice > 1500 THEN 'alto' WHEN p_retailprice > 1000 THEN 'medio' ELSE 'baixo' END AS faixa_preco
FROM part
WHERE lower(p_name) LIKE '%ring%' AND p_brand IN ('Brand#2', 'Brand#4', 'Brand#17')
  AND p_size BETWEEN 5 AND 30 AND regexp_full_match(p_type, 'ECONOMY|SMALL')
"""


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per customer name, highest first."""
    t = Tables(spark, tables_dir)
    per_key = revenue_per_customer_key(t)
    named = per_key.join(t.customer.select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey"))
    return named.groupBy("c_name").agg(F.sum("receita").alias("receita")).orderBy(F.col("receita").desc())


CUSTOMER_REVENUE_SQL = """
SELECT c.c_name, sum(l.l_extendedprice * (1 - l.l_discount)) AS receita
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN customer c ON c.c_custkey = o.o_custkey
GROUP BY 1
"""


def orders_above_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose total is above the average total of all orders (a one-value subquery)."""
    o = Tables(spark, tables_dir).orders
    avg = o.agg(F.avg("o_totalprice").alias("_avg"))
    return (o.crossJoin(F.broadcast(avg)).where(F.col("o_totalprice") > F.col("_avg"))
            .select("o_orderkey", "o_custkey", "o_totalprice", F.col("_avg").alias("media_geral")))


ORDERS_ABOVE_AVERAGE_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, (SELECT avg(o_totalprice) FROM orders) AS media_geral
FROM orders WHERE o_totalprice > (SELECT avg(o_totalprice) FROM orders)
"""


def order_customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its customer's order count, total, minimum, maximum and mean beside it.

    The per-customer figures are one aggregate (combined map-side, so a busy
    customer costs nothing extra) joined back on the customer key.
    """
    o = Tables(spark, tables_dir).orders.select("o_orderkey", "o_custkey", "o_totalprice")
    stats = o.groupBy(F.col("o_custkey").alias("_ck")).agg(
        F.count("*").alias("pedidos_cliente"), F.sum("o_totalprice").alias("total_cliente"),
        F.min("o_totalprice").alias("menor_pedido"), F.max("o_totalprice").alias("maior_pedido"),
        F.avg("o_totalprice").alias("media_cliente"))
    return o.join(stats, o.o_custkey.eqNullSafe(stats._ck)).select(
        "o_orderkey", "o_custkey", "o_totalprice", "pedidos_cliente", "total_cliente", "menor_pedido",
        "maior_pedido", "media_cliente")


ORDER_CUSTOMER_STATS_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice,
       count(*) OVER w AS pedidos_cliente, sum(o_totalprice) OVER w AS total_cliente,
       min(o_totalprice) OVER w AS menor_pedido, max(o_totalprice) OVER w AS maior_pedido,
       avg(o_totalprice) OVER w AS media_cliente
FROM orders WINDOW w AS (PARTITION BY o_custkey)
"""


def customer_page(spark: SparkSession, tables_dir: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of customers in key order (offset and limit; the order is required)."""
    c = Tables(spark, tables_dir).customer
    return c.orderBy("c_custkey").offset(skip).limit(limit).select("c_custkey", "c_name", "c_nationkey",
                                                                     "c_mktsegment")


CUSTOMER_PAGE_SQL = """
SELECT c_custkey, c_name, c_nationkey, c_mktsegment FROM customer ORDER BY c_custkey LIMIT 100 OFFSET 0
"""


def brand_top_name_words(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k commonest words of part names per brand (ties by word), with their counts.

    Words are counted per (brand, word) with map-side combining; the top-k
    filter sits on its window, so each task keeps at most k rows per brand.
    """
    p = Tables(spark, tables_dir).part
    words = p.select("p_brand", F.explode(F.split(F.trim("p_name"), r"\s+")).alias("palavra")).where(
        F.col("palavra") != "")
    counts = words.groupBy("p_brand", "palavra").agg(F.count("*").alias("ocorrencias"))
    w = Window.partitionBy("p_brand").orderBy(F.col("ocorrencias").desc(), F.col("palavra"))
    return counts.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= k) \
        .withColumn("posicao", F.col("posicao").cast("int"))


BRAND_TOP_NAME_WORDS_SQL = """
WITH w AS (SELECT p_brand, unnest(regexp_split_to_array(trim(p_name), '\\s+')) AS palavra FROM part),
c AS (SELECT p_brand, palavra, count(*) AS ocorrencias FROM w WHERE palavra <> '' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY p_brand ORDER BY ocorrencias DESC, palavra) AS INTEGER) AS posicao
      FROM c)
SELECT * FROM r WHERE posicao <= 3
"""


def order_priority_summary(spark: SparkSession, tables_dir: str, min_orders: int = 1) -> DataFrame:
    """Per order priority: orders, total and mean value, distinct customers, finished orders
    (a filtered count) and their share; priorities with fewer than ``min_orders`` orders drop."""
    o = Tables(spark, tables_dir).orders
    per = o.groupBy("o_orderpriority").agg(
        F.count("*").alias("pedidos"), F.sum("o_totalprice").alias("valor_total"),
        F.avg("o_totalprice").alias("valor_medio"), F.count_distinct("o_custkey").alias("clientes"),
        F.count_if(F.col("o_orderstatus") == "F").alias("finalizados"))
    return per.where(F.col("pedidos") >= min_orders).withColumn(
        "pct_finalizados", ratio(F.col("finalizados") * 100, F.col("pedidos")))


ORDER_PRIORITY_SUMMARY_SQL = """
SELECT o_orderpriority, count(*) AS pedidos, sum(o_totalprice) AS valor_total, avg(o_totalprice) AS valor_medio,
       count(DISTINCT o_custkey) AS clientes, count(*) FILTER (WHERE o_orderstatus = 'F') AS finalizados,
       count(*) FILTER (WHERE o_orderstatus = 'F') * 100.0 / count(*) AS pct_finalizados
FROM orders GROUP BY 1 HAVING count(*) >= 1
"""


BALANCE_BAND_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION faixa_saldo(saldo DOUBLE) RETURNS STRING
RETURN CASE WHEN saldo IS NULL THEN NULL WHEN saldo < 0 THEN 'negativo' WHEN saldo < 5000 THEN 'baixo'
            ELSE 'alto' END
"""


def customer_balance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a balance band from a named SQL function usable in any later query."""
    spark.sql(BALANCE_BAND_FUNCTION)
    Tables(spark, tables_dir).customer.createOrReplaceTempView("clientes_saldo")
    return spark.sql("SELECT c_custkey, c_acctbal, faixa_saldo(c_acctbal) AS faixa FROM clientes_saldo")


CUSTOMER_BALANCE_BAND_SQL = """
SELECT c_custkey, c_acctbal, CASE WHEN c_acctbal IS NULL THEN NULL WHEN c_acctbal < 0 THEN 'negativo'
  WHEN c_acctbal < 5000 THEN 'baixo' ELSE 'alto' END AS faixa FROM customer
"""
