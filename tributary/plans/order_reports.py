"""Revenue reports over orders and their lines.

Line revenue is ``l_extendedprice * (1 - l_discount)``, the extended price
standing for price times quantity.  Lines are summed per order before they
meet ``orders``: the aggregate is already hash-partitioned on the order key,
so the join reuses that partitioning and handles one row per order instead of
one per line.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import ratio
from ..operators.ranking import with_ntile
from ..operators.sequence import neighbour_values
from ..session import new_work_dir
from ..tables import Tables


def order_revenue(lineitem: DataFrame) -> DataFrame:
    """Net line revenue summed per order key."""
    return (lineitem.groupBy("l_orderkey")
            .agg(F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("receita")))


def monthly_revenue_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, year-to-date total, change and percent change.

    The running total and the change restart every year, so a year's first
    month has no change.  The monthly table has one row per month, so the
    per-year windows are small.
    """
    t = Tables(spark, tables_dir)
    orders = t.orders.select("o_orderkey", F.year("o_orderdate").alias("ano"),
                             F.month("o_orderdate").alias("mes"))
    per_order = order_revenue(t.lineitem)
    monthly = (per_order.join(orders, per_order.l_orderkey == orders.o_orderkey)
               .where(F.col("ano").isNotNull())
               .groupBy("ano", "mes").agg(F.sum("receita").alias("receita")))
    year = Window.partitionBy("ano").orderBy("mes")
    previous = F.lag("receita").over(year)
    return monthly.select(
        F.col("ano").cast("int"), F.col("mes").cast("int"), "receita",
        F.sum("receita").over(year.rangeBetween(Window.unboundedPreceding, 0)).alias("receita_ytd"),
        (F.col("receita") - previous).alias("diferenca"),
        ratio((F.col("receita") - previous) * 100, previous).alias("variacao_pct"),
    )


MONTHLY_REVENUE_YTD_SQL = """
WITH monthly AS (
  SELECT year(o.o_orderdate) AS ano, month(o.o_orderdate) AS mes,
         sum(l.l_extendedprice * (1 - l.l_discount)) AS receita
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
  WHERE o.o_orderdate IS NOT NULL
  GROUP BY 1, 2)
SELECT CAST(ano AS INTEGER) AS ano, CAST(mes AS INTEGER) AS mes, receita,
       sum(receita) OVER (PARTITION BY ano ORDER BY mes) AS receita_ytd,
       receita - lag(receita) OVER (PARTITION BY ano ORDER BY mes) AS diferenca,
       CASE WHEN lag(receita) OVER (PARTITION BY ano ORDER BY mes) <> 0
            THEN (receita - lag(receita) OVER (PARTITION BY ano ORDER BY mes)) * 100
                 / lag(receita) OVER (PARTITION BY ano ORDER BY mes) END AS variacao_pct
FROM monthly
"""


def annual_revenue(spark: SparkSession, tables_dir: str, year: int = 1997) -> DataFrame:
    """Revenue and order count of one order year.

    The year is a half-open date range on ``o_orderdate``, which reaches the
    Parquet scan as a pushed filter.
    """
    t = Tables(spark, tables_dir)
    # Text bounds take the column's own type: a Python datetime would be read
    # in the time zone of the machine that runs this.
    kind = t.orders.schema["o_orderdate"].dataType
    start, end = (F.lit(f"{y:04d}-01-01").cast(kind) for y in (year, year + 1))
    orders = t.orders.where((F.col("o_orderdate") >= start) & (F.col("o_orderdate") < end)).select("o_orderkey")
    # Lines meet the year's orders before any aggregation: with a shuffle
    # join, Spark derives a runtime filter from the selective orders side and
    # drops other years' lines at the scan.
    lines = t.lineitem.select("l_orderkey", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("v"))
    joined = lines.join(orders, lines.l_orderkey == orders.o_orderkey)
    return joined.agg(F.lit(year).cast("int").alias("ano"), F.sum("v").alias("receita"),
                      F.count_distinct("o_orderkey").alias("pedidos"))


ANNUAL_REVENUE_SQL = """
SELECT CAST(1997 AS INTEGER) AS ano, sum(l.l_extendedprice * (1 - l.l_discount)) AS receita,
       count(DISTINCT o.o_orderkey) AS pedidos
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
WHERE o.o_orderdate >= TIMESTAMP '1997-01-01' AND o.o_orderdate < TIMESTAMP '1998-01-01'
"""


def customer_revenue(t: Tables) -> DataFrame:
    """Net revenue per customer key, over customers with at least one line."""
    per_order = order_revenue(t.lineitem)
    orders = t.orders.select("o_orderkey", "o_custkey")
    return (per_order.join(orders, per_order.l_orderkey == orders.o_orderkey)
            .groupBy("o_custkey").agg(F.sum("receita").alias("receita")))


def customer_revenue_quintiles(spark: SparkSession, tables_dir: str, groups: int = 5,
                               marketing_from: int = 3) -> DataFrame:
    """Five revenue groups of customers, 1 the highest; groups 3-5 are the marketing list.

    Groups follow SQL ``NTILE(5)`` over revenue descending, customer key
    ascending, computed from distributed positions rather than one window.
    """
    t = Tables(spark, tables_dir)
    revenue = (customer_revenue(t)
               .join(t.customer.select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey"))
               .select("c_custkey", "c_name", "receita"))
    grouped = with_ntile(revenue, [("receita", True), ("c_custkey", False)], groups, "grupo")
    return grouped.select("c_custkey", "c_name", "receita", "grupo").withColumn(
        "marketing", F.col("grupo") >= marketing_from)


CUSTOMER_REVENUE_QUINTILES_SQL = """
WITH r AS (
  SELECT c.c_custkey, c.c_name, sum(l.l_extendedprice * (1 - l.l_discount)) AS receita
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
  JOIN customer c ON c.c_custkey = o.o_custkey
  GROUP BY c.c_custkey, c.c_name)
SELECT c_custkey, c_name, receita,
       CAST(ntile(5) OVER (ORDER BY receita DESC, c_custkey) AS INTEGER) AS grupo,
       ntile(5) OVER (ORDER BY receita DESC, c_custkey) >= 3 AS marketing
FROM r
"""


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k parts with the highest net revenue, ties by part key.

    ``orderBy().limit(k)`` plans as a distributed top-k: every task keeps k
    rows, so only k rows per task reach the final merge.
    """
    t = Tables(spark, tables_dir)
    per_part = (t.lineitem.groupBy("l_partkey")
                .agg(F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("receita")))
    ranked = (per_part.join(t.part.select("p_partkey", "p_name"), F.col("l_partkey") == F.col("p_partkey"))
              .orderBy(F.col("receita").desc(), F.col("p_partkey")).limit(k))
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("receita").desc(), F.col("p_partkey")))
        .cast("int").alias("posicao"), "p_partkey", "p_name", "receita")


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (
  SELECT p.p_partkey, p.p_name, sum(l.l_extendedprice * (1 - l.l_discount)) AS receita
  FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
  GROUP BY p.p_partkey, p.p_name)
SELECT CAST(row_number() OVER (ORDER BY receita DESC, p_partkey) AS INTEGER) AS posicao,
       p_partkey, p_name, receita
FROM r ORDER BY receita DESC, p_partkey LIMIT 10
"""


def country_big_payers(spark: SparkSession, tables_dir: str, country: str = " nation_7 ",
                       floor: float = 1000.0) -> DataFrame:
    """Customers of one nation (name matched ignoring case and blanks) who paid more than ``floor``."""
    t = Tables(spark, tables_dir)
    nation = (t.nation.where(F.lower(F.trim(F.col("n_name"))) == country.strip().lower())
              .select("n_nationkey", "n_name"))
    customers = t.customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey")) \
        .select("c_custkey", "c_name", "n_name")
    orders = t.orders.join(customers.select("c_custkey"), F.col("o_custkey") == F.col("c_custkey"),
                           "left_semi").select("o_orderkey", "o_custkey")
    # Lines meet the nation's orders before they are summed; the others drop out unsummed.
    lines = t.lineitem.select("l_orderkey", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("v"))
    paid = (lines.join(orders, lines.l_orderkey == orders.o_orderkey)
            .groupBy("o_custkey").agg(F.sum("v").alias("total_pago")))
    return (customers.join(paid, F.col("c_custkey") == F.col("o_custkey"))
            .where(F.col("total_pago") > floor)
            .select("c_custkey", "c_name", "n_name", "total_pago"))


COUNTRY_BIG_PAYERS_SQL = """
SELECT c.c_custkey, c.c_name, n.n_name, sum(l.l_extendedprice * (1 - l.l_discount)) AS total_pago
FROM customer c JOIN nation n ON n.n_nationkey = c.c_nationkey
JOIN orders o ON o.o_custkey = c.c_custkey JOIN lineitem l ON l.l_orderkey = o.o_orderkey
WHERE lower(trim(n.n_name)) = 'nation_7'
GROUP BY c.c_custkey, c.c_name, n.n_name
HAVING sum(l.l_extendedprice * (1 - l.l_discount)) > 1000
"""


def supplier_customer_nations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct suppliers and customers per nation key under left, right and full matching.

    Each side is counted per nation before the join, so the join never
    multiplies rows.
    """
    t = Tables(spark, tables_dir)
    sup = (t.supplier.where(F.col("s_nationkey").isNotNull()).groupBy("s_nationkey")
           .agg(F.count_distinct("s_suppkey").alias("fornecedores")))
    cus = (t.customer.where(F.col("c_nationkey").isNotNull()).groupBy("c_nationkey")
           .agg(F.count_distinct("c_custkey").alias("clientes")))

    def matched(kind: str, how: str) -> DataFrame:
        j = sup.join(cus, sup.s_nationkey == cus.c_nationkey, how)
        return j.select(F.lit(kind).alias("join_kind"),
                        F.coalesce("s_nationkey", "c_nationkey").cast("int").alias("nationkey"),
                        F.coalesce("fornecedores", F.lit(0)).alias("fornecedores"),
                        F.coalesce("clientes", F.lit(0)).alias("clientes"))

    return matched("left", "left").unionByName(matched("right", "right")) \
        .unionByName(matched("full", "full"))


SUPPLIER_CUSTOMER_NATIONS_SQL = """
WITH s AS (SELECT s_nationkey, count(DISTINCT s_suppkey) AS f FROM supplier
           WHERE s_nationkey IS NOT NULL GROUP BY 1),
     c AS (SELECT c_nationkey, count(DISTINCT c_custkey) AS k FROM customer
           WHERE c_nationkey IS NOT NULL GROUP BY 1)
SELECT 'left' AS join_kind, CAST(s.s_nationkey AS INTEGER) AS nationkey, s.f AS fornecedores,
       coalesce(c.k, 0) AS clientes FROM s LEFT JOIN c ON s.s_nationkey = c.c_nationkey
UNION ALL
SELECT 'right', CAST(c.c_nationkey AS INTEGER), coalesce(s.f, 0), c.k
FROM s RIGHT JOIN c ON s.s_nationkey = c.c_nationkey
UNION ALL
SELECT 'full', CAST(coalesce(s.s_nationkey, c.c_nationkey) AS INTEGER), coalesce(s.f, 0), coalesce(c.k, 0)
FROM s FULL JOIN c ON s.s_nationkey = c.c_nationkey
"""


def refund_amounts(spark: SparkSession, tables_dir: str, as_of: str = "1998-08-02") -> DataFrame:
    """Refundable amount per order by age: all up to 30 days, half up to 60, then nothing."""
    t = Tables(spark, tables_dir)
    dias = F.datediff(F.lit(as_of).cast("date"), F.to_date("o_orderdate"))
    return t.orders.select("o_orderkey", dias.cast("int").alias("dias"), "o_totalprice").select(
        "o_orderkey", "dias",
        F.when((F.col("dias") >= 0) & (F.col("dias") <= 30), F.col("o_totalprice"))
        .when((F.col("dias") >= 31) & (F.col("dias") <= 60), F.col("o_totalprice") / 2)
        .otherwise(F.lit(0.0)).alias("reembolso"))


REFUND_AMOUNTS_SQL = """
SELECT o_orderkey, CAST(date_diff('day', CAST(o_orderdate AS DATE), DATE '1998-08-02') AS INTEGER) AS dias,
       CASE WHEN date_diff('day', CAST(o_orderdate AS DATE), DATE '1998-08-02') BETWEEN 0 AND 30 THEN o_totalprice
            WHEN date_diff('day', CAST(o_orderdate AS DATE), DATE '1998-08-02') BETWEEN 31 AND 60 THEN o_totalprice / 2
            ELSE 0.0 END AS reembolso
FROM orders
"""


def customer_order_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, the totals of the customer's next-newer and next-older orders.

    A customer's orders are taken newest first (then order key descending).
    Neighbours come from one distributed numbering of all orders, so a
    customer holding a large share of orders does not land in one task.
    """
    t = Tables(spark, tables_dir)
    orders = t.orders.select("o_orderkey", "o_custkey",
                             F.col("o_orderdate").cast("timestamp").alias("o_orderdate"), "o_totalprice")
    out = neighbour_values(orders, ["o_custkey"],
                           [(F.col("o_orderdate"), True), (F.col("o_orderkey"), True)],
                           "o_totalprice", "anterior", "proximo")
    return out.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", "anterior", "proximo")


CUSTOMER_ORDER_NEIGHBOURS_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice,
  lag(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) AS anterior,
  lead(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) AS proximo
FROM orders
"""


def order_cascade_delete(spark: SparkSession, tables_dir: str, before: str = "1996-01-01",
                         out_dir: str | None = None) -> DataFrame:
    """Delete orders placed before a date, and their lines; return the remaining lines.

    A null date keeps the order.  Remaining orders and lines are written to a
    new folder (never over the tables being read) and the lines are read back.
    """
    t = Tables(spark, tables_dir)
    doomed = t.orders.where(F.col("o_orderdate") < F.lit(before).cast("timestamp")).select("o_orderkey")
    kept_orders = t.orders.join(doomed, "o_orderkey", "left_anti")
    kept_lines = t.lineitem.join(doomed, F.col("l_orderkey") == F.col("o_orderkey"), "left_anti")
    out_dir = out_dir or new_work_dir(spark, "cascade-delete")
    kept_orders.write.mode("overwrite").parquet(f"{out_dir}/orders")
    kept_lines.write.mode("overwrite").parquet(f"{out_dir}/lineitem")
    return spark.read.parquet(f"{out_dir}/lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice")


ORDER_CASCADE_DELETE_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice
FROM lineitem
WHERE l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderdate < TIMESTAMP '1996-01-01')
"""
