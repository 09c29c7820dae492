"""Distinct buyers per day, month and overall, from small stored summaries of each day.

Daily counts of distinct buyers can't be added up, but HyperLogLog sketches can be
united: a day is read once, and every longer period comes from the summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.store import TableStore
from ..tables import Tables

LOG_REGISTERS = 17  # a standard error of about 0.3 percent


def add_new_days(store: TableStore, sales: DataFrame) -> DataFrame:
    """Summarise the days after the latest stored one and return all stored summaries (``dia``, ``linhas``, ``compradores``)."""
    name = "buyers_by_day"
    stored = store.latest_value(name, "dia")
    if stored is not None:
        sales = sales.where(F.col("data_venda") >= F.date_add(F.lit(stored), 1).cast("timestamp"))
    days = sales.groupBy(F.to_date("data_venda").alias("dia")).agg(
        F.count("*").alias("linhas"), F.hll_sketch_agg("id_cliente", LOG_REGISTERS).alias("compradores"))
    return store.append(name, days)


def buyers_by_period(days: DataFrame) -> DataFrame:
    """One row per day, per month and for all days together, counted from the summaries alone."""
    def rows(kind: str, first: Column, *by: Column) -> DataFrame:
        return days.groupBy(*by).agg(F.lit(kind).alias("periodo"), first.alias("inicio"), F.sum("linhas").alias("linhas"),
                                     F.hll_sketch_estimate(F.hll_union_agg("compradores")).cast("double").alias("compradores")
                                     ).select("periodo", "inicio", "linhas", "compradores")

    month = F.trunc("dia", "month")
    return (rows("dia", F.min("dia"), F.col("dia")).unionByName(rows("mes", F.min(month), month))
            .unionByName(rows("total", F.min("dia")).where("linhas is not null")))


def distinct_buyers_by_period(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Sale lines (exact) and distinct buyers (within 2 percent) of every day, every month and all time."""
    store = TableStore(spark, store_dir or new_work_dir(spark, "buyers"))
    return buyers_by_period(add_new_days(store, Tables(spark, tables_dir).shop_sales))


EXACT_BUYERS_BY_PERIOD_SQL = """
SELECT 'dia' AS periodo, CAST(data_venda AS DATE) AS inicio, count(*) AS linhas, count(DISTINCT id_cliente) AS compradores FROM shop_sales GROUP BY 2
UNION ALL
SELECT 'mes', CAST(date_trunc('month', data_venda) AS DATE), count(*), count(DISTINCT id_cliente) FROM shop_sales GROUP BY 2
UNION ALL
SELECT 'total', CAST(min(data_venda) AS DATE), count(*), count(DISTINCT id_cliente) FROM shop_sales HAVING count(*) > 0
"""
