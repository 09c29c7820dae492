"""Shop marts: silver sales, temporal, customer and pricing gold tables, and reports.

Sources are ``shop_sales`` (one row per sale line, some lines loaded twice),
``shop_products``, ``shop_customers`` and ``competitor_prices``.  Line revenue
is ``quantidade * preco_unitario`` as an exact decimal.  Sales meet the
catalogue and the customer list through plain joins: adaptive execution
broadcasts a side only after measuring it below the broadcast threshold, and
otherwise splits the hot product or buyer of a shuffle join as skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import ratio
from ..operators.ranking import global_positions, top_k_with_ties
from ..operators.stats import describe_columns, hour_histogram, value_counts
from ..session import new_work_dir
from ..tables import Tables

# Weekday names of the temporal mart, Sunday first.
WEEKDAY_NAMES_SUNDAY_FIRST = ["Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado"]
# Sales channels, in the column order of the state-by-channel matrix.
CHANNELS = ["ecommerce", "loja_fisica", "marketplace", "televendas"]


def line_revenue() -> Column:
    return F.col("quantidade") * F.col("preco_unitario")


def _write_read(spark: SparkSession, df: DataFrame, label: str, out_dir: str | None) -> DataFrame:
    path = f"{out_dir or new_work_dir(spark, label)}/{label}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- silver sales

def price_tier(price: Column) -> Column:
    return (F.when(price > 1000, "PREMIUM").when(price > 500, "MEDIO")
            .when(price.isNotNull(), "BASICO"))


def enrich_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale line with revenue, UTC date parts (Sunday = 0) and the product's price tier."""
    prices = products.select("id_produto", F.col("preco_atual"))
    ts = F.col("data_venda")
    return sales.join(prices, "id_produto", "left").select(
        "id_venda", "id_cliente", "id_produto", "quantidade",
        F.col("preco_unitario").alias("preco_venda"), "data_venda", "canal_venda",
        line_revenue().alias("receita_total"),
        F.to_date(ts).alias("data_venda_date"), F.year(ts).alias("ano_venda"),
        F.month(ts).alias("mes_venda"), F.dayofmonth(ts).alias("dia_venda"),
        (F.dayofweek(ts) - 1).alias("dia_semana"), F.hour(ts).alias("hora_venda"),
        price_tier(F.col("preco_atual")).alias("faixa_preco"))


def shop_sales_enriched(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver shop sales, written as a table and read back."""
    t = Tables(spark, tables_dir)
    return _write_read(spark, enrich_sales(t.shop_sales, t.shop_products), "silver_vendas", out_dir)


SHOP_SALES_ENRICHED_SQL = """
SELECT s.id_venda, s.id_cliente, s.id_produto, s.quantidade, s.preco_unitario AS preco_venda,
       s.data_venda, s.canal_venda, s.quantidade * s.preco_unitario AS receita_total,
       CAST(s.data_venda AS DATE) AS data_venda_date, CAST(year(s.data_venda) AS INTEGER) AS ano_venda,
       CAST(month(s.data_venda) AS INTEGER) AS mes_venda, CAST(day(s.data_venda) AS INTEGER) AS dia_venda,
       CAST(dayofweek(s.data_venda) AS INTEGER) AS dia_semana, CAST(hour(s.data_venda) AS INTEGER) AS hora_venda,
       CASE WHEN p.preco_atual > 1000 THEN 'PREMIUM' WHEN p.preco_atual > 500 THEN 'MEDIO'
            WHEN p.preco_atual IS NOT NULL THEN 'BASICO' END AS faixa_preco
FROM shop_sales s LEFT JOIN shop_products p ON p.id_produto = s.id_produto
"""


# ---------------------------------------------------------------- revenue cuts

def revenue_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, distinct sales, distinct buyers and average line revenue by category, state and channel."""
    t = Tables(spark, tables_dir)
    lines = (t.shop_sales
             .join(t.shop_products.select("id_produto", "categoria"), "id_produto", "left")
             .join(t.shop_customers.select("id_cliente", "estado"), "id_cliente", "left"))
    return lines.groupBy("categoria", "estado", "canal_venda").agg(
        F.sum(line_revenue()).alias("receita"),
        F.count_distinct("id_venda").alias("vendas"),
        F.count_distinct("id_cliente").alias("clientes"),
        (F.sum(line_revenue()).cast("double") / F.count("*")).alias("ticket_medio"))


REVENUE_BY_DIMENSION_SQL = """
SELECT p.categoria, c.estado, s.canal_venda, sum(s.quantidade * s.preco_unitario) AS receita,
       count(DISTINCT s.id_venda) AS vendas, count(DISTINCT s.id_cliente) AS clientes,
       CAST(sum(s.quantidade * s.preco_unitario) AS DOUBLE) / count(*) AS ticket_medio
FROM shop_sales s LEFT JOIN shop_products p ON p.id_produto = s.id_produto
LEFT JOIN shop_customers c ON c.id_cliente = s.id_cliente
GROUP BY 1, 2, 3
"""


def monthly_sales_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue against the previous month that has sales, across year ends.

    The window runs over the monthly table (one row per calendar month), whose
    size is bounded by the time span, not by the number of sales.
    """
    t = Tables(spark, tables_dir)
    monthly = (t.shop_sales.groupBy(F.year("data_venda").alias("ano"), F.month("data_venda").alias("mes"))
               .agg(F.sum(line_revenue()).alias("receita")))
    prev = F.lag("receita").over(Window.orderBy("ano", "mes"))
    return monthly.select(
        F.col("ano").cast("int"), F.col("mes").cast("int"), "receita",
        prev.alias("receita_anterior")).select(
        "ano", "mes", "receita", "receita_anterior",
        (F.col("receita") - F.col("receita_anterior")).alias("variacao"),
        F.when(F.col("receita_anterior") != 0, percent_half_up("receita - receita_anterior", "receita_anterior"))
        .alias("variacao_pct"))


def percent_half_up(part: str, whole: str):
    """``part`` as a percentage of ``whole``, rounded once (half away from zero) to 2 decimals.

    Decimal division would round to its own scale first, so hundredths of a
    percent are counted in whole numbers instead.
    """
    hundredths = f"(abs({part}) * 20000 + abs({whole})) div (2 * abs({whole}))"
    return F.expr(f"CAST(sign({part}) * sign({whole}) * CAST({hundredths} AS DECIMAL(20,0)) / 100 AS DECIMAL(38,2))")


MONTHLY_SALES_CHANGE_SQL = """
WITH m AS (SELECT CAST(year(data_venda) AS INTEGER) AS ano, CAST(month(data_venda) AS INTEGER) AS mes,
                  sum(quantidade * preco_unitario) AS receita FROM shop_sales GROUP BY 1, 2),
     l AS (SELECT ano, mes, receita, lag(receita) OVER (ORDER BY ano, mes) AS receita_anterior FROM m)
SELECT ano, mes, receita, receita_anterior, receita - receita_anterior AS variacao,
       CASE WHEN receita_anterior <> 0 THEN
         CAST(round((receita - receita_anterior) * 100 / receita_anterior, 2) AS DECIMAL(38,2)) END AS variacao_pct
FROM l
"""


def revenue_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product category and its percent of all revenue."""
    t = Tables(spark, tables_dir)
    by_cat = (t.shop_sales.join(t.shop_products.select("id_produto", "categoria"), "id_produto", "left")
              .groupBy("categoria").agg(F.sum(line_revenue()).alias("receita")))
    total = by_cat.agg(F.sum("receita").alias("_total"))
    return by_cat.crossJoin(F.broadcast(total)).select(
        "categoria", "receita", ratio(F.col("receita") * 100, F.col("_total")).alias("participacao_pct"))


REVENUE_SHARE_BY_CATEGORY_SQL = """
WITH c AS (SELECT p.categoria, sum(s.quantidade * s.preco_unitario) AS receita
           FROM shop_sales s LEFT JOIN shop_products p ON p.id_produto = s.id_produto GROUP BY 1)
SELECT categoria, receita, CAST(receita AS DOUBLE) * 100 / (SELECT CAST(sum(receita) AS DOUBLE) FROM c)
  AS participacao_pct FROM c
"""


def channel_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of rows per non-null sales channel."""
    t = Tables(spark, tables_dir)
    return value_counts(t.shop_sales, "canal_venda", "quantidade", "participacao")


CHANNEL_VALUE_COUNTS_SQL = """
SELECT canal_venda, count(*) AS quantidade,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM shop_sales WHERE canal_venda IS NOT NULL) AS participacao
FROM shop_sales WHERE canal_venda IS NOT NULL GROUP BY 1
"""


def sales_hour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines per UTC hour of day, all 24 hours present."""
    t = Tables(spark, tables_dir)
    return hour_histogram(t.shop_sales, "data_venda", "hora", "linhas")


SALES_HOUR_HISTOGRAM_SQL = """
SELECT CAST(h.hora AS INTEGER) AS hora, count(s.data_venda) AS linhas
FROM range(24) h(hora) LEFT JOIN shop_sales s ON hour(s.data_venda) = h.hora
GROUP BY 1
"""


def state_channel_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines by buyer state (rows) and channel (fixed columns), zeros filled."""
    t = Tables(spark, tables_dir)
    lines = t.shop_sales.join(t.shop_customers.select("id_cliente", "estado"), "id_cliente", "left")
    return (lines.groupBy("estado").pivot("canal_venda", CHANNELS).count()
            .na.fill(0, subset=CHANNELS)
            .select("estado", *[F.col(c).cast("long").alias(c) for c in CHANNELS]))


STATE_CHANNEL_CROSSTAB_SQL = """
SELECT c.estado,
  count(*) FILTER (WHERE s.canal_venda = 'ecommerce') AS ecommerce,
  count(*) FILTER (WHERE s.canal_venda = 'loja_fisica') AS loja_fisica,
  count(*) FILTER (WHERE s.canal_venda = 'marketplace') AS marketplace,
  count(*) FILTER (WHERE s.canal_venda = 'televendas') AS televendas
FROM shop_sales s LEFT JOIN shop_customers c ON c.id_cliente = s.id_cliente
GROUP BY 1
"""


def sales_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of quantity and price."""
    t = Tables(spark, tables_dir)
    return describe_columns(t.shop_sales, ["quantidade", "preco_unitario"])


SALES_DESCRIBE_SQL = """
SELECT 'quantidade' AS column_name, count(quantidade) AS count, avg(quantidade) AS mean,
       stddev_samp(quantidade) AS std, CAST(min(quantidade) AS DOUBLE) AS min,
       quantile_cont(quantidade, 0.25) AS p25, quantile_cont(quantidade, 0.5) AS p50,
       quantile_cont(quantidade, 0.75) AS p75, CAST(max(quantidade) AS DOUBLE) AS max FROM shop_sales
UNION ALL
SELECT 'preco_unitario', count(preco_unitario), avg(CAST(preco_unitario AS DOUBLE)),
       stddev_samp(CAST(preco_unitario AS DOUBLE)), CAST(min(preco_unitario) AS DOUBLE),
       quantile_cont(CAST(preco_unitario AS DOUBLE), 0.25), quantile_cont(CAST(preco_unitario AS DOUBLE), 0.5),
       quantile_cont(CAST(preco_unitario AS DOUBLE), 0.75), CAST(max(preco_unitario) AS DOUBLE) FROM shop_sales
"""


def sales_approx_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of line revenue per channel, with exact line counts.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    sketches across tasks, so no channel is ever sorted as a whole; a rank
    error of at most n / accuracy is guaranteed.
    """
    t = Tables(spark, tables_dir)
    rev = line_revenue().cast("double")
    q = F.percentile_approx(rev, [0.5, 0.9, 0.99], accuracy)
    return (t.shop_sales.groupBy("canal_venda").agg(F.count("*").alias("linhas"), q.alias("_q"))
            .select("canal_venda", "linhas", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def sales_trend_7_vs_30(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Average daily revenue over the last 7 days against the last 30 days before ``as_of``."""
    t = Tables(spark, tables_dir)
    end = F.lit(as_of).cast("timestamp")
    ts = F.col("data_venda")
    in_7 = (ts >= end - F.expr("INTERVAL 7 DAYS")) & (ts < end)
    in_30 = (ts >= end - F.expr("INTERVAL 30 DAYS")) & (ts < end)
    sums = (t.shop_sales.where(in_30)
            .agg(F.coalesce(F.sum(F.when(in_7, line_revenue())), F.lit(0)).cast("decimal(38,2)").alias("receita_7d"),
                 F.coalesce(F.sum(line_revenue()), F.lit(0)).cast("decimal(38,2)").alias("receita_30d")))
    return sums.select(
        "receita_7d", "receita_30d",
        (F.col("receita_7d").cast("double") / 7).alias("media_7d"),
        (F.col("receita_30d").cast("double") / 30).alias("media_30d")).select(
        "*", ratio((F.col("media_7d") - F.col("media_30d")) * 100, F.col("media_30d")).alias("tendencia_pct"))


SALES_TREND_7_VS_30_SQL = """
WITH s AS (
  SELECT CAST(coalesce(sum(quantidade * preco_unitario) FILTER (
           WHERE data_venda >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY), 0) AS DECIMAL(38,2)) AS receita_7d,
         CAST(coalesce(sum(quantidade * preco_unitario), 0) AS DECIMAL(38,2)) AS receita_30d
  FROM shop_sales
  WHERE data_venda >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY
    AND data_venda < TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT receita_7d, receita_30d, CAST(receita_7d AS DOUBLE) / 7 AS media_7d,
       CAST(receita_30d AS DOUBLE) / 30 AS media_30d,
       CASE WHEN receita_30d <> 0 THEN (CAST(receita_7d AS DOUBLE) / 7 - CAST(receita_30d AS DOUBLE) / 30) * 100
            / (CAST(receita_30d AS DOUBLE) / 30) END AS tendencia_pct
FROM s
"""


# ---------------------------------------------------------------- gold: temporal

def temporal_mart(sales: DataFrame) -> DataFrame:
    ts = F.col("data_venda")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_SUNDAY_FIRST])
    return sales.groupBy(F.to_date(ts).alias("data_venda"), F.hour(ts).alias("hora_venda")).agg(
        F.sum(line_revenue()).alias("receita_total"),
        F.sum("quantidade").cast("long").alias("quantidade_total"),
        F.count_distinct("id_venda").alias("total_vendas"),
        F.count_distinct("id_cliente").alias("total_clientes_unicos"),
        F.avg(line_revenue().cast("double")).alias("ticket_medio")).select(
        "data_venda", "hora_venda", F.year("data_venda").alias("ano_venda"),
        F.month("data_venda").alias("mes_venda"), F.dayofmonth("data_venda").alias("dia_venda"),
        F.element_at(names, F.dayofweek("data_venda")).alias("dia_semana_nome"),
        "receita_total", "quantidade_total", "total_vendas", "total_clientes_unicos", "ticket_medio")


def temporal_sales_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold temporal mart: per UTC date and hour, revenue, units, distinct sales and buyers."""
    t = Tables(spark, tables_dir)
    return _write_read(spark, temporal_mart(t.shop_sales), "vendas_temporais", out_dir)


TEMPORAL_SALES_MART_SQL = """
SELECT CAST(data_venda AS DATE) AS data_venda, CAST(hour(data_venda) AS INTEGER) AS hora_venda,
       CAST(year(CAST(data_venda AS DATE)) AS INTEGER) AS ano_venda,
       CAST(month(CAST(data_venda AS DATE)) AS INTEGER) AS mes_venda,
       CAST(day(CAST(data_venda AS DATE)) AS INTEGER) AS dia_venda,
       ['Domingo','Segunda','Terça','Quarta','Quinta','Sexta','Sábado'][dayofweek(CAST(data_venda AS DATE)) + 1]
         AS dia_semana_nome,
       sum(quantidade * preco_unitario) AS receita_total, sum(quantidade) AS quantidade_total,
       count(DISTINCT id_venda) AS total_vendas, count(DISTINCT id_cliente) AS total_clientes_unicos,
       avg(CAST(quantidade * preco_unitario AS DOUBLE)) AS ticket_medio
FROM shop_sales GROUP BY CAST(data_venda AS DATE), hour(data_venda)
"""


def sales_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rollups over the temporal mart, as one long table.

    Columns: ``report`` (which rollup), ``chave`` (the group's label),
    ``receita``, ``vendas`` and ``clientes`` (sums of the mart's hourly distinct
    counts, named so because a buyer active in two hours counts twice) and
    ``ticket_medio_das_horas`` (the mean of the hourly averages).  Reports:
    headline totals, per day, weekday, hour and month, the five peak hours by
    revenue, weekday against weekend, and the last seven dates.
    """
    t = Tables(spark, tables_dir)
    mart = _write_read(spark, temporal_mart(t.shop_sales), "vendas_temporais", None).withColumn(
        "_fim_de_semana", F.col("dia_semana_nome").isin("Sábado", "Domingo"))

    def roll(report: str, key: Column | None) -> DataFrame:
        grouped = mart.groupBy(key.alias("chave")) if key is not None else mart.groupBy()
        out = grouped.agg(F.sum("receita_total").alias("receita"),
                          F.sum("total_vendas").alias("soma_vendas_horarias"),
                          F.sum("total_clientes_unicos").alias("soma_clientes_horarios"),
                          F.avg("ticket_medio").alias("ticket_medio_das_horas"))
        if key is None:
            out = out.withColumn("chave", F.lit("total"))
        return out.select(F.lit(report).alias("report"), F.col("chave").cast("string"), "receita",
                          "soma_vendas_horarias", "soma_clientes_horarios", "ticket_medio_das_horas")

    by_hour = roll("por_hora", F.col("hora_venda"))
    peak = by_hour.orderBy(F.col("receita").desc(), F.col("chave")).limit(5) \
        .withColumn("report", F.lit("pico_5_horas"))
    by_day = roll("por_dia", F.col("data_venda"))
    last7 = by_day.orderBy(F.col("chave").desc()).limit(7).withColumn("report", F.lit("ultimas_7_datas"))
    parts = [roll("total", None), by_day, roll("por_dia_semana", F.col("dia_semana_nome")), by_hour,
             roll("por_mes", F.date_format("data_venda", "yyyy-MM")), peak,
             roll("semana_vs_fim_de_semana",
                  F.when(F.col("_fim_de_semana"), "fim_de_semana").otherwise("dia_util")), last7]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- gold: customers

def segment_table(sales: DataFrame, customers: DataFrame, vip: float, top: float) -> DataFrame:
    per_buyer = sales.groupBy("id_cliente").agg(
        F.sum(line_revenue()).alias("receita_total"),
        F.count_distinct("id_venda").alias("total_compras"),
        F.avg(line_revenue().cast("double")).alias("ticket_medio"),
        F.to_date(F.min("data_venda")).alias("primeira_compra"),
        F.to_date(F.max("data_venda")).alias("ultima_compra"))
    ranked = global_positions(per_buyer, [("receita_total", True), ("id_cliente", False)],
                              row_number_col="ranking_receita")
    people = customers.select("id_cliente", "nome_cliente", "estado")
    return ranked.join(people, "id_cliente", "left").select(
        F.col("id_cliente").alias("cliente_id"), "nome_cliente", "estado", "receita_total",
        "total_compras", "ticket_medio", "primeira_compra", "ultima_compra",
        F.when(F.col("receita_total") >= vip, "VIP").when(F.col("receita_total") >= top, "TOP_TIER")
        .otherwise("REGULAR").alias("segmento_cliente"),
        F.col("ranking_receita").cast("int"))


def customer_segments(spark: SparkSession, tables_dir: str, vip: float = 10000, top: float = 5000,
                      out_dir: str | None = None) -> DataFrame:
    """Per buyer: revenue, purchases, average, first and last date, rank and segment."""
    t = Tables(spark, tables_dir)
    return _write_read(spark, segment_table(t.shop_sales, t.shop_customers, vip, top),
                       "clientes_segmentacao", out_dir)


CUSTOMER_SEGMENTS_SQL = """
WITH b AS (
  SELECT id_cliente, sum(quantidade * preco_unitario) AS receita_total, count(DISTINCT id_venda) AS total_compras,
         avg(CAST(quantidade * preco_unitario AS DOUBLE)) AS ticket_medio,
         CAST(min(data_venda) AS DATE) AS primeira_compra, CAST(max(data_venda) AS DATE) AS ultima_compra
  FROM shop_sales GROUP BY 1)
SELECT b.id_cliente AS cliente_id, c.nome_cliente, c.estado, b.receita_total, b.total_compras, b.ticket_medio,
       b.primeira_compra, b.ultima_compra,
       CASE WHEN b.receita_total >= 10000 THEN 'VIP' WHEN b.receita_total >= 5000 THEN 'TOP_TIER'
            ELSE 'REGULAR' END AS segmento_cliente,
       CAST(row_number() OVER (ORDER BY b.receita_total DESC, b.id_cliente) AS INTEGER) AS ranking_receita
FROM b LEFT JOIN shop_customers c ON c.id_cliente = b.id_cliente
"""


def segment_rollups(spark: SparkSession, tables_dir: str, vip: float = 10000, top: float = 5000,
                    top_n: int = 10) -> DataFrame:
    """Report rollups over the customer segments, as one long table.

    Reports: VIP count and revenue, totals per segment, the top buyers by
    revenue, VIPs per state, and each non-VIP buyer's amount short of VIP.
    Columns: ``report``, ``chave``, ``clientes``, ``receita`` and ``valor``
    (the report's own measure: rank, or amount short of VIP).
    """
    t = Tables(spark, tables_dir)
    seg = _write_read(spark, segment_table(t.shop_sales, t.shop_customers, vip, top), "clientes_segmentacao", None)

    def shape(df: DataFrame, report: str) -> DataFrame:
        return df.select(F.lit(report).alias("report"), F.col("chave").cast("string"),
                         F.col("clientes").cast("long"), F.col("receita").cast("decimal(38,2)"),
                         F.col("valor").cast("double"))

    vips = seg.where(F.col("segmento_cliente") == "VIP")
    parts = [
        shape(vips.agg(F.lit("VIP").alias("chave"), F.count("*").alias("clientes"),
                       F.sum("receita_total").alias("receita"), F.lit(None).alias("valor")), "vip_total"),
        shape(seg.groupBy(F.col("segmento_cliente").alias("chave")).agg(
            F.count("*").alias("clientes"), F.sum("receita_total").alias("receita"),
            F.avg("ticket_medio").alias("valor")), "por_segmento"),
        shape(seg.where(F.col("ranking_receita") <= top_n).select(
            F.col("cliente_id").alias("chave"), F.lit(1).alias("clientes"),
            F.col("receita_total").alias("receita"), F.col("ranking_receita").alias("valor")), "top_clientes"),
        shape(vips.groupBy(F.col("estado").alias("chave")).agg(
            F.count("*").alias("clientes"), F.sum("receita_total").alias("receita"),
            F.lit(None).alias("valor")), "vip_por_estado"),
        shape(seg.where(F.col("segmento_cliente") != "VIP").select(
            F.col("cliente_id").alias("chave"), F.lit(1).alias("clientes"),
            F.col("receita_total").alias("receita"),
            (F.lit(vip) - F.col("receita_total")).alias("valor")), "falta_para_vip"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- gold: pricing

def quote_stats(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("id_produto").agg(
        F.sum("preco_concorrente").alias("_soma"), F.count("preco_concorrente").alias("_n"),
        F.min("preco_concorrente").alias("preco_minimo"), F.max("preco_concorrente").alias("preco_maximo"),
        F.count_distinct("nome_concorrente").alias("total_concorrentes"))


def pricing_mart(products: DataFrame, quotes: DataFrame, sales: DataFrame) -> DataFrame:
    """Competitor statistics and price class per quoted product, with units and revenue sold.

    Quotes and sales are each aggregated per product before any join.  The
    class compares ``preco_atual * n`` with the exact sum of quotes, so no
    rounded mean decides it.
    """
    stats = quote_stats(quotes)
    sold = sales.groupBy("id_produto").agg(F.sum(line_revenue()).alias("receita_total"),
                                           F.sum("quantidade").cast("long").alias("quantidade_total"))
    mean = (F.col("_soma").cast("double") / F.col("_n"))
    price = F.col("preco_atual")
    scaled = price * F.col("_n")
    return (products.join(stats, "id_produto").join(sold, "id_produto", "left").select(
        F.col("id_produto").alias("produto_id"), "nome_produto", "categoria", "marca",
        price.alias("nosso_preco"), mean.alias("preco_medio"), "preco_minimo", "preco_maximo",
        "total_concorrentes",
        F.when(mean > 0, (price.cast("double") - mean) * 100 / mean).alias("dif_pct_media"),
        F.when(F.col("preco_minimo") > 0, (price - F.col("preco_minimo")).cast("double") * 100
               / F.col("preco_minimo").cast("double")).alias("dif_pct_minimo"),
        F.when(price > F.col("preco_maximo"), "MAIS_CARO_QUE_TODOS")
        .when(price < F.col("preco_minimo"), "MAIS_BARATO_QUE_TODOS")
        .when(scaled > F.col("_soma"), "ACIMA_DA_MEDIA")
        .when(scaled < F.col("_soma"), "ABAIXO_DA_MEDIA").otherwise("NA_MEDIA").alias("classificacao"),
        F.coalesce("receita_total", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("receita_total"),
        F.coalesce("quantidade_total", F.lit(0).cast("long")).alias("quantidade_total")))


def price_competitiveness(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pricing mart per quoted product, written as a table and read back."""
    t = Tables(spark, tables_dir)
    return _write_read(spark, pricing_mart(t.shop_products, t.competitor_prices, t.shop_sales),
                       "precos_competitividade", out_dir)


PRICE_COMPETITIVENESS_SQL = """
WITH q AS (SELECT id_produto, sum(preco_concorrente) AS soma, count(preco_concorrente) AS n,
                  min(preco_concorrente) AS mn, max(preco_concorrente) AS mx,
                  count(DISTINCT nome_concorrente) AS k
           FROM competitor_prices GROUP BY 1),
     s AS (SELECT id_produto, sum(quantidade * preco_unitario) AS receita, sum(quantidade) AS qtd
           FROM shop_sales GROUP BY 1)
SELECT p.id_produto AS produto_id, p.nome_produto, p.categoria, p.marca, p.preco_atual AS nosso_preco,
       CAST(q.soma AS DOUBLE) / q.n AS preco_medio, q.mn AS preco_minimo, q.mx AS preco_maximo,
       q.k AS total_concorrentes,
       CASE WHEN CAST(q.soma AS DOUBLE) / q.n > 0 THEN
         (CAST(p.preco_atual AS DOUBLE) - CAST(q.soma AS DOUBLE) / q.n) * 100 / (CAST(q.soma AS DOUBLE) / q.n) END
         AS dif_pct_media,
       CASE WHEN q.mn > 0 THEN CAST(p.preco_atual - q.mn AS DOUBLE) * 100 / CAST(q.mn AS DOUBLE) END
         AS dif_pct_minimo,
       CASE WHEN p.preco_atual > q.mx THEN 'MAIS_CARO_QUE_TODOS'
            WHEN p.preco_atual < q.mn THEN 'MAIS_BARATO_QUE_TODOS'
            WHEN p.preco_atual * q.n > q.soma THEN 'ACIMA_DA_MEDIA'
            WHEN p.preco_atual * q.n < q.soma THEN 'ABAIXO_DA_MEDIA' ELSE 'NA_MEDIA' END AS classificacao,
       CAST(coalesce(s.receita, 0) AS DECIMAL(38,2)) AS receita_total,
       CAST(coalesce(s.qtd, 0) AS BIGINT) AS quantidade_total
FROM shop_products p JOIN q ON q.id_produto = p.id_produto LEFT JOIN s ON s.id_produto = p.id_produto
"""


def pricing_rollups(spark: SparkSession, tables_dir: str, top_n: int = 10, few_units: int = 5) -> DataFrame:
    """Report rollups over the pricing mart, as one long table.

    Reports: mean gap to market overall, product counts and mean gap per price
    class and per category, the most overpriced products, and overpriced
    products that sold fewer than ``few_units`` units.  Columns: ``report``,
    ``chave``, ``produtos``, ``dif_pct_media`` and ``quantidade``.
    """
    t = Tables(spark, tables_dir)
    mart = _write_read(spark, pricing_mart(t.shop_products, t.competitor_prices, t.shop_sales),
                       "precos_competitividade", None)
    over = mart.where(F.col("classificacao").isin("MAIS_CARO_QUE_TODOS", "ACIMA_DA_MEDIA"))

    def shape(df: DataFrame, report: str) -> DataFrame:
        return df.select(F.lit(report).alias("report"), F.col("chave").cast("string"),
                         F.col("produtos").cast("long"), F.col("dif_pct_media").cast("double"),
                         F.col("quantidade").cast("long"))

    def grouped(key: Column | None, report: str) -> DataFrame:
        g = mart.groupBy(key.alias("chave")) if key is not None else mart.groupBy()
        out = g.agg(F.count("*").alias("produtos"), F.avg("dif_pct_media").alias("dif_pct_media"),
                    F.sum("quantidade_total").alias("quantidade"))
        if key is None:
            out = out.withColumn("chave", F.lit("mercado"))
        return shape(out, report)

    single = over.select(F.col("produto_id").alias("chave"), F.lit(1).alias("produtos"), "dif_pct_media",
                         F.col("quantidade_total").alias("quantidade"))
    parts = [grouped(None, "gap_medio"), grouped(F.col("classificacao"), "por_classe"),
             grouped(F.col("categoria"), "por_categoria"),
             shape(single.orderBy(F.col("dif_pct_media").desc(), F.col("chave")).limit(top_n), "mais_caros"),
             shape(single.where(F.col("quantidade") < few_units), "caros_pouco_vendidos")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def competitor_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest and dearest competitor per quoted product, their prices and the spread.

    Both picks are struct minima (price, then name), so they aggregate
    map-side like any other minimum.
    """
    t = Tables(spark, tables_dir)
    q = t.competitor_prices
    picks = q.groupBy("id_produto").agg(
        F.min(F.struct(F.col("preco_concorrente"), F.col("nome_concorrente"))).alias("_lo"),
        F.min(F.struct((-F.col("preco_concorrente")).alias("p"), F.col("nome_concorrente"))).alias("_hi"))
    return picks.join(t.shop_products.select("id_produto", "preco_atual"), "id_produto", "left").select(
        "id_produto", F.col("_lo.nome_concorrente").alias("concorrente_mais_barato"),
        F.col("_lo.preco_concorrente").alias("preco_minimo"),
        F.col("_hi.nome_concorrente").alias("concorrente_mais_caro"),
        (-F.col("_hi.p")).cast("decimal(18,2)").alias("preco_maximo"),
        ((-F.col("_hi.p")) - F.col("_lo.preco_concorrente")).cast("decimal(19,2)").alias("amplitude"),
        F.col("preco_atual").alias("nosso_preco"))


COMPETITOR_KPIS_SQL = """
WITH q AS (
  SELECT id_produto, min(preco_concorrente) AS mn, max(preco_concorrente) AS mx FROM competitor_prices GROUP BY 1)
SELECT q.id_produto,
  (SELECT min(nome_concorrente) FROM competitor_prices c WHERE c.id_produto = q.id_produto
     AND c.preco_concorrente = q.mn) AS concorrente_mais_barato, q.mn AS preco_minimo,
  (SELECT min(nome_concorrente) FROM competitor_prices c WHERE c.id_produto = q.id_produto
     AND c.preco_concorrente = q.mx) AS concorrente_mais_caro, q.mx AS preco_maximo,
  CAST(q.mx - q.mn AS DECIMAL(19,2)) AS amplitude, p.preco_atual AS nosso_preco
FROM q LEFT JOIN shop_products p ON p.id_produto = q.id_produto
"""


# ---------------------------------------------------------------- product views

def product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    sold = sales.groupBy("id_produto").agg(F.sum(line_revenue()).alias("receita"),
                                           F.sum("quantidade").cast("long").alias("quantidade"))
    return products.select("id_produto", "categoria").join(sold, "id_produto")


def category_item_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold catalogue products nested under their category, with the category total.

    Lines are reduced to one row per product before the per-category lists
    are built, so a list is bounded by the catalogue, not by sales.
    """
    t = Tables(spark, tables_dir)
    per_product = product_revenue(t.shop_sales, t.shop_products)
    return per_product.groupBy("categoria").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("id_produto"), F.col("quantidade"),
            F.col("receita").cast("decimal(38,2)").alias("receita")))).alias("itens"),
        F.sum("receita").cast("decimal(38,2)").alias("total"))


CATEGORY_ITEM_LISTS_SQL = """
WITH r AS (SELECT p.categoria, s.id_produto, sum(s.quantidade) AS quantidade,
                  sum(s.quantidade * s.preco_unitario) AS receita
           FROM shop_sales s JOIN shop_products p ON p.id_produto = s.id_produto GROUP BY 1, 2)
SELECT categoria,
       list({'id_produto': id_produto, 'quantidade': CAST(quantidade AS BIGINT),
             'receita': CAST(receita AS DECIMAL(38,2))} ORDER BY id_produto) AS itens,
       CAST(sum(receita) AS DECIMAL(38,2)) AS total
FROM r GROUP BY 1
"""


def never_sold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products never sold and registered customers who never bought (anti-joins)."""
    t = Tables(spark, tables_dir)
    sales = t.shop_sales
    products = t.shop_products.select("id_produto").join(sales.select("id_produto"), "id_produto", "left_anti")
    buyers = t.shop_customers.select("id_cliente").join(sales.select("id_cliente"), "id_cliente", "left_anti")
    return (products.select(F.lit("product").alias("kind"), F.col("id_produto").alias("id"))
            .unionByName(buyers.select(F.lit("customer").alias("kind"), F.col("id_cliente").alias("id"))))


NEVER_SOLD_PRODUCTS_SQL = """
SELECT 'product' AS kind, id_produto AS id FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_sales s WHERE s.id_produto = p.id_produto)
UNION ALL
SELECT 'customer', id_cliente FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_sales s WHERE s.id_cliente = c.id_cliente)
"""


def product_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank, dense rank, percent rank and cumulative distribution of product revenue per category.

    The windows run over one row per sold product, partitioned by category.
    """
    t = Tables(spark, tables_dir)
    per_product = product_revenue(t.shop_sales, t.shop_products)
    w = Window.partitionBy("categoria").orderBy(F.col("receita").desc())
    return per_product.select(
        "categoria", "id_produto", F.col("receita").cast("decimal(38,2)").alias("receita"),
        F.rank().over(w).alias("posicao"), F.dense_rank().over(w).alias("posicao_densa"),
        F.round(F.percent_rank().over(w), 2).cast("decimal(3,2)").alias("pct_rank"),
        F.round(F.cume_dist().over(w), 2).cast("decimal(3,2)").alias("cume_dist"))


PRODUCT_RANK_IN_CATEGORY_SQL = """
WITH r AS (SELECT p.categoria, s.id_produto, sum(s.quantidade * s.preco_unitario) AS receita
           FROM shop_sales s JOIN shop_products p ON p.id_produto = s.id_produto GROUP BY 1, 2)
SELECT categoria, id_produto, CAST(receita AS DECIMAL(38,2)) AS receita,
  CAST(rank() OVER w AS INTEGER) AS posicao, CAST(dense_rank() OVER w AS INTEGER) AS posicao_densa,
  CAST(round(percent_rank() OVER w, 2) AS DECIMAL(3,2)) AS pct_rank,
  CAST(round(cume_dist() OVER w, 2) AS DECIMAL(3,2)) AS cume_dist
FROM r WINDOW w AS (PARTITION BY categoria ORDER BY receita DESC)
"""


def top_sales_with_ties(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Sale lines at or above the k-th largest line revenue, ties kept, with their rank."""
    t = Tables(spark, tables_dir)
    lines = t.shop_sales.select("id_venda", "id_produto", "id_cliente", line_revenue().alias("receita"))
    return top_k_with_ties(lines, "receita", k, "posicao").select(
        "id_venda", "id_produto", "id_cliente", "receita", "posicao")


TOP_SALES_WITH_TIES_SQL = """
WITH l AS (SELECT id_venda, id_produto, id_cliente, quantidade * preco_unitario AS receita FROM shop_sales),
     r AS (SELECT *, CAST(rank() OVER (ORDER BY receita DESC) AS INTEGER) AS posicao FROM l)
SELECT id_venda, id_produto, id_cliente, receita, posicao FROM r
WHERE receita >= (SELECT receita FROM l ORDER BY receita DESC LIMIT 1 OFFSET 9)
"""


def infer_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, nullability and numeric bounds of every column of the sales table."""
    from ..operators.quality import infer_contract as infer

    t = Tables(spark, tables_dir)
    return infer(t.shop_sales)


INFER_CONTRACT_SQL = """
SELECT * FROM (VALUES
  ('id_venda', 'string', (SELECT count(*) - count(id_venda) > 0 FROM shop_sales), NULL::DOUBLE, NULL::DOUBLE),
  ('data_venda', 'timestamp', (SELECT count(*) - count(data_venda) > 0 FROM shop_sales), NULL, NULL),
  ('id_cliente', 'string', (SELECT count(*) - count(id_cliente) > 0 FROM shop_sales), NULL, NULL),
  ('id_produto', 'string', (SELECT count(*) - count(id_produto) > 0 FROM shop_sales), NULL, NULL),
  ('canal_venda', 'string', (SELECT count(*) - count(canal_venda) > 0 FROM shop_sales), NULL, NULL),
  ('quantidade', 'int', (SELECT count(*) - count(quantidade) > 0 FROM shop_sales),
     (SELECT min(quantidade)::DOUBLE FROM shop_sales), (SELECT max(quantidade)::DOUBLE FROM shop_sales)),
  ('preco_unitario', 'decimal(18,2)', (SELECT count(*) - count(preco_unitario) > 0 FROM shop_sales),
     (SELECT min(preco_unitario)::DOUBLE FROM shop_sales), (SELECT max(preco_unitario)::DOUBLE FROM shop_sales))
) v(column_name, data_type, nullable, min_value, max_value),
(SELECT count(*) AS row_count FROM shop_sales)
"""


def shop_marts_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the shop marts end to end, in dependency order, and report each table.

    Bronze views over the sources come first, then the silver sales table,
    then the temporal, segmentation and pricing gold tables, which read the
    written silver table rather than recomputing it.  Returns ``layer,
    table_name, rows`` per table.
    """
    t = Tables(spark, tables_dir)
    base = out_dir or new_work_dir(spark, "shop-marts")
    bronze = {"bronze_vendas": t.shop_sales, "bronze_produtos": t.shop_products,
              "bronze_clientes": t.shop_customers, "bronze_preco_competidores": t.competitor_prices}
    for name, df in bronze.items():
        df.createOrReplaceTempView(name)
    silver = _write_read(spark, enrich_sales(spark.table("bronze_vendas"), spark.table("bronze_produtos")),
                         "silver_vendas", base)
    sales = silver.select("id_venda", "id_cliente", "id_produto", "quantidade",
                          F.col("preco_venda").alias("preco_unitario"), "data_venda", "canal_venda")
    gold = {
        "vendas_temporais": _write_read(spark, temporal_mart(sales), "vendas_temporais", base),
        "clientes_segmentacao": _write_read(spark, segment_table(sales, spark.table("bronze_clientes"), 10000, 5000),
                                            "clientes_segmentacao", base),
        "precos_competitividade": _write_read(spark, pricing_mart(spark.table("bronze_produtos"),
                                                                  spark.table("bronze_preco_competidores"), sales),
                                              "precos_competitividade", base),
    }
    parts = [("bronze", n, spark.table(n)) for n in bronze] + [("silver", "silver_vendas", silver)] + \
        [("gold", n, df) for n, df in gold.items()]
    report = None
    for layer, name, df in parts:
        one = df.agg(F.count("*").alias("rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                                        "rows")
        report = one if report is None else report.unionByName(one)
    return report
