from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tributary.plans import shop_marts as m
from tributary.tables import Tables

from .compare import assert_same

CASES = [
    (m.shop_sales_enriched, m.SHOP_SALES_ENRICHED_SQL),
    (m.revenue_by_dimension, m.REVENUE_BY_DIMENSION_SQL),
    (m.monthly_sales_change, m.MONTHLY_SALES_CHANGE_SQL),
    (m.revenue_share_by_category, m.REVENUE_SHARE_BY_CATEGORY_SQL),
    (m.channel_value_counts, m.CHANNEL_VALUE_COUNTS_SQL),
    (m.sales_hour_histogram, m.SALES_HOUR_HISTOGRAM_SQL),
    (m.state_channel_crosstab, m.STATE_CHANNEL_CROSSTAB_SQL),
    (m.sales_describe, m.SALES_DESCRIBE_SQL),
    (m.sales_trend_7_vs_30, m.SALES_TREND_7_VS_30_SQL),
    (m.temporal_sales_mart, m.TEMPORAL_SALES_MART_SQL),
    (m.customer_segments, m.CUSTOMER_SEGMENTS_SQL),
    (m.price_competitiveness, m.PRICE_COMPETITIVENESS_SQL),
    (m.competitor_kpis, m.COMPETITOR_KPIS_SQL),
    (m.category_item_lists, m.CATEGORY_ITEM_LISTS_SQL),
    (m.never_sold_products, m.NEVER_SOLD_PRODUCTS_SQL),
    (m.product_rank_in_category, m.PRODUCT_RANK_IN_CATEGORY_SQL),
    (m.top_sales_with_ties, m.TOP_SALES_WITH_TIES_SQL),
    (m.infer_contract, m.INFER_CONTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_approx_quantiles_within_rank_error(spark, sf001):
    from tributary.tables import Tables

    got = {r["canal_venda"]: r for r in m.sales_approx_quantiles(spark, sf001).collect()}
    lines = Tables(spark, sf001).shop_sales.select(
        "canal_venda", (F.col("quantidade") * F.col("preco_unitario")).cast("double").alias("v"))
    for channel, row in got.items():
        values = sorted(r["v"] for r in lines.where(F.col("canal_venda") == channel).collect())
        n = len(values)
        assert row["linhas"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in values if v < row[name])
            hi = sum(1 for v in values if v <= row[name])
            assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1


@pytest.fixture(scope="module")
def small_shop(spark, sf001, tmp_path_factory):
    """Three made-up sales to two buyers, with their products and quotes."""
    folder, tables = tmp_path_factory.mktemp("shop"), Tables(spark, sf001)
    sales = [("v1", datetime(2025, 1, 4, 10, 15), "c1", "p1", 2, 3000), ("v2", datetime(2025, 1, 4, 10, 45), "c2", "p1", 1, 3000),
             ("v3", datetime(2025, 1, 6, 9), "c1", "p2", 1, 5000)]
    rows = {
        "shop_sales": [dict(id_venda=v, data_venda=t.replace(tzinfo=timezone.utc), id_cliente=c, id_produto=p, quantidade=q,
                            preco_unitario=Decimal(price)) for v, t, c, p, q, price in sales],
        "shop_customers": [dict(id_cliente="c1", nome_cliente="Ana", estado="SP"), dict(id_cliente="c2", nome_cliente="Rui", estado="RJ")],
        "shop_products": [dict(id_produto="p1", categoria="A", preco_atual=Decimal(3000)),
                          dict(id_produto="p2", categoria="B", preco_atual=Decimal(5000))],
        "competitor_prices": [dict(id_produto="p1", nome_concorrente="X", preco_concorrente=Decimal(2000)),
                              dict(id_produto="p1", nome_concorrente="Y", preco_concorrente=Decimal(2000)),
                              dict(id_produto="p2", nome_concorrente="X", preco_concorrente=Decimal(10000))],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, tables[name].schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def reports(df):
    """Rows by report, numbers as floats."""
    found = {}
    for report, *row in df.collect():
        found.setdefault(report, set()).add(tuple(v if v is None or isinstance(v, str) else float(v) for v in row))
    return found


def test_sales_rollups(spark, small_shop):
    saturday, monday = (9000, 2, 2, 4500), (5000, 1, 1, 5000)
    by_day = {("2025-01-04", *saturday), ("2025-01-06", *monday)}
    by_hour = {("10", *saturday), ("9", *monday)}
    assert reports(m.sales_rollups(spark, small_shop)) == {
        "total": {("total", 14000, 3, 3, 4750)}, "por_mes": {("2025-01", 14000, 3, 3, 4750)},
        "por_dia": by_day, "ultimas_7_datas": by_day, "por_hora": by_hour, "pico_5_horas": by_hour,
        "por_dia_semana": {("Sábado", *saturday), ("Segunda", *monday)},
        "semana_vs_fim_de_semana": {("fim_de_semana", *saturday), ("dia_util", *monday)}}


def test_segment_rollups(spark, small_shop):
    assert reports(m.segment_rollups(spark, small_shop)) == {
        "vip_total": {("VIP", 1, 11000, None)}, "vip_por_estado": {("SP", 1, 11000, None)},
        "por_segmento": {("VIP", 1, 11000, 5500), ("REGULAR", 1, 3000, 3000)},
        "top_clientes": {("c1", 1, 11000, 1), ("c2", 1, 3000, 2)}, "falta_para_vip": {("c2", 1, 3000, 7000)}}


def test_pricing_rollups(spark, small_shop):
    assert reports(m.pricing_rollups(spark, small_shop)) == {
        "gap_medio": {("mercado", 2, 0, 4)}, "por_categoria": {("A", 1, 50, 3), ("B", 1, -50, 1)},
        "por_classe": {("MAIS_CARO_QUE_TODOS", 1, 50, 3), ("MAIS_BARATO_QUE_TODOS", 1, -50, 1)},
        "mais_caros": {("p1", 1, 50, 3)}, "caros_pouco_vendidos": {("p1", 1, 50, 3)}}


def test_marts_build_in_order(spark, sf001, tmp_path):
    from .compare import duck

    report = {r["table_name"]: (r["layer"], r["rows"]) for r in m.shop_marts_build(spark, sf001, str(tmp_path)).collect()}
    assert [report[n][0] for n in ("bronze_vendas", "silver_vendas", "vendas_temporais")] == ["bronze", "silver", "gold"]
    assert report["silver_vendas"][1] == report["bronze_vendas"][1]
    gold = spark.read.parquet(str(tmp_path / "precos_competitividade"))
    _, rows = duck(sf001, m.PRICE_COMPETITIVENESS_SQL)
    assert gold.count() == len(rows)


def test_inferred_contract_passes_on_its_table(spark, sf001):
    from tributary.operators.quality import Contract, check_contract

    inferred = m.infer_contract(spark, sf001).collect()
    report = check_contract(Tables(spark, sf001).shop_sales, Contract.from_inferred(inferred)).collect()
    assert report and all(r["passed"] for r in report)
