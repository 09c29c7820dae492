"""Questions about the shop's market and data: competitors, cohorts, unknown ids, conditional changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.udf import apply_function, safe_name
from ..operators.ranking import top_k_with_ties
from ..operators.sequence import asof_join
from ..session import new_work_dir
from ..sources.files import inferred_csv_scan
from ..sources.views import named_view, table_sink
from ..tables import Tables
from .warehouse import products_silver_load


def sale_validity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale line with flags for a quantity or unit price of zero or less."""
    bad = lambda c: F.coalesce(F.col(c) <= 0, F.lit(False))
    return Tables(spark, tables_dir).shop_sales.select(
        "id_venda", "quantidade", "preco_unitario", bad("quantidade").alias("flag_quantidade_invalida"),
        bad("preco_unitario").alias("flag_preco_invalido"))


SALE_VALIDITY_FLAGS_SQL = """
SELECT id_venda, quantidade, preco_unitario, coalesce(quantidade <= 0, false) AS flag_quantidade_invalida,
       coalesce(preco_unitario <= 0, false) AS flag_preco_invalido
FROM shop_sales
"""


def character_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every character (Unicode code point) over all documents."""
    return (Tables(spark, tables_dir).documents.select(F.explode(F.regexp_extract_all("text", F.lit("(?s)."), F.lit(0))).alias("character"))
            .groupBy("character").agg(F.count("*").alias("occurrences")))


CHARACTER_COUNT_SQL = """
SELECT c AS character, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '(?s).')) AS c FROM documents) GROUP BY 1
"""


def equal_rows(df: DataFrame, columns: Sequence[str], values: Sequence) -> DataFrame:
    """Rows in which every column equals the value at its position; without columns, all rows."""
    if len(columns) != len(values):
        raise ValueError(f"{len(columns)} columns but {len(values)} values")
    for column, value in zip(columns, values):
        df = df.where(F.col(column) == F.lit(value))
    return df


def multi_column_filter(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("estado", "pais"),
                        values: Sequence = ("SP", "Brasil")) -> DataFrame:
    """Registered customers that equal given values in several columns at once."""
    return equal_rows(Tables(spark, tables_dir).shop_customers, columns, values)


MULTI_COLUMN_FILTER_SQL = "SELECT * FROM shop_customers WHERE estado = 'SP' AND pais = 'Brasil'"


def unregistered_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose product or buyer is not registered, telling which of the two was found."""
    t = Tables(spark, tables_dir)
    products = t.shop_products.select("id_produto", F.lit(True).alias("p"))
    customers = t.shop_customers.select("id_cliente", F.lit(True).alias("c"))
    return (t.shop_sales.join(products, "id_produto", "left").join(customers, "id_cliente", "left")
            .where("p IS NULL OR c IS NULL")
            .select("id_venda", "data_venda", "id_produto", "id_cliente",
                    (F.col("quantidade") * F.col("preco_unitario")).cast("decimal(29,2)").alias("receita_total"),
                    F.col("p").isNotNull().alias("produto_cadastrado"), F.col("c").isNotNull().alias("cliente_cadastrado")))


UNREGISTERED_SALES_SQL = """
SELECT * FROM (
  SELECT id_venda, data_venda, id_produto, id_cliente, CAST(quantidade * preco_unitario AS DECIMAL(29,2)) AS receita_total,
         id_produto IN (SELECT id_produto FROM shop_products) AS produto_cadastrado,
         id_cliente IN (SELECT id_cliente FROM shop_customers) AS cliente_cadastrado
  FROM shop_sales)
WHERE NOT (produto_cadastrado AND cliente_cadastrado)
"""


def product_violations(products: DataFrame) -> DataFrame:
    """Violation counts of a silver products table in one row; one or more raise the alert."""
    needed = ["product_id", "product_name", "cost_price", "list_price", "last_update"]
    null_row = F.greatest(*[F.col(c).isNull() for c in needed])
    negative = F.coalesce(F.col("cost_price") < 0, F.lit(False)) | F.coalesce(F.col("list_price") < 0, F.lit(False))
    # One row per id first, so a repeated id is one group however many rows it has.
    per_id = products.groupBy("product_id").agg(F.count("product_id").alias("n"), F.count_if(null_row).alias("nulls"),
                                                F.count_if(negative).alias("negatives"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    counts = per_id.agg(F.count_if(F.col("n") > 1).alias("duplicate_groups"), total("nulls").alias("null_rows"),
                        total("negatives").alias("negative_rows"))
    violations = F.col("duplicate_groups") + F.col("null_rows") + F.col("negative_rows")
    return counts.select(F.lit("products_clean").alias("table_name"), "*", violations.alias("violations"),
                         (violations >= 1).alias("alert"))


def silver_products_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled violation counts over the silver products table."""
    return product_violations(products_silver_load(spark, tables_dir))


def competitor_price_threat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per competitor: mean quoted price and on how many products it is the cheapest."""
    quotes = Tables(spark, tables_dir).competitor_prices
    best = quotes.groupBy("id_produto", "nome_concorrente").agg(F.min("preco_concorrente").alias("menor"))
    lowest = best.groupBy("id_produto").agg(F.min("menor").alias("menor"))
    wins = best.join(lowest, ["id_produto", "menor"]).groupBy("nome_concorrente").agg(F.count("*").alias("n"))
    means = quotes.groupBy("nome_concorrente").agg(F.avg(F.col("preco_concorrente").cast("double")).alias("preco_medio"))
    return means.join(wins, "nome_concorrente", "left").select(
        "nome_concorrente", "preco_medio", F.coalesce("n", F.lit(0)).cast("long").alias("produtos_mais_barato"))


COMPETITOR_PRICE_THREAT_SQL = """
WITH low AS (SELECT id_produto, min(preco_concorrente) AS menor FROM competitor_prices GROUP BY 1)
SELECT nome_concorrente, avg(CAST(preco_concorrente AS DOUBLE)) AS preco_medio,
       count(DISTINCT q.id_produto) FILTER (WHERE preco_concorrente = menor) AS produtos_mais_barato
FROM competitor_prices q JOIN low USING (id_produto) GROUP BY 1
"""


def overpriced_best_sellers(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` products sold most (and ties) that cost more than the mean competitor quote."""
    t = Tables(spark, tables_dir)
    sold = t.shop_sales.groupBy("id_produto").agg(F.sum("quantidade").alias("quantidade_total"))
    best = top_k_with_ties(sold, "quantidade_total", k, "place")
    quotes = t.competitor_prices.groupBy("id_produto").agg(
        F.sum("preco_concorrente").alias("total"), F.count("preco_concorrente").alias("n"), F.max("preco_concorrente").alias("maior"))
    # Price times count against the sum: the mean itself would be rounded.
    return (best.join(t.shop_products, "id_produto").join(quotes, "id_produto")
            .where(F.col("preco_atual") * F.col("n") > F.col("total"))
            .select("id_produto", "nome_produto", "quantidade_total", F.col("preco_atual").alias("nosso_preco"),
                    (F.col("total").cast("double") / F.col("n")).alias("preco_medio"),
                    (F.col("preco_atual") > F.col("maior")).alias("acima_de_todos")))


OVERPRICED_BEST_SELLERS_SQL = """
WITH s AS (SELECT id_produto, CAST(sum(quantidade) AS BIGINT) AS q, rank() OVER (ORDER BY sum(quantidade) DESC) AS r
           FROM shop_sales GROUP BY 1),
     c AS (SELECT id_produto, sum(preco_concorrente) AS total, count(*) AS n, max(preco_concorrente) AS maior
           FROM competitor_prices GROUP BY 1)
SELECT id_produto, nome_produto, q AS quantidade_total, preco_atual AS nosso_preco, CAST(total AS DOUBLE) / n AS preco_medio,
       preco_atual > maior AS acima_de_todos
FROM s JOIN shop_products USING (id_produto) JOIN c USING (id_produto) WHERE r <= 30 AND preco_atual * n > total
"""


def update_where(df: DataFrame, condition: Column, changes: Mapping[str, Column]) -> DataFrame:
    """Rows that meet ``condition`` take the ``changes``, computed from their old values; others stay."""
    return df.select(*[F.when(condition, changes[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in changes
                       else F.col(c) for c in df.columns])


def account_conditional_update(spark: SparkSession, tables_dir: str, condition: str = "id = 1",
                               changes: Mapping[str, str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Post a change to the accounts that meet a condition and store the updated table."""
    changes = {"saldo": "saldo - 80000"} if changes is None else changes
    accounts = Tables(spark, tables_dir).ledger_accounts
    path = f"{out_dir or new_work_dir(spark, 'accounts')}/ledger_accounts"
    update_where(accounts, F.expr(condition), {c: F.expr(e) for c, e in changes.items()}).write.parquet(path)
    return spark.read.schema(accounts.schema).parquet(path)


ACCOUNT_CONDITIONAL_UPDATE_SQL = """
SELECT id, limite, CASE WHEN id = 1 THEN saldo - 80000 ELSE saldo END AS saldo FROM ledger_accounts
"""


def buyer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the buyers who first bought in a month, how many bought in each later month."""
    months = (Tables(spark, tables_dir).shop_sales
              .select("id_cliente", F.trunc("data_venda", "month").alias("mes")).distinct())
    first = months.groupBy("id_cliente").agg(F.min("mes").alias("coorte"))
    counts = months.join(first, "id_cliente").groupBy("coorte", "mes").agg(F.count("*").alias("compradores"))
    sizes = first.groupBy("coorte").agg(F.count("*").alias("tamanho"))
    return counts.join(sizes, "coorte").select(
        "coorte", "mes", F.months_between("mes", "coorte").cast("int").alias("meses_desde"), "compradores", "tamanho",
        (F.col("compradores") / F.col("tamanho")).alias("retencao"))


BUYER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT id_cliente, CAST(date_trunc('month', data_venda) AS DATE) AS mes FROM shop_sales),
     f AS (SELECT id_cliente, min(mes) AS coorte FROM m GROUP BY 1),
     s AS (SELECT coorte, count(*) AS tamanho FROM f GROUP BY 1)
SELECT coorte, mes, CAST(date_diff('month', coorte, mes) AS INTEGER) AS meses_desde, count(*) AS compradores, tamanho,
       count(*) / tamanho AS retencao
FROM m JOIN f USING (id_cliente) JOIN s USING (coorte) GROUP BY coorte, mes, tamanho
"""


def publish_finance_sales(spark: SparkSession, sales: str, products: str, customers: str) -> DataFrame:
    """Load the shop's three CSV extracts and publish its sales for the finance team.

    The extracts become the tables ``loja_vendas``, ``loja_produtos`` and
    ``loja_clientes``, replacing earlier ones.  Sales of registered customers
    and products are published as the view ``vw_financas_vendas`` and stored as
    the table ``financas_vendas``, which is returned.
    """
    folder = new_work_dir(spark, "finance")
    sold, goods, buyers = (table_sink(inferred_csv_scan(spark, path), name, f"{folder}/{name}") for name, path in
                           (("loja_vendas", sales), ("loja_produtos", products), ("loja_clientes", customers)))
    rows = (sold.join(buyers.select("id_cliente", "nome_cliente", "estado"), "id_cliente")
            .join(goods.select("id_produto", "nome_produto", "categoria"), "id_produto"))
    text = lambda column, name: F.col(column).cast("string").alias(name)
    when, amount, price = F.col("data_venda").cast("timestamp"), F.col("quantidade").cast("int"), F.col("preco_unitario").cast("double")
    published = rows.select(
        text("id_venda", "id_venda"), when.alias("data_venda"), F.to_date(when).alias("data"), F.year(when).alias("ano"),
        F.month(when).alias("mes"), text("id_cliente", "id_cliente"), text("nome_cliente", "nome_cliente"),
        text("estado", "estado_cliente"), text("id_produto", "id_produto"), text("nome_produto", "nome_produto"),
        text("categoria", "categoria_produto"), amount.alias("quantidade"), price.alias("valor_unitario"),
        (amount * price).alias("receita_venda"), text("canal_venda", "canal_venda"))
    return table_sink(named_view(published, "vw_financas_vendas"), "financas_vendas", f"{folder}/financas_vendas")


PUBLISH_FINANCE_SALES_SQL = """
SELECT id_venda, data_venda, CAST(data_venda AS DATE) AS data, year(data_venda) AS ano, month(data_venda) AS mes,
       id_cliente, nome_cliente, estado AS estado_cliente, id_produto, nome_produto, categoria AS categoria_produto,
       quantidade, CAST(preco_unitario AS DOUBLE) AS valor_unitario,
       quantidade * CAST(preco_unitario AS DOUBLE) AS receita_venda, canal_venda
FROM shop_sales JOIN shop_customers USING (id_cliente) JOIN shop_products USING (id_produto)
"""


def market_states(quotes: DataFrame) -> DataFrame:
    """The market of every product after each time it was quoted: ``id_produto``, ``desde``, ``concorrentes``, ``menor_preco``.

    A quote holds until the same competitor next quotes the product; of several
    quotes at one time the lowest holds.
    """
    held = quotes.groupBy("id_produto", "nome_concorrente", "data_coleta").agg(F.min("preco_concorrente").alias("preco"))
    times = quotes.select("id_produto", F.col("data_coleta").alias("desde")).distinct()
    moments = times.join(quotes.select("id_produto", "nome_concorrente").distinct(), "id_produto")
    return (asof_join(moments, held, ["id_produto", "nome_concorrente"], "desde", "data_coleta")
            .groupBy("id_produto", "desde").agg(F.count("preco").alias("concorrentes"), F.min("preco").alias("menor_preco")))


def market_price_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale line beside what competitors asked for the product at that moment.

    Later quotes never change a sale's row.  Without a quote in force
    ``concorrentes`` is 0 and the comparison is null.
    """
    t = Tables(spark, tables_dir)
    sales = t.shop_sales.select("id_venda", "data_venda", "id_produto", "preco_unitario")
    price, least = F.col("preco_unitario"), F.col("menor_preco")
    return (asof_join(sales, market_states(t.competitor_prices), ["id_produto"], "data_venda", "desde")
            .select("id_venda", "data_venda", "id_produto", "preco_unitario", F.coalesce("concorrentes", F.lit(0)).cast("long").alias("concorrentes"),
                    "menor_preco", (price > least).alias("mais_caro"),
                    F.when(least > 0, (price - least).cast("double") * 100 / least.cast("double")).alias("diferenca_pct")))


MARKET_PRICE_AT_SALE_SQL = """
WITH q AS (SELECT id_produto, nome_concorrente, data_coleta, min(preco_concorrente) AS preco FROM competitor_prices GROUP BY ALL),
v AS (SELECT *, lead(data_coleta) OVER (PARTITION BY id_produto, nome_concorrente ORDER BY data_coleta) AS ate FROM q),
s AS (SELECT *, row_number() OVER () AS n FROM shop_sales),
m AS (SELECT s.n, count(*) AS concorrentes, min(v.preco) AS menor_preco
      FROM s JOIN v ON s.id_produto = v.id_produto AND v.data_coleta <= s.data_venda AND (v.ate IS NULL OR s.data_venda < v.ate)
      GROUP BY s.n)
SELECT id_venda, data_venda, id_produto, preco_unitario, coalesce(concorrentes, 0) AS concorrentes, menor_preco,
       preco_unitario > menor_preco AS mais_caro,
       CASE WHEN menor_preco > 0 THEN CAST(preco_unitario - menor_preco AS DOUBLE) * 100 / CAST(menor_preco AS DOUBLE) END AS diferenca_pct
FROM s LEFT JOIN m USING (n)
"""


def product_clean_names(spark: SparkSession, tables_dir: str, clean: Callable[[str], str] = safe_name) -> DataFrame:
    """Names, categories and brands of products after the caller's text function; null stays null."""
    return Tables(spark, tables_dir).shop_products.select(
        "id_produto", apply_function("nome_produto", clean, "string").alias("nome_limpo"),
        apply_function("categoria", clean, "string").alias("categoria_limpa"), apply_function("marca", clean, "string").alias("marca_limpa"))


_SAFE_SQL = "lower(regexp_replace(replace(strip_accents({0}), ' ', '_'), '[^A-Za-z0-9_]', '', 'g'))"

PRODUCT_CLEAN_NAMES_SQL = f"""
SELECT id_produto, {_SAFE_SQL.format('nome_produto')} AS nome_limpo, {_SAFE_SQL.format('categoria')} AS categoria_limpa,
       {_SAFE_SQL.format('marca')} AS marca_limpa
FROM shop_products
"""


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of products that share a basket, how often, and how much more often than by chance.

    A basket is the set of products under one order id; repeated lines change
    nothing.  Pairs are counted where they arise, before the shuffle.
    """
    lines = Tables(spark, tables_dir).raw_order_items.select("order_id", "product_id").distinct()
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("p"))
    later = lambda i: F.slice("p", i + 2, F.size("p"))
    pairs = (baskets.select("p", F.posexplode("p").alias("i", "produto_a"))
             .select("produto_a", F.explode(later(F.col("i"))).alias("produto_b")).groupBy("produto_a", "produto_b").agg(F.count("*").alias("cestas")))
    single = lines.groupBy("product_id").agg(F.count("*").alias("n"))
    side = lambda letter: single.select(F.col("product_id").alias(f"produto_{letter}"), F.col("n").alias(f"cestas_{letter}"))
    total = baskets.agg(F.count("*").alias("n"))
    both, a, b = (F.col(c).cast("double") for c in ("cestas", "cestas_a", "cestas_b"))
    return (pairs.join(side("a"), "produto_a").join(side("b"), "produto_b").crossJoin(F.broadcast(total))
            .select("produto_a", "produto_b", "cestas", "cestas_a", "cestas_b", (both / a).alias("confianca_ab"), (both / b).alias("confianca_ba"),
                    (both * F.col("n") / (a * b)).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM raw_order_items), c AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.product_id AS produto_a, b.product_id AS produto_b, count(*) AS cestas
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT produto_a, produto_b, cestas, a.n AS cestas_a, b.n AS cestas_b, cestas / a.n AS confianca_ab, cestas / b.n AS confianca_ba,
       CAST(cestas AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM i) / (a.n * b.n) AS lift
FROM p JOIN c a ON a.product_id = produto_a JOIN c b ON b.product_id = produto_b
"""
