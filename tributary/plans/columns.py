"""Column functions over whole tables: strings, dates, arithmetic, completeness and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables

# Capital coordinates (latitude, longitude) of the Brazilian states, for map views.
STATE_COORDINATES = {
    "AC": (-9.97, -67.81), "AL": (-9.67, -35.74), "AP": (0.03, -51.07), "AM": (-3.12, -60.02),
    "BA": (-12.97, -38.51), "CE": (-3.73, -38.52), "DF": (-15.78, -47.93), "ES": (-20.32, -40.34),
    "GO": (-16.69, -49.26), "MA": (-2.53, -44.30), "MT": (-15.60, -56.10), "MS": (-20.44, -54.65),
    "MG": (-19.92, -43.94), "PA": (-1.46, -48.50), "PB": (-7.12, -34.86), "PR": (-25.43, -49.27),
    "PE": (-8.05, -34.88), "PI": (-5.09, -42.80), "RJ": (-22.91, -43.17), "RN": (-5.79, -35.21),
    "RS": (-30.03, -51.23), "RO": (-8.76, -63.90), "RR": (2.82, -60.67), "SC": (-27.60, -48.55),
    "SP": (-23.55, -46.63), "SE": (-10.91, -37.07), "TO": (-10.18, -48.33),
}


def part_name_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part names taken apart and rebuilt: first and last word, upper-cased brand tag,
    reversed name, length, a prefix and the name's MD5 fingerprint."""
    p = Tables(spark, tables_dir).part
    return p.select(
        "p_partkey", F.split_part("p_name", F.lit(" "), F.lit(1)).alias("primeira_palavra"),
        F.split_part("p_name", F.lit(" "), F.lit(-1)).alias("ultima_palavra"),
        F.concat(F.upper(F.replace("p_brand", F.lit("Brand#"), F.lit("B"))), F.lit("-"),
                 F.col("p_size").cast("string")).alias("etiqueta"),
        F.reverse("p_name").alias("invertido"), F.length("p_name").alias("tamanho"),
        F.substring("p_name", 1, 4).alias("prefixo"), F.md5("p_name").alias("impressao"))


PART_NAME_PARTS_SQL = """
SELECT p_partkey, split_part(p_name, ' ', 1) AS primeira_palavra,
       CASE WHEN p_name IS NULL THEN NULL ELSE string_split(p_name, ' ')[-1] END AS ultima_palavra,
       upper(replace(p_brand, 'Brand#', 'B')) || '-' || CAST(p_size AS VARCHAR) AS etiqueta,
       reverse(p_name) AS invertido, CAST(length(p_name) AS INTEGER) AS tamanho,
       substring(p_name, 1, 4) AS prefixo, md5(p_name) AS impressao
FROM part
"""


def order_date_formats(spark: SparkSession, tables_dir: str, days_back: int = 30) -> DataFrame:
    """Order dates formatted as day/month/year text, parsed back, shifted back by
    ``days_back`` days, with the month's first day and the weekday name."""
    o = Tables(spark, tables_dir).orders.where(F.col("o_orderdate").isNotNull())
    d = F.to_date("o_orderdate")
    text = F.date_format(d, "dd/MM/yyyy")
    return o.select("o_orderkey", text.alias("data_texto"), F.to_date(text, "dd/MM/yyyy").alias("data_lida"),
                    F.date_sub(d, days_back).alias("data_recuo"), F.trunc(d, "month").alias("inicio_mes"),
                    F.date_format(d, "EEEE").alias("dia_semana"))


ORDER_DATE_FORMATS_SQL = """
SELECT o_orderkey, strftime(CAST(o_orderdate AS DATE), '%d/%m/%Y') AS data_texto,
       CAST(strptime(strftime(CAST(o_orderdate AS DATE), '%d/%m/%Y'), '%d/%m/%Y') AS DATE) AS data_lida,
       CAST(CAST(o_orderdate AS DATE) - INTERVAL 30 DAY AS DATE) AS data_recuo,
       CAST(date_trunc('month', CAST(o_orderdate AS DATE)) AS DATE) AS inicio_mes,
       dayname(CAST(o_orderdate AS DATE)) AS dia_semana
FROM orders WHERE o_orderdate IS NOT NULL
"""


def line_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: unit price, net value with tax, floor division and positive modulo of the
    quantity by 7 (Python's rules for negative numbers), a square and a percentage."""
    li = Tables(spark, tables_dir).lineitem
    q = F.col("l_quantity")
    return li.select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey",
        F.when(q != 0, F.col("l_extendedprice") / q).alias("preco_unitario"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))).alias("valor_liquido"),
        F.floor(q / 7).cast("long").alias("divisao_inteira"), F.pmod(q, F.lit(7.0)).alias("resto"),
        F.pow(F.col("l_discount"), 2).alias("desconto_quadrado"),
        (F.col("l_discount") * 100).alias("desconto_pct"))


LINE_ARITHMETIC_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey,
       CASE WHEN l_quantity <> 0 THEN l_extendedprice / l_quantity END AS preco_unitario,
       l_extendedprice * (1 - l_discount) * (1 + l_tax) AS valor_liquido,
       CAST(floor(l_quantity / 7) AS BIGINT) AS divisao_inteira,
       l_quantity - 7 * floor(l_quantity / 7) AS resto,
       pow(l_discount, 2) AS desconto_quadrado, l_discount * 100 AS desconto_pct
FROM lineitem
"""


def complete_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customers with every field present: no nulls and no empty or blank text."""
    raw = Tables(spark, tables_dir).raw_customers
    blanked = raw.select(*[F.when(F.trim(F.col(c)) == "", None).otherwise(F.col(c)).alias(c) for c in raw.columns])
    return blanked.na.drop(how="any").select(*raw.columns)


COMPLETE_CUSTOMERS_SQL = """
SELECT * FROM raw_customers
WHERE coalesce(trim(customer_id), '') <> '' AND coalesce(trim(customer_name), '') <> ''
  AND coalesce(trim(email), '') <> '' AND coalesce(trim(city), '') <> '' AND coalesce(trim(state), '') <> ''
  AND coalesce(trim(last_update_date), '') <> ''
"""


def customers_per_state_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered customers per state with the state's map coordinates.

    The coordinates are a fixed 27-row table, broadcast by construction;
    states without coordinates (unknown spellings, nulls) drop out.
    """
    coords = spark.createDataFrame([(k, lat, lon) for k, (lat, lon) in STATE_COORDINATES.items()],
                                   "estado string, latitude double, longitude double")
    counts = Tables(spark, tables_dir).shop_customers.groupBy("estado").agg(F.count("*").alias("clientes"))
    return counts.join(F.broadcast(coords), "estado").select("estado", "clientes", "latitude", "longitude")


CUSTOMERS_PER_STATE_MAP_SQL = (
    "WITH c(estado, latitude, longitude) AS (VALUES "
    + ", ".join(f"('{k}', CAST({lat} AS DOUBLE), CAST({lon} AS DOUBLE))" for k, (lat, lon) in STATE_COORDINATES.items())
    + ") SELECT s.estado, count(*) AS clientes, c.latitude, c.longitude FROM shop_customers s "
      "JOIN c ON c.estado = s.estado GROUP BY 1, 3, 4")
