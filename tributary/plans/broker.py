"""Decoders for broker records (topic, msg_partition, msg_offset, msg_key, msg_value, msg_time).

Every decoder is a stateless column projection, so the same function runs on
the stored broker dump and on a streaming DataFrame of live records.  JSON is
parsed by Spark's own readers (``from_json`` and the variant type); nothing
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables

BROKER_SCHEMA = ("topic string, msg_partition int, msg_offset bigint, msg_key string, msg_value string, "
                 "msg_time timestamp")
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _kind(v: Column, path: str) -> Column:
    """The JSON kind at ``path`` of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, OBJECT<...>, ..."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_integer(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS)


def _is_fraction(kind: Column) -> Column:
    return kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")


def _is_number(kind: Column) -> Column:
    return _is_integer(kind) | _is_fraction(kind)


def json_object(text: str | Column) -> Column:
    """The text parsed as a variant when it is a JSON object, else null."""
    v = F.try_parse_json(F.col(text) if isinstance(text, str) else text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def topic(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("topic") == name)


# ------------------------------------------------------------------ model replies

FENCE_OPEN = r"^\s*```(?:json)?[ \t]*\r?\n?"
FENCE_CLOSE = r"\s*```\s*$"


def fenced_json(df: DataFrame, col: str = "msg_value") -> DataFrame:
    """Strip a Markdown JSON fence and parse category, sentiment and confidence.

    Text that is not a JSON object gives all three fields null.
    """
    body = F.regexp_replace(F.regexp_replace(F.col(col), FENCE_OPEN, ""), FENCE_CLOSE, "")
    v = json_object(F.trim(body))
    conf = _kind(v, "$.confidence")
    return df.select(
        "msg_partition", "msg_offset", "msg_key",
        F.when(_kind(v, "$.category") == "STRING", F.try_variant_get(v, "$.category", "string")).alias("category"),
        F.when(_kind(v, "$.sentiment") == "STRING", F.try_variant_get(v, "$.sentiment", "string"))
        .alias("sentiment"),
        F.when(_is_number(conf), F.try_variant_get(v, "$.confidence", "double")).alias("confidence"))


def fenced_json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, sentiment and confidence from fenced model replies on the 'extractions' topic."""
    return fenced_json(topic(Tables(spark, tables_dir).broker_messages, "extractions"))


# ------------------------------------------------------------------ purchases

def purchase_fields(v: Column, lenient_price: bool = False) -> list[Column]:
    """``ean``, ``price``, ``store`` and ``dateTime`` of a JSON-object variant, null unless of the declared kind.

    ``ean`` and ``store`` must be JSON integers and ``dateTime`` a JSON
    string.  ``price`` must be a JSON number with a fraction or exponent (an
    integer literal is not a double), unless ``lenient_price`` lets integers
    convert too.
    """
    ean, price, store, when = (_kind(v, "$.ean"), _kind(v, "$.price"), _kind(v, "$.store"),
                               _kind(v, "$.dateTime"))
    price_ok = _is_number(price) if lenient_price else _is_fraction(price)
    return [F.when(_is_integer(ean), F.try_variant_get(v, "$.ean", "bigint")).alias("ean"),
            F.when(price_ok, F.try_variant_get(v, "$.price", "double")).alias("price"),
            F.when(_is_integer(store), F.try_variant_get(v, "$.store", "bigint")).alias("store"),
            F.when(when == "STRING", F.try_variant_get(v, "$.dateTime", "string")).alias("dateTime")]


def conform_purchases(df: DataFrame, col: str = "msg_value") -> DataFrame:
    """Keep the declared purchase fields of each record; a field of another JSON kind, or missing, is null."""
    out = df.select("msg_partition", "msg_offset", *purchase_fields(json_object(col)))
    return out.withColumn("ok", F.col("ean").isNotNull() & F.col("price").isNotNull()
                          & F.col("store").isNotNull() & F.col("dateTime").isNotNull())


def purchase_payload_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed purchase payloads conformed to the declared record type."""
    return conform_purchases(topic(Tables(spark, tables_dir).broker_messages, "purchases"))


PURCHASE_PAYLOAD_CONFORM_SQL = """
WITH p AS (SELECT msg_partition, msg_offset,
                  CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS j
           FROM broker_messages WHERE topic = 'purchases'),
c AS (SELECT msg_partition, msg_offset,
        CASE WHEN json_type(j, '$.ean') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.ean') AS BIGINT) END AS ean,
        CASE WHEN json_type(j, '$.price') = 'DOUBLE' THEN TRY_CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.store') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.store') AS BIGINT) END AS store,
        CASE WHEN json_type(j, '$.dateTime') = 'VARCHAR' THEN json_extract_string(j, '$.dateTime') END AS "dateTime"
      FROM p)
SELECT *, ean IS NOT NULL AND price IS NOT NULL AND store IS NOT NULL AND "dateTime" IS NOT NULL AS ok FROM c
"""


# ------------------------------------------------------------------ storage notifications

RECORD_SCHEMA = "array<struct<s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint>>>>"


def decode_object_key(key: Column) -> Column:
    """Percent-decode an object key as UTF-8, then turn only '+(' into ' ('; other '+' stay."""
    return F.replace(F.try_url_decode(F.replace(key, F.lit("+"), F.lit("%2B"))), F.lit("+("), F.lit(" ("))


def file_notifications(df: DataFrame, col: str = "msg_value") -> DataFrame:
    """One row per storage record inside JSON-in-JSON queue messages; unparsable messages drop."""
    outer = F.from_json(F.col(col), "MessageId string, Body string")
    msgs = df.select(outer.alias("m")).where(F.col("m.Body").isNotNull())
    inner = msgs.select(F.col("m.MessageId").alias("message_id"),
                        F.from_json(F.col("m.Body"), f"Records {RECORD_SCHEMA}").alias("b"))
    records = inner.where(F.col("b.Records").isNotNull()).select(
        "message_id", F.posexplode("b.Records").alias("record_index", "r"))
    return records.select("message_id", F.col("record_index").cast("int"),
                          F.col("r.s3.bucket.name").alias("bucket"),
                          decode_object_key(F.col("r.s3.object.key")).alias("object_key"),
                          F.col("r.s3.object.size").alias("size"))


def stream_file_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and decoded object key of each storage record on the 'file_events' topic."""
    return file_notifications(topic(Tables(spark, tables_dir).broker_messages, "file_events"))


# ------------------------------------------------------------------ sensors and orders

SENSOR_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def decode_sensors(df: DataFrame) -> DataFrame:
    """Typed sensor readings; a field that is absent, not JSON or of another kind is null."""
    v = json_object("msg_value")

    def number(path: str, dtype: str) -> Column:
        return F.when(_is_number(_kind(v, path)), F.try_variant_get(v, path, dtype))

    when = F.when(_kind(v, "$.time") == "STRING", F.try_variant_get(v, "$.time", "string"))
    return df.select(
        "msg_partition", "msg_offset", F.col("msg_key").alias("sensor_key"),
        number("$.id", "bigint").alias("id"), number("$.latitude", "double").alias("latitude"),
        number("$.longitude", "double").alias("longitude"), number("$.temperature", "double").alias("temperature"),
        F.try_to_timestamp(when, F.lit(SENSOR_TIME_FORMAT)).alias("reading_time"), "msg_time")


ORDER_SCHEMA = ("ordertime double, orderid bigint, itemid string, orderunits double, "
                "address struct<city: string, state: string, zipcode: int>")


def order_projection(df: DataFrame) -> DataFrame:
    """Orders with event time as millisecond text (UTC) and the address flattened.

    Records whose value is not a JSON object with a numeric ``ordertime`` drop.
    """
    v = json_object("msg_value")
    ok = _is_number(_kind(v, "$.ordertime"))
    o = F.from_json(F.col("msg_value"), ORDER_SCHEMA)
    rows = df.select("msg_partition", "msg_offset", F.when(ok, o).alias("o"),
                     F.when(ok, F.try_variant_get(v, "$.ordertime", "bigint")).alias("_ms"))
    return rows.where(F.col("_ms").isNotNull()).select(
        "msg_partition", "msg_offset", F.col("o.orderid").alias("orderid"),
        F.date_format(F.timestamp_millis("_ms"), "yyyy-MM-dd HH:mm:ss.SSS").alias("order_time_text"),
        F.col("o.itemid").alias("itemid"), F.col("o.orderunits").alias("orderunits"),
        F.col("o.address.city").alias("city"), F.col("o.address.state").alias("state"),
        F.col("o.address.zipcode").alias("zipcode"))


def order_events(df: DataFrame) -> DataFrame:
    """Orders with their event time as a timestamp, for windowed counts."""
    v = json_object("msg_value")
    ok = _is_number(_kind(v, "$.ordertime"))
    return df.select(
        F.when(ok, F.timestamp_millis(F.try_variant_get(v, "$.ordertime", "bigint"))).alias("event_time"),
        F.try_variant_get(v, "$.orderid", "bigint").alias("orderid"),
        F.try_variant_get(v, "$.address.state", "string").alias("state")
    ).where(F.col("event_time").isNotNull() & F.col("orderid").isNotNull() & F.col("state").isNotNull())


def order_feed_records(df: DataFrame) -> DataFrame:
    """Order-feed records with integer quantity and total price; others drop."""
    v = json_object("msg_value")
    ok = _is_integer(_kind(v, "$.quantity")) & _is_integer(_kind(v, "$.total_price"))

    def text(path: str) -> Column:
        return F.when(_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))

    return df.select(F.when(ok, F.lit(True)).alias("_ok"), text("$.region").alias("region"),
                     text("$.vendor").alias("vendor"), text("$.order_date").alias("order_date"),
                     F.try_variant_get(v, "$.quantity", "bigint").alias("quantity"),
                     F.try_variant_get(v, "$.total_price", "bigint").alias("total_price")
                     ).where(F.col("_ok")).drop("_ok")


KPI_DIMENSIONS = ["region", "vendor", "order_date"]


def order_kpi_partials(records: DataFrame) -> DataFrame:
    """Order count, items and value per (dimension, value), with the overall total.

    Each record fans out to one row per dimension it has a value for, and one
    aggregation sums them all: a single scan and shuffle, and a single
    stateful operator when the records are a stream.  The partials are sums,
    so partials of history and of new records add up.
    """
    pairs = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in KPI_DIMENSIONS])
    fanned = records.select(F.explode(pairs).alias("p"), "quantity", "total_price").select(
        "p.dimension", "p.value", "quantity", "total_price").where(
        (F.col("dimension") == "total") | F.col("value").isNotNull())
    return fanned.groupBy("dimension", "value").agg(
        F.count("*").alias("pedidos"), F.sum("quantity").alias("itens"), F.sum("total_price").alias("valor_total"))


def with_ticket(partials: DataFrame) -> DataFrame:
    return partials.withColumn("ticket_medio", F.col("valor_total").cast("double") / F.col("pedidos"))
