"""Arrays, maps and nested payloads as column expressions.

Lists are built per order and maps per user, both bounded (an order's lines,
the event types); every operation on them runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables
from .broker import file_notifications, topic

# Event types of the tracked funnel, each counted as 0 when a user has none.
EVENT_TYPES = ["view", "click", "signup", "purchase", "error"]


def order_quantity_lists(spark: SparkSession, tables_dir: str, above: int = 10) -> DataFrame:
    """Per order: its line quantities as a comma list parsed back to integers, then sorted,
    deduplicated, filtered, averaged, with the largest removed and the line count appended."""
    li = Tables(spark, tables_dir).lineitem
    per = li.groupBy("l_orderkey").agg(
        F.array_join(F.sort_array(F.collect_list(F.col("l_quantity").cast("int"))), ",").alias("lista_texto"))
    q = F.transform(F.split("lista_texto", ","), lambda x: F.trim(x).cast("int"))
    return per.where(F.col("lista_texto") != "").select(
        "l_orderkey", "lista_texto", q.alias("quantidades")).select(
        "l_orderkey", "lista_texto", "quantidades",
        F.array_sort(F.array_distinct("quantidades")).alias("distintas"),
        F.filter("quantidades", lambda x: x > above).alias("acima"),
        (F.aggregate("quantidades", F.lit(0).cast("bigint"), lambda a, x: a + x) / F.size("quantidades"))
        .alias("media"),
        F.array_remove("quantidades", F.array_max("quantidades")).alias("sem_maior"),
        F.array_append("quantidades", F.size("quantidades")).alias("com_contagem"))


ORDER_QUANTITY_LISTS_SQL = """
WITH p AS (SELECT l_orderkey, list_sort(list(CAST(l_quantity AS INTEGER))) AS q FROM lineitem
           WHERE l_quantity IS NOT NULL GROUP BY 1)
SELECT l_orderkey, array_to_string(q, ',') AS lista_texto, q AS quantidades, list_sort(list_distinct(q)) AS distintas,
       list_filter(q, lambda x: x > 10) AS acima, list_sum(q) / len(q) AS media,
       list_filter(q, lambda x: x <> list_max(q)) AS sem_maior, list_append(q, CAST(len(q) AS INTEGER)) AS com_contagem
FROM p
"""


def user_event_type_maps(spark: SparkSession, tables_dir: str, frequent: int = 10) -> DataFrame:
    """Per user: event counts by type as a map merged over zero defaults (right side wins),
    the purchase count looked up, the types in key order with their counts, and the frequent types."""
    ev = Tables(spark, tables_dir).events.where(F.col("event_type").isNotNull())
    per_type = ev.groupBy("user_id", "event_type").agg(F.count("*").alias("n"))
    per_user = per_type.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("contagens_vistas"))
    defaults = F.create_map(*[x for t in EVENT_TYPES for x in (F.lit(t), F.lit(0).cast("bigint"))])
    merged = F.map_zip_with(defaults, "contagens_vistas", lambda k, d, seen: F.coalesce(seen, d))
    m = per_user.select("user_id", merged.alias("m"))
    keys = F.array_sort(F.map_keys("m"))
    return m.select(
        "user_id", F.element_at("m", F.lit("purchase")).alias("compras"), keys.alias("tipos"),
        F.transform(keys, lambda k: F.element_at(F.col("m"), k)).alias("contagens"),
        F.array_sort(F.map_keys(F.map_filter("m", lambda k, v: v > frequent))).alias("tipos_frequentes"))


USER_EVENT_TYPE_MAPS_SQL = """
WITH c AS (SELECT user_id, event_type, count(*) AS n FROM events WHERE event_type IS NOT NULL GROUP BY 1, 2),
u AS (SELECT DISTINCT user_id FROM c),
t AS (SELECT unnest(['view', 'click', 'signup', 'purchase', 'error']) AS event_type),
a AS (SELECT u.user_id, t.event_type, coalesce(c.n, 0) AS n FROM u CROSS JOIN t
      LEFT JOIN c ON c.user_id IS NOT DISTINCT FROM u.user_id AND c.event_type = t.event_type
      UNION
      SELECT user_id, event_type, n FROM c WHERE event_type NOT IN ('view', 'click', 'signup', 'purchase', 'error'))
SELECT user_id, max(n) FILTER (WHERE event_type = 'purchase') AS compras, list(event_type ORDER BY event_type) AS tipos,
       list(n ORDER BY event_type) AS contagens,
       coalesce(list(event_type ORDER BY event_type) FILTER (WHERE n > 10), []) AS tipos_frequentes
FROM a GROUP BY 1
"""


def notification_key_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per storage notification message: its buckets and decoded object keys, each joined by ', '.

    Messages without a record list are skipped.
    """
    recs = file_notifications(topic(Tables(spark, tables_dir).broker_messages, "file_events"))
    per = recs.groupBy("message_id").agg(F.sort_array(F.collect_list(F.struct("record_index", "bucket",
                                                                               "object_key"))).alias("r"))
    return per.select("message_id", F.array_join(F.transform("r", lambda x: x["bucket"]), ", ").alias("buckets"),
                      F.array_join(F.transform("r", lambda x: x["object_key"]), ", ").alias("objetos"),
                      F.size("r").alias("registros"))
