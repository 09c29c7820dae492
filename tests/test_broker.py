from urllib.parse import unquote

from tributary.plans import broker as b
from tributary.tables import Tables

from .compare import assert_same


def _msgs(spark, values, key=None):
    rows = [("t", 0, i, key, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, b.BROKER_SCHEMA)


def test_purchase_conform_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(b.purchase_payload_conform(spark, d), d, b.PURCHASE_PAYLOAD_CONFORM_SQL)


def test_purchase_kinds_are_exact(spark):
    # Made-up payloads for the test.
    df = _msgs(spark, ['{"ean": 1, "price": 2, "store": "3", "dateTime": 4}',
                       '{"ean": 1, "price": 2.5, "store": 3, "dateTime": "x", "extra": {"a": 1}}',
                       'not json', '[1, 2]'])
    got = [tuple(r)[2:] for r in b.conform_purchases(df).orderBy("msg_offset").collect()]
    assert got == [(1, None, None, None, False), (1, 2.5, 3, "x", True),
                   (None, None, None, None, False), (None, None, None, None, False)]


def test_fenced_json(spark):
    # Made-up model replies for the test.
    df = _msgs(spark, ['```json\n{"category": "Entrega", "sentiment": "neg", "confidence": 0.5}\n```',
                       '  {"category": "a", "sentiment": "b", "confidence": 1}  ',
                       '```\n{"category": "x"\n```', '```json\nnot json\n```'])
    got = [tuple(r)[3:] for r in b.fenced_json(df).orderBy("msg_offset").collect()]
    assert got == [("Entrega", "neg", 0.5), ("a", "b", 1.0), (None, None, None), (None, None, None)]


def test_file_notifications_against_python_decoding(spark, sf001):
    got = b.stream_file_notifications(spark, sf001).collect()
    assert got
    raw = Tables(spark, sf001).broker_messages.where("topic = 'file_events'").select("msg_value").collect()
    import json

    expected = []
    for (value,) in raw:
        try:
            body = json.loads(json.loads(value)["Body"])
        except (ValueError, KeyError, TypeError):
            continue
        for i, rec in enumerate(body.get("Records") or []):
            key = unquote(rec["s3"]["object"]["key"], errors="strict").replace("+(", " (")
            expected.append((i, rec["s3"]["bucket"]["name"], key, rec["s3"]["object"].get("size")))
    assert sorted((r["record_index"], r["bucket"], r["object_key"], r["size"]) for r in got) == sorted(expected)


def test_decode_sensors_types(spark):
    # Made-up sensor messages for the test.
    df = _msgs(spark, ['{"id": 7, "latitude": -1.5, "longitude": 2, "temperature": "hot", '
                       '"time": "2024-01-01T03:12:01.076Z"}', '{"id": 8}', "oops"], key="7")
    rows = b.decode_sensors(df).orderBy("msg_offset").collect()
    assert (rows[0]["id"], rows[0]["latitude"], rows[0]["longitude"], rows[0]["temperature"]) == (7, -1.5, 2.0, None)
    assert str(rows[0]["reading_time"]) == "2024-01-01 03:12:01.076000"
    assert rows[1]["latitude"] is None and rows[2]["id"] is None
