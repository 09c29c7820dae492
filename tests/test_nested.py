import pytest

from tributary.plans import broker, nested

from .compare import assert_same

CASES = [(nested.order_quantity_lists, nested.ORDER_QUANTITY_LISTS_SQL),
         (nested.user_event_type_maps, nested.USER_EVENT_TYPE_MAPS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_notification_lists_join_records(spark, sf001):
    recs = broker.stream_file_notifications(spark, sf001)
    lists = nested.notification_key_lists(spark, sf001)
    assert lists.agg({"registros": "sum"}).collect()[0][0] == recs.count()
    one = lists.where("registros > 1").first() or lists.first()
    rows = recs.where(recs.message_id == one.message_id).orderBy("record_index").collect()
    assert one.objetos == ", ".join(r.object_key for r in rows)
