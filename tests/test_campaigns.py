"""Campaign reports over made-up events."""

import datetime as dt

from tributary.plans.campaigns import campaign_performance, last_click_attribution


def test_events_without_a_user_form_no_session(spark):
    day = dt.date(2024, 1, 1)
    events = spark.createDataFrame([(1, day, 5, "view", None), (1, day, None, "click", 2.0), (1, day, 5, "click", 1.0)],
                                   "campanha long, dia date, user_id long, event_type string, value double")
    row = campaign_performance(events).first()
    assert (row.sessoes, row.sessoes_view, row.sessoes_click, row.cliques, row.spend, row.ctr) == (1, 1, 1, 2, 3.0, 1.0)


def test_purchases_go_to_the_last_click(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    clicks = spark.createDataFrame([(1, at(1), 10, 2.0, 7), (1, at(3), 11, 1.0, 8), (1, at(3), 12, 1.0, 9), (2, at(5), 13, None, 7)],
                                   "user_id long, ts timestamp, event_id long, value double, campanha long")
    purchases = spark.createDataFrame([(1, at(2), 5.0), (1, at(3), 6.0), (1, at(0), 1.0), (2, at(4), None), (None, at(9), 2.0), (2, at(6), 4.0)],
                                      "user_id long, ts timestamp, value double")
    got = {r.campanha: (r.cliques, r.gasto, r.compras, r.receita, r.roas) for r in last_click_attribution(clicks, purchases).collect()}
    assert got == {7: (2, 2.0, 2, 9.0, 4.5), 8: (1, 1.0, 0, 0.0, 0.0), 9: (1, 1.0, 1, 6.0, 6.0), None: (0, 0.0, 3, 3.0, None)}
