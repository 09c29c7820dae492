"""Campaign funnel reports from tracked events.

Input: events with ``campanha`` (campaign id), ``dia`` (UTC date),
``user_id``, ``event_type`` and ``value``.  A session is a user on one day;
events without a user belong to no session.
Spend is the value of click events; revenue the value of purchase events.
Every measure is a conditional aggregate in one pass over the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import ratio
from ..operators.sequence import asof_join


def _is(kind: str) -> Column:
    return F.col("event_type") == kind


def _sessions(kind: str | None) -> Column:
    cond = F.col("user_id").isNotNull() & (F.lit(True) if kind is None else _is(kind))
    return F.count_distinct(F.when(cond, F.struct("user_id", "dia")))


def campaign_performance(events: DataFrame) -> DataFrame:
    """Per campaign and day: sessions at each funnel step, clicks, spend, CTR and costs."""
    daily = events.groupBy("campanha", "dia").agg(
        _sessions(None).alias("sessoes"), _sessions("view").alias("sessoes_view"),
        _sessions("click").alias("sessoes_click"), _sessions("signup").alias("sessoes_signup"),
        _sessions("purchase").alias("sessoes_purchase"), F.count_if(_is("click")).alias("cliques"),
        F.coalesce(F.sum(F.when(_is("click"), F.col("value"))), F.lit(0.0)).alias("spend"))
    return daily.select("*", ratio(F.col("sessoes_click"), F.col("sessoes_view")).alias("ctr"),
                        ratio(F.col("spend"), F.col("cliques")).alias("custo_por_clique"),
                        ratio(F.col("spend"), F.col("sessoes")).alias("custo_por_sessao"))


def campaign_conversions(events: DataFrame) -> DataFrame:
    """Per campaign over all days: funnel counts, conversion rates, costs, return on spend and margin."""
    totals = events.groupBy("campanha").agg(
        F.count_if(_is("view")).alias("views"), F.count_if(_is("click")).alias("clicks"),
        F.count_if(_is("signup")).alias("signups"), F.count_if(_is("purchase")).alias("purchases"),
        F.coalesce(F.sum(F.when(_is("click"), F.col("value"))), F.lit(0.0)).alias("spend"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("value"))), F.lit(0.0)).alias("receita"))
    return totals.select(
        "*", ratio(F.col("signups"), F.col("clicks")).alias("taxa_signup"),
        ratio(F.col("purchases"), F.col("clicks")).alias("taxa_compra"),
        ratio(F.col("spend"), F.col("signups")).alias("custo_por_signup"),
        ratio(F.col("spend"), F.col("purchases")).alias("custo_por_compra"),
        ratio(F.col("receita"), F.col("spend")).alias("roas"),
        ratio(F.col("receita"), F.col("clicks")).alias("receita_por_clique"),
        (F.col("receita") - F.col("spend")).alias("margem"))


def last_click_attribution(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Clicks, spend, attributed purchases, revenue and return on spend of each campaign.

    A purchase (``user_id``, ``ts``, ``value``) belongs to the campaign that its
    buyer clicked last at or before it; of several ``clicks`` (also ``event_id`` and
    ``campanha``) at that time the largest event decides.  Purchases without one
    form the null campaign.
    """
    last = clicks.groupBy("user_id", F.col("ts").alias("clicked_at")).agg(F.max(F.struct("event_id", "campanha")).alias("click"))
    credited = asof_join(purchases.select("user_id", "ts", "value"), last, ["user_id"], "ts", "clicked_at")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0))
    events = (clicks.select("campanha", F.lit(1).alias("clique"), F.col("value").alias("gasto"), F.lit(0).alias("compra"), F.lit(0.0).alias("receita"))
              .unionByName(credited.select(F.col("click.campanha").alias("campanha"), F.lit(0).alias("clique"), F.lit(0.0).alias("gasto"),
                                           F.lit(1).alias("compra"), F.col("value").alias("receita"))))
    sums = events.groupBy("campanha").agg(F.sum("clique").alias("cliques"), total("gasto").alias("gasto"), F.sum("compra").alias("compras"),
                                          total("receita").alias("receita"))
    return sums.select("*", ratio(F.col("receita"), F.col("gasto")).alias("roas"))
