import pytest

from tributary.operators.quality import ContractViolation
from tributary.plans import support

from .compare import assert_same

STOCK = "id_produto long, nome string, quantidade int, preco double, categoria string, email string"
TICKET = "ticket_id long, query string, category string, sentiment string"


def test_inventory_matches_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(support.inventory_kpis_checked(spark, folder), folder, support.INVENTORY_KPIS_CHECKED_SQL)


def test_clean_stock_passes(spark):
    # Made-up stock rows for the test.
    df = spark.createDataFrame([(1, "a", 20, 5.0, "Eletrônicos", "a@b.c"), (2, "b", 200, 120.0, "CASA", "d@e.f")], STOCK)
    got = [(r.valor_total_estoque, r.categoria_normalizada, r.disponibilidade) for r in support.inventory_kpis(df).orderBy("nome").collect()]
    assert got == [(100.0, "eletrônicos", True), (24000.0, "casa", True)]


def test_bad_stock_stops_the_step(spark):
    # Made-up bad rows for the test.
    df = spark.createDataFrame([(1, "a", -150, 20.0, "x", "a b.c"), (2, None, 30, 20.0, "x", "d@e.f")], STOCK)
    with pytest.raises(ContractViolation, match="null_nome: 1; quantidade_range: 1; email_format: 1"):
        support.inventory_kpis(df)


def test_triage_rules(spark):
    # Made-up support tickets for the test.
    rows = [(1, "Ana, perdi a CONEXÃO", "Technical", "Positive"), (2, "Ana, deu erro crítico", "Technical", "Neutral"),
            (3, "Ana, quero um reembolso", "Billing", "Negative"), (4, "Ana, qual o prazo e pedi estorno", "Billing", None),
            (5, None, None, None), (6, "qual o horário", None, "Neutral"), (7, "qual o prazo", "Technical", "Neutral")]
    out = {r.ticket_id: (r.prioridade, r.rota, r.resposta, r.escalado) for r in support.triage(spark.createDataFrame(rows, TICKET)).collect()}
    desk = support.ANSWERS
    assert out == {1: ("baixa", "tecnico", desk["tecnico"]["conexao"], False),
                   2: ("media", "especialista", desk["tecnico"]["erro"], True),
                   3: ("alta", "especialista", desk["financeiro"]["reembolso"], True),
                   4: ("media", "financeiro", desk["financeiro"]["estorno"], False),
                   5: ("baixa", "geral", None, False), 6: ("baixa", "geral", desk["geral"]["horario"], False),
                   7: ("media", "tecnico", None, False)}


def test_every_ticket_stays(spark, odd_dir):
    tickets = spark.read.parquet(f"{odd_dir}/support_tickets.parquet")
    assert support.ticket_triage(spark, odd_dir).count() == tickets.count()
    assert support.triage(tickets.limit(0), escalate=()).count() == 0
