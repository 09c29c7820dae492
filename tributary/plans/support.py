"""Stock figures between contract checks, and triage of support tickets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import Contract, failed_rules, guard
from ..tables import Tables

STOCK_COLUMNS = {"id_produto": "bigint", "nome": "string", "quantidade": "int", "preco": "double", "categoria": "string",
                 "email": "string"}
STOCK_IN = Contract(columns=STOCK_COLUMNS, required=list(STOCK_COLUMNS),
                    ranges={"quantidade": (20, 200), "preco": (5, 120)},
                    rules={"email_format": r"NOT email RLIKE r'[^@]+@[^@]+\.[^@]+'"})
STOCK_OUT = Contract(columns={**STOCK_COLUMNS, "valor_total_estoque": "double", "categoria_normalizada": "string",
                              "disponibilidade": "boolean"},
                     required=["valor_total_estoque", "categoria_normalizada", "disponibilidade"],
                     ranges={"valor_total_estoque": (0, None)})


def stock_value(stock: DataFrame) -> DataFrame:
    """Add stock value (quantity x price), lower-cased category and availability (quantity above 0)."""
    return stock.select("*", (F.col("quantidade") * F.col("preco").cast("double")).alias("valor_total_estoque"),
                        F.lower("categoria").alias("categoria_normalizada"), (F.col("quantidade") > 0).alias("disponibilidade"))


def inventory_kpis(stock: DataFrame) -> DataFrame:
    """Stock figures of a list that must be clean.

    The input contract is checked before the step and the output contract
    after it; either check stops the step and reports every failing rule.
    """
    return guard(stock_value(guard(stock, STOCK_IN)), STOCK_OUT)


def inventory_kpis_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock figures of every product, with the rules that it fails before and after the step.

    A load that must go on despite a few bad products uses this instead of
    ``inventory_kpis``: take the rows whose two lists are empty, send back the others.
    """
    stock = Tables(spark, tables_dir).stock_products
    checked = stock_value(stock.select("*", failed_rules(stock, STOCK_IN).alias("falhas_entrada")))
    return checked.select("*", failed_rules(checked, STOCK_OUT).alias("falhas_saida"))


INVENTORY_KPIS_CHECKED_SQL = r"""
WITH k AS (SELECT *, quantidade * CAST(preco AS DOUBLE) AS valor_total_estoque, lower(categoria) AS categoria_normalizada,
                  quantidade > 0 AS disponibilidade FROM stock_products)
SELECT id_produto, nome, quantidade, preco, categoria, email,
       list_filter([CASE WHEN id_produto IS NULL THEN 'null_id_produto' END, CASE WHEN nome IS NULL THEN 'null_nome' END,
                    CASE WHEN quantidade IS NULL THEN 'null_quantidade' END, CASE WHEN preco IS NULL THEN 'null_preco' END,
                    CASE WHEN categoria IS NULL THEN 'null_categoria' END, CASE WHEN email IS NULL THEN 'null_email' END,
                    CASE WHEN quantidade NOT BETWEEN 20 AND 200 THEN 'quantidade_range' END,
                    CASE WHEN preco NOT BETWEEN 5 AND 120 THEN 'preco_range' END,
                    CASE WHEN NOT regexp_matches(email, '[^@]+@[^@]+\.[^@]+') THEN 'email_format' END], lambda x: x IS NOT NULL)
           AS falhas_entrada,
       valor_total_estoque, categoria_normalizada, disponibilidade,
       list_filter([CASE WHEN valor_total_estoque IS NULL THEN 'null_valor_total_estoque' END,
                    CASE WHEN categoria_normalizada IS NULL THEN 'null_categoria_normalizada' END,
                    CASE WHEN disponibilidade IS NULL THEN 'null_disponibilidade' END,
                    CASE WHEN valor_total_estoque < 0 THEN 'valor_total_estoque_range' END], lambda x: x IS NOT NULL) AS falhas_saida
FROM k
"""


# The desk that answers each category, and the keywords it knows with their
# answers.  The first keyword found in the text counts; accents do not.
DESKS = {"Technical": "tecnico", "Billing": "financeiro"}
OTHER_DESK = "geral"
ANSWERS = {
    "tecnico": {"login": "Redefina a senha pela tela de entrada.", "conexao": "Reinicie o roteador e teste outro aparelho.",
                "erro": "Limpe os dados do navegador e envie o código do erro.", "lentidao": "Feche programas que não usa."},
    "financeiro": {"reembolso": "Devolvemos tudo em até 30 dias e metade em até 60.",
                   "estorno": "Devolvemos tudo em até 30 dias e metade em até 60.",
                   "pagamento": "Aceitamos cartão, PIX e boleto.", "prazo": "O estorno aparece em até duas faturas."},
    "geral": {"horario": "Atendemos em dias úteis, em horário comercial.", "contato": "Responda a esta mensagem.",
              "endereco": "O endereço está no rodapé da nota fiscal."},
}
# Phrases that call for a specialist.
ESCALATE = ("sistema travou", "erro critico", "dados perdidos", "servidor", "banco de dados")


def _plain(text: Column) -> Column:
    """Lower case without Portuguese accents."""
    return F.translate(F.lower(text), "áàâãéêíóôõúüç", "aaaaeeiooouuc")


def triage(tickets: DataFrame, answers: Mapping[str, Mapping[str, str]] = ANSWERS, escalate: Sequence[str] = ESCALATE) -> DataFrame:
    """Every ticket with its ``prioridade``, ``rota``, ``resposta`` and whether it is ``escalado``.

    A negative sentiment or a phrase from ``escalate`` sends a ticket to a
    specialist, others go to the desk of their category.  Priority is high for
    a negative sentiment, medium for escalated, billing and neutral technical
    tickets, and low otherwise.  The answer is the one that the category's desk
    gives to the first of its keywords in the text, null if there is none.
    Missing labels count as a general matter without sentiment.
    """
    text, category, mood = _plain(F.col("query")), F.col("category"), F.col("sentiment")
    desk, answer = F.lit(OTHER_DESK), F.lit(None).cast("string")
    for name, place in DESKS.items():
        desk = F.when(category == name, place).otherwise(desk)
    for place, known in answers.items():
        found = F.coalesce(*[F.when(text.contains(word), reply) for word, reply in known.items()])
        answer = F.when(F.col("mesa") == place, found).otherwise(answer)
    negative = F.coalesce(mood == "Negative", F.lit(False))
    calls = F.coalesce(F.array_max(F.array(*[text.contains(phrase) for phrase in escalate])), F.lit(False)) if escalate else F.lit(False)
    medium = F.col("escalado") | (category == "Billing") | (category == "Technical") & (mood == "Neutral")
    return (tickets.withColumn("mesa", desk).withColumn("escalado", negative | calls)
            .select(*tickets.columns, F.when(negative, "alta").when(medium, "media").otherwise("baixa").alias("prioridade"),
                    F.when(F.col("escalado"), "especialista").otherwise(F.col("mesa")).alias("rota"),
                    answer.alias("resposta"), "escalado"))


def ticket_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority, route and first answer of every support ticket."""
    return triage(Tables(spark, tables_dir).support_tickets)
