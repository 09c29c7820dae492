"""Ledger replay on a stream: each micro-batch goes on from the balances left by the one before.

A batch is replayed like a stored ledger, so an account with very many new
entries is walked piece by piece and never held in memory.  Balances are kept
as one row per account that has moved.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ..operators.ledger import fold_block, replay
from ..operators.ranking import newest_per_key
from .broker_streams import BatchSnapshots, _trigger

BALANCE_SCHEMA = "cliente_id long, saldo long"


def replay_stream_to(entries: DataFrame, accounts: DataFrame, out_path: str, balances: BatchSnapshots, checkpoint: str,
                     arrival: Sequence[str], once: bool = True) -> StreamingQuery:
    """Apply a stream of entries to the accounts table, in order of the ``arrival`` columns per account.

    ``arrival`` names what numbers the entries as they came in, such as a
    broker's offset.  Each batch lands in its own ``batch_id=<n>`` folder with
    status and balance per entry; a batch that is repeated after a failure
    starts from the same balances and overwrites its folder.
    """
    limits = accounts.select(F.col("id").alias("cliente_id"), F.col("saldo").cast("long").alias("_start"),
                             (-F.col("limite")).cast("long").alias("_floor"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{out_path}/batch_id={batch_id}"
        known = balances.before(batch_id)
        moves = (batch.withColumn("_debit", F.col("tipo") == "d").join(limits, "cliente_id", "left")
                 .join(known.withColumnRenamed("saldo", "_now"), "cliente_id", "left")
                 .withColumn("_open", F.coalesce("_now", "_start")).drop("_now", "_start"))
        done = replay(moves, "cliente_id", list(arrival), "valor", "_debit", "_open", "_floor")
        (done.select(*batch.columns, F.when(F.col("_accepted"), "accepted").otherwise("rejected").alias("status"),
                     F.col("_after").alias("saldo_apos")).write.mode("overwrite").parquet(path))
        moved = (spark.read.parquet(path).where(F.col("saldo_apos").isNotNull()).groupBy("cliente_id")
                 .agg(F.max_by("saldo_apos", F.struct(*arrival)).alias("saldo")))
        balances.write(batch_id, known.join(moved, "cliente_id", "left_anti").unionByName(moved))

    writer = entries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, once, "5 seconds").start()


# ------------------------------------------------------------------ balances in the state store

MOVED_SCHEMA = "cliente_id long, saldo_final long, aceitos long, rejeitados long, ultima_aceita timestamp"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class AccountBalance(StatefulProcessor):
    """One account's balance and counts, kept in the state store between micro-batches.

    The new entries of an account are sorted by arrival; only their amounts, kinds
    and times are held, and only for the current micro-batch.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("account", "saldo long, aceitos long, rejeitados long, ultima long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat([part[["arrived", "id", "valor", "debit", "opening", "floor"]] for part in rows]).sort_values(["arrived", "id"])
        balance, taken, refused, last = self.state.get() if self.state.exists() else (int(new["opening"].iloc[0]), 0, 0, None)
        amount, debit = new["valor"].to_numpy(np.int64), new["debit"].to_numpy(bool)
        accepted, _, balance = fold_block(np.where(debit, -amount, amount), debit, balance, int(new["floor"].iloc[0]), np.ones(len(new), dtype=bool))
        if accepted.any():
            last = int(new["arrived"].to_numpy()[accepted][-1])
        state = (int(balance), taken + int(accepted.sum()), refused + int((~accepted).sum()), last)
        self.state.update(state)
        yield pd.DataFrame({"cliente_id": [key[0]], "saldo_final": [state[0]], "aceitos": [state[1]], "rejeitados": [state[2]],
                            "ultima_aceita": [pd.NaT if last is None else pd.Timestamp(last, unit="us")]})

    def close(self) -> None:
        pass


def account_balance_stream(entries: DataFrame, accounts: DataFrame, out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep each account's balance in Spark's state store while ledger entries arrive.

    Entries apply in order of ``realizada_em``, then ``id``, within a micro-batch and
    from one to the next.  A debit that would take the balance below minus the limit
    is rejected; any other type credits.  Entries that name no account are dropped.
    A micro-batch writes one row for each account that it moved, to its own
    ``batch_id=<n>`` folder, which a repeated batch overwrites.  The opening balance
    of an account is read when its first entry arrives.
    """
    spark = entries.sparkSession
    opening = accounts.select(F.col("id").alias("cliente_id"), F.col("saldo").cast("long").alias("opening"), (-F.col("limite")).cast("long").alias("floor"))
    moves = (entries.join(opening, "cliente_id")
             .select("cliente_id", "id", "valor", F.unix_micros("realizada_em").alias("arrived"), F.coalesce(F.col("tipo") == "d", F.lit(False)).alias("debit"),
                     "opening", "floor"))
    moved = moves.groupBy("cliente_id").transformWithStateInPandas(AccountBalance(), MOVED_SCHEMA, "Update", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKS_DB)  # the query keeps the settings it was started with
    try:
        writer = moved.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
        return _trigger(writer, once, "5 seconds").start()
    finally:
        spark.conf.set(setting, before)


def current_balances(accounts: DataFrame, out_path: str) -> DataFrame:
    """Every account with its balance after the latest micro-batch that moved it."""
    moved = accounts.sparkSession.read.schema(f"{MOVED_SCHEMA}, batch_id long").parquet(out_path)
    newest = newest_per_key(moved, ["cliente_id"], ["batch_id"])
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (accounts.select(F.col("id").alias("cliente_id"), "limite", "saldo").join(newest, "cliente_id", "left")
            .select("cliente_id", "limite", F.coalesce("saldo_final", "saldo").alias("saldo_final"), count("aceitos"), count("rejeitados"), "ultima_aceita"))
