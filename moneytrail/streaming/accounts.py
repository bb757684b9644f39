"""Streaming account-level tables: balances, sender sessions and heavy-hitter payees."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneytrail.functions.clock import floor_div, to_micros
from moneytrail.operators.joins import join_lookup
from moneytrail.operators.outcomes import filter_valid
from moneytrail.operators.selections import (
    explode_by_direction,
    filter_payments,
    totals_by_direction,
)
from moneytrail.schemas import DOUBLE, LONG, STRING, build_schema
from moneytrail.storage.scratch import ScratchSpace
from moneytrail.storage.tables import KeyedTable, Table
from moneytrail.streaming.carryover import StateSnapshotStore
from moneytrail.streaming.monitor import MAX_ALERT_LAG, Monitor, filter_on_time_payments


class AccountBalances(Monitor):
    """Tracks each account's running totals and the balance reported by its latest transfer by publish time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(
            account=STRING,
            balance=DOUBLE,
            as_of_ms=LONG,
            sent_count=LONG,
            sent_amount=DOUBLE,
            received_count=LONG,
            received_amount=DOUBLE,
        )
        self.output = KeyedTable(spark, f"{folder}/accounts", schema, ["account"])

    def plan(self, stream: DataFrame) -> DataFrame:
        balance = F.when(F.col("is_sender"), F.col("newbalanceOrig")).otherwise(
            F.col("newbalanceDest")
        )
        # For a self-transfer, the receiver row sorts last and wins the tie.
        balance_update = F.struct(
            "publish_time", "delivery_id", ~F.col("is_sender"), balance.alias("balance")
        )
        return (
            explode_by_direction(filter_payments(filter_valid(stream)))
            .groupBy("account")
            .agg(F.max(balance_update).alias("latest"), *totals_by_direction())
            .withColumns(
                {
                    "balance": F.col("latest.balance"),
                    "as_of_ms": F.unix_millis("latest.publish_time"),
                }
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch, batch_id)


class SenderSessions(Monitor):
    """Sessionizes each account's outgoing transfers, writing a session once late data can no longer change it.

    ``session_window`` would need every payee of a session in one state value. Instead, open sessions
    are stored as partial aggregates per account, payee and time slot. The slot length equals the
    session gap, so a slot never spans two sessions and only slots, not transfers, need to be sorted.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap = to_micros(gap)
        totals_schema = build_schema(transfers=LONG, amount_total=DOUBLE)
        session_schema = build_schema(
            build_schema(account=STRING, start_ms=LONG, end_ms=LONG),
            totals_schema,
            payees=LONG,
        )
        state_schema = build_schema(
            totals_schema,
            account=STRING,
            payee=STRING,
            slot=LONG,
            first=LONG,
            last=LONG,
            session=LONG,
        )
        self.output = Table(spark, f"{folder}/sessions", session_schema)
        self.open_sessions = StateSnapshotStore(
            spark, f"{folder}/open_sessions", state_schema
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        publish_micros = F.unix_micros("publish_time")
        return filter_on_time_payments(stream).select(
            F.col("nameOrig").alias("account"),
            F.col("nameDest").alias("payee"),
            floor_div(publish_micros, self.gap).alias("slot"),
            publish_micros.alias("first"),
            publish_micros.alias("last"),
            F.lit(1).alias("transfers"),
            F.col("amount").alias("amount_total"),
            F.unix_micros("received_time").alias("received"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        combined = batch.unionByName(
            self.open_sessions.before(batch_id), allowMissingColumns=True
        )
        merged = combined.groupBy("account", "slot", "payee").agg(
            *_span_aggregations(), F.max("received").alias("received")
        )
        with ScratchSpace(self.spark) as scratch:
            partial_aggs, max_received_micros = scratch.save_and_measure(
                merged, F.max("received")
            )
            slot_sessions = scratch.save(
                self._sessions_of_slots(partial_aggs, max_received_micros)
            )
            sessionized = join_lookup(partial_aggs, slot_sessions, ["account", "slot"])
            self.open_sessions.leave(sessionized.filter(~F.col("is_closed")), batch_id)
            self.output.append(
                _aggregate_sessions(sessionized.filter("is_closed")), batch_id
            )

    def finish(self) -> None:
        self.output.append(_aggregate_sessions(self.open_sessions.latest()), "end")

    def _sessions_of_slots(
        self, partial_aggs: DataFrame, max_received_micros: int | None
    ) -> DataFrame:
        """Assign session numbers to each account's slots and flag sessions closed as of ``max_received_micros``."""
        account_window = Window.partitionBy("account").orderBy("slot")
        session_end = F.max("last").over(Window.partitionBy("account", "session"))
        is_closed = F.coalesce(
            session_end + self.gap + to_micros(MAX_ALERT_LAG) < max_received_micros,
            F.lit(False),
        )
        return (
            partial_aggs.groupBy("account", "slot")
            .agg(*_span_aggregations())
            .withColumn(
                "is_break",
                F.col("first") - F.lag("last").over(account_window) > self.gap,
            )
            .withColumn("session", F.count_if("is_break").over(account_window))
            .select("account", "slot", "session", is_closed.alias("is_closed"))
        )


def _span_aggregations() -> list[Column]:
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("transfers").alias("transfers"),
        F.sum("amount_total").alias("amount_total"),
    ]


def _aggregate_sessions(partial_aggs: DataFrame) -> DataFrame:
    return (
        partial_aggs.groupBy("account", "session")
        .agg(*_span_aggregations(), F.count_distinct("payee").alias("payees"))
        .withColumns(
            {
                "start_ms": floor_div(F.col("first"), 1000),
                "end_ms": floor_div(F.col("last"), 1000),
            }
        )
    )


class HeavyPayees(Monitor):
    """Finds accounts that receive at least ``share`` of all transfers, using a Misra-Gries summary.

    The summary holds at most ``counters`` accounts. Counts are never overestimated, and are
    underestimated by at most ``1 / counters`` of all transfers. Decrements accumulate in a row with
    a null account, so the summary still sums to the exact total.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        share: float = 0.005,
        counters: int = 2_000,
    ):
        super().__init__(spark, folder)
        if share * counters <= 1:
            raise ValueError("the share must be above 1 / counters")
        self.share = share
        self.counters = counters
        self.output = StateSnapshotStore(
            spark, f"{folder}/summary", build_schema(account=STRING, transfers=LONG)
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid(stream)
            .select(F.col("nameDest").alias("account"), F.lit(1).alias("transfers"))
            .dropna()
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        combined = batch.unionByName(self.output.before(batch_id))
        with ScratchSpace(self.spark) as scratch:
            counts, total = scratch.save_and_measure(
                combined.groupBy("account").agg(F.sum("transfers").alias("transfers")),
                F.sum("transfers"),
            )
            sorted_counts = counts.dropna().orderBy(F.desc("transfers"), "account")
            first_evicted = sorted_counts.offset(self.counters).first()
            decrement = first_evicted["transfers"] if first_evicted else 0
            retained = (
                counts.dropna()
                .withColumn("transfers", F.col("transfers") - decrement)
                .filter("transfers > 0")
            )
            residual = retained.agg(
                ((total or 0) - F.zeroifnull(F.sum("transfers"))).alias("transfers")
            )
            self.output.leave(
                retained.unionByName(residual, allowMissingColumns=True), batch_id
            )

    def result(self) -> DataFrame:
        summary = self.output.latest()
        total = summary.agg(F.sum("transfers")).first()[0] or 0
        min_count = (self.share - 1 / self.counters) * total
        return summary.filter(
            F.col("account").isNotNull() & (F.col("transfers") >= min_count)
        ).select(
            "account",
            F.col("transfers").alias("estimated_transfers"),
            F.lit(total).cast("long").alias("all_transfers"),
        )
