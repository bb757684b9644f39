"""Streaming alerts for high transfer velocity, rapid cash-outs and new payees."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.functions.clock import (
    floor_div,
    to_interval_string,
    to_micros,
    micros_between,
)
from moneytrail.operators.outcomes import filter_valid
from moneytrail.operators.selections import account_links, filter_between_accounts
from moneytrail.schemas import DOUBLE, LONG, STRING, build_schema
from moneytrail.session import cached
from moneytrail.storage.index import DigestIndex
from moneytrail.storage.tables import KeyedTable, Table
from moneytrail.streaming.firsts import (
    keep_first_deliveries,
    with_first_delivery_markers,
)
from moneytrail.streaming.monitor import (
    MAX_ALERT_LAG,
    Monitor,
    filter_on_time_payments,
    with_receipt_watermark,
)


class VelocityAlerts(Monitor):
    """Alerts on an account that sends ``threshold`` or more transfers within a sliding window.

    An alert is written as soon as the threshold is reached, then upserted as more transfers arrive in the window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = 5,
        length: timedelta = timedelta(minutes=10),
        slide: timedelta = timedelta(minutes=2),
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.length = length
        self.slide = slide
        schema = build_schema(
            account=STRING,
            window_start_ms=LONG,
            transfers=LONG,
            amount_total=DOUBLE,
            amount_max=DOUBLE,
        )
        self.output = KeyedTable(
            spark, f"{folder}/alerts", schema, ["account", "window_start_ms"]
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        window = F.window(
            "publish_time",
            to_interval_string(self.length),
            to_interval_string(self.slide),
        )
        return (
            with_receipt_watermark(filter_on_time_payments(stream), MAX_ALERT_LAG)
            .groupBy(F.col("nameOrig").alias("account"), window)
            .agg(
                F.count("*").alias("transfers"),
                F.sum("amount").alias("amount_total"),
                F.max("amount").alias("amount_max"),
            )
            .filter(F.col("transfers") >= self.threshold)
            .withColumn("window_start_ms", F.unix_millis("window.start"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch, batch_id)


class CashOutMatches(Monitor):
    """Matches a ``TRANSFER`` into an account with each ``CASH_OUT`` of the same amount shortly after it.

    The join key includes the amount and a time slot as well as the account, which distributes a hot
    account's state across tasks. To handle the remaining skew, transfers are salted into
    ``num_salts`` buckets and cash-outs are replicated to every bucket.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(hours=1),
        num_salts: int = 8,
    ):
        super().__init__(spark, folder)
        self.within = max_gap
        self.salts = num_salts
        schema = build_schema(
            transfer_delivery_id=LONG,
            cash_out_delivery_id=LONG,
            account=STRING,
            payer=STRING,
            agent=STRING,
            amount=DOUBLE,
            gap_ms=LONG,
        )
        self.output = Table(spark, f"{folder}/matches", schema)

    def plan(self, stream: DataFrame) -> DataFrame:
        payments = with_receipt_watermark(
            filter_on_time_payments(stream).dropna(subset="nameDest"), MAX_ALERT_LAG
        )
        slot = floor_div(F.unix_micros("publish_time"), to_micros(self.within))
        transfers = payments.filter(F.col("type") == "TRANSFER").select(
            F.col("delivery_id").alias("transfer_delivery_id"),
            F.col("nameOrig").alias("payer"),
            F.col("nameDest").alias("account"),
            "amount",
            F.col("publish_time").alias("paid_in"),
            F.explode(F.array(slot, slot + 1)).alias("slot"),
            F.pmod(F.hash("delivery_id"), F.lit(self.salts)).alias("salt"),
        )
        cash_outs = payments.filter(F.col("type") == "CASH_OUT").select(
            F.col("delivery_id").alias("cash_out_delivery_id"),
            F.col("nameOrig").alias("account"),
            F.col("nameDest").alias("agent"),
            "amount",
            F.col("publish_time").alias("paid_out"),
            slot.alias("slot"),
            F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1))).alias("salt"),
        )
        return (
            transfers.join(cash_outs, ["account", "amount", "slot", "salt"])
            .filter(
                f"paid_out >= paid_in AND paid_out <= paid_in + INTERVAL {to_interval_string(self.within)}"
            )
            .withColumn(
                "gap_ms", floor_div(micros_between("paid_in", "paid_out"), 1000)
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.output.append(batch, batch_id)


class NewPayees(Monitor):
    """Alerts on the first transfer for each (account, payee) pair that does not appear in ``history``.

    The known pairs are snapshotted on the first run and reused on restart, because by then the
    warehouse may contain transfers that this job has not processed yet.
    """

    _PAIR = ("account", "payee")

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        pair_schema = build_schema(account=STRING, payee=STRING)
        self.output = Table(
            spark,
            f"{folder}/alerts",
            build_schema(pair_schema, delivery_id=LONG, amount=DOUBLE, publish_ms=LONG),
        )
        self.known_pairs = Table(spark, f"{folder}/known_pairs", pair_schema)
        self.known_pairs.append(account_links(history).toDF(*self._PAIR), "history")
        self._index = DigestIndex(self.known_pairs.read())

    def plan(self, stream: DataFrame) -> DataFrame:
        transfers = filter_between_accounts(filter_valid(stream)).selectExpr(
            "nameOrig AS account",
            "nameDest AS payee",
            "delivery_id",
            "received_time",
            "amount",
            "unix_millis(publish_time) AS publish_ms",
        )
        return with_first_delivery_markers(transfers, self._PAIR)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            keep_first_deliveries(batch, self._PAIR)
        ) as deduplicated, self._index.absent(deduplicated) as new_pairs:
            self.output.append(new_pairs, batch_id)
