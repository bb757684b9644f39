"""Tumbling windows over publish time: running totals, allowed lateness, and accumulating panes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneytrail.functions.amounts import positive_or_zero
from moneytrail.functions.clock import (
    floor_div,
    floor_to,
    to_interval_string,
    to_micros,
)
from moneytrail.operators.outcomes import filter_valid
from moneytrail.operators.sequences import throttle
from moneytrail.schemas import BOOLEAN, DOUBLE, INT, LONG, build_schema
from moneytrail.session import cached
from moneytrail.storage.scratch import ScratchSpace
from moneytrail.storage.tables import KeyedTable, Table
from moneytrail.streaming.carryover import StateSnapshotStore
from moneytrail.streaming.monitor import INTAKE_SCHEMA, Monitor, with_receipt_watermark


@dataclass(frozen=True)
class WindowConfig:
    """Epoch-aligned tumbling windows over ``publish_time`` that close based on ``received_time``."""

    length: timedelta = timedelta(milliseconds=500)
    allowed_lateness: timedelta = timedelta(milliseconds=100)
    firing_delay: timedelta = timedelta(milliseconds=500)

    def window(self) -> Column:
        """Return the window column to group by."""
        return F.window("publish_time", to_interval_string(self.length))

    def start(self) -> Column:
        """Return the start of a row's window in epoch microseconds."""
        return floor_to(F.unix_micros("publish_time"), to_micros(self.length))

    def close(self, window_start: Column) -> Column:
        """Return the time at which the window at ``window_start`` stops accepting deliveries."""
        return window_start + to_micros(self.length + self.allowed_lateness)

    def is_late(self) -> Column:
        """Return whether a row was received at or after its window's close time."""
        return F.unix_micros("received_time") >= self.close(self.start())


HALF_SECOND_WINDOWS = WindowConfig()


class WindowTotals(Monitor):
    """Counts and sums valid transfers per window. There is no watermark, so late data is never dropped."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windowing: WindowConfig = HALF_SECOND_WINDOWS,
    ):
        super().__init__(spark, folder)
        self.windowing = windowing
        schema = build_schema(
            window_start_ms=LONG,
            window_end_ms=LONG,
            transfers=LONG,
            fraud_transfers=LONG,
            amount_total=DOUBLE,
        )
        self.output = KeyedTable(spark, f"{folder}/totals", schema, ["window_start_ms"])

    def plan(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid(stream)
            .groupBy(self.windowing.window())
            .agg(
                F.count("*").alias("transfers"),
                F.count_if(F.col("isFraud") == 1).alias("fraud_transfers"),
                F.sum(positive_or_zero(F.col("amount"))).alias("amount_total"),
            )
            .withColumns(
                {
                    f"window_{bound}_ms": F.unix_millis(f"window.{bound}")
                    for bound in ("start", "end")
                }
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch, batch_id)


class WindowLateness(Monitor):
    """Counts on-time deliveries per window and routes late deliveries to the ``late`` table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windowing: WindowConfig = HALF_SECOND_WINDOWS,
    ):
        super().__init__(spark, folder)
        self.windowing = windowing
        counts_schema = build_schema(window_start_ms=LONG, on_time=LONG)
        self.output = KeyedTable(
            spark, f"{folder}/on_time", counts_schema, ["window_start_ms"]
        )
        self.late = Table(
            spark, f"{folder}/late", build_schema(INTAKE_SCHEMA, window_start_ms=LONG)
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        is_late = self.windowing.is_late()
        on_time_counts = (
            with_receipt_watermark(
                stream.filter(~is_late), self.windowing.allowed_lateness
            )
            .groupBy(self.windowing.window())
            .agg(F.count("*").alias("on_time"))
            .select(F.unix_millis("window.start").alias("window_start_ms"), "on_time")
        )
        late_df = stream.filter(is_late).withColumn(
            "window_start_ms", floor_div(self.windowing.start(), 1000)
        )
        return on_time_counts.unionByName(late_df, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.late.append(batch.filter(F.col("on_time").isNull()), batch_id)
            self.output.upsert(batch.filter(F.col("on_time").isNotNull()), batch_id)

    def result(self) -> DataFrame:
        late_df = self.late.read().select(
            "window_start_ms", F.lit(0).alias("on_time"), F.lit(1).alias("late")
        )
        counts = self.output.read().withColumn("late", F.lit(0)).unionByName(late_df)
        return counts.groupBy("window_start_ms").agg(
            F.sum("on_time").alias("on_time"), F.sum("late").alias("late")
        )


class AccumulatingPanes(Monitor):
    """Fires a pane a fixed delay after its first delivery, or when its window closes if that is sooner.

    Each pane reports the cumulative count for its window. The state holds delivery counts
    by open window and received time.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windowing: WindowConfig = HALF_SECOND_WINDOWS,
    ):
        super().__init__(spark, folder)
        self.windowing = windowing
        pane_schema = build_schema(
            window_start_ms=LONG,
            pane_index=INT,
            fired_ms=LONG,
            messages=LONG,
            new_messages=LONG,
        )
        arrival_schema = build_schema(
            start=LONG, received=LONG, deliveries=LONG, reported=BOOLEAN
        )
        self.output = Table(spark, f"{folder}/firings", pane_schema)
        self.open_windows = StateSnapshotStore(
            spark, f"{folder}/open_windows", build_schema(arrival_schema, fired=LONG)
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            self.windowing.start().alias("start"),
            F.unix_micros("received_time").alias("received"),
            F.lit(1).alias("deliveries"),
            F.lit(False).alias("reported"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        close_time = self.windowing.close(F.col("start"))
        batch_with_state = batch.unionByName(
            self.open_windows.before(batch_id).drop("fired")
        )
        max_received = batch_with_state.agg(F.max("received")).first()[0]
        arrivals = (
            batch_with_state.filter(F.col("received") < close_time)
            .groupBy("start", "received")
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.max("reported").alias("reported"),
            )
        )
        with ScratchSpace(self.spark) as scratch:
            scheduled = scratch.save(self._with_firing_times(arrivals, scratch))
            # A batch of only redeliveries can move max_received backwards, which must not retract a fired pane.
            is_due = F.col("reported") | (F.col("fired") <= max_received)
            self.open_windows.leave(
                scheduled.filter(close_time > max_received).withColumn(
                    "reported", is_due
                ),
                batch_id,
            )
            self.output.append(
                _get_unreported_panes(scheduled.filter(is_due)), batch_id
            )

    def finish(self) -> None:
        self.output.append(_get_unreported_panes(self.open_windows.latest()), "end")

    def _with_firing_times(
        self, arrivals: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Join each arrival to its pane's firing time. A pane spans at most two time buckets of ``firing_delay``."""
        delay = to_micros(self.windowing.firing_delay)
        time_bucket = floor_div(F.col("received"), delay)
        panes = throttle(
            arrivals.select("start", "received"), "start", "received", delay, scratch
        ).select(
            "start",
            F.col("received").alias("opened"),
            F.least(
                F.col("received") + delay, self.windowing.close(F.col("start"))
            ).alias("fired"),
            F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
        )
        in_pane = (F.col("opened") <= F.col("received")) & (
            F.col("received") < F.col("fired")
        )
        return (
            arrivals.withColumn("slot", time_bucket)
            .join(panes, ["start", "slot"])
            .filter(in_pane)
        )


def _get_unreported_panes(arrivals: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("start").orderBy("fired")
    return (
        arrivals.groupBy("start", "fired")
        .agg(
            F.sum("deliveries").alias("new_messages"),
            F.max("reported").alias("reported"),
        )
        .withColumns(
            {
                "window_start_ms": floor_div(F.col("start"), 1000),
                "pane_index": F.row_number().over(window_spec) - 1,
                "fired_ms": floor_div(F.col("fired"), 1000),
                "messages": F.sum("new_messages").over(window_spec),
            }
        )
        .filter(~F.col("reported"))
    )
