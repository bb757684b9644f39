"""Payment volume reports by customer, country, day and account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.enrich import join_on_endpoints
from moneytrail.operators.joins import join_lookup
from moneytrail.operators.selections import (
    filter_between_accounts,
    explode_by_direction,
    with_step_and_day,
    with_cents,
    is_fraud,
    filter_payments,
    totals_by_direction,
)
from moneytrail.session import estimate_num_partitions
from moneytrail.storage.scratch import materialize

UNKNOWN_COUNTRY = "unknown"
_MEASURE_COLUMNS = ("transfers", "amount_total", "fraud_transfers")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _measure_aggregations() -> list[Column]:
    return [
        F.count("*").alias("transfers"),
        F.sum("amount").alias("amount_total"),
        F.count_if(is_fraud()).alias("fraud_transfers"),
    ]


def _aggregate_by_account_pair(history: DataFrame) -> DataFrame:
    """Pre-aggregate payments by account pair so lookup joins run on pairs rather than individual transfers."""
    endpoints = F.col("nameOrig").alias("src_account"), F.col("nameDest").alias(
        "dst_account"
    )
    return filter_payments(history).groupBy(*endpoints).agg(*_measure_aggregations())


def compute_customer_flows(history: DataFrame, directory: DataFrame) -> DataFrame:
    """Aggregate payments by ordered pair of known customers, including the number of ``account_pairs`` used."""
    owners = directory.select("account", "customer_id", "customer_name").dropna()
    return (
        join_on_endpoints(_aggregate_by_account_pair(history), owners, "inner")
        .groupBy(
            "src_customer_id",
            "dst_customer_id",
            "src_customer_name",
            "dst_customer_name",
        )
        .agg(
            *_sum_columns("transfers", "amount_total"),
            F.count("*").alias("account_pairs"),
            *_sum_columns("fraud_transfers"),
        )
    )


def build_customer_summary(
    history: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Summarize each customer's accounts, sent and received totals, ``counterparties`` and reported fraud."""
    owners = materialize(
        accounts.selectExpr("account_number AS account", "customer_id")
    )
    sides = join_on_endpoints(_aggregate_by_account_pair(history), owners).selectExpr(
        *_MEASURE_COLUMNS,
        "src_customer_id <=> dst_customer_id AS is_internal",
        "stack(2, src_customer_id, dst_account, true, dst_customer_id, src_account, false)"
        " AS (customer_id, partner, is_sender)",
    )
    activity = (
        sides.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.expr("sum(if(is_sender, transfers, 0)) AS sent_count"),
            F.expr("sum(if(is_sender, amount_total, 0)) AS sent_amount"),
            F.expr("sum(if(is_sender, 0, transfers)) AS received_count"),
            F.expr("sum(if(is_sender, 0, amount_total)) AS received_amount"),
            F.expr("count(DISTINCT if(is_internal, NULL, partner)) AS counterparties"),
            F.expr(
                "sum(if(is_sender OR NOT is_internal, fraud_transfers, 0)) AS fraud_transfers"
            ),
        )
    )
    account_counts = owners.groupBy("customer_id").agg(F.count("*").alias("accounts"))
    names = customers.select("customer_id", "customer_name")
    return (
        names.join(account_counts, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .fillna(0)
    )


def compute_country_corridors(
    history: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate payments by the owners' countries, with each corridor's share of its source country's outflow."""
    valid_customers = customers.filter(F.col("country").rlike(r"\A[A-Za-z]{2}\z"))
    owners = accounts.selectExpr("account_number AS account", "customer_id")
    countries = join_lookup(
        owners,
        valid_customers.select("customer_id", F.upper("country").alias("country")),
        "customer_id",
    )
    outflow = F.sum("amount_total").over(Window.partitionBy("src_country"))
    return (
        join_on_endpoints(
            _aggregate_by_account_pair(history),
            materialize(countries.drop("customer_id")),
        )
        .fillna(UNKNOWN_COUNTRY, ["src_country", "dst_country"])
        .groupBy("src_country", "dst_country")
        .agg(*_sum_columns(*_MEASURE_COLUMNS))
        .withColumn("outflow_share", F.col("amount_total") / outflow)
    )


def build_volume_rollup(history: DataFrame) -> DataFrame:
    """Aggregate volume, distinct payers and fraud at each ``grain``: ``day_type``, ``day``, ``type`` and ``all``.

    Only a payer's first row in each group is counted, so no task has to hold a group's full set of payers.
    """
    per_payer = (
        with_step_and_day(filter_payments(history))
        .groupBy("day_no", "type", "nameOrig")
        .agg(
            *_measure_aggregations(),
            F.max("amount").alias("amount_max"),
            F.sum(F.when(is_fraud(), F.col("amount")).otherwise(0.0)).alias(
                "fraud_amount"
            ),
        )
    )
    payer_window = Window.partitionBy("nameOrig").orderBy("day_no")
    is_first = {
        "day_type": F.lit(True),
        "day": ~F.lag("day_no").over(payer_window).eqNullSafe(F.col("day_no")),
        "type": F.row_number().over(
            Window.partitionBy("nameOrig", "type").orderBy("day_no")
        )
        == 1,
        "all": F.lag("day_no").over(payer_window).isNull(),
    }
    first_row_flags = {
        f"firsts_of_{grain}": condition.cast("long")
        for grain, condition in is_first.items()
    }
    day_type_totals = (
        per_payer.repartition(
            estimate_num_partitions(history.sparkSession, history.count()), "nameOrig"
        )
        .withColumns(first_row_flags)
        .groupBy("day_no", "type")
        .agg(
            *_sum_columns(*_MEASURE_COLUMNS, "fraud_amount", *first_row_flags),
            F.max("amount_max").alias("amount_max"),
        )
    )
    grain_index = F.grouping_id().cast("int")
    rolled_up = day_type_totals.cube("day_no", "type").agg(
        F.get(F.lit(list(is_first)), grain_index).alias("grain"),
        *_sum_columns("transfers", "amount_total"),
        F.max("amount_max").alias("amount_max"),
        F.get(F.array(*map(F.sum, first_row_flags)), grain_index).alias("payers"),
        *_sum_columns("fraud_transfers", "fraud_amount"),
    )
    return rolled_up.select("grain", *rolled_up.drop("grain").columns)


def build_daily_statement(history: DataFrame) -> DataFrame:
    """Return sent and received totals per account and active day, with running totals."""
    cumulative_window = Window.partitionBy("account").orderBy("day_no")
    return (
        explode_by_direction(with_step_and_day(filter_payments(history)))
        .groupBy("account", "day_no")
        .agg(*totals_by_direction())
        .withColumns(
            {
                f"{side}_to_date": F.sum(f"{side}_amount").over(cumulative_window)
                for side in ("sent", "received")
            }
        )
    )


def find_top_payees(history: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each account's top payees by amount, with their share of its total outflow.

    The outflow is aggregated separately so the window only ranks rows, which lets Spark limit it to
    ``top_n`` rows per account before the shuffle.
    """
    pairs = (
        with_cents(filter_between_accounts(history))
        .groupBy(F.col("nameOrig").alias("account"), F.col("nameDest").alias("payee"))
        .agg(F.count("*").alias("transfers"), F.sum("cents").alias("total_cents"))
    )
    rank = F.row_number().over(
        Window.partitionBy("account").orderBy(F.desc("total_cents"), "payee")
    )
    outflows = pairs.groupBy("account").agg(
        F.sum(F.col("total_cents").cast("decimal(38,0)")).alias("outflow")
    )
    share = F.col("total_cents") / F.col("outflow").cast("double")
    return (
        pairs.withColumn("payee_rank", rank)
        .filter(F.col("payee_rank") <= top_n)
        .join(outflows, "account")
        .select(
            "account",
            "payee_rank",
            "payee",
            "transfers",
            "total_cents",
            share.alias("outflow_share"),
        )
    )


def find_recurring_payments(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Find payments with the same account, payee and amount on at least ``min_days`` distinct days.

    The graph deduplicates each series into a single path, so it understates these payments.
    """
    return (
        with_cents(with_step_and_day(filter_between_accounts(history)))
        .groupBy(
            F.col("nameOrig").alias("account"),
            F.col("nameDest").alias("payee"),
            "cents",
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("day_no").alias("days"),
            F.min("day_no").alias("first_day"),
            F.max("day_no").alias("last_day"),
        )
        .filter(F.col("days") >= min_days)
        .withColumn(
            "mean_gap_days", F.expr("try_divide(last_day - first_day, days - 1)")
        )
    )
