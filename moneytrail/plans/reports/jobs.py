"""Reporting jobs over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from moneytrail.operators.dedup import accepted_transfers
from moneytrail.operators.lookups import ACCOUNTS, CUSTOMERS
from moneytrail.plans.workspace import Workspace
from moneytrail.reports import estimates, fraud, money, quality
from moneytrail.sources.datasets import Dataset
from moneytrail.storage.scratch import materialize
from moneytrail.storage.tables import store


def transfer_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of transfer ids missing from both the warehouse and the topic.

    The producer assigns consecutive ids, so a gap identifies transfers it needs to resend. Ids of 0 or
    less are not part of the sequence.
    """
    dataset = Dataset(spark, data_dir)
    return quality.find_id_gaps(
        dataset.history(), accepted_transfers(dataset.deliveries())
    )


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows violating each data quality rule that reports and the graph depend on.

    The ingest stores transfers as they were sent, so producer errors surface here. A row may violate
    several rules.
    """
    return quality.build_quality_report(Dataset(spark, data_dir).history())


def unresolved_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresolved accounts that keep transfers out of the graph, with the affected volume.

    Shows export maintainers what to fix: each account is either unknown or has an unknown owner.
    """
    dataset = Dataset(spark, data_dir)
    return quality.find_unresolved_accounts(dataset.history(), dataset.directory())


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics for redeliveries, invalid payloads and delivery lag.

    Use these to tune the allowed lateness and the deduplication horizon. Percentiles are exact.
    """
    return quality.compute_delivery_health(Dataset(spark, data_dir).deliveries())


def message_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message ids reused for a different payload, which is then dropped as a redelivery.

    These transfers are lost without a reject record, so only this report shows them.
    """
    return quality.find_message_id_conflicts(Dataset(spark, data_dir).deliveries())


def republished_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers republished under a new message id and therefore duplicated in the warehouse.

    They inflate every sum over the warehouse. ``span_ms`` helps distinguish a retry from a deliberate
    repeat.
    """
    return quality.find_republished_transfers(
        accepted_transfers(Dataset(spark, data_dir).deliveries())
    )


def balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose reported balance change does not match the amount.

    A mismatch of more than half a cent points to a fee, a stale balance or tampering. A side whose old
    and new balances are both 0 is treated as unreported and skipped.
    """
    return quality.find_balance_mismatches(Dataset(spark, data_dir).history())


def customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each customer sent to each other customer.

    Reads the warehouse because the graph deduplicates identical payments. Both account owners must be
    known.
    """
    dataset = Dataset(spark, data_dir)
    return money.compute_customer_flows(dataset.history(), dataset.directory())


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer across all their accounts.

    Provides a starting point for customer reviews: inflows, outflows, counterparties and fraud
    exposure. Inactive customers appear with zeros.
    """
    dataset = Dataset(spark, data_dir)
    return money.build_customer_summary(
        dataset.history(), dataset.lookup(CUSTOMERS), dataset.lookup(ACCOUNTS)
    )


def country_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment volume and fraud by payer country and payee country.

    Highlights cross-border risk. A missing owner or country is grouped under ``unknown``, so no payment
    is dropped.
    """
    dataset = Dataset(spark, data_dir)
    return money.compute_country_corridors(
        dataset.history(), dataset.lookup(CUSTOMERS), dataset.lookup(ACCOUNTS)
    )


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, payers and fraud by day and type, with subtotals and a grand total.

    Intended for dashboards. ``grain`` distinguishes subtotals from transfers with a null type. Payer
    counts are exact.
    """
    return money.build_volume_rollup(Dataset(spark, data_dir).history())


def account_daily_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily inflows and outflows, with running totals.

    Uses transfer amounts because reported balances can be stale. Days without activity are omitted.
    """
    return money.build_daily_statement(Dataset(spark, data_dir).history())


def top_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's top three payees by total amount.

    Shows where an account's spending is concentrated. Sums are in integer cents, so ties are exact.
    """
    return money.find_top_payees(Dataset(spark, data_dir).history())


def standing_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring payments with the same account, payee and amount, and report their frequency.

    Rent and subscriptions are typical examples. They explain much of the difference between warehouse
    and graph totals.
    """
    return money.find_recurring_payments(Dataset(spark, data_dir).history())


def fraud_flag_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the producer's fraud flag for each transfer type.

    Shows where the producer's rule is reliable and the total amount of the fraud it missed.
    """
    return fraud.evaluate_fraud_flag(Dataset(spark, data_dir).history())


def expired_card_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamed transfers published after the sender's card expired.

    These indicate a stale export or a card that should be blocked. Expiration dates not in MM/YY format
    are skipped.
    """
    dataset = Dataset(spark, data_dir)
    transfers = accepted_transfers(dataset.deliveries()).select(
        "delivery_id", "id", "amount", "nameOrig", "publish_time"
    )
    return fraud.find_expired_card_transfers(
        materialize(transfers), dataset.lookup(ACCOUNTS)
    )


def account_spending_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers above five times the sender's average transfer amount over the preceding week.

    A sudden large payment is a sign of account takeover. The baseline requires at least five transfers,
    and later rows never change earlier results.
    """
    return fraud.find_spending_spikes(Dataset(spark, data_dir).history())


def account_drains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that drain an account to a new payee, and flag those reported as fraud.

    Some fraud goes unreported, and unreported drains are the first place to look for it.
    """
    return fraud.find_account_drains(Dataset(spark, data_dir).history())


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments where the recipient forwarded at least 90% within a day, a money mule pattern.

    Each outgoing transfer is compared only with the account's latest preceding incoming payment.
    """
    return fraud.find_pass_through_transfers(Dataset(spark, data_dir).history())


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate active accounts per day and trailing week.

    Sketches are mergeable, so any date range can be queried without rescanning the warehouse.
    """
    workspace = Workspace(spark, data_dir)
    daily_sketches = store(
        estimates.build_daily_sketches(workspace.data.history()),
        workspace.path("daily_summaries"),
    )
    return estimates.estimate_active_accounts(daily_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the amounts for each transfer type.

    Use these to set alert thresholds. Building a sketch per type takes a single pass and no sort.
    """
    return estimates.estimate_amount_quantiles(Dataset(spark, data_dir).history())
