"""Entry points for data quality checks on the feeds and the warehouse.

Jobs that inspect raw records take a `feed_dir`. A `source_dir` may contain either feeds or a stored warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.plans.quality import audits, identities, integrity
from brokerlake.plans.quality.investor_rules import with_email_error, with_phone_error
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import (
    APPROVED_EMAIL_PROVIDERS,
    DIM_INVESTOR,
    DIM_STATE,
)


def check_email_provider(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return investor insert requests whose email is malformed or uses an unapproved provider."""
    warehouse = Warehouse.over_feeds(spark, feed_dir)
    validated = with_email_error(
        warehouse.feeds["investor_inserts"], warehouse[APPROVED_EMAIL_PROVIDERS]
    )
    return _get_failed_requests(validated, "email_fault", "email", "provider")


def check_phone_code(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return investor insert requests whose country is unknown or whose phone lacks that country's dialling code."""
    warehouse = Warehouse.over_feeds(spark, feed_dir)
    validated = with_phone_error(
        warehouse.feeds["investor_inserts"], warehouse[DIM_STATE]
    )
    return _get_failed_requests(validated, "phone_fault", "state_id", "phone")


def check_unique_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return duplicate values in the seven unique keys and in the broker, stock and country names used for lookups."""
    return integrity.find_unique_key_violations(Warehouse.over_feeds(spark, feed_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphaned foreign keys in calls and team memberships, with the number of rows affected."""
    return integrity.find_foreign_key_violations(Warehouse.open(spark, source_dir))


def check_column_domains(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the rows that violate each of the thirteen column rules."""
    return integrity.count_column_rule_violations(Warehouse.over_feeds(spark, feed_dir))


def call_log_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count ids, names, notes and malformed entries in the call log by month, to reveal format drift."""
    return audits.count_entry_formats(Warehouse.over_feeds(spark, feed_dir))


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each financial mart with its source calls. Only the broker ranking should differ, by design."""
    return audits.reconcile_marts(Warehouse.open(spark, source_dir))


def repeated_trade_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate trades regardless of entry format, since each duplicate inflates sales and commission."""
    return audits.find_duplicate_trades(Warehouse.open(spark, source_dir))


def uncharged_trade_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize trades that silently lose their fee or commission by month and cause, to prioritize feed fixes."""
    return audits.summarize_uncharged_trades(Warehouse.open(spark, source_dir))


def price_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gaps in each stock's price series, with the number of share trades that each leaves unpriced."""
    return audits.find_price_gaps(Warehouse.open(spark, source_dir))


def suggest_broker_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Suggest the likely broker for each misspelled name, whose calls stay unattributed until it is corrected."""
    return audits.suggest_broker_corrections(Warehouse.over_feeds(spark, feed_dir))


def returning_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sign-ups whose email or phone matches a past investor."""
    return identities.find_returning_investors(
        Warehouse.open(spark, source_dir)[DIM_INVESTOR]
    )


def investor_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster investor records that are transitively linked by email or phone, as candidates for merging."""
    return identities.cluster_by_shared_contacts(
        Warehouse.open(spark, source_dir)[DIM_INVESTOR]
    )


def _get_failed_requests(
    validated: DataFrame, error_column: str, *detail_columns: str
) -> DataFrame:
    """Return the failed requests. Redeliveries are deduplicated after the filter, so only failures are shuffled."""
    return (
        validated.filter(F.isnotnull(error_column))
        .select("request_id", *detail_columns, F.col(error_column).alias("reason"))
        .distinct()
    )
