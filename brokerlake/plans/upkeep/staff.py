"""Delete teams and brokers while preserving referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.joins import lookup, union_all
from brokerlake.operators.profiling import with_labels
from brokerlake.plans.quality.integrity import write_reports_for_deleted_brokers
from brokerlake.plans.warehouse.tables import (
    DIM_BROKER,
    DIM_SALES_TEAM,
    FACT_BROKER_IN_TEAM,
)
from brokerlake.sources.scratch import materialize
from brokerlake.sources.store import Store, Table

STAFF_TABLES = (DIM_SALES_TEAM, DIM_BROKER, FACT_BROKER_IN_TEAM)

REJECTED_DELETIONS = Table(
    "refused_deletions", "request_id bigint, broker_id bigint, calls bigint"
)

KEPT = "kept"
DELETED = "deleted"
BLOCKED = "blocked"


def delete_staff(store: Store, requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Delete the requested teams and brokers, cascade to their memberships, and return each original row's `outcome`.

    Deleting a broker referenced in `calls` is blocked, and the request is recorded in `refused_deletions`. Deleting a
    team keeps its brokers, and deleting a manager keeps the team.
    """
    call_counts = calls.groupBy("broker_id").agg(F.count("*").alias("calls"))
    teams = (
        requests.select("team_id").distinct().withColumn("team_outcome", F.lit(DELETED))
    )
    brokers = materialize(
        lookup(
            requests.select("broker_id").dropna().distinct(), call_counts, "broker_id"
        ).withColumn(
            "broker_outcome", F.when(F.isnull("calls"), DELETED).otherwise(BLOCKED)
        )
    )
    memberships = lookup(
        lookup(store.read(FACT_BROKER_IN_TEAM), teams, "team_id"), brokers, "broker_id"
    )
    is_parent_deleted = (F.col("team_outcome") == DELETED) | (
        F.col("broker_outcome") == DELETED
    )
    outcomes_by_table = {
        DIM_SALES_TEAM: _with_outcome(
            lookup(store.read(DIM_SALES_TEAM), teams, "team_id"), F.col("team_outcome")
        ),
        DIM_BROKER: _with_outcome(
            lookup(store.read(DIM_BROKER), brokers, "broker_id"),
            F.col("broker_outcome"),
        ),
        FACT_BROKER_IN_TEAM: _with_outcome(
            memberships, F.when(is_parent_deleted, DELETED)
        ),
    }
    remaining = {
        table: df.filter(F.col("outcome") != DELETED)
        for table, df in outcomes_by_table.items()
    }
    rejected = lookup(
        requests,
        brokers.filter(F.col("broker_outcome") == BLOCKED),
        "broker_id",
        "inner",
    )
    rejected = union_all(
        [
            rejected,
            store.read(REJECTED_DELETIONS).join(requests, "request_id", "left_anti"),
        ]
    )
    reports = write_reports_for_deleted_brokers(
        store, outcomes_by_table[DIM_BROKER].filter(F.col("outcome") == DELETED)
    )
    store.commit(
        replace=store.write_all({**remaining, REJECTED_DELETIONS: rejected}) + reports
    )
    outcomes = union_all(
        [
            with_labels(df, table_name=table.name)
            for table, df in outcomes_by_table.items()
        ]
    )
    return outcomes.select("table_name", "team_id", "broker_id", "outcome")


def _with_outcome(df: DataFrame, outcome: Column) -> DataFrame:
    return df.withColumn("outcome", F.coalesce(outcome, F.lit(KEPT)))
