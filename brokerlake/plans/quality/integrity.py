"""Integrity constraints for the warehouse. Violations are only reported; they never drop rows or fail a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.trades import is_malformed
from brokerlake.operators.constraints import (
    ColumnRule,
    filter_to_suspect_ids,
    count_foreign_key_references,
    find_duplicate_keys,
    count_rule_violations,
    find_unmatched_references,
)
from brokerlake.operators.joins import union_all
from brokerlake.operators.profiling import with_labels
from brokerlake.plans.warehouse import tables
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.rules import MAX_TEXT_LENGTH
from brokerlake.sources.store import Store, Table, WriteResult

# `call_id` is a unique key of `dim_call` and a foreign key of `fact_call`. Those two constraints are checked together.
UNIQUE_KEYS = (
    (tables.APPROVED_EMAIL_PROVIDERS, "provider"),
    (tables.DIM_STATE, "state_id"),
    (tables.DIM_INVESTOR, "inv_id"),
    (tables.DIM_BROKER, "broker_id"),
    (tables.DIM_SALES_TEAM, "team_id"),
    (tables.DIM_STOCK, "stock_id"),
)

# Name columns used as lookup keys during a load. A duplicated name always resolves to the lowest id.
LOOKUP_NAME_COLUMNS = (
    (tables.DIM_STOCK, "stock_name"),
    (tables.DIM_STATE, "state_name"),
)

# Maps each child table to its foreign keys and their parent tables.
FOREIGN_KEYS = {
    tables.FACT_BROKER_IN_TEAM: {
        "team_id": tables.DIM_SALES_TEAM,
        "broker_id": tables.DIM_BROKER,
    },
    tables.FACT_CALL: {
        "inv_id": tables.DIM_INVESTOR,
        "broker_id": tables.DIM_BROKER,
        "stock_id": tables.DIM_STOCK,
    },
}

LENGTH_LIMITED_COLUMNS = {
    tables.DIM_INVESTOR: ("first_name", "last_name", "email", "phone"),
    tables.DIM_BROKER: ("first_name", "last_name"),
    tables.DIM_STOCK: ("stock_name", "stock_type"),
    tables.DIM_STATE: ("state_name", "cur"),
    tables.DIM_CALL: ("comments",),
}

_LOCATION_SCHEMA = "table_name string, column_name string"
UNIQUE_KEY_VIOLATIONS = Table(
    "unique_key_breaches", f"{_LOCATION_SCHEMA}, key_value string, n bigint"
)
FOREIGN_KEY_VIOLATIONS = Table(
    "foreign_key_breaches", f"{_LOCATION_SCHEMA}, key_value bigint, n bigint"
)
COLUMN_RULE_VIOLATIONS = Table(
    "column_rule_breaches", f"{_LOCATION_SCHEMA}, rule string, n bigint"
)


def find_unique_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return duplicate values in unique keys and lookup name columns."""
    return _find_duplicate_keys(warehouse, _find_suspect_call_ids(warehouse)[1])


def find_foreign_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return foreign key values that are missing from their parent table."""
    return _find_all_orphans(warehouse, *_find_suspect_call_ids(warehouse))


def count_column_rule_violations(warehouse: Warehouse) -> DataFrame:
    """Count the rows that violate each column rule: required value, parseable amount, or maximum length."""
    raw_feeds = {name: warehouse.feeds[name] for name in ("raw_brokers", "raw_calls")}
    return _count_rule_violations(
        raw_feeds | {table.name: warehouse[table] for table in LENGTH_LIMITED_COLUMNS}
    )


def build_violation_reports(warehouse: Warehouse) -> dict[Table, DataFrame]:
    """Build all three violation reports, keyed by the table that a load writes each to."""
    fact_ids, dimension_ids = _find_suspect_call_ids(warehouse)
    return {
        UNIQUE_KEY_VIOLATIONS: _find_duplicate_keys(warehouse, dimension_ids),
        FOREIGN_KEY_VIOLATIONS: _find_all_orphans(warehouse, fact_ids, dimension_ids),
        COLUMN_RULE_VIOLATIONS: count_column_rule_violations(warehouse),
    }


def write_reports_for_new_calls(
    store: Store, raw_calls: DataFrame, ledger: DataFrame
) -> list[WriteResult]:
    """Write updated violation reports for calls about to be appended, given in both raw and resolved form.

    Like the two functions below, this is incremental: it reads only the changed rows and the reports, and is a no-op
    for a store without reports. Appended rows get new ids, so none of these changes affects the unique keys.
    """
    if COLUMN_RULE_VIOLATIONS not in store:
        return []
    orphans = _find_orphans(Warehouse.over_store(store), tables.FACT_CALL, ledger)
    rule_violations = _count_rule_violations(
        {"raw_calls": raw_calls, tables.DIM_CALL.name: ledger}
    )
    deltas = {FOREIGN_KEY_VIOLATIONS: orphans, COLUMN_RULE_VIOLATIONS: rule_violations}
    return store.write_all(
        {
            report: _merge_violation_counts(store, report, delta)
            for report, delta in deltas.items()
        }
    )


def write_reports_for_new_investors(
    store: Store, investors: DataFrame
) -> list[WriteResult]:
    """Write updated violation reports for investors about to be appended, which may resolve orphaned keys."""
    if COLUMN_RULE_VIOLATIONS not in store:
        return []
    orphans = find_unmatched_references(
        store.read(FOREIGN_KEY_VIOLATIONS), {"inv_id": investors}
    )
    rule_violations = _merge_violation_counts(
        store,
        COLUMN_RULE_VIOLATIONS,
        _count_rule_violations({tables.DIM_INVESTOR.name: investors}),
    )
    return store.write_all(
        {FOREIGN_KEY_VIOLATIONS: orphans, COLUMN_RULE_VIOLATIONS: rule_violations}
    )


def write_reports_for_deleted_brokers(
    store: Store, brokers: DataFrame
) -> list[WriteResult]:
    """Write updated violation reports for brokers about to be deleted, which must no longer be referenced."""
    if COLUMN_RULE_VIOLATIONS not in store:
        return []
    delta = _count_rule_violations({tables.DIM_BROKER.name: brokers}).withColumn(
        "n", -F.col("n")
    )
    return [
        store.write(
            COLUMN_RULE_VIOLATIONS,
            _merge_violation_counts(store, COLUMN_RULE_VIOLATIONS, delta),
        )
    ]


def _merge_violation_counts(store: Store, report: Table, delta: DataFrame) -> DataFrame:
    key_columns = [name for name in report.types if name != "n"]
    return (
        store.read(report)
        .unionByName(delta)
        .groupBy(key_columns)
        .agg(F.sum("n").alias("n"))
    )


def _find_suspect_call_ids(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the `fact_call` and `dim_call` ids that may violate a constraint; none if ids are generated on the fly."""
    id_dfs = [
        warehouse[table].select("call_id")
        for table in (tables.FACT_CALL, tables.DIM_CALL)
    ]
    if any(
        map(
            warehouse.is_stored, (tables.FACT_CALL, tables.DIM_CALL, tables.CALL_LEDGER)
        )
    ):
        return filter_to_suspect_ids(*id_dfs, "call_id")
    return id_dfs[0].limit(0), id_dfs[1].limit(0)


def _find_duplicate_keys(warehouse: Warehouse, call_ids: DataFrame) -> DataFrame:
    checks = [
        (table.name, warehouse[table], column)
        for table, column in UNIQUE_KEYS + LOOKUP_NAME_COLUMNS
    ]
    checks += [
        ("raw_brokers", warehouse.feeds["raw_brokers"], "name"),
        (tables.DIM_CALL.name, call_ids, "call_id"),
    ]
    return union_all(
        [
            with_labels(
                find_duplicate_keys(df, column), table_name=name, column_name=column
            )
            for name, df, column in checks
        ]
    )


def _find_all_orphans(
    warehouse: Warehouse, fact_ids: DataFrame, dimension_ids: DataFrame
) -> DataFrame:
    facts = (
        warehouse[tables.FACT_CALL]
        if warehouse.is_stored(tables.FACT_CALL)
        else warehouse.calls
    )
    orphaned_call_ids = find_unmatched_references(
        count_foreign_key_references(fact_ids, ["call_id"]), {"call_id": dimension_ids}
    )
    return union_all(
        [
            _find_orphans(
                warehouse,
                tables.FACT_BROKER_IN_TEAM,
                warehouse[tables.FACT_BROKER_IN_TEAM],
            ),
            _find_orphans(warehouse, tables.FACT_CALL, facts),
            with_labels(orphaned_call_ids, table_name=tables.FACT_CALL.name),
        ]
    )


def _find_orphans(warehouse: Warehouse, child_table: Table, df: DataFrame) -> DataFrame:
    parents = {
        key: warehouse[parent] for key, parent in FOREIGN_KEYS[child_table].items()
    }
    return with_labels(
        find_unmatched_references(
            count_foreign_key_references(df, list(parents)), parents
        ),
        table_name=child_table.name,
    )


def _count_rule_violations(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    rules = {
        "raw_brokers": [ColumnRule("managerid", "required", F.isnull("managerid"))],
        "raw_calls": [ColumnRule("value", "malformed", is_malformed("value"))],
    }
    for table, columns in LENGTH_LIMITED_COLUMNS.items():
        rules[table.name] = [
            ColumnRule(name, "too_long", F.length(F.rtrim(name)) > MAX_TEXT_LENGTH)
            for name in columns
        ]
    counts = (
        with_labels(count_rule_violations(df, rules[name]), table_name=name)
        for name, df in dfs_by_table.items()
    )
    return union_all(list(counts))
