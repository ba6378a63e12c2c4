"""Tests for shuffle volume, skew handling and the number of rows per task."""

from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from brokerlake import Store, Warehouse
from brokerlake.catalog import JOBS
from brokerlake.operators.crowding import (
    find_hot_keys,
    salted_lookup,
    lookup_with_counts,
)
from brokerlake.operators.joins import filter_new_records
from brokerlake.operators.numbering import number_and_look_up
from brokerlake.operators.profiling import profile_columns
from brokerlake.plans.marts.finance import daily_fee_income, with_fees
from brokerlake.plans.models.conversion import build_model_inputs
from brokerlake.plans.warehouse.export import export_warehouse
from brokerlake.plans.warehouse.jobs import publish_from_csv
from brokerlake.plans.warehouse.load import load_missing_tables
from brokerlake.plans.warehouse.tables import CALL_LEDGER, STOCK_SPOTS
from brokerlake.sources.extracts import read_extract, write_extract
from brokerlake.sources.feeds import LOAD_FEEDS, open_parquet_feeds
from brokerlake.streaming.calls import start_payroll
from brokerlake.streaming.deliveries import read_feed_stream
from tests import shuffling
from tests.building import make_df, settings, write_feeds
from tests.comparing import collect_sorted_rows
from tests.shuffling import (
    CALLS,
    LOW_BROADCAST_SETTINGS,
    LOG_ONCE,
    SMALL_TASK_SETTINGS,
    UNCOALESCED_SHUFFLE_SETTINGS,
    write_skewed_feeds,
    collect_shuffles,
    count_shuffled_call_rows,
    writes_with,
)


def count_ledger_shuffled_calls(spark, job, feeds_dir: str) -> int:
    with settings(spark, LOW_BROADCAST_SETTINGS), writes_with(
        "amount"
    ) as ledger_writes:
        job(spark, feeds_dir)
        return count_shuffled_call_rows(ledger_writes)


def test_daily_update_shuffles_each_call_once_on_write(spark, tmp_path):
    shuffled_rows = count_ledger_shuffled_calls(
        spark, JOBS["warehouse_daily_update"], write_skewed_feeds(tmp_path)
    )
    assert shuffled_rows == LOG_ONCE + shuffling.DELIVERY_ONCE


def test_assigns_ids_and_joins_lookup_across_range_partitions(spark):
    keys = [-(2**63), *(n * abs(n) * 999 for n in range(-500, 500)), 2**63 - 1]
    input_rows = [(key, index % 5 or None) for index, key in enumerate(keys)]
    df = make_df(spark, "key bigint, kind int", reversed(input_rows)).repartition(3)
    lookup_df = make_df(
        spark,
        "kind int, label string",
        [(1, "one"), (2, None), (9, "nine"), (None, "none")],
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        numbered_df = number_and_look_up(
            df, "id", ["key"], [(lookup_df, ["kind"])], 7, df
        )
        assert numbered_df.rdd.getNumPartitions() == 4
    expected = [
        (row_id, key, kind, {1: "one"}.get(kind))
        for row_id, (key, kind) in enumerate(input_rows, 7)
    ]
    assert (
        sorted(numbered_df.select("id", "key", "kind", "label").collect()) == expected
    )


def test_marts_shuffle_call_costs_once_for_payroll_and_not_for_investor_join(
    spark, tmp_path
):
    marts_df = JOBS["guarded_warehouse_marts"](spark, write_skewed_feeds(tmp_path))
    with settings(spark, LOW_BROADCAST_SETTINGS):
        shuffles = collect_shuffles(marts_df)
    assert (
        sum(
            row_count
            for row_count, columns, _ in shuffles
            if {"call_status", "cost"} <= columns
        )
        == CALLS
    )


def test_fee_income_from_stored_calls_matches_source_feeds(spark, odd_dir):
    feeds = open_parquet_feeds(spark, odd_dir)
    store = Store(spark)
    load_missing_tables(feeds, store, CALL_LEDGER)
    assert collect_sorted_rows(
        daily_fee_income(Warehouse.over_store(store, feeds))
    ) == collect_sorted_rows(daily_fee_income(Warehouse(feeds)))


def test_scoring_shuffles_each_trade_once_per_party_except_for_hot_keys(
    spark, tmp_path
):
    with settings(spark, LOW_BROADCAST_SETTINGS | SMALL_TASK_SETTINGS):
        assert (
            count_shuffled_call_rows(
                [JOBS["flag_unusual_trades"](spark, write_skewed_feeds(tmp_path))]
            )
            == CALLS + CALLS // 2
        )


def test_lookup_with_counts_handles_hot_and_regular_keys(spark):
    input_rows = [
        (1 if n % 2 else n % 31 or None, n % 7 or None) for n in range(400)
    ] + [(1, 99), (2, 99)]
    df = make_df(spark, "key int, kind int", input_rows)
    counts = Counter(input_rows)
    lookup_df = make_df(
        spark, "key int, label string", [(1, "one"), (2, "two"), (None, "none")]
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        joined_df = lookup_with_counts(df, lookup_df, "key", {"alike": ["kind"]}, df)
    expected = [
        (*row, {1: "one", 2: "two"}.get(row[0]), None if None in row else counts[row])
        for row in input_rows
    ]
    assert Counter(
        map(tuple, joined_df.select("key", "kind", "label", "alike").collect())
    ) == Counter(expected)


def test_guarded_load_adds_no_extra_call_shuffle(spark, tmp_path):
    assert (
        count_ledger_shuffled_calls(
            spark, JOBS["guarded_call_load"], write_skewed_feeds(tmp_path)
        )
        == LOG_ONCE
    )


def test_filter_new_records_shuffles_only_rows_with_duplicate_keys(spark):
    incoming_df = make_df(
        spark,
        "key bigint, text string",
        [(key, f"row {key}") for key in [*range(500), 3, 7, None, None]],
    )
    new_df = filter_new_records(
        incoming_df, make_df(spark, "key bigint", [(3,), (4,), (4,), (None,)]), "key"
    )
    assert (
        sum(
            row_count
            for row_count, columns, _ in collect_shuffles(new_df)
            if columns & {"text", "first"}
        )
        <= 4
    )
    assert Counter(row.key for row in new_df.collect()) == Counter(
        {*range(500), None} - {3, 4}
    )


def test_model_inputs_do_not_shuffle_calls_with_hot_investor_key(spark, tmp_path):
    feeds = open_parquet_feeds(spark, write_skewed_feeds(tmp_path))
    store = Store(spark)
    load_missing_tables(feeds, store, CALL_LEDGER)
    with settings(spark, LOW_BROADCAST_SETTINGS | SMALL_TASK_SETTINGS):
        inputs_df = build_model_inputs(Warehouse.over_store(store, feeds))
        assert count_shuffled_call_rows([inputs_df]) == CALLS // 2
    assert (
        sum(row.annual_salary == 1000 * row.inv_id for row in inputs_df.collect())
        == CALLS
    )


def test_load_from_csv_extracts_shuffles_each_call_once(spark, tmp_path):
    feeds = open_parquet_feeds(spark, write_skewed_feeds(tmp_path))
    for name in LOAD_FEEDS:
        write_extract(feeds[name], f"{tmp_path}/{name}.csv")
    assert (
        count_ledger_shuffled_calls(spark, publish_from_csv, str(tmp_path)) == LOG_ONCE
    )


def test_profiling_shuffles_only_value_and_count_columns(spark):
    profile_df = profile_columns(
        make_df(
            spark,
            "n int, text string",
            [(1, "äb"), (1, "äb"), (2, None), (None, "Äb ")],
        )
    )
    assert (
        max(
            len(columns)
            for _, columns, task_count in collect_shuffles(profile_df)
            if task_count > 1
        )
        == 2
    )
    assert collect_sorted_rows(profile_df) == [
        ("n", 4, 1, 2, None),
        ("text", 4, 1, 2, 7),
    ]


def test_warehouse_export_shuffles_each_call_once(spark, tmp_path):
    shuffled_rows = count_ledger_shuffled_calls(
        spark, JOBS["warehouse_export"], write_skewed_feeds(tmp_path)
    )
    assert shuffled_rows == LOG_ONCE + shuffling.DELIVERY_ONCE


def test_candidate_stock_aggregation_stays_within_task_row_limit(spark, tmp_path):
    with settings(spark, SMALL_TASK_SETTINGS), writes_with(
        "place"
    ) as recommendation_writes:
        JOBS["recommend_stocks"](spark, write_skewed_feeds(tmp_path))
        (candidate_shuffle,) = (
            shuffle
            for shuffle in collect_shuffles(*recommendation_writes)
            if {"inv_id", "score", "trades"} <= shuffle.columns
        )
    assert candidate_shuffle.rows / candidate_shuffle.tasks <= shuffling.ROWS_PER_TASK


def test_enrichment_shuffles_each_call_once(spark, tmp_path):
    with settings(spark, LOW_BROADCAST_SETTINGS):
        shuffled_rows = count_shuffled_call_rows(
            [JOBS["enrich_calls"](spark, write_skewed_feeds(tmp_path))]
        )
    assert shuffled_rows == LOG_ONCE + shuffling.KEYS + shuffling.INVESTORS


def get_pay_group_calls_per_task(spark, job_name: str, feeds_dir: str) -> float:
    with settings(spark, SMALL_TASK_SETTINGS):
        shuffles = collect_shuffles(JOBS[job_name](spark, feeds_dir))
    return next(
        row_count / task_count
        for row_count, columns, task_count in shuffles
        if {"broker_id", "call_status", "cost"} <= columns
    )


def test_profit_statement_aggregation_stays_within_task_row_limit(spark, tmp_path):
    assert (
        get_pay_group_calls_per_task(
            spark, "profit_statement", write_skewed_feeds(tmp_path)
        )
        <= shuffling.ROWS_PER_TASK
    )


def test_streaming_payroll_does_not_shuffle_dollar_trades_for_price_join(
    spark, tmp_path
):
    warehouse = Warehouse.over_feeds(spark, write_skewed_feeds(tmp_path))
    warehouse.feeds["raw_calls"].write.parquet(f"{tmp_path}/inbox")
    calls_stream = read_feed_stream(spark, f"{tmp_path}/inbox", "raw_calls")
    with settings(spark, LOW_BROADCAST_SETTINGS), writes_with(
        "opens_group"
    ) as payroll_writes:
        start_payroll(calls_stream, warehouse, Store(spark)).awaitTermination()
        shuffles = collect_shuffles(*payroll_writes)
    assert (
        shuffles
        and sum(row_count for row_count, columns, _ in shuffles if "amount" in columns)
        == 0
    )


def test_repricing_does_not_shuffle_stored_calls(spark, tmp_path):
    assert (
        count_ledger_shuffled_calls(
            spark, JOBS["reprice_calls"], write_skewed_feeds(tmp_path)
        )
        == LOG_ONCE
    )


def test_payroll_refresh_shuffles_each_call_once_on_write(spark, tmp_path):
    shuffled_rows = count_ledger_shuffled_calls(
        spark, JOBS["refresh_broker_salaries"], write_skewed_feeds(tmp_path)
    )
    assert shuffled_rows == LOG_ONCE + shuffling.DELIVERY_ONCE


def test_monthly_profit_aggregation_stays_within_task_row_limit(spark, tmp_path):
    calls_per_task = get_pay_group_calls_per_task(
        spark, "mart_monthly_gross_profits", write_skewed_feeds(tmp_path)
    )
    assert calls_per_task <= shuffling.ROWS_PER_TASK


def test_total_profit_aggregation_stays_within_task_row_limit(spark, tmp_path):
    assert (
        get_pay_group_calls_per_task(
            spark, "total_gross_profit", write_skewed_feeds(tmp_path)
        )
        <= shuffling.ROWS_PER_TASK
    )


def test_prices_are_deduplicated_and_assigned_ids_in_one_shuffle(spark, tmp_path):
    shuffles = collect_shuffles(
        Warehouse.over_feeds(spark, write_skewed_feeds(tmp_path))[STOCK_SPOTS]
    )
    assert (
        sum(
            row_count
            for row_count, columns, _ in shuffles
            if columns & {"num", "stock_id"}
        )
        == shuffling.PRICES
    )


def test_ledger_shuffle_encodes_status_and_unit_as_booleans(spark, odd_dir):
    warehouse = Warehouse.over_feeds(spark, odd_dir)
    with patch(
        "brokerlake.plans.warehouse.model.number_and_look_up", wraps=number_and_look_up
    ) as numbering_spy:
        ledger_df = warehouse.ledger_of(warehouse.main_log)
    assert {("call_status", "boolean"), ("unit", "boolean")} <= set(
        numbering_spy.call_args.args[0].dtypes
    )
    assert collect_sorted_rows(CALL_LEDGER.conform(ledger_df)) == collect_sorted_rows(
        warehouse[CALL_LEDGER]
    )


def test_compressed_extract_is_under_half_the_size_and_round_trips(spark, tmp_path):
    input_rows = [
        (n, f' "stöck", {n} ' if n else "two\nlines", "Growth Stock" if n % 3 else None)
        for n in range(2000)
    ]
    stocks_df = make_df(spark, LOAD_FEEDS["raw_stocks"], input_rows).repartition(2)
    write_extract(stocks_df, f"{tmp_path}/plain", line_end="\r\n")
    write_extract(stocks_df, f"{tmp_path}/small", line_end="\r\n", compressed=True)
    uncompressed_size, compressed_size = (
        sum(file.stat().st_size for file in tmp_path.glob(f"{name}/part-*"))
        for name in ("plain", "small")
    )
    assert compressed_size < uncompressed_size / 2
    assert (
        sorted(read_extract(spark, f"{tmp_path}/small", "raw_stocks").collect())
        == input_rows
    )


def test_export_uses_same_compression_codec_as_stored_tables(loaded, tmp_path):
    export_warehouse(loaded, f"{tmp_path}/exports")
    file_metadata = [
        pq.read_metadata(file) for file in tmp_path.glob("exports/**/*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_merging_corrections_above_broadcast_threshold_does_not_shuffle_unmatched_prices(
    spark, tmp_path
):
    days = [f"2024-{month:02}-01" for month in range(1, 7)]
    stock_ids = range(3000)
    correction_keys = [
        (stock_id, day) for day in [*days, "2025-01-01"] for stock_id in stock_ids[::3]
    ]
    feeds_dir = write_feeds(
        tmp_path,
        raw_stock_spots=[
            (stock_id, day, "1") for day in days for stock_id in stock_ids
        ],
        price_corrections=[
            (n, "2025-02-01 00:00:00", *key, str(n % 2 + 1))
            for n, key in enumerate(correction_keys)
        ],
    )
    one_month_broadcast_settings = LOW_BROADCAST_SETTINGS | {
        "spark.sql.autoBroadcastJoinThreshold": "12k"
    }
    with settings(spark, one_month_broadcast_settings), writes_with(
        "action"
    ) as log_writes:
        merged_df = JOBS["merge_price_corrections"](spark, feeds_dir)
        shuffles = collect_shuffles(*log_writes)
    assert (
        log_writes
        and sum(
            row_count for row_count, columns, _ in shuffles if "stockspot_id" in columns
        )
        <= 6000
    )
    assert Counter(row.action for row in merged_df.collect()) == {
        "inserted": 1000,
        "updated": 3000,
        "unchanged": 15000,
    }


def test_payroll_refresh_shuffles_calls_in_affected_month_once(spark, tmp_path):
    january_call_count = 500
    delivered_indices = range(shuffling.DELIVERED_CALLS)
    feeds_dir = write_feeds(
        tmp_path,
        raw_calls=[
            (n, "1", "2025-01-02", "1", f"{n + 1}$", 1, 1)
            for n in range(january_call_count)
        ],
        raw_stocks=[(1, "stock 1", "Growth Stock")],
        call_file_lines=[
            (n, "late.csv", n + 2, f"1,02/01/2025,1,{n + 1}$,1,1")
            for n in delivered_indices
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), writes_with(
        "salary"
    ) as mart_writes:
        JOBS["refresh_broker_salaries"](spark, feeds_dir)
        shuffles = collect_shuffles(mart_writes[-1])
    # With broadcast joins disabled, the join to stocks adds a second shuffle of the calls.
    assert [row_count for row_count, columns, _ in shuffles if "cost" in columns] == [
        january_call_count + shuffling.DELIVERED_CALLS
    ] * 2


def get_max_partition_row_count(df) -> int:
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_salted_lookup_handles_hot_null_and_unmatched_keys(spark):
    input_rows = [((1, None, 99, n % 5)[n % 4], n // 8) for n in range(800)]
    df = make_df(spark, "key bigint, kind int", input_rows)
    lookup_df = make_df(
        spark, "key bigint, label string", [(1, "one"), (2, "two"), (None, "none")]
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        hot_keys = find_hot_keys(df, "key")
    assert hot_keys == {1: 4, None: 4, 99: 4}
    joined_df = salted_lookup(df, lookup_df, "key", hot_keys, ["kind"])
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (*row, {1: "one", 2: "two"}.get(row[0])) for row in input_rows
    )


def test_fee_calculation_spreads_hot_investor_key_across_partitions(spark, tmp_path):
    feeds_dir = write_skewed_feeds(tmp_path)
    expected_profits = collect_sorted_rows(
        JOBS["mart_monthly_gross_profits"](spark, feeds_dir)
    )
    with settings(spark, UNCOALESCED_SHUFFLE_SETTINGS | SMALL_TASK_SETTINGS):
        warehouse = Warehouse.over_feeds(spark, feeds_dir)
        assert (
            get_max_partition_row_count(with_fees(warehouse, warehouse.costed_calls))
            < CALLS / 3
        )
        assert (
            collect_sorted_rows(JOBS["mart_monthly_gross_profits"](spark, feeds_dir))
            == expected_profits
        )


def test_cost_calculation_spreads_hot_stock_key_across_partitions(spark, tmp_path):
    feeds_dir = write_feeds(
        tmp_path,
        raw_calls=[
            (n, "1", "2024-01-02", "7", f"{n + 1}$", n, 1) for n in range(CALLS)
        ],
        raw_stocks=[(7, "stock 7", "Blue Chip Stock")],
    )
    expected_profit = collect_sorted_rows(JOBS["total_gross_profit"](spark, feeds_dir))
    with settings(spark, UNCOALESCED_SHUFFLE_SETTINGS | SMALL_TASK_SETTINGS):
        calls_df = Warehouse.over_feeds(spark, feeds_dir).costed_calls
        assert get_max_partition_row_count(calls_df) < CALLS / 3
        total_df = JOBS["total_gross_profit"](spark, feeds_dir)
        assert (
            sum(
                row_count
                for row_count, columns, _ in collect_shuffles(total_df)
                if {"_entry", "date"} <= columns
            )
            == CALLS
        )
        assert collect_sorted_rows(total_df) == expected_profit
