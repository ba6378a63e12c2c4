"""Tests for the physical plan properties that the jobs need to scale on a large cluster."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest

from brokerlake import Store, Warehouse
from brokerlake.catalog import JOBS
from brokerlake.plans.marts.views import register_highest_paid, register_marts
from tests.building import settings, write_feeds
from tests.comparing import collect_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# AQE thresholds scaled down to the test data. Skew join optimization is not forced, so the plans must qualify for it.
SMALL_CLUSTER_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan as a string."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def count_feed_scans(plan: str) -> Counter:
    return Counter(re.findall(r"FileScan parquet.*?/(\w+)\.parquet", plan))


@pytest.fixture(scope="module", autouse=True)
def whole_paths_in_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Write skewed feeds in which one broker, investor, stock and date account for two thirds of the calls."""

    def make_call(seq_no: int) -> tuple:
        key = 1 if seq_no % 3 else seq_no % 199 + 1
        pseudo_random = seq_no * 7919 % 10007
        stock, value = (
            (str(key), f"{pseudo_random}$")
            if seq_no % 5
            else (f"note {pseudo_random}", None)
        )
        broker = str(key) if seq_no % 2 else f"broker {key}"
        return seq_no, broker, date(2024, 1, 1) + timedelta(key), stock, value, key, 1

    keys = range(1, 200)
    return write_feeds(
        tmp_path_factory.mktemp("skewed"),
        raw_calls=map(make_call, range(30_000)),
        raw_brokers=[(key, f"broker {key}", key, None) for key in keys],
        raw_stocks=[(key, f"stock {key}", "Growth Stock") for key in keys],
        raw_stock_spots=[(key, date(2024, 1, 1) + timedelta(key), "5") for key in keys],
        raw_exchange_rates=[("2024-01-02", "0.3", "1.1")],
        raw_past_investors=[
            (key, None, None, "France", "Euro", None, None) for key in keys
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "mart_broker_sales_per_month",
        "mart_broker_ranking",
        "mart_team_sales_per_day",
        "mart_team_ranking",
        "total_gross_profit",
        "broker_monthly_leaderboard",
        "team_daily_leaderboard",
        "broker_profitability",
        "investor_realized_gains",
        "price_gap_report",
    ],
)
def test_scans_calls_once_with_equi_joins_and_broadcasts_only_exchange_rates(
    spark, odd_dir, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(JOBS[name](spark, odd_dir))
    assert count_feed_scans(plan)["raw_calls"] == 1
    assert (
        plan.count("- BroadcastExchange")
        == count_feed_scans(plan)["raw_exchange_rates"]
    )
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("parse_trade_values", {"raw_calls"}),
        ("broker_call_conversion", {"raw_calls", "raw_brokers"}),
        ("price_trades", {"raw_calls", "raw_stocks", "raw_stock_spots"}),
    ],
)
def test_unused_lookups_are_pruned(spark, small_dir, name, feeds):
    assert (
        count_feed_scans(get_executed_plan(JOBS[name](spark, small_dir))).keys()
        == feeds
    )


@pytest.mark.parametrize(
    ("name", "joins_with_a_hot_key"),
    [
        ("mart_team_sales_per_day", 4),
        ("mart_broker_salaries", 4),
        ("stock_daily_flow", 2),
        ("investor_monthly_statement", 4),
        ("investor_realized_gains", 2),
        ("fee_revenue_rollup", 4),
        ("call_comment_ranking", 2),
    ],
)
def test_call_joins_split_skewed_partitions(
    spark, skewed_dir, name, joins_with_a_hot_key
):
    with settings(spark, SMALL_CLUSTER_CONF):
        plan = get_executed_plan(JOBS[name](spark, skewed_dir))
    assert plan.count("(skew=true)") >= joins_with_a_hot_key


@pytest.mark.parametrize(
    "name", ["enrich_calls", "mart_team_sales_per_day", "investor_identity_clusters"]
)
def test_results_are_deterministic_after_shuffle_output_loss(spark, odd_dir, name):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    with settings(spark, NO_BROADCAST_CONF):
        result_df = JOBS[name](spark, odd_dir)
        rows_before = collect_sorted_rows(result_df)
        # Simulate executor loss by unregistering its map outputs, as the scheduler does.
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert collect_sorted_rows(result_df) == rows_before
    stages = map(
        status_tracker.getStageInfo,
        status_tracker.getJobInfo(max(status_tracker.getJobIdsForGroup())).stageIds,
    )
    assert sum(stage.numCompletedTasks > 0 for stage in stages if stage) > 1


def get_shuffle_row_counts(node) -> list[int]:
    """Return the rows written by each planner-inserted shuffle, which excludes the explicit repartition of a small input."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return get_shuffle_row_counts(
            node.plan() if node_type.endswith("QueryStageExec") else node.executedPlan()
        )
    child_counts = [
        count
        for i in range(node.children().size())
        for count in get_shuffle_row_counts(node.children().apply(i))
    ]
    is_shuffle = (
        node_type == "ShuffleExchangeExec"
        and node.shuffleOrigin().toString() == "ENSURE_REQUIREMENTS"
    )
    return (
        [*child_counts, node.metrics().apply("shuffleRecordsWritten").value()]
        if is_shuffle
        else child_counts
    )


def test_total_profit_shuffles_full_call_log_at_most_three_times(spark, sample_dir):
    call_count = spark.read.parquet(f"{sample_dir}/raw_calls.parquet").count()
    with settings(spark, NO_BROADCAST_CONF):
        profit_df = JOBS["total_gross_profit"](spark, sample_dir)
        profit_df.collect()
    assert (
        1
        <= sum(
            count > 0.6 * call_count
            for count in get_shuffle_row_counts(
                profit_df._jdf.queryExecution().executedPlan()
            )
        )
        <= 3
    )


def test_foreign_key_check_scans_calls_once(spark, odd_dir):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            count_feed_scans(
                get_executed_plan(JOBS["check_foreign_keys"](spark, odd_dir))
            )["raw_calls"]
            == 1
        )


def test_highest_paid_query_does_not_scan_calls(spark, published_dir):
    register_highest_paid(spark, Warehouse.over_store(Store(spark, published_dir)))
    result_df = spark.sql("SELECT highest_paid(1)")
    assert "call_ledger" not in get_executed_plan(result_df) and collect_sorted_rows(
        result_df
    ) == [(1003,)]


def test_surrogate_keys_use_partitioned_windows(spark, odd_dir):
    windows = re.findall(
        r"Window \[row_number.*",
        get_executed_plan(JOBS["surrogate_keys"](spark, odd_dir)),
    )
    assert windows and all("_block_1" in window for window in windows)


@pytest.mark.parametrize("name", ["team_daily_leaderboard", "call_comment_ranking"])
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(JOBS[name](spark, odd_dir))
    )


def test_mart_view_supports_column_pruning_and_predicate_pushdown(spark, published_dir):
    register_marts(spark, Warehouse.over_store(Store(spark, published_dir)))
    plan = get_executed_plan(
        spark.sql(
            "SELECT revenue FROM mart_broker_sales_per_month WHERE broker_id = 1002"
        )
    )
    assert "Join" not in plan and "comments" not in plan
    assert "EqualTo(broker_id,1002)" in plan
