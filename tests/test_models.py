"""Tests for the models: holdout accuracy, data leakage, and edge-case or empty input."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from brokerlake import Store, Warehouse
from brokerlake.plans.models import jobs
from brokerlake.plans.models.conversion import CONVERSION_METRICS
from brokerlake.plans.models.forecast import FORECAST_ERRORS, forecast_series
from brokerlake.plans.models.recommendations import RECOMMENDATION_HITS, PRIOR_PEERS
from brokerlake.plans.models.salaries import SALARY_ERRORS
from brokerlake.plans.models.segments import SEGMENT_CENTROIDS
from brokerlake.plans.models.unusual_trades import score_trades
from brokerlake.sources.feeds import LOAD_FEEDS, open_parquet_feeds
from brokerlake.statements import build_standalone_sql
from tests.building import make_df, write_feeds
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.odd_feeds import generate_edge_case_feeds

ENRICHED_CALLS_SQL = f"({build_standalone_sql('enrich_calls')})"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job and return its result as a pandas DataFrame, along with the rows of its stored report."""

    def run_job(job, feed_dir, report_table):
        result_df = job(spark, feed_dir, str(tmp_path / "output"))
        return (
            result_df.toArrow().to_pandas(),
            Store(spark, str(tmp_path / "output")).read(report_table).collect(),
        )

    return run_job


def write_edge_case_feeds_with_altered_trades(feed_dir, start_date: date) -> str:
    feeds = generate_edge_case_feeds()
    feeds["raw_calls"] = [
        (
            (*call[:3], "3001", "777$", *call[5:])
            if call[2] and call[2] >= start_date
            else call
        )
        for call in feeds["raw_calls"]
    ]
    return write_feeds(feed_dir, **feeds)


def test_conversion_model_meets_auc_and_calibration_thresholds_on_holdout(
    run, sample_dir
):
    scored, (metrics,) = run(
        jobs.predict_call_conversion, sample_dir, CONVERSION_METRICS
    )
    positives = scored.deal.sum()
    negatives = (~scored.deal).sum()
    roc_auc = (
        scored.probability.rank()[scored.deal].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert roc_auc > 0.7
    assert scored.probability.mean() == pytest.approx(scored.deal.mean(), abs=0.02)
    assert (metrics.calls, metrics.roc_auc) == (
        len(scored),
        pytest.approx(roc_auc, abs=1e-3),
    )


def test_holdout_labels_do_not_leak_into_conversion_probabilities(
    spark, odd_dir, tmp_path
):
    scored, rescored = (
        collect_sorted_rows(jobs.predict_call_conversion(spark, feed_dir).drop("deal"))
        for feed_dir in (
            odd_dir,
            write_edge_case_feeds_with_altered_trades(
                tmp_path, jobs.HOLDOUT_START_DATE
            ),
        )
    )
    holdout_seq_nos = sorted(
        call[0]
        for call in generate_edge_case_feeds()["raw_calls"]
        if call[2] and call[2] >= jobs.HOLDOUT_START_DATE
    )
    assert [
        seq_no for seq_no, probability in scored if 0 < probability < 1
    ] == holdout_seq_nos
    assert dict(rescored) == pytest.approx(dict(scored), abs=1e-9)


def test_salary_imputation_beats_median_baseline(run, sample_dir):
    investors, (metrics,) = run(jobs.impute_annual_salary, sample_dir, SALARY_ERRORS)
    holdout = investors[investors.role == "test"]
    train_median = investors[investors.role == "train"].annual_salary.median()
    mean_log_error = (
        np.log(holdout.estimated_salary / holdout.annual_salary).abs().mean()
    )
    assert (
        mean_log_error
        < 0.88 * np.log(train_median / holdout.annual_salary).abs().mean()
    )
    assert (metrics.test_rows, metrics.mean_log_error) == (
        len(holdout),
        pytest.approx(mean_log_error),
    )


def test_holdout_salaries_do_not_leak_into_estimates(spark, odd_dir, tmp_path):
    feeds = generate_edge_case_feeds()
    feeds["raw_past_investors"] = [
        (*row[:6], row[6] and row[6] * 100) if row[0] % 5 == 0 else row
        for row in feeds["raw_past_investors"]
    ]
    estimates_df, altered_estimates_df = (
        jobs.impute_annual_salary(spark, feed_dir)
        for feed_dir in (odd_dir, write_feeds(tmp_path, **feeds))
    )
    role_expr = (
        "if(annual_salary > 0, if(inv_id % 5 = 0, 'test', 'train'), 'missing') AS role"
    )
    in_range_df = estimates_df.filter("estimated_salary BETWEEN 1 AND 1e9").drop(
        "estimated_salary"
    )
    assert_matches_sql(
        in_range_df,
        f"SELECT inv_id, {role_expr}, annual_salary FROM ({build_standalone_sql('dim_investor')})",
        odd_dir,
    )
    assert_same_rows(
        collect_sorted_rows(altered_estimates_df.drop("annual_salary")),
        collect_sorted_rows(estimates_df.drop("annual_salary")),
    )


def test_segments_are_compact_and_centroids_are_stored(run, sample_dir):
    investors, stored_centroids = run(
        jobs.segment_investors, sample_dir, SEGMENT_CENTROIDS
    )
    features = np.c_[
        np.log(investors.trades),
        np.log1p(investors.mean_cost),
        investors.sold_share,
        investors.blue_chip_share,
    ]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    scaled_centroids = np.array(
        [scaled[investors.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled[:, None] - scaled_centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == investors.segment).mean() > 0.98
    assert ((scaled - scaled_centroids[investors.segment]) ** 2).sum() < 0.5 * (
        scaled**2
    ).sum()
    for segment, investor_count, *centroid in stored_centroids:
        assert investor_count == (investors.segment == segment).sum()
        assert centroid == pytest.approx(
            features[investors.segment == segment].mean(axis=0)
        )


def test_segment_features_match_sql_on_edge_cases(spark, odd_dir):
    features_sql = f"""
        SELECT inv_id, count(*) AS trades, avg(cost) AS mean_cost, avg((call_status = 'sold')::INTEGER) AS sold_share,
               avg(if(lower(rtrim(stock_type, ' ')) = 'blue chip stock', 1, 0)) AS blue_chip_share
        FROM {ENRICHED_CALLS_SQL} WHERE call_status IS NOT NULL AND cost > 0 AND curr_status IS NOT NULL GROUP BY 1"""
    segmented_df = jobs.segment_investors(spark, odd_dir).filter(
        "segment BETWEEN 0 AND 4"
    )
    assert_matches_sql(segmented_df.drop("segment"), features_sql, odd_dir)


def split_trades_at_cutoff(
    feed_dir: str,
) -> tuple[dict[int, Counter], set[tuple[int, int]]]:
    """Return each investor's trade counts per stock before the cutoff, and the (investor, stock) pairs traded on or after it."""
    with connect_duckdb(feed_dir) as conn:
        trades = conn.execute(
            f"SELECT inv_id, stock_id, date FROM {ENRICHED_CALLS_SQL} WHERE stock_id IN (SELECT num FROM raw_stocks) "
            "AND date IS NOT NULL AND call_status IS NOT NULL AND curr_status IS NOT NULL"
        ).fetchall()
    trade_counts = defaultdict(Counter)
    for investor, stock, day in trades:
        if day < jobs.HOLDOUT_START_DATE:
            trade_counts[investor][stock] += 1
    return trade_counts, {
        trade[:2] for trade in trades if trade[2] >= jobs.HOLDOUT_START_DATE
    }


def compute_brute_force_offers(
    trade_counts: dict[int, Counter], peer_weight: int
) -> list[tuple]:
    """Return each investor's top five recommendations by scoring every candidate stock."""
    popularity = Counter(stock for stocks in trade_counts.values() for stock in stocks)
    top_stock = {
        investor: min(stocks, key=lambda s: (-stocks[s], popularity[s], s))
        for investor, stocks in trade_counts.items()
    }
    peer_counts = Counter(
        (top_stock[investor], stock)
        for investor, stocks in trade_counts.items()
        for stock in stocks
    )
    recommendations = []
    for investor, stocks in trade_counts.items():
        scores = {
            stock: peer_weight * peer_counts[top_stock[investor], stock]
            + popularity[stock] * PRIOR_PEERS / len(trade_counts)
            for stock in popularity.keys() - stocks.keys()
        }
        top_candidates = sorted(scores, key=lambda stock: (-scores[stock], stock))[:5]
        recommendations += [
            (investor, rank, stock, scores[stock])
            for rank, stock in enumerate(top_candidates, 1)
        ]
    return recommendations


def test_recommendations_match_brute_force_and_beat_popularity_baseline(
    run, sample_dir
):
    recommendations, reported_hits = run(
        jobs.recommend_stocks, sample_dir, RECOMMENDATION_HITS
    )
    trade_counts, holdout_pairs = split_trades_at_cutoff(sample_dir)
    expected = {
        "peers": compute_brute_force_offers(trade_counts, 1),
        "most_widely_traded": compute_brute_force_offers(trade_counts, 0),
    }
    assert_same_rows(list(recommendations.itertuples(index=False)), expected["peers"])
    hits = {
        name: len({row[0] for row in rows if (row[0], row[2]) in holdout_pairs})
        for name, rows in expected.items()
    }
    assert dict(reported_hits) == hits
    assert hits["peers"] > 1.2 * hits["most_widely_traded"]


def test_recommendations_are_limited_to_available_candidates(spark, odd_dir):
    trade_counts, _ = split_trades_at_cutoff(odd_dir)
    assert_same_rows(
        collect_sorted_rows(jobs.recommend_stocks(spark, odd_dir)),
        compute_brute_force_offers(trade_counts, 1),
    )


def test_forecast_error_is_under_half_of_mean_baseline_error(run, sample_dir):
    forecast, (metrics,) = run(
        jobs.forecast_daily_revenues, sample_dir, FORECAST_ERRORS
    )
    with connect_duckdb(sample_dir) as conn:
        actuals = dict(
            conn.execute(
                f"FROM ({build_standalone_sql('daily_revenues')}) WHERE COLUMNS(*) IS NOT NULL"
            ).fetchall()
        )
    train_mean = np.mean(
        [actual for day, actual in actuals.items() if day < jobs.FORECAST_START_DATE]
    )
    assert sorted(forecast.date) == [
        jobs.FORECAST_START_DATE + timedelta(days) for days in range(56)
    ]
    assert list(forecast.actual) == pytest.approx(
        [actuals.get(day, math.nan) for day in forecast.date], nan_ok=True
    )
    assert metrics.mean_error == pytest.approx(
        (forecast.forecast - forecast.actual).abs().mean()
    )
    assert metrics.mean_error < 0.5 * (train_mean - forecast.actual).abs().mean()


def test_future_calls_do_not_leak_into_forecast(spark, odd_dir, tmp_path):
    forecast, altered_forecast = (
        collect_sorted_rows(
            jobs.forecast_daily_revenues(spark, feed_dir).drop("actual")
        )
        for feed_dir in (
            odd_dir,
            write_edge_case_feeds_with_altered_trades(
                tmp_path, jobs.FORECAST_START_DATE
            ),
        )
    )
    assert_same_rows(altered_forecast, forecast)


def test_forecast_is_floored_at_zero_and_is_zero_on_non_trading_days(spark):
    monday = date(2024, 4, 1)
    revenue = {
        monday + timedelta(days): max(20.0 - days, 0) * (days % 7 < 5)
        for days in range(-140, 28)
    }
    history = [
        (day, actual) for day, actual in revenue.items() if day < monday and actual
    ]
    forecast_df = forecast_series(
        make_df(spark, "date date, actual double", history), monday, 28
    )
    assert dict(collect_sorted_rows(forecast_df)) == pytest.approx(
        {day: value for day, value in revenue.items() if day >= monday}
    )


def test_injected_anomalies_are_flagged_with_few_false_positives(spark, tmp_path):
    # Both the normal trades and the anomalies are synthetic.
    rng = random.Random(9)

    def make_trade(
        investor: int, day: int, factor: float = 1.0, stock: int | None = None
    ) -> tuple:
        value = f"{investor * 100 * rng.lognormvariate(0, 0.3) * factor:.2f}$"
        return (
            str(investor % 3),
            date(2024, 1, 1) + timedelta(day),
            str(stock or rng.randint(1, 3)),
            value,
            investor,
            1,
        )

    anomalies = [
        make_trade(1, 5, factor=100),
        make_trade(9, 6, factor=0.01),
        make_trade(2, 7, stock=77),
    ]
    anomalies += [make_trade(3, 8) for _ in range(25)]
    normal_trades = [
        make_trade(rng.randint(1, 10), rng.randrange(100)) for _ in range(2000)
    ]
    calls = [(seq_no, *call) for seq_no, call in enumerate(anomalies + normal_trades)]
    scored = (
        jobs.flag_unusual_trades(spark, write_feeds(tmp_path, raw_calls=calls))
        .orderBy("call_id")
        .collect()
    )
    too_large, too_small, rare_stock, *burst = scored[: len(anomalies)]
    assert (too_large.reason, too_small.reason) == ("investor_size", "investor_size")
    assert {row.reason for row in burst} == {"investor_pace"}
    assert [row for row in scored if row.mix_score > 2] == [
        rare_stock
    ] and rare_stock.reason == "broker_mix"
    assert sum(row.flagged for row in scored[len(anomalies) :]) < 0.01 * len(
        normal_trades
    )


def test_anomalies_injected_into_sample_feed_meet_recall_threshold_per_type(
    spark, sample_dir
):
    feeds = open_parquet_feeds(spark, sample_dir)
    rng = random.Random(10)
    clean_trade_filter = (
        "value RLIKE '^[1-9][0-9.]*[$]$' AND stock LIKE '30__' AND broker LIKE '1___'"
    )
    originals = rng.sample(
        sorted(feeds["raw_calls"].dropna().filter(clean_trade_filter).collect()), 115
    )

    # Synthetic anomalies: a cost off by 1000x, a burst of trades, a trade repeated three times and a mistyped stock ID.
    def scale_value(call, factor: float) -> tuple:
        return *call[1:4], f"{float(call.value[:-1]) * factor:.4f}$", *call[5:]

    anomalies_by_type = {
        "size": [scale_value(call, rng.choice([1e3, 1e-3])) for call in originals[:60]],
        "pace": [
            scale_value(call, rng.uniform(0.5, 2))
            for call in originals[60:75]
            for _ in range(8)
        ],
        "repeated": [
            scale_value(call, 1.01) for call in originals[75:90] for _ in range(3)
        ],
        "mix": [
            (*call[1:3], str(7000 + index), *call[4:])
            for index, call in enumerate(originals[90:])
        ],
    }
    labels, calls = zip(
        *(
            (label, call)
            for label, anomalies in anomalies_by_type.items()
            for call in anomalies
        )
    )
    injected_df = make_df(
        spark,
        LOAD_FEEDS["raw_calls"],
        [(seq_no, *call) for seq_no, call in enumerate(calls, -len(calls))],
    )
    warehouse = Warehouse(
        {
            **{name: feeds[name] for name in LOAD_FEEDS},
            "raw_calls": injected_df.union(feeds["raw_calls"]),
        }
    )
    flagged = dict(
        collect_sorted_rows(score_trades(warehouse).select("call_id", "flagged"))
    )
    true_positives = Counter(
        label for call_id, label in enumerate(labels, 4001) if flagged.pop(call_id)
    )
    recall = {
        label: true_positives[label] / len(anomalies)
        for label, anomalies in anomalies_by_type.items()
    }
    assert min(recall.values()) >= 0.8, recall
    assert sum(flagged.values()) < 0.02 * len(flagged)


def test_all_edge_case_trades_get_finite_scores(spark, odd_dir):
    scored_df = jobs.flag_unusual_trades(spark, odd_dir).filter(
        "score BETWEEN 0 AND 1e3 AND flagged = isnotnull(reason)"
    )
    trades_sql = f"SELECT call_id FROM {ENRICHED_CALLS_SQL} WHERE call_status IS NOT NULL AND cost > 0"
    assert_matches_sql(scored_df.select("call_id"), trades_sql, odd_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_call_conversion,
        jobs.impute_annual_salary,
        jobs.segment_investors,
        jobs.recommend_stocks,
        jobs.flag_unusual_trades,
    ],
)
def test_empty_feeds_return_no_rows(spark, empty_dir, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []


def test_forecast_is_zero_without_training_data(spark, empty_dir):
    assert [
        row[1:]
        for row in collect_sorted_rows(jobs.forecast_daily_revenues(spark, empty_dir))
    ] == [(0.0, None)] * 56
