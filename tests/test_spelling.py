"""Tests for the edit-distance join and broker match suggestions against a brute-force reference."""

import random

import pytest

from brokerlake.operators.spelling import find_candidate_pairs, fuzzy_match_names
from brokerlake.plans.quality.jobs import suggest_broker_matches
from brokerlake.statements import build_standalone_sql
from tests.building import make_df
from tests.comparing import connect_duckdb, sort_rows, collect_sorted_rows

ALPHABET = "abé後👍 "


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def nearest(text: str, names: list[tuple[str, int]]) -> tuple:
    """Return the ID and edit distance of the nearest name within two edits, or (None, None) if there is none."""
    candidates = ((name, key) for name, key in names if abs(len(name) - len(text)) <= 2)
    distance, key = min(
        ((edit_distance(text, name), key) for name, key in candidates),
        default=(3, None),
    )
    return (key, distance) if distance <= 2 else (None, None)


@pytest.mark.parametrize(
    ("lengths", "count"), [(range(9), 120), ([94, 95, 96, 97, 98, 99, 200], 12)]
)
def test_fuzzy_match_finds_all_matches_within_two_edits(spark, lengths, count):
    rng = random.Random(6)
    names = [
        ("".join(rng.choices(ALPHABET, k=rng.choice(lengths))), key)
        for key in rng.sample(range(1000), count)
    ]

    # The names and their misspellings are synthetic test data.
    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(5)):
            pos = rng.choice([0, len(name), rng.randrange(len(name) + 1)])
            name = (
                name[:pos]
                + rng.choice(["", rng.choice(ALPHABET)])
                + name[pos + rng.randrange(2) :]
            )
        return name

    texts = {add_typos(name) for name, _ in names * 4}
    matches_df = fuzzy_match_names(
        make_df(spark, "text string", zip(texts)),
        make_df(spark, "name string, id bigint", names),
    )
    expected = [
        (text, *match)
        for text in texts
        if (match := nearest(text, names))[0] is not None
    ]
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert collect_sorted_rows(matches_df) == sort_rows(expected)


def test_long_names_with_common_prefix_yield_one_candidate_each(spark):
    # The names and their misspellings are synthetic test data.
    rng = random.Random(7)
    names = [
        ("the very same start " * 4 + "".join(rng.choices("abcdefgh", k=20)), key)
        for key in range(1000)
    ]
    texts = [(f"{name[:90]}?{name[91:]}", key) for name, key in names]
    candidates_df = find_candidate_pairs(
        make_df(spark, "text string", texts),
        make_df(spark, "name string, id bigint", names),
    )
    assert collect_sorted_rows(candidates_df) == sort_rows(texts)


@pytest.mark.parametrize("feeds", ["odd_dir", "sample_dir", "empty_dir"])
def test_suggests_nearest_name_for_each_unmatched_broker(request, spark, feeds):
    feed_dir = request.getfixturevalue(feeds)
    with connect_duckdb(feed_dir) as conn:
        names = conn.execute(
            "SELECT lower(rtrim(name, ' ')), num FROM raw_brokers WHERE name IS NOT NULL"
        ).fetchall()
        unmatched = conn.execute(
            f"SELECT lower(rtrim(broker, ' ')), count(*) FROM ({build_standalone_sql('resolve_broker_refs')}) "
            "WHERE broker IS NOT NULL AND broker_id IS NULL GROUP BY 1"
        ).fetchall()
    expected = [
        (text, call_count, *nearest(text, names)) for text, call_count in unmatched
    ]
    assert collect_sorted_rows(suggest_broker_matches(spark, feed_dir)) == sort_rows(
        expected
    )
