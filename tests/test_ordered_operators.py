"""Compare operators that split skewed keys with pure Python reference implementations on random data."""

import random
import statistics
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import as_of_join, lookup_join
from tallyhouse.operators.moments import trailing_moments
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.sessions import sessionize
from tests.comparing import assert_rows_equal

SKEWED_KEYS = ["heavy"] * 7 + ["a", "z", None]
START_TIME = datetime(1969, 12, 31, 23, 59)


@pytest.fixture(params=[1, 2])
def rng(request) -> random.Random:
    return random.Random(request.param)


def make_random_timestamp(rng: random.Random, seconds: int) -> datetime:
    return START_TIME + timedelta(
        seconds=rng.randrange(seconds), microseconds=rng.choice([0, 0, 1])
    )


def test_running_values_carry_across_range_partitions(frame, rng):
    rows = [
        (
            rng.choice(SKEWED_KEYS),
            position,
            Decimal(rng.randint(-9, 9)).scaleb(-8),
            None,
        )
        for position in range(300)
    ]
    rows[280] = ("heavy", 280, Decimal(10) ** 19, "the only note")
    expected, running_totals, last_notes = [], {}, {}
    for key, position, amount, note in reversed(rows):
        running_totals[key] = running_totals.get(key, 0) + amount
        expected.append(
            (key, position, amount, note, running_totals[key], last_notes.get(key))
        )
        last_notes[key] = note or last_notes.get(key)
    result_df = add_running_columns(
        frame("key string, place int, amount decimal(28,8), note string", rows),
        ["key"],
        [F.desc("place")],
        totals={"total": F.col("amount")},
        previous={"last_note": F.col("note")},
    )
    assert_rows_equal(result_df, expected)


def test_as_of_join_selects_latest_row_with_highest_tie_break(frame, rng):
    def make_key_and_timestamp() -> tuple:
        return rng.choice(SKEWED_KEYS), rng.choice(
            [make_random_timestamp(rng, 40)] * 9 + [None]
        )

    left_rows = [make_key_and_timestamp() for _ in range(200)]
    right_rows = [
        (*make_key_and_timestamp(), seq, rng.choice([seq, None])) for seq in range(60)
    ]
    expected = []
    for key, ts in left_rows:
        candidates = [
            row
            for row in right_rows
            if key and ts and row[0] == key and row[1] and row[1] <= ts
        ]
        _, matched_ts, _, value = max(candidates, default=(None,) * 4)
        expected.append((key, ts, matched_ts, value))
    joined_df = as_of_join(
        frame("key string, at timestamp", left_rows),
        frame("key string, since timestamp, seq bigint, value int", right_rows),
        ["key"],
        "at",
        "since",
        tie_break="seq",
    )
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(frame, how):
    df = frame(
        "key string, seq int",
        [(SKEWED_KEYS[seq % len(SKEWED_KEYS)], seq) for seq in range(200)],
    )
    lookup_df = frame(
        "key string, value int", [("heavy", 1), ("a", 2), ("unused", 3), (None, 4)]
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], "seq", how), df.join(lookup_df, "key", how)
    )


def test_sessions_split_only_when_gap_exceeds_timeout(frame, rng):
    rows = [
        (rng.choice(SKEWED_KEYS), make_random_timestamp(rng, 300)) for _ in range(150)
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        times = sorted(ts for row_key, ts in rows if row_key == key)
        boundaries = [
            i
            for i, (prev_ts, ts) in enumerate(pairwise(times), 1)
            if ts - prev_ts > timedelta(seconds=5)
        ]
        expected += [
            (key, times[start], times[end - 1], end - start)
            for start, end in pairwise([0, *boundaries, len(times)])
        ]
    events_df = frame("key string, at timestamp", [*rows, ("a", None)])
    assert_rows_equal(
        sessionize(events_df, ["key"], "at", 5, {"n": ("sum", "1")}), expected
    )


def test_trailing_moments_are_numerically_stable_with_large_outliers(frame, rng):
    values = [1000.25, 1000.5, 1000.5, 1001.0] * 10 + [-1e12]
    rows = [
        (rng.choice(SKEWED_KEYS), make_random_timestamp(rng, 120), rng.choice(values))
        for _ in range(250)
    ]
    expected = []
    for key, ts in {row[:2] for row in rows}:
        window = [
            value
            for row_key, row_ts, value in rows
            if row_key == key and ts - timedelta(seconds=10) <= row_ts < ts
        ]
        mean = statistics.fmean(window) if window else None
        expected.append(
            (
                key,
                ts,
                len(window),
                mean,
                statistics.stdev(window) if len(window) > 1 else None,
            )
        )
    series_df = frame("key string, at timestamp, value double", rows)
    assert_rows_equal(trailing_moments(series_df, ["key"], "at", "value", 10), expected)


def test_connected_components_converge_on_long_chains(frame, rng):
    nodes = rng.sample(range(1000), 260)
    chain = nodes[:200]
    star = nodes[200:257]
    pair = nodes[257:259]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    edges += [(nodes[-1], nodes[-1]), (nodes[-1], None)]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert_rows_equal(
        connected_components(frame("a int, b int", edges), "a", "b"), expected
    )
