"""Tests for ranking, value periods and sessionization, checked against simple in-memory implementations."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lakeload.operators.periods import value_periods
from lakeload.operators.ranking import top_n_per_group, lower_median, number_rows
from lakeload.operators.sessions import event_spans, merge_spans
from tests.compare import assert_same_rows
from tests.support import MULTI_PARTITION_CONF, create_df, settings

GROUP_KEYS = [None, "", "rare", *["hot"] * 5]
START_TIME = datetime(2025, 3, 7)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        yield


def group_and_sort_rows(rows):
    return {
        group: sorted(row[1:] for row in rows if row[0] == group)
        for group in {row[0] for row in rows}
    }


def add_row_numbers(rows):
    groups = group_and_sort_rows(rows).items()
    return [
        (group, *values, row_number)
        for group, members in groups
        for row_number, values in enumerate(members, 1)
    ]


@pytest.fixture
def distinct_values():
    rng = random.Random(1)
    return [
        (rng.choice(GROUP_KEYS), value)
        for value in rng.sample(range(-5000, 5000), 3000)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, distinct_values):
    df = create_df(spark, distinct_values, "group string, value int")
    assert_same_rows(
        number_rows(df, ["group"], ["value"], "n"), add_row_numbers(distinct_values)
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_with_small_and_large_limits(spark, distinct_values, limit):
    df = create_df(spark, distinct_values, "group string, value int")
    expected = [row for row in add_row_numbers(distinct_values) if row[-1] <= limit]
    assert_same_rows(top_n_per_group(df, ["group"], ["value"], limit, "n"), expected)


def test_lower_median_is_exact(spark):
    rng = random.Random(2)
    values = [
        ("pair", 1),
        ("pair", 2),
        *((rng.choice(GROUP_KEYS), rng.randrange(40)) for _ in range(500)),
    ]
    expected = [
        (group, statistics.median_low(members)[0])
        for group, members in group_and_sort_rows(values).items()
    ]
    df = create_df(
        spark, [*values, ("pair", None), ("nothing", None)], "group string, value int"
    )
    assert_same_rows(lower_median(df, ["group"], "value", "median"), expected)


def test_value_periods_span_day_boundaries(spark):
    rng = random.Random(3)
    times = [
        START_TIME + timedelta(hours=hour) for hour in rng.sample(range(1500), 400)
    ]
    points = [
        (rng.choice(GROUP_KEYS), time, rng.choice([None, 1, 1, 1, 2])) for time in times
    ]
    expected = []
    for key, series in group_and_sort_rows(points).items():
        runs = [list(run) for _, run in groupby(series, lambda point: point[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][0], end_time, run[0][1], len(run))
            for run, end_time in zip(runs, end_times)
        ]
    df = create_df(spark, points, "key string, time timestamp_ntz, price int")
    assert_same_rows(value_periods(df, ["key"], "time", "price"), expected)


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    rng, gap = random.Random(4), timedelta(minutes=30)
    events = [
        (
            rng.choice(GROUP_KEYS),
            START_TIME
            + timedelta(minutes=15 * rng.randrange(400), microseconds=rng.randrange(2)),
        )
        for _ in range(400)
    ]
    expected = []
    for key, series in group_and_sort_rows(events).items():
        sessions = []
        for (time,) in series:
            if not sessions or time - sessions[-1][-1] > gap:
                sessions.append([])
            sessions[-1].append(time)
        expected += [
            (key, session[0], session[-1], len(session)) for session in sessions
        ]
    spans_df = event_spans(
        create_df(spark, events, "key string, time timestamp_ntz"),
        "key",
        "time",
        gap,
        {"n": F.lit(1)},
    )
    assert_same_rows(merge_spans(spans_df, "key", gap, ["n"]), expected)
