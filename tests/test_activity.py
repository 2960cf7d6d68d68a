"""Tests for signals derived from raw activity, using a non-default as-of date."""

import datetime as dt
import math

import pytest

from tests.support import records, write_tables
from tiercraft.plans import activity

AS_OF = dt.date(2025, 3, 15)
MIDNIGHT = dt.datetime(2025, 3, 15)
LONG_AGO = dt.datetime(2020, 1, 1)


def tables(data_dir, *histories):
    """Write input tables with one synthetic account per (creation time, commit times) pair."""
    accounts = [
        {"account_id": i, "login": f"user_{i}", "created_at": ts}
        for i, (ts, _) in enumerate(histories)
    ]
    commits = [
        (account_id, ts)
        for account_id, (_, commit_times) in enumerate(histories)
        for ts in commit_times
    ]
    events = [
        {
            "event_id": event_id,
            "account_id": account_id,
            "event_kind": "commit",
            "occurred_at": ts,
            "recorded_at": ts,
        }
        for event_id, (account_id, ts) in enumerate(commits)
    ]
    return write_tables(
        data_dir, dev_accounts=accounts, dev_activity=events + events[::2]
    )


def weekly_timestamps(weeks_ago):
    return [MIDNIGHT - dt.timedelta(weeks=week, days=3) for week in weeks_ago]


def test_consistency_rewards_regularity_not_volume(spark, tmp_path):
    data_dir = tables(
        tmp_path,
        (LONG_AGO, weekly_timestamps(range(60))),
        (LONG_AGO, weekly_timestamps(range(60)) * 9),
        (LONG_AGO, weekly_timestamps(range(0, 52, 2))),
        (LONG_AGO, weekly_timestamps([5]) * 500),
        (MIDNIGHT - dt.timedelta(weeks=4), weekly_timestamps(range(4))),
        (LONG_AGO, []),
    )
    actual = records(activity.commit_consistency(spark, data_dir, AS_OF), "account_id")
    assert [row["consistency_score"] for row in actual] == pytest.approx(
        [1, 1, 0.5, 1 / 52, 1, 0]
    )


def test_trend_uses_twelve_full_months_before_as_of_date(spark, tmp_path):
    commit_times = [
        dt.datetime(2024 + (2 + m) // 12, (2 + m) % 12 + 1, 1)
        for m in range(12)
        for _ in range(2 * m)
    ]
    data_dir = tables(
        tmp_path,
        (
            LONG_AGO,
            [
                dt.datetime(2024, 2, 29),
                *commit_times,
                dt.datetime(2025, 3, 1),
                MIDNIGHT,
            ],
        ),
    )
    assert activity.trend_slope(spark, data_dir, AS_OF).collect() == [
        (0, list(range(0, 24, 2)), 2.0)
    ]
    (profile,) = records(activity.profiles_from_activity(spark, data_dir, as_of=AS_OF))
    assert (profile["total_commits"], profile["commit_trend_slope"]) == (
        len(commit_times) + 2,
        2.0,
    )
    assert profile["activity_decay_lambda"] == pytest.approx(-math.log(103 / 31) / 6)


def test_rerun_overwrites_only_its_date_partition(spark, tmp_path):
    data_dir = tables(tmp_path / "data", (LONG_AGO, [MIDNIGHT]))
    for as_of in (AS_OF, dt.date(2025, 3, 16), AS_OF):
        activity.profiles_from_activity(spark, data_dir, tmp_path / "out", as_of)
    stored_rows = records(spark.read.parquet(f"{tmp_path}/out/profiles"), "as_of")
    assert [(row["as_of"].day, row["total_commits"]) for row in stored_rows] == [
        (15, 0),
        (16, 1),
    ]
