"""Tests comparing the incremental refresh of activity totals with a full recompute of the signals."""

import datetime as dt
import random

import pytest

from tests.support import assert_same_rows, records, write_tables
from tiercraft.operators.activity_totals import SIGNALS
from tiercraft.plans import activity, refresh

DATES = [
    dt.date(2024, 2, 29),
    dt.date(2024, 3, 1),
    dt.date(2024, 7, 15),
    dt.date(2025, 1, 1),
    dt.date(2025, 9, 30),
]
ACCOUNTS = [
    {"account_id": i, "login": f"user_{i}", "created_at": dt.datetime(2020, 1, 1)}
    for i in range(5)
]


def make_random_events():
    """Generate synthetic events with clock skew. A third are redelivered with a ``recorded_at`` months later."""
    rng, events = random.Random(0), []
    for event_id in [*range(-300, 1_500), 2**63 - 1, -(2**63)]:
        recorded_at = dt.datetime(2023, 6, 1) + dt.timedelta(
            hours=12 * rng.randrange(1_700)
        )
        delay_days = rng.choice([0, 0, 1, 90, 400, -3, -200, None])
        events.append(
            {
                "event_id": event_id,
                "account_id": rng.choice([0, 0, 0, 1, 2, 3, 99, None]),
                "recorded_at": recorded_at,
            }
            | {
                "occurred_at": (
                    None
                    if delay_days is None
                    else recorded_at - dt.timedelta(days=delay_days)
                )
            }
            | {"repo_id": rng.choice([None, 2**40, rng.randrange(-130, 130)])}
            | {
                "event_kind": rng.choice(
                    ["commit", "commit", "pr_merged", "issue_closed", "wiki_edit"]
                )
            }
            | {"commit_message": rng.choice([None, "", "é" * rng.randrange(50)])}
        )
    return events + [
        event | {"recorded_at": event["recorded_at"] + dt.timedelta(days=250)}
        for event in events[::3]
    ]


def commit(event_id, occurred, recorded):
    times = {
        "occurred_at": dt.datetime.fromisoformat(occurred),
        "recorded_at": dt.datetime.fromisoformat(recorded),
    }
    return {
        "event_id": event_id,
        "account_id": 0,
        "repo_id": event_id,
        "event_kind": "commit",
        **times,
    }


def test_incremental_refresh_matches_full_recompute(spark, tmp_path):
    events, previous_date = make_random_events(), dt.date.min
    for date in DATES:
        events_to_date = [
            event for event in events if event["recorded_at"].date() < date
        ]
        delta = [
            event
            for event in events_to_date
            if event["recorded_at"].date() >= previous_date
        ]
        delta_dir, previous_date = (
            write_tables(
                tmp_path / f"new_{date}", dev_accounts=ACCOUNTS, dev_activity=delta
            ),
            date,
        )
        actual_df = refresh.refresh_activity(spark, delta_dir, tmp_path / "out", date)
        if date in DATES[1::3]:
            full_dir = write_tables(
                tmp_path / f"all_{date}",
                dev_accounts=ACCOUNTS,
                dev_activity=events_to_date,
            )
            expected_df = activity.activity_rollup(spark, full_dir, date)
            for job in (activity.trend_slope, activity.decay_lambda):
                expected_df = expected_df.join(job(spark, full_dir, date), "account_id")
            assert_same_rows(
                records(actual_df["account_id", *SIGNALS]),
                records(expected_df["account_id", *SIGNALS]),
            )

    n_received = (
        spark.read.parquet(f"{tmp_path}/out/signals")
        .groupBy()
        .sum("n_received")
        .first()[0]
    )
    assert n_received == len(
        {
            event["event_id"]
            for event in events_to_date
            if event["account_id"] in range(5)
        }
    )
    past_days_df = spark.read.parquet(f"{tmp_path}/out/totals/{date}/days").where(
        f"account_id = 0 AND day < '{date}'"
    )
    assert past_days_df.count() <= 90 + 12


def test_refresh_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    on_time = commit(1, "2024-02-01", "2024-02-01")
    late = commit(2, "2024-02-28T23:59", "2024-02-29")
    early = commit(3, "2024-07-14", "2024-02-02")
    data_dir = write_tables(
        tmp_path / "data",
        dev_accounts=ACCOUNTS[:1],
        dev_activity=[on_time, late, late, early],
    )

    def run_refresh(date):
        result_df = refresh.refresh_activity(spark, data_dir, tmp_path / "out", date)
        return result_df[
            "n_received", "n_late", "total_commits", "commits_last_90d", "repos_touched"
        ].first()

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "out").rglob("*")
            if path.is_file()
        }

    assert run_refresh(DATES[0]) == (2, 0, 1, 1, 1)
    mtimes_before = get_file_mtimes()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "deliveries", lambda *_: 1 / 0)
        run_refresh(DATES[2])
    assert run_refresh(DATES[2]) == (1, 1, 3, 1, 3)
    mtimes_after = get_file_mtimes()
    assert run_refresh(DATES[0]) == (2, 0, 1, 1, 1) and run_refresh(DATES[2]) == (
        1,
        1,
        3,
        1,
        3,
    )
    assert (
        get_file_mtimes() == mtimes_after
        and mtimes_before.items() < mtimes_after.items()
    )
    assert run_refresh(DATES[3]) == (0, 0, 3, 0, 3)
    with pytest.raises(ValueError, match="already reached 2025-01-01"):
        run_refresh(DATES[1])
