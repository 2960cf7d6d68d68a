"""Incremental refresh of activity signals from stored totals and newly recorded events."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.operators.activity import ACCOUNT, AS_OF_DATE, start_of_day, month_starts
from tiercraft.operators.activity_totals import (
    SIGNALS,
    ActivityTotals,
    deliveries,
    build_id_bitmap,
    filter_unseen_events,
)
from tiercraft.plans.activity import DEFAULT_AS_OF
from tiercraft.session import run_concurrently
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.tables import read_table
from tiercraft.storage import Scratch, glob_paths, write_text

DEFAULT_FIRST_REFRESH = dt.date(2025, 10, 1)


def refresh_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally refresh the activity totals in ``out_dir`` and return each account's signals at ``as_of``.

    Reads only events recorded since the last refresh and deduplicates them against earlier refreshes. ``n_received``
    counts an account's new events, and ``n_late`` the late-arriving ones that occurred before the last refresh. Writes
    ``signals/as_of_date=<date>`` and ``totals/<date>``, followed by a ``finished`` marker. Earlier dates are immutable,
    so a failed refresh is safe to retry. A completed date returns its stored result; any other date before the latest
    completed one raises ``ValueError``.
    """
    out = OutputFolder.open(spark, out_dir, "refresh_activity")
    completed_dates = [
        dt.date.fromisoformat(path.rsplit("/", 1)[1])
        for path in glob_paths(spark, out.path("finished/*"))
    ]
    if as_of not in completed_dates:
        if completed_dates and as_of < completed_dates[-1]:
            raise ValueError(
                f"The totals in {out.root} have already reached {completed_dates[-1]}"
            )
        accounts, events = (
            read_table(spark, data_dir, name)
            for name in ("dev_accounts", "dev_activity")
        )
        _run_incremental_refresh(out, accounts, events, completed_dates, as_of)
        write_text(spark, out.path(f"finished/{as_of}"), "")
    signals = spark.read.parquet(out.path(f"signals/{AS_OF_DATE}={as_of}"))
    return signals.select(
        ACCOUNT, F.lit(as_of).alias(AS_OF_DATE), "n_received", "n_late", *SIGNALS
    )


def refresh_activity_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: dt.date = DEFAULT_FIRST_REFRESH,
    last_date: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run ``refresh_activity`` for the first day of each month between two dates and union the resulting signals."""
    dates = month_starts(first_date, last_date)
    if not dates:
        raise ValueError(f"No month begins between {first_date} and {last_date}")
    out = OutputFolder.open(spark, out_dir, "refresh_activity_rollup")
    return reduce(
        DataFrame.union,
        [refresh_activity(spark, data_dir, out.root, date) for date in dates],
    )


def _run_incremental_refresh(
    out: OutputFolder,
    accounts: DataFrame,
    events: DataFrame,
    completed_dates: list[dt.date],
    as_of: dt.date,
) -> None:
    def read_state(name: str, *dates: dt.date) -> DataFrame:
        return out.spark.read.parquet(
            *(out.path(f"totals/{date}/{name}") for date in dates)
        )

    prev_date = max(completed_dates, default=None)
    seen_ids = None
    events = events.where(F.col("recorded_at") < start_of_day(as_of))
    if prev_date:
        events = events.where(F.col("recorded_at") >= start_of_day(prev_date))
        seen_ids = read_state("event_ids", *completed_dates)
    with Scratch() as scratch:
        new_events = scratch.store(filter_unseen_events(events, seen_ids))
        totals = ActivityTotals.of(new_events)
        if prev_date:
            totals = totals.merge(
                ActivityTotals(
                    read_state("days", prev_date), read_state("repos", prev_date)
                )
            )
        tables = vars(totals.compact(as_of)) | {
            "event_ids": build_id_bitmap(new_events)
        }
        writers = {
            name: partial(out.table, f"totals/{as_of}/{name}", df)
            for name, df in tables.items()
        }
        written = run_concurrently(out.spark, writers)
        signals = ActivityTotals(written["days"], written["repos"]).signals(
            accounts, as_of
        )
        out.table(
            f"signals/{AS_OF_DATE}={as_of}",
            signals.join(deliveries(new_events, prev_date), ACCOUNT, "left").fillna(0),
        )
