"""Partial aggregates of the event feed that can be persisted and merged, so a refresh reads only new events.

Distinct counts use bitmaps: an id's high bits select a 64-bit ``word`` and its low bits a position in it. Words are
OR-ed before the shuffle and stored as separate rows, so a skewed account such as a bot never has to fit in one task.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.operators.activity import (
    ACCOUNT,
    RECENT_DAYS,
    TREND_MONTHS,
    WORK_EVENT_KINDS,
    join_signals_to_accounts,
    start_of_day,
    with_trend,
)

SIGNALS = (
    "total_commits",
    "commits_last_90d",
    "pull_requests_merged",
    "issues_closed",
    "active_days_last_90",
    "repos_touched",
    "commit_message_avg_len",
    "commit_trend_slope",
    "activity_decay_lambda",
)
_SUM_COLUMNS = (*WORK_EVENT_KINDS, "n_messages", "message_length")


def build_id_bitmap(events: DataFrame) -> DataFrame:
    """Build a bitmap of event ids, with columns ``word`` and ``bits``."""
    return _merge_bitmaps(events.select(*_to_bitmap_entry("event_id")))


def filter_unseen_events(
    events: DataFrame, seen_ids: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated events that have an account and are not in ``seen_ids`` (see ``build_id_bitmap``).

    Messages are reduced to ``message_length`` and events are partially deduplicated before the shuffle.
    """
    columns = "event_id", ACCOUNT, "repo_id", "event_kind", "occurred_at"
    length = F.length("commit_message").alias("message_length")
    deduplicated = (
        events.where(F.isnotnull(ACCOUNT))
        .select(*columns, length)
        .dropDuplicates(["event_id"])
    )
    if seen_ids is None:
        return deduplicated
    word, bit = _to_bitmap_entry("event_id")
    # Ids tend to increase over time, so this filter lets the scan skip most of the historical bitmap.
    seen_ids = seen_ids.where(F.col("word") >= events.agg(F.min(word)).first()[0])
    return deduplicated.join(
        seen_ids,
        (word == seen_ids.word) & (seen_ids.bits.bitwiseAND(bit) != 0),
        "left_anti",
    )


def deliveries(events: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Count received and late-arriving events per account. An event is late if it occurred before ``cutoff``."""
    is_late = F.col("occurred_at") < start_of_day(cutoff) if cutoff else F.lit(False)
    return events.groupBy(ACCOUNT).agg(
        F.count("*").alias("n_received"), F.count_if(is_late).alias("n_late")
    )


@dataclass(frozen=True)
class ActivityTotals:
    """Partial aggregates by account and ``day``: event totals in ``days`` and repository id bitmaps in ``repos``."""

    days: DataFrame
    repos: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> "ActivityTotals":
        """Build totals from ``filter_unseen_events`` output, one row per event. Drop events without a timestamp."""
        dated = events.withColumn("day", F.to_date("occurred_at")).where(
            F.isnotnull("day")
        )
        kind_flags = {
            name: F.col("event_kind").eqNullSafe(kind)
            for name, kind in WORK_EVENT_KINDS.items()
        }
        length = F.when(kind_flags["total_commits"], F.col("message_length"))
        measures = kind_flags | {
            "n_messages": F.isnotnull(length),
            "message_length": F.zeroifnull(length),
        }
        days = dated.select(
            ACCOUNT,
            "day",
            *(measures[name].cast("bigint").alias(name) for name in _SUM_COLUMNS),
        )
        return cls(
            days,
            dated.where(F.isnotnull("repo_id")).select(
                ACCOUNT, "day", *_to_bitmap_entry("repo_id")
            ),
        )

    def merge(self, other: "ActivityTotals") -> "ActivityTotals":
        """Union the totals of two disjoint sets of events."""
        return ActivityTotals(
            self.days.unionByName(other.days), self.repos.unionByName(other.repos)
        )

    def compact(self, as_of: dt.date) -> "ActivityTotals":
        """Compact the totals to the fewest rows that preserve the signals for ``as_of`` and any later date.

        Recent and future days keep daily granularity. Older days roll up by month, and months before the trend window
        into one row. An account therefore has at most about a hundred historical rows, however long its history.
        """
        day = F.col("day")
        trend_start = _month_start(as_of, TREND_MONTHS)
        period = F.when(F.datediff(F.lit(as_of), day) <= RECENT_DAYS, day)
        period = period.otherwise(
            F.greatest(F.trunc(day, "month"), F.date_sub(trend_start, 1))
        )
        days = self.days.groupBy(ACCOUNT, period.alias("day")).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        repos = self.repos.withColumn(
            "day", F.greatest(day, F.date_sub(F.lit(as_of), 1))
        )
        return ActivityTotals(days, _merge_bitmaps(repos, ACCOUNT, "day"))

    def signals(self, accounts: DataFrame, as_of: dt.date) -> DataFrame:
        """Compute each account's ``SIGNALS`` from events before ``as_of``. Totals must be compacted for that date."""
        is_past = F.col("day") < as_of
        commits = F.col("total_commits")
        is_recent = F.datediff(F.lit(as_of), "day") <= RECENT_DAYS
        month = F.trunc("day", "month")
        monthly = (
            F.when(month == _month_start(as_of, lag), commits)
            for lag in range(TREND_MONTHS, 0, -1)
        )
        days, repos = (
            df.where(is_past).groupBy(ACCOUNT) for df in (self.days, self.repos)
        )
        totals = days.agg(
            *(F.sum(name).alias(name) for name in WORK_EVENT_KINDS),
            F.sum(F.when(is_recent, commits)).alias("commits_last_90d"),
            F.count_if(is_recent).alias("active_days_last_90"),
            F.try_divide(F.sum("message_length"), F.sum("n_messages")).alias(
                "commit_message_avg_len"
            ),
            F.array(*(F.zeroifnull(F.sum(count)) for count in monthly)).alias(
                "monthly_commits"
            ),
        )
        repo_counts = repos.agg(F.sum(F.bit_count("bits")).alias("repos_touched"))
        return with_trend(
            join_signals_to_accounts(
                accounts, totals.join(repo_counts, ACCOUNT, "left")
            )
        ).select(ACCOUNT, *SIGNALS)


def _month_start(as_of: dt.date, months_back: int) -> Column:
    return F.add_months(F.lit(as_of.replace(day=1)), -months_back)


def _to_bitmap_entry(id_col: str) -> tuple[Column, Column]:
    return F.shiftright(id_col, 6).alias("word"), F.expr(
        f"shiftleft(1L, int({id_col} & 63))"
    ).alias("bits")


def _merge_bitmaps(bitmaps: DataFrame, *keys: str) -> DataFrame:
    return bitmaps.groupBy(*keys, "word").agg(F.bit_or("bits").alias("bits"))
