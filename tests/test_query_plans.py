"""Tests for physical plan properties that affect query scalability."""

import contextlib
import io
import re

import pytest

from tiercraft.cli import find_jobs
from tiercraft.operators.cleaning import deduplicate_profiles
from tiercraft.sources.tables import read_profiles

JOBS = find_jobs()


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["rule_score", "stratified_split", "profile_zscores"])
def test_row_wise_queries_do_not_shuffle(spark, small_dir, name):
    assert not re.search(r"\bExchange", get_query_plan(JOBS[name](spark, small_dir)))


def test_trend_slope_pushes_down_filters_and_prunes_columns(spark, small_dir):
    plan = get_query_plan(JOBS["trend_slope"](spark, small_dir))
    assert (
        "EqualTo(event_kind,commit)" in plan
        and "GreaterThanOrEqual(occurred_at" in plan
    )
    assert "commit_message" not in plan


def test_deduplication_applies_partial_window_limit_before_shuffle(spark, small_dir):
    plan = get_query_plan(deduplicate_profiles(read_profiles(spark, small_dir)))
    assert re.search(r"row_number\(\), 1, Partial", plan)
