"""Versions, change detection and limits on small made-up rows."""

import datetime as dt

import pytest

from panelspark.operators import snapshots as S
from panelspark.session import run_id


def test_run_names_sort_in_the_order_they_are_made():
    names = [run_id() for _ in range(2000)]
    assert names == sorted(names) and len(set(names)) == 2000


def test_value_moved_to_a_neighbouring_empty_column_is_a_change(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, 5, None, "s.csv", day), (1, None, 5, "s.csv", day + dt.timedelta(1)), (2, 5, None, "s.csv", day), (2, 5, None, "s.csv", day + dt.timedelta(1))]
    df = spark.createDataFrame(rows, "player_id long, a int, b int, source_file string, pulled_at timestamp")
    assert {r.player_id: r.changed for r in S.restatements(df, "s").collect()} == {1: True, 2: False}


@pytest.mark.parametrize("name, season", [("s.csv", 2023), ("s (3).csv", 2020), ("s.csv\n", None), ("s (11).csv", None)])
def test_file_name_must_match_to_its_end(spark, name, season):
    df = spark.createDataFrame([(name,)], "source_file string")
    assert S.with_season(df, "s").first().season == season
