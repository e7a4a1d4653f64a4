"""Fill times, open postings, tag drift and skill tags on small made-up histories."""

import datetime as dt

import pandas as pd
import pytest

from jobrefine.operators import market as MK
from jobrefine.operators import refine as R
from jobrefine.operators import skills as SK
from tests.rows import raw


def validated(spark, *rows, keep=()):
    return R.validate_records(R.normalize_records(raw(spark, *rows), keep=keep))


def seen(id, *days, **more):
    return [{"id": id, "_ingested_at": f"2025-03-{d:02d}T08:00:00+00:00", **more} for d in days]


def history():
    # Days 2, 5 and 9 are run dates, the last one by a rejected row only.
    return [*seen("a", 2, 5), *seen("b", 2), *seen("b", 2), *seen("c", 5, title="Junior Analyst"), *seen("x", 9, title=None),
            *seen(None, 2), *seen("", 5), *seen("d", 1, _country="gb"), {"id": "e", "_ingested_at": None}]


def test_fill_time_ends_on_the_next_run_date(spark):
    got = {tuple(r) for r in MK.posting_fill_time(validated(spark, *history())).collect()}
    assert got == {("us", "mid", 2, 0, 5.0, 3), ("us", "junior", 1, 0, 4.0, 4), ("gb", "mid", 0, 1, None, None)}


def test_open_postings_add_up(spark):
    got = MK.open_postings_daily(validated(spark, *history()), ("us", "gb", "at"))
    day = dt.date(2025, 3, 1).replace
    assert {tuple(r) for r in got.collect()} == {
        ("us", day(day=2), 2, 2, 0), ("us", day(day=5), 2, 1, 1), ("us", day(day=9), 0, 0, 2), ("gb", day(day=1), 1, 1, 0)}


def test_tag_drift_compares_neighbouring_months(spark):
    def board(id, month, tags, **more):
        return {"id": id, "tags": tags, "_source": "board_api", "_ingested_at": f"2025-{month:02d}-03T00:00:00+00:00", **more}

    rows = [board("1", 1, ["SQL", None]), board("1", 1, [" sql"]), board("2", 1, None), board("1", 2, ["go"]),
            board("2", 2, ["sql"]), board("3", 2, []), board("4", 2, ["sql", "go"], _source="board_html"),
            board("5", 4, ["sql"]), board("6", 2, ["sql"], _source="search_api"), board(None, 2, ["sql"])]
    got = MK.board_tag_drift(validated(spark, *rows, keep=("_source",))).collect()
    month = dt.date(2025, 2, 1)
    assert {tuple(r) for r in got} == {(month, "sql", 2, 1, 0.5, 0.5, 0.0), (month, "go", 2, 0, 0.5, 0.0, 0.5)}


@pytest.mark.parametrize("part", [500_000, 1])
def test_skills_are_carried_or_mentioned(spark, part):
    rows = [
        {"id": "1", "tags": ["SQL", "C++"], "title": "MySQL admin", "description": "C++/Go, machine\n learning"},
        {"id": "2", "tags": ["go", "Machine  Learning"], "title": "SQL and sql2", "description": None},
        {"id": None, "tags": None, "title": "Baker", "description": "sql"},
        {"id": "3", "tags": None, "title": "Baker: go", "description": "+" * 9},
    ]
    got = {tuple(r) for r in SK.skill_tags(R.trusted_postings(raw(spark, *rows)), part).collect()}
    assert got == {
        ("1", "us", "sql", True, False), ("1", "us", "c++", True, True), ("1", "us", "go", False, True),
        ("1", "us", "machine  learning", False, True), ("2", "us", "go", True, False), ("2", "us", "sql", False, True),
        ("2", "us", "machine  learning", True, False), (None, "us", "sql", False, True), ("3", "us", "go", False, True)}


def test_terms_are_found_whatever_stands_around_them():
    texts = pd.Series(["é sql", "ésql", "sql²", "sql1", "nosql sql", ""])
    [found] = SK.find_terms(iter([texts]), {"sql": ["sql"], "é": ["é"]})
    assert found.to_list() == [["é", "sql"], [], ["sql"], [], ["sql"], []]


def test_no_postings(spark):
    v = validated(spark, keep=("_source",))
    for report in (MK.posting_fill_time(v), MK.open_postings_daily(v, ("us",)), MK.board_tag_drift(v),
                   SK.skill_tags(R.trusted_postings(raw(spark)))):
        assert report.collect() == []
