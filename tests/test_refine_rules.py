import contextlib
import datetime as dt
import io

import pytest
from jobrefine.operators import refine as R
from tests.rows import raw


def norm(spark, *rows):
    return R.normalize_records(raw(spark, *rows)).collect()


def test_salary_text(spark):
    got = [r["salary_min"] for r in norm(
        spark, {"salary_min": "n/a"}, {"salary_min": " 70000 "}, {"salary_min": "1e5"},
        {"salary_min": "USD 90k"}, {"salary_min": ""}, {"salary_min": "85000.25"}, {"salary_min": "-5"})]
    assert got == [None, 70000.0, 100000.0, None, None, 85000.25, -5.0]


def test_absent_salary_column_is_null(spark):
    df = raw(spark, {}).drop("salary_min")
    assert R.normalize_records(df).first()["salary_min"] is None


def test_posting_dates(spark):
    texts = ["2024-03-01", "2024-03-01T23:30:00-03:00", "1709251200", "", "2024-02-30",
             "17012345678901234", "01/03/2025", "N/A", None]
    got = [r["posted_date"] for r in norm(spark, *[{"posted_date": t} for t in texts])]
    d = dt.date(2024, 3, 1)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_absent_date_column_is_run_date(spark):
    df = raw(spark, {}).drop("posted_date")
    as_of = dt.datetime(2027, 1, 1, 9, tzinfo=dt.timezone.utc)
    assert R.normalize_records(df, as_of).first()["posted_date"] == dt.date(2027, 1, 1)


def test_title_falls_back_to_position(spark):
    got = [r["title"] for r in norm(spark, {"title": None, "position": "Analyst"},
                                    {"title": "", "position": "Analyst"},
                                    {"title": "Engineer", "position": "Analyst"})]
    assert got == ["Analyst", "Analyst", "Engineer"]


def test_country_is_lower_cased_not_trimmed(spark):
    got = [r["country"] for r in norm(spark, {"_country": "US"}, {"_country": " gb"}, {"_country": None})]
    assert got == ["us", " gb", None]


def reasons(spark, *rows):
    return [r["quarantine_reason"] for r in R.validate_records(R.normalize_records(raw(spark, *rows))).collect()]


def test_title_rule(spark):
    assert reasons(spark, {"title": None}, {"title": " QA "}, {"title": "SRE"}, {"title": "\t\t\t"}) == [
        "missing_title", "missing_title", None, None]


def test_salary_rule(spark):
    got = reasons(spark, {"salary_min": "0"}, {"salary_min": None}, {"salary_min": "-1"},
                  {"salary_min": "90000", "salary_max": "80000"}, {"salary_max": "-5"})
    assert got == [None, None, "negative_salary", None, "negative_salary"]


def test_reason_order_and_null_country(spark):
    got = reasons(spark, {"title": "x", "_country": "de"}, {"_country": None},
                  {"_country": None, "salary_min": "-1"}, {"_country": "de", "salary_min": "-1"})
    assert got == ["missing_title", "invalid_country", "invalid_country", "invalid_country"]


def enriched(spark, *rows):
    v = R.validate_records(R.normalize_records(raw(spark, *rows)))
    return R.enrich_postings(R.valid_rows(v)).collect()


def test_seniority_precedence(spark):
    titles = ["Senior Associate", "Lead Middleware Developer", "SRE", "Engenheiro Sênior",
              "International Sales", "Mid-Level Analyst", "Office Manager"]
    got = [r["seniority"] for r in enriched(spark, *[{"title": t} for t in titles])]
    assert got == ["junior", "mid", "senior", "mid", "junior", "mid", "mid"]


def test_remote_flag(spark):
    got = [r["is_remote"] for r in enriched(
        spark, {"location": "ANYWHERE in Europe"}, {"location": None},
        {"_country": "remote", "location": None}, {"location": "Lake Orrin"})]
    assert got == [True, False, True, False]


def test_usd_factor(spark):
    got = [(r["salary_min_usd"], r["salary_max_usd"]) for r in enriched(
        spark, {"_country": "br", "salary_min": "1000"}, {"_country": "gb", "salary_max": "100"})]
    assert got[0][0] == pytest.approx(200.0) and got[0][1] is None
    assert got[1][0] is None and got[1][1] == pytest.approx(127.0)


def trusted(spark, *rows):
    return R.trusted_postings(raw(spark, *rows))


def test_latest_per_key(spark):
    rows = [
        {"id": "1", "_country": "us", "_ingested_at": "2025-03-01T08:00:00+00:00", "title": "Old Title"},
        {"id": "1", "_country": "gb", "_ingested_at": "2025-03-01T08:00:00+00:00"},
        {"id": "2", "_country": "us", "_ingested_at": "2025-03-01T08:00:00+00:00", "title": "Valid One"},
        {"id": "2", "_country": "us", "_ingested_at": "2025-03-05T08:00:00+00:00", "title": "x"},
        {"id": None, "_country": "us", "_ingested_at": "2025-03-01T08:00:00+00:00"},
        {"id": None, "_country": "us", "_ingested_at": "2025-03-02T08:00:00+00:00", "title": "Newest Null"},
        {"id": "3", "_country": "us", "_ingested_at": None, "title": "No Time"},
        {"id": "3", "_country": "us", "_ingested_at": "2025-01-01T08:00:00+00:00", "title": "Has Time"},
    ]
    got = {(r["id"], r["country"]): r["title"] for r in trusted(spark, *rows).collect()}
    assert got == {("1", "us"): "Old Title", ("1", "gb"): "Data Engineer", ("2", "us"): "Valid One",
                   (None, "us"): "Newest Null", ("3", "us"): "Has Time"}


def test_latest_per_key_laws(spark):
    rows = [{"id": str(i % 7), "_country": ["us", "gb"][i % 2], "title": f"Data role {i % 3}",
             "_ingested_at": f"2025-03-0{1 + i % 5}T08:00:00+00:00"} for i in range(60)]
    once = trusted(spark, *rows)
    twice = R.latest_per_key(once)
    shuffled = R.trusted_postings(raw(spark, *reversed(rows)).repartition(5))
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, twice.collect()), key=str)
    assert a == sorted(map(tuple, shuffled.collect()), key=str)


def test_valid_plus_rejected_is_input(spark):
    rows = [{"title": t, "_country": c, "salary_min": s}
            for t in (None, "ab", "Data Engineer") for c in (None, "us", "de") for s in (None, "-1", "5")]
    v = R.validate_records(R.normalize_records(raw(spark, *rows)))
    n_valid = R.valid_rows(v).count()
    n_rej = R.quarantine_records(v, dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)).count()
    assert n_valid + n_rej == len(rows)


def test_run_summary_counts(spark):
    rows = [{"title": None}, {"_country": "de"}, {"salary_min": "-1"}, {"id": "a"}, {"id": "a"}]
    v = R.validate_records(R.normalize_records(raw(spark, *rows)))
    s = R.run_summary(v, R.latest_per_key(R.enrich_postings(R.valid_rows(v)))).first().asDict()
    assert s == {"raw_rows": 5, "valid_rows": 2, "quarantined_rows": 3, "missing_title": 1,
                 "invalid_country": 1, "negative_salary": 1, "trusted_rows": 1}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_plan_has_one_shuffle_for_latest_per_key(spark):
    plan = plan_text(trusted(spark, {"id": "a"}))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_report_shuffles_no_long_columns(spark):
    from jobrefine.operators import postings as P
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        P.remote_share_by_country(trusted(spark, {"id": "a"})).explain("formatted")
    moved = [part for part in buf.getvalue().split("\n\n") if ") Exchange" in part and "Input [" in part]
    assert moved
    for part in moved:
        assert not any(f"{c}#" in part for c in ("description", "url", "tags")), part


def test_quarantine_by_source_laws(spark):
    from jobrefine.operators import postings as P
    rows = [{"_source": s, "title": t, "_country": c}
            for s in ("search_api", "board_api") for t in (None, "Data Engineer") for c in ("us", "de")]
    df = raw(spark, *rows)
    got = P.quarantine_by_source(df).collect()
    v = R.validate_records(R.normalize_records(df))
    assert sum(r["rows"] for r in got) == v.where("quarantine_reason IS NOT NULL").count()
    for source in ("search_api", "board_api"):
        assert sum(r["share"] for r in got if r["source"] == source) <= 1.0
