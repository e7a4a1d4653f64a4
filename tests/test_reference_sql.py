"""Each query against its reference SQL in DuckDB, over the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F
from jobrefine.operators import refine as R
from jobrefine.plans import queries as Q
from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_approximate_daily_postings_stay_within_three_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    estimates = {(r[0], r[1]): r[2] for r in Q.approx_daily_postings(spark, data).collect()}
    valid = R.valid_rows(Q.validate_records(spark, data))
    exact = valid.where("ingested_at is not null and id <> ''").groupBy("country", F.to_date("ingested_at")).agg(
        F.count_distinct("id")).collect()
    assert len(exact) == len(estimates)
    assert all(abs(estimates[r[0], r[1]] - r[2]) <= 0.03 * r[2] for r in exact)
