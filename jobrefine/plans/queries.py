"""Runnable queries: each takes a session and a data folder and returns a DataFrame.

The data folder holds one Parquet file per table (``raw_records``,
``responses`` and the four star tables).  Queries that publish outputs (the
refine and star jobs) write them under the session's shared folder and return
what they wrote, read back.  Every query runs in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine import schemas
from jobrefine.operators import market as MK
from jobrefine.operators import postings as P
from jobrefine.operators import refine as R
from jobrefine.operators import skills as SK
from jobrefine.plans import history_job as HJ
from jobrefine.plans import incremental_job as IJ
from jobrefine.plans import warehouse_job as WJ
from jobrefine.rules import USD_FACTORS, VALID_COUNTRIES, RefineRules
from jobrefine.sources.tables import materialize, read_table, run_dir, use_utc

# Run time of a refine run, in UTC.
AS_OF = dt.datetime(2027, 1, 1, 9, 0, tzinfo=dt.timezone.utc)
STAR = ("fact_job_postings", "dim_company", "dim_location", "dim_date")


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "raw_records")


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.validate_records(R.normalize_records(raw_records(spark, data_dir), AS_OF))


def _trusted(spark: SparkSession, data_dir: str, *long_columns: str) -> DataFrame:
    """The trusted snapshot for a report that uses these long columns and no others."""
    return R.trusted_postings(raw_records(spark, data_dir), as_of=AS_OF, long_columns=long_columns)


def _star(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in STAR]


# Refine chain ---------------------------------------------------------------

def normalize_records(spark, data_dir):
    return R.normalize_records(raw_records(spark, data_dir), AS_OF)


def validate_records(spark, data_dir):
    return _validated(spark, data_dir)


def quarantine_records(spark, data_dir):
    return R.quarantine_records(_validated(spark, data_dir), AS_OF)


def enrich_postings(spark, data_dir):
    return R.enrich_postings(R.valid_rows(_validated(spark, data_dir)))


def latest_per_key(spark, data_dir):
    return R.latest_per_key(enrich_postings(spark, data_dir))


def run_summary(spark, data_dir):
    v = _validated(spark, data_dir)
    return R.run_summary(v, R.latest_per_key(R.enrich_postings(R.valid_rows(v)), long_columns=()))


# Warehouse queries -------------------------------------------------------------


# Reports over the trusted snapshot ----------------------------------------------

def salary_stats_usd(spark, data_dir):
    return P.salary_stats_usd(_trusted(spark, data_dir))


def salary_percentiles(spark, data_dir):
    return P.salary_percentiles(_trusted(spark, data_dir))


def remote_share_by_country(spark, data_dir):
    return P.remote_share_by_country(_trusted(spark, data_dir))


def seniority_mix_by_country(spark, data_dir):
    return P.seniority_mix_by_country(_trusted(spark, data_dir))


def rolling_posting_counts(spark, data_dir):
    return P.rolling_posting_counts(_trusted(spark, data_dir))


def tag_counts(spark, data_dir):
    return P.tag_counts(_trusted(spark, data_dir, "tags"))


def tag_pairs(spark, data_dir):
    return P.tag_pairs(_trusted(spark, data_dir, "tags"))


def salary_histogram(spark, data_dir):
    return P.salary_histogram(_trusted(spark, data_dir))


def company_salary_ranking(spark, data_dir):
    return P.company_salary_ranking(_trusted(spark, data_dir), min_postings=20)


def posting_lag_buckets(spark, data_dir):
    return P.posting_lag_buckets(_trusted(spark, data_dir))


def future_dated_postings(spark, data_dir):
    return P.future_dated_postings(_trusted(spark, data_dir))


def salary_stats_trusted(spark, data_dir):
    return P.salary_stats_trusted(_trusted(spark, data_dir))


def posting_trends_trusted(spark, data_dir):
    return P.posting_trends_trusted(_trusted(spark, data_dir), dt.date(2026, 12, 31), 30)


def top_companies_trusted(spark, data_dir):
    return P.top_companies_trusted(_trusted(spark, data_dir), 20)


def salary_by_tag(spark, data_dir):
    return P.salary_by_tag(_trusted(spark, data_dir, "tags"), min_postings=30)


def title_term_counts(spark, data_dir):
    return P.title_term_counts(_trusted(spark, data_dir))


def remote_salary_premium(spark, data_dir):
    return P.remote_salary_premium(_trusted(spark, data_dir))


def dedup_ratio_by_country(spark, data_dir):
    v = _validated(spark, data_dir)
    return P.dedup_ratio_by_country(v, R.latest_per_key(R.enrich_postings(R.valid_rows(v)), long_columns=()))


def quarantine_reason_daily(spark, data_dir):
    return P.quarantine_reason_daily(_validated(spark, data_dir))


def topic_filter_counts(spark, data_dir):
    return P.topic_filter_counts(normalize_records(spark, data_dir))


def ids_across_countries(spark, data_dir):
    return P.ids_across_countries(R.valid_rows(_validated(spark, data_dir)))


def company_name_variants(spark, data_dir):
    return P.company_name_variants(normalize_records(spark, data_dir))


def approx_distinct_companies(spark, data_dir):
    return P.approx_distinct_companies(_trusted(spark, data_dir))


def approx_salary_quantiles(spark, data_dir):
    return P.approx_salary_quantiles(_trusted(spark, data_dir))


def approx_daily_postings(spark, data_dir):
    return P.approx_daily_postings(_validated(spark, data_dir))


# History ---------------------------------------------------------------------


def posting_versions(spark, data_dir):
    """Load the version history up to the middle of 2026, merge what came since, and return it."""
    store = run_dir(spark, "history")
    validated = _validated(spark, data_dir)
    since = F.col("ingested_at") >= F.lit(dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))
    HJ.merge_history(validated.where(~since), validated.limit(0), store)
    HJ.merge_history(validated.where(since), validated.where(~since), store)
    return HJ.read_history(spark, store)


# Matching --------------------------------------------------------------------


# Ingest from captured responses ---------------------------------------------------

def _responses(spark, data_dir):
    use_utc(spark)
    return read_table(spark, data_dir, "responses")


# Jobs ---------------------------------------------------------------------------


def job_list_pages(spark, data_dir):
    """Publish the job list as pages of 500 jobs, and return all of them."""
    pages = run_dir(spark, "job-list")
    WJ.publish_pages(_star(spark, data_dir), pages)
    return spark.read.parquet(f"{pages}/jobs").select("page", "position", *schemas.STAR_JOIN_COLUMNS)


def skill_tagging(spark, data_dir):
    """The skills that each current posting carries or mentions."""
    return SK.skill_tags(materialize(_trusted(spark, data_dir, "description", "tags").drop("url")))


def posting_fill_time(spark, data_dir):
    return MK.posting_fill_time(_validated(spark, data_dir))


def open_postings_daily(spark, data_dir):
    return MK.open_postings_daily(_validated(spark, data_dir), VALID_COUNTRIES)


def board_tag_drift(spark, data_dir):
    raw = raw_records(spark, data_dir)
    return MK.board_tag_drift(R.validate_records(R.normalize_records(raw, AS_OF, keep=("_source",))))


def salary_estimate_model(spark, data_dir):
    """Estimated US-dollar minimum salary for every trusted posting."""
    from jobrefine.operators import model as ML
    return ML.salary_estimates(_trusted(spark, data_dir))


def quarantine_by_source(spark, data_dir):
    """Rejected rows per landing source and reason."""
    return P.quarantine_by_source(raw_records(spark, data_dir))


def salary_trend_monthly(spark, data_dir):
    """Monthly mean US-dollar minimum salary per country and seniority."""
    return P.salary_trend_monthly(_trusted(spark, data_dir))
