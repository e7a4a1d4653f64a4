"""Reports over the trusted snapshot (one row per posting, latest valid version).

All are grouped aggregations with map-side combining; none moves a group's
rows to one task except where noted, and groups are at most countries times
seniorities, days, tags or companies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobrefine.functions.parse import utc_date
from jobrefine.functions.text import clean_tags, contains_any, strip_ws, word_set
from jobrefine.operators.ordered import global_rank
from jobrefine.operators.refine import REFINE_CTES_SQL, with_refine
from jobrefine.operators.warehouse import _check_range, ranked, round_half_up
from jobrefine.rules import MAX_TOP_N, MAX_TREND_DAYS, TOPIC_KEYWORDS


def salary_stats_local(trusted: DataFrame) -> DataFrame:
    """Average local salaries (2 places) and counts per country and seniority."""
    return (trusted.where(F.col("salary_min").isNotNull())
            .groupBy("country", "seniority")
            .agg(round_half_up(F.avg("salary_min")).alias("avg_min"),
                 round_half_up(F.avg("salary_max")).alias("avg_max"),
                 F.count(F.lit(1)).alias("job_count")))


def salary_stats_usd(trusted: DataFrame) -> DataFrame:
    """Average US-dollar salaries (2 places) and counts per country and seniority."""
    return (trusted.where(F.col("salary_min_usd").isNotNull())
            .groupBy("country", "seniority")
            .agg(round_half_up(F.avg("salary_min_usd")).alias("avg_min_usd"),
                 round_half_up(F.avg("salary_max_usd")).alias("avg_max_usd"),
                 F.count(F.lit(1)).alias("job_count")))


def nearest_rank_percentiles(df: DataFrame, groups: list[str], value: str,
                             percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group, with the group size ``n``.

    ``pK`` is the smallest value v such that at least K percent of the group is
    at or below v, i.e. the value at rank ceil(K * n / 100).  Values are first
    counted per distinct value (a combined aggregation), so a group with many
    rows but few distinct salaries stays small; cumulative counts then run over
    the distinct values of each group.
    """
    freq = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(*groups)
    cum = freq.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(wall))
    aggs = [F.first("_n").alias("n")]
    for name, k in percents.items():
        rank = F.floor((F.col("_n") * F.lit(k) + F.lit(99)) / F.lit(100))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return cum.groupBy(*groups).agg(*aggs).withColumn("n", F.col("n").cast("bigint"))


def salary_percentiles(trusted: DataFrame) -> DataFrame:
    out = nearest_rank_percentiles(trusted, ["country", "seniority"], "salary_min_usd",
                                   {"p50": 50, "p90": 90})
    return out.select("country", "seniority", "n", "p50", "p90")


def remote_share_by_country(trusted: DataFrame) -> DataFrame:
    return (trusted.groupBy("country")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.count_if(F.col("is_remote")).alias("remote_postings"))
            .withColumn("remote_share", F.col("remote_postings") / F.col("postings")))


def seniority_mix_by_country(trusted: DataFrame) -> DataFrame:
    counts = trusted.groupBy("country", "seniority").agg(F.count(F.lit(1)).alias("postings"))
    # The window runs over the aggregated rows: a few per country.
    total = F.sum("postings").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("postings") / total)


def rolling_posting_counts(trusted: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily postings per country over a dense calendar, with a trailing total."""
    dated = trusted.where(F.col("posted_date").isNotNull())
    daily = dated.groupBy("country", "posted_date").agg(F.count(F.lit(1)).alias("postings"))
    bounds = daily.groupBy("country").agg(F.min("posted_date").alias("lo"),
                                          F.max("posted_date").alias("hi"))
    spine = bounds.select("country", F.explode(F.sequence("lo", "hi")).alias("posted_date"))
    dense = spine.join(daily, ["country", "posted_date"], "left").withColumn(
        "postings", F.coalesce("postings", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("country").orderBy("posted_date").rowsBetween(-(window_days - 1), 0)
    return dense.withColumn("postings_7d", F.sum("postings").over(w).cast("bigint"))


def tag_counts(trusted: DataFrame) -> DataFrame:
    """Postings per cleaned tag (lower-cased, stripped, once per posting)."""
    tags = trusted.select(F.explode(clean_tags(F.col("tags"))).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("postings"))


def tag_pairs(trusted: DataFrame) -> DataFrame:
    """Postings per unordered pair of different tags on the same posting."""
    tags = trusted.select(F.array_sort(clean_tags(F.col("tags"))).alias("t"))
    pairs = tags.select(F.explode(F.expr(
        "flatten(transform(t, (a, i) -> transform(slice(t, i + 2, greatest(size(t) - i - 1, 0)),"
        " b -> named_struct('tag_a', a, 'tag_b', b))))")).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")) \
        .agg(F.count(F.lit(1)).alias("postings"))


def salary_histogram(trusted: DataFrame, band: int = 10_000) -> DataFrame:
    v = trusted.where(F.col("salary_min_usd").isNotNull())
    start = (F.floor(F.col("salary_min_usd") / F.lit(band)) * F.lit(band)).cast("bigint")
    return v.groupBy("country", start.alias("band_start")).agg(F.count(F.lit(1)).alias("postings"))


def company_salary_ranking(trusted: DataFrame, min_postings: int = 20) -> DataFrame:
    """Companies with enough salaried postings, ranked by mean US-dollar minimum salary."""
    v = trusted.where(F.col("salary_min_usd").isNotNull() & F.col("company").isNotNull()
                      & (strip_ws(F.col("company")) != F.lit("")))
    per = v.groupBy("company").agg(F.count(F.lit(1)).alias("postings"),
                                   F.avg("salary_min_usd").alias("avg_min_usd"))
    kept = per.where(F.col("postings") >= min_postings)
    return global_rank(kept, [F.col("avg_min_usd").desc(), F.col("company").asc()], "rank")


def posting_lag_buckets(trusted: DataFrame) -> DataFrame:
    v = trusted.where(F.col("posted_date").isNotNull())
    lag = F.datediff(utc_date(F.col("ingested_at")), F.col("posted_date"))
    bucket = (F.when(F.col("ingested_at").isNull(), F.lit("unknown"))
              .when(lag < 0, F.lit("future"))
              .when(lag <= 7, F.lit("0-7"))
              .when(lag <= 30, F.lit("8-30"))
              .when(lag <= 90, F.lit("31-90"))
              .otherwise(F.lit("91+")))
    return v.groupBy("country", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("postings"))


def future_dated_postings(trusted: DataFrame) -> DataFrame:
    day = utc_date(F.col("ingested_at"))
    return trusted.where(F.col("posted_date") > day).select(
        "id", "country", "posted_date", "ingested_at",
        F.datediff(F.col("posted_date"), day).alias("days_ahead"))


def salary_stats_trusted(trusted: DataFrame) -> DataFrame:
    return salary_stats_local(trusted)


def posting_trends_trusted(trusted: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    _check_range("days", days, MAX_TREND_DAYS)
    start = as_of - dt.timedelta(days=days)
    return (trusted.where(F.col("posted_date") >= F.lit(start))
            .groupBy("posted_date").agg(F.count(F.lit(1)).alias("job_count")))


def top_companies_trusted(trusted: DataFrame, top_n: int = 20) -> DataFrame:
    _check_range("top_n", top_n, MAX_TOP_N)
    counts = trusted.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("job_count"))
    return ranked(counts, "company", "job_count", top_n).select(
        "position", "company", "job_count").orderBy("position")


def salary_by_tag(trusted: DataFrame, min_postings: int = 30) -> DataFrame:
    v = trusted.where(F.col("salary_min_usd").isNotNull())
    tags = v.select(F.explode(clean_tags(F.col("tags"))).alias("tag"), "salary_min_usd")
    per = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("postings"),
                                  F.avg("salary_min_usd").alias("avg_min_usd"))
    return per.where(F.col("postings") >= min_postings)


def title_term_counts(trusted: DataFrame) -> DataFrame:
    terms = trusted.select("country", F.explode(word_set(F.col("title"))).alias("term"))
    return terms.groupBy("country", "term").agg(F.count(F.lit(1)).alias("postings"))


def remote_salary_premium(trusted: DataFrame) -> DataFrame:
    v = trusted.where(F.col("salary_min_usd").isNotNull())
    remote = F.col("is_remote")
    per = v.groupBy("seniority").agg(
        F.count_if(remote).alias("remote_n"),
        F.avg(F.when(remote, F.col("salary_min_usd"))).alias("remote_avg"),
        F.count_if(~remote).alias("onsite_n"),
        F.avg(F.when(~remote, F.col("salary_min_usd"))).alias("onsite_avg"),
    )
    ratio = F.when(F.col("onsite_avg") != 0, F.col("remote_avg") / F.col("onsite_avg"))
    return per.withColumn("ratio", ratio)


def dedup_ratio_by_country(validated: DataFrame, trusted: DataFrame) -> DataFrame:
    """Raw, valid and kept rows per normalised country (null its own group)."""
    seen = validated.groupBy("country").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("quarantine_reason").isNull()).alias("valid_rows"))
    kept = trusted.groupBy(F.col("country").alias("k_country")).agg(
        F.count(F.lit(1)).alias("trusted_rows"))
    out = seen.join(kept, F.col("country").eqNullSafe(F.col("k_country")), "left")
    trusted_rows = F.coalesce("trusted_rows", F.lit(0)).cast("bigint")
    return out.select(
        "country", "raw_rows", "valid_rows", trusted_rows.alias("trusted_rows"),
        F.when(trusted_rows > 0, F.col("valid_rows") / trusted_rows).alias("sightings_per_posting"))


REASONS = ("missing_title", "invalid_country", "negative_salary")


def quarantine_reason_daily(validated: DataFrame) -> DataFrame:
    """Rejected rows per ingestion day and reason, with their share of the day's rows.

    One aggregation per day counts all rows and each reason at once; the reason
    columns are then unpivoted, so no second shuffle is needed for the shares.
    """
    reason = F.col("quarantine_reason")
    per_day = validated.groupBy(utc_date(F.col("ingested_at")).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(reason == r).alias(r) for r in REASONS])
    stacked = per_day.select(
        "ingest_date", "_all",
        F.explode(F.array(*[F.struct(F.lit(r).alias("quarantine_reason"), F.col(r).alias("rows"))
                            for r in REASONS])).alias("s"))
    return stacked.where(F.col("s.rows") > 0).select(
        "ingest_date", F.col("s.quarantine_reason").alias("quarantine_reason"),
        F.col("s.rows").alias("rows"), (F.col("s.rows") / F.col("_all")).alias("share"))


def topic_text(title, tags):
    """Lower-cased title ('' when null), a space, then the lower-cased tags."""
    joined = F.array_join(F.transform(F.filter(F.coalesce(tags, F.array().cast("array<string>")),
                                               lambda t: t.isNotNull()), F.lower), " ")
    return F.concat(F.lower(F.coalesce(title, F.lit(""))), F.lit(" "), joined)


def topic_filter_counts(normalized: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    match = contains_any(topic_text(F.col("title"), F.col("tags")), keywords)
    return normalized.groupBy("country").agg(F.count(F.lit(1)).alias("rows"),
                                             F.count_if(match).alias("topic_rows"))


def ids_across_countries(valid: DataFrame) -> DataFrame:
    v = valid.where(F.col("id").isNotNull() & (F.col("id") != F.lit("")))
    return (v.groupBy("id")
            .agg(F.array_sort(F.collect_set("country")).alias("countries"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("countries") >= 2))


def company_name_variants(normalized: DataFrame) -> DataFrame:
    from jobrefine.functions.text import fold_text
    v = normalized.where(F.col("company").isNotNull()).select(
        fold_text(F.col("company")).alias("folded"), "company")
    return (v.where(F.col("folded") != F.lit(""))
            .groupBy("folded")
            .agg(F.array_sort(F.collect_set("company")).alias("variants"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("variants") >= 2))


def approx_distinct_companies(trusted: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (trusted.where(F.col("company").isNotNull()).groupBy("country")
            .agg(F.approx_count_distinct("company", rsd).cast("double").alias("companies_estimate")))


def approx_salary_quantiles(trusted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    v = trusted.where(F.col("salary_min_usd").isNotNull())
    q = F.percentile_approx("salary_min_usd", [0.5, 0.9], accuracy)
    return (v.groupBy("country", "seniority")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("country", "seniority", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def quarantine_by_source(raw: DataFrame) -> DataFrame:
    """Rejected raw rows per landing source and reason, with their share of that source's rows.

    The source label is lineage that normalisation drops, so it is carried
    through validation for this report; one aggregation counts all rows and
    every reason per source.
    """
    from jobrefine.operators.refine import normalize_records, validate_records
    v = validate_records(normalize_records(raw, keep=("_source",)))
    reason = F.col("quarantine_reason")
    per = v.groupBy(F.col("_source").alias("source")).agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(reason == r).alias(r) for r in REASONS])
    stacked = per.select("source", "_all", F.explode(F.array(*[
        F.struct(F.lit(r).alias("quarantine_reason"), F.col(r).alias("rows")) for r in REASONS
    ])).alias("s"))
    return stacked.where(F.col("s.rows") > 0).select(
        "source", F.col("s.quarantine_reason").alias("quarantine_reason"),
        F.col("s.rows").alias("rows"), (F.col("s.rows") / F.col("_all")).alias("share"))


def salary_trend_monthly(trusted: DataFrame) -> DataFrame:
    """Mean US-dollar minimum salary per country, seniority and posting month."""
    v = trusted.where(F.col("salary_min_usd").isNotNull() & F.col("posted_date").isNotNull())
    return v.groupBy("country", "seniority", F.trunc("posted_date", "month").alias("month")).agg(
        round_half_up(F.avg("salary_min_usd")).alias("avg_min_usd"),
        F.count(F.lit(1)).alias("job_count"))


def approx_daily_postings(validated: DataFrame, log_entries: int = 16) -> DataFrame:
    """Estimated distinct posting ids per country and UTC ingestion day.

    A theta sketch keeps two to the ``log_entries`` hashes per group; up to that many
    ids are counted exactly, and more with an error well below 1 %.
    """
    from jobrefine.operators.refine import valid_rows
    v = valid_rows(validated).where(F.col("ingested_at").isNotNull() & F.col("id").isNotNull()
                                    & (F.col("id") != F.lit("")))
    return (v.groupBy("country", utc_date(F.col("ingested_at")).alias("ingest_date"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("id", log_entries)).cast("double").alias("postings_estimate")))


# Reference SQL (DuckDB) for the reports above, over the view ``raw_records``.
# White space follows the Unicode White_Space property, as in the Spark code.

WS_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
CLEAN_TAGS_SQL = (
    "list_distinct(list_filter(list_transform(coalesce(tags, []), lambda t: regexp_replace(lower(t), "
    f"'^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')), lambda t: t IS NOT NULL AND t <> ''))"
)


def _round2(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)"


SALARY_STATS_USD_SQL = with_refine(f"""
SELECT country, seniority, {_round2('avg(salary_min_usd)')} AS avg_min_usd,
       {_round2('avg(salary_max_usd)')} AS avg_max_usd, count(*) AS job_count
FROM trusted_postings WHERE salary_min_usd IS NOT NULL GROUP BY country, seniority
""")

SALARY_STATS_TRUSTED_SQL = with_refine(f"""
SELECT country, seniority, {_round2('avg(salary_min)')} AS avg_min,
       {_round2('avg(salary_max)')} AS avg_max, count(*) AS job_count
FROM trusted_postings WHERE salary_min IS NOT NULL GROUP BY country, seniority
""")

SALARY_PERCENTILES_SQL = with_refine("""
, ranked AS (
  SELECT country, seniority, salary_min_usd AS v,
         row_number() OVER (PARTITION BY country, seniority ORDER BY salary_min_usd) AS r,
         count(*) OVER (PARTITION BY country, seniority) AS n
  FROM trusted_postings WHERE salary_min_usd IS NOT NULL)
SELECT country, seniority, any_value(n) AS n,
       min(v) FILTER (WHERE r >= (n * 50 + 99) // 100) AS p50,
       min(v) FILTER (WHERE r >= (n * 90 + 99) // 100) AS p90
FROM ranked GROUP BY country, seniority
""")

REMOTE_SHARE_BY_COUNTRY_SQL = with_refine("""
SELECT country, count(*) AS postings, count(*) FILTER (WHERE is_remote) AS remote_postings,
       (count(*) FILTER (WHERE is_remote)) / count(*) AS remote_share
FROM trusted_postings GROUP BY country
""")

SENIORITY_MIX_BY_COUNTRY_SQL = with_refine("""
SELECT country, seniority, count(*) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM trusted_postings GROUP BY country, seniority
""")

ROLLING_POSTING_COUNTS_SQL = with_refine("""
, daily AS (SELECT country, posted_date, count(*) AS postings FROM trusted_postings
            WHERE posted_date IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT country, min(posted_date) lo, max(posted_date) hi FROM daily GROUP BY 1),
spine AS (SELECT country, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS posted_date
          FROM bounds),
dense AS (SELECT s.country, s.posted_date, coalesce(d.postings, 0) AS postings
          FROM spine s LEFT JOIN daily d USING (country, posted_date))
SELECT country, posted_date, postings,
       sum(postings) OVER (PARTITION BY country ORDER BY posted_date
                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS postings_7d
FROM dense
""")

TAG_COUNTS_SQL = with_refine(f"""
SELECT tag, count(*) AS postings
FROM (SELECT unnest({CLEAN_TAGS_SQL}) AS tag FROM trusted_postings) GROUP BY tag
""")

TAG_PAIRS_SQL = with_refine(f"""
, x AS (SELECT list_sort({CLEAN_TAGS_SQL}) AS t FROM trusted_postings),
p AS (SELECT t[a] AS tag_a, t[b] AS tag_b
      FROM x, LATERAL (SELECT unnest(generate_series(1, len(x.t))) AS a) ia,
              LATERAL (SELECT unnest(generate_series(1, len(x.t))) AS b) ib
      WHERE a < b)
SELECT tag_a, tag_b, count(*) AS postings FROM p GROUP BY tag_a, tag_b
""")

SALARY_HISTOGRAM_SQL = with_refine("""
SELECT country, CAST(floor(salary_min_usd / 10000) * 10000 AS BIGINT) AS band_start,
       count(*) AS postings
FROM trusted_postings WHERE salary_min_usd IS NOT NULL GROUP BY 1, 2
""")

COMPANY_SALARY_RANKING_SQL = with_refine(f"""
, per AS (SELECT company, count(*) AS postings, avg(salary_min_usd) AS avg_min_usd
          FROM trusted_postings
          WHERE salary_min_usd IS NOT NULL AND company IS NOT NULL
            AND regexp_replace(company, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') <> ''
          GROUP BY company HAVING count(*) >= 20)
SELECT company, postings, avg_min_usd,
       CAST(row_number() OVER (ORDER BY avg_min_usd DESC, company ASC) AS INTEGER) AS rank
FROM per
""")

POSTING_LAG_BUCKETS_SQL = with_refine("""
SELECT country,
  CASE WHEN ingested_at IS NULL THEN 'unknown'
       WHEN CAST(ingested_at AS DATE) - posted_date < 0 THEN 'future'
       WHEN CAST(ingested_at AS DATE) - posted_date <= 7 THEN '0-7'
       WHEN CAST(ingested_at AS DATE) - posted_date <= 30 THEN '8-30'
       WHEN CAST(ingested_at AS DATE) - posted_date <= 90 THEN '31-90'
       ELSE '91+' END AS bucket,
  count(*) AS postings
FROM trusted_postings WHERE posted_date IS NOT NULL GROUP BY 1, 2
""")

FUTURE_DATED_POSTINGS_SQL = with_refine("""
SELECT id, country, posted_date, ingested_at,
       CAST(posted_date - CAST(ingested_at AS DATE) AS INTEGER) AS days_ahead
FROM trusted_postings WHERE posted_date > CAST(ingested_at AS DATE)
""")

POSTING_TRENDS_TRUSTED_SQL = with_refine("""
SELECT posted_date, count(*) AS job_count FROM trusted_postings
WHERE posted_date >= DATE '2026-12-31' - 30 GROUP BY posted_date
""")

TOP_COMPANIES_TRUSTED_SQL = with_refine("""
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, company) AS INTEGER) AS position,
       company, job_count
FROM (SELECT company, count(*) AS job_count FROM trusted_postings WHERE company IS NOT NULL
      GROUP BY company ORDER BY job_count DESC, company LIMIT 20)
""")

SALARY_BY_TAG_SQL = with_refine(f"""
SELECT tag, count(*) AS postings, avg(salary_min_usd) AS avg_min_usd
FROM (SELECT unnest({CLEAN_TAGS_SQL}) AS tag, salary_min_usd FROM trusted_postings
      WHERE salary_min_usd IS NOT NULL)
GROUP BY tag HAVING count(*) >= 30
""")

TITLE_TERM_COUNTS_SQL = with_refine(r"""
SELECT country, term, count(*) AS postings
FROM (SELECT country, unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+'))) AS term
      FROM trusted_postings)
GROUP BY country, term
""")

REMOTE_SALARY_PREMIUM_SQL = with_refine("""
SELECT seniority,
  count(*) FILTER (WHERE is_remote) AS remote_n, avg(salary_min_usd) FILTER (WHERE is_remote) AS remote_avg,
  count(*) FILTER (WHERE NOT is_remote) AS onsite_n, avg(salary_min_usd) FILTER (WHERE NOT is_remote) AS onsite_avg,
  CASE WHEN avg(salary_min_usd) FILTER (WHERE NOT is_remote) <> 0
       THEN avg(salary_min_usd) FILTER (WHERE is_remote) / avg(salary_min_usd) FILTER (WHERE NOT is_remote)
  END AS ratio
FROM trusted_postings WHERE salary_min_usd IS NOT NULL GROUP BY seniority
""")

DEDUP_RATIO_BY_COUNTRY_SQL = with_refine("""
, seen AS (SELECT country, count(*) AS raw_rows,
                  count(*) FILTER (WHERE quarantine_reason IS NULL) AS valid_rows
           FROM validated_records GROUP BY country),
kept AS (SELECT country, count(*) AS trusted_rows FROM trusted_postings GROUP BY country)
SELECT s.country, raw_rows, valid_rows, coalesce(trusted_rows, 0) AS trusted_rows,
       CASE WHEN coalesce(trusted_rows, 0) > 0 THEN valid_rows / trusted_rows END AS sightings_per_posting
FROM seen s LEFT JOIN kept k ON s.country IS NOT DISTINCT FROM k.country
""")

QUARANTINE_REASON_DAILY_SQL = with_refine("""
SELECT CAST(ingested_at AS DATE) AS ingest_date, quarantine_reason,
       count(*) AS rows,
       count(*) / any_value(day_rows) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY CAST(ingested_at AS DATE)) AS day_rows FROM validated_records)
WHERE quarantine_reason IS NOT NULL
GROUP BY 1, 2
""")

TOPIC_FILTER_COUNTS_SQL = with_refine("""
SELECT country, count(*) AS rows,
  count(*) FILTER (WHERE regexp_matches(
      lower(coalesce(title, '')) || ' ' || lower(array_to_string(list_filter(coalesce(tags, []), lambda t: t IS NOT NULL), ' ')),
      'data|engineer|analyst|pipeline|spark|airflow|python')) AS topic_rows
FROM normalized_records GROUP BY country
""")

IDS_ACROSS_COUNTRIES_SQL = with_refine("""
SELECT id, list_sort(list_distinct(list(country))) AS countries, count(*) AS rows
FROM validated_records WHERE quarantine_reason IS NULL AND id IS NOT NULL AND id <> ''
GROUP BY id HAVING count(DISTINCT country) >= 2
""")

COMPANY_NAME_VARIANTS_SQL = with_refine(f"""
SELECT folded, list_sort(list_distinct(list(company))) AS variants, count(*) AS rows
FROM (SELECT company, regexp_replace(regexp_replace(lower(company), '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'),
                                     '{WS_CLASS}+', ' ', 'g') AS folded
      FROM normalized_records WHERE company IS NOT NULL)
WHERE folded <> ''
GROUP BY folded HAVING count(DISTINCT company) >= 2
""")

# The refine CTEs, with the landing source carried through validation.
QUARANTINE_BY_SOURCE_SQL = "WITH " + REFINE_CTES_SQL.replace(
    "lower(_country) AS country,", "lower(_country) AS country, _source,") + """
SELECT _source AS source, quarantine_reason, count(*) AS rows, count(*) / any_value(n) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY _source) AS n FROM validated_records)
WHERE quarantine_reason IS NOT NULL
GROUP BY _source, quarantine_reason
"""

SALARY_TREND_MONTHLY_SQL = with_refine(f"""
SELECT country, seniority, CAST(date_trunc('month', posted_date) AS DATE) AS month,
       {_round2('avg(salary_min_usd)')} AS avg_min_usd, count(*) AS job_count
FROM trusted_postings WHERE salary_min_usd IS NOT NULL AND posted_date IS NOT NULL
GROUP BY 1, 2, 3
""")
