"""Refine operators: normalise, validate, enrich and keep the latest version.

Each function is lazy; composed, they form the plan of a refine run:

    raw -> normalize_records -> validate_records -> (valid) enrich_postings
        -> latest_per_key                      -> trusted snapshot
                             -> (rejected) quarantine_records
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobrefine import schemas
from jobrefine.functions.parse import (
    parse_decimal_text,
    parse_iso_timestamp,
    parse_posted_date,
)
from jobrefine.functions.text import contains_any
from jobrefine.rules import DEFAULT_RULES, RefineRules


def _as_of_date(as_of: dt.datetime | dt.date | None) -> dt.date:
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, dt.datetime):
        return as_of.astimezone(dt.timezone.utc).date() if as_of.tzinfo else as_of.date()
    return as_of


def normalize_records(raw: DataFrame, as_of: dt.datetime | dt.date | None = None,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Map raw records onto the typed common columns.

    ``title`` falls back to ``position`` when null or empty; salaries become
    doubles when they are decimal numbers; ``country`` is the lower-cased feed
    country (the payload's own ``country`` is ignored); ``ingested_at`` and
    ``posted_date`` are parsed tolerantly.  A frame without a ``posted_date``
    column dates every row at ``as_of``; a null value stays null.  Lineage
    columns are dropped, so refined rows do not say which source they came from;
    ``keep`` names raw columns to carry along anyway.
    """
    cols = set(raw.columns)

    def opt(name: str, dtype: str = "string") -> Column:
        return F.col(name) if name in cols else F.lit(None).cast(dtype)

    title = opt("title")
    if "position" in cols:
        title = F.when(title.isNull() | (title == F.lit("")), F.col("position")).otherwise(title)
    if "posted_date" in cols:
        posted = parse_posted_date(F.col("posted_date").cast("string"))
    else:
        posted = F.lit(_as_of_date(as_of))
    return raw.select(
        opt("id").alias("id"),
        title.alias("title"),
        opt("company").alias("company"),
        opt("location").alias("location"),
        parse_decimal_text(opt("salary_min").cast("string")).alias("salary_min"),
        parse_decimal_text(opt("salary_max").cast("string")).alias("salary_max"),
        opt("description").alias("description"),
        opt("tags", "array<string>").alias("tags"),
        opt("url").alias("url"),
        posted.alias("posted_date"),
        F.lower(opt("_country")).alias("country"),
        parse_iso_timestamp(opt("_ingested_at")).alias("ingested_at"),
        *[F.col(c) for c in keep],
    )


def title_ok(title: Column) -> Column:
    """Non-null and longer than 2 characters once U+0020 spaces are trimmed."""
    return title.isNotNull() & (F.length(F.btrim(title, F.lit(" "))) > 2)


def country_ok(country: Column, valid: Sequence[str]) -> Column:
    """Exact member of the valid set; a null country fails."""
    return F.coalesce(country.isin(*valid), F.lit(False))


def salary_ok(lo: Column, hi: Column) -> Column:
    """Each salary null or at least zero; a minimum above the maximum passes."""
    return (lo.isNull() | (lo >= 0)) & (hi.isNull() | (hi >= 0))


def quarantine_reason(rules: RefineRules = DEFAULT_RULES) -> Column:
    """First failed rule, or null for a valid row."""
    return (
        F.when(~title_ok(F.col("title")), F.lit("missing_title"))
        .when(~country_ok(F.col("country"), rules.valid_countries), F.lit("invalid_country"))
        .when(~salary_ok(F.col("salary_min"), F.col("salary_max")), F.lit("negative_salary"))
    )


def validate_records(normalized: DataFrame, rules: RefineRules = DEFAULT_RULES) -> DataFrame:
    """Tag each normalised row with its quarantine reason (null when valid)."""
    if rules.trim_country:
        normalized = normalized.withColumn("country", F.btrim("country", F.lit(" ")))
    return normalized.withColumn("quarantine_reason", quarantine_reason(rules))


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")


def quarantine_records(validated: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rejected rows with their reason and the run time; repeats stay repeated."""
    return (
        validated.where(F.col("quarantine_reason").isNotNull())
        .withColumn("quarantined_at", F.lit(as_of).cast("timestamp"))
    )


def seniority_label(title: Column, rules: RefineRules = DEFAULT_RULES) -> Column:
    """First label whose pattern occurs in the title, ASCII case ignored."""
    expr = None
    for label, patterns in rules.seniority_rules:
        cond = title.rlike("(?is)" + "|".join(patterns))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.default_seniority))


def usd_factor(country: Column, rules: RefineRules = DEFAULT_RULES) -> Column:
    pairs = []
    for k, v in rules.usd_factors.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), country), F.lit(1.0))


def enrich_postings(valid: DataFrame, rules: RefineRules = DEFAULT_RULES,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Add seniority, the remote flag and US-dollar salaries to valid rows.

    ``keep`` names extra columns carried through unchanged.
    """
    location = F.lower(F.coalesce(F.col("location"), F.lit("")))
    remote = F.col("country").eqNullSafe(F.lit("remote")) | contains_any(location, rules.remote_markers)
    factor = usd_factor(F.col("country"), rules)
    return valid.select(
        *[F.col(c) for c in schemas.NORMALIZED_COLUMNS],
        seniority_label(F.col("title"), rules).alias("seniority"),
        remote.alias("is_remote"),
        (F.col("salary_min") * factor).alias("salary_min_usd"),
        (F.col("salary_max") * factor).alias("salary_max_usd"),
        *[F.col(c) for c in keep],
    )


# Columns that break ties between rows of one key with the same newest time,
# so a run gives the same rows whatever the input order or partitioning.
TIE_BREAK = ["title", "company", "location", "salary_min", "salary_max", "posted_date"]
# Columns that take up most of the data; they break the ties left, as one hash.
LONG_COLUMNS = ("url", "description", "tags")


def with_long_hash(df: DataFrame, columns: Sequence[str] = LONG_COLUMNS) -> DataFrame:
    """Add ``_rest``, a hash of long columns, before rows are shuffled, so that reports without them don't move them."""
    parts = [F.array_join(c, "\n", "\t") if c == "tags" else F.col(c) for c in columns]
    return df.withColumn("_rest", F.xxhash64(*(x for part in parts for x in (part, F.lit(0)))))


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("id", "country"),
                   long_columns: Sequence[str] = LONG_COLUMNS) -> DataFrame:
    """Keep the newest row per key; null times rank below every time.

    Keys compare nulls as equal, so all null ids of one country collapse to one
    row, as do all empty ids.  Spark plans ``row_number() == 1`` as a partial
    top-1 on the map side (one row per key and map partition) before the single
    shuffle on the key, so a hot key is reduced before it moves.

    ``long_columns`` are those of :data:`LONG_COLUMNS` that the caller uses.  Rows that
    differ in others only are the same to it, and these aren't read.
    """
    ties = [F.col(c).asc_nulls_first() for c in TIE_BREAK]
    if long_columns:
        df, ties = with_long_hash(df, long_columns), [*ties, F.col("_rest").asc()]
    w = Window.partitionBy(*keys).orderBy(F.col("ingested_at").desc_nulls_last(), *ties)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_rest")


def trusted_postings(raw: DataFrame, rules: RefineRules = DEFAULT_RULES,
                     as_of: dt.datetime | dt.date | None = None,
                     long_columns: Sequence[str] = LONG_COLUMNS) -> DataFrame:
    """The trusted snapshot as a lazy plan: latest valid, enriched version per key.

    Name the ``long_columns`` in use, so that a report reads no others.
    """
    validated = validate_records(normalize_records(raw, as_of), rules)
    return latest_per_key(enrich_postings(valid_rows(validated), rules), long_columns=long_columns)


def run_summary(validated: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row of refine counts: raw, valid, quarantined per reason, trusted."""
    reason = F.col("quarantine_reason")
    zero = F.lit(0).cast("bigint")
    counts = validated.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(reason.isNull()).alias("valid_rows"),
        F.count_if(reason.isNotNull()).alias("quarantined_rows"),
        F.count_if(reason == "missing_title").alias("missing_title"),
        F.count_if(reason == "invalid_country").alias("invalid_country"),
        F.count_if(reason == "negative_salary").alias("negative_salary"),
    ).withColumn("trusted_rows", zero)
    kept = trusted.agg(F.count(F.lit(1)).alias("trusted_rows"))
    kept = kept.select(*[zero.alias(c) for c in counts.columns[:-1]], "trusted_rows")
    # Two one-row partial results, summed into the report row.
    both = counts.unionByName(kept)
    return both.agg(*[F.sum(c).cast("bigint").alias(c) for c in counts.columns])


# Reference SQL (DuckDB) for the refine chain, used to check the Spark plan.
# Each statement reads the view ``raw_records``; later ones build on earlier ones
# through the common table expressions below.
REFINE_CTES_SQL = r"""
normalized_records AS (
  SELECT
    id,
    CASE WHEN title IS NULL OR title = '' THEN position ELSE title END AS title,
    company, location,
    CASE WHEN regexp_full_match(salary_min, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(regexp_extract(salary_min, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE) END AS salary_min,
    CASE WHEN regexp_full_match(salary_max, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(regexp_extract(salary_max, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE) END AS salary_max,
    description, tags, url,
    COALESCE(
      CASE WHEN regexp_full_match(substr(posted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN TRY_CAST(substr(posted_date, 1, 10) AS DATE) END,
      CASE WHEN regexp_full_match(posted_date, '-?[0-9]{1,11}')
           THEN CAST(DATE '1970-01-01' + to_days(CAST(floor(CAST(posted_date AS BIGINT) / 86400) AS INTEGER)) AS DATE) END
    ) AS posted_date,
    lower(_country) AS country,
    TRY_CAST(_ingested_at AS TIMESTAMPTZ) AS ingested_at
  FROM raw_records
),
validated_records AS (
  SELECT *,
    CASE
      WHEN title IS NULL OR length(trim(title, ' ')) <= 2 THEN 'missing_title'
      WHEN country IS NULL OR country NOT IN ('br', 'us', 'gb', 'at', 'remote') THEN 'invalid_country'
      WHEN NOT ((salary_min IS NULL OR salary_min >= 0) AND (salary_max IS NULL OR salary_max >= 0))
        THEN 'negative_salary'
    END AS quarantine_reason
  FROM normalized_records
),
enriched_postings AS (
  SELECT
    id, title, company, location, salary_min, salary_max, description, tags, url,
    posted_date, country, ingested_at,
    CASE
      WHEN regexp_matches(title, 'mid.level|pleno|middle', 'is') THEN 'mid'
      WHEN regexp_matches(title, 'junior|jr|entry.level|associate|trainee|intern', 'is') THEN 'junior'
      WHEN regexp_matches(title, 'senior|sr|lead|principal|staff', 'is') THEN 'senior'
      ELSE 'mid'
    END AS seniority,
    (country IS NOT DISTINCT FROM 'remote')
      OR contains(lower(coalesce(location, '')), 'remote')
      OR contains(lower(coalesce(location, '')), 'anywhere')
      OR contains(lower(coalesce(location, '')), 'worldwide') AS is_remote,
    salary_min * coalesce(CASE country WHEN 'br' THEN 0.20 WHEN 'gb' THEN 1.27 WHEN 'at' THEN 1.09
                                       WHEN 'us' THEN 1.00 WHEN 'remote' THEN 1.00 END, 1.0) AS salary_min_usd,
    salary_max * coalesce(CASE country WHEN 'br' THEN 0.20 WHEN 'gb' THEN 1.27 WHEN 'at' THEN 1.09
                                       WHEN 'us' THEN 1.00 WHEN 'remote' THEN 1.00 END, 1.0) AS salary_max_usd
  FROM validated_records
  WHERE quarantine_reason IS NULL
),
trusted_postings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, country
      ORDER BY ingested_at DESC NULLS LAST, title ASC NULLS FIRST, company ASC NULLS FIRST,
               location ASC NULLS FIRST, salary_min ASC NULLS FIRST, salary_max ASC NULLS FIRST,
               posted_date ASC NULLS FIRST, url ASC NULLS FIRST, description ASC NULLS FIRST,
               tags ASC NULLS FIRST) AS rn
    FROM enriched_postings)
  WHERE rn = 1
)
"""


def with_refine(select_sql: str) -> str:
    """A full reference statement: the refine CTEs followed by ``select_sql``."""
    return "WITH " + REFINE_CTES_SQL + select_sql


NORMALIZE_RECORDS_SQL = with_refine("SELECT * FROM normalized_records")
VALIDATE_RECORDS_SQL = with_refine("SELECT * FROM validated_records")
ENRICH_POSTINGS_SQL = with_refine("SELECT * FROM enriched_postings")
TRUSTED_POSTINGS_SQL = with_refine("SELECT * FROM trusted_postings")
RUN_SUMMARY_SQL = with_refine("""
SELECT
  (SELECT count(*) FROM validated_records) AS raw_rows,
  (SELECT count(*) FROM validated_records WHERE quarantine_reason IS NULL) AS valid_rows,
  (SELECT count(*) FROM validated_records WHERE quarantine_reason IS NOT NULL) AS quarantined_rows,
  (SELECT count(*) FROM validated_records WHERE quarantine_reason = 'missing_title') AS missing_title,
  (SELECT count(*) FROM validated_records WHERE quarantine_reason = 'invalid_country') AS invalid_country,
  (SELECT count(*) FROM validated_records WHERE quarantine_reason = 'negative_salary') AS negative_salary,
  (SELECT count(*) FROM trusted_postings) AS trusted_rows
""")
