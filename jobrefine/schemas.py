"""Declared schemas of every layer, so no scan ever infers types."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed raw record.  Salaries are text so that bad values reach normalisation;
# objects in the undeclared search payload are kept as their JSON text.
RAW_FIELDS = (
    ("id", S), ("title", S), ("position", S), ("company", S), ("location", S),
    ("country", S), ("salary_min", S), ("salary_max", S), ("description", S),
    ("tags", T.ArrayType(S)), ("url", S), ("posted_date", S),
    ("_ingested_at", S), ("_country", S), ("_source", S),
)
RAW = _struct(*RAW_FIELDS)
RAW_WITH_CORRUPT = _struct(*RAW_FIELDS, ("_corrupt_record", S))
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

NORMALIZED_COLUMNS = [
    "id", "title", "company", "location", "salary_min", "salary_max",
    "description", "tags", "url", "posted_date", "country", "ingested_at",
]
VALIDATED_COLUMNS = NORMALIZED_COLUMNS + ["quarantine_reason"]
QUARANTINE_COLUMNS = VALIDATED_COLUMNS + ["quarantined_at"]
TRUSTED_COLUMNS = NORMALIZED_COLUMNS + [
    "seniority", "is_remote", "salary_min_usd", "salary_max_usd",
]

# Values compared when deciding whether a posting changed between sightings.
TRACKED_COLUMNS = ["title", "company", "location", "salary_min", "salary_max", "posted_date"]

FACT = _struct(
    ("id", T.LongType()), ("source_id", S), ("country", S), ("title", S),
    ("company_id", T.LongType()), ("location_id", T.LongType()),
    ("date_id", T.IntegerType()), ("seniority", S), ("is_remote", T.BooleanType()),
    ("salary_min", D), ("salary_max", D),
)
DIM_COMPANY = _struct(("id", T.LongType()), ("name", S))
DIM_LOCATION = _struct(("id", T.LongType()), ("city", S), ("country", S))
DIM_DATE = _struct(("id", T.IntegerType()), ("date", T.DateType()))

STAR_JOIN_COLUMNS = [
    "job_id", "title", "company", "city", "country", "seniority", "is_remote",
    "salary_min", "salary_max", "posted_date",
]
BUILD_STAR_COLUMNS = ["source_id", "country", "job_id", "title", "company", "city",
                      "seniority", "is_remote", "salary_min", "salary_max", "posted_date"]

RESPONSES = _struct(
    ("source", S), ("country", S), ("query", S), ("run_date", T.DateType()),
    ("page", T.IntegerType()), ("fetched_at", T.TimestampType()),
    ("status", T.IntegerType()), ("body", S),
)
