"""Small made-up inputs for unit tests."""

from __future__ import annotations

from jobrefine import schemas

RAW_NAMES = [f.name for f in schemas.RAW_WITH_CORRUPT.fields]


def raw(spark, *rows: dict):
    """Raw records; unspecified columns are null, timestamps default to one run."""
    full = []
    for r in rows:
        base = {n: None for n in RAW_NAMES}
        base.update({"title": "Data Engineer", "_country": "us",
                     "_ingested_at": "2025-03-01T08:00:00+00:00"})
        base.update(r)
        full.append(tuple(base[n] for n in RAW_NAMES))
    return spark.createDataFrame(full, schemas.RAW_WITH_CORRUPT)
