"""Column expressions shared by the operators; all are built-in Spark functions."""

from jobrefine.functions.parse import (
    parse_decimal_text,
    parse_iso_timestamp,
    parse_posted_date,
    utc_date,
)
from jobrefine.functions.text import (
    clean_tags,
    contains_any,
    fold_text,
    word_set,
)

__all__ = [
    "parse_decimal_text", "parse_iso_timestamp", "parse_posted_date", "utc_date",
    "clean_tags", "contains_any", "fold_text", "word_set",
]
