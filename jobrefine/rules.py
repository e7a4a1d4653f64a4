"""Domain rules, each a default that callers may override.

The values below must stay as they are for results to match the established
behaviour of the pipeline (country list, currency factors, title patterns,
location markers and topic keywords).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Feed countries accepted by validation (exact, lower-case match).
VALID_COUNTRIES: tuple[str, ...] = ("br", "us", "gb", "at", "remote")

# Local currency to US dollar factor per feed country; other countries use 1.0.
USD_FACTORS: dict[str, float] = {
    "br": 0.20,
    "gb": 1.27,
    "at": 1.09,
    "us": 1.00,
    "remote": 1.00,
}
DEFAULT_USD_FACTOR = 1.0

# Seniority labels as an ordered rule list: the first label whose pattern occurs
# in the title wins ("." is any one character, matching ignores ASCII case).
# Note the order: mid is tested before junior, junior before senior.
SENIORITY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("mid", ("mid.level", "pleno", "middle")),
    ("junior", ("junior", "jr", "entry.level", "associate", "trainee", "intern")),
    ("senior", ("senior", "sr", "lead", "principal", "staff")),
)
DEFAULT_SENIORITY = "mid"

# Substrings of the lower-cased location that mark a posting as remote.
REMOTE_MARKERS: tuple[str, ...] = ("remote", "anywhere", "worldwide")

# Keywords of the data-topic filter applied to board records.
TOPIC_KEYWORDS: tuple[str, ...] = (
    "data", "engineer", "analyst", "pipeline", "spark", "airflow", "python",
)

# Search ingest scope: at most this many pages per fetch.
MAX_SEARCH_PAGES = 4

# Read-query argument caps.
MAX_LIST_LIMIT = 500
MAX_TOP_N = 100
MAX_TREND_DAYS = 365

# Prefix of the board site, joined with a listing's relative link.
BOARD_SITE = "https://board.remote-demo.test"


@dataclass(frozen=True)
class RefineRules:
    """The rule set a refine run applies; defaults are the values above."""

    valid_countries: tuple[str, ...] = VALID_COUNTRIES
    usd_factors: dict[str, float] = field(default_factory=lambda: dict(USD_FACTORS))
    seniority_rules: tuple[tuple[str, tuple[str, ...]], ...] = SENIORITY_RULES
    default_seniority: str = DEFAULT_SENIORITY
    remote_markers: tuple[str, ...] = REMOTE_MARKERS
    #: Whether a country loses the spaces (U+0020) around it before it is checked.
    trim_country: bool = False


DEFAULT_RULES = RefineRules()
