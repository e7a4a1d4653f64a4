"""Skills that postings carry as tags or mention in their text.

All known tags are searched for in one pass over a text, with an Aho-Corasick automaton,
so the time per text doesn't grow with the number of tags.  Tags are sent to
all tasks in parts of bounded size, each with an automaton of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobrefine.functions.text import clean_tags, fold_text

#: Tags that one automaton looks for.
PART_TAGS = 500_000


def _free(text: str, at: int) -> bool:
    """Whether no letter or digit stands at this place."""
    return not 0 <= at < len(text) or not (text[at].isalpha() or text[at].isdecimal())


def find_terms(texts: Iterator[pd.Series], terms: dict[str, list[str]]) -> Iterator[pd.Series]:
    """For each text, the values of all ``terms`` that stand in it as words of their own."""
    search = ahocorasick.Automaton()
    for term, values in terms.items():
        search.add_word(term, (len(term), values))
    search.make_automaton()
    for batch in texts:
        found = []
        for text in batch:
            here = dict.fromkeys(v for end, (size, values) in search.iter(text) for v in values
                                 if _free(text, end + 1) and _free(text, end - size))
            found.append(list(here))
        yield pd.Series(found, dtype=object)


def _search(terms: Broadcast, text: Column) -> Column:
    @F.pandas_udf("array<string>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return find_terms(texts, terms.value)

    return search(text)


def mentioned(text: Column, tags: DataFrame, part_tags: int = PART_TAGS) -> Column:
    """The tags that a folded text mentions, without a letter or digit next to them.

    ``tags`` has a column ``tag``; its rows reach the driver one part at a time.
    """
    folded = tags.select("tag", fold_text(F.col("tag")).alias("term")).where("term <> ''")
    parts = -(-folded.count() // part_tags)
    found = [F.array().cast("array<string>")]
    for part in range(parts):
        terms: dict[str, list[str]] = {}
        for row in folded.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == part).toLocalIterator():
            terms.setdefault(row["term"], []).append(row["tag"])
        if terms:
            found.append(_search(tags.sparkSession.sparkContext.broadcast(terms), text))
    return F.concat(*found)


def skill_tags(trusted: DataFrame, part_tags: int = PART_TAGS) -> DataFrame:
    """One row per posting and tag that it carries or mentions in its title or description.

    The tags looked for are those that any posting carries.  ``trusted`` should be a
    stored table, as it is read twice.
    """
    own = trusted.select("id", "country", clean_tags(F.col("tags")).alias("own"), "title", "description")
    known = own.select(F.explode("own").alias("tag")).distinct()
    # Folded text has no line breaks, so no tag reaches from the title into the description.
    text = F.concat_ws("\n", fold_text(F.coalesce("title", F.lit(""))), fold_text(F.coalesce("description", F.lit(""))))
    both = own.withColumn("text", text).select("id", "country", "own", mentioned(F.col("text"), known, part_tags).alias("said"))
    tags = both.select("id", "country", "own", "said", F.explode(F.array_union("own", "said")).alias("tag"))
    return tags.select("id", "country", "tag", F.array_contains("own", F.col("tag")).alias("carried"),
                       F.array_contains("said", F.col("tag")).alias("mentioned"))
