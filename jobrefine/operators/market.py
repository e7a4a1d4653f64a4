"""How the market moves: how long postings stay open, how many are open, and which tags gain.

A feed country's run dates form a small sorted calendar.  A posting's last sighting falls
on one of them, so the next entry is the day on which the posting was found gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobrefine.functions.parse import utc_date
from jobrefine.functions.text import clean_tags
from jobrefine.operators.history import valid_sightings
from jobrefine.operators.refine import seniority_label, valid_rows


def run_dates(validated: DataFrame) -> DataFrame:
    """``country``, ``run_date``, and the country's next run date, from all rows with a time, rejected ones too."""
    days = validated.where("ingested_at is not null").select("country", utc_date(F.col("ingested_at")).alias("run_date")).distinct()
    return days.withColumn("next_run", F.lead("run_date").over(Window.partitionBy("country").orderBy("run_date")))


def listed_days(validated: DataFrame) -> DataFrame:
    """First and last day of every posting with an id, and the seniority of its newest version."""
    seen = valid_sightings(validated).where("id is not null and id <> ''")
    seen = seen.select("id", "country", "ingested_at", seniority_label(F.col("title")).alias("seniority"))
    return seen.groupBy("id", "country").agg(
        utc_date(F.min("ingested_at")).alias("first_day"), utc_date(F.max("ingested_at")).alias("last_day"),
        F.max_by("seniority", "ingested_at").alias("seniority"))


def posting_fill_time(validated: DataFrame) -> DataFrame:
    """Per country and seniority, how many postings disappeared and after how many days.

    The median is the least number of days that at least half of them don't exceed.
    """
    calendar = run_dates(validated).withColumnRenamed("run_date", "last_day")
    # Only counts meet the calendar, not postings.
    spans = listed_days(validated).groupBy("country", "seniority", "first_day", "last_day").agg(F.count(F.lit(1)).alias("n"))
    days = F.datediff("next_run", "first_day")
    spans = spans.join(calendar, ["country", "last_day"]).groupBy("country", "seniority", days.alias("days")).agg(F.sum("n").alias("n"))
    group = Window.partitionBy("country", "seniority")
    filled = F.when(F.col("days").isNotNull(), F.col("n"))
    up_to = F.sum(filled).over(group.orderBy(F.col("days").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    spans = spans.withColumns({"_up_to": up_to, "_all": F.sum(filled).over(group)})
    counted = spans.groupBy("country", "seniority").agg(
        F.coalesce(F.sum(filled), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(F.when(F.col("days").isNull(), F.col("n"))), F.lit(0)).alias("still_listed"),
        F.sum(F.col("days") * F.col("n")).alias("_days"),
        F.min(F.when(2 * F.col("_up_to") >= F.col("_all"), F.col("days"))).alias("median_days"))
    return counted.select("country", "seniority", "filled", "still_listed",
                          F.try_divide("_days", "filled").alias("avg_days"), "median_days")


def open_postings_daily(validated: DataFrame, countries: tuple[str, ...]) -> DataFrame:
    """Postings open, opened and closed on every run date of the given countries.

    A posting is open from its first to its last day, and closed on the next run date.
    """
    here = validated.where(F.col("country").isin(*countries))
    listed = listed_days(here)
    first = listed.groupBy("country", F.col("first_day").alias("run_date")).agg(F.count(F.lit(1)).alias("opened"))
    last = listed.groupBy("country", F.col("last_day").alias("run_date")).agg(F.count(F.lit(1)).alias("ended"))
    days = run_dates(here).join(first, ["country", "run_date"], "left").join(last, ["country", "run_date"], "left")
    order = Window.partitionBy("country").orderBy("run_date")
    days = days.fillna(0, ["opened", "ended"]).withColumn("closed", F.lag("ended", 1, 0).over(order))
    still_open = F.sum(F.col("opened") - F.col("closed")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return days.select("country", "run_date", still_open.alias("open_postings"), "opened", "closed")


def board_tag_drift(validated: DataFrame) -> DataFrame:
    """Each tag's share of the job board's postings by month, next to its share in the month before.

    ``validated`` has the landing source in ``_source``.  A month's counts are
    taken once and stand for their own month and, as the earlier ones, for the next.
    """
    board = validated.where(F.col("_source").isin("board_api", "board_html") & F.col("ingested_at").isNotNull())
    rows = valid_rows(board).where("id is not null and id <> ''").select(
        F.trunc(utc_date(F.col("ingested_at")), "month").alias("month"), "id", "country", clean_tags(F.col("tags")).alias("tags"))
    postings = rows.groupBy("month", "id", "country").agg(F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags"))
    # A null tag counts the postings themselves.
    tags = postings.select("month", F.explode(F.concat("tags", F.array(F.lit(None).cast("string")))).alias("tag"))
    counts = tags.groupBy("month", "tag").agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(F.struct("month", F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
                    F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))
    both = counts.select("tag", F.explode(sides).alias("s")).groupBy("s.month", "tag").agg(
        F.sum("s.now").alias("postings"), F.sum("s.before").alias("prev_postings"))
    every = both.where("tag is null and postings > 0 and prev_postings > 0").select(
        "month", F.col("postings").alias("_all"), F.col("prev_postings").alias("_prev_all"))
    shares = both.where("tag is not null").join(every, "month").withColumns(
        {"share": F.col("postings") / F.col("_all"), "prev_share": F.col("prev_postings") / F.col("_prev_all")})
    return shares.select("month", "tag", "postings", "prev_postings", "share", "prev_share",
                         (F.col("share") - F.col("prev_share")).alias("change"))
