"""Jobs on the warehouse star: merging companies written differently, and publishing the job list as pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine.functions.text import fold_text
from jobrefine.operators.ordered import global_rank
from jobrefine.operators.warehouse import star_join
from jobrefine.plans import refine_job as J
from jobrefine.sources.tables import materialize

PAGE_SIZE = 500
#: Merged companies that are sent to every task.
BROADCAST_MERGES = 1_000_000
#: Pages that share a folder.
CHUNK_PAGES = 1000


def company_merges(company: DataFrame) -> DataFrame:
    """``old_id`` and ``company_id``: companies that go, and the one with the same folded name that stays.

    The least id stays.  Names that are null or only white space are never merged.
    """
    folded = company.select("id", fold_text(F.col("name")).alias("_fold")).where("_fold <> ''")
    # One name may be written in very many ways, so the least id is found before rows meet.
    least = folded.groupBy("_fold").agg(F.min("id").alias("company_id"))
    return folded.join(least, "_fold").where("id <> company_id").select(F.col("id").alias("old_id"), "company_id")


def merge_companies(star: dict[str, DataFrame], star_dir: str) -> dict[str, str]:
    """Merge companies that are written differently, and publish fact and dimension together.

    The new star also keeps the table of merges, ``company_merges``.  Returns the
    paths of its tables.  A second run merges nothing.
    """
    spark = star["dim_company"].sparkSession
    merges = materialize(company_merges(star["dim_company"]))
    gone = merges.select(F.col("old_id").alias("id"))
    fact = star["fact_job_postings"]
    # A small table of merges goes to the postings.  A large one is joined by a shuffle, in
    # which Spark splits companies with very many postings.
    going = F.col("company_id").isNotNull()
    small = F.broadcast(merges) if merges.count() <= BROADCAST_MERGES else merges
    moved = fact.where(going).withColumnRenamed("company_id", "old_id").join(small, "old_id", "left")
    moved = moved.withColumn("company_id", F.coalesce("company_id", "old_id")).select(*fact.columns)
    tables = star | {"dim_company": star["dim_company"].join(gone, "id", "left_anti"),
                     "fact_job_postings": moved.unionByName(fact.where(~going))}
    return J.publish_star(spark, tables, star_dir, {"company_merges": merges})


def publish_pages(star: list[DataFrame], pages_dir: str, page_size: int = PAGE_SIZE) -> None:
    """Write the whole job list in order, numbered and cut into pages.

    Rows are sorted and lie in folders by page, so that reading one page opens one
    file or two.  A small index holds the first job of every page.
    """
    jobs = global_rank(star_join(*star), [F.col("posted_date").desc_nulls_first(), F.col("job_id").asc()], "position", kind="bigint")
    jobs = jobs.withColumn("page", F.floor((F.col("position") - 1) / page_size) + 1)
    chunked = jobs.withColumn("chunk", F.floor(F.col("page") / CHUNK_PAGES))
    chunked.sortWithinPartitions("chunk", "position").write.partitionBy("chunk").parquet(f"{pages_dir}/jobs")
    stored = jobs.sparkSession.read.parquet(f"{pages_dir}/jobs")
    firsts = stored.where((F.col("position") - 1) % page_size == 0).select("page", "posted_date", "job_id")
    firsts.write.parquet(f"{pages_dir}/first_jobs")


def read_page(spark: SparkSession, pages_dir: str, *pages: int) -> DataFrame:
    """The jobs of the given pages."""
    chunks = sorted({page // CHUNK_PAGES for page in pages})
    return spark.read.parquet(f"{pages_dir}/jobs").where(F.col("chunk").isin(chunks) & F.col("page").isin(*pages)).drop("chunk")


def page_after(spark: SparkSession, pages_dir: str, posted_date: dt.date | None, job_id: int,
               page_size: int = PAGE_SIZE) -> DataFrame:
    """The next jobs after a bookmark, which is the date and id of the last job seen.

    The bookmarked job need not exist any more.  Two pages are read, however deep the bookmark is.
    """
    day = F.lit(posted_date).cast("date")
    same = F.col("posted_date").eqNullSafe(day)
    # Jobs without a date come first, then the newest.
    later = F.coalesce(F.col("posted_date") < day, F.col("posted_date").isNotNull() if posted_date is None else F.lit(False))
    after = (same & (F.col("job_id") > job_id)) | later
    page = spark.read.parquet(f"{pages_dir}/first_jobs").where(~after).agg(F.max("page")).first()[0] or 0
    return read_page(spark, pages_dir, page, page + 1).where(after).orderBy("position").limit(page_size)
