"""Salary estimate: learn US-dollar minimum salary from title, country, seniority, remote.

A Spark ML pipeline: title words (maximal runs of letters or digits) hashed
into a fixed-width vector, one-hot country and seniority, the remote flag,
and a regularised linear regression.  Postings with a salary are split by a
hash of their key into training rows and held-out rows; every posting,
including those without a salary, gets an estimate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_SHARE = 0.2


def _features() -> list:
    return [
        RegexTokenizer(inputCol="_title", outputCol="_words", pattern=r"[\p{L}\p{Nd}]+",
                       gaps=False, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_title_vec", numFeatures=1 << 12),
        StringIndexer(inputCols=["country", "seniority"], outputCols=["_c_idx", "_s_idx"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_c_idx", "_s_idx"], outputCols=["_c_vec", "_s_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["_title_vec", "_c_vec", "_s_vec", "_remote"], outputCol="features"),
    ]


def _prepare(trusted: DataFrame) -> DataFrame:
    # A stable fraction in [0, 1) from the posting key decides the split.
    u = F.xxhash64(F.to_json(F.struct("id", "country"))).bitwiseAND(F.lit(0x7FFFFFFF).cast("bigint")) \
        / F.lit(float(1 << 31))
    split = (F.when(F.col("salary_min_usd").isNull(), F.lit("unlabeled"))
             .when(u < HOLDOUT_SHARE, F.lit("holdout")).otherwise(F.lit("train")))
    return trusted.select(
        "id", "country", "seniority", "salary_min_usd",
        F.coalesce(F.col("title"), F.lit("")).alias("_title"),
        F.col("is_remote").cast("double").alias("_remote"),
        split.alias("split"))


def fit_salary_model(trusted: DataFrame, reg: float = 0.1) -> PipelineModel:
    train = _prepare(trusted).where(F.col("split") == "train")
    lr = LinearRegression(featuresCol="features", labelCol="salary_min_usd", regParam=reg,
                          elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*_features(), lr]).fit(train)


def salary_estimates(trusted: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Every posting with its actual and estimated US-dollar minimum salary and split."""
    model = model or fit_salary_model(trusted)
    scored = model.transform(_prepare(trusted))
    return scored.select("id", "country", "seniority", "salary_min_usd",
                         F.col("prediction").alias("estimated_salary_min_usd"), "split")


def holdout_error(estimates: DataFrame) -> DataFrame:
    """Mean absolute error on held-out rows, next to that of predicting the training mean."""
    train_mean = estimates.where(F.col("split") == "train").agg(F.avg("salary_min_usd")).first()[0]
    h = estimates.where(F.col("split") == "holdout")
    return h.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("estimated_salary_min_usd") - F.col("salary_min_usd"))).alias("model_mae"),
        F.avg(F.abs(F.lit(train_mean) - F.col("salary_min_usd"))).alias("mean_mae"))
