"""Which new questions will soon be closed, from what is known when they are asked."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.plans import analysis
from tagpulse.session import cut_lineage, job_folder

CUTOFF = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
DAYS = 30
#: Tags and users are hashed to so many weights; every step of learning moves them all, from each task.
FEATURES = 1 << 14
#: Each weight is drawn to zero as by this many questions, so that rare tags and users hardly count.
PRIOR_QUESTIONS = 10.0
_LEAST = 1e-6


def closed_soon(days: int = DAYS) -> Column:
    """Whether a question was closed at most ``days`` after its creation, or before it."""
    return F.coalesce(F.col("closed_date") <= F.col("creation_date") + F.make_dt_interval(F.lit(days)), F.lit(False))


def known_when_asked(questions: DataFrame) -> DataFrame:
    """Id, creation date, outcome, and the words that a prediction may use: each tag, and the user."""
    tags = F.transform(F.array_distinct("tags"), lambda t: F.concat(F.lit("tag "), t))
    user = F.when(F.col("user_id") != 0, F.array(F.concat(F.lit("user "), F.col("user_id").cast("string")))).otherwise(F.array().cast("array<string>"))
    return questions.select("id", "creation_date", closed_soon().cast("double").alias("label"), F.concat(tags, user).alias("words"))


def learn(questions: DataFrame) -> PipelineModel | float:
    """A logistic regression over ``words``, or one probability for all where every outcome is the same."""
    n, closed = questions.agg(F.count("label"), F.sum("label")).first()
    if not closed or closed == n:
        return ((closed or 0) + 1) / (n + 2)
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features")
    regression = LogisticRegression(regParam=PRIOR_QUESTIONS / n, standardization=False, maxIter=25)
    return PipelineModel([hashing, regression.fit(hashing.transform(questions))])


def forecast(model: PipelineModel | float, questions: DataFrame) -> DataFrame:
    """``questions`` with their ``close_probability``, above 0 and below 1."""
    if isinstance(model, float):
        return questions.withColumn("close_probability", F.lit(model))
    p = vector_to_array("probability")[1]
    return model.transform(questions).select(*questions.columns, F.least(F.greatest(p, F.lit(_LEAST)), F.lit(1 - _LEAST)).alias("close_probability"))


def log_loss(forecasts: DataFrame) -> float | None:
    """Mean log loss of ``close_probability`` against ``label``; none without rows."""
    right = F.when(F.col("label") == 1, F.col("close_probability")).otherwise(1 - F.col("close_probability"))
    return forecasts.agg(F.avg(-F.log(right))).first()[0]


def run_close_forecast(questions: DataFrame, model_folder: str, cutoff: dt.datetime = CUTOFF) -> tuple[DataFrame, float | None]:
    """Learn from questions whose outcome was known at ``cutoff``, and forecast those asked since.

    Returns the forecasts and their log loss.  The model is stored in
    ``model_folder``, from where ``PipelineModel.load`` reads it for later questions.
    """
    known = cut_lineage(known_when_asked(questions))
    model = learn(known.where(F.col("creation_date") <= F.lit(cutoff - dt.timedelta(days=DAYS))))
    if not isinstance(model, float):
        model.save(model_folder)
    new = forecast(model, known.where(F.col("creation_date") >= F.lit(cutoff)))
    return new, log_loss(new)


def close_forecast(spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """How likely each question asked since ``cutoff`` is closed within thirty days."""
    folder = f"{job_folder(spark, 'close_forecast')}/model"
    return run_close_forecast(analysis.question_latest(spark, source_dir), folder, cutoff)[0].select("id", "close_probability")
