"""Predicting at an acute visit whether the patient returns to acute care within 30 days."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprofile.functions.times import DAY, seconds
from tableprofile.plans.patient_history import acute_visits
from tableprofile.session import new_work_dir
from tableprofile.sources.files import stored

CUTOFF = "2022-01-01T00:00:00Z"
# What is known when a visit starts. Counts are skewed, so their logarithms are used.
FEATURES = {
    "visits": "log1p(n_year)",
    "acute_visits": "log1p(n_acute_year)",
    "conditions": "log1p(n_conditions)",
    "medications": "log1p(n_medications)",
    "emergency": "CASE WHEN lower(ENCOUNTERCLASS) = 'emergency' THEN 1D ELSE 0D END",
}


def train_return_model(visits: DataFrame, cutoff: str, path: str) -> LogisticRegressionModel:
    """Fit a logistic regression on the visits before ``cutoff`` and save it to ``path``.

    ``visits`` comes from :func:`acute_visits` with ``ENCOUNTERCLASS``. Only visits whose 30
    days were over before ``cutoff`` take part, so no later record tells whether they returned.
    """
    known = visits.where((seconds(F.col("START")) + 30 * DAY < seconds(F.lit(cutoff))) & F.col("returned").isNotNull())
    rows = known.select(F.col("returned").cast("double").alias("label"), *[F.expr(e).alias(n) for n, e in FEATURES.items()])
    if rows.isEmpty():
        raise ValueError(f"no acute visit has its 30 days before {cutoff}, so there is nothing to learn from")
    model = LogisticRegression(regParam=0.001).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))
    model.write().overwrite().save(path)
    return model


def score_visits(visits: DataFrame, path: str) -> DataFrame:
    """``Id``, ``returned`` and the predicted chance of returning (``score``) for each visit, by the model saved at ``path``."""
    model = LogisticRegressionModel.load(path)
    terms = [F.expr(e) * F.lit(float(w)) for e, w in zip(FEATURES.values(), model.coefficients)]
    return visits.select("Id", "returned", (1 / (1 + F.exp(-reduce(add, terms, F.lit(float(model.intercept)))))).alias("score"))


def acute_return_scores(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, model_path: str | None = None) -> DataFrame:
    """Train on the visits before ``cutoff``, save the model, and score the later visits whose outcome is known."""
    visits = stored(acute_visits(spark, tables_dir, keep=["ENCOUNTERCLASS"]), "visits")
    path = model_path or new_work_dir(spark, "return-model")
    train_return_model(visits, cutoff, path)
    return score_visits(visits.where((seconds(F.col("START")) >= seconds(F.lit(cutoff))) & F.col("returned").isNotNull()), path)
