"""A learned approval model for loan applications (Spark ML).

Applications are deduplicated by ``Application_ID`` (an id whose rows
disagree is left out), split into training and held-out sets by a seeded
hash of the id, which does not depend on how the data is partitioned, and
scored with a one-hot logistic regression.  Null is a category of its own
in every feature.  Training is distributed: each optimiser step is one pass
of tree-aggregated gradients over the cached training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

FEATURES = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Credit_History",
            "Property_Area", "Income"]
MISSING = "(missing)"
RESULT_SCHEMA = "Application_ID string, approval_probability double, predicted_status string, actual_status string"


def unique_applications(loans: DataFrame) -> DataFrame:
    """One row per ``Application_ID`` whose copies all agree."""
    versions = loans.groupBy(*loans.columns).count()
    return (versions.groupBy("Application_ID")
            .agg(F.count(F.lit(1)).alias("_versions"),
                 F.any_value(F.struct(*[c for c in loans.columns if c != "Application_ID"]))
                 .alias("_row"))
            .where(F.col("_versions") == 1)
            .select("Application_ID", "_row.*"))


def model_input(loans: DataFrame) -> DataFrame:
    """Features as text with nulls named, and a 0/1 label for Y/N statuses."""
    feats = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in FEATURES]
    return (unique_applications(loans).where(F.col("Application_Status").isin("Y", "N"))
            .select("Application_ID", *feats, "Application_Status",
                    (F.col("Application_Status") == "Y").cast("double").alias("label")))


def holdout_flag(seed: int, share_percent: int = 20):
    """True for about ``share_percent`` % of ids, chosen by a seeded hash."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("Application_ID")), F.lit(100)) < share_percent


def approval_stages(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    indexed = [f"{c}_idx" for c in FEATURES]
    encoded = [f"{c}_vec" for c in FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter),
    ])


def train(train_rows: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """The fitted model, as saved in the shared folder.

    A freshly fitted model holds on to its training session, which Spark cannot
    send to executors once the session has observed a write; a saved one does not.
    """
    path = work_dir(train_rows.sparkSession, "loan_approval_model")
    approval_stages(reg_param).fit(train_rows).save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Application_ID, approval_probability, predicted_status, actual_status."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select(
        "Application_ID", p.alias("approval_probability"),
        F.when(p >= threshold, "Y").otherwise("N").alias("predicted_status"),
        F.col("Application_Status").alias("actual_status"))


def loan_approval_model(loans: DataFrame, seed: int = 7, holdout_percent: int = 20) -> DataFrame:
    """Train on about 80 % of the applications and score the rest.

    Without applications to learn from there is no model and no row.
    """
    data = model_input(loans)
    held = holdout_flag(seed, holdout_percent)
    training = data.where(~held)
    if training.groupBy("label").count().count() == 0:
        return data.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return score(train(training), data.where(held))
