"""Churn propensity: a logistic regression over the churn view's features.

The view is used in its counted form (distinct rows with copies), so the k^5 multiplication is
never materialised. Every customer carries a total training weight of 1, shared among its
distinct view rows in proportion to their copies: the multiplication is a join artifact, and a
customer with many repeated child rows must not outweigh the rest. Each customer's score is the
same weighted mean of the predicted churn probability over its view rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import stage
from . import feed_reports as fr

NUMERIC = ["age", "tenure_months", "monthly_charges", "total_call_minutes", "data_usage_gb",
           "customer_service_calls", "customer_feedback_score", "payment_failures"]
FLAGS = ["multiple_lines", "family_plan", "premium_support"]
CATEGORIES = ["gender", "plan_type", "device_type"]


def features(view: DataFrame) -> DataFrame:
    """Numeric features as doubles, flags as 0/1, text categories trimmed and lower-cased, and the
    row's share of its customer's copies as weight."""
    totals = view.groupBy("customer_id").agg(F.sum("copies").alias("_total"))
    view = view.join(totals, "customer_id")
    share = (F.col("copies").cast("double") / F.col("_total").cast("double"))
    cols = [F.col("customer_id"), share.alias("weight"),
            F.col("churn").cast("double").alias("label")]
    cols += [F.col(c).cast("double").alias(c) for c in NUMERIC]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FLAGS]
    cols += [F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown")).alias(c) for c in CATEGORIES]
    return view.select(*cols)


def pipeline(reg: float = 0.01) -> Pipeline:
    filled = [c + "_f" for c in NUMERIC]
    stages = [Imputer(inputCols=NUMERIC, outputCols=filled, strategy="median")]
    idx = [c + "_i" for c in CATEGORIES]
    stages.append(StringIndexer(inputCols=CATEGORIES, outputCols=idx, handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=idx, outputCols=[c + "_v" for c in CATEGORIES], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=filled + FLAGS + [c + "_v" for c in CATEGORIES], outputCol="features",
                                  handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                     maxIter=50, regParam=reg, standardization=True))
    return Pipeline(stages=stages)


def train(view: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit on the labelled view rows (churn not null)."""
    return pipeline(reg).fit(features(view).where(F.col("label").isNotNull()))


def score_customers(model: PipelineModel, view: DataFrame) -> DataFrame:
    """customer_id, churn_score (weighted mean probability), view_rows and churned_share."""
    scored = model.transform(features(view)).withColumn("p", vector_to_array("probability")[1])
    rows = view.groupBy("customer_id").agg(F.sum("copies").alias("view_rows"))
    per = scored.groupBy("customer_id").agg(
        (F.sum(F.col("p") * F.col("weight")) / F.sum("weight")).alias("churn_score"),
        (F.sum(F.col("label") * F.col("weight")) / F.sum(F.when(F.col("label").isNotNull(), F.col("weight"))))
        .alias("churned_share"))
    return per.join(rows, "customer_id").select("customer_id", "churn_score", "view_rows", "churned_share")


def holdout_auc(view: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> float:
    """Area under ROC on customers held out from training (split by customer, not by row)."""
    customers = view.select("customer_id").distinct()
    train_c, test_c = customers.randomSplit([1 - test_fraction, test_fraction], seed)
    model = train(view.join(train_c, "customer_id", "left_semi"))
    test = features(view.join(test_c, "customer_id", "left_semi")).where(F.col("label").isNotNull())
    pred = model.transform(test)
    return BinaryClassificationEvaluator(labelCol="label", weightCol="weight").evaluate(pred)


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the churn view of the loaded feed and score every customer in it."""
    view = stage(spark, fr.churn_analysis(spark, data_dir), "churn-view")
    model = train(view)
    return score_customers(model, view)
