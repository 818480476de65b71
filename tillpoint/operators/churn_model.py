"""Churn propensity: a model of which known customers will stop buying.

The six-month inactivity rule only says who *has* stopped.  This model
learns from the past who *will*: features describe each customer's
history up to a cut-off date (recency, frequency, spend, tenure, returns,
discounts, channel), and the label says whether the customer bought
nothing in the ``horizon_months`` after it.  Training uses the cut-off
one horizon before ``as_of``, so its labels are fully observed; the
fitted model then scores every customer's history up to ``as_of``.

Features are one aggregation per customer and the model is Spark ML's
logistic regression, so both scale with the cluster.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "Recency_Days",
    "Frequency",
    "Monetary",
    "Avg_Order_Value",
    "Tenure_Days",
    "Return_Rate",
    "Avg_Discount",
    "Online_Share",
]


def _months_before(day: dt.date, months: int) -> dt.date:
    month = day.month - months
    year = day.year + (month - 1) // 12
    month = (month - 1) % 12 + 1
    last = [31, 29 if year % 4 == 0 and (year % 100 != 0 or year % 400 == 0) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    return dt.date(year, month, min(day.day, last[month - 1]))


def customer_features(df: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per known customer, features of the dated purchases before ``cutoff``."""
    history = df.filter(F.col("CustomerID").isNotNull() & (F.col("TransactionDate") < F.lit(cutoff)))
    amount = F.col("TransactionAmount").cast("double")
    return history.groupBy("CustomerID").agg(
        F.datediff(F.lit(cutoff), F.max("TransactionDate")).cast("double").alias("Recency_Days"),
        F.count(F.lit(1)).cast("double").alias("Frequency"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("Monetary"),
        F.coalesce(F.avg(amount), F.lit(0.0)).alias("Avg_Order_Value"),
        F.datediff(F.lit(cutoff), F.min("TransactionDate")).cast("double").alias("Tenure_Days"),
        F.avg(F.col("ReturnFlag").cast("double")).alias("Return_Rate"),
        F.coalesce(F.avg(F.col("DiscountPercent").cast("double")), F.lit(0.0)).alias("Avg_Discount"),
        F.avg(F.when(F.lower(F.trim(F.col("StoreType"))) == "online", 1.0).otherwise(0.0)).alias("Online_Share"),
    )


def churn_labels(df: DataFrame, cutoff: dt.date, horizon_months: int) -> DataFrame:
    """Customers with history before ``cutoff``, labelled 1 when they bought nothing
    in the following ``horizon_months`` months."""
    end = F.add_months(F.lit(cutoff), horizon_months)
    after = (
        df.filter(F.col("CustomerID").isNotNull() & (F.col("TransactionDate") >= F.lit(cutoff)) & (F.col("TransactionDate") < end))
        .select("CustomerID")
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    features = customer_features(df, cutoff)
    return features.join(after, "CustomerID", "left").withColumn(
        "label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)
    ).drop("_active")


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


@dataclass
class ChurnModel:
    """``model`` is None where the histories show only one outcome, whose probability is then ``constant``,
    or none at all, which leaves ``constant`` None, too."""

    model: PipelineModel | None
    training_cutoff: dt.date
    holdout_auc: float | None
    constant: float | None = None


def train_churn_model(df: DataFrame, as_of: dt.date, horizon_months: int = 6, holdout_share: float = 0.2) -> ChurnModel:
    """Fit on histories up to ``as_of`` minus one horizon; report the area under the ROC
    curve on customers held out of the fit (chosen by a hash of the customer)."""
    cutoff = _months_before(as_of, horizon_months)
    labelled = churn_labels(df, cutoff, horizon_months)
    bucket = F.pmod(F.xxhash64("CustomerID"), F.lit(100))
    train = labelled.filter(bucket >= int(holdout_share * 100))
    holdout = labelled.filter(bucket < int(holdout_share * 100))
    outcomes = [r["label"] for r in train.select("label").distinct().collect()]
    if len(outcomes) < 2:
        return ChurnModel(None, cutoff, None, *outcomes)
    model = _pipeline().fit(train)
    scored = model.transform(holdout)
    auc = None
    if scored.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    return ChurnModel(model, cutoff, auc)


def churn_propensity(df: DataFrame, as_of: dt.date, horizon_months: int = 6) -> DataFrame:
    """Every known customer with history before ``as_of``, with the features, the
    probability of buying nothing in the next ``horizon_months`` months, the
    predicted class, and whether the inactivity rule already calls them churned.
    Probability and class are NULL if no history is old enough to learn from."""
    fitted = train_churn_model(df, as_of, horizon_months)
    current = customer_features(df, as_of)
    if fitted.model:
        scored = fitted.model.transform(current).withColumn("chance", vector_to_array("probability")[1])
    else:
        scored = current.withColumn("chance", F.lit(fitted.constant).cast("double")).withColumn("prediction", F.col("chance"))
    inactive_since = _months_before(as_of, horizon_months)
    return scored.select(
        "CustomerID",
        *FEATURES,
        F.col("chance").alias("Churn_Probability"),
        F.col("prediction").cast("int").alias("Predicted_Churn"),
        # Last purchase strictly before as_of minus the horizon, as in the inactivity rule.
        (F.col("Recency_Days") > F.lit((as_of - inactive_since).days)).alias("Inactive_Rule"),
    )
