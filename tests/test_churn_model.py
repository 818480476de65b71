"""The churn model: one scored row per known customer, and better than chance on held-out customers."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import raw_rows
from tillpoint import jobs
from tillpoint.operators.churn_model import FEATURES, churn_propensity, customer_features, train_churn_model
from tillpoint.plans import pipeline

AS_OF = dt.date(2025, 1, 1)


def test_scores_every_known_customer(spark, sf001):
    cleaned = jobs.cleaned(spark, sf001)
    scored = churn_propensity(cleaned, AS_OF)
    expected = cleaned.filter(F.col("CustomerID").isNotNull() & (F.col("TransactionDate") < F.lit(AS_OF))).select("CustomerID").distinct().count()
    assert scored.count() == expected
    assert scored.select("CustomerID").distinct().count() == expected
    bounds = scored.agg(F.min("Churn_Probability"), F.max("Churn_Probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert scored.columns[: len(FEATURES) + 1] == ["CustomerID", *FEATURES]


def test_held_out_auc_beats_chance(spark, sf001):
    model = train_churn_model(jobs.cleaned(spark, sf001), AS_OF)
    assert model.training_cutoff == dt.date(2024, 7, 1)
    assert model.holdout_auc is not None and model.holdout_auc > 0.6


def test_features_by_hand(spark):
    rows = [(1, dt.date(2024, 1, 1), 10.0), (1, dt.date(2024, 3, 1), 30.0), (2, dt.date(2024, 6, 1), 5.0), (1, dt.date(2025, 2, 1), 99.0)]
    df = spark.createDataFrame(rows, "CustomerID long, TransactionDate date, amount double").select(
        "CustomerID", "TransactionDate", F.col("amount").cast("decimal(10,2)").alias("TransactionAmount"),
        F.lit(0).alias("ReturnFlag"), F.lit(None).cast("decimal(5,2)").alias("DiscountPercent"), F.lit("Online").alias("StoreType"),
    )
    got = {r.CustomerID: r for r in customer_features(df, AS_OF).collect()}
    assert got[1].Recency_Days == (AS_OF - dt.date(2024, 3, 1)).days and got[1].Frequency == 2 and got[1].Monetary == 40.0
    assert got[2].Tenure_Days == (AS_OF - dt.date(2024, 6, 1)).days and got[2].Online_Share == 1.0


def test_histories_without_two_outcomes(spark):
    def scored(*days):
        return churn_propensity(pipeline.clean_sales(raw_rows(spark, [{"CustomerID": i % 20, "TransactionDate": d} for d in days for i in range(40)])).table, AS_OF)

    assert scored().count() == 0 and scored().columns[-2:] == ["Predicted_Churn", "Inactive_Rule"]
    assert {(r.Churn_Probability, r.Predicted_Churn) for r in scored("2023-01-01").collect()} == {(1.0, 1)}
    assert {(r.Churn_Probability, r.Predicted_Churn) for r in scored("2024-12-01").collect()} == {(None, None)}
