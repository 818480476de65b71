"""The skew-safe join of per-key statistics equals a plain left join."""

from pyspark.sql import functions as F

from tillpoint.operators.skew import join_key_stats


def test_hot_null_and_cold_keys(spark):
    # One key holds a third of the rows; some rows have no key.
    rows = [(i, 7 if i % 3 == 0 else (None if i % 11 == 0 else i % 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id long, key long")
    stats = df.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("row_id").alias("s"))
    joined = join_key_stats(df, stats, "key", "n", hot_share=0.01, salts=8)
    plain = df.join(stats, "key", "left").select("row_id", "key", "n", "s")
    assert joined.columns == ["row_id", "key", "n", "s"]
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "xxhash64" in plan
