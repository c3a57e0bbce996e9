"""Large inputs are dealt out evenly over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.plans import tip_model


def test_training_rows_are_dealt_evenly(spark, monkeypatch):
    monkeypatch.setattr(tip_model, "TRAINING_ROWS_PER_TASK", 100)
    train = spark.range(0, 5000, 1, 1).select((F.col("id") % 7).alias("label"))
    dealt = tip_model.training_parts(train, 5000)
    sizes = [row["count"] for row in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 200
    assert dealt.groupBy("label").count().exceptAll(train.groupBy("label").count()).isEmpty()
