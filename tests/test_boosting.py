"""Boosted trees: the same as those of Spark ML, from blocks that keep a row small."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from tripmart.operators import boosting

FEATURES = ["a", "b", "c"]


def made_up_rows(spark, n):
    rng = np.random.default_rng(5)
    a, b, c = rng.normal(size=n), rng.integers(0, 5, n), rng.exponential(size=n).round(1)
    label = 3 * np.sin(2 * a) + b * c + rng.normal(size=n) * 0.3
    return spark.createDataFrame([tuple(map(float, row)) for row in zip(a, b, c, label)], "a double, b double, c double, label double").repartition(3)


def test_trees_predict_what_spark_ml_predicts(spark):
    rows = made_up_rows(spark, 3000).cache()
    ours = rows.withColumn("ours", boosting.fit(rows, FEATURES, "label", trees=6, depth=4, bins=64, step=0.2, seed=7).predicted(*FEATURES))
    gbt = GBTRegressor(featuresCol="v", labelCol="label", predictionCol="theirs", maxIter=6, maxDepth=4, maxBins=64, seed=7, lossType="absolute", stepSize=0.2)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="v")
    found = gbt.fit(vectors.transform(rows)).transform(vectors.transform(ours)).select("ours", "theirs").toPandas()
    assert np.abs(found.ours - found.theirs).max() < 1e-4


def test_a_row_in_training_takes_a_byte_a_feature_and_four_for_its_gap(spark):
    rows = made_up_rows(spark, 2000)
    ends = [boosting.borders(np.arange(9.0), 64)] * 3
    blocks = boosting._blocks(rows, FEATURES, "label", ends).collect()
    assert sum(bins.nbytes + gaps.nbytes for bins, gaps in blocks) == 2000 * (len(FEATURES) + 4)


def test_training_needs_rows(spark):
    with pytest.raises(ValueError, match="no rows"):
        boosting.fit(made_up_rows(spark, 10).where("a > 100"), FEATURES, "label", trees=1, depth=1, bins=8, step=0.2, seed=7)
