"""Two experiments into one output folder: splits, balance, predictions and the shared leaderboard."""

import os

from pyspark.sql import functions as F

from riskloom.plans import modeling


def test_experiments_share_a_leaderboard(spark, out_dir):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    modeling.boosting_experiment(spark, data_dir, out_dir)
    board = modeling.forest_baseline_experiment(spark, data_dir, out_dir).collect()
    models = [r["model"] for r in board]
    assert models[-3:] == [modeling.BOOSTED_SMOTE, modeling.FOREST_SMOTE, modeling.FOREST_BASELINE]
    assert len(models) == len(set(models)) and modeling.FOREST_ALIAS not in models

    runs = sorted(d for d in os.listdir(out_dir) if d.startswith("v"))
    assert len(runs) == 2
    for run, names in zip(runs, (["boosted_smote", "forest_smote"], ["forest_baseline"])):
        split = spark.read.parquet(f"{out_dir}/{run}/split_matrix")
        test_users = {r["user_id"] for r in split.filter("is_test").select("user_id").collect()}
        balanced = spark.read.parquet(f"{out_dir}/{run}/balanced")
        assert len({r["count"] for r in balanced.groupBy("label").count().collect()}) == 1
        assert not test_users & {r["user_id"] for r in balanced.select("user_id").distinct().collect()}
        for name in names:
            scored = spark.read.parquet(f"{out_dir}/{run}/predictions/{name}")
            assert sorted(r["user_id"] for r in scored.collect()) == sorted(test_users)
            assert scored.filter(~F.col("probability").between(0, 1)).count() == 0
    top = spark.read.parquet(f"{out_dir}/{runs[0]}/top_features").collect()
    assert [r["feature_rank"] for r in top] == [1, 2, 3, 4, 5]
