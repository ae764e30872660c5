"""Training data without hindsight, and scores from models that never saw the user."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.dates import utc_month
from riskloom.operators import history
from riskloom.plans import modeling
from tests.conftest import scale_dir

FEBRUARY, MARCH, APRIL = (dt.date(2025, m, 1) for m in (2, 3, 4))


def moment(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_late_facts_count_from_their_arrival(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    # Made up for the test: user, transaction, made at, arrived at, amount, fraud flag.
    facts = [
        (1, "a", "2024-11-05", "2024-11-05", 1.0, 0),
        (1, "late", "2025-02-20", "2025-03-09", 10.0, 1),
        (1, "on the cutoff", "2025-02-28", "2025-03-01", 100.0, None),
        (1, "after all months", "2025-04-02", "2025-05-01", 1000.0, 1),
        (9, "unknown user", "2025-02-02", "2025-02-02", 5.0, 1),
        (None, "no user", "2025-02-02", "2025-02-02", 5.0, 1),
    ]
    rows = [(t, u, moment(made), moment(come), amount, flag) for u, t, made, come, amount, flag in facts]
    transactions = spark.createDataFrame(rows, "transaction_id string, user_id long, txn_at timestamp, ingested_at timestamp, amount double, is_fraud int")
    visits = spark.createDataFrame([], schemas.HOSPITAL_VISITS)
    got = history.monthly_measures(users, transactions, visits, FEBRUARY, APRIL).where("user_id = 1").orderBy("cutoff").collect()
    assert [(r["cutoff"], r["total_spent"], r["txn_count"], r["fraud_flags"], r["flagged_in_month"]) for r in got] == [
        (FEBRUARY, 1.0, 1, 0, True),
        (MARCH, 1.0, 1, 0, False),
        (APRIL, 111.0, 3, 1, True),
    ]


def test_months_are_those_of_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([(moment("2025-03-01T00:30:00"),)], "at timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows.select(utc_month(F.col("at"))).first()[0] == MARCH
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_every_user_gets_a_score(spark, out_dir):
    scores = modeling.score_every_user(spark, scale_dir("sf0.01"), out_dir).toPandas().sort_values("risk_rank")
    users = spark.read.parquet(f"{scale_dir('sf0.01')}/user_profiles.parquet").toPandas().set_index("user_id")
    assert sorted(scores["user_id"]) == sorted(users.index)
    assert scores["risk_rank"].tolist() == list(range(1, len(users) + 1))
    assert scores["user_id"].tolist() == scores.sort_values(["probability", "user_id"], ascending=[False, True])["user_id"].tolist()
    assert (scores["label"].isna() == scores["fold"].isna()).all()
    known = scores.dropna(subset="label")
    assert (known["label"] == known["user_id"].map(users["is_fraud_risk"]).astype(int)).all()
    # Area under the ROC curve, by ranks.
    ranks, positive = known["probability"].rank(), known["label"] == 1
    n = positive.sum()
    assert (ranks[positive].sum() - n * (n + 1) / 2) / (n * (~positive).sum()) > 0.6
    assert spark.read.parquet(f"{out_dir}/v00000001/models/all/model/data").count() > 0
