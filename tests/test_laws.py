"""Laws the jobs without reference SQL must satisfy on the regular tables."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.plans import ingest, modeling, risk_report
from riskloom.sources import tables
from tests.conftest import scale_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def data_dir():
    return scale_dir(SF)


def test_exact_split_laws(spark, data_dir):
    split = modeling.train_test_split(spark, data_dir)
    n = tables.users(spark, data_dir).count()
    assert split.count() == n == split.select("user_id").distinct().count()
    assert split.where("is_test").count() == math.ceil(n / 5)
    again = {r["user_id"]: r["is_test"] for r in modeling.train_test_split(spark, data_dir).collect()}
    assert again == {r["user_id"]: r["is_test"] for r in split.collect()}


def test_bernoulli_split_laws(spark, data_dir):
    split = modeling.approx_train_test_split(spark, data_dir)
    n = split.count()
    assert n == split.select("user_id").distinct().count()
    assert abs(split.where("is_test").count() - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_smote_laws(spark, data_dir, out_dir):
    balanced = modeling.smote_oversample(spark, data_dir, out_dir)
    counts = {r["label"]: r["count"] for r in balanced.groupBy("label").count().collect()}
    assert len(set(counts.values())) == 1
    split = spark.read.parquet(f"{out_dir}/v00000001/split_matrix")
    train_ids = split.where("not is_test").select("user_id")
    originals = balanced.where("not is_synthetic")
    assert originals.count() == train_ids.count()
    assert originals.join(split.where("is_test"), "user_id", "left_semi").count() == 0
    features = [c for c in balanced.columns if c not in ("user_id", "parent_user_id", "neighbour_user_id", "label", "is_synthetic")]
    synthetic = balanced.where("is_synthetic")
    parents = originals.select(F.col("user_id").alias("parent_user_id"), *[F.col(c).alias(f"x_{c}") for c in features])
    neighbours = originals.select(F.col("user_id").alias("neighbour_user_id"), *[F.col(c).alias(f"y_{c}") for c in features])
    joined = synthetic.join(parents, "parent_user_id").join(neighbours, "neighbour_user_id")
    assert joined.count() == synthetic.count()
    for r in joined.collect():
        steps = [
            (r[c] - r[f"x_{c}"]) / (r[f"y_{c}"] - r[f"x_{c}"])
            for c in features
            if abs(r[f"y_{c}"] - r[f"x_{c}"]) > 1e-9 * max(1.0, abs(r[f"x_{c}"]))
        ]
        assert all(-1e-9 <= u <= 1 + 1e-9 for u in steps)
        assert max(steps) - min(steps) < 1e-6 if steps else True


def test_posterior_laws(spark, data_dir):
    report = {r["metric"]: r["value"] for r in risk_report.risk_posterior(spark, data_dir).collect()}
    assert report["Credible Interval Lower"] < report["Posterior Estimate"] < report["Credible Interval Upper"]
    users = tables.users(spark, data_dir)
    n, s = users.count(), users.where("is_fraud_risk").count()
    assert report["Posterior Estimate"] == pytest.approx((1 + s) / (100 + n), rel=1e-12)
    for r in risk_report.risk_rate_by_segment(spark, data_dir).collect():
        assert r["ci_lower"] < r["posterior_mean"] < r["ci_upper"]


def _python_parse(lines):
    """Brute-force reference: Python's csv module over each file's text."""
    import csv
    import io

    files = {}
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        files.setdefault(r["file_name"], []).append(r["line"])
    rows, rejects = {}, {}
    for name, text_lines in files.items():
        reader = csv.reader(io.StringIO("\n".join(text_lines)), strict=False)
        header = None
        while True:
            start = reader.line_num + 1
            try:
                fields = next(reader)
            except StopIteration:
                break
            if not fields:
                continue
            if header is None:
                header = fields
                continue
            if len(fields) != len(header):
                rejects[(name, start)] = len(fields)
            else:
                rows[(name, start)] = dict(zip(header, fields))
    return rows, rejects


def test_ingest_matches_python_csv(spark, data_dir):
    lines = tables.landing_lines(spark, data_dir).where(F.col("file_name").endswith(".csv")).collect()
    expected_rows, expected_rejects = _python_parse(lines)
    got_rows = {(r["file_name"], r["line_no"]): r for r in ingest.csv_scan(spark, data_dir).collect()}
    got_rejects = {(r["file_name"], r["line_no"]): r["field_count"] for r in ingest.csv_quarantine(spark, data_dir).collect()}
    assert got_rejects == expected_rejects
    assert sorted(got_rows) == sorted(expected_rows)

    def value(text):
        return None if text in ("", "NA") else text

    for k, raw in expected_rows.items():
        got = got_rows[k]
        for c in ("user_id", "full_name", "Email", "PHONE_NO", "account_number", "city", "notes"):
            assert got[c] == value(raw[c]), (k, c)
        income = value(raw["annual_income"])
        assert got["annual_income"] == (float(income) if income is not None else None)
        flag = value(raw["is_fraud_risk"])
        assert got["is_fraud_risk"] == ({"true": True, "false": False}.get(flag.lower()) if flag else None)
    assert ingest.secure_ingest_all(spark, data_dir).count() == len(expected_rows)


def test_merchant_rates_cover_every_flagged_latest_transaction(spark, data_dir):
    from riskloom.operators import rollups

    rates = risk_report.merchant_fraud_rates(spark, data_dir)
    latest = rollups.latest_transactions(tables.transactions(spark, data_dir)).where("is_fraud is not null")
    totals = rates.agg(F.sum("transactions"), F.sum("fraud_transactions")).first()
    assert tuple(totals) == (latest.count(), latest.where("is_fraud = 1").count())
    assert rates.select("merchant_key").distinct().count() == rates.count()
    for r in rates.collect():
        assert r["ci_lower"] < r["posterior_mean"] < r["ci_upper"]


def test_channel_rates_count_each_latest_transaction(spark, data_dir):
    rows = risk_report.channel_fraud_rates(spark, data_dir).collect()
    ids = tables.transactions(spark, data_dir).where("transaction_id is not null").select("transaction_id").distinct().count()
    assert sum(r["transactions"] for r in rows) >= ids
    assert len({(r["channel"], r["currency"]) for r in rows}) == len(rows)
    assert all(r["ci_lower"] < r["posterior_mean"] < r["ci_upper"] for r in rows)


def test_sql_on_parquet_equals_the_cohort_summary_and_runs_again(spark, data_dir, out_dir):
    want = risk_report.cohort_summary(spark, data_dir).collect()
    for _ in range(2):
        assert risk_report.sql_on_parquet(spark, data_dir, output_dir=out_dir).collect() == want
