"""Operator behaviour on small, hand-built inputs, odd rows included."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.hashing import sha256_hex
from riskloom.operators import bayes, cohorts, features, masking, rollups
from riskloom.sources import landing

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, tzinfo=UTC)


def _users(spark, rows):
    full = [(u, None, None, None, "0" * 12, None, None, None, None, None, None, T0, inc, risk) for u, inc, risk in rows]
    return spark.createDataFrame(full, schemas.USER_PROFILES)


def _txns(spark, rows):
    full = [(t, u, T0, T0, a, "TRY", f, "m", "c", "pos", None, None) for t, u, a, f in rows]
    return spark.createDataFrame(full, schemas.CARD_TRANSACTIONS)


def _visits(spark, rows):
    full = [(v, u, T0.date(), T0, "p", None, None, c, None, None, None) for v, u, c in rows]
    return spark.createDataFrame(full, schemas.HOSPITAL_VISITS)


@pytest.fixture
def small_tables(spark):
    users = _users(spark, [(1, 50000.0, False), (2, 30000.0, True), (3, None, False), (4, 10000.0, False)])
    txns = _txns(
        spark,
        [("10", 1, 100.0, 0), ("11", 1, 50.5, 1), (None, 2, 20.0, 1), ("13", 3, None, None), ("14", 99, 5.0, 1), ("15", None, 7.0, 1)],
    )
    visits = _visits(spark, [(20, 1, 200.0), (21, 1, 100.0), (22, 3, None)])
    return users, txns, visits


def test_feature_table_rolls_up_joins_and_fills(small_tables):
    users, txns, visits = small_tables
    got = {
        r["user_id"]: (r["annual_income"], r["total_spent"], r["txn_count"], r["fraud_flags"], r["total_hospital_cost"], r["visit_count"])
        for r in features.build_feature_table(users, txns, visits).collect()
    }
    assert got == {
        1: (50000.0, 150.5, 2, 1, 300.0, 2),
        2: (30000.0, 20.0, 0, 1, 0.0, 0),
        3: (0.0, 0.0, 1, 0, 0.0, 1),
        4: (10000.0, 0.0, 0, 0, 0.0, 0),
    }


def test_cohort_summary_orders_risky_first(small_tables):
    users, txns, visits = small_tables
    rows = cohorts.cohort_summary(features.build_feature_table(users, txns, visits)).collect()
    assert [tuple(r) for r in rows] == [(True, 1, 30000.0, 0.0, 1), (False, 3, 20000.0, 100.0, 1)]


def test_rounding_halves_go_away_from_zero(spark):
    df = spark.createDataFrame([(True, 0.125), (True, 0.125), (False, -2.675)], "is_fraud_risk boolean, annual_income double")
    df = df.withColumns({"total_hospital_cost": F.lit(0.0), "fraud_flags": F.lit(0)})
    got = {r["is_fraud_risk"]: r["avg_income"] for r in cohorts.cohort_summary(df).collect()}
    assert got[True] == 0.13
    assert got[False] == -2.68


def test_transaction_rollup_keeps_unknown_users_and_counts_repeats(small_tables, spark):
    _, txns, _ = small_tables
    repeated = txns.unionByName(txns.where(F.col("transaction_id") == "10"))
    got = {r["user_id"]: tuple(r)[1:] for r in rollups.transaction_rollup(repeated).collect()}
    assert got[1] == (250.5, 3, 1)
    assert got[99] == (5.0, 1, 1)
    assert None not in got


def test_fill_audit_counts_invented_values(small_tables):
    users, txns, visits = small_tables
    audit = {r["column_name"]: r["filled_rows"] for r in features.fill_audit(
        features.unfilled_features(users, txns, visits), ["annual_income", "total_spent", "txn_count", "visit_count", "fraud_flags"]
    ).collect()}
    assert audit == {"annual_income": 1, "total_spent": 2, "txn_count": 1, "visit_count": 2, "fraud_flags": 2}


def test_sha256_digests(spark):
    df = spark.createDataFrame([(None, 7, True), ("", None, None), ("abc", None, None), ("é", None, None)], "s string, i long, b boolean")
    got = df.select(
        sha256_hex(F.col("s")).alias("s"), sha256_hex(F.col("i"), df.schema["i"].dataType).alias("i"), sha256_hex(F.col("b"), df.schema["b"].dataType).alias("b")
    ).collect()
    assert got[0]["s"] is None
    assert got[0]["i"] == "7902699be42c8a8e46fbbb4501726517e86b22c56a189f7625a6da49081b2451"
    assert got[0]["b"] == "3cbc87c7681f34db4617feaa2c8801931bc5e42d8d0f560e756dd4cd92885f18"
    assert got[1]["s"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[2]["s"] == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert got[3]["s"] == "4a99557e4033c3539de2eb65472017cad5f9557f7a0625a09f1c3f6e2ba69c4c"


def test_keyword_rule_flags_by_substring(spark):
    df = spark.createDataFrame([], "user_id long, Email string, PHONE_NO string, provider string, account_balance double, name string, address string, amount double")
    assert masking.flagged_columns(df) == ["user_id", "Email", "PHONE_NO", "provider", "account_balance"]


def test_masked_keys_still_join(small_tables):
    users, txns, visits = small_tables
    masked = features.build_feature_table(
        masking.mask_sensitive(users), masking.mask_sensitive(txns), masking.mask_sensitive(visits)
    )
    plain = features.build_feature_table(users, txns, visits)
    assert sorted(r["total_spent"] for r in masked.collect()) == sorted(r["total_spent"] for r in plain.collect())


def test_posterior_golden_values(spark):
    trials = spark.createDataFrame([(1000, 26, 974)], "trials long, successes long, failures long")
    report = {r["metric"]: r["value"] for r in bayes.posterior_report(bayes.beta_posterior(trials)).collect()}
    assert report["Prior Baseline"] == pytest.approx(0.01, abs=1e-15)
    assert report["Posterior Estimate"] == pytest.approx(0.0245454545454545, abs=1e-12)
    assert report["Credible Interval Lower"] == pytest.approx(0.0162513226847731, abs=1e-12)
    assert report["Credible Interval Upper"] == pytest.approx(0.0344731246585001, abs=1e-12)
    percents = [r["percent"] for r in bayes.posterior_percentages(bayes.posterior_report(bayes.beta_posterior(trials))).collect()]
    assert percents == ["1.00%", "2.45%", "1.63%", "3.45%"]


def test_posterior_without_users_is_the_prior(spark):
    empty = spark.createDataFrame([], "is_fraud_risk boolean, total_users long")
    trials = cohorts.trial_counts(empty)
    assert tuple(trials.first()) == (0, 0, 0)
    row = bayes.credible_interval(bayes.beta_posterior(trials)).first()
    assert row["lower"] == pytest.approx(1 - 0.975 ** (1 / 99), rel=1e-9)
    assert row["upper"] == pytest.approx(1 - 0.025 ** (1 / 99), rel=1e-9)


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.LANDING_LINES)


HEADER = "user_id,full_name,Email,PHONE_NO,account_number,city,annual_income,is_fraud_risk,notes"


def test_csv_records_quotes_and_line_breaks(spark):
    # Made-up export lines for the test.
    lines = _lines(
        spark,
        {
            "b.csv": [
                HEADER,
                '007,"Doe, ""JD"" Jane",j@x.example,NA,0001,Izmir,1.5e+04,TRUE,',
                "",
                '8,Ann,a@x.example,,0002,Van,12.5,false,"two',
                'lines, one note"',
                "9,Short,s@x.example",
            ],
            "a.csv": [HEADER],
            "c.CSV": [HEADER, "1,x,y,z,0,c,1,True,"],
            "d.txt": ["not an export"],
        },
    )
    files = [tuple(r) for r in landing.discover_files(lines).orderBy("file_rank").collect()]
    assert files == [("a.csv", 1, True, 1), ("b.csv", 2, False, 6)]
    for chunk in (2, 5, 1000):
        rows, rejects = landing.parse_records(landing.assemble_records(landing.csv_lines(lines), chunk_lines=chunk))
        got = {r["line_no"]: r for r in rows.collect()}
        assert sorted(got) == [2, 4]
        assert got[2]["user_id"] == "007" and got[2]["full_name"] == 'Doe, "JD" Jane' and got[2]["PHONE_NO"] is None
        assert got[2]["annual_income"] == 15000.0 and got[2]["is_fraud_risk"] is True and got[2]["notes"] is None
        assert got[4]["notes"] == "two\nlines, one note" and got[4]["is_fraud_risk"] is False
        bad = [tuple(r) for r in rejects.collect()]
        assert bad == [("b.csv", 6, 3, 9, "9,Short,s@x.example")]


def test_latest_transactions_is_idempotent(spark):
    later = T0 + dt.timedelta(days=2)
    rows = [
        ("t1", 1, T0, T0, 10.0, "TRY", 0, "m", "c", "pos", None, None),
        ("t1", 1, T0, T0, 10.0, "TRY", 0, "m", "c", "pos", None, None),
        ("t1", 1, T0, later, 12.0, "TRY", 0, "m", "c", "pos", None, None),
        ("t2", 2, T0, T0, float("nan"), "TRY", 0, "m", "c", "pos", None, None),
        ("t2", 2, T0, T0, 3.0, "TRY", 0, "m", "c", "pos", None, None),
        (None, 3, T0, T0, 1.0, "TRY", 0, "m", "c", "pos", None, None),
    ]
    df = spark.createDataFrame(rows, schemas.CARD_TRANSACTIONS)
    once = rollups.latest_transactions(df)
    got = {r["transaction_id"]: r["amount"] for r in once.collect()}
    assert got == {"t1": 12.0, "t2": 3.0}
    assert sorted(map(tuple, rollups.latest_transactions(once).collect())) == sorted(map(tuple, once.collect()))


def test_rate_by_group_bounds_bracket_the_mean(spark):
    rows = [("Retail", True)] * 3 + [(" retail", False)] * 40 + [(None, False)] * 5 + [("b", None)]
    df = spark.createDataFrame(rows, "segment string, is_fraud_risk boolean")
    got = {r["group_key"]: r for r in bayes.rate_by_group(df, F.lower(F.trim(F.col("segment")))).collect()}
    assert set(got) == {"retail", None}
    retail = got["retail"]
    assert (retail["users"], retail["risky_users"], retail["posterior_alpha"], retail["posterior_beta"]) == (43, 3, 4.0, 139.0)
    for r in got.values():
        assert r["ci_lower"] < r["posterior_mean"] < r["ci_upper"]


def test_merged_batches_equal_a_full_rebuild(spark, small_tables, out_dir):
    from riskloom.operators import incremental

    users, txns, visits = small_tables
    table = f"{out_dir}/table"
    late = txns.where("user_id = 1")
    incremental.start_table(spark, table, incremental.initial_state(users, txns.where("user_id <> 1 or user_id is null"), visits.limit(0)))
    assert incremental.merge_batch(spark, table, "late-1", transactions=late) is True
    assert incremental.merge_batch(spark, table, "late-1", transactions=late) is False
    assert incremental.merge_batch(spark, table, "late-2", visits=visits) is True
    late.sparkSession.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table}/changes/v00000009-stopped"
    )  # a write that never finished isn't read
    columns = ["user_id", "total_spent", "txn_count", "fraud_flags", "total_hospital_cost", "visit_count"]
    got = incremental.stored_features(spark, table).select(columns).collect()
    full = features.build_feature_table(users, txns, visits).select(columns).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, full))


def test_records_with_quotes_anywhere_match_python_csv(spark):
    import csv
    import random

    rng = random.Random(4)
    # Made-up lines full of stray, doubled and unclosed quotes.
    files = {f"{i}.csv": ["".join(rng.choices('ab,,""', k=rng.randint(0, 7))) for _ in range(25)] for i in range(40)}
    files["long.csv"] = ["a,b", ',"' + 'x""y,' * 20_000 + '"', '5" pipe,1']
    want = set()
    for name, lines in files.items():
        reader, begin = csv.reader(line + "\n" for line in lines), 0
        for fields in reader:
            if fields:
                want.add((name, begin + 1, "\n".join(lines[begin : reader.line_num]), len(fields)))
            begin = reader.line_num
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    records = landing.assemble_records(lines, chunk_lines=4)
    got = records.select("file_name", "line_no", "text", F.size(landing.split_fields(F.col("text")))).collect()
    closed = {r[:2] for r in want if r[0] == "long.csv" or r[2] != "\n".join(files[r[0]][r[1] - 1 :])}
    assert {tuple(r)[:3] for r in got} == {r[:3] for r in want}
    assert {tuple(r) for r in got if tuple(r)[:2] in closed} == {r for r in want if r[:2] in closed}


def test_ingest_from_csv_files(spark, tmp_path):
    from riskloom.plans.ingest import secure_ingest_files

    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up export files for the test.
    (folder / "b_export.csv").write_text(HEADER + "\r\n" + '5,"Lee, Ann",a@x.example,NA,0005,Van,2.5e3,True,"x\r\ny"\r\n9,Bad\r\n', encoding="utf-8")
    (folder / "a_export.csv").write_text(HEADER + "\n", encoding="utf-8")
    (folder / "c_export.CSV").write_text(HEADER + "\n1,x,y,z,0,c,1,True,\n", encoding="utf-8")
    lines = landing.lines_from_files(spark, str(folder))
    assert sorted(tuple(r) for r in landing.discover_files(lines).collect()) == [("a_export.csv", 1, True, 1), ("b_export.csv", 2, False, 4)]
    rows = secure_ingest_files(spark, str(folder), str(tmp_path / "out")).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["full_name"] == "Lee, Ann" and row["notes"] == "x\ny" and row["PHONE_NO"] is None and row["annual_income"] == 2500.0
    import hashlib

    assert row["user_id"] == hashlib.sha256(b"5").hexdigest()
    import os

    assert sorted(d for d in os.listdir(tmp_path / "out" / "v00000001") if d.startswith("secured_")) == [
        "secured_a_export.parquet",
        "secured_b_export.parquet",
    ]


def test_cohort_summary_sql_on_parquet(spark, small_tables, tmp_path):
    users, txns, visits = small_tables
    path = str(tmp_path / "features")
    features.build_feature_table(users, txns, visits).write.parquet(path)
    got = [tuple(r) for r in cohorts.cohort_summary_sql(spark, path).collect()]
    assert got == [(True, 1, 30000.0, 0.0, 1), (False, 3, 20000.0, 100.0, 1)]


def test_ingest_fails_clearly_without_csv_files(spark, tmp_path):
    from riskloom.plans.ingest import secure_ingest_files

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "notes.txt").write_text("not an export\n", encoding="utf-8")
    (folder / "old_export.CSV").write_text(HEADER + "\n", encoding="utf-8")
    with pytest.raises(landing.NoCsvFileError):
        secure_ingest_files(spark, str(folder), str(tmp_path / "out"), first_only=True)


def test_fields_keep_an_empty_first_one_and_very_long_ones(spark):
    from riskloom.sources.landing import split_fields

    long = "x" * 200_000  # made up for the test
    rows = spark.createDataFrame([(",Ann,", 1), (f'a,"{long},""b""",c', 2)], "text string, n int").orderBy("n")
    first, second = [r[0] for r in rows.select(split_fields(F.col("text"))).collect()]
    assert first == ["", "Ann", ""]
    assert second == ["a", f'"{long},""b"""', "c"]


def test_missing_leaderboard_counts_as_empty(spark, out_dir):
    from riskloom.sources import tables

    assert tables.leaderboard_history(spark, out_dir).count() == 0
