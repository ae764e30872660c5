"""Erased users are gone from every stored table, and all others stay as they were."""

import csv
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom.plans import privacy
from riskloom.sources import sinks
from tests.conftest import scale_dir

TABLES = [*privacy.RAW_TABLES, *privacy.LANDED_TABLES]


def landed_plainly(lines):
    """(file, first line, last line, user id) of each landed record that has a numeric user id."""
    files = {}
    for row in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        if row["file_name"].lower().endswith(".csv"):
            files.setdefault(row["file_name"], []).append(row["line"])
    for file, texts in files.items():
        reader = csv.reader([t + "\n" for t in texts])
        place, start = [c.lower() for c in next(reader)].index("user_id"), reader.line_num + 1
        for record in reader:
            if len(record) > place and record[place].isascii() and record[place].isdigit():
                yield file, start, reader.line_num, int(record[place])
            start = reader.line_num + 1


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_erasure(spark, out_dir, scale):
    data_dir = scale_dir(scale)
    before = {name: spark.read.parquet(f"{data_dir}/{name}.parquet").collect() for name in TABLES}
    requested = {r["user_id"] for r in before["user_profiles"] if r["user_id"] % 20 == 0}
    requests = spark.createDataFrame([(u,) for u in requested], "user_id long")
    report = {r["user_id"]: tuple(r)[1:] for r in privacy.erase_users(spark, data_dir, requests, out_dir).collect()}

    rows = [Counter(r["user_id"] for r in before[name]) for name in privacy.RAW_TABLES]
    records = [(name, *record) for name in privacy.LANDED_TABLES for record in landed_plainly(before[name])]
    landed = Counter(user for *_, user in records)
    assert report == {u: (*[n[u] for n in rows], landed[u]) for u in requested}

    gone = {(name, file, n) for name, file, start, stop, user in records if user in requested for n in range(start, stop + 1)}
    for name in privacy.RAW_TABLES:
        kept = sinks.read_versioned(spark, f"{out_dir}/{name}").collect()
        assert Counter(map(str, kept)) == Counter(str(r) for r in before[name] if r["user_id"] not in requested)
        assert sinks.read_versioned(spark, f"{out_dir}/masked_{name}").count() == len(kept)
    for name in privacy.LANDED_TABLES:
        kept = sinks.read_versioned(spark, f"{out_dir}/{name}").collect()
        assert set(kept) == {r for r in before[name] if (name, r["file_name"], r["line_no"]) not in gone}
    built = sinks.read_versioned(spark, f"{out_dir}/feature_table")
    assert built.where(F.col("user_id").isin(list(requested))).count() == 0

    again = privacy.erase_users(spark, data_dir, requests, out_dir)
    assert {tuple(r)[1:] for r in again.collect()} == {(0, 0, 0, 0)}


def test_stored_digests_take_little_more_than_their_bits(spark, out_dir):
    digests = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("user_id"))
    path = sinks.write_versioned(spark, digests.coalesce(1), f"{out_dir}/masked")
    stored = sum(file.stat().st_size for file in Path(path).glob("*.parquet"))
    assert stored < 20_000 * 32 * 1.2
