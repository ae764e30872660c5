"""Exports with differing headers, compared with Python's own CSV reader."""

import csv
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from riskloom.functions.hashing import matching_keyword
from riskloom.plans import ingest
from riskloom.sources import landing
from tests.conftest import scale_dir

COLUMNS = ["user_id", "full_name", "email", "phone_no", "account_number", "city", "annual_income", "is_fraud_risk", "notes"]


def masked(name, value):
    value = None if value in ("", "NA") else value
    return hashlib.sha256(value.encode()).hexdigest() if value is not None and matching_keyword(name) else value


def read_plainly(lines):
    """(file, first line, named values) of every record with as many fields as its header."""
    files = {}
    for row in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        files.setdefault(row["file_name"], []).append(row["line"])
    for file, texts in files.items():
        reader = csv.reader([t + "\n" for t in texts])
        header, start = [c.lower() for c in next(reader)], reader.line_num + 1
        for record in reader:
            if len(record) == len(header):
                yield file, start, {c: masked(c, v) for c, v in zip(header, record)}
            start = reader.line_num + 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_drifted_exports_match_a_plain_reader(spark, out_dir, scale):
    lines = spark.read.parquet(f"{scale_dir(scale)}/drifted_exports.parquet").collect()
    got = {(r["file_name"], r["line_no"]): r for r in ingest.secure_drifted_exports(spark, scale_dir(scale), out_dir).collect()}
    expected = {(file, start): values for file, start, values in read_plainly(lines)}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        row = got[key]
        for name in COLUMNS:
            value = values.pop(name, None)
            if name == "annual_income" and value is not None:
                value = float(value)
            if name == "is_fraud_risk" and value is not None:
                value = value.lower() == "true"
            assert row[name] == value, (key, name)
        assert [tuple(e) for e in row["extras"]] == sorted(values.items())

    headers = {r["file_name"]: r["line"].lower().split(",") for r in lines if r["line_no"] == 1}
    for file, columns in headers.items():
        table = spark.read.parquet(os.path.join(out_dir, "v00000001", ingest.secured_name(file)))
        assert sorted(table.columns) == sorted(columns)
        assert table.count() == sum(k[0] == file for k in expected)


def test_text_behind_a_closing_quote_is_kept(spark):
    tokens = ['"x"tail', '"a""b"', '"a', 'b"c"', '""', "", "NA", '"p"q"r"']  # made up for the test
    rows = spark.createDataFrame(list(enumerate(tokens)), "n int, token string").orderBy("n")
    got = [r[0] for r in rows.select(landing.unquote_column(F.col("token"))).collect()]
    assert got == ["xtail", 'a"b', '"a', 'b"c"', "", None, None, 'pq"r"']
