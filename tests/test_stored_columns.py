"""Columns that no schema declares are audited, masked and kept."""

import hashlib
import os

from pyspark.sql import functions as F

from riskloom.plans import privacy
from tests.conftest import scale_dir


def test_undeclared_columns_are_audited_and_masked(spark, tmp_path):
    for name in privacy.RAW_TABLES:
        os.symlink(f"{scale_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    os.unlink(tmp_path / "user_profiles.parquet")
    profiles = spark.read.parquet(f"{scale_dir('sf0.001')}/user_profiles.parquet")
    # Made-up numbers for the test.
    extended = profiles.select(F.lit("000-11-2222").alias("ssn"), "*", F.lit("blue").alias("colour"))
    extended.write.parquet(str(tmp_path / "user_profiles.parquet"))

    audit = {(r["table_name"], r["column_name"]): r for r in privacy.sensitive_columns(spark, str(tmp_path)).collect()}
    assert audit["user_profiles", "ssn"]["keyword"] == "ssn" and audit["user_profiles", "ssn"]["ordinal"] == 1
    assert not audit["user_profiles", "colour"]["is_sensitive"]
    masked = privacy.mask_profiles(spark, str(tmp_path))
    assert masked.columns == extended.columns
    assert {tuple(r) for r in masked.select("ssn", "colour").collect()} == {(hashlib.sha256(b"000-11-2222").hexdigest(), "blue")}
