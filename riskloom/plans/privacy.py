"""Pseudonymisation jobs: audit, mask and build features on masked keys.

Equal inputs hash to equal digests, so masked user ids still link the tables
and every aggregate over masked data equals the one over raw data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.hashing import sha256_hex
from riskloom.operators import erasure, features, masking, reidentification
from riskloom.operators.joins import materialize
from riskloom.plans.risk_report import risk_posterior_from_features
from riskloom.session import run_dir
from riskloom.sources import landing, sinks, tables

log = logging.getLogger(__name__)

RAW_TABLES = ("user_profiles", "card_transactions", "hospital_visits")
# Profile columns that masking leaves readable, the address by its fields.
READABLE_COLUMNS = (
    "full_name", "tax_number", "date_of_birth", "address.street", "address.city", "address.postal_code",
    "segment", "employment_status", "credit_score", "signup_at", "annual_income", "is_fraud_risk",
)
LANDED_TABLES = ("landing_lines", "drifted_exports")


def sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns stored in the user, transaction and visit tables the keyword rule flags."""
    return masking.sensitive_columns(spark, {name: tables.read_all_columns(spark, data_dir, name) for name in RAW_TABLES})


def _mask_table(spark: SparkSession, data_dir: str, name: str, output_dir: str | None) -> DataFrame:
    out = sinks.job_folder(spark, f"mask_{name}", output_dir)
    masked = masking.mask_sensitive(tables.read_all_columns(spark, data_dir, name), name)
    path = sinks.write_parquet(masked, f"{out}/{name}")
    return spark.read.parquet(path)


def mask_profiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """User profiles with user_id, email, phone_no and account_number hashed, written as Parquet."""
    return _mask_table(spark, data_dir, "user_profiles", output_dir)


def mask_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Card transactions with transaction_id, user_id and card_number hashed, written as Parquet."""
    return _mask_table(spark, data_dir, "card_transactions", output_dir)


def mask_visits(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hospital visits with visit_id, user_id, provider and record_number hashed, written as Parquet."""
    return _mask_table(spark, data_dir, "hospital_visits", output_dir)


def _masked_inputs(spark: SparkSession, data_dir: str, out: str) -> dict[str, DataFrame]:
    """Mask the three raw tables, write the masked copies and read them back."""
    return {name: _mask_table(spark, data_dir, name, out) for name in RAW_TABLES}


def masked_feature_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mask first, then build the feature table on hashed user ids; written as Parquet."""
    out = sinks.job_folder(spark, "masked_feature_table", output_dir)
    # Masking is a projection inside the same plan, ahead of every aggregation.
    masked = {name: masking.mask_sensitive(tables.read_all_columns(spark, data_dir, name), name) for name in RAW_TABLES}
    built = features.build_feature_table(
        masked["user_profiles"], masked["card_transactions"], masked["hospital_visits"]
    ).select(
        "user_id",
        "email",
        "phone_no",
        "account_number",
        "annual_income",
        "is_fraud_risk",
        "total_spent",
        "txn_count",
        "fraud_flags",
        "total_hospital_cost",
        "visit_count",
    )
    path = sinks.write_parquet(built, f"{out}/masked_feature_table")
    return spark.read.parquet(path)


def masked_risk_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The risk report end to end on masked data: masked copies, feature table,
    cohort summary and posterior report are all written, none with a raw identifier."""
    out = sinks.job_folder(spark, "masked_risk_report", output_dir)
    masked = _masked_inputs(spark, data_dir, out)
    built = features.build_feature_table(masked["user_profiles"], masked["card_transactions"], masked["hospital_visits"])
    written = spark.read.parquet(sinks.write_parquet(built, f"{out}/feature_table"))
    _, report = risk_posterior_from_features(spark, written, out)
    return report


def _stored_table(spark: SparkSession, store: str, name: str, first: DataFrame) -> DataFrame:
    """Newest version of a table in ``store``; ``first`` is stored where there is none yet."""
    path = f"{store}/{name}"
    if not sinks.committed_versions(spark, path):
        sinks.write_versioned(spark, first, path)
    return sinks.read_versioned(spark, path)


def erase_users(spark: SparkSession, data_dir: str, requests: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Erase the users of ``requests`` (``user_id``) from all stored tables; reports the rows removed for each.

    ``output_dir`` holds the raw, landed and masked tables and the feature table, each
    as a versioned table. Those it lacks are first taken from ``data_dir``. Every table
    gets a new version without the users, complete or not at all; tables in which
    nothing is left to erase keep theirs. So a stopped erasure is finished by running
    it again, and a run after that removes nothing. Earlier versions still hold the
    users until their owner deletes them.
    """
    store = output_dir or run_dir(spark, "erase_users")
    keys = materialize(requests.select("user_id").where(F.col("user_id").isNotNull()).distinct())
    digests = keys.select(sha256_hex(F.col("user_id"), keys.schema["user_id"].dataType).alias("user_id"))
    raw = {name: _stored_table(spark, store, name, tables.read_all_columns(spark, data_dir, name)) for name in RAW_TABLES}
    landed = {name: _stored_table(spark, store, name, tables.read_all_columns(spark, data_dir, name)) for name in LANDED_TABLES}
    built = features.build_feature_table(*raw.values())
    derived = {"feature_table": (_stored_table(spark, store, "feature_table", built), keys)}
    for name in RAW_TABLES:
        masked = _stored_table(spark, store, f"masked_{name}", masking.mask_sensitive(raw[name], name))
        derived[f"masked_{name}"] = masked, digests

    records = {name: materialize(landing.records_of_users(lines).join(keys, "user_id", "left_semi")) for name, lines in landed.items()}
    counted = {
        "profile_rows": erasure.rows_per_key(raw["user_profiles"], keys, "profile_rows"),
        "transaction_rows": erasure.rows_per_key(raw["card_transactions"], keys, "transaction_rows"),
        "visit_rows": erasure.rows_per_key(raw["hospital_visits"], keys, "visit_rows"),
        "landed_records": erasure.rows_per_key(records["landing_lines"].unionByName(records["drifted_exports"]), keys, "landed_records"),
    }
    report = keys
    for found in counted.values():
        report = report.join(found, "user_id", "left")
    report = materialize(report.select("user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counted]))

    def replace(name: str, kept: DataFrame, removed: DataFrame) -> None:
        if removed.isEmpty():
            log.info("nothing to erase from %s", name)
        else:
            log.info("wrote %s", sinks.write_versioned(spark, kept, f"{store}/{name}"))

    # Derived tables go first, so that none outlasts its source.
    for name, (rows, of_users) in derived.items():
        replace(name, erasure.without_keys(rows, of_users), rows.join(of_users, "user_id", "left_semi"))
    for name, lines in landed.items():
        replace(name, erasure.without_records(lines, records[name]), records[name])
    for name, rows in raw.items():
        replace(name, erasure.without_keys(rows, keys), rows.join(keys, "user_id", "left_semi"))
    return report


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users each readable profile column, and each pair of them, still singles out."""
    columns = {name.split(".")[-1]: F.col(name) for name in READABLE_COLUMNS}
    return reidentification.singled_out(tables.users(spark, data_dir), columns)
