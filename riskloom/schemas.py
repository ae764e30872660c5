"""Declared schemas of the raw tables and of the user exports.

Reading with a declared schema keeps types stable across files and avoids an
inference pass over the data.
"""

from pyspark.sql import types as T

ADDRESS = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
    ]
)

USER_PROFILES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_no", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("tax_number", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("address", ADDRESS),
        T.StructField("segment", T.StringType()),
        T.StructField("employment_status", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("signup_at", T.TimestampType()),
        T.StructField("annual_income", T.DoubleType()),
        T.StructField("is_fraud_risk", T.BooleanType()),
    ]
)

CARD_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("txn_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("card_number", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

HOSPITAL_VISITS = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("admitted_at", T.TimestampType()),
        T.StructField("provider", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("diagnosis_codes", T.ArrayType(T.StringType())),
        T.StructField("hospital_cost", T.DoubleType()),
        T.StructField("record_number", T.StringType()),
        T.StructField("insurance_covered", T.BooleanType()),
        T.StructField("notes", T.StringType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LEADERBOARD_HISTORY = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision_class_1", T.DoubleType()),
        T.StructField("recall_class_1", T.DoubleType()),
        T.StructField("run_note", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# The leaderboard as the jobs store and return it.
LEADERBOARD = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision_class_1", T.DoubleType()),
        T.StructField("recall_class_1", T.DoubleType()),
    ]
)

# Typed columns of a landed user export. Every other export column is text.
EXPORT_TYPES = {"annual_income": T.DoubleType(), "is_fraud_risk": T.BooleanType()}

TABLES = {
    "user_profiles": USER_PROFILES,
    "card_transactions": CARD_TRANSACTIONS,
    "hospital_visits": HOSPITAL_VISITS,
    "landing_lines": LANDING_LINES,
    "drifted_exports": LANDING_LINES,
    "leaderboard_history": LEADERBOARD_HISTORY,
}
