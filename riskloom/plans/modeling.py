"""Model jobs: prepare once, balance, train, score and record.

feature table ─> model matrix ─> exact split ─┬─> train ─> SMOTE ─> forest / boosted trees ─> scores ─> leaderboard
                                              └─> test ───────────────────────────────────┘

Preparation results are written to the shared work folder and read back, so
every model reuses them and a lost executor never forces a recomputation of
the whole chain.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import encoding, folds, history, leaderboard, models, smote, split
from riskloom.operators.metrics import scorecard
from riskloom.operators.ranking import global_row_number
from riskloom.operators.tree_search import forest_neighbours
from riskloom.plans.risk_report import feature_frame
from riskloom.session import run_dir
from riskloom.sources import sinks, tables

log = logging.getLogger(__name__)

KEY = "user_id"
LABEL = "label"
TARGET = "is_fraud_risk"
SEED = 42
TEST_FRACTION = 0.2
NEIGHBOURS = 5
FOLDS = 5
# Boosting rounds grown at first and at most, and those without improvement after which it stops.
ROUNDS, PATIENCE = (30, 100), 10
# Columns that similar users are found by.
LIKENESS = ["credit_score", "annual_income", "total_spent", "txn_count", "fraud_flags", "total_hospital_cost", "visit_count"]
# Months that the monthly training set covers, by their first days.
FIRST_MONTH, LAST_MONTH = dt.date(2025, 2, 1), dt.date(2026, 12, 1)

FOREST_BASELINE = "Random Forest (Baseline)"
FOREST_SMOTE = "Random Forest + SMOTE"
BOOSTED_SMOTE = "Gradient-Boosted Trees + SMOTE"
FOREST_ALIAS = "Random Forest"

PROFILE_CATEGORIES = ["segment", "employment_status", "is_fraud_risk"]


def label_column(c: F.Column) -> F.Column:
    """1 when the risk flag is true, else 0 (null counts as 0)."""
    return F.when(c, 1).otherwise(0).cast("int")


def text_feature_columns(features: DataFrame) -> list[str]:
    """Non-numeric feature columns (key and target excluded), in table order."""
    return [
        f.name
        for f in features.schema.fields
        if f.name not in (KEY, TARGET) and not isinstance(f.dataType, T.NumericType)
    ]


def build_model_matrix(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matrix, dictionary): key, label, then every feature as a number; text
    columns label-encoded over all rows, numeric gaps zero-filled."""
    texts = text_feature_columns(features)
    dictionary = encoding.fit_label_encoder(features, texts)
    encoded = encoding.encode(features, dictionary, texts, KEY)
    numeric = {f.name: f.dataType for f in features.schema.fields}
    columns = []
    for name in features.columns:
        if name in (KEY, TARGET):
            continue
        c = F.col(name)
        if name in texts:
            columns.append(c.cast("long").alias(name))
        elif isinstance(numeric[name], (T.DoubleType, T.FloatType)):
            columns.append(F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).alias(name))
        else:
            columns.append(F.coalesce(c, F.lit(0).cast(numeric[name])).alias(name))
    matrix = encoded.select(F.col(KEY), label_column(F.col(TARGET)).alias(LABEL), *columns)
    return matrix, dictionary


def model_features(matrix: DataFrame) -> list[str]:
    return [c for c in matrix.columns if c not in (KEY, LABEL)]


@dataclass
class Prepared:
    matrix: DataFrame
    train: DataFrame
    test: DataFrame
    features: list[str]
    out: str


def prepare(spark: SparkSession, data_dir: str, out: str) -> Prepared:
    """Feature table, model matrix and exact split, written once and read back."""
    matrix, dictionary = build_model_matrix(feature_frame(spark, data_dir))
    sinks.write_parquet(dictionary, f"{out}/encoding_dictionary")
    matrix = spark.read.parquet(sinks.write_parquet(matrix, f"{out}/model_matrix"))
    assignment = split.exact_split(matrix, KEY, TEST_FRACTION, SEED)
    labelled = matrix.join(assignment, KEY)
    labelled = spark.read.parquet(sinks.write_parquet(labelled, f"{out}/split_matrix"))
    train = labelled.where(~F.col("is_test")).drop("is_test")
    test = labelled.where(F.col("is_test")).drop("is_test")
    return Prepared(matrix, train, test, model_features(matrix), out)


def balance(spark: SparkSession, prepared: Prepared, approximate: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """SMOTE on the training rows only, written and read back."""
    balanced, report = smote.smote(prepared.train, prepared.features, KEY, LABEL, NEIGHBOURS, SEED, approximate=approximate)
    name = "balanced_approximate" if approximate else "balanced"
    balanced = spark.read.parquet(sinks.write_parquet(balanced, f"{prepared.out}/{name}"))
    if report is not None:
        report = spark.read.parquet(sinks.write_parquet(report, f"{prepared.out}/neighbour_recall"))
    return balanced, report


def with_class_weights(rows: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Add n / (k * n_c) per row; the weight table has one row per class."""
    weights = split.class_weights(rows, LABEL).select(F.col("label").alias(LABEL), F.col("weight").alias(weight_col))
    return rows.join(F.broadcast(weights), LABEL)


def _fit_and_score(spark, estimator, train, prepared: Prepared, name: str) -> DataFrame:
    model = models.fit(estimator, train, prepared.features)
    models.save(model, f"{prepared.out}/models/{name}")
    scored = models.predict(model, prepared.test, prepared.features, KEY, LABEL)
    return spark.read.parquet(sinks.write_parquet(scored, f"{prepared.out}/predictions/{name}"))


def score_forest_baseline(spark, prepared: Prepared, balanced: DataFrame) -> DataFrame:
    train = with_class_weights(balanced)
    return _fit_and_score(spark, models.random_forest(100, SEED, weight_col="weight"), train, prepared, "forest_baseline")


def score_forest_smote(spark, prepared: Prepared, balanced: DataFrame) -> DataFrame:
    return _fit_and_score(spark, models.random_forest(100, SEED), balanced, prepared, "forest_smote")


def score_boosted(spark, prepared: Prepared, balanced: DataFrame) -> DataFrame:
    return _fit_and_score(spark, models.boosted_trees(100, 0.1, 5, SEED), balanced, prepared, "boosted_smote")


# ---- jobs -----------------------------------------------------------------


def model_matrix(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The numeric model matrix; its encoding dictionary is written beside it."""
    out = sinks.job_folder(spark, "model_matrix", output_dir)
    matrix, dictionary = build_model_matrix(feature_frame(spark, data_dir))
    sinks.write_parquet(dictionary, f"{out}/encoding_dictionary")
    return spark.read.parquet(sinks.write_parquet(matrix, f"{out}/model_matrix"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding dictionary of the categorical profile columns."""
    return encoding.fit_label_encoder(tables.users(spark, data_dir), PROFILE_CATEGORIES)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact seeded split of the users: ceil(0.2 n) in test."""
    return split.exact_split(tables.users(spark, data_dir), KEY, TEST_FRACTION, SEED)


def approx_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle-free split: each user in test independently with probability 0.2."""
    return split.bernoulli_split(tables.users(spark, data_dir), KEY, TEST_FRACTION, SEED)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency class weights of the user labels."""
    users = tables.users(spark, data_dir).select(label_column(F.col(TARGET)).alias(LABEL))
    return split.class_weights(users, LABEL)


def _balanced_output(balanced: DataFrame, features: list[str]) -> DataFrame:
    return balanced.select(
        KEY, f"parent_{KEY}", f"neighbour_{KEY}", LABEL, "is_synthetic", *[F.col(c).cast("double") for c in features]
    )


def smote_oversample(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Training users balanced with SMOTE (exact five nearest neighbours)."""
    prepared = prepare(spark, data_dir, sinks.job_folder(spark, "smote_oversample", output_dir))
    balanced, _ = balance(spark, prepared)
    return _balanced_output(balanced, prepared.features)


def approx_smote_oversample(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """SMOTE with approximate neighbour search; the measured recall is written
    beside the result and logged."""
    prepared = prepare(spark, data_dir, sinks.job_folder(spark, "approx_smote_oversample", output_dir))
    balanced, report = balance(spark, prepared, approximate=True)
    if report is not None:
        for row in report.collect():
            log.info("neighbour recall %s", row.asDict())
    return _balanced_output(balanced, prepared.features)


def forest_predictions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Class-weighted 100-tree forest on SMOTE-balanced training users, scored on test users."""
    prepared = prepare(spark, data_dir, sinks.job_folder(spark, "forest_predictions", output_dir))
    balanced, _ = balance(spark, prepared)
    return score_forest_baseline(spark, prepared, balanced)


def weighted_forest_predictions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Class-weighted 100-tree forest on the imbalanced training users, scored on test users."""
    prepared = prepare(spark, data_dir, sinks.job_folder(spark, "weighted_forest_predictions", output_dir))
    train = with_class_weights(prepared.train)
    return _fit_and_score(spark, models.random_forest(100, SEED, weight_col="weight"), train, prepared, "forest_weighted")


def boosted_predictions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Gradient-boosted trees on SMOTE-balanced training users, scored on test users."""
    prepared = prepare(spark, data_dir, sinks.job_folder(spark, "boosted_predictions", output_dir))
    balanced, _ = balance(spark, prepared)
    return score_boosted(spark, prepared, balanced)


def _boosted_importance(spark, prepared: Prepared) -> DataFrame:
    balanced, _ = balance(spark, prepared)
    score_boosted(spark, prepared, balanced)
    return models.feature_importance(spark, f"{prepared.out}/models/boosted_smote", prepared.features)


def boosted_feature_importance(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean-gain and total-gain importance of every feature in the boosted model."""
    prepared = prepare(spark, data_dir, sinks.job_folder(spark, "boosted_feature_importance", output_dir))
    return _boosted_importance(spark, prepared)


def top_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The five features with the highest mean-gain importance."""
    prepared = prepare(spark, data_dir, sinks.job_folder(spark, "top_features", output_dir))
    return models.top_features(_boosted_importance(spark, prepared), 5)


def _scorecards(scored: dict[str, DataFrame]) -> DataFrame:
    cards = [scorecard(df, name) for name, df in scored.items()]
    out = cards[0]
    for extra in cards[1:]:
        out = out.unionByName(extra)
    return out.withColumn("_ord", F.monotonically_increasing_id())


def _record(
    spark, prepared: Prepared, data_dir: str, scored: dict[str, DataFrame], aliases: tuple[str, ...], output_dir: str | None
) -> DataFrame:
    """Upsert the scores into the leaderboard, which all runs into one ``output_dir`` share."""
    cards = _scorecards(scored).coalesce(1).orderBy("_ord").drop("_ord")
    cards = spark.createDataFrame(cards.collect(), cards.schema)  # a few rows, one per model
    return leaderboard.store_upsert(
        spark, f"{output_dir or prepared.out}/leaderboard", cards, aliases, seed_rows=tables.leaderboard_history(spark, data_dir)
    )


def forest_baseline_experiment(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the balanced, class-weighted forest, score it and upsert its
    leaderboard row (replacing its own and the older "Random Forest" row)."""
    prepared = prepare(spark, data_dir, sinks.job_folder(spark, "forest_baseline_experiment", output_dir))
    log.info("training rows before balancing: %d", prepared.train.count())
    balanced, _ = balance(spark, prepared)
    log.info("training rows after balancing: %d", balanced.count())
    scored = {FOREST_BASELINE: score_forest_baseline(spark, prepared, balanced)}
    return _record(spark, prepared, data_dir, scored, (FOREST_ALIAS,), output_dir)


def boosting_experiment(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train boosted trees and an unweighted forest on balanced rows, upsert
    both rows, and write the five most important features as a side table."""
    prepared = prepare(spark, data_dir, sinks.job_folder(spark, "boosting_experiment", output_dir))
    balanced, _ = balance(spark, prepared)
    boosted = score_boosted(spark, prepared, balanced)
    importance = models.feature_importance(spark, f"{prepared.out}/models/boosted_smote", prepared.features)
    sinks.write_parquet(models.top_features(importance, 5), f"{prepared.out}/top_features")
    scored = {BOOSTED_SMOTE: boosted, FOREST_SMOTE: score_forest_smote(spark, prepared, balanced)}
    return _record(spark, prepared, data_dir, scored, (), output_dir)


def model_leaderboard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All three models from one shared, balanced preparation, recorded together."""
    prepared = prepare(spark, data_dir, sinks.job_folder(spark, "model_leaderboard", output_dir))
    balanced, _ = balance(spark, prepared)
    scored = {
        FOREST_BASELINE: score_forest_baseline(spark, prepared, balanced),
        FOREST_SMOTE: score_forest_smote(spark, prepared, balanced),
        BOOSTED_SMOTE: score_boosted(spark, prepared, balanced),
    }
    return _record(spark, prepared, data_dir, scored, (FOREST_ALIAS,), output_dir)


def _fit_on_fold(spark: SparkSession, train: DataFrame, rows: DataFrame, features: list[str], out: str) -> DataFrame:
    """(user_id, fold, label, probability) of ``rows`` from a balanced forest fitted on ``train`` and saved in ``out``.

    A class of fewer than two rows can't be balanced and is only weighted. Without
    rows of both classes there is nothing to learn: the probability is then the share of class 1.
    """
    counts = {r[LABEL]: r["count"] for r in train.groupBy(LABEL).count().collect()}
    if len(counts) < 2:
        return rows.select(KEY, "fold", F.col(LABEL), F.lit(float(1 in counts)).alias("probability"))
    if min(counts.values()) > 1:
        train, _ = smote.smote(train, features, KEY, LABEL, NEIGHBOURS, SEED)
        train = spark.read.parquet(sinks.write_parquet(train, f"{out}/balanced"))
    model = models.fit(models.random_forest(100, SEED, weight_col="weight"), with_class_weights(train), features)
    models.save(model, f"{out}/model")
    scored = models.predict(model, rows, features, KEY, LABEL).select(KEY, "probability")
    return rows.select(KEY, "fold", LABEL).join(scored, KEY)


def score_every_user(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Risk score and rank of every user, from a forest that never saw that user.

    Labelled users are dealt into five folds, each scored by a forest fitted on the
    other four. Users without a label are scored by the forest of all labelled
    users, which stays in ``models/all`` for users to come.
    """
    out = sinks.job_folder(spark, "score_every_user", output_dir)
    matrix, dictionary = build_model_matrix(feature_frame(spark, data_dir))
    sinks.write_parquet(dictionary, f"{out}/encoding_dictionary")
    labels = tables.users(spark, data_dir).select(KEY, F.col(TARGET).cast("int").alias(LABEL))
    dealt = folds.balanced_folds(labels.where(F.col(LABEL).isNotNull()), KEY, FOLDS, SEED)
    rows = matrix.drop(LABEL).join(labels, KEY).join(dealt, KEY, "left")
    rows = spark.read.parquet(sinks.write_parquet(rows, f"{out}/model_matrix"))
    features = model_features(matrix)

    def score(name: str, train: DataFrame, unseen: DataFrame) -> DataFrame:
        return _fit_on_fold(spark, train, unseen, features, f"{out}/models/{name}")

    labelled = rows.where(F.col("fold").isNotNull())
    scored = folds.cross_fit(labelled, rows.where(F.col("fold").isNull()), FOLDS, score)
    scored = spark.read.parquet(sinks.write_parquet(scored, f"{out}/scores"))
    ranked = global_row_number(scored, [F.desc("probability"), F.asc(KEY)], name="risk_rank")
    return ranked.select(KEY, "fold", LABEL, "probability", "risk_rank")


def monthly_training_set(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each user's measures as known at the start of each month, and whether fraud was flagged in it.

    Written as the next version of ``<output_dir>/monthly_training_set``, which replaces the earlier one for readers.
    """
    out = f"{output_dir or run_dir(spark, 'monthly_training_set')}/monthly_training_set"
    measures = history.monthly_measures(
        tables.users(spark, data_dir), tables.transactions(spark, data_dir), tables.visits(spark, data_dir), FIRST_MONTH, LAST_MONTH
    )
    sinks.write_versioned(spark, measures, out)
    return sinks.read_versioned(spark, out)


def look_alike_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """For every risky user the five most similar users not known to be risky, for investigators to review.

    Users are compared by the Euclidean distance over the standardised ``LIKENESS``
    columns. The search is approximate; its measured recall is logged.
    """
    out = sinks.job_folder(spark, "look_alike_users", output_dir)
    users = spark.read.parquet(sinks.write_parquet(feature_frame(spark, data_dir).select(KEY, TARGET, *LIKENESS), f"{out}/features"))
    stats = users.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in LIKENESS for f in (F.avg, F.stddev_pop)]).first()
    scaled = []
    for c in LIKENESS:
        mean, spread = stats[f"avg_{c}"], stats[f"stddev_pop_{c}"]
        scaled.append((F.col(c) - F.lit(mean)) / F.lit(spread) if spread else F.lit(0.0))
    points = users.select(F.col(KEY).alias("key"), F.array(*scaled).alias("f"), F.col(TARGET).alias("asks"), (~F.col(TARGET)).alias("answers"))
    found, report = forest_neighbours(points, NEIGHBOURS, SEED)
    log.info("look-alike search: %s", report)
    found = found.select(
        F.col("key").alias(KEY), F.col("nb_rank").alias("similarity_rank"), F.col("nb_key").alias("candidate_user_id"), F.col("dist").alias("distance")
    )
    return spark.read.parquet(sinks.write_parquet(found, f"{out}/look_alikes"))


def boosting_round_curve(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Logarithmic loss of boosted trees after each round, on the rows they are fitted on and on validation users.

    A fifth of the training users validates, the others are balanced and fitted on;
    test users play no part. Growth stops when ten rounds in a row bring no new lowest
    validation loss. The model as of the best round is kept in ``models/best_round``.
    """
    out = sinks.job_folder(spark, "boosting_round_curve", output_dir)
    prepared = prepare(spark, data_dir, out)
    dealt = split.exact_split(prepared.train, KEY, TEST_FRACTION, SEED).withColumnRenamed("is_test", "validates")
    train = spark.read.parquet(sinks.write_parquet(prepared.train.join(dealt, KEY), f"{out}/validation_split"))
    validation = train.where("validates")
    fitting, _ = smote.smote(train.where("not validates").drop("validates"), prepared.features, KEY, LABEL, NEIGHBOURS, SEED)
    fitting = spark.read.parquet(sinks.write_parquet(fitting, f"{out}/balanced"))

    # A longer run repeats the rounds of a shorter one, so most runs end early.
    for rounds in ROUNDS:
        model = models.fit(models.boosted_trees(rounds, 0.1, 5, SEED), fitting, prepared.features)
        losses = models.loss_per_round(model, validation, prepared.features)
        grown = models.rounds_until_settled(losses, PATIENCE)
        if grown < rounds:
            break
    losses = losses[:grown]
    best = losses.index(min(losses)) + 1
    models.save(models.fit(models.boosted_trees(best, 0.1, 5, SEED), fitting, prepared.features), f"{out}/models/best_round")
    fit_losses = models.loss_per_round(model, fitting, prepared.features)
    curve = [(n, fit, loss, n == best) for n, (fit, loss) in enumerate(zip(fit_losses, losses), 1)]
    curve = spark.createDataFrame(curve, "round int, fit_loss double, validation_loss double, is_best boolean")
    return spark.read.parquet(sinks.write_parquet(curve, f"{out}/round_curve"))
