"""Katz backoff language model over pairs of words of a corpus.

A word seen after the word before it has its Good-Turing discounted share there.
The freed mass goes to the other words by their overall share, and in the same
way from there to the one type of all unknown words. Both backoff weights are
normalised exactly.

Texts are dealt into slices. Each slice reports its distinct word pairs once,
they are counted over the whole corpus, and only counts that differ from the
slice's own go back to it. So neither the tables nor any word's occurrences ever
meet in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import text_slices
from riskloom.llm.words import hash_words, mix
from riskloom.session import run_dir

DISCOUNTED_COUNTS = 5
TRUSTED = DISCOUNTED_COUNTS + 1  # counts from here on are not discounted
END_OF_TEXT = -1  # the token that closes a text, and the history of the next text's first word
GROUP_DOCUMENTS = 3000
TABLE_PARTITIONS = 16
_SPREAD = np.uint64(0xA0761D6478BD642F)


def discounts(count_of_counts: Mapping[int, int]) -> list[float]:
    """Factors for counts 0 to ``TRUSTED``; larger counts are trusted, as the last one is.

    Katz's Good-Turing factors, or 1 where the counts of counts don't allow them.
    """
    n = [count_of_counts.get(r, 0) for r in range(TRUSTED + 1)]
    factors = [1.0] * (TRUSTED + 1)
    rest = TRUSTED * n[-1] / n[1] if n[1] else 1.0
    for r in range(1, TRUSTED):
        if n[r] and rest < 1:
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
            factors[r] = factor if 0 < factor <= 1 else 1.0
    return factors


def _discounted(count: Column, factors: list[float]) -> Column:
    return count * F.get(F.array(*map(F.lit, factors)), F.least(count, F.lit(TRUSTED)).cast("int"))


def _scale(total: Column, kept: Column) -> Column:
    """Factor from discounted counts to shares that leaves one count's worth at least to unseen words."""
    return F.least(F.lit(1.0), total / (total + 1) * total / kept) / total


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (hashes) of all texts with their ends, the token before each, and where texts start."""
    words = hash_words(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], END_OF_TEXT)
    before = np.append(END_OF_TEXT, tokens[:-1])[: len(tokens)]
    return tokens, before, words.offsets + np.arange(len(words.offsets))


def _pairs(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(words.view(np.uint64) ^ mix(histories.view(np.uint64) * _SPREAD)).view(np.int64)


def count_words(training: DataFrame) -> DataFrame:
    """``word`` (hash) and ``total`` over all texts."""

    def run(batches):
        for part in text_slices(batches):
            words, n = np.unique(_tokens(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "total"])

    return training.select("text").mapInArrow(run, "word bigint, total bigint").groupBy("word").agg(F.sum("total").alias("total"))


def _distinct_words(group: pa.Table) -> pa.Table:
    found = [np.unique(_tokens(part.column("text"))[0]) for part in text_slices(group.to_batches())]
    words = np.unique(np.concatenate(found))
    return pa.table({"slice": pa.array(np.full(len(words), group.column("slice")[0].as_py())), "word": pa.array(words)})


class _Lookup:
    """Values by key; of a repeated key, the first counts. Missing keys give the defaults."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self.keys, first = np.unique(keys, return_index=True)
        self.values = [v[first] for v in values]

    def find(self, wanted: np.ndarray, *defaults: float) -> list[np.ndarray]:
        if not len(self.keys):
            return [np.full(len(wanted), d) for d in defaults]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        return [np.where(found, v[at], d) for v, d in zip(self.values, defaults)]


def _slice_pairs(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word pairs of a slice: key, history, word and the count in its training texts."""
    keys, histories, words, counts = [], [], [], []
    for part in text_slices(group.to_batches()):
        tokens, before, starts = _tokens(part.column("text"))
        trained = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), np.diff(starts))
        found, first, at = np.unique(_pairs(before, tokens), return_index=True, return_inverse=True)
        keys.append(found)
        histories.append(before[first])
        words.append(tokens[first])
        counts.append(np.bincount(at, trained, len(found)).astype(np.int64))
    found, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)
    return found, np.concatenate(histories)[first], np.concatenate(words)[first], total


def _report_pairs(group: pa.Table, known: pa.Table) -> pa.Table:
    pairs, histories, words, own = _slice_pairs(group)
    totals = _Lookup(known.column("word").to_numpy(), known.column("total").to_numpy()).find(words, 0)[0]
    place = np.full(len(pairs), group.column("slice")[0].as_py())
    names = ["slice", "pair", "history", "own", "total"]
    return pa.Table.from_arrays([pa.array(v) for v in (place, pairs, histories, own, totals)], names)


def _count_pairs(texts: DataFrame, known: DataFrame, overall: Column) -> DataFrame:
    """Two kinds of rows from one shuffle of the slices' word pairs.

    ``history``: by history ``key``, how many pairs occur 1 to ``TRUSTED`` - 1 times
    (``few``), the summed counts of the others (``n``) and the overall share of all
    words seen there (``lower``). ``pair``: for a ``slice``, the corpus-wide count ``n``
    of a pair ``key``, where it isn't the slice's own.
    """
    usage = texts.groupBy("slice").cogroup(known.groupBy("slice"))
    usage = usage.applyInArrow(_report_pairs, "slice bigint, pair bigint, history bigint, own bigint, total bigint")
    order = Window.partitionBy("pair").orderBy("slice")
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = usage.withColumns({"place": F.row_number().over(order), "n": F.sum("own").over(everywhere)})
    few = F.array(*[F.count_if(F.col("n") == r) for r in range(1, TRUSTED + 1)])
    by_history = counted.filter("place = 1 and n > 0").groupBy(F.col("history").alias("key")).agg(
        few.alias("few"),
        F.sum(F.when(F.col("n") > TRUSTED, F.col("n")).otherwise(0)).alias("n"),
        F.sum(overall).alias("lower"),
    )
    # Naming all columns keeps both halves on the same shuffle, which Spark then runs once.
    changed = counted.filter("n != own and place is not null and history is not null and total is not null")
    return by_history.withColumn("kind", F.lit("history")).unionByName(
        changed.select("slice", F.col("pair").alias("key"), "n", F.lit("pair").alias("kind")), allowMissingColumns=True
    )


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows of ``docs`` that aren't ``held_out`` and score all of them.

    One row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (the closing token
    included), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one smoothed word frequencies) and ``score`` (this model), both log10
    probabilities of the whole text with all unknown words as one type. Null texts
    count as empty. Where ``held_out`` is null, the row is trained on.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "backoff_lm")
    groups = docs.count() // GROUP_DOCUMENTS + 1
    texts = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    ).withColumn("slice", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)))

    words = count_words(texts.filter(~F.col("held_out"))).withColumn("part", F.pmod("word", F.lit(TABLE_PARTITIONS)))
    words.write.partitionBy("part").parquet(f"{folder}/words")
    # Without training texts there are no files to take the columns from.
    words = spark.read.schema("word bigint, total bigint").parquet(f"{folder}/words")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    few = words.filter(F.col("total") <= TRUSTED).groupBy("total").count().collect()
    factors = discounts({r["total"]: r["count"] for r in few})
    kept = n_tokens - sum(r["total"] * r["count"] * (1 - factors[r["total"]]) for r in few)
    keep = min(1.0, n_tokens / (n_tokens + 1) * n_tokens / kept) / n_tokens if n_tokens else 0.0
    unknown = 1 - keep * kept

    wanted = texts.groupBy("slice").applyInArrow(_distinct_words, "slice bigint, word bigint")
    wanted.join(words, "word").write.parquet(f"{folder}/slice_words")
    known = spark.read.schema("slice bigint, word bigint, total bigint").parquet(f"{folder}/slice_words")
    overall = _discounted(F.col("total"), factors) * keep
    _count_pairs(texts, known, overall).write.partitionBy("kind").parquet(f"{folder}/pairs")
    schema = "slice bigint, key bigint, n bigint, few array<bigint>, lower double, kind string"
    pairs = spark.read.schema(schema).parquet(f"{folder}/pairs")

    histories = pairs.filter("kind = 'history'")
    sums = histories.agg(*[F.sum(F.get("few", F.lit(r - 1))).alias(str(r)) for r in range(1, TRUSTED + 1)]).first()
    pair_factors = discounts({r: sums[str(r)] or 0 for r in range(1, TRUSTED + 1)})
    kinds = [F.get("few", F.lit(r - 1)) * r for r in range(1, TRUSTED + 1)]
    seen = sum(kinds, F.col("n"))
    pair_mass = sum((k * pair_factors[r] for r, k in enumerate(kinds, 1)), F.col("n").cast("double"))
    weights = histories.select(F.col("key").alias("word"), "lower", seen.alias("seen"), pair_mass.alias("mass"))
    weights = weights.withColumn("scale", _scale(F.col("seen"), F.col("mass"))).select(
        "word", "scale", ((1 - F.col("scale") * F.col("mass")) / F.greatest(1 - F.col("lower"), F.lit(1e-12))).alias("backoff")
    )
    facts = known.join(weights, "word", "left").select("slice", F.col("word").alias("key"), F.col("total").alias("n"), "scale", "backoff")
    facts = facts.withColumn("is_pair", F.lit(False)).unionByName(
        pairs.filter("kind = 'pair'").select("slice", "key", "n", F.lit(True).alias("is_pair")), allowMissingColumns=True
    )
    factor_of, pair_factor_of = np.array(factors), np.array(pair_factors)

    def score(group: pa.Table, facts: pa.Table) -> pa.Table:
        is_pair = facts.column("is_pair").to_numpy()
        keys, n = facts.column("key").to_numpy(), facts.column("n").to_numpy()
        scale, backoff = (facts.column(c).to_numpy()[~is_pair] for c in ("scale", "backoff"))
        totals = _Lookup(keys[~is_pair], n[~is_pair], np.nan_to_num(scale), np.nan_to_num(backoff, nan=1.0))
        own, _, _, own_counts = _slice_pairs(group)
        counts = _Lookup(np.append(keys[is_pair], own), np.append(n[is_pair], own_counts))
        out = []
        for part in text_slices(group.to_batches()):
            tokens, before, starts = _tokens(part.column("text"))
            total = totals.find(tokens, 0, 0.0, 1.0)[0]
            _, scale, backoff = totals.find(before, 0, 0.0, 1.0)
            count = counts.find(_pairs(before, tokens), 0)[0]
            lower = np.where(total > 0, total * factor_of[np.minimum(total, TRUSTED)] * keep, unknown)
            seen = count * pair_factor_of[np.minimum(count, TRUSTED)] * scale
            logs = np.log10(np.where(count > 0, seen, backoff * lower))
            base = np.log10((total + 1) / (n_tokens + n_words + 1))
            n_known, logs, base = (np.add.reduceat(v, starts[:-1]) for v in ((total > 0).astype(np.int64), logs, base))
            columns = [part.column("doc_id"), part.column("held_out"), pa.array(np.diff(starts)), pa.array(n_known)]
            columns += [pa.array(np.full(part.num_rows, n_tokens, np.int64)), pa.array(base), pa.array(logs)]
            names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
            out.append(pa.Table.from_arrays(columns, names))
        return pa.concat_tables(out)

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return texts.groupBy("slice").cogroup(facts.groupBy("slice")).applyInArrow(score, schema)
