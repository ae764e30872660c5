"""Allow or block pages by their URL.

Written rules decide first. Where none fits, naive Bayes does: it learns from
the pages that rules decide, and reads the words of host and path. Words that
are written together in a host are told apart by the most probable split under
the word frequencies of the pages themselves (Viterbi search).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import broadcast_if_small, materialize

LONGEST_WORD = 20
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, and paths that begin as in ``rule``."""

    verdict: str
    rule: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(found, pattern, 1), upper, upper.lower()), F.regexp_extract(found, pattern, 2)


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words that make up ``name``; unseen ones lose a factor ten a letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = []
        for start in range(max(0, end - LONGEST_WORD), end):
            seen = counts.get(name[start:end], 0)
            cost = math.log(total + 1) - (math.log(seen) if seen else -(end - start) * math.log(10))
            ways.append((best[start][0] + cost, start))
        best.append(min(ways))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def split_hosts(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """``host`` and ``host_words`` for every distinct host, given ``word`` and ``n``."""
    total = word_counts.agg(F.sum("n")).first()[0] or 0
    labels = F.filter(F.split("host", r"[^\p{L}]+"), lambda w: w != "")
    places = F.flatten(
        F.transform(
            labels,
            lambda w: F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.length(w)),
                    lambda i: F.transform(
                        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length(w) - i + 1)), lambda n: F.substring(w, i, n)
                    ),
                )
            ),
        )
    )
    parts = hosts.select("host", F.explode(F.array_distinct(places)).alias("word")).join(word_counts, "word")
    seen = parts.groupBy("host").agg(F.collect_list(F.struct("word", "n")).alias("seen"))

    def run(batches):
        for batch in batches:
            words = []
            for names, known in zip(batch.column("labels").to_pylist(), batch.column("seen").to_pylist()):
                counts = {item["word"]: item["n"] for item in known or []}
                words.append([w for name in names for w in split_name(name, counts, total)])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(words, pa.list_(pa.string()))], ["host", "host_words"])

    rows = hosts.select("host", labels.alias("labels")).join(seen, "host", "left")
    return rows.mapInArrow(run, "host string, host_words array<string>")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``score``.

    ``pages`` has ``page_id``, ``url`` and ``html``; the latter only supplies word
    frequencies. ``score`` is the log-odds of allow. Without any pages that rules
    decide, it is 0; 0 and more allows. One row per input row.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda r: -len(r.rule))
    first = F.coalesce(
        F.lit(None).cast("string"), *[F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.rule)) for r in longest]
    )
    ruled = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("rule") == r.rule, F.lit(r.verdict)) for r in longest])
    path_words = F.array_remove(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "/0/"), r"[^\p{L}0-9]+"), "")
    judged = parsed.withColumn("rule", first).withColumn("ruled", ruled).withColumn("path_words", path_words)
    groups = materialize(judged.groupBy("host", "path_words", "ruled").agg(F.count("*").alias("n")))

    words = F.explode(F.split(F.lower(F.coalesce("html", F.lit(""))), r"[^\p{L}]+")).alias("word")
    word_counts = materialize(pages.select(words).filter(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")))
    hosts = materialize(split_hosts(groups.select("host").distinct(), word_counts))
    tokens = groups.join(hosts, "host").select(
        "host", "path_words", "ruled", "n", F.concat("host_words", "path_words").alias("tokens")
    )

    by_verdict = lambda v: F.coalesce(F.sum(F.when(F.col("ruled") == v, F.col("n"))), F.lit(0))
    known = tokens.filter("ruled is not null")
    token_counts = materialize(
        known.select("ruled", "n", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(by_verdict(ALLOW).alias("allowed"), by_verdict(BLOCK).alias("blocked"))
    )
    allowed, blocked, kinds = token_counts.agg(
        F.coalesce(F.sum("allowed"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0)), F.count("*")
    ).first()
    pages_allowed, pages_blocked = known.agg(by_verdict(ALLOW), by_verdict(BLOCK)).first()
    prior = math.log((pages_allowed + 1) / (pages_blocked + 1))
    weights = token_counts.select(
        "token",
        (F.log((F.col("allowed") + 1) / (allowed + kinds + 1)) - F.log((F.col("blocked") + 1) / (blocked + kinds + 1))).alias("weight"),
    )
    distinct = tokens.select("host", "path_words", "tokens").distinct()
    scores = (
        distinct.select("host", "path_words", F.explode_outer("tokens").alias("token"))
        .join(broadcast_if_small(weights), "token", "left")
        .groupBy("host", "path_words")
        .agg((F.coalesce(F.sum("weight"), F.lit(0.0)) + prior).alias("score"))
    )
    return judged.join(broadcast_if_small(scores), ["host", "path_words"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(F.col("score") >= 0, ALLOW).otherwise(BLOCK)).alias("verdict"),
        "score",
    )
