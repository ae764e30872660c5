"""Document fingerprints by consistent weighted sampling.

Every slot of a fingerprint samples one weighted term of a text. The samples
are consistent: for each (term, slot), hashing fixes two gamma variates and one
uniform variate, and the term with the smallest resulting value wins, so two
texts agree in a slot with a probability equal to their generalised Jaccard
similarity, sum(min(weights)) / sum(max(weights)). Terms are lower-cased words
and weights their counts. All work is done by built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 32
# A winner is remembered by 16 hashed bits; smaller values win by 46 bits of precision.
SAMPLE_BITS = 16
VALUE_BITS = 30
WORD_GAP = r"[\x20\x09-\x0D]+"
BUCKET_ROWS = 1000
MAX_BUCKETS = 10_000


def weighted_terms(text: Column) -> Column:
    """Hashes of the distinct words of ``text`` with their counts: array of (term, weight)."""
    words = F.array_remove(F.split(F.lower(text), WORD_GAP), "")

    def is_last(ordered: Column, h: Column, i: Column) -> Column:
        return ~h.eqNullSafe(F.get(ordered, i + 1))

    def runs(ordered: Column) -> Column:
        ends = F.array_compact(F.transform(ordered, lambda h, i: F.when(is_last(ordered, h, i), i)))
        return F.transform(
            F.array(ends),
            lambda at: F.transform(
                at,
                lambda end, i: F.struct(
                    F.get(ordered, end).alias("term"),
                    (end - F.coalesce(F.get(at, i - 1), F.lit(-1))).alias("weight"),
                ),
            ),
        )[0]

    return F.transform(F.array(F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))), runs)[0]


def _sample(term: Column, log_weight: Column, slot: int) -> Column:
    """The slot's value of a term in the high bits, and which sample it is in the low bits."""

    def uniform(bits: Column, shift: int, width: int) -> Column:
        return (F.shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1) + 0.5) / float(1 << width)

    first, second = F.xxhash64(term, F.lit(2 * slot)), F.xxhash64(term, F.lit(2 * slot + 1))
    step = -F.log(uniform(first, 0, 32) * uniform(first, 32, 32))  # Gamma(2, 1)
    scale = -F.log(uniform(second, 0, 22) * uniform(second, 22, 22))  # Gamma(2, 1)
    offset = uniform(second, 44, 20)
    level = F.floor(log_weight / step + offset)
    log_value = F.log(scale) - step * (level - offset + 1)
    ranked = F.floor((log_value + 4096) * float(1 << VALUE_BITS))
    which = F.xxhash64(term, level).bitwiseAND((1 << SAMPLE_BITS) - 1)
    return F.shiftleft(ranked, SAMPLE_BITS).bitwiseOR(which)


def signatures(texts: DataFrame, keys: list[str], text: str, slots: int = SLOTS) -> DataFrame:
    """``keys`` and ``signature``, an array of one sample per slot, for each distinct key.

    Texts without words, and null texts, get an empty array. A text's terms are
    reduced where they are made; only one row per text is shuffled.
    """
    terms = texts.select(*keys, F.explode_outer(weighted_terms(F.coalesce(F.col(text), F.lit("")))).alias("t"))
    terms = terms.select(*keys, F.col("t.term").alias("_term"), F.log("t.weight").alias("_log_weight"))
    best = [F.min(_sample(F.col("_term"), F.col("_log_weight"), k)).alias(f"_slot{k}") for k in range(slots)]
    winners = F.array(*[F.col(f"_slot{k}").bitwiseAND((1 << SAMPLE_BITS) - 1).cast("int") for k in range(slots)])
    empty = F.array().cast("array<int>")
    return terms.groupBy(*keys).agg(*best).select(
        *keys, F.when(F.col("_slot0").isNull(), empty).otherwise(winners).alias("signature")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two signatures agree; two empty ones are alike."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(same / F.greatest(F.size(a), F.size(b)))


def as_text(signature: Column) -> Column:
    """The signature as hexadecimal text, four digits a slot."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.lower(F.hex(s)), 4, "0")), "")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Pair every text with that of the next ``doc_id`` (after the last: the first).

    Ids are dealt into ranges of equal size, and each range also gets a copy
    (``is_copy``) of the row that follows it, so one shuffle of the texts will do.
    Returns ``bucket``, ``place`` there, ``is_copy``, ``doc_id``, ``text`` and
    ``next_text``. Null ids come first; rows of one id are ordered by text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_buckets = min(MAX_BUCKETS, docs.count() // BUCKET_ROWS + 1)
    shares = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(rows.approxQuantile("doc_id", shares, 0.1 / n_buckets))) if shares else []
    bounds = F.array(*map(F.lit, cuts)).cast("array<double>")
    bucket = F.coalesce(F.size(F.filter(bounds, lambda cut: cut < F.col("doc_id"))), F.lit(0))
    firsts = sorted(
        rows.groupBy(F.when(F.col("doc_id").isNull(), 0).otherwise(bucket).alias("bucket"))
        .agg(F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("first"))
        .collect()
    )
    previous = {b: firsts[i - 1][0] for i, (b, _) in enumerate(firsts)}
    follows = F.array(*[F.lit(previous.get(b)).cast("int") for b in range(len(cuts) + 1)])
    heads = F.array(*[F.lit(dict(map(tuple, firsts)).get(b)).cast("long") for b in range(len(cuts) + 1)])
    dealt = rows.withColumn("bucket", F.when(F.col("doc_id").isNull(), 0).otherwise(bucket))
    is_head = F.coalesce("doc_id", F.lit(-(1 << 63))) == F.get(heads, F.col("bucket"))
    own = F.struct(F.col("bucket"), F.lit(False).alias("is_copy"))
    copy = F.struct(F.get(follows, F.col("bucket")).alias("bucket"), F.lit(True).alias("is_copy"))
    dealt = dealt.select(
        "doc_id", "text", F.inline(F.when(is_head, F.array(own, copy)).otherwise(F.array(own)))
    )
    order = Window.partitionBy("bucket").orderBy("is_copy", "doc_id", "text")
    return dealt.select(
        "bucket",
        F.row_number().over(order).alias("place"),
        "is_copy",
        "doc_id",
        "text",
        F.lead("text").over(order).alias("next_text"),
    )


def compare_with_edits(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Fingerprint every text and a copy of it whose second half comes from the next text.

    One row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the text to its edited copy
    (``near_edited``) and to the next text (``near_next``).
    """
    half = F.floor(F.length("text") / 2).cast("int")
    kept = F.length("text") - half
    edited = F.concat(F.substring("text", F.lit(1), kept), F.substring("next_text", F.lit(1), half))
    both = F.array(
        F.struct(F.lit(0).alias("edition"), F.col("text").alias("body")),
        F.struct(F.lit(1).alias("edition"), F.col("edited").alias("body")),
    )
    keys = ["bucket", "place", "is_copy", "doc_id", "n_chars", "edited_sha256", "edition"]
    texts = (
        with_next_text(docs)
        .withColumn("edited", edited)
        .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*keys[:-1], F.inline(F.when(F.col("is_copy"), F.slice(both, 1, 1)).otherwise(both)))
    )
    order = Window.partitionBy("bucket").orderBy("place", "edition")
    compared = signatures(texts, keys, "body", slots).select(
        *keys,
        "signature",
        F.lead("signature", 1).over(order).alias("edited_signature"),
        F.lead("signature", 2).over(order).alias("next_signature"),
    )
    return compared.filter(~F.col("is_copy") & (F.col("edition") == 0)).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
