"""Jobs that apply the corpus operators to a folder of tables.

Each job takes ``(spark, data_dir)`` and returns one row per document or page.
Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    backoff_lm,
    byte_bpe,
    line_dedup,
    ngram_join,
    packing,
    personal_data,
    quality_cnn,
    quality_rules,
    sharding,
    token_alignment,
    url_filter,
    weighted_sampling,
)
from riskloom.llm.vocabularies import read_vocabulary
from riskloom.sources.tables import read_table

URL_RULES = (
    url_filter.UrlRule("allow", "org/"),
    url_filter.UrlRule("block", "example.org/es/"),
    url_filter.UrlRule("block", "example.org/en/1"),
    url_filter.UrlRule("allow", "com/fr/"),
    url_filter.UrlRule("block", "com/de/"),
)


def _vocabulary(name: str) -> bytes:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind the verdict."""
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with half-edited copies and with the next document."""
    return weighted_sampling.compare_with_edits(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests show that nothing is lost."""
    vocabulary = _vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.cut_pieces(docs, _vocabulary("byte_bpe_50k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are connected by a shingle similarity of 0.75 or more."""
    return ngram_join.link_documents(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of all documents with each repeated line kept once in the corpus."""
    deduped = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "text", "removed_lines")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a third of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_cnn.score_quality(docs, quality_cnn.fit_on_labels(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow by their URL, and the rule behind it where there is one."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a backoff model trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return backoff_lm.score_texts(read_table(spark, data_dir, "documents"), held_out)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document."""
    return token_alignment.align(
        read_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of documents with nearly equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    dealt = sharding.assign_shards(docs, group="text_hash", size="size", shards=16)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
