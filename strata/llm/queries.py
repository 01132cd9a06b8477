"""The operators applied to a folder of Parquet tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.collocations import mine_collocations
from strata.llm.decontaminate import find_leaks
from strata.llm.hard_negatives import mine_hard_negatives
from strata.llm.language_model import perplexity_filter
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.main_text import extract_main_text
from strata.llm.mixing import mix_sources
from strata.llm.personal import find_personal_data
from strata.llm.quality_rules import apply_quality_rules
from strata.llm.secrets import find_secrets
from strata.llm.simhash import near_duplicates
from strata.llm.tokens import count_tokens
from strata.llm.toxicity import score_toxicity
from strata.session import ensure_checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _span_text(spans: str) -> Column:
    """``kind:start:end`` of every span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the rules' spans, and all spans as text."""
    found = find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(_span_text("base"), 256).alias("base_sha256"), _span_text("spans").alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the rules' spans, and all spans as text."""
    found = find_personal_data(_table(spark, folder, "documents"))
    counts = ("n_email", "n_ip", "n_card", "n_phone")
    return found.select("doc_id", *counts, F.sha2(_span_text("base"), 256).alias("base_sha256"), _span_text("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and the group of near-duplicates it is in."""
    found = near_duplicates(_table(spark, folder, "documents"), width=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources with weights 1, 2, 3, ... takes."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because others share them, and a digest of what stays."""
    cleaned = drop_shared_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled good, and whether it stays."""
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return perplexity_filter(_table(spark, folder, "documents"), good)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with the edits between them."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it, with cutoffs proven on labels."""
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return apply_quality_rules(_table(spark, folder, "documents"), good)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), "toxic")
    scored = score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 1,024 tokens. The tokenizer's
    file is in the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    return count_tokens(_table(spark, folder, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > 1024)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words in every language whose words belong together most."""
    return mine_collocations(_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector and each of its nearest vectors of the same label: the best ones of another
    label that score 50 to 95 % as high. Every seventh vector takes the next label, as if mislabelled."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(_table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)
