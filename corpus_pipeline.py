"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps; its result is written
and read again before the next one, so a lost executor costs no more than the stage it was in. Rows are
told apart by a key of their own, ``_row``, as ``doc_id`` may be null or repeated; the last stage drops it.
Null texts count as empty, other columns of the documents pass through, and an empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import find_leaks
from strata.llm.language_model import perplexity_filter
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.mixing import mix_sources
from strata.llm.simhash import near_duplicates
from strata.operators.sizing import maybe_broadcast
from strata.session import checkpoint_root, ensure_checkpoint_dir


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a unique ``_row`` each, written once so that every later read sees the same keys."""
    ensure_checkpoint_dir(spark)
    if "_row" in docs.columns:
        return docs
    path = f"{checkpoint_root(spark)}/corpus-rows-{uuid.uuid4().hex[:12]}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _only(docs: DataFrame, rows: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose ``_row`` is in ``rows`` or, with ``left_anti``, is not."""
    return docs.join(maybe_broadcast(rows.select("_row").distinct().checkpoint()), "_row", how)


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled good; the others go."""
    docs = _keyed(spark, docs)
    labelled = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    good = docs.select("doc_id", "_row").join(maybe_broadcast(labelled), "doc_id", "left_semi").select("_row").checkpoint()
    return _only(docs, perplexity_filter(docs, good, id="_row").where("NOT kept"), "left_anti")


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the lines that many others share; each such line stays in one of them."""
    docs = _keyed(spark, docs)
    cleaned = drop_shared_lines(docs, id="_row").where("n_dropped > 0").select("_row", F.col("text").alias("_cleaned"))
    joined = docs.join(cleaned, "_row", "left").withColumn("text", F.coalesce("_cleaned", "text"))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the least id, of every group of near-duplicates."""
    docs = _keyed(spark, docs)
    found = near_duplicates(docs, id="_row", width=3).select("_row", "component_id").join(docs.select("_row", "doc_id"), "_row")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    return _only(docs, found.groupBy("component_id").agg(least.alias("_row")))


def unseen_in_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    docs = _keyed(spark, docs)
    return _only(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), id="_row"), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents as often as their source's target weight takes them, numbered in
    ``copy``, or in ``mix_copy`` where the documents have a column ``copy`` of their own."""
    docs = _keyed(spark, docs)
    number = "mix_copy" if "copy" in docs.columns else "copy"
    copies = mix_sources(docs, id="_row").where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias(number))
    return docs.join(maybe_broadcast(copies.checkpoint()), "_row").drop("_row")


STAGES = [
    ("quality classifier", good_text),
    ("line dedup", own_lines),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", unseen_in_benchmark),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; every result goes to the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
