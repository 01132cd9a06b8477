"""Mix sources to target weights by systematic sampling.

Each source should fill its weight's share of all words, but no more than a few times its own size.
Within a source, documents of nearly the same size form a class. Going from the longest class to the
shortest, each gets a whole number of copies, and the words it takes too many or too few are left to
the classes after it, so a source misses its target by little more than its shortest documents. A
class's documents are laid end to end by their expected number of copies, and a document is taken
once for each whole number its stretch crosses, after one random offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.metrics import row_numbers
from strata.operators.sizing import maybe_broadcast

GROUP_ROWS = 100_000
# Size classes per doubling of the size; documents of a class differ by about 2 %.
CLASSES = 32
DRAWS = 32


def source_targets(sizes: DataFrame, max_copies: float = 3.0) -> DataFrame:
    """``sizes`` (``source``, ``source_size``, ``weight``) with every source's ``target``.

    Sources share the sum of all sizes by weight. A target above ``max_copies`` times its source's
    size stops there and the excess is shared by the others, until none is above. Each round finds
    what a unit of weight gets if the sources above their limit stop there; it only ever rises.
    """
    limit = F.col("source_size") * F.lit(float(max_copies))
    stopped, level = -1, 0.0
    while True:
        stops = limit < F.lit(level) * F.col("weight")
        row = sizes.agg(
            F.sum("source_size").alias("total"), F.count_if(stops).alias("stopped"),
            F.sum(F.when(stops, limit).otherwise(0.0)).alias("used"), F.sum(F.when(stops, 0.0).otherwise(F.col("weight"))).alias("free"),
        ).first()
        if row.stopped == stopped or not row.free:
            return sizes.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))
        stopped, level = row.stopped, (row.total - row.used) / row.free


def with_cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``sources`` with a ``weight`` each: ``cycle``, repeated, in code-point order of ``source``, null last."""
    weights = F.array(*map(F.lit, cycle))
    placed = row_numbers(sources, [F.col("source").asc_nulls_last()], "place")
    return placed.withColumn("weight", F.element_at(weights, ((F.col("place") - 1) % len(cycle) + 1).cast("int"))).drop("place")


def class_copies(rows: np.ndarray, words: np.ndarray, expected: float, max_copies: float, draws: np.ndarray) -> np.ndarray:
    """How many copies to take of each class, longest documents first, with ``expected`` copies per document.

    ``draws`` decide which way a fraction of a copy is rounded; the one that ends nearest to the target counts.
    """
    taken, owed = np.zeros((len(rows), len(draws)), np.int64), np.zeros(len(draws))
    for k, (n, size) in enumerate(zip(rows, words / rows)):
        wish = expected * n + (owed / size if size else 0)
        taken[k] = np.clip(np.floor(wish + draws), 0, int(max_copies * n))
        owed += (expected * n - taken[k]) * size
    return taken[:, np.abs(owed).argmin()]


def _planned(classes: DataFrame, max_copies: float, seed: int) -> DataFrame:
    """``classes`` with the copies to take of each and a random number for its offset.

    A source's classes are bounded by the logarithm of its longest document, so they fit one row.
    """
    by_source = classes.groupBy("source").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sort_array(F.collect_list(F.struct("class", "n", "words")), asc=False).alias("classes"),
    )
    by_source = by_source.withColumn("random", F.xxhash64("source", F.lit(seed)))

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            copies, offsets = [], []
            for row in batch.itertuples():
                rows, words = (np.array([c[key] for c in row.classes], np.int64) for key in ("n", "words"))
                rng = np.random.default_rng(row.random & (1 << 64) - 1)
                draws = np.array([0.5, *rng.random(DRAWS - 1)])
                expected = row.target / row.source_size if row.source_size else 0.0
                copies.append(class_copies(rows, words, expected, max_copies, draws).tolist())
                offsets.append(rng.integers(0, rows).tolist())
            yield batch[["source", "source_size", "target", "classes"]].assign(copies=copies, offsets=offsets)

    schema = "source string, source_size long, target double, classes array<struct<class:int,n:long,words:long>>, copies array<long>, offsets array<long>"
    planned = by_source.mapInPandas(plan, schema).select("source", "source_size", "target", F.inline(F.arrays_zip("classes", "copies", "offsets")))
    parts = (F.floor(F.col("classes.n") / GROUP_ROWS) + 1).alias("parts")
    return planned.select(F.col("source").alias("_source"), F.col("classes.class").alias("_class"), "source_size", "target", F.col("classes.n").alias("n"), "copies", "offsets", parts)


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", cycle: tuple[float, ...] = (1.0, 2.0, 3.0), max_copies: float = 3.0, seed: int = 17) -> DataFrame:
    """``id``, ``size`` in words, ``source_size``, ``target`` and ``copies`` to take of every document.

    Words are runs without ASCII white space; a null or blank text has size 0. Offsets depend on
    ``seed`` and the source alone and the order on sizes and ids alone, so reruns agree. Classes of
    more than ``GROUP_ROWS`` rows are numbered in parts, each from where those before it end, so no
    source is ordered in one task. Repeated ids keep a row each; an empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select(F.col(id).alias("id"), F.col(source).cast("string").alias("source"), words.alias("size"))
    sized = sized.withColumn("class", F.floor(F.log2(F.col("size") + 1) * CLASSES).cast("int")).checkpoint()
    classes = sized.groupBy("source", "class").agg(F.count("*").alias("n"), F.sum("size").alias("words")).checkpoint()
    sizes = with_cycled_weights(classes.groupBy("source").agg(F.sum("words").alias("source_size")), cycle).checkpoint()
    targets = source_targets(sizes, max_copies).select(F.col("source").alias("_source"), "source_size", "target")
    classes = classes.join(maybe_broadcast(targets), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    planned = _planned(classes, max_copies, seed).checkpoint()

    same = lambda *keys: [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    dealt = sized.join(maybe_broadcast(planned), same("source", "class")).drop("_source", "_class")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    earlier = Window.partitionBy("source", "class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.where("parts > 1").groupBy("source", "class", "part").agg(F.count("*").alias("rows")).withColumn("start", F.sum("rows").over(earlier))
    starts = starts.select(F.col("source").alias("_source"), F.col("class").alias("_class"), F.col("part").alias("_part"), "start").checkpoint()

    place = F.row_number().over(Window.partitionBy("source", "class", "part").orderBy("size", "id")) - 1
    placed = dealt.withColumn("place", place).join(maybe_broadcast(starts), same("source", "class", "part"), "left")
    placed = placed.withColumn("before", F.coalesce("start", F.lit(0)) + F.col("place"))
    # Whole numbers crossed, in exact arithmetic: the class's copies spread evenly over its documents.
    taken = F.expr("((before + 1) * copies + offsets) DIV n - (before * copies + offsets) DIV n")
    return placed.select(F.col("id").alias(id), "size", "source_size", "target", taken.alias("copies"))
