"""Quality rules whose cutoffs are proven on labelled documents to spare good text.

Simple counts of every text give a few ratios that grow with junk. For each language and ratio, the
strictest cutoff is chosen that an exact binomial test allows: among the labelled good documents so
few lie above it that the true share of good documents it would reject is below the permitted risk.
The tests' error level is divided by their number. Where labels are too few for proof, no cutoff is
set. All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
# Ratios and the cutoffs tried for them, from the mildest to the strictest.
RATIOS = {
    "symbols": ("n_symbols / n_words", [3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08]),
    "word_length": ("word_chars / n_words", [40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0]),
    "equal_lines": ("n_dup_lines / n_lines", [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2]),
    "repeats": ("n_repeat_words / n_words", [0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05]),
}


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more, from the windows' hashes in order."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # A lambda's argument is computed once, however often the body uses it.
    repeated = F.transform(
        F.array(placed),
        lambda s: F.transform(s, lambda x, k: F.when((x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])),
    )[0]
    covered = F.aggregate(
        F.array_sort(F.filter(repeated, lambda i: i.isNotNull())),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, i: F.struct((i + WINDOW).alias("end"), (done["words"] + i + WINDOW - F.greatest(done["end"], i)).alias("words")),
        lambda done: done["words"],
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0)


def _doubled(hashes: Column, size: int) -> Column:
    """Hashes of windows twice as long, from those of ``size`` words."""

    def joined(h: Column) -> Column:
        return F.zip_with(F.slice(h, 1, F.greatest(F.size(h) - size, F.lit(0))), F.slice(h, size + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))

    return F.transform(F.array(hashes), joined)[0]


def text_counts(docs: DataFrame, text: str, *keep: Column) -> DataFrame:
    """``keep`` and the counts the rules use, for every row; a null text counts as empty."""
    split = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    split = split.withColumn("_words", F.filter(F.split("_text", r"\s+"), lambda w: w != ""))
    split = split.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"\S")))
    # Hashes of 1, 2, 4 and then 8 words, each made of two of the last.
    hashes, size = F.transform("_words", lambda w: F.xxhash64(w)), 1
    while size < WINDOW:
        hashes, size = _doubled(hashes, size), 2 * size
    names = [c for c in split.columns if not c.startswith("_")]
    counted = split.select(
        *names,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        hashes.alias("_windows"),
    )
    return counted.withColumn("n_repeat_words", _repeated_words(F.col("_windows")).cast("long")).drop("_windows")


def _chance_of_at_most(k: Column, n: Column, share: float) -> Column:
    """P(X <= k) for X binomial with ``n`` draws at ``share``; each term comes from the one before."""
    odds = F.log(F.lit(share / (1 - share)))
    first = n * F.log(F.lit(1 - share))
    return F.aggregate(
        F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.cast("double").alias("term"), F.exp(first).cast("double").alias("sum")),
        lambda s, i: F.struct((s["term"] + F.log((n - i + 1) / i) + odds).alias("term"), (s["sum"] + F.exp(s["term"] + F.log((n - i + 1) / i) + odds)).alias("sum")),
        lambda s: s["sum"],
    )


def proven_cutoffs(good: DataFrame, group: str, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """For every ``group``, a map from ratio to the strictest cutoff the labelled rows prove.

    ``risk`` is the share of good documents that all ratios together may reject in a group, with
    probability ``1 - error`` over all groups. A cutoff counts only if all milder ones are proven too,
    so trying many needs no further correction.
    """
    each = risk / len(RATIOS)
    tries = [(name, place, cutoff, ratio) for name, (ratio, cutoffs) in RATIOS.items() for place, cutoff in enumerate(cutoffs)]
    rejected = [F.struct(F.lit(name).alias("ratio"), F.lit(place).alias("place"), F.lit(cutoff).alias("cutoff"), F.count_if(F.expr(ratio) > cutoff).alias("k")) for name, place, cutoff, ratio in tries]
    counted = good.groupBy(group).agg(F.count("*").alias("n"), F.array(*rejected).alias("tries")).checkpoint()
    level = error / len(RATIOS) / max(1, counted.count())
    tried = counted.select(group, "n", F.inline("tries"))
    proven = F.when(F.col("k") <= each * F.col("n"), _chance_of_at_most(F.col("k"), F.col("n"), each) <= level).otherwise(False)
    tried = tried.withColumn("proven", proven)
    milestones = tried.groupBy(group, "ratio").agg(
        F.coalesce(F.min(F.when(~F.col("proven"), F.col("place"))), F.lit(1000)).alias("stop"), F.collect_list(F.struct("place", "cutoff")).alias("cutoffs")
    )
    strictest = F.array_min(F.transform(F.filter("cutoffs", lambda c: c["place"] < F.col("stop")), lambda c: c["cutoff"]))
    return milestones.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("ratio", strictest.alias("cutoff")))).alias("cutoffs"))


def apply_quality_rules(docs: DataFrame, good: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", risk: float = 0.02) -> DataFrame:
    """``id``, the counts, ``base_failed`` and ``kept`` for every document.

    ``base_failed`` marks texts under 20 words or with over 30 % of words in repeated windows. Others
    are kept unless a ratio exceeds its language's proven cutoff. ``good`` names the documents
    labelled good by ``id``. A null language is a group of its own; null and empty texts have zero
    counts and fail; repeated ids keep a row each.
    """
    counts = text_counts(docs, text, F.col(id).alias("id"), F.col(lang).alias("lang")).checkpoint()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    labelled = good.select(F.col(id).alias("id")).distinct()
    limits = proven_cutoffs(counts.where(~failed).join(labelled, "id", "left_semi"), "lang", risk)
    judged = counts.withColumn("base_failed", failed).join(limits.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left")
    broken = [F.coalesce(F.expr(ratio.replace("/ n_", "/ greatest(1, n_") + ")") > F.col("cutoffs")[name], F.lit(False)) for name, (ratio, _) in RATIOS.items()]
    rejected = broken[0]
    for b in broken[1:]:
        rejected = rejected | b
    return judged.select(
        F.col("id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept")
    )
