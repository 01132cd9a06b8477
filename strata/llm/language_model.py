"""Per-document perplexity under an interpolated modified Kneser-Ney model of characters.

Counts of all n-grams live in sharded tables; smoothing is a chain of joins between the orders.
Documents are scored in blocks of bounded size: a block asks for the distinct n-grams of its texts,
a join with the model answers, and the block scores its documents from the answers. So no task
holds the model, and a frequent n-gram costs one row per block rather than one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.sizing import maybe_broadcast

ORDER = 4
BLOCK_CHARS = 6_000_000
_SLICE_CHARS = 250_000
_START = 2  # the code point that stands before each text


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each after ``ORDER - 1`` start marks, and where each text begins.

    Digits count as one character and so does white space.
    """
    mark = chr(_START) * (ORDER - 1)
    joined = np.frombuffer((mark + mark.join(texts)).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    joined = np.where((joined >= 48) & (joined <= 57), 48, np.where((joined == 10) | (joined == 9) | (joined == 13), 32, joined))
    return joined, np.cumsum([0, *(len(t) + ORDER - 1 for t in texts)])


def _grams(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every order: the distinct n-grams as rows of code points, and the one ending at each place.

    Places are counted from the first that has a whole n-gram of the highest order.
    """
    found, known, ids, singles, letters = [], None, None, None, None
    for order in range(1, ORDER + 1):
        if order == 1:
            codes, size = points, int(points.max()) + 1
        else:
            codes, size = ids[:-1] * len(letters) + singles[order - 1 :], len(known) * len(letters)
        if size <= 32 * len(codes) + 2_000_000:
            present = np.zeros(size, bool)
            present[codes] = True
            distinct = np.flatnonzero(present)
            place = np.cumsum(present, dtype=np.int32)
            place -= 1
            ids = place[codes].astype(np.int64)
        else:
            distinct, ids = np.unique(codes, return_inverse=True)
        if order == 1:
            known, singles, letters = distinct[:, None], ids, distinct
        else:
            known = np.concatenate([known[distinct // len(letters)], letters[distinct % len(letters)][:, None]], axis=1)
        found.append((known, ids[ORDER - order :]))
    return found


def _strings(grams: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(grams.astype(np.uint32)).view(f"<U{grams.shape[1]}").ravel()


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``_SLICE_CHARS`` characters."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= _SLICE_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def gram_counts(texts: DataFrame, text: str) -> DataFrame:
    """``(gram, n)`` of the highest order over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [t for t in batch[text] if t]
            for a, b in _slices(kept):
                points, _ = _points(kept[a:b])
                grams, ids = _grams(points)[-1]
                n = np.bincount(ids, minlength=len(grams))
                real = grams[:, -1] != _START
                yield pd.DataFrame({"gram": _strings(grams[real]), "n": n[real]})

    return texts.select(text).mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``(gram, p, backoff)`` for every n-gram of every order, from counts of the highest order.

    ``p`` is the interpolated probability of the last character after the others; ``backoff`` is what
    an unseen successor of the n-gram leaves to the order below. Lower orders count in how many
    contexts an n-gram occurs. Each order has its own three discounts, from its counts of counts.
    """
    tables = {ORDER: counts.checkpoint()}
    for order in range(ORDER - 1, 0, -1):
        tables[order] = tables[order + 1].groupBy(F.substring("gram", 2, order).alias("gram")).agg(F.count("*").alias("n")).checkpoint()
    below, levels = None, []
    for order in range(1, ORDER + 1):
        few = tables[order].agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)), F.count("*")).first()
        n1, n2, n3, n4, kinds = (max(1, x) for x in few)
        y = n1 / (n1 + 2 * n2)
        cuts = [min(max(d, 0.05), k) for k, d in ((0.95, 1 - 2 * y * n2 / n1), (1.9, 2 - 3 * y * n3 / n2), (2.9, 3 - 4 * y * n4 / n3))]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        seen = tables[order].select("gram", "n", cut.alias("cut"), F.substring("gram", 1, order - 1).alias("context"))
        contexts = seen.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("backoff"))
        scored = seen.join(contexts, "context").withColumn("suffix", F.substring("gram", 2, order - 1))
        own = (F.col("n") - F.col("cut")) / F.col("total")
        if order == 1:
            level = scored.select("gram", (own + F.col("backoff") / (kinds + 1)).alias("p"))
        else:
            lower = below.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
            level = scored.join(lower, "suffix").select("gram", (own + F.col("backoff") * F.col("lower")).alias("p"))
            open_end = contexts.select(F.col("context").alias("gram"), "backoff")
            levels.append(below.join(open_end, "gram", "full").select("gram", "p", "backoff"))
        below = level.checkpoint()
    levels.append(below.select("gram", "p", F.lit(None).cast("double").alias("backoff")))
    model = levels[0]
    for level in levels[1:]:
        model = model.union(level)
    return model.select("gram", F.col("p").cast("float").alias("p"), F.col("backoff").cast("float").alias("backoff"))


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per batch and block, with the texts compressed together: text is most of what is shuffled."""
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        rows = []
        for block, part in batch.groupby("block"):
            texts = [(t or "").encode("utf-8", "replace") for t in part["text"]]
            rows.append((block, list(part["id"]), list(map(len, texts)), squeeze.compress(b"".join(texts))))
        yield pd.DataFrame(rows, columns=["block", "ids", "sizes", "texts"])


def _unpacked(group: pd.DataFrame) -> list[str]:
    texts, restore = [], zstandard.ZstdDecompressor()
    for sizes, packed in zip(group["sizes"], group["texts"]):
        data, at = restore.decompress(packed), 0
        for size in sizes:
            texts.append(data[at : at + size].decode())
            at += size
    return texts


def surprisal(docs: DataFrame, model: DataFrame, id: str, text: str) -> DataFrame:
    """``(id, n_chars, nats)``: the length of every text and its negative log-likelihood.

    A null or empty text has length 0 and no surprisal. Repeated ids keep a row each.
    """
    total = docs.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    dealt = read.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(blocks)))
    dealt = dealt.mapInPandas(_pack, f"block long, ids array<{kind}>, sizes array<long>, texts binary")

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        texts, wanted = [t for t in _unpacked(group) if t], [np.array([], "<U1") for _ in range(ORDER)]
        for a, b in _slices(texts):
            for k, (grams, _) in enumerate(_grams(_points(texts[a:b])[0])):
                wanted[k] = np.union1d(wanted[k], _strings(grams[grams[:, -1] != _START] if k == ORDER - 1 else grams))
        return pd.DataFrame({"block": group["block"].iloc[0], "gram": np.concatenate([w.astype(object) for w in wanted])})

    def score(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = _unpacked(group)
        nats, known = np.zeros(len(texts)), {}
        lengths = answers["gram"].str.len().to_numpy() if len(answers) else np.array([])
        for order in range(1, ORDER + 1):
            part = answers[lengths == order]
            names = part["gram"].to_numpy().astype(f"<U{order}")
            rank = np.argsort(names)
            known[order] = names[rank], part["p"].to_numpy()[rank], part["backoff"].to_numpy()[rank]
        for a, b in _slices(texts):
            points, starts = _points(texts[a:b])
            if len(points) < ORDER:
                continue
            p, open_end = np.float64(1e-6), None
            for order, (grams, ids) in enumerate(_grams(points), 1):
                names, ps, backoffs = known[order]
                strings = _strings(grams)
                at = np.minimum(np.searchsorted(names, strings), max(0, len(names) - 1))
                hit = names[at] == strings if len(names) else np.zeros(len(strings), bool)
                own = np.where(hit, ps[at], np.nan) if len(names) else np.full(len(strings), np.nan)
                left = np.where(hit, backoffs[at], np.nan) if len(names) else own
                # The context of the place after this one; what follows an unseen context is up to the order below.
                p = np.where(np.isnan(own)[ids], p * (1 if open_end is None else open_end), own[ids])
                open_end = np.concatenate([[1.0], np.where(np.isnan(left), 1.0, left)[ids][:-1]])
            cost = np.where(points[ORDER - 1 :] == _START, 0.0, -np.log(p))
            sums = np.concatenate([np.zeros(ORDER), np.cumsum(cost)])
            nats[a:b] = sums[starts[1:]] - sums[starts[:-1] + ORDER - 1]
        return pd.DataFrame({"id": [key for keys in group["ids"] for key in keys], "n_chars": [len(t) for t in texts], "nats": nats})

    asked = dealt.groupBy("block").applyInPandas(ask, "block long, gram string")
    answers = asked.join(model, "gram").withColumnRenamed("block", "_block")
    return dealt.groupBy("block").cogroup(answers.groupBy("_block")).applyInPandas(score, f"id {kind}, n_chars long, nats double")


def perplexity_filter(docs: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", quantile: float = 0.999, slack: float = 1.5) -> DataFrame:
    """``id``, ``lang``, ``perplexity`` per character, ``surprise``, its ``threshold`` and ``kept``.

    The model is trained on two thirds of the documents whose ids are in ``trusted``, in a column of
    the same name; the others set the limits.
    ``surprise`` is how far a document's mean surprisal lies above its language's trusted median,
    times the square root of its length: chance alone moves short texts further from the mean. A
    document is kept up to ``slack`` times the ``quantile`` that trusted documents of its language
    reach (the extremes of a small sample fall short of the true ones); languages without trusted
    text use that of all. Null and empty texts are kept, and so is everything where
    nothing is trusted. Repeated ids keep a row each.
    """
    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    good = trusted.select(F.col(id).alias("id")).distinct()
    # The model knows the texts it was trained on too well; a third of the trusted ones is kept for the limits.
    unseen = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) == 0
    model = kneser_ney(gram_counts(read.join(maybe_broadcast(good.where(~unseen)), "id", "left_semi"), "text"))
    scored = surprisal(read.withColumn("id", F.struct("id", "lang")), model, "id", "text")
    mean = F.col("nats") / F.nullif("n_chars", F.lit(0))
    scored = scored.select("id.id", "id.lang", "n_chars", mean.alias("mean")).checkpoint()

    # Limits of each language, and of all together.
    known = scored.join(good.where(unseen), "id", "left_semi").where("mean IS NOT NULL")
    known = known.withColumn("group", F.explode(F.array(F.struct(F.lit(True).alias("own"), "lang"), F.struct(F.lit(False).alias("own"), F.lit(None).cast("string").alias("lang")))))
    middles = known.groupBy("group").agg(F.percentile_approx("mean", 0.5, 10_000).alias("middle"))
    above = (F.col("mean") - F.col("middle")) * F.sqrt("n_chars")
    limits = known.join(maybe_broadcast(middles.checkpoint()), "group").groupBy("group").agg(F.first("middle").alias("middle"), (slack * F.percentile_approx(above, quantile, 10_000)).alias("threshold")).checkpoint()
    own = limits.where("group.own").select(F.col("group.lang").alias("_lang"), F.col("middle").alias("_middle"), F.col("threshold").alias("_threshold"))
    shared = limits.where("NOT group.own").select(F.col("middle").alias("_any_middle"), F.col("threshold").alias("_any_threshold")).first() or (None, None)
    judged = (
        scored.join(own, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("middle", F.coalesce("_middle", F.lit(shared[0]).cast("double")))
        .withColumn("threshold", F.coalesce("_threshold", F.lit(shared[1]).cast("double")))
        .withColumn("surprise", F.coalesce(above, F.lit(0.0)))
    )
    kept = F.coalesce((F.col("surprise") <= F.col("threshold")) | F.col("mean").isNull(), F.lit(True))
    return judged.select(F.col("id").alias(id), F.col("lang").alias(lang), F.exp("mean").alias("perplexity"), "surprise", "threshold", kept.alias("kept"))
