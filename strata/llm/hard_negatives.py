"""Hard negatives: vectors of another label that score nearly as high as those of the same label.

Vectors are whole numbers, so scores are exact. Every vector is stored with its angles to a few
reference directions. By the triangle inequality these angles bound the angle between two vectors, and
with the norms their score. Similar vectors lie together in tiles; an anchor is scored against a tile
only if the scores it could reach there overlap the ones looked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REFERENCES = 16  # rows, picked by the hash of their id, whose directions angles are measured to
SCALE = 256
TILE_VALUES = 1 << 15  # components in a tile
SHARD_TILES = 64  # tiles that a task holds
GROUP_ANCHORS = 2048  # anchors that a task holds
SLACK = 1e-5  # what rounding may add to an angle

FOUND = "row long, id long, score long"
MATCHED = "row long, positive_id long, positive_score long, id long, score long"


def whole(vector: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * np.asarray(vector, np.float64))


def angles(vectors: np.ndarray, references: list[np.ndarray]) -> np.ndarray:
    """The angle of every vector to every reference; a right angle for vectors without a direction."""
    directions = np.array([r / (np.linalg.norm(r) or 1) for r in references]).reshape(len(references), vectors.shape[1])
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.where(norms > 0, norms, 1), -1, 1))


def score_bounds(vectors: np.ndarray, theirs: np.ndarray, tile: np.ndarray, tile_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that every vector can have with the vectors of a tile."""
    least, greatest = np.zeros(len(vectors)), np.full(len(vectors), np.pi)
    if tile_angles.shape[1]:
        low, high = tile_angles.min(axis=0), tile_angles.max(axis=0)
        least = np.maximum(theirs - high, low - theirs).max(axis=1)
        greatest = (theirs + high).min(axis=1)
    closest, farthest = np.cos(np.clip(least - SLACK, 0, np.pi)), np.cos(np.clip(greatest + SLACK, 0, np.pi))
    norms, own = np.linalg.norm(tile, axis=1), np.linalg.norm(vectors, axis=1)
    top = own * closest * np.where(closest > 0, norms.max(), norms.min())
    bottom = own * farthest * np.where(farthest > 0, norms.min(), norms.max())
    slack = 1 + SLACK * own * norms.max()
    return bottom - slack, top + slack


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is exact below 2^53."""
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best(found: pd.DataFrame, by: list[str], most: int) -> pd.DataFrame:
    """The ``most`` highest scores of every group, the smaller id first where they are equal."""
    found = found.sort_values([*by, "score", "id"], ascending=[True] * len(by) + [False, True])
    return found[found.groupby(by).cumcount() < most]


def candidates(scored: np.ndarray, wanted: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``most`` highest wanted scores in every line, with all that equal the last one."""
    lowest = np.iinfo(np.int64).min
    ranked = np.where(wanted, scored, lowest)
    if ranked.shape[1] > most:
        wanted = wanted & (ranked >= np.partition(ranked, -most, axis=1)[:, -most, None])
    return np.nonzero(wanted)


def index_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tiles of similar vectors of one length, and the anchors among the vectors, each with its angles."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").collect()
    references = [whole(row.vector) for row in sample]

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vector in batch["vector"]:
                v = whole(vector)
                theirs = angles(v[None], [r for r in references if len(r) == len(v)])[0]
                nearest = int(theirs.argmin()) if len(theirs) else 0
                rows.append((len(v), nearest, float(theirs[nearest]) if len(theirs) else 0.0, v.tobytes(), theirs.tobytes()))
            yield pd.concat([batch.drop(columns="vector"), pd.DataFrame(rows, columns=["size", "nearest", "angle", "vector", "angles"], index=batch.index)], axis=1)

    schema = "id long, label long, anchor boolean, size int, nearest int, angle double, vector binary, angles binary"
    read = vectors.mapInPandas(described, schema).checkpoint()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                step = max(1, TILE_VALUES // max(1, size))
                for k in range(0, len(rows), step):
                    tile = rows.iloc[k : k + step]
                    ids, labels = (tile[c].to_numpy(np.int64).tobytes() for c in ("id", "label"))
                    yield pd.DataFrame({"size": [size], "ids": [ids], "labels": [labels], "vectors": [b"".join(tile["vector"])], "angles": [b"".join(tile["angles"])]})

    order = ["size", "label", "nearest", "angle", "id"]
    parts = vectors.sparkSession.sparkContext.defaultParallelism
    near = read.repartitionByRange(max(parts, read.count() // (SHARD_TILES * 512)), *order).sortWithinPartitions(*order)
    tiles = near.mapInPandas(packed, "size int, ids binary, labels binary, vectors binary, angles binary")
    return tiles.withColumn("tile", F.monotonically_increasing_id()).checkpoint(), read.where("anchor").withColumn("row", F.monotonically_increasing_id()).checkpoint()


def against_all(anchors: DataFrame, tiles: DataFrame, search: Callable, schema: str) -> DataFrame:
    """``search`` for every group of anchors and shard of tiles; each task holds one of both."""
    spark = tiles.sparkSession
    shards = max(spark.sparkContext.defaultParallelism, tiles.count() // SHARD_TILES + 1)
    groups = anchors.count() // GROUP_ANCHORS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.select("*", F.pmod("row", F.lit(groups)).cast("int").alias("group"), every(shards).alias("shard"))
    held = tiles.select("*", F.pmod(F.xxhash64("tile"), F.lit(shards)).cast("int").alias("shard"), every(groups).alias("group"))

    def searched(anchors: pd.DataFrame, tiles: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size, rows in anchors.groupby("size"):
            rows = rows.reset_index(drop=True)
            stack = lambda column: np.array([np.frombuffer(v) for v in rows[column]])
            same = tiles[tiles["size"] == size]
            read = lambda column, kind: [np.frombuffer(v, kind) for v in same[column]]
            blocks = [(i, l, v.reshape(len(i), -1), a.reshape(len(i), -1)) for i, l, v, a in zip(read("ids", np.int64), read("labels", np.int64), read("vectors", float), read("angles", float))]
            found.append(search(rows, stack("vector"), stack("angles"), blocks))
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    return asked.groupBy("group", "shard").cogroup(held.groupBy("group", "shard")).applyInPandas(searched, schema)


def nearest_alike(most: int) -> Callable:
    """Search for the ``most`` best rows of an anchor's own label."""

    def search(anchors: pd.DataFrame, vectors: np.ndarray, theirs: np.ndarray, tiles: list) -> pd.DataFrame:
        ids, labels, rows = (anchors[c].to_numpy(np.int64) for c in ("id", "label", "row"))
        found = pd.DataFrame({"row": [], "id": [], "score": []}, dtype=np.int64)
        reached = np.full(len(anchors), -np.inf)  # the least score that still counts
        for tile_ids, tile_labels, tile, tile_angles in tiles:
            _, top = score_bounds(vectors, theirs, tile, tile_angles)
            open_ = np.flatnonzero((top >= reached) & np.isin(labels, tile_labels))
            if not len(open_):
                continue
            scored = scores(vectors[open_], tile)
            a, b = candidates(scored, (labels[open_, None] == tile_labels) & (ids[open_, None] != tile_ids), most)
            found = best(pd.concat([found, pd.DataFrame({"row": open_[a], "id": tile_ids[b], "score": scored[a, b]})]), ["row"], most)
            full = found.groupby("row")["score"].agg(["size", "min"]).query(f"size == {most}")
            reached[full.index.to_numpy(np.int64)] = full["min"]
        return found.assign(row=rows[found["row"].to_numpy(np.int64)])

    return search


def within_windows(most: int, low: int, high: int) -> Callable:
    """Search for the ``most`` best rows of other labels from ``low`` to ``high`` percent of each positive's score."""

    def search(anchors: pd.DataFrame, vectors: np.ndarray, theirs: np.ndarray, tiles: list) -> pd.DataFrame:
        labels, rows = anchors["label"].to_numpy(np.int64), anchors["row"].to_numpy(np.int64)
        # One line for every anchor and positive.
        line = np.repeat(np.arange(len(anchors)), anchors["positives"].map(len))
        positives = np.array([(p["id"], p["score"]) for given in anchors["positives"] for p in given], np.int64).reshape(-1, 2)
        least, greatest = -(-low * positives[:, 1] // 100), high * positives[:, 1] // 100
        found = pd.DataFrame({"line": [], "id": [], "score": []}, dtype=np.int64)
        for tile_ids, tile_labels, tile, tile_angles in tiles:
            bottom, top = score_bounds(vectors, theirs, tile, tile_angles)
            open_ = np.flatnonzero((least <= greatest) & (top[line] >= least) & (bottom[line] <= greatest))
            if not len(open_):
                continue
            asked, place = np.unique(line[open_], return_inverse=True)
            scored = scores(vectors[asked], tile)[place]
            wanted = (labels[line[open_], None] != tile_labels) & (scored >= least[open_, None]) & (scored <= greatest[open_, None])
            a, b = candidates(scored, wanted, most)
            found = best(pd.concat([found, pd.DataFrame({"line": open_[a], "id": tile_ids[b], "score": scored[a, b]})]), ["line"], most)
        at = found["line"].to_numpy(np.int64)
        return pd.DataFrame({"row": rows[line[at]], "positive_id": positives[at, 0], "positive_score": positives[at, 1], "id": found["id"], "score": found["score"]})

    return search


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, id: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label: the ``negatives`` best
    rows of other labels with ``low`` to ``high`` percent of the positive's score, with ``rank`` from 1.

    ``anchors`` says which rows are anchors; ids and labels are integers. A component x counts as
    floor(256 * x); a score is the inner product and must fit a long. Equal scores go by the smaller id.
    Rows without a label or vector, or with a null or non-finite component, take no part. Vectors are
    compared with those of their length. Rows that repeat an id are never each other's positives, and each
    is an anchor of its own. An empty table, or one with a single label, gives an empty result.
    """
    read = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    tiles, asked = index_vectors(read.dropna(subset=["id", "label", "vector"]).where(finite))

    def first(found: DataFrame, by: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    alike = first(against_all(asked, tiles, nearest_alike(positives), FOUND), ["row"], positives)
    windows = asked.join(alike.groupBy("row").agg(F.collect_list(F.struct("id", "score")).alias("positives")), "row").checkpoint()
    found = first(against_all(windows, tiles, within_windows(negatives, low, high), MATCHED), ["row", "positive_id"], negatives)
    named = found.join(asked.select("row", F.col("id").alias("anchor_id")), "row")
    return named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
