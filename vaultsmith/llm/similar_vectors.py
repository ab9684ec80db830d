"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Every vector is projected on many random directions. It opens windows only
where it lies farthest out among them, since few other vectors do so there: two
such directions, one from each of two sets, make one window. Similar vectors
share windows again and again. Pairs are counted over all windows, and those
that reach a count found by simulation at the threshold are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsmith.llm.common import read_table, slices
from vaultsmith.operators.groups import connected_components
from vaultsmith.sources.scratch import stored

ROUNDS = 12  # pairs of direction sets
FARTHEST = 2  # directions of a set in which a vector opens windows
LEAST_RECALL = 0.998


def _directions(dims: int, many: int, part: int) -> np.ndarray:
    return np.random.default_rng([part, dims, many]).standard_normal((dims, many)).astype(np.float32)


def windows(units: np.ndarray, many: int) -> np.ndarray:
    """The windows of each unit vector, FARTHEST squared for each round."""
    found = []
    for part in range(ROUNDS):
        first, second = (np.argpartition(-(units.astype(np.float32) @ _directions(units.shape[1], many, 2 * part + i)), FARTHEST, axis=1)[:, :FARTHEST] for i in (0, 1))
        found.append(((part * many + first[:, :, None]) * many + second[:, None, :]).reshape(len(units), -1))
    return np.concatenate(found, axis=1).astype(np.int64)


def least_collisions(dims: int, many: int, cosine: float, trials: int = 4000) -> int:
    """The highest count that pairs right at the threshold reach with LEAST_RECALL."""
    draw = np.random.default_rng(1)
    a, b = draw.standard_normal((2, trials, dims))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b /= np.maximum(np.linalg.norm(b, axis=1), 1e-12)[:, None]
    near = cosine * a + np.sqrt(1 - cosine**2) * b
    shared = [len(np.intersect1d(x, y)) for x, y in zip(windows(a, many), windows(near, many), strict=True)]
    return max(1, int(np.quantile(shared, 1 - LEAST_RECALL, method="lower")))


def _scaled(vector: np.ndarray) -> np.ndarray:
    """The vector with its largest number between a half and one, so that squares neither overflow nor vanish.

    Powers of two keep every digit. Of a single number only the sign matters.
    """
    return np.sign(vector) if len(vector) == 1 else np.ldexp(vector, -np.frexp(np.abs(vector).max())[1])


def _described(vectors: DataFrame, many: int) -> DataFrame:
    def describe(batches):
        for batch in slices(batches):
            rows = [None if x is None or None in x else np.array(x, np.float64) for x in batch.column(1).to_pylist()]
            good = [i for i, x in enumerate(rows) if x is not None and len(x) and np.isfinite(x).all() and x.any()]
            for i in good:
                rows[i] = _scaled(rows[i])
            tiles: list[list[int]] = [[] for _ in rows]
            for dims in {len(rows[i]) for i in good}:
                same = [i for i in good if len(rows[i]) == dims]
                block = np.array([rows[i] for i in same])
                for i, found in zip(same, windows(block / np.linalg.norm(block, axis=1)[:, None], many) * 4096 + dims % 4096, strict=True):
                    tiles[i] = found
            valid = set(good)
            raw = [rows[i].tobytes() if i in valid else None for i in range(len(rows))]
            yield pa.record_batch(
                [batch.column(0), pa.array([x and xxhash.xxh3_128_digest(x) for x in raw], pa.binary()), pa.array(raw, pa.binary()), pa.array(tiles, pa.list_(pa.int64()))],
                ["vec_id", "digest", "vector", "windows"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(describe, "vec_id long, digest binary, vector binary, windows array<long>")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Per vector vec_id, n_links, component_id and kept.

    Links join vectors with at least that cosine, worked out in double
    precision. component_id is the smallest vec_id reachable by links, itself
    included, and kept marks the vectors that have their own. Vectors that are
    null, empty or zero, or hold a null or non-finite number, have no link; nor
    have vectors of different length. Vectors of any scale are compared alike.
    Equal vectors are searched for once and all count as links of each other.
    """
    many = max(16, int(2.2 * vectors.count() ** 0.5))  # keeps the members of a window few
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 2
    least = least_collisions(max(2, dims), many, cosine)
    known = stored(_described(vectors, many), "vectors")
    classes = known.where("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"), F.any_value("windows").alias("windows"))
    classes = stored(classes, "vector-classes")
    inside = classes.select("first", F.explode("windows").alias("window"))
    a, b = inside.alias("a"), inside.alias("b")
    met = a.join(b, (F.col("a.window") == F.col("b.window")) & (F.col("a.first") < F.col("b.first")))
    pairs = met.groupBy(F.col("a.first").alias("a"), F.col("b.first").alias("b")).count().where(F.col("count") >= least)

    def compare(batches):
        for batch in slices(batches):
            a, b = ([np.frombuffer(x) for x in batch.column(i).to_pylist()] for i in (4, 5))
            near = [len(x) == len(y) and float(x @ y) >= cosine * float(np.sqrt((x @ x) * (y @ y))) for x, y in zip(a, b, strict=True)]
            yield pa.record_batch(batch.columns[:4], ["a", "b", "copies_a", "copies_b"]).filter(pa.array(near))

    of_a = classes.select(F.col("first").alias("a"), F.col("copies").alias("copies_a"), F.col("vector").alias("vector_a"))
    of_b = classes.select(F.col("first").alias("b"), F.col("copies").alias("copies_b"), F.col("vector").alias("vector_b"))
    both = pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "copies_a", "copies_b", "vector_a", "vector_b")
    links = stored(both.mapInArrow(compare, "a long, b long, copies_a long, copies_b long"), "vector-links")

    degree = links.select(F.col("a").alias("first"), F.col("copies_b").alias("n")).union(links.select("b", "copies_a")).groupBy("first").agg(F.sum("n").alias("n"))
    found = connected_components(links.select("a", "b"))
    described = classes.select("digest", "first", "copies").join(degree, "first", "left").join(found, F.col("first") == F.col("node"), "left")
    described = described.select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    out = known.select("vec_id", "digest").join(described, "digest", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def similar_embeddings(spark, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return similar_vectors(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
