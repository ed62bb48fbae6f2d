"""Near-duplicate vectors by product quantisation with exact re-ranking.

Vectors are filed under their nearest coarse centroid, with a code per subspace of
what remains. A query visits every list that can hold a vector within reach, reads
distances to the codes from a small table and computes the exact cosine only where the
table leaves a link open.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.components import Forest, components
from keelson.session import cut_lineage

SIMILARITY = 0.98
SUBSPACES, CODES = 8, 64
SAMPLE = 16_384  # vectors that centroids are fitted on
BLOCK = 2048  # members of a list, and queries to it, that one task compares at a time


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``points``; at most one per distinct point."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:k]]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


class Quantiser:
    """Coarse centroids and a codebook per subspace, for vectors of length one."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = k_means(sample, lists)
        rest = sample - self.centres[squared_distances(sample, self.centres).argmin(1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [k_means(rest[:, part], CODES) for part in self.parts]

    def encode(self, vectors: np.ndarray, home: np.ndarray) -> np.ndarray:
        rest = vectors - self.centres[home]
        return np.stack([squared_distances(rest[:, part], book).argmin(1)
                         for part, book in zip(self.parts, self.books)], 1)

    def decode(self, codes: np.ndarray, home: int) -> np.ndarray:
        return self.centres[home] + np.hstack([book[codes[:, i]] for i, book in enumerate(self.books)])

    def visits(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Nearest list of each vector, and a table of the lists to look for vectors within ``reach`` in.

        A neighbour filed elsewhere lies beyond the plane between the two centroids, so a
        list counts if that plane is within reach. Of two lists only one is looked through for
        the vectors of the other; which one depends on their numbers, so that all lists get their share.
        """
        squares = squared_distances(vectors, self.centres)
        home = squares.argmin(1)
        apart = np.sqrt(squared_distances(self.centres, self.centres))[home]
        beyond = squares - squares[np.arange(len(vectors)), home][:, None]
        own, other = home[:, None], np.arange(len(self.centres))
        turn = (other == own) | ((other > own) == ((other + own) % 2 == 0))
        return home, turn & (beyond <= 2 * apart * reach + 1e-9)

    def distances(self, queries: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Distances of the coded members of one list (rows) to queries (columns), summed from per-subspace tables.

        Each code has its row in a table, so a member's distances are copied as a whole.
        """
        total = np.zeros((len(codes), len(queries)))
        rest = queries - self.centres[home]
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            total += squared_distances(book, rest[:, part])[codes[:, i]]
        return np.sqrt(total)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links, itself included) and ``kept``
    (whether that is the row's own). Null labels, null or zero vectors and vectors with
    null or non-finite values link with nothing; nor do vectors of different lengths. An
    empty table gives an empty result; other columns are not carried. Ids must be distinct.

    Equal vectors are merged first and counted, so a group of copies costs one row. The
    lists a query visits are all that can hold a link, but for those that visit its own list,
    and codes are only trusted up to their own error, so every link is found. Long lists are compared in blocks.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    low, high = F.array_min("vector"), F.array_max("vector")  # NaN is above infinity
    valid = (F.col("label").isNotNull() & (low > float("-inf")) & (high < float("inf")) & ((low != 0) | (high != 0))
             & ~F.exists("vector", F.isnull))
    distinct = cut_lineage(rows.where(valid).groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")))

    spread = distinct.groupBy(F.size("vector").alias("size")).count().toPandas()  # one row per vector length
    links = None
    for size, n in spread.itertuples(index=False):
        found = _linked(distinct.where(F.size("vector") == int(size)), int(n), similarity)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = cut_lineage(links)
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    classes = components(links.where("b is not null")).withColumnRenamed("id", "first")
    merged = (distinct.withColumnRenamed("id", "first").join(counts, "first", "left").join(classes, "first", "left")
              .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "id")  # vectors that link with nothing are not among the merged ones
    key = F.xxhash64("label", "vector")  # first in the join, so that it sorts by a number and hardly ever compares vectors
    return rows.withColumn("key", key).join(merged.withColumn("key", key), ["key", "label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"))


def _linked(distinct: DataFrame, n: int, similarity: float) -> DataFrame:
    """Rows (``a``, ``b``, ``n``): ``n`` vectors linked to ``a`` in one block, or a link ``a``-``b`` that connects."""
    sample = np.array([row.vector for row in distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).collect()])
    sample /= np.abs(sample).max(1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    quantiser = Quantiser(sample, lists=int(np.clip(n // 4096, 1, 1024)))
    reach = float(np.sqrt(2 - 2 * similarity)) + 1e-9

    def unit(column) -> np.ndarray:
        values = np.stack(column.to_numpy())
        values = values / np.abs(values).max(1, keepdims=True)
        return values / np.linalg.norm(values, axis=1, keepdims=True)

    def file(frames):
        for frame in frames:
            if len(frame):
                vectors = unit(frame["vector"])
                home, table = quantiser.visits(vectors, reach)
                codes = quantiser.encode(vectors, home)
                yield frame[["id", "label", "copies", "vector"]].assign(
                    home=home, codes=list(codes), visits=[np.flatnonzero(row) for row in table])

    filed = cut_lineage(distinct.mapInPandas(
        file, f"id long, label {distinct.schema['label'].dataType.simpleString()}, copies long, vector array<double>, "
              "home int, codes array<int>, visits array<int>"))
    queries = filed.select("id", "label", "copies", "vector", F.lit(None).cast("array<int>").alias("codes"), "home",
                           F.explode("visits").alias("list"))
    members = filed.select("id", "label", "copies", "vector", "codes", "home", F.col("home").alias("list"))
    sizes = (members.groupBy("label", "list").agg(F.count("*").alias("n_members"))
             .join(queries.groupBy("label", "list").agg(F.count("*").alias("n_queries")), ["label", "list"]))

    def blocks(name):
        return F.ceil(F.col(name) / BLOCK).cast("int")

    def dealt(frame, own, other, own_block, other_block):
        return (frame.join(sizes, ["label", "list"])
                .withColumn(own_block, F.pmod(F.xxhash64("id"), blocks(own)).cast("int"))
                .withColumn(other_block, F.explode(F.sequence(F.lit(0), blocks(other) - 1)))
                .drop("n_members", "n_queries"))

    both = dealt(members, "n_members", "n_queries", "m", "q").unionByName(dealt(queries, "n_queries", "n_members", "q", "m"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        is_member = frame["codes"].notna()
        stored, asked = frame[is_member], frame[~is_member]
        if not len(stored) or not len(asked):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        x, y, home = unit(asked["vector"]), unit(stored["vector"]), int(frame["list"].iloc[0])
        codes = np.stack(stored["codes"].to_numpy())
        error = np.linalg.norm(y - quantiser.decode(codes, home), axis=1)
        query_ids, member_ids = asked["id"].to_numpy(), stored["id"].to_numpy()
        right, left = np.nonzero((quantiser.distances(x, codes, home) <= (reach + error + 1e-9)[:, None])
                                 & (member_ids[:, None] != query_ids))
        cosine = np.einsum("ij,ij->i", x[left], y[right]) if len(left) < 1 << 18 else (x @ y.T)[left, right]
        left, right = left[cosine >= similarity], right[cosine >= similarity]
        weight = np.bincount(left, stored["copies"].to_numpy()[right], len(asked)).astype(np.int64)
        away = (asked["home"] != home).to_numpy()[left]  # members of this list don't look for these queries in turn
        back = np.bincount(right[away], asked["copies"].to_numpy()[left[away]], len(stored)).astype(np.int64)
        ends, weight = np.concatenate([query_ids, member_ids]), np.concatenate([weight, back])
        nodes, at = np.unique(np.concatenate([query_ids[left], member_ids[right]]), return_inverse=True)
        forest = Forest(len(nodes))
        ties = [(nodes[a], nodes[b]) for a, b in zip(*np.split(at, 2)) if forest.join(int(a), int(b))]
        some = weight > 0
        return pd.DataFrame({"a": np.concatenate([ends[some], [a for a, _ in ties]]).astype(np.int64),
                             "b": pd.array([None] * int(some.sum()) + [b for _, b in ties], "Int64"),
                             "n": np.concatenate([weight[some], np.zeros(len(ties), np.int64)]).astype(np.int64)})

    return both.groupBy("label", "list", "m", "q").applyInPandas(compare, "a long, b long, n long")


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding with its links and the component they form."""
    return near_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
