"""Compress vectors to one codebook index per part, looking up what a part's neighbourhood allows.

Fitting and coding ask again and again which entry of a small codebook is nearest. Space is
cut into a coarse grid: an entry is out of the question for a whole cell if its nearest
point there is further than the farthest point of another entry. The entries left are
remembered per cell, and only those are compared exactly. All arithmetic is in integers,
so results don't depend on how rows are split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.batches import record_batch
from keelson.llm.hot_keys import join_totals
from keelson.session import cut_lineage

SCALE = 4096  # a component x is kept as floor(SCALE * x)
LARGEST = 1 << 15  # from this magnitude on, squared distances could exceed 64 bits
PARTS, ENTRIES, ROUNDS = 8, 16, 6
CELL = 128  # edge of a grid cell, after scaling
CELLS = 1 << 18  # cells remembered per part and worker; those met later are worked out each time


class Codebook:
    """Finds the nearest of a few entries for points of one part; of equally near ones, the first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, int] = {}

    def _open(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries can be nearest to some point in it."""
        low = cells[:, None, :] * CELL
        high = low + CELL - 1
        below, above = self.entries - low, high - self.entries
        nearest = np.maximum(np.maximum(-below, -above), 0)  # how far outside the cell the entry lies, per axis
        farthest = np.maximum(np.abs(below), np.abs(above))
        return (nearest ** 2).sum(2) <= (farthest ** 2).sum(2).min(1)[:, None]

    def _choices(self, points: np.ndarray) -> np.ndarray:
        """For each point, the entries its cell leaves open."""
        cells, place = np.unique(points // CELL, axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        known = np.array([self.cells.get(key, 0) for key in keys], np.uint64)
        new = np.flatnonzero(known == 0)
        if len(new):
            bits = np.uint64(1) << np.arange(len(self.entries), dtype=np.uint64)
            known[new] = (self._open(cells[new]) * bits).sum(1, dtype=np.uint64)
            self.cells.update((keys[i], int(known[i])) for i in new[:max(0, CELLS - len(self.cells))])
        shifts = np.arange(len(self.entries), dtype=np.uint64)
        return (known[place.ravel(), None] >> shifts & np.uint64(1)).astype(bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest entry to each point, and its squared distance."""
        if not len(points):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        point, entry = np.nonzero(self._choices(points))
        distances = ((points[point] - self.entries[entry]) ** 2).sum(1)
        starts = np.flatnonzero(np.diff(point, prepend=-1))
        least = np.minimum.reduceat(distances, starts)
        hits = np.flatnonzero(distances == np.repeat(least, np.diff(np.append(starts, len(point)))))
        first = hits[np.flatnonzero(np.diff(point[hits], prepend=-1))]
        return entry[first], least


def _points(batches, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their vectors as an array of shape (rows, parts, components)."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield batch, values.reshape(batch.num_rows, parts, -1)


def scaled(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int = PARTS) -> DataFrame:
    """``id``, ``label`` and the scaled ``vector`` of the rows that can be compressed."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = (F.size("vector") > 0) & (F.size("vector") % parts == 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return rows.where(usable).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of shape (parts, entries, components) for rows from ``scaled``.

    They start as the vectors with the smallest ids. Each round assigns every part to its
    nearest entry and moves the entries to the mean of their parts, rounded down; entries
    without parts stay. A task sends one sum per entry, so the driver sees codebooks only.
    """
    first = [row.vector for row in rows.select("id", "vector").orderBy("id", "vector").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, len(first[0]) // parts if first else 0).swapaxes(0, 1)

    def round_sums(books: np.ndarray) -> DataFrame:
        out = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))])

        def run(batches):
            searchers = [Codebook(book) for book in books]
            counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
            for _, points in _points(batches, parts):
                for part, book in enumerate(searchers):
                    entry, _ = book.nearest(points[:, part])
                    np.add.at(totals[part], entry, points[:, part])
                    counts[part] += np.bincount(entry, minlength=len(book.entries))
            part, entry = np.nonzero(counts)
            yield record_batch(out, (part, entry, counts[part, entry], list(totals[part, entry])))

        return rows.select("vector").mapInArrow(run, "part int, entry int, n long, total array<long>")

    for _ in range(rounds if len(first) else 0):
        sums = round_sums(books).select("part", "entry", "n", F.posexplode("total").alias("at", "total"))
        moved = sums.groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        books = books.copy()
        for row in moved:
            books[row.part, row.entry, row.at] = row.total // row.n
    return books


def encode(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` (two hex digits per part) and ``error`` (squared distance to what the code stands for)."""
    def run(batches):
        searchers = [Codebook(book) for book in books]
        for batch, points in _points(batches, len(books)):
            found = [book.nearest(points[:, part]) for part, book in enumerate(searchers)]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([code.tobytes().hex() for code in codes]),
                 pa.array(sum(distance for _, distance in found))], names=["id", "label", "code", "error"])

    return rows.mapInArrow(run, rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks that they refer to.

    The table has the id, ``code``, ``error`` and ``label_error``, the error of all vectors with
    the same label, null being a label too. Left out are vectors that are null or empty,
    hold null or non-finite values or such from 32,768 on, or don't divide into eight
    parts. All vectors must have one length. Repeated rows count each; with fewer than 16
    vectors the codebooks are that short; an empty table gives an empty one. Other columns
    are not carried.
    """
    rows = cut_lineage(scaled(vectors, id_col, vector_col, label_col))
    books = fit_codebooks(rows)
    coded = cut_lineage(encode(rows, books).withColumn("label", F.struct("label")))  # a struct with a null equals another
    errors = cut_lineage(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")))
    return join_totals(coded, errors, "label", "n").select(F.col("id").alias(id_col), "code", "error", "label_error"), books


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's code and error, with a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    return codes.withColumn("codebooks_sha256", F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256))
