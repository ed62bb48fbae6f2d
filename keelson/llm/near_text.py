"""Near-duplicate texts by BagMinHash signatures, banding and exact verification.

A text is a multiset of five-word shingles. Its signature samples that multiset so
that two texts agree in a register with probability equal to their weighted Jaccard
similarity, the shared occurrences over all occurrences. Texts that agree in a whole
band of registers are compared, first by signature and then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.batches import record_batch, slices
from keelson.llm.components import components
from keelson.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 5  # a pair of similarity 0.8 shares no band with a chance of 3 in a million
REGISTERS = BANDS * BAND_ROWS
# Signatures estimate 0.8 with a standard error of 0.032. Pairs estimated below this are not verified: a few in a million at 0.8.
OPEN_FROM = 0.65
BLOCK = 2048  # texts of one band value that a task compares at a time
BLOCK_WORDS = 16_000_000  # and their words together

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, each worked out once."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 500_000:
            self[word] = value
        return value


def shingles(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of a text and how often each occurs; a shorter text is one shingle."""
    words = text.split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return values, values.astype(np.int64)
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        joined = mix(joined + STEP) + values[i:len(words) - width + 1 + i]
    return np.unique(mix(joined), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int = REGISTERS) -> np.ndarray:
    """BagMinHash signatures: one row of 64-bit register values per bag (elements, counts).

    Every element has a Poisson process of points over weight and time. The weight axis
    is cut into doubling intervals [0,1), [1,2), [2,4), ..., each with a process of its own,
    so a count of n needs about log n processes. A point below the element's count reaches
    a random register, which keeps its earliest point. Points come in order of time and stop
    at a horizon by which all registers are nearly sure to be reached; texts for which they
    aren't get a later one. Equal parts of two bags give the same points.
    """
    result = np.zeros((len(bags), registers), np.uint64)
    sizes = np.array([counts.sum() for _, counts in bags], float)
    todo, reach = np.flatnonzero(sizes), np.log(registers) + 3
    while len(todo):
        element = np.concatenate([bags[i][0] for i in todo])
        count = np.concatenate([bags[i][1] for i in todo])
        bag = np.repeat(np.arange(len(todo)), [len(bags[i][0]) for i in todo])
        horizon = registers * reach / sizes[todo]
        first, found = np.full(len(todo) * registers, np.inf), np.zeros(len(todo) * registers, np.uint64)
        low = 0
        while len(element):  # one interval of the weight axis at a time: [low, 2 * low), at first [0, 1)
            width, seed = max(1, low), mix(element ^ mix(np.full(1, low, np.uint64)))
            limit, owner, top, time = horizon[bag], bag, count, np.zeros(len(seed))
            while len(seed):
                seed = mix(seed + STEP)
                time = time - np.log1p(-(seed >> np.uint64(11)).astype(float) * 2.0 ** -53) / width
                alive = time <= limit
                seed, time, limit, owner, top = seed[alive], time[alive], limit[alive], owner[alive], top[alive]
                place = mix(seed ^ STEP)
                slot = owner * registers + ((place >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
                if low:
                    under = low + width * (place & np.uint64(0xFFFFFFFF)).astype(float) * 2.0 ** -32 < top
                    slot, at, value = slot[under], time[under], seed[under]
                else:
                    at, value = time, seed
                np.minimum.at(first, slot, at)
                earliest = at == first[slot]
                found[slot[earliest]] = value[earliest]
            low = width * 2 if low else 1
            more = count > low
            element, count, bag = element[more], count[more], bag[more]
        filled = np.isfinite(first).reshape(-1, registers).all(1)
        result[todo[filled]] = found.reshape(-1, registers)[filled]
        todo, reach = todo[~filled], reach * 2
    return result


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and text."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS))
    for i in range(BAND_ROWS):
        keys = mix(keys + STEP) + signature[:, i::BAND_ROWS]
    return mix(keys)


def _signed(texts: DataFrame) -> DataFrame:
    """``id``, ``digest``, ``size`` (of the multiset), ``marks`` (a byte per register) and ``bands``; no bands if there are no words."""
    out = pa.schema([("id", pa.int64()), ("digest", pa.binary()), ("size", pa.int64()), ("marks", pa.binary()),
                     ("bands", pa.list_(pa.int64()))])

    def run(batches):
        hashes = WordHashes()
        for part in slices(batches, "text", 2 << 20):
            bags = [shingles(text, hashes) for text in part.column("text").to_pylist()]
            found = signatures(bags)
            keys = band_keys(found).view(np.int64)
            yield record_batch(out, (part.column("id"), part.column("digest"), [int(counts.sum()) for _, counts in bags],
                                     [row.tobytes() for row in found.astype(np.uint8)],
                                     [row if len(bag[0]) else [] for row, bag in zip(keys, bags)]))

    return texts.mapInArrow(run, "id long, digest binary, size long, marks binary, bands array<long>")


def _values(column: pa.Array) -> np.ndarray:
    """A column as an array: of numbers, or of one object per row."""
    if pa.types.is_integer(column.type):
        return column.to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.empty(len(column), object)
    values[:] = [value.values.to_numpy() for value in column] if pa.types.is_list(column.type) else column.to_pylist()
    return values


def _buckets(batches, names: tuple[str, ...], key: str) -> Iterator[list[np.ndarray]]:
    """Runs of rows with equal ``key`` from batches sorted by it, as one array per column."""
    rest = None
    for batch in batches:
        columns = [_values(batch.column(name)) for name in names]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        keys = columns[names.index(key)]
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, stop in zip([0, *cuts[:-1]], cuts):
            yield [column[start:stop] for column in columns]
        rest = [column[cuts[-1] if len(cuts) else 0:] for column in columns]
    if rest is not None and len(rest[0]):
        yield rest


def likely_links(values: np.ndarray, side: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Rows of the pairs that best connect the texts of a bucket, as an array of shape (pairs, 2).

    They are the edges of a maximum spanning forest (Prim's method) over the estimated
    similarities between groups, so they grow with the texts and not with their square.
    """
    columns, n = np.ascontiguousarray(values.T), len(values)
    least = OPEN_FROM * len(columns)
    best, partner, left, found = np.full(n, -1), np.zeros(n, np.int64), np.ones(n, bool), []
    for _ in range(n):
        i = int(np.where(left, best, -2).argmax())
        if least <= best[i] <= len(columns):
            found.append((i, partner[i]))
        left[i] = False
        agree = np.add.reduce(columns == columns[:, i:i + 1], 0, np.uint8).astype(np.int64)
        if side[i] < 2:
            agree[side == side[i]] = 0
        same = groups == groups[i]
        agree[same] = len(columns) + 1  # connected already
        better = left & (agree > best)
        best[better], partner[better] = agree[better], i
    return np.array(found, np.int64).reshape(-1, 2)


class OpenPairs:
    """Pairs of a bucket that may be similar enough but don't share a group yet, one text after the other.

    A pair counts only in the first band that its texts share, so no other bucket has it.
    """

    def __init__(self, band: int, side: np.ndarray, groups: np.ndarray, marks: np.ndarray):
        self.columns = np.ascontiguousarray(np.frombuffer(b"".join(marks), np.uint8).reshape(len(marks), -1).T)
        self.band, self.side, self.groups = band, side, groups

    def of(self, i: int) -> np.ndarray:
        """Rows after ``i`` that form an open pair with it."""
        other = self.groups[i + 1:] != self.groups[i]
        if self.side[i] < 2:
            other &= self.side[i + 1:] != self.side[i]
        rest = np.flatnonzero(other) + i + 1
        if not len(rest):
            return rest
        equal = self.columns[:, rest] == self.columns[:, i:i + 1]
        likely = np.add.reduce(equal, 0, np.uint8) >= OPEN_FROM * len(equal)
        rest, equal = rest[likely], equal[:self.band * BAND_ROWS, likely]
        return rest[~equal.reshape(self.band, BAND_ROWS, len(rest)).all(1).any(0)]


def similar(own: np.ndarray, others: list[np.ndarray], present: np.ndarray) -> np.ndarray:
    """Which of ``others`` share enough occurrences with ``own``. ``present`` is all false, with a place for each."""
    sizes = np.array([len(other) for other in others])
    present[own] = True
    shared = np.add.reduceat(present[np.concatenate(others)], np.cumsum(sizes) - sizes, dtype=np.int64)
    present[own] = False
    return shared >= SIMILARITY * (len(own) + sizes - shared)


def _likely_pairs(rows: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of each bucket that best connect it, see ``likely_links``.

    ``rows`` has ``bucket``, ``side`` (0, 1, or 2 for both), ``id``, ``group`` and ``marks``.
    """
    out = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches):
        for _, side, ids, groups, marks in _buckets(batches, ("bucket", "side", "id", "group", "marks"), "bucket"):
            if (groups != groups[0]).any():
                found = likely_links(np.frombuffer(b"".join(marks), np.uint8).reshape(len(ids), -1), side, groups)
                yield record_batch(out, (ids[found].min(1), ids[found].max(1)))

    return rows.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(run, "a long, b long").distinct()


def _remaining_links(rows: DataFrame, shingled: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join groups, after verifying all open pairs of every bucket where they meet.

    ``rows`` is as for ``_likely_pairs``, with the ``band`` of the bucket. First each bucket names the texts that have an
    open pair, then those bring their shingles. Pairs never leave the task, and a link that
    connects nothing new isn't looked for, so what is written grows with the texts alone.
    """
    names = ("bucket", "band", "side", "id", "group", "marks")

    def needed(batches):
        for bucket, band, side, ids, groups, marks in _buckets(batches, names, "bucket"):
            some = np.zeros(len(ids), bool)
            if (groups != groups[0]).any():
                pairs = OpenPairs(band[0], side, groups, marks)
                for i in range(len(ids) - 1):
                    found = pairs.of(i)
                    some[found] = True
                    some[i] |= len(found) > 0
            yield record_batch(pa.schema([("bucket", pa.int64()), ("id", pa.int64())]), (bucket[some], ids[some]))

    def verify(batches):
        for _, band, side, ids, groups, marks, found in _buckets(batches, (*names, "found"), "bucket"):
            pairs, links = OpenPairs(band[0], side, groups, marks), []
            places, flat = np.unique(np.concatenate(found), return_inverse=True)
            found = np.split(flat, np.cumsum([len(own) for own in found])[:-1])
            present = np.zeros(len(places), bool)
            for i in range(len(ids) - 1):
                others = pairs.of(i)
                if len(others):
                    for j in others[similar(found[i], [found[j] for j in others], present)]:
                        if groups[i] != groups[j]:
                            links.append((ids[i], ids[j]))
                            groups[groups == groups[j]] = groups[i]
            yield record_batch(pa.schema([("a", pa.int64()), ("b", pa.int64())]), np.array(links, np.int64).reshape(-1, 2).T)

    dealt = rows.repartition("bucket").sortWithinPartitions("bucket", "id")
    texts = cut_lineage(dealt.mapInArrow(needed, "bucket long, id long"))
    complete = rows.join(texts, ["bucket", "id"]).join(shingled, "id")
    return complete.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of texts linked by a weighted Jaccard similarity of 0.8 or more on five-word shingles.

    Returns one row per input row: the id, ``class_id`` (the smallest id of the class) and
    ``kept`` (whether the row has that id). Equal texts are one class, null counts as
    empty, and texts without words are near only to equal ones. Ids must not be null; other
    columns are not carried.

    Equal texts are merged first. Then the pairs that best connect each bucket are verified. This
    merges most classes, which saves the pairs inside them. Last, all open pairs that are left
    between different classes are verified where their bucket lies, so two classes stay apart
    only if none of their pairs is similar enough.
    A bucket of more than ``BLOCK`` different texts, or ``BLOCK_WORDS`` words, is compared block
    by block, each pair of blocks in a task of its own.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    signed = cut_lineage(_signed(texts).groupBy("digest").agg(
        F.min("id").alias("id"), F.min_by(F.struct("size", "marks", "bands"), "id").alias("signed"))
        .select("digest", "id", "signed.*"))

    banded = signed.select("id", "size", F.posexplode("bands").alias("band", "key"))
    crowded = banded.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("words")).where("n > 1")
    members = cut_lineage(banded.drop("size").join(crowded, "key"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("words") / BLOCK_WORDS)).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    # A row goes to each pair of blocks that holds its own block.
    spread = members.withColumns({"blocks": blocks, "own": own}).select(
        "band", "key", "id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = spread.select(
        "band", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "id",
        F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"))
    marked = placed.join(signed.select("id", "marks"), "id")

    shingled = cut_lineage(_occurrences(
        texts.select("id", "text").join(members.select("id").distinct(), "id", "left_semi")))

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = (shingled.select(F.col("id").alias(side), F.col("found").alias(f"of_{side}")) for side in "ab")
        shared = F.size(F.array_intersect("of_a", "of_b"))
        return pairs.join(a, "a").join(b, "b").where(
            shared >= SIMILARITY * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")

    classes = components(verified(cut_lineage(_likely_pairs(marked.withColumn("group", F.col("id"))))))
    grouped = marked.join(classes, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    links = _remaining_links(grouped, shingled).unionByName(classes.select(F.col("id").alias("a"), F.col("component").alias("b")))
    classes = components(links)
    by_text = signed.select("digest", "id").join(classes, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("class_id"))
    return texts.select("id", "digest").join(by_text, "digest").select(
        F.col("id").alias(id_col), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))


def _occurrences(texts: DataFrame) -> DataFrame:
    """``id`` and ``found``: a 32-bit hash for each occurrence of each shingle.

    The n-th occurrence of a shingle has its own value, so the overlap of two multisets is
    the overlap of two sets. Two texts see a chance collision about once in ten thousand.
    """
    out = pa.schema([("id", pa.int64()), ("found", pa.list_(pa.int32()))])

    def run(batches):
        hashes = WordHashes()
        for part in slices(batches, "text", 2 << 20):
            rows = []
            for text in part.column("text").to_pylist():
                values, counts = shingles(text, hashes)
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                rows.append((mix(np.repeat(values, counts) + STEP * nth.astype(np.uint64)) >> np.uint64(32))
                            .astype(np.uint32).view(np.int32))
            yield record_batch(out, (part.column("id"), rows))

    return texts.mapInArrow(run, "id long, found array<int>")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
