"""Remove long passages that occur more than once in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts elsewhere,
in the same document or another. Every start of such a string has a fingerprint, and
Spark counts fingerprints over the whole corpus. Three steps keep that small:

1. Each string is represented by its minimum shorter string, which equal strings share.
   Where that one is unique in the corpus, the longer string is too.
2. Neighbouring strings with one representative form a stretch. Where all stretches of a
   representative are equal, as inside a copied passage, all their strings are repeated.
3. Only strings of the other stretches, those at the ends of copied passages, are
   fingerprinted one by one.

The counts of steps 1 and 3 report what is unique, since a unique fingerprint belongs to one
document and so needs no join to find its way back; partial sums absorb passages that fill
the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.batches import record_batch, slices
from keelson.session import cut_lineage

LENGTH = 400
CHOICES = 160  # starts among which a string's representative is chosen
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
TOP = np.uint64(2 ** 64 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: int, n: int) -> np.ndarray:
    result = np.full(n, factor, np.uint64)
    result[:1] = 1
    return np.cumprod(result)


def sliding(x: np.ndarray, width: int, extreme: np.ufunc, pad: np.uint64) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, from running ones within blocks of that width."""
    blocks = np.full(-(-len(x) // width) * width, pad, np.uint64)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = extreme.accumulate(blocks, 1).ravel()
    behind = extreme.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return extreme(behind[:len(x) - width + 1], ahead[width - 1:len(x)])


class Fingerprints:
    """Fingerprints of one text's strings: polynomials over its bytes, taken from one running sum."""

    def __init__(self, length: int, choices: int):
        self.length, self.choices = length, min(choices, length)
        self.up = self.down = np.ones(0, np.uint64)

    def load(self, data: bytes) -> bool:
        """Take up a text; False if it is shorter than ``length``."""
        n = len(data)
        if n < self.length:
            return False
        if len(self.up) < n:
            self.up, self.down = powers(FACTOR, 2 * n), powers(pow(FACTOR, -1, 2 ** 64), 2 * n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * self.up[:n], out=self.sums[1:])
        self.short = self.of(self.length - self.choices + 1)
        self.chosen = sliding(self.short, self.choices, np.minimum, TOP)  # the representative of each start
        return True

    def of(self, width: int) -> np.ndarray:
        return mix((self.sums[width:] - self.sums[:-width]) * self.down[:len(self.sums) - width])

    def representatives(self) -> np.ndarray:
        """Short strings that represent some start, once per place where they stand."""
        reach = np.zeros(len(self.short) + self.choices - 1, np.uint64)
        reach[self.choices - 1:self.choices - 1 + len(self.chosen)] = self.chosen
        return self.short[sliding(reach, self.choices, np.maximum, np.uint64(0)) == self.short]

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of starts with one representative: the first start, how many there are, the representative."""
        first = np.append(0, np.flatnonzero(self.chosen[1:] != self.chosen[:-1]) + 1)
        return first, np.diff(first, append=len(self.chosen)), self.chosen[first]

    def contents(self, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Fingerprints of all bytes under each stretch."""
        end = first + count + self.length - 1
        return mix(mix((self.sums[end] - self.sums[first]) * self.down[first]) + count.astype(np.uint64))


def covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings of ``length`` bytes at ascending ``starts``."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + length).tolist()))


def _counted(texts: DataFrame, find, held: int = 2_000_000) -> DataFrame:
    """``id`` and ``unique``: per text, the fingerprints from ``find(row)`` that occur once in the corpus.

    Tasks add up equal fingerprints before they send them.
    """
    out = pa.schema([("print", pa.int64()), ("id", pa.int64()), ("n", pa.int64())])

    def run(batches):
        marks = Fingerprints(*find.sizes)
        waiting, size = [], 0

        def summed():
            values, first, counts = np.unique(np.concatenate([p for p, _ in waiting]), return_index=True, return_counts=True)
            ids = np.repeat([i for _, i in waiting], [len(p) for p, _ in waiting])
            for at in range(0, len(values), 100_000):
                part = slice(at, at + 100_000)
                yield record_batch(out, (values[part].view(np.int64), ids[first[part]], counts[part]))

        for part in slices(batches, "text"):
            for row in zip(*(part.column(name).to_pylist() for name in part.schema.names)):
                found = find(marks, *row[1:])
                if found is not None and len(found):
                    waiting.append((found, row[0]))
                    size += len(found)
                if size > held:
                    yield from summed()
                    waiting, size = [], 0
        if waiting:
            yield from summed()

    return (texts.mapInArrow(run, "print long, id long, n long").groupBy("print")
            .agg(F.sum("n").alias("n"), F.min("id").alias("id")).where("n = 1")
            .groupBy("id").agg(F.collect_list("print").alias("unique")))


class _Representatives:
    def __init__(self, *sizes: int):
        self.sizes = sizes

    def __call__(self, marks: Fingerprints, text: bytes):
        return marks.representatives() if marks.load(text) else None


class _MixedStarts:
    def __init__(self, *sizes: int):
        self.sizes = sizes

    def __call__(self, marks: Fingerprints, packed: bytes, mixed: list[int] | None, given: int | None):
        if not mixed or not marks.load(zstandard.decompress(packed)):
            return None
        _, count, chosen = marks.stretches()
        return marks.of(marks.length)[np.repeat(np.isin(chosen, prints(mixed)), count)]


def prints(values: list[int] | None) -> np.ndarray:
    return np.array(values or [], np.int64).view(np.uint64)


def _mixed(texts: DataFrame, sizes: tuple[int, int]) -> DataFrame:
    """``id`` and ``mixed``: per text, the repeated representatives whose stretches differ or stand alone.

    ``texts`` has ``id``, ``text`` (compressed) and ``unique``, the representatives that occur once.
    """
    out = pa.schema([("print", pa.int64()), ("id", pa.int64()), ("content", pa.int64())])

    def run(batches):
        marks = Fingerprints(*sizes)
        for part in slices(batches, "text"):
            for doc, packed, unique in zip(*(part.column(name).to_pylist() for name in ("id", "text", "unique"))):
                if marks.load(zstandard.decompress(packed)):
                    first, count, chosen = marks.stretches()
                    known = ~np.isin(chosen, prints(unique))
                    for at in range(0, int(known.sum()), 100_000):
                        some = np.flatnonzero(known)[at:at + 100_000]
                        yield record_batch(out, (chosen[some].view(np.int64), np.full(len(some), doc),
                                                 marks.contents(first[some], count[some]).view(np.int64)))

    stretches = cut_lineage(texts.mapInArrow(run, "print long, id long, content long"))
    mixed = cut_lineage(stretches.groupBy("print").agg(
        F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n = 1 or low <> high").select("print"))
    return stretches.select("print", "id").join(mixed, "print").groupBy("id").agg(F.collect_set("print").alias("mixed"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Returns one row per input row: the id, ``n_bytes``, ``spans`` (array of start and end,
    the maximal removed runs in UTF-8 bytes) and ``kept`` (the remaining bytes, which may
    break off inside a character). Strings are judged on the input; overlaps and repeats
    within a document count, and all copies of a passage go. Null counts as empty. Ids may be
    null or repeated; other columns are not carried.

    Fingerprints have 64 bits. Among n strings a pair collides with a chance of about n²/2⁶⁵,
    1 in 10,000 at fifty million; a collision removes one string too many.
    """
    sizes = length, min(CHOICES, length)
    given, text = F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # Rows find their fingerprints by this id. Rows that share one find each other's too, which
    # changes nothing: a string that occurs once is in no other row.
    texts = docs.select(F.coalesce(given, F.xxhash64(text)).alias("id"), given.alias("given"), text.alias("text"))
    packed_schema = pa.schema([("id", pa.int64()), ("given", pa.int64()), ("text", pa.binary())])

    def compress(batches):  # texts meet their fingerprints in shuffles; packed they take a third of the room
        for part in slices(batches, "text"):
            yield record_batch(packed_schema, (part.column("id"), part.column("given"), map(zstandard.ZstdCompressor(1).compress,
                                                                      part.column("text").to_pylist())))

    packed = texts.mapInArrow(compress, "id long, given long, text binary")
    short = cut_lineage(_counted(texts.select("id", "text"), _Representatives(*sizes)))
    with_short = packed.join(short, "id", "left")  # every use takes all columns of packed, to share one shuffle
    with_mixed = with_short.join(cut_lineage(_mixed(with_short.select("id", "text", "unique", "given"), sizes)), "id", "left")
    long = _counted(with_mixed.select("id", "text", "mixed", "given"), _MixedStarts(*sizes))
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    out = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", span_type), ("kept", pa.binary())])

    def cut(batches):
        marks = Fingerprints(*sizes)
        for part in slices(batches, "text", 4 << 20):
            rows = []
            columns = (part.column(name).to_pylist() for name in ("given", "text", "unique", "mixed", "alone"))
            for doc, text, unique, mixed, alone in zip(*columns):
                text, spans = zstandard.decompress(text), []
                if marks.load(text):
                    _, count, chosen = marks.stretches()
                    repeated = np.repeat(~np.isin(chosen, prints(unique)), count)
                    if mixed:
                        unsure = np.flatnonzero(np.repeat(np.isin(chosen, prints(mixed)), count))
                        repeated[unsure] = ~np.isin(marks.of(length)[unsure], prints(alone))
                    spans = covered(np.flatnonzero(repeated), length)
                ends = [0, *(at for span in spans for at in span), len(text)]
                rows.append((doc, len(text), [{"start": a, "end": b} for a, b in spans],
                             b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))))
            yield record_batch(out, zip(*rows))

    joined = with_mixed.join(long.withColumnRenamed("unique", "alone"), "id", "left")
    return joined.mapInArrow(cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary") \
        .withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Documents without passages of 400 bytes or more that occur twice: sizes, a digest of what stays, and its text.

    Where a cut breaks a character, ``text`` has replacement characters; the digest is of the exact bytes.
    """
    cut = remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
