"""Exact de-duplication of texts with compressed radix (Patricia) tries.

Texts are dealt out by length and content hash. Each task inserts the full byte
strings into a trie whose terminal nodes keep the best identifier and the number
of copies, so equality is decided on the texts themselves. Every input partition
first reduces its own copies the same way, so that a text that fills a third of the
corpus reaches its owner as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.batches import record_batch, slices


class _Node:
    __slots__ = ("edge", "kids", "found")

    def __init__(self, edge: bytes, found: list | None = None):
        self.edge, self.kids, self.found = edge, {}, found


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two byte strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings with, at each terminal node, the smallest order, the copies and a tag."""

    def __init__(self):
        self.root, self.held = _Node(b""), {}

    def insert(self, text: bytes, order: int, copies: int, tag) -> None:
        node, at = self.root, 0
        while at < len(text):
            kid = node.kids.get(text[at])
            if kid is None:
                kid = node.kids[text[at]] = _Node(text[at:])
                self.held[text[0]] = self.held.get(text[0], 0) + len(text) - at
            elif not text.startswith(kid.edge, at):
                cut = _shared(kid.edge, text[at:at + len(kid.edge)])
                upper = node.kids[text[at]] = _Node(kid.edge[:cut])
                kid.edge = kid.edge[cut:]
                upper.kids[kid.edge[0]] = kid
                kid = upper
            node, at = kid, at + len(kid.edge)
        if node.found is None:
            node.found = [order, copies, tag]
        else:
            node.found[0] = min(node.found[0], order)
            node.found[1] += copies

    def size(self) -> int:
        return sum(self.held.values())

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, int, int, object]]:
        """Remove and yield the strings that begin with byte ``first``, or all."""
        if first is None:
            waiting, self.root, self.held = [(b"", self.root)], _Node(b""), {}
        else:
            waiting = [(b"", self.root.kids.pop(first))]
            del self.held[first]
        while waiting:
            before, node = waiting.pop()
            text = before + node.edge
            if node.found is not None:
                yield text, *node.found
            waiting += ((text, kid) for kid in node.kids.values())


def owners(texts: DataFrame, keep: str = "smallest", trie_bytes: int = 64 << 20) -> DataFrame:
    """One row per distinct text of (``id``, ``text``, ``digest``): ``digest``, ``keep_id``, ``group_size``.

    ``digest`` is the SHA-256 of the text. ``trie_bytes`` bounds the text that a task
    holds: beyond it the fullest subtree moves on (first step), or all strings whose
    hash is complete (second step, whose rows come in hash order).
    """
    sign = {"smallest": 1, "largest": -1}[keep]
    partial = pa.schema([("text", pa.binary()), ("digest", pa.binary()), ("rank", pa.int64()), ("copies", pa.int64())])
    final = pa.schema([("digest", pa.binary()), ("rank", pa.int64()), ("copies", pa.int64())])

    def columns(part, *names):
        return zip(*(part.column(name).to_pylist() for name in names))

    def packed(schema, found, held=8 << 20):
        rows, size = [], 0
        for row in found:
            rows.append(row)
            size += len(row[0])
            if size > held:
                yield record_batch(schema, zip(*rows))
                rows, size = [], 0
        if rows:
            yield record_batch(schema, zip(*rows))

    def reduce_partition(batches):
        trie = PatriciaTrie()
        for part in slices(batches, "text"):
            for text, digest, rank in columns(part, "text", "digest", "rank"):
                trie.insert(text, rank, 1, digest)
            while trie.size() > trie_bytes:
                yield from packed(partial, ((t, d, r, n) for t, r, n, d in trie.take(max(trie.held, key=trie.held.get))))
        yield from packed(partial, ((t, d, r, n) for t, r, n, d in trie.take()))

    def reduce_hash(batches):
        trie, last = PatriciaTrie(), None
        for part in slices(batches, "text"):
            for text, digest, rank, copies in columns(part, "text", "digest", "rank", "copies"):
                if digest != last and trie.size() > trie_bytes:
                    yield from packed(final, ((d, r, n) for _, r, n, d in trie.take()))
                trie.insert(text, rank, copies, digest)
                last = digest
        yield from packed(final, ((d, r, n) for _, r, n, d in trie.take()))

    rows = texts.select(F.col("text").cast("binary").alias("text"), F.unhex("digest").alias("digest"),
                        (F.col("id") * sign).alias("rank"))
    dealt = (rows.mapInArrow(reduce_partition, "text binary, digest binary, rank long, copies long")
             .repartition(F.octet_length("text"), "digest").sortWithinPartitions("digest"))
    return dealt.mapInArrow(reduce_hash, "digest binary, rank long, copies long").select(
        F.lower(F.hex("digest")).alias("digest"), (F.col("rank") * sign).alias("keep_id"),
        F.col("copies").alias("group_size"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """Group equal texts; one row per input row: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their bytes are; nothing is normalised and null counts as
    empty. Of equal texts the row with the smallest (or ``keep="largest"``) id stays;
    if rows repeat an id, each of them is marked. Ids must not be null. An empty table
    gives an empty result; other columns are not carried.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    return texts.drop("text").join(owners(texts, keep), "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest doc_id."""
    return exact_groups(spark.read.parquet(f"{base}/documents.parquet"), keep="largest")
