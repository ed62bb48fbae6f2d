"""Ranked full-text search by Block-Max MaxScore over an index kept in segments.

A segment indexes a run of documents: one compressed posting list per term, cut into
blocks whose largest count and shortest document are known without unpacking. Each
segment is searched by itself: lists that cannot lift a document into the best ``k`` on
their own only complete documents found elsewhere, and only where the maximum of their
block leaves a chance. The best of all segments are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.batches import slices
from keelson.operators.joins import join_small
from keelson.session import cut_lineage

SEGMENT_BYTES = 16 << 20  # text of a segment; a longer document has one of its own
BLOCK = 128  # postings that are packed together
ITEMS = 1000  # queries that a task runs on a segment, about

# Letters and digits of ASCII, and all other characters, make up terms.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
HEAD = np.dtype([("first", "<u4"), ("most", "<u4"), ("shortest", "<u4"), ("at", "<u4")])  # what is known of a block
NO_ID = -1 << 63  # stands for a null id inside segments
INDEX = "segment long, term binary, documents long, uses long, heads binary, postings binary"


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers below 2**35 in as few bytes as each needs, and where each ends."""
    sizes = 1 + sum((values >= 1 << 7 * i).astype(np.int64) for i in range(1, 5))
    ends = np.cumsum(sizes)
    packed = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(sizes.max(initial=0)):
        some = sizes > i
        packed[(ends - sizes)[some] + i] = (values[some] >> 7 * i & 127) | (sizes[some] > i + 1) << 7
    return packed, ends


def unpack(packed: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    starts = np.concatenate([[0], np.flatnonzero(packed < 128)[:-1] + 1])
    place = np.arange(len(packed)) - np.repeat(starts, np.diff(np.append(starts, len(packed))))
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, starts)


def _cut(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary array whose values end at the given bytes of ``data``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many terms each text has, and the terms of all."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    start, stop = np.frombuffer(texts.buffers()[1], np.int64)[[texts.offset, texts.offset + len(texts)]]
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] - start
    letters = (texts.buffers()[2].slice(start, stop - start).to_pybytes() if stop > start else b"").translate(TO_TERMS)
    parts = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(letters)))
    words, owner = parts.flatten(), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")  # a blank at either end leaves an empty part
    return np.bincount(owner.filter(real).to_numpy(), minlength=len(texts)), words.filter(real)


def _segment(number: int, ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    """Rows of one segment: its documents (an empty term), then one row per term."""
    lengths, words = _words(texts)
    coded = words.dictionary_encode()
    uses = coded.indices.to_numpy().astype(np.int64) * len(ids) + np.repeat(np.arange(len(ids)), lengths)
    posting, count = np.unique(uses, return_counts=True)
    term, doc = np.divmod(posting, max(1, len(ids)))
    lists = np.flatnonzero(np.diff(term, prepend=-1))
    sizes = np.diff(np.append(lists, len(term)))
    blocks = -(-sizes // BLOCK)
    starts = np.repeat(lists - BLOCK * (np.cumsum(blocks) - blocks), blocks) + BLOCK * np.arange(blocks.sum())

    gaps = np.diff(doc, prepend=0)
    gaps[starts] = 0
    packed, ends = pack(np.column_stack([gaps, count]).ravel())
    ends = ends[1::2]  # of whole postings
    list_ends = ends[lists + sizes - 1]
    heads = np.zeros(len(starts), HEAD)
    if len(starts):
        heads["first"], heads["most"] = doc[starts], np.maximum.reduceat(count, starts)
        heads["shortest"] = np.minimum.reduceat(lengths[doc], starts)
        before = np.concatenate([[0], ends])
        heads["at"] = before[starts] - np.repeat(before[lists], blocks)
    columns = {
        "documents": np.append((lengths > 0).sum(), sizes),
        "uses": np.append(lengths.sum(), np.add.reduceat(count, lists) if len(lists) else []),
        "heads": _cut(np.frombuffer(ids.tobytes() + heads.tobytes(), np.uint8),
                      ids.nbytes + np.append(0, np.cumsum(blocks) * HEAD.itemsize)),
        "postings": _cut(np.concatenate([lengths.astype(np.int64).view(np.uint8), packed]),
                         8 * len(ids) + np.append(0, list_ends)),
    }
    terms = pa.concat_arrays([pa.array([b""]), coded.dictionary.cast(pa.large_binary()).cast(pa.binary())])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(terms), number)), terms, pa.array(columns["documents"].astype(np.int64)),
         pa.array(columns["uses"].astype(np.int64)), columns["heads"], columns["postings"]],
        names=["segment", "term", "documents", "uses", "heads", "postings"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """An index of every whole text, as a table that can be written and searched again.

    One row per segment and term: ``documents`` that hold it, its ``uses`` in them, and the
    packed list. The row with an empty term has the segment's documents. A null text has
    no terms. Ids are whole numbers; other columns are not carried. Documents are indexed
    where they are read, so nothing is shuffled and hot sources don't matter.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for part in slices(batches, "text", SEGMENT_BYTES):
            yield _segment(number, part.column("id").to_numpy(), part.column("text"))
            number += 1

    return rows.mapInArrow(run, INDEX)


def terms_of(text: Column) -> Column:
    """The terms of a text in order, repeats included; only A to Z change case."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, BETWEEN_TERMS), lambda term: term != "")


class Ranking:
    """Integer scores of a corpus with ``documents`` that have terms, ``uses`` of all terms together."""

    def __init__(self, documents: int, uses: int):
        self.documents, self.uses = documents, uses

    def weight(self, holders: int) -> int:
        """The weight of a term that ``holders`` documents have."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))

    def gain(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds per weight; it grows with its count and falls with the document's length."""
        count = count.astype(np.int64)
        norm = 75 + 25 * length.astype(np.int64) * self.documents // self.uses
        return 1_000_000_000 * count // (1000 * count + 12 * norm)


class PostingList:
    """The documents of a segment that hold a term, unpacked block by block on demand."""

    def __init__(self, heads: bytes, postings: bytes, lengths: np.ndarray, ranking: Ranking):
        self.heads, self.postings = np.frombuffer(heads, HEAD), np.frombuffer(postings, np.uint8)
        self.first, self.lengths, self.ranking = self.heads["first"].astype(np.int64), lengths, ranking
        self.bounds = ranking.gain(self.heads["most"], self.heads["shortest"])  # per block
        self.most = int(self.bounds.max())
        self.whole, self.blocks = None, {}

    def _postings(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some successive blocks and what the term adds to each."""
        stop = self.heads["at"][last] if last < len(self.heads) else len(self.postings)
        gaps, counts = unpack(self.postings[self.heads["at"][first]:stop]).reshape(-1, 2).T
        at = np.arange(0, len(gaps), BLOCK)
        after = np.cumsum(gaps)
        docs = after + np.repeat(self.first[first:last] - after[at], np.diff(np.append(at, len(gaps))))
        return docs, self.ranking.gain(counts, self.lengths[docs])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self._postings(0, len(self.heads))
        return self.whole

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is not None:
            return tuple(part[i * BLOCK:(i + 1) * BLOCK] for part in self.whole)
        if i not in self.blocks:
            self.blocks[i] = self._postings(i, i + 1)
        return self.blocks[i]


def best(lists: list[tuple[int, PostingList]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best documents of a segment for weighted lists; equal scores by smaller id."""
    lists = sorted(((weight, terms) for weight, terms in lists if weight > 0), key=lambda x: -x[0] * x[1].most)
    left = np.cumsum([0] + [weight * terms.most for weight, terms in reversed(lists)])[::-1]
    scores, least, n = np.zeros(len(ids), np.int64), 1, 0

    def raised(found: np.ndarray) -> int:
        found = found[found >= least]
        return max(least, int(np.partition(found, -k)[-k])) if len(found) >= k else least

    while n < len(lists) and left[n] >= least:  # an essential list: it may hold a document that no earlier one has
        weight, terms = lists[n]
        docs, gains = terms.all()
        scores[docs] += weight * gains
        least, n = raised(scores), n + 1

    found = np.flatnonzero((scores > 0) & (scores + left[n] >= least))
    places = [np.searchsorted(terms.first, found, "right") - 1 for _, terms in lists[n:]]
    chances = [np.where(place < 0, 0, weight * terms.bounds[place]) for place, (weight, terms) in zip(places, lists[n:])]
    reach = scores[found] + sum(chances)
    for place, chance, (weight, terms) in zip(places, chances, lists[n:]):
        open_ = (reach >= least) & (place >= 0)
        gains = np.zeros(len(found), np.int64)
        for i in np.unique(place[open_]):
            docs, values = terms.block(int(i))
            asked = np.flatnonzero(open_ & (place == i))
            at = np.minimum(np.searchsorted(docs, found[asked]), len(docs) - 1)
            gains[asked] = np.where(docs[at] == found[asked], weight * values[at], 0)
        scores[found] += gains
        reach += gains - chance
        least = raised(scores[found[reach >= least]])
    found = found[reach >= least]
    found = found[np.lexsort((ids[found], -scores[found]))][:k]
    return ids[found], scores[found]


def search(index: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", item_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every item: its id, ``rank`` from 1, the document's id and ``score``.

    A score sums over the item's terms, repeats included, a weight that falls with the
    number of documents holding the term times a part that grows with its count in the
    document and falls with the document's length. Documents without any of the terms
    are not returned, so an item without terms, or an empty index, gives no rows. Equal
    scores go by smaller document id, null first. Rows that share an item id are one item,
    equal texts among them counted once.

    Only lists of terms that occur in items leave the index. A task takes one segment and
    about a thousand items, so neither a common term nor many items gather in a task.
    """
    asked = (items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).distinct()
             .select("item", F.explode(terms_of(F.col("text"))).alias("term"))
             .groupBy("item", F.col("term").cast("binary").alias("term")).agg(F.count("*").alias("times")))
    asked = cut_lineage(asked)
    groups = max(1, math.ceil(asked.select("item").distinct().count() / ITEMS))
    named = asked.groupBy(F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"), "term").agg(
        F.collect_list(F.struct("item", "times")).alias("items"))

    wanted = asked.select("term").distinct().unionByName(items.sparkSession.createDataFrame([(b"",)], "term binary"))
    lists = cut_lineage(join_small(index, wanted, "term", "left_semi"))
    whole = lists.where(F.length("term") == 0).agg(F.sum("documents"), F.sum("uses")).first()
    ranking = Ranking(whole[0] or 0, whole[1] or 1)
    holders = lists.groupBy("term").agg(F.sum("documents").alias("holders"))

    searched = join_small(lists.where(F.length("term") > 0), cut_lineage(named.join(holders, "term")), "term")
    documents = lists.where(F.length("term") == 0).withColumns({
        "group": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))),
        "items": F.lit(None).cast(named.schema["items"].dataType), "holders": F.lit(None).cast("long")})
    item_type = items.schema[item_col].dataType.simpleString()

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        own = frame["items"].isna()
        ids = np.frombuffer(frame["heads"][own].iloc[0], np.int64)
        lengths = np.frombuffer(frame["postings"][own].iloc[0], np.int64)
        queries: dict[object, list[tuple[int, PostingList]]] = {}
        for row in frame[~own].itertuples():
            terms, weight = PostingList(row.heads, row.postings, lengths, ranking), ranking.weight(row.holders)
            for item in row.items:
                queries.setdefault(item["item"], []).append((item["times"] * weight, terms))
        found = [(item, *best(terms, ids, k)) for item, terms in queries.items()]
        return pd.DataFrame({
            "item": [item for item, docs, _ in found for _ in docs],
            "doc": np.concatenate([docs for _, docs, _ in found] or [np.zeros(0, np.int64)]),
            "score": np.concatenate([scores for _, _, scores in found] or [np.zeros(0, np.int64)])})

    found = searched.unionByName(documents).groupBy("segment", "group").applyInPandas(
        run, f"item {item_type}, doc long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.when(F.col("doc") != NO_ID, F.col("doc")).alias(id_col), "score")


def benchmark_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    index = build_index(spark.read.parquet(f"{base}/documents.parquet"))
    return search(index, spark.read.parquet(f"{base}/benchmark.parquet"))
