"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of a byte string is built from its prefixes: every prefix has
exactly one token that its encoding ends with. A token ``t`` ends the encoding
of a prefix if the shorter prefix before it ends with a token that BPE would
leave next to ``t`` unmerged. Storing that last token per prefix makes the work
linear in the text, lets a text grow at its end without starting over, and
confines the work after an edit to the bytes around it.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.batches import record_batch, slices

# Split pattern that belongs to the rank files: each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bounds on the memory of a worker process, not on what is encoded.
KEPT_WORDS = 150_000  # encoded words and pieces, each in two generations
KEPT_NEIGHBOURS = 250_000
TEXT_BYTES = 2 << 20  # texts that are Python objects at a time

NEVER = float("inf")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank (which is also the token's id) from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def halves(ranks: dict[bytes, int]) -> dict[bytes, tuple[bytes, bytes] | None]:
    """For each token the two tokens whose merge makes it; None if merging never makes it."""
    found = {}
    for token in ranks:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        found[token] = tuple(parts) if len(parts) == 2 else None
    return found


class Vocabulary:
    """Which tokens BPE leaves side by side. ``memory`` keeps what was worked out."""

    def __init__(self, ranks: dict[bytes, int], memory: dict | None = None):
        memory = {} if memory is None else memory
        self.ranks = ranks
        if "merged" not in memory:
            memory["halves"] = memory.get("halves") or halves(ranks)
            memory["merged"] = {token: rank for token, rank in ranks.items()
                                if len(token) == 1 or memory["halves"][token]}
            memory["tokens"] = {rank: token for token, rank in ranks.items()}
            memory["automaton"] = ahocorasick.Automaton()
            for token, rank in memory["merged"].items():
                memory["automaton"].add_word(token.decode("latin-1"), rank)
            memory["automaton"].make_automaton()
        self.halves: dict[bytes, tuple] = memory["halves"]
        self.merged: dict[bytes, int] = memory["merged"]  # tokens that merging can make
        self.tokens: dict[int, bytes] = memory["tokens"]
        self.sizes: dict[int, int] = memory.setdefault("sizes", {r: len(t) for t, r in self.merged.items()})
        self.longest = max(self.sizes.values())
        self.automaton = memory["automaton"]  # finds the tokens that end at each byte
        self.neighbours: dict[int, bool] = memory.setdefault("neighbours", {})

    def _edge(self, token: bytes, right: bool) -> list[bytes]:
        """Tokens that stand at one edge of ``token`` while it is merged, single byte first."""
        chain = [token]
        while len(chain[-1]) > 1:
            chain.append(self.halves[chain[-1]][right])
        return chain[::-1]

    def adjacent(self, left: int, right: int) -> bool:
        """Whether BPE of the two tokens' joined bytes gives these two tokens.

        Merges happen in rank order, at equal rank from the left. The tokens at
        the seam grow in that order, and the pair stays apart if at no moment
        a merge across the seam is due before the next merge within a side.
        """
        a, b = self._edge(self.tokens[left], True), self._edge(self.tokens[right], False)
        i = j = 0
        while True:
            next_a = self.ranks[a[i + 1]] if i + 1 < len(a) else NEVER
            next_b = self.ranks[b[j + 1]] if j + 1 < len(b) else NEVER
            across = self.ranks.get(a[i] + b[j], NEVER)
            if across < next_a and across <= next_b:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1


class PrefixEncoding:
    """The encoding of one byte string that can be appended to and edited.

    ``last[i]`` is the id of the token that the encoding of the first ``i`` bytes ends with.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for the prefixes before them stays."""
        words, last, first = self.vocabulary, self.last, len(self.data)
        self.data += more
        last += [None] * len(more)
        known, sizes = words.neighbours, words.sizes
        back = max(0, first - words.longest)
        for at, token in words.automaton.iter(self.data[back:].decode("latin-1")):
            end = back + at + 1
            if last[end] is None:
                start = end - sizes[token]
                if start:
                    pair = last[start] << 32 | token
                    apart = known.get(pair)
                    if apart is None:
                        apart = known[pair] = words.adjacent(last[start], token)
                    if not apart:
                        continue
                last[end] = token

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Replace ``data[start:stop]``, redoing only the prefixes near the edit.

        Once the last tokens behind the edit agree with the stored ones for as long as the
        longest token, the later ones can't differ: they depend on nothing further back.
        """
        tail, old, step = self.data[stop:], self.last[stop + 1:], self.vocabulary.longest
        self.data, self.last = self.data[:start], self.last[:start + 1]
        self.append(new)
        for at in range(0, len(tail), step):
            self.append(tail[at:at + step])
            if self.last[-step:] == old[at:at + step]:
                self.data += tail[at + step:]
                self.last += old[at + step:]
                break

    def ids(self) -> list[int]:
        found, end, last, sizes = [], len(self.data), self.last, self.vocabulary.sizes
        while end:
            token = last[end]
            found.append(token)
            end -= sizes[token]
        return found[::-1]


class Recent:
    """Packed ids by text. Once ``size`` texts are new, those not used since the last time are dropped."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def find(self, text: str) -> bytes | None:
        packed = self.new.get(text)
        if packed is None:
            packed = self.old.get(text)
            if packed is not None:
                self.keep(text, packed)
        return packed

    def keep(self, text: str, packed: bytes) -> None:
        if len(text) <= 64:
            if len(self.new) >= self.size:  # emptied in place, as callers may hold on to ``new``
                self.old = self.new.copy()
                self.new.clear()
            self.new[text] = packed


class TextEncoder:
    """Texts to packed ids (little-endian unsigned 32-bit), one split match at a time."""

    # A single space between two other characters always begins a match, so texts can be
    # cut there and the words between the cuts looked up whole.
    CUT = re.compile(r"(?<=\S) (?=\S)")
    WIDE_GAP = re.compile(r"\s\s")

    def __init__(self, ranks: dict[bytes, int], memory: dict | None = None, pattern: str = SPLIT_PATTERN):
        memory = {} if memory is None else memory
        self.vocabulary = Vocabulary(ranks, memory)
        self.words: Recent = memory.setdefault("words", Recent(KEPT_WORDS))  # each with the space before it
        self.pieces: Recent = memory.setdefault("pieces", Recent(KEPT_WORDS))
        self.split = regex.compile(pattern).findall

    def _piece(self, piece: str) -> bytes:
        packed = self.pieces.find(piece)
        if packed is None:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            packed = array("I", PrefixEncoding(self.vocabulary, data).ids() if whole is None else (whole,)).tobytes()
            self.pieces.keep(piece, packed)
        return packed

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self._piece, self.split(text)))

    def _word(self, word: str) -> bytes:
        packed = self.words.find(word)
        if packed is None:
            packed = self._pieces(" " + word)
            self.words.keep(word, packed)
        return packed

    def encode(self, text: str) -> bytes:
        if len(self.vocabulary.neighbours) > KEPT_NEIGHBOURS:
            self.vocabulary.neighbours.clear()
        words = self.CUT.split(text) if text[:1].isspace() or text[-1:].isspace() or self.WIDE_GAP.search(text) \
            else text.split(" ")
        known, word = self.words.new.get, self._word
        return self._pieces(words[0]) + b"".join([known(w) or word(w) for w in words[1:]])


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text; returns ``id_col``, ``ids`` and ``n_tokens``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(ids, "<u4")``). A null text counts as empty and has no
    ids. One row comes back per input row, repeated rows included; other columns
    are not carried, so their names can't clash. No row meets another, so skew
    and large groups of copies don't matter.
    """
    tables = docs.sparkSession.sparkContext.broadcast({"ranks": ranks, "memory": {"halves": halves(ranks)}})
    out = pa.schema([("id", pa.int64()), ("ids", pa.binary()), ("n_tokens", pa.int64())])

    def run(batches):
        encoder = TextEncoder(tables.value["ranks"], tables.value["memory"])
        for part in slices(batches, "text", TEXT_BYTES):
            packed = [encoder.encode(text) for text in part.column("text").to_pylist()]
            yield record_batch(out, (part.column("id"), packed, [len(ids) // 4 for ids in packed]))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "id long, ids binary, n_tokens long").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Bytes of packed ids as made by ``encode``; returns ``id_col``, ``ids`` and ``decoded``.

    The bytes of a whole text are its UTF-8 form; those of a cut list of ids may
    break off inside a character. Null ids decode to empty bytes. An id outside
    the vocabulary raises KeyError.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    out = pa.schema([("id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])

    def run(batches):
        token = tokens.value.__getitem__
        for part in slices(batches, "ids", TEXT_BYTES):
            packed = part.column("ids").to_pylist()
            yield record_batch(out, (part.column("id"), packed,
                                     [b"".join(map(token, memoryview(ids).cast("I"))) for ids in packed]))

    rows = encoded.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(ids_col), F.lit(b"")).alias("ids"))
    return rows.mapInArrow(run, "id long, ids binary, decoded binary").withColumnRenamed("id", id_col)


def token_digests(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; token count and digests of ids and decoded bytes.

    The digests let two runs, or a run and its source, be compared without moving texts.
    """
    ranks = read_ranks(ranks_path or default_ranks_path())
    documents = spark.read.parquet(f"{base}/documents.parquet")
    return decode(encode(documents, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
