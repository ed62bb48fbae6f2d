"""Pack tokenised documents into fixed windows by minimum bin slack.

Each window starts from the longest piece at hand. A bitset of reachable sums then
tells which multiset of the remaining lengths comes closest to the window's
capacity, and walking the bitsets backwards gives the counts to take.
"""

from __future__ import annotations

import os
import string
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.batches import record_batch, slices
from keelson.llm.byte_bpe import Recent

KEPT_WORDS = 500_000  # encoded words kept per worker process, in two generations; a bound on memory only
TEXT_BYTES = 8 << 20  # text that a worker cuts into words at a time
JOINED_WORDS = 200  # new words encoded in one call


def byte_table(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


SPACE, PUNCTUATION = byte_table("\t\n\v\f\r "), byte_table(string.punctuation)
ALPHANUMERIC = byte_table(string.ascii_letters + string.digits)
FOLDED = np.array([32 if SPACE[byte] else ord(chr(byte).lower()) if byte < 128 else byte for byte in range(256)], np.uint8)


def cut_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Cut UTF-8 texts into words; returns all words and the number of each text's first one, with the total behind.

    A word begins with the white space before it, and ASCII letters become lower case unless a mark
    may follow that normalisation would join to them. Punctuation that ends a word stands alone if
    a plain or Latin-1 letter or a digit is before it: such parts are always encoded apart.
    """
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    data = FOLDED[raw]
    marked = np.flatnonzero(raw[1:] >= 0xCC)  # U+0300 and above
    data[marked] = raw[marked]
    begins = SPACE[raw]
    edges = np.flatnonzero(np.diff(PUNCTUATION[raw])) + 1  # the text begins and ends with a space, so they pair up
    first, behind = edges[::2], edges[1::2]
    last = raw[first - 1]
    letter = ALPHANUMERIC[last] | (raw[first - 2] == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
    begins[first[letter & begins[behind]]] = True
    cuts = np.flatnonzero(begins)  # the last one is the space at the end
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return words, np.searchsorted(cuts, starts)


class WordTokenizer:
    """Packed ids of texts under a tokenizer that ignores case, drops white space and never joins words across it."""

    def __init__(self, serialized: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(serialized)
        self.tokenizer.encode_special_tokens = True
        self.words = Recent(KEPT_WORDS)
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new(self, words: list[str]) -> dict[str, bytes]:
        """Packed ids of new words. Those of letters only are encoded many at a time and cut where a word ends."""
        found, plain = {}, [word for word in words if word[1:].isalpha()]
        for at in range(0, len(plain), JOINED_WORDS):
            group = plain[at:at + JOINED_WORDS]
            ids = np.array(self._ids(["".join(group)])[0], np.uint32)
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(group):  # otherwise normalisation has split a word
                packed = ids.tobytes()
                found.update((word, packed[start:end]) for word, start, end in zip(group, [0, *ends], ends))
        rest = [word for word in words if word not in found]
        found.update((word, array("I", ids).tobytes()) for word, ids in zip(rest, self._ids(rest)))
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each UTF-8 text; a word that occurs often among them is looked up once."""
        words, firsts = cut_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known, find = self.words.new.get, self.words.find
        packed = [known(word) or find(word) for word in distinct]
        found = self._new([word for word, ids in zip(distinct, packed) if ids is None])
        for word, ids in found.items():
            self.words.keep(word, ids)
        packed = [found[word] if ids is None else ids for word, ids in zip(distinct, packed)]
        _, ends, data = pa.array(packed, pa.large_binary()).take(coded.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[firsts]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), data]).to_pylist()


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, at most ``counts`` of each, whose sum is closest to ``room`` from below.

    Bit ``s`` of a bitset is set when the lengths so far can sum to ``s``. Repeated
    lengths are added in doubling bundles; work stops as soon as ``room`` is reached.
    """
    limit, sums, steps = (2 << room) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, bundle = min(counts[length], room // length), 1
        while left > 0 and not sums >> room & 1:
            bundle = min(bundle, left)
            steps.append((length, bundle, sums))
            sums |= sums << length * bundle & limit
            left -= bundle
            bundle *= 2
        if sums >> room & 1:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, bundle, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + bundle
            total -= length * bundle
    return taken


class Packer:
    """Collects packed documents and yields windows of (document, start, ids, document's tokens) pieces."""

    def __init__(self, capacity: int, pool_tokens: int):
        self.capacity, self.pool_tokens = capacity, pool_tokens
        self.pool: dict[int, list] = {}  # length in tokens: pieces
        self.held = 0

    def add(self, doc, packed: bytes):
        size, start, width = len(packed) // 4, 0, 4 * self.capacity
        while size - start >= self.capacity:
            yield [(doc, start, packed[4 * start:4 * start + width], size)]
            start += self.capacity
        if start < size:
            self.pool.setdefault(size - start, []).append((doc, start, packed[4 * start:], size))
            self.held += size - start
        while self.held > self.pool_tokens:
            yield self._window()

    def _take(self, length: int):
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.held -= length
        return piece

    def _window(self) -> list:
        longest = max(self.pool)
        window = [self._take(longest)]
        for length, n in fill({k: len(v) for k, v in self.pool.items()}, self.capacity - longest).items():
            window += (self._take(length) for _ in range(n))
        slack = self.capacity - sum(len(piece[2]) // 4 for piece in window)
        if slack and self.pool:  # no multiset fits exactly: cut a piece that is longer than the gap
            longer = min((k for k in self.pool if k > slack), default=None)
            if longer is not None:
                doc, start, packed, size = self._take(longer)
                window.append((doc, start, packed[:4 * slack], size))
                self.pool.setdefault(longer - slack, []).append((doc, start + slack, packed[4 * slack:], size))
                self.held += longer - slack
        return window

    def finish(self):
        """Windows of all that is left; the last tokens go to windows of power-of-two lengths, which need no padding."""
        while self.held >= self.capacity:
            yield self._window()
        rest = [self._take(length) for length in sorted(self.pool, reverse=True) for _ in range(len(self.pool[length]))]
        total = sum(len(piece[2]) // 4 for piece in rest)
        for bit in range(total.bit_length() - 1, -1, -1):
            window, room = [], total & 1 << bit
            while room:
                doc, start, packed, size = rest.pop()
                window.append((doc, start, packed[:4 * room], size))
                taken = len(window[-1][2]) // 4
                if len(packed) > 4 * taken:
                    rest.append((doc, start + taken, packed[4 * taken:], size))
                room -= taken
            if window:
                yield window


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id",
         text_col: str = "text", pool_tokens: int = 1 << 21) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and pack all tokens into windows of ``capacity``.

    Returns one row per piece: the id, ``start`` (the document's ids before the piece),
    ``ids`` (packed little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the window. Every id of every document is in exactly one piece. A null
    or empty text is a document of one token, ``end_id``; rows that repeat an id are packed
    each. Each task packs its own partition and holds at most ``pool_tokens`` tokens of
    waiting pieces, so no group meets in one task; only a partition's last tokens go to
    windows shorter than ``capacity``, whose lengths are powers of two. A sequence id joins
    the partition's number and the window's, so ids are unique and the same when a task is
    repeated over the same rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tables = docs.sparkSession.sparkContext.broadcast({"serialized": file.read()})
    end = array("I", [end_id]).tobytes()
    out = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches):
        if "tokenizer" not in tables.value:  # a worker process keeps it for its later tasks
            tables.value["tokenizer"] = WordTokenizer(tables.value["serialized"])
        tokenizer = tables.value["tokenizer"]
        packer, sequence, rows = Packer(capacity, pool_tokens), TaskContext.get().partitionId() << 33, []

        def windows():
            for part in slices(batches, "text", TEXT_BYTES):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for doc, packed in zip(part.column("id").to_pylist(), tokenizer.encode(texts)):
                    yield from packer.add(doc, packed + end)
            yield from packer.finish()

        for window in windows():
            offset = 0
            for doc, start, packed, size in window:
                rows.append((doc, start, packed, size, sequence, offset))
                offset += len(packed) // 4
            sequence += 1
            if len(rows) >= 4096:
                yield record_batch(out, zip(*rows))
                rows = []
        if rows:
            yield record_batch(out, zip(*rows))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long") \
        .withColumnRenamed("id", id_col)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_digests(packed: DataFrame) -> DataFrame:
    """Pieces with their length and a CRC-32 in place of the ids."""
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into windows of 4096 tokens, one row per piece."""
    return piece_digests(pack(spark.read.parquet(f"{base}/documents.parquet"),
                              tokenizer_path or default_tokenizer_path()))
