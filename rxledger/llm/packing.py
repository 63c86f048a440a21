"""Packing of documents into fixed-length training sequences, similar documents side by side.

Hashed word vectors are projected to a few dimensions, and documents are sorted
along a Hilbert curve through that space.  Their token ids are laid end to end
in this order and cut every ``length`` ids, so only the very last sequence can
be short.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import running_total
from rxledger.llm.words import LOWER, Words, find_words, text_chunks

#: Ids in a sequence, and the id that ends every document.
LENGTH, END_ID = 4096, 2
#: Hash buckets of the word vectors, dimensions they are projected to, and bits per dimension on the curve.
BUCKETS, DIMENSIONS, BITS = 1024, 3, 12
#: Distinct words whose ids a Python worker remembers, about; then it starts anew.
REMEMBERED = 2_000_000
#: Texts whose word vectors, or pieces, are in memory together.
CHUNK_TEXTS = 1024

#: Words that go through the tokenizer as one text, and the sign that parts them there.
JOINED, BAR = 256, "|"

#: ASCII signs that can follow a word; an apostrophe may belong to it, as in "it's".
CLOSING = np.zeros(256, bool)
CLOSING[[ord(sign) for sign in string.punctuation if sign != "'"]] = True


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of integer points (n, dimensions) with ``bits`` bits per dimension."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    step = top
    while step > 1:  # undo the rotations and reflections of each level
        low = step - 1
        for i in range(len(x)):
            flip = (x[i] & step) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, step = np.zeros_like(x[0]), top
    while step > 1:
        turn = np.where((x[-1] & step) > 0, turn ^ (step - 1), turn)
        step >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> bit & 1)
    return keys


def _as_written(words: Words, lowered: np.ndarray, added: list[bytes]) -> np.ndarray:
    """Which words hold one of the ``added`` tokens in any case; ``lowered`` gets these words back in their own case."""
    text, at = lowered.tobytes(), []
    for token in added:
        place = text.find(token)
        while place >= 0:
            at.append(place)
            place = text.find(token, place + 1)
    found = np.zeros(len(words.start), bool)
    found[np.searchsorted(words.start, np.array(at, np.int64), "right") - 1] = True
    for start, end in zip(words.start[found], words.end[found]):
        lowered[start:end] = words.data[start:end]
    return found


def _units(texts: pa.Array, added: list[bytes]) -> Words:
    """Words with A-Z lower-cased, and signs after a word's last letter as a word of their own.

    Both leave the token ids as they are and make for fewer distinct words.
    Only words with one of the ``added`` tokens (in lower case) stay whole and
    in their own case: the tokenizer looks for these first, as they are written.
    """
    words = find_words(texts)
    data, start, end = LOWER[words.data], words.start, words.end
    whole = _as_written(words, data, added)
    inner = np.maximum.accumulate(np.where(CLOSING[data], -1, np.arange(len(data))))
    core = inner[end - 1] + 1 if len(end) else end
    parts = (core > start) & (core < end) & ~whole
    parts[parts] = (data[core[parts] - 1] >= 97) & (data[core[parts] - 1] <= 122)
    ends = np.cumsum(1 + parts)
    own = ends - 1 - parts
    starts, stops = np.zeros((2, ends[-1] if len(ends) else 0), np.int64)
    starts[own], stops[own] = start, np.where(parts, core, end)
    starts[own[parts] + 1], stops[own[parts] + 1] = core[parts], end[parts]
    return Words(data, words.offsets, starts, stops, np.concatenate(([0], ends))[words.first])


class WordIds:
    """Token ids of texts, found once per distinct word.

    The tokenizer must lower-case, drop white space, part letters from signs
    and have an id for a bar, as word-level BPE does: then a text's ids are
    its words' ids in turn.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.added = [token.content.encode().lower() for token in tokenizer.get_added_tokens_decoder().values()]
        (self.bar,) = tokenizer.encode(BAR, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in turn, and how many each has."""
        lists = [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(lists), np.uint32), np.array([len(ids) for ids in lists], np.int64)

    def _learn(self, words: Words, codes: np.ndarray, unknown: np.ndarray) -> None:
        """Remember words that are ``unknown``, given in the order of their codes."""
        data = words.data.tobytes()
        texts = [data[words.start[i] : words.end[i]].decode() for i in unknown]
        # A call for many words costs less than one for each.  Only a word with a bar in it could be mistaken for the bars between.
        barred = np.array([BAR in text for text in texts], bool)
        plain = [text for text in texts if BAR not in text]
        joined = [f" {BAR} ".join([*plain[i : i + JOINED], ""]) for i in range(0, len(plain), JOINED)]
        ids, _ = self._tokenize(joined)
        bars = np.flatnonzero(ids == self.bar)
        alone, alone_size = self._tokenize([text for text in texts if BAR in text])
        size = np.empty(len(texts), np.int64)
        size[~barred], size[barred] = np.diff(bars, prepend=-1) - 1, alone_size
        first = np.empty(len(texts), np.int64)
        first[~barred] = len(self.ids) + np.concatenate(([0], bars[:-1] + 1))[: len(plain)]
        first[barred] = len(self.ids) + len(ids) + np.cumsum(alone_size) - alone_size
        at = np.searchsorted(self.known, codes[unknown])
        self.known = np.insert(self.known, at, codes[unknown])
        self.first = np.insert(self.first, at, first)
        self.size = np.insert(self.size, at, size)
        self.ids = np.concatenate((self.ids, ids, alone))

    def encode(self, words: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words' texts in turn, and how many each text has; ``codes`` are the words' hashes."""
        distinct, example, nth = np.unique(codes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        missing = np.append(self.known, np.uint64(0))[at] != distinct
        missing |= at == len(self.known)
        if missing.any():
            self._learn(words, codes, example[missing])
        at = np.searchsorted(self.known, distinct)[nth]
        size = self.size[at]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.first[at] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(np.concatenate(([0], ends))[words.first])


@cache
def _word_ids(path: str) -> WordIds:
    """One per Python worker, so that its tasks share what they have learned."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only hold memory
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_file(path))


def curve_places(words: Words, codes: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Where each text lies on the curve, by its hashed words projected to ``directions``."""
    cells = words.text_of_word() * BUCKETS + (codes % np.uint64(BUCKETS)).astype(np.int64)
    vectors = np.sqrt(np.bincount(cells, minlength=(len(words.first) - 1) * BUCKETS).reshape(-1, BUCKETS))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # Most places along a random direction lie within 2 of 0; they become whole numbers.
    places = np.clip((vectors @ directions + 2) / 4, 0, 1) * ((1 << BITS) - 1)
    return hilbert_keys(places.astype(np.int64), BITS)


def _tokenize(tokenizer: str, end_id: int):
    """Batches of (doc_id, text) to each text's place on the curve and its token ids."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _word_ids(tokenizer)
        directions = np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))
        narrow = max(end_id, memory.tokenizer.get_vocab_size()) < 1 << 16  # ids take two bytes while they are kept
        for batch in batches:
            for row, texts in text_chunks(batch.column(1), rows=CHUNK_TEXTS):
                words = _units(texts, memory.added)
                codes = words.hashes()
                ids, sizes = memory.encode(words, codes)
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u2" if narrow else "<u4")
                ends = np.concatenate(([0], np.cumsum(sizes + 1))) * ids.itemsize
                blobs = pa.Array.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]
                )
                places = curve_places(words, codes, directions)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(places), pa.array(sizes + 1), blobs.cast(pa.binary())],
                    names=["doc_id", "key", "doc_tokens", "ids"],
                )

    return tokenize


def _pieces(length: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, CHUNK_TEXTS) for batch in batches for at in range(0, batch.num_rows, CHUNK_TEXTS)):
            out = []
            for doc_id, size, ids, before in zip(*(batch[name].to_pylist() for name in ("doc_id", "doc_tokens", "ids", "before"))):
                ids = np.frombuffer(ids, f"<u{len(ids) // size}").astype("<u4").tobytes()
                start = 0
                while start < size:
                    sequence, offset = divmod(before + start, length)
                    taken = min(size - start, length - offset)
                    piece = ids[4 * start : 4 * (start + taken)]
                    out.append((doc_id, start, taken, zlib.crc32(piece), size, sequence, offset, piece))
                    start += taken
            if out:
                *numbers, blobs = zip(*out)
                columns = [pa.array(column, pa.int64()) for column in numbers] + [pa.array(blobs, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in PIECE.split(", ")])

    return pieces


PIECE = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of ``length`` ids, neighbours on the curve side by side.

    ``docs`` needs doc_id and text; ``tokenizer`` is the file of a word-level
    BPE tokenizer that executors can read.  Returns one row per piece of a
    document: doc_id, start (ids of the document before the piece), length,
    ids_crc32, doc_tokens (ids of the document with its end), sequence_id,
    offset (in the sequence) and ids (little-endian 32-bit).  Every id lies in
    one piece; every sequence but the last is full.  A null or empty text is
    its end id alone.  Repeated rows are packed each.  An empty table gives no
    rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Only ids are kept and sorted: they take less than half the room of their texts.
    encoded = texts.mapInArrow(_tokenize(tokenizer, end_id), "doc_id bigint, key bigint, doc_tokens bigint, ids binary")
    order = [F.col("key"), F.col("doc_id"), F.xxhash64("ids")]
    ordered = running_total(encoded.checkpoint(), order, "doc_tokens", "before")
    return ordered.mapInArrow(_pieces(length), PIECE)


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where every document's token ids lie in packed sequences of 4,096 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{source}/documents.parquet"), tokenizer).drop("ids")
