"""Pack tokenized documents into sequences of one length, as training reads them.

Texts become token ids, and a text longer than a sequence is cut into pieces. Pieces are packed by
online best fit in bounded space: each goes to the open bin with the least room that still holds it,
and a new bin is opened only if there is none. A bitset with one bit for each amount of free space
finds that bin. Only ``OPEN_BINS`` bins stay open; beyond them the fullest one closes. Each task packs
a share of the pieces of its own, longest first, so that short pieces fill what long ones leave.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from scorecast.llm.arrow_words import number_words, plain_array, row_blocks, split_words
from scorecast.llm.columns import free_names
from scorecast.session import materialize, ship_library
from scorecast.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Tokens of a sequence.
LENGTH = 2048
#: Bins that a task keeps open, and pieces that it packs.
OPEN_BINS, TASK_PIECES = 16_384, 50_000
#: Words that a Python worker remembers with their tokens, and the longest of them in letters.
_REMEMBERED, _LONGEST = 1_000_000, 64
#: Text bytes tokenized at once.
_BLOCK = 1 << 22
#: Stands between words that are tokenized together, as a word of its own.
_BETWEEN = "\x01"
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True


def _simpler(texts: pa.Array) -> pa.Array:
    """Texts with the same tokens and fewer different words: A-Z in lower case, and a space between a letter and a mark.

    Only the vocabulary's special tokens would not survive that, so texts that may have one stay.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    if ((raw[:-1] == ord("<")) & (raw[1:] == ord("|"))).any():
        return texts
    cuts = np.flatnonzero(_LETTER[raw[:-1]] & _MARK[raw[1:]]) + 1
    bounds = bounds - bounds[0]
    parted = np.insert(_SMALL[raw], cuts, ord(" "))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds + np.searchsorted(cuts, bounds)), pa.py_buffer(parted)])


class WordTokenizer:
    """Token ids by a vocabulary that never joins words across white space.

    Words come again and again, so each is tokenized once and remembered. ``definition`` is the JSON
    text of a tokenizer of the ``tokenizers`` library.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._tokenizer = None
        self._known: dict[str, bytes] = {}  # ids as unsigned 32-bit numbers; bytes cost the garbage collector nothing

    def __reduce__(self):
        return WordTokenizer, (self.definition,)

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        with open(path, encoding="utf-8") as lines:
            return cls(lines.read())

    def _learn(self, words: list[str]) -> None:
        if self._tokenizer is None:
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_str(self.definition)
            self._between = self._tokenizer.encode(_BETWEEN, add_special_tokens=False).ids[0]
        odd = [w for w in words if _BETWEEN in w]
        self._known.update((w, np.array(self._tokenizer.encode(w, add_special_tokens=False).ids, dtype=np.uint32).tobytes()) for w in odd)
        words = [w for w in words if _BETWEEN not in w] if odd else words
        for at in range(0, len(words), 500):
            own = words[at : at + 500]
            ids = np.array(self._tokenizer.encode_batch_fast([f" {_BETWEEN} ".join(own)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends, raw = (np.flatnonzero(ids == self._between) * 4).tolist(), ids.tobytes()
            self._known.update(zip(own, [raw[a:b] for a, b in zip([0, *(k + 4 for k in ends)], [*ends, len(raw)])]))

    def encode(self, texts: pa.Array, end: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and where each text begins (and, last, where all end)."""
        bounds, words = split_words(_simpler(texts))
        numbers, distinct = number_words(words)
        distinct = distinct.to_pylist()
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        new = [w for w in distinct if w not in self._known]
        self._learn(new)
        ids = [self._known[w] for w in distinct]
        for word in new:
            if len(word) > _LONGEST:
                del self._known[word]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        table = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.uint32)))
        tokens = table.take(pa.array(numbers)).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[numbers])])[bounds]
        return np.insert(tokens, ends[1:], end), ends + np.arange(len(ends))


def load_tokenizer(folder: str | None = None) -> WordTokenizer:
    """The 49k word vocabulary in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return WordTokenizer.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def cut_pieces(docs: DataFrame, tokenizer: WordTokenizer, length: int = LENGTH) -> DataFrame:
    """A row for each piece of each text, with the document's other columns.

    A text is its token ids and a closing 0, so a null or empty text is one piece of one token.
    ``piece`` counts from 0, ``start`` is how many of the text's tokens come before, ``length`` how many
    the piece has, and ``tokens`` holds them as little-endian unsigned 32-bit numbers. These replace
    columns of the same names; ``text`` is dropped. All pieces but the last have ``length`` tokens.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = docs.drop("piece", "start", "length", "tokens")
    own = [f for f in kept.schema.fields if f.name != "text"]
    schema = StructType([*own, StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("tokens", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_array(batch.column("text"))
            others = batch.drop_columns(["text"])
            for first, last in row_blocks(texts, _BLOCK):
                tokens, bounds = shared.value.encode(texts.slice(first, last - first))
                pieces = -(-np.diff(bounds) // length)
                row = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = bounds[row] + piece * length
                ends = np.append(begin, len(tokens))
                raw = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends * 4), pa.py_buffer(tokens.astype("<u4"))])
                rows = others.slice(first, last - first).take(pa.array(row))
                new = [pa.array(piece, pa.int32()), pa.array(piece * length), pa.array(np.diff(ends)), raw.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=[f.name for f in schema.fields])

    return kept.mapInArrow(cut, schema)


class Packer:
    """Places pieces one after the other; remembers only the open bins."""

    def __init__(self, room: int, open_bins: int):
        self.room, self.open_bins = room, open_bins
        self.free = 0  # bit k is set if an open bin has room for exactly k
        self.bins: list[list[int]] = [[] for _ in range(room + 1)]
        self.n_open = self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """The bin that a piece goes to, and its place there."""
        if not 1 <= length <= self.room:
            raise ValueError(f"a piece must have 1 to {self.room} tokens, not {length}")
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = self._take(room)
        else:
            room, at = self.room, self.n_bins
            self.n_bins += 1
        left = room - length
        if left:
            if self.n_open == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            self.bins[left].append(at)
            self.free |= 1 << left
            self.n_open += 1
        return at, self.room - room

    def _take(self, room: int) -> int:
        own = self.bins[room]
        at = own.pop()
        if not own:
            self.free ^= 1 << room
        self.n_open -= 1
        return at


def pack_pieces(pieces: DataFrame, room: int = LENGTH, open_bins: int = OPEN_BINS, task_pieces: int = TASK_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, replacing such columns.

    ``length`` says how long each row is; a null, or one beyond 1 to ``room``, is an error. The rows of
    a ``sequence_id`` lie end to end from offset 0 and take up ``room`` at most. Sequence ids are
    unique, but not consecutive. Rows may repeat; each has a place of its own.
    """
    ship_library(pieces.sparkSession)
    stored = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    (turn,) = free_names(stored, "turn")
    tasks = max(1, -(-stored.count() // task_pieces))
    # Dealt in turn, so copies spread evenly; a fixed order within a task makes a repeated task agree with the first.
    shares = stored.repartition(tasks).withColumn(turn, F.xxhash64("length", *[c for c in _hashable(stored)])).sortWithinPartitions(F.col("length").desc(), turn).drop(turn)
    schema = StructType([*stored.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = Packer(room, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([packer.place(n) for n in pc.fill_null(batch.column("length"), 0).to_pylist()], dtype=np.int64).reshape(-1, 2)
            yield batch.append_column("sequence_id", pa.array(placed[:, 0] + base)).append_column("offset", pa.array(placed[:, 1].copy()))

    return shares.mapInArrow(pack, schema)


def _hashable(rows: DataFrame) -> list[str]:
    """Columns that tell rows apart and cost little to hash."""
    return [f"`{f.name}`" for f in rows.schema.fields if f.dataType.typeName() in ("long", "integer", "string")]


def join_pieces(packed: DataFrame) -> DataFrame:
    """The sequences themselves: (sequence_id, length, tokens), the pieces' tokens end to end."""
    tokens = F.expr("listagg(tokens, X'') WITHIN GROUP (ORDER BY offset)").alias("tokens")
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), tokens)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies when all are packed into sequences of 2,048 tokens."""
    pieces = cut_pieces(read_table(spark, data_dir, "documents", ["doc_id", "text"]), load_tokenizer(tokenizer_dir))
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
