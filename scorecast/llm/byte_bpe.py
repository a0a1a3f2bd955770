"""Byte-level BPE encoding and decoding with a public vocabulary of byte strings and ranks.

A piece of text starts as single bytes; again and again the leftmost of the neighbouring parts
whose union has the lowest rank are merged. A segment tree over the byte positions keeps that
pair: its root is the next merge, and a merge changes three leaves, so a piece of n bytes takes
n log n steps however long it is. Nodes have ``FAN_OUT`` children, so a word is a tree of one node.
The words that a batch of texts brings up for the first time are merged side by side: each is a
row of one array, and all rows make their next merge at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from scorecast.llm.columns import hex_sha256
from scorecast.session import ship_library
from scorecast.sources.tables import read_table

#: Cuts a text into pieces that merges never cross; published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
FAN_OUT = 64
#: Pieces that a task remembers with their tokens, and texts it works on at once.
_REMEMBERED, _TEXTS = 400_000, 200


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    n = len(piece)
    get = ranks.get
    none = len(ranks) * n
    # A leaf is rank * n + position, so the least leaf is the leftmost pair of the lowest rank.
    leaves = [none if (rank := get(piece[i : i + 2])) is None else rank * n + i for i in range(n - 1)]
    levels = [leaves]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append([min(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    root = levels[-1]
    end = list(range(1, n + 1))  # where the part that begins here ends
    begin = list(range(-1, n))  # where the part before the one that begins here begins

    while root and (least := min(root)) < none:
        i = least % n
        gone = end[i]
        end[i] = stop = end[gone]
        changed = (i,)
        if stop < n:
            begin[stop] = i
            rank = get(piece[i : end[stop]])
            leaves[i] = none if rank is None else rank * n + i
        else:
            leaves[i] = none
        if gone < n - 1:
            leaves[gone] = none
            changed += (gone,)
        left = begin[i]
        if left >= 0:
            rank = get(piece[left:stop])
            leaves[left] = none if rank is None else rank * n + left
            changed += (left,)
        for below, above in zip(levels, levels[1:]):
            changed = {k // FAN_OUT for k in changed}
            for k in changed:
                above[k] = min(below[k * FAN_OUT : (k + 1) * FAN_OUT])
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class MergeTable:
    """Ranks of all unions of two tokens, for arrays of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        unions = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.none = max(ranks.values()) + 1
        self.pairs, self.union = np.array([*unions, (1 << 62, self.none)], dtype=np.int64).T.copy()
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each union, or ``none``."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.union[at], self.none)

    def merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids, as 32-bit numbers, of pieces of similar length, of two bytes at least."""
        length = np.array(list(map(len, pieces)))
        n, width = len(pieces), int(length.max())
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(n, width)
        part = np.arange(width) < length[:, None]  # whether a part begins here
        ids = self.bytes[raw]
        none = self.none * width
        leaves = np.full((n, width), none)
        leaves[:, :-1] = np.where(part[:, 1:], self.rank(ids[:, :-1], ids[:, 1:]) * width + np.arange(width - 1), none)
        end = np.tile(np.arange(1, width + 1), (n, 1))
        begin = np.tile(np.arange(-1, width), (n, 1))
        while True:
            least = leaves.min(axis=1)
            row = np.flatnonzero(least < none)
            if not len(row):
                break
            rank, i = np.divmod(least[row], width)
            gone = end[row, i]
            stop = end[row, gone]
            ids[row, i], end[row, i], begin[row, stop] = rank, stop, i
            part[row, gone] = False
            leaves[row, gone] = leaves[row, i] = none
            more = stop < length[row]
            r, k = row[more], i[more]
            leaves[r, k] = np.minimum(none, self.rank(ids[r, k], ids[r, stop[more]]) * width + k)
            left = begin[row, i]
            more = left >= 0
            r, k = row[more], left[more]
            leaves[r, k] = np.minimum(none, self.rank(ids[r, k], ids[r, i[more]]) * width + k)
        flat, ends = ids[part].astype(np.int32).tobytes(), (4 * np.cumsum(part.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


class ByteBpe:
    """Encoder and decoder for one vocabulary, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._pieces = regex.compile(pattern).findall
        self._table: pa.Array | None = None
        self._known: dict[str, bytes] = {}  # ids as 32-bit numbers; bytes are small and cost the garbage collector nothing
        self._merges: MergeTable | None = None

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.pattern)

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Read a rank file: a base64 byte string and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _learn(self, pieces: Iterable[str]) -> None:
        """Remember the tokens of new pieces."""
        self._merges = self._merges or MergeTable(self.ranks)
        words = []
        for piece in pieces:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                self._known[piece] = np.int32(whole).tobytes()
            elif len(raw) > FAN_OUT:
                self._known[piece] = np.array(merge_bytes(raw, self.ranks), dtype=np.int32).tobytes()
            else:
                words.append((len(raw), raw, piece))
        words.sort()
        for at in range(0, len(words), 2000):
            rows = words[at : at + 2000]
            self._known.update(zip([r[2] for r in rows], self._merges.merge_rows([r[1] for r in rows])))

    def encode_all(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Token ids of each text as 32-bit numbers; a null text has none."""
        for at in range(0, len(texts), _TEXTS):
            pieces = [self._pieces(t or "") for t in texts[at : at + _TEXTS]]
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            new = set(chain.from_iterable(pieces)).difference(self._known)
            self._learn(new)
            for own in pieces:
                yield b"".join(map(self._known.__getitem__, own))
            for piece in new:
                if len(piece) > FAN_OUT:
                    del self._known[piece]

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(next(self.encode_all([text])), dtype=np.int32).tolist()

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each row of token ids; null ids give none.

        The tokens' bytes are laid end to end, and the rows are cut from that.
        """
        if self._table is None:
            by_id = {i: b for b, i in self.ranks.items()}
            self._table = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())
        tokens = self._table.take(ids.flatten())
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)])
        _, offsets, data = tokens.buffers()
        at = np.frombuffer(offsets, dtype=np.int64, count=len(tokens) + 1) if len(tokens) else np.zeros(1, dtype=np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at[ends]), data or pa.py_buffer(b"")]).cast(pa.binary())


def load_tokenizer(folder: str | None = None) -> ByteBpe:
    """The 50k vocabulary in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return ByteBpe.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode_texts(docs: DataFrame, tokenizer: ByteBpe, decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` of each whole text, replacing such a column. A null text has no tokens.

    With ``decode``, ``decoded`` holds the bytes that the ids stand for; one Python worker does both.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = docs.drop("token_ids", *["decoded"] * decode)
    new = [StructField("token_ids", ArrayType(IntegerType())), *[StructField("decoded", BinaryType())] * decode]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                rows = batch.slice(at, _TEXTS)
                found = list(shared.value.encode_all(rows.column("text").to_pylist()))
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
                rows = rows.append_column("token_ids", ids)
                yield rows.append_column("decoded", shared.value.decode_all(ids)) if decode else rows

    return kept.mapInArrow(encode, StructType([*kept.schema.fields, *new]))


def decode_tokens(tokens: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``token_ids`` stand for. Null ids give no bytes."""
    ship_library(tokens.sparkSession)
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer)
    tokens = tokens.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", shared.value.decode_all(batch.column("token_ids")))

    return tokens.mapInArrow(decode, StructType([*tokens.schema.fields, StructField("decoded", BinaryType())]))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document with digests of its ids and of the text they decode to."""
    tokenizer = load_tokenizer(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return encode_texts(docs, tokenizer, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        hex_sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
