"""Byte-level BPE: texts to token ids and back, with numpy over many words at once.

A text is cut by the vocabulary's split pattern. The distinct pieces of a slice
that were not met before are encoded together: pieces of similar length form a
padded matrix of token ids, and in every round each row merges its leftmost pair
of lowest rank, found through a hash table of pairs. Rows without a pair left
leave the matrix.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from manchete.llm.batches import add_text_columns

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
"""How texts are cut into pieces before merging; merges never cross pieces."""

CACHED_PIECES = 300_000
"""Encoded pieces a worker remembers; beyond that it starts anew."""

NONE = np.int32(2**31 - 1)


class PairTable:
    """Hash table from a pair of token ids to the id, and so the rank, of their merger."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(len(left) + 1))) + 2)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, NONE, np.int32)
        keys = (left.astype(np.int64) << 32) | right
        slots, todo = self._slots(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == -1]
            self.keys[slots[free]] = keys[free]
            self.values[slots[free]] = merged[free]
            todo = todo[self.keys[slots[todo]] != keys[todo]]
            slots[todo] = (slots[todo] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merger; ``NONE`` where the pair does not merge."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.values[slots], NONE)
        todo = np.flatnonzero((held != keys) & (held != -1))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & self.mask
            held = self.keys[slots[todo]]
            hit = held == keys[todo]
            found[todo[hit]] = self.values[slots[todo[hit]]]
            todo = todo[~hit & (held != -1)]
        return found


class BytePairCodec:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, size)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of ids of each text."""
        if len(self.known) > CACHED_PIECES:
            self._forget()
        pieces, ends = [], []
        for text in texts:
            pieces += self.split(text)
            ends.append(len(pieces))
        self._learn(pieces)
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        ids, sizes = gather(self.ids, self.starts[at], self.sizes[at])
        totals = np.concatenate([[0], np.cumsum(sizes)])[np.array([0, *ends])]
        return ids, np.diff(totals)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids in a row, and the number of bytes of each text."""
        data, sizes = gather(self.token_bytes, self.token_starts[ids], self.token_sizes[ids])
        totals = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.concatenate([[0], np.cumsum(counts)])
        return data, np.diff(totals[ends])

    def _learn(self, pieces: list[str]) -> None:
        new = list(set(pieces).difference(self.known))
        if not new:
            return
        raw = [piece.encode("utf-8", "surrogatepass") for piece in new]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        encoded: list[np.ndarray] = []
        order: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        width = 8
        while len(order) == 0 or sum(map(len, order)) < len(raw):
            rows = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 8 else -1)))
            for at in range(0, len(rows), max(1, 2_000_000 // width)):
                part = rows[at : at + max(1, 2_000_000 // width)]
                ids, kept = self._merge([raw[i] for i in part], sizes[part])
                encoded.append(ids)
                counts.append(kept)
                order.append(part)
            width *= 2
        count = np.concatenate(counts)
        first = len(self.known)
        starts = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, *encoded])
        self.sizes = np.concatenate([self.sizes, count])
        self.starts = np.concatenate([self.starts, starts])
        names = map(new.__getitem__, np.concatenate(order).tolist())
        self.known.update(zip(names, range(first, first + len(new)), strict=True))

    def _merge(self, raw: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces of similar length; their ids in a row, and each one's count."""
        width = max(1, int(sizes.max()))
        columns = np.arange(width)
        inside = columns < sizes[:, None]
        ids = np.full((len(raw), width), -1, np.int32)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        ranks = np.full((len(raw), width), NONE, np.int32)
        both = inside[:, 1:]
        ranks[:, :-1][both] = self.pairs.find(ids[:, :-1][both], ids[:, 1:][both])
        done = np.full_like(ids, -1)
        rows = np.arange(len(raw))
        while len(rows):
            at = ranks.argmin(axis=1)
            line = np.arange(len(rows))
            rank = ranks[line, at]
            live = rank != NONE
            if not live.all():
                done[rows[~live], : ids.shape[1]] = ids[~live]
                rows, ids, ranks, at, rank = (x[live] for x in (rows, ids, ranks, at, rank))
                line = line[: len(rows)]
                if not len(rows):
                    break
            # The merger takes the left place; everything to its right moves up by one.
            moved = np.arange(ids.shape[1] - 1) > at[:, None]
            ids[line, at] = rank
            ids = np.where(moved, ids[:, 1:], ids[:, :-1])
            ranks = np.where(moved, ranks[:, 1:], ranks[:, :-1])
            last = ids.shape[1] - 1
            for left in (at - 1, at):
                right = left + 1
                held = (left >= 0) & (right <= last)
                held[held] = ids[line[held], right[held]] >= 0
                ranks[line[held], left[held]] = self.pairs.find(
                    ids[line[held], left[held]], ids[line[held], right[held]]
                )
                bare = (left >= 0) & (left <= last) & ~held
                ranks[line[bare], left[bare]] = NONE
        kept = done >= 0
        return done[kept], kept.sum(axis=1)


def gather(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``values[start : start + size]`` one after another, and their sizes."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    at = np.repeat(starts - (ends - sizes), sizes) + np.arange(total)
    return values[at], sizes


def read_ranks(path: str | None = None) -> bytes:
    """A rank file as it is: lines of a base64 token and its rank.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """The codec of a rank file, built once per Python process."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return BytePairCodec({base64.b64decode(a): int(b) for a, b in lines}, pattern)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def encode_texts(
    df: DataFrame,
    text: str = "text",
    ids: str = "ids",
    decoded: str | None = None,
    rank_file: bytes | None = None,
    pattern: str = SPLIT_PATTERN,
    keep_text: bool = True,
) -> DataFrame:
    """``df`` with the token ids of each text, and their decoded bytes if asked for.

    ``decoded`` names a column for the bytes that the ids decode to, made in the
    same pass; ``keep_text`` false leaves the text itself out. A null text counts as empty and gives no ids. An existing column
    with the name of a new one is replaced. One piece without a split (such as a
    long run of one sign) takes time in the square of its length.
    """
    rank_file = rank_file or read_ranks()
    fields = {ids: ArrayType(IntegerType(), False)}
    if decoded:
        fields[decoded] = BinaryType()

    def start():
        known = codec(rank_file, pattern)

        def work(texts: pa.Array) -> list[pa.Array]:
            values, counts = known.encode(texts.fill_null("").to_pylist())
            made = [_lists(values, counts)]
            return made + [_binaries(*known.decode(values, counts))] if decoded else made

        return work

    return add_text_columns(df, text, fields, start, drop=() if keep_text else (text,))


def decode_ids(
    df: DataFrame, ids: str = "ids", decoded: str = "decoded", rank_file: bytes | None = None
) -> DataFrame:
    """``df`` with the bytes that each row's token ids stand for (null: empty)."""
    rank_file = rank_file or read_ranks()
    schema = df.drop(decoded).schema.add(decoded, BinaryType())
    names = schema.names[:-1]

    def run(batches):
        known = codec(rank_file)
        for batch in batches:
            column = batch.column(ids)
            counts = np.asarray(column.value_lengths().fill_null(0), np.int64)
            made = _binaries(*known.decode(np.asarray(column.flatten(), np.int64), counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in names] + [made], names=schema.names
            )

    return df.mapInArrow(run, schema)
