"""Token counts of texts for a word-level BPE vocabulary, without making ids.

Every distinct word is merged once: a heap holds the adjacent pairs by rank and
place, a linked list the symbols. Each merge removes one symbol, so a word has
as many tokens as it had symbols less its merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from manchete.llm.batches import add_text_columns

CACHED_WORDS = 500_000
"""Counted words a worker remembers; beyond that it starts anew."""


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordCounts(dict):
    """Number of tokens of each word; a new word is counted when first asked for."""

    def __init__(self, merges: list[tuple[str, str]], suffix: str):
        super().__init__()
        self.ranks = {pair: rank for rank, pair in reversed(list(enumerate(merges)))}
        self.suffix, self.signs = suffix, byte_signs()

    def __missing__(self, word: str) -> int:
        count = self[word] = self.count(word)
        return count

    def count(self, word: str) -> int:
        symbols: list[str | None] = [self.signs[b] for b in word.encode("utf-8")]
        if not symbols:
            return 0
        symbols[-1] += self.suffix
        size, ranks = len(symbols), self.ranks
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [
            (ranks[pair], at, pair)
            for at, pair in enumerate(zip(symbols, symbols[1:], strict=False))
            if pair in ranks
        ]
        heapify(heap)
        merges = 0
        while heap:
            _, at, pair = heappop(heap)
            right = after[at]
            if symbols[at] != pair[0] or right >= size or symbols[right] != pair[1]:
                continue
            symbols[at], symbols[right] = pair[0] + pair[1], None
            merges += 1
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
                new = (symbols[at], symbols[after[at]])
                if new in ranks:
                    heappush(heap, (ranks[new], at, new))
            if before[at] >= 0:
                new = (symbols[before[at]], symbols[at])
                if new in ranks:
                    heappush(heap, (ranks[new], before[at], new))
        return size - merges


class TokenCounter:
    """Counts tokens as the vocabulary file's own library would.

    Texts are brought to NFC and lower case and cut by the file's word pattern;
    what the pattern leaves out (white space) has no tokens. A special token's
    string inside a text is one token.
    """

    def __init__(self, vocabulary: str):
        read = json.loads(vocabulary)
        merges = [m.split(" ") if isinstance(m, str) else m for m in read["model"]["merges"]]
        self.counts = WordCounts(
            [tuple(m) for m in merges], read["model"]["end_of_word_suffix"] or ""
        )
        pattern = read["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        special = [token["content"] for token in read["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        if not text.isascii():
            # A capital sigma takes the same small form everywhere, also at a word's end.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return sum(map(self.counts.__getitem__, self.words(text.lower())))


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's text; ``word_bpe_49k.json`` in ``TOKENIZER_DIR`` by default."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> TokenCounter:
    """The counter of a vocabulary, built once per Python process."""
    return TokenCounter(vocabulary)


def count_tokens(
    df: DataFrame, text: str = "text", n_tokens: str = "n_tokens", vocabulary: str | None = None
) -> DataFrame:
    """``df`` with the number of tokens of each whole text (null or empty: 0)."""
    vocabulary = vocabulary or read_vocabulary()

    def start():
        known = counter(vocabulary)

        def work(texts: pa.Array) -> list[pa.Array]:
            if len(known.counts) > CACHED_WORDS:
                known.counts.clear()
            counts = map(known.count, texts.fill_null("").to_pylist())
            return [pa.array(np.fromiter(counts, np.int64, len(texts)))]

        return work

    return add_text_columns(df, text, {n_tokens: LongType()}, start)
