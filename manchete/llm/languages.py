"""Language of texts, also code-switched ones, with a linear-chain random field.

Every word scores each language by its affixes, letter n-grams and itself as a
lexicon entry, all hashed into one weight table. Learned transitions tie
neighbouring words together. Forward-backward gives each word its language
posteriors; a text takes the language with the highest mean over all its words,
so that a quote or a header in another language does not decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from manchete.llm.batches import add_text_columns
from manchete.llm.hashes import mixed, prefix_hashes, range_hashes
from manchete.llm.samples import bounded_sample

TRAINING_TEXTS = 1_000
"""Labelled texts, picked by a hash of their key, on which the model is fitted."""

BUCKETS = 1 << 16
SPAN, SPANS = 40, 10_000
CACHED_WORDS = 400_000
SLICE_BYTES = 2_000_000

words_of = regex.compile(r"[\p{L}\p{M}]*\p{L}[\p{L}\p{M}]*").findall


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' features in a row, and where each word's begin.

    A word set in marks gives its n-grams of two to four bytes, those with a mark
    being its affixes, and itself as one feature. Bucket 0 stands for none.
    """
    marked = [f"^{word}$".encode("utf-8", "surrogatepass") for word in words]
    data = np.frombuffer(b"".join(marked) + bytes(4), np.uint8).astype(np.uint64)
    ends = np.cumsum(np.fromiter(map(len, marked), np.int64, len(marked)))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    left = np.repeat(ends, ends - starts) - np.arange(len(data) - 4)
    found = np.zeros((len(left), 4), np.int64)
    gram = data[: len(left)]
    for more in (1, 2, 3):
        gram = gram << np.uint64(8) | data[more : len(left) + more]
        found[:, more - 1] = np.where(left > more, _bucket(gram + np.uint64(more)), 0)
    sums = prefix_hashes(data[:-4])
    found[starts, 3] = _bucket(range_hashes(sums, starts, ends))
    return found.ravel(), starts * 4


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


@dataclass(frozen=True, eq=False)
class Chain:
    """A fitted model: languages, feature weights and transitions."""

    languages: tuple[str, ...]
    weights: np.ndarray
    moves: np.ndarray


def posteriors(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Language posteriors of every word; ``scores`` holds the texts' words in a row."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), side="left")
    likely = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    move = np.exp(moves - moves.max())
    ahead = np.empty_like(likely)
    state = np.ones((len(lengths), len(moves)), likely.dtype)
    for step, count in enumerate(active):
        at = starts[:count] + step
        state = (state[:count] @ move if step else state[:count]) * likely[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    back = np.ones((len(lengths), len(moves)), likely.dtype)
    for step in range(len(active) - 1, 0, -1):
        at = starts[: active[step]] + step
        now = back[: len(at)] * likely[at]
        now = now @ move.T
        now /= now.sum(axis=1, keepdims=True)
        back[: len(at)] = now
        ahead[at - 1] *= now
    return ahead / ahead.sum(axis=1, keepdims=True)


def text_shares(word: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each text's mean posteriors over all its words (0 for a text without words)."""
    starts = np.cumsum(lengths) - lengths
    held = lengths > 0
    total = np.zeros((len(lengths), word.shape[1]))
    if held.any():
        total[held] = np.add.reduceat(word, starts[held], dtype=np.float64) / lengths[held, None]
    return total


def fit(texts: list[str], labels: list[str], rounds: int = 25, seed: int = 3) -> Chain:
    """Fit a chain to texts whose words mostly speak the labelled language.

    Spans of two texts are spliced, so that the transitions see switches.
    """
    languages = tuple(sorted(set(labels)))
    truth = np.array([languages.index(label) for label in labels])
    known: dict[str, int] = {}
    found = [[known.setdefault(w, len(known)) for w in words_of(t.lower())] for t in texts]
    lengths = np.array([len(f) for f in found])
    words = np.fromiter((w for f in found for w in f), np.int64, int(lengths.sum()))
    owner = np.repeat(truth, lengths)
    buckets, first = features(list(known))
    sizes = np.diff(np.append(first, len(buckets)))

    draw = np.random.default_rng(seed)
    count, kinds = len(languages), np.arange(len(languages))
    weights, moves = np.zeros((BUCKETS, count), np.float32), np.eye(count)
    if len(words) > SPAN and count > 1:
        begin = draw.integers(0, len(words) - SPAN, (2, min(SPANS, len(words))))
        cut = draw.integers(0, 2 * SPAN, begin.shape[1])[:, None]
        at = np.where(np.arange(SPAN) < cut, begin[0][:, None], begin[1][:, None]) + np.arange(SPAN)
        spans, said = words[at], owner[at]
        ends = np.full(len(spans), SPAN)
        steps = [np.zeros_like(weights), np.zeros_like(moves)]
        for _ in range(rounds):
            scores = np.add.reduceat(weights[buckets], first)
            guess = posteriors(scores[spans.ravel()], ends, moves)
            off = (said.ravel()[:, None] == kinds) - guess
            per_word = np.stack([np.bincount(spans.ravel(), off[:, k], len(known)) for k in kinds], 1)
            slope = np.stack(
                [np.bincount(buckets, np.repeat(per_word[:, k], sizes), BUCKETS) for k in kinds], 1
            )
            slope -= 0.01 * weights
            slope[0] = 0
            # Transitions: observed pairs against those expected under the posteriors.
            guess = guess.reshape(*spans.shape, count)
            seen = np.zeros_like(moves)
            np.add.at(seen, (said[:, :-1].ravel(), said[:, 1:].ravel()), 1.0)
            pair = np.einsum("nti,ntj->ij", guess[:, :-1], guess[:, 1:]) * np.exp(moves)
            for value, change, squares, rate in (
                (weights, slope, steps[0], 0.3),
                (moves, seen / seen.sum() - pair / pair.sum(), steps[1], 0.3),
            ):
                squares += change**2
                value += rate * change / np.sqrt(squares + 1e-8)
    return Chain(languages, weights.astype(np.float32), moves.astype(np.float32))


class Labeller:
    """Applies a chain to texts; remembers the scores of the words it has met."""

    def __init__(self, chain: Chain):
        self.chain, self.known = chain, {}
        self.scores = np.empty((0, len(chain.languages)), np.float32)

    def label(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share; ``und`` and 0 without a letter."""
        if len(self.known) > CACHED_WORDS:
            self.__init__(self.chain)
        found, known = [words_of(text.lower()) for text in texts], self.known
        flat = [word for words in found for word in words]
        new = list(set(flat).difference(known))
        if new:
            buckets, first = features(new)
            scores = np.add.reduceat(self.chain.weights[buckets], first)
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, scores])
        at = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        word = posteriors(self.scores[at], lengths, self.chain.moves)
        share = text_shares(word, lengths)
        names = [
            self.chain.languages[best] if count else "und"
            for best, count in zip(share.argmax(axis=1), lengths, strict=True)
        ]
        return names, np.clip(share.max(axis=1), 0.0, 1.0)


def train(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    texts: int = TRAINING_TEXTS,
) -> Chain | None:
    """Fit a chain on at most ``texts`` rows that have a text and a language (none: None)."""
    rows = labelled.select(
        F.col(key).alias("k"), F.col(text).alias("t"), F.col(language).cast("string").alias("l")
    ).where("t is not null and l is not null")
    found = bounded_sample(rows, "k", texts).collect()
    return fit([row["t"] for row in found], [row["l"] for row in found]) if found else None


def label_languages(
    docs: DataFrame,
    chain: Chain | None,
    text: str = "text",
    language: str = "lang_pred",
    score: str = "score",
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with the predicted language of each whole text and its share (0 to 1).

    A null text or one without letters is ``und`` with score 0, as is every text
    if there was nothing to learn from. Existing columns of those names are
    replaced.
    """

    def start():
        known = Labeller(chain) if chain else None

        def work(texts: pa.Array) -> list[pa.Array]:
            names, shares = (
                known.label(texts.fill_null("").to_pylist())
                if known
                else (["und"] * len(texts), np.zeros(len(texts)))
            )
            return [pa.array(names, pa.string()), pa.array(shares, pa.float64())]

        return work

    fields = {language: StringType(), score: DoubleType()}
    return add_text_columns(docs, text, fields, start, SLICE_BYTES, () if keep_text else (text,))
