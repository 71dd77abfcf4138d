"""Scores of whole texts: how likely an attention model and a word-count model find them.

The words of all training texts are counted in Spark. Which subwords the attention
model knows, and how common it takes them to be before it has learned, comes from the
counts. It then learns from all training texts, in rounds: tasks start from the same
weights, each learns from its own lot of texts, and the mean of their weights starts
the next round. To score, documents are dealt into chunks; the distinct words of a
chunk fetch their counts and come back to it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.attention import CLASSES, Learner, Model, parts_of
from manchete.llm.batches import text_slices
from manchete.llm.byte_pairs import SPLIT_PATTERN, gather, read_ranks
from manchete.session import cut_lineage

STEPS = 1_200
"""Steps that the attention model learns at least; few texts are gone through again for that."""

LOT_BYTES, GROWTH = 8_000_000, 8
"""Text that one task learns from in a round, and how much more each round has than all before."""

WEIGHT_PARTS = 32
"""Parts of the weights that are averaged apart."""

CHUNK_BYTES, SLICE_BYTES = 16_000_000, 1_000_000
COUNTED_WORDS = 200_000
"""Distinct words that a task counts before it passes them on."""


def words_of(texts: pa.Array) -> list[list[bytes]]:
    """The words of each text: what ASCII white space separates, A to Z in lower case."""
    return [text.lower().split() for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each ``word`` (in UTF-8) occurs in all texts: ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for part in text_slices(batches, text, SLICE_BYTES):
            counts.update(chain.from_iterable(words_of(part.column(text))))
            if len(counts) > COUNTED_WORDS:
                yield _table(counts)
                counts.clear()
        yield _table(counts)

    return docs.select(text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _table(counts: Counter) -> pa.RecordBatch:
    words, numbers = pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())
    return pa.RecordBatch.from_arrays([words, numbers], ["word", "n"])


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes):
    import base64

    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@dataclass(frozen=True)
class Speller:
    """Spells words in the subwords that a model knows, others in bytes.

    ``known`` has the ranks of these subwords, commonest first; -1 stands for the end of a text.
    """

    rank_file: bytes
    known: np.ndarray

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The model's ids of all words in a row, and how many each has."""
        encoding = _encoding(self.rank_file)
        found = [encoding.encode_ordinary(" " + word.decode(errors="replace")) for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ranks = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
        place = np.full(encoding.n_vocab, -1)
        place[self.known[self.known >= 0]] = np.flatnonzero(self.known >= 0)
        others = np.unique(ranks[place[ranks] < 0])
        # A known subword spells itself, any other one its bytes.
        spelled = [encoding.decode_single_token_bytes(int(rank)) for rank in others]
        single = [encoding.encode_single_token(bytes([byte])) for byte in range(256)]
        flat = np.concatenate([place, place[single][np.frombuffer(b"".join(spelled), np.uint8)]])
        count, first = np.ones(len(place), np.int64), np.arange(len(place))
        count[others] = np.fromiter(map(len, spelled), np.int64, len(others))
        first[others] = len(place) + np.cumsum(count[others]) - count[others]
        parts = count[ranks]
        ends = np.cumsum(np.append(0, parts))[np.append(0, np.cumsum(sizes))]
        return gather(flat, first[ranks], parts)[0], np.diff(ends)

    def spell_texts(
        self, texts: list[list[bytes]], index: dict[bytes, int], spelled: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The model's ids of all texts in a row, each with its end, and how many each has.

        ``index`` and ``spelled`` keep the words met so far, as :meth:`begin` starts them.
        """
        new = [word for word in dict.fromkeys(chain.from_iterable(texts)) if word not in index]
        index.update(zip(new, range(len(index) + 1, len(index) + 1 + len(new)), strict=True))
        spelled[:] = [np.concatenate(pair) for pair in zip(spelled, self.spell(new), strict=True)]
        ids, sizes = spelled
        count = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        words = np.fromiter((at for text in texts for at in (*map(index.get, text), 0)), np.int64, int(count.sum()))
        stream, sizes = gather(ids, (np.cumsum(sizes) - sizes)[words], sizes[words])
        return stream, np.add.reduceat(sizes, np.cumsum(count) - count)

    def begin(self) -> tuple[dict[bytes, int], list[np.ndarray]]:
        """No words met yet; word 0 is the end of a text."""
        return {}, [np.array([self.end]), np.array([1])]

    @property
    def end(self) -> int:
        return int(np.flatnonzero(self.known < 0)[0])


def _known_subwords(counts: DataFrame, texts: int, rank_file: bytes) -> tuple[Speller, np.ndarray]:
    """The commonest subwords of the counted words, with all bytes, and the share of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, total = _encoding(rank_file), None
        for batch in batches:
            found = [encoding.encode_ordinary(" " + w.decode()) for w in batch.column("word").to_pylist()]
            sizes = list(map(len, found))
            ranks = np.fromiter(chain.from_iterable(found), np.int64, sum(sizes))
            often = np.bincount(ranks, np.repeat(batch.column("n").to_numpy(), sizes), encoding.n_vocab)
            total = often if total is None else total + often
        if total is not None:
            ranks = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(ranks), pa.array(total[ranks].astype(np.int64))], ["rank", "n"])

    found = counts.mapInArrow(run, "rank long, n long").groupBy("rank").agg(F.sum("n").alias("n")).collect()
    encoding = _encoding(rank_file)
    single = [encoding.encode_single_token(bytes([byte])) for byte in range(256)]
    often = {-1: texts} | dict.fromkeys(single, 0)
    by_count = sorted(found, key=lambda r: (-r.n, r.rank))
    for row in by_count:
        if row.rank in often or len(often) < CLASSES**2:
            often[row.rank] = row.n
    spare = (rank for rank in range(encoding.n_vocab) if rank not in often)
    while len(often) < CLASSES**2:
        often[next(spare)] = 0
    known = sorted(often, key=lambda rank: (-often[rank], rank))
    share = np.array([often[rank] + 1.0 for rank in known])
    return Speller(rank_file, np.array(known)), share / share.sum()


@dataclass(frozen=True)
class TextModel:
    """What scoring needs: the attention model, its speller and totals of the counted words."""

    weights: dict[str, np.ndarray]
    speller: Speller
    texts: int
    tokens: int
    distinct: int

    def score(self, texts: list[list[bytes]], index: dict[bytes, int], spelled: list, counts: dict) -> list[np.ndarray]:
        """For each text: its tokens, those known, and its log10 chance by counts and by the model.

        ``index`` and ``spelled`` keep the words met so far; word 0 is the end of a text.
        """
        new = [word for word in dict.fromkeys(chain.from_iterable(texts)) if word not in index]
        index.update(zip(new, range(len(index) + 1, len(index) + 1 + len(new)), strict=True))
        ids, sizes = self.speller.spell(new)
        often = np.fromiter((counts.get(word, 0) for word in new), np.int64, len(new))
        spelled[:] = [np.concatenate(pair) for pair in zip(spelled, (ids, sizes, often), strict=True)]
        ids, sizes, often = spelled

        count = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        ends = np.cumsum(count)
        words = np.zeros(int(count.sum()), np.int64)
        inside = np.ones(len(words), bool)
        inside[ends - 1] = False
        words[inside] = np.fromiter(map(index.__getitem__, chain.from_iterable(texts)), np.int64, int(inside.sum()))
        by_count = np.log10((often + 1) / (self.tokens + self.distinct + 1))
        first = ends - count
        stream, sizes = gather(ids, (np.cumsum(sizes) - sizes)[words], sizes[words])
        in_text = np.add.reduceat(sizes, first)
        chances = Model(self.weights).score(stream, in_text)
        return [
            count,
            np.add.reduceat((often > 0).astype(np.int64)[words], first),
            np.add.reduceat(by_count[words], first),
            np.add.reduceat(chances, np.cumsum(in_text) - in_text) / math.log(10),
        ]

    def begin(self) -> tuple[dict[bytes, int], list]:
        return {}, [np.array([self.speller.end]), np.array([1]), np.array([self.texts])]


def _learn_round(texts: DataFrame, model: Model, speller: Speller, steps: float) -> Model:
    """The mean of what tasks make of ``model``, each from all texts of its partition.

    ``steps`` is the least number of steps for each byte of text.
    """
    names = list(model.weights)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, seen, met = Learner(model), 0, speller.begin()
        for part in text_slices(batches, "text", SLICE_BYTES):
            ids, sizes = speller.spell_texts(words_of(part.column("text")), *met)
            learner.learn(ids, sizes, max(1, math.ceil(steps * part.nbytes)))
            seen += len(ids)
        if seen:
            flat = np.concatenate([learner.mean[name].ravel() for name in names])
            parts = [part.tobytes() for part in np.array_split(flat, WEIGHT_PARTS)]
            columns = [pa.array(range(WEIGHT_PARTS), pa.int32()), pa.array([seen] * WEIGHT_PARTS), pa.array(parts)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "seen", "weights"])

    def mean(table: pa.Table) -> pa.Table:
        seen = table.column("seen").to_numpy()
        each = np.stack([np.frombuffer(part, np.float32) for part in table.column("weights").to_pylist()])
        whole = (seen / seen.sum() @ each).astype(np.float32)
        return pa.table({"part": table.column("part")[:1], "weights": [whole.tobytes()]})

    learned = texts.mapInArrow(learn, "part int, seen long, weights binary")
    found = sorted(learned.groupBy("part").applyInArrow(mean, "part int, weights binary").collect())
    if not found:
        return model
    flat = np.frombuffer(b"".join(row.weights for row in found), np.float32)
    return Model(parts_of(flat, model.weights))


def fit(
    training: DataFrame, counts: DataFrame, key: str = "doc_id", text: str = "text",
    steps: int = STEPS, rank_file: bytes | None = None, lot_bytes: int = LOT_BYTES,
) -> TextModel:
    """Learn from all ``training`` texts, whose :func:`word_counts` are ``counts``."""
    texts, size = training.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    speller, share = _known_subwords(counts, texts, rank_file or read_ranks())
    model = Model.untrained(share)
    # Each text is in one round. The first is one task's, so that all later ones start alike.
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    done, reach = 0.0, lot_bytes / max(size, 1)
    while texts and done < 1:
        upto = 1.0 if reach > 0.7 else reach
        lots = max(1, round(size * (upto - done) / lot_bytes))
        part = training.where((place >= done) & (place < upto)).select(F.col(text).alias("text"))
        model = _learn_round(part.repartition(lots), model, speller, steps / max(size, 1))
        done, reach = upto, upto * (1 + GROWTH)
    return TextModel(model.weights, speller, texts, tokens + texts, distinct + (texts > 0))


def score_texts(
    docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text",
    steps: int = STEPS, rank_file: bytes | None = None, chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """``key`` and scores of every text of ``docs``, learned from those of ``training``.

    A text's tokens are its words, A to Z in lower case, and one end; ``n_known`` of
    ``n_tokens`` occur in training texts, which have ``train_tokens`` in all.
    ``base_score`` is the log10 chance of the tokens by their smoothed share of these,
    ``score`` that by the attention model. A null text is like an empty one: an end.
    Without training texts, nothing is known and all subwords are about as likely.
    """
    counts = cut_lineage(word_counts(training, text))
    model = fit(training, counts, key, text, steps, rank_file)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("id"), F.lit(1 + size // chunk_bytes))
    dealt = rows.withColumn("chunk", chunk).repartition("chunk")

    def distinct(table: pa.Table) -> pa.Table:
        found: set[bytes] = set()
        for part in text_slices(table.to_batches(), "text", SLICE_BYTES):
            found.update(chain.from_iterable(words_of(part.column("text"))))
        chunks = np.full(len(found), table.column("chunk")[0].as_py())
        return pa.table({"chunk": chunks, "word": pa.array(found, pa.binary())})

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        often = dict(zip(known.column("word").to_pylist(), known.column("n").to_pylist(), strict=True))
        (index, spelled), made = model.begin(), []
        for part in text_slices(table.to_batches(), "text", SLICE_BYTES):
            scores = model.score(words_of(part.column("text")), index, spelled, often)
            made.append(pa.table([part.column("id"), *map(pa.array, scores)], names))
        return pa.concat_tables(made) if made else pa.table({n: [] for n in names})

    names = ["id", "n_tokens", "n_known", "base_score", "score"]
    kind = rows.schema["id"].dataType.simpleString()
    known = dealt.groupBy("chunk").applyInArrow(distinct, "chunk long, word binary").join(counts, "word")
    scored = dealt.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    total = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select(F.col("id").alias(key), "n_tokens", "n_known", total, "base_score", "score")
