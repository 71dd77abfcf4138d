"""Text scores against plain counting, and the attention model against finite differences."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from manchete.llm import attention, text_scores

COLUMNS = "doc_id long, text string, chunk string, word string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    # Made-up words, with white space and letters of all kinds between them.
    words = [f"{a}{b}{c}" for a in "bdfg" for b in ("a", "É", "i", "o") for c in ("na", "TI", "\xa0x", "ß")]
    texts = ["\t ".join(draw.choice(words, int(size))) for size in draw.integers(1, 300, 60)]
    texts += [None, "", " \n", "\x00 \x1c\x85 İ", "x" * 30_000, texts[0], texts[0]]
    return [(n, text, "mine", "mine") for n, text in enumerate(texts)]


def test_counts_equal_those_of_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = text_scores.score_texts(docs, docs.where("doc_id % 4 > 0"), steps=20, chunk_bytes=5_000).collect()
    lower = str.maketrans({chr(n): chr(n + 32) for n in range(65, 91)})
    said = {n: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)) for n, text, *_ in rows}
    counts = Counter(word for n, found in said.items() if n % 4 for word in found)
    texts = sum(n % 4 > 0 for n in said)
    tokens, smoothed = sum(counts.values()) + texts, sum(counts.values()) + texts + len(counts) + 2
    assert sorted(r.doc_id for r in got) == sorted(said)
    for r in got:
        found = said[r.doc_id]
        expected = sum(math.log10((counts[word] + 1) / smoothed) for word in found) + math.log10((texts + 1) / smoothed)
        assert (r.n_tokens, r.train_tokens) == (len(found) + 1, tokens)
        assert r.n_known == sum(word in counts for word in found) + 1
        assert r.base_score == pytest.approx(expected) and -1e6 < r.score < 0
    scores = {r.doc_id: r.score for r in got}
    assert scores[0] == pytest.approx(scores[65], rel=1e-4) and scores[60] == pytest.approx(scores[61], rel=1e-4)


def test_without_texts_nothing_is_known(spark, rows):
    docs = spark.createDataFrame(rows[:3], COLUMNS)
    got = text_scores.score_texts(docs, docs.limit(0), steps=5).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in got] == [(0, 0, 0.0)] * 3
    assert text_scores.score_texts(docs.limit(0), docs, steps=5).count() == 0


@pytest.mark.parametrize("lot_bytes", [text_scores.LOT_BYTES, 30_000])
def test_the_model_learns_from_every_text_to_its_end(spark, lot_bytes):
    # Made-up texts: a long one that turns to other words late, and many short ones.
    texts = ["red blue " * 2_500 + "green white " * 2_500] + ["one two three four"] * 1_600
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = text_scores.fit(docs, text_scores.word_counts(docs), steps=300, lot_bytes=lot_bytes)
    said = [(b"green white " * 40).split(), (b"green green white white " * 20).split()]
    (_, _, counted, (learned, mixed)) = model.score(said, *model.begin(), {})
    assert counted[0] == pytest.approx(counted[1]) and learned > -20 > mixed


@pytest.fixture
def stream():
    draw = np.random.default_rng(7)
    sizes = np.array([1, 100, 24, 25, 3])
    return draw.integers(0, attention.Model.START, int(sizes.sum())), sizes


def test_slopes_equal_finite_differences(stream):
    ids, sizes = stream
    model = attention.Model.untrained(np.full(attention.Model.START, 1 / attention.Model.START))
    model.weights = {name: value.astype(float) for name, value in model.weights.items()}
    places = attention.windows(sizes)
    given = model.context(ids, sizes)[:, places], np.append(ids, -1)[places[:, attention.GIVEN :]]
    _, slopes = model.gradients(*given)
    for name, value in model.weights.items():
        move = 1e-5 * np.random.default_rng(1).normal(size=value.shape)
        value += move
        above, _ = model.gradients(*given)
        value -= 2 * move
        below, _ = model.gradients(*given)
        value += move
        assert (above - below) / 2 == pytest.approx((slopes[name] * move).sum(), rel=1e-3, abs=1e-10), name


def test_every_id_is_scored_once_from_its_own_text(stream):
    ids, sizes = stream
    shown = attention.windows(sizes)[:, attention.GIVEN :]
    assert sorted(shown[shown >= 0]) == list(range(len(ids)))
    model = attention.Model.untrained(np.arange(1, attention.Model.START + 1) / 1e6)
    model.train(ids, sizes, steps=30)
    together, ends = model.score(ids, sizes), np.cumsum(sizes)
    alone = [model.score(ids[end - size : end], np.array([size])) for end, size in zip(ends, sizes, strict=True)]
    assert np.allclose(together, np.concatenate(alone), atol=1e-4)
    state = np.random.default_rng(2).normal(size=(1, attention.WIDTH)).astype(np.float32)
    every = np.arange(attention.Model.START)
    assert np.exp(model.log_chances(np.repeat(state, len(every), axis=0), every)).sum() == pytest.approx(1, abs=1e-4)


def test_unknown_subwords_are_spelled_in_bytes():
    rank_file = text_scores.read_ranks()
    encoding = text_scores._encoding(rank_file)
    single = [encoding.encode_single_token(bytes([byte])) for byte in range(256)]
    speller = text_scores.Speller(rank_file, np.array([*single, -1, *encoding.encode_ordinary(" the")]))
    ids, sizes = speller.spell([b"the", b"other", "é".encode()])
    assert ids.tolist() == [257, *b" other", *" é".encode()] and sizes.tolist() == [1, 6, 3]
    assert text_scores.words_of(pa.array(["A\x0bB c", None])) == [[b"a", b"b", b"c"], []]


def test_a_word_is_spelled_once_for_all_texts_of_a_task(monkeypatch):
    rank_file = text_scores.read_ranks()
    encoding = text_scores._encoding(rank_file)
    single = [encoding.encode_single_token(bytes([byte])) for byte in range(256)]
    speller, asked = text_scores.Speller(rank_file, np.array([*single, -1])), []
    spell = text_scores.Speller.spell
    monkeypatch.setattr(text_scores.Speller, "spell", lambda self, words: asked.extend(words) or spell(self, words))
    met = speller.begin()
    first, _ = speller.spell_texts([[b"ab", b"c"], []], *met)
    ids, sizes = speller.spell_texts([[b"c", b"d", b"ab"]], *met)
    assert asked == [b"ab", b"c", b"d"]
    assert first.tolist() == [*b" ab c", 256, 256] and ids.tolist() == [*b" c d ab", 256] and sizes.tolist() == [8]


def test_slopes_of_many_windows_are_the_mean_of_their_parts():
    draw = np.random.default_rng(11)
    model = attention.Model.untrained(np.full(attention.Model.START, 1 / attention.Model.START))
    ids, sizes = draw.integers(0, 40, 60 * attention.SCORED), np.array([60 * attention.SCORED])
    places = attention.windows(sizes)
    before, wanted = model.context(ids, sizes), ids[places[:, attention.GIVEN :]]
    _, whole = model.gradients(before[:, places], wanted)
    parts = [model.gradients(before[:, places[n : n + 1]], wanted[n : n + 1])[1] for n in range(60)]
    for name, slopes in whole.items():
        assert slopes == pytest.approx(np.mean([part[name] for part in parts], axis=0), abs=1e-6), name
