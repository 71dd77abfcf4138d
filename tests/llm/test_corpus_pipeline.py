"""The whole corpus pipeline on small tables: usual, unlabelled, of one row and empty."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_removed string, rest string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(21)
    # Made-up texts in two invented languages.
    words = {lang: [f"{a}{b}" for a in "bdfgkl" for b in ends] for lang, ends in {"x": ("ing", "ed"), "y": ("ção", "mos")}.items()}
    texts = [(" ".join(f"{w}{n % 97}" for w in draw.choice(words[k], 80)), k) for n in range(40) for k in "xy"]
    passage = " ".join(draw.choice(words["x"], 60))
    texts += [(texts[0][0], "y"), (f"{texts[4][0]} {passage}", "x"), (f"{passage} {texts[9][0]}é", None)]
    texts += [(None, None), ("", "x"), ("12 !", "x")]
    return [(n, text, lang, "s", len(text or ""), "mine", "mine") for n, (text, lang) in enumerate(texts)]


def run(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return {r.doc_id: r for r in corpus_pipeline.run(spark, str(folder)).collect()}


def test_clean_documents_come_out_as_tokens(spark, rows, tmp_path):
    got = run(spark, tmp_path, rows, [(n, 1, 0) for n in range(60)])
    # The copy, and what has no words, are gone; the repeated passage is cut.
    assert {80, 83, 84, 85}.isdisjoint(got) and len(got) >= 80
    assert all(r.n_tokens > 0 for r in got.values())


def test_nothing_is_lost_for_lack_of_labels(spark, rows, tmp_path):
    unlabelled = [(n, text, None, *rest) for n, text, _, *rest in rows]
    got = run(spark, tmp_path, unlabelled, [])
    assert set(range(80)) <= set(got)


@pytest.mark.parametrize("count", [0, 1])
def test_tables_of_no_and_one_row(spark, rows, tmp_path, count):
    assert list(run(spark, tmp_path, rows[:count], [])) == list(range(count))


def test_stages_keep_the_columns_and_set_the_language(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, DOCS)
    named = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert named.columns == docs.columns
    assert {r.doc_id: r.lang for r in named.collect()}[80] == "x"
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    found = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and found[1].text == rows[1][1] and found[1].rest == "mine"
    assert found[82].text == "é" and found[82].n_chars == 1


@pytest.fixture
def session(spark):
    own = spark.newSession()
    own.conf.unset(corpus_pipeline.BATCH_LIMIT)
    return own


def largest_batch(session) -> int:
    """The most bytes that Python gets at once of 400 made-up texts of 50,000 letters in one partition."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = session.range(0, 400, 1, 1).selectExpr("repeat('ab', 25000) text")
    return max(r["size"] for r in texts.mapInArrow(sizes, "size long").collect())


def test_stages_hand_few_texts_to_python_at_once(session):
    docs = session.createDataFrame([(1, "made up", "en", "s")], "doc_id long, text string, lang string, source string")
    corpus_pipeline.tokenize(session, docs, "")
    assert largest_batch(session) < 1.1 * corpus_pipeline.BATCH_BYTES


def test_a_limit_of_the_session_stays(session):
    session.conf.set(corpus_pipeline.BATCH_LIMIT, "1000000")
    docs = session.createDataFrame([(1, "made up", "s")], "doc_id long, text string, source string")
    corpus_pipeline.tokenize(session, docs, "")
    assert largest_batch(session) < 1_100_000
