"""Corpus operations on small tables with odd rows, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from manchete.llm import (
    byte_pairs,
    main_text,
    mixing,
    near_duplicates,
    nearest_vectors,
    repeated_passages,
    shards,
    successors,
)

COLUMNS = "doc_id long, text string, source string, lang string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, a shared passage, null and empty ones."""
    draw = np.random.default_rng(4)
    words = [f"{a}{b}" for a in "bcdfgh" for b in "aeiou"]
    base = [" ".join(draw.choice(words, 120)) for _ in range(30)]
    near = base[3].split()
    near[60] = "changed"
    texts = [*base, base[0], " ".join(near), None, "", "", base[1] + " " + base[2][40:140], base[0]]
    rows = [(n * 3, t, None if n % 7 == 0 else f"s{n % 3}", "x", "mine") for n, t in enumerate(texts)]
    return spark.createDataFrame(draw.permutation(np.array(rows, object)).tolist(), COLUMNS).repartition(3)


def rows_of(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.collect())


def test_repeated_passages_by_brute_force(docs):
    seen: set[bytes] = set()
    expected = {}
    for key, text in rows_of(docs):
        data = text.encode()
        strings = [data[at : at + 50] for at in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for at, string in enumerate(strings):
            gone[at : at + 50] |= string in seen
        seen.update(strings)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[key] = (bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()), spans)
    got = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == expected
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_duplicate_classes(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    expected = {key: key for key, _ in rows_of(docs)}
    expected |= {90: 0, 108: 0, 93: 9, 99: 96, 102: 96}
    assert got == expected


def test_near_copies_within_a_template_are_found(spark):
    # Made-up texts: pairs at 0.81 that share a template at 0.71 with all others.
    shared, rows = [f"t{n}" for n in range(258)], []
    for n in range(300):
        own = [f"p{n // 2}x{k}" for k in range(15)]
        rows.append((n, " ".join([*shared[:130], *own, *shared[130:], *(f"o{n}x{k}" for k in range(29))])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {n: n - n % 2 for n in range(300)}


def test_duplicate_classes_by_brute_force(spark):
    # Made-up texts: copies edited more and less, in groups that share much of their text.
    draw, texts = np.random.default_rng(12), []
    for group in range(12):
        base = [f"w{n}" for n in draw.integers(0, 10_000, int(draw.integers(30, 200)))]
        for copy in range(25):
            words, edits = list(base), draw.integers(0, len(base), int(draw.integers(0, 1 + len(base) // 25)))
            for at in edits:
                words[at] = f"e{group}x{copy}" if copy % 3 else "same"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    sets = [{tuple(t.split()[at : at + 5]) for at in range(len(t.split()) - 4)} for t in texts]
    classes = list(range(len(texts)))
    for one, some in enumerate(sets):
        for other in range(one):
            if len(some & sets[other]) >= 0.8 * len(some | sets[other]) and classes[one] != classes[other]:
                least, most = sorted((classes[one], classes[other]))
                classes = [least if c == most else c for c in classes]
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == dict(enumerate(classes)) and len(set(classes)) > 40


def test_shards_are_even_and_hold_all_sources_in_share(docs):
    got = shards.assign_shards(docs, 4).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    counts = [sum(r.source == "s1" for r in got if r.shard == s) for s in range(4)]
    assert max(counts) - min(counts) <= 2


def test_next_rows_and_replaced_columns(docs):
    rows = rows_of(docs)
    got = successors.with_next(docs.fillna("", ["text"]), "doc_id", "text", "after", block_rows=5)
    after = dict(zip([k for k, _ in rows], [t for _, t in rows[1:] + rows[:1]], strict=True))
    assert {r.doc_id: r.after for r in got.collect()} == after
    encoded = byte_pairs.encode_texts(docs)
    back = byte_pairs.decode_ids(encoded).collect()
    assert encoded.columns == ["doc_id", "text", "source", "lang", "ids"]
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in back)


def test_nearest_vectors_by_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(400, 8))
    vectors[7] = vectors[8] = vectors[20]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    rows += [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [1.0] * 7)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in nearest_vectors.nearest(frame, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    found = 0
    for query, ids in got.items():
        far = np.linalg.norm(vectors - vectors[query], axis=1)
        far[query] = np.inf
        found += len(set(ids) & set(np.argsort(far, kind="stable")[:10].tolist()))
    assert sorted(got) == list(range(0, 400, 20)) and got[20][:2] == [7, 8]
    assert found >= 0.9 * 10 * len(got)


def test_mixture_meets_its_targets(spark):
    rows = [(n, ("good fine " if n % 4 else "bad awful ") * 20 + str(n)) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id % 4 = 0, 'b', 'g') domain").where("doc_id < 100")
    domains = mixing.fit_domains(docs, labels)
    rates = mixing.mixing_rates(mixing.domain_posteriors(docs, domains), domains, {"b": 0.5, "g": 0.5})
    totals = [0.0, 0.0]
    for r in rates.collect():
        assert 0 <= r.rate <= 1
        totals = [t + r.rate * r.n_tokens * p for t, p in zip(totals, r.posterior, strict=True)]
    assert abs(totals[0] / sum(totals) - 0.5) < 0.01


def test_scarce_domains_do_not_shrink_the_leading_one(spark):
    domains = mixing.Domains(["good", "poor", "toxic"], [], [])
    targets = {"good": 0.9, "poor": 0.08, "toxic": 0.02}
    for sizes in ((950, 48, 2), (700, 100, 200)):
        kinds = [k for k, size in enumerate(sizes) for _ in range(size)]
        rows = [(n, 100, [float(k == kind) for k in range(3)]) for n, kind in enumerate(kinds)]
        members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
        got = mixing.mixing_rates(members, domains, targets, leading="good").collect()
        sums = [sum(r.rate * r.posterior[k] for r in got) for k in range(3)]
        assert sums[0] == sizes[0]
        assert sums[1] <= 0.0811 * sum(sums) and sums[2] <= 0.0211 * sum(sums)
        assert all(s == size or s >= 0.95 * t * sum(sums) for s, size, t in zip(sums, sizes, (0.9, 0.08, 0.02), strict=True))


def test_recurring_frames_of_a_host_are_its_template(spark):
    def page(n):
        menu = f"<div><a>next {n}</a></div><div><i>our site</i></div>"
        return f"{menu}<div>lead {n}</div><section><p>{'text ' * 20}{n}</p></section>"

    rows = [(n, "a.example", page(n)) for n in range(4)] + [(9, "b.example", page(9)), (10, None, None)]
    got = main_text.main_texts(spark.createDataFrame(rows, "page_id long, host string, html string"))
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[2] == "lead 2 " + "text " * 20 + "2" and texts[10] == ""
    assert texts[9].startswith("next 9 our site lead 9 text")
