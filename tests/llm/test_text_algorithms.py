"""The per-slice algorithms against reference libraries and plain loops."""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pytest

from manchete.llm import byte_pairs, fingerprints, languages, main_text, near_duplicates, token_counts

ODD = [
    "", " ", "a", "it's we'll 123456", "  two  spaces \n\n and\ttabs ", "x" * 2000, "!?" * 300,
    "ação, não; ΣΑΣ ΟΔΟΣ. İstanbul ẞ", "日本語 😀😀", "a\x1cb\x85c\xa0d", "<|startoftext|> <|endoftext|>x",
]


def test_ids_equal_the_tokenizer_library_and_decode_to_the_text():
    tiktoken = pytest.importorskip("tiktoken")
    file = byte_pairs.read_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_pairs.codec(file)
    ids, counts = codec.encode(ODD)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [library.encode_ordinary(t) for t in ODD]
    assert codec.decode(ids, counts)[0].tobytes() == "".join(ODD).encode()


def test_token_counts_equal_the_tokenizer_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    counter = token_counts.counter(token_counts.read_vocabulary())
    assert [counter.count(t) for t in ODD] == [len(library.encode(t, add_special_tokens=False).ids) for t in ODD]


def test_shingles_are_those_of_a_plain_split():
    texts = ["a b c d e f", "a b", "", "a b c d e  f a b c d e", " one\ntwo three four five six "]
    owner, shingle, times = near_duplicates.shingles(pa.array(texts))
    for at, text in enumerate(texts):
        words = text.split()
        plain = [tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))] if words else []
        assert (owner == at).sum() == len(set(plain)) and times[owner == at].sum() == len(plain)
    assert len(np.intersect1d(shingle[owner == 0], shingle[owner == 3])) == 2


def test_signatures_estimate_similarity():
    words = [f"w{n}" for n in range(3000)]
    texts = pa.array([" ".join(words[:2000]), " ".join(words[1000:])])
    held = near_duplicates.signatures(*near_duplicates.shingles(texts), 2, 1024)
    assert abs((held[0] == held[1]).mean() - 1 / 3) < 0.06


def test_fingerprints_tell_edits_from_other_texts():
    draw = np.random.default_rng(1)
    one, other = (" ".join(draw.choice(list("abcdefghij"), 900)).encode() for _ in range(2))
    a, edited, b, again, none = fingerprints.digests([one, one[:1400] + other[:400], other, one, b""])
    assert fingerprints.likeness(a, again) == 1.0 and np.array_equal(a, again)
    assert fingerprints.likeness(a, edited) > 0.5 > 0.3 > fingerprints.likeness(a, b)
    assert fingerprints.likeness(none, none) == 1.0 and fingerprints.likeness(none, a) == 0.0
    assert np.array_equal(fingerprints.from_string(fingerprints.to_string(a)), a)


def test_languages_of_plain_and_switched_texts():
    # Invented words with language-specific endings.
    draw = np.random.default_rng(2)
    make = {k: [f"{s}{e}" for s in ("ba", "do", "ki", "lu", "me") for e in ends] for k, ends in
            {"x": ("ing", "ed"), "y": ("ção", "mente"), "z": ("keit", "ung")}.items()}
    texts = [(" ".join(draw.choice(make[k], 60)), k) for k in "xyz" for _ in range(30)]
    chain = languages.fit([t for t, _ in texts], [k for _, k in texts])
    switched = " ".join([*draw.choice(make["z"], 40), *draw.choice(make["x"], 10)])
    names, shares = languages.Labeller(chain).label(["baing doed", "lução", switched, "12 !", ""])
    assert names == ["x", "y", "z", "und", "und"]
    assert shares[3] == shares[4] == 0 and (shares[:3] > 0.4).all()
    quoting = " ".join([*draw.choice(make["x"], 12), *draw.choice(make["z"], 400)])
    assert languages.Labeller(chain).label([quoting])[0] == ["z"]


def test_page_text_leaves_out_what_is_marked_as_furniture():
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>menu</a></nav>"
        "<article><h1>Big &amp; small</h1><p>One <b>wo</b>rd<p>Two<br>three<div class='comments'>nice</div>"
        "</article><footer>foot</footer>"
    )
    runs, frames = main_text.text_runs(page)
    assert " ".join("".join(r["text"] for r in runs if not r["marked"]).split()) == "Big & small One word Two three"
    assert len(frames) == 3
    assert [r["text"].strip() for r in main_text.text_runs("plain 1 < 2 &lt; 3")[0]] == ["plain 1 < 2 < 3"]


@pytest.mark.parametrize("page, kept", [
    ("<body><form id=all><div class=menu>Home</div><div><p>Long story about a river.</p></div></form>", "Long story about a river."),
    ("<div class='legal-news'><p>The court ruled.</p></div><div class='legal'>Terms</div>", "The court ruled."),
    ("<article><div class='post-header'><h1>Title</h1></div><p>Body.</p><div class='comment-list'>Me too</div></article>",
     "Title Body."),
    ("<article><p>Body.</p><p class='share-price'>It rose.</p><p class='share-buttons'>Send</p></article>", "Body. It rose."),
    ("<div class='site-header'>Logo</div><div><p>Body of the page.</p></div>", "Body of the page."),
])
def test_article_text_stays_in_oddly_named_elements(page, kept):
    runs, _ = main_text.text_runs(page)
    assert " ".join(" ".join(r["text"] for r in runs if not r["marked"]).split()) == kept
