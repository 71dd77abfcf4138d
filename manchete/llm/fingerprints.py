"""Similarity digests of texts from their improbable byte windows.

Every window of 16 bytes gets a rank by its entropy: the fewer bytes coincide in
it, the less likely it turns up by chance. Windows of lowest rank among their
neighbours are the text's features. They are inserted, in order, into a chain of
Bloom filters, each of which takes a fixed number. Two digests are compared by
the overlap of their filters' bits beyond what chance gives.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType

from manchete.llm.batches import add_text_columns
from manchete.llm.hashes import local_minima, window_hashes

WINDOW = 16
FILTER_BITS, BITS_PER_FEATURE, FEATURES_PER_FILTER = 2048, 5, 160
SPARSEST = 32
"""Neighbours a feature must beat in long texts; short texts ask for fewer, down to 4."""


def window_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of each window: coinciding byte pairs first, then the window's hash.

    Coinciding pairs measure a window's collision entropy. They are counted for
    all windows at once from the matches at each distance.
    """
    behind, ahead = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        behind[lag:] += same
        ahead[:-lag] += same
    first = sum(int((data[lag:WINDOW] == data[: WINDOW - lag]).sum()) for lag in range(1, WINDOW))
    steps = behind[WINDOW:].astype(np.int32) - ahead[:-WINDOW]
    pairs = np.concatenate([[first], first + np.cumsum(steps)]).astype(np.uint64)
    return (pairs << np.uint64(56)) | (window_hashes(data, WINDOW) >> np.uint64(8))


def digests(texts: list[bytes]) -> list[np.ndarray]:
    """A chain of filters, one row of packed bits each, for every text."""
    found: list[np.ndarray] = [np.empty((0, FILTER_BITS // 8), np.uint8)] * len(texts)
    levels: dict[int, list[int]] = {}
    for at, text in enumerate(texts):
        if text:
            level = 4
            while level < SPARSEST and len(text) > 32 * level:
                level *= 2
            levels.setdefault(level, []).append(at)
    for level, group in levels.items():
        for at, chain in zip(group, _digests([texts[i] for i in group], level), strict=True):
            found[at] = chain
    return found


def _digests(texts: list[bytes], level: int) -> list[np.ndarray]:
    # Gaps keep windows and neighbourhoods of one text apart from the next text's.
    gap = bytes(WINDOW + level)
    texts = [text if len(text) >= WINDOW else text.ljust(WINDOW, b"\0") for text in texts]
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = len(gap) + np.cumsum(sizes + len(gap)) - sizes - len(gap)
    counts = sizes - WINDOW + 1
    ranks = window_ranks(data)
    valid = np.zeros(len(ranks) + 1, np.int8)
    valid[starts] += 1
    valid[starts + counts] -= 1
    ranks[np.cumsum(valid[:-1], dtype=np.int8) == 0] = np.uint64(2**64 - 1)
    chosen = local_minima(ranks, level)
    chosen = chosen[ranks[chosen] != np.uint64(2**64 - 1)]
    owner = np.searchsorted(starts, chosen, side="right") - 1
    features = np.bincount(owner, minlength=len(texts))
    chains = -(-features // FEATURES_PER_FILTER)
    place = np.arange(len(chosen)) - np.repeat(np.cumsum(features) - features, features)
    base = np.cumsum(chains) - chains
    row = base[owner] + place // FEATURES_PER_FILTER
    bits = np.zeros(int(chains.sum()) * FILTER_BITS, np.uint8)
    for turn in range(BITS_PER_FEATURE):
        at = (ranks[chosen] >> np.uint64(11 * turn)) & np.uint64(FILTER_BITS - 1)
        bits[row * FILTER_BITS + at.astype(np.int64)] = 1
    packed = np.packbits(bits.reshape(-1, FILTER_BITS), axis=1)
    return np.split(packed, base[1:])


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Overlap of two digests from 0 to 1; 1 for equal ones, also for two empty ones.

    Each filter of the shorter chain is held against its best match in the other.
    The overlap counts beyond what filters of that fill share by chance.
    """
    if len(one) > len(other):
        one, other = other, one
    if not len(one):
        return 0.0 if len(other) else 1.0
    one, other = one.view(np.uint64), other.view(np.uint64)
    ones = np.bitwise_count(one).sum(axis=1, dtype=np.int64)
    others = np.bitwise_count(other).sum(axis=1, dtype=np.int64)
    score = 0.0
    for bits, count in zip(one, ones, strict=True):
        shared = np.bitwise_count(other & bits).sum(axis=1, dtype=np.int64)
        chance = count * others / FILTER_BITS
        most = np.minimum(count, others) - chance
        score += count * float(np.max((shared - chance) / np.maximum(most, 1e-9)))
    return min(1.0, max(0.0, score / float(ones.sum())))


def to_string(digest: np.ndarray) -> str:
    return base64.b64encode(digest.tobytes()).decode()


def from_string(digest: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(digest), np.uint8).reshape(-1, FILTER_BITS // 8)


def add_fingerprints(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the ``fingerprint`` of each whole text as a string.

    A null text counts as empty; an empty text has an empty fingerprint. An
    existing column of that name is replaced.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(map(to_string, digests(_encoded(texts))), pa.string())]

    return add_text_columns(df, text, {"fingerprint": StringType()}, lambda: work)


def compare_texts(df: DataFrame, text: str, edited: str, following: str) -> DataFrame:
    """``df`` with fingerprints of ``text`` and ``edited``, and what they are like.

    ``near_edited`` is the likeness of ``text`` to ``edited``, ``near_next`` that to
    ``following``. Rows sorted so that ``following`` is the next row's text cost no
    third fingerprint. Nulls count as empty texts. The texts are not returned.
    """

    def work(texts: pa.Array, changed: pa.Array, after: pa.Array) -> list[pa.Array]:
        own, after = _encoded(texts), _encoded(after)
        made, changed = digests(own), digests(_encoded(changed))
        new = [at for at, t in enumerate(after) if at + 1 == len(own) or own[at + 1] != t]
        later = made[1:] + made[:1]
        for at, digest in zip(new, digests([after[at] for at in new]), strict=True):
            later[at] = digest
        return [
            pa.array(map(to_string, made), pa.string()),
            pa.array(map(to_string, changed), pa.string()),
            pa.array(map(likeness, made, changed), pa.float64()),
            pa.array(map(likeness, made, later), pa.float64()),
        ]

    fields = {
        "fingerprint": StringType(),
        "edited_fingerprint": StringType(),
        "near_edited": DoubleType(),
        "near_next": DoubleType(),
    }
    return add_text_columns(df, (text, edited, following), fields, lambda: work, drop=(text, edited, following))


def _encoded(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.binary()).to_pylist()
