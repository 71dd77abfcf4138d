"""Near-duplicate documents by weighted minwise hashing of word shingles.

Each shingle of five words sends a Poisson stream of arrivals, faster the more
often it occurs in its text, to random registers. A register keeps the shingle
that arrived first, and a shingle stops once it is later than all registers.
Two texts agree in a register with the probability Jaccard similarity of their
weighted shingles. Registers in bands make buckets; members of a bucket are
verified against one of them. Those unlike it meet others through their rarest
shingles, of which two similar texts share one early on; texts that only share a
template rarely do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from manchete.llm.batches import add_text_columns, text_bytes
from manchete.llm.hashes import mixed, prefix_hashes, range_hashes
from manchete.operators.components import connected_components
from manchete.session import cut_lineage

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 16, 4
SLICE_TEXTS, SLICE_BYTES = 4095, 1_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, shingle hash, times it occurs.

    Words are what ASCII white space separates. A text of fewer words than a
    shingle has is one shingle; a text without words has none.
    """
    data, ends = text_bytes(texts)
    # Texts are set apart by a space, so that no word runs into the next text.
    data = np.insert(data, ends[1:-1], 32)
    ends = ends + np.arange(len(ends))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data > 32
    change = np.flatnonzero(np.diff(inside))
    starts, stops = change[::2], change[1::2]
    first = np.searchsorted(starts, ends)
    count = np.diff(first)
    hashes = range_hashes(prefix_hashes(data), starts, stops)
    text = np.repeat(np.arange(len(count)), count)
    reach = np.minimum(count, words)
    combined = np.zeros(len(hashes), np.uint64)
    for at in range(words):
        later = np.zeros_like(hashes)
        later[: len(hashes) - at] = hashes[at:]
        combined = combined * STEP + np.where(at < reach[text], later, np.uint64(0))
    place = np.arange(len(hashes)) - first[:-1][text]
    whole = place <= (count - reach)[text]
    keys = np.sort((mixed(combined[whole]) >> np.uint64(12)) | (text[whole].astype(np.uint64) << np.uint64(52)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    times = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64(2**52 - 1), times


def signatures(text: np.ndarray, shingle: np.ndarray, times: np.ndarray, texts: int, size: int) -> np.ndarray:
    """For each text, the shingle that comes first at each of ``size`` registers."""
    first = np.full(texts * size, np.inf)
    holder = np.zeros(texts * size, np.uint64)
    at, turn = np.zeros(len(text)), 0
    shingle = mixed(shingle * STEP)
    while len(text):
        turn += 1
        draw = mixed(shingle + np.uint64(turn * int(STEP) % 2**64))
        at = at - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2**52) / times
        register = text * size + (draw & np.uint64(size - 1)).astype(np.int64)
        np.minimum.at(first, register, at)
        won = first[register] == at
        holder[register[won]] = shingle[won]
        alive = at < first.reshape(texts, size).max(axis=1)[text]
        text, shingle, times, at = text[alive], shingle[alive], times[alive], at[alive]
    return holder.reshape(texts, size)


def add_bands(df: DataFrame, text: str, name: str = "bands") -> DataFrame:
    """The bucket of each text in every band (null for a text without words)."""

    def bands(texts: pa.Array) -> pa.Array:
        owner, shingle, times = shingles(texts)
        held = signatures(owner, shingle, times, len(texts), BANDS * ROWS).reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), held.shape[:2]).copy()
        for row in range(ROWS):
            keys = mixed(keys * STEP + held[:, :, row])
        empty = np.bincount(owner, minlength=len(texts)) == 0
        offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
        lists = pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel()))
        return pa.compute.if_else(pa.array(empty), pa.scalar(None, lists.type), lists)

    return add_text_columns(
        df, text, {name: ArrayType(LongType())}, lambda: _in_parts(bands), SLICE_BYTES, drop=(text,)
    )


def add_shingle_sets(df: DataFrame, text: str, name: str = "shingles") -> DataFrame:
    """The distinct shingles of each text as 32-bit hashes."""

    def sets(texts: pa.Array) -> pa.Array:
        owner, shingle, _ = shingles(texts)
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingle.astype(np.uint32).view(np.int32)))

    return add_text_columns(
        df, text, {name: ArrayType(IntegerType())}, lambda: _in_parts(sets), SLICE_BYTES, drop=(text,)
    )


def _in_parts(make):
    def work(texts: pa.Array) -> list[pa.Array]:
        parts = [make(texts.slice(at, SLICE_TEXTS)) for at in range(0, len(texts), SLICE_TEXTS)]
        return [pa.concat_arrays(parts)]

    return work


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` with ``linked``: whether the shingles of ``a`` and ``b`` are similar enough."""
    joined = pairs.join(sets.selectExpr("id a", "shingles one"), "a").join(
        sets.selectExpr("id b", "shingles other"), "b"
    )
    shared = F.size(F.array_intersect("one", "other"))
    alike = shared >= similarity * (F.size("one") + F.size("other") - shared)
    return joined.select("a", "b", alike.alias("linked"))


def _led(rows: DataFrame) -> DataFrame:
    """Pair the members of each bucket with its leader, the least id."""
    leaders = (
        rows.groupBy("bucket")
        .agg(F.min("id").alias("b"), F.count("*").alias("members"))
        .where("members > 1")
        .select("bucket", "b")
    )
    return rows.join(leaders, "bucket").where("id <> b").withColumnRenamed("id", "a")


def _rare_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of ``sets`` under different leaders (``star``) that may be similar, one of them ``apart``.

    Shingles are in order from rare to common, the same for all texts. Similar texts
    share so many that their first common one comes early in both, with enough
    shingles left behind it; only such meetings make a pair.
    """
    shingles = sets.select("id", "star", "apart", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = shingles.groupBy("shingle").agg(F.count("*").alias("texts"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("texts", "shingle"))
    first = cut_lineage(
        shingles.join(often, "shingle").withColumn("place", place)
        .where((F.col("place") <= F.col("n") * (1 - similarity) + 1.001) & (F.col("texts") > 1))
        .select("shingle", "id", "star", "apart", "n", "place")
    )
    one, other = first.alias("one"), first.alias("other")
    met = one.join(other, "shingle").where(
        f"""(one.n, one.id) < (other.n, other.id) and one.star <> other.star and (one.apart or other.apart)
        and one.n >= {similarity} * other.n - 0.001
        and 1 + least(one.n - one.place, other.n - other.place)
            >= {similarity / (1 + similarity)} * (one.n + other.n) - 0.001"""
    )
    return met.selectExpr("greatest(one.id, other.id) a", "least(one.id, other.id) b").distinct()


def duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``key`` and ``class_id`` of every document, the least key of its class.

    Documents are in one class if their texts are equal, or a chain of texts
    connects them whose neighbours share at least ``similarity`` of their
    five-word shingles (ignoring case). Null texts count as empty; texts
    without words are only alike if equal. Keys have to be unique.
    """
    rows = docs.select(F.col(key).alias("id"), F.lower(F.coalesce(text, F.lit(""))).alias("text"))
    marked = rows.withColumn("same", F.md5("text"))
    banded = cut_lineage(add_bands(marked, "text"))
    copies = banded.groupBy("same").agg(F.min("id").alias("first"), F.min("bands").alias("bands"))
    members = banded.select("id", "same").join(copies.select("same", "first"), "same")
    buckets = cut_lineage(copies.where("bands is not null").select(F.col("first").alias("id"), "bands"))

    # Members of a bucket are held against its least id, mostly the same in all bands.
    each = buckets.select("id", F.explode("bands").alias("bucket"))
    led = cut_lineage(_led(each).select("a", "b", "bucket"))
    pairs = led.select("a", "b").distinct()
    used = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = cut_lineage(add_shingle_sets(rows.join(used, "id", "left_semi"), "text"))
    checked = cut_lineage(_verified(pairs, sets, similarity))

    # A member unlike its leader may be like any other there.
    unlike = led.join(checked.where("not linked"), ["a", "b"]).select("a", "bucket")
    apart = unlike.selectExpr("a id", "true apart").distinct()
    open_sets = sets.join(each.join(unlike.select("bucket"), "bucket", "left_semi").select("id"), "id", "left_semi")
    links = checked.where("linked").select("a", "b")
    stars = links.union(links.select("b", "b")).groupBy("a").agg(F.min("b").alias("star"))
    starred = open_sets.join(stars.selectExpr("a id", "star"), "id", "left").join(apart, "id", "left")
    more = _rare_pairs(
        starred.select("id", "shingles", F.coalesce("star", "id").alias("star"), F.expr("apart is not null apart")),
        similarity,
    )
    classes = connected_components(links.union(_verified(more, sets, similarity).where("linked").select("a", "b")))
    return members.join(classes, members["first"] == classes["node"], "left").select(
        F.col("id").alias(key), F.coalesce("component", "first").alias("class_id")
    )


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate class: the one with the least key.

    Of rows that repeat a key, one stays.
    """
    classes = duplicate_classes(docs, key, text).where(F.col(key) == F.col("class_id"))
    return docs.join(classes.select(key), key, "left_semi").dropDuplicates([key])
