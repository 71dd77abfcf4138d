"""Removal of passages that documents with smaller keys already hold.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller key. All suffixes would have to be sorted for that; three steps
keep the sort to the suffixes that can match:

1. Each 50-byte string contains a sample: the 26 bytes with the least hash in it.
   Equal strings have equal samples, so only samples that occur in two documents
   matter. Neighbouring strings mostly share one sample and form a stretch. Where
   documents hold the same whole stretch, all but the first of them lose it.
2. Stretches that share a sample but differ elsewhere may still have strings in
   common. Their suffixes are brought together by sample and sorted by the hashes
   of their first 50 bytes; equal neighbours are compared byte by byte.
3. Each document loses the bytes found.

Prefix hashes give the hash of every sample, suffix and stretch at once. Rows
travel packed, as a few arrays per group of documents and target. Copies within a
slice of documents are settled there, so that no target gathers all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from manchete.llm.batches import text_bytes, text_slices
from manchete.llm.hashes import mixed, prefix_hashes, range_hashes, sliding, window_hashes

LENGTH = 50
SAMPLE = 26
GROUP_ROWS = 2_000
"""Documents aimed at in one group, which a task holds in memory."""

SLICE_BYTES = 500_000
"""Text whose strings are hashed at once; the hashes take a hundred times as much memory."""

COVERED, WANTED = 1, 2

SORTED_AT_ONCE = 400_000
"""Suffixes that a task sorts in one go; a target's suffixes are split by sample."""

PACKED = "to bigint, ids binary, starts binary, sizes binary, data binary, parts binary"


def sampled_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share one sample, called stretches.

    For each: its text, start, number of strings, and a tag of two 32-bit hashes
    (sample and whole stretch), besides the sample's full hash.

    Strings do not cross the bounds between texts. Of equal samples in a string
    the first counts, so the choice depends on the string alone.
    """
    width = LENGTH - SAMPLE + 1
    if len(data) < LENGTH:
        return tuple(np.empty(0, kind) for kind in (*[np.int64] * 3, *[np.uint64] * 2))
    sums = prefix_hashes(data)
    hashes = window_hashes(data, SAMPLE, sums)
    order = (hashes & np.uint64(2**64 - 2**31)) | np.arange(len(hashes), dtype=np.uint64)
    at = (sliding(order, width, np.minimum) & np.uint64(2**31 - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(at)]
    starts = np.arange(len(at))
    inside = starts + LENGTH <= ends[1:][text]
    at, text, starts = at[inside], text[inside], starts[inside]
    if not len(at):
        return text, starts, starts, hashes[:0], hashes[:0]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
    number = np.diff(np.append(first, len(at)))
    sample, starts = hashes[at[first]], starts[first]
    whole = range_hashes(sums, starts, starts + number + LENGTH - 1) ^ number.astype(np.uint64)
    low = np.uint64(2**32 - 1)
    return text[first], starts, number, (sample & low) << np.uint64(32) | (whole & low), sample


def _row(to: int, *arrays: np.ndarray) -> tuple:
    return (to, *(x.tobytes() for x in arrays), *[None] * (5 - len(arrays)))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 6
    kinds = [pa.int64(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
        names=["to", "ids", "starts", "sizes", "data", "parts"],
    )


def _parts(keys: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple]:
    """The arrays cut by key: (key, array, array, ...), each in its earlier order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
    stops = np.append(cuts[1:], len(keys)) if len(keys) else []
    arrays = tuple(a[order] for a in arrays)
    for start, stop in zip(cuts, stops, strict=True):
        yield (int(keys[start]), *(a[start:stop] for a in arrays))


def _copies(ids: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose keys also occur under a smaller id, and the first entry of each key."""
    order = np.lexsort((ids, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order[ids[head] < ids[order]], order[new]


def _send_samples(targets: int, groups: int, key: str, text: str):
    """Step 1, per document: its stretches, less those that the slice holds before."""

    def run(batches):
        for part in text_slices(batches, text, SLICE_BYTES):
            ids = np.asarray(part.column(key), np.int64)
            owner, _, _, tags, sample = sampled_runs(*text_bytes(part.column(text)))
            own = ids[owner]
            copies, first = _copies(own, tags)
            rows = [
                _row(-1 - group, who, tag, np.full(len(who), COVERED, np.uint8))
                for group, who, tag in _parts(own[copies] % groups, own[copies], tags[copies])
            ]
            first = first[np.argsort(own[first], kind="stable")]
            to = ((sample[first] >> np.uint64(32)) % np.uint64(targets)).astype(np.int64)
            for target, who, tag in _parts(to, own[first], tags[first]):
                who, counts = np.unique(who, return_counts=True)
                halves = tag.view(np.uint32).reshape(-1, 2)
                rows.append(
                    _row(target, who, counts.astype(np.uint32), halves[:, 0].copy(), halves[:, 1].copy())
                )
            yield _batch(rows)

    return run


def _match_samples(groups: int):
    """Step 1, per target: tell the documents' groups which stretches are copies.

    Of different stretches around one sample, the first holder of each has to
    send it on, as they may have single strings in common.
    """

    def run(batches):
        ids, tags, targets = [], [], []
        for batch in batches:
            known = []
            for row in batch.to_pylist():
                own = np.frombuffer(row["ids"], np.int64)
                if row["to"] < 0:
                    known.append((-1 - row["to"], *(row[k] for k in ("ids", "starts", "sizes")), None, None))
                    continue
                ids.append(np.repeat(own, np.frombuffer(row["starts"], np.uint32)))
                halves = [np.frombuffer(row[name], np.uint32) for name in ("sizes", "data")]
                tags.append(np.stack(halves, axis=1).view(np.uint64).ravel())
                targets.append(np.full(len(tags[-1]), row["to"], np.int64))
            yield _batch(known)
        if not ids:
            return
        own, tag, target = np.concatenate(ids), np.concatenate(tags), np.concatenate(targets)
        copies, first = _copies(own, tag, target)
        sample = target[first] << 32 | (tag[first] >> np.uint64(32)).astype(np.int64)
        # Stretches come sorted by target and tag, so those of one sample are neighbours.
        several = np.zeros(len(first) + 1, bool)
        several[1:-1] = sample[1:] == sample[:-1]
        first = first[several[1:] | several[:-1]]
        told = np.concatenate([copies, first])
        what = np.repeat(np.array([COVERED, WANTED], np.uint8), [len(copies), len(first)])
        yield _batch([_row(*part) for part in _parts(own[told] % groups, own[told], tag[told], what)])

    return run


def _send_suffixes(targets: int, groups: int, key: str, text: str):
    """Step 2, per group of documents: the bytes of each stretch that is wanted."""

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        marks, what = [np.empty(0, np.uint64)], [np.empty(0, np.uint8)]
        for row in replies.to_pylist():
            marks.append(_mark(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["starts"], np.uint64)))
            what.append(np.frombuffer(row["sizes"], np.uint8))
        marks, what = np.concatenate(marks), np.concatenate(what)
        order = np.lexsort((what, marks))  # a stretch that is covered need not be sent
        marks, what = marks[order], what[order]
        rows = []
        for part in text_slices(docs.to_batches(), text, SLICE_BYTES) if len(marks) else ():
            ids = np.asarray(part.column(key), np.int64)
            data, ends = text_bytes(part.column(text))
            owner, starts, number, tags, sample = sampled_runs(data, ends)
            own, local = ids[owner], (starts - ends[owner]).astype(np.int32)
            mark = _mark(own, tags)
            at = np.minimum(np.searchsorted(marks, mark), len(marks) - 1)
            told = np.where(marks[at] == mark, what[at], 0)
            size = number.astype(np.uint8)
            done, sent = np.flatnonzero(told == COVERED), np.flatnonzero(told == WANTED)
            if len(done):
                rows.append(_row(-1 - int(own[0] % groups), own[done], local[done], size[done]))
            to = ((sample[sent] >> np.uint64(32)) % np.uint64(targets)).astype(np.int64)
            for target, at in _parts(to, sent):
                held = data[_ranges(starts[at], number[at] + LENGTH - 1)]
                parts = (sample[at] >> np.uint64(20)).astype(np.uint8)
                rows.append(_row(target, own[at], local[at], size[at], held, parts))
        return pa.Table.from_batches([_batch(rows)])

    return run


def _mark(ids: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """One number for a stretch in a document."""
    return mixed(ids.astype(np.uint64)) ^ tags


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + size)`` in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)


def _sort_suffixes(groups: int):
    """Step 2, per target: sort suffixes by their first 50 bytes, find repeated ones."""

    def run(batches):
        kept = []
        for batch in batches:
            known = []
            for row in batch.to_pylist():
                if row["to"] < 0:
                    known.append((-1 - row["to"], *(row[k] for k in ("ids", "starts", "sizes")), None, None))
                    continue
                kinds = (np.int64, np.int32, *[np.uint8] * 3)
                names = ("ids", "starts", "sizes", "data", "parts")
                kept.append([np.frombuffer(row[n], k) for n, k in zip(names, kinds, strict=True)])
            yield _batch(known)
        if not kept:
            return
        ids, starts, number, data, parts = map(np.concatenate, zip(*kept, strict=True))
        del kept
        number = number.astype(np.int64)
        sizes = number + LENGTH - 1
        begin = np.cumsum(sizes) - sizes
        split = min(256, -(-int(number.sum()) // SORTED_AT_ONCE))
        for _, at in _parts(parts.astype(np.int64) * split >> 8, np.arange(len(ids))):
            part = data[_ranges(begin[at], sizes[at])]
            found = _repeated(ids[at], starts[at], number[at], part)
            yield _batch([_row(*row) for row in _parts(found[0] % groups, *found)])

    return run


def _repeated(
    ids: np.ndarray, starts: np.ndarray, number: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes whose first 50 bytes also start under a smaller id."""
    begin = np.cumsum(number + LENGTH - 1) - (number + LENGTH - 1)
    suffix = _ranges(begin, number)
    owner = np.repeat(np.arange(len(ids)), number)
    hashes = window_hashes(data, LENGTH)[suffix]
    order = np.lexsort((ids[owner], hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = ids[owner[head]] < ids[owner[order]]
    head, order = head[later], order[later]
    same = np.ones(len(order), bool)
    for at in range(LENGTH):
        same &= data[suffix[head] + at] == data[suffix[order] + at]
    found = np.sort(order[same])
    owner = owner[found]
    place = starts[owner] + (suffix[found] - begin[owner])
    cut = np.ones(len(found), bool)
    cut[1:] = (np.diff(place) != 1) | (np.diff(owner) != 0)
    first = np.flatnonzero(cut)
    size = np.diff(np.append(first, len(found))).astype(np.uint8)
    return ids[owner[first]], place[first].astype(np.int32), size


def _cut(key: str, text: str, carried: list[str]):
    """Step 3: each document without the bytes that its found strings cover."""

    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        fields = (("ids", np.int64), ("starts", np.int32), ("sizes", np.uint8))
        runs = [
            np.concatenate([np.empty(0, kind), *(np.frombuffer(x, kind) for x in found.column(name).to_pylist())])
            for name, kind in fields
        ]
        order = np.argsort(runs[0], kind="stable")
        owner, starts, sizes = (x[order].astype(np.int64) for x in runs)
        made = []
        for part in text_slices(docs.to_batches(), text, SLICE_BYTES):
            ids = np.asarray(part.column(key), np.int64)
            data, ends = text_bytes(part.column(text))
            low, high = np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")
            at = _ranges(low, high - low)
            begin = starts[at] + np.repeat(ends[:-1], high - low)
            edges = np.bincount(begin, minlength=len(data) + 1)
            edges -= np.bincount(begin + sizes[at] + LENGTH - 1, minlength=len(data) + 1)
            gone = np.cumsum(edges[:-1]) > 0
            opens = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
            bounds = ends[:-1][ends[:-1] < len(data)]
            opens[bounds] = gone[bounds]
            removed = np.concatenate([[0], np.cumsum(gone)])
            spans = np.concatenate([[0], np.cumsum(opens)])
            left = ends - removed[ends]
            kept = pa.Array.from_buffers(
                pa.binary(), len(ids), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])]
            )
            made.append(
                pa.RecordBatch.from_arrays(
                    [part.column(key), kept, *(pa.array(np.diff(x[ends])) for x in (removed, spans)),
                     *map(part.column, carried)],
                    names=[key, "kept", "n_removed", "n_spans", *carried],
                )
            )
        return pa.Table.from_batches(made)

    return run


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int | None = None, rest: bool = False
) -> DataFrame:
    """What is left of each document: ``key``, ``kept`` bytes, ``n_removed``, ``n_spans``.

    A byte is removed if a 50-byte string that covers it also starts in a document
    with a smaller key; ``n_spans`` counts the maximal removed runs. A null text
    counts as empty. Keys have to be unique whole numbers. ``rows`` is the number
    of documents, if known. With ``rest``, a column of that name holds all other
    columns of the document, if it has any, so that they needn't be joined again.
    """
    spark = docs.sparkSession
    total = docs.count() if rows is None else rows
    groups = -(-total // GROUP_ROWS) | 1
    targets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # The same dealt-out documents serve all three steps.
    others = [name for name in docs.columns if name not in (key, text)] if rest else []
    carried = [F.struct(*(F.col(f"`{name}`") for name in others)).alias("rest")] if others else []
    dealt = docs.select(F.col(key).cast("long").alias(key), F.coalesce(text, F.lit("")).alias(text), *carried)
    dealt = dealt.withColumn("to", F.pmod(key, F.lit(groups))).repartition("to")
    documents = dealt.groupBy("to")
    samples = dealt.mapInArrow(_send_samples(targets, groups, key, text), PACKED).repartition("to")
    replies = samples.mapInArrow(_match_samples(groups), PACKED)
    suffixes = documents.cogroup(replies.groupBy("to")).applyInArrow(
        _send_suffixes(targets, groups, key, text), PACKED
    )
    found = suffixes.repartition("to").mapInArrow(_sort_suffixes(groups), PACKED)
    schema = StructType.fromDDL(f"{key} bigint, kept binary, n_removed bigint, n_spans bigint")
    if others:
        schema = schema.add(dealt.schema["rest"])
    return documents.cogroup(found.groupBy("to")).applyInArrow(
        _cut(key, text, ["rest"] if others else []), schema
    )
