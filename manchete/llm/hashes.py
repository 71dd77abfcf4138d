"""Polynomial hashes of byte windows, many texts at a time."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < size:
        for at, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(size, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[at] = np.multiply.accumulate(steps)
    return _powers[0][:size], _powers[1][:size]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash sums of all prefixes, from the empty one on."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``[start, end)``: equal contents, equal hashes."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def window_hashes(data: np.ndarray, width: int, sums: np.ndarray | None = None) -> np.ndarray:
    """Hash of each window of ``width`` values, by start; ``sums`` are its prefix hashes."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    sums = prefix_hashes(data) if sums is None else sums
    return mixed((sums[width:] - sums[:-width]) * powers(len(sums))[1][: len(sums) - width])


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the hashes' information over all their bits."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def local_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the least value of some ``width`` neighbours in a row."""
    least = sliding(values, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, values.dtype), least])
    padded = np.concatenate([padded, np.zeros(width - 1, values.dtype)])
    return np.flatnonzero(sliding(padded, width, np.maximum)[: len(values)] == values)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window of ``width`` values, in logarithmically many steps."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values
