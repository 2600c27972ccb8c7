"""Sorted runs of equally long strings: sorting, front coding and merging, all on flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


#: Strings of a merged run that are compared with their neighbours at a time.
STRETCH = 1 << 13


def sort_rows(rows: np.ndarray) -> np.ndarray:
    """Order of the byte strings that are the rows of a matrix.

    Sorted eight bytes at a time; only strings that are alike so far go on to the next eight.
    """
    if not len(rows):
        return np.zeros(0, np.int64)
    words = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))).view(">u8").T.astype(np.uint64, order="C")
    order = np.argsort(words[0])
    new = np.ones(len(rows) + 1, bool)
    new[1:-1] = words[0][order[1:]] != words[0][order[:-1]]
    for word in words[1:]:
        tied = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(tied):
            break
        group, own = np.cumsum(new[:-1])[tied], order[tied]
        own = own[np.lexsort((word[own], group))]
        order[tied] = own
        new[tied[1:]] |= word[own[1:]] != word[own[:-1]]
    return order


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the one before it."""
    differs = rows[1:] != rows[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), rows.shape[1]) if len(rows) > 1 else np.zeros(0, int)
    return np.r_[0, shared][: len(rows)].astype(np.uint8)


def coded_run(shared: np.ndarray, tails: np.ndarray, width: int) -> pa.Table:
    """A run from the lengths shared with the string before and all the bytes that follow these."""
    bounds = np.r_[0, np.cumsum(width - shared.astype(np.int64))].astype(np.int32)
    return pa.table({"shared": shared, "tail": pa.Array.from_buffers(pa.binary(), len(shared), [None, pa.py_buffer(bounds), pa.py_buffer(tails)])})


def front_coded(rows: np.ndarray) -> pa.Table:
    """Sorted rows as the length shared with the row before and the bytes that follow."""
    shared = common_prefixes(rows)
    return coded_run(shared, rows[np.arange(rows.shape[1]) >= shared[:, None]], rows.shape[1])


def tail_bytes(run: pa.Table) -> np.ndarray:
    """All bytes of a run that aren't shared, as one array."""
    return np.frombuffer(run["tail"].chunk(0).buffers()[2], np.uint8)


def whole_rows(shared: np.ndarray, tails: np.ndarray, width: int) -> np.ndarray:
    """The strings of front-coded runs that follow each other; the first of a run shares nothing."""
    # Where each string would begin if all of it were there.
    begin = (np.cumsum(width - shared.astype(np.int64)) - width).astype(np.int32 if len(tails) < 1 << 31 else np.int64)
    places = np.arange(len(shared), dtype=np.int32)
    rows = np.empty((len(shared), width), np.uint8)
    for place in range(width):
        giver = np.maximum.accumulate(np.where(shared <= place, places, 0))
        rows[:, place] = tails[begin[giver] + place]
    return rows


def merge(runs: list[pa.Table]) -> np.ndarray:
    """Rows (run, shared) for all strings in order; shared is the length shared with the string before.

    The stable sort of NumPy finds the runs as they stand and merges them.
    """
    lengths = [len(run) for run in runs]
    if not sum(lengths):
        return np.zeros((0, 2), np.int32)
    shared = np.concatenate([run["shared"].to_numpy() for run in runs])
    tails = np.concatenate([tail_bytes(run) for run in runs])
    width = (len(tails) + int(shared.sum(dtype=np.int64))) // len(shared)
    rows = whole_rows(shared, tails, width)
    del tails
    order = np.argsort(rows.view(f"S{width}")[:, 0], kind="stable")
    merged = np.zeros((len(order), 2), np.int32)
    merged[:, 0] = np.repeat(np.arange(len(runs), dtype=np.int32), lengths)[order]
    for at in range(1, len(order), STRETCH):  # never a second copy of all strings
        merged[at : at + STRETCH, 1] = common_prefixes(rows[order[at - 1 : at + STRETCH]])[1:]
    return merged
