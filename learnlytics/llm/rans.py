"""Static range asymmetric numeral system over token ids, with interleaved lanes.

All blocks share one frequency table.  Token i of a block belongs to lane i modulo the
number of lanes, so one numpy operation codes a token of every lane.  A checkpoint
keeps the lane states and the stream position every ``CHECKPOINT`` steps; decoding can
start at any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE = 20
LANES = 1024
CHECKPOINT = 256
LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64((1 << SCALE) - 1)
_SCALE = np.uint64(SCALE)


@dataclass
class Table:
    """Frequencies that sum to ``2**SCALE``, their running sums, and the token of each slot."""

    frequency: np.ndarray
    first: np.ndarray
    token: np.ndarray


def make_table(counts: np.ndarray) -> Table:
    """Scale token counts to the table's sum; every token that occurs keeps a slot."""
    total = 1 << SCALE
    if (counts > 0).sum() > total:
        raise ValueError(f"more than {total} different tokens")
    frequency = np.maximum(counts * (total / max(int(counts.sum()), 1)), counts > 0).astype(np.int64)
    if not frequency.any():
        frequency[0] = total
    # rounding errors go to the most frequent tokens, which they change least
    order, spare = np.argsort(-frequency, kind="stable"), total - int(frequency.sum())
    frequency[order[0]] += max(spare, 0)
    for i in order:
        if spare >= 0:
            break
        take = min(-spare, int(frequency[i]) - 1, max(1, int(frequency[i]) // 2))
        frequency[i] -= take
        spare += take
    first = np.cumsum(frequency) - frequency
    token = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency)
    return Table(frequency.astype(np.uint64), first.astype(np.uint64), token)


def encode(ids: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stream of 32-bit words, lane states at each checkpoint, stream position at each checkpoint)."""
    lanes = min(LANES, max(len(ids), 1))
    state = np.full(lanes, LOW, np.uint64)
    steps = -(-len(ids) // lanes)
    words, states, written, total = [], [], [], 0
    for step in range(steps - 1, -1, -1):
        now = ids[step * lanes:(step + 1) * lanes]
        n, x = len(now), state[:len(now)]
        frequency = table.frequency[now]
        over = x >= frequency << np.uint64(63 - SCALE)
        out = x[over].astype(np.uint32)
        words.append(out)
        total += len(out)
        x = np.where(over, x >> _WORD, x)
        whole = x // frequency
        state[:n] = (whole << _SCALE) + (x - whole * frequency) + table.first[now]
        if step % CHECKPOINT == 0:
            states.append(state.copy())
            written.append(total)
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return stream, np.array(states[::-1], np.uint64).reshape(-1, lanes), total - np.array(written[::-1], np.int64)


def decode(stream: np.ndarray, states: np.ndarray, positions: np.ndarray, n_ids: int, table: Table, begin: int = 0,
           end: int | None = None) -> np.ndarray:
    """Ids ``begin`` to ``end`` of a block, starting from the checkpoint before ``begin``."""
    end = n_ids if end is None else min(end, n_ids)
    if begin >= end:
        return np.zeros(0, np.uint32)
    lanes = states.shape[1]
    mark = begin // lanes // CHECKPOINT
    state, at = states[mark].copy(), int(positions[mark])
    first = mark * CHECKPOINT
    out = []
    for step in range(first, -(-end // lanes)):
        n = min(lanes, n_ids - step * lanes)
        x = state[:n]
        slot = x & _MASK
        now = table.token[slot]
        x = table.frequency[now] * (x >> _SCALE) + slot - table.first[now]
        under = np.flatnonzero(x < LOW)
        x[under] = (x[under] << _WORD) | stream[at:at + len(under)]
        at += len(under)
        state[:n] = x
        out.append(now)
    return np.concatenate(out)[begin - first * lanes:end - first * lanes]
