"""Asymmetric numeral systems for token ids: one shared frequency table, independent blocks of interleaved lanes.

A block's ids are dealt in turn to ``LANES`` coders, which advance together. Each keeps a state of at least 2**31 and moves
32-bit words to or from its block's stream. The table's frequencies sum to 2**SLOT_BITS.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SLOT_BITS = 20
LANES = 4096
LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
#: A block keeps its coders' states after every so many steps, from which decoding can start.
CHECKPOINT_STEPS = 128


@dataclass(frozen=True)
class FrequencyTable:
    """How many of the 2**SLOT_BITS slots each token id has."""

    slots: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Share out the slots in proportion to the counts. Every id that occurs gets one at least."""
        counts = np.asarray(counts, np.float64)
        used, total = counts > 0, 1 << SLOT_BITS
        if used.sum() > total:
            raise ValueError("more token ids than slots")
        if not used.any():
            return cls(np.zeros(len(counts), np.uint64))
        slots = np.where(used, 1 + np.floor(counts / counts.sum() * (total - used.sum())), 0).astype(np.uint64)
        slots[np.argmax(counts)] += np.uint64(total - int(slots.sum()))
        return cls(slots)

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.slots, dtype=np.uint64) - self.slots

    @cached_property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.slots), dtype=np.uint32), self.slots.astype(np.int64))


@dataclass(frozen=True)
class Block:
    """An encoded block: the states to start from at each checkpoint, where its words begin, and the words."""

    n: int
    states: np.ndarray
    places: np.ndarray
    words: np.ndarray
    checksum: int


def encode(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Encode from the last id to the first, so that decoding goes forward."""
    ids = np.ascontiguousarray(ids, np.uint32)
    n, steps = len(ids), -(-len(ids) // LANES)
    slots, starts = table.slots[ids], table.starts[ids]
    state = np.full(LANES, LOW, np.uint64)
    words, states, left = [], [], []
    for step in range(steps - 1, -1, -1):
        at = slice(step * LANES, min(n, (step + 1) * LANES))
        own = state[: at.stop - at.start]
        full = own >= slots[at] << np.uint64(63 - SLOT_BITS)
        words.append((own[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        own[full] >>= WORD_BITS
        high, low = np.divmod(own, slots[at])
        own[:] = (high << np.uint64(SLOT_BITS)) + low + starts[at]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            left.append(len(words))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    written = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    places = len(stream) - written[left[::-1]] if left else np.zeros(0, np.int64)
    return Block(n, np.array(states[::-1], np.uint64).ravel(), places, stream, zlib.crc32(ids.astype("<u4").tobytes()))


def decode(block: Block, table: FrequencyTable, checkpoint: int = 0) -> np.ndarray:
    """The block's ids from a checkpoint on. A whole block is held against its checksum."""
    first = checkpoint * CHECKPOINT_STEPS * LANES
    ids = np.zeros(max(0, block.n - first), np.uint32)
    if len(ids):
        state = block.states.reshape(-1, LANES)[checkpoint].copy()
        at = int(block.places[checkpoint])
    mask = np.uint64((1 << SLOT_BITS) - 1)
    for begin in range(0, len(ids), LANES):
        own = state[: len(ids) - begin]
        slot = own & mask
        found = table.owner[slot.astype(np.int64)]
        ids[begin: begin + LANES] = found
        own[:] = table.slots[found] * (own >> np.uint64(SLOT_BITS)) + slot - table.starts[found]
        low = np.flatnonzero(own < LOW)
        if at + len(low) > len(block.words):
            raise ValueError("a token block is damaged: its words run out before its checksum")
        own[low] = (own[low] << WORD_BITS) | block.words[at: at + len(low)]
        at += len(low)
    if not checkpoint and zlib.crc32(ids.astype("<u4").tobytes()) != block.checksum:
        raise ValueError("a token block is damaged: its checksum differs")
    return ids
