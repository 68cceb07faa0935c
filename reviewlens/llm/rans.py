"""Static range asymmetric numeral system (rANS) over token ids, for many interleaved lanes at once.

Token ``t`` belongs to lane ``t % LANES``; numpy moves all lanes one step at a time. An encoded run
holds a checkpoint, the states of all lanes, every ``STEPS`` steps, so each stretch between two
checkpoints can be decoded by itself.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES, STEPS, PRECISION = 512, 256, 24
_LOW = np.uint64(1 << 31)
_HEAD = struct.Struct("<4sIIII")


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2^24, at least 1 for every id that occurs."""
    total, whole = int(counts.sum()), 1 << PRECISION
    if not total:
        return np.zeros(len(counts), np.int64)
    some = counts > 0
    spare = whole - int(some.sum())
    table = np.where(some, 1 + (counts.astype(float) / total * spare).astype(np.int64), 0)
    table[np.argmax(table)] += whole - table.sum()
    return table


def encode(ids: np.ndarray, table: np.ndarray) -> bytes:
    """Encode uint32 ids, all of which must have a frequency in ``table``."""
    frequency, start = table.astype(np.uint64), (np.cumsum(table) - table).astype(np.uint64)
    limit = frequency << np.uint64(63 - PRECISION)
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, _LOW, np.uint64)
    words, checkpoints, written = [], [], 0
    for step in range(steps - 1, -1, -1):
        symbols = ids[step * LANES:(step + 1) * LANES]
        x, f = state[:len(symbols)], frequency[symbols]
        full = x >= limit[symbols]
        out = x[full].astype(np.uint32)
        words.append(out)
        written += len(out)
        x = np.where(full, x >> np.uint64(32), x)
        high, low = np.divmod(x, f)
        state[:len(symbols)] = (high << np.uint64(PRECISION)) + low + start[symbols]
        if step % STEPS == 0:
            checkpoints.append((written, state.copy()))
    flat = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
    places = np.array([written - at for at, _ in checkpoints[::-1]], np.uint32)
    states = np.concatenate([s for _, s in checkpoints[::-1]]) if checkpoints else np.empty(0, np.uint64)
    head = _HEAD.pack(b"RANS", len(ids), len(flat), len(places), zlib.crc32(ids.astype("<u4").tobytes()))
    return head + places.astype("<u4").tobytes() + states.astype("<u8").tobytes() + flat.astype("<u4").tobytes()


def decode_stretch(data: bytes, table: np.ndarray, stretch: int) -> np.ndarray:
    """The ids between checkpoint ``stretch`` and the next one."""
    _, count, n_words, n_places, _ = _HEAD.unpack_from(data)
    at = _HEAD.size
    places = np.frombuffer(data, "<u4", n_places, at)
    state = np.frombuffer(data, "<u8", LANES, at + 4 * n_places + 8 * LANES * stretch).copy()
    words = np.frombuffer(data, "<u4", n_words, at + 4 * n_places + 8 * LANES * n_places)
    ends = np.cumsum(table)
    frequency, start = table.astype(np.uint64), (ends - table).astype(np.uint64)
    first = stretch * STEPS * LANES
    ids = np.empty(min(count - first, STEPS * LANES), np.uint32)
    at = int(places[stretch])
    for begin in range(0, len(ids), LANES):
        x = state[:min(LANES, len(ids) - begin)]
        slot = x & np.uint64((1 << PRECISION) - 1)
        symbols = np.searchsorted(ends, slot.astype(np.int64), "right")
        ids[begin:begin + len(x)] = symbols
        x[:] = frequency[symbols] * (x >> np.uint64(PRECISION)) + slot - start[symbols]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << np.uint64(32)) | words[at:at + len(short)]
        at += len(short)
    return ids


def decode(data: bytes, table: np.ndarray) -> np.ndarray:
    """All ids of an encoded run; a wrong checksum raises ValueError."""
    magic, count, _, n_places, checksum = _HEAD.unpack_from(data)
    if magic != b"RANS":
        raise ValueError("not an encoded run of token ids")
    ids = np.concatenate([decode_stretch(data, table, k) for k in range(n_places)]) if count else np.empty(0, np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("checksum of decoded token ids differs")
    return ids
