"""Byte-aligned variable-length integers with separate control bytes (Lemire, Kurz and Rupp, 2018).

A 32-bit value takes one to four little-endian data bytes. A control byte stores ``length - 1`` for
four values, least significant bits first. Each list of values starts a new control byte.
"""

import numpy as np

from farestage.llm.arrays import sizes_to_offsets, concat_ranges

_VALUES_PER_CONTROL_BYTE = 4
_LENGTH_CODES = np.arange(256)[:, None] >> 2 * np.arange(_VALUES_PER_CONTROL_BYTE) & 3
# Lookup tables: the four byte lengths for each control byte, and the bit mask for each length.
_LENGTHS = (_LENGTH_CODES + 1).astype(np.uint8)
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
# For each length code, four packed flags marking which of a value's bytes are stored.
_STORED_BYTE_MASKS = np.tri(4, dtype=bool).view(np.uint32).ravel()


def control_sizes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes each list needs, given its number of values."""
    return (counts + _VALUES_PER_CONTROL_BYTE - 1) // _VALUES_PER_CONTROL_BYTE


def encode(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode the lists at ``offsets`` as control bytes, data bytes and per-list data offsets."""
    values = values.astype("<u4", copy=False)
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    slot_mask = _used_slot_mask(np.diff(offsets))
    slots = np.zeros(len(slot_mask), np.uint8)
    slots[slot_mask] = codes
    control = slots[0::4] | slots[1::4] << 2 | slots[2::4] << 4 | slots[3::4] << 6
    byte_mask = _STORED_BYTE_MASKS.take(codes).view(bool)
    return (
        control,
        values.view(np.uint8).compress(byte_mask),
        sizes_to_offsets(codes + 1)[offsets],
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive lists of ``counts`` values each, using lookup tables."""
    lengths = _LENGTHS.take(control, axis=0).ravel()[_used_slot_mask(counts)]
    padded = np.concatenate((data, np.zeros(4, np.uint8)))
    uint32_windows = np.ndarray(len(data), "<u4", padded, strides=1)
    return uint32_windows.take(sizes_to_offsets(lengths)[:-1]) & _MASKS.take(lengths)


def _used_slot_mask(counts: np.ndarray) -> np.ndarray:
    offsets = sizes_to_offsets(control_sizes(counts)) * _VALUES_PER_CONTROL_BYTE
    mask = np.ones(offsets[-1], bool)
    mask[concat_ranges(offsets[:-1] + counts, -counts % _VALUES_PER_CONTROL_BYTE)] = (
        False
    )
    return mask
