"""Byte-aligned variable-length encoding of 32-bit integers, with separate control and data streams.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018). Each value takes 1 to 4 little-endian data
bytes. A control byte stores length - 1 for four values, two bits each, lowest bits first.
"""

from __future__ import annotations

import numpy as np

GROUP = 4

_LENGTHS = ((np.arange(256)[:, None] >> (2 * np.arange(GROUP))) & 3) + 1
# Lookup tables indexed by control byte: the number of data bytes in the group, and a mask of which
# of its 16 uncompressed bytes are stored.
GROUP_BYTES = _LENGTHS.sum(axis=1)
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control and data bytes. The value count must be a multiple of ``GROUP``."""
    groups = np.ascontiguousarray(values, "<u4").reshape(-1, GROUP)
    codes = (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, groups.view(np.uint8)[_BYTE_MASKS.take(control, axis=0)]


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode values, using one table lookup per control byte to position its data bytes."""
    decoded = np.zeros((len(control), 4 * GROUP), np.uint8)
    decoded[_BYTE_MASKS.take(control, axis=0)] = data
    return decoded.view("<u4").ravel()
