"""Byte-aligned variable-length integers with separate control bytes (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. One control byte stores the lengths, minus one, of four
integers, starting from its two lowest bits. Decoding looks up each control byte in a table of 256 byte layouts.
"""

from __future__ import annotations

import numpy as np

_BYTE_LENGTHS = 1 + (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)

# For each control byte, a mask of which of its four integers' sixteen bytes are stored.
_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as control bytes and data bytes. The last group of four is zero-padded."""
    groups = np.zeros((-(-len(values) // 4), 4), "<u4")
    groups.ravel()[: len(values)] = values
    length_codes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, groups.view(np.uint8).ravel().take(_stored_byte_indices(control))


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    buffer = np.zeros(16 * len(control), np.uint8)
    buffer[_stored_byte_indices(control)] = data
    return buffer.view("<u4")[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
