"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block stores 128 values as deltas from the block minimum, bit-packed at the width required by a given percentile
of the deltas. Deltas that need more bits are exceptions: their positions and high bits follow the packed data.

    base u32 | width u8 | exceptions u8 | bytes per exception u8 | 16 * width packed bytes | positions u8 | high bits

All fields are little-endian. Blocks with the same bit width are packed or unpacked in one batch.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [
        ("base", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the byte offset of each block. The last block is padded with its last value."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = bases = sorted_blocks[:, 0]
    headers["width"] = _bit_length(
        sorted_blocks[:, math.ceil(percentile / 100 * BLOCK_SIZE) - 1] - bases
    )
    deltas = blocks - bases[:, None]
    high_bits = deltas >> headers["width"][:, None]
    block_ids, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    headers["n_exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["exception_bytes"] = (
        _bit_length((sorted_blocks[:, -1] - bases) >> headers["width"]) + 7
    ) // 8

    sizes = _list_offsets(headers) + headers["n_exceptions"] * (
        1 + headers["exception_bytes"].astype(np.int64)
    )
    offsets = np.cumsum(sizes) - sizes
    data = np.zeros(sizes.sum(), np.uint8)
    _windows(data, _HEADER_DTYPE.itemsize)[offsets] = headers.view(np.uint8).reshape(
        len(blocks), -1
    )
    for width, indices in _group_by_bit_width(headers):
        _windows(data, width * BLOCK_SIZE // 8)[
            offsets[indices] + _HEADER_DTYPE.itemsize
        ] = _pack_bits(deltas[indices], width)
    _, position_offsets, high_bit_offsets, n_bytes = _exception_addresses(
        headers, offsets
    )
    data[position_offsets] = positions
    patches = high_bits[block_ids, positions]
    for byte in range(n_bytes.max(initial=0)):
        data[high_bit_offsets[n_bytes > byte] + byte] = (
            patches[n_bytes > byte] >> 8 * byte & 0xFF
        )
    return data, offsets


def decode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte ``offsets``, returning 128 values per block."""
    if not len(offsets):
        return np.zeros(0, np.uint32)
    headers = (
        _windows(data, _HEADER_DTYPE.itemsize)[offsets].ravel().view(_HEADER_DTYPE)
    )
    blocks = np.zeros((len(offsets), BLOCK_SIZE), np.uint32)
    for width, indices in _group_by_bit_width(headers):
        blocks[indices] = _unpack_bits(
            _windows(data, width * BLOCK_SIZE // 8)[
                offsets[indices] + _HEADER_DTYPE.itemsize
            ],
            width,
        )
    block_ids, position_offsets, high_bit_offsets, n_bytes = _exception_addresses(
        headers, offsets
    )
    patches = np.zeros(len(block_ids), np.uint32)
    for byte in range(n_bytes.max(initial=0)):
        patches[n_bytes > byte] |= (
            data[high_bit_offsets[n_bytes > byte] + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_ids, data[position_offsets]] |= patches << headers["width"][block_ids]
    return (blocks + headers["base"][:, None]).ravel()


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value. Every eight values fill ``width`` bytes, assembled in 64-bit words."""
    groups = (blocks & np.uint32((1 << width) - 1)).reshape(-1, 8)
    words = np.zeros((len(groups), math.ceil(width / 8)), "<u8")
    for lane in range(8):
        word, shift = divmod(lane * width, 64)
        values = groups[:, lane].astype(np.uint64)
        words[:, word] |= values << shift
        if shift + width > 64:
            words[:, word + 1] |= values >> 64 - shift
    return words.view(np.uint8)[:, :width].reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros((packed.size // width, math.ceil(width / 8)), "<u8")
    words.view(np.uint8)[:, :width] = packed.reshape(-1, width)
    groups = np.empty((len(words), 8), np.uint32)
    for lane in range(8):
        word, shift = divmod(lane * width, 64)
        values = words[:, word] >> shift
        if shift + width > 64:
            values |= words[:, word + 1] << 64 - shift
        groups[:, lane] = values & (1 << width) - 1
    return groups.reshape(-1, BLOCK_SIZE)


def _exception_addresses(
    headers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, position offset, high-bits offset and high-bits size in bytes."""
    counts = headers["n_exceptions"].astype(np.int64)
    block_ids = np.repeat(np.arange(len(headers)), counts)
    ranks = np.arange(len(block_ids)) - (np.cumsum(counts) - counts)[block_ids]
    list_offsets = (offsets + _list_offsets(headers))[block_ids]
    n_bytes = headers["exception_bytes"][block_ids]
    return (
        block_ids,
        list_offsets + ranks,
        list_offsets + counts[block_ids] + ranks * n_bytes,
        n_bytes,
    )


def _list_offsets(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * (
        BLOCK_SIZE // 8
    )


def _group_by_bit_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    widths = headers["width"]
    return [
        (int(width), np.flatnonzero(widths == width))
        for width in np.unique(widths)
        if width
    ]


def _windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row i holds the ``length`` bytes starting at offset i."""
    return sliding_window_view(data, length, writeable=data.flags.writeable)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
