"""Bit-sliced Hamming search: each word operation compares one bit of 64 fingerprints."""

from collections.abc import Iterator
from functools import reduce
from itertools import zip_longest

import numpy as np

from riskloom.llm.batches import enumerate_parts

BITS = LANES = 64
PLANES_PER_STEP = 8
PROBES_AT_ONCE = 1 << 14

_NONE = np.uint64(0)
_ALL = np.uint64(2**LANES - 1)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words. Inverse of ``unpack_bits``."""
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs i < j < ends[i] within Hamming distance ``radius``.

    Fingerprints are transposed into bit planes in blocks of 64: word b of plane p holds bit p of
    every fingerprint in block b. A probe compares one fingerprint with one block.
    """
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    ).reshape(BITS, -1)
    starts = np.arange(len(fingerprints)) + 1
    n_blocks = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    all_indices, block_offsets = enumerate_parts(n_blocks)
    for batch_start in range(0, len(all_indices), PROBES_AT_ONCE):
        batch = slice(batch_start, batch_start + PROBES_AT_ONCE)
        indices = all_indices[batch]
        blocks = starts[indices] // LANES + block_offsets[batch]
        lane_masks = _lane_mask_from(starts[indices], blocks) & ~_lane_mask_from(
            ends[indices], blocks
        )
        probes, lane_masks = filter_lanes_within_radius(
            planes, fingerprints[indices], blocks, lane_masks, radius
        )
        hits, lane_indices = np.nonzero(unpack_bits(lane_masks))
        yield indices[probes][hits], blocks[probes][hits] * LANES + lane_indices


def filter_lanes_within_radius(
    planes: np.ndarray,
    fingerprints: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probes with a match within ``radius`` and their matching lane masks.

    Each lane's counter is initialized to overflow exactly when the distance exceeds the radius.
    After every ``PLANES_PER_STEP`` planes, probes whose lanes have all overflowed are pruned.
    """
    probes = np.arange(len(fingerprints))
    bit_positions = range(radius.bit_length())
    counter = [
        np.full(len(fingerprints), _NONE if radius >> bit & 1 else _ALL)
        for bit in bit_positions
    ]
    for first_plane in range(0, BITS, PLANES_PER_STEP):
        differences = [
            planes[plane][blocks] ^ (fingerprints >> plane & 1) * _ALL
            for plane in range(first_plane, first_plane + PLANES_PER_STEP)
        ]
        lane_masks = lane_masks & ~_carry_save_add(counter, differences)
        active = np.flatnonzero(lane_masks)
        probes, fingerprints, blocks, lane_masks, *counter = (
            values[active]
            for values in (probes, fingerprints, blocks, lane_masks, *counter)
        )
        if not len(active):
            break
    return probes, lane_masks


def _carry_save_add(counter: list[np.ndarray], addends: list[np.ndarray]) -> np.ndarray:
    """Add one-bit values to ``counter`` with a carry-save adder tree; return the overflow mask."""
    for bit in range(len(counter)):
        carries = []
        for left, right in zip_longest(addends[::2], addends[1::2], fillvalue=_NONE):
            partial_sum = counter[bit] ^ left
            carries.append(counter[bit] & left | partial_sum & right)
            counter[bit] = partial_sum ^ right
        addends = carries
    return reduce(np.bitwise_or, addends)


def _lane_mask_from(places: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a bitmask per block of the lanes at or after the corresponding index in ``places``."""
    n_skipped = places - blocks * LANES
    return np.where(
        n_skipped < LANES, _ALL << n_skipped.clip(0, LANES - 1).astype(np.uint64), _NONE
    )
