"""Jaccard similarity for sets of hashes, using integer arithmetic so rounding never drops a pair."""

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import to_binary_array, mix64, offsets_to_parent_indices


def validate_percent(percent: int) -> None:
    if not (isinstance(percent, int) and 0 < percent <= 100):
        raise ValueError(
            f"the similarity must be a whole percentage from 1 to 100, not {percent}"
        )


def meets_jaccard_threshold(intersection_size, total_size, percent: int):
    """Check the threshold given two sets' intersection and summed sizes. Accepts arrays or columns."""
    return 100 * intersection_size >= percent * (total_size - intersection_size)


def set_digests(members: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an order-independent 128-bit digest of each set."""
    prefix_sums = np.zeros((2, len(members) + 1), np.uint64)
    for lane in prefix_sums:
        members = mix64(members)
        np.cumsum(members, out=lane[1:])
    return to_binary_array(
        np.diff(prefix_sums[:, offsets]).T.flatten(), 2 * np.arange(len(offsets))
    )


def parity_bitmaps(
    members: np.ndarray, offsets: np.ndarray, num_bits: int
) -> np.ndarray:
    """Return one XOR bitmap per set, as a row of 64-bit words in which each member toggles one bit.

    Shared members cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes et al., 2020). ``num_bits`` must be a power of two.
    """
    counts = np.zeros((len(offsets) - 1) * num_bits, np.uint8)
    np.add.at(
        counts,
        offsets_to_parent_indices(offsets) * num_bits
        + (members.view(np.int64) & (num_bits - 1)),
        np.uint8(1),
    )
    return np.packbits(counts & 1).view(np.uint64).reshape(-1, num_bits // 64)
