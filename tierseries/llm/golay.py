"""Locality-sensitive hash keys for 64-bit fingerprints, using the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Decoding a word and its
one-bit neighbours yields at most six codewords: the nearest and five neighbouring ones. Two words
within distance 2 are both within one bit of a common word, so they share a codeword.

A fingerprint is split into three segments. For any distribution of differing bits, each segment
matches exactly, shares a codeword, or (with three or more differences) is excluded. Each such
error pattern has its own key type, so close fingerprints always share a key. At distance 2, a key
carries about 45 bits of information.
"""

from itertools import combinations, product

import numpy as np

from tierseries.llm.hashing import mix64
from tierseries.llm.ragged import Ragged

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0xC75
_LENGTH, _CHECK_BITS, _RADIUS = 23, 11, 3
_N_NEIGHBOR_CODEWORDS = 5

# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_EQUAL, _FUZZY, _LEFT_OUT = range(3)


def bit_patterns(n_bits: int, max_set_bits: int) -> list[int]:
    """Return all ``n_bits``-bit integers with at most ``max_set_bits`` bits set."""
    by_weight = (
        combinations(range(n_bits), n_set) for n_set in range(max_set_bits + 1)
    )
    return [sum(1 << bit for bit in bits) for combos in by_weight for bits in combos]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


_CHECK_BITS_BY_INDEX = _compute_syndromes(
    np.arange(1 << (_LENGTH - _CHECK_BITS)) << _CHECK_BITS
)
_CORRECTABLE_ERRORS = np.array(bit_patterns(_LENGTH, _RADIUS))
_ERROR_BY_SYNDROME = _CORRECTABLE_ERRORS[
    np.argsort(_compute_syndromes(_CORRECTABLE_ERRORS))
]


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Decode each 23-bit word to the 12 data bits of its nearest codeword."""
    syndromes = _CHECK_BITS_BY_INDEX[words >> _CHECK_BITS] ^ (
        words & ((1 << _CHECK_BITS) - 1)
    )
    return (words ^ _ERROR_BY_SYNDROME[syndromes]) >> _CHECK_BITS


def lsh_keys(fingerprints: np.ndarray, max_distance: int) -> Ragged:
    """Return each fingerprint's LSH keys. Any two within ``max_distance`` bits share a key."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    segment_probes = [
        {
            _EQUAL: [bits],
            _FUZZY: _nearby_codewords(bits, width),
            _LEFT_OUT: [np.zeros_like(bits)],
        }
        for bits, (_, width) in zip(segments, _SEGMENTS)
    ]
    keys = []
    for pattern_id, pattern in enumerate(_error_patterns(max_distance)):
        pattern_probes = [
            by_state[state] for by_state, state in zip(segment_probes, pattern)
        ]
        for indices in product(*(range(len(probes)) for probes in pattern_probes)):
            # Each side of a pair covers half the distance, so a key needs few neighbour codewords.
            if 2 * np.count_nonzero(indices) <= max_distance + 1:
                key = np.full(len(fingerprints), pattern_id, np.uint64)
                for probes, index in zip(pattern_probes, indices):
                    key = mix64(key) + probes[index].astype(np.uint64)
                keys.append(key.view(np.int64))
    keys = np.sort(np.column_stack(keys), axis=1)
    is_distinct = _differs_from_previous(keys)
    return Ragged.from_lengths(keys[is_distinct], is_distinct.sum(axis=1))


def _nearby_codewords(words: np.ndarray, width: int) -> list[np.ndarray]:
    """Return the nearest codeword, then the neighbouring ones, padded with the nearest."""
    nearest = codeword_index(words)[:, None]
    decoded = np.sort(codeword_index(words[:, None] ^ (1 << np.arange(width))), axis=1)
    neighbors = np.where(
        _differs_from_previous(decoded) & (decoded != nearest), decoded, -1
    )
    neighbors = np.sort(neighbors, axis=1)[:, -_N_NEIGHBOR_CODEWORDS:]
    return list(np.hstack([nearest, np.where(neighbors < 0, nearest, neighbors)]).T)


def _error_patterns(max_distance: int) -> list[tuple[int, ...]]:
    """Return the segment state patterns for ``max_distance`` bit errors, omitting subsumed ones."""
    patterns = {
        tuple(min((n_errors + 1) // 2, _LEFT_OUT) for n_errors in errors)
        for errors in product(range(max_distance + 1), repeat=len(_SEGMENTS))
        if sum(errors) == max_distance
    }
    return sorted(
        pattern
        for pattern in patterns
        if not any(
            np.less_equal(pattern, other).all() for other in patterns - {pattern}
        )
    )


def _differs_from_previous(rows: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(rows), 1), bool), rows[:, 1:] != rows[:, :-1]])
