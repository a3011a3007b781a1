"""Sample a small set of suffixes that covers every repeated window, using minimizers.

A window's anchor is the start of its minimizer (the *core*): the substring with the smallest hash
among the ``n_choices`` candidates in the window. The choice depends only on the window's bytes, so
identical windows have the same minimizer at the same offset. Adjacent windows usually share an
anchor and are grouped into one span (see :class:`Stretches`).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tierseries.llm.hashing import RangeHasher
from tierseries.llm.ragged import Ragged, run_bounds, expand_ranges

_WINDOWS_PER_BATCH = 2**16
_POSITION_MASK = np.uint64(2**20 - 1)


class AnchorSettings(NamedTuple):
    """Window size in bytes (``window``) and candidate anchors per window (``n_choices``)."""

    window: int
    n_choices: int

    @property
    def core(self) -> int:
        """Minimizer length: the bytes from the anchor onward that all windows in a span contain."""
        return self.window - self.n_choices + 1


class Stretches(NamedTuple):
    """Span offsets in the flat byte buffer, with each minimizer's hash and a 16-bit span hash."""

    start: np.ndarray
    anchor: np.ndarray
    stop: np.ndarray
    core_hash: np.ndarray
    variant: np.ndarray

    def take(self, indices: np.ndarray) -> "Stretches":
        return Stretches(*(field[indices] for field in self))


def find_anchored_spans(texts: Ragged, settings: AnchorSettings) -> Iterator[Stretches]:
    """Yield bounded batches of spans that cover every window of every text exactly once."""
    window, n_choices = settings
    for offset in range(0, len(texts.values) - window + 1, _WINDOWS_PER_BATCH):
        data = texts.values[offset : offset + _WINDOWS_PER_BATCH + window - 1]
        hasher = RangeHasher(data)
        n_candidates = len(data) - settings.core + 1
        hashes = hasher(slice(n_candidates), slice(settings.core, None))
        sort_keys = hashes & ~_POSITION_MASK | np.arange(n_candidates, dtype=np.uint64)
        anchors = (_sliding_minimum(sort_keys, n_choices) & _POSITION_MASK).view(
            np.int64
        )

        first, last = texts.bounds.searchsorted([offset + 1, offset + len(data)])
        anchors[
            _boundary_crossing_windows(
                texts.bounds[first:last] - offset, window, len(anchors)
            )
        ] = -1
        bounds = run_bounds(anchors)
        is_valid = anchors[bounds[:-1]] >= 0
        start = bounds[:-1][is_valid]
        stop = bounds[1:][is_valid] + window - 1
        anchor = anchors[start]
        span_hash = (hasher(start, stop) >> np.uint64(48)).astype(np.int16)
        core_hash = hashes[anchor].view(np.int64)
        yield Stretches(
            start + offset, anchor + offset, stop + offset, core_hash, span_hash
        )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _boundary_crossing_windows(
    boundaries: np.ndarray, window: int, n_windows: int
) -> np.ndarray:
    """Return the indices of windows that cross a boundary between texts."""
    starts = np.maximum(boundaries - window + 1, np.append(0, boundaries)[:-1]).clip(
        max=n_windows
    )
    return expand_ranges(starts, boundaries.clip(max=n_windows) - starts)
