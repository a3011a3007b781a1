"""Front coding, merging and duplicate detection for sorted runs of anchored suffixes.

A sort key concatenates the suffix from an anchor to the end of its span, the bytes before the
anchor in reverse order, and the lengths of both. Each part is padded to its maximum length, so keys
sort in suffix order and equal keys mean identical spans.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tierseries.llm.anchors import AnchorSettings, Stretches
from tierseries.llm.loser_tree import merge_front_coded
from tierseries.llm.ragged import Ragged, run_bounds

_LENGTH_DTYPE = np.dtype(">u2")
MAX_WINDOW_LENGTH = np.iinfo(_LENGTH_DTYPE).max


@dataclass(frozen=True)
class SuffixRun:
    """Sorted keys, each key's longest common prefix (LCP) length with the previous key, and the
    (block, offset) at which each anchored span starts in the corpus."""

    anchoring: AnchorSettings
    keys: np.ndarray
    shared: np.ndarray
    origins: np.ndarray

    @classmethod
    def of_stretches(
        cls,
        anchoring: AnchorSettings,
        data: np.ndarray,
        spans: Stretches,
        origins: np.ndarray,
    ) -> "SuffixRun":
        """Build a sorted run from anchored spans of ``data``, which must be ordered by position."""
        window = anchoring.window
        max_before = anchoring.n_choices - 1
        padded = np.pad(data[spans.start[0] : spans.stop[-1]], max_before)
        context = sliding_window_view(padded, max_before + window)[
            spans.anchor - spans.start[0]
        ]
        n_after = spans.stop - spans.anchor
        n_before = spans.anchor - spans.start
        context *= _in_bounds_mask(anchoring, n_after, n_before)
        lengths = (
            np.column_stack([n_after, n_before]).astype(_LENGTH_DTYPE).view(np.uint8)
        )
        keys = np.hstack(
            [context[:, max_before:], context[:, :max_before][:, ::-1], lengths]
        )
        return cls.sorted(anchoring, keys, origins)

    @classmethod
    def sorted(
        cls, anchoring: AnchorSettings, keys: np.ndarray, origins: np.ndarray
    ) -> "SuffixRun":
        order = _argsort_rows(keys)
        keys = keys[order]
        return cls(anchoring, keys, _common_prefix_lengths(keys), origins[order])

    @classmethod
    def merged(cls, anchoring: AnchorSettings, runs: Sequence[pa.Table]) -> "SuffixRun":
        """Merge runs encoded by :meth:`front_coded` into a single sorted run."""
        encoded_runs = [
            zip(run["shared"].to_numpy().tolist(), run["rest"].to_numpy())
            for run in runs
        ]
        run_indices, lcp, keys = zip(*merge_front_coded(encoded_runs))
        combined = pa.concat_tables(runs)
        origins = np.empty((len(keys), 2), np.int64)
        origins[np.argsort(run_indices, kind="stable")] = np.column_stack(
            [combined["block"], combined["start"]]
        )
        keys = np.frombuffer(b"".join(keys), np.uint8).reshape(len(keys), -1)
        return cls(anchoring, keys, np.array(lcp), origins)

    def front_coded(self) -> pa.Table:
        """Front-code the run by stripping the prefix each key shares with the previous key."""
        width = self.keys.shape[1]
        tails = self.keys[np.arange(width) >= self.shared[:, None]]
        tails = Ragged.from_lengths(tails, width - self.shared).to_binary()
        columns = [self.shared.astype(np.int32), tails, *self.origins.T]
        return pa.table(columns, names=["shared", "rest", "block", "start"])

    def take(self, indices: np.ndarray) -> "SuffixRun":
        """Select rows by ascending index. The LCP of two keys is the minimum LCP between them."""
        lcp = self.shared[:0]
        if len(indices):
            lcp = np.minimum.reduceat(
                self.shared[: indices[-1] + 1], np.append(0, indices[:-1] + 1)
            )
        return SuffixRun(self.anchoring, self.keys[indices], lcp, self.origins[indices])

    def texts(self) -> Ragged:
        """Reconstruct the original bytes of each anchored span."""
        n_after, n_before = self._lengths()
        context = np.hstack(
            [self._before()[:, ::-1], self.keys[:, : self.anchoring.window]]
        )
        in_bounds = _in_bounds_mask(self.anchoring, n_after, n_before)
        return Ragged.from_lengths(context[in_bounds], n_after + n_before)

    def without_copies(self) -> tuple["SuffixRun", np.ndarray]:
        """Return the deduplicated run and the (block, start, stop) of every duplicated span."""
        equals_previous = self.shared == self.keys.shape[1]
        has_duplicate = equals_previous | np.append(equals_previous[1:], False)
        stops = self.origins[:, 1] + sum(self._lengths())
        spans = np.column_stack([self.origins, stops])[has_duplicate]
        return self.take(np.flatnonzero(~equals_previous)), spans

    def repeated_windows(self) -> np.ndarray:
        """Return the (block, start, stop) ranges covered by windows shared between anchored spans.

        Two windows that start ``shift`` bytes before their anchors are equal if their suffixes
        match for the rest of the window and their reversed prefixes match for ``shift`` bytes. Each
        condition defines contiguous groups in a sort order. All windows of an anchored span
        overlap, so its first and last repeated windows bound a single range.
        """
        same_core = self.shared >= self.anchoring.core
        run = self.take(np.flatnonzero(same_core | np.append(same_core[1:], False)))
        (window, n_choices), n_rows = self.anchoring, len(run.keys)
        n_after, n_before = run._lengths()
        reversed_prefixes = run.keys[:, window:]
        order = _argsort_rows(reversed_prefixes)
        ranks = np.argsort(order)
        prefix_lcp = _common_prefix_lengths(reversed_prefixes[order])

        min_shift = np.full(n_rows, n_choices)
        max_shift = np.full(n_rows, -1)
        for shift in range(n_choices):
            rows = np.flatnonzero((shift <= n_before) & (window - shift <= n_after))
            suffix_class = np.cumsum(run.shared < window - shift)[rows]
            prefix_class = np.cumsum(prefix_lcp < shift)[ranks[rows]]
            duplicates = rows[
                _duplicate_indices(suffix_class * (n_rows + 1) + prefix_class)
            ]
            min_shift[duplicates], max_shift[duplicates] = (
                np.minimum(min_shift[duplicates], shift),
                shift,
            )
        blocks = run.origins[:, 0]
        anchors = run.origins[:, 1] + n_before
        spans = np.column_stack(
            [blocks, anchors - max_shift, anchors - min_shift + window]
        )
        return spans[max_shift >= 0]

    def _before(self) -> np.ndarray:
        return self.keys[:, self.anchoring.window : -2 * _LENGTH_DTYPE.itemsize]

    def _lengths(self) -> np.ndarray:
        """Return each span's byte counts from the anchor onward and before the anchor."""
        return (
            self.keys[:, -2 * _LENGTH_DTYPE.itemsize :]
            .copy()
            .view(_LENGTH_DTYPE)
            .astype(np.int64)
            .T
        )


def _in_bounds_mask(
    anchoring: AnchorSettings, n_after: np.ndarray, n_before: np.ndarray
) -> np.ndarray:
    offsets = np.arange(1 - anchoring.n_choices, anchoring.window)
    return (offsets >= -n_before[:, None]) & (offsets < n_after[:, None])


def _argsort_rows(rows: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(rows)
        .view(f"V{rows.shape[1]}")
        .ravel()
        .argsort(kind="stable")
    )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once."""
    order = np.argsort(values, kind="stable")
    counts = np.diff(run_bounds(values[order]))
    return order[np.repeat(counts > 1, counts)]
