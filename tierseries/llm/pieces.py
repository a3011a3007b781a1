r"""Pre-tokenize texts into the pieces within which byte-level BPE applies merges.

The splits match the standard regex used by these tokenizers::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each split depends only on a few neighbouring characters, so splitting is vectorized per batch.
"""

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tierseries.llm.ragged import Ragged

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LOOKAHEAD = 3


class PreTokenizer:
    """Splits valid UTF-8 text into pieces. Each match of ``literals`` becomes a separate piece."""

    def __init__(self, literals: Collection[bytes] = ()):
        self._classes = _character_classes()
        longest_first = sorted(literals, key=len, reverse=True)
        self._literals = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def split(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return all pieces in order, and each text's boundaries as piece indices."""
        offsets = np.append(
            np.flatnonzero(texts.values & 0xC0 != 0x80), len(texts.values)
        )
        padded = str(texts.values.data, "utf-8") + "\0" * _LOOKAHEAD
        codepoints = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        literal_spans = np.searchsorted(offsets, self._literal_ranges(texts))
        forced_splits = np.zeros(len(codepoints), bool)
        forced_splits[np.searchsorted(offsets, texts.bounds)] = True
        forced_splits[literal_spans] = True

        is_start = _find_piece_starts(
            codepoints, self._classes.take(codepoints), forced_splits
        )
        for start, end in literal_spans.tolist():
            is_start[start + 1 : end] = False
        bounds = offsets[np.flatnonzero(is_start[: len(offsets)])]
        return Ragged(texts.values, bounds), np.searchsorted(bounds, texts.bounds)

    def _literal_ranges(self, texts: Ragged) -> list[tuple[int, int]]:
        data = texts.values.data
        if not self._literals.search(data):
            return []
        return [
            match.span()
            for start, end in pairwise(texts.bounds.tolist())
            for match in self._literals.finditer(data, start, end)
        ]


def _find_piece_starts(
    codepoints: np.ndarray, classes: np.ndarray, forced_splits: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a piece. No piece crosses ``forced_splits``."""
    is_start = forced_splits.copy()
    is_start[1:] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; attach it to the word if it is a space.
    is_space = classes == _SPACE
    before_word = is_space[:-1] & ~is_space[1:] & ~forced_splits[1:]
    is_start[:-1] |= before_word
    is_start[1:] &= ~(before_word & (codepoints[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (codepoints == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, char in enumerate(suffix, 1):
            matches = matches[
                (codepoints[matches + i] == ord(char)) & ~forced_splits[matches + i]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _character_classes() -> np.ndarray:
    """Build a code point to class lookup table using the Unicode version of ``tokenizers``."""
    codepoints = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = codepoints.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        members = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars)
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return classes
