"""Brute-force reference implementations shared by several tests."""

from collections import Counter
from collections.abc import Callable, Sequence

from xxhash import xxh64_intdigest


def min_reachable_ids(ids: Sequence, is_linked: Callable[[int, int], bool]) -> list:
    """Return the smallest non-null id in each row's connected component."""
    result = {}
    for start in range(len(ids)):
        if start not in result:
            component = [start]
            for row in component:
                component += [
                    x
                    for x in range(len(ids))
                    if x not in component and is_linked(row, x)
                ]
            non_null_ids = [ids[row] for row in component if ids[row] is not None]
            result |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [result[row] for row in range(len(ids))]


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def repeat_coverage_masks(texts: Sequence[bytes], length: int) -> list[bytearray]:
    """Return a mask per text marking bytes in any ``length``-byte window that occurs elsewhere."""
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
    return masks
