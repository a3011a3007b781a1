"""K-way merge of front-coded runs with a loser tree that skips known common prefixes.

Based on Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = -1


def merge_front_coded(
    runs: Sequence[Iterable[tuple[int, bytes]]],
) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of equal-length keys, yielding ``(run, lcp, key)``.

    Each run encodes a key as ``(lcp, suffix)``, where ``lcp`` is the length of the longest common
    prefix (LCP) with the previous key. In the output, ``lcp`` refers to the previous output key.

    Each node stores the loser of its comparison and that key's LCP with the winner. All losers on
    the path of the last output key lost to that key, and its successor's LCP with it is known from
    the run. The key with the longer LCP is therefore smaller. Bytes are compared only on a tie,
    starting after the common prefix.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)
    heads = [b""] * n_runs
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [0] * n_runs

    def advance(run: int) -> tuple[int, int]:
        lcp, suffix = next(iterators[run], (_EXHAUSTED, b""))
        heads[run] = heads[run][:lcp] + suffix
        node = run + n_runs
        while node := node >> 1:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                key, other_key = heads[run], heads[other_run]
                loser_lcps[node] = pair_lcp = _common_prefix(key, other_key, lcp)
                if pair_lcp < len(key) and other_key[pair_lcp] < key[pair_lcp]:
                    losers[node], run = run, other_run
        return run, lcp

    winner, lcp = 0, _EXHAUSTED
    for run in range(n_runs):
        winner, lcp = advance(run)
    while lcp != _EXHAUSTED:
        yield winner, lcp, heads[winner]
        winner, lcp = advance(winner)


def _common_prefix(one: bytes, other: bytes, known: int) -> int:
    if known == len(one) or one[known] != other[known]:
        return known
    diff_bits = int.from_bytes(one[known:]) ^ int.from_bytes(other[known:])
    return len(one) - (diff_bits.bit_length() + 7) // 8
