"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np

from tallycast.llm.texts import rolling_hashes

BARRIER_TOKEN = 0
_INITIAL_SEARCH_LENGTH = 16


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping tiles as ``(pattern start, text start, length)``, longest first.

    Each pass finds the maximal matches of at least the search length among the unmarked tokens, marks them in
    descending order of length, and then halves the search length. Ties are broken by earliest position in the
    pattern, then in the text. Marked tokens are replaced with ``BARRIER_TOKEN``, which never matches.
    """
    pattern = pattern.copy()
    text = text.copy()
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        match_heap = sorted(_find_maximal_matches(pattern, text, search_length))
        while match_heap and np.count_nonzero(pattern) >= search_length:
            neg_length, pattern_start, text_start = heapq.heappop(match_heap)
            pattern_span = pattern[pattern_start : pattern_start - neg_length]
            text_span = text[text_start : text_start - neg_length]
            unmarked = (pattern_span != BARRIER_TOKEN) & (text_span != BARRIER_TOKEN)
            if unmarked.all():
                tiles.append((pattern_start, text_start, -neg_length))
                pattern_span[:] = text_span[:] = BARRIER_TOKEN
                continue
            for is_unmarked, run in groupby(range(len(unmarked)), unmarked.__getitem__):
                if is_unmarked and len(offsets := list(run)) >= search_length:
                    heapq.heappush(
                        match_heap,
                        (
                            -len(offsets),
                            pattern_start + offsets[0],
                            text_start + offsets[0],
                        ),
                    )
        if search_length == min_match or np.count_nonzero(pattern) < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: np.ndarray, text: np.ndarray, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern start, text start)`` for each match that cannot be extended at either end."""
    # The appended barrier is a sentinel for the end of the sequence and, via index -1, also for the start.
    pattern_tokens = [*pattern.tolist(), BARRIER_TOKEN]
    text_tokens = [*text.tolist(), BARRIER_TOKEN]
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for start, window_hash in _iter_unmarked_windows(pattern, search_length):
        starts_by_hash[window_hash][pattern_tokens[start - 1]].append(start)
    for text_start, window_hash in _iter_unmarked_windows(text, search_length):
        for prev_token, pattern_starts in starts_by_hash.get(window_hash, {}).items():
            if (
                prev_token != BARRIER_TOKEN
                and prev_token == text_tokens[text_start - 1]
            ):
                continue
            for pattern_start in pattern_starts:
                length = 0
                while (
                    pattern_tokens[pattern_start + length]
                    == text_tokens[text_start + length]
                    != BARRIER_TOKEN
                ):
                    length += 1
                if length >= search_length:
                    yield -length, pattern_start, text_start


def _iter_unmarked_windows(
    tokens: np.ndarray, window_size: int
) -> Iterator[tuple[int, int]]:
    hashes = rolling_hashes(tokens, window_size)
    barrier_counts = np.append(0, np.cumsum(tokens == BARRIER_TOKEN))
    starts = np.flatnonzero(
        barrier_counts[window_size:] == barrier_counts[: len(hashes)]
    )
    return zip(starts.tolist(), hashes[starts].tolist())
