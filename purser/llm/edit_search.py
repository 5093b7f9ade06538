"""Approximate search of word sequences for known passages, by word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký 2016) is a random walk over a sequence: each step emits the
current word, and a hash bit of the word and step decides whether to advance. Walks over two similar sequences diverge
at an edit and quickly realign, so a small edit distance maps to a small Hamming distance. Sampling a few positions of
the embedding then gives a locality-sensitive hash (LSH) key that similar sequences are likely to share (Zhang and
Zhang 2017), and enough independent walks make a collision nearly certain.

Walks rarely realign after a long run of deletions or insertions. Each passage is therefore indexed by both its prefix
and its suffix, one of which has at most half of the edits, and candidates are verified against the full passage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np

from purser.llm.arrays import ngram_hashes, concat_ranges, find_run_offsets

SAMPLED_POSITIONS = 4
WALKS_PER_GROUP = 16
# Passages are bucketed by length. Lengths in a bucket differ by up to this factor and share one window width.
LENGTH_STEP = 1.25
NGRAM_SIZES = (2, 3)
_CALIBRATION_TRIALS = 2000
_WINDOW_BATCH_SIZE = 1024
_END_SENTINEL = np.uint64(0)
_START_SENTINEL = np.uint64(1)


class Match(NamedTuple):
    """A match of passage number ``passage`` at words ``start:end`` of text ``row``, with ``distance`` edits."""

    row: int
    passage: int
    distance: int
    start: int
    end: int


@lru_cache(maxsize=4096)
def _build_walk_plan(
    width: int, group: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the advance-bit multiplier and the key weight (0 if not sampled) for each step and walk."""
    rng = np.random.default_rng([seed, width, group])
    n_steps = max(2 * width, SAMPLED_POSITIONS)
    multipliers, weights = rng.integers(
        1 << 64, size=(2, n_steps, WALKS_PER_GROUP), dtype=np.uint64
    ) | np.uint64(1)
    strata = np.linspace(0, n_steps, SAMPLED_POSITIONS + 1).astype(int)[:, None]
    sampled_steps = rng.integers(
        strata[:-1], strata[1:], (SAMPLED_POSITIONS, WALKS_PER_GROUP)
    )
    return multipliers, weights * (
        sampled_steps == np.arange(n_steps)[:, None, None]
    ).any(axis=1)


def compute_walk_keys(windows: np.ndarray, group: int, seed: int) -> np.ndarray:
    """Compute the LSH keys for one group of walks, with a row per walk and a column per window of word hashes."""
    n_windows, width = windows.shape
    # A walk never passes the zero end sentinel, because the advance bit is the top bit of a product with the word.
    words = np.column_stack([windows, np.full(n_windows, _END_SENTINEL)]).ravel()
    positions = np.tile(np.arange(n_windows) * (width + 1), (WALKS_PER_GROUP, 1))
    keys = np.zeros(positions.shape, np.uint64)
    for multipliers, weights in zip(*_build_walk_plan(width, group, seed)):
        emitted = words.take(positions)
        sampled_walks = np.flatnonzero(weights)
        keys[sampled_walks] += (emitted[sampled_walks] + np.uint64(1)) * weights[
            sampled_walks, None
        ]
        emitted *= multipliers[:, None]
        positions += (emitted >> 63).view(np.int64)
    return keys


def _apply_edit(
    words: np.ndarray,
    pos: np.ndarray,
    shift: np.ndarray | int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Apply one edit per row: a shift of 1 deletes the word at ``pos``, 0 replaces it and -1 inserts one before it."""
    columns = np.arange(words.shape[1])
    shifted = np.take_along_axis(
        words, (columns + shift * (columns >= pos)).clip(0, columns[-1]), axis=1
    )
    return np.where(
        (columns == pos) & (shift < 1),
        rng.integers(1, 1 << 64, pos.shape, np.uint64),
        shifted,
    )


@lru_cache(maxsize=1024)
def walk_groups_needed(width: int, n_edits: int, recall: float, seed: int) -> int:
    """Estimate by simulation how many walk groups are needed to reach ``recall`` on windows with ``n_edits`` edits.

    The target must be met for scattered edits, for a run of deletions and for a run of insertions. A text has a window
    at every word, so each run is tested with two windows: one aligned with the words before it, one with those after.
    """
    rng = np.random.default_rng([seed, width, n_edits, _CALIBRATION_TRIALS])
    shape = (_CALIBRATION_TRIALS, 1)
    originals = rng.integers(
        1, 1 << 64, (_CALIBRATION_TRIALS, width + 2 * n_edits), np.uint64
    )
    run_position, *positions = n_edits + rng.integers(0, width, (n_edits + 1, *shape))
    scenarios = [([(pos, rng.integers(-1, 2, shape)) for pos in positions], [n_edits])]
    scenarios += [
        ([(run_position, shift)] * n_edits, [n_edits, n_edits - shift * n_edits])
        for shift in (1, -1)
    ]
    group_counts = []
    for edits, starts in scenarios:
        edited = reduce(
            lambda words, edit: _apply_edit(words, *edit, rng), edits, originals
        )
        missed, n_groups = np.arange(_CALIBRATION_TRIALS), 0
        while len(missed) > (1 - recall) * _CALIBRATION_TRIALS:
            original_keys = compute_walk_keys(
                originals[missed, n_edits : n_edits + width], n_groups, seed
            )
            edited_keys = np.stack(
                [
                    compute_walk_keys(
                        edited[missed, start : start + width], n_groups, seed
                    )
                    for start in starts
                ]
            )
            missed, n_groups = (
                missed[(original_keys != edited_keys).all(axis=(0, 1))],
                n_groups + 1,
            )
        group_counts.append(n_groups)
    return max(group_counts)


def find_closest_span(passage: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the span of ``words`` with the minimum edit distance to ``passage``."""
    # Each DP cell packs cost * radix + start, so a single minimum selects both.
    radix = len(words) + 1
    dp_row = np.arange(radix)
    insertion_costs = np.arange(radix) * radix
    for word in passage:
        next_row = dp_row + radix
        np.minimum(
            next_row[1:], dp_row[:-1] + (words != word) * radix, out=next_row[1:]
        )
        dp_row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    return *divmod(int(dp_row.min()), radix), int(dp_row.argmin())


def _find_candidate_starts(
    hits: np.ndarray, min_hits: int, max_span: int, n_words: int
) -> np.ndarray:
    """Return the positions whose next ``max_span`` words include at least ``min_hits`` of the sorted ``hits``."""
    if min_hits < 1:
        return np.arange(n_words)
    last = hits[min_hits - 1 :]
    first = hits[: len(last)]
    previous = np.append(-1, hits)[: len(last)]
    earliest = np.maximum(last - max_span, previous) + 1
    return concat_ranges(earliest, np.maximum(first - earliest + 1, 0))


class _WindowIndex:
    """Sorted LSH keys for the prefixes and suffixes of the passages that share one window width."""

    def __init__(self, index: PassageIndex, passage_ids: np.ndarray, recall: float):
        lengths = index.lengths[passage_ids]
        max_edits = index.max_edits[passage_ids]
        min_length = int(lengths.min())
        self.reach = int((lengths + max_edits).max())
        self.seed = index.seed
        self.width = min_length // 2 if max_edits.any() else min_length
        self.n_edits = int(max_edits.max()) // 2
        # An edit changes at most n of a passage's n-grams, which gives a lower bound on the indexed n-grams in a match.
        ngram_sizes = {min(n, min_length) for n in NGRAM_SIZES}
        self.least_grams = {
            n: int((lengths - n + 1 - n * max_edits).min()) for n in ngram_sizes
        }
        self.n_groups = walk_groups_needed(self.width, self.n_edits, recall, self.seed)
        affixes = slice(self.width), slice(-self.width, None)
        keys = self._keys(
            np.stack(
                [index.passages[i][affix] for affix in affixes for i in passage_ids]
            )
        )
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.owners = passage_ids.astype(np.int32)[order % len(passage_ids)]

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                compute_walk_keys(windows, group, self.seed)
                for group in range(self.n_groups)
            ]
        )

    def collisions(
        self, words: np.ndarray, starts: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the passages that share a key with a window at one of ``starts``, as ``passage << 32 | start``."""
        rows = np.searchsorted(offsets, starts, "right") - 1
        # A text may begin partway through a passage, so also probe left-padded windows at its first word.
        padding = np.where(starts == offsets[rows], self.n_edits, 0)
        starts = concat_ranges(starts - padding, padding + 1)
        rows = np.repeat(rows, padding + 1)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            indices = starts[batch, None] + np.arange(self.width)
            row_starts = offsets[rows[batch], None]
            windows = np.where(
                indices < offsets[rows[batch] + 1, None],
                words.take(indices, mode="clip"),
                _END_SENTINEL,
            )
            windows = np.where(indices < row_starts, _START_SENTINEL, windows)
            indices = np.maximum(indices, row_starts)
            keys = self._keys(windows).ravel()
            low = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(low, mode="clip") == keys)
            counts = np.searchsorted(self.keys, keys[hits], "right") - low[hits]
            passage_ids = self.owners[concat_ranges(low[hits], counts)].astype(np.int64)
            yield np.unique(
                passage_ids << 32 | np.repeat(indices[hits % len(indices), 0], counts)
            )


class PassageIndex:
    """Index of passages given as word hashes. An ``n``-word passage allows up to ``floor(n * edit_share)`` edits."""

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        edit_share: float,
        recall: float,
        seed: int,
    ):
        self.passages, self.seed = passages, seed
        self.lengths = np.array([len(passage) for passage in passages], np.int64)
        self.max_edits = np.floor(self.lengths * edit_share + 1e-9).astype(np.int64)
        buckets, bucket_ids = np.unique(
            np.floor(np.log(self.lengths) / np.log(LENGTH_STEP)), return_inverse=True
        )
        self.classes = [
            _WindowIndex(self, np.flatnonzero(bucket_ids == bucket_id), recall)
            for bucket_id in range(len(buckets))
        ]
        # Hash table mapping each n-gram to a bitmask of the length buckets that contain it.
        self.slot_shift = 64 - max(int(self.lengths.sum() * 8).bit_length(), 8)
        self.known_grams = np.zeros(1 << 64 - self.slot_shift, np.int32)
        for passage, bucket_id in zip(passages, bucket_ids.tolist()):
            for n in self.classes[bucket_id].least_grams:
                self.known_grams[self._slots(passage, n)[: len(passage) - n + 1]] |= (
                    1 << bucket_id
                )

    def _slots(self, words: np.ndarray, n: int) -> np.ndarray:
        return (ngram_hashes(words, n) >> self.slot_shift).view(np.int64)

    def _candidates(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return all key collisions, sorted. Windows with too few indexed n-grams to match are not embedded."""
        ngram_sizes = {n for bucket in self.classes for n in bucket.least_grams}
        masks = {n: self.known_grams.take(self._slots(words, n)) for n in ngram_sizes}
        candidates = [np.empty(0, np.int64)]
        for bucket_id, bucket in enumerate(self.classes):
            candidate_starts = [
                _find_candidate_starts(
                    np.flatnonzero(masks[n] & 1 << bucket_id != 0),
                    min_hits,
                    bucket.reach,
                    len(words),
                )
                for n, min_hits in bucket.least_grams.items()
            ]
            prefix_starts = reduce(np.intersect1d, candidate_starts)
            # A suffix starts at most ``reach - width`` words after the start of its prefix.
            starts = concat_ranges(
                prefix_starts,
                np.minimum(
                    np.diff(prefix_starts, append=len(words)),
                    bucket.reach - bucket.width + 1,
                ),
            )
            candidates += bucket.collisions(words, starts, offsets)
        return np.sort(np.concatenate(candidates))

    def search(self, words: np.ndarray, offsets: np.ndarray) -> list[Match]:
        """Return the best verified match of each passage in each text."""
        passage_ids, starts = np.divmod(self._candidates(words, offsets), 1 << 32)
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_large_gap = np.diff(starts, prepend=0) > self.lengths[passage_ids]
        region_offsets = find_run_offsets(passage_ids, rows, is_large_gap.cumsum())
        matches = defaultdict(list)
        for first, last in zip(region_offsets[:-1], region_offsets[1:] - 1):
            row = int(rows[first])
            passage_id = int(passage_ids[first])
            length = self.lengths[passage_ids[first]]
            low = max(starts[first] - 2 * length, offsets[row])
            high = min(starts[last] + 2 * length, offsets[row + 1])
            distance, start, end = find_closest_span(
                self.passages[passage_id], words[low:high]
            )
            if distance <= self.max_edits[passage_id]:
                offset = int(low - offsets[row])
                matches[row, passage_id].append(
                    Match(row, passage_id, distance, offset + start, offset + end)
                )
        return sorted(map(min, matches.values()))
