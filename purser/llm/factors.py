"""Relative Lempel-Ziv parsing of a block's passages against the earlier documents in that block."""

from __future__ import annotations

import numpy as np

from purser.llm.arrays import ngram_hashes, owners, find_run_offsets, find_true_runs

_INITIAL_STRIDE = 16


class ReferenceBlock:
    """Passages stored as word hashes delimited by ``offsets``, with an index of each window's earliest occurrence.

    ``doc_ids`` holds each passage's document id, and ``starts`` the positions of the windows to index and parse.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        window: int,
    ):
        self.words = words
        self.bounds = offsets
        self.window = window
        self.passage = owners(offsets)
        self.window_hashes = ngram_hashes(words, window)
        doc_rank = np.unique(doc_ids, return_inverse=True)[1][self.passage]
        sorted_starts = starts[np.argsort(self.window_hashes[starts])]
        run_offsets = find_run_offsets(self.window_hashes[sorted_starts])
        first_starts = (
            np.minimum.reduceat(
                doc_rank[sorted_starts] << 32 | sorted_starts, run_offsets[:-1]
            )
            & 0xFFFFFFFF
        )
        self.earliest = np.zeros(len(words), np.int64)
        self.earliest[sorted_starts] = np.repeat(first_starts, np.diff(run_offsets))
        self.is_copy = np.zeros(len(words), bool)
        self.is_copy[starts] = doc_rank[self.earliest[starts]] < doc_rank[starts]

    def _common_length(
        self, target: np.ndarray, source: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of positions, up to ``limit``, comparing in doubling strides."""
        lengths, active, stride = (
            np.zeros_like(target),
            np.arange(len(target)),
            _INITIAL_STRIDE,
        )
        while len(active):
            offsets = lengths[active, None] + np.arange(stride)
            target_words, source_words = (
                self.words.take(pos[active, None] + offsets, mode="clip")
                for pos in (target, source)
            )
            stop_mask = (target_words != source_words) | (
                offsets >= limit[active, None]
            )
            is_done = stop_mask.any(axis=1)
            lengths[active] += np.where(is_done, stop_mask.argmax(axis=1), stride)
            active, stride = active[~is_done], 2 * stride
        return lengths

    def factors(self) -> np.ndarray:
        """Return the start, length and source position (three rows) of the factors at least one window long.

        A factor starts at a window that occurs in an earlier document and is extended word by word while it matches
        that document. The next factor starts where it ends. Greedy parsing alone would miss a duplicate window that
        spans this boundary, so when no factor starts at the boundary, the parser backtracks to the last such
        window. The factors therefore cover exactly the words of all duplicate windows.
        """
        factor_batches = [np.empty((3, 0), np.int64)]
        cursor, run_end = find_true_runs(self.is_copy)
        last = run_end - 1
        while len(cursor):
            source = self.earliest[cursor]
            limit = np.minimum(
                last + self.window - cursor,
                self.bounds[self.passage[source] + 1] - source,
            )
            length = self._common_length(cursor, source, limit)
            is_match = length >= self.window
            factor_batches.append(np.stack([cursor, length, source])[:, is_match])
            has_more = (cursor + length < last + self.window) & (cursor < last)
            cursor = np.minimum(cursor + np.where(is_match, length, 1), last)[has_more]
            last = last[has_more]
        return np.hstack(factor_batches)
