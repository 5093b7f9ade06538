"""Document-level statistics that distinguish prose from menus, spam and boilerplate in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from purser.llm.arrays import ngram_hashes, owners, find_run_offsets
from purser.llm.texts import NOT_LINE_END, TokenizedTexts

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "vowels": b"aeiouAEIOU",
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_feeds": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()[]{}<>",
    "bars": b"|/\\",
    "symbols": b"#$%&*+=@^_`~-",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MEMBERSHIP = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b'.!?"'))
_IS_LETTER = np.isin(np.arange(256), [*string.ascii_letters.encode(), *range(128, 256)])


def _segment_mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[offsets]) / np.maximum(
        np.diff(offsets), 1
    )


def _segment_max(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.where(
        np.diff(offsets) > 0, np.maximum.reduceat(np.append(values, 0), offsets[:-1]), 0
    )


def _repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of duplicate values and the relative frequency of the most common value."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    run_offsets = find_run_offsets(keys)
    key_bounds = np.arange(n_texts + 1) << 40
    totals = np.diff(np.searchsorted(keys, key_bounds))
    distinct_offsets = np.searchsorted(keys[run_offsets[:-1]], key_bounds)
    duplicate_counts = totals - np.diff(distinct_offsets)
    top_counts = _segment_max(np.diff(run_offsets), distinct_offsets)
    return duplicate_counts / np.maximum(totals, 1), top_counts / np.maximum(totals, 1)


def _byte_statistics(
    words: TokenizedTexts, content: np.ndarray
) -> dict[str, np.ndarray]:
    spans = zip(words.text_bounds[:-1].tolist(), (words.text_bounds[1:] - 1).tolist())
    counts = np.array(
        [np.bincount(content[start:end], minlength=256) for start, end in spans]
    )
    sizes = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    entropy = -(counts / sizes * np.log2(np.maximum(counts, 1) / sizes)).sum(axis=1)
    class_ratios = dict(zip(BYTE_CLASSES, (counts @ _BYTE_CLASS_MEMBERSHIP / sizes).T))
    return {"bytes": counts.sum(axis=1), "byte_entropy": entropy, **class_ratios}


def _word_statistics(
    words: TokenizedTexts, content: np.ndarray
) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_indices = owners(words.bounds)
    statistics = {
        "words": words.counts,
        "word_length": _segment_mean(lengths, words.bounds),
        "longest_word": _segment_max(lengths, words.bounds),
        "short_words": _segment_mean(lengths <= 3, words.bounds),
        "long_words": _segment_mean(lengths > 15, words.bounds),
        "words_starting_with_letter": _segment_mean(
            _IS_LETTER[content[words.starts]], words.bounds
        ),
        "words_ending_with_letter": _segment_mean(
            _IS_LETTER[content[words.ends - 1]], words.bounds
        ),
    }
    for n in (1, 2, 5):
        starts = words.window_starts(n)
        ratios = _repetition_ratios(
            ngram_hashes(hashes, n)[starts], text_indices[starts], len(words.counts)
        )
        statistics[f"repeated_{n}_grams"], statistics[f"top_{n}_gram"] = ratios
    return statistics


def _line_statistics(
    lines: TokenizedTexts, content: np.ndarray
) -> dict[str, np.ndarray]:
    lengths = lines.ends - lines.starts
    duplicate_ratio, top_line_ratio = _repetition_ratios(
        lines.hashes(), owners(lines.bounds), len(lines.counts)
    )
    return {
        "lines": lines.counts,
        "line_length": _segment_mean(lengths, lines.bounds),
        "longest_line": _segment_max(lengths, lines.bounds),
        "short_lines": _segment_mean(lengths < 30, lines.bounds),
        "lines_ending_sentence": _segment_mean(
            _ENDS_SENTENCE[content[lines.ends - 1]], lines.bounds
        ),
        "repeated_lines": duplicate_ratio,
        "top_line": top_line_ratio,
    }


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text values keyed by statistic name. Lengths are in bytes, and all values are 0 for an empty text."""
    words = TokenizedTexts.of(texts)
    content = np.frombuffer(words.buffer, np.uint8)
    lines = TokenizedTexts.of(texts, NOT_LINE_END)
    return (
        _byte_statistics(words, content)
        | _word_statistics(words, content)
        | _line_statistics(lines, content)
    )


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return the statistics as a float32 feature matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)
