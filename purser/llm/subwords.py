"""Encode text as subword token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from purser.llm.arrays import lengths_to_offsets, concat_ranges
from purser.llm.texts import TokenizedTexts

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Together these limit a worker's word cache to about 128 MB.
CACHE_SLOTS = 1 << 22
CACHE_IDS = 1 << 24

_ENTRY = np.dtype([("hash", np.uint64), ("start", np.int32), ("count", np.int32)])
_PROBE = "It's 42  Wörds,\n\nAnd\t(more) of them, e.g. THESE. "
# Uncached words are tokenized in batches of this size, with the separator after each word.
_WORDS_PER_CALL = 64
_SEPARATOR = "~"


def read_vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file; by default of ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


def _pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, lowercasing a leading ASCII capital and splitting off a trailing comma or period."""
    words = TokenizedTexts.of(texts)
    content = np.frombuffer(words.buffer, np.uint8).copy()
    starts = words.starts
    ends = words.ends
    capitals = starts[content.take(starts) - ord("A") < 26]
    # Skip letters that may precede a combining mark, since case affects Unicode composition.
    content[capitals[content[capitals + 1] < 0x80]] += ord("a") - ord("A")
    last_bytes = content.take(ends - 1)
    split_indices = np.flatnonzero((last_bytes == ord(".")) | (last_bytes == ord(",")))
    split_indices = split_indices[content[ends[split_indices] - 2] - ord("a") < 26]
    starts = np.insert(starts, split_indices + 1, ends[split_indices] - 1)
    ends = np.insert(ends, split_indices, ends[split_indices] - 1)
    return TokenizedTexts(
        content.tobytes(),
        words.text_bounds,
        starts,
        ends,
        np.searchsorted(starts, words.text_bounds),
    )


class SubwordEncoder:
    """Caching encoder that produces the same ids as tokenizing full texts without adding special tokens.

    A probe string detects whether the tokenizer ignores case and whitespace and splits off punctuation. If so, words
    can be encoded independently, and the token ids of recent words are held in a fixed-size cache, which makes
    encoding about ten times faster. Otherwise the encoder falls back to tokenizing full texts.
    """

    # Additive smoothing constant that models apply to every token count.
    smoothing = 0.1

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = self.tokenizer.get_vocab_size()
        probe = _PROBE + " ".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        words = _pretokenize(pa.array([probe]))
        per_word_encoding = self._tokenize(
            [word.decode() for word in words.passages(slice(None), slice(None))]
        )
        self.is_wordwise = np.array_equal(
            self._tokenize([probe])[0], per_word_encoding[0]
        )
        self.separator = self._tokenize([_SEPARATOR])[0]
        self._forget()

    def _forget(self) -> None:
        self.entries, self.ids, self.n_cached = (
            np.zeros(CACHE_SLOTS, _ENTRY),
            np.empty(CACHE_IDS, np.uint32),
            0,
        )

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _tokenize_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in batches for speed, falling back to ``_tokenize`` if any contains the separator token."""
        delimiter = f" {_SEPARATOR} "
        ids, _ = self._tokenize(
            [
                delimiter.join(batch) + delimiter
                for batch in batched(words, _WORDS_PER_CALL)
            ]
        )
        ends = np.flatnonzero(np.isin(ids, self.separator))
        if len(ends) != len(words):
            return self._tokenize(words)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def _learn(
        self, words: TokenizedTexts, positions: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Tokenize uncached words, add them to the cache and return their cache entries."""
        unique_hashes, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        new_words = words.passages(positions[first_indices], positions[first_indices])
        ids, offsets = self._tokenize_words([word.decode() for word in new_words])
        start, self.n_cached = self.n_cached, self.n_cached + len(ids)
        if self.n_cached > len(self.ids):
            self.ids = np.resize(self.ids, self.n_cached)
        self.ids[start : self.n_cached] = ids
        entries = np.rec.fromarrays(
            [unique_hashes, start + offsets[:-1], np.diff(offsets)], _ENTRY
        )
        self.entries[unique_hashes % CACHE_SLOTS] = entries
        return entries[inverse]

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.n_cached > 0.9 * CACHE_IDS:
            self._forget()
        words = _pretokenize(texts)
        hashes = words.hashes()
        entries = self.entries.take((hashes % CACHE_SLOTS).view(np.int64))
        cache_misses = np.flatnonzero(entries["hash"] != hashes)
        entries[cache_misses] = self._learn(words, cache_misses, hashes[cache_misses])
        return (
            self.ids.take(concat_ranges(entries["start"], entries["count"])),
            lengths_to_offsets(entries["count"])[words.bounds],
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        ids, offsets = (
            self._encode_words(texts)
            if self.is_wordwise
            else self._tokenize(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> SubwordEncoder:
    """Return the process-wide encoder, so that its word cache is reused across tasks."""
    # Each task is allocated one core, so the library must not start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return SubwordEncoder(vocabulary)
