"""Summary statistics for string constants that can be merged on concatenation.

Constant folding a few lines such as ``x = x + x`` can produce a string too large to fit in memory. Its summary
has a bounded size but still accounts for every character.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import islice

_EDGE_CHARS = 256
MAX_ENTROPY_BITS = 64
# A string reaches MAX_ENTROPY_BITS with this many distinct characters, or this many repeats of one plus any other.
_ENOUGH_DISTINCT = 16
_ENOUGH_OF_ONE = 1 << MAX_ENTROPY_BITS

_PLACEHOLDER_WORD = re.compile(r"change_?me|example|placeholder|redacted", re.I)
_REPEATED_CHARACTER = re.compile(r"(.)\1*$", re.I)
_YOUR_PREFIX = re.compile(r"your[\W_]", re.I)
_SCHEME = re.compile(r"([a-z]*+)(.{0,3})", re.I | re.S)


def _cap_counts(counts: Counter[str]) -> Counter[str]:
    return Counter(
        {
            key: min(count, _ENOUGH_OF_ONE)
            for key, count in islice(counts.items(), _ENOUGH_DISTINCT)
        }
    )


@dataclass(frozen=True, slots=True)
class StringSummary:
    """A string's prefix, suffix, counts by character and class, and the three characters after its leading letters."""

    head: str
    tail: str
    characters: Counter[str]
    kinds: Counter[str]
    after_scheme: str
    has_placeholder_word: bool

    @classmethod
    def of(cls, text: str) -> StringSummary:
        counts = Counter(text)
        class_counts = Counter({char: counts[char] for char in " \n@"}, any=len(text))
        class_counts["digit"] = sum(
            count for char, count in counts.items() if char.isdigit()
        )
        class_counts["letter"] = sum(
            count for char, count in counts.items() if char.isalpha()
        )
        affixes = text[:_EDGE_CHARS], text[-_EDGE_CHARS:]
        return cls(
            *affixes,
            _cap_counts(counts),
            class_counts,
            _SCHEME.match(text)[2],
            bool(_PLACEHOLDER_WORD.search(text)),
        )

    def __add__(self, other: StringSummary) -> StringSummary:
        if not self.head:
            return other
        has_placeholder_word = self.has_placeholder_word or other.has_placeholder_word
        return StringSummary(
            (self.head + other.head)[:_EDGE_CHARS],
            (self.tail + other.tail)[-_EDGE_CHARS:],
            _cap_counts(self.characters + other.characters),
            _cap_counts(self.kinds + other.kinds),
            (
                (self.after_scheme + other.head)[:3]
                if self.after_scheme
                else other.after_scheme
            ),
            has_placeholder_word
            or bool(_PLACEHOLDER_WORD.search(self.tail + other.head)),
        )

    @property
    def bits(self) -> float:
        """The string length times its per-character Shannon entropy, capped at ``MAX_ENTROPY_BITS``."""
        length = self.characters.total()
        return min(
            -sum(
                count * math.log2(count / length) for count in self.characters.values()
            ),
            MAX_ENTROPY_BITS,
        )

    @property
    def is_placeholder(self) -> bool:
        """Whether the string looks like a placeholder.

        Matches a single repeated character, ``<...>``, "your ...", a URL without credentials, or any string
        containing a placeholder keyword.
        """
        is_single_line = self.kinds["\n"] == self.tail.endswith("\n")
        is_bracketed = self.head.startswith("<") and self.tail.endswith((">", ">\n"))
        is_masked = is_single_line and (
            is_bracketed or _REPEATED_CHARACTER.match("".join(self.characters))
        )
        is_plain_url = (
            _SCHEME.match(self.head)[1]
            and self.after_scheme == "://"
            and not self.kinds["@"]
        )
        return bool(
            is_masked
            or is_plain_url
            or _YOUR_PREFIX.match(self.head)
            or self.has_placeholder_word
        )


EMPTY_SUMMARY = StringSummary.of("")
