import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm.constants import EMPTY_SUMMARY, StringSummary

PLACEHOLDER = re.compile(
    r"(?i)^(?:(.)\1*$|<.*>$|your[\W_]|[a-z]+://[^@]*$)|change_?me|example|placeholder|redacted"
)
# Synthetic fragments of credentials and placeholders.
TEXT_FRAGMENTS = [
    *"aA7 \n<>@:/_",
    "",
    "://",
    "a" * 300,
    "exam",
    "ple",
    "your",
    "bcdefghijklmnopqrs",
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=3), max_size=4))
def test_merged_summaries_match_concatenated_string(groups):
    text = "".join(map("".join, groups))
    merged = sum(
        (sum(map(StringSummary.of, group), EMPTY_SUMMARY) for group in groups),
        EMPTY_SUMMARY,
    )
    entropy_bits = -sum(
        count * math.log2(count / len(text)) for count in Counter(text).values()
    )
    assert merged.bits == pytest.approx(min(entropy_bits, 64))
    assert merged.kinds == StringSummary.of(text).kinds
    assert merged.is_placeholder == bool(PLACEHOLDER.search(text))
