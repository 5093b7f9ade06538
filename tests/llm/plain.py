"""Naive reference implementations of the corpus operators, over lists of ``(doc_id, text)``."""

import math
import re
import string
from collections import Counter

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def simhash(text, n=4):
    tokens = lower_words(text)
    shingles = (
        [tokens[i : i + n] for i in range(max(len(tokens) - n + 1, 1))]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def components(nodes, edges):
    """Return the connected components as a set of frozensets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in component_by_node.values()}


def near_duplicate_groups(fingerprints, max_distance=4):
    nodes = set(fingerprints)
    edges = (
        (a, b)
        for a in nodes
        for b in nodes
        if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    )
    return components(nodes, edges)


def deduplicate_spans(docs, n=13):
    """Return each document's words, excluding those in an n-gram that also occurs in a document with a lower id."""
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, words(text)) for doc_id, text in docs
    ]
    min_id_by_ngram = {}
    for doc_id, tokens in tokenized_docs:
        for i in range(len(tokens) - n + 1):
            ngram = tuple(tokens[i : i + n])
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    result = []
    for doc_id, tokens in tokenized_docs:
        duplicate_starts = [
            i
            for i in range(len(tokens) - n + 1)
            if min_id_by_ngram[tuple(tokens[i : i + n])] < doc_id
        ]
        duplicate_positions = {j for i in duplicate_starts for j in range(i, i + n)}
        result.append(
            [token for j, token in enumerate(tokens) if j not in duplicate_positions]
        )
    return result


def find_secret_spans(text):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def unigram_scores(training_texts, texts):
    """Return each text's token count, in-vocabulary token count and smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_text = [
        [counts[token] for token in [*lower_words(text), None]] for text in texts
    ]
    return [
        (
            len(row),
            sum(c > 0 for c in row),
            sum(math.log10((c + 0.5) / total) for c in row),
        )
        for row in counts_per_text
    ]


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between ``passage`` and any contiguous span of ``text``, both token lists."""
    row = [0] * (len(text) + 1)
    for passage_token in passage:
        next_row = [row[0] + 1]
        for j, text_token in enumerate(text):
            next_row.append(
                min(
                    row[j] + (passage_token != text_token),
                    row[j + 1] + 1,
                    next_row[j] + 1,
                )
            )
        row = next_row
    return min(row)
