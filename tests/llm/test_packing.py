import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from purser.llm import subwords
from purser.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_sum_of_squares,
    tokenize_pieces,
)
from purser.llm.subwords import SubwordEncoder, read_vocabulary
from tests.helpers import frame
from tests.llm.corpus import generate_text

SNIPPETS = ["it's", "ΟΔΟΣ", "İ", "J\u030c", "12", "!?", "<|endoftext|>", *"'sS.,~"]
SNIPPETS += [*" \n\x0b\x1c\x85\0́"]


def assert_contiguous_packing(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return SubwordEncoder(
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SNIPPETS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_encoding_matches_full_text_tokenization(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), 0)
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(subwords, "CACHE_SLOTS", 8)
    monkeypatch.setattr(subwords, "CACHE_IDS", 300)
    encoder = SubwordEncoder(read_vocabulary())
    for text in (generate_text(seed, 20 * seed) for seed in [1, 1, 2, 20, 1, 3]):
        assert encoder.encode(pa.array([text]), 0)[0].tolist() == [
            *encoder.tokenizer.encode(text).ids,
            0,
        ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def placement_cost(sequence, length):
        updated_gaps = [
            gap - length * (i == sequence) for i, gap in enumerate([*gaps, 12])
        ]
        return sum(
            count**2 for gap, count in Counter(updated_gaps).items() if 0 < gap < 12
        )

    gaps = []
    for length, (sequence, offset) in zip(
        lengths, pack_sum_of_squares(np.array(lengths, int), 12)
    ):
        candidates = [i for i, gap in enumerate([*gaps, 12]) if gap >= length]
        assert sequence in candidates and placement_cost(sequence, length) == min(
            placement_cost(c, length) for c in candidates
        )
        gaps += [12] * (sequence == len(gaps)).item()
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length


def test_packed_sequences_preserve_all_tokens(docs, rows):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 2048):
            expected[
                doc_id,
                start // 2048,
                start,
                len(ids[start:][:2048]),
                ids[start:][:2048].tobytes(),
            ] += 1
    packed_df = pack_pieces(tokenize_pieces(docs))
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(piece[:5] for piece in pieces) == expected
    assert assert_contiguous_packing(pieces, 2048) == len(sequences)
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].token_ids[4 * piece.offset :][
                : 4 * piece.length
            ]
            == piece.token_ids
        )


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark):
    lengths = (
        np.random.default_rng(0).lognormal(6.2, 0.9, 6000).astype(int).clip(1, 2048)
    )
    pieces_df = frame(
        spark,
        "doc_id long, piece int, length long",
        [(n, 0, size) for n, size in enumerate(lengths)],
    )
    pieces_df = pieces_df.withColumns({"key": F.lit(1), "pool": F.lit(2)})
    packed, repartitioned = (
        sorted(pack_pieces(pieces_df.repartition(n), pool_pieces=2000).collect())
        for n in (1, 5)
    )
    assert (
        packed == repartitioned
        and assert_contiguous_packing(packed, 2048) <= 1.01 * lengths.sum() / 2048
    )


def test_duplicate_pieces_are_distributed_across_pools_and_packed_efficiently(spark):
    pieces_df = frame(
        spark, "doc_id long, piece int, length long", [(None, 0, 330)] * 1200
    )
    packed = pack_pieces(pieces_df, pool_pieces=400).collect()
    assert (
        len({piece.sequence_id >> 32 for piece in packed}) == 3
        and assert_contiguous_packing(packed, 2048) <= 202
    )


def test_packing_handles_empty_input_and_rejects_oversized_piece(spark, no_docs):
    assert pack_pieces(tokenize_pieces(no_docs)).collect() == []
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(
            frame(spark, "doc_id long, piece int, length long", [(1, 0, 11)]),
            capacity=10,
        ).collect()
