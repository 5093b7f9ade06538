import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm.texts import TokenizedTexts, iter_chunk_slices
from tests.llm import plain


@settings(deadline=None)
@given(st.lists(st.text("ab \n\x0b\0é\N{NO-BREAK SPACE}", max_size=40), max_size=6))
def test_words_and_hashes_match_reference_tokenization(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:])
    expected = [word.encode() for text in texts for word in plain.words(text)]
    word_indices = np.arange(len(tokenized.starts))
    assert tokenized.passages(word_indices, word_indices) == expected
    assert tokenized.counts.tolist() == [len(plain.words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * pos + "b" + "a" * (size - pos)
        for size in range(40)
        for pos in range(size + 1)
    ]
    assert len(set(TokenizedTexts.of(pa.array(variants)).hashes())) == len(variants)


def test_chunks_cover_all_rows_without_splitting_long_texts():
    texts = pa.array(["a" * 10, "b" * 5000, None, "c" * 10])
    assert list(iter_chunk_slices(texts, 1000)) == [slice(0, 2), slice(2, 4)]
    assert list(iter_chunk_slices(texts[:0])) == []
