import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from muletrace.llm.counts import KeyIndex
from muletrace.llm.text import CHUNK_BYTES, Texts, pieces, shingle_sets, word_count
from tests.llm.support import EDGE_CASE_TEXTS, documents, words_of

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAbé😀\x00 \n", max_size=40), max_size=8)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_map_one_to_one_to_words(texts):
    actual = Texts(pa.array(["skipped", *texts], pa.string())[1:]).words
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(actual.offsets).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(actual.hashes, expected)))
        == len(set(actual.hashes))
        == len(set(expected))
    )


@given(TEXTS_STRATEGY, st.integers(1, 4))
@settings(deadline=None)
def test_shingles_never_span_two_texts(texts, width):
    _, offsets = shingle_sets(Texts(pa.array(texts, pa.string())).words, width)
    for size, words in zip(np.diff(offsets), map(words_of, texts), strict=True):
        assert size == len(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )


def test_chunks_cover_all_texts_without_splitting_any():
    texts = ["a b" * 200_000, None, "c" * 3 * CHUNK_BYTES, "", "d"]
    sizes = [
        size
        for _, chunk in pieces(pa.array(texts))
        for size in np.diff(chunk.byte_offsets)
    ]
    assert sizes == [len(text or "") for text in texts]


def test_key_index_handles_hash_collisions():
    keys = (
        np.unique(np.random.default_rng(0).integers(-(2**63), 2**63, 30_000)) // 2 * 2
    )
    index = KeyIndex(keys, np.arange(len(keys)))
    assert (index.places(keys) == np.arange(len(keys))).all()
    assert (index.places(keys + 1) == -1).all()


def test_spark_word_count_matches_reference(spark):
    counts_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", word_count("text")
    )
    assert dict(counts_df.collect()) == {
        doc_id: len(words_of(text)) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
