import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import iter_text_slices, rebatch_by_key
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import SHUFFLE_CLEANUP_CONF, saved
from tallyhouse.llm.words import WORD_PATTERN, HashSet, TokenizedTexts, decode_lowercase
from tests.llm.samples import find_connected_components


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text(max_size=30).map(str.encode) | st.binary(max_size=8), max_size=5)
)
def test_tokens_match_regex_and_hashes_are_position_independent(texts):
    expected = [WORD_PATTERN.findall(decode_lowercase(text)) for text in texts]
    tokenized = TokenizedTexts(texts)
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert (
        tokenized.hashes().tolist()
        == TokenizedTexts([word.encode() for words in expected for word in words])
        .hashes()
        .tolist()
    )


def test_shingles_do_not_cross_text_boundaries():
    text_indices, hashes = TokenizedTexts([b"a b c", b"d", b"", b"A, b; c d"]).shingles(
        3
    )
    assert text_indices.tolist() == [0, 3, 3]
    assert hashes[0] == hashes[1] != hashes[2]


def test_hash_set_finds_members_only():
    hash_set = HashSet(np.array([5, 1 << 40, 9]))
    query_indices, member_indices = hash_set.find(
        np.array([9, 5 + (1 << 30), 1 << 40, 2**63], np.uint64)
    )
    assert (query_indices.tolist(), member_indices.tolist()) == ([0, 2], [1, 2])
    assert not len(HashSet(np.zeros(0)).find(np.array([0], np.uint64))[0])


def test_slices_cover_every_text_once():
    texts = [b"x" * size for size in (0, 5000, 3, 0, 900, 900, 1)]
    slices = list(iter_text_slices(pa.array(texts), 1000))
    assert [text for _, text_slice in slices for text in text_slice] == texts
    assert (
        all(texts[offset] == text_slice[0] for offset, text_slice in slices)
        and len(slices) > 2
    )


def test_rebatching_keeps_each_key_in_one_batch():
    keys = sorted(random.Random(0).choices(range(20), k=200))
    batches = [pa.record_batch({"key": keys[i : i + 17]}) for i in range(0, 200, 17)]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 25)
    ]
    assert sum(rebatched, []) == keys and len(rebatched) > 4
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-300, 300), 600)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 1400)),
    ]
    pairs += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)] * 2
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "node long, parent long"
    )
    expected = find_connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    assert dict(connected_components(edges).collect()) == {
        a: b for a, b in expected.items() if a != b
    }


def test_saved_restores_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    assert saved(spark.range(3), "numbers").count() == 3
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value
