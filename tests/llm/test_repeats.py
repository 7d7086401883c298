import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.repeats import remove_repeated_substrings
from tallyhouse.llm.suffix_order import longest_previous_factors
from tests.llm import plain
from tests.llm.samples import documents, mutate_text, random_text


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=70).map(bytes),
    st.integers(1, 80),
)
def test_longest_previous_factors_match_brute_force(data, depth):
    lengths, sources = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.arange(len(data)), depth
    )
    for pos, (length, source) in enumerate(zip(lengths, sources, strict=True)):
        assert length == max(
            (
                len(commonprefix([data[pos : pos + depth], data[prev:]]))
                for prev in range(pos)
            ),
            default=0,
        )
        assert not length or (
            source < pos and data[source : source + length] == data[pos : pos + length]
        )


@pytest.mark.parametrize(
    ("length", "keep_first", "group_bytes"),
    [
        (400, False, 1 << 20),
        (400, True, 3000),
        (50, True, 1 << 20),
        (50, False, 300),
        (3, True, 1 << 20),
    ],
)
def test_retained_bytes_match_brute_force(spark, length, keep_first, group_bytes):
    rng = random.Random(length)
    passage = random_text(rng, 130)
    line = random_text(rng, 30)
    original = random_text(rng, 600)
    texts = [
        f"{random_text(rng, rng.randrange(60))} {passage} {random_text(rng, rng.randrange(60))}"
        for _ in range(30)
    ]
    texts += [
        f"{random_text(rng, 70)}\n{line}\n{random_text(rng, 70)}" for _ in range(20)
    ]
    texts += [
        original,
        original,
        *(mutate_text(rng, original, 4) for _ in range(5)),
        random_text(rng, 90) * 3,
    ]
    min_repeat = "".join(rng.choices("abcdefgh", k=length))
    texts += [
        min_repeat,
        f"<{min_repeat}>",
        min_repeat[1:],
        min_repeat[: length // 2],
        min_repeat[length // 2 :],
    ]
    texts += [
        None,
        "",
        "a" * 3000,
        "q" * length,
        "z" * (length + 1),
        "xy" * 900,
        "😀é" * 200,
        random_text(rng, 20_000),
    ]
    rng.shuffle(texts)
    result = remove_repeated_substrings(
        documents(spark, texts),
        length=length,
        keep_first=keep_first,
        group_bytes=group_bytes,
    )
    actual = {
        row.doc_id: (bytes(row.kept), len(row.removed)) for row in result.collect()
    }
    assert actual == plain.remove_repeated_spans(
        dict(enumerate(texts)), length, keep_first
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "a repeated row")] * 2 + [
        (None, "says: a repeated row"),
        (2, None),
        (3, "one çut éone çut è"),
    ]
    docs = spark.createDataFrame(
        [(*row, 0, 0) for row in rows], "doc_id long, text string, bytes int, kept int"
    )
    actual = sorted(
        (row.doc_id or 9, row.n_bytes, row.text)
        for row in remove_repeated_substrings(docs, length=8).collect()
    )
    assert actual == [(1, 14, "a repeated row")] * 2 + [
        (2, 0, ""),
        (3, 22, "one çut é�"),
        (9, 20, "says: "),
    ]
    assert remove_repeated_substrings(docs.limit(0)).count() == 0
