import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm.mixing import (
    allocate_with_caps,
    mix_documents,
    plan_mix,
    build_source_schedule,
)
from tests.llm.samples import random_text

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"web": 5, "books": 2, None: 1, "tiny": 3}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(["web", "books", None, "unwanted"], [6, 2, 1, 1], k=300)
    regular_rows = [
        (doc_id, random_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (300, None, "web"),
        (301, " \t\n", "web"),
        (302, random_text(rng, 3000), "books"),
        (303, "two words", "tiny"),
    ]
    return [*regular_rows, *edge_cases, regular_rows[0], (None, "no id here", "web")]


def test_allocation_redistributes_excess_until_within_caps():
    assert allocate_with_caps(
        100, np.array([5.0, 2, 1, 0]), np.array([10, 50, 1000, 9])
    ).tolist() == [10, 50, 40, 0]
    assert allocate_with_caps(100, np.array([1.0, 1]), np.array([3, 0])).tolist() == [
        3,
        0,
    ]


def test_schedule_matches_bit_reversal_sequence_and_every_prefix_is_balanced(spark):
    block_counts = np.array([500, 0, 200, 1, 99])
    points = [int(f"{step:010b}"[::-1], 2) for step in range(1024)]
    streams = [
        int(np.searchsorted(block_counts.cumsum(), point, side="right"))
        for point in points
        if point < 800
    ]
    expected = [
        (position, stream, streams[:position].count(stream))
        for position, stream in enumerate(streams)
    ]
    assert (
        sorted(map(tuple, build_source_schedule(spark, block_counts).collect()))
        == expected
    )
    assert all(
        abs(rank - position * block_counts[stream] / 800) < 4
        for position, stream, rank in expected
    )


def test_sources_meet_their_targets_in_full_blocks(spark, rows):
    mix = plan_mix(
        spark.createDataFrame(rows, SCHEMA), WEIGHTS, volume=1.5, block_words=64
    )
    usage = mix.usage().collect()
    pieces = mix.pieces.collect()
    assert sorted(row.size for row in usage) == sorted(
        len((text or "").split()) for _, text, _ in rows
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    targets = {row.source: row.target for row in usage}
    sampled_words = Counter()
    for row in usage:
        sampled_words[row.source] += row.taken
    assert all(
        sampled_words[source] == round(target) for source, target in targets.items()
    )
    assert (targets["tiny"], targets["unwanted"]) == (4, 0)
    words_per_weight = max(
        targets[source] / weight for source, weight in WEIGHTS.items()
    )
    for row in usage:
        assert row.target == pytest.approx(
            min(WEIGHTS.get(row.source, 0) * words_per_weight, 2 * row.source_size)
        )
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in usage))

    blocks = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.offset == sum(blocks[piece.position])
        blocks[piece.position].append(piece.words)
    assert list(blocks) == list(range(len(blocks)))
    assert sum(sum(word_counts) != 64 for word_counts in blocks.values()) <= len(
        WEIGHTS
    )


def test_mixed_texts_contain_sampled_words_regardless_of_partitioning(spark, rows):
    def collect_mix(input_rows, num_partitions):
        docs = spark.createDataFrame(
            [(*row, "a", "b") for row in input_rows],
            f"{SCHEMA}, content string, size string",
        )
        result = mix_documents(
            docs.repartition(num_partitions), WEIGHTS, volume=1.5, block_words=64
        )
        return result.orderBy("position", "offset").collect()

    mixed_rows = collect_mix(rows, 1)
    assert mixed_rows == collect_mix(rows[::-1], 7)
    texts = {doc_id: text for doc_id, text, _ in rows}
    assert all(
        len(row.text.split()) == row.taken and texts[row.doc_id].startswith(row.text)
        for row in mixed_rows
    )
    assert any(row.taken < row.size for row in mixed_rows) and {
        row.content for row in mixed_rows
    } == {"a"}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_documents(spark.createDataFrame([], SCHEMA), WEIGHTS).count() == 0
    (row,) = (
        plan_mix(spark.createDataFrame([(1, None, None)], SCHEMA), WEIGHTS)
        .usage()
        .collect()
    )
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0, 0)
    with pytest.raises(ValueError, match="weight"):
        plan_mix(spark.createDataFrame([(1, "a", "web")], SCHEMA), {"web": -1})
