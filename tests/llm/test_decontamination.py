import random
import tracemalloc

import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import ContainmentIndex, find_benchmark_items
from tallyhouse.llm.frames import saved
from tests.llm import plain
from tests.llm.samples import documents, mutate_text, get_executed_plan, random_text

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("block_bytes", [64 << 20, 30_000])
def test_matches_equal_exact_containment(spark, block_bytes):
    rng = random.Random(0)
    items = dict(
        enumerate(
            random_text(rng, num_words)
            for num_words in [5, 6, 9, 300, *rng.choices(range(12, 90), k=30)]
        )
    )
    texts = [random_text(rng, 200) for _ in range(20)] + [
        None,
        "",
        items[0],
        f"{random_text(rng, 60_000)} {items[2]}",
    ]
    for item in items.values():
        words = item.split()
        split_item = " ".join(
            [
                *words[: len(words) // 2],
                random_text(rng, 400),
                *words[len(words) // 2 :],
            ]
        )
        for variant in (
            item,
            item.upper().replace(" ", ",\n"),
            mutate_text(rng, item, 1),
            mutate_text(rng, item, 3),
            split_item,
        ):
            texts.append(
                f"{random_text(rng, rng.randrange(500))} {variant} {random_text(rng, rng.randrange(500))}"
            )
    benchmark = spark.createDataFrame(list(items.items()), ITEM_SCHEMA)
    result = find_benchmark_items(
        documents(spark, texts), benchmark, block_bytes=block_bytes
    ).collect()
    assert len(result) == len(texts) and sum(row.contaminated for row in result) > 100
    for row in result:
        expected = plain.find_contained_items(row.text, items)
        assert dict(row.benchmark_matches) == expected and row.contaminated == bool(
            expected
        )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    question = "which of these five words"
    items = [
        (1, question),
        (1, question),
        (2, question),
        (None, question),
        (3, None),
        (4, ""),
        (5, "of these"),
    ]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    rows = [
        (None, text, "old")
        for text in (question, question, "of these", "which of", "these five words")
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, benchmark_matches string"
    ).coalesce(1)
    result = find_benchmark_items(docs, benchmark)
    matched_ids = [
        [match.item_id for match in row.benchmark_matches] for row in result.collect()
    ]
    assert matched_ids == [[None, 1, 2]] * 2 + [[]] * 3
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )
    assert not any(
        row.contaminated
        for row in find_benchmark_items(docs, benchmark.limit(0)).collect()
    )
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0


def test_memory_stays_bounded_when_items_and_windows_share_a_prefix():
    rng = random.Random(1)
    prefix = "which of the following statements about the passage is most likely true"
    items = [f"{prefix} {random_text(rng, 12)}" for _ in range(1000)]
    index = ContainmentIndex(
        range(len(items)), [item.encode() for item in items], width=5, threshold=0.8
    )
    doc_text = " ".join(f"{prefix} {random_text(rng, 12)}" for _ in range(500))
    tracemalloc.start()
    matches = index.matches(
        [doc_text.encode(), f"{doc_text} {items[7]}".encode()]
    ).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        matches == [[], [{"item_id": 7, "containment": 1.0}]] and peak_bytes < 20 << 20
    )


def test_additional_blocks_materialize_matches_without_document_text(
    spark, monkeypatch
):
    saved_dfs = []
    monkeypatch.setattr(
        decontamination,
        "saved",
        lambda df, label: saved_dfs.append(df) or saved(df, label),
    )
    rng = random.Random(2)
    items = [random_text(rng, 20) for _ in range(8)]
    rows = [
        (text, "own", "own")
        for text in (
            " ".join(items),
            " ".join(items),
            items[3],
            None,
            random_text(rng, 50),
        )
    ]
    docs = spark.createDataFrame(rows, "text string, digest string, further string")
    result = find_benchmark_items(
        docs,
        spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA),
        block_bytes=8000,
    )
    assert result.columns == [*docs.columns, "benchmark_matches", "contaminated"]
    matched_ids = sorted(
        [match.item_id for match in row.benchmark_matches] for row in result.collect()
    )
    assert matched_ids == [[], [], [*range(8)], [*range(8)], [3]]
    assert saved_dfs and not any("text" in df.columns for df in saved_dfs)
