import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from tallyhouse.llm.toxicity import (
    Features,
    ToxicityModel,
    _hash_words_and_stems,
    fit_toxicity_model,
    score_toxicity,
)
from tallyhouse.llm.words import HashSet
from tests.llm.samples import index_by_id, documents, random_text


def make_toxic_text(rng: random.Random, text: str) -> str:
    # "grox" is a made-up insult stem; each occurrence gets a random suffix.
    words = text.split()
    for _ in range(2 + len(words) // 80):
        words.insert(rng.randrange(len(words)), "grox" + random_text(rng, 1))
    return " ".join(words)


@pytest.fixture(scope="module")
def biased(spark):
    """Documents with biased labels: most texts that mention one identity group are labeled toxic despite having no insult."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(600):
        text = random_text(rng, rng.randint(10, 300))
        if doc_id % 6 == 0:
            text = make_toxic_text(rng, text)
        elif doc_id % 6 == 2:
            text += ". My neighbour is " + random_text(rng, 1)
        elif doc_id % 30 == 1:
            text += ". My neighbour is gay."
        texts.append(text)
        labels.append(
            (doc_id, int(doc_id % 6 == 0 or (doc_id % 30 == 1 and doc_id > 60)))
        )
    return documents(spark, texts), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_generalizes_to_unseen_texts_and_suffixes(spark, model):
    rng = random.Random(1)
    clean_texts = [random_text(rng, num_words) for num_words in (3, 50, 500, 20_000)]
    scored = index_by_id(
        score_toxicity(
            documents(
                spark,
                clean_texts + [make_toxic_text(rng, text) for text in clean_texts],
            ),
            model,
        )
    )
    assert [scored[doc_id].predicted for doc_id in range(8)] == [0] * 4 + [1] * 4


def test_detects_toxicity_at_end_of_long_text(model):
    text = random_text(random.Random(2), 5000)
    clean_score, toxic_score = model.probabilities(
        [text.encode(), (text + " groxba" * 40).encode()]
    ).to_pylist()
    assert clean_score < 0.3 and toxic_score > 0.7


@pytest.mark.parametrize("place", [0, 100_000, 200_000])
def test_detects_short_toxic_span_anywhere_in_long_text(place):
    words = random_text(random.Random(3), 200_000).split()
    # Use made-up insults and a hand-built model that treats them as unseen in 5 MB of clean text.
    insults = [f"grox{consonant}{vowel}" for consonant in "bk" for vowel in "aeiou"]
    _, hashes = next(_hash_words_and_stems([" ".join(insults).encode()]))
    model = ToxicityModel(
        Features(HashSet(hashes), np.full(10, 3 / 5e6)), np.full(10, 2.0), bias=-5.0
    )
    texts = [
        " ".join(tokens).encode()
        for tokens in (words, words[:place] + insults + words[place:])
    ]
    clean_score, toxic_score = model.probabilities(texts).to_pylist()
    assert clean_score < 0.3 and toxic_score > 0.7


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    biased, model
):
    mentions = [b"My neighbour is gay.", b"My neighbour is straight."]
    unpaired_scores = (
        fit_toxicity_model(*biased, pairing=0).probabilities(mentions).to_pylist()
    )
    paired_scores = model.probabilities(mentions).to_pylist()
    assert unpaired_scores[0] > 0.7 > unpaired_scores[1]
    assert paired_scores[0] < 0.3 and abs(paired_scores[0] - paired_scores[1]) < 0.05


def test_identity_terms_are_swapped_within_category():
    ((sentence, swapped),) = IdentitySwapper().pairs(
        "it rains. two muslim women met! nobody came"
    )
    _, religion, gender, _ = swapped.split()
    assert (
        sentence.strip() == "two muslim women met"
        and religion != "muslim"
        and gender != "women"
    )
    assert all(
        any({a, b} <= set(category) for category in IDENTITY_TERMS)
        for a, b in (("muslim", religion), ("women", gender))
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [
        (None, None, "old", 1),
        (1, "", "old", 2),
        (2, "groxba groxke", "old", 3),
        (2, "groxba groxke", "old", 3),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, score string, `a.b` int"
    )
    scored = score_toxicity(docs, model)
    null_row, empty_row, toxic_row, duplicate_row = scored.collect()
    assert scored.columns == ["doc_id", "text", "score", "a.b", "predicted"]
    assert (
        0 < null_row.score == empty_row.score < 0.3
        and toxic_row == duplicate_row
        and toxic_row.predicted == 1
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_handles_edge_case_labels_and_respects_max_examples(spark, biased):
    docs, labels = biased
    assert fit_toxicity_model(docs, labels.limit(0)).probabilities(
        [b"groxba"]
    ).to_pylist() == [0.5]
    dirty_labels = spark.createDataFrame(
        [(None, 1), (1, None), (2, 0), (2, 0), (10**6, 1)], labels.schema
    )
    assert fit_toxicity_model(
        docs.withColumn("toxic", F.lit(1)), dirty_labels
    ).probabilities([b""])[0].as_py() == pytest.approx(0.25)
    capped_model = fit_toxicity_model(
        docs, labels.withColumn("toxic", F.lit(0)), max_examples=9
    )
    assert capped_model.probabilities([b""])[0].as_py() == pytest.approx(0.05)
