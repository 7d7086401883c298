"""All addresses and numbers here are synthetic or are published examples of their formats."""

import random

import pytest

from tallyhouse.llm.pii import detect_pii, redact_pii
from tests.llm import plain
from tests.llm.samples import index_by_id, documents, get_executed_plan

FRAGMENTS = (
    *(
        "a",
        "x.y",
        "@",
        ".",
        "_",
        "-",
        " ",
        " ",
        "+",
        "(",
        ")",
        "\n",
        "é",
        "😀",
        "1",
        "25",
        "256",
        "007",
        "example.org",
    ),
    *(
        "jo@example.com",
        "10.0.0.1",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 555-0100",
        "+4930123456",
    ),
)


def detect_pii_in_texts(spark, texts):
    rows = index_by_id(detect_pii(documents(spark, texts)))
    return [rows[doc_id].pii for doc_id in range(len(texts))]


def test_required_spans_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 22 + "255.0.0.0",
        "1.2.3.4" * 3,
    ]
    for text, spans in zip(texts, detect_pii_in_texts(spark, texts), strict=True):
        assert [
            (s.kind, s.start, s.end) for s in spans if not s.optional
        ] == plain.find_pii_spans(text), text


def test_optional_spans_depend_on_checksums_and_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "DE89370400440532013000": [("iban", "DE89370400440532013000")],
        "DE88370400440532013000": [],
        "my SSN is 219-09-9999": [("ssn", "219-09-9999")],
        "shelf 219-09-9999": [],
        "call (555) 555-0100": [("local_phone", "(555) 555-0100")],
        "call about order 555-555-0100": [],
        "call +1 (555) 555-0100": [("phone", "+1 (555) 555-0100")],
        "card 4111 1111 1111 1111 12 25": [("card", "4111 1111 1111 1111")],
        "card 4111 1111 1111 1111": [("card", "4111 1111 1111 1111")],
        "card 4111 1111 1111 1112": [],
    }
    for text, spans in zip(
        expected, detect_pii_in_texts(spark, list(expected)), strict=True
    ):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected[
            text
        ]


def test_context_adjusts_score_without_dropping_required_spans(spark):
    spans_by_doc = detect_pii_in_texts(
        spark, ["Host 10.2.3.4", "see 10.2.3.4", "version 10.2.3.4"]
    )
    assert [spans[0].score for spans in spans_by_doc] == pytest.approx(
        [0.95, 0.6, 0.25]
    )


def test_handles_long_tokens_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "é jo@example.com" * 20_000,
    ]
    spans_by_doc = detect_pii_in_texts(spark, texts)
    assert [len(spans) for spans in spans_by_doc] == [0, 0, 0, 20_000] and spans_by_doc[
        3
    ][-1].end == len(texts[3])
    assert redact_pii(documents(spark, texts[3:])).first().text == "é [EMAIL]" * 20_000


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    expected = {
        None: None,
        "": "",
        "nothing in 2024": "nothing in 2024",
        "😀 jo@example.com, 10.0.0.1": "😀 [EMAIL], [IP]",
        "jo@10.0.0.1.example.org!": "[EMAIL]!",
    }
    rows = [(None, text, text) for text in expected] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, pii string")
    assert [row.text == expected[row.pii] for row in redact_pii(docs).collect()] == [
        True
    ] * 10
    assert detect_pii(docs).columns == docs.columns
    assert detect_pii(docs.limit(0)).count() == 0


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_executed_plan(redact_pii(detect_pii(docs)))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
