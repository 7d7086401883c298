"""PII detection and redaction: regexes find candidate spans, validators check them, and context words adjust scores.

All logic is built from per-row column expressions, so there is no shuffle and no Python runs on the executors. The
patterns use possessive quantifiers and lookbehinds to keep matching linear and avoid stack overflows on very long tokens.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, rank: int, optional: boolean, end: int, kind: string, score: double>>"
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.35
# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "part",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Check that a match has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_value),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return _let(_extract_digits(match), is_valid)


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN: with its first four characters moved to the end and A-Z mapped to 10-35, it must be 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def is_valid(iban: Column) -> Column:
        rotated = F.concat(F.substring(iban, 5, 34), F.substring(iban, 1, 4))
        return F.length(iban).between(15, 34) & (
            F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
        )

    return _let(F.translate(match, " ", ""), is_valid)


def has_byte_parts(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"),
    )


def has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detection rule for one kind of PII.

    Matches are leftmost and non-overlapping; a match that fails ``validator`` is dropped without trying alternatives.
    Texts are skipped if they lack the ``marker`` character or, when no marker is set, contain no digit. An ``optional``
    span is reported only if its score, adjusted for nearby ``context`` words, meets the threshold; other spans are
    always reported.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    validator: Callable[[Column], Column] | None = None
    marker: str | None = None
    optional: bool = False


CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "write", "courriel", "correo"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        ("ip", "address", "host", "client"),
        has_byte_parts,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.75, CARD_CONTEXT_WORDS, passes_luhn),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.65,
        PHONE_CONTEXT_WORDS,
        has_phone_length,
        marker="+",
    ),
    # Fallback for card numbers next to other digits, such as an expiry date, that the greedy pattern would also consume.
    Recognizer(
        "card",
        r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])",
        0.4,
        CARD_CONTEXT_WORDS,
        passes_luhn,
        optional=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){1,6})\b",
        0.9,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        passes_mod_97,
        optional=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security"),
        optional=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        PHONE_CONTEXT_WORDS,
        optional=True,
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> Column:
    """Return the PII spans in a text, sorted by start offset and then by kind in ``recognizers`` order.

    Each span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``score`` and
    ``optional``. Spans of different kinds may overlap; identical spans from recognizers of the same kind are
    deduplicated. Null or empty text yields an empty array.
    """
    kinds = [recognizer.kind for recognizer in recognizers]

    def run_recognizers(has_digit: Column) -> Column:
        span_arrays = []
        for recognizer in recognizers:
            may_match = (
                text.contains(recognizer.marker) if recognizer.marker else has_digit
            )
            spans = _apply_recognizer(
                text, recognizer, kinds.index(recognizer.kind), threshold
            )
            span_arrays.append(
                F.when(may_match, spans).otherwise(F.array().cast(SPANS_SCHEMA))
            )
        return F.sort_array(F.concat(*span_arrays))

    def deduplicate(spans: Column) -> Column:
        def span_key(span: Column) -> Column:
            return F.array(span["start"], span["rank"], span["end"])

        distinct = F.filter(
            spans,
            lambda span, i: (i == 0)
            | (span_key(span) != span_key(F.get(spans, i - 1))),
        )
        fields = ("kind", "start", "end", "score", "optional")
        return F.transform(
            distinct,
            lambda span: F.struct(*(span[name].alias(name) for name in fields)),
        )

    return _let(_let(text.rlike("[0-9]"), run_recognizers), deduplicate)


def detect_pii(
    docs: DataFrame,
    *,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add or overwrite a ``pii`` column with the result of :func:`detect_pii_spans` on each row's full text.

    All rows are preserved, including duplicates and rows with nulls. Empty input yields empty output.
    """
    return docs.withColumn(
        "pii", detect_pii_spans(F.col(text_col).cast("string"), recognizers, threshold)
    )


def redact_pii(
    docs: DataFrame,
    *,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder that uses the first span's kind. Null, empty and PII-free texts,
    all other columns and the row count are unchanged.
    """
    text = F.col(text_col).cast("string")

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(text)

    return docs.withColumn(
        text_col, _let(detect_pii_spans(text, recognizers, threshold), redact)
    )


def _apply_recognizer(
    text: Column, recognizer: Recognizer, rank: int, threshold: float
) -> Column:
    """Return one recognizer's spans. Gaps and matches alternate, so offsets are the prefix sums of their lengths."""

    def build_spans(segments: Column) -> Column:
        matches = segments["matches"]
        gaps = segments["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            context = F.concat_ws(
                " ",
                F.right(gaps[i], F.lit(CONTEXT_CHARS)),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)),
            )
            boost = _contains_any_word(
                context, recognizer.context
            ) - _contains_any_word(context, NEGATIVE_CONTEXT_WORDS)
            score = F.greatest(
                F.lit(0.0),
                F.least(
                    F.lit(1.0), F.round(recognizer.score + CONTEXT_SCORE * boost, 2)
                ),
            )
            span = F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(recognizer.optional).alias("optional"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                score.alias("score"),
            )
            return (
                F.when(recognizer.validator(matches[i]), span)
                if recognizer.validator
                else span
            )

        ends = _prefix_sums(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        )
        return F.filter(
            F.transform(ends, build_span),
            lambda s: s["score"] >= (threshold if recognizer.optional else 0),
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return _let(
        F.struct(
            matches.alias("matches"), F.split(text, recognizer.pattern).alias("gaps")
        ),
        build_spans,
    )


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return (
        text.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast("int")
        if words
        else F.lit(0)
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes; appending one sum at a time would copy the array for every element."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(numbers: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
        return F.aggregate(levels, numbers, scan_step)

    return _let(values, scan)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging any that overlap.

    Starts and ends are sorted independently. The text between an end and the next start is kept; a start that precedes
    that end indicates an overlap.
    """

    def build_masked_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        ends = inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def mask_span(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= ends[i],
                F.concat(slice_text(ends[i], span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, mask_span), ""),
            slice_text(F.array_max(ends), F.size(characters)),
        )

    ends = F.array_prepend(
        F.sort_array(F.transform(spans, lambda span: span["end"])), 0
    )
    return _let(
        F.struct(F.split(text, "").alias("characters"), ends.alias("ends")),
        build_masked_text,
    )
