"""A toxicity classifier trained to be invariant to the identity groups a text mentions.

The model is a sparse logistic regression on how overrepresented certain words and stems are relative to clean text.
Training adds counterfactual logit pairing (Garg et al., 2019): each labelled sentence that mentions a group is paired
with the same sentence about another group, and the difference between their logits is penalised. Weights are
non-negative, so benign words cannot offset toxic ones.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    map_text_slices,
    find_run_starts,
    iter_text_slices,
    to_utf8_bytes,
)
from tallyhouse.llm.frames import checkpoint_with_metrics
from tallyhouse.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from tallyhouse.llm.words import HashSet, TokenizedTexts, decode_lowercase

STEM_LENGTHS = range(3, 11)
# Feature hashes are truncated by this many bits so that a hash and its text index fit in a single sort key.
OWNER_BITS = np.uint64(16)
COUNT_SLICE_BYTES = 1 << 20
# Additive smoothing for feature counts in clean text, and the surprisal that clean text is assumed to reach by chance.
SMOOTHING_COUNT = 3
BASELINE_SURPRISAL = 1.0
# Passages overlap by half and end at a word boundary (a non-alphanumeric ASCII character).
PASSAGE_BYTES = 1 << 14
WORD_DELIMITER_PATTERN = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
SPARSE_ROW_SCHEMA = "struct<columns: array<int>, values: array<float>>"
SOLVER_SWEEPS = 60


@dataclass(frozen=True)
class Features:
    """Vocabulary of word and stem hashes, with the per-byte frequency of each in clean text."""

    known: HashSet
    clean_rates: np.ndarray

    def subset(self, mask: np.ndarray) -> "Features":
        return Features(HashSet(self.known.hashes[mask]), self.clean_rates[mask])

    def values(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero features in COO format (rows, columns, values), sorted by row.

        Values increase with the Poisson surprisal of the count relative to clean text of the same length. Long texts
        therefore do not accumulate score from chance occurrences, but a word they use only once may be ignored.
        """
        num_features = max(len(self.clean_rates), 1)
        flat_indices = []
        for text_indices, hashes in _hash_words_and_stems(texts):
            found, columns = self.known.find(hashes)
            flat_indices.append(text_indices[found] * num_features + columns)
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, columns = np.divmod(flat_indices, num_features)
        expected = (
            self.clean_rates[columns] * np.array([len(text) for text in texts])[rows]
        )
        surprisal = (
            counts * np.log(counts / expected) - counts + expected - BASELINE_SURPRISAL
        )
        is_significant = (counts > expected) & (surprisal > 0)
        return (
            rows[is_significant],
            columns[is_significant],
            np.log1p(surprisal[is_significant]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model with one weight per feature and a bias term."""

    features: Features
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: list[bytes]) -> pa.Array:
        """Return the maximum score over each text and its passages, so that a short toxic span is not diluted.

        A text's prior odds are divided among its passages to correct for multiple comparisons; otherwise the maximum
        over many clean passages would be high by chance.
        """
        logits = self._logits(texts)
        if passages := [
            (row, passage)
            for row, text in enumerate(texts)
            for passage in _split_passages(text)
        ]:
            rows, passage_texts = map(list, zip(*passages, strict=True))
            passage_logits = np.concatenate(
                [
                    self._logits(chunk)
                    for _, chunk in iter_text_slices(pa.array(passage_texts))
                ]
            )
            np.maximum.at(
                logits, rows, passage_logits - np.log(np.bincount(rows)[rows])
            )
        return pa.array(_sigmoid(logits))

    def _logits(self, texts: list[bytes]) -> np.ndarray:
        rows, columns, values = self.features.values(texts)
        return self.bias + np.bincount(rows, values * self.weights[columns], len(texts))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_features: int = 4096,
    pairing: float = 1.0,
    sparsity: float = 0.008,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``max_examples`` labelled ids, sampled by id hash.

    Spark counts the features, selects the ``max_features`` most discriminative ones and builds at most ``max_examples``
    counterfactual pairs; only their sparse vectors are collected to the driver for fitting. ``pairing`` is the total
    weight of the pairs relative to the examples. The L1 penalty is ``sparsity`` times the square root of the number of
    examples.

    Null ids and null labels are ignored, and null text is treated as empty. Duplicate ids and texts count once, as
    toxic if any of their labels is toxic. With no examples, the model scores every text 0.5.
    """
    labels_by_id = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(label_col).cast("int") != 0).alias("toxic")
    )
    texts = docs.select(
        F.col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    sample = (
        labels_by_id.dropna()
        .join(texts, "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    distinct = (
        texts.join(F.broadcast(sample), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    metric_exprs = {
        "toxic": "count_if(toxic)",
        "clean_bytes": "sum(IF(toxic, 0, length(text) + 1))",
    }
    examples, metrics = checkpoint_with_metrics(
        distinct, "toxicity-examples", **metric_exprs
    )

    features = _select_top_features(
        examples,
        metrics["toxic"],
        metrics["rows"] - metrics["toxic"],
        metrics["clean_bytes"],
        max_features,
    )
    labelled = examples.select(
        "toxic",
        map_text_slices(
            partial(_vectorize_texts, features), SPARSE_ROW_SCHEMA, "text"
        ).alias("row"),
    )
    compute_deltas = partial(
        _counterfactual_changes, features, IdentitySwapper(identity_terms)
    )
    pairs = (
        examples.mapInArrow(compute_deltas, f"draw long, row {SPARSE_ROW_SCHEMA}")
        .orderBy("draw")
        .limit(max_examples)
    )
    weights, bias = _fit_weights(
        labelled.toArrow(),
        pairs.toArrow(),
        len(features.clean_rates),
        pairing,
        sparsity,
    )
    return ToxicityModel(features.subset(weights > 0), weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add ``score`` (0 to 1, the maximum over the text and its passages) and ``predicted`` (1 if >= ``threshold``).

    Every row is scored, including duplicates, and empty input returns an empty DataFrame. Null or empty text scores the
    same as text with no toxic words. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    score = map_text_slices(model.probabilities, "double", text_col)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _split_passages(text: bytes) -> list[bytes]:
    """Split a text into overlapping passages of about ``PASSAGE_BYTES``. Return an empty list if it fits in one."""
    boundaries = [0]
    while delimiter := WORD_DELIMITER_PATTERN.search(
        text, boundaries[-1] + PASSAGE_BYTES // 2
    ):
        boundaries.append(delimiter.start())
    ends = [*boundaries[2:], len(text)] if len(boundaries) > 2 else []
    return [text[start:end] for start, end in zip(boundaries, ends, strict=False)]


def _hash_words_and_stems(
    texts: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes per feature type. A word hashes differently from a stem with the same spelling."""
    words = TokenizedTexts(texts)
    yield words.owners, ~words.hashes() >> OWNER_BITS
    for length in STEM_LENGTHS:
        text_indices, stems = words.prefixes(length)
        yield text_indices, stems >> OWNER_BITS


def _vectorize_texts(features: Features, texts: list[bytes]) -> pa.Array:
    return _to_sparse_rows(*features.values(texts), len(texts))


def _to_sparse_rows(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
) -> pa.Array:
    arrays = [
        to_list_array(columns.astype(np.int32), rows, num_rows),
        to_list_array(values.astype(np.float32), rows, num_rows),
    ]
    return pa.StructArray.from_arrays(arrays, ["columns", "values"])


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-slice feature counts: ``toxic`` and ``clean`` document frequency, and ``uses`` in clean texts."""
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
        for offset, texts in iter_text_slices(batch["text"], COUNT_SLICE_BYTES):
            keys = [
                hashes << OWNER_BITS | text_indices.astype(np.uint64)
                for text_indices, hashes in _hash_words_and_stems(texts)
            ]
            keys, term_counts = np.unique(np.concatenate(keys), return_counts=True)
            hashes, text_indices = np.divmod(keys, np.uint64(1) << OWNER_BITS)
            starts, toxic = (
                find_run_starts(hashes),
                labels[offset + text_indices.view(np.int64)],
            )
            counts = {
                "toxic": toxic,
                "clean": 1 - toxic,
                "uses": (1 - toxic) * term_counts,
            }
            sums = {
                name: np.add.reduceat(count, starts) for name, count in counts.items()
            }
            yield pa.record_batch({"feature": hashes[starts].view(np.int64), **sums})


def _select_top_features(
    examples: DataFrame, n_toxic: int, n_clean: int, clean_bytes: int, limit: int
) -> Features:
    """Select the top features by likelihood ratio, among those at least twice as common in toxic as in clean texts."""
    if not (n_toxic and n_clean):
        return Features(HashSet(np.zeros(0)), np.zeros(0))
    counts = examples.mapInArrow(
        _count_features, "feature long, toxic long, clean long, uses long"
    ).groupBy("feature")
    counts = counts.agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean", "uses"))
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_prior = n_toxic / (n_toxic + n_clean)
    log_ratio = toxic * F.log(toxic / (toxic + clean) / toxic_prior)
    log_ratio += clean * F.log(
        F.greatest(clean, F.lit(1)) / (toxic + clean) / (1 - toxic_prior)
    )
    ranked = counts.filter(
        (toxic >= 2) & (toxic * n_clean >= clean * 2 * n_toxic)
    ).orderBy(log_ratio.desc(), "feature")
    selected = ranked.limit(limit).toArrow().sort_by("feature")
    return Features(
        HashSet(selected["feature"].to_numpy()),
        (selected["uses"].to_numpy() + SMOOTHING_COUNT) / clean_bytes,
    )


def _counterfactual_changes(
    features: Features, swapper: IdentitySwapper, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each sentence's feature deltas from swapping identity terms. The logit difference is linear in them."""
    num_features = max(len(features.clean_rates), 1)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            pairs = [
                pair for text in texts for pair in swapper.pairs(decode_lowercase(text))
            ]
            sentences = [sentence.encode() for pair in pairs for sentence in pair]
            rows, columns, values = features.values(sentences)
            flat_indices, inverse = np.unique(
                rows // 2 * num_features + columns, return_inverse=True
            )
            deltas = np.bincount(
                inverse, np.where(rows % 2, -values, values), len(flat_indices)
            )
            delta_rows = _to_sparse_rows(
                *np.divmod(flat_indices[deltas != 0], num_features),
                deltas[deltas != 0],
                len(pairs),
            )
            sample_keys = pa.array(
                [zlib.crc32(sentence) for sentence in sentences[1::2]], pa.int64()
            )
            yield pa.record_batch({"draw": sample_keys, "row": delta_rows})


def _fit_weights(
    labelled: pa.Table,
    pairs: pa.Table,
    num_features: int,
    pairing: float,
    sparsity: float,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the pairing and L1 penalties by coordinate descent, steepest coordinates first.

    Each pair is a row with no bias term and a target of 0.5. Its log loss, ``log(2 cosh(d / 2))`` for a logit
    difference ``d``, is a smooth approximation of ``|d| / 2``.
    """
    n = len(labelled)
    n_pairs = len(pairs)
    l1_penalty = sparsity * len(labelled) ** 0.5
    targets = np.concatenate([labelled["toxic"].to_numpy(), np.full(n_pairs, 0.5)])
    sample_weights = np.concatenate(
        [np.ones(n), np.full(n_pairs, pairing * n / max(n_pairs, 1))]
    )
    matrix = pa.concat_arrays(
        [labelled["row"].combine_chunks(), pairs["row"].combine_chunks()]
    )
    rows = pc.list_parent_indices(matrix.field("columns")).to_numpy()
    columns, values = (
        matrix.field(name).flatten().to_numpy() for name in ("columns", "values")
    )
    entries_by_column = np.split(
        np.argsort(columns),
        np.cumsum(np.bincount(columns, minlength=num_features))[:-1],
    )

    # A pseudocount of 0.5 per class keeps the bias finite when a class has no examples.
    bias = float(np.log((targets[:n].sum() + 0.5) / (n - targets[:n].sum() + 0.5)))
    weights = np.zeros(num_features)
    logits = np.concatenate([np.full(n, bias), np.zeros(n_pairs)])
    for _ in range(SOLVER_SWEEPS):
        gradients = (
            np.bincount(
                columns,
                (sample_weights * (_sigmoid(logits) - targets))[rows] * values,
                num_features,
            )
            + l1_penalty
        )
        for column in sorted(
            np.flatnonzero((gradients < 0) | (weights > 0)),
            key=lambda c: round(gradients[c], 6),
        ):
            column_rows = rows[entries_by_column[column]]
            column_values = values[entries_by_column[column]]
            probs = _sigmoid(logits[column_rows])
            weighted_values = sample_weights[column_rows] * column_values
            gradient = weighted_values @ (probs - targets[column_rows]) + l1_penalty
            hessian = weighted_values @ (probs * (1 - probs) * column_values) + 1e-9
            step = max(float(np.clip(-gradient / hessian, -1, 1)), -weights[column])
            weights[column] += step
            logits[column_rows] += step * column_values
        probs = _sigmoid(np.append(logits[:n], bias))
        step = float(
            np.clip(
                (targets[:n].sum() + 0.5 - probs.sum()) / (probs @ (1 - probs)), -1, 1
            )
        )
        bias += step
        logits[:n] += step
    return weights, bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
