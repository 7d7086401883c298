"""Language identification with one unigram model per language over a fixed public vocabulary.

Only the piece probabilities are learned, using expectation maximisation (Kudo, 2018). Each model scores a text by
marginalising over all segmentations, so the result does not depend on any single tokenization. Pieces never cross word
boundaries, so the likelihood factorises over words and each distinct word only needs to be scored once.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_text_slices, iter_text_slices, to_utf8_bytes
from tallyhouse.llm.frames import saved
from tallyhouse.llm.lattice import BYTE_SCALE, MAX_WORD_BYTES, Lattice, PieceTrie

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
# Bounds the model size: it is sent to every task and stores one value per language and trie node.
MAX_LANGUAGES = 250
# Weight of the uniform distribution mixed into each model, so unseen pieces get the same penalty in every language.
SMOOTHING_WEIGHT = 1e-3
COUNT_SLICE_BYTES = 8 << 20
WORDS_PER_LATTICE = 1 << 15
# Translation table that lowercases ASCII letters, keeps non-ASCII bytes and maps everything else to the separator 0.
LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``probabilities[piece, language]``, with priors given by each language's share of training documents."""

    languages: tuple[str, ...]
    priors: np.ndarray
    trie: PieceTrie
    probabilities: np.ndarray

    def weights(self) -> np.ndarray:
        return (
            self.probabilities
            * BYTE_SCALE
            ** np.minimum(self.trie.lengths, MAX_WORD_BYTES + 1).astype(float)[:, None]
        )

    def log_likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """Return the log-likelihood of each text's words, indexed by ``[text, language]``."""
        word_counts, words = _words(texts)
        text_ids = np.repeat(np.arange(len(texts)), word_counts)
        word_ids = words.indices.to_numpy()
        weights = self.weights()
        word_scores = np.zeros((len(self.languages), len(words.dictionary)))
        for start in range(0, len(words.dictionary), WORDS_PER_LATTICE):
            lattice = Lattice(
                self.trie, words.dictionary.slice(start, WORDS_PER_LATTICE)
            )
            word_scores[:, start : start + WORDS_PER_LATTICE] = lattice.log_likelihoods(
                weights
            ).T
        return np.stack(
            [
                np.bincount(text_ids, scores.take(word_ids), len(texts))
                for scores in word_scores
            ],
            axis=1,
        )

    def predictions(self, texts: list[bytes]) -> pa.Array:
        log_joint = self.log_likelihoods(texts) + np.log(self.priors)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predicted_langs = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return pa.StructArray.from_arrays([predicted_langs, posterior], ["lang", "p"])


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    vocabulary: str | None = None,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities on all words of all rows with a language label. Duplicate rows count each time.

    ``vocabulary`` is the path to a tiktoken ranks file and defaults to the multilingual one in ``TOKENIZER_DIR``. Word
    counts per language are computed once, and each EM iteration is a Spark job over those counts. Null and empty texts
    only contribute to the priors. Empty input returns a model with no languages. Raises ``ValueError`` if there are
    more than ``MAX_LANGUAGES`` languages.
    """
    trie = PieceTrie.from_ranks_file(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    labelled_df = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        to_utf8_bytes(text_col).alias("text"),
    ).dropna()
    lang_rows = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    languages = tuple(row.lang for row in lang_rows)
    doc_counts = np.array([row["count"] for row in lang_rows], float)
    uniform = (trie.is_piece / trie.is_piece.sum())[:, None]
    model = LanguageModel(
        languages,
        doc_counts / max(doc_counts.sum(), 1),
        trie,
        uniform.repeat(len(languages), axis=1),
    )

    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_words, languages), "language int, word binary, n long"
    )
    word_counts_df = saved(
        partial_counts_df.groupBy("language", "word").agg(F.sum("n").alias("n")),
        "language-words",
    )
    for _ in range(iterations):
        expected_df = word_counts_df.mapInArrow(
            partial(_compute_expected_counts, model),
            "piece long, language long, n double",
        )
        totals = (
            expected_df.groupBy("piece", "language")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros_like(model.probabilities)
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        piece_probs = (counts + uniform) / (counts.sum(axis=0) + 1)
        model = LanguageModel(
            languages,
            model.priors,
            trie,
            (1 - SMOOTHING_WEIGHT) * piece_probs + SMOOTHING_WEIGHT * uniform,
        )
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties go
    to the language that sorts first. Words longer than 63 bytes are split into several words. All rows are preserved,
    including duplicates, and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    slice_bytes = COUNT_SLICE_BYTES * 8 // max(len(model.languages), 8)
    prediction = map_text_slices(
        model.predictions, "struct<lang: string, p: double>", text_col, slice_bytes
    )
    has_letter = F.col(text_col).rlike(r"\p{L}")
    return docs.withColumns(
        {
            "lang_pred": F.when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
            "score": F.when(has_letter, prediction["p"]).otherwise(0.0),
        }
    )


def _words(texts: list[bytes]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts into words. Return the word count of each text and all words in order, dictionary-encoded."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(LETTER_BYTES), np.uint8
    )
    in_word = data != 0
    boundaries = np.flatnonzero(np.diff(in_word))
    offsets = np.append(
        np.int32(0), np.cumsum(boundaries[1::2] - boundaries[::2], dtype=np.int32)
    )
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, data[in_word]))],
    )
    word_counts = np.diff(
        np.searchsorted(
            boundaries[::2], np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
    )
    return word_counts, words.dictionary_encode()


def _count_words(
    languages: tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded_langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(encoded_langs.dictionary.to_pylist()):
            for _, texts in iter_text_slices(
                batch["text"].filter(encoded_langs.indices.to_numpy() == code),
                COUNT_SLICE_BYTES,
            ):
                words = _words(texts)[1]
                lang_ids = np.full(
                    len(words.dictionary), languages.index(lang), np.int32
                )
                yield pa.record_batch(
                    {
                        "language": lang_ids,
                        "word": words.dictionary,
                        "n": np.bincount(words.indices),
                    }
                )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the E-step on one partition of word counts."""
    weights = np.ascontiguousarray(model.weights().T)
    counts = np.zeros_like(weights)
    for batch in batches:
        lang_ids = batch["language"].to_numpy()
        for lang_id in np.unique(lang_ids):
            lang_batch = batch.filter(lang_ids == lang_id)
            counts[lang_id] += Lattice(model.trie, lang_batch["word"]).expected_counts(
                weights[lang_id], lang_batch["n"].to_numpy()
            )
    lang_ids, piece_ids = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": piece_ids, "language": lang_ids, "n": counts[lang_ids, piece_ids]}
    )
