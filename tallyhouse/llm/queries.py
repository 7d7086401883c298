"""Queries that run each operator on a full corpus table with production settings.

The corpus directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as ``NAME.parquet``.
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_benchmark_items
from tallyhouse.llm.embeddings import cluster_embeddings
from tallyhouse.llm.language import fit_language_model, identify_language
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.pii import detect_pii
from tallyhouse.llm.repeats import remove_repeated_substrings
from tallyhouse.llm.simhash import cluster_by_simhash
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tallyhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tallyhouse.sources.scratch import create_scratch_folder

TOXICITY_THRESHOLD = 0.7
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
CONTAINMENT_PARAMS = {"shingle_words": 5, "threshold": 0.8}
MIX_PARAMS = {"volume": 1.5, "max_epochs": 2}


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def source_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out one of three folds."""
    labels = table(spark, corpus_dir, "labels").filter(~_in_fold(1, of=3))
    return fit_toxicity_model(table(spark, corpus_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = table(spark, corpus_dir, "documents")
    scored = score_toxicity(
        docs, toxicity_model(spark, corpus_dir), threshold=TOXICITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the non-optional PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    docs_with_pii = detect_pii(table(spark, corpus_dir, "documents"))
    kinds = ("email", "ip", "card", "phone")
    return docs_with_pii.select(
        "doc_id", "pii", F.expr("filter(pii, s -> NOT s.optional) AS base")
    ).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the size of the corpus."""
    mix = plan_mix(table(spark, corpus_dir, "documents"), source_weights, **MIX_PARAMS)
    return mix.usage().select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document ID in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        table(spark, corpus_dir, "documents"), **SIMHASH_PARAMS
    )
    return clusters.select("doc_id", "fingerprint", "component_id")


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its cluster, and whether it is the one to keep."""
    return cluster_embeddings(
        table(spark, corpus_dir, "embeddings"), label_col="label", threshold=0.93
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item IDs and maximum containment (0 if none)."""
    docs = table(spark, corpus_dir, "documents")
    benchmark = table(spark, corpus_dir, "benchmark")
    return find_benchmark_items(docs, benchmark, **CONTAINMENT_PARAMS).select(
        "doc_id",
        "contaminated",
        F.col("benchmark_matches.item_id").alias("item_ids"),
        F.coalesce(F.array_max("benchmark_matches.containment"), F.lit(0.0)).alias(
            "containment"
        ),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of repeated 400-byte substrings, including the first."""
    return remove_repeated_substrings(
        table(spark, corpus_dir, "documents"), length=400, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using models trained with one of four folds held out."""
    docs = table(spark, corpus_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_main_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(table(spark, corpus_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read them back and return the record metadata."""
    output_dir = archive_dir or create_scratch_folder(spark, "warc")
    write_archives(table(spark, corpus_dir, "pages"), output_dir, min_payload_bytes=0)
    records = resolve_revisits(read_archives(spark, output_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False)
    )
