"""Build a training mix from raw documents: toxicity filter, deduplication, decontamination, PII redaction, mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and the benchmark.
All stages but the last preserve the input columns, regardless of their names. Null or empty texts pass the filters,
but count as a single duplicate group and contribute nothing to the mix. Identical rows are deduplicated to one row,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import find_benchmark_items
from tallyhouse.llm.frames import saved
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.pii import redact_pii
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    model = queries.toxicity_model(spark, sf_dir)
    scored_df = score_toxicity(
        _pack_row_struct(docs), model, threshold=queries.TOXICITY_THRESHOLD
    )
    return scored_df.filter("predicted = 0").select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark_df = queries.table(spark, sf_dir, "benchmark")
    flagged_df = find_benchmark_items(
        _pack_row_struct(docs), benchmark_df, **queries.CONTAINMENT_PARAMS
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return _refresh_char_count(redact_pii(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix; ``position`` and ``offset`` define the training order."""
    return _refresh_char_count(
        mix_documents(docs, queries.source_weights, **queries.MIX_PARAMS)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so an operator's output cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
