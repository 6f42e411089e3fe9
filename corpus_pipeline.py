"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but the
last preserve the input columns, regardless of their names or null values. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.corpus import read_table
from skyledger.llm.exact_dedup import drop_exact_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.queries import PACKING_VOCABULARY
from skyledger.llm.secrets import redact_secrets
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.vocabulary import get_tokenizer_path
from skyledger.sources.database import Database
from skyledger.sources.scratch import discarding_intermediates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id even if rows are identical."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by SimHash (Hamming distance <= 3) and keep one lowest-id row per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the text with a placeholder, without dropping any rows."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and assign each chunk a position in a 2,048-token sequence."""
    return pack_documents(docs, get_tokenizer_path(PACKING_VOCABULARY), with_ids=False)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages, and return the last one's result.

    Each result is written as Parquet, as a table named after its stage, and read back. A run with
    the same ``store`` resumes after the last stage that finished. Without a store, the tables go to
    the shared folder and last as long as the application.
    """
    checkpoints = Database(spark, store=store)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        if not checkpoints.is_written(name):
            with discarding_intermediates(spark):
                checkpoints.replace(name, stage(spark, docs, sf_dir))
        docs = checkpoints[name]
    return docs
