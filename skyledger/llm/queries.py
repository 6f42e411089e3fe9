"""Queries that run each operator with standard parameters on the tables in a directory.

Each query takes a Spark session and the directory. Large outputs such as token ids and cleaned text
are reported as counts and digests, which makes runs easy to compare.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from skyledger.llm import bpe, quality, secrets
from skyledger.llm.corpus import read_table
from skyledger.llm.exact_dedup import find_exact_duplicates
from skyledger.llm.licenses import scan_licenses, train_license_model
from skyledger.llm.packing import pack_documents
from skyledger.llm.simhash import find_near_duplicates
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.toxicity import score_toxicity, train_toxicity_model
from skyledger.llm.vocabulary import get_tokenizer_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, plus base-rule counts and a digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.scan_secrets(read_table(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each chunk."""
    docs = read_table(spark, sf_dir)
    return pack_documents(docs, get_tokenizer_path(PACKING_VOCABULARY), with_ids=False)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, with a 20% holdout split by id."""
    docs = read_table(spark, sf_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(MULTILINGUAL_VOCABULARY)
    encoded = bpe.encode(read_table(spark, sf_dir), tokenizer_path, offsets=False)
    return bpe.decode(encoded, tokenizer_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule and whether it is kept."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    is_short, is_repetitive = (
        rule.rejects(*map(col, rule.measures)) for rule in quality.BASE_RULES
    )
    results = quality.evaluate_quality(read_table(spark, sf_dir), report=metrics)
    return results.select(
        "doc_id", *metrics, (is_short | is_repetitive).alias("base_failed"), "kept"
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    cleaned = remove_repeated_passages(read_table(spark, sf_dir), window=50)
    kept_sha256 = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The largest id in each group is kept."""
    return find_exact_duplicates(read_table(spark, sf_dir)).drop("row_key")


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its component at Hamming radius 3."""
    results = find_near_duplicates(read_table(spark, sf_dir), shingle_words=3, radius=3)
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return results.select("doc_id", fingerprint, "component_id", "kept")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's confirmed license families and paragraphs classified as notices."""
    docs = read_table(spark, sf_dir)
    return scan_licenses(docs, train_license_model(docs))


def load_reference_query(name: str) -> str:
    """Load a DuckDB reference query from ``sql/``. It assumes ``documents`` has unique ids."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
