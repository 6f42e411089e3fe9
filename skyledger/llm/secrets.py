"""Incremental secret scanning, using a ledger to avoid rescanning content with the same rule.

Each document version is content-addressed by the SHA-256 of its text (``blob``). The ledger is a
Parquet table recording which rule versions have scanned each blob, and their findings. It stores
offsets, never the secrets themselves. A run scans only the missing (blob, rule version) pairs,
appends them, and joins the findings back to the input rows on ``blob``. Everything is Spark SQL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    flatten,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from skyledger.llm.corpus import bind_once, text_or_empty
from skyledger.llm.tables import join_groups_by_size, stored
from skyledger.sources.files import Folder
from skyledger.sources.scratch import new_scratch_path

PLACEHOLDER = "[REDACTED]"

# Taking a substring scans from the start of the string, so texts are first split into chunks.
_CHUNK_BITS = 8
_FINDING_SCHEMA = "struct<rule: string, start: int, end: int>"
_LEDGER_SCHEMA = (
    f"blob binary, scanned array<string>, findings array<{_FINDING_SCHEMA}>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. Matches whose capture ``group`` has fewer than
    ``min_length`` characters are then dropped. ``hint`` is a substring that every match contains,
    used as a prefilter to skip the regex for most documents.
    """

    kind: str
    pattern: str
    hint: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever a field that affects the rule's findings changes."""
        definition = f"{self.group} {self.min_length} {self.hint!r} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of some widely used credentials.
STANDARD_RULES = (
    *BASE_RULES,
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", hint="_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", hint="k_live_"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}", hint="AIza"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]+", hint=".eyJ"),
    SecretRule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", hint="://"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----)?",
        hint="PRIVATE KEY-----",
    ),
)


def scan_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = STANDARD_RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keys`` (such as a path and a revision) and the ``spans`` of its secrets.

    A span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Spans are sorted
    by start, then by rule order; spans of different kinds may overlap. Every input row produces one
    output row, even with null or duplicate keys, and null text has no spans. ``ledger_path`` is a
    directory that persists across runs; if omitted, a temporary ledger is used.
    """
    doc_hashes = stored(docs.select(struct(*keys).alias("keys"), _content_hash()))
    blob_spans = _find_secrets_by_blob(docs, doc_hashes, ledger_path, rules)
    spans = coalesce("spans", array()).alias("spans")
    return join_groups_by_size(
        doc_hashes, blob_spans, "blob", entries=size("spans")
    ).select("keys.*", spans)


def redact_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = STANDARD_RULES,
) -> DataFrame:
    """Replace each contiguous run of secrets with ``PLACEHOLDER``, preserving all rows and columns.

    Null texts and texts without secrets are unchanged. If ``docs`` has an ``n_chars`` column, it is
    updated to the new length for redacted rows.
    """
    blob_spans = _find_secrets_by_blob(
        docs, docs.select(_content_hash()), ledger_path, rules
    )
    rows = docs.select(struct("*").alias("row"), _content_hash())
    rows = join_groups_by_size(rows, blob_spans, "blob", entries=size("spans"))
    redacted_text = when(
        isnotnull("spans"), _redact_spans(col("row.text"), col("spans"))
    )
    redacted_row = col("row").withField("text", col("clean"))
    if length_type := dict(docs.dtypes).get("n_chars"):
        redacted_row = redacted_row.withField(
            "n_chars", length("clean").cast(length_type)
        )
    row = when(isnull("clean"), col("row")).otherwise(redacted_row)
    return (
        rows.withColumn("clean", redacted_text).select(row.alias("row")).select("row.*")
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read one row per ``blob`` scan, with the rule versions ``scanned`` and their ``findings``."""
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob")


def _find_secrets_by_blob(
    docs: DataFrame,
    doc_hashes: DataFrame,
    ledger_path: str | None,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Update the ledger and return the spans of each blob in ``doc_hashes`` that has secrets."""
    spark = docs.sparkSession
    ledger_path = ledger_path or new_scratch_path(spark)
    blobs = stored(doc_hashes.groupBy("blob").agg(count("*").alias("group_size")))
    _scan_blobs(
        _find_unscanned_blobs(docs, blobs, ledger_path, rules), rules
    ).write.mode("append").parquet(ledger_path)

    rule_order = array_position(
        lit([rule.version for rule in rules]), col("rule")
    ).cast("int")
    kind = element_at(lit([rule.kind for rule in rules]), col("order"))
    findings = read_ledger(spark, ledger_path).select("blob", inline("findings"))
    findings = findings.withColumn("order", rule_order).filter("order > 0")
    # Deduplicate with collect_set, since concurrent runs may have scanned the same blob.
    spans = sort_array(collect_set(struct("start", "order", "end", kind.alias("kind"))))
    spans = transform(spans, lambda span: span.dropFields("order")).alias("spans")
    return stored(findings.groupBy("blob").agg(spans).join(blobs, "blob"))


def _find_unscanned_blobs(
    docs: DataFrame, blobs: DataFrame, ledger_path: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one row, including the text, for each blob that has ``pending`` rule versions."""
    spark = docs.sparkSession
    contents = docs.select(_content_hash(), text_or_empty().alias("text"))
    rule_versions = lit([rule.version for rule in rules])
    if Folder(spark, ledger_path).exists():
        scanned_versions = flatten(collect_set("scanned")).alias("done")
        blobs = blobs.join(
            read_ledger(spark, ledger_path).groupBy("blob").agg(scanned_versions),
            "blob",
            "left",
        )
        pending = array_except(rule_versions, coalesce("done", array())).alias(
            "pending"
        )
        pending_blobs = stored(
            blobs.select("blob", "group_size", pending).filter(size("pending") > 0)
        )
        contents = join_groups_by_size(
            contents, pending_blobs, "blob", "inner", size("pending")
        )
    else:
        duplicate_blobs = blobs.filter("group_size > 1")
        contents = join_groups_by_size(contents, duplicate_blobs, "blob").withColumn(
            "pending", rule_versions
        )
    # Only duplicated texts are shuffled for deduplication, and each task sends at most one copy.
    has_duplicates = coalesce("group_size", lit(1)) > 1
    return contents.filter(~has_duplicates).unionByName(
        contents.filter(has_duplicates).distinct()
    )


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs with their pending rules and return the new ledger rows.

    A match's end offset is the running sum of the gap and match lengths, up to and including it.
    """
    matches = concat(
        *(_find_rule_matches(rule, col("text"), col("pending")) for rule in rules)
    )
    rows = pending_blobs.select("blob", "pending", inline_outer(matches))
    running_window = Window.partitionBy("blob", "rule").orderBy("number")
    rows = rows.repartition("blob").withColumn(
        "end", F.sum("advance").over(running_window)
    )
    finding = struct("rule", col("end") - col("length"), "end").cast(_FINDING_SCHEMA)
    findings = collect_list(when(col("passes"), finding)).alias("findings")
    return rows.groupBy("blob", col("pending").alias("scanned")).agg(findings)


def _find_rule_matches(rule: SecretRule, text: Column, pending: Column) -> Column:
    def build_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(match["whole"]).alias("length"),
            (length(match["group"]) >= rule.min_length).alias("passes"),
        )

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(full_matches))
        groups = regexp_extract_all(text, lit(rule.pattern), rule.group)
        zipped = arrays_zip(
            gaps.alias("gap"), full_matches.alias("whole"), groups.alias("group")
        )
        return when(size(full_matches) > 0, transform(zipped, build_match_struct))

    should_scan = array_contains(pending, rule.version) & text.contains(rule.hint)
    matches = bind_once(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)
    return coalesce(when(should_scan, matches), array())


def _redact_spans(text: Column, spans: Column) -> Column:
    """Redact ``spans`` by joining the gaps between them with ``PLACEHOLDER``.

    Starts and ends are sorted independently, so even when spans overlap, none covers the text
    between an end and the next start.
    """
    gaps = arrays_zip(
        array_prepend(sort_array(spans["end"]), 0).alias("start"),
        array_append(spans["start"], length(text) + 1).alias("end"),
    )
    gaps = F.filter(gaps, lambda gap, index: (gap["start"] < gap["end"]) | (index == 0))

    def build_redacted_text(chunks: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            first_chunk, last_chunk = (
                shiftright(gap[field], _CHUNK_BITS) for field in ("start", "end")
            )
            chunk_text = concat_ws(
                "", F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1)
            )
            offset = gap["start"] - shiftleft(first_chunk, _CHUNK_BITS)
            return chunk_text.substr(offset + 1, gap["end"] - gap["start"])

        return array_join(transform(gaps, extract_gap_text), PLACEHOLDER)

    return bind_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{1 << _CHUNK_BITS}}}"), 0),
        build_redacted_text,
    )
