"""License notice detection using a paragraph classifier, confirmed by template matching.

The classifier is a multinomial logistic regression on binary unigram and bigram features, with an
L1 penalty for sparsity. Each family is trained on its templates, augmented with word dropout and
corpus text as context. The ``unknown`` class is trained on a bounded corpus sample and on hard
negatives. A temperature and a logit offset for ``unknown`` are then calibrated on a holdout set.

The scan evaluates a single Spark SQL expression per document, so it needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.llm.corpus import sample_by_hash, bind_once, texts
from skyledger.llm.license_templates import (
    STOP_WORDS,
    HARD_NEGATIVES,
    LICENSE_TEMPLATES,
)
from skyledger.llm.tables import stored

UNKNOWN = "unknown"
SAMPLE_SIZE = 1_000
VARIANTS_PER_TEMPLATE = 40
# Percentage of a template's words dropped in each variant.
WORD_DROPOUT_PERCENT = 8
# Minimum fraction of a template's bigrams that a paragraph must contain to be confirmed.
MIN_SIMILARITY = 0.6

# A newline ends a paragraph if it follows the end of a sentence or precedes a line with no words.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r#*/]*+\n)"
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, 0.0, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """Parameters of a trained license classifier.

    ``weights`` maps each n-gram with a nonzero weight to its per-class coefficients, with
    ``unknown`` first. ``templates`` maps each family to the bigrams of its templates.
    """

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]
    temperature: float = 1.0
    unknown_offset: float = 0.0


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    sample_size: int = SAMPLE_SIZE,
) -> LicenseModel:
    """Train on ``templates``, using up to ``sample_size`` paragraphs of ``docs`` as negatives."""
    classes = [UNKNOWN, *templates]
    labeled_texts = _build_labeled_texts(
        docs.sparkSession, [HARD_NEGATIVES, *templates.values()]
    )
    words = col("words")
    template_rows = (
        labeled_texts.filter("label > 0")
        .select("label", _extract_bigrams(words), _extract_ngrams(words))
        .collect()
    )
    family_bigrams = {
        family: [
            bigrams for label, bigrams, _ in template_rows if classes[label] == family
        ]
        for family in templates
    }
    ngrams = {
        ngram for _, _, template_ngrams in template_rows for ngram in template_ngrams
    }
    vocabulary = sorted(
        ngram for ngram in ngrams if not set(ngram.split()) <= set(STOP_WORDS)
    )

    negatives = _sample_negative_paragraphs(
        docs, [bigrams for _, bigrams, _ in template_rows], sample_size
    )
    examples = stored(
        _build_training_examples(labeled_texts, negatives)
        .repartition(1)
        .sortWithinPartitions("words")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=0.0002,
        elasticNetParam=0.3,
        standardization=False,
        maxIter=40,
    )
    train_df = examples.filter("NOT held_back").withColumn(
        "ngrams", _extract_ngrams(words)
    )
    lr_model = estimator.fit(vectorizer.transform(train_df))
    ngram_coefficients = zip(
        vocabulary,
        lr_model.coefficientMatrix.toArray().T.round(3).tolist(),
        strict=True,
    )
    weights = {
        ngram: coefficients
        for ngram, coefficients in ngram_coefficients
        if any(coefficients)
    }
    model = LicenseModel(
        classes, lr_model.interceptVector.toArray().tolist(), weights, family_bigrams
    )
    return _calibrate_model(model, examples.filter("held_back"))


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``doc_id``, ``license``, all confirmed ``families`` and ``notices`` for each row.

    A notice is a paragraph whose predicted class is not ``unknown``. It has the ``paragraph``
    index, the ``family``, its ``probability``, the ``similarity`` to that family's closest template,
    and a ``confirmed`` flag based on that similarity. ``license`` is the family of the most probable
    confirmed notice, with ties going to the first. It is ``unknown`` if there is no such notice,
    including for null or empty text. Each input row yields one output row, regardless of its id.
    """
    # Every weighted n-gram contains one of these keywords, so a paragraph with none is unknown.
    keywords = sorted(
        {word for ngram in model.weights for word in ngram.split()} - set(STOP_WORDS)
    )
    templates = _json_literal(model.templates, "map<string, array<array<string>>>")

    def classify_paragraph(words: Column, index: Column) -> Column:
        def build_notice(probabilities: Column) -> Column:
            best_position = array_position(
                probabilities, array_max(probabilities)
            ).cast("int")
            family = element_at(lit(list(model.classes)), best_position)
            notice = struct(
                index.alias("paragraph"),
                family.alias("family"),
                array_max(probabilities).alias("probability"),
                _template_similarity(words, templates[family]).alias("similarity"),
            )
            return when(best_position > 1, notice)

        calibration = lit(model.temperature), lit(model.unknown_offset)
        probabilities = _compute_probabilities(
            _compute_logits(model, words), *calibration
        )
        return when(
            exists(words, lambda word: word.isin(keywords)),
            bind_once(probabilities, build_notice),
        )

    def add_confirmed_flag(notice: Column) -> Column:
        return notice.withField("confirmed", notice["similarity"] >= MIN_SIMILARITY)

    def summarize_notices(notices: Column) -> Column:
        confirmed = F.filter(notices, lambda notice: notice["confirmed"])
        probabilities = confirmed["probability"]
        best_position = array_position(probabilities, array_max(probabilities))
        family = get(confirmed["family"], best_position.cast("int") - 1)
        return struct(
            coalesce(family, lit(UNKNOWN)).alias("license"),
            sort_array(array_distinct(confirmed["family"])).alias("families"),
            notices.alias("notices"),
        )

    candidates = array_compact(
        transform(_tokenize_paragraphs(col("text")), classify_paragraph)
    )
    summary = transform(
        array(transform(candidates, add_confirmed_flag)), summarize_notices
    )
    return texts(docs).select("doc_id", inline(summary))


def _tokenize_paragraphs(text: Column) -> Column:
    return transform(
        split(text, _PARAGRAPH_BREAK), lambda paragraph: _tokenize(paragraph)
    )


def _tokenize(paragraph: Column) -> Column:
    normalized = F.replace(lower(paragraph), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _extract_bigrams(words: Column) -> Column:
    count = greatest(F.size(words) - 1, lit(0))
    left_words = F.slice(words, 1, count)
    right_words = F.slice(words, 2, count)
    return array_distinct(
        zip_with(left_words, right_words, lambda a, b: concat_ws(" ", a, b))
    )


def _extract_ngrams(words: Column) -> Column:
    return concat(array_distinct(words), _extract_bigrams(words))


def _template_similarity(words: Column, templates: Column) -> Column:
    def max_containment(bigrams: Column) -> Column:
        scores = transform(
            templates, lambda t: F.size(array_intersect(bigrams, t)) / F.size(t)
        )
        return array_max(scores)

    return bind_once(_extract_bigrams(words), max_containment)


def _compute_logits(model: LicenseModel, words: Column) -> Column:
    weights = _json_literal(model.weights, "map<string, array<double>>")
    return aggregate(
        F.filter(_extract_ngrams(words), lambda ngram: ngram.isin(list(model.weights))),
        _json_literal(model.intercepts, "array<double>"),
        lambda acc, ngram: zip_with(
            acc, weights[ngram], lambda logit, weight: logit + weight
        ),
    )


def _compute_probabilities(
    logits: Column, temperature: Column, unknown_offset: Column
) -> Column:
    def exponentiate(logit: Column, class_index: Column) -> Column:
        return exp(
            (logit + when(class_index == 0, unknown_offset).otherwise(0)) / temperature
        )

    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return bind_once(
            total, lambda total: transform(values, lambda value: value / total)
        )

    return bind_once(transform(logits, exponentiate), normalize)


def _build_labeled_texts(
    spark: SparkSession, texts_by_class: Sequence[Sequence[str]]
) -> DataFrame:
    exploded = posexplode(_json_literal(texts_by_class, "array<array<string>>")).alias(
        "label", "texts"
    )
    df = spark.range(1, numPartitions=1).select(exploded)
    df = df.select("label", explode("texts").alias("text"))
    return df.select("label", _tokenize(col("text")).alias("words"))


def _sample_negative_paragraphs(
    docs: DataFrame, templates: list[list[str]], size: int
) -> DataFrame:
    """Pick one paragraph per sampled document, excluding paragraphs similar to a template."""
    paragraphs = split("text", _PARAGRAPH_BREAK)
    sampled_paragraph = paragraphs[pmod(F.hash("text"), F.size(paragraphs))]
    sample = sample_by_hash(texts(docs), size).select(
        _tokenize(sampled_paragraph).alias("words")
    )
    similarity = _template_similarity(
        col("words"), _json_literal(templates, "array<array<string>>")
    )
    return stored(sample.filter(similarity < MIN_SIMILARITY))


def _build_training_examples(
    labeled_texts: DataFrame, negatives: DataFrame
) -> DataFrame:
    """Union augmented variants of each labeled text with the negative paragraphs.

    Roughly half of the variants are prefixed with a negative paragraph as context.
    """
    variants = labeled_texts.withColumn(
        "variant", explode(lit(list(range(VARIANTS_PER_TEMPLATE))))
    )
    variants = variants.withColumn("draw", xxhash64("words", "variant"))
    num_buckets = lit(max(negatives.count(), 1))
    prefixes = negatives.groupBy(pmod(xxhash64("words"), num_buckets).alias("slot"))
    prefixes = broadcast(prefixes.agg(F.min("words").alias("before")))
    variants = variants.withColumn("slot", pmod("draw", num_buckets)).join(
        prefixes, "slot", "left"
    )
    retained_words = F.filter(
        "words", lambda _, i: pmod(xxhash64("draw", i), 100) >= WORD_DROPOUT_PERCENT
    )
    words = concat(coalesce("before", array()), retained_words).alias("words")
    examples = variants.select("label", words, "draw").union(
        negatives.select(lit(0), "words", xxhash64("words"))
    )
    return examples.select(
        "label", "words", (pmod(F.hash("draw"), 4) == 0).alias("held_back")
    )


def _calibrate_model(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Return the model with the temperature and offset that minimize log loss on ``examples``."""
    param_grid = _json_literal(
        list(product(_TEMPERATURES, _UNKNOWN_OFFSETS)), "array<array<double>>"
    )
    scored = examples.select(
        "label", _compute_logits(model, col("words")).alias("logits")
    )
    params = col("choice")
    loss = -log(
        _compute_probabilities(col("logits"), params[0], params[1])[col("label")]
    )
    losses = (
        scored.withColumn("choice", explode(param_grid))
        .groupBy("choice")
        .agg(avg(loss))
    )
    temperature, offset = min(sorted(losses.collect()), key=lambda row: row[1])[
        "choice"
    ]
    return replace(model, temperature=temperature, unknown_offset=offset)


def _json_literal(value: object, sql_type: str) -> Column:
    return from_json(lit(json.dumps(value)), sql_type)
