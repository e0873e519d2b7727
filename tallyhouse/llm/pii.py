"""Detect and redact PII with weak supervision, using only built-in Spark functions.

1. Pattern recognizers propose candidate spans; regex, gazetteer and context labelers vote on each.
2. Spark counts the vote patterns across the corpus. From this small set of counts,
   expectation-maximisation estimates each labeler's reliability for each recognizer.
3. The resulting soft labels train a logistic span classifier, which runs as a column expression.

Well-formed emails, IP addresses, card numbers and international phone numbers are base spans and
are always reported. The classifier adds spans that overlap no base span. Detection shuffles only
offsets and votes, grouped by document, so no group is larger than a single text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    format_string,
    get,
    getbit,
    inline,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tallyhouse.llm.frames import (
    column,
    unique_column_name,
    materialize_lookup,
    text_hash,
    text_or_empty,
)
from tallyhouse.llm.label_model import estimate_reliabilities, fit_logistic, log_odds
from tallyhouse.llm.pii_labelers import (
    RECOGNIZERS,
    LABELERS,
    TRAITS,
    PatternRecognizer,
    evidence_bitmask,
    passes_check,
)
from tallyhouse.operators.frames import evaluate_once
from tallyhouse.sources.scratch import materialize

KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)
THRESHOLD = 0.6

_CONTEXT_CHARS = 48
_NUM_FEATURES = len(LABELERS) + len(TRAITS)
_ROW_KEY = ("id", "text_hash")


class SpanModel(NamedTuple):
    """Estimated labeler accuracies and classifier weights (bias last), keyed by recognizer name."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]


def fit_span_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> SpanModel:
    """Fit a model on all candidate spans in a corpus, for inspection or reuse on another corpus."""
    return _fit(_extract_candidates(docs, id_col, text_col))


def find_pii(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    model: SpanModel | None = None,
) -> DataFrame:
    """Return each input row's id and the PII `spans` in its full text, sorted by kind, then start.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `base` flag and the
    classifier's `probability`. Non-base spans need a probability of at least `threshold`. If no
    `model` is given, one is fitted on `docs`, counting duplicate rows once.

    Null or empty texts have no spans. Rows with null or duplicate ids get the spans of their own
    text. Other columns are ignored, and empty input produces empty output.
    """
    span = struct("kind", "start", "end", "base", "probability")
    sortable_span = struct(
        array_position(lit(list(KINDS)), col("kind")), span.alias("span")
    )
    grouped_spans = _spans(docs, id_col, text_col, threshold, model).groupBy(*_ROW_KEY)
    row_spans = grouped_spans.agg(sort_array(collect_list(sortable_span))["span"])
    joined, spans = _join_row_values(docs, row_spans, id_col, text_col)
    return joined.select(column(id_col), coalesce(spans, array()).alias("spans"))


def redact_pii(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    model: SpanModel | None = None,
) -> DataFrame:
    """Replace the spans from `find_pii` with tags like `<EMAIL>`, keeping all rows and columns.

    Overlapping spans are replaced by a single tag from the earliest span, with ties going to the
    longest. Texts without spans, including nulls, are left unchanged.
    """
    span_window = Window.partitionBy(*_ROW_KEY).orderBy(
        "first_byte", desc("end_byte"), "finder"
    )
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    spans = _spans(docs, id_col, text_col, threshold, model).withColumn(
        "covered", coalesce(F.max("end_byte").over(preceding_window), lit(0))
    )
    redaction = struct(
        "covered", "first_byte", format_string("<%s>", upper("kind")).alias("tag")
    )
    redactions = sort_array(
        collect_list(when(col("first_byte") >= col("covered"), redaction))
    )
    row_edits = spans.groupBy(*_ROW_KEY).agg(
        struct(redactions.alias("cuts"), F.max("end_byte").alias("end"))
    )
    joined, edits = _join_row_values(docs, row_edits, id_col, text_col)

    # Byte offsets allow direct access, whereas code point offsets require a scan from the start.
    def apply_redactions(text_bytes: Column) -> Column:
        def build_segment(redaction: Column) -> Column:
            prefix = substring(
                text_bytes,
                redaction["covered"] + 1,
                redaction["first_byte"] - redaction["covered"],
            )
            return concat(prefix.cast("string"), redaction["tag"])

        suffix = substr(text_bytes, edits["end"] + 1).cast("string")
        return concat(array_join(transform(edits["cuts"], build_segment), ""), suffix)

    redacted = transform(array(_valid_text(text_col).cast("binary")), apply_redactions)[
        0
    ]
    text = when(edits.isNull(), column(text_col)).otherwise(redacted)
    return joined.withColumn(text_col, text).drop(joined.columns[-1])


def _valid_text(text_col: str) -> Column:
    return make_valid_utf8(text_or_empty(text_col))


def _join_row_values(
    docs: DataFrame, row_values: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, Column]:
    """Left join `row_values` onto `docs`. Return the result and its appended value column."""
    id_key, hash_key, value_col = (
        unique_column_name(docs, name) for name in ("id", "hash", "value")
    )
    lookup = materialize_lookup(
        row_values.toDF(id_key, hash_key, value_col), "personal-spans"
    )
    join_condition = column(id_col).eqNullSafe(col(id_key)) & (
        text_hash(text_col) == col(hash_key)
    )
    return docs.join(lookup, join_condition, "left").drop(id_key, hash_key), col(
        value_col
    )


def _find_matches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each recognizer's matches in order, with their surrounding context.

    `gap` is the text since the previous match, and `after` is the first character of the next gap.
    """
    texts = docs.select(column(id_col), text_hash(text_col), _valid_text(text_col))
    texts = evaluate_once(texts.toDF(*_ROW_KEY, "text"), {"text": col("text")})
    prefilters = {
        recognizer.sign: f"sign_{index}" for index, recognizer in enumerate(RECOGNIZERS)
    }
    texts = evaluate_once(
        texts,
        {name: col("text").rlike(pattern) for pattern, name in prefilters.items()},
    )

    def extract_matches(recognizer: PatternRecognizer) -> Column:
        values = regexp_extract_all("text", lit(recognizer.pattern), 0)
        return when(col(prefilters[recognizer.sign]), values)

    def build_result(index: int, values: Column) -> Column:
        gaps = when(size(values) > 0, split("text", RECOGNIZERS[index].pattern))
        return struct(
            lit(index).alias("finder"), values.alias("values"), gaps.alias("gaps")
        )

    match_cols = {
        f"values_{index}": extract_matches(recognizer)
        for index, recognizer in enumerate(RECOGNIZERS)
    }
    results = array(
        *(build_result(index, col(name)) for index, name in enumerate(match_cols))
    )
    by_recognizer = evaluate_once(texts, match_cols).select(*_ROW_KEY, inline(results))

    def with_context(value: Column, position: Column) -> Column:
        gap = get("gaps", position)
        after = left(get("gaps", position + 1), lit(1))
        return struct(
            position.alias("place"),
            value.alias("value"),
            gap.alias("gap"),
            after.alias("after"),
        )

    return by_recognizer.select(
        *_ROW_KEY, "finder", inline(transform("values", with_context))
    )


def _extract_candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each match's `evidence` bitmask and offsets (running sums of gap and match lengths)."""
    recognizer_id = col("finder")
    value = col("value")
    is_valid = col("valid")
    matches = evaluate_once(
        _find_matches(docs, id_col, text_col),
        {
            "valid": passes_check(recognizer_id, value),
            "before": right("gap", lit(_CONTEXT_CHARS)),
        },
    )
    is_base = recognizer_id.isin(
        [index for index, recognizer in enumerate(RECOGNIZERS) if recognizer.base]
    )
    with_evidence = matches.select(
        *_ROW_KEY,
        "finder",
        "place",
        (is_base & coalesce(is_valid, lit(True))).alias("base"),
        evidence_bitmask(
            recognizer_id, value, is_valid, col("before"), col("after")
        ).alias("evidence"),
        *(length(name).alias(f"{name}_chars") for name in ("gap", "value")),
        *(octet_length(name).alias(f"{name}_bytes") for name in ("gap", "value")),
    ).distinct()

    cumulative_window = Window.partitionBy(*_ROW_KEY, "finder").orderBy("place")
    end, end_byte = (
        F.sum(col(f"gap_{unit}") + col(f"value_{unit}"))
        .over(cumulative_window)
        .cast("int")
        for unit in ("chars", "bytes")
    )
    return with_evidence.select(
        *_ROW_KEY,
        "finder",
        "base",
        "evidence",
        (end - col("value_chars")).alias("start"),
        end.alias("end"),
        (end_byte - col("value_bytes")).alias("first_byte"),
        end_byte.alias("end_byte"),
    )


def _fit(candidates: DataFrame) -> SpanModel:
    """Fit the span model on the driver from aggregated evidence counts.

    Collects at most one count per recognizer and evidence bitmask, which has only a few bits.
    """
    evidence_counts = sorted(candidates.groupBy("finder", "evidence").count().collect())
    patterns = np.array(evidence_counts, np.int64).reshape(-1, 3)
    names, directions, prior_accuracy = map(np.array, zip(*LABELERS))
    model = SpanModel({}, {})
    for index, recognizer in enumerate(RECOGNIZERS):
        _, bitmasks, counts = patterns[patterns[:, 0] == index].T
        bits = bitmasks[:, None] >> np.arange(_NUM_FEATURES) & 1
        votes = bits[:, : len(LABELERS)] * directions
        accuracy, soft_labels = estimate_reliabilities(votes, counts, prior_accuracy)
        prior_weights = np.append(
            directions * log_odds(accuracy), np.zeros(len(TRAITS) + 1)
        )
        features = np.column_stack([bits, np.ones(len(bits))])
        model.reliabilities[recognizer.name] = dict(
            zip(names.tolist(), accuracy.tolist())
        )
        model.weights[recognizer.name] = fit_logistic(
            features, soft_labels, counts, prior_weights
        ).tolist()
    return model


def _probability(model: SpanModel) -> Column:
    weights = array(
        *(lit(model.weights[recognizer.name]) for recognizer in RECOGNIZERS)
    )[col("finder")]
    features = col("evidence") + (1 << _NUM_FEATURES)
    terms = transform(weights, lambda weight, bit: weight * getbit(features, bit))
    return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def _spans(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float,
    model: SpanModel | None,
) -> DataFrame:
    candidates = materialize(
        _extract_candidates(docs, id_col, text_col), "candidate-spans"
    )
    accepted = candidates.withColumns(
        {
            "kind": lit([recognizer.kind for recognizer in RECOGNIZERS])[col("finder")],
            "probability": _probability(model or _fit(candidates)),
        }
    ).where(col("base") | (col("probability") >= threshold))

    is_base = col("base")
    start = col("start")
    end = col("end")
    doc_window = Window.partitionBy(*_ROW_KEY)
    prev_base_end = F.max(when(is_base, end)).over(doc_window.orderBy(start))
    next_base_start = F.min(when(is_base, start)).over(doc_window.orderBy(start.desc()))
    overlaps_base = coalesce(
        (prev_base_end > start) | (next_base_start < end), lit(False)
    )
    return accepted.withColumn("overlaps", overlaps_base).where(
        is_base | ~col("overlaps")
    )
