"""Detect and redact PII using gradient boosting over candidate spans.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are always flagged.
In addition, loose patterns generate candidate spans, which boosted trees score on format and context
features and filter with per-kind thresholds calibrated on held-out examples. The trees are compiled
to SQL, so inference is a single projection with no shuffle or Python worker.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelink.llm.arrays import let, prefix_scan
from tastelink.llm.boosting import (
    Tree,
    fit_trees,
    platt_scaling,
    threshold_for_precision,
    sigmoid,
)
from tastelink.llm.pii_candidates import (
    KINDS,
    TRIGGER_PATTERN,
    candidate_spans,
    strict_spans,
)

MAX_TRAINING_SPANS = 20_000
HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability_sql(self, features: str) -> str:
        """Return SQL for a span's calibrated PII probability, given its feature array expression."""
        margin = " + ".join(tree.sql(features) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"


def fit_span_model(
    examples: DataFrame,
    precision: float = 0.98,
    n_trees: int = 40,
    depth: int = 4,
    sample_size: int = MAX_TRAINING_SPANS,
) -> SpanModel:
    """Fit a span classifier on rows of `text` and ground-truth `spans` (`kind`, `start`, `end`).

    Uses at most `sample_size` candidate spans. Candidates from about a quarter of the texts are
    held out to calibrate the probabilities and choose thresholds that achieve `precision`.
    """
    candidates = examples.select(
        "text", "spans", F.inline(candidate_spans(F.col("text")))
    )
    is_pii = F.array_contains("spans", F.struct("kind", "start", "end"))
    sample = candidates.select(
        F.xxhash64("text", "kind", "start", "end").alias("draw"),
        "kind",
        "features",
        F.coalesce(is_pii, F.lit(False)).cast("int"),
        F.pmod(F.xxhash64("text"), HOLDOUT_INTERVAL) == 0,
    )
    rows = sample.orderBy("draw").limit(sample_size).collect()
    if not rows:
        return SpanModel([Tree()], 1.0, 0.0, dict.fromkeys(KINDS, 1.0))
    _, kinds, features, labels, held_out = map(np.array, zip(*rows, strict=True))
    trees = fit_trees(features[~held_out], labels[~held_out], n_trees, depth)
    kinds, labels = kinds[held_out], labels[held_out]
    margins = sum(tree.predict(features[held_out]) for tree in trees)
    slope, intercept = platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (`kind`, `start`, `end`, `certain`, `probability`).

    Offsets are in code points, with `end` exclusive. Spans are sorted by start, then in `KINDS`
    order. Strict matches (`certain`) are always kept, even if they overlap. An accepted candidate
    is dropped if another span contains it; for identical ranges, the more probable span is kept.
    Null or empty text has no spans. Rows are processed independently, regardless of id. Extra
    columns are ignored, and empty input gives empty output.
    """
    return _with_spans(documents.select("doc_id", "text"), model).select(
        "doc_id", "spans"
    )


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's
    placeholder. Null text stays null.
    """
    spans_df = _with_spans(documents.select(F.struct("*").alias("row"), "text"), model)
    text = F.when(
        F.size("spans") > 0, _mask_spans(F.col("text"), F.col("spans"))
    ).otherwise(spans_df.text)
    return spans_df.select(spans_df.row.withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(df: DataFrame, model: SpanModel) -> DataFrame:
    text = F.col("text")
    has_trigger = F.col("is_searched")
    candidates_df = df.withColumn("is_searched", text.rlike(TRIGGER_PATTERN)).select(
        *df.columns,
        F.when(has_trigger, strict_spans(text)).otherwise(F.array()).alias("certain"),
        F.when(has_trigger, candidate_spans(text))
        .otherwise(F.array())
        .alias("candidates"),
    )

    # This field order makes a span sort after every span that contains it.
    def sortable_spans_sql(spans: str, is_candidate: bool, probability: str) -> str:
        return f"""transform({spans}, span -> named_struct(
            'start', span.start, 'minus_end', -span.end, 'is_added', {is_candidate},
            'doubt', 1 - {probability}, 'kind', span.kind))"""

    threshold_entries = ", ".join(
        f"'{kind}', {model.thresholds[kind]!r}D" for kind in KINDS
    )
    accepted_sql = f"""filter({sortable_spans_sql("candidates", True, model.probability_sql("span.features"))},
        span -> 1 - span.doubt >= map({threshold_entries})[span.kind])"""
    spans = F.expr(
        f"sort_array(concat({sortable_spans_sql('certain', False, '1D')}, {accepted_sql}))"
    )
    return candidates_df.select(
        *df.columns, let(spans, _drop_nested_spans).alias("spans")
    )


def _max_end_before(max_ends: Column, i: Column) -> Column:
    """Return the maximum end offset of the spans before index `i`, or 0 if there are none."""
    return F.nvl(F.get(max_ends, i - 1), F.lit(0))


def _drop_nested_spans(spans: Column) -> Column:
    """Drop candidates contained in an earlier span, and sort the rest by start and kind."""

    def drop_contained(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: ~span.is_added
            | (-span.minus_end > _max_end_before(max_ends, i)),
        )

    def with_sort_key(span: Column) -> Column:
        output_span = F.struct(
            span.kind.alias("kind"),
            span.start.alias("start"),
            (-span.minus_end).alias("end"),
            (~span.is_added).alias("certain"),
            (1 - span.doubt).alias("probability"),
        )
        kind_order = F.array_position(F.lit([*KINDS]), span.kind)
        return F.struct(span.start, kind_order, output_span.alias("span"))

    filtered_spans = let(
        prefix_scan(F.transform(spans, lambda span: -span.minus_end), F.greatest),
        drop_contained,
    )
    return F.sort_array(F.transform(filtered_spans, with_sort_key))["span"]


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing UTF-32 for constant-time code point access."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            segment = F.substr(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = _max_end_before(max_ends, i)
            placeholder = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

    ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(ends, lambda max_ends: build_masked_text(utf32, max_ends)),
    )
