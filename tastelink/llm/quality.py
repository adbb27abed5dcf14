"""Quality filtering using heuristic rules and a hashed n-gram likelihood ratio.

Two multinomials over hashed n-grams are estimated, one from trusted documents and one from the
whole raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
A document's mean log ratio is near zero or positive if it resembles the trusted set, and strongly
negative if its n-grams occur only outside that set. The texts are scanned twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.llm.batches import (
    interval_mask,
    is_duplicated,
    map_text_chunks,
    find_runs,
    text_chunks,
)
from tastelink.llm.frames import bounded_sample
from tastelink.llm.words import WORD, Words, pair_hashes, sliding_reduce, string_hashes

BUCKETS = 2**18
MAX_TRUSTED_DOCUMENTS = 100_000
# Smoothing pseudocount per bucket, on the raw count scale. Shrinks rare n-grams towards ratio 1.
PRIOR_COUNT = 20
SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    fewest_words: int = 10
    repeat_window: int = 5
    most_repeat_percent: int = 20
    least_log_ratio: float = -0.15


def fit_log_ratios(
    documents: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    sample_size: int = MAX_TRUSTED_DOCUMENTS,
) -> np.ndarray:
    """Estimate each bucket's log probability ratio of trusted text to all `documents`.

    Raw counts cover every document. Trusted counts cover at most `sample_size` documents whose
    `doc_id` is in `trusted`. If the trusted sample contains no words, every log ratio is 0.
    """
    trusted_ids = bounded_sample(
        trusted.select("doc_id").distinct(), "doc_id", sample_size
    )
    flagged_df = documents.select("doc_id", "text").join(
        F.broadcast(trusted_ids.withColumn("trusted", F.lit(True))), "doc_id", "left"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, buckets), np.int64)
        for chunk in text_chunks(batches):
            is_trusted = chunk["trusted"].is_valid().to_numpy(zero_copy_only=False)
            bucket_ids, doc_indices = _ngram_buckets(Words(chunk["text"]), buckets)
            raw += np.bincount(bucket_ids, minlength=buckets)
            target += np.bincount(
                bucket_ids[is_trusted[doc_indices]], minlength=buckets
            )
        seen_buckets = np.flatnonzero(raw)
        yield pa.record_batch(
            {
                "bucket": seen_buckets,
                "raw": raw[seen_buckets],
                "target": target[seen_buckets],
            }
        )

    counts = (
        flagged_df.mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .sum("raw", "target")
        .toArrow()
    )
    seen_buckets, raw, target = (column.to_numpy() for column in counts.columns)
    log_ratios = np.zeros(buckets)
    if target.sum():
        scaled_target = target * (raw.sum() / target.sum())
        log_ratios[seen_buckets] = np.log(
            (scaled_target + PRIOR_COUNT) / (raw + PRIOR_COUNT)
        )
    return log_ratios


def score_quality(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics over each document's full text and flag whether it passes `rules`.

    Returns `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word
    and duplicate an earlier line), `n_repeat_words` (words in a window repeated within the text),
    `base_failed` (too short or too repetitive), the mean n-gram `log_ratio`, and `kept`.

    Null or empty text scores 0 on every metric and fails. Thresholds are inclusive. Rows are
    scored independently, regardless of id. Extra columns are ignored, and empty input gives empty
    output.
    """
    model = documents.sparkSession.sparkContext.broadcast(log_ratios)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    text_stats_df = documents.select(
        "doc_id", text.alias("text"), lines.alias("lines")
    ).select(
        F.col("doc_id").cast("long"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "text",
    )

    def compute_metrics(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(chunk["text"])
        bucket_ids, doc_indices = _ngram_buckets(words, len(model.value))
        n_ngrams = np.maximum(np.bincount(doc_indices, minlength=len(chunk)), 1)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "word_chars": words.totals(pc.utf8_length(words.values)),
                "n_symbols": chunk["n_symbols"],
                "n_dup_lines": chunk["n_dup_lines"],
                "n_repeat_words": words.totals(
                    _in_repeated_window(words, rules.repeat_window)
                ),
                "log_ratio": np.bincount(
                    doc_indices, model.value[bucket_ids], len(chunk)
                )
                / n_ngrams,
            }
        )

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, log_ratio double"
    )
    base_failed = (F.col("n_words") < rules.fewest_words) | (
        100 * F.col("n_repeat_words") > rules.most_repeat_percent * F.col("n_words")
    )
    passes_filter = ~base_failed & (F.col("log_ratio") >= rules.least_log_ratio)
    return map_text_chunks(text_stats_df, compute_metrics, schema).select(
        F.expr("* EXCEPT (log_ratio)"),
        base_failed.alias("base_failed"),
        passes_filter.alias("kept"),
        "log_ratio",
    )


def _ngram_buckets(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram, bigram and word-shape bigram.

    Word shapes keep only case and punctuation ("Hello," is "Aa,"), so they generalise to unseen words.
    """
    vocabulary, codes = words.vocabulary
    shapes = pc.replace_substring_regex(vocabulary, r"\p{Ll}+", "a")
    shapes = string_hashes(pc.replace_substring_regex(shapes, r"\p{Lu}+", "A"))[codes]
    hashes = words.hashes
    doc_indices = words.owners()
    bigram_starts = np.flatnonzero(words.room() > 1)
    ngrams = [
        hashes,
        sliding_reduce(hashes, 2)[bigram_starts],
        pair_hashes(~shapes[bigram_starts], shapes[bigram_starts + 1]),
    ]
    bucket_ids = (np.concatenate(ngrams) % np.uint64(buckets)).view(np.int64)
    return bucket_ids, np.concatenate(
        [doc_indices, doc_indices[bigram_starts], doc_indices[bigram_starts]]
    )


def _in_repeated_window(words: Words, window: int) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same document.

    Candidate windows are found by hash, then compared word by word to rule out collisions.
    """
    doc_indices, starts = words.owners(), np.flatnonzero(words.room() >= window)
    hashes = pair_hashes(
        sliding_reduce(words.hashes, window)[starts],
        doc_indices[starts].view(np.uint64),
    )
    starts = starts[is_duplicated(hashes)]
    _, codes = words.vocabulary
    keys = np.array(
        [doc_indices[starts], *(codes[starts + offset] for offset in range(window))]
    )
    order = np.lexsort(keys)
    _, lengths = find_runs(*keys[:, order])
    starts = starts[order][np.repeat(lengths > 1, lengths)]
    return interval_mask(starts, starts + window, len(words))
