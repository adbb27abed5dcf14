"""Toxicity scoring based on the length-normalised weight of lexicon terms in a text.

The lexicon can be written by hand or learned, along with its exception phrases, from labelled
documents. Scoring makes one Aho-Corasick pass over each full text and requires no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.llm.batches import map_text_chunks
from tastelink.llm.frames import bounded_sample
from tastelink.llm.lexicon import Lexicon, fold
from tastelink.llm.words import Words, sliding_reduce, string_hashes
from tastelink.scratch import materialize

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 30_000
MAX_TERMS = 50_000
# Added to every word count so that a single ambiguous word does not flag a very short text.
SMOOTHING_WORDS = 100
STEM_LENGTHS = range(3, 9)
# The prior log-odds that a term is toxic, and the expected fraction of documents labelled toxic
# among those that contain a truly toxic term.
PRIOR_LOG_ODDS = -7.0
PURITY = 0.9
MIN_TERM_WEIGHT = 0.15
MIN_EXCEPTION_DOCUMENTS = 3
DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a `midpoint`, the term weight per word at which a text scores 0.5."""

    lexicon: Lexicon
    midpoint: float = 0.01

    def score(self, text: str | None) -> float:
        """Return a toxicity score in [0, 1). A text with no matching terms scores 0."""
        odds = (_hit_density(self.lexicon, fold(text)) / self.midpoint) ** 2
        return odds / (1 + odds)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `score` and `predicted` (1 if `score >= threshold`, else 0).

    The score depends only on the text, so duplicate rows and null ids need no special handling.
    Null or empty text scores 0. Extra columns are ignored, and empty input produces empty output.
    """
    scored = map_text_chunks(
        documents.select(F.col("doc_id").cast("long"), "text"),
        lambda chunk: pa.record_batch(
            {"doc_id": chunk["doc_id"], "score": _score_chunk(chunk, model)}
        ),
        "doc_id long, score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` does not flag, with all columns unchanged."""
    # Temporarily rename columns because Spark's Python bridge mishandles names containing dots.
    renamed = documents.toDF(
        *(c if c == "text" else f"c{i}" for i, c in enumerate(documents.columns))
    )
    non_toxic = map_text_chunks(
        renamed,
        lambda chunk: chunk.filter(_score_chunk(chunk, model) < threshold),
        renamed.schema,
    )
    return non_toxic.toDF(*documents.columns)


def _score_chunk(chunk: pa.RecordBatch, model: ToxicityModel) -> np.ndarray:
    return np.fromiter(map(model.score, chunk["text"].to_pylist()), float)


def _hit_density(lexicon: Lexicon, folded: str) -> float:
    return sum(lexicon.hits(folded).values()) / (
        folded.count(" ") - 1 + SMOOTHING_WORDS
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample_size: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Fit a model on at most `sample_size` documents, using the `toxic` column of `labels`.

    Null labels are ignored, and a document with conflicting labels is treated as toxic. Exact
    duplicates and most near duplicates count once. The lexicon keeps the top `MAX_TERMS` terms by
    weight. If there are no toxic examples, it is empty and every text scores 0.
    """
    sample = materialize(_training_texts(documents, labels, sample_size))
    weights = _term_weights(sample)
    lexicon = Lexicon(weights, _exception_phrases(sample, Lexicon(weights)))

    def compute_densities(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"density": [_hit_density(lexicon, t.as_py()) for t in chunk["text"]]}
        )

    densities = map_text_chunks(
        sample.where("toxic"), compute_densities, "density double"
    )
    median_density = densities.where("density > 0").agg(F.median("density")).first()[0]
    return (
        ToxicityModel(lexicon, median_density / 2)
        if median_density
        else ToxicityModel(lexicon)
    )


def _training_texts(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample normalised texts and their labels, deduplicated by MinHash within each label."""
    doc_labels = labels.where("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = F.broadcast(bounded_sample(doc_labels, "doc_id", sample_size))

    def normalize_and_hash(chunk: pa.RecordBatch) -> pa.RecordBatch:
        folded = pa.array(map(fold, chunk["text"].to_pylist()), pa.string())
        words = Words(folded)
        min_hashes = string_hashes(folded)
        starts = np.flatnonzero(words.room() >= DEDUP_SHINGLE_WORDS)
        shingle_hashes = sliding_reduce(words.hashes, DEDUP_SHINGLE_WORDS)[starts]
        min_hashes[words.counts >= DEDUP_SHINGLE_WORDS] = np.iinfo(np.uint64).max
        np.minimum.at(min_hashes, words.owners()[starts], shingle_hashes)
        return pa.record_batch(
            {
                "sketch": min_hashes.view(np.int64),
                "toxic": chunk["toxic"],
                "text": folded,
            }
        )

    labelled = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = map_text_chunks(
        labelled, normalize_and_hash, "sketch long, toxic boolean, text string"
    )
    return (
        texts.groupBy("sketch", "toxic").agg(F.min("text").alias("text")).drop("sketch")
    )


def _term_counts(
    sample: DataFrame, extract_terms: Callable[[str], Collection[str]]
) -> DataFrame:
    """Count each `term` returned by `extract_terms`, separately for toxic and clean documents."""

    def count_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
        total, toxic = Counter(), Counter()
        for row in chunk.to_pylist():
            terms = extract_terms(row["text"])
            total.update(terms)
            toxic.update(terms if row["toxic"] else ())
        return pa.record_batch(
            [list(total), list(total.values()), [toxic.get(term, 0) for term in total]],
            pa.schema({"term": pa.string(), "n": pa.int32(), "n_toxic": pa.int32()}),
        )

    return (
        map_text_chunks(sample, count_terms, "term string, n int, n_toxic int")
        .groupBy("term")
        .agg(
            F.sum("n_toxic").alias("n_toxic"),
            F.expr("sum(n - n_toxic)").alias("n_clean"),
        )
    )


def _words_and_stems(folded: str) -> list[str]:
    """Extract words and prefix stems, keeping at most two occurrences of each.

    Counting repeats helps when labels are scarce, while the cap stops one text from dominating.
    """
    words = _cap_term_repeats(folded.split())
    stems = [f"{word[:n]}*" for n in STEM_LENGTHS for word in words if len(word) >= n]
    return words + _cap_term_repeats(stems)


def _cap_term_repeats(terms: list[str]) -> list[str]:
    counts = Counter(terms)
    return [*counts, *(term for term, count in counts.items() if count > 1)]


def _term_weights(sample: DataFrame) -> dict[str, float]:
    """Weight each term by its probability of being toxic times its share of toxic occurrences."""
    # Base the rate on text length rather than document count. Otherwise, longer toxic documents
    # would bias every word towards toxic.
    ratio = F.try_divide(
        F.sum(F.when(F.col("toxic"), F.length("text"))), F.sum(F.length("text"))
    )
    base_rate = min(sample.agg(ratio).first()[0] or 0, PURITY)
    if not base_rate:
        return {}
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    log_odds = (
        PRIOR_LOG_ODDS
        + n_toxic * math.log(PURITY / base_rate)
        + n_clean * math.log((1 - PURITY) / (1 - base_rate))
    )
    terms = (
        _term_counts(sample, _words_and_stems)
        .where(n_toxic >= 3 * n_clean)
        .select(
            "term",
            (n_toxic / (n_toxic + n_clean) / (1 + F.exp(-log_odds))).alias("weight"),
        )
        .where(F.col("weight") >= MIN_TERM_WEIGHT)
    )
    return dict(terms.orderBy(F.desc("weight"), "term").limit(MAX_TERMS).collect())


def _exception_phrases(sample: DataFrame, lexicon: Lexicon) -> list[str]:
    """Find matched words, and bigrams containing them, that occur mostly in clean documents."""

    def extract_match_ngrams(folded: str) -> set[str]:
        phrases = set()
        for start in lexicon.hits(folded):
            end = folded.find(" ", start + 1)
            before = folded.rfind(" ", 0, start)
            after = folded.find(" ", end + 1)
            phrases |= {
                folded[start:end],
                folded[before + 1 : end],
                folded[start:after],
            }
        return {phrase.strip() for phrase in phrases}

    false_positives = _term_counts(sample, extract_match_ngrams).where(
        f"n_clean >= {MIN_EXCEPTION_DOCUMENTS} * (n_toxic + 1)"
    )
    top_phrases = false_positives.orderBy(F.desc("n_clean"), "term").limit(MAX_TERMS)
    return [row.term for row in top_phrases.collect()]
