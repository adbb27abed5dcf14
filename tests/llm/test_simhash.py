"""Test SimHash deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from tastelink.llm import simhash
from tastelink.llm.simhash import (
    drop_near_duplicates,
    find_near_fingerprint_pairs,
    simhash_groups,
)
from tastelink.scratch import materialize
from tests.llm.corpus import (
    sort_rows,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)
from tests.support import session_settings


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def make_near_duplicates():
    rng, rows = random.Random(3), []
    for _ in range(6):
        words = generate_text(rng, 300).split()
        for _ in range(15):
            words[rng.randrange(300)] = generate_text(rng, 1)
            rows.append((len(rows) * 37 % 97, " ".join(words)))
    return [
        *rows,
        (200, rows[0][1].replace("b", "B")),
        (200, "two words"),
        *edge_case_rows(),
    ]


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rows = make_near_duplicates()
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            merged = groups[a] | groups[b]
            groups = [
                merged if n in merged else group for n, group in enumerate(groups)
            ]
    roots = [min(g, key=lambda n: (rows[n][0] is None, rows[n][0], n)) for g in groups]
    assert len({fingerprints[n] for n in max(groups, key=len)}) > 3

    docs_df = table(spark, rows)
    actual_df = simhash_groups(docs_df).select("doc_id", "fingerprint", "component_id")
    expected = [
        (rows[n][0], fingerprints[n], rows[root][0]) for n, root in enumerate(roots)
    ]
    assert sort_rows(actual_df) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        rows[n] for n in set(roots)
    )


@pytest.mark.parametrize("max_distance", [1, 2, 5])
def test_splits_oversized_buckets_without_losing_pairs(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "LARGEST_JOINED_BUCKET", 60)
    rng = random.Random(4)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [0, 1, 31, *range(44, 64)]
    bit_flips = [rng.sample(variable_bits, rng.randrange(6)) for _ in range(300)]
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    actual = set(
        map(
            frozenset,
            find_near_fingerprint_pairs(fingerprints_df, max_distance)
            .distinct()
            .collect(),
        )
    )
    assert actual == {
        frozenset(p)
        for p in combinations(fingerprints, 2)
        if hamming_distance(*p) <= max_distance
    }


def test_groups_exact_duplicates_without_enumerating_pairs(spark):
    duplicates_df = spark.range(5, 60_000).selectExpr(
        "id AS doc_id", "'the same few words' AS text"
    )
    assert simhash_groups(duplicates_df).groupBy("component_id").count().collect() == [
        (5, 59_995)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_does_not_broadcast_fingerprint_variants_for_small_input(spark, capsys):
    fingerprints_df = materialize(
        spark.range(100).selectExpr("xxhash64(id) AS fingerprint")
    )
    with session_settings(spark, {"spark.sql.maxPlanStringLength": "100000"}):
        simhash._bucket_members(fingerprints_df, 2).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_does_not_broadcast_per_document_tables(spark, capsys):
    docs_df = spark.range(100).selectExpr("id AS doc_id", "string(id DIV 2) AS text")
    members_df = spark.range(100).selectExpr(
        "id DIV 2 AS bucket", "id AS side", "id AS fingerprint"
    )
    with session_settings(spark, {"spark.sql.maxPlanStringLength": "100000"}):
        groups_df = simhash_groups(docs_df)
        groups_df.explain()
        simhash._with_bucket_stats(materialize(members_df)).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    components = dict(groups_df.select("doc_id", "component_id").collect())
    assert components == {doc_id: doc_id // 2 * 2 for doc_id in range(100)}
