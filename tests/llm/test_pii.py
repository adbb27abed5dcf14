"""Test PII detection and redaction. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastelink.llm.boosting import fit_trees, threshold_for_precision
from tastelink.llm.pii import find_personal_data, redact
from tastelink.llm.pii_examples import generate_synthetic_examples
from tastelink.llm.queries import build_span_model
from tests.llm.corpus import sort_rows, edge_case_rows, table
from tests.support import collect_as_dict, session_settings


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return build_span_model(spark)


def test_high_confidence_spans_match_reference_patterns(spark, model):
    rng = random.Random(13)
    fragments = [*"@.+-_ ()7😀é\n", "ann", "b.org", "10.0.0.1", "0255", "256"]
    fragments += ["4111111111111111", "+1 555"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(600)
    ]
    rows += [(600, "a@b.c_d@e.f"), *(row for row in edge_case_rows() if row[0] != -6)]
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.certain])
        for row in find_personal_data(table(spark, rows), model).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (n, find_high_confidence_spans(text)) for n, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(FORMATS)


def test_classifies_ambiguous_spans_by_context_and_format(spark, model):
    redaction_cases = {
        "Call me on (415) 555-0132 tonight": "Call me on [PHONE] tonight",
        "my phone is 4155550132.": "my phone is [PHONE].",
        "write to jo.doe [at] example [dot] com soon": "write to [EMAIL] soon",
        "😀 renée.x@example.org\N{BYTE ORDER MARK}!": "😀 [EMAIL]\N{BYTE ORDER MARK}!",
        "SSN 219-09-9999 on file": "SSN [SSN] on file",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
        "so 192.0.2.171 4111111111111111 is": "so [IP] [CARD] is",
        "so +1 (269) 555-0196 4111111111111111 is": "so [PHONE] [CARD] is",
    }
    non_pii_texts = [
        "order 4155550132 has shipped",
        "tracking 9807915762804490 is on its way",
        "It was 2021-03-14 at 12:30:05, in the years 1999-2004.",
        "Licensed under the Apache License, Version 2.0.",
        "pi is 3.141592653589793 and the population 8 336 817",
        None,
        "",
    ]
    expected = [*redaction_cases.values(), *non_pii_texts]
    docs_df = table(spark, list(enumerate([*redaction_cases, *non_pii_texts])))
    redacted_df = redact(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_as_dict(redacted_df, "doc_id", "text") == dict(enumerate(expected))


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1500, seed=99).collect()
    docs_df = table(spark, [(n, example.text) for n, example in enumerate(examples)])
    detected = (
        find_personal_data(docs_df, model)
        .select("doc_id", F.explode("spans"))
        .collect()
    )
    true_spans = {
        (n, *span[1:]) for n, example in enumerate(examples) for span in example.spans
    }
    model_spans = {
        (n, span.start, span.end) for n, span in detected if not span.certain
    }
    assert len(model_spans & true_spans) >= 0.95 * len(model_spans)
    assert len(
        {(n, span.start, span.end) for n, span in detected} & true_spans
    ) >= 0.95 * len(true_spans)


def test_very_long_texts_do_not_overflow_or_hang(spark, model):
    texts = ["7" * 200_000, "1 " * 50_000, "w" * 300_000 + " @", "a@" + "b." * 50_000]
    texts.append("é a@b.org " * 10_000)
    actual = collect_as_dict(
        redact(table(spark, list(enumerate(texts))), model), "doc_id", "text"
    )
    assert actual == dict(enumerate([*texts[:3], "[EMAIL].", "é [EMAIL] " * 10_000]))


def test_plan_has_no_python_udf_or_shuffle(spark, model, capsys):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    with session_settings(spark, {"spark.sql.maxPlanStringLength": "10000000"}):
        redact(docs_df, model).explain()
    plan = capsys.readouterr().out
    assert "Range" in plan and not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(14).integers(0, 8, (400, 3))
    labels = ((features[:, 0] > 2) & (features[:, 1] < 5)).astype(int)
    trees = fit_trees(features[:300], labels[:300], n_trees=10, depth=2)
    margins = sum(tree.predict(features) for tree in trees)
    assert list(margins > 0) == list(labels)
    features_df = table(spark, [(row,) for row in features.tolist()], "x array<int>")
    sql_margins = features_df.select(
        F.expr(" + ".join(tree.sql("x") for tree in trees))
    ).collect()
    np.testing.assert_allclose([row[0] for row in sql_margins], margins)


def test_threshold_increases_to_meet_target_precision():
    probabilities = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 1, 0, 1, 1])
    assert [
        threshold_for_precision(probabilities, labels, target) for target in (0.7, 0.9)
    ] == [0.5, 0.8]


def test_empty_input_returns_no_rows(spark, model):
    assert redact(table(spark, []), model).isEmpty()
