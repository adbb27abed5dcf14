"""Test lexicon matching and toxicity model training. All toxic terms and obfuscations are synthetic."""

from __future__ import annotations

import random

import pytest

from tastelink.llm.lexicon import Lexicon, fold
from tastelink.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import sort_rows, edge_case_rows, generate_text, table
from tests.support import collect_as_dict

LABEL_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {"soap": 1.0, "blort*": 0.5, "blorter": 0.8, "go moo": 2.0}, ["soap opera"]
)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("SOAP!! soap_soap,soap$$$ @soap", 5),
        ("s0@p $o4p 5oap", 3),
        ("s\N{CYRILLIC SMALL LETTER O}\N{GREEK CAPITAL LETTER ALPHA}p ｓｏａｐ", 2),
        ("so\N{ZERO WIDTH SPACE}ap", 1),
        ("soapy unsoap 5040", 0),
        ("a Soap-Opera is soap", 1),
        ("blort blorting blorter unblort", 1.8),
        ("go\n m00", 2),
        (None, 0),
    ],
)
def test_lexicon_weights_account_for_obfuscation_and_exceptions(text, weight):
    assert sum(LEXICON.hits(fold(text)).values()) == pytest.approx(weight)


def test_scores_decrease_with_length_and_edge_case_rows_are_kept(spark):
    rows = [(1, "soap " * 3), (2, "soap " * 3 + "fine " * 3000), *edge_case_rows()]
    docs_df = table(spark, rows)
    model = ToxicityModel(LEXICON)
    scored_df = score_toxicity(docs_df, model)
    assert sort_rows(scored_df.drop("score")) == sort_rows(
        (n, int(n == 1)) for n, _ in rows
    )
    assert scored_df.where("score = 0").count() == len(edge_case_rows())
    assert sort_rows(drop_toxic(docs_df, model)) == sort_rows(
        docs_df.where("NOT doc_id <=> 1")
    )


def test_learned_terms_stems_and_exceptions_generalize_to_unseen_texts(spark):
    rng = random.Random(16)

    def make_text(doc_id):
        toxic_terms = [
            rng.choice(["snark", f"zylq{generate_text(rng, 1, 10**6)}"])
            for _ in range(3)
        ]
        injected_terms = (
            toxic_terms if doc_id % 5 == 0 else ["snark hunt"] * (doc_id % 50 == 1)
        )
        return " ".join(
            f"{generate_text(rng, 30)} {term}" for term in [*injected_terms, ""]
        )

    rows = [(n, make_text(n)) for n in range(900)]
    # Duplicates of one toxic document must not cause its benign words to be learned as toxic.
    duplicates = [(n, rows[0][1]) for n in range(1000, 2000, 5)]
    docs_df = table(spark, rows + duplicates + edge_case_rows())
    labels = [(n, int(n % 5 == 0)) for n, _ in rows[:600] + duplicates]
    labels += [(None, 1), (-1, 1), (-2, None)]
    model = fit_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert "snark hunt" in model.lexicon.exceptions
    held_out_df = score_toxicity(docs_df.where("doc_id BETWEEN 600 AND 899"), model)
    assert collect_as_dict(held_out_df, "doc_id", "predicted") == {
        n: int(n % 5 == 0) for n in range(600, 900)
    }


def test_model_fit_on_empty_input_flags_nothing(spark):
    model = fit_toxicity(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert model.score("anything") == 0
    assert score_toxicity(table(spark, []), model).isEmpty()
