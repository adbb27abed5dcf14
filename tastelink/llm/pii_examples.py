"""Synthetic labelled sentences for training the span model when no annotated text is available."""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelink.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
    luhn_remainder,
)

# Character set for each format placeholder. `!` is a Luhn check digit and `??` an IBAN checksum.
ALPHABETS = {
    "#": digits,
    "%": digits[2:],
    "&": digits + "abcdef",
    "~": ascii_lowercase + "éñü",
    "^": ascii_uppercase,
}
# Formats labelled as PII unless the preceding keyword indicates otherwise.
DISTINCTIVE_FORMATS = {
    "email": [
        "~~~~.~~~~~ [at] ~~~~~ [dot] com",
        "~~~~~##(at)~~~~.org",
        "~~~~~~ @ ~~~~~~.net",
        "~~~~~~~~.##@~~~~#.~~~~~~~.com",
        "~~~@~~~~~.de",
    ],
    "ip": [
        "2001:db8:&&&&:&&&:&&&&:&&&&:&&:&&&&",
        "fe80::&&&&:&&&&:&&&",
        "2a0#:&&&&::&&",
    ],
    "card": [
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "4###.####.####.###!",
        "37## ###### ####!",
        "################",
        "%### #### #### ####",
    ],
    "phone": [
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (%##) %##-####",
        "+%# ## #### ####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%#/########",
    ],
    "ssn": ["%##-##-####"],
    "iban": [
        "DE?? #### #### #### #### ##",
        "GB??^^^^##############",
        "ES??####################",
    ],
}
# Formats labelled as PII only when preceded by a context keyword for their kind.
AMBIGUOUS_FORMATS = {
    "phone": ["%##%######", "%##-####", "0%#########"],
    "ssn": ["%########", "%## ## ####"],
}
# Formats that are never PII: dates, times, amounts, lists, versions and product codes.
NEGATIVE_FORMATS = [
    "20##-0%-1#",
    "1#.0%.20##",
    "0%/1#/19##",
    "19##-20##",
    "20##-0%-1# 1#:3#:4#",
    "20## 20## 20## 20##",
    "1#:2#:0#",
    "%.### ### ###",
    "% ### ###",
    "%## ### ###",
    "%#.########",
    "0.################",
    "## ## # ### ## #",
    "%##.%##.%##.###",
    "1#.#.#####.####",
    "978-#-####-####-#",
    "978##########",
    "1#########",
    "1############",
    "%#######",
    "~~~/################/~~",
    "~~~_%##-%##-####.pdf",
    "~~~~~@%.##.#",
    "## @ %.##",
    "&&#::&&&",
    "^^##########^^",
    "^^## ^^^^ ^^^^",
]
CASES_TYPE = "array<struct<kind: string, cues: string, format: string>>"
CONTEXT_TEMPLATES = [
    "{}",
    "{}.",
    "~~~~ ~~ {} ~~~~~",
    "~~~~~~,\n{}, ~~~",
    "~~ ~~~~~~~ ~~~ {}. ~~~~",
]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int, seed: int = 0
) -> DataFrame:
    """Generate `text` rows with ground-truth `spans` (`kind`, `start`, `end`), at most one each."""
    cases = F.from_json(F.lit(_cases_json()), CASES_TYPE)

    def random_choice(choices: Column, salt: str) -> Column:
        return choices[
            F.pmod(F.xxhash64("id", F.lit(f"{salt} {seed}")), F.size(choices))
        ]

    def fill_template(template: Column, salt: str) -> Column:
        def sample_char(char: Column, position: Column) -> Column:
            alphabet = F.coalesce(
                *(F.when(char == k, v) for k, v in ALPHABETS.items()), char
            )
            index = F.pmod(
                F.xxhash64("id", position, F.lit(f"{salt} {seed}")), F.length(alphabet)
            )
            return F.substr(alphabet, index + 1, F.lit(1))

        return F.array_join(F.transform(F.split(template, ""), sample_char), "")

    keyword = random_choice(F.split("case.cues", r"\|"), "cue")
    prefix = F.when(
        keyword != "",
        F.concat(keyword, random_choice(F.lit([" ", ": ", " no. "]), "link")),
    ).otherwise("")
    sampled_df = spark.range(n_examples).select(
        "id",
        random_choice(cases, "case").alias("case"),
        F.split(
            fill_template(random_choice(F.lit(CONTEXT_TEMPLATES), "frame"), "words"),
            r"\{\}",
        ).alias("around"),
    )
    parts_df = sampled_df.select(
        "case.kind",
        F.concat(F.col("around")[0], prefix).alias("before"),
        fill_template(F.col("case.format"), "value").alias("draft"),
        F.col("around")[1].alias("after"),
    )
    zeroed = F.translate("draft", "!?", "00")
    value = F.replace(
        "draft", F.lit("!"), F.pmod(-luhn_remainder(zeroed), 10).cast("string")
    )
    value = F.replace(
        value, F.lit("??"), F.format_string("%02d", 98 - iban_remainder(zeroed))
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("draft")).alias("end")
    )
    return parts_df.select(
        F.concat("before", value, "after").alias("text"),
        F.filter(F.array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )


def _cases_json() -> str:
    """Serialise each format and keyword combination with its PII kind (null if not PII) as JSON."""
    cases = [
        (None, keywords, format_)
        for format_ in NEGATIVE_FORMATS
        for keywords in ("", NON_PII_KEYWORDS)
    ]
    for formats_by_kind in (DISTINCTIVE_FORMATS, AMBIGUOUS_FORMATS):
        for kind, formats in formats_by_kind.items():
            for format_ in formats:
                is_always_pii = kind in ("email", "ip", "iban") or format_[0] in "(+"
                cases += [
                    (kind, CONTEXT_KEYWORDS[kind], format_),
                    (
                        kind if formats_by_kind is DISTINCTIVE_FORMATS else None,
                        "",
                        format_,
                    ),
                    (kind if is_always_pii else None, NON_PII_KEYWORDS, format_),
                ]
    return json.dumps(
        [dict(zip(("kind", "cues", "format"), case, strict=True)) for case in cases]
    )
