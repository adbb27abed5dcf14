"""Column expressions that extract candidate PII spans and their features.

Every pattern uses bounded or possessive quantifiers to avoid quadratic backtracking and recursion.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastelink.llm.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
CONTEXT_CHARS = 32
# Prefilter: texts that contain none of these characters are skipped.
TRIGGER_PATTERN = r"[0-9@(\[]"

# Matches that pass `_is_valid` are treated as PII regardless of context.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# High-recall patterns. Their matches can overlap and are mostly false positives.
CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?U)(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[\[(](?i:at)[\])]) ?[\w-]{1,63}+"
        r"(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]{1,63}+){1,8}",
    ),
    (
        "ip",
        r"(?<![\w:])(?=[A-Fa-f:]{0,38}\d)\p{XDigit}{0,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
    ),
    ("card", r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ .-]\d{4,6}){2,3})(?!\w)"),
    (
        "phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}(?!\w)",
    ),
    ("phone", r"(?<![\w+])\+?\(?\d(?:[ ()./-]{0,2}\d){6,14}(?!\w)"),
    ("ssn", r"(?<!\w)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\w)"),
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)"),
)

# Keywords preceding a span that suggest each PII kind, and keywords that suggest a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "email|mail|contact|write|reach",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "call|tel|tél|telefon|teléfono|phone|mobile|cell|fax|dial",
    "ssn": "ssn|social|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
}
NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|ean|sku|part|ref|ticket|version|build|timestamp|total|"
    "population|pages"
)


def strict_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each strict pattern that pass validation."""
    return F.concat(
        *(
            F.filter(
                _find_matches(text, kind, pattern),
                lambda span: _is_valid(kind, span["value"]),
            )
            for kind, pattern in STRICT_PATTERNS.items()
        )
    )


def candidate_spans(text: Column) -> Column:
    """Return the matches of all `CANDIDATE_PATTERNS`, each with a `features` array."""
    matches = F.concat(
        *(_find_matches(text, kind, pattern) for kind, pattern in CANDIDATE_PATTERNS)
    )
    return F.transform(
        matches, lambda span: span.withField("features", _span_features(span))
    )


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return each match's `start` and `end` in code points, its `value` and surrounding context."""

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, operator.add),
            lambda end, i: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def _is_valid(kind: str, value: Column) -> Column:
    n_digits = F.regexp_count(value, F.lit("[0-9]"))
    match kind:
        case "ip":
            return F.forall(
                F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
            )
        case "card":
            return F.when(n_digits.between(12, 19), luhn_remainder(value) == 0)
        case "phone":
            return n_digits.between(9, 15)
    return F.lit(True)


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of the digits modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    return (
        F.aggregate(
            F.transform(digits, weight_digit), F.lit(0), lambda total, x: total + x
        )
        % 10
    )


def iban_remainder(value: Column) -> Column:
    """Return the ISO 7064 remainder modulo 97, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return F.aggregate(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0), F.lit(0), update_remainder
    )


def _span_features(span: Column) -> Column:
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )

    def has_keyword(keywords: str) -> Column:
        return before.rlike(rf"(?iU)\b(?:{keywords})\b")

    has_kind_keyword = F.coalesce(
        *(
            F.when(kind == name, has_keyword(words))
            for name, words in CONTEXT_KEYWORDS.items()
        )
    )
    format_features = [
        *(kind == name for name in KINDS),
        F.length(value),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in (r"\d", r"\p{L}", r"\.", *" -:/")
        ),
        F.length(F.regexp_extract(value, r"\d+", 0)),
        F.length(F.regexp_extract(value, r"\d*$", 0)),
        value.rlike(r"[+(\[]"),
        value.rlike("^0"),
        value.rlike(r"^(?:19|20)\d\d\D|\D(?:19|20)\d\d$"),
        value.rlike(r"\W\p{L}{2,12}$"),
        luhn_remainder(value) == 0,
        F.when(kind == "iban", iban_remainder(value) == 1).otherwise(False),
    ]
    context_features = [
        has_kind_keyword,
        has_keyword(NON_PII_KEYWORDS),
        before.rlike(r"(?:\w[./_=-]|[#$€£])\z"),
        after.rlike(r"^(?:[./_-]\w| ?(?:%\s|€|km\b|bytes\b))"),
    ]
    return F.array(
        *(feature.cast("int") for feature in [*format_features, *context_features])
    )
