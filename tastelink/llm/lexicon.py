"""Single-pass matching of a weighted lexicon against normalized, de-obfuscated text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Map lower-case Cyrillic and Greek letters to the Latin letters they or their capitals resemble.
HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁԛԝαβεζηικμνορτυχı", "abekmhopctyxsijdqwabeznikmvoptuxi"
)
# Leetspeak digits and symbols used in place of letters.
LEET_SUBSTITUTIONS = str.maketrans("0134578@$", "oieastbas")
# Soft hyphen, combining diacritics, zero-width characters and directional marks.
INVISIBLE_CHARS = re.compile(r"[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]")
HOMOGLYPH_PATTERN = re.compile(f"[{''.join(map(chr, HOMOGLYPHS))}]+")
LEET_PATTERN = re.compile(r"[0-9@$]+")
PUNCTUATION = re.compile(r"[^\w ]+")


def fold(text: str | None) -> str:
    """Normalize text to lower-case words with one space around each, keeping accented letters."""
    text = INVISIBLE_CHARS.sub("", unicodedata.normalize("NFKC", text or "").casefold())
    text = HOMOGLYPH_PATTERN.sub(lambda run: run[0].translate(HOMOGLYPHS), text)
    text = PUNCTUATION.sub(" ", LEET_PATTERN.sub(_decode_leet, text)).replace("_", " ")
    return f" {' '.join(text.split())} "


def _decode_leet(run: re.Match) -> str:
    """Decode leetspeak: digits next to a letter, symbols inside a word, and a leading `$`."""
    follows_letter = run.string[run.start() - 1 : run.start()].isalpha()
    precedes_letter = run.string[run.end() : run.end() + 1].isalpha()
    if not (follows_letter or precedes_letter):
        return run[0]
    chars = run[0] if follows_letter else run[0].lstrip("@")
    return (chars if precedes_letter else chars.rstrip("@$")).translate(
        LEET_SUBSTITUTIONS
    )


class Lexicon:
    """Weighted words and phrases, with exception phrases inside which matches are ignored.

    A term ending in `*` is a prefix and matches every word that starts with it.
    """

    def __init__(
        self, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> None:
        self.weights = dict(weights)
        self.exceptions = sorted(exceptions)
        patterns = {
            fold(term).rstrip() if term.endswith("*") else fold(term): weight
            for term, weight in self.weights.items()
        } | dict.fromkeys(map(fold, self.exceptions))
        self._automaton = ahocorasick.Automaton()
        for pattern, weight in patterns.items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def hits(self, normalized_text: str) -> dict[int, float]:
        """Return the highest matching weight at each word, ignoring matches inside exceptions.

        Keys are the offset of the space preceding the word.
        """
        matches, excluded_offsets = {}, set()
        for end, (length, weight) in (
            self._automaton.iter(normalized_text) if len(self._automaton) else ()
        ):
            start = end + 1 - length
            if weight is None:
                excluded_offsets.update(range(start, end))
            else:
                matches[start] = max(weight, matches.get(start, 0.0))
        return {
            start: weight
            for start, weight in matches.items()
            if start not in excluded_offsets
        }
