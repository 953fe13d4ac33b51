"""A weighted lexicon, matched with Aho-Corasick against text normalized to undo obfuscation."""

import functools
import math
import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digits and symbols.
# The digit 1 can replace both i and l, so they are normalized to the same letter.
LOOKALIKES = {
    "a": "аα4@",
    "b": "вβ86",
    "c": "с",
    "d": "ԁ",
    "e": "еε3",
    "g": "9",
    "h": "һн",
    "i": "іιl1!",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Allowlist of harmless phrases that contain a common insult.
EXCEPTIONS = (
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Smoothing term added to every word count, so that a single hit does not flag a very short text.
LENGTH_PADDING = 100

_DOUBLE_DOLLAR_PATTERN = re.compile(r"\$(?<=[^\W\d]\$)\$(?!\$)")
_PUNCTUATION_SIGN_PATTERN = re.compile(r"[@$!](?![^\W\d])|!(?<!\w!)")

# The Unicode combining class of the strokes and slashes that are drawn through a letter.
_OVERLAY = 1


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches the mapping of each character."""

    _LATIN = {
        variant: letter
        for letter, variants in LOOKALIKES.items()
        for variant in variants
    }

    def __missing__(self, code: int) -> str:
        normalized = unicodedata.normalize("NFKC", chr(code)).casefold()
        self[code] = "".join(map(self._fold, normalized))
        return self[code]

    def _fold(self, character: str) -> str:
        category = unicodedata.category(character)
        if category == "Cf" or unicodedata.combining(character) == _OVERLAY:
            return ""
        return self._LATIN.get(character, character if category[0] in "LMN" else " ")


_NORMALIZATION_TABLE = _NormalizationTable()


def extract_normalized_words(text: str) -> list[str]:
    """Tokenize text, normalizing case, width and homoglyphs and removing invisible characters.

    ``@``, ``$`` and ``!`` are treated as letters only before a letter, and ``$$`` also after one.
    Overlay strokes are removed, but accents are kept because they often distinguish words.
    """
    composed = _DOUBLE_DOLLAR_PATTERN.sub("ss", unicodedata.normalize("NFC", text))
    return (
        _PUNCTUATION_SIGN_PATTERN.sub(" ", composed)
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


class LexiconHits(NamedTuple):
    """Lexicon match statistics for one text."""

    n_words: int
    n_hits: int
    weight: float

    @property
    def density(self) -> float:
        """The total hit weight, normalized by the smoothed word count."""
        return self.weight / (self.n_words + LENGTH_PADDING)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases, and a logistic curve from hit density to probability.

    A term is a word, a phrase, or a stem such as ``idiot*`` that matches any longer word with that
    prefix. If several terms start at the same word, only the highest weight counts. Matches inside
    an allowlisted phrase are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slope: float = 120.0
    intercept: float = -9.0

    def find(self, text: str) -> LexiconHits:
        """Match all terms and allowlisted phrases in a single pass over the text."""
        words = extract_normalized_words(text)
        padded = f" {' '.join(words)} "
        matches, allowlisted_positions = [], set()
        for last, (length, weight) in (
            self._automaton.iter(padded) if self._automaton else ()
        ):
            span = range(last + 1 - length, last + 1)
            if weight is None:
                allowlisted_positions.update(span)
            elif padded[last] == " " or padded[last + 1] != " ":
                matches.append((weight, span.start, span))
        max_weights = {}
        for weight, start, span in matches:
            if not allowlisted_positions.issuperset(span):
                max_weights[start] = max(weight, max_weights.get(start, 0.0))
        return LexiconHits(
            len(words), len(max_weights), math.fsum(max_weights.values())
        )

    def probability(self, hits: LexiconHits) -> float:
        """Return the probability that a text with these hits is toxic, or 0 if there are none."""
        if hits.weight == 0:
            return 0.0
        return 0.5 + 0.5 * math.tanh(
            (self.slope * math.sqrt(hits.density) + self.intercept) / 2
        )

    @functools.cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        sorted_terms = sorted(self.weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *sorted_terms,
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if words := extract_normalized_words(term):
                pattern = f" {' '.join(words)}" + ("" if term.endswith("*") else " ")
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton
