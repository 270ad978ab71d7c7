"""Transducers that reverse common obfuscations of identifiers while tracking character offsets.

Each transducer rewrites the matches of a pattern and copies the rest. It records its edits, so an
output span can be mapped back to its input, and through a chain of transducers to the source text.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps Cyrillic and Greek letters, dashes and full stops to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(zip("аеіјорсѕухАВЕІЈКМНОРСЅТХ", "aeijopcsyxABEIJKMHOPCSTX")),
    **dict(zip("αινορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopABEZHIKMNOPTYX")),
    **dict(zip("‐‑‒−。", "----.")),
}
# Letters that resemble 0 and 1 inside a number.
_LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")
# The digits 0 to 9 spelled out in English, German, French and Spanish.
_DIGIT_SPELLINGS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_WORDS = {
    word: str(digit)
    for spellings in _DIGIT_SPELLINGS
    for digit, word in enumerate(spellings.split())
}
# Spelled-out digits are treated as prose unless the number has at least this many digits.
_MIN_DIGITS = 4

_DIGIT_WORD = "|".join(DIGIT_WORDS)
_DIGIT = rf"(?:[0-9]+|{_DIGIT_WORD})\b"
_EDGE_WORDS = re.compile(
    rf"(?is)(?:(?:{_DIGIT_WORD})[ ().-]{{1,3}})?(.*?)(?:[ ().-]{{1,3}}(?:{_DIGIT_WORD}))?"
)
_OPEN, _CLOSE = r" {0,3}[\[({<] ?", r" ?[\])}>] {0,3}"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}| {{1,3}}dot {{1,3}}|_dot_)"
_LABEL = r"[a-z0-9-]{1,63}"
# Common top-level domains.
_TLD = r"(?:com|org|net|edu|gov|info|biz|io|co|uk|de|fr|es|eu|ru)\b"
_SPELLED_DOMAIN = rf"(?:{_LABEL}(?:\.|{_DOT})){{0,8}}{_LABEL}{_DOT}{_TLD}"


class Alignment(NamedTuple):
    """A transducer's output text, with the output span and input span of each edit."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the output span from ``start`` to ``end`` back to its input span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        index = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[index - 1] if index else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with the result of ``rewrite``."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def __call__(self, text: str) -> Alignment:
        edits, shift = [], 0

        def rewrite_and_record(match: re.Match) -> str:
            nonlocal shift
            replacement, (start, end) = self.rewrite(match), match.span()
            if replacement != match[0] and (len(replacement), end - start) != (1, 1):
                edits.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                shift += len(replacement) - (end - start)
            return replacement

        return Alignment(self.pattern.sub(rewrite_and_record, text), edits)


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else _HOMOGLYPHS.get(character, character)


def _normalize_digits(match: re.Match) -> str:
    n_digits, n_letters = (
        sum(map(predicate, match[0])) for predicate in (str.isdigit, str.isalpha)
    )
    return match[0].translate(_LETTER_TO_DIGIT) if n_digits >= n_letters else match[0]


def _normalize_spelled_number(match: re.Match) -> str:
    tokens = re.findall(r"[^\W_]+|[.+]", match[0].lower())
    symbol_words = {"plus": "+", "dot": ".", "point": "."}
    number = "".join(
        DIGIT_WORDS.get(token) or symbol_words.get(token, token) for token in tokens
    )
    has_words = any(token.isalpha() for token in tokens)
    return (
        number
        if has_words and sum(map(str.isdigit, number)) >= _MIN_DIGITS
        else match[0]
    )


def _compile_transducer(pattern: str, rewrite: Callable[[re.Match], str]) -> Transducer:
    return Transducer(re.compile(pattern, re.IGNORECASE), rewrite)


TRANSDUCERS = (
    # Full-width, styled, non-Latin and invisible characters. Accented Latin letters are not obfuscation.
    Transducer(re.compile(r"[^\x00-\x7f\xc0-\u024f]"), _normalize_character),
    # Lookalike letters among at least as many digits. A word such as "I" next to a number is unchanged.
    Transducer(re.compile(r"\b[0-9OoIl]+(?:[.-][0-9OoIl]+)*\b"), _normalize_digits),
    _compile_transducer(
        rf"(?:\+ ?|\bplus |\b){_DIGIT}(?:(?:{_DOT}| point |\.|[ ()-]{{1,3}}){_DIGIT})+",
        _normalize_spelled_number,
    ),
    # A bare "at" is a common word, so only replace it before a domain with an obfuscated dot.
    _compile_transducer(
        rf"{_OPEN}(?:at|@){_CLOSE}|_at_| @ | at (?={_SPELLED_DOMAIN})", lambda _: "@"
    ),
    _compile_transducer(rf"(?<=[a-z0-9]){_DOT}(?=[a-z0-9])", lambda _: "."),
)

# No transducer changes a text that does not match this pattern. Written for Arrow's fast regex engine.
PREFILTER_PATTERN = (
    r"[0-9][.-]?[OoIl]|[OoIl][.-]?[0-9]|"
    r"[^\x00-\x7f\x{c0}-\x{24f}]| @ |(?i:[\[({<_] ?(?:at|dot|@|\.) ?[\])}>_]"
    rf"|\b(?:dot|point|plus|{_DIGIT_WORD})\b)"
)


def normalize(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Return the deobfuscated ``text`` and a function that maps its spans back to the source."""
    alignments = []
    for transducer in TRANSDUCERS:
        alignments.append(transducer(text))
        text = alignments[-1].text

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for alignment in reversed(alignments):
            start, end = alignment.source_span(start, end)
        return start, end

    return text, to_source_span


def trim_edge_digit_words(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim up to one spelled-out digit from each end of the span, as it may be surrounding prose."""
    return _EDGE_WORDS.fullmatch(text, start, end).span(1)
