"""Detect and redact plain or obfuscated PII: email and IP addresses, card and phone numbers.

The detectors run on the raw text and again after :mod:`pricelake.llm.deobfuscation`. Matches found
only in the second pass are mapped back to offsets in the raw text. No shuffle is required.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricelake.llm import deobfuscation, frames

Span = tuple[str, int, int, bool]
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to (repeated leading character class, remaining pattern, validator).
_DETECTORS = {
    "email": ("[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": ("[0-9]", r"(?:\.[0-9]+){3}", _is_ipv4_address),
    "card": (None, r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    "phone": (
        None,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
KINDS = tuple(_DETECTORS)
# Every unobfuscated identifier contains one of these characters, while most texts contain none.
_PII_PREFILTER_PATTERN = "[0-9@]"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans`` (``kind``, ``start``, ``end``, ``disguised``), sorted by kind and start.

    Offsets count code points of ``text`` and the end is exclusive. Plain spans are the leftmost
    non-overlapping matches of their kind that pass validation. An obfuscated span is added unless a
    plain span of the same kind contains it, ignoring a digit word such as "one" or "un" at either
    end. Null and empty texts have no spans. Runtime is linear in the text length.
    """
    return_type = (
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    return docs.withColumn("pii_spans", frames.per_text(_find_spans_batch, return_type))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each identifier in ``text`` with a tag such as ``<EMAIL>``; null becomes empty.

    Overlapping identifiers share the tag of the first.
    """
    return docs.withColumn("text", frames.per_text(_redact_batch, "string"))


def _iter_matches(
    text: str, prefix_class: str | None, pattern: str
) -> Iterator[re.Match]:
    """Yield leftmost matches in linear time by trying each ``prefix_class`` run only at its start."""
    if prefix_class is None:
        yield from re.finditer(pattern, text)
        return
    if not re.search(pattern, text):
        return
    match_regex = re.compile(f"{prefix_class}+{pattern}")
    search_regex = re.compile(
        f"{prefix_class}(?<!{prefix_class}{prefix_class}){prefix_class}*{pattern}"
    )
    position = 0
    while match := match_regex.match(text, position) or search_regex.search(
        text, position
    ):
        yield match
        position = match.end()


def _detect(text: str, kind: str) -> list[tuple[int, int]]:
    prefix_class, pattern, is_valid = _DETECTORS[kind]
    return [
        match.span()
        for match in _iter_matches(text, prefix_class, pattern)
        if is_valid(match[0])
    ]


def _find_spans(text: str, may_be_obfuscated: bool) -> list[Span]:
    normalized, to_source_span = (
        deobfuscation.normalize(text) if may_be_obfuscated else (text, None)
    )
    spans = []
    for kind in KINDS:
        plain_spans = _detect(text, kind)
        kind_spans = {(kind, start, end, False) for start, end in plain_spans}
        for span in _detect(normalized, kind) if normalized != text else ():
            start, end = to_source_span(*span)
            trimmed_start, trimmed_end = deobfuscation.trim_edge_digit_words(
                text, start, end
            )
            n_preceding = bisect_right(plain_spans, (trimmed_start, len(text)))
            if not n_preceding or plain_spans[n_preceding - 1][1] < trimmed_end:
                kind_spans.add((kind, start, end, True))
        spans += sorted(kind_spans)
    return spans


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    prefilter_masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (_PII_PREFILTER_PATTERN, deobfuscation.PREFILTER_PATTERN)
    )
    spans = [
        (
            _find_spans(text.as_py(), may_be_obfuscated)
            if may_have_pii or may_be_obfuscated
            else []
        )
        for text, may_have_pii, may_be_obfuscated in zip(texts, *prefilter_masks)
    ]
    return pa.array(spans, pa.list_(_SPAN_TYPE))


def _redact(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"<{span['kind'].upper()}>"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])


def _redact_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_redact, texts.to_pylist(), _find_spans_batch(texts).to_pylist()),
        pa.string(),
    )
