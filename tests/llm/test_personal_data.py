"""Test detection and redaction of plain and obfuscated PII. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from pricelake.llm import queries
from pricelake.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text

OBFUSCATED_PII = [
    ("email", "ann.lee [at] mail [dot] example [dot] org"),
    ("email", "ann(AT)example(.)org"),
    ("email", "ann dot lee at example dot org"),
    ("email", "ann_at_example.org"),
    ("email", "ann @ example.org"),
    ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "\u0430nn@\u0435x\u0430mple.org"),
    ("email", "an\u200bn\u200b@exam\u00adple.org"),
    ("ip", "one nine two dot zero dot two dot four one"),
    ("ip", "192[.]0[.]2[.]41"),
    ("ip", "١٩٢.٠.٢.٤١"),
    ("ip", "192.O.2.4l"),
    ("card", "4l11 11I1 1111 1111"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "𝟒𝟏𝟏𝟏 𝟏𝟏𝟏𝟏 𝟏𝟏𝟏𝟏 𝟏𝟏𝟏𝟏"),
    ("phone", "+1 202-555-O1\u041eO"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+vier neun drei null fünf fünf fünf null eins"),
]
CLEAN_TEXTS = [
    "Look at example.org, or meet at the dot on the map at nine.",
    "One or two of the three were four, five or six years old (at most).",
    "Version 3.4 came out in 2019 — ½ of it in ﬁve days.",
    "See parts I.I.I.1 and II.o.l.2 of the manual.",
    generate_text(1, 500),
]


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_terms = (
            digit * (1 + pos % 2)
            for pos, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            13 <= len(extract_digits(match)) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_plain_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    tokens = "a|b.c|@|@x.y|.|-|+|_|1|25|256|007|1.2.3.4| |😀|4111111111111111|+1 (202) 555-0143|one"
    texts = [
        "".join(rng.choices(tokens.split("|"), k=25)) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    results = find_personal_data(
        make_documents_df(spark, rows, "pii_spans kind")
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert [
            span[:3] for span in row.pii_spans if not span.disguised
        ] == reference_spans(row.text)


def test_obfuscated_spans_use_original_text_offsets(spark):
    texts = [
        f"😀 oﬃce\u200b, write: {obfuscated}; ﬁne, {obfuscated}!"
        for _, obfuscated in OBFUSCATED_PII
    ]
    for row in find_personal_data(make_documents_df(spark, enumerate(texts))).collect():
        matches = [
            (span.kind, row.text[span.start : span.end]) for span in row.pii_spans
        ]
        assert matches == [OBFUSCATED_PII[row.doc_id]] * 2


def test_redaction_replaces_only_pii(spark):
    texts = [
        "Mail ann [at] example [dot] org or 192.0.2.1@example.org from 192.0.2.9.",
        None,
    ]
    redacted_df = redact_personal_data(
        make_documents_df(spark, enumerate(texts + CLEAN_TEXTS))
    ).orderBy("doc_id")
    expected = ["Mail <EMAIL> or <EMAIL> from <IP>.", "", *CLEAN_TEXTS]
    assert [row.text for row in redacted_df.collect()] == expected


def test_word_adjacent_to_complete_number_is_not_parsed_as_digit(spark):
    texts = [
        "Au +1 202 555-0143 Un agent répond",
        "the one 92.0.2.1 I saw",
        "+1 202 555 0143 I",
    ]
    redacted_df = redact_personal_data(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    expected = ["Au <PHONE> Un agent répond", "the one <IP> I saw", "<PHONE> I"]
    assert [row.text for row in redacted_df.collect()] == expected


def test_very_long_runs_and_empty_input(spark):
    runs = [
        "a" * 500_000,
        "7" * 500_000 + ".1.1.1x",
        "1 " * 200_000,
        "one " * 100_000,
        " " * 10**5,
    ]
    docs_df = make_documents_df(
        spark, enumerate(f"{run}, ann@example.org" for run in runs)
    )
    assert find_personal_data(docs_df).select("pii_spans.kind").collect() == [
        (["email"],)
    ] * len(runs)
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()


def test_query_on_sample_tables(spark, sample_tables):
    docs_df = queries.read_table(spark, sample_tables, "documents")
    for row in (
        queries.personal_data_spans(spark, sample_tables)
        .join(docs_df, "doc_id")
        .collect()
    ):
        spans = reference_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized_spans,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
