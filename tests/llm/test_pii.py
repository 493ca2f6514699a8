"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tillroll.llm.pii import detect_pii, redact

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"ab.@_-+ ()09é😀\n",
    *(
        "x@y.z",
        "10.0.0.1",
        "256.1.1.1",
        "001.2.3.0004",
        CARD_NUMBER,
        "4111111111111112",
        "+1 (555) 010-99",
    ),
]


def is_luhn_valid(digits):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def collect_spans(spark, texts):
    return [
        spans
        for _, spans in sorted(
            detect_pii(create_documents_df(spark, enumerate(texts))).collect()
        )
    ]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    rows = [
        (100 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))))
        for n in range(600)
    ]
    rows += [*make_edge_case_rows(), (99, "a@b.c_d@e.f 99999999999.1.1.1")]
    detected = detect_pii(create_documents_df(spark, rows))
    assert not re.search("Python|Arrow", get_physical_plan(detected))
    actual = (
        (doc_id, tuple(span[:3] for span in spans if span.kind in REFERENCE_RULES))
        for doc_id, spans in detected.collect()
    )
    assert_same_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "my Amex is 378282246310005": [("short_card", 0.7)],
        "it is 378282246310005": [],
        f"card {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the tracking code": [("card", 0.5)],
        "version 1.2.3.4": [("ip", 0.5)],
        "call (555) 010-1234": [("local_phone", 0.6)],
        "call +1 (555) 010-1234": [("phone", 1.0)],
        f"call {'x' * 40} 555-010-1234": [],
        "SSN 123-45-6789, SSN 666-45-6789": [("ssn", 0.6)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, cases)
    ]
    assert actual == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
        "a@b.c " * 20_000,
    ]
    spans_per_doc = collect_spans(spark, texts)
    assert list(map(len, spans_per_doc)) == [0, 0, 0, 1, 20_000]
    assert spans_per_doc[-1][-1][:3] == ("email", 119_994, 119_999)


def test_redaction_changes_only_pii_spans(spark):
    cases = {
        f"😀 é x@y.org\ufeff, {CARD_NUMBER}.": "😀 é <EMAIL>\ufeff, <CARD>.",
        "me@10.0.0.1 and 10.0.0.2": "<EMAIL> and <IP>",
        "10.0.0.1+4930123456": "<IP><PHONE>",
    }
    docs = create_documents_df(
        spark, [*make_edge_case_rows(), *enumerate(cases, 50)]
    ).selectExpr("*", "-1L AS n_chars")
    redacted = redact(docs, length_column="n_chars")
    assert redacted.dtypes == docs.dtypes
    expected = [
        (doc_id, text, len(text)) for doc_id, text in enumerate(cases.values(), 50)
    ]
    expected += [(*row, -1) for row in make_edge_case_rows()]
    assert_same_rows(redacted.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_no_spans(spark):
    assert collect_spans(spark, []) == []
