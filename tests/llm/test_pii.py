"""Tests for PII span detection against reference regexes, checksum and context validation, and exact redaction.

All addresses, numbers and accounts in this file are fictional or are published examples.
"""

import re
from hashlib import sha256
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.pii import BASE_DETECTORS, find_pii, redact_pii
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.builders import EDGE_CASE_IDS, documents, collect_tuples

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]])
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = [
        (pii_type, match)
        for pii_type, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if REFERENCE_DETECTORS[pii_type][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def found(spark, *texts, **options):
    return [
        [tuple(span) for span in spans]
        for _, spans in collect_tuples(find_pii(documents(spark, *texts), **options))
    ]


@pytest.fixture(scope="module")
def jumbles():
    parts = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "0",
        "256",
        "é🙂",
        "\n",
        chr(0xFEFF),
        " order ",
        "x@y.z",
        "1.2.3.004",
    ]
    parts += [CARD_NUMBER, "4111111111111111", "+1 (202) 555-0100", "000000000000"]
    rng = Random(0)
    return ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(2500)]


def test_base_spans_match_reference_regexes_in_any_context(spark, jumbles):
    spans = [
        [span[:3] for span in doc_spans if span[0] in REFERENCE_DETECTORS]
        for doc_spans in found(spark, *jumbles)
    ]
    assert spans == [find_reference_spans(text) for text in jumbles]


def test_redaction_replaces_exactly_the_detected_spans(spark, jumbles):
    def redact_reference_spans(text):
        result, cursor = "", 0
        for pii_type, start, end in find_reference_spans(text):
            result += (
                f"{text[cursor:start]}[{pii_type.upper()}]" if start >= cursor else ""
            )
            cursor = max(cursor, end)
        return result + text[cursor:]

    redacted_df = redact_pii(documents(spark, *jumbles), BASE_DETECTORS)
    assert collect_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(map(redact_reference_spans, jumbles))
    )


def test_extended_detectors_use_checksums_and_context_words(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 NOW": [("iban", 4, 31, 0.9)],
        "IBAN GB82WEST12345698765432": [("iban", 5, 27, 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "SSN: 078-05-1120": [("ssn", 5, 16, 0.7)],
        "SSN: 666-05-1120": [],
        "part 078-05-1120": [],
        f"SSN {'.' * 50} 078-05-1120": [],
        "046 454 286 is my SIN": [("sin", 0, 11, 0.6)],
        "046 454 287 is my SIN": [],
        "call (202) 555-0100": [("local_phone", 5, 19, 0.7)],
        "call about order 202-555-0100": [],
        "call +1 (202) 555-0100": [("phone", 5, 22, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
    }
    assert dict(zip(cases, found(spark, *cases))) == cases
    assert found(spark, "version 1.2.3.4", "1.2.3.4", min_score=0.6) == [
        [],
        [("ip", 0, 7, 0.75)],
    ]


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1-" * 150_000,
        "x@y" + ".z" * 100_000,
        "é 10.0.0.1," * 30_000,
    ]
    assert [len(spans) for spans in found(spark, *texts)] == [0, 0, 0, 1, 30_000]
    assert redact_pii(documents(spark, texts[-1])).first().text == "é [IP]," * 30_000


def test_query_counts_and_hashes_base_spans_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    expected = []
    for doc_id, text in collect_tuples(
        Corpus(spark, medium_dir).table("documents"), "doc_id", "text"
    ):
        spans_str = ",".join(
            ":".join(map(str, span)) for span in find_reference_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(spans_str.count, REFERENCE_DETECTORS),
                sha256(spans_str.encode()).hexdigest(),
                spans_str,
            )
        )
    result_df = queries.personal_data(spark, medium_dir)
    assert (
        collect_tuples(
            result_df,
            "doc_id",
            "n_email",
            "n_ip",
            "n_card",
            "n_phone",
            "base_sha256",
            "spans",
        )
        == expected
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_edge_case_rows_have_no_spans_and_are_unchanged(odd_documents, no_documents):
    assert collect_tuples(find_pii(odd_documents)) == [
        (doc_id, []) for doc_id in EDGE_CASE_IDS
    ]
    assert_same_rows(redact_pii(odd_documents), odd_documents)
    assert find_pii(no_documents).isEmpty() and redact_pii(no_documents).isEmpty()
