"""PII detection and redaction: regexes find candidate spans, checksums validate them, and context adjusts scores.

All logic is expressed with built-in column functions, so detection and redaction need a single scan and no
shuffle. The patterns use possessive quantifiers and are anchored to the start of a character run. They match the
same text as their naive equivalents, but avoid quadratic backtracking and stack overflows on a megabyte of digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from tallyhouse.llm.columns import accumulate, body, let

MIN_SCORE = 0.5

# Context window size on each side of a match, and the score boost and penalty for context words.
_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.3, 0.25
# Words suggesting that a nearby number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "example",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|KZ|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|GE|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|PK|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|EG|UA",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{codes})(?: ?[A-Z0-9]){{{length - 2}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)
_SPAN_FIELDS = ("kind", "start", "end", "score")
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Return whether the digits pass the Luhn checksum, which doubles every second digit from the right."""
    digit_values = transform(
        split(reverse(_extract_digits(match)), ""),
        lambda digit, i: when(
            i % 2 == 1, translate(digit, "123456789", "246813579")
        ).otherwise(digit),
    )
    return (
        aggregate(digit_values, lit(0), lambda total, digit: total + digit.cast("int"))
        % 10
        == 0
    )


def passes_mod_97(match: Column) -> Column:
    """Return whether an IBAN is 1 mod 97, with its first four characters moved last and letters mapped to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class Detector:
    """Detection rule for one PII type. Matches validated by ``confirm`` get ``score`` as their base score.

    Every match must contain a digit or an @, because texts with neither are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]


# High-confidence detectors that reach ``MIN_SCORE`` regardless of context.
BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        ("contact", "email", "mail", "mailto", "write"),
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        0.75,
        ("address", "client", "host", "ip", "login"),
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: F.length(_extract_digits(match)).between(14, 19)
        & passes_luhn(match),
        0.8,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        0.75,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
)

# Except for IBAN, the added patterns are ambiguous and need a supporting context word to reach ``MIN_SCORE``.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})\b",
        passes_mod_97,
        0.9,
        ("account", "bank", "iban"),
    ),
    Detector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        0.4,
        ("social security", "ssn"),
    ),
    Detector(
        "sin",
        r"\b(?=[0-9])(?<![0-9][ -])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}\b(?![ -][0-9])",
        passes_luhn,
        0.3,
        ("sin", "social insurance"),
    ),
    Detector(
        "local_phone",
        r"(?=[(0-9])(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        0.4,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
)


def pii_spans(
    text: Column,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``score``) structs, sorted by start, then detector order.

    Offsets are in code points, with exclusive ends. Each detector finds leftmost non-overlapping matches, and
    a match that fails validation is dropped without retrying its substrings. Spans of different kinds may
    overlap. Null or empty text returns an empty array.
    """

    def find_spans(full_text: Column) -> Column:
        matches = concat(
            *(
                _scored_matches(full_text, detector, rank)
                for rank, detector in enumerate(detectors)
            )
        )
        ordered = sort_array(F.filter(matches, lambda span: span.score >= min_score))
        spans = transform(
            ordered,
            lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
        )
        return when(full_text.rlike("[0-9@]"), spans).otherwise(array())

    return let(body(text), find_spans)


def _scored_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Return all matches for one detector, with a null score for those that fail validation.

    Spark returns regex matches without offsets, so offsets are derived from the lengths of the gaps between
    matches. The same gaps are searched for context words.
    """

    def compute_score(before: Column, after: Column) -> Column:
        context = concat_ws(
            " ", right(before, lit(_CONTEXT_CHARS)), left(after, lit(_CONTEXT_CHARS))
        )
        has_positive, has_negative = (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            for words in (detector.supporting_words, _NEGATIVE_CONTEXT_WORDS)
        )
        return least(
            F.round(
                detector.score + _SUPPORT * has_positive - _DOUBT * has_negative, 2
            ),
            lit(1.0),
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = accumulate(
            transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match)),
            add,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - F.length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(detector.kind).alias("kind"),
                when(
                    detector.confirm(matches[i]), compute_score(gaps[i], gaps[i + 1])
                ).alias("score"),
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(
        regexp_extract_all(text, lit(detector.pattern), 0), build_spans_if_matched
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans merge under the first span's kind.

    Text with no spans, including null text, is returned unchanged.
    """

    def redact(text_spans: Column, utf32: Column, max_ends: Column) -> Column:
        # Fixed-width UTF-32 allows slicing without a scan. Prepend a BOM so a leading U+FEFF is not consumed as one.
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_BOM), substring(utf32, start * 4 + 1, (end - start) * 4)
                ),
                "UTF-32",
            )

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(F.length(utf32), 2))
        return concat(array_join(transform(text_spans, redact_segment), ""), suffix)

    def redact_if_needed(text_spans: Column) -> Column:
        utf32 = encode(body(text), "UTF-32")
        max_ends = accumulate(text_spans["end"], greatest)
        inputs = struct(utf32.alias("wide"), max_ends.alias("reach"))
        return when(
            size(text_spans) > 0,
            let(inputs, lambda x: redact(text_spans, x.wide, x.reach)),
        ).otherwise(text)

    return let(spans, redact_if_needed)


def find_pii(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for the full text of every input row, including duplicate and null IDs."""
    return documents.select(
        "doc_id", pii_spans(col("text"), detectors, min_score).alias("spans")
    )


def redact_pii(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact PII in the ``text`` column, preserving all rows and other columns. Null text stays null."""
    return documents.withColumn(
        "text", redact_spans(col("text"), pii_spans(col("text"), detectors, min_score))
    )
