"""PII detection and masking using only built-in Spark functions.

A regex finds candidate spans, a validator accepts or rejects each one, and context keywords raise
or lower its score. Offsets are zero-based code point positions, with exclusive ends.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    rlike,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tillroll.llm.arrays import let, cumulative_sums, total
from tillroll.llm.documents import doc_id, sanitized_text

MIN_SCORE = 0.5
CONTEXT_WINDOW_CHARS = 40
CONTEXT_SCORE_DELTA = 0.3


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits has a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    return total(transform(split(reverse(digits), ""), luhn_value)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an uppercase IBAN without spaces has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        as_digit = remainder * 10 + code - ord("0")
        as_letter = remainder * 100 + code - ord("A") + 10
        return when(code <= ord("9"), as_digit).otherwise(as_letter) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def validate(found: Column) -> Column:
        return let(
            _extract_digits(found),
            lambda d: F.length(d).between(min_digits, max_digits) & passes_luhn(d),
        )

    return validate


def _is_ip_address(found: Column) -> Column:
    return forall(split(found, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_iban(found: Column) -> Column:
    normalized = replace(found, lit(" "))
    return F.length(normalized).between(15, 34) & passes_mod_97(normalized)


@dataclass(frozen=True)
class Recognizer:
    """Detects one type of PII from the leftmost, non-overlapping matches of ``pattern``.

    A match accepted by the ``confirm`` validator gets the base ``score``. The score increases by
    ``CONTEXT_SCORE_DELTA`` if a positive keyword (``for_it``) appears within
    ``CONTEXT_WINDOW_CHARS``, without crossing an adjacent match, and decreases by the same amount
    for a negative keyword (``against_it``). ``clue`` is a cheap prefilter regex that every match
    must contain.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    for_it: Sequence[str] = ()
    against_it: Sequence[str] = ()
    clue: str = "[0-9]"

    def proposals(self, text: Column) -> Column:
        """Return the matches, surrounding text and scoring settings, or null if no match is valid."""

        def build_candidates(matches: Column) -> Column:
            fields = {
                "kind": lit(self.kind),
                "score": lit(self.score),
                "for_it": lit(_keyword_pattern(self.for_it)),
                "against_it": lit(_keyword_pattern(self.against_it)),
                "matches": matches,
                "gaps": split(text, self.pattern),
            }
            return when(array_contains(matches["valid"], True), _struct(fields))

        raw_matches = regexp_extract_all(text, lit(self.pattern), 0)
        validated = transform(
            raw_matches,
            lambda match: _struct({"text": match, "valid": self.confirm(match)}),
        )
        return let(validated, build_candidates)


def _struct(fields: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _keyword_pattern(keywords: Sequence[str]) -> str:
    return rf"(?iU)\b(?:{'|'.join(keywords)})\b" if keywords else "(?!)"


def _scored_spans(candidates: Column) -> Column:
    """Convert candidate matches to scored spans.

    Spark does not return match offsets, so they are derived from the match and gap lengths.
    """
    matches = candidates["matches"]
    gaps = candidates["gaps"]
    window_size = lit(CONTEXT_WINDOW_CHARS)

    def build_span(end: Column, index: Column) -> Column:
        context = concat_ws(
            " ", right(gaps[index], window_size), left(gaps[index + 1], window_size)
        )
        has_positive, has_negative = (
            rlike(context, candidates[field]).cast("int")
            for field in ("for_it", "against_it")
        )
        score = (
            candidates["score"] + (has_positive - has_negative) * CONTEXT_SCORE_DELTA
        )
        fields = {
            "kind": candidates["kind"],
            "start": end - F.length(matches[index]["text"]),
            "end": end,
            "score": F.round(least(greatest(score, lit(0.0)), lit(1.0)), 2),
        }
        return when(matches[index]["valid"], _struct(fields))

    segment_lengths = transform(
        matches, lambda found, index: F.length(gaps[index]) + F.length(found["text"])
    )
    return transform(cumulative_sums(segment_lengths), build_span)


_CARD_KEYWORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_KEYWORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_KEYWORDS = ("order", "invoice", "tracking", "serial", "isbn", "ean", "imei")

# These are reported regardless of context. The possessive quantifiers and lookbehinds do not change
# the matches; they keep matching linear and avoid stack overflows on very long alphanumeric runs.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: lit(True),
        0.9,
        for_it=("email", "mail", "contact", "courriel", "correo"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.8,
        for_it=("ip", "host", "server", "address", "client"),
        against_it=("version", "release", "section", "chapter"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        0.8,
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: F.length(_extract_digits(found)).between(8, 15),
        0.8,
        for_it=_PHONE_KEYWORDS,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
        r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _is_iban,
        0.8,
        for_it=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
)

# These are prone to false positives, so they only reach ``MIN_SCORE`` near a positive keyword.
CONTEXT_RECOGNIZERS = (
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(13, 15),
        0.4,
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .(-])(?<![0-9] \()"
        r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda found: lit(True),
        0.3,
        _PHONE_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda found: ~found.rlike("^(000|666|9)|-00-|0000$"),
        0.3,
        ("ssn", "social security"),
        _SERIAL_KEYWORDS,
    ),
)
RECOGNIZERS = (*HIGH_CONFIDENCE_RECOGNIZERS, *CONTEXT_RECOGNIZERS)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans (``kind``, ``start``, ``end``, ``score``), ordered by recognizer and start.

    Spans of different kinds may overlap. A null text has no spans.
    """
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))

    def find_candidates(input_text: Column) -> Column:
        def run_recognizers(hits: Column) -> Column:
            return array(
                *(
                    when(hits[prefilters.index(r.clue)], r.proposals(input_text))
                    for r in recognizers
                )
            )

        return let(
            array(*(input_text.rlike(pattern) for pattern in prefilters)),
            run_recognizers,
        )

    spans = flatten(
        transform(F.filter(let(text, find_candidates), isnotnull), _scored_spans)
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see ``pii_spans``) for each input row.

    Null and empty texts have no spans, and long texts are not truncated. Null and duplicate ids
    pass through. No shuffle is required.
    """
    # Wrap the spans in a generator so Spark evaluates them once, however many columns use them.
    spans = explode(array(pii_spans(sanitized_text(), recognizers, min_score)))
    return docs.select(doc_id(), spans.alias("spans"))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``<KIND>`` placeholder. Overlapping spans are merged and take the
    kind of the earliest span."""

    def make_boundary(span: Column, field: str, delta: int) -> Column:
        return struct(
            span[field].alias("place"),
            lit(delta).alias("step"),
            span["kind"].alias("kind"),
        )

    def build_masked_text(boundaries: Column, utf32: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start.
        # Decoding strips a leading BOM, so prepend one to each slice to preserve its content.
        def slice_text(start: Column, end: Column) -> Column:
            start = start.cast("int") * 4
            end = coalesce(end.cast("int") * 4, F.length(utf32))
            segment = substring(utf32, start + 1, end - start)
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def render_segment(depth: Column, index: Column) -> Column:
            current = boundaries[index]
            following = get(boundaries, index + 1)
            placeholder = concat(lit("<"), upper(current["kind"]), lit(">"))
            is_start = (depth == 1) & (current["step"] == 1)
            return when(is_start, placeholder).when(
                depth == 0, slice_text(current["place"], following["place"])
            )

        segments = transform(cumulative_sums(boundaries["step"]), render_segment)
        return concat_ws("", slice_text(lit(0), boundaries[0]["place"]), segments)

    def mask_if_needed(boundaries: Column) -> Column:
        masked_text = let(
            encode(make_valid_utf8(text), "UTF-32"),
            lambda utf32: build_masked_text(boundaries, utf32),
        )
        return when(size(boundaries) > 0, masked_text).otherwise(text)

    boundary_pairs = transform(
        spans,
        lambda span: array(
            make_boundary(span, "start", 1), make_boundary(span, "end", -1)
        ),
    )
    return let(sort_array(flatten(boundary_pairs)), mask_if_needed)


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    length_column: str | None = None,
) -> DataFrame:
    """Mask PII in ``text``, preserving all rows and columns.

    If given, ``length_column`` is updated for rows whose text changes. Rows without PII, including
    those with null or empty text, are unchanged.
    """
    spans = pii_spans(sanitized_text(), recognizers, min_score)
    masked_text = explode(array(mask_spans(col("text"), spans))).alias("masked")
    row = col("row").withField("text", col("masked"))
    if length_column:
        length = F.length("masked").cast(docs.schema[length_column].dataType)
        length = when(col("masked") != col("row.text"), length)
        row = row.withField(length_column, coalesce(length, col("row")[length_column]))
    return docs.select(struct("*").alias("row"), masked_text).select(inline(array(row)))
