"""Detect and redact personally identifiable information (PII).

Regular expressions find candidate spans, validators such as Luhn or mod 97 confirm them, and
context words raise or lower their scores. Emails, IP addresses, cards and international phone
numbers are the *base* kinds and are reported regardless of score. The other kinds are easily
confused with ordinary numbers, so they must reach a minimum score.

Every pattern runs in time linear in the text length.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import document_id, text_bytes

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build invoice isbn order release serial sku tracking version".split()
)

# Every kind of PII contains one of these characters, so texts without any are skipped.
PREFILTER_PATTERN = "[0-9@]"

SPAN_SCHEMA = "kind string, start int, end int, score double"


class Span(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


class Detector(NamedTuple):
    """Detection rule for one kind of PII.

    ``opening`` is the repeated character class at the start of ``pattern``, if any.
    """

    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    context: str
    opening: str = ""

    def proposals(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches.

        A pattern that fails at the start of a run of ``opening`` characters fails throughout it, so
        the rest of the run is skipped. A match can start mid-run only where the previous one ended.
        """
        regex = re.compile(self.pattern)
        run_start_regex = (
            re.compile(f"(?<!{self.opening}){self.pattern}") if self.opening else regex
        )
        position = 0
        while match := regex.match(text, position) or run_start_regex.search(
            text, position
        ):
            yield match
            position = match.end()


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the mod 97 checksum of an IBAN (ISO 13616)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(text: str) -> bool:
    return 16 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_short_card(text: str) -> bool:
    return 13 <= len(digits := _extract_digits(text)) <= 15 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    return 4 <= len(_extract_digits(text)) <= len(text) - 4 and len(set(text)) >= 10


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_DIGIT_GROUPS_PATTERN = "[0-9](?:[ -]?[0-9])++"

BASE_DETECTORS = {
    "email": Detector(
        rf"{_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.8,
        "contact email mail write",
        opening=_EMAIL_LOCAL_CHARS,
    ),
    "ip": Detector(
        r"[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.6,
        "address client host ip login",
        opening="[0-9]",
    ),
    "card": Detector(
        _DIGIT_GROUPS_PATTERN,
        _is_card,
        0.7,
        "card credit debit mastercard payment visa",
    ),
    "phone": Detector(
        r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, "call fax mobile phone tel"
    ),
}
EXTRA_DETECTORS = {
    "iban": Detector(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        passes_mod_97,
        0.8,
        "account bank iban transfer",
    ),
    "short_card": Detector(
        _DIGIT_GROUPS_PATTERN, _is_short_card, 0.3, "amex card credit debit visa"
    ),
    "local_phone": Detector(
        r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _is_phone,
        0.3,
        "call fax mobile phone tel",
    ),
    "ssn": Detector(
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.3,
        "security social ssn",
    ),
    "secret": Detector(
        "[A-Za-z0-9_-]{24,}+",
        _looks_random,
        0.3,
        "apikey bearer key password secret token",
        opening="[A-Za-z0-9_-]",
    ),
}


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` and the ``redacted`` text for each row of ``docs``.

    Each span has a ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), and a
    ``score`` from 0 to 1. Spans are ordered by kind, base kinds first, then by start. Spans of
    different base kinds may overlap; other spans are dropped if earlier ones fully cover them. In
    ``redacted``, each group of overlapping spans is replaced by a placeholder for its first kind,
    such as ``<email>``.

    Null text is treated as empty. Duplicate rows are preserved. Output columns are computed only
    if they are used downstream.
    """

    def scan_texts(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        for text, is_candidate in zip(
            texts, pc.match_substring_regex(texts, PREFILTER_PATTERN), strict=True
        ):
            decoded = text.as_py().decode(errors="replace")
            yield decoded, (
                find_spans(decoded, min_score) if is_candidate.as_py() else []
            )

    @F.arrow_udf(f"array<struct<{SPAN_SCHEMA}>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        field_types = pa.string(), pa.int32(), pa.int32(), pa.float64()
        span_type = pa.struct(list(zip(Span._fields, field_types, strict=True)))
        return pa.array([spans for _, spans in scan_texts(texts)], pa.list_(span_type))

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact(text, spans) for text, spans in scan_texts(texts)], pa.string()
        )

    text = text_bytes()
    return docs.select(
        document_id(),
        detect_spans(text).alias("spans"),
        redact_texts(text).alias("redacted"),
    )


def find_spans(text: str, min_score: float = 0.5) -> list[Span]:
    """Return the PII spans in a single text; see :func:`find_personal_data`."""
    spans, covered = [], bytearray(len(text))
    for kind, detector in (BASE_DETECTORS | EXTRA_DETECTORS).items():
        for match in detector.proposals(text):
            if not detector.is_valid(match[0]):
                continue
            start, end = match.span()
            score = _score_match(detector, text, start, end)
            if kind in BASE_DETECTORS or (
                score >= min_score and 0 in covered[start:end]
            ):
                spans.append(Span(kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span in ``text`` with a ``<kind>`` placeholder, merging overlapping spans."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind}>"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _score_match(detector: Detector, text: str, start: int, end: int) -> float:
    left_context = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    context_words = set(
        re.findall(
            "[a-z]+", f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
        )
    )
    has_positive_context = not context_words.isdisjoint(detector.context.split())
    has_negative_context = not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
    return round(
        min(
            max(
                detector.score
                + CONTEXT_WEIGHT * (has_positive_context - has_negative_context),
                0.0,
            ),
            1.0,
        ),
        2,
    )
