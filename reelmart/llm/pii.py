"""Detect and mask personally identifiable information (PII).

Regexes find candidate spans, checksums and range checks validate them, and context words adjust
the score.
"""

import ipaddress
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.workers import apply_text_udf

MIN_SCORE = 0.5
# Context window size on each side of a match, and the score adjustment for context words.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double, is_base: boolean>>"
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]+")
_LETTERS_PATTERN = regex.compile(r"\p{L}+")
# Every pattern below requires at least one of these characters.
_PREFILTER_BYTES = b"0123456789@:[("


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    is_base: bool


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a valid length and check digits (ISO 7064)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_routing_number(match: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(match, (3, 7, 1) * 3)) % 10
        == 0
    )


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """The regex, validator, initial score and context words for one PII type.

    Valid matches of a base type are always reported; other types must reach the minimum score.
    Set `may_overrun` if the pattern can consume the following words. An invalid match is then
    retried with trailing words removed.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    context: str
    is_base: bool = False
    may_overrun: bool = False

    def confirmed_part(self, match: str) -> str:
        """Return the match if valid, else its longest valid prefix if `may_overrun`, else ""."""
        while match and not self.confirms(match):
            match = match.rpartition(" ")[0] if self.may_overrun else ""
        return match


_EMAIL_CONTEXT_WORDS = "email mail contact write correo courriel"
_IP_CONTEXT_WORDS = "ip address host client server login"
_CARD_CONTEXT_WORDS = (
    "card visa mastercard amex credit debit cvv expires kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone call mobile cell fax telefon téléphone teléfono"
)
_BANK_CONTEXT_WORDS = "iban bank account routing aba transfer konto compte cuenta"
# Words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release order invoice isbn sku serial tracking".split()
)

RECOGNIZERS = (
    # The lookbehinds in the first two patterns do not affect the matches. They prevent a long
    # non-matching run from being rescanned from every character.
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        _EMAIL_CONTEXT_WORDS,
        is_base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.6,
        _IP_CONTEXT_WORDS,
        is_base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        _CARD_CONTEXT_WORDS,
        is_base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
        is_base=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        passes_mod_97,
        0.9,
        _BANK_CONTEXT_WORDS,
        may_overrun=True,
    ),
    # A card number adjacent to other digits, such as its expiry date.
    Recognizer(
        "embedded_card",
        r"\b[3-6][0-9]{3}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        _is_card,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.4,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "routing_number", r"\b[0-9]{9}\b", _is_routing_number, 0.3, _BANK_CONTEXT_WORDS
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        bool,
        0.7,
        _EMAIL_CONTEXT_WORDS,
    ),
)
_PATTERNS = [regex.compile(recognizer.pattern) for recognizer in RECOGNIZERS]


def find_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a `pii` array of the `Span`s found in the full text; empty for null or empty text."""
    find_spans = partial(_find_spans_in_bytes, min_score)
    return docs.withColumn(
        "pii",
        apply_text_udf(docs.sparkSession, find_spans, _SPANS_SCHEMA, F.col("text")),
    )


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as "<EMAIL>", preserving nulls.

    Overlapping spans are merged and use the first span's placeholder.
    """
    masked_text = apply_text_udf(
        docs.sparkSession, partial(_mask_text, min_score), "string", F.col("text")
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked_text))


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in `text`, in `RECOGNIZERS` order and then by start offset.

    Base types use leftmost non-overlapping matches, and substrings of an invalid match are not
    retried. A span of any other type is skipped if earlier spans fully cover it.
    """
    spans, coverage_mask = [], bytearray(len(text))
    for recognizer, pattern in zip(RECOGNIZERS, _PATTERNS, strict=True):
        for match in pattern.finditer(text, overlapped=recognizer.may_overrun):
            if not (valid_prefix := recognizer.confirmed_part(match[0])):
                continue
            start = match.start()
            end = match.start() + len(valid_prefix)
            score = _score_match(recognizer, text, start, end)
            if recognizer.is_base or (
                score >= min_score and 0 in coverage_mask[start:end]
            ):
                spans.append(
                    Span(recognizer.kind, start, end, score, recognizer.is_base)
                )
                coverage_mask[start:end] = b"\1" * (end - start)
    return spans


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    nearby_words = set(_LETTERS_PATTERN.findall(context.lower()))
    polarity = bool(nearby_words.intersection(recognizer.context.split())) - bool(
        nearby_words & NEGATIVE_CONTEXT_WORDS
    )
    return round(min(recognizer.score + polarity * CONTEXT_WEIGHT, 1.0), 2)


def _find_spans_in_bytes(min_score: float, text: bytes) -> list[Span]:
    if not any(byte in text for byte in _PREFILTER_BYTES):
        return []
    return find_pii_spans(text.decode(errors="replace"), min_score)


def _mask_text(min_score: float, content: bytes) -> str:
    text = content.decode(errors="replace")
    parts = []
    cursor = 0
    for span in sorted(
        _find_spans_in_bytes(min_score, content), key=lambda span: span.start
    ):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
