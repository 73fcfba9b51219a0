"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match for this pattern, so texts without one can be skipped.
PII_PREFILTER_REGEX = r"@|[0-9]\.[0-9]|[0-9][ -]?[0-9][ -]?[0-9]|\+[0-9]"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")

# IP addresses, card numbers and phone numbers all occur within runs of these characters.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().+0-9-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """An identifier's kind and its code point offsets in the text. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that are valid, sorted by start, then ``PII_KINDS`` order."""
    spans = list(_find_emails(text))
    for run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_valid_ip),
            ("card", _CARD_PATTERN, _is_valid_card),
            ("phone", _PHONE_PATTERN, _is_valid_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text, *run.span())
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def canonicalize_identifier(text: str, span: Span) -> str:
    """Return an identifier in a canonical ``kind:value`` form that does not depend on its formatting."""
    written = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(written) if span.kind in ('card', 'phone') else written.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning back from each domain for the local part, stopping at the previous address."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_valid_ip(written: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in written.split("."))


def _is_valid_card(written: str) -> bool:
    """Check the length and Luhn checksum: every second digit from the right is doubled and its digits summed."""
    digits = [int(digit) for digit in reversed(_extract_digits(written))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_valid_phone(written: str) -> bool:
    return 10 <= len(_extract_digits(written)) <= 15


def _extract_digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)
