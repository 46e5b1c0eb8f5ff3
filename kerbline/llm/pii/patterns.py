"""Strict patterns for PII detection. Every search runs in time linear in the text length."""

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = EMAIL, IP, CARD, PHONE = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Prefilter: any valid match of the numeric patterns lies entirely within one candidate.
_NUMERIC_CANDIDATE = re.compile(r"[+0-9][ ().0-9+-]{6,}")
_NUMERIC = {
    IP: re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])+"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_OBFUSCATED_SEPARATOR = re.compile(
    r" ?[\[({](at|dot|\.)[\])}] ?| (at|dot) ", re.IGNORECASE
)
_GROUPED_DIGITS = re.compile(r"[+(]?[0-9]+(?:[ ()./-]{1,3}[0-9]+)*")
# Text that resembles PII: a number with thousands separators, or "dot" without a common TLD.
_FALSE_POSITIVE_PATTERN = re.compile(
    r"[1-9][0-9]{0,2}(?:[ .][0-9]{3})+|.* dot (?!(?:com|org|net|edu|gov|info)$)[a-z]{3,}",
    re.IGNORECASE,
)


class Span(NamedTuple):
    """A PII span, with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int]:
        """Return the sort key: start offset, then kind in the order of ``KINDS``."""
        return self.start, KINDS.index(self.kind)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation."""
    spans = list(_find_emails(text))
    for candidate in _NUMERIC_CANDIDATE.finditer(text):
        for kind, pattern in _NUMERIC.items():
            matches = pattern.finditer(text, *candidate.span())
            spans += (
                Span(kind, *match.span())
                for match in matches
                if _is_valid_value(kind, match[0])
            )
    return sorted(spans, key=Span.order)


def is_plausible(text: str, span: Span) -> bool:
    """Check whether a loosely formatted span is on word boundaries and plausible for its kind."""
    if (
        text[span.start - 1 : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
    ):
        return False
    value = text[span.start : span.end]
    if _FALSE_POSITIVE_PATTERN.fullmatch(value):
        return False
    deobfuscated = _OBFUSCATED_SEPARATOR.sub(
        lambda m: "@" if "at" in m[0].lower() else ".", value
    )
    if Span(span.kind, 0, len(deobfuscated)) in find_pattern_spans(deobfuscated):
        return True
    if span.kind == IP:
        return _is_ipv6(value)
    if span.kind == EMAIL or (span.kind == PHONE and value.isdigit()):
        return False
    return bool(_GROUPED_DIGITS.fullmatch(value)) and _is_valid_value(span.kind, value)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(
        value // 10 + value % 10 for value in doubled
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain first; trying every word as a local part is quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        min_start = domain.start()
        if start < domain.start():
            yield Span(EMAIL, start, domain.end())
            min_start = domain.end()


def _is_valid_value(kind: str, value: str) -> bool:
    if kind == IP:
        octets = (octet.lstrip("0") or "0" for octet in value.split("."))
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = re.sub("[^0-9]", "", value)
    if kind == CARD:
        return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return 10 <= len(digits) <= 15


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return value.count(":") > 2
