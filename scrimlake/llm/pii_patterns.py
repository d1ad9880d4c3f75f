"""Regex-based detection of PII in standard formats, in time linear in the text length."""

import re
import string
from collections.abc import Iterator

from scrimlake.llm.span_tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
_NUMBER_PATTERN = re.compile(r"[0-9]+")
# Supported card number formats: ungrouped, 4-4-4-4 or 4-6-5.
_GROUPED_CARD_PATTERN = re.compile(
    r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, ordered by kind and start.

    IP octets must be at most 255, cards need 16 to 19 digits and a valid Luhn check digit, and
    phone numbers need 8 to 15 digits. A match that fails validation is discarded entirely.
    """
    spans = [Span("email", start, end) for start, end in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        checks = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in checks:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def find_cards_in_number_runs(text: str) -> Iterator[Span]:
    """Yield valid cards from each run of numbers, allowing one non-card number at either end."""
    for run in _CARD_PATTERN.finditer(text):
        for start in (run.start(), _NUMBER_PATTERN.match(text, run.start()).end() + 1):
            cards = list(_find_consecutive_cards(text, start, run.end()))
            if cards and not _NON_DIGIT_PATTERN.search(
                text, cards[-1].end + 1, run.end()
            ):
                yield from cards
                break


def extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the check digit is valid."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, scanning outwards from each @ to avoid rescanning long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _find_consecutive_cards(text: str, start: int, end: int) -> Iterator[Span]:
    while card := _GROUPED_CARD_PATTERN.match(text, start, end):
        if luhn_remainder(extract_digits(card[0])):
            return
        yield Span("card", *card.span())
        start = card.end() + 1


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 16 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15
