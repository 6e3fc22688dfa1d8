"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, left to right and without overlap. A match that fails validation
is discarded and its substrings are not retried. All patterns run in linear time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

RULE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS = str.maketrans("", "", " ().+-")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match emails outwards from the @, as matching from the left is quadratic on long words."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = found.translate(_STRIP_SEPARATORS)
    if not 16 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(found.translate(_STRIP_SEPARATORS)) <= 15


_NUMERIC_RULES = {
    "ip": (_IP_PATTERN, _is_ip),
    "card": (_CARD_PATTERN, _is_card),
    "phone": (_PHONE_PATTERN, _is_phone),
}


def find_rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) matches in code points, ordered by `RULE_KINDS`, then by start."""
    spans = [("email", *span) for span in _find_emails(text)]
    for kind, (pattern, is_valid) in _NUMERIC_RULES.items():
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
