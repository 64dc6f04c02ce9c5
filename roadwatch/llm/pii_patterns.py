"""Rule-based PII detection using regex patterns and validators."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A range of text in code points, with the index of its kind. Spans sort by start."""

    start: int
    kind: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _has_card_length(text: str) -> bool:
    return 12 <= len(_extract_digits(text)) <= 19


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return _has_card_length(text) and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# One (pattern, validator) pair per kind. A match only counts if group 1 matched. Where that group
# is optional, a non-matching run is consumed once instead of being rescanned from each character.
_RULES = (
    (re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"), bool),
    (re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    (re.compile(r"[0-9]([\x20-]?[0-9])+"), _is_card),
    (re.compile(r"\+([0-9][\x20().0-9-]+[0-9])"), _is_phone),
)
# Relaxed rules: email local parts may be in any script, and card numbers skip the Luhn check.
_LOOSE_RULES = (
    (re.compile(r"[\w.%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"), bool),
    _RULES[1],
    (_RULES[2][0], _has_card_length),
    _RULES[3],
)
# Every valid match contains one of these characters, and none contains a line break.
PREFILTER_PATTERN = "[@0-9]"


def find_pattern_spans(text: str, loose: bool = False) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start."""
    spans, line_end = [], -1
    for line in text.split("\n"):
        line_start = line_end + 1
        line_end = line_end + 1 + len(line)
        if re.search(PREFILTER_PATTERN, line):
            for kind, (pattern, is_valid) in enumerate(
                _LOOSE_RULES if loose else _RULES
            ):
                for match in pattern.finditer(text, line_start, line_end):
                    if match[1] and is_valid(match[0]):
                        spans.append(Span(match.start(), kind, match.end()))
    return sorted(spans)
