"""Rule-based PII detection using regular expressions and validators."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII entity from ``start`` to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum: double every second digit from the right, then sum all digits."""
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled))


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub("[^0-9]+", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


# The email pattern consumes a local part even without a domain, and the IP pattern never starts
# mid-number. Both give the same results as the naive patterns, but in linear time on long runs.
_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda m: "@" in m,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}
KINDS = tuple(_RULES)

# Matches never cross a line break, so only lines that match the kind's prefilter are searched.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9]",
    "phone": r"\+[0-9]",
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping any that fail validation."""
    spans = []
    for kind, (pattern, is_valid) in _RULES.items():
        prefilter = re.compile(_PREFILTER_PATTERNS[kind] + "[^\n]*")
        regex = re.compile(pattern)
        end = 0
        while hit := prefilter.search(text, end):
            start = text.rfind("\n", 0, hit.start()) + 1
            end = hit.end()
            matches = regex.finditer(text, start, end)
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans
