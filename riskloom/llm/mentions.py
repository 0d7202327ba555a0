"""Detect explicit mentions of protected entities in text."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple


class Mention(NamedTuple):
    """A span in code points, end exclusive, and the normalized entity it refers to."""

    kind: str
    start: int
    end: int
    entity: str


class Detector(NamedTuple):
    """A regex, a function that validates and normalizes matches, and a substring prefilter."""

    kind: str
    pattern: re.Pattern
    identify: Callable[[str], str | None]
    cue: str = ""


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _normalize_email(text: str) -> str | None:
    return text.lower() if "@" in text else None


def _normalize_ip(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return ".".join(octets) if is_valid else None


def _normalize_card(text: str) -> str | None:
    if len(text) < 16 or not 16 <= len(digits := _extract_digits(text)) <= 19:
        return None
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    luhn_sum = sum(value // 10 + value % 10 for value in weighted)
    return digits if luhn_sum % 10 == 0 else None


def _normalize_phone(text: str) -> str | None:
    return digits if 8 <= len(digits := _extract_digits(text)) <= 15 else None


# The first two patterns consume the leading run even when the rest does not match. Otherwise the
# regex engine would retry from each of its characters, which takes quadratic time on a long run.
PII_DETECTORS = (
    Detector(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _normalize_email,
        cue="@",
    ),
    Detector("ip", re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]+){3})?"), _normalize_ip),
    Detector("card", re.compile(r"[0-9](?:[ -]?[0-9])+"), _normalize_card),
    Detector(
        "phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalize_phone, cue="+"
    ),
)


def build_phrase_detector(phrases: Sequence[str]) -> Detector:
    """Return a case-insensitive detector of kind ``named`` for the given whole words or phrases."""
    alternatives = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    return Detector(
        "named",
        re.compile(rf"(?<!\w)(?:{alternatives})(?!\w)", re.IGNORECASE),
        str.lower,
    )


def find_mentions(text: str, detectors: Sequence[Detector]) -> Iterator[Mention]:
    """Yield each detector's leftmost non-overlapping matches, skipping invalid ones."""
    for kind, pattern, normalize, required_substring in detectors:
        if required_substring in text:
            for match in pattern.finditer(text):
                if normalized := normalize(match[0]):
                    yield Mention(kind, *match.span(), f"{kind}:{normalized}")
