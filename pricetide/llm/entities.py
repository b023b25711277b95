"""Detect personally identifiable information (PII) in text."""

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm import streets
from pricetide.llm.names import SURNAME_ENDINGS, TITLES


class Mention(NamedTuple):
    """A detected text span. Mentions of the same entity share a kind and canonical value."""

    start: int
    end: int
    kind: str
    value: str


class Detector(NamedTuple):
    """Regex-based detector for one kind of PII.

    ``pattern`` runs only on texts that match the cheap ``hint`` prefilter, and its first group
    captures the mention. ``canonical`` returns the canonical value, or None if validation fails.
    """

    kind: str
    hint: str
    pattern: str
    canonical: Callable[[str], str | None]

    def find(self, text: str) -> Iterator[Mention]:
        """Yield the valid mentions in ``text``.

        A match that fails validation may include an adjacent token, so its subspans are retried.
        """
        pattern, start = re.compile(self.pattern), 0
        while match := pattern.search(text, start):
            start = match.start() + 1
            while match and not (value := self.canonical(match[1])):
                match = pattern.match(
                    text, match.start(), text.rfind(" ", *match.span(1))
                )
            if match:
                start = match.end()
                yield Mention(*match.span(1), self.kind, value)


def luhn_remainder(digits: str) -> int:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(product // 10 + product % 10 for product in weighted) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _compact(mention: str) -> str:
    return "".join(filter(str.isalnum, mention)).lower()


def _canonicalize_card(mention: str) -> str | None:
    return None if luhn_remainder(digits := _compact(mention)) else digits


def _canonicalize_iban(mention: str) -> str | None:
    return iban if iban_remainder(iban := _compact(mention)) == 1 else None


def _canonicalize_phone(mention: str) -> str | None:
    return digits if 7 <= len(digits := _compact(mention).lstrip("0")) <= 14 else None


def _canonicalize_ip_address(mention: str) -> str | None:
    try:
        return str(ipaddress.ip_address(mention))
    except ValueError:
        return None


def _canonicalize_secret(mention: str) -> str | None:
    return mention if any(map(str.isdigit, mention)) else None


SECRET_LABELS = r"(?i:token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key)"
SECRET_PREFIXES = r"(?:AKIA|ASIA|gh[pousr]_|sk[-_](?:live_|test_)?|xox[abp]-)"
PHONE_LABELS = r"(?i:phone|mobile?|fax|t[eé]l(?:[eé]phone|[eé]fono?)?)\.? ?:? ?"
NORTH_AMERICAN_NUMBER = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
CARD_NUMBER = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
YEAR = r"(?:1[89]|20)\d\d"

DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?<!\w)(\w[\w.%+-]{0,63}@(?:[^\W_][\w-]{0,62}\.){1,8}[^\W\d_]{2,24})",
        str.lower,
    ),
    Detector(
        "secret",
        SECRET_LABELS,
        rf"""(?a){SECRET_LABELS}\w{{0,20}}["']? ?[:=] ?["']?([\w+/-]{{8,}}(?:\.[\w-]{{8,}})*)""",
        _canonicalize_secret,
    ),
    Detector("secret", SECRET_PREFIXES, rf"(?a)\b{SECRET_PREFIXES}([\w-]{{16,}})", str),
    Detector("secret", "eyJ", r"(?a)(?<![\w-])eyJ([\w-]{8,}(?:\.[\w-]{8,}){2})", str),
    Detector(
        "iban",
        r"[A-Z]{2}\d\d",
        r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        _canonicalize_iban,
    ),
    Detector(
        "card",
        r"\d{4}[ -]?\d{4}",
        rf"(?a)(?<!\d[.,])\b(?!{YEAR}\b)({CARD_NUMBER})\b",
        _canonicalize_card,
    ),
    Detector(
        "ssn",
        r"\d-\d\d-\d",
        r"(?a)(?<![\w-])((?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4})(?![\w-])",
        _compact,
    ),
    Detector(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        r"(?a)(?<!\d\.)\b(\d{1,3}(?:\.\d{1,3}){3})\b(?!\.\d)",
        _canonicalize_ip_address,
    ),
    Detector(
        "ipv6",
        r"[[:xdigit:]]{4}:[[:xdigit:]]*:",
        r"(?ai)(?<![\w:])([23f][\da-f]{3}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4})(?![\w:])",
        _canonicalize_ip_address,
    ),
    Detector(
        "phone",
        r"\d{3}[.-]\d{4}",
        rf"(?a)(?<!\w)({NORTH_AMERICAN_NUMBER})\b",
        _canonicalize_phone,
    ),
    Detector(
        "phone",
        r"\+1",
        r"(?a)(?<!\w)\+1[ .-]?(\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4})\b",
        _canonicalize_phone,
    ),
    Detector(
        "phone",
        r"\+[2-9]",
        r"(?a)(?<!\w)\+(?:7|[2-9]\d\d(?=[ .-])|[2-9]\d)[ .-]?(\(?\d(?:\)?[ .-]?\d){6,12})\b",
        _canonicalize_phone,
    ),
    Detector(
        "phone",
        rf"{PHONE_LABELS}\(?\d",
        rf"(?a)\b{PHONE_LABELS}(?!{YEAR}\b|1\b)(\(?\d(?:\)?[ ./-]?\d){{7,12}})\b",
        _canonicalize_phone,
    ),
    Detector(
        "street",
        streets.PREFILTER_PATTERN,
        rf"\b({streets.ADDRESS})\b",
        streets.extract_identifying_parts,
    ),
)


class NameDetector:
    """Detect names, treating a capitalised word after a known given name or title as a surname.

    Once a name is detected, standalone uses of its given name or surname in the same text also
    match, including uppercase forms and the surname's inflection for the other gender.
    """

    def __init__(self, given_names: Iterable[str]):
        self._given_names = frozenset(given_names)
        given = "|".join(map(re.escape, sorted(self._given_names)))
        title = rf"(?:{'|'.join(TITLES)})\.?"
        self.hint = rf"(?:{given}|{title}) \p{{Lu}}"
        self._pattern = re.compile(
            rf"\b(?:(?:{given}|{title}) ){{1,4}}[^\W\d_]+(?:['’-]\w+)*"
        )

    def find(self, text: str) -> Iterator[Mention]:
        entities = set()
        for match in self._pattern.finditer(text):
            words = [
                word for word in re.findall(r"\w\w+", match[0]) if word[0].isupper()
            ]
            if len(set(words)) > 1:
                entities.update(
                    self._entity(word) for word in words if word not in TITLES
                )
        for word in re.finditer(r"\w\w+", text) if entities else ():
            if word[0][0].isupper() and (entity := self._entity(word[0])) in entities:
                yield Mention(*word.span(), *entity)

    def _entity(self, word: str) -> tuple[str, str]:
        if word.capitalize() in self._given_names:
            return "given_name", word.lower()
        for male_suffix, female_suffix in SURNAME_ENDINGS:
            if word.lower().endswith(female_suffix):
                return "surname", word.lower().removesuffix(female_suffix) + male_suffix
        return "surname", word.lower()


def find_mentions(
    detectors: Iterable[Detector | NameDetector], texts: pa.Array
) -> list[list[Mention]]:
    """Return each text's mentions in order. On overlap, keep the earliest, then the longest."""
    mentions_by_row: list[list[Mention]] = [[] for _ in range(len(texts))]
    for detector in detectors:
        for row in np.flatnonzero(pc.match_substring_regex(texts, detector.hint)):
            mentions_by_row[row] += detector.find(texts[row].as_py())
    return [list(_drop_overlaps(mentions)) for mentions in mentions_by_row]


def _drop_overlaps(mentions: list[Mention]) -> Iterator[Mention]:
    end = 0
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if mention.start >= end:
            end = mention.end
            yield mention
