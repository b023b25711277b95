"""Keyed surrogates for PII that preserve entity type, script, gender and format."""

import hmac
import ipaddress
import random
import string
import unicodedata
from collections.abc import Iterable, Sequence

from pricetide.llm.entities import iban_remainder, luhn_remainder
from pricetide.llm.names import LETTER_CLASSES, SURNAME_ENDINGS
from pricetide.llm.streets import replace_identifying_parts

# The corpus may exhaust the value space of a short format. After this many attempts, each retry
# lengthens the surrogate so that an unused value is always found.
FORMAT_PRESERVING_ATTEMPTS = 6
FORMATTED_NUMBERS = ("card", "iban", "phone", "ssn")
HEX_LETTERS = "abcdef"


class SurrogateGenerator:
    """Generates surrogates deterministically from the key, the entity and the attempt number."""

    def __init__(self, key: bytes, given_names: Iterable[Sequence[str]]):
        self._key = key
        self._given_names = {}
        for names in given_names:
            cycle = sorted(
                set(map(str.lower, names)), key=lambda n: self.tag("given_name", n)
            )
            if len(cycle) < 2 or self._given_names.keys() & cycle:
                raise ValueError(
                    "a list of given names needs two names, and none of another list"
                )
            self._given_names |= zip(cycle, cycle[1:] + cycle[:1])

    def tag(self, kind: str, value: str) -> str:
        """Return a truncated HMAC that identifies an entity without revealing its value."""
        return hmac.digest(self._key, f"{kind}:{value}".encode(), "sha256")[:16].hex()

    def draw(self, kind: str, value: str, attempt: int = 0) -> str:
        """Generate a surrogate for a canonical value, also in canonical form.

        A given name maps to the next one in a keyed cycle of names of the same script and gender,
        so given names never collide or map to themselves.
        """
        rng = random.Random(f"{self.tag(kind, value)}:{attempt}")
        pad_pairs = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
        pad_letters = _scramble("ba" * pad_pairs, rng)
        pad_digits = _scramble("11" * pad_pairs, rng)
        match kind:
            case "given_name":
                return self._given_names[value]
            case "surname":
                suffix = next(
                    (male for male, _ in SURNAME_ENDINGS if value.endswith(male)), ""
                )
                return pad_letters + _scramble(value.removesuffix(suffix), rng) + suffix
            case "email":
                local_part, _, host = value.partition("@")
                domain, _, tld = host.rpartition(".")
                domain = _scramble(domain, random.Random(self.tag("domain", host)))
                return f"{pad_letters}{_scramble(local_part, rng)}@{domain}.{tld}"
            case "street":
                name = value.strip(string.digits + " ")
                before, _, after = value.partition(name) if name else (value, "", "")
                number = (before + after).strip()
                number = (
                    rng.choice("123456789") + _scramble(number[1:], rng) + pad_digits
                )
                name = _scramble(name, random.Random(self.tag("street_name", name)))
                return f"{number} {name}".strip() if before else f"{name} {number}"
            case "card":
                body = value[:2] + _scramble(value[2:-1], rng) + pad_digits
                return body + str(-luhn_remainder(body + "0") % 10)
            case "iban":
                account = _scramble(value[4:], rng) + pad_digits
                return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
            case "ssn":
                area, group, serial = (
                    rng.randint(1, maximum) for maximum in (665, 99, 9999)
                )
                return f"{area:03}{group:02}{serial:04}{pad_digits}"
            case "phone":
                return rng.choice("23456789") + _scramble(value[1:], rng) + pad_digits
            case "ipv4":
                bounds_by_width = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
                octet_bounds = [
                    (1, 254) if pad_pairs else bounds_by_width[len(octet)]
                    for octet in value.split(".")
                ]
                address = ".".join(str(rng.randint(*bounds)) for bounds in octet_bounds)
                return address + pad_digits[2 * FORMAT_PRESERVING_ATTEMPTS :]
            case "ipv6":
                address = value[:4] + _scramble(value[4:], rng, (HEX_LETTERS,))
                return str(ipaddress.ip_address(address)) + pad_digits
            case _:
                is_hex = set(value) <= set(string.hexdigits)
                char_classes = (HEX_LETTERS,) if is_hex else LETTER_CLASSES
                return _scramble(value, rng, char_classes) + pad_digits


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply a mention's separators, case and gendered suffix to a canonical surrogate."""
    if kind == "secret":
        return surrogate
    if kind == "street":
        return replace_identifying_parts(mention, surrogate)
    if kind in FORMATTED_NUMBERS:
        chars = list(surrogate.upper())
        formatted_reversed = [
            chars.pop() if chars and char.isalnum() else char
            for char in reversed(mention)
        ]
        return "".join(chars + formatted_reversed[::-1])
    for male, female in SURNAME_ENDINGS if kind == "surname" else ():
        if mention.lower().endswith(female):
            surrogate = surrogate.removesuffix(male) + female
    if mention.isupper():
        return surrogate.upper()
    upper_indices = {i for i, char in enumerate(mention) if char.isupper()}
    return "".join(
        char.upper() if i in upper_indices else char for i, char in enumerate(surrogate)
    )


def _scramble(
    text: str, rng: random.Random, char_classes: Sequence[str] = LETTER_CLASSES
) -> str:
    """Randomize characters within their class (digit, vowel, etc.), keeping punctuation and case."""
    return "".join(rng.choice(_replacement_chars(char, char_classes)) for char in text)


def _replacement_chars(char: str, char_classes: Sequence[str]) -> Sequence[str]:
    """Return candidates from the character's class, or else from its Unicode block and category."""
    if not char.isalnum():
        return char
    base_char = unicodedata.normalize("NFD", char.casefold())[0]
    for members in (string.digits, *char_classes):
        if base_char in members:
            return members.upper() if char.isupper() else members
    block_start = ord(char) // 128 * 128
    category = unicodedata.category(char)
    block = map(chr, range(block_start, block_start + 128))
    return [
        candidate for candidate in block if unicodedata.category(candidate) == category
    ]
