"""Pattern-based PII detection: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KINDS = ("email", "ip", "card", "phone")

# A failed match is not retried from within its leading run of characters, so long runs take linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Identifier(NamedTuple):
    """A PII match at code point offsets ``[start, end)``, with its normalised ``value``."""

    kind: str
    start: int
    end: int
    value: str


def may_contain_identifiers(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, "[@0-9]").to_numpy(zero_copy_only=False)


def find_identifiers(text: str) -> Iterator[Identifier]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
    for match in _EMAIL.finditer(text if "@" in text else ""):
        if match[1]:
            yield Identifier("email", *match.span(), match[0].lower())
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Identifier("ip", *match.span(), ".".join(octets))
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Identifier("card", *match.span(), digits)
    for match in _PHONE.finditer(text):
        if 9 <= len(digits := _extract_digits(match[0])) <= 15:
            yield Identifier("phone", *match.span(), digits)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0
