"""Detect PII: names, email, IP and street addresses, and bank, phone and identity numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from peakcast.llm.names import NAME_PREFILTER_PATTERN, NameFinder

# Street types used in English, German, French and Spanish addresses.
STREET_TYPES = {
    "en": "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St",
    "de": "allee|gasse|platz|strasse|straße|weg",
    "fr": "allée|avenue|boulevard|chemin|rue",
    "es": "Avenida|Calle|Paseo|Plaza",
}

# Some scripts put no spaces around an email address, so a change to or from these scripts ends each address part.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}\p{Thai}ー]"
_LOCAL, _DOMAIN, _TOP = (
    f"[[{chars}]--{_UNSPACED_SCRIPT_PATTERN}]"
    for chars in (r"\w.%+\-", r"\w\-", r"\p{L}")
)
_EMAIL_PATTERN = (
    rf"(?V1)(?:(?<!{_LOCAL}){_LOCAL}++|(?<!{_UNSPACED_SCRIPT_PATTERN}){_UNSPACED_SCRIPT_PATTERN}++)"
    rf"@(?:(?:{_DOMAIN}++|{_UNSPACED_SCRIPT_PATTERN}++)\.)+(?:{_TOP}{{2,}}|{_UNSPACED_SCRIPT_PATTERN}{{2,}})"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMERIC_ENTITY_PATTERN = re.compile(
    rf"""(?=[\d+(])(?<![\dA-Za-z])(?:
          (?P<ip>(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d))
        | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
        | (?P<card>(?<!\d\.)\d{{13,19}} | \d{{4}}(?:[ -]\d{{4}}){{3}} | \d{{4}}[ -]\d{{6}}[ -]\d{{5}})
        | (?P<phone>(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ .-]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}
                  | \+\d(?:\d{{0,2}}[ ]?\(0\))?(?:[ .-]?\d){{7,14}}
                  | 0[1-9](?:\d[ -]\d{{4}}[ -]\d{{4}} | \d\d[ -]\d{{3}}[ -]\d{{4}} | (?:[ ]\d\d){{4}}))
    )(?![\dA-Za-z])""",
    re.ASCII | re.VERBOSE,
)
_IPV6_PATTERN = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?!\w|[:.]\w)"
)
_IBAN_PATTERN = re.compile(
    r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b", re.ASCII
)
_MIN_IBAN_LENGTH = 15
_NAME_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?[\p{Ll}\p{M}]+(?:-?\p{Lu}[\p{Ll}\p{M}]+)?"
_STREET_NAME_PATTERN = rf"(?:(?:de la|del|des|de|du) )?{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,2}}"
_STREET_ADDRESS_PATTERN = r"\b(?:{})\b".format(
    rf"[0-9]{{1,5}} {_STREET_NAME_PATTERN} (?:{STREET_TYPES['en']})"
    rf"|{_NAME_WORD_PATTERN}(?:{STREET_TYPES['de']}) [0-9]{{1,3}}"
    rf"|[0-9]{{1,4}},? (?:{STREET_TYPES['fr']}) {_STREET_NAME_PATTERN}"
    rf"|(?:{STREET_TYPES['es']}) {_STREET_NAME_PATTERN},? [0-9]{{1,3}}"
)


class Mention(NamedTuple):
    """An entity mention with its code point span. Mentions of the same entity share a normalized ``value``."""

    start: int
    end: int
    kind: str
    value: str
    gender: str = ""


def find_mentions(
    texts: pa.Array, name_finder: NameFinder = NameFinder()
) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (row index, text, mentions) for each row with mentions. Overlaps resolve to the leftmost-longest match.

    A fast vectorised prefilter selects the texts that each finder needs to run on.
    """

    def find_names(text: str) -> Iterator[Mention]:
        return (
            Mention(start, end, part.kind, word, part.gender)
            for start, end, word, part in name_finder.find(text)
        )

    finders = {
        "@": _find_emails,
        r"\d{3}|\d\.\d+\.\d|\+\d|0\d \d\d ": _numbers,
        r":[[:xdigit:]]{0,4}:": _find_ipv6_addresses,
        r"[A-Z]{2}\d\d": _find_ibans,
        r"\pL (?:{en})\b|(?:{de}) \d|\d,? (?:{fr}) |(?:{es}) ".format(
            **STREET_TYPES
        ): _find_street_addresses,
        NAME_PREFILTER_PATTERN: find_names,
    }
    prefilter_flags = zip(
        *(pc.match_substring_regex(texts, pattern).to_pylist() for pattern in finders)
    )
    for row, flags in enumerate(prefilter_flags):
        if not any(flags):
            continue
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        candidates = [
            mention
            for flag, finder in zip(flags, finders.values())
            if flag
            for mention in finder(text)
        ]
        mentions: list[Mention] = []
        for mention in sorted(
            candidates, key=lambda mention: (mention.start, -mention.end)
        ):
            if not mentions or mentions[-1].end <= mention.start:
                mentions.append(mention)
        if mentions:
            yield row, text, mentions


def compute_luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit to append to a partial card number."""
    digit_sums = (
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(digit_sums) % 10)


def compute_iban_check_digits(country: str, account: str) -> str:
    """Return the two IBAN check digits, computed with ISO 7064 MOD 97-10."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _find_emails(text: str) -> Iterator[Mention]:
    for match in regex.finditer(_EMAIL_PATTERN, text):
        yield Mention(*match.span(), "email", match[0].lower())


def _numbers(text: str) -> Iterator[Mention]:
    """Find IPv4 addresses, SSNs, card numbers and phone numbers.

    IPv4 addresses are kept as written and other values are normalized to their digits. Phone numbers keep at most
    their last ten digits, without the country code or trunk prefix.

    Any 16-digit number counts as a card, since a mistyped card number is still PII. Other lengths could be
    timestamps, so they must pass the Luhn check.
    """
    for match in _NUMERIC_ENTITY_PATTERN.finditer(text):
        kind = match.lastgroup
        digits = re.sub(r"^\+\d{1,3}(?: ?\(0\)|[ .(-])|\D", "", match[0])
        if (
            kind != "card"
            or len(digits) == 16
            or digits[-1] == compute_luhn_check_digit(digits[:-1])
        ):
            values_by_kind = {"ip": match[0], "phone": digits.removeprefix("0")[-10:]}
            yield Mention(*match.span(), kind, values_by_kind.get(kind, digits))


def _find_ipv6_addresses(text: str) -> Iterator[Mention]:
    """Find IPv6 addresses, normalized to compressed form.

    At least three explicit groups are required, to avoid matching source code such as ``a::b``.
    """
    for match in _IPV6_PATTERN.finditer(text):
        with suppress(AddressValueError):
            address = IPv6Address(match[0])
            yield Mention(*match.span(), "ip", str(address.ipv4_mapped or address))


def _find_ibans(text: str) -> Iterator[Mention]:
    """Find IBANs with valid check digits.

    An uppercase word after an IBAN looks like another group, so trailing groups are dropped until the check passes.
    """
    for match in _IBAN_PATTERN.finditer(text):
        candidate = match[0]
        while len(value := candidate.replace(" ", "").lower()) >= _MIN_IBAN_LENGTH:
            if value[2:4] == compute_iban_check_digits(value[:2], value[4:]):
                yield Mention(
                    match.start(), match.start() + len(candidate), "iban", value
                )
                break
            candidate = candidate.rpartition(" ")[0]


def _find_street_addresses(text: str) -> Iterator[Mention]:
    for match in regex.finditer(_STREET_ADDRESS_PATTERN, text):
        yield Mention(*match.span(), "street", match[0].lower())
