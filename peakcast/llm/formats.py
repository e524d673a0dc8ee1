"""PII value formats, each defining an indexed set of format-preserving surrogate values."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

from peakcast.llm.entities import (
    STREET_TYPES,
    Mention,
    compute_iban_check_digits,
    compute_luhn_check_digit,
)
from peakcast.llm.names import HAN_SURNAMES, detect_script

# Real given names used as surrogates for names outside the built-in lists, keyed by script and gender.
# An empty gender means unisex.
SURROGATE_NAMES = {
    "Latin female": "Beatrice Clara Daphne Fiona Gloria Helen Judith Lena Monica Nora Paula Rita Selma Tessa Vera",
    "Latin male": "Bruno Conrad Dennis Fabian Gordon Hugo Julian Leon Marcus Norman Philip Ralph Simon Tobias Victor",
    "Latin ": "Casey Dana Jamie Jordan Kim Leslie Morgan Noel Quinn Riley Robin Sam Sasha Taylor",
    "Cyrillic female": "Валентина Вера Галина Дарья Зоя Ксения Лариса Людмила Нина Полина",
    "Cyrillic male": "Борис Вадим Виктор Глеб Денис Кирилл Леонид Максим Роман Фёдор",
    "Cyrillic ": "Валя Женя Саша Слава",
    "Greek female": "Δάφνη Ζωή Θάλεια Καλλιόπη Μυρτώ Νεφέλη Φωτεινή Χριστίνα",
    "Greek male": "Θανάσης Λευτέρης Μανώλης Πέτρος Σπύρος Σταύρος Στέφανος Φώτης",
    "Greek ": "Άλεξ Νίκι Κρις",
}
# Characters that are common in Chinese given names, by gender.
HAN_GIVEN_NAME_CHARS = {
    "female": "芳娜秀英敏静丽娟艳霞梅莉",
    "male": "伟强磊军勇杰涛超刚辉鹏斌",
    "": "文华明平宁晨嘉雨欣安",
}

# Each character is replaced by one from the same class: digits, or the vowels or consonants of its script.
_CHAR_CLASSES = "0123456789 aeiou bcdfghjklmnpqrstvwxyz аеиоуыэюя бвгджзклмнпрстфхцчш αεηιουω βγδζθκλμνξπρστφχψ".split()
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_SYLLABLES = {"Latin": "ba", "Cyrillic": "ба", "Greek": "βα"}
_LEADING_DIGITS = "23456"
_HEX_DIGITS = "123456789abcdef"
# The part of a value preserved in its surrogate: the top-level domain, the IBAN country code, the gendered suffix
# of a Slavic, Greek or Romance name, or the street type.
_PRESERVED_PART_PATTERNS = {
    "email": r"\.[^.]+$",
    "iban": r"^..",
    "name": r"(?<=..)(?:[оеё]ва?|ина?|ская|ский|[ое]в(?:на|ич)|ova?|sk[ai]|[οό]ς|[ηή]ς|[αά]ς|ο[υύ]|[aoаηα])$",
    "street": r"(?i)^(?:{es})\b|\b(?:{fr})\b|\b(?:{en})$|(?:{de})(?= \d)".format(
        **STREET_TYPES
    ),
}
_PRESERVED_MARKER = "*"


class ValueFormat(NamedTuple):
    """A PII ``kind``, its character classes (``shape``), preserved part (``kept``) and widening count (``extra``).

    For given names, ``shape`` holds the script and gender instead. For Chinese names, it holds the length and gender.
    """

    kind: str
    shape: str
    kept: str
    extra: int = 0

    @classmethod
    def of(cls, mention: Mention) -> ValueFormat:
        kind, value = mention.kind, mention.value
        if kind in ("first_name", "han_name"):
            return cls(
                kind,
                f"{detect_script(value) if kind == 'first_name' else len(value)} {mention.gender}",
                "",
            )
        preserved = (
            re.search(_PRESERVED_PART_PATTERNS[kind], value)
            if kind in _PRESERVED_PART_PATTERNS
            else None
        )
        template = (
            value[: preserved.start()] + _PRESERVED_MARKER + value[preserved.end() :]
            if preserved
            else value
        )
        return cls(
            kind,
            "".join(_get_char_class(char)[0] for char in template),
            preserved[0] if preserved else "",
        )

    def size(self) -> int:
        return math.prod(map(len, self._places()))

    def value(self, index: int) -> str:
        """Return the lowercase, unformatted surrogate at ``index``. Indices below ``size`` give distinct values."""
        parts = []
        for choices in self._places():
            index, choice_index = divmod(index, len(choices))
            parts.append(str(choices[choice_index]))
        body = "".join(parts)
        if self.kind == "iban":
            return self.kept + compute_iban_check_digits(self.kept, body) + body
        return (
            body + compute_luhn_check_digit(body)
            if self.kind == "card"
            else body.replace(_PRESERVED_MARKER, self.kept)
        )

    def _places(self) -> list[Sequence]:
        """Return the choices for each position. Check digits are excluded because they are computed from the rest."""
        if self.kind == "ip":
            return _get_ip_part_choices(self.shape, self.extra)
        if self.kind == "first_name":
            syllables = _SYLLABLES[self.shape.split()[0]] * self.extra
            return [
                *map(_get_char_class, syllables),
                SURROGATE_NAMES[self.shape].lower().split(),
            ]
        if self.kind == "han_name":
            length, gender = self.shape.split(" ")
            return [
                HAN_SURNAMES,
                *[HAN_GIVEN_NAME_CHARS[gender]] * (int(length) - 1 + self.extra),
            ]
        shape = {"iban": self.shape[3:], "card": self.shape[:-1]}.get(
            self.kind, self.shape
        )
        shape = (shape[:1] if shape[:1].isalnum() else "b") * self.extra + shape
        position_choices = list(map(_get_char_class, shape))
        if self.kind in ("card", "phone", "ssn", "street"):
            position_choices[shape.index("0")] = _LEADING_DIGITS
        return position_choices


def _get_char_class(char: str) -> str:
    """Return the possible replacements for ``char``. Other scripts use nearby code points of the same category."""
    if char_class := _CHAR_TO_CLASS.get(
        unicodedata.normalize("NFD", char)[0].replace("ς", "σ")
    ):
        return char_class
    if not char.isalnum():
        return char
    block = map(chr, range(ord(char) & ~63, (ord(char) | 63) + 1))
    return "".join(
        candidate
        for candidate in block
        if unicodedata.category(candidate) == unicodedata.category(char)
    )


def _get_ip_part_choices(shape: str, extra: int) -> list[Sequence]:
    """Return the choices for an IP address with the part lengths in ``shape``, widened by ``extra`` digits.

    Once no part can grow, fall back to any IPv4 address, and to IPv6 only after that space is exhausted too.
    """
    is_v4 = "." in shape
    lengths, max_length = [len(part) for part in re.split("[.:]", shape)], (
        3 if is_v4 else 4
    )
    for i in reversed(range(len(lengths))):
        n_added = min(extra, max_length - lengths[i]) if lengths[i] else 0
        lengths[i], extra = lengths[i] + n_added, extra - n_added
    if extra > is_v4:
        is_v4, lengths = False, [4] * 8
    if not is_v4:
        return [
            _HEX_DIGITS if char == "0" else char
            for char in ":".join("0" * length for length in lengths)
        ]
    octet_ranges = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    first, second, third, fourth = (
        range(256) if extra else octet_ranges[length] for length in lengths
    )
    return [
        range(max(first.start, 1), first.stop),
        ".",
        second,
        ".",
        third,
        ".",
        fourth,
    ]
