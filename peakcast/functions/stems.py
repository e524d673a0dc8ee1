"""Rule-based suffix stripping, based on Porter (1980), "An Algorithm for Suffix Stripping"."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    left,
    lit,
    substring,
    transform,
    when,
)


class SuffixRule(NamedTuple):
    """A rule that replaces ``suffix`` with ``replacement`` if the stem has at least ``min_stem`` characters."""

    step: int
    rule_id: int
    suffix: str
    replacement: str
    min_stem: int


def stem_words(words: Column, rules: Iterable[SuffixRule]) -> Column:
    """Stem each word in an array, applying the steps in ascending order. Words that cannot match a rule are skipped."""
    rules = sorted(rules)
    steps = [
        _apply_first_fitting(list(step))
        for _, step in groupby(rules, key=lambda rule: rule.step)
    ]

    def stem(word: Column) -> Column:
        return when(
            _may_match_suffix(word, rules), reduce(transform, steps, array(word))[0]
        ).otherwise(word)

    return transform(words, stem)


def _may_match_suffix(word: Column, rules: list[SuffixRule]) -> Column:
    """Check whether a word ends with the last two characters of any suffix (or the whole suffix, if shorter)."""
    may_match = lit(False)
    for length, endings in groupby(
        sorted({rule.suffix[-2:] for rule in rules}, key=len), key=len
    ):
        may_match |= substring(word, -length, length).isin(sorted(endings))
    return may_match


def _apply_first_fitting(rules: list[SuffixRule]) -> Callable[[Column], Column]:
    def apply(word: Column) -> Column:
        length = F.length(word)
        rewrites = (
            when(
                word.endswith(rule.suffix)
                & (length >= len(rule.suffix) + rule.min_stem),
                concat(left(word, length - len(rule.suffix)), lit(rule.replacement)),
            )
            for rule in rules
        )
        return coalesce(*rewrites, word)

    return apply
