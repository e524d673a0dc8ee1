"""Regex- and entropy-based detection of credentials in text, using native Spark expressions and no shuffle."""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    array_sort,
    ceil,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from peakcast.functions.arrays import let, evaluate_once


@dataclass(frozen=True)
class Rule:
    """A regex for a known secret format. Matches whose capture ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used by secrets, and the entropy threshold in bits per character at which a window is flagged.

    Symbols also occur in paths and identifiers, so the threshold is ``sign_bits`` higher for non-alphanumeric runs.
    """

    kind: str
    alphabet: str
    min_bits: float
    sign_bits: float = 0.0


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

WINDOW = 20
# Smallest alphabet first. Twenty random characters average 3.4 bits each in hex, 3.8 in single case and 4.0 in mixed.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base36", string.digits + string.ascii_uppercase, 3.5),
    CharacterClass("entropy_base36_lower", string.digits + string.ascii_lowercase, 3.5),
    CharacterClass(
        "entropy_base64",
        string.digits + string.ascii_letters + "+/_-",
        3.8,
        sign_bits=0.1,
    ),
)

# Known high-entropy false positives: UUIDs, integrity hashes, placeholder values and sequential characters.
# A directory named "example" in a path does not suppress the key that follows it.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)(example|sample|dummy|placeholder|changeme)(?!s?/)",
    r"(?i)abcdefghij|0123456789",
)

_SECRET_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, bits: double>>"


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = WINDOW,
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and exclusive ``end``, in code points.

    Each rule reports the full span of its leftmost, non-overlapping matches. For entropy detection, a candidate is a
    run of at least ``window`` characters from the classes' combined alphabets. Each class searches the candidate for
    runs of that minimum length in its own alphabet, so a prefix or path cannot hide a key. A run must contain both
    letters and digits and must not fit an earlier class's alphabet. It is reported, with its entropy in ``bits``, if
    its highest-entropy window reaches the class's threshold. Candidates containing an ``allow_list`` pattern are
    suppressed; rule matches never are.

    Findings may overlap. They are sorted by start offset, then by rule and class order. Null and empty texts have no
    findings. Each text is scanned in full and independently, so other columns and duplicate rows do not affect the
    result. An existing ``secrets`` column is replaced. Empty input produces empty output.
    """
    text = coalesce("text", lit(""))
    findings = [
        _detect_by_rule(text, rule, priority) for priority, rule in enumerate(rules)
    ]
    if classes:
        findings.append(
            _detect_by_entropy(text, classes, allow_list, window, len(rules))
        )
    sorted_findings = array_sort(concat(*findings))
    secrets = transform(
        sorted_findings,
        lambda f: struct(*(f[name] for name in ("kind", "start", "end", "bits"))),
    )
    return docs.withColumn("secrets", evaluate_once(secrets.cast(_SECRET_SPANS_SCHEMA)))


def redact_secrets(text: Column, secrets: Column, marker: str = "[SECRET]") -> Column:
    """Replace each group of overlapping ``secrets`` in the text with a single ``marker``."""

    def redact(running_max_ends: Column) -> Column:
        def build_segment(finding: Column, index: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, index - 1), lit(0))
            segment = concat(
                substring(text, prev_end + 1, finding["start"] - prev_end), lit(marker)
            )
            return when((index == 0) | (finding["start"] > prev_end), segment)

        suffix = substr(text, coalesce(array_max(running_max_ends), lit(0)) + 1)
        return concat(array_join(transform(secrets, build_segment), ""), suffix)

    return let(_scan(secrets["end"], greatest), redact)


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window`` of ``candidate``.

    A window with character counts ``c`` has ``log2(window) - sum(c * log2(c)) / window`` bits. Each step updates the
    counts of the outgoing and incoming characters and applies the two deltas to the sum. The sum uses fixed-point
    integers, so rounding errors cannot accumulate over a long string.
    """
    scale = 1 << 40
    terms = [
        round(scale * count * math.log2(max(count, 1))) for count in range(window + 1)
    ]
    deltas = array(
        *(lit(after - before).cast("bigint") for before, after in zip(terms, terms[1:]))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def min_window_total(symbols: Column) -> Column:
        def step(acc: Column, position: Column) -> Column:
            incoming = get(symbols, position)
            outgoing = coalesce(get(symbols, position - window), lit(-1))
            decrement = coalesce(get(deltas, get(acc["counts"], outgoing) - 1), lit(0))
            increment = get(
                deltas,
                get(acc["counts"], incoming) - (incoming == outgoing).cast("int"),
            )
            total = acc["total"] - decrement + increment
            counts = let(
                array(incoming, outgoing),
                lambda changed: transform(
                    acc["counts"],
                    lambda n, i: n
                    + (i == changed[0]).cast("int")
                    - (i == changed[1]).cast("int"),
                ),
            )
            return make_state(
                counts, total, when(position >= window - 1, least(acc["least"], total))
            )

        initial = make_state(
            array_repeat(lit(0), len(alphabet)),
            lit(0).cast("bigint"),
            lit(None).cast("bigint"),
        )
        return aggregate(sequence(lit(0), size(symbols) - 1), initial, step)["least"]

    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    return math.log2(window) - let(symbols, min_window_total) / (scale * window)


def _detect_by_rule(text: Column, rule: Rule, priority: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match["found"], rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(_extract_match_spans(text, rule.pattern), is_long_enough)
    return transform(
        matches,
        lambda match: _find(match, priority, rule.kind, lit(None).cast("double")),
    )


def _detect_by_entropy(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    window: int,
    base_priority: int,
) -> Column:
    def scan_candidate(candidate: Column) -> Column:
        findings = (
            _detect_by_character_class(
                candidate, c, classes[:i], window, base_priority + i
            )
            for i, c in enumerate(classes)
        )
        return concat(*findings)

    combined_alphabet = "".join(
        sorted({char for char_class in classes for char in char_class.alphabet})
    )
    return flatten(
        transform(
            _extract_candidate_runs(text, combined_alphabet, window, allow_list),
            scan_candidate,
        )
    )


def _detect_by_character_class(
    candidate: Column,
    char_class: CharacterClass,
    earlier_classes: Sequence[CharacterClass],
    window: int,
    priority: int,
) -> Column:
    def evaluate_run(run: Column) -> Column:
        span = struct(
            *(
                (candidate["start"] + run[bound]).alias(bound)
                for bound in ("start", "end")
            )
        )
        bits = peak_entropy(run["found"], char_class.alphabet, window)
        threshold = when(
            run["found"].rlike("[^0-9A-Za-z]"),
            char_class.min_bits + char_class.sign_bits,
        ).otherwise(char_class.min_bits)
        return let(
            bits,
            lambda bits: when(
                bits >= threshold, _find(span, priority, char_class.kind, bits)
            ),
        )

    excluded = [f"^[{re.escape(other.alphabet)}]++$" for other in earlier_classes]
    return array_compact(
        transform(
            _extract_candidate_runs(
                candidate["found"], char_class.alphabet, window, excluded
            ),
            evaluate_run,
        )
    )


def _extract_candidate_runs(
    text: Column, alphabet: str, min_length: int, excluded: Sequence[str]
) -> Column:
    """Return ``alphabet`` runs of at least ``min_length`` that mix letters and digits and match no ``excluded`` regex."""

    def is_candidate(run: Column) -> Column:
        condition = run["found"].rlike("[0-9]") & run["found"].rlike("[A-Za-z]")
        for pattern in excluded:
            condition &= ~run["found"].rlike(pattern)
        return condition

    return F.filter(
        _extract_match_spans(text, f"[{re.escape(alphabet)}]{{{min_length},}}"),
        is_candidate,
    )


def _find(match: Column, priority: int, kind: str, bits: Column) -> Column:
    """Build a finding struct. Its field order determines how findings are sorted."""
    fields = {
        "start": match["start"],
        "place": lit(priority),
        "end": match["end"],
        "kind": lit(kind),
        "bits": bits,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _extract_match_spans(text: Column, pattern: str) -> Column:
    """Return each match's text (``found``), ``start`` and ``end``, using a prefix sum of the match and gap lengths."""

    def to_span(match: Column, end: Column) -> Column:
        return struct(
            match.alias("found"), (end - length(match)).alias("start"), end.alias("end")
        )

    def add_offsets(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(matches, _scan(lengths, operator.add), to_span)

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative integers in O(log n) passes.

    Appending to an array one element at a time would take quadratic time on a text with many matches.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def run_passes(values: Column) -> Column:
        levels = sequence(lit(0), ceil(log2(size(values) + 1)).cast("int"))
        return aggregate(levels, values.cast("array<int>"), scan_step)

    return let(values, run_passes)
