"""Format-preserving pseudonymization: replace PII with synthetic values of the same kind so text stays readable.

A surrogate is derived from a secret key and the entity, so every mention of an entity gets the same surrogate across
all documents. A first pass checks the candidate surrogates of the whole corpus against each other and against the real
values, and resamples on collision. Only keyed digests and formats are stored or shuffled, never the raw values.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from peakcast.llm.entities import Mention, find_mentions
from peakcast.llm.formats import ValueFormat
from peakcast.llm.frames import add_lookup_column, get_unused_column_name, expand_struct
from peakcast.llm.names import NAME_LIST_BY_NAME, NameFinder, plain_spelling
from peakcast.llm.texts import MEGABYTE, records, make_text_udf
from peakcast.operators.joins import lookup_join
from peakcast.operators.ranking import number_rows
from peakcast.sources.scratch import materialize

# On attempt n, a format is searched exhaustively if it has at most factor**n values per unresolved entity.
_SEARCH_GROWTH_FACTOR = 8
_VALUES_PER_TASK = 10_000
# Sentinel size for formats whose domain is too large to index with a 64-bit integer.
_LARGE_DOMAIN_SIZE = 1 << 62

_FORMAT_FIELDS = list(ValueFormat._fields)
_ENTITIES_SCHEMA = "array<struct<digest: binary, kind: string, shape: string, kept: string, extra: int>>"
_ENTITY_ARROW_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        **dict.fromkeys(_FORMAT_FIELDS[:-1], pa.string()),
        "extra": pa.int32(),
    }
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace PII in ``text`` and add ``surrogates``: each replacement's ``kind``, ``start`` and ``end`` in the output.

    Numbers keep their layout, and card and account numbers get valid check digits. Addresses and surnames keep their
    script, case and pattern of vowels, consonants and digits, and streets keep their type. A given name is replaced by
    a real name in the same script, with the gender most often indicated for it in the corpus. ``given_names`` maps
    additional names to ``female``, ``male`` or the empty string; these are detected without any contextual cue. The
    mapping is sent to every task.

    Distinct entities get distinct surrogates, and no surrogate equals a value in the corpus. Built-in given names are
    exempt from the second rule: they are permuted within their list, and none maps to itself. A surrogate gets an extra
    digit, letter or syllable only when its format's domain is exhausted.

    Texts are processed in full, and those without PII, including null and empty ones, are unchanged. Other columns pass
    through, except that an existing ``surrogates`` column is replaced. Identical texts give identical results, and
    empty input produces empty output. Anyone with ``key`` can test guesses of the original values, so keep it secret.
    """
    if not key:
        raise ValueError("surrogates need a key")
    genders = {
        plain_spelling(name): gender for name, gender in (given_names or {}).items()
    }
    if not set(genders.values()) <= {"female", "male", ""}:
        raise ValueError("the gender of a given name must be 'female', 'male' or ''")
    generator = SurrogateGenerator(key, NameFinder(genders))
    text_key = xxhash64("text")
    entities_udf = make_text_udf(
        generator.list_entities, _ENTITIES_SCHEMA, 4 * MEGABYTE
    )
    detected = docs.select(
        text_key.alias("text_key"), entities_udf("text").alias("entities")
    )
    mentions = materialize(detected.select("text_key", inline("entities")))

    # Mentions of an entity differ only in the gender they indicate. A shape with no gender ends in a space.
    format_counts = (
        mentions.groupBy("digest", *_FORMAT_FIELDS)
        .count()
        .withColumn("is_shown", ~col("shape").endswith(" "))
    )
    top_format = max_by(
        struct(*_FORMAT_FIELDS), struct("is_shown", "count", "shape")
    ).alias("format")
    overrides = _resolve_collisions(
        format_counts.groupBy("digest").agg(top_format).select("digest", "format.*"),
        generator,
    )
    affected = lookup_join(
        mentions.select("text_key", "digest").distinct(), overrides, ["digest"]
    )
    overrides_by_text = affected.groupBy("text_key").agg(
        collect_list(struct(*overrides.columns))
    )
    temp_col = get_unused_column_name(docs)
    result_schema = (
        "text string, surrogates array<struct<kind: string, start: int, end: int>>"
    )
    rewrite_udf = make_text_udf(generator.rewrite, result_schema, 4 * MEGABYTE)
    return expand_struct(
        add_lookup_column(docs, text_key, overrides_by_text, temp_col),
        rewrite_udf("text", temp_col),
    ).drop(temp_col)


@dataclass(frozen=True)
class SurrogateGenerator:
    """Executor-side entity detection and surrogate generation for a single secret key."""

    key: bytes = field(repr=False)
    names: NameFinder = field(default_factory=NameFinder)

    def digest(self, kind: str, value: str) -> bytes:
        return hmac.digest(self.key, f"{kind}:{value}".encode(), "sha256")[:16]

    def list_entities(self, texts: pa.Array) -> pa.Array:
        """Return the digest and format of each text's distinct entities, excluding built-in given names."""
        entities: list[list[tuple]] = [[]] * len(texts)
        for row, _, mentions in find_mentions(texts, self.names):
            distinct = {
                mention[2:]: mention
                for mention in mentions
                if mention.kind != "given_name"
            }
            entities[row] = [
                (self.digest(mention.kind, mention.value), *ValueFormat.of(mention))
                for mention in distinct.values()
            ]
        return pa.array(entities, pa.list_(_ENTITY_ARROW_TYPE))

    def claim(self) -> Column:
        """Return the digest each candidate surrogate would have as a real value, for collision detection."""

        @arrow_udf("binary")
        def digest_candidates(*columns: pa.Array) -> pa.Array:
            rows = zip(*(column.to_pylist() for column in columns))
            return pa.array(
                [self.digest(row[2], _generate_surrogate_value(*row)) for row in rows],
                pa.binary(),
            )

        return digest_candidates("digest", "number", *_FORMAT_FIELDS)

    def rewrite(self, texts: pa.Array, overrides: pa.Array) -> pa.StructArray:
        """Replace mentions with surrogates, using ``overrides`` for entities that needed corpus-wide resolution."""
        changed = np.zeros(len(texts), bool)
        new_texts = []
        spans: list[list[tuple]] = [[]] * len(texts)
        for row, text, mentions in find_mentions(texts, self.names):
            resolved = {
                entry["digest"]: _generate_surrogate_value(*entry.values())
                for entry in overrides[row].as_py() or ()
            }
            pieces, spans[row], cursor, shift = [], [], 0, 0
            for mention in mentions:
                replacement = _format_like_mention(
                    self._surrogate(mention, resolved),
                    text[mention.start : mention.end],
                    mention,
                )
                pieces += text[cursor : mention.start], replacement
                spans[row].append(
                    (
                        mention.kind,
                        mention.start + shift,
                        mention.start + shift + len(replacement),
                    )
                )
                cursor = mention.end
                shift = shift + len(replacement) - (mention.end - mention.start)
            changed[row] = True
            new_texts.append("".join(pieces) + text[cursor:])
        rewritten = pc.replace_with_mask(
            texts, pa.array(changed), pa.array(new_texts, texts.type)
        )
        return records(text=rewritten, surrogates=pa.array(spans, _SPANS_ARROW_TYPE))

    def _surrogate(self, mention: Mention, resolved: dict[bytes, str]) -> str:
        if mention.kind == "given_name":
            shuffled_names = sorted(
                NAME_LIST_BY_NAME[mention.value],
                key=lambda name: self.digest(mention.kind, name),
            )
            return shuffled_names[shuffled_names.index(mention.value) - 1]
        digest = self.digest(mention.kind, mention.value)
        return resolved.get(digest) or _generate_surrogate_value(
            digest, None, *ValueFormat.of(mention)
        )


def _generate_surrogate_value(
    digest: bytes, index: int | None, *format_fields: str | int
) -> str:
    """Return the format's value at ``index``. If that is None or the domain is too large, hash the digest to pick one."""
    value_format = ValueFormat(*format_fields)
    domain_size = value_format.size()
    if index is None or domain_size >= _LARGE_DOMAIN_SIZE:
        index = int.from_bytes(
            hashlib.shake_256(digest + repr(index).encode()).digest(
                domain_size.bit_length() // 8 + 8
            )
        )
    return value_format.value(index)


def _resolve_collisions(
    entities: DataFrame, generator: SurrogateGenerator
) -> DataFrame:
    """Return overrides for entities whose first candidate collided and names whose gender is inferred from the corpus.

    A candidate collides if it equals a real value or an earlier candidate. Within an attempt, ties between equal
    candidates go to the entity with the smallest digest.
    """
    candidates = materialize(
        entities.select(
            "digest", lit(None).cast("bigint").alias("number"), *_FORMAT_FIELDS
        )
    )
    builtin_digests = [
        generator.digest(kind, name)
        for kind in ("name", "first_name")
        for name in NAME_LIST_BY_NAME
    ]
    reserved = entities.sparkSession.createDataFrame(
        pa.table({"claim": builtin_digests})
    ).union(candidates.select("digest"))
    columns, resolved = candidates.columns, []
    for attempt in count(1):
        hashed = materialize(candidates.withColumn("claim", generator.claim()))
        deduplicated = hashed.groupBy("claim").agg(F.min("digest").alias("digest"))
        unresolved = materialize(
            hashed.join(
                deduplicated.join(reserved, "claim", "left_anti"), "digest", "left_anti"
            )
        )
        overrides = hashed.filter(
            "number IS NOT NULL OR kind IN ('first_name', 'han_name')"
        )
        resolved.append(
            overrides.join(unresolved, "digest", "left_anti").select(*columns)
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved)
        reserved = reserved.union(hashed.select("claim"))
        candidates = _resample_surrogates(
            unresolved.select("digest", *_FORMAT_FIELDS), reserved, attempt, generator
        )


def _resample_surrogates(
    unresolved: DataFrame,
    reserved: DataFrame,
    attempt: int,
    generator: SurrogateGenerator,
) -> DataFrame:
    """Assign a new ``number`` to each unresolved entity.

    Sparsely occupied formats are resampled at random. For densely occupied formats, the unused values are enumerated
    and assigned in keyed digest order, and any remaining entities overflow to the next wider format.
    """

    @arrow_udf("bigint")
    def get_domain_size(*columns: pa.Array) -> pa.Array:
        formats = map(ValueFormat, *(column.to_pylist() for column in columns))
        return pa.array(
            [min(value_format.size(), _LARGE_DOMAIN_SIZE) for value_format in formats],
            pa.int64(),
        )

    random_index = shiftrightunsigned(xxhash64("digest", lit(attempt)), 1)
    formats = (
        unresolved.groupBy(*_FORMAT_FIELDS)
        .count()
        .withColumn("size", get_domain_size(*_FORMAT_FIELDS))
    )
    dense_formats = materialize(
        formats.filter(
            col("size") <= col("count") * float(_SEARCH_GROWTH_FACTOR**attempt)
        )
    )
    max_group_size, n_values = dense_formats.agg(
        F.max(greatest("size", "count")), F.sum("size")
    ).first()
    if not max_group_size:
        return unresolved.withColumn("number", random_index)

    chunks = dense_formats.withColumn(
        "start", expr(f"explode(sequence(0L, size - 1, {_VALUES_PER_TASK}L))")
    )
    indices = expr(
        f"explode(sequence(start, least(start + {_VALUES_PER_TASK}, size) - 1))"
    )
    values = chunks.repartition(n_values // _VALUES_PER_TASK + 1).select(
        *_FORMAT_FIELDS, indices.alias("number")
    )
    hashed = materialize(
        values.withColumn("digest", lit(b""))
        .withColumn("claim", generator.claim())
        .drop("digest")
    )
    available = number_rows(
        hashed.join(reserved, "claim", "left_anti"),
        _FORMAT_FIELDS,
        ["claim"],
        "turn",
        max_group_size,
    ).drop("claim")
    assigned = number_rows(
        lookup_join(unresolved, dense_formats, _FORMAT_FIELDS, "left_semi"),
        _FORMAT_FIELDS,
        ["digest"],
        "turn",
        max_group_size,
    )
    overflow_cols = {
        "extra": col("extra") + isnull("number").cast("int"),
        "number": coalesce("number", random_index),
    }
    assigned = (
        assigned.join(available, [*_FORMAT_FIELDS, "turn"], "left")
        .withColumns(overflow_cols)
        .drop("turn")
    )
    return assigned.unionByName(
        lookup_join(unresolved, dense_formats, _FORMAT_FIELDS, "left_anti").withColumn(
            "number", random_index
        )
    )


def _format_like_mention(surrogate: str, original: str, mention: Mention) -> str:
    """Format a surrogate like the original mention, preserving its punctuation and country code, or its case."""
    if mention.kind in ("card", "iban", "phone", "ssn"):
        chars = list(original)
        positions = [i for i, char in enumerate(chars) if char.isalnum()][
            -len(mention.value) :
        ]
        for i, char in zip(positions, surrogate):
            chars[i] = char
        return ("".join(chars) + surrogate[len(positions) :]).upper()
    if original.isupper():
        return surrogate.upper()
    upper_positions = {i for i, char in enumerate(original) if char.isupper()}
    return "".join(
        char.upper() if i in upper_positions else char
        for i, char in enumerate(surrogate)
    )
