"""Near-duplicate detection with MinHash LSH, exact Jaccard verification and connected components.

Bucket sizes are not capped, and candidate pairs are never materialized:

1. Documents with identical shingle sets are linked to the first one, which represents them all.
2. The remaining documents are grouped into LSH buckets, which are assigned to tiles of bounded size.
3. A task compares the documents in a tile, by signature and then by full shingle set, and returns a spanning forest.
4. If some buckets are skewed, two lossless pruning steps run first. Large buckets are split by their members' rarest
   shingles (prefix filtering), which separates documents that only share boilerplate. Then a cheap pre-pass finds the
   large components, whose members are not compared with each other again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    isnull,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from peakcast.llm.components import connected_components
from peakcast.llm.frames import (
    add_lookup_column,
    split_by_keys,
    stream_groups,
    expand_struct,
)
from peakcast.llm.minhash import MinHashConfig
from peakcast.llm.texts import make_text_udf
from peakcast.llm.tiles import (
    assign_tiles,
    exceeds_tile_capacity,
    is_crowded,
    filter_shared_buckets,
    join_tile_assignments,
)
from peakcast.operators.joins import lookup_join
from peakcast.sources.scratch import materialize

# Load is measured in shingles. Each document adds this fixed overhead to account for the cost of its comparisons.
_PER_DOCUMENT_OVERHEAD = 512
# Small enough for the shingles to stay in the CPU cache across all the hash functions.
_CHUNK_BYTES = 256 * 1024


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    Texts are split on ASCII whitespace and compared in full, ignoring ASCII case. A null text or one with no words
    matches nothing. Rows with the same id count as one document, which can match through any of its texts. A row with
    a null id is never compared, has no component and is kept. Other columns are ignored, and empty input gives empty
    output.
    """
    sketches = _compute_sketches(docs, minhash)
    parents = _find_parents(docs, sketches, minhash)
    joined = add_lookup_column(
        sketches.select("doc_id", "n_shingles"), col("doc_id"), parents, "parent"
    )
    component_id = coalesce("parent", "doc_id").alias("component_id")
    return joined.select(
        "doc_id", "n_shingles", component_id, isnull("parent").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their columns."""
    parents = _find_parents(docs, _compute_sketches(docs, minhash), minhash)
    _, deduplicated = split_by_keys(docs, col("doc_id"), parents.select("node"))
    return deduplicated


def _row_key() -> Column:
    """Hash the id and text into a pre-verification key, so texts that share an id are distributed independently."""
    return xxhash64("doc_id", "text").alias("key")


def _compute_sketches(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    sketch_udf = make_text_udf(
        minhash.sketch,
        "n_shingles bigint, digest binary, buckets array<bigint>",
        _CHUNK_BYTES,
    )
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        _row_key(),
        monotonically_increasing_id().alias("row"),
    )
    return materialize(expand_struct(keyed_docs, sketch_udf("text")).drop("text"))


def _find_parents(
    docs: DataFrame, sketches: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Map each duplicate document (``node``) to the minimum id in its component (``parent``), omitting the roots."""
    sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicates = _find_duplicate_sets(sketches)
    _, distinct_sketches = split_by_keys(sketches, col("row"), duplicates.select("row"))
    weight = (col("n_shingles") + _PER_DOCUMENT_OVERHEAD).alias("weight")
    members = filter_shared_buckets(
        distinct_sketches.select("key", weight, explode("buckets").alias("bucket"))
    )

    texts = docs.select("doc_id", "text", _row_key())
    if duplicates.filter("is_repeat").count():
        texts = split_by_keys(texts, col("key"), members.select("key"))[0].distinct()

    edges = duplicates.select("doc_id", "first")
    if members.filter(is_crowded()).count():
        members, prepass_edges = _prune_large_buckets(members, texts, minhash)
        edges = edges.union(prepass_edges)
    tiled_docs = _with_signature_and_shingles(
        join_tile_assignments(texts, assign_tiles(members)), minhash
    )
    return connected_components(
        edges.union(_verify_candidate_pairs(tiled_docs, minhash))
    )


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return all but the first row per shingle set, with the ``first`` id and whether id and text match that row."""
    first_rows = sketches.groupBy("digest").agg(
        expr("min(struct(doc_id, row, key)) AS first"), expr("count(*) AS n")
    )
    duplicates = lookup_join(
        sketches.drop("buckets"), first_rows.filter("n > 1"), ["digest"]
    ).filter("row != first.row")
    return materialize(
        duplicates.selectExpr(
            "row", "doc_id", "first.doc_id AS first", "key = first.key AS is_repeat"
        )
    )


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members that may still match, with ``core`` set for those in large components, and the edges found."""
    large_bucket_docs, _ = split_by_keys(
        texts, col("key"), members.filter(exceeds_tile_capacity()).select("key")
    )
    large_bucket_docs = materialize(
        _with_signature_and_shingles(large_bucket_docs, minhash)
    )
    members = members.filter(~exceeds_tile_capacity()).unionByName(
        filter_shared_buckets(_bucket_by_rare_shingles(large_bucket_docs, minhash))
    )
    prepass_docs = join_tile_assignments(
        large_bucket_docs, assign_tiles(members.filter(is_crowded()), scouting=True)
    )
    edges = connected_components(_verify_candidate_pairs(prepass_docs, minhash))
    return (
        add_lookup_column(
            members,
            col("key"),
            _get_large_component_texts(edges, large_bucket_docs),
            "core",
        ),
        edges,
    )


def _with_signature_and_shingles(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Replace ``text`` with its ``signature`` and full set of ``shingles``, dropping rows with no shingles."""
    features_udf = make_text_udf(
        minhash.evidence, "signature binary, shingles binary", _CHUNK_BYTES
    )
    return (
        expand_struct(texts, features_udf("text"))
        .drop("text")
        .filter("length(shingles) > 0")
    )


def _bucket_by_rare_shingles(
    shingled_docs: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Bucket documents by prefix filtering, so every near-duplicate pair shares the bucket of its rarest shared shingle.

    Two documents can share at most that shingle and the more frequent ones. Its frequency rank within a document
    therefore bounds the overlap, and with it the size of a match. A document is kept in a bucket only if these size
    bounds allow a match there.
    """
    shingle_hashes_expr = "transform(sequence(1, length(shingles), 8), at -> xxhash64(substring(shingles, at, 8)))"
    shingles = shingled_docs.selectExpr(
        "key",
        "length(shingles) div 8 AS size",
        f"explode({shingle_hashes_expr}) AS bucket",
    )
    with_counts = add_lookup_column(
        shingles,
        col("bucket"),
        shingles.groupBy("bucket").count().filter("count > 1"),
        "n",
    )
    frequency_window = Window.partitionBy("key").orderBy(desc("n"), "bucket")
    ranked = with_counts.filter("n IS NOT NULL").withColumn(
        "most_shared", row_number().over(frequency_window)
    )
    max_match_size_expr = f"most_shared * {100 + minhash.percent}L div {minhash.percent} - size AS largest_partner"
    prefix_shingles = ranked.filter(f"100L * most_shared >= {minhash.percent} * size")
    prefix_shingles = materialize(
        prefix_shingles.selectExpr("key", "size", "bucket", max_match_size_expr)
    )
    size_bounds = prefix_shingles.groupBy("bucket").agg(
        F.min("size").alias("smallest"), F.max("largest_partner").alias("largest")
    )
    candidates = lookup_join(prefix_shingles, size_bounds, ["bucket"]).filter(
        "largest_partner >= smallest AND size <= largest"
    )
    return materialize(
        candidates.withColumn("weight", col("size") + _PER_DOCUMENT_OVERHEAD).select(
            "key", "weight", "bucket"
        )
    )


def _get_large_component_texts(
    parents: DataFrame, shingled_docs: DataFrame
) -> DataFrame:
    """Return the row key and component id of each text whose component exceeds the tile capacity."""
    weights = shingled_docs.selectExpr(
        "key",
        "doc_id AS node",
        f"length(shingles) div 8 + {_PER_DOCUMENT_OVERHEAD} AS weight",
    )
    with_parents = materialize(
        weights.join(parents, "node", "left").withColumn(
            "parent", coalesce("parent", "node")
        )
    )
    component_loads = with_parents.groupBy("parent").agg(F.sum("weight").alias("load"))
    return lookup_join(
        with_parents, component_loads.filter(exceeds_tile_capacity()), ["parent"]
    ).select("key", "parent")


def _verify_candidate_pairs(tiled_docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Compare the documents within each tile and return the verified edges."""
    tile_members = tiled_docs.select("doc_id", "signature", "shingles", inline("seats"))
    tile_members = tile_members.select(
        "tile", "stays", "probes", coalesce("core", "doc_id"), "signature", "shingles"
    )
    return stream_groups(
        tile_members, [desc("stays")], minhash.link_tile, "node bigint, parent bigint"
    )
