"""An inverted index of posts by token and time slot, and a search for posts that contain all given keywords.

The posts of each slot are hash-partitioned by id into blocks of bounded size, so all tokens of a post are in the same
block. Posting lists are built and intersected per block. As a result, a token that appears in every post does not
become a hot key, and a (search, post) pair is shuffled only if it matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peakcast.functions.arrays import evaluate_once
from peakcast.functions.posts import keywords
from peakcast.operators.bitmaps import build_bitmap_filter
from peakcast.operators.blocks import find_posts, split_posting_lists
from peakcast.operators.joins import lookup_join
from peakcast.operators.ranking import max_group_size
from peakcast.sources.scratch import materialize

POSTS_PER_CHUNK = 32_768
# Maximum number of next search keywords to probe per post. This is roughly the number of tokens in a post.
MAX_READERS = 32
# Approximate amount of data that one task searches at a time.
POSTINGS_PER_BLOCK = 4_000_000
SEARCHES_PER_BLOCK = 500_000
# Compacted lists are written per block. At this size, Parquet stores each post id and timestamp only once per file.
POSTINGS_PER_MERGE = 600_000

_POSTING_LIST_KEYS = ("token", "slot")
_BLOCK_KEYS = ("slot", "block")


def posting_lists(posts: DataFrame, per_piece: int = POSTS_PER_CHUNK) -> DataFrame:
    """Build a chunked posting list per ``token`` and ``slot`` from rows with ``post_id``, ``slot`` and ``text``.

    Each chunk holds up to ``per_piece`` ``posts``, as structs of all columns except slot and text, with their count in
    ``n_posts``. ``lane`` identifies the chunk within its list. Duplicate posts are indexed once. Each post is shuffled
    once, before tokenization, and adjacent slots stay colocated.
    """
    block_counts, n_posts = _compute_block_counts(posts, lit(1), per_piece)
    block_posts = lookup_join(
        posts, block_counts.withColumn("stored_slot", col("slot")), ["slot"], "left"
    ).fillna({"n_blocks": 1})
    # Spark would constant-fold a literal slot out of the partitioning and then reshuffle for each downstream step.
    block_posts = block_posts.drop("slot").withColumnRenamed("stored_slot", "slot")
    block_posts = _repartition_by_block(
        block_posts.withColumn("block", _block_id(col("post_id"))),
        n_posts / (2 * per_piece),
    ).distinct()
    post_array = array(struct(*posts.drop("slot", "text").columns)).alias("posts")
    return _build_chunks(
        block_posts.select(
            *_BLOCK_KEYS, "n_blocks", keywords(col("text")).alias("tokens"), post_array
        ),
        per_piece,
    )


def compact_posting_lists(
    lists: DataFrame, without: DataFrame | None = None, per_piece: int = POSTS_PER_CHUNK
) -> DataFrame:
    """Compact the stored ``lists`` to one chunk per lane, removing the ``post_id`` and ``slot`` pairs in ``without``.

    Each ingested batch adds its own chunks. Compaction assigns lanes based on a list's length in each block: a rare
    token's list becomes one row, and a frequent token's list is split evenly. Chunks are shuffled once, without being
    exploded.
    """
    block_counts, n_postings = _compute_block_counts(
        lists, col("n_posts"), POSTINGS_PER_MERGE
    )
    rows = _split_into_blocks(lists, block_counts)
    if without is not None:
        excluded_posts = lookup_join(without, block_counts, ["slot"]).withColumn(
            "block", _block_id(col("post_id"))
        )
        rows = _union_with_postings(
            rows,
            excluded_posts.selectExpr(*_BLOCK_KEYS, "n_blocks", "post_id AS barred"),
        )
    return _build_chunks(
        _repartition_by_block(rows, n_postings / POSTINGS_PER_MERGE), per_piece
    )


def intersect_posting_lists(lists: DataFrame, searches: DataFrame) -> DataFrame:
    """Match each search to the posts in its ``slot`` that are in the stored ``lists`` of all its distinct ``keywords``.

    The result has the remaining columns of ``searches`` and the post columns. A search without keywords matches
    nothing, and duplicate searches count once.
    """
    search_cols = [f"`{name}`" for name in searches.drop("keywords", "slot").columns]
    search_struct = struct(
        *search_cols, array_join("keywords", " ").alias("keywords")
    ).alias("search")
    slot_searches = materialize(
        searches.where(size("keywords") > 0).select("slot", search_struct).distinct()
    )
    search_tokens = slot_searches.select(
        explode(split("search.keywords", " ")).alias("token")
    )
    lists = lists.where(
        build_bitmap_filter(search_tokens.select(xxhash64("token")))(xxhash64("token"))
    )
    block_counts, n_postings = _compute_block_counts(
        lists, col("n_posts"), POSTINGS_PER_BLOCK
    )
    postings = _split_into_blocks(lists, block_counts)
    if max_group_size(slot_searches, ["slot"]) > SEARCHES_PER_BLOCK:
        postings, slot_searches, n_postings = _shard_by_anchor(
            _repartition_by_block(postings, 4 * n_postings / POSTINGS_PER_BLOCK),
            slot_searches,
        )
    else:
        slot_searches = lookup_join(slot_searches, block_counts, ["slot"]).withColumn(
            "block", _explode_block_ids()
        )

    def search_block(
        block: pa.Table, max_probes: int = MAX_READERS
    ) -> Iterator[pa.Table]:
        block_searches = block["search"].drop_null().combine_chunks()
        for search_indices, posts in find_posts(
            block, pc.split_pattern(block_searches.field("keywords"), " "), max_probes
        ):
            yield pa.table(
                {"search": block_searches.take(search_indices), "post": posts}
            )

    combined = _union_with_postings(
        postings.select(*_BLOCK_KEYS, "tokens", "posts"),
        slot_searches.select(*_BLOCK_KEYS, "search"),
    )
    output_schema = combined.select("search", explode("posts").alias("post")).schema
    matches = _map_blocks(
        _repartition_by_block(combined, 2 * n_postings / POSTINGS_PER_BLOCK),
        search_block,
        output_schema,
    )
    return matches.select(*(f"search.{name}" for name in search_cols), "post.*")


def subtract_posting_lists(
    found: DataFrame, lists: DataFrame, exclude_col: str
) -> DataFrame:
    """Drop rows of the materialized ``found`` whose post, in its ``slot``, contains any keyword of ``exclude_col``."""
    excluded_tokens = found.select(
        exclude_col,
        "slot",
        "post_id",
        explode(keywords(col(exclude_col))).alias("token"),
    )
    excluded_posts = excluded_tokens.join(
        _explode_postings(lists, excluded_tokens.select(*_POSTING_LIST_KEYS)),
        [*_POSTING_LIST_KEYS, "post_id"],
        "left_semi",
    )
    join_keys = ["post_id", exclude_col]
    return found.join(
        materialize(excluded_posts.select(*join_keys).distinct()),
        join_keys,
        "left_anti",
    ).select(*found.columns)


def with_anchor_keyword(searches: DataFrame) -> DataFrame:
    """Add ``anchor``: the keyword of each search that appears in the fewest distinct searches."""
    search_keywords = (
        searches.select("keywords").distinct().withColumn("anchor", explode("keywords"))
    )
    keyword_counts = lookup_join(
        search_keywords, search_keywords.groupBy("anchor").count(), ["anchor"]
    )
    anchors = keyword_counts.groupBy("keywords").agg(
        F.min(struct("count", "anchor"))["anchor"].alias("anchor")
    )
    return lookup_join(searches, anchors, ["keywords"])


def _compute_block_counts(
    rows: DataFrame, weight: Column, per_block: int
) -> tuple[DataFrame, int]:
    """Return ``n_blocks`` per slot and the total weight. Powers of two make finer blocks nest within coarser ones."""
    n_blocks = expr(f"int(pow(2, ceil(log2(greatest(size / {per_block}, 1)))))")
    slot_sizes = materialize(rows.groupBy("slot").agg(F.sum(weight).alias("size")))
    return (
        slot_sizes.select("slot", n_blocks.alias("n_blocks")),
        slot_sizes.agg(F.sum("size")).first()[0] or 0,
    )


def _block_id(post_id: Column) -> Column:
    return pmod(F.hash(post_id), "n_blocks")


def _explode_block_ids() -> Column:
    return explode(sequence(lit(0), col("n_blocks") - 1))


def _split_into_blocks(lists: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign each chunk to a ``block`` and wrap its token in ``tokens``. Chunks that span several blocks are split."""
    block_ids = array_distinct(transform("posts", lambda post: _block_id(post.post_id)))
    with_blocks = lookup_join(lists, block_counts, ["slot"]).withColumn(
        "blocks",
        evaluate_once(when(col("n_blocks") > 1, block_ids).otherwise(lit([0]))),
    )
    posts_in_block = F.filter(
        "posts", lambda post: _block_id(post.post_id) == col("block")
    )
    posts = (
        when(size("blocks") > 1, posts_in_block).otherwise(col("posts")).alias("posts")
    )
    exploded = with_blocks.withColumn("block", explode("blocks"))
    return exploded.select(
        *_BLOCK_KEYS, "n_blocks", array("token").alias("tokens"), posts
    )


def _shard_by_anchor(
    postings: DataFrame, searches: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return posts and searches in new blocks, and the posting count, when the searches do not fit in one block.

    Searches are sharded by anchor keyword, and each post is replicated with its tokens to the shards of the anchors it
    contains. A post is therefore replicated at most once per token, regardless of the number of searches.
    """
    n_shards = math.ceil(max_group_size(searches, ["slot"]) / SEARCHES_PER_BLOCK)

    def get_shard_id(anchor: Column) -> Column:
        return col("slot").cast("bigint") * n_shards + pmod(
            F.hash(anchor), lit(n_shards)
        )

    anchored_searches = materialize(
        with_anchor_keyword(
            searches.withColumn("keywords", split("search.keywords", " "))
        )
    )
    may_be_anchor = build_bitmap_filter(
        anchored_searches.select(xxhash64("anchor", "slot"))
    )
    grouped_by_post = postings.selectExpr(
        *_BLOCK_KEYS, "tokens[0] AS token", "explode(posts) AS post"
    ).groupBy(*_BLOCK_KEYS, "post")
    anchors = F.filter("tokens", lambda token: may_be_anchor(xxhash64(token, "slot")))
    shard_ids = array_distinct(transform(anchors, get_shard_id)).alias("shares")
    post_tokens = materialize(
        grouped_by_post.agg(collect_list("token").alias("tokens")).select(
            "post", "tokens", shard_ids
        )
    )
    sharded_posts = post_tokens.withColumn("slot", explode("shares"))

    block_counts, n_postings = _compute_block_counts(
        sharded_posts, size("tokens"), POSTINGS_PER_BLOCK
    )
    block_cols = {"block": _block_id(col("post.post_id")), "posts": array("post")}
    sharded_searches = lookup_join(
        anchored_searches.select(get_shard_id(col("anchor")).alias("slot"), "search"),
        block_counts,
        ["slot"],
    )
    sharded_posts = lookup_join(sharded_posts, block_counts, ["slot"]).withColumns(
        block_cols
    )
    return (
        sharded_posts,
        sharded_searches.withColumn("block", _explode_block_ids()),
        n_postings,
    )


def _union_with_postings(postings: DataFrame, other_df: DataFrame) -> DataFrame:
    """Union both inputs. ``other_df`` gets empty arrays, as Spark is slow to convert runs of null arrays to Arrow."""
    return postings.unionByName(
        other_df.withColumns({"tokens": array(), "posts": array()}),
        allowMissingColumns=True,
    )


def _repartition_by_block(rows: DataFrame, n_partitions: float) -> DataFrame:
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(
        max(math.ceil(n_partitions), default_parallelism), *_BLOCK_KEYS
    )


def _map_blocks(
    rows: DataFrame,
    func: Callable[[pa.Table], Iterable[pa.Table]],
    output_schema: StructType,
) -> DataFrame:
    output_schema = output_schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in func(pa.Table.from_batches(batches)):
            yield from table.cast(arrow_schema).to_batches()

    return rows.groupBy(*_BLOCK_KEYS).applyInArrow(process_block, output_schema)


def _build_chunks(rows: DataFrame, per_piece: int) -> DataFrame:
    def index_block(block: pa.Table) -> Iterator[pa.Table]:
        excluded_ids = (
            block["barred"].drop_null().combine_chunks()
            if "barred" in block.column_names
            else None
        )
        chunks = split_posting_lists(block, per_piece, excluded_ids)
        for name in (*_BLOCK_KEYS, "n_blocks"):
            chunks = chunks.append_column(name, pa.repeat(block[name][0], len(chunks)))
        yield chunks

    output_schema = rows.selectExpr(
        "'' AS token", "0 AS lane", "posts", *_BLOCK_KEYS, "n_blocks"
    ).schema
    chunks = _map_blocks(rows, index_block, output_schema)
    return chunks.selectExpr(
        *_POSTING_LIST_KEYS,
        "lane * n_blocks + block AS lane",
        "size(posts) AS n_posts",
        "posts",
    )


def _explode_postings(lists: DataFrame, list_keys: DataFrame) -> DataFrame:
    """Explode the requested lists to one row per post. Size estimates ignore the explode, so prevent a broadcast."""
    exploded = lookup_join(
        lists, list_keys.distinct(), _POSTING_LIST_KEYS, "left_semi"
    ).select(*_POSTING_LIST_KEYS, explode("posts").alias("post"))
    return exploded.withColumn("post_id", col("post.post_id")).hint("merge")
