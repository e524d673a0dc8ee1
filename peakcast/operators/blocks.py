"""Task-local operations on one block of posts: building posting lists and matching keyword queries.

A block is a table of ``tokens`` and ``posts`` arrays, where every post in a row contains every token in that row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POST_BATCH_SIZE = 4_096


def read_postings(
    block: pa.Table,
) -> tuple[pa.Array, pa.StructArray, np.ndarray, np.ndarray]:
    """Return the distinct tokens (rarest first), the sorted distinct posts, and each posting's index into both."""
    tokens = block["tokens"].combine_chunks()
    posts = block["posts"].combine_chunks()
    n_tokens = _lengths(tokens)
    n_posts = _lengths(posts)
    token_idx, post_idx = _expand_ranges(
        np.repeat(n_posts.cumsum() - n_posts, n_tokens), np.repeat(n_posts, n_tokens)
    )
    encoded_tokens = tokens.flatten().dictionary_encode()
    token_codes = encoded_tokens.indices.to_numpy()[token_idx]
    token_order = np.bincount(
        token_codes, minlength=len(encoded_tokens.dictionary)
    ).argsort()

    records = posts.flatten()
    post_codes, *other_fields = map(_dictionary_encode, records.flatten())
    for field_codes in other_fields:
        post_codes = _dictionary_encode(
            pa.array(post_codes * len(records) + field_codes)
        )
    unique_idx = np.zeros(post_codes.max(initial=-1) + 1, np.int64)
    unique_idx[post_codes] = np.arange(len(post_codes))
    order = pc.sort_indices(
        records.take(unique_idx), [(name, "ascending") for name in records.type.names]
    ).to_numpy()
    dictionaries = encoded_tokens.dictionary.take(token_order), records.take(
        unique_idx[order]
    )
    return (
        *dictionaries,
        token_order.argsort()[token_codes],
        order.argsort()[post_codes[post_idx]],
    )


def split_posting_lists(
    block: pa.Table, max_chunk_size: int, excluded_ids: pa.Array | None = None
) -> pa.Table:
    """Split each token's posting list into chunks of at most ``max_chunk_size`` posts, omitting ``excluded_ids``.

    Returns one row per chunk, with its ``token``, its chunk number as ``lane``, and its ``posts``.
    """
    tokens, posts, token_idx, post_idx = read_postings(block)
    postings = token_idx * len(posts) + post_idx
    if excluded_ids is not None:
        postings = postings[
            ~pc.is_in(posts.field("post_id"), excluded_ids).to_numpy(
                zero_copy_only=False
            )[post_idx]
        ]
    token_idx, post_idx = np.divmod(_sorted_unique(postings), len(posts))
    sizes = np.bincount(token_idx, minlength=len(tokens))
    n_chunks = -(-sizes // max_chunk_size)
    chunk_token, chunk_idx = _expand_ranges(np.zeros_like(sizes), n_chunks)
    starts = (sizes.cumsum() - sizes)[chunk_token] + chunk_idx * sizes[
        chunk_token
    ] // n_chunks[chunk_token]
    chunks = pa.ListArray.from_arrays(
        np.append(starts, len(post_idx)), posts.take(post_idx)
    )
    return pa.table(
        {"token": tokens.take(chunk_token), "lane": chunk_idx, "posts": chunks}
    )


def find_posts(
    block: pa.Table, keywords: pa.ListArray, max_fanout: int
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Yield batches of (query indices, posts), pairing each list in ``keywords`` with the posts that contain all of it.

    The queries form a prefix tree, rarest token first, and each post traverses only the edges whose tokens it contains.
    At a node with up to ``max_fanout`` children, each edge is looked up in the post. At a wider node, or if the post
    has fewer tokens left than the node has children, the post's tokens are looked up among the edges instead.
    """
    tokens, posts, token_idx, post_idx = read_postings(block)
    n_tokens = len(tokens)
    levels = list(_build_prefix_tree(keywords, tokens))
    postings = _sorted_unique(post_idx * n_tokens + token_idx)
    for batch in np.split(
        postings,
        postings.searchsorted(
            np.arange(0, len(posts), _POST_BATCH_SIZE)[1:] * n_tokens
        ),
    ):
        active_posts, start, token_counts = np.unique(
            batch // n_tokens, return_index=True, return_counts=True
        )
        end = start + token_counts
        node = np.zeros_like(active_posts)
        for edges, edge_offsets, terminal_queries, query_offsets in levels:
            fanout = edge_offsets[node + 1] - edge_offsets[node]
            is_narrow = fanout <= np.minimum(max_fanout, end - start)
            narrow_idx, edge_idx = _expand_ranges(
                edge_offsets[node], fanout * is_narrow
            )
            in_post, batch_pos = _search_sorted(
                active_posts[narrow_idx] * n_tokens + edges[edge_idx] % n_tokens, batch
            )
            wide_idx, posting_idx = _expand_ranges(start, (end - start) * ~is_narrow)
            in_tree, edge_pos = _search_sorted(
                node[wide_idx] * n_tokens + batch[posting_idx] % n_tokens, edges
            )

            matched = np.concatenate([narrow_idx[in_post], wide_idx[in_tree]])
            active_posts = active_posts[matched]
            end = end[matched]
            node = np.concatenate([edge_idx[in_post], edge_pos])
            start = np.concatenate([batch_pos, posting_idx[in_tree]]) + 1
            result_idx, query_pos = _expand_ranges(
                query_offsets[node], query_offsets[node + 1] - query_offsets[node]
            )
            if len(result_idx):
                yield terminal_queries[query_pos], posts.take(active_posts[result_idx])


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + length)``, returning each element's range index and value."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - lengths.cumsum() + lengths)[range_idx],
    )


def _build_prefix_tree(
    keywords: pa.ListArray, tokens: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each level's edges, edge offsets per parent, queries ending at that level, and query offsets per edge."""
    lengths = _lengths(keywords)
    n_tokens = len(tokens)
    query_idx = np.repeat(np.arange(len(lengths)), lengths)
    starts = lengths.cumsum() - lengths
    token_idx = pc.index_in(keywords.flatten(), tokens).fill_null(n_tokens).to_numpy()
    token_idx = np.sort(query_idx * (n_tokens + 1) + token_idx) % (n_tokens + 1)
    active_queries = np.flatnonzero(lengths)
    active_queries = active_queries[
        token_idx[(starts + lengths - 1)[active_queries]] < n_tokens
    ]
    node = np.zeros_like(active_queries)
    n_parents = 1
    depth = 0
    while len(active_queries):
        edges, node = np.unique(
            node * n_tokens + token_idx[starts[active_queries] + depth],
            return_inverse=True,
        )
        depth += 1
        is_terminal = lengths[active_queries] == depth
        edge_offsets = edges.searchsorted(np.arange(n_parents + 1) * n_tokens)
        query_offsets = np.bincount(
            node[is_terminal] + 1, minlength=len(edges) + 1
        ).cumsum()
        yield edges, edge_offsets, active_queries[is_terminal][
            node[is_terminal].argsort()
        ], query_offsets
        active_queries = active_queries[~is_terminal]
        node = node[~is_terminal]
        n_parents = len(edges)


def _search_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` found in ``sorted_array``, and their indices. The array must not be empty."""
    indices = np.minimum(sorted_array.searchsorted(values), len(sorted_array) - 1)
    is_found = sorted_array[indices] == values
    return is_found, indices[is_found]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode("encode").indices.to_numpy().astype(np.int64)


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
