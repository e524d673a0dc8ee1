"""Repair job: fallback matching for charted songs whose exact track or lyrics lookup failed.

Missing tracks are searched for in the stored catalog instead of the landed search responses, and missing lyrics are
fuzzy-matched on title and credit. Matches are stored as links, which training and scoring use when given the output
folder. Unmatched songs are queued for manual review with their closest candidates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from peakcast.columns import SONG_PERFORMER_KEY, LYRIC_SHARE_COLUMNS
from peakcast.inputs import PAGE_LINKS, SONG_LINKS, Inputs
from peakcast.operators import catalog, lyrics, resolution
from peakcast.operators.charts import charted_songs
from peakcast.operators.joins import fill_nulls_from_lookup, lookup_join
from peakcast.operators.ranking import first_row_per_key
from peakcast.operators.sentiment import lyric_sentiment
from peakcast.sources.scratch import materialize, scratch_scope
from peakcast.sources.store import TableStore

log = logging.getLogger(__name__)

REVIEW_QUEUE = "review_queue"
# Minimum title similarity for linking a page without manual review.
MIN_TITLE_SIMILARITY = 0.75
MAX_NEAR_MATCHES = 3


def recover_failed_lookups(
    spark: SparkSession, input_folder: str, output_folder: str
) -> TableStore:
    """Write ``song_links`` for all charted songs and a ``review_queue`` of unresolved ones, overwriting earlier output.

    ``track_source`` is ``response`` or ``catalog``, and ``lyric_source`` is ``exact`` or ``similar``. ``status`` is
    ``open`` if the track or page is missing, ``found`` if both exact lookups succeeded, and ``recovered`` otherwise.
    """
    inputs = Inputs(spark, input_folder)
    with scratch_scope(spark), TableStore(spark, output_folder).update() as store:
        store.claim(links="charted songs")
        song_keys = materialize(
            inputs.history.select("song_id", *SONG_PERFORMER_KEY).distinct()
        )
        metadata = materialize(inputs.track_metadata)
        pages = materialize(inputs.pages.drop("lang", "lyrics"))
        resolved = resolution.resolve_tracks(
            charted_songs(song_keys), inputs.search_candidates
        ).drop("result_pos")
        exact_links = materialize(lyrics.attach_lyrics(resolved, pages))

        missing_track, missing_page = (
            exact_links.filter(isnull(id_col)).select(*SONG_PERFORMER_KEY)
            for id_col in ("track_id", "lyric_id")
        )
        queries = resolution.with_search_queries(missing_track).selectExpr(
            *SONG_PERFORMER_KEY, "track_query AS query"
        )
        hits = catalog.search_catalog(queries, metadata)
        hits = materialize(
            lookup_join(
                hits, metadata.select("track_id", "name", "artists"), ["track_id"]
            )
        )
        similar_pages = materialize(lyrics.find_similar_pages(missing_page, pages))

        links = materialize(
            _link(
                exact_links,
                resolution.resolve_tracks(missing_track, hits),
                similar_pages,
            )
        )
        links = store.write(SONG_LINKS, _add_link_details(links, metadata, inputs))
        fuzzy_links = lookup_join(
            song_keys, links.filter("lyric_source = 'similar'"), SONG_PERFORMER_KEY
        )
        store.write(
            PAGE_LINKS,
            fuzzy_links.groupBy("song_id").agg(F.max("lyric_id").alias("lyric_id")),
        )
        store.write(
            REVIEW_QUEUE,
            _build_review_queue(
                links, lookup_join(queries, hits, ["query"]), similar_pages, pages
            ),
        )
        store.notes["n_songs"] = dict(links.groupBy("status").count().collect())
        log.info("songs by status: %s", store.notes["n_songs"])
    return store


def _link(
    exact_links: DataFrame, catalog_matches: DataFrame, similar_pages: DataFrame
) -> DataFrame:
    best_pages = first_row_per_key(
        similar_pages.filter(col("title_similarity") >= MIN_TITLE_SIMILARITY),
        SONG_PERFORMER_KEY,
        ["match_rank"],
    )
    links = exact_links.withColumns(
        {"had_track": isnotnull("track_id"), "had_page": isnotnull("lyric_id")}
    )
    links = fill_nulls_from_lookup(
        links, catalog_matches, SONG_PERFORMER_KEY, "track_id"
    )
    return fill_nulls_from_lookup(
        links, best_pages, SONG_PERFORMER_KEY, "lyric_id"
    ).selectExpr(
        *SONG_PERFORMER_KEY,
        "track_id",
        "CASE WHEN had_track THEN 'response' WHEN track_id IS NOT NULL THEN 'catalog' END AS track_source",
        "lyric_id",
        "CASE WHEN had_page THEN 'exact' WHEN lyric_id IS NOT NULL THEN 'similar' END AS lyric_source",
        "IF(track_id IS NULL OR lyric_id IS NULL, 'open', IF(had_track AND had_page, 'found', 'recovered')) AS status",
    )


def _add_link_details(
    links: DataFrame, metadata: DataFrame, inputs: Inputs
) -> DataFrame:
    """Add the duration and popularity of each linked track, and the sentiment shares of each linked English page."""
    linked_pages = inputs.english_pages.join(
        links.select("lyric_id").distinct(), "lyric_id", "left_semi"
    )
    enriched = lookup_join(
        links,
        metadata.select("track_id", "duration_ms", "popularity"),
        ["track_id"],
        "left",
    )
    enriched = lookup_join(
        enriched,
        lyric_sentiment(linked_pages, inputs.table("lexicon")),
        ["lyric_id"],
        "left",
    )
    return enriched.select(
        *links.drop("status").columns,
        "duration_ms",
        "popularity",
        *LYRIC_SHARE_COLUMNS,
        "status",
    )


def _build_review_queue(
    links: DataFrame, hits: DataFrame, similar_pages: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return open songs with ranked candidates: ``near_tracks`` for a missing track, ``near_pages`` for a missing page."""
    page_metadata = pages.selectExpr("lyric_id", "song AS title", "performer AS credit")
    near_pages = lookup_join(
        similar_pages.filter(col("match_rank") <= MAX_NEAR_MATCHES),
        page_metadata,
        ["lyric_id"],
    )
    near_tracks = hits.filter(col("result_pos") < MAX_NEAR_MATCHES)
    queue = links.filter("status = 'open'").select(
        *SONG_PERFORMER_KEY, "track_id", "lyric_id"
    )
    for column, candidates, fields in (
        (
            "near_tracks",
            near_tracks,
            ("result_pos", "track_id", "name", "artists", "score"),
        ),
        (
            "near_pages",
            near_pages,
            ("match_rank", "lyric_id", "title", "credit", "title_similarity"),
        ),
    ):
        candidate_lists = candidates.groupBy(*SONG_PERFORMER_KEY).agg(
            sort_array(collect_list(struct(*fields))).alias(column)
        )
        candidates_if_missing = coalesce(when(isnull(fields[1]), col(column)), array())
        queue = queue.join(
            candidate_lists, list(SONG_PERFORMER_KEY), "left"
        ).withColumn(column, candidates_if_missing)
    return queue
