"""Tests for the as-of join and the point-in-time replay of past weeks built on it."""

import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from peakcast.columns import CHART_ROW_KEY, POST_SHARE_COLUMNS
from peakcast.jobs import replay, scoring
from peakcast.operators.as_of import as_of_join
from peakcast.operators.posts import newest_posts
from peakcast.periods import Period
from peakcast.plans import charts_sql, sentiment_sql
from peakcast.plans.expressions_sql import utc_day
from peakcast.sources import schemas
from peakcast.sources.store import TableStore, SettingsMismatchError
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    configured,
    connect_duckdb,
    post,
    table,
    collect_sorted_tuples,
)

MIDNIGHT = datetime(2020, 1, 18, tzinfo=UTC)
LAST_WEEKS = [date(2020, 11, 28) + timedelta(weeks=n) for n in range(5)]


@pytest.fixture(scope="module")
def replayed(spark, rough_folder, trained, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("replay"))
    replay.replay_shortlists(
        spark, rough_folder, trained.root, folder, Period(LAST_WEEKS[0])
    )
    return TableStore(spark, folder)


def test_as_of_join_picks_last_ingested_version_available_on_row_date(spark):
    rng = random.Random(30)
    keys = ["hot"] * 4 + ["a", "A", "b", None]

    def random_timestamp():
        return MIDNIGHT + timedelta(rng.randrange(20), microseconds=rng.choice([-1, 0]))

    versions = [
        (n, rng.choice(keys), random_timestamp(), rng.choice([None, n]))
        for n in range(60)
    ]
    rows = [
        (
            n,
            rng.choice([*keys, "new"]),
            None if n == 9 else random_timestamp().date() - timedelta(2),
        )
        for n in range(200)
    ]
    expected = []
    for n, key, day in rows * 2:
        known_versions = [
            row
            for row in versions
            if key and day and row[1] == key and row[2].date() <= day
        ]
        landing_id, _, _, value = max(known_versions, default=[None] * 4)
        expected.append((n, len(known_versions), landing_id, value))

    left_df = table(spark, "n int, key string, day date", rows * 2)
    versions_df = table(
        spark, "landing_id int, key string, at timestamp, value int", versions
    )
    joined_df = as_of_join(left_df, versions_df, ["key"], "day", "at", "landing_id")
    assert collect_sorted_tuples(
        joined_df, "n", "n_known", "landing_id", "value"
    ) == sorted(expected, key=lambda row: row[0])


def test_as_of_join_avoids_row_explosion_on_hot_key(spark):
    left_df = spark.range(300_000).selectExpr(
        "'hot' AS key", "date_from_unix_date(int(id % 1000)) AS day"
    )
    versions_df = spark.range(300_000).selectExpr(
        "id", "'hot' AS key", "timestamp_seconds(id * 288) AS at"
    )
    with configured(spark, NO_BROADCAST):
        joined_df = as_of_join(left_df, versions_df, ["key"], "day", "at", "id")
        assert (
            joined_df.filter(
                "n_known = (unix_date(day) + 1) * 300 AND id = n_known - 1"
            ).count()
            == 300_000
        )


def test_late_arriving_posts_do_not_count_toward_newest_posts_limit(spark):
    songs_df = table(
        spark,
        "song string, performer string, week date",
        [("Glow", "Ana", MIDNIGHT.date())],
    )
    next_day = MIDNIGHT + timedelta(1)
    rows = [post(n, MIDNIGHT - timedelta(1), fetched_at=next_day) for n in range(100)]
    rows.append(
        post(
            -1, MIDNIGHT - timedelta(9), fetched_at=next_day - timedelta(microseconds=1)
        )
    )
    assert collect_sorted_tuples(
        newest_posts(songs_df, table(spark, schemas.POSTS, rows), on_the_day=True),
        "post_id",
    ) == [(-1,)]


def test_replay_matches_enrichment_from_point_in_time_snapshots(replayed, rough_folder):
    columns = (
        "source",
        *CHART_ROW_KEY,
        "ordinal",
        "popularity",
        "n_posts",
        *POST_SHARE_COLUMNS,
    )
    connection = connect_duckdb(rough_folder)
    expected = []
    for week in LAST_WEEKS:
        for name in ("tracks", "posts"):
            relation = connection.read_parquet(f"{rough_folder}/{name}.parquet")
            relation.filter(f"{utc_day('fetched_at')} <= DATE '{week}'").create_view(
                name
            )
        candidates = connection.sql(sentiment_sql.ENRICHED_CANDIDATES).filter(
            f"week = DATE '{week}'"
        )
        expected.append(candidates.select(*columns).to_arrow_table())
    assert sum(map(len, expected)) > 20
    assert_same_rows(
        replayed.read(replay.REPLAYED_SCORES).select(*columns),
        pa.concat_tables(expected),
    )


def test_digests_and_outcomes_match_scores_and_next_week_chart(replayed, rough_folder):
    history = (
        connect_duckdb(rough_folder)
        .sql(charts_sql.CHART_HISTORY)
        .select("chart_id, week - 7, song_id, position")
    )
    next_positions = {tuple(key): position for *key, position in history.fetchall()}
    scores = replayed.read(replay.REPLAYED_SCORES).collect()
    assert all(
        song.next_position
        == next_positions.get((song.chart_id, song.week, song.chart_song_id))
        for song in scores
    )

    join_keys = ["source", "chart_id", "week", "n_songs"]
    runs = (
        replayed.read(replay.REPLAYED_DIGESTS)
        .join(replayed.read(replay.REPLAYED_OUTCOMES), join_keys, "full")
        .collect()
    )
    for run in runs:
        tiers = scoring.SOURCE_HIT_TIERS[run.source]
        hits = [
            song for song in scores if song[:3] == run[:3] and song.prediction in tiers
        ]
        hits.sort(
            key=lambda song: (
                song.popularity is None,
                -(song.popularity or 0),
                song.ordinal,
            )
        )
        assert [song.hit_rank for song in hits] == list(range(1, len(hits) + 1))
        assert run.message.split("\n\n")[1] == "".join(
            f"{song.song} by {song.performer}\n" for song in hits[:5]
        )
        has_actual_hit = any(
            (song.next_position or 999) <= (15 if run.source == "chart" else 5)
            for song in hits[:5]
        )
        assert run.came_true == (
            has_actual_hit
            if any(key[:2] == run[1:3] for key in next_positions)
            else None
        )
    assert {None, False} <= {run.came_true for run in runs} and any(
        run.n_songs for run in runs
    )


def test_rerun_overwrites_only_its_partition_and_replay_folder_is_rejected_as_outbox(
    spark, replayed, rough_folder, trained
):
    week = LAST_WEEKS[1]
    args = (spark, rough_folder, trained.root, replayed.root)
    rerun_df = replay.replay_shortlists(*args, Period(week, week))
    assert_same_rows(
        rerun_df, replayed.read(replay.REPLAYED_SCORES).filter(col("week") == week)
    )
    rerun_store = TableStore(spark, replayed.root)
    assert_same_rows(
        rerun_store.read(replay.REPLAYED_OUTCOMES),
        replayed.read(replay.REPLAYED_OUTCOMES),
    )
    replaced_folders = set(replayed.current_folders()) - set(
        rerun_store.current_folders()
    )
    assert {folder.rpartition("/")[2] for folder in replaced_folders} == {
        f"week={week}"
    }
    with pytest.raises(SettingsMismatchError):
        scoring.shortlist_from_chart(*args)
