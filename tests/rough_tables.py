"""Dirty copies of the sample tables: shuffled, with nulls injected into nullable columns and edge-case rows added.

All added rows are synthetic, and their malformed text is intentional.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from peakcast.sources.schemas import TABLES

NULL_FRACTION = 0.02
NON_NULLABLE_COLUMNS = {
    "chart_entries": {"entry_id", "chart_id"},
    "song_audio": {"audio_id", "song_id", "song", "performer"},
    "tracks": {"fetch_id", "track_id", "fetched_at"},
    "audio_payloads": {"payload_id", "track_id"},
    "search_results": {"search_id", "query"},
    "playlists": {"snapshot_id", "playlist_id", "chart_id", "week", "list_no"},
    "lyric_pages": {"lyric_id"},
    "song_edits": {"edit_id", "edited_at", "action"},
    "posts": {"post_id", "ts", "fetched_at"},
}

# The edge-case week falls on a Wednesday, and its chart has no other rows.
EDGE_CASE_WEEK = date(2018, 3, 14)
EDGE_CASE_CHART_ID = -7
EDGE_CASE_SONGS = [
    ("", ""),
    ("???", "!!!"),
    ("東京", "ゆめ"),
    ("Twin", "Echo Lane"),
    ("Twin Echo", "Lane"),
    (' a,"b" \\ ', "C\r\nD"),
    ("N/A", "null"),
    ("100% (.*) $1", "Ana &  & Bo, "),
    ("Ça Ira", "Zoé X Zoé"),
]
EDGE_CASE_PAYLOADS = [
    '[{"key": 4.0, "mode": 1e0, "time_signature": 3000000000, "tempo": 120, "energy": "0.5", "valence": true}]',
    ' \n[{"Energy": 1, "loudness": -1e2, "key": -1, "liveness": [0.1]}, {"energy": 0.9}]\t',
    '[{"energy": 0.5}] and more',
    '[{"energy": 0.5}]]',
    "[{'energy': 0.5}]",
    '[[{"energy": 0.5}]]',
    "[7]",
    '"[]"',
    "null",
]


def write_dirty_tables(source_dir: str, target_dir: str) -> None:
    rng = random.Random(7)
    extra_rows = _edge_case_rows()
    for name in TABLES:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        id_column = source_table.column_names[0]
        rows = list({row[id_column]: row for row in source_table.to_pylist()}.values())
        nullable_columns = [
            column
            for column in source_table.column_names
            if column not in NON_NULLABLE_COLUMNS.get(name, {column})
        ]
        for row in rows:
            row.update(
                {
                    column: None
                    for column in nullable_columns
                    if rng.random() < NULL_FRACTION
                }
            )
        rows += [
            {id_column: -i, **row}
            for i, row in enumerate(extra_rows.get(name, []), start=1)
        ]
        if name == "posts":
            rows += rows[-20:] * 3 + rng.sample(rows, 500)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            f"{target_dir}/{name}.parquet",
        )


def _edge_case_rows() -> dict[str, list[dict]]:
    midnight = datetime(
        EDGE_CASE_WEEK.year, EDGE_CASE_WEEK.month, EDGE_CASE_WEEK.day, tzinfo=UTC
    )
    rows: dict[str, list[dict]] = {name: [] for name in NON_NULLABLE_COLUMNS}
    for i, ((song, performer), payload) in enumerate(
        zip(EDGE_CASE_SONGS, EDGE_CASE_PAYLOADS, strict=True)
    ):
        song_fields = {"song_id": f"odd {i}", "song": song, "performer": performer}
        track = {"name": song, "artists": [None, {"name": None}, {"name": performer}]}
        track_id = f"odd-track-{i}"
        query = f"{song} {performer}"
        for week_text, weeks_on_chart in (
            ("3/7/18", 1),
            ("03/11/2018", 1),
            ("3/14/2018", 2),
            ("3/14/18\n", 9),
        ):
            entry = {
                "chart_id": EDGE_CASE_CHART_ID,
                "week_text": week_text,
                "weeks_on_chart": weeks_on_chart,
            }
            rows["chart_entries"].append(
                {**song_fields, **entry, "position": 5, "peak_position": 5}
            )
        audio = {
            "track_id": f"odd-track-{i // 2}",
            "duration_ms": 0,
            "energy": math.nan,
            "tempo": math.inf,
        }
        rows["song_audio"].append({**song_fields, **audio})
        rows["tracks"].append(
            {**track, "track_id": track_id, "fetched_at": midnight, "duration_ms": -i}
        )
        rows["audio_payloads"].append({"track_id": track_id, "payload": payload})
        rows["search_results"].append(
            {"query": query, "tracks": {"items": [None, {**track, "id": track_id}]}}
        )
        lyrics = (
            "[Intro\nso LOVE but never bad!!!!!] \x1c \x85[a][b]_under_ naïve x1y2 "
            + "w" * 16
        )
        rows["lyric_pages"].append(
            {
                "song": song.upper(),
                "performer": f" {performer}",
                "lang": "en",
                "lyrics": lyrics,
            }
        )
        rows["song_edits"].append(
            {
                **song_fields,
                "edited_at": midnight,
                "action": "fix",
                "lang": "en",
                "lyrics": "\n " * i,
            }
        )
        for offset in (
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(14),
            timedelta(14, microseconds=1),
        ):
            text = f"{performer} -{song}- NOT so good #love@x www.x\N{IDEOGRAPHIC SPACE}great"
            post = {
                "ts": midnight - offset,
                "fetched_at": midnight,
                "author_id": 0,
                "lang": "en",
            }
            rows["posts"].append({**post, "query": query, "text": text})
    items = [
        None,
        {"track": None},
        *({"track": {"id": row["track_id"]}} for row in rows["tracks"] * 2),
    ]
    rows["playlists"].append(
        {
            "playlist_id": "",
            "chart_id": EDGE_CASE_CHART_ID,
            "week": EDGE_CASE_WEEK,
            "list_no": 0,
            "items": items,
        }
    )
    return rows
