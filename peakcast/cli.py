"""Command-line interface. Run ``python -m peakcast --help`` for usage."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from peakcast import plans
from peakcast.functions.tiers import HIT_TIERS, N_TIERS
from peakcast.inputs import Inputs
from peakcast.jobs import (
    forecast,
    ingest,
    post_index,
    recovery,
    replay,
    scoring,
    upserts,
)
from peakcast.jobs.training import (
    evaluate_with_intervals,
    train_and_evaluate,
    train_from_feature_table,
)
from peakcast.models.topic_comparison import compare_topics
from peakcast.models.topics import PASSES, TopicModel
from peakcast.models.vocabulary import VocabularyLimits
from peakcast.operators.charts import charted_songs
from peakcast.operators.terms import stem_corpus
from peakcast.periods import SCORING_PERIOD, TRAINING_PERIOD, Period
from peakcast.session import build_session
from peakcast.sources.files import read_csv_table, write_csv_table, write_json_table
from peakcast.sources.schemas import TABLES
from peakcast.sources.store import TableStore
from peakcast.sources.tables import create_small_table
from peakcast.streaming import charts, posts, settled, shortlists
from peakcast.streaming.clock import CollectionClock
from peakcast.streaming.feeds import FEED_FORMATS, read_feed
from peakcast.streaming.watchlist import Watchlist

# Streaming job name -> (source table, required CLI options).
_STREAMS = {
    "archive": ("posts", ()),
    "index": ("posts", ()),
    "newest-posts": ("posts", ()),
    "sentiment": ("posts", ("inputs",)),
    "settled-sentiment": ("posts", ("inputs",)),
    "mentions": ("posts", ("inputs",)),
    "rising-songs": ("chart_entries", ()),
    "shortlist": ("playlists", ("inputs", "models")),
}

# Merge-on-read tables (a base plus deltas), mapped to the function that reads their current state.
_MERGED_TABLE_READERS = {
    ingest.CHART_HISTORY: ingest.read_chart_history,
    upserts.STAY_STATISTICS: upserts.read_stay_statistics,
    upserts.TRACK_CATALOG: upserts.read_track_catalog,
    upserts.TERM_COUNTS: upserts.read_dictionary,
    posts.NEWEST_POSTS: posts.read_newest_posts,
    posts.WEEKLY_SHARES: posts.read_post_sentiment,
    posts.DAILY_MENTIONS: posts.read_keyword_mentions,
    post_index.POSTING_LISTS: post_index.read_index_summary,
    settled.SETTLED_SHARES: settled.read_settled_sentiment,
}


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``peakcast.plans``, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_available_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    if args.command == "stream":
        for option in _STREAMS[args.job][1]:
            if getattr(args, option) is None:
                parser.error(f"the {args.job} stream needs --{option}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("peakcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        {"spark.log.level": "WARN"}
    )
    try:
        args.run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_output(get_available_queries()[args.name](spark, args.inputs), args)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TableStore(spark, args.store)
    _write_output(
        (
            _MERGED_TABLE_READERS[args.table](store)
            if args.table in _MERGED_TABLE_READERS
            else store.read(args.table)
        ),
        args,
    )


def _write_output(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output is None:
        df.show(args.rows, truncate=60)
    elif args.format == "csv":
        write_csv_table(df, args.output)
    elif args.format == "json":
        write_json_table(df, args.output)
    else:
        df.write.parquet(args.output)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    defaults = {name: value or None for name, value in args.default}
    ingest.import_csv_table(
        spark, args.csv, args.table, args.inputs, dict(args.rename), defaults
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    batch = Inputs(spark, args.delivery)
    store = TableStore(spark, args.store)
    if args.into == "charts":
        upserts.upsert_chart_batch(store, batch.table("chart_entries"))
    elif args.into == "catalog":
        upserts.upsert_catalog_batch(
            store, batch.table("tracks"), batch.table("audio_payloads")
        )
    elif args.into == "index":
        post_index.merge_post_batch(store, batch.table("posts"))
    else:
        upserts.merge_lyric_batch(store, batch.table("lyric_pages"), batch.word_rules)


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    schema = "query string, since timestamp, until timestamp"
    query_df = create_small_table(spark, [(args.query, args.since, args.until)], schema)
    if args.without:
        query_df = query_df.withColumn("excluded", lit(args.without))
    _write_output(
        post_index.search_posts(TableStore(spark, args.index), query_df).select(
            "post_id", "ts"
        ),
        args,
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    post_index.withdraw_posts(
        TableStore(spark, args.index), read_csv_table(spark, args.csv, "post_id bigint")
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"Months rewritten: {len(post_index.compact_index(TableStore(spark, args.index)))}"
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    status_counts = recovery.recover_failed_lookups(
        spark, args.inputs, args.links
    ).notes["n_songs"]
    print(
        ", ".join(
            f"{status_counts.get(status, 0)} {status}"
            for status in ("found", "recovered", "open")
        )
    )


def _intervals(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_output(
        evaluate_with_intervals(TableStore(spark, args.models)).orderBy(
            "metric", "scorer"
        ),
        args,
    )


def _compare_topics(spark: SparkSession, args: argparse.Namespace) -> None:
    first_store, second_store = (
        TableStore(spark, path) for path in (args.first, args.second)
    )
    docs = stem_corpus(
        first_store.read("topic_corpus").select("song_id", "lyrics"),
        Inputs(spark, args.inputs).word_rules,
    )
    _write_output(
        compare_topics(
            TopicModel.load(first_store), TopicModel.load(second_store), docs
        ).filter("is_match"),
        args,
    )


def _explain(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_output(
        scoring.explain_candidates(
            Inputs(spark, args.inputs), args.models, Period(args.start, args.end)
        ),
        args,
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    replay.replay_shortlists(
        spark, args.inputs, args.models, args.output, Period(args.start, args.end)
    )
    outcomes = TableStore(spark, args.output).read(replay.REPLAYED_OUTCOMES)
    outcomes.groupBy("source", "came_true").count().orderBy(
        "source", "came_true"
    ).show()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    common_args = (
        spark,
        args.inputs,
        args.models,
        Period(args.start, args.end),
        args.holdout,
    )
    vocab_limits = VocabularyLimits(args.max_occurrences, args.min_documents)
    lookup_args = (args.detect_language, args.links, args.post_index)
    store = train_and_evaluate(
        *common_args, args.weighting, args.passes, vocab_limits, *lookup_args
    )
    if args.holdout:
        store.read("evaluation").show()


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    train_from_feature_table(
        spark, args.csv, args.features, args.models, args.topics_from
    ).read("evaluation").show()


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    forecast.forecast_next_week(spark, args.inputs, args.output, args.known_until).read(
        "evaluation"
    ).show()


def _shortlist_days(spark: SparkSession, args: argparse.Namespace) -> None:
    digests = scoring.shortlist_for_run_dates(
        spark, args.inputs, args.models, args.outbox, args.days
    )
    print(f"Published {digests.count()} digests.")


def _shortlist(spark: SparkSession, args: argparse.Namespace) -> None:
    common_args = (
        spark,
        args.inputs,
        args.models,
        args.outbox,
        Period(args.start, args.end),
    )
    if args.source == "chart":
        digests = scoring.shortlist_from_chart(
            *common_args, args.tiers or HIT_TIERS, args.as_of, args.links
        )
    else:
        tiers = args.tiers or scoring.PLAYLIST_HIT_TIERS
        digests = scoring.shortlist_from_playlists(
            *common_args, tiers, args.as_of, args.links
        )
    latest = digests.orderBy(digests.week.desc(), "chart_id").first()
    print(
        f"Chart {latest.chart_id}, {latest.week}\n{latest.message}"
        if latest
        else "No runs in these weeks."
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_df = read_feed(
        spark, args.feed, _STREAMS[args.job][0], args.format, args.files_per_batch
    )
    _start_stream(
        stream_df,
        TableStore(spark, args.store),
        Inputs(spark, args.inputs, args.links),
        args,
    ).awaitTermination()


def _start_stream(
    stream_df: DataFrame, store: TableStore, inputs: Inputs, args: argparse.Namespace
) -> StreamingQuery:
    match args.job:
        case "archive":
            return posts.start_archive(stream_df, store, args.every)
        case "index":
            return posts.start_post_index(stream_df, store, args.every)
        case "newest-posts":
            return posts.start_newest_posts(stream_df, store, args.every)
        case "mentions":
            return posts.start_keyword_mentions(
                stream_df, store, inputs.training_song_weeks(), args.every
            )
        case "rising-songs":
            return charts.start_rising_songs(stream_df, store, args.every)
        case "shortlist":
            models = scoring.Models.load(store.spark, args.models)
            return shortlists.start_weekly_shortlist(
                stream_df, store, inputs, models, every=args.every
            )
    songs = Watchlist(inputs) if args.follow_charts else charted_songs(inputs.history)
    lexicon = inputs.table("lexicon")
    if args.job == "sentiment":
        return posts.start_post_sentiment(stream_df, store, songs, lexicon, args.every)
    clock = CollectionClock(max_leap=timedelta(args.max_leap_days))
    return settled.start_settled_sentiment(
        stream_df, store, songs, lexicon, timedelta(args.wait_days), args.every, clock
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="peakcast", description="Music-chart analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", None, "list the ready-made queries")

    query_cmd = add_command("query", _query, "run a ready-made query")
    query_cmd.add_argument(
        "name", choices=list(get_available_queries()), metavar="name"
    )
    query_cmd.add_argument("inputs", help="folder of raw tables")
    _add_output_options(query_cmd)

    show_cmd = add_command("show", _show, "print or export a stored table")
    show_cmd.add_argument("store", help="output folder of a job")
    show_cmd.add_argument("table")
    _add_output_options(show_cmd)

    import_cmd = add_command(
        "import", _import, "turn a CSV file with other headings into a raw table"
    )
    import_cmd.add_argument("table", choices=list(TABLES), metavar="table")
    import_cmd.add_argument("csv")
    import_cmd.add_argument("inputs", help="folder of raw tables")
    import_cmd.add_argument(
        "--rename",
        type=_assignment,
        action="append",
        default=[],
        metavar="HEADING=COLUMN",
    )
    import_cmd.add_argument(
        "--default",
        type=_assignment,
        action="append",
        default=[],
        metavar="COLUMN=[VALUE]",
    )

    merge_cmd = add_command("merge", _merge, "merge a delivery into stored tables")
    merge_cmd.add_argument("into", choices=["charts", "catalog", "dictionary", "index"])
    merge_cmd.add_argument("delivery", help="folder with the delivered raw tables")
    merge_cmd.add_argument("store", help="output folder")

    search_cmd = add_command(
        "search", _search, "find the indexed posts that hold all of some words"
    )
    search_cmd.add_argument("index", help="output folder of the post index")
    search_cmd.add_argument("query")
    search_cmd.add_argument("--without", help="words of which a post must hold none")
    search_cmd.add_argument(
        "--since", type=_instant, help="first time, in UTC unless it says otherwise"
    )
    search_cmd.add_argument(
        "--until", type=_instant, help="first time that no longer counts"
    )
    _add_output_options(search_cmd)

    withdraw_cmd = add_command(
        "withdraw",
        _withdraw,
        "keep some posts out of all searches of an index from now on",
    )
    withdraw_cmd.add_argument("index", help="output folder of the post index")
    withdraw_cmd.add_argument("csv", help="CSV files with the column post_id")

    compact_cmd = add_command(
        "compact",
        _compact,
        "rewrite the months of an index that still hold withdrawn posts",
    )
    compact_cmd.add_argument("index", help="output folder of the post index")

    repair_cmd = add_command(
        "repair",
        _repair,
        "find tracks and lyrics for the songs whose exact lookups fail",
    )
    repair_cmd.add_argument("inputs", help="folder of raw tables")
    repair_cmd.add_argument("links", help="output folder")

    train_cmd = add_command(
        "train", _train, "train the models, or resume a stopped training run"
    )
    train_cmd.add_argument("inputs", help="folder of raw tables")
    train_cmd.add_argument("models", help="output folder")
    _add_period_options(train_cmd, TRAINING_PERIOD)
    train_cmd.add_argument(
        "--no-holdout",
        dest="holdout",
        action="store_false",
        help="learn from all songs",
    )
    train_cmd.add_argument(
        "--weighting",
        choices=["tfidf", "counts"],
        default="tfidf",
        help="what topics are fitted to",
    )
    train_cmd.add_argument(
        "--passes",
        type=int,
        default=PASSES,
        help="passes of the topic model over the lyrics",
    )
    vocab_limits = VocabularyLimits()
    train_cmd.add_argument(
        "--max-occurrences",
        type=int,
        default=vocab_limits.max_occurrences,
        help="commoner stems are dropped",
    )
    train_cmd.add_argument(
        "--min-documents",
        type=int,
        default=vocab_limits.min_documents,
        help="rarer stems are dropped",
    )
    train_cmd.add_argument(
        "--detect-language",
        action="store_true",
        help="judge English from the texts, not their tags",
    )
    train_cmd.add_argument("--links", help="output folder of a repair run")
    train_cmd.add_argument(
        "--post-index",
        help="find a song's posts by their words in this index, in scoring too",
    )

    intervals_cmd = add_command(
        "intervals",
        _intervals,
        "give a training run's held-out figures confidence intervals",
    )
    intervals_cmd.add_argument("models", help="output folder of a training run")
    _add_output_options(intervals_cmd)

    topics_cmd = add_command(
        "compare-topics",
        _compare_topics,
        "pair the topics of two training runs on the same songs",
    )
    topics_cmd.add_argument("inputs", help="folder of raw tables")
    topics_cmd.add_argument("first", help="output folder of a training run")
    topics_cmd.add_argument("second", help="output folder of another")
    _add_output_options(topics_cmd)

    explain_cmd = add_command(
        "explain", _explain, "split each candidate's hit score by feature"
    )
    explain_cmd.add_argument("inputs", help="folder of raw tables")
    explain_cmd.add_argument("models", help="output folder of a training run")
    _add_period_options(explain_cmd, SCORING_PERIOD)
    _add_output_options(explain_cmd)

    replay_cmd = add_command(
        "replay",
        _replay,
        "score past weeks from what was known then, and check their shortlists",
    )
    replay_cmd.add_argument("inputs", help="folder of raw tables")
    replay_cmd.add_argument("models", help="output folder of a training run")
    replay_cmd.add_argument("output", help="output folder")
    _add_period_options(replay_cmd, SCORING_PERIOD)

    retrain_cmd = add_command(
        "retrain",
        _retrain,
        "train the classifier on chosen columns of a stored feature table",
    )
    retrain_cmd.add_argument(
        "csv", help="CSV files with song_id, label and the features"
    )
    retrain_cmd.add_argument("models", help="output folder")
    retrain_cmd.add_argument("features", nargs="+")
    retrain_cmd.add_argument(
        "--topics-from", help="training run whose topics are among the features"
    )

    forecast_cmd = add_command(
        "forecast",
        _forecast,
        "forecast which candidates will rank in next week's top 15",
    )
    forecast_cmd.add_argument("inputs", help="folder of raw tables")
    forecast_cmd.add_argument("output", help="output folder")
    forecast_cmd.add_argument(
        "--known-until",
        type=date.fromisoformat,
        default=TRAINING_PERIOD.end,
        help="%(default)s",
    )

    shortlist_days_cmd = add_command(
        "shortlist-days",
        _shortlist_days,
        "publish a digest of every chart for each given day",
    )
    shortlist_days_cmd.add_argument("inputs", help="folder of raw tables")
    shortlist_days_cmd.add_argument("models", help="output folder of a training run")
    shortlist_days_cmd.add_argument("outbox", help="output folder")
    shortlist_days_cmd.add_argument("days", type=date.fromisoformat, nargs="+")

    shortlist_cmd = add_command(
        "shortlist", _shortlist, "score candidates and publish weekly digests"
    )
    shortlist_cmd.add_argument("source", choices=["chart", "playlists"])
    shortlist_cmd.add_argument("inputs", help="folder of raw tables")
    shortlist_cmd.add_argument("models", help="output folder of a training run")
    shortlist_cmd.add_argument("outbox", help="output folder; one per source")
    _add_period_options(shortlist_cmd, SCORING_PERIOD)
    shortlist_cmd.add_argument(
        "--tiers",
        type=int,
        nargs="+",
        choices=range(N_TIERS),
        help="tiers that count as hits",
    )
    shortlist_cmd.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="score only what is current on this day",
    )
    shortlist_cmd.add_argument("--links", help="output folder of a repair run")

    stream_cmd = add_command(
        "stream", _stream, "keep stored tables current from a landing folder"
    )
    stream_cmd.add_argument("job", choices=list(_STREAMS))
    stream_cmd.add_argument("feed", help="landing folder")
    stream_cmd.add_argument("store", help="output folder")
    stream_cmd.add_argument("--inputs", help="folder of the other raw tables")
    stream_cmd.add_argument(
        "--follow-charts",
        action="store_true",
        help="give newly charted songs their earlier posts too",
    )
    stream_cmd.add_argument("--models", help="output folder of a training run")
    stream_cmd.add_argument("--links", help="output folder of a repair run")
    lateness_days = settled.ALLOWED_LATENESS.days
    stream_cmd.add_argument(
        "--wait-days",
        type=int,
        default=lateness_days,
        help="days until a window is settled; %(default)s",
    )
    max_leap_help = (
        "fetch times that skip more days settle nothing until the next delivery agrees"
    )
    stream_cmd.add_argument(
        "--max-leap-days", type=int, default=timedelta.max.days, help=max_leap_help
    )
    stream_cmd.add_argument("--format", choices=list(FEED_FORMATS), default="parquet")
    stream_cmd.add_argument("--files-per-batch", type=int)
    stream_cmd.add_argument(
        "--every",
        help='keep running and look for new files this often, such as "5 minutes"',
    )
    return parser


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write all rows to this new folder instead of printing a few"
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")


def _add_period_options(parser: argparse.ArgumentParser, default: Period) -> None:
    parser.add_argument(
        "--start",
        type=date.fromisoformat,
        default=default.start,
        help="first week; %(default)s",
    )
    parser.add_argument(
        "--end",
        type=date.fromisoformat,
        default=default.end,
        help="last week; %(default)s",
    )


def _instant(text: str) -> str:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).isoformat()


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.rpartition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value
