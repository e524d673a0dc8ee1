"""Language detection for text whose language tags are missing or unreliable."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from peakcast.columns import LYRIC_SHARE_COLUMNS, POST_SHARE_COLUMNS
from peakcast.inputs import Inputs
from peakcast.models.language import LanguageModel, split_by_tag
from peakcast.operators.enrichment import (
    TAG_ENGLISH_FILTER,
    EnglishFilter,
    find_english_opinions,
    join_sentiment,
)
from peakcast.operators.lyrics import curate_songs, filter_language
from peakcast.operators.posts import clean_posts
from peakcast.operators.sentiment import post_sentiment
from peakcast.periods import TRAINING_PERIOD, Period
from peakcast.sources.scratch import materialize, scratch_scope
from peakcast.sources.store import TableStore

log = logging.getLogger(__name__)

POST_MODEL = "post_language"
LYRIC_MODEL = "lyric_language"


@dataclass(frozen=True)
class ModelEnglishFilter(EnglishFilter):
    """An English filter backed by two saved models. Unclassified texts are dropped and counted in ``unjudged``."""

    lyric_model: LanguageModel
    post_model: LanguageModel
    unjudged: Counter[str] = field(default_factory=Counter)

    @classmethod
    def fit(cls, store: TableStore, inputs: Inputs) -> ModelEnglishFilter:
        """Fit both models on the tagged texts and save them. Call inside ``store.update()``."""
        LanguageModel.fit(
            split_by_tag(inputs.pages, "lyric_id", "lyrics"), "lyrics"
        ).save(store, LYRIC_MODEL)
        LanguageModel.fit(
            _clean_and_split_posts(inputs.table("posts")), "clean_text"
        ).save(store, POST_MODEL)
        return cls.load(store)

    @classmethod
    def load(cls, store: TableStore) -> ModelEnglishFilter:
        return cls(
            LanguageModel.load(store, LYRIC_MODEL),
            LanguageModel.load(store, POST_MODEL),
        )

    def lyrics(self, texts: DataFrame, key: str) -> DataFrame:
        return self._english(self.lyric_model.identify(texts, key, "lyrics"), "lyrics")

    def posts(self, song_posts: DataFrame) -> DataFrame:
        song_posts = materialize(song_posts)
        predictions = self.post_model.identify(
            song_posts.dropDuplicates(["post_id"]), "post_id", "clean_text"
        )
        return song_posts.join(
            self._english(predictions.select("post_id", "detected"), "posts"), "post_id"
        )

    def _english(self, predictions: DataFrame, text_type: str) -> DataFrame:
        predictions = materialize(predictions)
        self.unjudged[text_type] += predictions.filter("detected IS NULL").count()
        log.info(
            "%s whose language could not be judged: %d",
            text_type,
            self.unjudged[text_type],
        )
        return filter_language(predictions, column="detected").drop("detected")


def load_english_filter(store: TableStore) -> EnglishFilter:
    """Load the training run's English filter: model-based if ``store`` has language models, otherwise tag-based."""
    return ModelEnglishFilter.load(store) if POST_MODEL in store else TAG_ENGLISH_FILTER


def record_unclassified_counts(
    store: TableStore, english_filter: EnglishFilter
) -> None:
    """Record the unclassified lyric and post counts in the ``unjudged`` note. Call inside ``store.update()``."""
    if isinstance(english_filter, ModelEnglishFilter):
        store.notes.setdefault("unjudged", {}).update(english_filter.unjudged)


def identify_post_language(store: TableStore, raw_posts: DataFrame) -> DataFrame:
    """Fit and save the post model, and return each distinct post with its ``split`` and ``detected`` language."""
    cleaned = _clean_and_split_posts(raw_posts)
    with store.update():
        LanguageModel.fit(cleaned, "clean_text").save(store, POST_MODEL)
    return LanguageModel.load(store, POST_MODEL).identify(
        cleaned, "post_id", "clean_text"
    )


def identify_lyric_language(store: TableStore, pages: DataFrame) -> DataFrame:
    """Fit and save the lyric model, write the pages detected as English, and return predictions for all pages."""
    split_pages = split_by_tag(pages, "lyric_id", "lyrics")
    with store.update():
        LanguageModel.fit(split_pages, "lyrics").save(store, LYRIC_MODEL)
        predictions = LanguageModel.load(store, LYRIC_MODEL).identify(
            split_pages, "lyric_id", "lyrics"
        )
        languages = predictions.selectExpr(
            "lyric_id", "lang", "split", "detected", "detected <=> 'en' AS is_english"
        )
        languages = store.write("page_languages", languages)
        store.write(
            "english_pages",
            pages.join(languages.filter("is_english"), "lyric_id", "left_semi"),
        )
    return languages


def enrich_by_detected_language(
    store: TableStore, inputs: Inputs, period: Period = TRAINING_PERIOD
) -> DataFrame:
    """Write and return the sentiment shares of the training songs, using only texts detected as English."""
    lexicon = inputs.table("lexicon")
    edits = inputs.table("song_edits")
    with scratch_scope(store.spark), store.update():
        english_filter = ModelEnglishFilter.fit(store, inputs)
        songs = english_filter.lyrics(
            materialize(
                curate_songs(inputs.training_songs(period), inputs.pages, edits)
            ),
            "song_id",
        )
        opinions = find_english_opinions(
            songs, inputs.posts_before(period), english_filter
        )
        shares = join_sentiment(
            songs, post_sentiment(songs, opinions, lexicon), lexicon
        )
        record_unclassified_counts(store, english_filter)
        return store.write(
            "enriched_songs",
            shares.select(
                "song_id", "n_posts", *LYRIC_SHARE_COLUMNS, *POST_SHARE_COLUMNS
            ),
        )


def _clean_and_split_posts(raw_posts: DataFrame) -> DataFrame:
    return materialize(split_by_tag(clean_posts(raw_posts), "post_id", "clean_text"))
