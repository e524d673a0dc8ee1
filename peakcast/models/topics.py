"""Topic modelling of lyrics with latent Dirichlet allocation (LDA), fitted as in Hoffman, Blei and Bach (2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    when,
)

from peakcast.columns import N_TOPICS, TOPIC_WEIGHT_COLUMNS
from peakcast.models.sampling import repartition_deterministically
from peakcast.models.topic_passes import bag_of_words_columns, perplexity_bound
from peakcast.models.vocabulary import Vocabulary, VocabularyLimits
from peakcast.sources.store import TableStore

Weighting = Literal["tfidf", "counts"]

# Random seed for training, and the number of passes over the corpus.
TOPIC_SEED = 2018
PASSES = 2
# The learning rate for pass n is (offset + n) ** -decay.
LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.5
# Topics weighted below this threshold are treated as absent from a document.
MIN_TOPIC_WEIGHT = 0.01
TERMS_PER_TOPIC = 10
TERMS_PER_EXPLANATION = 5
# Maximum document count times vocabulary size for which Spark's own ``logLikelihood`` is used.
MAX_LIKELIHOOD_WORK = 10_000_000


@dataclass(frozen=True)
class TopicModel:
    """A vocabulary and a ten-topic LDA model over it. ``lda`` is ``None`` if the vocabulary is empty."""

    vocabulary: Vocabulary
    lda: LocalLDAModel | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        key: str,
        weighting: Weighting = "tfidf",
        passes: int = PASSES,
        limits: VocabularyLimits = VocabularyLimits(),
    ) -> TopicModel:
        """Fit the vocabulary and topics on documents with a unique ``key`` and a ``terms`` array."""
        vocabulary = Vocabulary.fit(docs, limits)
        if not vocabulary:
            return cls(vocabulary, None)
        return cls.fit_vectors(
            vocabulary, topic_vectors(vocabulary, docs, key, weighting), key, passes
        )

    @classmethod
    def fit_vectors(
        cls, vocabulary: Vocabulary, vectors: DataFrame, key: str, passes: int
    ) -> TopicModel:
        """Fit topics on the ``topic_vectors`` of the same documents the vocabulary was fitted on."""
        return cls(
            vocabulary,
            _build_lda_estimator(passes).fit(
                repartition_deterministically(vectors, key, vocabulary.n_docs)
            ),
        )

    def perplexity(self, counts: DataFrame) -> float:
        """Return Spark's per-term perplexity bound for count-weighted ``topic_vectors``, which must contain a term.

        The bound includes a penalty on the topics themselves, which would dominate for a small set of documents. This
        penalty equals the bound of an empty dataset and is subtracted.

        ``logLikelihood`` iterates over the full vocabulary for each document. When that is too expensive, the same
        bound is computed from the inferred mixtures, using only the terms in each document.
        """
        n_docs, n_terms = counts.agg(
            F.count("*"), F.sum(_sum_term_counts("_bag"))
        ).first()
        if n_docs * len(self.vocabulary) > MAX_LIKELIHOOD_WORK:
            inferred = self.lda.transform(counts).select(
                *bag_of_words_columns(), vector_to_array("_topics").alias("mixture")
            )
            return perplexity_bound(self.lda.topicsMatrix().toArray(), inferred)
        log_likelihood = self.lda.logLikelihood(counts) - self.lda.logLikelihood(
            counts.limit(0)
        )
        return math.exp(-log_likelihood / n_terms)

    def describe(self, n_terms: int = TERMS_PER_TOPIC) -> DataFrame:
        """Return each topic's top terms, ranked from 1, with their probability in the topic as ``weight``."""
        terms = self.vocabulary.terms
        if self.lda is None:
            return terms.selectExpr(
                "0 AS topic", "0 AS term_rank", "term", "0D AS weight"
            )
        ranked = self.lda.describeTopics(n_terms).select(
            "topic", "termWeights", posexplode("termIndices").alias("place", "term_id")
        )
        return ranked.join(terms, "term_id").selectExpr(
            "topic", "place + 1 AS term_rank", "term", "termWeights[place] AS weight"
        )

    def top_terms(self, n_terms: int = TERMS_PER_TOPIC) -> list[list[str]]:
        """Return the same terms as ``describe``, as one list per topic."""
        names = self.vocabulary.names
        topics = self.lda.describeTopics(n_terms).collect() if self.lda else []
        return [
            [names[term_id] for term_id in topic.termIndices]
            for topic in sorted(topics)
        ]

    def probabilities(self) -> np.ndarray:
        """Return the topic-term probability matrix, with one row per topic."""
        weights = self.lda.topicsMatrix().toArray().T if self.lda else np.empty((0, 0))
        return weights / weights.sum(axis=1, keepdims=True)

    def infer(self, docs: DataFrame, min_weight: float = MIN_TOPIC_WEIGHT) -> DataFrame:
        """Replace ``terms`` with ``n_known``, the count of in-vocabulary terms, and the topic ``mixture``.

        Inference uses raw counts regardless of the training weighting. Weights below ``min_weight`` are set to 0.
        Documents with no in-vocabulary terms get a uniform mixture.
        """
        passthrough_cols = [name for name in docs.columns if name != "terms"]
        uniform = array_repeat(lit(1 / N_TOPICS), N_TOPICS)
        if self.lda is None:
            return docs.select(
                *passthrough_cols,
                lit(0).cast("bigint").alias("n_known"),
                uniform.alias("mixture"),
            )
        inferred = self.lda.transform(
            self.vocabulary.count_vectors(docs, "_bag")
        ).withColumn("n_known", _sum_term_counts("_bag"))
        # Truncate to 12 decimal places so that floating-point error cannot push a mixture's sum above 1.
        weights = transform(
            vector_to_array("_topics"),
            lambda w: when(w >= min_weight, floor(w * 1e12) / 1e12).otherwise(0.0),
        )
        mixture = when(col("n_known") > 0, weights).otherwise(uniform)
        return inferred.select(*passthrough_cols, "n_known", mixture.alias("mixture"))

    def explain(
        self, docs: DataFrame, n_terms: int = TERMS_PER_EXPLANATION
    ) -> DataFrame:
        """Return one row per document and topic with non-zero weight, ranked from 1, with the topic's top terms."""
        top_terms_agg = sort_array(
            collect_list(struct("term_rank", "term", "weight"))
        ).alias("top")
        top_terms = coalesce("top", array())
        # With an inner explode, Spark would repeat stemming and inference just to check that each array is non-empty.
        ranked = rank_topics(self.infer(docs)).select(
            "*", posexplode_outer("topics").alias("place", "topic")
        )
        ranked = ranked.filter("place IS NOT NULL")
        # The descriptions are safe to broadcast: there is one row for each of the ten topics.
        return ranked.join(
            broadcast(self.describe(n_terms).groupBy("topic").agg(top_terms_agg)),
            "topic",
            "left",
        ).select(
            *docs.drop("terms").columns,
            expr("place + 1 AS topic_rank"),
            "n_known",
            "topic",
            expr("weights[place] AS weight"),
            top_terms["term"].alias("top_terms"),
            top_terms["weight"].alias("term_weights"),
        )

    def save(self, store: TableStore) -> None:
        self.vocabulary.save(store)
        store.notes["has_topics"] = self.lda is not None
        if self.lda is not None:
            self.lda.save(store.new_model_folder("topics"))

    @classmethod
    def load(cls, store: TableStore) -> TopicModel:
        if "has_topics" not in store.notes:
            raise FileNotFoundError(f"{store.root} holds no topic model")
        vocabulary = Vocabulary.load(store)
        return cls(
            vocabulary,
            (
                LocalLDAModel.load(store.model_folder("topics"))
                if store.notes["has_topics"]
                else None
            ),
        )


def topic_vectors(
    vocabulary: Vocabulary, docs: DataFrame, key: str, weighting: Weighting
) -> DataFrame:
    """Return each document's key and the sparse term vector used as LDA input."""
    vectorize = {"tfidf": vocabulary.tfidf_vectors, "counts": vocabulary.count_vectors}[
        weighting
    ]
    return vectorize(docs, "_bag").select(key, "_bag")


def has_known_terms() -> Column:
    """Return whether a count vector from ``topic_vectors`` contains at least one term."""
    return _sum_term_counts("_bag") > 0


def topic_columns(inferred: DataFrame) -> DataFrame:
    """Expand ``mixture`` into the feature columns ``topic_0`` to ``topic_9``."""
    weight_exprs = (
        f"mixture[{topic}] AS {name}" for topic, name in enumerate(TOPIC_WEIGHT_COLUMNS)
    )
    return inferred.selectExpr("* EXCEPT (mixture)", *weight_exprs)


def rank_topics(inferred: DataFrame) -> DataFrame:
    """Replace ``mixture`` with the non-zero ``topics`` and their ``weights``, sorted by descending weight."""
    entries = transform(
        "mixture",
        lambda weight, topic: struct(
            (-weight).alias("lightness"), topic.alias("topic")
        ),
    )
    ranked = inferred.withColumn(
        "mixture", sort_array(F.filter(entries, lambda entry: entry.lightness < 0))
    )
    return ranked.selectExpr(
        "* EXCEPT (mixture)",
        "mixture.topic AS topics",
        "transform(mixture, entry -> -entry.lightness) AS weights",
    )


def _build_lda_estimator(passes: int) -> LDA:
    """Build an LDA estimator without subsampling, so that each iteration is a full pass over the corpus."""
    return LDA(
        k=N_TOPICS,
        maxIter=passes,
        subsamplingRate=1.0,
        learningOffset=LEARNING_OFFSET,
        learningDecay=LEARNING_DECAY,
        optimizeDocConcentration=False,
        seed=TOPIC_SEED,
        featuresCol="_bag",
        topicDistributionCol="_topics",
    )


def _sum_term_counts(counts_col: str) -> Column:
    return aggregate(
        unwrap_udt(counts_col)["values"], lit(0.0), lambda total, count: total + count
    ).cast("bigint")
