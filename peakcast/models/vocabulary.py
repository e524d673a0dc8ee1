"""The topic model's vocabulary, learned from a corpus."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row

from peakcast.operators import terms as term_operators
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore


@dataclass(frozen=True)
class VocabularyLimits:
    """Pruning thresholds. The defaults suit a few thousand lyrics; increase ``max_occurrences`` for larger corpora."""

    max_occurrences: int = term_operators.MAX_OCCURRENCES
    min_documents: int = term_operators.MIN_DOCUMENTS
    max_document_share: float = term_operators.MAX_DOCUMENT_SHARE
    max_terms: int = term_operators.MAX_VOCABULARY


@dataclass
class Vocabulary:
    """A size-limited ``terms`` table (``term, term_id, df``), with the corpus's ``stop_stems`` and document count."""

    terms: DataFrame
    stop_stems: DataFrame
    n_docs: int

    @classmethod
    def fit(
        cls, docs: DataFrame, limits: VocabularyLimits = VocabularyLimits()
    ) -> Vocabulary:
        """Build the vocabulary from documents with a ``terms`` array. Empty documents count towards ``n_docs``."""
        statistics = materialize(term_operators.term_statistics(docs))
        n_docs = docs.count()
        dictionary = term_operators.build_dictionary(statistics, limits.max_occurrences)
        thresholds = (limits.min_documents, limits.max_document_share, limits.max_terms)
        terms = materialize(
            term_operators.prune_vocabulary(dictionary, n_docs, *thresholds)
        )
        return cls(
            terms,
            term_operators.corpus_stop_words(statistics, limits.max_occurrences),
            n_docs,
        )

    def __len__(self) -> int:
        return len(self._entries)

    @property
    def names(self) -> list[str]:
        """The terms, ordered by ``term_id``."""
        return [entry.term for entry in self._entries]

    def count_vectors(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add each document's term counts as a sparse vector indexed by ``term_id``."""
        return self._counter.transform(docs).withColumnRenamed("_counts", output_col)

    def tfidf_vectors(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add each document's L2-normalized TF-IDF weights as a sparse vector indexed by ``term_id``."""
        idf = Vectors.dense(
            [math.log2(self.n_docs / entry.df) for entry in self._entries]
        )
        weighted = ElementwiseProduct(
            scalingVec=idf, inputCol="_tf", outputCol="_weights"
        ).transform(self.count_vectors(docs, "_tf"))
        return (
            Normalizer(inputCol="_weights", outputCol=output_col)
            .transform(weighted)
            .drop("_tf", "_weights")
        )

    def save(self, store: TableStore) -> None:
        store.write("vocabulary", self.terms)
        store.write("stop_stems", self.stop_stems)
        store.notes["n_docs"] = self.n_docs

    @classmethod
    def load(cls, store: TableStore) -> Vocabulary:
        return cls(
            store.read("vocabulary"), store.read("stop_stems"), store.notes["n_docs"]
        )

    @cached_property
    def _entries(self) -> list[Row]:
        return sorted(self.terms.collect(), key=lambda entry: entry.term_id)

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            self.names, inputCol="terms", outputCol="_counts"
        )
