"""Tests that explaining documents by topic avoids redundant inference."""

import re

from peakcast.models.topics import TopicModel, rank_topics
from peakcast.sources.scratch import materialize
from tests.support import executed_plan, make_themed_corpus, collect_sorted_tuples


def test_inference_udf_is_not_evaluated_in_filter(spark):
    docs = materialize(make_themed_corpus(spark))
    model = TopicModel.fit(docs, "doc")
    explanations = model.explain(docs)
    assert not re.search(r"Filter .*UDF", executed_plan(explanations))
    ranked_topics = collect_sorted_tuples(
        rank_topics(model.infer(docs)), "doc", "topics"
    )
    expected = [
        (doc, rank, topic)
        for doc, topics in ranked_topics
        for rank, topic in enumerate(topics, 1)
    ]
    assert collect_sorted_tuples(explanations, "doc", "topic_rank", "topic") == expected
