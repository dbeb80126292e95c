"""Jobs that take a model from their caller use it."""

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import text_jobs


def test_sentiment_scorer(spark, base):
    def shortest_is_best(review):
        return F.when(F.length(review) < 60, 5).otherwise(1), F.array(F.lit(1.0)), F.lit(None).cast("string")

    rows = text_jobs.score_sentiment(spark, base, shortest_is_best).collect()
    assert rows and all(r.score == (5 if len(r.review) < 60 else 1) for r in rows if r.review is not None)


def test_phrase_chunker(spark, base):
    rows = text_jobs.sentence_phrases(spark, base, lambda sentence: F.array(F.upper(sentence))).collect()
    assert rows and all(r.phrases == [r.sentence.upper()] for r in rows if r.sentence.isascii())
