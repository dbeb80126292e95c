"""Top review words against a plain-Python count over the same extracted reviews."""

import re

from quarry.operators.text import STOP_WORDS
from quarry.plans import text_jobs

RUN = re.compile(r"\w+")


def _words(text):
    out = []
    for w in RUN.findall(text):
        if re.fullmatch(r"[A-Za-z]+", w):
            w = w.lower()
            if len(w) >= 3 and w not in STOP_WORDS:
                out.append(w)
    return out


def test_top_words_match_python(spark, base):
    reviews = sorted((r.url, r.position, r.review) for r in text_jobs.extract_reviews(spark, base).collect())
    counts, first = {}, {}
    for url, pos, text in reviews:
        for i, w in enumerate(_words(text)):
            counts[w] = counts.get(w, 0) + 1
            first.setdefault(w, (url, pos, i))
    want = sorted(counts, key=lambda w: (-counts[w], first[w]))[:20]
    got = [(r.rank, r.word, r.frequency) for r in text_jobs.top_review_words(spark, base).orderBy("rank").collect()]
    assert got == [(i + 1, w, counts[w]) for i, w in enumerate(want)]
