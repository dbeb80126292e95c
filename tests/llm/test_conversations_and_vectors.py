"""Chat templates, conversation formatting and vector search on rows built here."""

import hashlib
import random

import numpy as np
import pytest

from quarry.llm import nearest
from quarry.llm.conversations import conversation_digests, format_conversations
from quarry.llm.templates import TemplateError, compile_template, escape, unescape


def rendered(source, **variables):
    return "".join(text for text, _ in compile_template(source)(**variables))


def test_templates():
    assert rendered("{% for x in xs %}{% if x.n > 1 %}{{ x.n }}{% elif x['n'] == 1 %}one{% else %}-{% endif %}{% endfor %}", xs=[{"n": 0}, {"n": 1}, {"n": 2}]) == "-one2"
    assert rendered("{% if 1 == 2 %}a{% else %}b{{ ('c' + 'd') | upper }}{% endif %}") == "bCD"
    assert rendered("{{ a and b }}{{ a or b }}{{ not a }}{{ 1 if b else 2 }}", a=0, b=3) == "03True1"
    assert list(compile_template("a{% generation %}b{{ x }}{% endgeneration %}c")(x=1)) == [("a", False), ("b", True), ("1", True), ("c", False)]


@pytest.mark.parametrize("source", ["{{ open('f') }}", "{{ x.__class__ }}", "{{ [y for y in x] }}", "{% include x %}", "{% if x %}", "{{ x + }}", "{{ x | eval }}"])
def test_templates_are_sandboxed(source):
    with pytest.raises(TemplateError):
        rendered(source, x="text")


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(["<", "|", "\\", "a", "<|im_end|>", "\n"]) for _ in range(rng.randint(0, 9)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_read_back(spark):
    # made-up chat turns, some with control strings in them
    rows = [(1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nhi"), (1, 0, "user", "a\\n<"), (2, None, "sys\ntem\\n", None), (2, 3, None, "x"),
            (2, 3, None, "x"), (None, 0, "assistant", "é🙂"), (3, 0, "assistant", "<\\|"), (3, 1, "assistant", "")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, n_turns int")
    found = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert set(found) == {1, 2, 3, None}
    for conversation, r in found.items():
        turns = sorted((x for x in rows if x[0] == conversation), key=lambda x: (x[1] is not None, x[1] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    for r in format_conversations(table).collect():
        assert len(r.text) == found[r.conv_id].formatted_chars
        assert len(unescape("".join(r.text[s.start:s.end] for s in r.learned))) == found[r.conv_id].loss_chars


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 64)
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(12, 24))[rng.integers(0, 12, 900)] + rng.normal(size=(900, 24)) / 2, 3)
    vectors[300:600] = vectors[300]  # a hot vector: ties go to the smaller id
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(901, None, 0), (902, [0.0] * 24, 0), (903, [float("nan")] * 24, 0), (904, [None] + [1.0] * 23, 0), (905, [1.0], 0), (None, [1.0] * 24, 0), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, rank int")
    found = {}
    for r in nearest.nearest_neighbours(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(900), -scores)).tolist() if k != query][:20]
        assert len(near) == 20 and all(abs(scores[k] - s) < 1e-9 for k, s in near)
        hits += len({k for k, _ in near} & set(best))
    assert hits >= 0.9 * 20 * len(found)
    assert nearest.nearest_neighbours(table.limit(0), "vec_id % 20 = 0").isEmpty()
    few = nearest.nearest_neighbours(table.filter("vec_id < 5"), "vec_id % 20 = 0").collect()
    assert [r.rank for r in sorted(few)] == [1, 2, 3, 4]
