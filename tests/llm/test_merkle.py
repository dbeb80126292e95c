"""The Merkle manifest against a plain tree built in memory."""

from hashlib import sha256

import pytest

from quarry.llm import merkle


def H(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(*fields):
    return H(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def plain_tree(nodes):
    """Root, and for each node its siblings by level as (left, right)."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        for k, at in enumerate(places):
            run = runs[at // 3]
            paths[k].append(("".join(run[:at % 3]), "".join(run[at % 3 + 1:])))
            places[k] = at // 3
        nodes = [H(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 3])
def test_manifest_against_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "CHUNK", 7)
    # made-up documents: a large source, small ones, a null and an empty one, and every kind of odd value
    rows = [(k, f"text {k}\nend", "en", "hot", k) for k in range(0, 170, 2)] + [(k, f"é {k}\n", None, f"s{k % 4}", None) for k in range(1, 40, 2)]
    rows += [(500, None, "de", None, 1), (501, "", "de", None, 0), (501, "", "de", None, 0), (None, "x\n", "de", "", 2), (502, "y", "de", "é", 1), (503, "y", "de", "z", 1)]
    sent = [(*r, r[1] and (r[1].replace("\n", "") if r[0] and r[0] % 3 == 0 else r[1])) for r in rows]
    table = spark.createDataFrame(sent, "doc_id bigint, text string, lang string, source string, n_chars bigint, received string").withColumn("row", merkle.F.lit(1))

    sources = {}
    for doc_id, text, lang, source, n_chars, received in sent:
        sources.setdefault(source, []).append((doc_id is not None, doc_id, leaf(doc_id, source, lang, n_chars, text), leaf(doc_id, source, lang, n_chars, received)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([x[2] for x in sorted(sources[s], key=lambda x: (x[0], x[1] or 0))]) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order])
    want = []
    for s, above in zip(order, upper):
        for (_, doc_id, own, received), path in zip(sorted(sources[s], key=lambda x: (x[0], x[1] or 0)), trees[s][1]):
            for left, right in path + above:
                received = H(left, received, right)
            want.append((str(doc_id), own, trees[s][0], root, H(*[x + y for x, y in path + above]), received, received == root))
    found = [(str(r[0]), *r[1:]) for r in merkle.proof_digests(table, levels=levels).collect()]  # small blocks, so that trees have several
    assert sorted(found) == sorted(want)
    assert 0 < sum(not r[-1] for r in found) < len(found)


def test_one_document_and_none(spark):
    table = spark.createDataFrame([(7, "a\nb", None, "s", 3, "ab")], "doc_id bigint, text string, lang string, source string, n_chars bigint, received string")
    own, changed = leaf(7, "s", None, 3, "a\nb"), leaf(7, "s", None, 3, "ab")
    assert [tuple(r) for r in merkle.proof_digests(table).collect()] == [(7, own, own, own, H(), changed, False)]
    assert merkle.proof_digests(table.limit(0)).isEmpty()
