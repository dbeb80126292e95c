"""Document operators on small tables built here, against brute force. All texts are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import byte_pairs, decontamination, language_model, languages, near_duplicates, personal_data

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SCHEMA = "doc_id bigint, text string, component_id string, kept int, row int, key string, spans string"


def make(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, "k", None) for i, t in rows], SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    base = words(80, 1)
    rows = [(k, " ".join(words(60, 100 + k))) for k in range(20)]
    rows += [(100 + k, " ".join(base)) for k in range(4)]  # exact copies
    for k in range(90):  # near copies of one text, more and less alike, more than a node compares at once
        near = list(base)
        for at in random.Random(k).sample(range(80), k % 6):
            near[at] = f"changed{k}"
        rows.append((200 + k, " ".join(near).title()))
    return rows + [(400, None), (401, ""), (402, " \t\n"), (403, "one two"), (404, "One TWO"), (405, "é" * 50_000), (None, "no id"), (0, rows[0][1])]


def groups_by_force(rows):
    sets = []
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}))
    group = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {(i, len(s), group[i] if i is not None else None) for i, s in sets}


def test_near_duplicates_equal_all_pairs(spark, corpus):
    found = near_duplicates.near_duplicates(make(spark, corpus)).collect()
    assert len(found) == len(corpus)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == groups_by_force(corpus)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_copies_of_copies_in_a_large_group(spark):
    base = words(200, 2)

    def changed(text, places, mark):
        return [f"{mark}{at}" if at in places else word for at, word in enumerate(text)]

    rows = [(k, " ".join(changed(base, {5 + k}, f"one{k}x"))) for k in range(100)]
    for k in range(40):  # each second copy is like its first copy only
        first = changed(base, {10, 20 + k, 70 + k}, f"first{k}x")
        rows += [(200 + k, " ".join(first)), (300 + k, " ".join(changed(first, {120, 130, 140, 150 + k % 5, 160 + k % 5}, f"second{k}x")))]
    found = near_duplicates.near_duplicates(make(spark, rows)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == groups_by_force(rows)
    assert [r.doc_id for r in found if r.kept] == [0]


def test_one_document_of_each_group_stays(spark, corpus):
    docs = make(spark, corpus)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g if g is not None else i for i, _, g in groups_by_force(corpus)}


def test_contamination_equals_brute_force(spark):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda mu"
    benchmark = spark.createDataFrame([(1, item), (2, "tiny item"), (10, None), (11, "!!"), (3, item), (None, "nameless words here")], "item_id bigint, text string")
    docs = make(spark, [(1, "so ALPHA beta gamma-delta epsilon zeta eta theta iota kappa end"), (2, "tiny  item tiny item"), (3, "tiny"), (4, None),
                        (5, ""), (6, "x " + item), (7, "É tiny é item"), (1, "clean"), (8, "nameless words here")])
    found = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in decontamination.contamination(docs, benchmark).collect())
    assert found == [(1, 1, 0, []), (1, 12, 10, ["1", "3"]), (2, 4, 4, ["2"]), (3, 1, 0, []), (4, 0, 0, []), (5, 0, 0, []),
                     (6, 13, 12, ["1", "3"]), (7, 4, 0, []), (8, 3, 3, [])]
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 7]
    assert decontamination.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").isEmpty()


@pytest.mark.parametrize("most", [200_000, 5])
def test_random_contamination_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(decontamination, "MAX_SET", most)  # a benchmark that is sent along, and one that is joined
    rng = random.Random(most)
    # made-up texts of few words, in several alphabets, with signs that change how a capital sigma is lowered
    text = lambda n: "".join(rng.choice(["ΟΔΟΣ", "οδος", "a", "A", "ß", "İ", "É", "é", "ŉ", "x1"]) + rng.choice([" ", "'", ".", "\n", "-", " ' "]) for _ in range(n))
    items = [(k, text(rng.choice([1, 2, 3, 11, 12]))) for k in range(12)] + [(50, "ΟΔΟΣ"), (51, None)]
    rows = [(k, text(rng.randint(0, 30)) + (items[k % 12][1] if k % 2 else "")) for k in range(150)] + [(200, "ΟΔΟΣ'a"), (201, "ΟΔΟΣ.a b")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, t in items:
        w = split(t)
        for k in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(item))
    want = {}
    for i, t in rows:
        w, hit, found = split(t), set(), set()
        for k in range(len(w)):
            for size in range(1, 11):
                if tuple(w[k:k + size]) in windows and k + size <= len(w):
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        want[i] = (len(w), len(hit), sorted(found))
    found = decontamination.contamination(make(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == want


def test_languages_on_held_out_texts(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    fold = languages.id_fold("doc_id", 4)
    model = languages.fit_languages(docs.filter(fold != 2))
    found = languages.identify_languages(docs.filter(fold == 2), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang = lang_pred").count() > 0.98 * found.count()
    odd = make(spark, [(1, None), (2, ""), (3, "123 !?"), (None, "the")])
    assert [r.lang_pred for r in languages.identify_languages(odd, model).orderBy(F.desc_nulls_last("doc_id")).collect()][:3] == ["und"] * 3
    unfitted = languages.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(odd, unfitted).collect()} == {"und"}
    assert sorted(r.doc_id or 0 for r in languages.with_language(odd, model).collect()) == [0]


def test_codewords_stay_apart():
    for n in (2, 4, 5, 12):
        code = languages.codewords(n)
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= max(1, code.shape[1] // 4)


def test_byte_pairs_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(5)
    parts = ["'s", " ", "  ", "\n", "\t", "\x1c", "\xa0", "É", "½", "!", "'", "<|endoftext|>", "漢字", "🙂", " word", "1", "\x00", "ǅ"]
    rows = [(k, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for k in range(400)] + [(500, None), (501, "a" * 30_000), (None, "x")]
    docs = make(spark, rows)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    encoded = byte_pairs.encode(docs, path)
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()} == expected
    assert {r.doc_id: r.text for r in byte_pairs.decode(encoded, path).collect()} == {i: t or "" for i, t in rows}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in byte_pairs.token_counts(docs, path).collect()} == {
        i: (len((t or "").encode()), len(expected[i])) for i, t in rows}
    digests = {r.doc_id: r.decoded_sha256 for r in byte_pairs.encoding_digests(docs, path).collect()}
    assert digests == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows}


@pytest.mark.parametrize("block_bytes", [16 << 20, 3000])
def test_language_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    follows = {w: rng.sample(words(60, 9), 3) for w in words(60, 9)}
    rows = []
    for k in range(150):
        text = [rng.choice(list(follows))]
        while len(text) < 40:
            text.append(rng.choice(follows[text[-1]]))
        rows.append((k, " ".join(text).capitalize()))
    rows += [(500, None), (501, " "), (502, "unheard of"), (3, rows[3][1]), (None, "idle")]
    found = language_model.score_texts(make(spark, rows), languages.id_fold("doc_id", 10) == 0).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    tokens = [(i, (t or "").translate(LOWER).split() + [None]) for i, t in rows]
    seen = Counter(w for i, ws in tokens if not held(i) for w in ws)
    n, v = sum(seen.values()), len(seen)
    base = lambda ws: sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)
    key = lambda r: (str(r[0]), r[1:])
    assert sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found), key=key) == sorted(
        ((i, held(i), len(ws), sum(seen[w] > 0 for w in ws), n, round(base(ws), 6)) for i, ws in tokens), key=key)
    new = [r for r in found if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in new) > 0.8 * sum(r.base_score for r in new)  # both negative: what follows a word is learned


def test_personal_data(spark):
    people = [(k, f"{' '.join(words(6, k))} me{k}@mail.example.com or +1 (555) 010-{1000 + k} {' '.join(words(5, k))}") for k in range(60)]
    rows = people + [(100, None), (101, ""), (102, "call (555) 010-4477 now"), (103, "at 300.1.1.1 and 10.0.0.255"), (104, "4111 1111 1111 1111"), (105, "1" * 60_000)]
    docs = make(spark, rows)
    tagger = personal_data.fit_tagger(docs)
    found = {r.doc_id: r for r in personal_data.personal_data(docs, tagger).collect()}
    kinds = lambda i: [(s.kind, dict(rows)[i][s.start:s.end]) for s in found[i].patterns]
    assert all(kinds(i) == [("email", f"me{i}@mail.example.com"), ("phone", f"+1 (555) 010-{1000 + i}")] for i, _ in people)
    assert kinds(103) == [("ip", "10.0.0.255")] and kinds(104) == [("card", "4111 1111 1111 1111")]
    assert all(set(r.patterns) <= set(r.spans) for r in found.values())
    assert not (found[100].spans or found[101].spans or found[105].spans)
    assert personal_data.fit_tagger(docs.limit(0)) is None


@pytest.mark.parametrize("kind, text, found", [
    # made-up numbers and addresses
    ("phone", "12 34 56 78", True), ("phone", "555-0199", True), ("phone", "12 34", False), ("phone", "1" * 16, False),
    ("ip", "1.2.3.", False), ("ip", "7.", False), ("ip", "1..2.3", False), ("ip", "10.0.0.7.1", False), ("ip", "1 2", False),
    ("card", "7-", False), ("email", "7", False)])
def test_odd_spans_of_the_tagger(kind, text, found):
    class Tagger:
        def scores(self, windows):
            return windows

        def decode(self, scores):
            return np.full(scores.shape, personal_data.KINDS.index(kind) + 1)

    spans = [(0, personal_data.KINDS.index(kind), len(text))] if found else []
    assert personal_data._tagged(Tagger(), [text], [[]]) == [spans]


def test_address_with_many_zeros():
    text = "0" * 5000 + "1.2.3.4"  # made up
    assert personal_data.pattern_spans(text) == [(0, 1, len(text))]


def test_address_patterns_equal_plain_ones():
    rng = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(20_000):
        text = "".join(rng.choice("aB1@@..-_ 92") for _ in range(rng.randint(0, 16)))
        assert list(personal_data._emails(text)) == [m.span() for m in email.finditer(text)]
