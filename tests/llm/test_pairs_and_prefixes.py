"""License notices, the conversation trie and hard negatives against plain brute force on small rows."""
import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cdmflow.llm import jobs, licenses, negatives, trie

RNG = random.Random(11)


# ------------------------------------------------------------------ license notices


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def damaged(notice, errors):
    """The notice with made-up typing errors inside its words."""
    for _ in range(errors):
        k = RNG.randrange(1, len(notice) - 1)
        notice = RNG.choice([notice[:k] + "x" + notice[k:], notice[:k] + notice[k + 1 :], notice[:k] + "q" + notice[k + 1 :]])
    return notice


def license_texts():
    texts = [None, "", " .,\n", "Licence", "cc", "CC-BY", "(cc) By, CC by-NC 4.0", "MIT License" * 3, "the MIT\nlicense; the MIT License", "x" * 5000 + " apache license", "apache license " * 400]
    for notice in licenses.NOTICES:
        for errors in (0, 1, len(notice) // licenses.PER_ERROR, len(notice) // licenses.PER_ERROR + 2):
            texts.append(f"See the {damaged(notice, errors).title()}, École {RNG.random()}")
    return texts


def test_notices_with_few_errors_are_found_where_they_stand(spark):
    texts = license_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in docs.select("doc_id", licenses.find(docs.text).alias("f")).select("doc_id", "f.*").collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        assert r.n_words == len(words)
        for p in r.places:
            assert p.text == " ".join(words[p.first_word : p.last_word + 1])
            assert distance(p.text, p.notice) == p.errors <= len(p.notice) // licenses.PER_ERROR
        for notice in licenses.NOTICES:
            most, n = len(notice) // licenses.PER_ERROR, len(notice.split())
            spans = [(i, j) for i in range(len(words)) for j in range(i, min(len(words), i + n + most)) if abs(len(" ".join(words[i : j + 1])) - len(notice)) <= most]
            near = [(i, j) for i, j in spans if distance(" ".join(words[i : j + 1]), notice) <= most] if len(words) < 100 else []
            found = [(p.first_word, p.last_word) for p in r.places if p.notice == notice]
            assert all(any(a <= j and i <= b for a, b in found) for i, j in near), (notice, texts[r.doc_id])
            exact = [i for i in range(len(words)) if words[i : i + n] == notice.split()]
            assert [p.first_word for p in r.places if p.notice == notice and p.errors == 0] == exact


def test_license_query(spark, tmp_path):
    rows = [(1, "MIT License or Apache Licence", 5), (2, None, 5), (3, "CC BY, cc-by and MIT license", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, places int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:8] for r in jobs.license_notices(spark, str(tmp_path)).collect()}
    assert got[1] == (5, 1, 0, 0, "mit", "apache,mit", 1.0)
    assert got[2] == (0, 0, None, None, "", "", 0.0)
    assert got[3] == (7, 3, 0, 5, "cc-by,mit", "cc-by,mit", 1.0)


# ------------------------------------------------------------------ conversation trie


def brute_trie(convs):
    """{depth and turns: all numbers} for conversations {id: [(role, text)]}."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        ended = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(ids),
            len(children),
            sum(1 for m in below if not any(len(o) == len(m) + 1 and o[: len(m)] == m for o in below)),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(ended.encode()).hexdigest(),
        )
    return out


def made_up_chats(n):
    """Made-up turns with few different texts, so that many beginnings are shared."""
    turns = [("user", ""), ("user", "hé"), ("", "hé"), ("assistant", "yes"), ("assistant", "no no")]
    chats = {c: [RNG.choice(turns[:3]) if RNG.random() < 0.4 else turns[3] for _ in range(RNG.randint(0, 5))] for c in range(-3, n)}
    return chats | {1000 + c: [turns[1], turns[3]] for c in range(n // 2)} | {5000: [turns[3]] * 300, 5001: [turns[3]] * 299 + [turns[4]]}


def as_rows(spark, chats):
    rows = [(c, d or None, r or None, t or None, b"x") for c, turns in chats.items() for d, (r, t) in enumerate(turns)]
    RNG.shuffle(rows)
    rows.append((None, 0, "user", "lost", b"x"))
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, prefix binary"), ids


@pytest.mark.parametrize("batch, partitions", [(10000, 4), (7, 4), (1, 2)])
def test_trie_equals_brute_force_wherever_blocks_end(spark, batch, partitions):
    before = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for chats in (made_up_chats(60), {7: [], 9: []}, {7: [("user", "a")]}, {}):
            got = jobs.shared_beginnings(*as_rows(spark, chats)).collect()
            assert len({(r.conv_id, r.depth) for r in got}) == len(got)
            assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == brute_trie(chats)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_range_minimum():
    values = np.array([RNG.randint(0, 6) for _ in range(41)])
    table = trie.RangeMinimum(values)
    for a in range(41):
        for b in range(a, 41):
            assert table.least(np.array([a]), np.array([b]))[0] == values[a : b + 1].min()
    for at in range(40):
        for least in range(7):
            right = next((i for i in range(at + 1, 41) if values[i] < least), 41) - 1
            left = next((i for i in range(at, -1, -1) if values[i] < least), -1)
            assert table.reach(np.array([at]), np.array([least]), 1)[0] == right
            assert table.reach(np.array([at]), np.array([least]), -1)[0] == left


# ------------------------------------------------------------------ hard negatives


def brute_negatives(rows, is_anchor):
    usable = {(i, l, tuple(v)) for i, v, l in rows if i is not None and l is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    scaled = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in usable]
    out = set()
    for a, label, v in scaled:
        if not is_anchor(a):
            continue
        score = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in scaled if i != a and len(w) == len(v))
        for s, p, _ in [r for r in score if r[2] == label][:5]:
            fits = [(i, -n) for n, i, l in score if l != label and -50 * s <= -100 * n <= -95 * s]
            out |= {(a, p, k, i, -s, n) for k, (i, n) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("anchors", [8192, 5])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, anchors):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    vector = lambda: [RNG.choice([-0.5, 0.0, 0.25, 0.5, 1.0, RNG.random()]) for _ in range(4)]
    rows = [(i, vector(), RNG.randint(0, 2)) for i in range(150)]
    rows += rows[:20] + [(200, None, 1), (201, [0.1, None, 1.0, 1.0], 1), (202, [float("nan"), 1.0, 1.0, 1.0], 1), (203, vector(), None), (204, [], 1), (None, vector(), 1)]
    rows += [(206, [0.0] * 4, 1), (210, [1.0, 1.0], 0), (211, [1.0, 0.9], 0), (212, [0.8, 0.8], 1), (213, [1e15] * 4, 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    got = negatives.mine(df, df.vec_id % 10 == 0).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == brute_negatives(rows, lambda i: i % 10 == 0)
    assert negatives.mine(df.where("false"), df.vec_id % 10 == 0).count() == 0
