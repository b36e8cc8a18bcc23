"""Text operators on small made-up rows, odd ones included, against plain brute force."""
import base64
import gzip
import hashlib
import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash

from cdmflow.llm import discriminant, ftrl, html_text, mixing, pivots, simhash, suffix_tree, url_filter, warc, winnowing
from cdmflow.llm.components import connected_components
from cdmflow.llm.shared import new_folder

RNG = random.Random(5)
WORDS = ["Sun", "moon", "sky", "a", "of", "river", "stone", "École", "Ünder", "tree", "bird", "42"]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


# Null, empty, blank, short, repeated and very long texts; the extra columns have names that operators use inside.
COPY = prose(60)
TEXTS = [None, "", " \t\n", "one", "one", COPY, COPY, COPY + " end", prose(30), prose(30000)] + [prose(RNG.randint(1, 80)) for _ in range(30)]
SCHEMA = "doc_id long, text string, id string, fp string, label string, copies int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None, "y", 7) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def classes(nodes, linked):
    """Smallest node that each one reaches."""
    low = {n: n for n in nodes}
    pairs = [(a, b) for a, b in itertools.combinations(nodes, 2) if linked(a, b)]
    while any(low[a] != low[b] for a, b in pairs):
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 5000)]
    RNG.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1200)}


def test_simhash_groups(docs, no_docs):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [brute(t) for t in TEXTS]
    low = classes(range(len(TEXTS)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", low[i]) for i, p in enumerate(prints)}
    assert simhash.near_duplicates(docs.union(docs)).count() == 2 * len(TEXTS)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_close_pairs_are_complete():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    fp = np.repeat(base, 12) ^ (np.uint64(1) << rng.integers(0, 64, 480, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 480, dtype=np.uint64))
    run = np.sort(rng.integers(0, 3, 480))
    a, b = (np.concatenate(side) for side in zip(*simhash.close_pairs(run, fp, 4)))
    brute = {(i, j) for i in range(480) for j in range(i + 1, 480) if run[i] == run[j] and int(fp[i] ^ fp[j]).bit_count() <= 4}
    assert brute and {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == brute and len(a) == len(brute)


def test_passages(spark, docs, no_docs):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    items = [(1, COPY[40:200]), (10, "river stone"), (2, None), (3, "..."), (4, "tree"), (5, prose(12)), (5, TEXTS[9][500:900])]
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    want = {}
    for i, t in enumerate(TEXTS):
        w, hit, found = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        want[i] = (len(w), len(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in winnowing.find_passages(docs, table).collect()} == want
    assert winnowing.find_passages(no_docs, table).count() == 0
    assert {r.n_hit for r in winnowing.find_passages(docs, table.limit(0)).collect()} == {0}


def test_embedding_groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(25):
        v = rng.standard_normal(16)
        for _ in range(rng.integers(1, 6)):
            rows.append(((v + 0.09 * rng.standard_normal(16)).tolist(), int(rng.integers(0, 2))))
    rows += [(rows[0][0], rows[0][1])] * 3 + [(None, 1), ([], 1), ([0.0] * 16, 1), ([math.nan] * 16, 1), ([math.inf] + [1.0] * 15, 1), ([None] * 16, 1), (rows[0][0], None), ([1.0, 2.0], 1), ([2.0, 4.0], 1)]
    good = lambda v, y: bool(y is not None and v and None not in v and np.isfinite(v).all() and any(v))
    cos = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    link = lambda a, b: rows[a][1] == rows[b][1] and good(*rows[a]) and good(*rows[b]) and len(rows[a][0]) == len(rows[b][0]) and cos(rows[a][0], rows[b][0]) >= 0.93
    low = classes(range(len(rows)), link)
    want = {i: (sum(link(i, j) for j in range(len(rows)) if j != i), low[i]) for i in range(len(rows))}
    table = spark.createDataFrame([(i, *r, 5) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, label int, n int")
    # With a prefix as long as the list of pivots every pair is a candidate.
    got = {r.vec_id: (r.n_links, r.component_id) for r in pivots.near_duplicates(table, n_pivots=6, prefix=6).collect()}
    assert got == want
    assert pivots.near_duplicates(table.limit(0)).count() == 0


def test_embedding_links_in_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(4)
    v = rng.standard_normal((1500, 64))
    v[::3] = v[0] + 0.25 * rng.standard_normal((500, 64))
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum() - len(v)
    table = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(v)], "vec_id long, embedding array<double>, label int")
    found = sum(r.n_links for r in pivots.near_duplicates(table).collect())
    assert links > 50_000 and 0.95 * links <= found <= links


def test_archives_round_trip_from_any_split(spark, tmp_path):
    noise = bytes(RNG.randrange(256) for _ in range(3000)).decode("latin-1")
    pages = [(3, "http://a/\r\nX: y", "same"), (2, None, "same"), (5, "u", None), (6, "u", ""), (7, "ü", noise + "\x1f\x8b\x08"), (8, "u", "WARC/1.1\r\n\r\n" * 50), (9, "u", "z" * 200_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write(table, new_folder(spark, "warc-test"))
    first = {}
    for i, _, h in sorted(pages, key=lambda p: p[0]):
        first.setdefault(h or "", i)
    for split in (97, 5000, 1 << 25):
        got = {r.id: r for r in warc.read(files, split).collect()}
        assert len(got) == len(pages) == warc.read(files, split).count()
        for i, _, h in pages:
            r, raw = got[f"urn:page:{i}"], (h or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
            assert (r.type, r.refers_to) == (("response", None) if first[h or ""] == i else ("revisit", f"urn:page:{first[h or '']}"))
            assert r.payload is None if r.type == "revisit" else bytes(r.payload) == raw
    path = files.first().path.removeprefix("file:")
    assert gzip.open(path).read().startswith(b"WARC/1.1")
    assert warc.read(warc.write(table.limit(0), new_folder(spark, "warc-test"))).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site. Name.</header><nav><ul><li><a href=x>Home</a><li>About</ul></nav>
    <div class="cookie-notice">We use cookies, a lot of them, to serve you.</div><article><h1>A &amp; B</h1><p>First <b>bold
    text</b>, with  more.<p>Second&nbsp;one, too.<br>And on.<script>var a="</p>";</script></p><section class="comments"><p>Nice article, thanks a lot!</p></section></article>
    <aside>Read more, here.</aside><form>Name: <input></form><footer>&copy; us.</footer>"""
    assert html_text.main_text(page) == "A & B\nFirst bold text, with more.\nSecond one, too. And on."
    assert [html_text.main_text(x) for x in (None, "", "<p", "plain text.", "<!-- <p>x</p>")] == ["", "", "<p", "plain text.", ""]


def test_main_text_of_articles_inside_marked_elements():
    text = "A paragraph, with several marks, of the story itself. " * 4
    menu = '<div class="site-footer">Imprint, terms, and more.</div>'
    for start, end in (('<div class="layout with-sidebar">', "</div>"), ('<div class="no-sidebar">', "</div>"), ("<form>", "</form>"), ('<div class="sidebar">', "</div>")):
        for inner in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
            assert html_text.main_text(f"<body>{start}{inner}{menu}{end}</body>") == text.strip()


def test_main_text_keeps_short_parts_of_the_article():
    long = "A long paragraph, with several marks, that sets the score. " * 8
    article = f"<h2>Head</h2><p>{long}</p><ul><li>One</li><li>Two</li></ul><div><p>Short</p></div><blockquote><p>Said</p></blockquote><table><tr><td>7</td></tr></table>"
    links = "<ul><li><a href=1>More of this</a></li><li><a href=2>And of that</a></li></ul>"
    for start, end in (("<article>", "</article>"), ('<div class="story">', "</div>")):
        got = html_text.main_text(f"<body>{links}{start}{article}{end}{links}</body>").split("\n")
        kept = ["Head", long.strip(), "One", "Two", "Short", "Said", "7"]
        assert got == kept
        assert "More of this" not in got
        lead, sources = '<div class="lead"><p>In short</p></div>', '<ul class="sources"><li><a href=3>A source</a></li></ul>'
        assert html_text.main_text(f"<body>{links}{start}{lead}<p>{long}</p><p>{long}</p>{sources}{end}</body>").split("\n") == ["In short", long.strip(), long.strip(), "A source"]


def test_main_text_leaves_out_named_parts_inside_the_article():
    text = "A paragraph, with several marks, of the story itself. " * 4
    names = """reader-comments ad-slot related-posts gdpr-banner share-buttons comment-list social-share newsletter-signup cookie-consent
    promo-box sponsored-content advert-unit related-articles comments-section ad-container subscribe-form user-comments""".split()
    for name in names:
        for extra in ("Short, made up.", text[:150]):
            page = f'<body><article><p>{text}</p><div class="{name}"><p>{extra}</p></div><p>{text}</p></article></body>'
            assert html_text.main_text(page).split("\n") == [text.strip()] * 2, name
    assert html_text.main_text(f'<article><div class="post has-comments"><p>{text}</p></div></article>') == text.strip()
    assert html_text.main_text(f'<body><header>Site.</header><div id="main"><header><h1>Title</h1></header><p>{text}</p></div></body>').split("\n") == ["Title", text.strip()]
    for icon in ("<svg/>", '<svg class="x" />', "<svg><text>x</text></svg>"):
        assert html_text.main_text(f"<article><p>{icon}{text}</p></article>") == text.strip()


def test_damaged_pages_take_no_longer_than_whole_ones():
    start = time.process_time()
    for piece in ("<a ", "<script ", '<a x="', "<!", "<div>", "<div>x", "<p>x</i>", "</div>", "<"):
        html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 60


def test_urls(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/")]
    urls = ["http://A.Example.ORG/es/1?x#y", "https://example.org/en", "x://org", "http://borg/", "no scheme", None, "", "http://m.com/fr/2", "a://b://c.org/"]
    host, path = url_filter.host_and_path(__import__("pyspark").sql.functions.col("url"))
    df = spark.createDataFrame([(u,) for u in urls], "url string").select(host.alias("h"), path.alias("p"))
    rule, verdict = url_filter.matching_rule(df.h, df.p, rules)
    assert [tuple(r) for r in df.select("h", "p", rule, verdict).collect()] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en", "org/", "allow"), ("org", "", None, None), ("borg", "/", None, None), ("", "", None, None),
        ("", "", None, None), ("", "", None, None), ("m.com", "/fr/2", "com/fr/", "allow"), ("b:", "//c.org/", None, None),
    ]
    known = [(f"shop{i}.test/buy/cheap-{i}", "block") for i in range(60)] + [(f"news{i}.test/story/{i}", "allow") for i in range(60)]
    model = url_filter.fit(spark.createDataFrame(known, "url string, verdict string"))
    assert model.score("new.test/buy/cheap-99") < model.limit <= model.score("other.test/story/77")
    assert url_filter.fit(spark.createDataFrame(known[:60], "url string, verdict string")) is None


def test_classifiers_learn_and_score_odd_texts(spark, docs, no_docs):
    texts = [(i, prose(40) if i % 2 else "spam " * 30 + "## !! " * (i % 7)) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(None, 1), (7, None)], "doc_id long, y int")
    for module in (discriminant, ftrl):
        model = module.fit(table, labels, "y")
        score = {r[0]: r[1] for r in table.select("doc_id", module.score(table.text, model)).collect()}
        assert all((score[i] >= 0.5) == i % 2 for i in range(150, 200))
        odd = [r[0] for r in docs.select(module.score(docs.text, model)).collect()]
        assert all(0 <= s <= 1 for s in odd) and odd[0] == odd[1]
        assert no_docs.select(module.score(no_docs.text, model)).count() == 0
        nothing = module.fit(no_docs, labels, "y")
        assert all(0 <= r[0] <= 1 for r in docs.select(module.score(docs.text, nothing)).collect())


def test_mixture_meets_budgets(spark, docs, no_docs):
    rows = [(i, "w " * RNG.randint(1, 9), s, l) for i, (s, l) in enumerate(RNG.choices([("a", "en"), ("b", "en"), ("c", "de"), (None, "de")], [60, 5, 30, 5], k=3000))]
    table = spark.createDataFrame(rows + [(9999, None, "a", "en")], "doc_id long, text string, source string, lang string")
    size = {r[0]: len(r[1].split()) for r in rows}
    have = Counter()
    for i, _, s, l in rows:
        have[l, s] += size[i]
    got = mixing.mix(table, {"lang": "lang", "source": "source"}, {("en",): 1, ("de",): 1, ("en", "b"): 3}, total=8000, max_epochs=2).collect()
    used = Counter()
    for r in got:
        used[r.lang, r.source] += r.copies * size[r.doc_id]
    # "b" can give only two epochs; its sibling makes up for it, and each language keeps its half.
    short = 2 * have["en", "b"]
    want = {("en", "b"): short, ("en", "a"): 4000 - short}
    none = min(2000, 2 * have["de", None])
    want |= {("de", None): none, ("de", "c"): 4000 - none}
    assert all(want[k] - 9 <= used[k] <= want[k] for k in want) and max(r.copies for r in got) == 2
    mixed = mixing.mix(docs, {"all": "'x'"}, {})
    assert {r.doc_id for r in mixed.collect()} == {i for i, t in enumerate(TEXTS) if (t or "").split()} and mixed.columns.count("copies") == 1
    assert mixing.mix(no_docs, {"all": "'x'"}, {}).count() == 0


def test_mixture_reads_a_lone_source_once_despite_rounding(spark):
    n = next(n for n in range(50, 5000) if 0.6 * n / 0.6 < n)
    table = spark.createDataFrame([(i, "w") for i in range(n)], "doc_id long, text string")
    assert {r.copies for r in mixing.mix(table, {"all": "'x'"}, {("x",): 0.6}).collect()} == {1}


def test_toxicity_keeps_the_share_of_classes_when_it_samples(spark):
    table = spark.createDataFrame([(i, prose(20)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, y int")
    model = ftrl.fit(table, labels, "y", per_class=40)
    blank = spark.createDataFrame([("",)], "text string")
    assert blank.select(ftrl.score(blank.text, model)).first()[0] == pytest.approx(0.1, abs=0.05)


def test_archives_keep_pages_with_very_long_urls(spark):
    url = "http://a.test/" + "x" * 200_000
    table = spark.createDataFrame([(1, url, "<p>page</p>")], "page_id long, url string, html string")
    assert [r.uri for r in warc.read(warc.write(table, new_folder(spark, "warc-test"))).collect()] == [url]


def tokens(text):
    """Words between ASCII spaces, A-Z in lower case, and one end."""
    return [*(text or "").encode().lower().split(), b""]


def brute_suffix_tree(train, depth=2):
    """The tree as plain dictionaries: probabilities of words after the longest context that has one of its own."""
    count = Counter(w for t in train for w in tokens(t))
    total, n_counts = sum(count.values()), Counter(count.values())
    discount = min(0.9, max(0.1, n_counts[1] / max(n_counts[1] + 2 * n_counts[2], 1)))
    p = {(w,): (n - discount) / total for w, n in count.items()}
    seen, factor = {(w,): n for w, n in count.items()}, {}
    for length in range(2, depth + 2):
        grams = Counter(tuple(t[i : i + length]) for t in map(tokens, train) for i in range(len(t) - length + 1))
        live = {g: n for g, n in grams.items() if n >= suffix_tree.SEQUENCE_COUNT and b"" not in g[:-1]}
        own, lower = {}, {}
        for g, n in live.items():
            expected = seen[g[:-1]] * p[g[1:]]
            if n > expected and n * math.log(n / expected) - n + expected >= suffix_tree.DIVERGENCE:
                own[g], lower[g] = (n - discount) / seen[g[:-1]], p[g[1:]]
        for context in {g[:-1] for g in own}:
            left = lambda part: max(1e-6, min(1, 1 - sum(v for g, v in part.items() if g[:-1] == context)))
            factor[context] = left(own) / left(lower)
        p |= {g: own.get(g) or p[g[1:]] * factor.get(g[:-1], 1) for g in live}
        seen |= live

    def after(context, word):
        if context + (word,) in p:
            return p[context + (word,)]
        return after(context[1:], word) * factor.get(context, 1) if context else None

    def score(text):
        t = tokens(text)
        return sum(math.log10(after(tuple(t[max(0, i - depth) : i]), w)) for i, w in enumerate(t))

    return score


def test_suffix_tree_equals_brute_force_on_known_words(spark):
    phrases = ["red river stone", "blue bird sings", "a red river", "old stone bridge falls"]
    train = [" ".join(RNG.choice([*phrases, *WORDS[:9]]) for _ in range(RNG.randint(0, 12))) for _ in range(700)]
    tree, vocabulary = suffix_tree.fit(spark.createDataFrame([(t,) for t in train], "text string"))
    score = brute_suffix_tree(train)
    new = [*train[:60], "river red stone red river", "", "bridge\x0bFALLS  old"]
    got = suffix_tree.score(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), tree, vocabulary).collect()
    assert {r.doc_id: r.score for r in got} == pytest.approx({i: score(t) for i, t in enumerate(new)}, abs=1e-6)


def test_invented_words_score_below_real_text(spark):
    train = [prose(40) for _ in range(300)]
    tree, vocabulary = suffix_tree.fit(spark.createDataFrame([(t,) for t in train], "text string"))
    invented = " ".join("".join(RNG.choice("aeinorst") for _ in range(RNG.randint(1, 9))) + "zz" for _ in range(40))
    long_word = "ab" * 300_000
    new = spark.createDataFrame([(1, train[0]), (2, invented), (3, " ".join(reversed(train[1].split()))), (4, f"sun {long_word} sky")], "doc_id long, text string")
    got = {r.doc_id: r for r in suffix_tree.score(new, tree, vocabulary).collect()}
    assert got[2].score / got[2].n_tokens < min(got[1].score / got[1].n_tokens, got[3].score / got[3].n_tokens) - 2
    assert (got[4].n_tokens, got[4].n_known) == (4, 3)


def test_suffix_tree_scores(spark, docs, no_docs):
    phrase = "under the terms of the licence"
    train = [phrase if RNG.random() < 0.3 else prose(12) for _ in range(800)]
    table = spark.createDataFrame([(t,) for t in train], "text string")
    tree, vocabulary = suffix_tree.fit(table)
    count = Counter(w for t in train for w in tokens(t))
    total, kinds = sum(count.values()), len(count)
    assert (tree.total, tree.distinct) == (total, kinds) and len(tree.contexts[0][0]) > 0
    for r in suffix_tree.score(docs, tree, vocabulary).collect():
        words = tokens(TEXTS[r.doc_id])
        assert r.n_tokens == len(words) and r.n_known == sum(w in count for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in words))
    new = spark.createDataFrame([(1, phrase), (2, " ".join(reversed(phrase.split())))], "doc_id long, text string")
    score = {r.doc_id: r.score - r.base_score for r in suffix_tree.score(new, tree, vocabulary).collect()}
    assert score[1] > score[2] + 1
    tree, vocabulary = suffix_tree.fit(no_docs.select("text"))
    assert suffix_tree.score(docs, tree, vocabulary).count() == len(TEXTS)


def test_suffix_tree_learns_phrases_of_rare_words(spark, monkeypatch):
    phrase = "quorum ibex fjord"
    train = [prose(100) for _ in range(1000)] + [phrase] * 20
    table = spark.createDataFrame([(t,) for t in train], "text string")
    new = spark.createDataFrame([(1, phrase), (2, "fjord ibex quorum"), (3, f"{prose(9)} {phrase} unseen")], "doc_id long, text string")
    found = []
    # Looked up in the tasks, then all by the join.
    for share in (suffix_tree.FREQUENT, 2.0):
        monkeypatch.setattr(suffix_tree, "FREQUENT", share)
        tree, vocabulary = suffix_tree.fit(table)
        found.append({r.doc_id: r.score for r in suffix_tree.score(new, tree, vocabulary).collect()})
    assert found[0] == pytest.approx(found[1])
    # After "quorum" comes "ibex", then "fjord", then the end; only the first word is a surprise.
    assert found[0][1] == pytest.approx(math.log10(20 / (100 * 1000 + 1000 + 80)), abs=0.1)
    assert found[0][2] < found[0][1] - 6
