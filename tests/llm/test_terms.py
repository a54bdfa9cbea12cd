"""Search and source comparison against plain counting, on small made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from salesstrata.llm import divergence, lexical

WORDS = ["a", "Bb", "ccc", "dd1", "éÉ", "the", "日本", "x-y", "It's", "k9"]


@pytest.fixture(scope="module")
def texts():
    random.seed(11)
    made = [" ".join(random.choices(WORDS, range(10, 0, -1), k=random.randint(1, 60))) for _ in range(120)]
    return [None, "", " ,;\n", "the " * 9000, *made, *made[:40], "rare the", "rare a"]


@pytest.mark.parametrize("shard", [7, 4096])
def test_search_equals_plain_scoring(spark, texts, shard, monkeypatch):
    monkeypatch.setattr(lexical, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical, "BUNDLE_ITEMS", 3)
    pattern = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

    def terms(text):
        return pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    asked = [(0, "the RARE k9"), (1, None), (2, "unheard of"), (3, "日本 éÉ a bb"), (3, "ccc"), (5, " ".join(WORDS)), (None, "dd1")]
    docs = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    docs = {i: c for i, c in docs.items() if c}
    n, length = len(docs), sum(c.total() for c in docs.values())
    wanted = set()
    for item in {i for i, _ in asked}:
        scores = Counter()
        for term in {t for i, text in asked if i == item for t in terms(text)}:
            df = sum(term in c for c in docs.values())
            w = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for i, c in docs.items():
                norm = 10 + 90 * c.total() * n // length
                scores[i] += w * (10**9 * c[term] // (1000 * c[term] + 8 * norm))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        wanted |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, score int")
    items = spark.createDataFrame(asked, "item_id bigint, text string")
    found = [tuple(r) for r in lexical.search(table, items).collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    assert lexical.search(table.limit(0), items).count() == lexical.search(table, items.limit(0)).count() == 0


def test_sources_equal_plain_comparison(spark, texts):
    pattern = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    langs, names = ["en", "", None, "xx"], ["s1", "s2", "S3", None, "é"]
    rows = [(langs[i % 7 % 3], names[i % 5], t) for i, t in enumerate(texts)] + [("xx", "lone", "one word"), ("xx", "two", None), ("yy", "lone", "a a a")]
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    wanted = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        groups = {s: c for (x, s), c in counts.items() if x == lang}
        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pair = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in groups if o != s]
            term = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pair), ("term", term)):
                wanted |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(sorted(found), 1)}
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, term int")
    found = [tuple(r) for r in divergence.audit(docs).collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    assert divergence.audit(docs.limit(0)).count() == 0
