import numpy as np

from salesstrata.llm import simhash
from salesstrata.llm.links import components


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(205, 201), (203, 205), (7, 7)]
    nodes = {n for link in links for n in link}
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    wanted = {n: r for n, r in _roots(nodes, links).items() if n != r}
    assert {n: r for n, r in found.items() if n != r} == wanted


def test_tree_loses_no_link():
    random = np.random.default_rng(2)
    base = random.integers(-(1 << 62), 1 << 62, 1500)
    near = base[:700] ^ (1 << random.integers(0, 62, 700)) ^ (1 << random.integers(0, 62, 700))
    tight = base[0] ^ np.array([1 << i | 1 << j for i in range(30) for j in range(i)])
    marks = np.unique(np.concatenate([base, near, tight]))
    pairs = [(marks[i], m) for i in range(len(marks)) for m in marks[i + 1 :][np.bitwise_count((marks[i + 1 :] ^ marks[i]).view(np.uint64)) <= 3]]
    wanted = _roots(marks.tolist(), pairs)
    tree = simhash.VantageTree(marks[::3], 3)
    links = [pair for _, some in tree.shards(marks, 3) for pair in zip(*simhash.linked(some, 3), strict=True)]
    assert _roots(marks.tolist(), links) == wanted


def test_fingerprint_of_one_shingle_is_its_hash():
    import xxhash

    for text in ("Only two", "just three WORDS"):
        assert simhash.fingerprint(text, 3) & ((1 << 64) - 1) == xxhash.xxh64_intdigest(text.lower(), 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \t", 3) == 0


def test_odd_rows(spark, odd_docs, no_docs):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert found[0] == found[1] == found[5] == 0 and found[2] == found[3] == 2 and found[None] is None
    assert simhash.near_duplicates(no_docs).count() == 0
