"""Vector and URL operators against plain versions on small made-up rows."""

import itertools
import random
import time

import numpy as np
import pytest

from agrilens.llm import near_vectors, nearest, url_rules
from agrilens.llm.links import components

SCHEMA = "vec_id long, embedding array<float>, label int, row string, key int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 16))
    base[100:200] = base[0] + rng.normal(size=(100, 16)) * 0.25  # near copies
    base[200:230] = base[5]  # equal vectors
    rows = [(i, [float(x) for x in v], i % 2, "r", 1) for i, v in enumerate(base.astype(np.float32))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    return spark.createDataFrame(rows + [(1000 + i, v, 0, None, None) for i, v in enumerate(odd)]
                                 + [(2000, rows[0][1], None, None, None)], SCHEMA)


def test_links_equal_those_of_all_pairs(vectors):
    data = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    plain = [(i, np.array(v), label) for i, v, label in data if i < 1000]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in plain])
    label = np.array([x[2] for x in plain])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    rows = {r.vec_id: r for r in near_vectors.near_vectors(vectors, block_rows=16).collect()}
    assert len(rows) == len(data)
    assert [rows[i].n_links for i in range(300)] == linked.sum(axis=1).tolist()
    assert all(r.n_links == 0 and r.kept for i, r in rows.items() if i >= 1000)
    assert rows[204].component_id == 200 and rows[205].component_id == 5
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0


def test_neighbours_equal_those_of_a_full_search(vectors):
    rows = nearest.nearest(vectors, vectors.where("vec_id % 10 = 0"), k=7).collect()
    data = np.array([r.embedding for r in vectors.where("vec_id < 300 or vec_id = 2000").orderBy("vec_id").collect()])
    ids = np.array([*range(300), 2000])
    for query in (0, 10, 200, 2000):
        score = data @ data[list(ids).index(query)]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:7]
        mine = sorted((r for r in rows if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in mine] == ids[order].tolist()
        assert np.allclose([r.score for r in mine], score[order])
    assert not [r for r in rows if 1000 <= r.query_id < 2000]
    assert nearest.nearest(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_scan_finds_all_pairs_within_the_bound(spread):
    """With few pairs left after the first columns, and with many left until the last ones."""
    rng = np.random.default_rng(4)
    rows, queries = rng.normal(size=(500, 40)) * spread, rng.normal(size=(30, 40)) * spread
    rows[:, :16] += np.arange(500)[:, None] % 50 / spread / 5
    distances = ((queries[:, None] - rows) ** 2).sum(axis=2)
    bounds = np.quantile(distances, 0.02, axis=1)
    found = nearest.scan([rows[:, i:i + 16] for i in (0, 16, 32)], queries, bounds, np.inf)
    assert np.array_equal(found, np.nonzero(distances <= bounds[:, None]))


def test_a_query_listed_twice_keeps_its_k_places(vectors):
    twice = vectors.where("vec_id in (0, 1000, 1001)")
    once = nearest.nearest(vectors, twice, k=6).orderBy("rank").collect()
    rows = nearest.nearest(vectors, twice.union(twice), k=6).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in rows] == [(0, i + 1, once[i // 2].vec_id) for i in range(6)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id as row", "id - 1 as root").union(spark.sql("select 500L, 500L"))
    assert {(r.row, r.component) for r in components(edges).collect()} == {(i, 0) for i in range(1, 200)}


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    cases = {"http://M.Example.COM/en/1?x": ("m.example.com", "/en/1", "example.com/en/", "block"),
             "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://notexample.com/en/#a": ("notexample.com", "/en/", "com/", "allow"),
             "http://example.com": ("example.com", "", None, "allow"),
             "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))


def test_mined_combination_blocks_the_same_site_elsewhere(spark):
    urls = [f"http://{site}.example.{top}/en/{i}" for i in range(20) for site in ("bad", "good", "fine", "well", "nice", "calm")
            for top in ("com", "org")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"com/": "allow", "bad.example.com/": "block"}
    rows = url_rules.judge_urls(pages, rules).where("rule is null").collect()
    assert {r.host for r in rows if r.verdict == "block"} == {"bad.example.org"}


def test_common_tokens_are_mined_by_their_lift(spark):
    urls = [f"http://s{i}.example.{'com' if i % 20 == 0 else 'net'}/en/" for i in range(400)]
    other = ["http://new.example.net/de/", "http://new.example.org/en/"]
    pages = spark.createDataFrame(list(enumerate(urls + other)), "page_id long, url string")
    rows = url_rules.judge_urls(pages, {"com/": "allow", "net/en/": "block"}).where("rule is null").collect()
    assert {r.host: r.verdict for r in rows} == {"new.example.net": "block", "new.example.org": "allow"}


def test_mined_rules_equal_all_combinations(spark):
    """Against every combination of tokens, on made-up pages; ``p`` and ``q`` are always together."""
    rng = random.Random(8)
    urls = []
    for i in range(600):
        names = [n for n in "abcde" if rng.random() < 0.4]
        bad = {"a", "b"} <= set(names) or "e" in names and rng.random() < 0.95
        names += ["p", "q"] if "c" in names and not bad or "ad" in "".join(names) else []
        top = rng.choice(["org", "net"]) if i % 3 == 0 else "bad" if bad else "com"
        urls.append(f"http://x.{top}/{i}?" + "&".join(f"{n}=1" for n in names))
    urls += ["http://x.org/?q=1&d=1&a=1", "http://x.org/?p=1&a=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, {"com/": "allow", "bad/": "block"}, 0.02, 0.9).collect()}

    tokens = [{f"host:{t}" for t in u[7:].split("/")[0].split(".")} | {f"query:{p[0]}" for p in u.split("?")[1].split("&") if p}
              for u in urls]
    decided = [(t, "host:bad" in t) for t in tokens if t & {"host:bad", "host:com"}]
    share = sum(b for _, b in decided) / len(decided)
    rules = []
    for size in range(1, 9):
        for rule in map(set, itertools.combinations(sorted(set().union(*tokens)), size)):
            hits = [b for t, b in decided if rule <= t]
            if sum(hits) >= 0.02 * len(decided) and sum(hits) / len(hits) >= max(0.9, share):
                rules.append(rule)
    for i, t in enumerate(tokens):
        if not t & {"host:bad", "host:com"}:
            assert got[i] == ("block" if any(r <= t for r in rules) else "allow"), urls[i]
    assert set(got.values()) == {"allow", "block"}


def test_many_shared_parameters_are_mined_at_once(spark):
    shared = "&".join(f"p{i}=1" for i in range(40))
    urls = [f"http://x.{top}/{i}?{shared}" for i in range(50) for top in ("com", "bad", "org")]
    urls += [f"http://y.com/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    start = time.time()
    assert url_rules.judge_urls(pages, {"com/": "allow", "bad/": "block"}, confidence=0.5).where("verdict = 'block'").count() == 100
    assert time.time() - start < 60


def test_recall_holds_with_many_lists(spark, monkeypatch):
    """About 190 lists, some of them copied because many queries look into them."""
    monkeypatch.setattr(nearest, "QUERY_ROWS", 100)
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(40, 24))[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 24)) * 0.5).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    rows = nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20, list_rows=32).collect()
    score = data[::20].astype(float) @ data.T.astype(float)
    score[np.arange(300), np.arange(300) * 20] = -np.inf
    best = {(q * 20, int(i)) for q, ids in enumerate(np.argsort(-score, axis=1)[:, :20]) for i in ids}
    assert len(rows) == len(best)
    assert len(best & {(r.query_id, r.vec_id) for r in rows}) >= 0.9 * len(best)
