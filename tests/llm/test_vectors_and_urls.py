"""Vector search against brute force, and URL verdicts on small link graphs."""

import numpy as np

from farelake.llm.host_trust import UrlRule, judge_urls
from farelake.llm.vector_search import nearest_neighbours
from tests.llm.helpers import neighbours


def test_recall_on_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    rows = sorted((r.vec_id, r.embedding) for r in table.collect())
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    hits = total = 0
    for query in np.flatnonzero(ids % 20 == 0):
        best = neighbours(ids, vectors, query, 20)
        hits += len({r.vec_id for r in found if r.query_id == ids[query]} & set(best))
        total += len(best)
    assert hits >= 0.9 * total


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(30)] + [(40, None), (41, [0.0, 0.0]), (42, [nan, 1.0]), (43, [inf, 1.0]), (44, [None, 1.0]), (45, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id in (0, 41, 45)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, i, i, 5.0) for i in range(1, 21)]
    assert nearest_neighbours(table.where("false"), table).count() == 0


def test_every_query_gets_its_full_number_of_neighbours(spark):
    random = np.random.default_rng(5)
    few, many = random.standard_normal((10, 22)), random.standard_normal((300, 22))
    many[7] *= 1000
    for vectors, count in ((few, 9), (many, 20)):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
        found = nearest_neighbours(table, table).groupBy("query_id").count().collect()
        assert [r["count"] for r in found] == [count] * len(vectors)


def test_rules_and_spread_of_distrust(spark):
    # Pages made up for the test: good links to fine, shady links to bad.
    link = lambda host: f'<a href="https://{host}/x">y</a>'
    rows = [
        (1, "http://good.org/a?b", link("fine.net")),
        (2, "HTTPS://Sub.BAD.com/de/1#x", None),
        (3, "http://shady.net", link("sub.bad.com")),
        (4, "http://fine.net/", None),
        (5, None, None),
        (6, "no host", ""),
        (7, "http://good.org", None),
    ]
    rules = [UrlRule("allow", "org"), UrlRule("block", "bad.com", "/de/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()}
    assert got == {
        1: ("good.org", "/a", "org/", "allow"),
        2: ("sub.bad.com", "/de/1", "bad.com/de/", "block"),
        3: ("shady.net", "", None, "block"),
        4: ("fine.net", "/", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("good.org", "", None, "allow"),
    }
