"""Pipeline stages and helpers on rows with missing, repeated and clashing values."""

import random

import numpy as np

import corpus_pipeline
from farelake.llm.components import connected_components
from farelake.llm.host_trust import UrlRule, judge_urls
from farelake.llm.tokens import PieceEncoder, load_tokenizer, read_definition
from tests.llm.helpers import invented_text

SCHEMA = "doc_id bigint, text string, score string, Kept int, n_words int"


def test_one_row_of_each_group_stays(spark):
    copied, own, lone = (invented_text(seed, 60) for seed in (1, 2, 3))
    rows = [(1, copied, "a", 1, 1), (3, copied, "b", 2, 2), (3, own, "c", 3, 3), (None, copied, "d", 4, 4)]
    rows += [(7, lone, "e", 5, 5), (7, lone, "e", 5, 5), (None, own + " end", "f", 6, 6), (8, None, "g", 7, 7), (9, "", "h", 8, 8)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.score for r in kept) == ["a", "c", "e", "g", "h"]
    assert kept[0].asDict().keys() == {"doc_id", "text", "score", "Kept", "n_words"}


def test_filters_leave_other_columns_as_they_are(spark, sf001):
    rows = [(1, invented_text(5, 200, 10_000), "mine", -1, -2), (1, None, None, None, None), (None, "a " * 99, "x", 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in corpus_pipeline.drop_repetitive_texts(spark, docs, "").collect()] == rows[:1]
    good = corpus_pipeline.keep_good_texts(spark, docs, sf001)
    assert good.columns == docs.columns and set(map(tuple, good.collect())) <= set(rows)


def test_stages_on_an_empty_table(spark, sf001):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_components_equal_a_plain_search(spark):
    rnd = random.Random(8)
    nodes = rnd.sample(range(-(10**12), 10**12), 400)
    links = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(250)] + list(zip(nodes[:60], nodes[1:61])) + [(None, 1), (nodes[0], nodes[0])]
    root = {node: node for pair in links if None not in pair and pair[0] != pair[1] for node in pair}
    for _ in root:
        for a, b in links:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(9)).collect()
    assert len(got) == len(root) and {r.node: r.root for r in got} == root

    # More links than a task may hold are connected in turns.
    for links_a_task in (40, 200):
        turns = connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(9), links_a_task)
        assert sorted(turns.collect()) == sorted(got)


def test_few_links_take_few_tasks_however_many_partitions_hold_them(spark):
    # A chain in no order, each link in a partition of its own.
    nodes = random.Random(3).sample(range(10**6), 120)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a bigint, b bigint").repartition(120)
    context = spark.sparkContext
    context.setJobGroup("few links", "")
    try:
        got = connected_components(links).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {r.node: r.root for r in got} == dict.fromkeys(nodes, min(nodes))
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("few links") for stage in tracker.getJobInfo(job).stageIds}
    ran = [info.numCompletedTasks for stage in stages if (info := tracker.getStageInfo(stage))]
    assert 120 < sum(ran) < 4 * 120


def test_one_blocked_page_does_not_block_its_host(spark):
    rules = [UrlRule("allow", "good.test", "/a"), UrlRule("block", "good.test", "/b"), UrlRule("block", "bad.test", "/b")]
    urls = [f"http://good.test/a{i}" for i in range(10)] + ["http://good.test/b", "http://good.test/c"]
    urls += [f"http://bad.test/b{i}" for i in range(5)] + ["http://bad.test/c", None, "none"]
    pages = spark.createDataFrame([(i, url, "") for i, url in enumerate(urls)], "page_id int, url string, html string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert (verdicts[11], verdicts[17]) == ("allow", "block")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_pieces_encode_like_the_whole_tokenizer():
    tokenizer = load_tokenizer(read_definition(None))
    encoder = PieceEncoder(tokenizer, words=5, pieces=5)
    texts = ["It's <|endoftext|> 'S don't", "ÀÉß÷×ªºµ ŸÿÝ é", "İstanbul ΣΑΣ 中文字", "'''12ab!?’s <|x a1b2c3 %%%x", "", " \t\n", invented_text(4, 300)]
    for text in texts:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert encoder.encode(text.encode()) == ids
    assert encoder.encode(b"a\xff b") == encoder.encode("a� b".encode())
