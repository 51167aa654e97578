"""Removal of repeated passages against a plain dictionary of windows."""

import random

from farelake.llm import passages
from farelake.llm.passages import remove_repeated_passages
from tests.llm.helpers import invented_text

SCHEMA = "doc_id bigint, text string, kept string"


def _plain(rows: list, window: int = 13) -> list:
    rows = [(2**63 - 1 if doc_id is None else doc_id, doc_id, (text or "").encode().split()) for doc_id, text, _ in rows]
    first: dict = {}
    for order, _, words in rows:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(order, first.get(key, order))
    out = []
    for order, doc_id, words in rows:
        gone = {i + k for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < order for k in range(window)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def _rows(seed: int) -> list:
    rnd, rows = random.Random(seed), []
    passages_ = [invented_text(900 + i, rnd.choice([12, 13, 14, 40, 90])) for i in range(8)]
    for doc_id in range(120):
        parts = [invented_text(doc_id, rnd.randrange(40))]
        for _ in range(rnd.randrange(4)):
            parts += [rnd.choice(passages_), invented_text(rnd.randrange(10**6), rnd.randrange(9))]
        rows.append((doc_id, "  \n".join(parts), "made up"))
    # Copies, near copies, repeats within one text, equal and missing ids, and odd white space.
    rows += [(200 + i, rows[i][1], None) for i in range(5)] + [(300, rows[3][1].upper(), ""), (301, None, ""), (302, "", ""), (303, " \t ", "")]
    rows += [(None, rows[7][1], ""), (None, passages_[4], ""), (5, passages_[4] + " x", ""), (5, passages_[4] + " x", "")]
    rows += [(-1, " ".join([passages_[5]] * 3), ""), (400, " ".join(["a"] * 30) + "\x0b" + "é " * 30, ""), (401, "é " * 3 + "é " * 30, "")]
    rnd.shuffle(rows)
    return rows


def test_removed_words_match_a_plain_search(spark, monkeypatch):
    rows = _rows(1)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in got), key=repr) == _plain(rows)
    # Tiny shards, so that common anchors are spread over several of them.
    for name in ("SHARD_ROWS", "HOT_ROWS", "HELD_STRETCHES"):
        monkeypatch.setattr(passages, name, 7)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in got), key=repr) == _plain(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
