"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from farelake.llm.spelling import WORD_PATTERN, group_spellings


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(texts: list) -> dict:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(run.translate(lower) for text in texts for run in re.findall(WORD_PATTERN, text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if _one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda o: (-counts[o], o), default=None) for word, others in near.items()}
    forms = {word: form if form and counts[form] >= 5 * counts[word] else None for word, form in best.items()}

    def root(word):
        while forms[word]:
            word = forms[word]
        return word

    return {w: (forms[w], root(w), n, len(near[w]), forms[w] and counts[forms[w]]) for w, n in counts.items()}


@pytest.mark.parametrize("filter_words", [1 << 22, 7])
def test_groups_match_all_pairs(spark, filter_words):
    rnd = random.Random(5)
    letters = "abÀéß"
    stems = ["".join(rnd.choice(letters) for _ in range(rnd.randint(6, 9))) for _ in range(12)]
    texts = []
    # Misspellings made up for the test: edits of edits, each rarer than what it comes from.
    for stem in stems:
        word, count = stem, 700
        while count >= 3:
            texts.append(" ".join([word] * count))
            place = rnd.randrange(len(word))
            word = word[:place] + rnd.choice(["", rnd.choice(letters), rnd.choice(letters) + word[place]]) + word[place + 1 :]
            count //= rnd.choice([2, 6])
    texts += ["BALLOON-balloon balloon,balloon1balloon", "baloon " * 5, None, "", "short " * 9, "ab" * 3000 + " ", "x" + "ab" * 3000]
    texts += ["ab" * 3000] * 5
    docs = spark.createDataFrame([(t, "word") for t in texts], "text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(docs, filter_words=filter_words).collect()}
    assert got == _plain(texts) and any(form for form, *_ in got.values())


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
