"""Plain-Python answers that the distributed operators are compared with."""

import random
from collections import Counter, defaultdict

import numpy as np


def component_ids(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """doc_id -> (shingle count, smallest linked doc_id), by comparing all pairs that share a shingle."""
    sets, holders, parent = {}, defaultdict(list), {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        own = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[doc_id] = doc_id
        for other, common in Counter(o for s in own for o in holders[s]).items():
            if 100 * common >= 75 * (len(own) + len(sets[other]) - common):
                parent[max(root(doc_id), root(other))] = min(root(doc_id), root(other))
        for shingle in own:
            holders[shingle].append(doc_id)
        sets[doc_id] = own
    return {doc_id: (len(own), root(doc_id)) for doc_id, own in sets.items()}


def repetition(text: str | None) -> tuple[int, ...]:
    """Words, letters, symbols, repeated lines, words in repeated windows, longest repeat, words in repeated passages."""
    words = (text or "").encode().split()
    count = len(words)

    def covered(size):
        windows = defaultdict(list)
        for i in range(count - size + 1):
            windows[tuple(words[i : i + size])].append(i)
        return len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(size)})

    longest = 0
    for i in range(count):
        for j in range(i + 1, count):
            k = 0
            while j + k < count and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k)
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    letters = sum(len(w.decode()) for w in words)
    symbols = sum((text or "").count(s) for s in "#*$%&|<>")
    return count, letters, symbols, len(lines) - len(set(lines)), covered(8), longest if longest >= 8 else 0, covered(30)


def neighbours(ids: np.ndarray, vectors: np.ndarray, query: int, count: int) -> list[int]:
    scores = (vectors * vectors[query]).sum(axis=1)
    scores[query] = -np.inf
    return ids[np.lexsort((ids, -scores))[: min(count, len(ids) - 1)]].tolist()


def invented_text(seed: int, words: int, vocabulary: int = 400) -> str:
    """Random words made up for a test."""
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(words))
