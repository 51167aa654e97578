"""Quality rules on repetition inside a text, from suffix arrays over words.

The suffixes of every text are sorted by prefix doubling, many texts at a
time.  Neighbours in the sorted order share the longest common prefixes, and
each prefix of at least ``min_words`` words is a maximal repeated passage.  The
union of all its occurrences gives the share of the text that is repeated.  Short
repeats are common in lists and set phrases; whole passages that come again are
not, so these have a stricter limit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.words import Texts, mix, sliced, split_texts, sum_by_text

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
PASSAGE_WORDS = 30
MAX_PASSAGE_SHARE = 0.2
MAX_LONGEST_REPEAT = 100

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "n_passage_words")


def _group_heads(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the index at which each one's run of equal keys begins."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def suffix_order(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted order of all suffixes, and their ranks by the first 1, 2, 4, ... symbols.

    Equal ranks in entry k mean that the first 2**k symbols are equal and
    present.  ``ends[i]`` is where the text that holds position i ends.
    """
    size = len(symbols)
    order = np.argsort(symbols)
    heads = _group_heads(symbols[order])
    rank = np.empty(size, dtype=np.int64)
    rank[order] = heads
    levels, step = [], 1
    # Only positions that still share their rank are sorted again.
    tied = np.bincount(heads, minlength=size)[heads] > 1 if size else np.zeros(0, dtype=bool)
    active = order[tied]
    while len(active):
        levels.append(rank.copy())
        after = active + step
        second = np.where(after < ends[active], rank[np.minimum(after, size - 1)] + 1, 0)
        keys = rank[active] * (size + 1) + second
        resort = np.argsort(keys, kind="stable")
        active, keys = active[resort], keys[resort]
        old = rank[active]
        slots = old + np.arange(len(active)) - _group_heads(old)
        order[slots] = active
        heads = _group_heads(keys)
        rank[active] = slots[heads]
        active = active[np.bincount(heads, minlength=len(active))[heads] > 1]
        step *= 2
    return order, levels


def longest_common_prefixes(order: np.ndarray, levels: list[np.ndarray], at_least: int) -> np.ndarray:
    """For each position, the longest prefix its suffix shares with another one; 0 if under ``at_least``."""
    size = len(order)
    longest = np.zeros(size, dtype=np.int64)
    floor = at_least.bit_length() - 1
    if len(levels) <= floor:
        return longest
    by_rank = levels[floor][order]
    pairs = np.flatnonzero(by_rank[1:] == by_rank[:-1])
    left, right = order[pairs], order[pairs + 1]
    shared = np.zeros(len(pairs), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = np.maximum(a, b) < size
        rank = levels[k]
        same = inside & (rank[np.minimum(a, size - 1)] == rank[np.minimum(b, size - 1)])
        shared += same.astype(np.int64) << k
    shared[shared < at_least] = 0
    np.maximum.at(longest, left, shared)
    np.maximum.at(longest, right, shared)
    return longest


def _covered_words(longest: np.ndarray, at_least: int, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words in the union of all repeats of ``at_least`` words or more."""
    found = np.flatnonzero(longest >= at_least)
    edges = np.zeros(len(longest) + 1, dtype=np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + longest[found], -1)
    return sum_by_text(np.cumsum(edges[:-1]) > 0, bounds)


def repeated_words(texts: Texts, min_words: int, passage_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words inside repeats of ``min_words`` or more, the longest repeat, and words inside repeated passages."""
    owner = texts.owner
    words = texts.hasher()(texts.starts, texts.ends)
    symbols = mix(words + owner.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order, levels = suffix_order(symbols, texts.bounds[1:][owner])
    longest = longest_common_prefixes(order, levels, min_words)
    most = np.zeros(len(texts.bounds) - 1, dtype=np.int64)
    np.maximum.at(most, owner, longest)
    return _covered_words(longest, min_words, texts.bounds), most, _covered_words(longest, passage_words, texts.bounds)


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines with a word in them that equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    begins = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    begins = begins[begins < len(texts.data)]
    stops = np.append(begins, len(texts.data))[1:]
    owner = np.searchsorted(texts.offsets, begins, side="right") - 1
    ends_in_break = texts.data[stops - 1] == 0x0A if len(stops) else np.zeros(0, dtype=bool)
    stops = stops - ends_in_break
    wordy = np.searchsorted(texts.starts, stops) > np.searchsorted(texts.starts, begins)
    begins, stops, owner = begins[wordy], stops[wordy], owner[wordy]
    keys = mix(texts.hasher()(begins, stops) + owner.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    distinct = owner[np.unique(keys, return_index=True)[1]]
    size = len(texts.bounds) - 1
    return np.bincount(owner, minlength=size) - np.bincount(distinct, minlength=size)


def _measures(texts: Texts, window: int, passage_words: int) -> list[np.ndarray]:
    repeated, longest, in_passages = repeated_words(texts, window, max(window, passage_words))
    # Bytes of the form 10xxxxxx continue a character that an earlier byte began.
    begins = (texts.data & 0xC0) != 0x80
    sums = np.zeros(len(begins) + 1, dtype=np.int64)
    np.cumsum(begins, out=sums[1:])
    letters = sum_by_text(sums[texts.ends] - sums[texts.starts], texts.bounds)
    symbols = sum_by_text(_SYMBOLS[texts.data], texts.offsets)
    return [texts.counts, letters, symbols, duplicate_lines(texts), repeated, longest, in_passages]


def judge_repetition(
    docs: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    passage_words: int = PASSAGE_WORDS,
    max_passage_share: float = MAX_PASSAGE_SHARE,
    max_longest_repeat: int = MAX_LONGEST_REPEAT,
) -> DataFrame:
    """``docs`` with repetition measures and verdicts appended; every row stays.

    A text fails the base rules with fewer than ``min_words`` words or more
    than ``max_repeated_percent`` percent of them in windows of ``window``
    words that occur again.  It is kept if it passes these, its repeated
    passages of ``passage_words`` words or more cover at most ``max_passage_share``
    of its words and none is longer than ``max_longest_repeat`` words.  A null or empty text has no
    words, so it fails.  Columns of ``docs`` named like a result column are
    replaced.  One narrow pass; nothing is shuffled.
    """
    added = [*_COLUMNS, "base_failed", "kept"]
    kept_columns = [c for c in docs.columns if c not in added]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in kept_columns]
        + [f"{c} bigint" for c in _COLUMNS]
        + ["base_failed boolean", "kept boolean"]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            columns = _measures(split_texts(batch.column(text)), window, passage_words)
            words, repeated, longest, in_passages = columns[0], columns[4], columns[5], columns[6]
            failed = (words < min_words) | (100 * repeated > max_repeated_percent * words)
            kept = ~failed & (in_passages <= max_passage_share * words) & (longest <= max_longest_repeat)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.int64()) for c in columns), pa.array(failed), pa.array(kept)],
                names=[*batch.schema.names, *added],
            )

    return docs.select(*(f"`{c}`" for c in kept_columns)).mapInArrow(judge, schema)
