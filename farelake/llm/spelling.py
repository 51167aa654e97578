"""Grouping of spelling variants: each word points at the far more frequent word that is one edit away.

The words of the whole corpus are counted in Spark.  Every word then generates its
edits as hashes and looks them up in Bloom filters of the vocabulary, one filter
for each word length, whose 64-bit blocks answer with a single read.  Only edits
that a filter knows become strings and meet the vocabulary in an exact join.
"""

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.words import mix
from farelake.sources.checkpoints import materialize

# Words are runs of these letters; only A to Z are lower-cased.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
ALPHABET = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
MIN_LENGTH, MIN_COUNT, FORM_RATIO = 6, 5, 5

# One 8-byte block for each word: a broadcast holds the filters of at most this many words.
FILTER_WORDS = 1 << 22
_CELLS = 1 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def count_words(texts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): how often each word of ``texts`` (text) occurs, from ``min_length`` letters and ``min_count`` times on."""
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)).alias("run"))
    words = runs.where(F.char_length("run") >= min_length).select(F.translate("run", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _letter_hashes(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1 << 32))


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, positions, code points) of the words of each length, a bounded number of letters at a time."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        found = np.flatnonzero(lengths == length)
        for start in range(0, len(found), max(1, _CELLS // length)):
            at = found[start : start + max(1, _CELLS // length)]
            joined = "".join(words.take(pa.array(at)).to_pylist()).encode("utf-32-le")
            yield length, at, np.frombuffer(joined, dtype="<u4").reshape(-1, length)


def _sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter hashes times a power of their place, their running sums from 0 on, and the powers."""
    powers = np.full(codes.shape[1], _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.zeros((len(codes), codes.shape[1] + 1), dtype=np.uint64)
    np.cumsum(_letter_hashes(codes) * powers, axis=1, out=sums[:, 1:])
    return sums, powers


class LengthFilters:
    """Where the filter of each word length lies in one array of 64-bit blocks.

    ``parts`` gives, for each length, which of how many equal parts of its hashes this filter knows.
    """

    def __init__(self, counts: dict[int, int], parts: dict[int, tuple[int, int]]):
        self.parts, self.places, self.size = parts, {}, 0
        for length, (_, split) in parts.items():
            blocks = max(1, counts[length] // split)
            self.places[length] = (self.size, blocks)
            self.size += blocks

    def locate(self, length: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each hash belongs to this filter's part, its block, and the four bits it sets there."""
        (part, split), (first, blocks) = self.parts[length], self.places[length]
        hashes = mix(sums)
        bits = np.zeros(hashes.shape, dtype=np.uint64)
        for i in range(4):
            bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
        rest = hashes >> np.uint64(24)
        block = rest // np.uint64(split) % np.uint64(blocks)
        return rest % np.uint64(split) == part, block.astype(np.int64) + first, bits


def plan_filters(counts: dict[int, int], most: int = FILTER_WORDS) -> list[LengthFilters]:
    """Filters that together know all lengths, none for more than ``most`` words (hashes split evenly)."""
    rounds, parts, held = [], {}, 0
    for length, count in sorted(counts.items()):
        split = ceil(count / most)
        for part in range(split):
            if parts and (held + count // split > most or length in parts):
                rounds.append(parts)
                parts, held = {}, 0
            parts[length] = (part, split)
            held += count // split
    return [LengthFilters(counts, parts) for parts in [*rounds, parts] if parts]


def _fill(words: DataFrame, filters: LengthFilters) -> np.ndarray:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, codes in _by_length(batch.column("word")):
                own, block, bits = filters.locate(length, _sums(codes)[0][:, -1])
                yield pa.RecordBatch.from_arrays([pa.array(block[own]), pa.array(bits[own].view(np.int64))], ["block", "bits"])

    known = words.where(F.char_length("word").isin(list(filters.parts))).select("word")
    blocks = known.mapInArrow(place, "block bigint, bits bigint").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(filters.size, dtype=np.int64)
    filled[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return filled.view(np.uint64)


def _probe(words: DataFrame, filters: LengthFilters) -> DataFrame:
    """(word, n, edit): edits of ``words`` that the filters know.

    Being one edit apart goes both ways, so a word only loses letters and has letters replaced by later ones.
    """
    shared = words.sparkSession.sparkContext.broadcast(_fill(words, filters))
    letters = np.array([ord(letter) for letter in ALPHABET], dtype=np.uint32)

    def edits(length: int, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
        """(rows, places, new letter) of the edits to look up in the vocabulary."""
        sums, powers = _sums(codes)
        whole = sums[:, -1:]

        def known(length: int, hashes: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows, places = np.nonzero(open_)
            own, block, bits = filters.locate(length, hashes[rows, places])
            hit = own & (shared.value[block] & bits == bits)
            return rows[hit], places[hit]

        if length - 1 in filters.parts:
            # Of a run of equal letters, losing any gives the same word.
            open_ = np.ones(codes.shape, dtype=bool)
            open_[:, 1:] = codes[:, 1:] != codes[:, :-1]
            yield *known(length - 1, sums[:, :-1] + (whole - sums[:, 1:]) * _BASE_INVERSE, open_), ""
        if length in filters.parts:
            without = whole - np.diff(sums, axis=1)
            for letter in letters:
                yield *known(length, without + _letter_hashes(letter) * powers, codes < letter), chr(letter)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            for length, at, codes in _by_length(words):
                sources, found = [], []
                for rows, places, letter in edits(length, codes):
                    sources.append(at[rows])
                    for word, place in zip(words.take(pa.array(at[rows])).to_pylist(), places.tolist()):
                        found.append(word[:place] + letter + word[place + 1 :])
                hit = batch.take(pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *sources])))
                yield pa.RecordBatch.from_arrays([*hit.columns, pa.array(found, pa.string())], ["word", "n", "edit"])

    near = {length + more for length in filters.parts for more in (0, 1)}
    return words.where(F.char_length("word").isin(list(near))).select("word", "n").mapInArrow(probe, "word string, n bigint, edit string")


def near_words(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """(word, n, near, near_n): all pairs of different ``words`` (word, n) one inserted, deleted or replaced letter apart.

    Each pair is listed both ways.  One round serves up to ``filter_words`` words; larger vocabularies take
    several, so that the broadcast filters never grow beyond that.
    """
    counts = {row.length: row["count"] for row in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    pairs = words.sparkSession.createDataFrame([], "word string, n bigint, near string, near_n bigint")
    for filters in plan_filters(counts, filter_words):
        known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
        found = _probe(words, filters).withColumnRenamed("edit", "near").join(known, "near")
        pairs = pairs.union(materialize(found.select("word", "n", "near", "near_n")))
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the end of each chain of forms.

    Counts grow by ``ratio`` along a chain, which bounds its length; each turn doubles the distance covered.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(1 + max(0, log2(max(most, 1)) / log2(ratio))))):
        reached = materialize(reached)
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return reached


def group_spellings(
    texts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``texts`` (text) that is long and frequent enough.

    Of the words one edit away, the most frequent (ties: the first in code-point order) is the word's form if it is at
    least ``ratio`` times as frequent, else there is none.  ``root`` follows forms to the last.  Null and empty texts hold no words; repeated
    rows count each time.
    """
    words = materialize(count_words(texts, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words, filter_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    grouped = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.rank")).alias("form_n"),
    )
    grouped = materialize(grouped)
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(grouped.where("form is not null"), most, ratio)
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
