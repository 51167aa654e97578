"""Removing passages that an earlier document has already: only the first one keeps them.

A window is a fixed number of consecutive words.  Equal windows share an anchor, the
run of a few words in them with the lowest hash, so anchors that occur once rule most
of the corpus out before any text moves.  The stretches of text around the other
anchors are compared window by window, which confirms the phrases that recur and the
first document with each.  Shards of these phrases are compiled into Aho-Corasick
automata, and the stretches of all documents stream through the automaton of their
shard, which locates every occurrence.
"""

import zlib
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.words import Texts, mix, sliced, split_texts
from farelake.sources.checkpoints import materialize

WINDOW_WORDS = 13
ANCHOR_WORDS = 6

SHARD_ROWS = 5_000
HELD_STRETCHES = 50_000
# Anchors with more than HOT_ROWS stretches and one in HOT_SHARE of all are spread over several shards; there are
# fewer than HOT_SHARE of them.
HOT_ROWS, HOT_SHARE = 5_000, 4096
FILTER_BITS = 26

_PLACES = np.random.default_rng(17).integers(1, 2**63, ANCHOR_WORDS, dtype=np.uint64) * 2 + 1
# Rows without an id come after all others.
_LAST = 2**63 - 1


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """A bit map of 2**FILTER_BITS bits in which all keys are set, and a few others by chance, for all tasks."""
    bit = F.col(column).bitwiseAND(2**FILTER_BITS - 1)
    words = keys.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits"))
    words, filled = words.toArrow(), np.zeros(2 ** (FILTER_BITS - 6), dtype=np.int64)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(filled)


def may_hold(keys_held: Broadcast, keys: np.ndarray) -> np.ndarray:
    filled = keys_held.value
    return filled[(keys & (2**FILTER_BITS - 1)) >> 6] >> (keys & 63) & 1 == 1


def _stretches(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first word, end) of each run of windows that share an anchor; every window lies in exactly one."""
    words, none = texts.hasher()(texts.starts, texts.ends), np.zeros(0, dtype=np.int64)
    if len(words) < window:
        return none, none, none
    anchors = np.zeros(len(words) - ANCHOR_WORDS + 1, dtype=np.uint64)
    for place, factor in enumerate(_PLACES):
        anchors += words[place : place + len(anchors)] * factor
    # The lowest of all anchors in a window, from minima over ever longer runs.
    anchors, reach, span = mix(anchors), 1, window - ANCHOR_WORDS + 1
    while reach < span:
        step = min(reach, span - reach)
        anchors, reach = np.minimum(anchors[:-step], anchors[step:]), reach + step
    at = np.arange(len(anchors))
    inside = at + window <= np.repeat(texts.bounds[1:], texts.counts)[: len(at)]
    at, anchors = at[inside], anchors[inside]
    if not len(at):
        return none, none, none
    heads = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)]))
    last = np.append(heads[1:], len(at)) - 1
    return anchors[heads].view(np.int64), at[heads], at[last] + window


def _anchors(docs: DataFrame, firsts: Broadcast, window: int) -> DataFrame:
    """(anchor) of every stretch of the documents that ``firsts`` may hold."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            batch = batch.filter(pa.array(may_hold(firsts, batch.column("key").to_numpy())))
            yield pa.RecordBatch.from_arrays([pa.array(_stretches(split_texts(batch.column("text")), window)[0])], ["anchor"])

    return docs.select("key", "text").mapInArrow(find, "anchor bigint")


def _candidates(texts: pa.RecordBatch, firsts: Broadcast, known: Broadcast, window: int) -> tuple[np.ndarray, ...]:
    """(anchor, id, key, start, phrase) of the stretches whose anchors may recur; words are joined by single blanks."""
    texts = texts.filter(pa.array(may_hold(firsts, texts.column("key").to_numpy())))
    split = split_texts(texts.column("text"))
    anchors, start, end = _stretches(split, window)
    hit = may_hold(known, anchors)
    anchors, start, end = anchors[hit], start[hit], end[hit]
    data = split.data.tobytes()
    phrases = [b" ".join(data[a:b].split()) for a, b in zip(split.starts[start].tolist(), split.ends[end - 1].tolist())]
    owner = np.searchsorted(split.bounds, start, side="right") - 1
    ids, keys = (texts.column(name).to_numpy()[owner] for name in ("id", "key"))
    return anchors, ids, keys, start - split.bounds[owner], phrases


def _windows(phrase: bytes, window: int) -> list[bytes]:
    words = phrase.split(b" ")
    return [b" ".join(words[start : start + window]) for start in range(len(words) - window + 1)]


def _contexts(docs: DataFrame, firsts: Broadcast, known: Broadcast, hot: dict[int, int], window: int) -> DataFrame:
    """(anchor, part, phrase, low, high): each stretch once per task, with the first and last document seen with it.

    Stretches of ``hot`` anchors are cut into windows, which are dealt to the anchor's parts by what they say.
    """
    def rows(held: dict) -> pa.RecordBatch:
        anchor, part, phrase = zip(*held) if held else ((), (), ())
        low, high = zip(*held.values()) if held else ((), ())
        columns = [pa.array(anchor, pa.int64()), pa.array(part, pa.int32()), pa.array(phrase, pa.binary()), pa.array(low, pa.int64()), pa.array(high, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "part", "phrase", "low", "high"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[int, int]] = {}
        for batch in sliced(batches):
            anchors, ids, _, _, phrases = _candidates(batch, firsts, known, window)
            for anchor, doc_id, phrase in zip(anchors.tolist(), ids.tolist(), phrases):
                parts = hot.get(anchor)
                for key in [(anchor, zlib.crc32(w) % parts, w) for w in _windows(phrase, window)] if parts else [(anchor, 0, phrase)]:
                    low, high = held.get(key, (doc_id, doc_id))
                    held[key] = min(low, doc_id), max(high, doc_id)
            if len(held) >= HELD_STRETCHES:
                yield rows(held)
                held = {}
        yield rows(held)

    return docs.mapInArrow(fold, "anchor bigint, part int, phrase binary, low bigint, high bigint")


def _recurring(contexts: DataFrame, window: int) -> DataFrame:
    """(anchor, phrase, owner): runs of windows that two or more documents hold, from ``owner``, the first of them.

    All windows of an anchor's part meet in one task, which holds one such group at a time.
    """

    def confirmed(group: list[tuple[bytes, int, int]]) -> Iterator[tuple[bytes, int]]:
        seen: dict[bytes, tuple[int, int]] = {}
        for phrase, low, high in group:
            for w in _windows(phrase, window):
                first, last = seen.get(w, (low, high))
                seen[w] = min(first, low), max(last, high)
        for phrase, low, _ in group:
            words, begin = phrase.split(b" "), None
            for start, w in enumerate([*_windows(phrase, window), b""]):
                first, last = seen.get(w, (low, low))
                if first == low and last > low:
                    # A window is listed once, with the first stretch of its owner.
                    seen[w] = low, low
                    begin = start if begin is None else begin
                elif begin is not None:
                    yield b" ".join(words[begin : start + window - 1]), low
                    begin = None

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("anchor", "part", "phrase", "low", "high")))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, bytes, int]] = []

        def report() -> pa.RecordBatch:
            columns = list(zip(*found)) or [(), (), ()]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64()))], ["anchor", "phrase", "owner"])

        for (anchor, _), rows in groupby(rows_of(batches), key=lambda row: row[:2]):
            group = [row[2:] for row in rows]
            if len(group) > 1 or group[0][1] < group[0][2]:
                found.extend((anchor, phrase, owner) for phrase, owner in confirmed(group))
            if len(found) >= 50_000:
                yield report()
        yield report()

    met = contexts.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return met.mapInArrow(confirm, "anchor bigint, phrase binary, owner bigint")


def _streamed(docs: DataFrame, firsts: Broadcast, known: Broadcast, window: int) -> DataFrame:
    """(anchor, id, key, start, phrase) of every stretch that may hold a recurring phrase."""
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            columns = _candidates(batch, firsts, known, window)
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types)], ["anchor", "id", "key", "start", "phrase"])

    return docs.mapInArrow(find, "anchor bigint, id bigint, key bigint, start int, phrase binary")


class PhraseFinder:
    """An automaton that finds all windows of some phrases; each distinct word is spelt with two letters of its own."""

    # First letters are never second ones, so phrases match at whole words only.
    _FIRSTS = 256

    def __init__(self, window: int):
        self._window, self._letters, self._automaton = window, {}, ahocorasick.Automaton()

    def _spell(self, word: bytes) -> str:
        known = self._letters.get(word)
        if known is None:
            high, low = divmod(len(self._letters), self._FIRSTS)
            known = self._letters[word] = chr(1 + low) + chr(1 + self._FIRSTS + high)
        return known

    def add(self, phrase: bytes, owner: int) -> None:
        text = "".join(map(self._spell, phrase.split(b" ")))
        for start in range(0, len(text) - 2 * self._window + 1, 2):
            self._automaton.add_word(text[start : start + 2 * self._window], owner)

    def finish(self) -> None:
        self._automaton.make_automaton()

    def find(self, stretch: bytes) -> list[tuple[int, int]]:
        """(first word, owner) of every known window in ``stretch``."""
        if not self._letters:
            return []
        letters = self._letters.get
        text = "".join([letters(word, "\0\0") for word in stretch.split(b" ")])
        return [((end + 1) // 2 - self._window, owner) for end, owner in self._automaton.iter(text)]


def _locate(window: int):
    """A task function: rows come by shard, phrases first; it reports spans of words that an earlier document has."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("shard", "id", "key", "start", "phrase")))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: list[tuple[int, int, int]] = []

        def report() -> pa.RecordBatch:
            columns = list(zip(*spans)) or [(), (), ()]
            spans.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["key", "start", "stop"])

        for _, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            finder, streaming, last, found = PhraseFinder(window), False, None, []
            for _, doc_id, key, start, phrase in rows:
                if key is None:
                    finder.add(phrase, doc_id)
                    continue
                if not streaming:
                    finder.finish()
                    streaming = True
                if phrase != last:
                    last, found = phrase, finder.find(phrase)
                stop = -1
                for first in [start + at for at, owner in found if owner < doc_id]:
                    if first <= stop:
                        spans[-1] = (key, spans[-1][1], first + window)
                    else:
                        spans.append((key, first, first + window))
                    stop = first + window
                if len(spans) >= 100_000:
                    yield report()
        yield report()

    return locate


def _changed(docs: DataFrame, keys: Broadcast) -> DataFrame:
    """The rows of ``docs`` whose key ``keys`` may hold."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield batch.filter(pa.array(may_hold(keys, batch.column("key").to_numpy())))

    return docs.mapInArrow(choose, docs.schema)


def _strip(window: int, changed: Broadcast | None = None):
    """A task function for the words, the removed words and what is left of each text, given its spans.

    It leaves out rows whose key ``changed`` may hold.
    """

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            if changed is not None:
                batch = batch.filter(pa.array(~may_hold(changed, batch.column("key").to_numpy())))
            texts, spans = split_texts(batch.column("text")), batch.column("spans")
            change = np.zeros(len(texts.starts) + 1, dtype=np.int64)
            row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            # Copies of a text shorter than a window stay.
            long = texts.counts[row] >= window
            for field, step in (("start", 1), ("stop", -1)):
                place = spans.flatten().field(field).to_numpy(zero_copy_only=False).astype(np.int64)
                np.add.at(change, np.minimum(texts.bounds[row] + place, texts.bounds[row + 1])[long], step)
            stays = np.cumsum(change[:-1]) == 0
            kept = np.concatenate([[0], np.cumsum(stays)])[texts.bounds]
            data, left = texts.data.tobytes(), []
            words = [data[start:end] for start, end in zip(texts.starts[stays].tolist(), texts.ends[stays].tolist())]
            for start, end in zip(kept.tolist(), kept[1:].tolist()):
                left.append(b" ".join(words[start:end]))
            columns = [batch.column("doc_id"), pa.array(texts.counts), pa.array(texts.counts - np.diff(kept)), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return strip


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and ``kept``, the words left, joined by blanks.

    A word goes if a window of ``window`` words around it also starts in a document with a smaller doc_id.  Words are
    compared as they are.  Null and empty texts have no words.  Rows with equal ids do not count as earlier
    than each other, and rows without an id come after all others.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("id"), _row_key().alias("key"), "text")
    # Whole copies of an earlier text are settled at once and take no part in the search.
    digests = rows.where("text is not null").select("id", "key", F.xxhash64("text").alias("a"), F.crc32("text").alias("b"))
    earliest = materialize(digests.groupBy("a", "b").agg(F.min("id").alias("first"), F.min_by("key", "id").alias("key"), F.max("id").alias("last")))
    copies = digests.join(earliest.where("first < last").select("a", "b", "first"), ["a", "b"]).where("id > first")
    copies = copies.select("key", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("stop"))
    firsts = key_filter(earliest, "key")

    anchors = materialize(_anchors(rows, firsts, window).groupBy("anchor").count().where("count > 1"))
    total = anchors.agg(F.sum("count")).first()[0] or 0
    most = max(HOT_ROWS, total // HOT_SHARE)
    hot = {r.anchor: -(-r["count"] // most) for r in anchors.where(F.col("count") > most).collect()}
    known = key_filter(anchors, "anchor")

    phrases = materialize(_recurring(_contexts(rows, firsts, known, hot, window), window))
    shards = 1 + (phrases.count() + total) // SHARD_ROWS
    shard = lambda part: F.pmod(F.xxhash64("anchor", part.cast("int")), F.lit(shards)).cast("int").alias("shard")
    spread_out = F.broadcast(docs.sparkSession.createDataFrame(list(hot.items()), "anchor bigint, parts int"))
    parts = F.coalesce("parts", F.lit(1))
    spread = phrases.join(spread_out, "anchor", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    listed = spread.select(shard(F.col("part")), F.col("owner").alias("id"), F.lit(None).cast("bigint").alias("key"), F.lit(None).cast("int").alias("start"), "phrase")
    streamed = _streamed(rows, firsts, known, window).join(spread_out, "anchor", "left")
    streamed = streamed.select(shard(F.pmod("key", parts)), "id", "key", "start", "phrase")
    met = listed.union(streamed).repartition("shard").sortWithinPartitions("shard", F.col("key").isNotNull(), "phrase")
    spans = met.mapInArrow(_locate(window), "key bigint, start int, stop int").union(copies)
    spans = materialize(spans.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    # Only texts that lose words move to their spans.
    texts, changed = docs.withColumn("key", _row_key()), key_filter(spans, "key")
    moved = _changed(texts, changed).join(spans, "key", "left")
    whole = texts.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept binary"
    return moved.mapInArrow(_strip(window), schema).union(whole.mapInArrow(_strip(window, changed), schema))
