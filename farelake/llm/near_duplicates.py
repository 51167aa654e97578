"""Exact Jaccard join of word-shingle sets, reported as groups of linked documents.

Two documents link when their sets of five-word shingles reach the threshold.
The join never lists all pairs of a group of copies:

1. Documents with equal sets become one node.
2. Each node is compared with the two leaders of every min-hash bucket it falls in.
   Linked sets end up in one class at a cost linear in their number.  Classes that
   resemble the same leader, linked with it or not, form a family.
3. An index of rare shingles finds all candidates between families.  Its lists hold
   families with their set sizes and positions, so a list of one family is skipped
   whole, as are entries whose size or position rules a link out.  What is left are
   pairs of families that might touch.
4. These pairs, and the classes within each family, are decided by exact
   intersections of blocks of members.  The counts of a set are derived from those of
   the set before it, which differs in a few shingles only.

Steps 2 and 4 test whole sets; step 3 alone decides what may be skipped, and only
skips what cannot reach the threshold.  Many versions of one text that stay just
under the threshold to each other are one family, so they cost no row for each pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.components import connected_components
from farelake.llm.words import Texts, mix, release_memory, sliced, split_texts
from farelake.sources.checkpoints import materialize

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75

LEADERS = 12
# Sets this similar to a leader join its family.  It affects speed only.
FAMILY_PERCENT = 35
# Larger blocks repeat the sets of a large family less often; a task holds one block at a time.
TARGET_BLOCK, QUERY_BLOCK = 512, 512
# The order of shingles affects speed only; the most common ones are put last.
COMMON_SHINGLES = 1 << 18
COUNTED_AT_ONCE = 1 << 20
FILTER_BITS = 23
PAIRS_HELD = 1 << 20

_PLACES = np.random.default_rng(5).integers(1, 2**63, 2 * LEADERS + 2, dtype=np.uint64) * 2 + 1


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text by text, and where each text's begin.

    Words are compared with A-Z in lower case.  A text of one to four words is a single shingle.
    """
    words = texts.hasher(lower=True)(texts.starts, texts.ends)
    counts = texts.counts
    made = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    cuts = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(texts.bounds[:-1] - cuts[:-1], made) + np.arange(cuts[-1])
    last = np.repeat(texts.bounds[1:], made)
    hashes = np.zeros(cuts[-1], dtype=np.uint64)
    for place in range(SHINGLE_WORDS):
        at = first + place
        present = at < last
        hashes += np.where(present, words[np.minimum(at, max(len(words) - 1, 0))], 0) * _PLACES[place] if len(words) else 0
    return mix(hashes), cuts


def distinct_sorted(hashes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's hashes and drop repeats."""
    hashes = hashes.copy()
    for start, stop in zip(cuts.tolist(), cuts[1:].tolist()):
        hashes[start:stop].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[cuts[:-1][cuts[:-1] < len(hashes)]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[cuts]


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[cuts[1:]] - sums[cuts[:-1]]


def set_digests(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One 64-bit digest per set, whatever the order of its members."""
    return mix(_sums(hashes, cuts) ^ mix(_sums(mix(hashes ^ _PLACES[-1]), cuts))).view(np.int64)


def _nodes(docs: DataFrame) -> DataFrame:
    """Per text: doc_id, set size, node and min-hash values; and rows that count common shingles.

    A count row has a null doc_id, the shingle as its node and its count as a negative size.
    """
    schema = "doc_id bigint, size bigint, node bigint, buckets array<bigint>"

    def count_common(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(parts), return_counts=True)
        common = counts >= 4
        size = int(common.sum())
        columns = [pa.nulls(size, pa.int64()), pa.array(-counts[common]), pa.array(found[common].view(np.int64)), pa.nulls(size, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "node", "buckets"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in sliced(batches):
            hashes, cuts = distinct_sorted(*shingles(split_texts(batch.column("text"))))
            sizes = np.diff(cuts)
            filled = np.flatnonzero(sizes)
            buckets = np.zeros((batch.num_rows, LEADERS), dtype=np.int64)
            for i in range(LEADERS if len(filled) else 0):
                # Multiplying by an odd number reorders all hashes.  A bucket needs the lowest hash of two orders,
                # so that few sets of low similarity meet.
                first, second = (np.minimum.reduceat(hashes * _PLACES[2 * i + k], cuts[:-1][filled]) for k in (0, 1))
                buckets[filled, i] = mix(mix(first + np.uint64(i)) + second).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(set_digests(hashes, cuts)),
                    pa.FixedSizeListArray.from_arrays(pa.array(buckets.ravel()), LEADERS).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "size", "node", "buckets"],
            )
            parts.append(hashes)
            held += len(hashes)
            if held >= COUNTED_AT_ONCE:
                yield count_common(parts)
                parts, held = [], 0
        if parts:
            yield count_common(parts)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(describe, schema)


def _common_shingles(nodes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, sorted, with the bit length of their counts; at most COMMON_SHINGLES."""
    counts = nodes.where("doc_id is null and size < 0").groupBy("node").agg((-F.sum("size")).alias("count"))
    top = counts.orderBy(F.desc("count"), "node").limit(COMMON_SHINGLES).toArrow()
    found = top["node"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], np.log2(top["count"].to_numpy()[order]).astype(np.uint64) + np.uint64(1)


def _indexed(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of its rarest shingles a set lists in the index.

    A twentieth of the set more than the least keeps long texts apart that have only a passage in common.
    """
    return size - (percent * size + 99) // 100 + size // 20 + 1


def _required(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Index entries that sets of sizes a and b share at least if they link.

    Of the set whose entries end first in the order of all shingles, the other one lists every common entry.
    """
    common = -(-percent * (a + b) // (100 + percent))
    return common + np.minimum(_indexed(a, percent) - a, _indexed(b, percent) - b)


def _postings(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """Index entries (shingle, node, size, position) of each set's rarest shingles.

    Two linked sets share ``_required`` of their first ``_indexed`` shingles in any fixed order of all shingles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (found, weights), seen = shared.value, set()
        for batch in sliced(batches):
            hashes, cuts = distinct_sorted(*shingles(split_texts(batch.column("text"))))
            nodes = set_digests(hashes, cuts)
            ranked = hashes >> np.uint64(6)
            if len(found):
                at = np.minimum(np.searchsorted(found, hashes), len(found) - 1)
                hit = found[at] == hashes
                ranked[hit] |= weights[at[hit]] << np.uint64(58)
            sizes = np.diff(cuts)
            # A task lists equal sets once.
            fresh = np.array([n not in seen and not seen.add(n) for n in nodes.tolist()], dtype=bool)
            kept = np.where(fresh & (sizes > 0), _indexed(sizes, percent), 0)
            for start, stop, wanted in zip(cuts.tolist(), cuts[1:].tolist(), kept.tolist()):
                if wanted:
                    ranked[start:stop].sort()
            ends = np.cumsum(kept)
            position = np.arange(ends[-1]) - np.repeat(ends - kept, kept)
            columns = [ranked[np.repeat(cuts[:-1], kept) + position].view(np.int64), np.repeat(nodes, kept), np.repeat(sizes, kept).astype(np.int32), position.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "node", "size", "position"])

    return docs.select("text").mapInArrow(index, "shingle bigint, node bigint, size int, position int")


def _by_run(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted record batches so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and keys[0] != held[-1].column(key)[-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
    held.clear()
    release_memory()


def _shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the entries of shingles that two or more different sets list."""
    for table in _by_run(batches, "shingle"):
        keys, nodes = table["shingle"].to_numpy(), table["node"].to_numpy()
        follows = np.zeros(len(keys) + 1, dtype=bool)
        follows[1:-1] = (keys[1:] == keys[:-1]) & (nodes[1:] != nodes[:-1])
        keep = follows[1:] | follows[:-1]
        yield from table.filter(pa.array(keep)).combine_chunks().to_batches()


def _family_pairs(percent: int):
    """A task function that turns sorted index lists into pairs of families that may link.

    Each pair comes with the shingles it shares here and the number it must share in all lists.
    """

    def may_link(size, position, i, j):
        needed = -(-percent * (size[i] + size[j]) // (100 + percent))
        left = np.minimum(size[i] - position[i], size[j] - position[j])
        return np.minimum(position[i], position[j]) + left >= needed

    def pairs_of(table: pa.Table) -> np.ndarray:
        keys, families, size, position = (table[c].to_numpy().astype(np.int64) for c in ("shingle", "family", "size", "position"))
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        lengths = np.diff(np.append(heads, len(keys)))
        hits = []

        def report(i: np.ndarray, j: np.ndarray) -> None:
            a, b = families[i], families[j]
            hits.append(np.stack([keys[j], np.minimum(a, b), np.maximum(a, b), _required(size[i], size[j], percent)]))

        # Long lists: the largest family is compared with the others only, never with itself.
        for head, length in zip(heads[lengths > 64].tolist(), lengths[lengths > 64].tolist()):
            own = families[head : head + length]
            names, counts = np.unique(own, return_counts=True)
            if len(names) < 2:
                continue
            others = head + np.flatnonzero(own != names[np.argmax(counts)])
            entries = np.arange(head, head + length)
            for i in others.tolist():
                # Lists are sorted by size, so the entries a set can link with lie side by side.
                low = np.searchsorted(size[head : head + length], -(-percent * size[i] // 100))
                high = np.searchsorted(size[head : head + length], 100 * size[i] // percent, side="right")
                j = entries[low:high]
                j = j[(families[j] != families[i]) & may_link(size, position, i, j)]
                report(np.full(len(j), i), j)
        open_, apart = np.flatnonzero(np.repeat(lengths <= 64, lengths)), 0
        while len(open_):
            apart += 1
            open_ = open_[open_ + apart < len(keys)]
            other = open_ + apart
            # Sizes grow along a list: once too large for an entry, all later ones are too.
            near = (keys[open_] == keys[other]) & (percent * size[other] <= 100 * size[open_])
            open_, other = open_[near], other[near]
            hit = (families[open_] != families[other]) & may_link(size, position, open_, other)
            report(open_[hit], other[hit])
        if not hits:
            return np.zeros((4, 0), dtype=np.int64)
        key, a, b, required = np.concatenate(hits, axis=1)
        # Each shingle counts once for a pair of families.
        order = np.lexsort((key, b, a))
        key, a, b, required = key[order], a[order], b[order], required[order]
        fresh = np.ones(len(a), dtype=np.int64)
        fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (key[1:] != key[:-1])
        return summed([np.stack([a, b, fresh, required])])

    def summed(parts: list[np.ndarray]) -> np.ndarray:
        """One column for each pair: its shared shingles, and the smallest requirement of its members."""
        a, b, shared, required = np.concatenate(parts, axis=1)
        if not len(a):
            return np.zeros((4, 0), dtype=np.int64)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        heads = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        return np.stack([a[heads], b[heads], np.add.reduceat(shared[order], heads), np.minimum.reduceat(required[order], heads)])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        row = lambda pairs: pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], ["query", "target", "shared", "required"])
        for table in _by_run(batches, "shingle"):
            parts.append(pairs_of(table))
            held += parts[-1].shape[1]
            if held >= PAIRS_HELD:
                parts = [summed(parts)]
                held = parts[0].shape[1]
                if held >= PAIRS_HELD // 2:
                    yield row(parts[0])
                    parts, held = [], 0
        if parts:
            yield row(summed(parts))

    return pair


def _requests(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Which sets meet in which block, to decide pairs (query, target) of families.

    ``members`` has (family, class, node, members, main): the nodes of each family, their number and the
    family's largest class.  A family paired with itself asks for all but that class, whose sets are linked
    already.  A block holds about TARGET_BLOCK sets of one target and QUERY_BLOCK sets of its queries.
    """
    queries = pairs.join(members.withColumnRenamed("family", "query"), "query").where("query <> target or class <> main")
    shape = queries.groupBy("target").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks"))
    sizes = members.select(F.col("family").alias("target"), F.ceil(F.col("members") / TARGET_BLOCK).cast("int").alias("target_blocks")).distinct()
    shape = materialize(shape.join(sizes, "target"))
    part = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    asked = queries.join(shape, "target").select("node", "class", "target", F.lit(True).alias("asks"), part("query_blocks").alias("q"), every("target_blocks").alias("t"))
    known = members.withColumnRenamed("family", "target").join(shape, "target")
    known = known.select("node", "class", "target", F.lit(False).alias("asks"), every("query_blocks").alias("q"), part("target_blocks").alias("t"))
    return asked.union(known).select("node", "class", "asks", F.xxhash64("target", "q", "t").alias("block"))


def _needed_sets(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """(node, shingles) of the sets that ``requests`` names, with few others.

    A bit map of 2**FILTER_BITS bits, one or more for each node asked for, keeps most
    other sets out of the shuffle.  The join that follows is exact.
    """
    bit = F.col("node").bitwiseAND(2**FILTER_BITS - 1)
    words = (
        requests.groupBy(F.shiftright(bit, 5).alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(node & 31 as int))")).alias("bits"))
        .toArrow()
    )
    wanted = np.zeros(2 ** (FILTER_BITS - 5), dtype=np.int64)
    wanted[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = shared.value, set()
        for batch in sliced(batches):
            hashes, cuts = distinct_sorted(*shingles(split_texts(batch.column("text"))))
            nodes = set_digests(hashes, cuts)
            hit = np.flatnonzero(bits[(nodes & (2**FILTER_BITS - 1)) >> 5] >> (nodes & 31) & 1)
            hit = [i for i in hit.tolist() if nodes[i] not in seen and not seen.add(nodes[i])]
            sets = [hashes[cuts[i] : cuts[i + 1]].tobytes() for i in hit]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[hit]), pa.array(sets, pa.binary())], ["node", "shingles"])

    return docs.select("text").mapInArrow(gather, "node bigint, shingles binary")


def _decide(percent: int, family_percent: int | None):
    """A task function that intersects the sets of each block and reports links (a, b) of classes.

    With ``family_percent``, a set without links is reported with the first class that it resembles that much.
    """

    def links_of(table: pa.Table) -> Iterator[tuple[int, int, bool]]:
        asks, classes = table["asks"].to_numpy(), table["class"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
        known = np.flatnonzero(~asks)
        if not len(known) or len(known) == len(sets):
            return
        sizes, names = np.array([len(sets[i]) for i in known]), classes[known]
        pool = np.concatenate([sets[i] for i in known])
        order = np.argsort(pool, kind="stable")
        pool, owner = pool[order], np.repeat(np.arange(len(known)), sizes)[order]

        def held(hashes: np.ndarray) -> np.ndarray:
            """How many of the hashes each known set has."""
            low, high = np.searchsorted(pool, hashes), np.searchsorted(pool, hashes, side="right")
            runs = high - low
            return np.bincount(owner[np.repeat(high - np.cumsum(runs), runs) + np.arange(runs.sum())], minlength=len(known))

        joined: dict[int, int] = {}

        def root(name: int) -> int:
            while name in joined:
                name = joined[name]
            return name

        last, common = np.zeros(0, dtype=np.uint64), np.zeros(len(known), dtype=np.int64)
        for i in np.flatnonzero(asks).tolist():
            own, name = sets[i], int(classes[i])
            at = np.searchsorted(last, own)
            stays = np.append(last, np.uint64(0))[at] == own
            stays &= at < len(last)
            gone = np.ones(len(last), dtype=bool)
            gone[at[stays]] = False
            fresh, gone = own[~stays], last[gone]
            common = common + held(fresh) - held(gone) if len(fresh) + len(gone) < len(own) else held(own)
            last, union = own, sizes + len(own) - common
            linked = set(names[100 * common >= percent * union].tolist()) - {name}
            for other in linked:
                # Links that follow from earlier ones of the block are left out.
                a, b = root(name), root(other)
                if a != b:
                    joined[a] = b
                    yield name, other, True
            if family_percent and not linked:
                alike = names[(100 * common >= family_percent * union) & (names != name)]
                if len(alike):
                    yield name, int(alike.min()), False

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_run(batches, "block"):
            found = []
            blocks = table["block"].to_numpy()
            heads = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]])).tolist()
            for start, stop in zip(heads, [*heads[1:], len(blocks)]):
                found += links_of(table.slice(start, stop - start))
            a, b, linked = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    return decide


def _links(docs: DataFrame, pairs: DataFrame, members: DataFrame, percent: int, family_percent: int | None = None) -> DataFrame:
    """Classes (a, b) of the paired families (query, target) that link, or else resemble each other."""
    requests = materialize(_requests(pairs, members))
    met = _needed_sets(docs, requests).join(requests, "node").select("block", "class", "asks", "shingles")
    met = met.repartition("block").sortWithinPartitions("block", "class")
    return met.mapInArrow(_decide(percent, family_percent), "a bigint, b bigint, linked boolean")


def _families(tested: DataFrame, nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, class, family) of ``nodes``: each class joins the smallest class it was found to resemble.

    Families only decide which sets are compared together.  Two steps towards smaller
    classes gather the versions of a text; going on would chain unlike texts together.
    """
    named = lambda end: classes.select(F.col("node").alias(end), F.col("root").alias(f"{end}_class"))
    ends = tested.where("not linked").join(named("a"), "a", "left").join(named("b"), "b", "left")
    ends = ends.select(F.coalesce("a_class", "a").alias("class"), F.coalesce("b_class", "b").alias("other"))
    step = materialize(ends.groupBy("class").agg(F.least("class", F.min("other")).alias("family")))
    further = step.select(F.col("class").alias("family"), F.col("family").alias("further"))
    step = step.join(further, "family", "left").select("class", F.coalesce("further", "family").alias("family"))
    known = nodes.join(classes, "node", "left").select("node", F.coalesce("root", "node").alias("class"))
    return known.join(step, "class", "left").select("node", "class", F.coalesce("family", "class").alias("family"))


def duplicate_groups(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included.  Null, empty and wordless texts have no shingles and link with
    nothing.  A row with a null doc_id is grouped like any other; its component
    is null only if no linked row has an id.  Links hold for sets whose
    intersection is at least ``percent`` percent of their union.
    """
    described = materialize(_nodes(docs))
    rows = described.where("size >= 0").select("doc_id", "size", "node", "buckets")
    nodes = rows.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
    nodes = materialize(nodes)

    buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    # Two leaders a bucket: a group whose first leader is an outlier still meets another one.
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    leaders = materialize(leaders.select("bucket", F.explode(F.array("low", "high")).alias("target")))
    near = buckets.join(leaders, "bucket").where("node <> target").select(F.col("node").alias("query"), "target").distinct()
    near = materialize(near)
    tried = near.select("query").union(near.select("target")).distinct().withColumnRenamed("query", "node")
    alone = tried.select(F.col("node").alias("family"), F.col("node").alias("class"), "node", F.lit(1).alias("members"), F.col("node").alias("main"))
    tested = materialize(_links(docs, near, alone, percent, FAMILY_PERCENT))
    classes = materialize(connected_components(tested.where("linked")))
    families = materialize(_families(tested, tried, classes))

    entries = _postings(docs, _common_shingles(described), percent).repartition("shingle").sortWithinPartitions("shingle", "node")
    entries = entries.mapInArrow(_shared_entries, "shingle bigint, node bigint, size int, position int")
    lists = (
        entries.join(families, "node", "left")
        .select("shingle", F.coalesce("family", "node").alias("family"), "size", "position")
        .distinct()
        .repartition("shingle")
        .sortWithinPartitions("shingle", "size")
    )
    pairs = lists.mapInArrow(_family_pairs(percent), "query bigint, target bigint, shared bigint, required bigint")
    pairs = pairs.groupBy("query", "target").agg(F.sum("shared").alias("shared"), F.min("required").alias("required"))
    pairs = materialize(pairs.where("shared >= required").select("query", "target"))
    counts = families.groupBy("family", "class").agg(F.count("*").alias("size")).groupBy("family")
    counts = materialize(counts.agg(F.sum("size").alias("members"), F.max_by("class", F.struct("size", "class")).alias("main"), F.count("*").alias("classes")))
    within = counts.where("classes > 1").select(F.col("family").alias("query"), F.col("family").alias("target"))
    touched = pairs.select("query").union(pairs.select("target")).union(within.select("query")).distinct().withColumnRenamed("query", "family")
    members = touched.join(families.join(counts, "family"), "family", "left").select(
        "family",
        F.coalesce("class", "family").alias("class"),
        F.coalesce("node", "family").alias("node"),
        F.coalesce("members", F.lit(1)).alias("members"),
        F.coalesce("main", "family").alias("main"),
    )
    members = materialize(members)
    # The family with more members is the target, so its sets are indexed once for all queries.
    sizes = members.select("family", "members").distinct()
    pairs = pairs.join(sizes.toDF("query", "own"), "query").join(sizes.toDF("target", "other"), "target")
    swap = F.col("own") > F.col("other")
    pairs = pairs.select(F.when(swap, F.col("target")).otherwise(F.col("query")).alias("query"), F.when(swap, F.col("query")).otherwise(F.col("target")).alias("target"))
    merged = connected_components(_links(docs, materialize(pairs.union(within)), members, percent)).toDF("class", "top")

    roots = (
        nodes.select("node", "doc_id")
        .join(classes, "node", "left")
        .select("node", "doc_id", F.coalesce("root", "node").alias("class"))
        .join(merged, "class", "left")
        .select("node", "doc_id", F.coalesce("top", "class").alias("top"))
    )
    roots = materialize(roots)
    smallest = materialize(roots.groupBy("top").agg(F.min("doc_id").alias("component_id")))
    named = materialize(roots.join(smallest, "top").select("node", "component_id"))
    empty = rows.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    filled = rows.where("size > 0").join(named, "node").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return filled.union(empty)
