"""How close texts are to a target domain, by cross-entropy difference.

Two bigram models of tokens, one of the target texts and one of the whole corpus,
share one vocabulary, order and smoothing.  A text's score is its mean loss per
token under the target model less that under the corpus model: the lower, the
closer to the target.

The bigrams of both are counted in one table, which grows with the corpus and
stays distributed.  Documents are held in blocks; the distinct bigrams of a block
are joined to the table, and their counts go back to the block to score its texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.tokens import WordEncoder, load_tokenizer, read_definition
from farelake.llm.words import sliced
from farelake.sources.checkpoints import materialize

BLOCK_TOKENS = 4 << 20

_PARTITION_SHIFT = 33
_MODELS = ("target", "corpus")


def encode_blocks(docs: DataFrame, definition: str, block_tokens: int) -> DataFrame:
    """(block, doc_ids, sizes, ids): the compressed token ids of about ``block_tokens`` tokens' worth of texts a row."""

    def row(block: int, doc_ids: list, coded: list[bytes]) -> pa.RecordBatch:
        sizes = [len(c) // 4 for c in coded]
        packed = pa.compress(b"".join(coded), codec="zstd", asbytes=True)
        columns = [pa.array([block]), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([packed], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["block", "doc_ids", "sizes", "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(load_tokenizer(definition))
        block = TaskContext.get().partitionId() << _PARTITION_SHIFT
        doc_ids, coded, held = [], [], 0
        for batch in sliced(batches):
            doc_ids += batch.column("doc_id").to_pylist()
            texts = [text or b"" for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            encoder.learn(texts)
            coded += map(encoder.encode, texts)
            held += sum(map(len, coded[-len(texts) :])) // 4
            if held >= block_tokens:
                yield row(block, doc_ids, coded)
                block, doc_ids, coded, held = block + 1, [], [], 0
        if coded:
            yield row(block, doc_ids, coded)

    return docs.mapInArrow(encode, "block bigint, doc_ids array<bigint>, sizes array<bigint>, ids binary")


def _bigrams(sizes: np.ndarray, packed: bytes) -> np.ndarray:
    """The bigram that ends at each token: the token before plus one, or 0 at a text's start, in the upper half."""
    size = int(sizes.sum())
    ids = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd"), dtype="<u4").astype(np.int64) if size else np.zeros(0, np.int64)
    before = np.zeros(size, dtype=np.int64)
    before[1:] = ids[:-1] + 1
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return before << 32 | ids


def count_bigrams(blocks: DataFrame) -> DataFrame:
    """(block, bigram, n) for the distinct bigrams of each block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, packed in zip(*(batch.column(c) for c in ("block", "sizes", "ids"))):
                found, n = np.unique(_bigrams(sizes.values.to_numpy(), packed.as_py()), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block.as_py())), pa.array(found), pa.array(n)], ["block", "bigram", "n"])

    return blocks.select("block", "sizes", "ids").mapInArrow(count, "block bigint, bigram bigint, n bigint")


class BigramModel:
    """Witten-Bell smoothing: a context with many different successors trusts the single tokens more.

    Holds one number per token of the vocabulary; bigram counts are passed in.
    """

    def __init__(self, tokens: np.ndarray, contexts: np.ndarray, successors: np.ndarray):
        kinds, total, uniform = np.count_nonzero(tokens), tokens.sum(), 1 / len(tokens)
        self.single = (tokens + kinds * uniform) / (total + kinds) if total else np.full(len(tokens), uniform)
        self.contexts, self.successors = contexts, successors

    def losses(self, bigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bits lost on the last token of each bigram, which the model's texts hold ``counts`` times."""
        before, single = bigrams >> 32, self.single[bigrams & 0xFFFFFFFF]
        seen, kinds = self.contexts[before], self.successors[before]
        return -np.log2(np.where(seen > 0, (counts + kinds * single) / np.maximum(seen + kinds, 1), single))


def _fit(table: DataFrame, vocabulary: int) -> list[BigramModel]:
    """Models of the target and the corpus; what is collected has at most two rows per token of the vocabulary."""
    sums = [F.sum(m).alias(m) for m in _MODELS] + [F.count_if(F.col(m) > 0).alias(f"{m}_kinds") for m in _MODELS]
    sides = []
    for key in ("bigram & 4294967295L", "shiftright(bigram, 32)"):
        rows = table.groupBy(F.expr(key).alias("token")).agg(*sums).toArrow()
        side = {name: np.zeros(vocabulary + 1) for name in rows.column_names[1:]}
        for name, values in side.items():
            values[rows["token"].to_numpy()] = rows[name].to_numpy()
        sides.append(side)
    last, before = sides
    return [BigramModel(last[m][:-1], before[m], before[f"{m}_kinds"]) for m in _MODELS]


def score_domain(docs: DataFrame, target: DataFrame, tokenizer: str | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, target_loss, corpus_loss and score.

    ``target`` has a text column.  A null or empty text has no tokens and null
    losses.  With an empty target its model is uniform.
    """
    definition = read_definition(tokenizer)
    vocabulary = 1 + max(load_tokenizer(definition).get_vocab().values())
    blocks = materialize(encode_blocks(docs.selectExpr("cast(doc_id as bigint) doc_id", "text"), definition, block_tokens))
    wanted = encode_blocks(target.selectExpr("cast(null as bigint) doc_id", "text"), definition, block_tokens)
    counted = count_bigrams(blocks)
    both = counted.selectExpr("bigram", "0L target", "n corpus").unionByName(count_bigrams(wanted).selectExpr("bigram", "n target", "0L corpus"))
    table = materialize(both.groupBy("bigram").agg(*(F.sum(m).alias(m) for m in _MODELS)))
    shared = docs.sparkSession.sparkContext.broadcast(_fit(table, vocabulary))

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        sizes = block["sizes"].combine_chunks().flatten().to_numpy()
        bigrams, order = known["bigram"].to_numpy(), np.argsort(known["bigram"].to_numpy())
        place = np.searchsorted(bigrams[order], _bigrams(sizes, block["ids"][0].as_py()))
        ends, means = np.cumsum(sizes), []
        for name, model in zip(_MODELS, shared.value):
            losses = model.losses(bigrams, known[name].to_numpy())[order]
            sums = np.concatenate([[0.0], np.cumsum(losses[place])])
            means.append((sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1))
        columns = [pa.array(c, mask=sizes == 0) for c in (*means, means[0] - means[1])]
        return pa.table([block["doc_ids"].combine_chunks().flatten(), pa.array(sizes), *columns], ["doc_id", "n_tokens", "target_loss", "corpus_loss", "score"])

    known = counted.select("block", "bigram").join(table, "bigram")
    schema = "doc_id bigint, n_tokens bigint, target_loss double, corpus_loss double, score double"
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema)
