"""BPE encoding of a corpus through a table of its distinct words, and decoding.

Texts are split into words, and every distinct word of the corpus is encoded
once.  The ids then go back to the texts that need them, word by word in order.
Texts travel in compressed chunks, each with its own part of the word table, so
no task holds the whole table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.tokens import WordEncoder, load_tokenizer, read_definition, word_parts
from farelake.llm.words import sliced

CHUNK_BYTES = 32 << 20
ENTRIES_HELD = 300_000
COMPRESSION_LEVEL = 5

_WORDS, _TEXTS = 0, 1


def _packed(columns: dict[str, pa.Array]) -> bytes:
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=COMPRESSION_LEVEL))
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of about one megabyte of text, each with the number of its chunk."""
    chunk, held = TaskContext.get().partitionId() << 24, 0
    for batch in sliced(batches):
        yield chunk, batch
        held += batch.column("text").nbytes
        if held >= CHUNK_BYTES:
            chunk, held = chunk + 1, 0


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(chunk, word) for the distinct stems and endings of each chunk."""

    def listed(chunk: int, words: set[bytes]) -> Iterator[pa.RecordBatch]:
        parts = {part for word in words for part in word_parts(word) if part}
        column = pa.array(parts, pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(column), chunk)), column], ["chunk", "word"])

    current, words = None, set()
    for chunk, batch in _chunks(batches):
        if chunk != current and words:
            yield from listed(current, words)
            words = set()
        current = chunk
        for text in batch.column("text").cast(pa.large_binary()).to_pylist():
            words.update((text or b"").split())
    if words:
        yield from listed(current, words)


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, batch in _chunks(batches):
        data = _packed({"doc_id": batch.column("doc_id"), "text": batch.column("text").cast(pa.large_binary())})
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk]), "kind": pa.array([_TEXTS], pa.int32()), "data": pa.array([data])})


def _encode_words(definition: str):
    """A task function over (chunk, word) in word order: encodes each word once, packs results by chunk."""

    def packed(by_chunk: dict[int, tuple[list, list]]) -> Iterator[pa.RecordBatch]:
        for chunk, (words, ids) in by_chunk.items():
            data = _packed({"word": pa.array(words, pa.binary()), "ids": pa.array(ids, pa.binary())})
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk]), "kind": pa.array([_WORDS], pa.int32()), "data": pa.array([data])})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held = WordEncoder(load_tokenizer(definition)), 0
        by_chunk: dict[int, tuple[list, list]] = {}
        for batch in batches:
            listed = batch.column("word").to_pylist()
            # Words come in order, so only the last one can go on in the next batch.
            encoder.clear()
            encoder.learn(listed)
            for chunk, word in zip(batch.column("chunk").to_pylist(), listed):
                ids = encoder[word]
                words, encoded = by_chunk.setdefault(chunk, ([], []))
                words.append(word)
                encoded.append(ids)
            held += batch.num_rows
            if held >= ENTRIES_HELD:
                yield from packed(by_chunk)
                by_chunk, held = {}, 0
        yield from packed(by_chunk)

    return encode


def encode_corpus(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text); ids are little-endian unsigned 32-bit integers.

    Results equal those of the tokenizer on the whole text, without added
    special tokens.  A null or empty text has no ids.  Rows with null or
    repeated doc_ids are encoded like all others.
    """
    definition = read_definition(tokenizer)
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    schema = "chunk bigint, kind int, data binary"
    words = docs.select("text").mapInArrow(_word_lists, "chunk bigint, word binary")
    table = words.repartition("word").sortWithinPartitions("word").mapInArrow(_encode_words(definition), schema)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A word that the chunk's table lacks is encoded here, so a chunk cut
        # differently by a repeated task still comes out right.
        encoder, current = WordEncoder(load_tokenizer(definition)), None
        for batch in batches:
            for chunk, kind, data in zip(*(batch.column(c) for c in ("chunk", "kind", "data"))):
                if chunk.as_py() != current:
                    encoder.clear()
                    current = chunk.as_py()
                rows = _unpacked(data.as_buffer())
                if kind.as_py() == _WORDS:
                    encoder.update(zip(rows["word"].to_pylist(), rows["ids"].to_pylist()))
                    continue
                ids = [encoder.encode(text or b"") for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["doc_id"].combine_chunks(), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    packed = table.union(docs.mapInArrow(_packed_texts, schema))
    ordered = packed.repartition("chunk").sortWithinPartitions("chunk", "kind")
    return ordered.mapInArrow(assemble, "doc_id bigint, ids binary")


def decode_corpus(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text`` appended.

    Ids are joined to the vocabulary's table of pieces.  That table is as large
    as the vocabulary, so every task holds it and the ids keep their order
    without a shuffle.  Ids outside the vocabulary give nothing, as in the tokenizer.
    """
    definition = read_definition(tokenizer)
    vocabulary = load_tokenizer(definition).get_vocab(with_added_tokens=True)
    pieces = np.full(max(vocabulary.values()) + 2, None, dtype=object)
    pieces[list(vocabulary.values())] = list(vocabulary)
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        # Spark hands over many documents at a time; texts are several times as large as their ids.
        for batch in sliced(batches, "ids"):
            texts = []
            for ids in batch.column("ids").to_pylist():
                found = table[np.minimum(np.frombuffer(ids or b"", dtype="<u4"), len(table) - 1)].tolist()
                texts.append(" ".join(p for p in found if p is not None))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, text string")


def token_count(ids: str = "ids"):
    return (F.octet_length(ids) / 4).cast("bigint")
