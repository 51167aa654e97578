"""Packing of tokenised documents into training windows of a fixed length.

Each task packs the documents of its partition one after another.  It keeps an
array that counts the open windows by fill level, and puts a document where the
sum of the squared counts ends up smallest.  That keeps open windows spread over
all levels, so later documents find one they fill exactly.  Windows leave the task
as soon as they are full; only open ones are held.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from farelake.llm.tokens import PieceEncoder, load_tokenizer, read_definition
from farelake.llm.words import release_memory, sliced

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
BATCH_TOKENS = 1 << 18

_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
# Sequence ids hold the partition in the upper bits, as Spark's own row ids do.
_PARTITION_SHIFT = 33


# A document's id, its number of tokens, where the piece starts in it, and the piece's ids.
Piece = tuple[int | None, int, int, bytes]


class LevelPacker:
    """Chooses a window for each piece by the sum-of-squares rule."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece of 1 to ``window`` tokens into one window, whole.  Returns the window if that fills it."""
        # Moving a window from level h to h + size changes the sum of squares by
        # 2 * (counts[h + size] - counts[h] + 1).  Level 0 (a new window) and the
        # full level are not counted, which changes the ends of the range.
        counts, window, size = self.counts, self.window, len(piece[3]) // 4
        change = 2 * (counts[size:] - counts[: window + 1 - size] + 1)
        change[0] = 2 * counts[size] + 1 if size < window else 0
        if size < window:
            change[-1] = 1 - 2 * counts[window - size]
        change[1:][counts[1 : window + 1 - size] == 0] = np.iinfo(np.int64).max
        # Ties go to the fullest window.
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        chosen = []
        if level:
            chosen = self.open[level].pop()
            counts[level] -= 1
        chosen.append(piece)
        if level + size == window:
            return chosen
        self.open[level + size].append(chosen)
        counts[level + size] += 1
        return None


def fill_end_to_end(pieces: list[Piece], window: int) -> Iterator[list[Piece]]:
    """Full windows of pieces laid end to end; the final rest is cut into power-of-two sequences, without padding."""
    left = sum(len(piece[3]) // 4 for piece in pieces)
    sequence, room = [], 0
    for doc_id, tokens, start, ids in pieces:
        while ids:
            room = room or (window if left >= window else 1 << left.bit_length() - 1)
            part, ids = ids[: 4 * room], ids[4 * room :]
            sequence.append((doc_id, tokens, start, part))
            taken = len(part) // 4
            start, room, left = start + taken, room - taken, left - taken
            if not room:
                yield sequence
                sequence = []


def pack_sequences(documents: Iterable[tuple[int | None, bytes]], window: int) -> Iterator[list[Piece]]:
    """Sequences of pieces that hold every token of (doc_id, ids) once.

    Documents longer than a window give full windows first; what is left, and
    every shorter document, is placed whole.  Pieces in windows that are still
    open after the last document are laid end to end.
    """
    packer = LevelPacker(window)
    for doc_id, ids in documents:
        tokens = len(ids) // 4
        rest = tokens - tokens % window
        for start in range(0, rest, window):
            yield [(doc_id, tokens, start, ids[4 * start : 4 * (start + window)])]
        if rest < tokens and (full := packer.place((doc_id, tokens, rest, ids[4 * rest :]))):
            yield full
    yield from fill_end_to_end([piece for level in packer.open for pieces in level for piece in pieces], window)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = WINDOW_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """One row per piece of a document (doc_id, text), with its token ids and place.

    A document is the ids of its text and then ``end_id``; a null or empty text
    is that id alone.  ``sequence_id`` and ``offset`` place the piece in a
    sequence of at most ``window`` tokens.  ``ids`` holds little-endian unsigned
    32-bit integers.  Rows with a null or repeated doc_id are packed like all
    others.  A task holds the tokens of its open windows; nothing is shuffled.
    """
    definition = read_definition(tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        encoder, end = PieceEncoder(load_tokenizer(definition)), np.array([end_id], dtype="<u4").tobytes()
        for batch in sliced(batches):
            texts = [text or b"" for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                yield doc_id, encoder.encode(text) + end

    def emit(rows: list[tuple]) -> pa.RecordBatch:
        ids, tokens, start, cut, sequence, offset = zip(*rows)
        columns = [
            pa.array(ids, pa.int64()),
            pa.array(start, pa.int64()),
            pa.array([len(piece) // 4 for piece in cut], pa.int64()),
            pa.array([zlib.crc32(piece) for piece in cut], pa.int64()),
            pa.array(tokens, pa.int64()),
            pa.array(sequence, pa.int64()),
            pa.array(offset, pa.int64()),
            pa.array(cut, pa.binary()),
        ]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << _PARTITION_SHIFT
        rows, held = [], 0
        for sequence, pieces in enumerate(pack_sequences(encoded(batches), window), first):
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence, offset))
                offset += len(piece[3]) // 4
            held += offset
            if held >= BATCH_TOKENS:
                yield emit(rows)
                rows, held = [], 0
        if rows:
            yield emit(rows)
        release_memory()

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(pack, _SCHEMA)
