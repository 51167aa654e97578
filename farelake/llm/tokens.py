"""Encoding whole texts with a tokenizer file whose tokens never cross white space."""

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 500_000
WORDS_TOGETHER = 2_000

# A comma or full stop after a letter or digit is always a token run of its own,
# so a word and the same word before a comma can share one cache entry.
_ENDINGS = (b",", b".")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str | None) -> str:
    """The tokenizer file's content; its size is fixed by the vocabulary."""
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return file.read()


def word_parts(word: bytes) -> tuple[bytes, bytes]:
    """The stem and ending that a word is encoded from; many words share a stem.

    The tokenizer lower-cases texts, so ASCII words do not need their capitals.
    Strings of special tokens are matched before that and stay as they are.
    """
    if word.isascii() and b"<|" not in word:
        word = word.lower()
    if word.endswith(_ENDINGS) and word[-2:-1].isalnum():
        return word[:-1], word[-1:]
    return word, b""


class WordEncoder(dict):
    """Ids of white-space separated words as little-endian unsigned 32-bit integers.

    Known words are dictionary hits.  The memory is bounded: past
    ``CACHED_WORDS`` entries the dictionary starts afresh with the next ``learn``.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        special = (t for t in tokenizer.get_added_tokens_decoder().values() if t.special and not t.normalized)
        self._mark = next((t.content for t in special if t.content.startswith("<|")), None)

    def learn(self, texts: Iterable[bytes]) -> None:
        """Encode the unknown words of ``texts`` together, which costs far less than one by one.

        Words are joined by a special token, whose id then marks where each one ends.
        """
        if len(self) > CACHED_WORDS:
            self.clear()
        words: set[bytes] = set()
        for text in texts:
            words.update(text.split())
        stems = {word_parts(word)[0] for word in words.difference(self)}.difference(self)
        stems = [stem for stem in stems if stem and b"<|" not in stem]
        for start in range(0, len(stems) if self._mark else 0, WORDS_TOGETHER):
            part = stems[start : start + WORDS_TOGETHER]
            joined = self._mark.join(stem.decode() for stem in part)
            ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
            marks = 4 * np.flatnonzero(ids == self._tokenizer.token_to_id(self._mark))
            data = ids.tobytes()
            self.update(zip(part, (data[a:b] for a, b in zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(data)]))))

    def __missing__(self, word: bytes) -> bytes:
        stem, ending = word_parts(word)
        if ending:
            ids = self[stem] + self[ending]
        elif stem != word:
            ids = self[stem]
        else:
            encoding = self._tokenizer.encode(word.decode(), add_special_tokens=False)
            ids = np.array(encoding.ids, dtype="<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


# Letters that lower-case alike everywhere and stay single letters under NFC.
_LETTERS = "a-zß-öø-ÿ"
# Words of these letters, digits and ASCII signs split into runs of letters, single digits and runs of signs.
# An apostrophe may start a contraction, which is a piece of its own kind.
_PLAIN = re.compile(rf"[{_LETTERS}0-9!-&(-/:-@\[-`{{-~]+")
_PIECES = re.compile(rf"[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")


class PieceEncoder:
    """Encodes texts word by word, and new words by their pieces, which far fewer words than texts bring along.

    Only words with other signs or scripts need the tokenizer's own rules.  Ids are little-endian unsigned 32-bit
    integers.  Both memories are bounded: past ``words`` or ``pieces`` entries they start afresh.  Bytes that are
    not UTF-8 count as the replacement character.
    """

    def __init__(self, tokenizer: Tokenizer, words: int = 150_000, pieces: int = 200_000):
        self._tokenizer, self._most_words, self._most_pieces = tokenizer, words, pieces
        self._words: dict[bytes, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        spelt = (chr(code) for code in range(0xDF, 0x100) if code != 0xF7)
        self._spelling = {ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0] for letter in spelt}

    def _piece(self, piece: str) -> bytes:
        tokens = self._tokenizer.model.tokenize(piece if piece.isascii() else piece.translate(self._spelling))
        ids = self._pieces[piece] = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        lower, known = text.lower(), self._pieces.get
        if word.isalpha():
            ids = known(lower) or self._piece(lower)
        elif _PLAIN.fullmatch(lower) and "<|" not in lower:
            ids = b"".join([known(piece) or self._piece(piece) for piece in _PIECES.findall(lower)])
        else:
            ids = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self._words[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self._words) > self._most_words:
            self._words.clear()
        if len(self._pieces) > self._most_pieces:
            self._pieces.clear()
        known = self._words
        return b"".join([known[word] if word in known else self._word(word) for word in text.split()])
