"""Token ids of whole texts, for use inside tasks.

Most words of a corpus repeat, so each distinct piece of text is given to the tokenizer once
per worker process and its ids are looked up from then on. Texts are cut only where the
tokenizers' own splitting always cuts, so the ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: ASCII punctuation without the apostrophe, which tokenizers may join to the letters after it.
_MARKS = r"!-&(-/:-@\[-`{-~"
#: A word with its leading blank, closing punctuation, any other run, or blanks and line ends.
_PIECES = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ \n{_MARKS}]|\Z)|[{_MARKS}]+(?=[ \n]|\Z)| ?[^ \n]+"
                     r"|[ \n]+(?![^ \n])|[ \n]")
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: White space other than blank and line feed; texts holding any are encoded in one go.
_OTHER_SPACE = ("\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
                "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
#: Pieces remembered per worker process (about 70 MB at most) and the longest remembered.
_MOST_PIECES, _LONGEST_PIECE = 500_000, 40

_ENCODERS: dict[tuple[int, int], "Encoder"] = {}


class _Known(dict):
    """Ids of pieces seen lately. When half of the room is used, what is known becomes the older
    half; pieces found there move back, and the rest is forgotten at the next turn."""

    def __init__(self, encode, most: int):
        super().__init__()
        self._encode, self._most, self._older = encode, most, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode(piece)
        if len(piece) <= _LONGEST_PIECE:
            if len(self) >= self._most // 2:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def _byte_letters() -> dict[int, str]:
    """Byte-level models see each byte as a character: printable Latin-1 ones as themselves, the
    others as the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(256 + i) for i, b in enumerate(rest)}


_BYTE_LETTERS = _byte_letters()


class Encoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers. Strings that look like
    special tokens count as ordinary text."""

    def __init__(self, definition: str, most_pieces: int = _MOST_PIECES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        highest = max(self._tokenizer.get_vocab().values(), default=-1)
        self._id_bytes = [i.to_bytes(4, "little") for i in range(highest + 1)]
        self._lowers = self._whole("AÉ") == self._whole("aé")
        self._strips = self._whole(" a") == self._whole("a")
        # A single word can skip the steps before the model where they only do the above.
        direct = all(self._word(w) == self._whole(w) for w in (" Word", "unßéen", "Ça", " ÿÀ"))
        self._known = _Known(self._piece if direct else self._whole, most_pieces)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        word = word.lower() if self._lowers else word
        word = word.lstrip() if self._strips else word
        if word.isascii():
            word = word.replace(" ", _BYTE_LETTERS[32])
        else:
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return b"".join([self._id_bytes[token.id] for token in self._model.tokenize(word)])

    def _piece(self, piece: str) -> bytes:
        return self._word(piece) if _WORD.fullmatch(piece) else self._whole(piece)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in _OTHER_SPACE):
            return self._whole(text)
        return b"".join(map(self._known.__getitem__, _PIECES.findall(text)))


def encoder(definition: str, most_pieces: int = _MOST_PIECES) -> Encoder:
    """The worker process's encoder for a tokenizer definition (the JSON text of its file).
    Remembering more pieces saves time and costs about 150 bytes each."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = (most_pieces, zlib.crc32(definition.encode()))
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition, most_pieces)
    return _ENCODERS[key]


def forget_words() -> None:
    """Free what this worker process remembers, before work that encodes nothing."""
    _ENCODERS.clear()


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task makes of long texts leaves memory soon."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def tokenizer_definition(path: str) -> str:
    """Read a tokenizer file on the driver; tasks get its text, not its path."""
    with open(path, encoding="utf-8") as file:
        return file.read()
