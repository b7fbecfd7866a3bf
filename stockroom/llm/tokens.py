"""Encoding texts piece by piece with the ``tokenizers`` library.

Texts repeat their words, and a tokenizer never merges across the places where its
pre-tokenizer cuts. So a text is cut at such places with cheap string methods, and
the library encodes each distinct piece once per Python worker. The joined results
equal encoding the whole text.

Two kinds of tokenizer are covered, told apart by what they do with white space:

* it is dropped: texts are cut at every run of white space;
* it belongs to the tokens (byte-level BPE): texts are cut before single spaces
  that stand between other characters, and the space stays with what follows it.
"""

from __future__ import annotations

import ctypes
import gc
import os
import re
import struct
import threading
import time
from collections.abc import Callable, Iterable

import pyarrow as pa
from tokenizers import Tokenizer

# Pieces remembered per worker; 150 to 250 bytes each.
CACHED_PIECES = 400_000
# A worker that goes on to other work forgets its encoder after so many seconds.
IDLE_SECONDS = 5.0

# A space between white space (or at the end after it) joins into a longer run.
_SPACE_IN_RUN = re.compile(r"\s (?=\s|\Z)")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

# A word of Latin letters, when only punctuation follows it up to the next white space, or
# else all characters up to there. Every pre-tokenizer cuts letters and punctuation apart.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(rf"[{_LATIN}]+")
_WORDS_AND_MARKS = re.compile(rf"[{_LATIN}]++(?=[.,;:!?]*+(?![\S\x1c-\x1f]))|[\S\x1c-\x1f]+")
_LOWER_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class PieceTable(dict):
    """piece -> value, computed on first sight and forgotten when the table is full.
    Entries of ``lasting`` are never forgotten."""

    def __init__(self, value: Callable, lasting: dict | None = None, limit: int = CACHED_PIECES):
        super().__init__(lasting or {})
        self.value = value
        self.lasting = lasting or {}
        self.limit = limit + len(self.lasting)

    def __missing__(self, piece):
        if len(self) >= self.limit:
            self.clear()
            self.update(self.lasting)
        found = self[piece] = self.value(piece)
        return found


def words(text: str) -> list[str]:
    """The pieces of ``text`` for a tokenizer that drops white space. Python takes
    \\x1c to \\x1f for white space, tokenizers do not."""
    return _WORDS_AND_MARKS.findall(text)


def spaced_pieces(text: str) -> list[str]:
    """The pieces of ``text`` for a tokenizer that keeps white space. All but the
    first stand for themselves with one space before them."""
    if _SPACE_IN_RUN.search(text):
        return _SINGLE_SPACE.split(text)
    return text.split(" ")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder that the environment
    variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Token ids of texts, for a tokenizer that drops white space and case. Plain words
    need no normalising or cutting and go straight to the library's model."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = PieceTable(self._piece)
        self.model = self.tokenizer.model
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = str.maketrans({c: cut(c)[0][0] for c in _LOWER_LETTERS})  # as the model knows them
        self.used = time.monotonic()

    def _piece(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):
            return id_bytes(token.id for token in self.model.tokenize(piece.lower().translate(self.spelling)))
        return id_bytes(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        self.used = time.monotonic()
        return b"".join(map(self.pieces.__getitem__, words(text or "")))


_encoders: dict[str, WordEncoder] = {}


def _return_memory() -> None:
    """Give freed memory back to the system. It otherwise stays with the worker, next to what
    its later tasks need."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _forget_unused() -> None:
    """Drop encoders that no task uses any more; look again later while there are others."""
    for path, encoder in list(_encoders.items()):
        if time.monotonic() - encoder.used > IDLE_SECONDS:
            del _encoders[path]
    if _encoders:
        _look_later()
    else:
        encoder = None  # the last reference
        _return_memory()


def _look_later() -> None:
    timer = threading.Timer(IDLE_SECONDS, _forget_unused)
    timer.daemon = True
    timer.start()


def word_encoder(name: str, folder: str | None = None) -> WordEncoder:
    """This Python worker's encoder for a tokenizer file, loaded on first use. The worker's
    next tasks find it with the pieces it knows, unless they come much later."""
    path = tokenizer_file(name, folder)
    encoder = _encoders.get(path)
    if encoder is None:
        _return_memory()  # of the worker's earlier tasks
        if not _encoders:
            _look_later()
        encoder = _encoders[path] = WordEncoder(path)
    encoder.used = time.monotonic()
    return encoder


def id_bytes(ids: Iterable[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit integers."""
    numbers = list(ids)
    return struct.pack(f"<{len(numbers)}I", *numbers)
