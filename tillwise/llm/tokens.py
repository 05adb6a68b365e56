"""Token ids of texts, by tokenizer files of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: All Unicode white space. No token crosses it, but for one space before a word.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters of Latin scripts; a whole run of them before an ASCII character is one word to every splitting rule.
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f"
PIECES = re.compile(rf" ?[{LATIN}]++(?=[\x00-\x7f]|\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD = re.compile(rf" ?[{LATIN}]+")


def byte_letters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(others)}


class TextEncoder:
    """Encodes whole texts piece by piece and remembers the pieces.

    The result equals ``Tokenizer.encode(text, add_special_tokens=False).ids``. Both
    byte-level and word-end vocabularies split at white space first, so a text's ids
    are those of its white-space separated pieces. The last ``remembered`` new pieces
    are kept in memory. A text that holds the string of a special token is encoded whole.
    """

    def __init__(self, path: str, end_id: int | None = None, remembered: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.pack = struct.Struct("<H" if self.dtype.itemsize == 2 else "<I").pack
        self.end = b"" if end_id is None else np.array([end_id], self.dtype).tobytes()
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(names) or r"(?!)", re.IGNORECASE)
        self.lower_case = self.tokenizer.normalizer is not None
        self.letters, self.model = byte_letters(), self.tokenizer.model
        self.pieces = Pieces(self, remembered)

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def piece(self, piece: str) -> bytes:
        """Ids of one piece. A word of Latin letters alone goes to the model without the splitting rules."""
        if not WORD.fullmatch(piece):
            return self.ids(piece)
        written = (piece.lstrip().lower() if self.lower_case else piece).encode().decode("latin-1").translate(self.letters)
        return b"".join([self.pack(t.id) for t in self.model.tokenize(written)])

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian numbers of ``dtype``, with the end id after them; null counts as empty."""
        text = text or ""
        if self.special.search(text):
            return self.ids(text) + self.end
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text))) + self.end


def shared_encoder(path: str, end_id: int | None) -> TextEncoder:
    """The encoder of this Python process, so that a worker's next task finds the vocabulary and pieces of the last one.

    A tokenizer file that has changed since is read again.
    """
    return _encoder(path, end_id, os.stat(path).st_mtime_ns)


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int | None, changed: int) -> TextEncoder:
    return TextEncoder(path, end_id)


class Pieces(dict):
    """Ids by piece, made when first asked for; emptied when full."""

    def __init__(self, encoder: TextEncoder, most: int):
        self.encoder, self.most = encoder, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[piece] = self.encoder.piece(piece)
        return ids
