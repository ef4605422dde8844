"""Token ids of whole texts, from the files of public tokenizers."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: How word-level tokenizers cut a text; no piece spans white space, so words can be encoded one by one.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same cuts for lower-cased words of ASCII and Latin-1 letters, which need no normalisation.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
#: Words remembered by a worker (about 200 bytes each), half of them the latest.
REMEMBERED = 600_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class _Remembered(dict):
    """Ids by word, computed when first asked for. When full, it keeps the words asked for since it was last full."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, word):
        ids = self.older.get(word)
        if ids is None:
            ids = self.compute(word)
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes UTF-8 texts into little-endian unsigned 32-bit token ids, without added special tokens.

    The ids are those of the tokenizer's own ``encode``. Where its pieces never span white space,
    words are looked up in a table of the words seen before, which is several times faster.
    With ``special_as_text``, the strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.model = self.tokenizer.model
        self.by_word = WORD_PATTERN in json.dumps(json.loads(self.tokenizer.to_str())["pre_tokenizer"]).replace("\\\\", "\\")
        self.letters = _byte_letters()
        self.words = _Remembered(self._word)

    def __call__(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._whole(text.decode())
        words = (text if b"<|" in text else text.lower()).split()
        return b"".join(map(self.words.__getitem__, words))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        if word[-1] in b".,;:!?" and word[-2:-1].isalnum():  # a piece of its own, after a letter or digit
            return self.words[word[:-1]] + self.words[word[-1:]]
        if word.isalpha():
            return self._piece(word.lower())
        text = word.decode()
        if "<|" in text or not _PLAIN.fullmatch(text):
            return self._whole(text)
        pieces = [piece.encode() for piece in _PIECES.findall(text.lower())]
        return self._piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self.words.__getitem__, pieces))

    def _piece(self, piece: bytes) -> bytes:
        ids = [token.id for token in self.model.tokenize(piece.decode("latin-1").translate(self.letters))]
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache
def encoder(path: str, special_as_text: bool = False) -> TextEncoder:
    """The encoder of a tokenizer file, one for each Python process."""
    return TextEncoder(path, special_as_text)
