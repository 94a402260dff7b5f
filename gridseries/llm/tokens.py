"""Fast exact encoding with vocabulary files of the ``tokenizers`` library.

Encoding splits texts at white space before it applies merges, so a text's ids
are the ids of its pieces in order. Pieces repeat: each is encoded once, and its
ids are kept as little-endian unsigned 32-bit integers ready to be joined.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

#: A word with the white space before it, or white space at the end.
PIECE = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: White space beyond ASCII can join a run that is cut here; such texts are encoded whole.
OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0  -     　]")
#: Texts in which lower case does not depend on neighbours, nor on composed accents.
LATIN = re.compile(r"[\x00-\xff]*")


class PieceEncoder:
    """Encodes texts with the tokenizer in ``path``, without special tokens.

    Strings of control tokens in a text become these tokens, as the library has
    it, or ordinary text if ``plain``. ``cached`` bounds the number of pieces kept.
    """

    def __init__(self, path: str, cached: int = 1_200_000, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.controls = [] if plain else [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.cached = cached
        self.folds = self._encode([" \n AÉ b"]) == self._encode(["aé b"])  # case and white space do not count
        self.ids: dict[str, bytes] = {}

    @property
    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if OTHER_SPACE.search(text) or any(x in text for x in self.controls):
            return self._encode([text])[0]
        pieces = text.lower().split() if self.folds and LATIN.fullmatch(text) else PIECE.findall(text)
        try:
            return b"".join(map(self.ids.__getitem__, pieces))
        except KeyError:
            new = list(set(pieces).difference(self.ids))
        own = dict(zip(new, self._encode(new), strict=True))
        if len(self.ids) < self.cached:
            self.ids |= own
            return b"".join(map(self.ids.__getitem__, pieces))
        # The table is full of the words met first, so mostly of frequent ones; rare ones are encoded each time.
        return b"".join([own[x] if x in own else self.ids[x] for x in pieces])


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The process's encoder for a vocabulary file, kept for later tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
