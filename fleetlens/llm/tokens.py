"""Token ids of whole texts with a word-level memory.

The tokenizer never joins anything across spaces and line breaks, so each word
is encoded once and looked up afterwards.  Plain Latin words take a short cut:
they need no Unicode normalisation and are split here, so that only their new
parts go through the merge table.  All other words take the tokenizer's full
path.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read on the driver and sent along with the job."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids; remembers up to ``memory`` words."""

    # Characters that are their own composed form and keep their length in lower case.
    _plain = re.compile(r"[!-~À-įı-ſ]+")
    # The tokenizer's rule for splitting words, for those characters.
    _parts = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zÀ-ÖØ-öø-ſ]+|[0-9]|[^\n0-9a-zÀ-ÖØ-öø-ſ]+")
    # Stands between words; ids are below 2**24, so it is never part of their bytes.
    _between = b"\xff\xff\xff\xff"

    def __init__(self, definition: str, memory: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_str(definition)
        self.merge = self.full.model.tokenize
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.as_bytes = {i: to_bytes(chr(i))[0][0] for i in [*range(0x21, 0x7F), *range(0xC0, 0x180)]}
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.memory = memory
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        plain = list(filter(self._plain.fullmatch, words))
        joined = "\n".join(plain)
        if any(s in joined for s in self.special):
            plain = [word for word in plain if not any(s in word for s in self.special)]
            joined = "\n".join(plain)
        if plain:
            parts = self._parts.findall(joined.lower())
            if len(self.pieces) > self.memory:
                self.pieces.clear()
            self.pieces["\n"] = self._between
            for part in set(parts):
                if part not in self.pieces:
                    tokens = self.merge(part if part.isascii() else part.translate(self.as_bytes))
                    self.pieces[part] = array("I", [t.id for t in tokens]).tobytes()
            found = b"".join(map(self.pieces.__getitem__, parts)).split(self._between)
            self.words.update(zip(plain, found))
        other = list(words.difference(plain))
        found = self.full.encode_batch_fast(other, add_special_tokens=False)
        self.words.update((word, array("I", e.ids).tobytes()) for word, e in zip(other, found))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        every = set().union(*split)
        new = {word for word in every if word not in self.words}
        if len(self.words) + len(new) > self.memory:
            self.words.clear()
            new = every
        self._learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(definition)
