"""Token ids of whole texts, with one tokenizer call per distinct word.

Byte-pair tokenizers never merge across the pieces that they first cut a text
into, so the ids of a text are those of its pieces in order. Most words
repeat, and looking them up is several times faster than encoding them again.
"""

from __future__ import annotations

import functools
import json
import re
from array import array

from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' own patterns understand it.
WHITE = "\t-\r \x85\xa0  -     　"
#: Letters whose lower case and normal form depend on nothing around them.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
#: Such letters with the space before them, runs of white space up to that space, and whatever else a word has.
SPACED_WORDS = re.compile(f" ?[{LETTERS}]++(?![^\\x00-\\xff])|[{WHITE}]+(?![^{WHITE}])| ?[^{WHITE}]+|[{WHITE}]")
WORDS = re.compile(f"[{LETTERS}]++(?![^\\x00-\\xff])|[^{WHITE}]+")
SIMPLE = re.compile(f" ?[{LETTERS}]+")
#: Byte-level models write bytes that are no visible characters as the characters from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}


class WordTokenizer(dict):
    """Little-endian 32-bit token ids by piece of text; :meth:`encode` joins those of a whole text.

    ``limit`` bounds the remembered pieces; beyond it, all are forgotten and learned anew.
    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str, limit: int = 500_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.limit = limit
        spec = json.loads(self.tokenizer.to_str())
        self.model, self.lower = self.tokenizer.model, bool(spec["normalizer"])
        self.pieces = self._cutter(spec)

    @staticmethod
    def whole(text: str) -> list[str]:
        return [text]

    def words(self, text: str) -> list[str]:
        """The words of a text in lower case, where that is the same for each letter alone."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return WORDS.findall(text)
        return WORDS.findall(text.lower())

    def _cutter(self, spec: dict):
        """The function that cuts a text where this tokenizer always cuts; else the text stays whole."""
        first = spec["pre_tokenizer"] or {}
        steps = first.get("pretokenizers", [{}])
        if not spec["normalizer"] and first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"]:
            return SPACED_WORDS.findall
        normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", ())]
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        if normal == ["NFC", "Replace", "Lowercase"] and steps[0].get("pattern") == {"Regex": pattern} and steps[0]["invert"]:
            return self.words
        return self.whole

    def __missing__(self, piece: str) -> bytes:
        if self.pieces != self.whole and SIMPLE.fullmatch(piece):
            # One piece for the tokenizer too: its model alone gives the ids.
            plain = piece.lower() if self.lower else piece
            found = [t.id for t in self.model.tokenize(plain.encode().decode("latin-1").translate(BYTES))]
        else:
            found = self.tokenizer.encode(piece, add_special_tokens=False).ids
        ids = array("I", found).tobytes()
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as bytes; none for a null or empty text."""
        return b"".join(map(self.__getitem__, self.pieces(text))) if text else b""


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str, limit: int = 500_000) -> WordTokenizer:
    """The tokenizer of the file ``path``, kept by each Python process from task to task."""
    return WordTokenizer(path, limit)
