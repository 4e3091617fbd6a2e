"""Fast exact encoding of texts with a public tokenizer file.

Tokenizers treat the words of a text apart from each other, so each distinct
word is encoded once and remembered; a text is the concatenation of its words.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

REMEMBERED_WORDS = 2_000_000

# White space other than single spaces and line breaks.
_RARE_SPACE = re.compile(r"[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class TextEncoder(dict):
    """Maps a word to its token ids as little-endian unsigned 32-bit numbers.

    Where a tokenizer keeps white space, a word stands for itself with a space
    before it, unless it begins with a line break.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        first = config["pre_tokenizer"] or {}
        self.keeps_space = first.get("type") == "ByteLevel" and not first["add_prefix_space"] and not config["normalizer"]
        split = first["pretokenizers"][0] if first.get("type") == "Sequence" else {}
        self.drops_space = split.get("invert", False) and r"[^\s" in split["pattern"].get("Regex", "")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        stem = word.rstrip(".,;:!?")
        if stem != word and stem[-1:].isalpha():  # letters and marks are always encoded apart
            ids = self[stem] + self.unspaced(word[len(stem):])
        elif self.drops_space and word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        elif word[:1] == "\n":
            ids = self.whole("\n") + self.whole(word[1:])
        else:
            ids = self.whole(" " + word if self.keeps_space else word)
        self[word] = ids
        return ids

    def unspaced(self, word: str) -> bytes:
        """The ids of a word with nothing before it."""
        return self["\n" + word][len(self["\n"]):] if self.keeps_space else self[word]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids that the tokenizer gives for the whole text."""
        if self.drops_space:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if self.keeps_space and not (
                "  " in text or "\n " in text or " \n" in text or "\n\n\n" in text
                or text.endswith((" ", "\n\n")) or _RARE_SPACE.search(text)):
            first, *words = text.replace("\n", " \n").split(" ")
            return self.unspaced(first) + b"".join(map(self.__getitem__, words)) if first or words else b""
        return self.whole(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file."""
    return TextEncoder(path)
