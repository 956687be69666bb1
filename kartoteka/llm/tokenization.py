"""Encode texts as token ids, remembering the ids of words that have been seen."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

from tokenizers import Tokenizer

#: A single space between two characters that aren't white space. A byte-level tokenizer always begins a piece there.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Stretches that a byte-level tokenizer keeps apart: letters, digits, signs without apostrophes, and a line feed within a text.
PARTS = re.compile(r"""[^\W\d_]+|[0-9]+|[!-&(-/:-@[-`{-~]+|\n(?=\S)""")
#: Words whose ids are kept before the memory starts afresh.
MEMORY = 500_000
#: The characters that stand for the 256 bytes in a byte-level vocabulary: printable ones for themselves, the others in
#: order from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {b: b for b in PRINTABLE} | {b: 256 + k for k, b in enumerate(sorted({*range(256)}.difference(PRINTABLE)))}


class WordIds(dict):
    """Packed ids of words that begin a text or, given the ``inner`` parts of words, of words that follow a space.

    Learns a word when it is first asked for. After a space, a word that is empty or begins with white space has None: its ids
    depend on the white space around it.
    """

    def __init__(self, tokenizer: Tokenizer, inner: WordIds | None = None):
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.before, self.inner = ("", self) if inner is None else (" ", inner)

    def __missing__(self, word: str) -> bytes | None:
        if word.isalpha():
            pieces = self.merge((self.before + word).encode().decode("latin-1").translate(BYTES))
            ids = array("I", [t.id for t in pieces]).tobytes()
        elif self.before and (not word or word[0].isspace()):
            ids = None
        else:
            ids = self.of_parts(word)
        self[word] = ids
        return ids

    def of_parts(self, word: str) -> bytes:
        """Ids of a word that isn't all letters: those of its parts, or the tokenizer's own where it has other characters."""
        parts = PARTS.findall(word)
        if len(parts) > 1 and "".join(parts) == word and all(p.isalpha() or p.isascii() for p in parts):
            return self[parts[0]] + b"".join(map(self.inner.__getitem__, parts[1:]))
        return array("I", self.tokenizer.encode(self.before + word, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """Gives the same ids as the tokenizer's own ``encode`` without special tokens.

    A byte-level tokenizer splits texts before merging bytes, and never across a single space. Words up to
    such spaces can therefore be encoded once each. Other tokenizers, and texts that hold one of the added tokens, are
    encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        self.by_word = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not parts["normalizer"] and not parts["post_processor"]
        self.added = [token["content"] for token in parts["added_tokens"]]
        self.forget()

    def forget(self) -> None:
        self.first = WordIds(self.tokenizer)
        self.spaced = WordIds(self.tokenizer, self.first)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit little-endian integers."""
        if len(self.spaced) + len(self.first) > MEMORY:
            self.forget()
        if not self.by_word or any(token in text for token in self.added for text in texts):
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [array("I", e.ids).tobytes() for e in encoded]
        return [self.joined(text.split(" ")) or self.joined(SINGLE_SPACE.split(text)) or b"" for text in texts]

    def joined(self, words: list[str]) -> bytes | None:
        """The ids of a text cut at spaces; None if a longer run of white space was cut, whose ids depend on all of it."""
        try:
            return self.first[words[0]] + b"".join(map(self.spaced.__getitem__, words[1:]))
        except TypeError:
            return None


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(path)
