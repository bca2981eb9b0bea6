"""Number of tokens of texts under a byte-level BPE tokenizer, without encoding them.

Such tokenizers first split a text into words with the blank before them,
runs of digits, of signs and of white space, and then merge the bytes of each
piece.  A vocabulary string whose bytes merge into one token is known before
any text is read, so a piece equal to such a string counts 1 at once.  Only
the other pieces are merged, and their numbers are remembered.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from itertools import groupby

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from offerloom.llm.rows import add_computed

#: How byte-level tokenizers split a text.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merged pieces remembered in a task, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 300_000, 64


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unseen = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(0x100 + k) for k, b in enumerate(unseen)}


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that encode alone as one token."""
    byte_of = {c: b for b, c in byte_characters().items()}
    found = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        if token and all(c in byte_of for c in token) and len(tokenizer.model.tokenize(token)) == 1:
            try:
                found.append(bytes(byte_of[c] for c in token).decode())
            except UnicodeDecodeError:  # part of a character, which is never a piece
                pass
    return found


def recent_letters() -> str:
    """A character class of the letters and digits that Unicode got after version 3.2.

    Libraries differ in which of them they know, so texts that hold one are
    left to the tokenizer as a whole.
    """
    known, counted = unicodedata.ucd_3_2_0, regex.compile(r"[\p{L}\p{N}]")
    recent = [k for k in range(0x110000) if known.category(chr(k)) == "Cn" and counted.match(chr(k))]
    runs = [[k for _, k in run] for _, run in groupby(enumerate(recent), lambda p: p[1] - p[0])]
    return "[" + "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs) + "]"


class _Unsure(Exception):
    """A piece whose bounds the tokenizer may see differently."""


def token_counter(tokenizer_json: str) -> Callable[[], Callable[[list[str | None]], list[int]]]:
    """What makes, in each task, a function from texts to their numbers of tokens."""
    splits = json.loads(tokenizer_json)
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if splits["normalizer"] or not expected.items() <= (splits["pre_tokenizer"] or {}).items() or splits["model"].get("dropout"):
        raise ValueError("tokens can be counted by pieces only for plain byte-level tokenizers")
    recent = recent_letters()
    known = [t for t in whole_tokens(Tokenizer.from_str(tokenizer_json)) if not re.search(recent, t)]

    def start() -> Callable[[list[str | None]], list[int]]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        merged, pieces, is_recent = tokenizer.model.tokenize, regex.compile(PIECE).findall, re.compile(recent).search
        character = byte_characters()

        class Counts(dict):
            def __missing__(self, piece: str) -> int:
                if not piece.isascii() and is_recent(piece):
                    raise _Unsure
                n = len(merged(piece.encode().decode("latin-1").translate(character)))
                if len(piece) <= REMEMBERED_CHARS:
                    if len(self) >= len(known) + REMEMBERED:
                        self.clear()
                        self.update(dict.fromkeys(known, 1))
                    self[piece] = n
                return n

        counts = Counts(dict.fromkeys(known, 1))

        def count(text: str | None) -> int:
            if not text:
                return 0
            if not any(token in text for token in added):
                try:
                    return sum(map(counts.__getitem__, pieces(text)))
                except _Unsure:
                    pass
            return len(tokenizer.encode(text, add_special_tokens=False).ids)

        return lambda texts: [count(t) for t in texts]

    return start


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of ``text``.

    The number is that of the tokenizers library without tokens added at the
    ends; strings of added tokens inside a text count as these tokens.  A null
    or empty text has none.  Each row is counted by itself, repeated ones too,
    and a column already called ``n_tokens`` is replaced.
    """
    start = token_counter(tokenizer_json)
    return add_computed(docs, ["text"], lambda: lambda texts, count=start(): [count(texts)], "n_tokens long")
