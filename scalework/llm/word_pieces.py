"""Fast, exact use of a lower-casing word-piece vocabulary.

A vocabulary of this kind marks the end of a word and drops white space, so
no token spans two white-space separated chunks, and a text's tokens are the
tokens of its chunks one after another. Most chunks occur again and again, so
many texts are taken together and each distinct chunk is encoded once.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from scalework.llm.rows import Rows, distinct, of_lists, stack

WORD_END = "</w>"
# The split pattern of the vocabularies that this module can read.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin-1 letters and digits have fixed classes, so Python's own expressions split such chunks alike.
_LETTERS = "a-zA-ZªµºÀ-ÖØ-öø-ÿ"
_NUMBERS = "0-9²³¹¼-¾"
_SPLIT_LATIN = re.compile(rf"\n|'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\n{_LETTERS}{_NUMBERS}]+").findall
# Printable Latin-1 text without "<", with which the names of special tokens begin.
_PLAIN_LATIN = re.compile(r"[!-;=-~¡-ÿ]*").fullmatch


def load(definition: str) -> Tokenizer:
    """The tokenizer that a JSON definition describes; other kinds than the one above are refused."""
    shape = json.loads(definition)
    splits = [x.get("pattern", {}).get("Regex") for x in (shape.get("pre_tokenizer") or {}).get("pretokenizers", [])]
    steps = [x["type"] for x in (shape.get("normalizer") or {}).get("normalizers", [])]
    if splits[:1] != [SPLIT_PATTERN] or steps != ["NFC", "Replace", "Lowercase"]:
        raise ValueError("the tokenizer must lower-case, drop white space and mark word ends")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def single_tokens(definition: str) -> dict[str, int]:
    """Words of the vocabulary that encode, alone, as exactly one token, with that token's id.

    A vocabulary string need not be reachable by its own merges, so each is
    encoded to prove it. The result is no larger than the vocabulary.
    """
    tokenizer = load(definition)
    found = {}
    for piece, number in tokenizer.get_vocab(with_added_tokens=False).items():
        if piece.endswith(WORD_END) and [t.id for t in tokenizer.model.tokenize(piece[: -len(WORD_END)])] == [number]:
            found[piece[: -len(WORD_END)]] = number
    return found


class WordPieces:
    """Token ids of many texts at once.

    Pre-tokens that are proven single tokens are looked up; only the rest go
    through the merges. Chunks outside printable Latin-1 go to the library
    whole.
    """

    def __init__(self, definition: str, single: dict[str, int]):
        self.tokenizer, self.single = load(definition), single
        alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_names = [chr(code) if code < 0xA1 else alphabet.pre_tokenize_str(chr(code))[0][0] for code in range(0x100)]

    def _words(self, words: list[str]) -> Rows:
        """Token ids of distinct words; the line end among them has none."""
        names = "\t".join(words).translate(self.byte_names).split("\t") if words else []
        merge, ids, sizes = self.tokenizer.model.tokenize, [], []
        for name, number in zip(names, map(self.single.get, names)):
            if number is not None:
                ids.append(number)
                sizes.append(1)
            elif name == "\n":
                sizes.append(0)
            else:
                found = merge(name)
                ids += [token.id for token in found]
                sizes.append(len(found))
        return Rows(np.array(ids, np.uint32), np.array(sizes, np.int64))

    def _chunks(self, chunks: list[str]) -> Rows:
        """Token ids of distinct chunks; each distinct word in them is encoded once."""
        odd = [i for i, c in enumerate(chunks) if not _PLAIN_LATIN(c)]
        place = np.arange(len(chunks))
        place[odd] = len(chunks) + np.arange(len(odd))
        whole = of_lists([self.tokenizer.encode(chunks[i], add_special_tokens=False).ids for i in odd], np.uint32)
        plain = list(chunks)
        for i in odd:
            plain[i] = ""
        # A line end closes each chunk and has no ids.
        found = _SPLIT_LATIN("".join([c + "\n" for c in plain]).lower())
        word, words = distinct(pa.array(found, pa.large_string()))
        ends = np.flatnonzero(word == words.index("\n")) + 1 if words else word
        return stack(self._words(words).take(word).joined(np.diff(ends, prepend=0)), whole).take(place)

    def _parts(self, texts: list[str | None]) -> tuple[Rows, np.ndarray, np.ndarray]:
        """Ids of the distinct chunks of some texts, the number of each text's chunks in order, and how many each has."""
        parts = pc.split_pattern(pa.array([(t or "").replace("\n", " ") for t in texts], pa.large_string()), " ")
        chunk, chunks = distinct(parts.flatten())
        return self._chunks(chunks), chunk, pc.list_value_length(parts).to_numpy().astype(np.int64)

    def count(self, texts: list[str | None]) -> list[int]:
        """How many tokens each text has."""
        ids, chunk, counts = self._parts(texts)
        return Rows(chunk, ids.sizes[chunk]).joined(counts).sizes.tolist()

    def encode(self, texts: list[str | None], width: int) -> list[bytes]:
        """Token ids of each text as consecutive little-endian unsigned integers of ``width`` bytes."""
        ids, chunk, counts = self._parts(texts)
        return Rows(ids.values.astype(f"<u{width}"), ids.sizes).take(chunk).joined(counts).to_bytes()
