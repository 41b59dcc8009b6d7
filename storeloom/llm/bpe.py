"""Byte-pair encoding by dynamic programming over the prefixes of each word.

Applying merges in order gives every prefix of a word one encoding, so one last
token. Going through a word, an automaton names the tokens that end at each
character. The last token there is the one that can follow the last token of the
prefix before it: merging the two tokens' characters must never join them across
the seam. Back-pointers from the end of the word then give its encoding.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.session import ship_package

END = "</w>"
_NEVER = 1 << 40
#: Words and token pairs remembered by one worker.
_REMEMBERED = 250_000
_ROWS_OUT = 200


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _Memory(dict):
    """Results of ``find`` by key; emptied when full."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[key] = self.find(key)
        return value


class WordTokenizer:
    """Encodes and decodes like the tokenizer described by a ``tokenizers`` JSON file.

    It handles files for lower-cased words: NFC, white space runs, lower case, a
    pattern that finds words, and byte-level BPE whose last symbol ends in ``</w>``.
    """

    def __init__(self, description: str):
        file = json.loads(description)
        model = file["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END or file["decoder"] is not None:
            raise ValueError("the tokenizer file does not describe a word-level BPE without decoder")
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.names = {i: name for name, i in (self.ids | self.special).items()}
        steps = file["pre_tokenizer"]["pretokenizers"]
        self.word = regex.compile(steps[0]["pattern"]["Regex"])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[left], self.ids[right]
            self.rank[pair] = rank
            self.halves[self.ids[left + right]] = pair
        self.length: dict[int, int] = {}
        self.tokens = ahocorasick.Automaton()
        letters = byte_letters()
        for name, token in self.ids.items():
            symbols = [letters[c] for c in name.removesuffix(END)]
            if name.endswith(END):
                symbols[-1] += 256
            self.length[token] = len(symbols)
            if token not in self.halves or not self._merges_across(*self.halves[token], self.rank[self.halves[token]]):
                self.tokens.add_word("".join(map(chr, symbols)), token)
        self.tokens.make_automaton()
        self.follows = _Memory(lambda pair: not self._merges_across(pair >> 20, pair & 0xFFFFF, _NEVER))
        self.packed = _Memory(lambda word: array("I", self.encode_word(word)).tobytes())

    def _edge(self, token: int, side: int, until: int) -> Iterator[tuple[int, int]]:
        """The tokens at one edge while ``token`` is built, each with the rank of the merge that takes it."""
        yield token, until
        while token in self.halves:
            until = self.rank[self.halves[token]]
            token = self.halves[token][side]
            yield token, until

    def _merges_across(self, left: int, right: int, until: int) -> bool:
        """Whether a merge joins the two tokens' characters before rank ``until``.

        It must come before the merges that take its halves elsewhere; of equal pairs
        the leftmost merges first.
        """
        firsts = list(self._edge(right, 0, until))
        for x, x_taken in self._edge(left, 1, until):
            for y, y_taken in firsts:
                rank = self.rank.get((x, y), _NEVER)
                if rank < x_taken and rank <= y_taken and rank < until:
                    return True
        return False

    def encode_word(self, word: str) -> list[int]:
        symbols = word if word.isascii() else word.encode().decode("latin-1")
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)
        last = [-1] * (len(symbols) + 1)
        length, follows = self.length, self.follows
        for end, token in self.tokens.iter(symbols):
            if last[end + 1] < 0:
                start = end + 1 - length[token]
                if start == 0 or follows[last[start] << 20 | token]:
                    last[end + 1] = token
        found, at = [], len(symbols)
        while at:
            found.append(last[at])
            at -= length[last[at]]
        return found[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        parts = []
        for k, part in enumerate(self.cut.split(text)):
            if k % 2:
                parts.append(self.special[part].to_bytes(4, "little"))
            elif part:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                parts.extend(map(self.packed.__getitem__, self.word.findall(plain)))
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The tokens' names with a space between them, as a tokenizer without decoder gives them."""
        return " ".join(map(self.names.__getitem__, array("I", ids)))


@lru_cache(maxsize=1)
def _tokenizer(description: str) -> WordTokenizer:
    return WordTokenizer(description)


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = True) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text, ...) and, with ``decode``, decode it again.

    ``tokenizer_file`` is read where the job is started and sent along. Returns one
    row per row of ``docs``: ``doc_id``, ``token_ids`` (binary, little-endian unsigned
    32-bit integers) and ``decoded``, null without ``decode``. A null or empty text has no tokens; rows that
    repeat give equal results. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS_OUT):
                part = batch.slice(low, _ROWS_OUT)
                ids = [tokenizer.encode(text.as_py() or "") for text in part["text"]]
                texts = [tokenizer.decode(x) if decode else None for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(encode, f"doc_id {kind}, token_ids binary, decoded string")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``n_tokens`` of each document, with SHA-256 digests of its token ids and of the decoded text."""
    return encode_documents(docs, tokenizer_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
