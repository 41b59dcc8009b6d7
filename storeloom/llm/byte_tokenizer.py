"""Byte-level BPE described by a ``tokenizers`` JSON file, encoded with ``tiktoken``, which is several times as fast."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from storeloom.llm.bpe import byte_letters

#: The split of byte-level tokenizer files: contractions, letters, digits, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Encodes texts to arrays of token ids, as the described tokenizer does without adding special tokens."""

    def __init__(self, description: str):
        file = json.loads(description)
        model, split = file["model"], file["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or file["normalizer"]:
            raise ValueError("the tokenizer file does not describe a plain byte-level BPE")
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, name)): i for name, i in model["vocab"].items() if name not in self.special}
        joined = [model["vocab"][left + right] for left, right in model["merges"]]
        if joined != sorted(joined):
            raise ValueError("the tokenizer file numbers its tokens in another order than that of its merges")
        #: The bytes that each id stands for; none for special tokens.
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *self.special.values()]))
        for name, i in ranks.items():
            self.token_bytes[i] = name
        self.description = description
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of ``text``; names of special tokens in it give those tokens, or are plain text without ``special``."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # a run of a million spaces is too long for its pattern search
            whole = Tokenizer.from_str(self.description)
            whole.encode_special_tokens = not special
            return np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=1)
def byte_tokenizer(description: str) -> ByteTokenizer:
    """The tokenizer of a file's content, built once in each worker."""
    return ByteTokenizer(description)
