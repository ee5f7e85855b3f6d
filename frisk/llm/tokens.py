"""Token ids of texts, with a public byte-level BPE vocabulary in the format of the ``tokenizers`` library.

The ids equal those of that library (the tests compare them), but come from ``tiktoken``, which is several times faster.
Only texts with a very long run of white space, which ``tiktoken`` cannot split, go to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

END_OF_TEXT = 0

# How the vocabulary's byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
LONG_RUN = 100_000
BLANKS = re.compile(rf"\s{{{LONG_RUN}}}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts with one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            tokens, letters = json.load(file)["model"]["vocab"], byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in tokens.items() if token != SPECIAL}
        self.path, self.plain = path, None
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` and then the end-of-text id."""
        if len(text) > LONG_RUN and BLANKS.search(text):
            self.plain = self.plain or Tokenizer.from_file(self.path)
            ids = self.plain.encode(text, add_special_tokens=False).ids
        else:
            ids = self.bpe.encode(text, allowed_special="all") if SPECIAL in text else self.bpe.encode_ordinary(text)
        ids.append(END_OF_TEXT)
        return np.array(ids, "<u4")


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file."""
    return Encoder(path)
