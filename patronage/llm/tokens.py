"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os

import numpy as np

# The split of the public 50k byte-level BPE vocabulary: contractions, then
# letters, digits or signs with one leading space, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """How such files write bytes: visible Latin-1 signs as they are, the others as code points from 256."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairTokenizer:
    """Ids of a text; names of special tokens in it become those tokens.

    Reads the vocabulary and special tokens of a ``tokenizers`` JSON file and gives
    the ids which that library gives without adding special tokens, in a
    quarter of its time.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        with open(vocabulary, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        letters = _byte_letters()
        known = {
            bytes(letters[c] for c in token): rank
            for token, rank in content["model"]["vocab"].items() if token not in special
        }
        self._encoding = tiktoken.Encoding(
            os.path.basename(vocabulary), pat_str=PATTERN, mergeable_ranks=known, special_tokens=special
        )
        self._special = list(special)

    def __call__(self, text: str) -> np.ndarray:
        if any(name in text for name in self._special):
            return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4")
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4")
