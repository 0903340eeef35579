"""Token ids of whole texts under a public byte-level BPE vocabulary.

The vocabulary is a ``tokenizer.json``.  Its merges must be listed in the
order of the ids they make, as they are where the vocabulary was trained in
one go; a token's id is then also its rank, and the faster of two public
libraries gives the same ids as the other.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tripforge.llm.bpe import SPLIT, byte_signs


class ByteTokens:
    """Encodes texts.  With ``special`` the strings of added tokens become
    their ids, otherwise they are ordinary text."""

    def __init__(self, tokenizer_json: str, special: bool = True):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
            raise ValueError("the merges must be listed in the order of their ids")
        byte_of = {s: b for b, s in enumerate(byte_signs())}
        ranks = {bytes(byte_of[s] for s in token): i for token, i in vocab.items() if token not in added}
        self.bytes_of = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in added.items()}
        self._fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added if special else {})
        self._plain = Tokenizer.from_str(tokenizer_json)
        self._plain.no_truncation()
        self._plain.no_padding()
        self._plain.encode_special_tokens = not special

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit numbers."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:  # its split gives up on millions of blanks in a row
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=2)
def byte_tokens(tokenizer_json: str, special: bool = True) -> ByteTokens:
    """One encoder per Python worker and vocabulary."""
    return ByteTokens(tokenizer_json, special)
