"""Fast encoding by a byte-level BPE tokenizer file.

The ``tokenizers`` library defines the ids.  Its vocabulary, read from the
file, also fits ``tiktoken``, which merges the same bytes in the same order
several times as fast, so that encodes all texts but those with special
strings and those of extreme length.
"""

from __future__ import annotations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE splits a text before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts go to ``tokenizers``, whose splitting needs no deep stack.
LONG = 1 << 22


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: printable Latin-1 ones for themselves, the rest from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes texts as ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        byte = byte_alphabet()
        ranks = {bytes(byte[c] for c in token): i for token, i in self.library.get_vocab(with_added_tokens=False).items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text."""
        if len(text) > LONG or any(s in text for s in self.special):
            ids = self.library.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, dtype="<u4")
