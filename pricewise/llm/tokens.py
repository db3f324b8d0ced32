"""Token ids of whole texts under a public byte-level vocabulary.

The ids are those of ``tokenizers`` with the vocabulary's ``.json`` file.  Ordinary texts get them from ``tiktoken``, which
is several times faster; texts that it can't split or reads in another way go to ``tokenizers`` itself.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import tiktoken
import tokenizers

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = 50_000  # from some hundred thousand marks of space in a row on, the fast splitter gives up
GAP = re.compile(r"\s{%d}" % LONG_GAP)


class Tokenizer:
    """Token ids of texts under a vocabulary file of base64 tokens and ranks, with its ``.json`` form beside it."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.reference = tokenizers.Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
        self.special = [token.content for token in self.reference.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit numbers."""
        if any(token in text for token in self.special) or len(text) >= LONG_GAP and GAP.search(text):
            return np.array(self.reference.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def partial_characters(self) -> np.ndarray:
        """For each id whether it stands for bytes that are no whole characters."""
        def partial(token: bytes) -> bool:
            try:
                token.decode()
            except UnicodeDecodeError:
                return True
            return False
        return np.array([partial(self.encoding.decode_single_token_bytes(i)) for i in range(self.encoding.n_vocab)])


@functools.cache
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer per file and worker process."""
    return Tokenizer(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
