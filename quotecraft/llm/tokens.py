"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
# The one control string that the vocabulary itself knows, with its id.
END_OF_TEXT = {"<|endoftext|>": 50256}
# How the vocabulary's merges split text before they apply.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizer files, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file, loaded once per process."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def encode(text: str | None, path: str, control: bool = False) -> np.ndarray:
    """Ids of one text as unsigned 32-bit integers; a null text has none.

    With ``control`` the vocabulary's control string becomes its own id;
    otherwise it is ordinary text.
    """
    own = encoder(path)
    return np.array(own.encode(text or "", allowed_special="all") if control else own.encode_ordinary(text or ""), "<u4")
