"""Public tokenizer files, read once in each Python process."""

from __future__ import annotations

import json
import math
import os
import re
from functools import cache

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_folder() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


@cache
def byte_bpe(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its JSON file.

    Ids are those that the file's own library gives, special tokens' strings in a text included. The
    file writes bytes as printable characters: those of Latin-1 that can be seen stand for themselves,
    and the others for the characters from 256 on, in order.
    """
    with open(path, encoding="utf-8") as file:
        read = json.load(file)
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(seen)]
    byte = {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in read["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in read["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def _file_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


#: White space without a break up to this length is left to the faster library, which fails at about 1,000,000.
_LONG_SPACE = 100_000
_LONG_SPACES = re.compile(rf"\s{{{_LONG_SPACE}}}")


def byte_bpe_ids(path: str, text: str) -> np.ndarray:
    """The ids of a text by a byte-level BPE file, without any that the file would add."""
    if len(text) >= _LONG_SPACE and _LONG_SPACES.search(text):
        return np.array(_file_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)
    return byte_bpe(path).encode_to_numpy(text, allowed_special="all")


@cache
def unigram_scores(path: str) -> dict[str, float]:
    """The pieces of a SentencePiece file with a log-probability each.

    The files at hand order their pieces by rank but hold no probabilities, so a piece's follows from
    its rank by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(pieces, 1)}
