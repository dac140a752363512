"""Tokenizer files on executors, and byte-level encoding and decoding.

A tokenizer file is read once on the driver and broadcast (its size is fixed,
a few MB), so executors need no copy of it.  Token ids travel as packed
little-endian unsigned 32-bit integers, which Spark's ``crc32`` and
``octet_length`` read directly.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The text of a tokenizer file, broadcast to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    """The ``tokenizers`` object of a definition, without truncation and padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelCodec:
    """Encodes and decodes with a byte-level BPE tokenizer file.

    The ids equal those of the ``tokenizers`` library.  Plain text goes through
    ``tiktoken``, which merges the same vocabulary several times faster; what it
    refuses (such as extreme runs of blanks) goes through ``tokenizers`` itself.
    """

    def __init__(self, definition: str):
        import tiktoken

        self.tokenizer = load_tokenizer(definition)
        model = json.loads(definition)
        alphabet = _byte_alphabet()
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {
            bytes(alphabet[c] for c in token): i
            for token, i in model["model"]["vocab"].items()
            if token not in special
        }
        self.special = frozenset(special)
        self.fast = tiktoken.Encoding(
            "byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special
        )
        self.pieces = {i: token for token, i in ranks.items()}
        self.pieces |= {i: token.encode() for token, i in special.items()}

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit integers."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self.special)
        except ValueError:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_level_codec(definition: str) -> ByteLevelCodec:
    return ByteLevelCodec(definition)
