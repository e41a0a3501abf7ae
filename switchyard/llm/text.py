"""Word splitting and exact cached tokenization shared by the corpus operators."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of a text that belong to alphanumeric words (ASCII letters, digits, anything beyond
# ASCII) keep their value, letters in lower case; every other byte becomes a space.
ALPHANUMERIC = bytes(
    (byte + 32 if 65 <= byte <= 90 else byte) if chr(byte).isalnum() or byte >= 128 else 32 for byte in range(256)
)


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and non-ASCII characters."""
    return text.translate(ALPHANUMERIC).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def arrow_column(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str) -> Callable[..., Column]:
    """A column function computed in Python over whole Arrow batches.

    make() runs once per task and returns the function from an Arrow array to an Arrow array.
    The function is declared nondeterministic so that Spark never evaluates it twice for one row.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = make()
        for batch in batches:
            yield compute(batch)

    return F.arrow_udf(run, returns).asNondeterministic()


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text gives no bytes."""
    for value in texts.cast(pa.binary()):
        yield value.as_py() or b""


# How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space followed by more white space, or by the end: the only places where a token may
# reach across a space.
SPACE_RUN = re.compile(
    rb" (?:[\t-\r \x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2[\x80\x81]|\xe3\x80\x80|\Z)"
)


# The one token outside the vocabulary's merges; its id follows theirs.
END_OF_TEXT = b"<|endoftext|>"


class ByteEncoder:
    """Encodes texts with a byte-level BPE vocabulary, remembering the ids of words seen before.

    Tokens never reach across a single space, so a text's ids are those of its words (each
    with the space before it) in order; texts with runs of spaces are encoded whole. The ids
    equal those of the full tokenizer. At most `remembered` words of at most 64 bytes are
    kept; others are encoded each time.
    """

    def __init__(self, ranks_file: str, remembered: int = 600_000):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        plain = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        encode = plain.encode_ordinary

        class Words(dict):
            def __missing__(self, word: bytes) -> bytes:
                ids = array("I", encode(" " + word.decode())).tobytes()
                if len(self) < remembered and len(word) <= 64:
                    self[word] = ids
                return ids

        self._encode, self._words = encode, Words()
        self._end = array("I", [len(ranks)]).tobytes()

    def ids(self, text: bytes) -> bytes:
        """Token ids as consecutive little-endian unsigned 32-bit numbers."""
        return self._end.join(map(self._plain_ids, text.split(END_OF_TEXT)))

    def _plain_ids(self, text: bytes) -> bytes:
        if SPACE_RUN.search(text):
            return array("I", self._encode(text.decode())).tobytes()
        first, *rest = text.split(b" ")
        return array("I", self._encode(first.decode())).tobytes() + b"".join(map(self._words.__getitem__, rest))


def ranks_file(tokenizer_dir: str | None) -> str:
    """The rank file of the 50k byte-level vocabulary in a tokenizer folder (default: TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
