"""Byte-level BPE encoding and decoding by joining halves.

A long text is encoded as two halves, and those again, down to short leaves. Joining two
neighbours re-encodes only a window around the seam. Its ends are places that every
encoding cuts: after a character that is not white space, where the kind of character
changes (letter, digit, sign, white space). The split pattern has no match across such
a place, and looks behind none, so tokens outside the window stay as they are. The window
grows until it finds such a place on both sides, or takes in all of a text that has none.

A document is thus encoded in steps of bounded size, whatever its length, and its ids
equal those of the whole text encoded at once. Decoding joins the bytes of halves.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from curata.llm.common import append_columns, table

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Places that the pattern always cuts. A sign before a letter is none: it may be 's.
CUT = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}])(?=\s)")
LEAF_CHARS = 2048
LEAF_TOKENS = 4096
WINDOW_CHARS = 32


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of ranks, kept by each Python process."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def cut_before(text: str, start: int, seam: int) -> int:
    """The last sure cut of ``text[start:seam]``, or ``start``."""
    width = WINDOW_CHARS
    while seam - width > start:
        found = [m.start() for m in CUT.finditer(text, seam - width, seam) if m.start() > seam - width]
        if found:
            return found[-1]
        width *= 2
    found = [m.start() for m in CUT.finditer(text, start, seam) if m.start() < seam]
    return max([start, *found])


def cut_after(text: str, seam: int, end: int) -> int:
    """The first sure cut of ``text[seam:end]``, or ``end``."""
    found = CUT.search(text, seam + 1, end)
    return found.start() if found else end


def encode(encoder: tiktoken.Encoding, text: str, start: int = 0, end: int | None = None) -> list[int]:
    """The ids of ``text[start:end]``."""
    end = len(text) if end is None else end
    if end - start <= LEAF_CHARS:
        return encoder.encode_ordinary(text[start:end])
    seam = (start + end) // 2
    left, right = encode(encoder, text, start, seam), encode(encoder, text, seam, end)
    first, last = cut_before(text, start, seam), cut_after(text, seam, end)
    ids = encoder.encode_ordinary
    kept = len(left) - len(ids(text[first:seam]))
    return left[:kept] + ids(text[first:last]) + right[len(ids(text[seam:last])) :]


def decode(encoder: tiktoken.Encoding, ids: list[int]) -> bytes:
    if len(ids) <= LEAF_TOKENS:
        return encoder.decode_bytes(ids)
    half = len(ids) // 2
    return decode(encoder, ids[:half]) + decode(encoder, ids[half:])


def with_tokens(docs: DataFrame, ranks: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array of int)."""
    ranks = ranks or default_ranks()

    def make():
        encoder = encoding(ranks)
        return lambda texts: [[encode(encoder, t or "") for t in texts]]

    return append_columns(docs, [text], "ids array<int>", make)


def with_decoded(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that its ``ids`` stand for."""
    ranks = ranks or default_ranks()

    def make():
        encoder = encoding(ranks)
        return lambda rows: [[decode(encoder, ids or []) for ids in rows]]

    return append_columns(docs, ["ids"], "decoded binary", make)


def with_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes, for checking stored encodings."""
    ranks = ranks or default_ranks()

    def digest(texts):
        encoder = encoding(ranks)
        found = []
        for text in texts:
            ids = encode(encoder, text or "")
            packed = np.array(ids, "<u4").tobytes()
            found.append((len(ids), hashlib.sha256(packed), hashlib.sha256(decode(encoder, ids))))
        return [n for n, _, _ in found], [i.hexdigest() for _, i, _ in found], [d.hexdigest() for _, _, d in found]

    return append_columns(
        docs, ["text"], "n_tokens bigint, ids_sha256 string, decoded_sha256 string", lambda: digest
    )


def run_byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, for every document."""
    return with_digests(table(spark, root, "documents").select("doc_id", "text")).drop("text")
