"""Token counts that follow edits without encoding whole texts again.

A document keeps a tree of counts: its text is cut into segments at places that every
encoding cuts, each segment has its number of characters and tokens, and each inner node
the sums below it. An edit re-encodes the segments it touches, and those whose border it
might have moved, and updates the sums on their way to the root. Text that outgrows a
segment is cut again, so a later edit has little to encode.

A null text counts as empty and has no segments; a null list of edits means none. Positions
beyond the end of a text mean its end. Repeated rows are counted and edited each on its own,
and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from curata.llm.byte_tokens import cut_after, default_ranks, encoding
from curata.llm.common import append_columns

SEGMENT_CHARS = 512


def count_segments(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Cut a text into segments; the characters and tokens of each."""
    found, start = [], 0
    while start < len(text):
        end = cut_after(text, min(start + SEGMENT_CHARS, len(text)), len(text))
        found.append((end - start, len(encoder.encode_ordinary(text[start:end]))))
        start = end
    return np.array(found, dtype=np.int64).reshape(-1, 2)


class CountTree:
    """Sums of characters and tokens over the segments of one text.

    ``sums[1]`` is the root and ``sums[i]`` has the children ``2i`` and ``2i + 1``; the
    segments are the last ``width`` nodes.
    """

    def __init__(self, segments: np.ndarray):
        """``segments`` has the characters and tokens of each one."""
        self.segments = len(segments)
        self.width = 1 << max(len(segments) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.width, 2), dtype=np.int64)
        self.sums[self.width : self.width + len(segments)] = segments
        at = self.width
        while at > 1:
            self.sums[at // 2 : at] = self.sums[at : 2 * at].reshape(-1, 2, 2).sum(axis=1)
            at //= 2

    @classmethod
    def of(cls, encoder: tiktoken.Encoding, text: str) -> CountTree:
        return cls(count_segments(encoder, text))

    @property
    def leaves(self) -> np.ndarray:
        """The characters and tokens of each segment."""
        return self.sums[self.width : self.width + self.segments]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The segment that holds the character at ``position``, and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node, start

    def put(self, node: int, chars: int, tokens: int) -> None:
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, encoder: tiktoken.Encoding, text: str, start: int, end: int, new: str) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and the characters re-encoded."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        changed = text[:start] + new + text[end:]
        first, left = self.find(max(start - 1, 0))
        last, right = self.find(min(end, max(len(text) - 1, 0)))
        right += int(self.sums[last, 0])
        part = changed[left : right + len(changed) - len(text)]
        new = count_segments(encoder, part)
        if len(new) == last - first + 1 and self.segments:
            for node, (chars, tokens) in enumerate(new, first):
                self.put(node, chars, tokens)
        else:
            before, after = first - self.width, last - self.width + 1
            self.__init__(np.concatenate([self.leaves[:before], new, self.leaves[after:]]))
        return changed, len(part)


def with_count_trees(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and its segments, ``segment_chars`` and ``segment_tokens``."""
    ranks = ranks or default_ranks()

    def make():
        encoder = encoding(ranks)

        def count(texts):
            trees = [CountTree.of(encoder, t or "") for t in texts]
            leaves = [t.leaves for t in trees]
            return [t.tokens for t in trees], [x[:, 0] for x in leaves], [x[:, 1] for x in leaves]

        return count

    return append_columns(
        docs, ["text"], "n_tokens bigint, segment_chars array<bigint>, segment_tokens array<bigint>", make
    )


def with_edits(counted: DataFrame, ranks: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to the result of `with_count_trees`.

    ``edits`` is an array of structs (``start``, ``end``, ``text``) in the order they are
    made, each with positions in the text as the earlier ones left it. The text, count and
    segments are replaced, and ``reencoded_chars`` is added.
    """
    ranks = ranks or default_ranks()

    def make():
        encoder = encoding(ranks)

        def apply(texts, chars, tokens, edits):
            out = []
            for text, c, t, changes in zip(texts, chars, tokens, edits):
                text, tree, work = text or "", CountTree(np.array([c, t], dtype=np.int64).T), 0
                for change in changes or []:
                    text, done = tree.edit(encoder, text, change["start"], change["end"], change["text"] or "")
                    work += done
                out.append((text, tree.tokens, *tree.leaves.T, work))
            return list(zip(*out)) or [[]] * 5

        return apply

    return append_columns(
        counted, ["text", "segment_chars", "segment_tokens", "edits"],
        "text string, n_tokens bigint, segment_chars array<bigint>, segment_tokens array<bigint>, "
        "reencoded_chars bigint", make,
    )
