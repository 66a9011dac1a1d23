"""Token ids of a word-level BPE tokenizer, with every distinct word encoded once.

The tokenizer drops white space and merges only within a piece (a run of letters, a
digit, a run of signs), so the ids of a text are those of its words in order. A task
keeps the ids of the words it has met, and merges a batch's new pieces side by side in
numpy. Long pieces and words with characters outside plain Latin text pass through the
tokenizer itself, whose normalisation may change them.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: The tokenizer's pieces, for lower-case text below U+0180.
_PIECES = re.compile(r"[a-zªµºß-öø-ɏ]+|[0-9]|'s|'t|'re|'ve|'m|'ll|'d|[^\sa-zªµºß-öø-ɏ0-9]+")
_OTHER_TEXT = re.compile(r"[^\t-\r -~À-ſ]")
LONGEST_PIECE = 40
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 500  # whose words are held together
_NONE = 1 << 30  # ranks behind every merge


class WordTokens:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.full = Tokenizer.from_str(json.dumps(spec))
        self.full.encode_special_tokens = True
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        signs = _byte_signs()
        self.inner = np.array([ids[s] for s in signs])
        self.last = np.array([ids[s + suffix] for s in signs])
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([(ids[a] << 32) + ids[b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.ids: dict[bytes, bytes] = {}

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        parts = (texts[at : at + TEXTS_AT_ONCE] for at in range(0, len(texts), TEXTS_AT_ONCE))
        return [ids for part in parts for ids in self._encode(part)]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.ids) > CACHED_WORDS:  # bounds memory; forgotten words are encoded again
            self.ids.clear()
        words = [(t or "").encode().lower().split() for t in texts]
        self._learn(list({w for each in words for w in set(each).difference(self.ids)}))
        found = self.ids.__getitem__
        return [b"".join(map(found, each)) for each in words]

    def _learn(self, new: list[bytes]) -> None:
        pieces: list[bytes] = []
        owners: list[int] = []
        for at, word in enumerate(new):
            text = word.decode()
            split = [] if _OTHER_TEXT.search(text) else [p.encode() for p in _PIECES.findall(text.lower())]
            if split and max(map(len, split)) <= LONGEST_PIECE:
                pieces += split
                owners += [at] * len(split)
            else:
                ids = self.full.encode(text, add_special_tokens=False).ids
                self.ids[word] = np.array(ids, "<u4").tobytes()
        if pieces:
            ids, piece = self._merge(pieces)
            sizes = np.bincount(np.array(owners)[piece], minlength=len(new))
            ends = (4 * np.cumsum(sizes)).tolist()
            packed = ids.astype("<u4").tobytes()
            for word, start, end in zip(new, [0, *ends], ends, strict=False):
                if end > start:
                    self.ids[word] = packed[start:end]

    def _ranks(self, ids: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the merge of each id at ``at`` with the next one of its piece."""
        after = np.minimum(at + 1, len(ids) - 1)
        pairs = (ids[at] << 32) + ids[after]
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        fits = (self.keys[found] == pairs) & (piece[at] == piece[after]) & (after > at)
        return np.where(fits, self.order[found], _NONE)

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and the piece of each; every pass does each piece's next merge."""
        octets = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        piece = np.repeat(np.arange(len(pieces)), sizes)
        ids = self.inner[octets]
        ends = np.cumsum(sizes) - 1
        ids[ends] = self.last[octets[ends]]
        ranks = self._ranks(ids, piece, np.arange(len(ids)))
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            best = np.minimum.reduceat((ranks << 32) + np.arange(len(ids)), starts)
            live = (best >> 32) < _NONE
            going = np.repeat(live, np.diff(starts, append=len(ids)))
            done.append((ids[~going], piece[~going]))
            at = (np.cumsum(going) - 1)[best[live] & 0xFFFFFFFF]
            ids, piece, ranks = ids[going], piece[going], ranks[going]
            ids[at] = self.merged[ranks[at]]
            stay = np.ones(len(ids), dtype=bool)
            stay[at + 1] = False
            ids, piece, ranks = ids[stay], piece[stay], ranks[stay]
            at -= np.arange(len(at))
            near = np.concatenate([at, at[at > 0] - 1])
            ranks[near] = self._ranks(ids, piece, near)
        ids, piece = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(piece, kind="stable")
        return ids[order], piece[order]


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@cache
def word_tokens(path: str) -> WordTokens:
    """The encoder of this Python process, which keeps its words from task to task."""
    return WordTokens(path)
