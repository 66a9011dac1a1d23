"""Quality rules that judge a document line by line.

Each line with a word is tested on its own: navigation, boilerplate, and missing
or excessive punctuation. A sentence may run over several lines, as in texts with a
fixed line width; its lines lack punctuation only if all of them do. Lines of one to three
words say little alone: a long run of them without sentences is a menu if it stands at an end
of the text, and a list if it stands inside it or is announced by a colon. Failing lines go; a
document that loses more than half of its word characters goes as a whole. Very short
documents and documents made of repeated phrases fail beforehand.

Words are runs without ASCII white space. A null or empty text has no words and
is rejected. Every row is judged alone, so repeated rows get equal results, and an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import append_columns, table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.5

SPACE = " \t\n\v\f\r"
MENU_LINES = 8  # in a run of short lines, at least
MENU_LINE_CHARS = 40
LEAST_WIDTH = 40  # characters in a full line of text with a fixed line width
#: Also the marks of other scripts, and all letters of Thai and Lao, which end no sentence with a mark.
SENTENCE_END = re.compile(
    "[.!?…:;‼‽⁇-⁉。！？．：；｡\u037e\u0589\u05c3\u061b\u061d-\u061f\u06d4\u0700-\u0702\u07f9\u0964\u0965\u0e01-\u0edf"
    "\u0f0d-\u0f12\u104a\u104b\u1362\u1364-\u1368\u166e\u17d4\u17d5\u1803\u1809\u1944\u1945\u1b5a\u1b5b\u1b5e\u1b5f"
    "\u1c3b\u1c3c\u1c7e\u1c7f\ua4ff\ua60e\ua60f\ua6f3\ua6f7\ua9c8\ua9c9\uaa5d-\uaa5f\uabeb]"
)
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies"
    r"|enable javascript|subscribe to our newsletter|click here to|sign in to continue|share this (page|article)"
    r"|lorem ipsum",
    re.IGNORECASE,
)

COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, cleaned string"
)


def repeated_words(words: list) -> int:
    """Words that lie in a three-word window occurring at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i] = covered[i + 1] = covered[i + 2] = 1
    return sum(covered)


def _runs_on(lines: list[str], at: int) -> bool:
    """Whether the sentence at the end of a line goes on in the next one.

    It does if the next line starts with a small letter, or if its first word had no room.
    """
    if not 0 <= at < len(lines) - 1:
        return False
    line, after = lines[at].rstrip(SPACE), lines[at + 1].split(maxsplit=1)
    if not line or not after or SENTENCE_END.search(line, len(line) - 2):
        return False
    width = max(len(near.rstrip(SPACE)) for near in lines[max(at - 1, 0) : at + 2])
    return after[0][0].islower() or LEAST_WIDTH <= width < len(line) + 1 + len(after[0])


def unpunctuated(lines: list[str]) -> set[int]:
    """The places of lines that belong to no punctuated sentence."""
    bare = [i for i, line in enumerate(lines) if line.count(" ") >= 2 and not SENTENCE_END.search(line)]
    found: set[int] = set()
    done = -1
    for start in bare:
        if start <= done:
            continue
        first = done = start
        if _runs_on(lines, start - 1):
            first -= 1
        while _runs_on(lines, done) and not SENTENCE_END.search(lines[done]):
            done += 1
        if not any(map(SENTENCE_END.search, lines[first : done + 1])):
            found.update(range(start, done + 1))
    return found.intersection(bare)


def menu_entries(lines: list[str]) -> set[int]:
    """The places of lines that form a menu at the start or the end of the text."""
    full = [i for i, line in enumerate(lines) if line.strip(SPACE)]
    first, last = (
        list(takewhile(lambda i: _is_entry(lines[i].strip(SPACE)), places)) for places in (full, reversed(full))
    )
    above = full[: len(full) - len(last)]
    if above and lines[above[-1]].rstrip(SPACE).endswith((":", "：")):
        last = []
    return {i for run in (first, last) if len(run) >= MENU_LINES for i in run}


def _is_entry(line: str) -> bool:
    return len(line) <= MENU_LINE_CHARS and line.count(" ") < 3 and not SENTENCE_END.search(line)


def line_fails(line: str) -> bool:
    """Whether a line reads as navigation, boilerplate or broken text."""
    n_words = line.count(" ") + 1
    if line.count("|") > 2 and 8 * line.count("|") > n_words:
        return True
    if 4 * sum(map(line.count, SYMBOLS)) > 3 * n_words:
        return True
    if n_words >= 3 and 2 * line.count("!") > n_words:
        return True
    return len(line) < 400 and BOILERPLATE.search(line) is not None


def judge(text: str | None) -> tuple:
    """The counts, the verdict and the cleaned text, in the order of COLUMNS."""
    text = text or ""
    words = text.encode().split()
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, SPACE))
    lines = text.split("\n")
    full = [line for line in lines if line.strip(SPACE)]
    repeated = repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
    seen: set[str] = set()
    bare = unpunctuated(lines) | menu_entries(lines)
    good, left = [], 0
    for at, line in enumerate(lines):
        if not line.strip(SPACE):
            good.append(line)
            continue
        if line not in seen and at not in bare and not line_fails(line):
            good.append(line)
            left += len(line) - sum(map(line.count, SPACE))
        seen.add(line)
    kept = not failed and left >= (1 - MAX_LOST_SHARE) * word_chars
    return (
        n_words, word_chars, sum(map(text.count, SYMBOLS)), len(full) - len(set(full)), repeated,
        failed, kept, "\n".join(good),
    )


def _judge_all():
    return lambda texts: list(zip(*map(judge, texts))) or [[]] * 8


def with_line_verdicts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of COLUMNS added; ``cleaned`` lacks the failing lines."""
    return append_columns(docs, [text], COLUMNS, _judge_all)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, under their own columns, without their failing lines."""
    names = docs.columns
    source = docs.select(F.struct(*names).alias("row"), F.col("text").alias("body"))
    good = with_line_verdicts(source, "body").where("kept")
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return good.select(*(new.get(n, F.col("row")[n]).alias(n) for n in names))


def run_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return with_line_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
