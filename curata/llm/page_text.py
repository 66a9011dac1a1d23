"""The main text of web pages, with help from a style tree of each site.

Pages of one host share templates. Their elements are merged by path (tags and classes
from the root), which gives a tree of the site's styles. What a branch shows is taken apart
into small features: neighbouring words of short texts, sentences of long ones, and the
layout of its blocks. A feature on all pages tells nothing, one on a single page tells most.
A branch's importance is the mean of its features' entropy, those of the branches below it
included, from 0 (always the same) to 1 (always new). A menu that marks the current page, or
a footer with a date, thus stays unimportant. Branches of low importance are removed from
each page, unless nothing would be left: then the one with most text stays.

What names itself as menu, footer, advert, comment and so on goes on every page, however
long it is, since many hosts have too few pages to compare. It stays only if no passage of
prose would be left without it and it holds most of the page's text, unless it is a menu or
footer by its tag. A form stays if it holds most of the text, as it may wrap the whole page.
Text around a marked article stays too: it may be the article's title, or the story whose
teasers are the articles.

Text is grouped in blocks such as paragraphs and headings; a line break inside a block is
a space. A null or empty page has an empty text, and a page without a usable host is
judged by itself. Repeated rows get equal texts. Pages of a host with the same main text count
once for its templates, under however many addresses it is shown. An empty table gives an
empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import append_columns, map_batches, stored, table

LEAST_IMPORTANCE = 0.35
LEAST_PAGES = 8

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_ALWAYS_NOISE = re.compile(r"/(?:nav|footer|menu|select|button)(?=[./]|$)")
#: Elements whose content is no markup.
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "svg", "xmp"}
_DROPPED = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "object", "canvas",
            "audio", "video"}
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "header", "ul", "ol", "dl", "table", "tbody",
               "thead", "tfoot", "figure", "blockquote", "details", "fieldset", "center"} | _DROPPED
_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "pre", "hr", "figcaption", "caption",
           "summary", "address", "legend", "option"}
_SPACED = {"br", "td", "th"}
_VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "source", "embed", "col"}
LEAST_PASSAGE = 25  # characters; shorter texts are mostly entries of menus
SHORT_TEXT = 300  # characters of a block that is compared by its words
_SENTENCE = re.compile(r"[.!?。！？।۔…]")
_NOISE_WORD = (
    r"(?:ads?|adverts?|advertis\w*|sponsor\w*|promo\w*|banner|cookies?\w*|consent|gdpr|notice|alert"
    r"|comments?|replies|disqus|respond|sidebar|side-?bar|aside|widgets?|menu\w*|nav\w*|breadcrumbs?|pagination|pager"
    r"|footer|masthead|topbar|toolbar|share|sharing|social|related|recommend\w*|newsletter|subscri\w*|signup|login"
    r"|search|popup|modal|overlay|complementary|contentinfo|skip-link)"
)
_PART = r"(?:site|page|main|area|list|section|box|bar|block|wrapper|container)"
#: A class, id or role that as a whole names something other than the subject of a page.
_NOISE = re.compile(rf"(?<!\S)(?:{_PART}[_-])*{_NOISE_WORD}(?:[_-](?:{_NOISE_WORD}|{_PART}))*(?!\S)", re.IGNORECASE)


def blocks(page: str | None) -> list[tuple[str, str]]:
    """The page's blocks outside named noise, as the path of their container and their text."""
    page = page or ""
    found: list[tuple[str, str, tuple[int, ...]]] = []
    parts: list[str] = []
    stack: list[tuple[str, str, tuple[int, ...]]] = []  # tag, path, starts of the noise around
    muted: tuple[int, ...] = ()  # the start of the open block if it is noise itself
    inline: list[str] = []  # open elements within a block, from the first that is noise

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, noise = stack[-1] if stack else ("", "", ())
            found.append((path, text, noise + muted))

    at, skipped_to = 0, 0
    for tag in _TAG.finditer(page):
        if tag.start() < skipped_to:
            continue
        if not inline:
            parts.append(page[max(at, skipped_to) : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                skipped_to = end.end() if end else len(page)
        elif name in _SPACED:
            parts.append(" ")
        elif name not in _BLOCKS and name not in _CONTAINERS:
            if tag[1]:
                if name in inline:
                    del inline[len(inline) - 1 - inline[::-1].index(name) :]
            elif name not in _VOID and (inline or tag[3] and _opened(name, tag[3], "")[1]):
                inline.append(name)
        elif name in _BLOCKS:
            inline.clear()
            close_block()
            muted = (at,) if not tag[1] and tag[3] and _opened(name, tag[3], "")[1] else ()
        else:
            inline.clear()
            close_block()
            muted = ()
            if not tag[1]:
                _, above, noise = stack[-1] if stack else ("", "", ())
                path, noisy = _opened(name, tag[3], above)
                # A form's start is negative: it is noise only if most of the text is elsewhere.
                stack.append((name, path, noise + (-at if name == "form" else at,) if noisy else noise))
            elif name in (open_ := [t for t, _, _ in stack]):
                del stack[len(open_) - 1 - open_[::-1].index(name) :]
    if not inline:
        parts.append(page[max(at, skipped_to) :])
    close_block()
    return _without_noise(found)


def _without_noise(found: list[tuple[str, str, tuple[int, ...]]]) -> list[tuple[str, str]]:
    """The blocks outside noise; what holds most of the text may be none, if no subject is left elsewhere."""
    plain = [(path, text) for path, text, noise in found if not noise]
    if any("/article" in path or "/main" in path for path, _ in plain):
        return plain
    found = [b for b in found if not _ALWAYS_NOISE.search(b[0])]
    passages = [b for b in found if len(b[1]) >= LEAST_PASSAGE] or found
    sizes: Counter[int] = Counter()
    for _, text, noise in passages:
        for start in noise:
            sizes[start] += len(text)
    half = sum(len(text) for _, text, _ in passages) / 2
    forms = {start for start, size in sizes.items() if start < 0 and size > half}
    found = [(path, text, tuple(n for n in noise if n not in forms)) for path, text, noise in found]
    if any(not noise and len(text) >= LEAST_PASSAGE and _SENTENCE.search(text) for _, text, noise in found):
        half = float("inf")
    return [(path, text) for path, text, noise in found if all(sizes[start] > half for start in noise)]


def _opened(name: str, attributes: str, above: str) -> tuple[str, bool]:
    """The path of an element below ``above``, and whether it is noise by its name."""
    named: dict[str, str] = {}
    if attributes:
        for m in _ATTRIBUTE.finditer(attributes):
            named.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    label = " ".join(named.get(k, "") for k in ("class", "id", "role"))
    inside = "article" in above or "main" in above
    noisy = (
        name in _DROPPED or (name == "header" and not inside)
        or (name not in ("html", "body", "main") and bool(label) and _NOISE.search(label) is not None)
        or named.get("hidden", "false").lower() != "false" or named.get("aria-hidden", "").lower() == "true"
        or _UNSEEN.search(named.get("style", "")) is not None
    )
    return f"{above}/{name}" + "".join(f".{c}" for c in named.get("class", "").split()), noisy


def _features(texts: list[str]) -> list[int]:
    """Digests of what a branch shows: words, sentences and layout."""
    found = {f"{len(texts)} blocks"} if len(texts) > 1 else set()
    for text in texts:
        if len(text) > SHORT_TEXT:
            found.update(_SENTENCE.split(text))
        else:
            words = text.split()
            found.update(map(" ".join, zip(words, words[1:])) if len(words) > 1 else words)
    return [_digest(x) for x in found]


def _branches(path: str) -> list[int]:
    """Digests of a path and of all paths above it."""
    parts = path.split("/")
    return [_digest("/".join(parts[:n])) for n in range(len(parts), 1, -1)]


def _site_rows(batches):
    """One row for each page's branch: its site, a digest of the main text, the branches and the features."""
    for batch in batches:
        rows = []
        for site, page in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist()):
            texts: dict[str, list[str]] = {}
            found = blocks(page)
            for path, text in found:
                texts.setdefault(path, []).append(text)
            whole = _digest("\n".join(text for _, text in found))
            rows += [(site, whole, _digest(path), _branches(path), _features(t)) for path, t in texts.items()]
        columns = list(zip(*rows)) or [[]] * 5
        many = pa.list_(pa.int64())
        kinds = (pa.int64(), pa.int64(), pa.int64(), many, many)
        yield pa.RecordBatch.from_arrays(
            list(map(pa.array, columns, kinds)), ["site", "page", "branch", "branches", "features"]
        )


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def template_branches(pages: DataFrame) -> DataFrame:
    """``site`` and ``template``: digests of the branches of low importance of each site."""
    seen = stored(
        map_batches(
            pages.select("site", "html").where("site is not null"), _site_rows,
            "site bigint, page bigint, branch bigint, branches array<bigint>, features array<bigint>",
        ).dropDuplicates(["site", "page", "branch"]), "branches",
    )
    shown = (
        seen.select("site", "branch", F.explode("features").alias("feature")).groupBy("site", "branch", "feature").count()
        .groupBy("site", "branch").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.log("count")).alias("weighted"))
    )
    sizes = seen.groupBy("site", "branch").agg(F.count(F.lit(1)).alias("pages"), F.any_value("branches").alias("branches"))
    most = F.col("n") * F.log("pages")
    return (
        sizes.join(shown, ["site", "branch"]).where(F.col("pages") > 1)
        .select("site", "pages", F.explode("branches").alias("branch"), most.alias("most"), (most - F.col("weighted")).alias("told"))
        .groupBy("site", "branch").agg(F.max("pages").alias("pages"), F.sum("most").alias("most"), F.sum("told").alias("told"))
        .where((F.col("pages") >= LEAST_PAGES) & (F.col("told") < LEAST_IMPORTANCE * F.col("most")))
        .groupBy("site").agg(F.collect_list("branch").alias("template"))
    )


def text_of(page: str | None, template: list[int] | None) -> str:
    """The main text of a page, one block a line, without the ``template`` branches."""
    found = blocks(page)
    if template and found:
        sizes: Counter[str] = Counter()
        for path, text in found:
            sizes[path] += len(text)
        low = set(template)
        kept = {path for path in sizes if low.isdisjoint(_branches(path))} or {sizes.most_common(1)[0][0]}
        found = [b for b in found if b[0] in kept]
    return "\n".join(text for _, text in found)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of their ``html``."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    names = [c for c in pages.columns if c.lower() != "text"]
    rows = pages.select(F.struct(*names).alias("row"), "html", F.when(host != "", F.xxhash64(host)).alias("site"))
    template = stored(template_branches(rows), "templates").withColumnRenamed("site", "known")
    found = append_columns(
        rows.join(template, F.col("site") == F.col("known"), "left"), ["html", "template"], "text string",
        lambda: lambda html_, templates: [[text_of(h, t) for h, t in zip(html_, templates)]],
    )
    return found.select("row.*", "text")


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = with_main_text(table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
