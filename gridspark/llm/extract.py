"""Main text of web pages, by a style tree for each site.

Pages of one host share templates. A *site style tree* (Yi, Liu and Li, KDD 2003) merges
their element trees: a node is a branch of the page, such as ``body/div.ad``, and knows how
often each presentation (sequence of elements) and each content occurred under it. Where
both hardly vary from page to page, the entropy is low, and the branch is template, not text.
Branches of low importance are cut from every page of the host.

Branches whose element or class says that they are menus, headers, footers, sidebars,
notices, adverts, forms or comments are cut on every page. The class of a page, its body or
its article only describes what else is there, and never cuts it. Where one article holds
most of what then remains of a page, only marked articles are its text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Container, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import runs
from gridspark.session import materialize

# A branch is judged from this many different pages of a host.
LEAST_PAGES = 12
LEAST_IMPORTANCE = 0.25

# Possessive repeats never try a broken tag again from each of its characters.
_REMARK = r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
_NAME = r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)"
_LOOSE = r"([^>]*+)(?:>|\Z)"
_TOKEN = re.compile(rf"{_REMARK}|{_NAME}(?:((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|{_LOOSE})", re.S)
# For the rest of a page after a tag whose quotes leave it without an end: any > ends a tag.
_LOOSE_TOKEN = re.compile(rf"{_REMARK}|{_NAME}{_LOOSE}", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Their content is not markup, and never text of the page.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_BRANCHES = {"html", "body", "div", "section", "article", "main", "table", "ul", "ol", "dl", "blockquote", "figure"}
_CUT = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_BLOCKS = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "address", "figcaption", "caption", "hr", "summary", "details",
}
_CUT_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "nav", "navigation", "navbar", "menu", "breadcrumb",
    "breadcrumbs", "header", "footer", "sidebar", "complementary", "contentinfo", "cookie", "cookies", "consent", "notice", "popup",
    "newsletter", "subscribe", "comment", "comments", "share", "social", "related", "search", "form",
}
_NEVER_CUT = {"html", "body", "main", "article"}
# A longer path of a branch is replaced by its digest, as pages may open any number of elements.
_PATH_CHARS = 2_000
# A name that begins so tells what an element has beside or in it, not what it is.
_TELLS = ("has-", "no-", "with-")


def _cut_by_name(names: list[str]) -> bool:
    """Whether a class, id or role, or the last part of one before any number, is that of a branch without text of the page."""
    return any(not n.startswith(_TELLS) and re.split("[-_]", n.rstrip("-_0123456789"))[-1] in _CUT_NAMES for n in names)


def _path(above: str, style: str) -> str:
    path = f"{above}/{style}"
    return path if len(path) <= _PATH_CHARS else blake2b(path.encode("utf-8", "replace"), digest_size=16).hexdigest()


def _uncut_blocks(html: str) -> list[tuple[str, str, int]]:
    """The text blocks of a page in order, each with its branch and the number of its outermost article, or 0."""
    blocks: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str, bool, int]] = []
    held: list[str] = []
    opened: Counter[str] = Counter()
    articles = 0

    def flush() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text and not (stack and stack[-1][2]):
            blocks.append((stack[-1][1], text, stack[-1][3]) if stack else ("", text, 0))

    at, tokens = 0, _TOKEN
    while token := tokens.search(html, at):
        held.append(html[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        closing, name, rest = token[1], token[2].lower(), token[3]
        if rest is None:
            rest, tokens = token[4], _LOOSE_TOKEN
        if name in _RAW:
            if not closing and not rest.endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name in _BRANCHES or name in _CUT:
            flush()
            if not closing:
                names = " ".join(a or b or c for a, b, c in _NAMED.findall(rest)).lower().split()
                above = stack[-1] if stack else ("", "", False, 0)
                cut = above[2] or name in _CUT or (name not in _NEVER_CUT and _cut_by_name(names))
                style = ".".join([name, *names])
                article = above[3]
                if not article and name in ("article", "main"):
                    article = articles = articles + 1
                stack.append((name, _path(above[1], style), cut, article))
                opened[name] += 1
            elif opened[name]:
                while opened[name]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
        elif name in _BLOCKS:
            flush()
        elif name == "br":
            held.append(" ")
    held.append(html[at:])
    flush()
    return blocks


def _main_blocks(blocks: list[tuple[str, str, int]]) -> list[tuple[str, str]]:
    """Those of a page's uncut blocks that are its main text, each with its branch.

    Blocks outside articles are dropped only if a single article holds more than half of the
    text, since short articles beside the text are often teasers of other pages.
    """
    sizes: Counter[int] = Counter()
    for _, text, article in blocks:
        sizes[article] += len(text)
    marked = any(article and 2 * size > sizes.total() for article, size in sizes.items())
    return [(branch, text) for branch, text, article in blocks if article or not marked]


def page_blocks(html: str, template: Container[str] = ()) -> list[tuple[str, str]]:
    """The blocks of a page's main text in order, each with its branch; those in ``template`` are left out."""
    return _main_blocks([block for block in _uncut_blocks(html) if block[0] not in template])


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and branch: a digest of the page's main text, the branch's look (how many blocks) and its content's checksum."""
    for whole in batches:
        for batch in runs(whole, "html"):
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                own: dict[str, list[str]] = {}
                blocks = _uncut_blocks(html)
                for branch, text, _ in blocks:
                    own.setdefault(branch, []).append(text)
                page = blake2b(repr(_main_blocks(blocks)).encode("utf-8", "replace"), digest_size=16).digest()
                rows += [(host, page, b, len(t), zlib.crc32("\n".join(t).encode("utf-8", "replace"))) for b, t in own.items()]
            host, page, branch, look, content = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(host, pa.string()), pa.array(page, pa.binary()), pa.array(branch, pa.string()),
                    pa.array(look, pa.int64()), pa.array(content, pa.int64()),
                ],
                names=["host", "page", "branch", "look", "content"],
            )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in runs(whole, "html"):
            texts = []
            for html, cut in zip(batch.column("html").to_pylist(), batch.column("cut").to_pylist()):
                texts.append("\n".join(text for _, text in page_blocks(html, set(cut or ()))))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("key", "url")], pa.array(texts, pa.string())], names=["key", "url", "text"]
            )


def _variety(branches: DataFrame, of: str) -> DataFrame:
    """The entropy of ``of`` over the pages of each branch, from 0 (all equal) to 1 (all different)."""
    node = ["host", "branch"]
    counts = branches.groupBy(*node, of).agg(F.count(F.lit(1)).alias("n"))
    sums = counts.groupBy(*node).agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeated"))
    entropy = F.log("pages") - F.col("repeated") / F.col("pages")
    return sums.select(*node, "pages", F.when(F.col("pages") > 1, entropy / F.log("pages")).otherwise(1.0).alias(of))


def template_branches(pages: DataFrame) -> DataFrame:
    """The branches of each host (``host, branch``) that hold template rather than text.

    Equal branches of pages with the same main text count once, as copies of a page say
    nothing about a template.
    """
    found = pages.mapInArrow(_branches, "host string, page binary, branch string, look bigint, content bigint")
    branches = materialize(found.distinct().drop("page"))
    nodes = _variety(branches, "content").join(_variety(branches, "look").drop("pages"), ["host", "branch"])
    importance = F.greatest("content", "look")
    return nodes.where((F.col("pages") >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE)).select("host", "branch")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``key, url, text``, one row per row of ``pages``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined in page order by line breaks. Other columns are ignored.

    A null or empty page, and one without any main text, has an empty text. Pages without
    an address form one site. Repeated pages are all returned, but count as one page when
    templates are looked for, which takes a dozen different pages of a host.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1))
    plain = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html")
    )
    template = materialize(
        template_branches(plain.select("host", "html")).groupBy("host").agg(F.collect_set("branch").alias("cut"))
    )
    kind = pages.schema[key].dataType.simpleString()
    texts = plain.join(template, "host", "left").mapInArrow(_texts, f"key {kind}, url string, text string")
    return texts.select(F.col("key").alias(key), F.col("url").alias(url), "text")
