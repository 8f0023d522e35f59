"""Main text of web pages by agreement among the pages of a host.

A page's containers (its block elements with children) are scored by the prose they hold.
Pages of one host share a template, so each page votes for the path of its best container,
written as tags and classes without numbers, and the votes are summed per host.  Every page
is then read again at the winning path.  Pages that lack the path use their own best one.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.wordblocks import text_function
from parcelcast.sources.zones import new_run_dir

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none")

#: Elements whose content is not text.  The head isn't one: its end tag may be left out,
#: and all elements with text that it can have are listed.
OPAQUE = frozenset("canvas iframe math noscript object script style svg template textarea title video audio".split())
#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em embed font i img ins kbd label mark nobr q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset(
    "article aside blockquote body button center details dialog div fieldset figure footer form header html li main menu nav ol "
    "section select table tbody td th tr ul".split())
#: Containers that never hold main text.  Some frameworks put a whole page into a form, so
#: a form only counts as marked.
ASIDE = frozenset("aside button dialog footer menu nav select".split())
#: Words in class, id and role that mark such containers.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer "
    "header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
    "recommended reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Last words of names like "sidebar-wrapper" or "related-posts" that say nothing about the content.
PART_WORDS = frozenset(
    "area articles bar block body bottom box buttons column container content form icons inner item items left link links list main "
    "outer panel posts primary right row secondary section slot title top unit widget wrap wrapper".split())
#: Words of names that tell what is beside or in a container, as in "with-sidebar".
STATE_WORDS = frozenset("after and before has hide is no not show with without".split())
#: What can be longer than the main text of its page.
LONG_ASIDES = frozenset("comment comments consent cookie cookies disqus replies reply respond".split())

#: A container further out with this many times the prose has other parts of the text.
CLEARLY_MORE = 1.2


@dataclass
class TextBlock:
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


@dataclass(eq=False)
class Container:
    tag: str
    name: str  # generalised: the tag and its classes without numbers
    aside: bool  # can't hold main text
    marked: str  # the listed word in its class, id or role, "form" or "hidden"; it may be wrong
    prose: int = 0  # characters outside links


def _mark(name: str) -> str:
    """The listed word that a class, id or role is about, or an empty string.

    That is the last word, as in "site-footer", but for words like "wrapper":
    "related-work" is about work, and "with-sidebar" is about something else.
    """
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    if not STATE_WORDS.isdisjoint(words):
        return ""
    while len(words) > 1 and words[-1] in PART_WORDS:
        words.pop()
    return words[-1] if words and words[-1] in ASIDE_WORDS else ""


def _container(tag: str, attributes: str, inside: list[Container]) -> Container:
    marks, name = [], tag
    given = {kind.lower(): value.strip("\"'").lower() for kind, value in reversed(_ATTRIBUTE.findall(attributes))}
    for kind in ("class", "id", "role"):
        marks += filter(None, map(_mark, given.get(kind, "").split()))
    name += "".join(f".{c}" for c in sorted(set(re.sub(r"[0-9]+", "", given.get("class", "")).split())))
    # The header of an article has its title; a page's header doesn't.
    header = tag == "header" and not any(c.tag in ("article", "main") for c in inside)
    if tag in ("html", "body", "article", "main"):
        marks = []
    if tag == "form":
        marks.append("form")
    if "hidden" in given or given.get("aria-hidden") == "true" or _NOT_SHOWN.search(given.get("style", "")):
        marks.append("hidden")
    marks.sort(key=LONG_ASIDES.__contains__)
    return Container(tag, name, tag in ASIDE or header, marks[-1] if marks else "")


def _unmark(found: list[tuple[TextBlock, list[Container]]]) -> None:
    """Take back the marks of containers around the article or main element with the most
    prose, and of those with most of the page's prose.  The latter stay marked if the
    page has an article without them, as a footer can be longer than a short article."""
    total, plain, article, around = 0, 0, None, []
    for block, inside in found:
        prose = len(block.text) - block.linked
        for c in inside:
            c.prose += prose
        total += prose * all(c.marked not in LONG_ASIDES for c in inside)
        plain += prose * (not any(c.marked for c in inside) and any(c.tag in ("article", "main") for c in inside))
    for _, inside in found:
        at = next((i for i, c in enumerate(inside) if c.tag in ("article", "main")), None)
        # Each comment can be an article, too.
        if at is not None and (article is None or inside[at].prose > article.prose) and all(c.marked not in LONG_ASIDES for c in inside[:at]):
            article, around = inside[at], inside[:at]
    for c in around:
        c.marked = ""
    if 10 * plain > total:
        return
    for _, inside in found:
        for c in inside:
            if c.marked not in LONG_ASIDES and 2 * c.prose > total:
                c.marked = ""


def text_blocks_of(page: str) -> list[TextBlock]:
    """The page's blocks of text outside of menus, notices and the like, in order.
    White space is single and character references are decoded."""
    found: list[tuple[TextBlock, list[Container]]] = []
    stack: list[Container] = []
    parts: list[str] = []
    at, opaque, links, linked = 0, "", 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not any(c.aside for c in stack):
            found.append((TextBlock(tuple(c.name for c in stack), text, linked), stack.copy()))
        parts.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        if m.start() < at:
            continue
        if not opaque:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) * bool(links)
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        closing = bool(m[1])
        if opaque:
            if closing and tag == opaque:
                opaque = ""
            continue
        if tag in OPAQUE and not closing:
            if not m[3].rstrip().endswith("/"):
                if tag in ("script", "style", "textarea", "title"):  # markup inside counts for nothing
                    end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                    at = end.end() if end else len(page)
                else:
                    opaque = tag
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            end_block()
            if tag in CONTAINERS and closing:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].tag == tag:
                        del stack[i:]
                        break
            elif tag in CONTAINERS and tag not in VOID:
                if tag in ("li", "td", "th", "tr") and stack and stack[-1].tag == tag:
                    stack.pop()  # its end tag may be left out
                stack.append(_container(tag, m[3], stack))
    if not opaque:
        parts.append(page[at:])
        end_block()
    _unmark(found)
    return [block for block, inside in found if not any(c.marked for c in inside)]


def best_path(blocks: list[TextBlock]) -> str:
    """The container with the main text.

    First the one with the most prose is found.  Text counts fully for the container
    around it and for half at each step further out; links count against it.  This
    may be one part of several, so the article or main element around it is taken, or
    if there is none, the containers further out that hold clearly more prose.
    """
    score: dict[tuple[str, ...], float] = defaultdict(float)
    total: dict[tuple[str, ...], int] = defaultdict(int)
    for b in blocks:
        path = b.path
        while path and path[-1].split(".")[0] in ("blockquote", "figure", "li", "ol", "tbody", "td", "tr", "ul"):
            path = path[:-1]  # parts of an article
        prose = len(b.text) - 2 * b.linked
        for up in range(len(path)):
            score[path[: len(path) - up]] += prose / 2**up
            total[path[: len(path) - up]] += prose
    if not score:
        return ""
    best = max(score, key=lambda p: (score[p], p))
    outer = [best[:n] for n in range(len(best), 0, -1)]
    for path in outer:
        if path[-1].split(".")[0] in ("article", "main"):
            return "/".join(path)
    for path in outer:
        if total[path] > CLEARLY_MORE * total[best]:
            best = path
    return "/".join(best)


def main_text(blocks: list[TextBlock], path: str) -> str:
    """The blocks at the path or below it, joined by spaces; if there are none, those of
    the page's own best container."""
    for chosen in (path, best_path(blocks)):
        wanted = tuple(chosen.split("/"))
        found = [b.text for b in blocks if b.path[: len(wanted)] == wanted]
        if chosen and found:
            return " ".join(found)
    return " ".join(b.text for b in blocks)


def host(url: str):
    """Lower-case host of a URL, or an empty string."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def extract_pages(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`pages` with a column `main_text`: the article without menus, headers, footers,
    sidebars, notices, adverts, forms and comments.

    It is empty for NULL or textless pages.  Pages without a readable URL vote as one
    host; of paths with equal votes the first in text order wins.  An existing
    column `main_text` is replaced.
    """
    spark = pages.sparkSession
    vote = text_function(lambda x: pa.array([best_path(text_blocks_of(p)) if p else "" for p in x.to_pylist()], pa.string()), "string")
    votes = pages.select(host(url_col).alias("_host"), vote(html_col).alias("path")).where("path != ''").groupBy("_host", "path").count()
    winners = votes.groupBy("_host").agg(F.min_by("path", F.struct(-F.col("count"), F.col("path"))).alias("_path"))
    # One row per host; as a stored table its size is known, and Spark sends it to
    # the pages instead of shuffling them if it is small.
    folder = os.path.join(new_run_dir(spark, "page-paths"), "winners")
    winners.write.parquet(folder)

    def read(html_texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(text_blocks_of(p), path or "") if p else "" for p, path in zip(html_texts.to_pylist(), paths.to_pylist())], pa.string())

    joined = pages.withColumn("_host", host(url_col)).join(spark.read.parquet(folder), "_host", "left")
    return joined.withColumn("main_text", F.arrow_udf(read, "string")(F.col(html_col), F.col("_path"))).drop("_host", "_path")
