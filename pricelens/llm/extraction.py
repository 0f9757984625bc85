"""Main text of web pages by tag-path ratios.

Every run of text in a page belongs to a path of block elements from the root
(``html/body/article/p``). Article paragraphs share one path and hold long,
punctuated text; menus, links and notices sit on other paths and hold short
text without punctuation. Per path the page's text length and punctuation are
added up, smoothed over neighbouring blocks, fused into one score and compared
with a threshold. The main text is the article that the passing paths lie in,
or else what their common ancestor holds besides lists of links.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

BLOCKS = frozenset(
    "html body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address details summary fieldset center hgroup nav header footer aside form "
    "menu dialog search".split())
# Elements whose text is never shown, or is not part of an article.
HIDDEN = frozenset("script style title template noscript textarea select option button iframe object svg math "
                   "canvas audio video".split())
SIDE_TAGS = frozenset("nav header footer aside menu dialog search".split())
# Words in a class, id or role that mark page furniture, unless the element holds the page's main part.
SIDE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer colophon sidebar aside complementary "
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
    "gdpr notice notices alert popup modal newsletter subscribe subscription signup login share sharing social "
    "related recommended comment comments reply replies respond disqus discussion widget pagination pager".split())
REPLY_WORDS = frozenset("comment comments reply replies respond disqus discussion".split())
# A start tag of the key closes an open element of these tags.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th")}
SCOPES = frozenset("ul ol dl table".split())
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？؟،]")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
THRESHOLD = 0.2


def _side_words(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    if tag in ("html", "body", "article", "main"):
        return set()
    named = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value)
    words = {part.lower() for part in NAME_PARTS.findall(named)} & SIDE_WORDS
    return words | {"form"} if tag == "form" else words


@dataclass
class _Suspect:
    """An element that is page furniture by its name, and what it holds."""

    replies: bool
    length: int = 0
    article: bool = False
    heading: bool = False


class _Blocks(HTMLParser):
    """Collects the page's text blocks, each with its path, link length and the suspects around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, path and the suspects around; None inside page furniture.
        self.stack: list[tuple[str, str, tuple[_Suspect, ...] | None]] = [("", "", ())]
        self.suspects: list[tuple[_Suspect, ...]] = []  # each with those around it, outer ones first
        self.hidden: list[str] = []
        self.found: list[tuple[str, str, int, tuple[_Suspect, ...]]] = []
        self.text: list[str] = []
        self.linked = 0
        self.in_link = False

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            _, path, around = self.stack[-1]
            if text and around is not None:
                self.found.append((path, text, self.linked, around))
                steps = {step.partition(".")[0] for step in path.split("/")} if around else ()
                for suspect in around:
                    suspect.article |= "article" in steps or "main" in steps
                    suspect.heading |= "h1" in steps
            self.text, self.linked = [], 0

    def _close(self, tags: tuple[str, ...], scopes: frozenset[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in tags:
                del self.stack[i:]
                return
            if self.stack[i][0] in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in BLOCKS:
            self._end_block()
            self._close(("p",), BLOCKS - {"p"})
            if tag in CLOSES:
                self._close(CLOSES[tag], SCOPES)
            _, path, around = self.stack[-1]
            if tag in SIDE_TAGS:
                around = None
            elif around is not None and (words := _side_words(tag, attrs)):
                around = (*around, _Suspect(words <= REPLY_WORDS))
                self.suspects.append(around)
            name = next((value for key, value in attrs if key == "class" and value), "")
            self.stack.append((tag, f"{path}/{tag}.{name}" if name else f"{path}/{tag}", around))
        elif tag == "a":
            self.in_link = True
        elif tag in ("br", "hr", "img", "input"):
            self.text.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr", "img", "input"):
            self.text.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
        elif tag in BLOCKS:
            self._end_block()
            self._close((tag,), frozenset())
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()

    def blocks(self) -> list[tuple[str, str, int]]:
        """The blocks outside page furniture.

        On a page without an article elsewhere, a suspect is none if it holds
        most of the text or a titled article. Comments don't count as text,
        unless the page's title is among them.
        """
        cleared: set[int] = set()

        def free(around: tuple[_Suspect, ...]) -> bool:
            return all(id(suspect) in cleared for suspect in around)

        if self.suspects:
            whole = 0
            for _, text, _, around in self.found:
                if not any(suspect.replies and not suspect.heading for suspect in around):
                    whole += len(text)
                    for suspect in around:
                        suspect.length += len(text)
            has_article = any(_in_article(path) for path, _, _, around in self.found if free(around))
            for *outer, suspect in self.suspects:
                if has_article:
                    break
                if free(tuple(outer)) and (2 * suspect.length > whole or suspect.article and suspect.heading):
                    cleared.add(id(suspect))
                    has_article = suspect.article and any(_in_article(path) for path, _, _, around in self.found if free(around))
        return [(path, text, linked) for path, text, linked, around in self.found if free(around)]


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in page order, joined by blank lines.

    Markup that is cut off or badly nested is read as far as it goes. A page
    that is NULL, empty or holds only page furniture gives an empty string.
    """
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks()
    if not blocks:
        return ""
    totals: dict[str, list[int]] = {}
    for path, text, linked in blocks:
        total = totals.setdefault(path, [0, 0, 0])
        total[0] += max(len(text) - linked, 0)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    ratios = {path: (length / count, marks / count) for path, (length, marks, count) in totals.items()}
    # Smooth: each block takes in a share of its neighbours' path ratios.
    own = [ratios[path] for path, _, _ in blocks]
    around = [own[0], *own, own[-1]]
    fused: dict[str, float] = {}
    each: dict[str, float] = {}
    for i, (path, _, _) in enumerate(blocks):
        length, marks = (0.25 * around[i][k] + 0.5 * around[i + 1][k] + 0.25 * around[i + 2][k] for k in (0, 1))
        # A path is as good as its text is long in all, too: one caption is not an article.
        each[path] = max(each.get(path, 0.0), length * (1 + marks))
        fused[path] = max(fused.get(path, 0.0), each[path] * totals[path][0] ** 0.5)
    least = THRESHOLD * max(fused.values())
    passing = [path for path, score in fused.items() if score >= least and totals[path][0]]
    if not passing:
        return ""
    articles = tuple({root for path in passing if (root := _in_article(path))})
    if articles:
        return "\n\n".join(text for path, text, _ in blocks if f"{path}/".startswith(articles))
    # Short sections on paths of their own count by their blocks, not by their total, and the title belongs to the text.
    least = THRESHOLD * max(each[path] for path in passing)
    passing += [path for path in totals if totals[path][0] and (each[path] >= least and totals[path][1] or "/h1" in path)]
    root = _common_parent(passing)
    return "\n\n".join(text for path, text, linked in blocks if f"{path}/".startswith(root) and 2 * linked <= len(text))


def _in_article(path: str) -> str:
    """The path of the article or main element around a path; empty if there is none."""
    steps = path.split("/")
    for name in ("article", "main"):
        for i, step in enumerate(steps):
            if step.partition(".")[0] == name:
                return "/".join(steps[:i + 1]) + "/"
    return ""


def _common_parent(paths: list[str]) -> str:
    """The path of the innermost element around all ``paths``; a lone path of one step is its own."""
    parents = [path.split("/")[:-1] if path.count("/") > 1 else path.split("/") for path in paths]
    return "/".join(os.path.commonprefix(parents)) + "/" if any(parents) else ""


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars`` (its code points).

    NULL or empty pages give an empty text; repeated pages each keep their
    row; other columns of ``pages`` are left out.
    """
    fields = {c: pages.schema[c].dataType.simpleString() for c in (id_col, url_col)}

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch[html_col].map(main_text, na_action=None)
            yield pd.DataFrame({id_col: batch[id_col], url_col: batch[url_col], "text": text.astype(object),
                                "n_chars": text.map(len).astype("int64")})

    schema = ", ".join(f"`{c}` {t}" for c, t in fields.items()) + ", text string, n_chars long"
    return pages.select(id_col, url_col, html_col).mapInPandas(extract, schema)
