"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one per block element.  Text lengths are summed over
a window sliding down the lines; the sum surges where the article starts and
dives to zero where it ends, and the heaviest stretch in between is kept whole.
Elements that say they are something else (menus, forms, adverts, comments)
leave blank lines behind, and linked text weighs nothing, so menus cannot bridge
two stretches.
"""

from __future__ import annotations

import re
import sys
from html import unescape

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 3  # lines summed at a time

# Attributes up to the end of a tag.  Quotes count only after an equals sign, and a tag never closed takes the rest of the page.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|\Z)"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)(?=[\s/>])" + ATTRIBUTES + r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>" + ATTRIBUTES + r")"
    r"|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-hidden|style)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b""", re.I)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SPACED = {"br", "td", "th"}
LANDMARKS = {"article", "main"}
# Elements that may lack an end tag, with the siblings that end them; a paragraph ends at any block.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Blocks that are part of the text of the element around them.
TEXT_BLOCKS = HEADINGS | SIBLINGS.keys() | set("p section ul ol dl blockquote pre figure figcaption table thead tbody tfoot hgroup".split())
ASIDE_TAGS = set("nav footer aside form button select dialog menu head object canvas".split())
INSET_TAGS = set("form button select dialog object canvas".split())
SURROUNDING_NAMES = set(
    "breadcrumb breadcrumbs comment comments contentinfo complementary copyright disqus footer login masthead menu nav "
    "navbar navigation related replies respond sidebar toolbar".split())
INSET_NAMES = set(
    "ad ads advert adverts advertisement advertising banner consent cookie cookies dialog feedback form gdpr modal "
    "newsletter notice notices pager pagination popup promo promotion reactions reply search share sharing signup social "
    "sponsor sponsored subscribe widget widgets".split())
COMMENT_NAMES = set("comment comments disqus replies reply respond".split())
TITLE_NAMES = set("article entry post title".split())
LONG = 300  # characters outside links that make an element more than an inset


def blank_lines(tag: str, attrs: str, in_article: bool, size: int, most: bool) -> int:
    """Blank lines left by an element that is no part of the article, by its tag, class, id, role or hiding.

    One for what often stands between two paragraphs, a whole window for what
    surrounds articles, and zero for an element to keep.  ``size`` counts its characters
    outside links, and ``most`` tells whether they are most of the page's.  Names are only
    a hint: but for comments, they remove no element that holds most of the text, and
    in an article a word within a longer name removes only short elements.
    """
    if tag == "form" and most:
        return 0
    if tag in ASIDE_TAGS or (tag == "header" and not in_article):
        return 1 if tag in INSET_TAGS else WINDOW
    if not attrs or tag in ("html", "body", "main"):
        return 0
    for name, value, hidden in ATTRIBUTE.findall(attrs):
        value = value.strip("\"'").lower()
        if hidden or (name.lower() == "aria-hidden" and value == "true"):
            return 1
        if name.lower() == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return 1
        elif name and name.lower() != "aria-hidden":
            if name.lower() == "id" and (tag in HEADINGS or tag == "article"):
                continue  # often made from the title
            # Parts of an article are named after their subject, as in "related-work": only a whole name tells.
            names = set(value.split() if tag in HEADINGS or tag in ("article", "section") else re.split(r"[^a-z]+", value))
            found = names & (SURROUNDING_NAMES | INSET_NAMES)
            if not names & COMMENT_NAMES and (most or (in_article and size >= LONG and not found & set(value.split()))):
                continue
            if names & SURROUNDING_NAMES or (not in_article and "header" in names and not names & TITLE_NAMES):
                return WINDOW
            if names & INSET_NAMES:
                return 1
    return 0


def _ends(tokens: list[re.Match]) -> dict[int, int]:
    """For every opening tag that is closed, by position in ``tokens``, the position of its closing tag."""
    open_tags: dict[str, list[int]] = {}
    ends = {}
    for i, token in enumerate(tokens):
        tag = (token["tag"] or "").lower()
        if token["close"]:
            if open_tags.get(tag):
                ends[open_tags[tag].pop()] = i
        elif tag and tag not in VOID:
            open_tags.setdefault(tag, []).append(i)
    return ends


def _text_before(html: str, tokens: list[re.Match]) -> list[int]:
    """For every token, the characters of text outside links before it; then those of the whole page."""
    sums, total, linked, at = [], 0, False, 0
    for token in tokens:
        total += 0 if linked else len(html[at:token.start()].strip())
        sums.append(total)
        at = token.end()
        if (token["tag"] or "").lower() == "a":
            linked = not token["close"]
    return [*sums, total + len(html[at:].strip())]


def _end_of(html: str, tokens: list[re.Match], ends: dict[int, int], starts: dict[int, int], i: int) -> tuple[int, int]:
    """Where the page goes on after the element that starts at token ``i``: the next token, and the place in ``html``.

    An element without an end tag ends at its next sibling or with its parent.
    What follows its first text or block counts as a sibling.
    """
    tag, close = tokens[i]["tag"].lower(), ends.get(i)
    if close is not None and tag != "p" and tag not in SIBLINGS:
        return close + 1, tokens[close].end()
    j, filled = i + 1, False
    while j < len(tokens):
        filled = filled or bool(html[tokens[j - 1].end():tokens[j].start()].strip())
        other = (tokens[j]["tag"] or "").lower()
        if j == close:
            return j + 1, tokens[j].end()
        if tokens[j]["close"]:
            if starts.get(j, i) < i:
                return j, tokens[j].start()
        elif other and other not in INLINE and other not in VOID:
            if tag == "p" or other in LANDMARKS or (other in SIBLINGS[tag] if tag in SIBLINGS else filled):
                return j, tokens[j].start()
            filled = True
            if close is None or ends.get(j, j) < close:
                j = ends.get(j, j)
        j += 1
    return j, len(html)


def page_lines(html: str) -> list[tuple[str, int, int]]:
    """The page's lines with the weight of each, its characters outside links, and the element around it.

    Elements beside the article become blank lines.  If the page marks
    its article, lines outside it weigh nothing and are blank too, and every line inside has a weight.
    """
    tokens = list(TOKEN.finditer(html))
    ends = _ends(tokens)
    starts = {end: start for start, end in ends.items()}
    before = _text_before(html, tokens)
    lines: list[tuple[str, int, int, bool]] = []
    parts: list[str] = []
    state = {"weight": 0}
    gap = [("", 0, -1, False)] * WINDOW
    around: list[tuple[int, int]] = []  # open elements that hold text blocks: start and end
    landmark_end, whole_end, links, at, i = -1, -1, 0, 0, 0

    def add(text: str) -> None:
        if text:
            parts.append(unescape(text))
            if not links:
                state["weight"] += len(parts[-1].strip())

    def close_line() -> None:
        line = " ".join("".join(parts).split())
        if line:
            weight = max(state["weight"], 1) if whole_end >= 0 else state["weight"]
            lines.append((line, weight, around[-1][0] if around else -1, landmark_end >= 0))
        parts.clear()
        state["weight"] = 0

    while i < len(tokens):
        token = tokens[i]
        add(html[at:token.start()])
        at = token.end()
        tag, closing = (token["tag"] or "").lower(), bool(token["close"])
        size = 0
        if tag and not closing:
            end = ends.get(i)
            if end is None:
                end = _end_of(html, tokens, ends, starts, i)[0] if token["attrs"] != ">" and tag not in INLINE and tag not in VOID else -1
            size = before[end] - before[i]
        blank = 0 if closing or not tag or tag in VOID else blank_lines(
            tag, token["attrs"], landmark_end >= 0, size, 2 * size > before[-1])
        if blank:
            close_line()
            if landmark_end < 0:
                lines.extend(gap[:blank])
            i, at = _end_of(html, tokens, ends, starts, i)
            continue
        if tag == "a":
            links = 0 if closing else 1
        elif tag in SPACED:
            parts.append(" ")
        elif tag and tag not in INLINE:
            close_line()
            links = 0
            if closing:
                while around and around[-1][1] <= i:
                    around.pop()
            elif tag not in TEXT_BLOCKS and tag not in VOID:
                around.append((i, ends.get(i, len(tokens))))
            if tag in LANDMARKS and not closing:
                end = ends.get(i, len(tokens))
                if landmark_end < 0:
                    lines.extend(gap)
                    landmark_end = end
                # All of an article counts, and all of a main part without one.
                if whole_end < 0 and (tag == "article" or not any(
                        (t["tag"] or "").lower() == "article" for t in tokens[i:end])):
                    whole_end = end
        if i == whole_end:
            whole_end = -1
        if i == landmark_end:
            lines.extend(gap)
            landmark_end = -1
        i += 1
    add(html[at:])
    close_line()
    marked = any(inside for *_, inside in lines)
    return [(line, weight, element) if inside or not marked else ("", 0, -1) for line, weight, element, inside in lines]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by a blank line; empty if there is none.

    Stretches of text with blocks in the same element are parts of one article.
    """
    if not html:
        return ""
    lines = page_lines(html)
    weights = [weight for _, weight, _ in lines]
    groups: list[tuple[set[int], set[int]]] = []  # places of lines, and elements around them
    start = None
    for i in range(len(lines) + 1):
        if i < len(lines) and any(weights[i:i + WINDOW]):
            start = i if start is None else start  # the surge
        elif start is not None:
            places = set(range(start, i))  # the dive
            elements = {lines[n][2] for n in places if weights[n]}
            for group in [g for g in groups if g[1] & elements]:
                groups.remove(group)
                # Linked lines in between belong to the article too if they stand in the same element.
                places |= group[0] | {n for n in range(min(group[0]), start) if lines[n][2] in group[1] & elements}
                elements |= group[1]
            groups.append((places, elements))
            start = None
    best = max(groups, key=lambda g: (sum(weights[n] for n in g[0]), -min(g[0])), default=(set(), set()))
    return "\n\n".join(lines[n][0] for n in sorted(best[0]) if lines[n][0])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article found in ``html``, and ``n_chars``, its length in code points.

    A null or empty page, or one without text of its own, has an empty text.
    Columns of these names are replaced; all rows and other columns stay.
    """
    def extract(series: pd.Series) -> pd.Series:
        return series.map(main_text, na_action=None)

    text = F.pandas_udf(extract, "string").asNondeterministic()(F.col("html"))
    return pages.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
