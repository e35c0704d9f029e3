"""Main text of web pages, from parser events and smoothed text-to-tag ratios."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that run on within a line; all others start a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
ASIDE = frozenset("aside button datalist dialog fieldset footer head header iframe menu nav noscript object script select style "
                  "svg template textarea".split())
# Words in class, id or role that mark menus, notices, adverts and comments, if the main text is not inside.
ASIDE_NAMES = frozenset("ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
                        "consent cookie cookies disqus dropdown footer gdpr header login masthead menu modal nav navbar navigation "
                        "newsletter notice notices pager pagination popup promo promoted promotion recommended related remark replies "
                        "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that go with those in an id without saying what the element holds.
LAYOUT_NAMES = frozenset("area block bottom box container content inner left list main outer page panel right section site top wrap wrapper".split())
# Elements of just these names are often longer than the text they follow.
REMARKS = frozenset("comment comments disqus related replies reply".split())
# An open element ends where one of these starts inside it.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
MAIN = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REGIONS = frozenset(("", "html", "body", "div", "section", "td", *MAIN))


def named_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's class, role or id tells of menus, notices, adverts or comments.

    An id is often made from the words of a heading, like ``related-work``, so all
    its words must tell; a heading itself is never meant.
    """
    if tag in ("html", "body", *HEADINGS):
        return False
    for key, value in attrs:
        if value and key in ("class", "id", "role"):
            words = re.findall("[a-z]+", value.lower())
            if not ASIDE_NAMES.isdisjoint(words) and (key != "id" or (ASIDE_NAMES | LAYOUT_NAMES).issuperset(words)):
                return True
    return False


class Line(NamedTuple):
    text: str
    tags: int
    linked: int  # characters in links
    path: tuple[int, ...]  # the elements around it, from the outside in


class Lines(HTMLParser):
    """Turns a page into lines of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # name, number, whether main text can't be inside
        self.names = [""]
        # Elements that may stand beside the main text: those around them, and whether they do even if they are longer.
        self.marked: dict[int, tuple[tuple[int, ...], bool]] = {}
        self.mains: dict[int, tuple[int, ...]] = {}  # article and main elements, with those around them
        self.text: list[str] = []
        self.tags = self.linked = 0
        self.in_link = False
        self.lines: list[Line] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.open[-1][2]:
            self.lines.append(Line(text, self.tags, self.linked, tuple(n for _, n, _ in self.open)))
        if text:
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = " ".join([v.lower() for k, v in attrs if k in ("class", "id", "role") and v])
        marked = tag == "form" or (bool(names) and named_aside(tag, attrs))
        if tag not in INLINE or marked:
            self.end_line()
        if tag not in INLINE:
            while (at := max(i for i, (name, _, _) in enumerate(self.open) if name not in INLINE)) and self.ends(self.open[at][0], tag):
                del self.open[at:]
        if tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag == "a":
            self.in_link = True
        if tag not in VOID:
            number, beside = len(self.names), tag in ASIDE or self.open[-1][2]
            if (marked or tag in MAIN) and not beside:
                around = tuple(n for _, n, _ in self.open)
                if tag in MAIN:
                    self.mains[number] = around
                if marked:
                    self.marked[number] = around, not REMARKS.isdisjoint(names.split())
            self.open.append((tag, number, beside))
            self.names.append(tag)

    @staticmethod
    def ends(name: str, tag: str) -> bool:
        """Whether the start of a block ``tag`` ends an open element ``name`` around it."""
        return name in ENDED_BY and (ENDED_BY[name] is None or tag in ENDED_BY[name])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements end themselves in HTML

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.in_link = False
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if tag in INLINE and any(name not in INLINE for name, _, _ in self.open[at + 1 :]):
            return  # an inline element does not close the blocks inside it
        if tag not in INLINE or self.open[at][1] in self.marked:
            self.end_line()
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.in_link:
            self.linked += len(data.strip())

    def core(self) -> set[int]:
        """Main elements, and the articles (in them, if there are any) that the fewest marked elements hold.

        Articles inside others, or marked themselves inside marked elements, are comments and the like.
        """
        mains = {e for e in self.mains if self.names[e] == "main"}
        depth = {e: sum(n in self.marked for n in around) for e, around in self.mains.items()
                 if e not in mains and not any(self.names[n] == "article" for n in around) and (not mains or mains.intersection(around))}
        return mains | {e for e, d in depth.items() if d == min(depth.values()) and not (d and e in self.marked)}

    def main_lines(self) -> list[Line]:
        """The lines outside elements that their names set beside the main text.

        A name does not count on an element around an article or main element, as
        in ``<div class="no-sidebar"><article>``, nor, where there is none, on one
        that holds most of the text (all of it, if the name is just "comments").
        """
        marked = {e: of for e, of in self.marked.items() if e not in self.mains}
        if not marked:
            return self.lines
        core = self.core()
        holders = {n for e in core for n in self.mains[e]}
        held: Counter[int] = Counter()
        own: defaultdict[int, Counter[int]] = defaultdict(Counter)  # text by the innermost marked element and the core elements around it
        for text, _, _, path in self.lines:
            inside = [n for n in path if n in marked]
            held.update(dict.fromkeys(inside, len(text)))
            own[inside[-1] if inside else 0].update({n: len(text) for n in path if n in core or not n})
        free, beside = own[0], set()
        # From the outside in, and those that are less surely beside the main text first.
        for e in sorted(marked, key=lambda e: (sum(n in marked for n in marked[e][0]), marked[e][1], e)):
            around, remarks = marked[e]
            scope = next((n for n in reversed(around) if n in core), 0)
            if not beside.isdisjoint(around) or (e not in holders and (scope in holders or (free[scope] > 0 if remarks else held[e] <= free[scope]))):
                beside.add(e)
            else:
                free.update(own[e])
        return [line for line in self.lines if beside.isdisjoint(line.path)]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>``, which HTML takes for a comment."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing with the ends held."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def region_around(lines: list[Line], chosen: list[int], names: list[str]) -> int:
    """The smallest element around the chosen lines and the headings before them, and around what else belongs to them.

    Text beside that element, such as a short closing section, belongs to it
    unless most of it is links.
    """
    heads = [i for i in range(chosen[0]) if any(names[e] in HEADINGS for e in lines[i].path)]
    titles = [i for i in heads if not lines[i].linked and any(names[e] == "h1" for e in lines[i].path)]
    around = commonprefix([lines[i].path[:-1] or (0,) for i in [*chosen, *heads[-1:], *titles]])  # a line's own element is no region
    regions = [e for e in around if names[e] in REGIONS]
    text, linked = Counter(), Counter()
    for line in lines:
        inside = set(line.path).intersection(regions)
        text.update(dict.fromkeys(inside, len(line.text)))
        linked.update(dict.fromkeys(inside, line.linked))
    while len(regions) > 1 and 2 * (linked[regions[-2]] - linked[regions[-1]]) <= text[regions[-2]] - text[regions[-1]]:
        regions.pop()
    return regions[-1]


def main_text(html: str | None) -> str:
    """The article of a page as one line of text.

    Lines of high smoothed text-to-tag ratio form the content cluster: a
    threshold is moved to the middle between the means of both sides until it
    stays.  The article or main element around nine tenths of the cluster's text
    is the content region; without one, it is the smallest element around all of
    the cluster, its headings and the text that goes with them.  All its lines
    are returned, short ones too, except those in elements beside the main text.
    """
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.main_lines()
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines], float)
    ratios = smooth(sizes / np.maximum(1, [line.tags for line in lines]))
    cut = ratios.mean()
    for _ in range(50):
        high = ratios >= cut
        moved = (ratios[high].mean() + ratios[~high].mean()) / 2 if (~high).any() and high.any() else cut
        if abs(moved - cut) < 1e-9:
            break
        cut = moved
    chosen = np.flatnonzero(ratios >= cut)
    held: dict[int, float] = {}
    for i in chosen:
        for element in lines[i].path[:-1] or (0,):
            if parser.names[element] in REGIONS:
                held[element] = held.get(element, 0.0) + sizes[i]
    region = max(e for e, size in held.items() if size >= 0.9 * held[0])
    around = next(path[: path.index(region) + 1] for i in chosen if region in (path := lines[i].path))
    region = next((e for e in around if parser.names[e] in MAIN), None)
    if region is None:
        kept = {region_around(lines, chosen.tolist(), parser.names)}
    else:
        kept = parser.core() | {region}  # a page may have several articles
    return " ".join([line.text for line in lines if not kept.isdisjoint(line.path)])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    ``pages`` needs ``page_id, url, html``.  Null or empty pages, and pages with
    nothing but menus and the like, have an empty text.  Repeated rows are
    extracted alike.
    """
    text = F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
