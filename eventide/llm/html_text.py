"""Main text of web pages, by wrappers inferred for each page template of a host.

A wrapper is a union-free regular expression over a template's tags: aligning page after
page turns mismatches into optional or repeated groups, and differing text into
slots. What the slots hold over all pages of the template tells articles from menus,
notices and other page furniture.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import looked_up, save

HOSTS = 2000  # wrappers a task holds before it hands them on
SPREAD = 64  # partial wrappers of a template are merged in this many groups first
SEEN = 5  # pages on which a text must be the same to count as part of the template
LINKED = 0.8  # share of link text from which a slot is a menu

DEPTH = 100  # nested elements that a path names; what lies deeper belongs to the last of them
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
# Quotes count only after an equals sign, so a stray one does not swallow the end of its tag.
ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+)>""")
HIDDEN = frozenset("script style noscript template svg iframe select textarea button".split())  # elements without text of the page
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Tags that begin and end a block of text; all others are part of the running text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table
tbody td tfoot th thead title tr ul""".split())
SECTIONS = frozenset("article aside body div footer form header html main nav section".split())  # those that lay out a page
LISTS = frozenset("dl menu ol ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag ends the open elements named here, up to the nearest of the second list.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"),
        "th": ("td th", "tr table"), "option": ("option", "form")}
# Parts of tag, class, id and role names that mark page furniture, and those that mark the article.
FURNITURE = frozenset("""ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs byline comment comments consent cookie
cookies dialog disqus footer form head header login menu meta modal nav navbar navigation newsletter notice notices pager pagination
popup promo promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription
tags title toolbar widget""".split())
ARTICLE = frozenset("article main content post entry story".split())
NEVER = frozenset("aside dialog footer head header menu nav title".split())  # tags that never enclose the article
BESIDE = 10  # how much more text than an article beside it an element with a furniture word must hold to count as one


@dataclass
class Part:
    """A piece of a wrapper: an element, a group of neighbours, or a text slot (named #)."""

    name: str
    parts: list[Part] = field(default_factory=list)
    text: str | None = None  # of a slot: its text while every page had the same
    repeated: bool = False
    optional: bool = False
    pages: int = 1
    size: int = 0  # characters of text, and how many of them are links
    linked: int = 0

    def pattern(self) -> str:
        """The wrapper as a regular expression over tags, with slots as #."""
        inner = "".join(p.pattern() for p in self.parts)
        whole = "#" if self.name == "#" else f"({inner})" if self.name.startswith("(") else f"<{self.name}>{inner}</>"
        mark = {(True, True): "*", (True, False): "+", (False, True): "?"}.get((self.repeated, self.optional), "")
        return f"({whole}){mark}" if mark and whole[0] != "(" else whole + mark


def element_name(tag: str, attributes: str) -> str:
    """Tag with its class, id and role words, without numbers: post-12 and post-13 are one name."""
    words = {re.sub(r"\d+", "", w) for m in NAME.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}
    return ".".join([tag, *sorted(words - {""})])


def tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """(tag, whether it is an end tag, attributes, "") or ("", False, "", text), in page order, without comments and hidden elements.

    Takes time in proportion to the page, however broken it is: a search that finds nothing is not repeated.
    """
    at, size, quoted, unclosed = 0, len(html), True, set()
    last = html.rfind(">")
    while at < size:
        start = html.find("<", at)
        if start < 0:
            start = size
        if start > at:
            yield "", False, "", html[at:start]
        at = start
        tag = TAG.match(html, at)
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            at = end + 3 if end >= 0 else size
        elif not tag and html[at + 1:at + 2] not in ("/", "!", "?"):
            yield "", False, "", html[at:at + 1]
            at += 1
        elif at > last:
            return  # the page ends inside this tag
        elif not tag:
            at = html.find(">", at) + 1
        else:
            found = ATTRIBUTES.match(html, tag.end()) if quoted else None
            quoted = found is not None
            at = found.end() if found else html.find(">", at) + 1
            name, attributes = tag[2].lower(), html[tag.end():at - 1]
            if name not in HIDDEN:
                yield name, bool(tag[1]), attributes, ""
            elif not tag[1] and not attributes.endswith("/") and name not in unclosed:
                end = re.compile(rf"</{name}\b[^>]*>?", re.I | re.A).search(html, at)
                if end:
                    at = end.end()
                elif name in ("script", "style"):
                    return
                else:
                    unclosed.add(name)


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """(path of element names, text, characters of it in links) for every block of text, in page order.

    Runs on malformed pages: missing and stray end tags only shift where a block ends.
    """
    path, text, links, in_link, deeper = [], [], 0, False, 0

    def ended() -> list[tuple[tuple[str, ...], str, int]]:
        nonlocal text, links
        whole, size = " ".join(unescape("".join(text)).split()), links
        text, links = [], 0
        return [(tuple(path), whole, min(size, len(whole)))] if whole else []

    for tag, closing, attributes, said in tokens(html):
        if not tag:
            text.append(said)
            links += len(said.strip()) if in_link else 0
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            yield from ended()
            if deeper and closing:
                deeper -= 1
                continue
            tags = [name.split(".", 1)[0] for name in path]
            if closing:
                if tag in tags:
                    del path[len(tags) - 1 - tags[::-1].index(tag):]
                continue
            if "p" in tags[-1:] or tags[-1:] and tags[-1] in HEADINGS:
                path.pop()
                tags.pop()
            closed, within = (x.split() for x in ENDS.get(tag, ("", "")))
            for at in range(len(tags) - 1, -1, -1):
                if tags[at] in within:
                    break
                if tags[at] in closed:
                    del path[at:]
                    break
            if tag != "hr" and not attributes.endswith("/"):
                if len(path) < DEPTH:
                    path.append(element_name(tag, attributes))
                else:
                    deeper += 1
    yield from ended()


def merged(a: Part, b: Part) -> Part:
    return Part(a.name, align(a.parts, b.parts) if a.parts or b.parts else [], a.text if a.text == b.text else None, a.repeated or b.repeated,
                a.optional or b.optional, a.pages + b.pages, a.size + b.size, a.linked + b.linked)


def fold(parts: list[Part]) -> list[Part]:
    """Neighbours that repeat, alone or as a group of up to four, become one repeated part."""
    for width in range(1, 5):
        out: list[Part] = []
        for part in parts:
            out.append(part)
            unit, before = out[-width:], out[-2 * width:-width]
            names = [p.name for p in unit]
            if len(before) == width and names == [p.name for p in before] and (width == 1 or len(set(names)) > 1):
                joined = [merged(x, y) for x, y in zip(before, unit)]
                for p, x, y in zip(joined, before, unit):
                    p.pages = max(x.pages, y.pages)
                out[-2 * width:] = [Part(f"({' '.join(names)})", joined)] if width > 1 else joined
                out[-1].repeated = True
            elif width > 1 and len(out) > width and out[-width - 1].name == f"({' '.join(names)})":
                group = out[-width - 1]
                group.parts = [merged(x, y) for x, y in zip(group.parts, unit)]
                del out[-width:]
        parts = out
    return parts


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """One sequence that matches both: what only one side has becomes optional."""
    one, two = [p.name for p in a], [p.name for p in b]
    if one == two:
        return [merged(x, y) for x, y in zip(a, b)]
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, one, two, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [merged(x, y) for x, y in zip(a[i:j], b[k:m])]
        else:
            for part in (*a[i:j], *b[k:m]):
                part.optional = True
                out.append(part)
    return fold(out)


def page_wrapper(html: str) -> Part:
    """The wrapper that matches one page."""
    root = Part("page")
    open_parts: list[Part] = [root]
    for path, text, linked in blocks(html):
        names = [p.name for p in open_parts[1:]]
        same = next((i for i, (x, y) in enumerate(zip(names, path)) if x != y), min(len(names), len(path)))
        # A new block in an element of the same name is a new element unless text already flows around it.
        if same == len(path) == len(names):
            same -= bool(path)
        del open_parts[same + 1:]
        for name in path[same:]:
            open_parts[-1].parts.append(Part(name))
            open_parts.append(open_parts[-1].parts[-1])
        open_parts[-1].parts.append(Part("#", text=text, size=len(text), linked=linked))

    def folded(part: Part) -> Part:
        part.parts = fold([folded(p) for p in part.parts])
        return part

    return folded(root)


@lru_cache(10_000)
def words_of(name: str) -> frozenset[str]:
    return frozenset(re.split(r"[^a-z]+", name))


def template(paths: Iterable[tuple[str, ...]]) -> int:
    """Number that pages share if the same sections hold their text.

    What an article is made of does not count, nor do boxes of furniture, which come and go.
    """
    layout = set()
    for path in paths:
        outer: list[str] = []
        for name in path:
            if name.split(".", 1)[0] not in SECTIONS:
                break
            outer.append(name)
            if words_of(name) & ARTICLE:
                break
        last = words_of(outer[-1]) if outer else frozenset()
        if not last & FURNITURE or last & (ARTICLE | {"body"}):
            layout.add("/".join(outer))
    return zlib.crc32("\n".join(sorted(layout)).encode("utf-8", "replace"))


def marked(path: tuple[str, ...]) -> set[tuple[str, ...]]:
    """Elements of a path, each as the path to it, with a furniture word.

    Inside an article only boxes can be furniture, and lists that have no other name; its text and tables stay
    whatever their class, and its header keeps its headings.
    """
    inside, found = False, set()
    for at, name in enumerate(path):
        marks, tag = words_of(name), name.split(".", 1)[0]
        heading = tag in HEADINGS
        if inside and tag not in SECTIONS and tag not in NEVER and not (tag in LISTS and marks - {tag} <= FURNITURE):
            continue
        if marks & FURNITURE and not (inside and (heading or marks & FURNITURE == {"header"} and path[-1].split(".", 1)[0] in HEADINGS)):
            found.add(path[:at + 1])
        inside = inside or bool(marks & ARTICLE)
    return found


def furniture(sizes: dict[tuple[str, ...], int]) -> set[tuple[str, ...]]:
    """The paths that lie in page furniture, of all ``sizes`` (characters of text at each path).

    A furniture word does not count on an element that holds most of the text,
    such as a body of class has-sidebar, unless an article stands beside it.
    """
    marks = {path: marked(path) for path in sizes}
    for element in sorted(set().union(*marks.values()), key=lambda e: (-len(e), e)):
        if element[-1].split(".", 1)[0] in NEVER:
            continue
        above, own, other = {element[:n] for n in range(1, len(element) + 1)}, 0, 0
        for path, size in sizes.items():
            if marks[path] <= above:
                if path[:len(element)] == element:
                    own += size
                else:
                    apart = next((i for i, (x, y) in enumerate(zip(path, element)) if x != y), len(path))
                    other += size * (BESIDE if any(words_of(name) & ARTICLE for name in path[apart:]) else 1)
        if own > other:
            for found in marks.values():
                found.discard(element)
    return {path for path, found in marks.items() if found}


def slots(part: Part, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], Part]]:
    for p in part.parts:
        if p.name == "#":
            yield path, p
        else:
            yield from slots(p, path if p.name.startswith("(") else (*path, p.name))


def rules(wrapper: Part) -> tuple[list[str], list[str]]:
    """(paths whose text belongs to the article, blocks among them that are furniture)."""
    found: dict[tuple[str, ...], list[Part]] = {}
    for path, slot in slots(wrapper):
        found.setdefault(path, []).append(slot)
    # Links and texts that many pages share say nothing about where the article is.
    left_out = furniture({path: sum(p.size - p.linked for p in parts if p.text is None or p.pages < SEEN) for path, parts in found.items()})
    found = {path: parts for path, parts in found.items() if path not in left_out}
    within = {path: parts for path, parts in found.items() if any(words_of(name) & ARTICLE for name in path)}
    if within:
        found = within
    else:
        found = {path: parts for path, parts in found.items() if sum(p.linked for p in parts) < LINKED * sum(p.size for p in parts)}
        # Without a marked article: down to the smallest element that holds most of the text.
        depth, total = 0, sum(p.size for parts in found.values() for p in parts)
        while True:
            sizes: dict[tuple[str, ...], int] = {}
            for path, parts in found.items():
                if len(path) > depth + 1:
                    sizes[path[:depth + 1]] = sizes.get(path[:depth + 1], 0) + sum(p.size for p in parts)
            best = max(sizes, key=sizes.get, default=None)
            if best is None or sizes[best] < 0.6 * total:
                break
            found = {path: parts for path, parts in found.items() if path[:depth + 1] == best}
            depth += 1
    return ["/".join(path) for path in found], sorted(boxes([(path, slot) for path, slot in slots(wrapper) if path in found], wrapper.pages))


def boxes(article: list[tuple[tuple[str, ...], Part]], pages: int) -> set[str]:
    """Blocks (as ``block_key``) among an article's slots that are furniture: boxes before or after all that differs.

    Such a box says the same on every page and is laid out like nothing else in the
    article. Headings, paragraphs, lists and quotes stay however often they repeat.
    """
    differ = [at for at, (_, slot) in enumerate(article) if slot.text is None]
    flow = {article[at][0] for at in differ}
    return {block_key(path, slot.text) for at, (path, slot) in enumerate(article)
            if differ and not differ[0] < at < differ[-1] and slot.text is not None and slot.pages >= max(SEEN, pages)
            and path not in flow and all(name.split(".", 1)[0] in SECTIONS for name in path)}


def block_key(path: tuple[str, ...], text: str) -> str:
    return "/".join(path) + "\n" + text


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, template, pattern, paths, fixed): the wrapper of each template and what it says about the article.

    Every page takes part. Tasks merge their own pages first and a template's partial
    wrappers meet in groups, so a template with most of the pages is no single task's work.
    """
    partial = "host string, template long, turn int, wrapper binary"

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, int], Part] = {}

        def handed() -> pd.DataFrame:
            turn = TaskContext.get().partitionId() % SPREAD
            frame = pd.DataFrame([(*key, turn, pickle.dumps(w)) for key, w in held.items()], columns=["host", "template", "turn", "wrapper"])
            held.clear()
            return frame

        for batch in batches:
            for host, html in zip(batch["host"], batch["html"]):
                own = page_wrapper(html or "")
                key = host, template(path for path, _ in slots(own))
                held[key] = merged(held[key], own) if key in held else own
                if len(held) >= HOSTS:
                    yield handed()
        if held:
            yield handed()

    def joined(group: pd.DataFrame) -> Part:
        whole = None
        for data in sorted(group["wrapper"]):
            own = pickle.loads(data)
            whole = merged(whole, own) if whole else own
        return whole

    def some(group: pd.DataFrame) -> pd.DataFrame:
        return group.iloc[:1].assign(turn=0, wrapper=pickle.dumps(joined(group)))

    def last(group: pd.DataFrame) -> pd.DataFrame:
        whole = joined(group)
        paths, fixed = rules(whole)
        return group[["host", "template"]].iloc[:1].assign(pattern=whole.pattern(), paths=[paths], fixed=[fixed])

    return (pages.select(host_of(F.col("url")).alias("host"), "html").mapInPandas(infer, partial)
            .groupBy("host", "template", "turn").applyInPandas(some, partial)
            .groupBy("host", "template").applyInPandas(last, "host string, template long, pattern string, paths array<string>, fixed array<string>"))


def main_text(html: str | None, paths: list[str], fixed: list[str]) -> str:
    """The article's blocks of a page, joined by an empty line."""
    known, left_out = set(paths), set(fixed)
    return "\n\n".join(text for path, text, _ in blocks(html or "") if "/".join(path) in known and block_key(path, text) not in left_out)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Character references are decoded, white space within a block becomes one space.
    A null or empty page, or one without an article, has the empty text. Pages with
    a null url count as one host. Repeated rows stay; other columns are ignored.
    """
    known = save(wrappers(pages).select("host", "template", "paths", "fixed"))

    @F.pandas_udf("long")
    def template_of(html: pd.Series) -> pd.Series:
        return pd.Series([template(path for path, _, _ in blocks(page or "")) for page in html], dtype="int64")

    @F.pandas_udf("string")
    def text(html: pd.Series, paths: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(*row) for row in zip(html, paths, fixed)], dtype=object)

    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), template_of("html").alias("template"))
    rows = rows.join(looked_up(known), ["host", "template"])
    return rows.select("page_id", "url", text("html", "paths", "fixed").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
