"""Extract the main text of web pages by working out each host's page template.

A page is read as tokens: its containers, named by their path of elements, and the text
that each one holds directly.  A token's occurrence vector says how often it stands on
each page of the host.  Tokens with the same vector form an equivalence class.  A class is
valid if it nests: the containers around it belong to the class itself or to one other
class.  Valid classes, one inside the other, are the host's template.  Text that shares the
class of its own container is the same wherever that container stands, so it is part of
the template; all other text fills the template's slots.

The main text is in the container whose slots hold the most text outside links, over all
pages of the host; an ``article`` or ``main`` element around it is taken whole.  Inside it,
elements that say they are something else (menus, forms, adverts, comments, ...) and boxes
of template text are left out.  Nothing else is dropped: a paragraph of the article stays
even if every page has it.

A vector is kept as a sum of hashes of (page, count), so a host may have any number of
pages.  A page without a host, or on a host's only page, is judged by its own text.  Null
or empty pages give an empty text; repeated rows are extracted each time.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodlens.llm.common import stored
from lodlens.llm.words import slices

_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|!--|[!?/][^>]*>)""")
_CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=\s|/|$)""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")

#: Elements whose content is no markup; all but the title are never text of the page.
_RAW = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE)
        for name in ("script", "style", "textarea", "title", "noscript", "iframe", "template", "noembed", "xmp")}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = set("""html body div section article main nav header footer aside form ul ol dl table figure details
    center dialog menu fieldset""".split())
_BLOCKS = _CONTAINERS | set("""p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption pre blockquote address
    figcaption summary hr option legend""".split())
_NOT_ARTICLE = set("head nav footer aside form button select dialog menu svg canvas object audio video".split())
#: Words in a class, id or role that mark a part of the page as something other than its article.
_MARKS = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar
    navigation breadcrumb breadcrumbs sidebar complementary comment comments disqus reply replies cookie cookies consent
    gdpr notice notices popup modal newsletter subscribe signup login search share sharing social related recommended
    footer contentinfo masthead toolbar widget widgets copyright""".split())


#: Elements that an opening tag ends without a closing one.
_ENDED_BY = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"},
             "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}, "option": {"option"}}


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _text_token(path: int, text: int) -> int:
    return _hash(f"{path}\n{text}")


_ROOT = _hash("")


class Page:
    """Containers of a page and its blocks of text in page order.

    ``paths`` holds a hash of each container's path, ``parents`` the container around it,
    ``elements`` its element and ``apart`` whether it or one around it is no part of an
    article.  A block is (container, text, characters in links).
    """

    def __init__(self, html: str):
        self.paths, self.parents, self.apart, self.elements, self.blocks = [_ROOT], [0], [False], [""], []
        self._text, self._linked, self._link = [], 0, False
        # Open containers and, inside them, open elements whose text is left out: (element, container, left out).
        self._open = [("", 0, False)]
        at, end = 0, html.rfind(">") + 1
        while found := _TAG.search(html, at, end):
            self._add(html[at:found.start()])
            at = found.end()
            closing, name, attributes = found.groups()
            if name is None:
                if found[0] == "<!--":
                    close = html.find("-->", at)
                    at = close + 3 if close >= 0 else len(html)
                continue
            name = name.lower()
            if name in _BLOCKS:
                self._end_block()
            elif name == "br":
                self._add(" ")
            elif name == "a":
                self._link = not closing
            if closing:
                self._close({name})
            elif name in _RAW:
                close = _RAW[name].search(html, at)
                at = close.start() if close else len(html)
            elif name not in _VOID:
                if name in _BLOCKS:
                    self._close(_ENDED_BY.get(name, {"p"}))
                self._start(name, attributes)
        self._add(_CUT_TAG.split(html[at:], maxsplit=1)[0])
        self._end_block()

    def _add(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._text.append(text)
            self._linked += len(text) if self._link else 0

    def _close(self, names: set[str]) -> None:
        """Close the innermost open element of these names, but no container for another kind of element."""
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in names:
                del self._open[i:]
                return
            if self._open[i][0] in _CONTAINERS and names.isdisjoint(_CONTAINERS):
                return

    def _start(self, name: str, attributes: str) -> None:
        outer, inside, hidden = self._open[-1]
        label, marked = name, name in _NOT_ARTICLE
        if attributes:
            for key, value in _ATTRIBUTE.findall(attributes):
                words = [w.lower() for w in _NAME.findall(value)]
                label += "." + "-".join(words)
                marked = marked or key.lower() == "hidden" or not _MARKS.isdisjoint(words)
        if name == "header":
            marked = marked or not any(e in ("article", "main") for e, *_ in self._open)
        if name not in _CONTAINERS:
            if marked or (hidden and name == outer):
                self._open.append((name, inside, True))
            return
        self._link = False
        self.paths.append(_hash(f"{self.paths[inside]}>{label}"))
        self.parents.append(inside)
        self.elements.append(name)
        self.apart.append(self.apart[inside] or (marked and name not in ("html", "body")))
        self._open.append((name, len(self.paths) - 1, hidden))

    def _end_block(self) -> None:
        if self._text:
            text = " ".join(unescape("".join(self._text)).split())
            if text:
                self.blocks.append((self._open[-1][1], text, self._linked))
            self._text, self._linked = [], 0

    def main_text(self, weights: dict[int, float], fixed: set[int]) -> str:
        """The article's blocks.  ``weights``: free text of the containers by path; ``fixed``: template texts."""
        ids, own = self.paths, self.own_texts()
        # Text on this page only counts where the host's template does not know the container.
        worth = [0.0 if apart else weights.get(i, float(free)) for i, apart, (free, _) in zip(ids, self.apart, own)]
        if not any(worth):
            worth = [0.0 if apart else float(free) for apart, (free, _) in zip(self.apart, own)]
        best = max(range(len(worth)), key=lambda c: (worth[c], -c))
        if worth[best] <= 0:
            return ""
        region, at = best, best
        while at:
            if self.elements[at] in ("article", "main"):
                region = at
            at = self.parents[at]
        if self.elements[region] not in ("article", "main"):
            # Take in the containers around it as long as they add text of their own, such as a heading.
            while self.parents[region] and self.elements[self.parents[region]] != "body" and worth[self.parents[region]] > 0:
                region = self.parents[region]
        inside = [False] * len(ids)
        for c in range(len(ids)):
            inside[c] = ids[c] == ids[region] or (c > 0 and inside[self.parents[c]])
        boxes = {c for c, (_, text) in enumerate(own) if ids[c] != ids[region] and _text_token(ids[c], text) in fixed}
        return "\n\n".join(text for c, text, _ in self.blocks if inside[c] and not self.apart[c] and c not in boxes)

    def own_texts(self) -> list[tuple[int, int]]:
        """Each container's characters outside links, and a hash of its direct text."""
        free, held = [0] * len(self.paths), [[] for _ in self.paths]
        for c, text, linked in self.blocks:
            free[c] += max(len(text) - linked, 0)
            held[c].append(text)
        return [(n, _hash("\n".join(h)) if h else 0) for n, h in zip(free, held)]


def page_tokens(pages: DataFrame) -> DataFrame:
    """Tokens of every page: (host, token, around, is_text, times, free, page)."""

    def tokens(batches):
        for batch in batches:
            for first, n in slices(batch["html"]):
                rows = []
                for host, html in zip(batch["host"].slice(first, n).to_pylist(), batch["html"].slice(first, n)):
                    page = Page(html.as_py() or "")
                    found: dict[tuple, list] = {}
                    for own, parent, apart, (free, text) in zip(page.paths, page.parents, page.apart, page.own_texts()):
                        # Free text of menus and the like can't make them the article.
                        for key, worth in (((own, page.paths[parent], False), 0 if apart else free),
                                           ((_text_token(own, text), own, True), 0)):
                            if key[2] and not text:
                                continue
                            entry = found.setdefault(key, [0, 0])
                            entry[0] += 1
                            entry[1] += worth
                    number = _hash(html.as_py() or "")
                    rows += [(host, *key, *entry, number) for key, entry in found.items()]
                types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["host", "token", "around", "is_text", "times", "free", "page"])

    return pages.select("host", "html").mapInArrow(
        tokens, "host string, token long, around long, is_text boolean, times long, free long, page long")


def host_templates(pages: DataFrame, support: int = 3, share: float = 0.01) -> DataFrame:
    """One row per host: its containers with their free text, and the texts of its template.

    A text belongs to the template only if at least ``support`` pages that differ have it.  Containers on fewer than
    ``share`` of a host's pages are left to the pages themselves, which bounds the row.
    """
    seen = (page_tokens(pages.where("host is not null"))
            .groupBy("host", "token", "around", "is_text")
            .agg(F.count("*").alias("pages"), F.sum("times").alias("times"), F.sum("free").alias("free"),
                 F.sum(F.xxhash64("page", "times").cast("decimal(20,0)")).alias("vector"),
                 # Each different page sets one of 64 bits, so the bits set are at most the pages that differ.
                 F.bit_count(F.bit_or(F.expr("shiftleft(1L, cast(page & 63 as int))"))).alias("differing")))
    # The outermost token stands once on every page, so it has the host's number of pages.
    seen = stored(seen.where((F.col("differing") >= support) | ~F.col("is_text")), "page-tokens")
    tokens = seen.withColumn("class", F.xxhash64("pages", "times", "vector"))
    outer = tokens.where("not is_text").select("host", F.col("token").alias("around"), F.col("class").alias("outer"))
    nested = tokens.join(outer, ["host", "around"])
    one_class = Window.partitionBy("host", "class")
    beyond = F.when(F.col("outer") != F.col("class"), F.col("outer"))
    valid = (nested.withColumns({"low": F.min(beyond).over(one_class), "high": F.max(beyond).over(one_class)})
             .where("low is null or low = high"))
    total = tokens.where((F.col("token") == _ROOT) & ~F.col("is_text")).select("host", F.col("pages").alias("all_pages"))
    return (valid.join(total, "host").where((F.col("pages") >= share * F.col("all_pages")))
            .groupBy("host").agg(
                F.collect_list(F.when(~F.col("is_text"), F.struct("token", (F.col("free") / F.col("pages")).alias("free")))).alias("containers"),
                F.collect_list(F.when(F.col("is_text") & (F.col("outer") == F.col("class")), F.col("token"))).alias("fixed")))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page: (page_id, url, text)."""
    host = F.lower(F.regexp_extract(F.col(url), r"^.*?://([^/?#]*)", 1))
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
                         F.when(host != "", host).alias("host"))
    templates = stored(host_templates(pages), "page-templates")

    def extract(batches):
        for batch in batches:
            for first, n in slices(batch["html"]):
                part, texts = batch.slice(first, n), []
                for html, containers, fixed in zip(part["html"], part["containers"], part["fixed"]):
                    weights = {c["token"]: c["free"] for c in containers.as_py() or ()}
                    texts.append(Page(html.as_py() or "").main_text(weights, set(fixed.as_py() or ())))
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(templates, "host", "left").mapInArrow(extract, f"page_id {kind}, url string, text string")
