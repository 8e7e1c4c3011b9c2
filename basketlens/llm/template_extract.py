"""Main text of web pages, by deduction of each host's page template.

Pages of a host are made from one template. A page is read as tokens: its containers, each with its
path, and its pieces of text. Tokens that occur equally often on the same pages of a host form an
equivalence class. Classes nest by path, and may be on all pages or only on some. Text that is always in
its container belongs to the template, and so do containers that hold links in place of text. What stays
in the other slots, outside menus, adverts and the like, is the main text.

Occurrence vectors are compared by sums of hashes of page and count. So a host's pages are never
brought together, however many it has.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from basketlens.session import stored


#: A host needs this many pages before their template is trusted.
MIN_PAGES = 5
MAX_LINK_SHARE = 0.6

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    # A tag or quote that isn't closed runs to the end of the page.
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^\"'>]++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = set("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_CONTAINERS = set("article aside body dialog div dl fieldset footer form header main menu nav ol section select table "
                  "ul button".split())
#: Elements that are containers only if named like boilerplate, and the start tags that end them; p ends at any block.
_BRIEF = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, **dict.fromkeys(("td", "th"), {"td", "th", "tr", "tbody"}),
          "tr": {"tr", "tbody"}, **dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "figure", "center"), set())}
_BOILERPLATE_TAGS = set("aside button dialog footer menu nav select".split())
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer login menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
#: Names that begin with one of these are never those of the main text, however long it is.
_NEVER_MAIN = set("ad ads advert advertisement advertising comment comments reply replies respond sponsor sponsored".split())


@dataclass
class _Container:
    tag: str
    path: int
    parent: _Container | None = None
    named: bool = False  # its name or form tag tells of boilerplate
    skipped: bool = False
    never_main: bool = False
    in_main: bool = False
    unlinked: int = 0  # characters outside links, in it and in all it holds
    holds_main: bool = False
    chars: int = 0
    link_chars: int = 0
    texts: list[int] = field(default_factory=list)


def _hash(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\x1f".join(map(str, parts))) - 2**63


def _skip_boilerplate(boxes: list[_Container]) -> None:
    """Skip containers named like boilerplate, but not those around the main part of the page.

    That part is a main element or the longest article. A page with neither has it in whatever holds
    most of the unlinked text, but for adverts and readers' comments.
    """
    for box in reversed(boxes):  # what a container holds comes after it
        box.unlinked += max(0, box.chars - box.link_chars)
        if box.parent and not box.skipped:
            box.parent.unlinked += box.unlinked
    articles = [b for b in boxes if b.tag == "article" and not (b.named or b.skipped or b.never_main)]
    main = [b for b in boxes if b.tag == "main" and not b.skipped] + sorted(articles, key=lambda b: -b.unlinked)[:1]
    possible = [b for b in boxes if not (b.named or b.skipped or b.never_main)]  # the page itself is one
    for box in main or [max(possible, key=lambda b: b.chars - b.link_chars)]:
        box.in_main = True
    for box in main:
        while box and not box.holds_main:
            box.holds_main = True
            box = box.parent
    for box in boxes[1:]:
        longest = not main and not box.never_main and 2 * box.unlinked > boxes[0].unlinked
        by_name = box.named and not box.holds_main and not longest
        box.skipped = box.skipped or box.parent.skipped or by_name
        box.in_main = box.in_main or box.parent.in_main


def read_page(page: str, template: frozenset[int] = frozenset()) -> tuple[list[str], list[_Container]]:
    """The blocks of main text in page order, and all containers; tokens in ``template`` are left out.

    Headings within the main part stay, as sections of many articles have the same ones.
    """
    root = _Container("", 0)
    stack, seen, blocks, parts = [root], [root], [], []
    links, heading = 0, False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            top = stack[-1]
            token = _hash(top.path, text)
            top.texts.append(token)
            top.chars += len(text)
            blocks.append((top, text, heading, token))

    for match in _TOKEN.finditer(page):
        if match["text"]:
            parts.append(match["text"])
            if links > 0:
                stack[-1].link_chars += len(match["text"].strip())
            continue
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if match["close"] else 1
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        heading = not match["close"] and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        if not match["close"] and stack[-1].tag in _BRIEF:
            ends = _BRIEF[stack[-1].tag]
            if ends is None or tag in ends:
                stack.pop()
        names, brief = "", tag in _BRIEF
        if not match["close"] and (brief or tag in _CONTAINERS):
            names = " ".join("".join(n) for n in _NAMES.findall(match["rest"])).lower()
        named = tag == "form" or tag != "body" and not _BOILERPLATE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
        if tag not in _CONTAINERS and not (brief and (named or match["close"])):
            continue
        if match["close"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if not brief or at == len(stack) - 1:
                del stack[at or len(stack):]
            continue
        path = _hash(stack[-1].path, tag, re.sub(r"\d+", "", names))
        page_header = tag == "header" and not any(c.tag in ("article", "main") for c in stack)
        never = stack[-1].never_main or named and any(re.split(r"[^a-z]+", n)[0] in _NEVER_MAIN for n in names.split())
        stack.append(_Container(tag, path, stack[-1], named, tag in _BOILERPLATE_TAGS or page_header, never))
        seen.append(stack[-1])
    end_block()
    _skip_boilerplate(seen)
    for box in seen[1:]:
        box.skipped = box.skipped or box.parent.skipped or box.path in template
    return [text for box, text, heading, token in blocks
            if not box.skipped and (token not in template or heading and box.in_main)], seen


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's tokens outside known boilerplate, with how often they occur and what is beside them.

    Pages with the same tokens have the same ``page``. Those without any text are left out.
    """
    for batch in batches:
        out: list[dict] = []
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            count = defaultdict(lambda: [0, 0, 0, 0])
            beside = defaultdict(int)
            for box in read_page(page or "")[1]:
                if not box.skipped:
                    beside[box.path] += len(box.texts)
                    for n, value in enumerate((1, box.chars, box.link_chars)):
                        count[box.path, box.path][n] += value
                    for text in box.texts:
                        count[text, box.path][0] += 1
            if any(beside.values()):
                same = _hash(*sorted((token, c[0]) for (token, _), c in count.items()))
                out.append({"host": host, "page": same, "tokens": [
                    {"token": token, "path": path, "vector": _hash(same, c[0]) % 2**31, "times": c[0], "chars": c[1],
                     "link_chars": c[2], "texts": beside[path]} for (token, path), c in count.items()]})
        yield pa.RecordBatch.from_pylist(out, _ARROW)


_FIELDS = ("token", "path", "vector", "times", "chars", "link_chars", "texts")
_KIND = "host string, page bigint, tokens array<struct<" + ", ".join(f"{n}: bigint" for n in _FIELDS) + ">>"
_ARROW = pa.schema([("host", pa.string()), ("page", pa.int64()), ("tokens", pa.list_(pa.struct([(n, pa.int64()) for n in _FIELDS])))])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the tokens that belong to the template of a host, from (host, html)."""
    # Copies of a page count once: what they share is their content, not a template.
    different = pages.mapInArrow(_tokens, _KIND).dropDuplicates(["host", "page"])
    tokens = stored(different.select("host", F.inline("tokens")).groupBy("host", "token", "path").agg(
        F.count(F.lit(1)).alias("pages"), *[F.sum(c).alias(c) for c in _FIELDS[2:]]).filter(F.col("pages") >= MIN_PAGES), "page-tokens")
    # Tokens of one class have equal vectors. Containers that a page has once are slots of its template.
    boxes = tokens.filter("token = path")
    menus = boxes.filter((F.col("times") == F.col("pages")) & (F.col("token") != 0)
                         & (F.col("link_chars") > MAX_LINK_SHARE * F.col("chars")))
    texts = tokens.filter("token <> path")
    # A text is fixed if it is in the class of its container: wherever that is, the text is too.
    own = boxes.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("vector").alias("_vector"))
    placed = texts.join(own, texts["host"].eqNullSafe(own["_host"]) & (texts["path"] == own["_path"]))
    labels = placed.filter("vector = _vector").select("host", "token")
    # Other classes are nested in a container with more pages. On their pages the text beside them has to
    # change, else they are an article that several pages show.
    classes = placed.filter("vector <> _vector").groupBy("host", "path", "vector", "pages").agg(
        F.collect_list("token").alias("tokens"), F.sum("times").alias("fixed"), F.first("texts").alias("texts"))
    nested = classes.filter("2 * fixed <= texts").select("host", F.explode("tokens").alias("token"))
    return stored(menus.select("host", "token").unionByName(labels).unionByName(nested).groupBy("host").agg(
        F.collect_set("token").alias("template")), "templates")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and text: the blocks of the main text joined by line feeds.

    Character references are decoded and white space inside a block is one space. A null page has an
    empty text, and repeated rows have a row each. Pages are read whole, in time that grows with their length.
    Pages without a host in their url share one template. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("key"), F.col(url_col).alias("url"), F.coalesce(host, F.lit("")).alias("host"),
                        F.col(html_col).alias("html"))
    templates = host_templates(rows.select("host", "html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(read_page(page or "", frozenset(template or ()))[0])
                     for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["url"], pa.array(texts, pa.string())], ["key", "url", "text"])

    kind = rows.select("key", "url").schema.add("text", "string")
    found = rows.join(templates, "host", "left").select("key", "url", "html", "template").mapInArrow(run, kind)
    return found.withColumnsRenamed({"key": id_col, "url": url_col})
