"""Main text of web pages: the article, without the parts that a site repeats around it.

Markup decides where it speaks: text in an ``article`` or ``main`` element is
kept; menus, footers, sidebars, notices, adverts, forms and comments go, by
element, ``role`` or class name.  What markup leaves open, such as a page made
of plain ``div`` elements, is decided by a suffix array over each host: the
words of its pages outside declared articles form streams, positions are
grouped by the words that follow them, and groups that reach over several
pages mark long runs that the site repeats.  Blocks made of such runs go, the
others stay.

Runs count from RUN_WORDS words, so suffixes need no order beyond that many:
equal beginnings only have to meet.  They meet by a shuffle on host and
beginning, with the least and greatest page kept per group, so neither a large
host nor a frequent run is gathered in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.stored import stored
from tallyframe.llm.words import SLICE_BYTES, mix, shingle_hashes, text_slices, word_hashes
from tallyframe.session import ship_package

#: Words that a run must have to count as repeated.
RUN_WORDS = 5
_SALTS = 16

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements whose content is not markup; their text is never part of the page's text.
_RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
_UNWANTED = frozenset("aside audio button canvas datalist dialog footer form head menu nav object search select svg template video".split())
_UNWANTED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
_UNWANTED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login "
    "masthead menu nav navbar navigation newsletter notice notices pager pagination popup promo related replies share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar".split()
)
#: With one of these in it, a class name describes a layout that holds the article, too.
_LAYOUT_NAMES = frozenset("has layout no with without".split())
#: A new element of this kind ends an open one, unless an element of the second kind lies between them.
_ENDS_OWN_KIND = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}

_TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)|</[^a-zA-Z][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)"
    r"""(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|hidden|style)(?=[\s=/]|\Z)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s>]+))?""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")

_OPEN, _MAIN, _GONE = range(3)


def _standing(name: str, rest: str, within: int) -> int:
    """Whether an element's text belongs to the article, does not, or is open."""
    if within == _GONE or name in _UNWANTED or (name == "header" and within != _MAIN):
        return _GONE
    if rest and not rest.isspace():
        for attribute, value in _ATTRIBUTE.findall(rest):
            attribute, value = attribute.lower(), value.strip("\"'")
            if attribute == "hidden" or (attribute == "style" and "display:none" in value.replace(" ", "").lower()):
                return _GONE
            if attribute == "role" and value.lower() in _UNWANTED_ROLES:
                return _GONE
            if attribute in ("class", "id") and name not in ("html", "body"):
                for own in value.split():
                    parts = {part.lower() for part in _NAME_PART.findall(own)}
                    if parts & _UNWANTED_NAMES and not parts & _LAYOUT_NAMES:
                        return _GONE
                    if "header" in parts and within != _MAIN and not parts & _LAYOUT_NAMES:
                        return _GONE
            if (attribute == "role" and value.lower() in ("main", "article")) or (attribute == "itemprop" and value == "articleBody"):
                within = _MAIN
    return _MAIN if name in ("article", "main") else within


def page_blocks(html: str) -> list[tuple[int, str]]:
    """Blocks of visible text in page order: 0 if markup leaves it open, 1 in the article, 2 outside; and the text.

    Elements left open end with the element around them.  Line breaks and
    inline elements do not end a block.
    """
    out: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = []
    counts: dict[str, int] = {}
    pieces: list[tuple[bool, str]] = []  # whether unwanted, text

    def close_from(at: int) -> None:
        for name, _ in stack[at:]:
            counts[name] -= 1
        del stack[at:]

    def standing_now() -> int:
        return stack[-1][1] if stack else _OPEN

    def add(text: str) -> None:
        pieces.append((standing_now() == _GONE, text))

    def end_block() -> None:
        for unwanted in (False, True):
            text = " ".join("".join(text for gone, text in pieces if gone == unwanted).split())
            if text:
                standing = _GONE if unwanted else _MAIN if standing_now() == _MAIN else _OPEN
                out.append((standing, text))
        pieces.clear()

    def last(name: str, barriers: str = "") -> int | None:
        if counts.get(name):
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == name:
                    return at
                if stack[at][0] in barriers.split():
                    return None
        return None

    at = 0
    while found := _TAG.search(html, at):
        if found.start() > at:
            add(unescape(html[at : found.start()]))
        at = found.end()
        if not found["name"]:
            continue
        name = found["name"].lower()
        if name == "br":
            add(" ")
            continue
        if name in _BLOCKS:
            end_block()
        if found["end"]:
            opened = last(name)
            if opened is not None:
                if name in _BLOCKS or opened == len(stack) - 1:
                    close_from(opened)
                else:  # an inline element ends alone, blocks opened inside it stay open
                    counts[name] -= 1
                    del stack[opened]
            continue
        if name in _BLOCKS:
            before = last("p", "button table td th") if name != "option" else None
            if name in _ENDS_OWN_KIND:
                before = last(name, _ENDS_OWN_KIND[name]) if last(name, _ENDS_OWN_KIND[name]) is not None else before
            if before is not None:
                close_from(before)
        if name in _RAW:
            close = re.compile(f"</{name}(?=[\\s/>]|\\Z)", re.IGNORECASE).search(html, at)
            at = close.start() if close else len(html)
            continue
        if name in _VOID:
            continue
        stack.append((name, _standing(name, found["rest"], standing_now())))
        counts[name] = counts.get(name, 0) + 1
    add(unescape(html[at:]))
    end_block()
    return out


def _host(url: str | None) -> str:
    host = re.split("[/?#]", (url or "").partition("://")[2], maxsplit=1)[0]
    return "".join(c.lower() if c.isascii() else c for c in host)


def _slices(urls: pa.Array, pages: pa.Array) -> Iterator[tuple[int, int, list[str], list[list[tuple[int, str]]]]]:
    """Runs of rows of bounded size: first row, end row, hosts and blocks."""
    first, size, found = 0, 0, []
    for row, html in enumerate(pages):
        html = html.as_py() or ""
        found.append(page_blocks(html))
        size += len(html)
        if size > SLICE_BYTES or row == len(pages) - 1:
            yield first, row + 1, [_host(u) for u in urls.slice(first, row + 1 - first).to_pylist()], found
            first, size, found = row + 1, 0, []


def _streams(hosts: list[str], pages: list[list[tuple[int, str]]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Per page a key for each run of words outside the article, and a hash of all of them; keys differ between hosts."""
    texts = pa.array(["\n".join(text for standing, text in blocks if standing != _MAIN) for blocks in pages], pa.large_string())
    keys: list[np.ndarray] = []
    for _, _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        runs, firsts = shingle_hashes(words, bounds, RUN_WORDS)
        keys += [runs[a:b] if d - c >= RUN_WORDS else runs[:0] for a, b, c, d in zip(firsts, firsts[1:], bounds, bounds[1:])]
    host_words, host_bounds = word_hashes(*_bytes_of(hosts))
    own = [host_words[a:b].sum(dtype=np.uint64) for a, b in zip(host_bounds, host_bounds[1:])]
    keys = [mix(k + h) for k, h in zip(keys, own)]
    places = [mix(k + np.arange(len(k), dtype=np.uint64)).sum(dtype=np.uint64) for k in keys]
    return keys, np.array(places, np.uint64)


def _bytes_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def _without_runs(blocks: list[dict], repeated: list[int]) -> str:
    """The open blocks of which fewer than half the words lie in repeated runs."""
    sizes = np.diff(word_hashes(*_bytes_of([b["text"] for b in blocks]))[1])
    covered = np.zeros(int(sizes.sum()) + RUN_WORDS, dtype=bool)
    for k in range(RUN_WORDS):
        covered[np.array(repeated, np.int64) + k] = True
    ends = np.cumsum(sizes)
    stays = (b["open"] and 2 * covered[end - size : end].sum() < size for b, end, size in zip(blocks, ends, sizes))
    return "\n".join(b["text"] for b, keep in zip(blocks, stays) if keep)


def extract_text(df: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """Replace ``html`` by the main text of each page, called ``into``; all other columns and rows stay.

    White space inside a block becomes one space, blocks are joined by line
    feeds.  On pages that declare an article its text is taken; on others all
    blocks stay but those that markup tells apart and those of which at least
    half the words lie in runs that another page of the host has, too.  Pages
    with equal text count as one, so stored copies do not erase each other.

    Null and empty pages, and those without a main part, have an empty text.
    Pages without a host are compared with each other.  An empty table stays
    empty.  A column called ``into`` is replaced.
    """
    ship_package(df.sparkSession)
    kept = [c for c in df.columns if c not in (html, into)]
    own = F.struct(*(F.col(f"`{c}`") for c in kept)).alias("own") if kept else F.lit(None).alias("own")
    given = df.select(own, F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"))
    schema = T.StructType(
        [
            given.schema["own"],
            T.StructField("text", T.StringType()),
            T.StructField("blocks", T.ArrayType(T.StructType([T.StructField("open", T.BooleanType()), T.StructField("text", T.StringType())]))),
            T.StructField("page", T.LongType()),
            T.StructField("runs", T.ArrayType(T.LongType())),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hosts, pages in _slices(batch.column(1), batch.column(2)):
                keys, page = _streams(hosts, pages)
                declared = [any(standing == _MAIN for standing, _ in blocks) for blocks in pages]
                texts = ["\n".join(t for s, t in blocks if s == _MAIN) for blocks in pages]
                # Undecided pages keep all their blocks, so that places in ``runs`` are places in them.
                undecided = [not d and any(s == _OPEN for s, _ in blocks) for d, blocks in zip(declared, pages)]
                blocks = [[{"open": s == _OPEN, "text": t} for s, t in b] if u else None for u, b in zip(undecided, pages)]
                columns = [
                    batch.column(0).slice(first, end - first),
                    pa.array(texts, pa.string()),
                    pa.array(blocks, pa.list_(pa.struct([("open", pa.bool_()), ("text", pa.string())]))),
                    pa.array(page.view(np.int64)),
                    pa.array([k.view(np.int64) for k in keys], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            texts = [_without_runs(blocks, places or []) for blocks, places in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["own", "text"])

    parsed = stored(given.mapInArrow(read, schema), "pages")
    runs = parsed.select("page", F.explode("runs").alias("run")).groupBy("run").agg(F.min("page").alias("low"), F.max("page").alias("high"))
    repeated = runs.where("low <> high").select("run", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    decided, open_ = parsed.where("blocks IS NULL"), parsed.where("blocks IS NOT NULL")
    places = open_.select("page", F.posexplode("runs").alias("place", "run")).withColumn("salt", F.pmod("page", F.lit(_SALTS)).cast("int"))
    places = places.join(repeated, ["run", "salt"]).groupBy("page").agg(F.collect_set("place").alias("places"))
    settled = open_.join(places, "page", "left").select("own", "blocks", "places")
    settled = settled.mapInArrow(settle, T.StructType([given.schema["own"], T.StructField("text", T.StringType())]))
    found = decided.select("own", "text").unionByName(settled)
    return found.select(*(F.col("own").getField(c).alias(c) for c in kept), F.col("text").alias(into))
