"""Main text of web pages, with the help of the template that a site's pages share.

Pages of one host are filled from one template.  Elements that occur equally often on each
of them (equal occurrence vectors) form an equivalence class; the class of elements that
every page has exactly once is the template's skeleton, and classes that repeat inside one
of its elements are nested there.  What differs between pages lies in the skeleton's slots,
and the slot that holds the article is the page's main text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import load

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
# Elements that don't end a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter
    output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements that never hold main text.
FURNITURE = frozenset("""head nav header footer aside form button select menu dialog svg math object canvas audio video
    script style textarea title noscript template iframe""".split())
# Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies consent disqus footer masthead menu nav navbar navigation newsletter notice
    pagination popup promo promoted related respond search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split())
# Elements, or words in a class, id or role, that mark an article.
ARTICLE_NAMES = frozenset("article main content post entry story".split())


def _named(attributes: str) -> tuple[str, frozenset[str]]:
    """Class, id and role as one string, and the words in them."""
    found = [f"{m[1].lower()}={m[2] or m[3] or m[4] or ''}" for m in _ATTRIBUTE.finditer(attributes)]
    text = " ".join(sorted(found))
    return text, frozenset(w for f in found for w in _WORD.findall(f.partition("=")[2].lower()))


def blocks_of(page: str) -> Iterator[tuple[str | None, tuple[str, ...], bool]]:
    """Each block's text, the elements it lies in, and whether it is page furniture.  An
    element that opens gives a row of its own with None as text."""
    stack: list[tuple[str, str, bool]] = []  # tag, element with its names, furniture
    text: list[str] = []
    at = 0
    lower = None

    def here() -> tuple[tuple[str, ...], bool]:
        return tuple(e for _, e, _ in stack), bool(stack) and stack[-1][2]

    def block() -> str:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        return joined

    while found := _MARKUP.search(page, at):
        text.append(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif not found[3]:
                continue
            named = _named(found[3])[1] if found[3] and not found[1] else ()
            if not FURNITURE_NAMES.intersection(named):
                continue
        if joined := block():
            yield joined, *here()
        if found[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        if tag in ("p", "li") and stack and stack[-1][0] == tag:
            stack.pop()
        names, words = _named(found[3]) if found[3] else ("", frozenset())
        hidden = (bool(stack) and stack[-1][2] or tag in FURNITURE
                  or tag not in ("html", "body") and bool(FURNITURE_NAMES & words))
        if tag in VOID or found[3].endswith("/"):
            continue
        stack.append((tag, f"{tag} {names}".strip(), hidden))
        yield None, *here()
        if tag in RAW:
            lower = page.lower() if lower is None else lower
            end = lower.find(f"</{tag}", at)
            at = len(page) if end < 0 else end
    text.append(page[at:])
    if joined := block():
        yield joined, *here()


def _is_article(element: str) -> bool:
    return bool(ARTICLE_NAMES.intersection(_WORD.findall(element.lower())))


def main_text(page: str, slot: str | None) -> str:
    """The blocks of a page that are not furniture, one a line.  If the page has the
    element that its template names as the article's slot, only the blocks in it."""
    found = [(text, inside) for text, inside, hidden in blocks_of(page) if text and not hidden]
    within = [text for text, inside in found if slot in inside]
    return "\n".join(within or [text for text, _ in found])


def site_templates(pages: DataFrame) -> DataFrame:
    """The skeleton of each host's pages: host, pages, elements (in page order, each with
    the repeated classes nested in it) and slot, the element that holds the article.

    Occurrence vectors are compared by a hash that is summed up page by page, so the pages
    of a host are never gathered.  An element that some page lacks is not in the skeleton.
    """
    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("element", pa.string()), ("parent", pa.string()),
                        ("times", pa.int64()), ("place", pa.int64()), ("size", pa.int64())])

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, source in zip(*(c.to_pylist() for c in batch.columns)):
                seen: dict[str, list] = defaultdict(lambda: [None, 0, 0, 0])
                seen[""] = [None, 1, 0, 0]
                place = 0
                for text, inside, hidden in blocks_of(source):
                    if text is None:
                        place += 1
                        own = seen[inside[-1]]
                        if not own[1]:
                            own[0], own[2] = (inside[-2] if len(inside) > 1 else ""), place
                        own[1] += 1
                    elif not hidden:
                        for e in set(inside):
                            seen[e][3] += len(text)
                rows += [(host, page, e, *own) for e, own in seen.items() if own[1]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows
                                             else [pa.array([], f.type) for f in schema], schema=schema)

    found = pages.where("html <> ''").select("host", F.xxhash64("page_id", "html").alias("page"), "html").mapInArrow(
        elements, "host string, page bigint, element string, parent string, times bigint, place bigint, size bigint")
    vector = F.expr("bit_xor(xxhash64(page, times))")
    classes = found.groupBy("host", "element").agg(
        F.count(F.lit(1)).alias("pages"), vector.alias("vector"), F.sum("times").alias("times"),
        F.avg("place").alias("place"), F.sum("size").alias("size"), F.min("parent").alias("parent"))
    root = classes.where("element = ''").select("host", F.col("pages").alias("all_pages"),
                                                F.col("vector").alias("root"))
    classes = classes.where("element <> ''").join(root, "host").where("pages = all_pages")
    repeated = (classes.where("vector <> root").groupBy("host", F.col("parent").alias("element"))
                .agg(F.collect_set("element").alias("repeated")))
    article = F.udf(_is_article, "boolean", useArrow=False)
    return (classes.where("vector = root").join(repeated, ["host", "element"], "left")
            .withColumn("article", article("element")).groupBy("host")
            .agg(F.max("all_pages").alias("pages"),
                 F.array_sort(F.collect_list(F.struct("place", "element", "repeated"))).alias("elements"),
                 F.max(F.when(F.col("article"), F.struct("size", "element")))["element"].alias("slot")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of pages with page_id, url and html: page_id, url and text.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments.  Character references are decoded, white space within a block becomes
    one blank, and blocks are joined by one line feed.  A null html or a page without main
    text gives an empty text; pages without a url share a template.  Repeated rows give
    repeated results.  Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
                         host.alias("host"))
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, s) for h, s in zip(batch.column("html").to_pylist(),
                                                     batch.column("slot").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"),
                                              pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.join(site_templates(pages).select("host", "slot"), "host", "left")
            .select("page_id", "url", "html", "slot")
            .mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return (extract_main_text(load(spark, data_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
