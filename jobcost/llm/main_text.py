"""Main text of web pages, by deducing the template that the pages of a host share.

Every page is read as a row of tokens: the paths of its container elements, and its text blocks.
On each host, tokens with the same occurrence vector, which says how often
a token occurs on each page, form an equivalence class. A class is valid if it covers at least
half of the host's pages and holds an element, so text alone never makes one. Nested by what lies
inside of what, the valid classes are the host's template. What is left between the template's tokens are its slots,
and the main text is what fills them, less those whose elements are known to hold something else
(menus, adverts, forms, comments and the like). If a page has an article element, only slots
inside it count. Text there is taken for template from three different pages on: two may as well be
versions of one article.

A null or empty page has no text. A host with one page has no template, nor has a page without a host. Pages of a host with the
same text are copies, such as two URLs of one page or a repeated row. They count as one page when
the template is deduced, or their own text would look like template, and each gets its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.llm.link_trust import url_host
from jobcost.llm.storage import stored
from jobcost.sources.tables import read_table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <svg(?=[\s/>])[^>]*/>
      | <button(?=[\s/>])[^<]*(?:<(?!/?button[\s/>])[^<]*)*</button\s*>
      | <(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
      | <[!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br button cite code data del dfn em font i img ins kbd "
                   "label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold others with text of their own blocks, or are often left open.
NO_CONTAINER = frozenset("p h1 h2 h3 h4 h5 h6 hr input link meta source area base col embed param "
                         "track".split())
CLOSED_BY_NEXT = frozenset("li dt dd tr td th option".split())
ARTICLES = frozenset(("article", "main"))
OTHER_ELEMENTS = frozenset("head nav footer aside form menu select dialog".split())
#: Words of class names for what is no main text, and those that only say where it is. A name tells
#: what an element holds if it has one of the former and no other words: cookie-notice does,
#: search-and-rescue and no-sidebar do not.
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo "
    "promotion related replies respond search share sharing side sidebar social sponsor sponsored subscribe".split())
PLACE_WORDS = frozenset(
    "area bar block bottom box container global inner item items left links list main outer page panel posts primary "
    "right secondary section site sub top widget wrap wrapper".split())
HOSTS_KEPT = 200
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(1 << 16)
def tells_other(names: str, is_outside: bool = False) -> bool:
    """Whether one of the white-space separated names is that of something else than main text;
    outside articles a header is, too."""
    known = OTHER_WORDS | {"header"} if is_outside else OTHER_WORDS
    words = ({w.lower() for w in WORD.findall(name)} for name in names.split())
    return any(w & known and w <= known | PLACE_WORDS for w in words)


class Block(NamedTuple):
    path: tuple[str, ...]   # containers from the outermost on, as tag or tag.names
    text: str
    inside: tuple[int, ...]   # numbers of these elements on the page


def read_blocks(html: str | None) -> tuple[list[Block], Counter]:
    """Text blocks in page order, less those known to hold something else than main text, and
    how often each container path occurs."""
    blocks, paths, open_, numbers, text, at = [], Counter(), [], [], [], 0
    own_names = ""          # of a paragraph or heading, which is no container
    articles = Counter()    # characters in each article, by its path and how many had that path before
    html = html or ""

    def close_block() -> None:
        if (words := unescape("".join(text)).split()) and not tells_other(own_names):
            blocks.append(Block(tuple(open_), " ".join(words), tuple(numbers)))
            if article := innermost_article(blocks[-1].path):
                articles[article, paths["/".join(article)]] += len(blocks[-1].text)
        text.clear()

    for found in MARKUP.finditer(html):
        text.append(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        close_block()
        names = " ".join("".join(n) for n in NAMES.findall(found["more"]))
        own_names = names if tag in NO_CONTAINER else ""
        if tag in NO_CONTAINER:
            continue
        if found["end"]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i].partition(".")[0] == tag:
                    del open_[i:], numbers[i:]
                    break
            continue
        if tag in CLOSED_BY_NEXT and open_ and open_[-1].partition(".")[0] == tag:
            open_.pop()
            numbers.pop()
        if not found["more"].endswith("/"):
            open_.append(f"{tag}.{names}" if names else tag)
            numbers.append(at)
            paths["/".join(open_)] += 1
    text.append(html[at:])
    close_block()
    longest = max(articles, key=articles.get)[0] if articles else ()
    other = {path for path in {b.path for b in blocks} if holds_other(path, longest)}
    return [b for b in blocks if b.path not in other], paths


def innermost_article(path: tuple[str, ...]) -> tuple[str, ...]:
    """``path`` up to its last article or main element; empty if there is none."""
    for depth in range(len(path), 0, -1):
        if path[depth - 1].partition(".")[0] in ARTICLES:
            return path[:depth]
    return ()


def holds_other(path: tuple[str, ...], longest: tuple[str, ...] = ()) -> bool:
    """Whether an element of ``path`` is known to hold something else than main text.

    Names say nothing about articles and what encloses the page's longest one. Articles inside
    another are judged by name, since comments are often marked up so.
    """
    inside = ""
    for depth, element in enumerate(path, 1):
        tag, _, names = element.partition(".")
        if tag in OTHER_ELEMENTS or tag == "header" and not inside:
            return True
        is_article = tag in ARTICLES
        if (names and tag not in ("html", "body") and not (is_article and inside != "article")
                and path[:depth] != longest[:depth]
                and tells_other(names, not inside)):
            return True
        inside = tag if is_article else inside
    return False


def text_token(block: Block) -> str:
    """The block's path and a hash of its text, which is much shorter than most texts."""
    return f"{'/'.join(block.path)}>{blake2b(block.text.encode(errors='replace'), digest_size=16).hexdigest()}"


def page_tokens(html: str | None) -> tuple[int, Counter, set[str]]:
    """A hash of the page's text, equal for copies; the occurrences of the page's tokens, which
    are container paths and text blocks; and those tokens that are text in articles."""
    blocks, tokens = read_blocks(html)
    text = "\n".join(b.text for b in blocks)
    content = int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), signed=True)
    tokens[""] = 1   # the page as a whole
    texts = [(text_token(b), b) for b in blocks]
    tokens.update(token for token, _ in texts)
    return content, tokens, {token for token, b in texts if innermost_article(b.path)}


def nest_classes(classes: Iterable[Iterable[str]]) -> set[str]:
    """Tokens of the valid classes that nest into one template, from the page inwards."""
    template = {""}
    valid = (c for c in map(list, classes) if any(">" not in token for token in c))
    for token in sorted((t for c in valid for t in c), key=len):   # what is outside is shorter
        if _parent(token) in template:
            template.add(token)
    return template


def _parent(token: str) -> str:
    path, is_text, _ = token.partition(">")
    return path if is_text else path.rpartition("/")[0]


def main_text(html: str | None, template: set[str]) -> str:
    """What fills the template's slots for main text, one block a line.

    Articles of a host share headings and phrases that belong to each of them. So text in an article
    is template only if an element inside the article holds it and nothing of the page's own.
    """
    blocks = [(b, len(innermost_article(b.path)), text_token(b) in template) for b in read_blocks(html)[0]]
    has_article = any(depth for _, depth, _ in blocks)
    own = {element for b, _, is_shared in blocks if not is_shared for element in b.inside}
    return "\n".join(b.text for b, depth, is_shared in blocks if (depth or not has_article) and (
        not is_shared or depth and (depth == len(b.path) or b.inside[-1] in own)))


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, classes) for every host with at least two different ``pages`` (host, html)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(host, token, page, n, 3 if token in inside else 2)
                     for host, html in zip(batch["host"], batch["html"])
                     for page, tokens, inside in [page_tokens(html)] for token, n in tokens.items()]
            yield pd.DataFrame(found, columns=["host", "token", "page", "n", "least"])

    tokens = (pages.select("host", "html").where("host <> ''")
              .mapInPandas(count, "host string, token string, page long, n long, least int")
              .groupBy("host", "token", "page", "least").agg(F.max("n").alias("n")))
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(20, 0)"))
    vectors = stored(tokens.groupBy("host", "token", "least").agg(vector.alias("vector"), F.count("*").alias("n_pages"))
                     .where("n_pages >= least"), "page-tokens")
    sizes = vectors.where("token = ''").select("host", F.col("n_pages").alias("of"))
    return (vectors.join(sizes, "host").where("2 * n_pages >= of")
            .groupBy("host", "vector").agg(F.collect_list("token").alias("tokens"))
            .groupBy("host").agg(F.collect_list("tokens").alias("classes")))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: (page_id, url, text)."""
    pages = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    templates = stored(host_templates(pages), "host-templates")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, set[str]] = {}
        for batch in batches:
            texts = []
            for host, html, classes in zip(batch["host"], batch["html"], batch["classes"]):
                if host not in known:
                    if len(known) == HOSTS_KEPT:
                        known.clear()
                    known[host] = nest_classes(classes if classes is not None else [])
                texts.append(main_text(html, known[host]))
            yield batch[["page_id", "url"]].assign(text=texts)

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(templates, "host", "left").mapInPandas(fill, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract(read_table(spark, tables, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
