"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per text block, with blank lines where the layout changes. Text density is the sum
of line lengths over a sliding window. The article is a region that reaches a density threshold and ends where the
density drops to zero.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.text import text_or_empty

# HTML tags grouped by their effect on text flow.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section".split()
)
LINE_BREAK_TAGS = CONTAINER_TAGS | set(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary table "
    "td th tr ul".split()
)
IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())
BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
# Keywords in a class, id or role that mark boilerplate, and those that mark a header as part of the article.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)
ARTICLE_KEYWORDS = set("article entry post story".split())

MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"""|<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
STATE_PREFIXES = ("has-", "no-", "with-")
MIN_MAIN_CONTENT_RATIO = 0.25


@dataclass(frozen=True)
class LineBlockParams:
    """The density threshold is ``surge_chars`` characters in ``window_lines`` lines, capped at the page's peak density.

    The article is the region with the title, or else the longest. All regions in the page's main element are included.
    Other regions are included if they share the article's container, or have ``min_share`` of its length in a single
    container.
    """

    window_lines: int = 3
    surge_chars: int = 80
    min_share: float = 0.5


class Element(NamedTuple):
    """An open element. Its ``rank`` is 2 inside an article, 1 elsewhere in the main element, and -1 in boilerplate."""

    tag: str
    classes: str = ""
    rank: int = 0
    in_main: bool = False


class Line(NamedTuple):
    """A text block. ``length`` excludes whitespace and non-title link text. ``home`` is its container element."""

    text: str = ""
    length: int = 0
    home: Element = Element("")
    is_title: bool = False


def with_main_text(
    pages: DataFrame, params: LineBlockParams = LineBlockParams()
) -> DataFrame:
    """Extract the article from each row's ``html`` into ``text``, with one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Null pages and pages with only
    boilerplate and links produce an empty string. Malformed markup is parsed on a best-effort basis. Rows are processed
    independently without a shuffle, and any existing ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def extract_text_udf(sources: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(source.as_py(), params) for source in sources),
            pa.string(),
        )

    return pages.withColumn(
        "text", extract_text_udf(F.make_valid_utf8(text_or_empty("html")))
    )


def extract_main_text(source: str, params: LineBlockParams = LineBlockParams()) -> str:
    lines = list(_extract_lines(source, params.window_lines))
    selected_ids = {
        id(line)
        for region in _select_article_regions(_restrict_to_main_content(lines), params)
        for line in region
    }
    selected_ids |= {
        id(line)
        for region in _split_dense_regions(lines, params)
        for line in region
        if line.home.in_main
    }
    return "\n".join(
        line.text for line in lines if line.text and id(line) in selected_ids
    )


def _split_dense_regions(
    lines: list[Line], params: LineBlockParams
) -> list[list[Line]]:
    return [
        lines[start:end]
        for start, end in find_dense_regions([line.length for line in lines], params)
    ]


def _select_article_regions(
    lines: list[Line], params: LineBlockParams
) -> list[list[Line]]:
    """Select the region with the title, or else the longest, plus any that share its container or are long enough."""
    regions = _split_dense_regions(lines, params)
    if not regions:
        return []
    titled_regions = [
        region for region in regions if any(line.is_title for line in region[:-1])
    ]
    article = max(titled_regions or regions, key=_total_text_length)
    container = max(article, key=lambda line: line.length).home
    min_length = params.min_share * _total_text_length(article)

    def is_article_region(region: Sequence[Line]) -> bool:
        """Compare length per container, since a comment thread can exceed the article but spans many containers."""
        max_length = max(
            _total_text_length(group)
            for _, group in groupby(region, lambda line: id(line.home))
        )
        return (
            region is article
            or max_length >= min_length
            or (region[0].home is container and container.tag not in ("", "body"))
        )

    return list(filter(is_article_region, regions))


def _restrict_to_main_content(lines: list[Line]) -> list[Line]:
    """Blank out lines outside the articles, or else the main element, if those contain the title or enough text."""
    for rank in (2, 1):
        content_lines = [line for line in lines if line.home.rank >= rank]
        if any(line.is_title for line in content_lines) or _total_text_length(
            content_lines
        ) > MIN_MAIN_CONTENT_RATIO * _total_text_length(lines):
            return [
                line if line.home.rank >= (1 if line.is_title else rank) else Line()
                for line in lines
            ]
    return lines


def _total_text_length(lines: Iterable[Line]) -> int:
    return sum(line.length for line in lines)


def find_dense_regions(
    lengths: Sequence[int], params: LineBlockParams
) -> Iterator[tuple[int, int]]:
    """Yield the half-open line range of each run of non-zero text density that reaches the threshold."""
    window = params.window_lines
    window_sums = np.convolve([0, *lengths, 0], np.ones(window, np.int64))
    threshold = max(1, min(params.surge_chars, window_sums.max()))
    for start, end in np.flatnonzero(np.diff(window_sums > 0)).reshape(-1, 2):
        if window_sums[start : end + 1].max() >= threshold:
            yield start, end - window + 1


def _extract_lines(source: str, gap_lines: int) -> Iterator[Line]:
    """Strip the markup, inserting ``gap_lines`` blank lines between dissimilar containers, except after a title."""
    prev_container, follows_title = None, False
    for fragments, container, is_title in _parse_text_blocks(source):
        text = " ".join("".join(fragment for fragment, _ in fragments).split())
        if not text:
            continue
        if (
            container is not prev_container
            and not follows_title
            and (container != prev_container or container.tag == "article")
        ):
            yield from [Line()] * gap_lines
        prev_container = container
        follows_title = is_title
        length = sum(
            len("".join(fragment.split()))
            for fragment, is_link in fragments
            if is_title or not is_link
        )
        yield Line(text, length, container, is_title)


def _parse_text_blocks(
    source: str,
) -> Iterator[tuple[list[tuple[str, bool]], Element, bool]]:
    """Yield the ``(text, is_link)`` fragments, container and title flag of each non-boilerplate block."""
    root = Element("")
    stack = [(root, root)]
    open_tags = Counter()
    fragments = []
    pos = 0
    source = source.removeprefix("\N{BYTE ORDER MARK}") + "<hr>"
    for markup in MARKUP_PATTERN.finditer(source):
        parent, container = stack[-1]
        if markup.start() > pos and parent.rank >= 0:
            fragments.append(
                (_decode_entities(source[pos : markup.start()]), open_tags["a"] > 0)
            )
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if fragments and (tag in LINE_BREAK_TAGS or pos == len(source)):
            yield fragments, container, open_tags["h1"] > 0
            fragments = []
        tag_to_close = (
            tag
            if markup["closes"] or (tag == parent.tag and tag in IMPLICITLY_CLOSED_TAGS)
            else None
        )
        if open_tags[tag_to_close]:
            closed_tag = None
            while closed_tag != tag_to_close:
                closed_tag = stack.pop()[0].tag
                open_tags[closed_tag] -= 1
        if (
            tag
            and not markup["closes"]
            and tag not in VOID_TAGS
            and not markup["attributes"].endswith(('"/', "'/", " /"))
        ):
            parent, container = stack[-1]
            element = _build_element(tag, markup["attributes"], parent)
            stack.append(
                (
                    element,
                    (
                        element
                        if tag in CONTAINER_TAGS and container.rank < 2
                        else container
                    ),
                )
            )
            open_tags[tag] += 1


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Overlong numeric ones are invalid and can exceed Python's digit limit, so replace them."""
    return (
        html.unescape(re.sub(r"&#\d{99,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    keywords = {
        word
        for name in names
        if not name.startswith(STATE_PREFIXES)
        for word in re.findall("[a-z]+", name)
    }
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    classes = attributes.get("class") or attributes.get("id", "")
    if "main" in (tag, attributes.get("role")) and not is_hidden:
        return Element(tag, classes, max(1, parent.rank), in_main=True)
    is_page_header = (
        "header" in (tag, *keywords)
        and parent.rank < 1
        and keywords.isdisjoint(ARTICLE_KEYWORDS)
    )
    is_boilerplate = tag not in ("html", "body") and (
        is_page_header or not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    if parent.rank < 0 or tag in BOILERPLATE_TAGS or is_hidden or is_boilerplate:
        return Element(tag, rank=-1)
    return Element(tag, classes, 2 if tag == "article" else parent.rank, parent.in_main)
