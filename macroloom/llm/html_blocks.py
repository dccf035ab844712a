"""Parse an HTML page into a flat list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# A block's region, inferred from the surrounding markup: boilerplate (FURNITURE), outside the page's article (OUTSIDE),
# possible boilerplate with an ambiguous name (DOUBTFUL), no signal (UNMARKED), or inside the article (ARTICLE).
FURNITURE, OUTSIDE, DOUBTFUL, UNMARKED, ARTICLE = range(5)
REGIONS = ("furniture", "outside", "doubtful", "unmarked", "article")

# Boilerplate level, inferred from class names and IDs: no match (_CLEAR), a partial match such as "related-work"
# (_HINTED), in an <article> nested under a boilerplate name (_ENCLOSED), or under a boilerplate name (_NAMED).
_CLEAR, _HINTED, _ENCLOSED, _NAMED = range(4)
# On a page with no article, an element with a boilerplate name is treated as a content wrapper if it contains more than
# this many times as many words as the rest of the page.
_WRAPPER_RATIO = 4

# HTML elements grouped by rendering behaviour.
_BLOCK_LEVEL_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, roles, and class name or ID tokens that indicate an element's purpose.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_PAGE_BOILERPLATE_WORDS = _BOILERPLATE_WORDS | {"header"}
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Tokens that describe position or layout and don't affect how a name is classified.
_LAYOUT_WORDS = frozenset(
    "area bar block body bottom box button buttons container form inner item items left links list outer page panel "
    "posts primary right secondary section site slot text top unit wrap wrapper".split()
)
# Modifier classes that describe the page layout or topic rather than the element, e.g. has-sidebar, tag-cookies.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TextBlock(NamedTuple):
    """A run of text between two block-level tags, with whitespace collapsed."""

    text: str
    n_words: int
    link_density: float
    heading: bool
    region: int


def parse_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible text as blocks, in page order. Malformed HTML is parsed on a best-effort basis."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    threshold = _choose_boilerplate_threshold(parser.blocks)
    has_article = any(
        block.region == ARTICLE and level <= min(threshold, _ENCLOSED)
        for block, level in parser.blocks
    )

    def resolve_region(block: TextBlock, level: int) -> int:
        if block.region == FURNITURE or level > threshold:
            return FURNITURE
        if block.region == UNMARKED and has_article:
            return OUTSIDE
        return {_HINTED: DOUBTFUL, _NAMED: UNMARKED}.get(level, block.region)

    return [
        block._replace(region=resolve_region(block, level))
        for block, level in parser.blocks
    ]


def _choose_boilerplate_threshold(blocks: list[tuple[TextBlock, int]]) -> int:
    """Return the highest boilerplate level allowed in content.

    Boilerplate names are trusted unless that would leave the page with no article and almost no words.
    """
    words_by_level = [0.0] * (_NAMED + 1)
    for block, level in blocks:
        if block.region == ARTICLE and level <= _HINTED:
            return _HINTED
        words_by_level[level] += (
            block.n_words * (1 - block.link_density) * (block.region != FURNITURE)
        )
    wrapper_levels = (
        level
        for level in (_ENCLOSED, _NAMED)
        if words_by_level[level] > _WRAPPER_RATIO * sum(words_by_level[:level])
    )
    return next(wrapper_levels, _HINTED)


class _Element(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    region: int = UNMARKED
    doubt: int = _CLEAR
    in_form: bool = False
    unseen: bool = False
    linked: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[TextBlock, int]] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._close("a")
        elif tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            enclosing_tag = self._open[-1].block_tag
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self._close(enclosing_tag)
        if tag not in _VOID_TAGS:
            self._open.append(_create_child_element(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._runs.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The base implementation raises on unrecognized sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if not runs or not (words := "".join(text for text, _ in runs).split()):
            return
        run_lengths = [
            (length, element) for text, element in runs if (length := len(text.strip()))
        ]
        link_density = sum(
            length for length, element in run_lengths if element.linked
        ) / sum(length for length, _ in run_lengths)
        region = max(
            FURNITURE if element.in_form else element.region
            for _, element in run_lengths
        )
        block = TextBlock(
            " ".join(words),
            len(words),
            link_density,
            run_lengths[0][1].block_tag in _HEADING_TAGS,
            region,
        )
        self.blocks.append((block, min(element.doubt for _, element in run_lengths)))


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    token_sets = (
        _tokenize_attributes(attributes)
        if attributes and tag not in ("html", "body")
        else []
    )
    is_article = tag in ("article", "main") or (
        tag in _BLOCK_LEVEL_TAGS
        and any(tokens & _ARTICLE_WORDS for tokens in token_sets)
    )
    # A header inside an article contains its title, so it is not boilerplate.
    boilerplate_words = (
        _BOILERPLATE_WORDS if parent.region == ARTICLE else _PAGE_BOILERPLATE_WORDS
    )
    level = max(
        [
            parent.doubt,
            *(
                _get_boilerplate_level(tokens, boilerplate_words)
                for tokens in token_sets
            ),
        ]
    )
    if tag == "main":
        region, level = ARTICLE, _CLEAR
    elif (
        parent.region == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and parent.region != ARTICLE)
    ):
        region = FURNITURE
    elif tag == "article":
        region = ARTICLE
        level = _ENCLOSED if level >= _ENCLOSED else _CLEAR
    else:
        region = ARTICLE if is_article else parent.region
    is_hidden = "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"] or ""))
    )
    return _Element(
        tag,
        tag if tag in _BLOCK_LEVEL_TAGS else parent.block_tag,
        region,
        level,
        # Some sites wrap the whole page in a form, so an article inside one still counts as content.
        tag == "form" or (parent.in_form and not is_article),
        parent.unseen or is_hidden or tag in _NON_CONTENT_TAGS,
        parent.linked or (tag == "a" and "href" in attributes),
    )


def _tokenize_attributes(attributes: dict[str, str | None]) -> list[set[str]]:
    """Split each class name, ID and role into a set of lowercase tokens."""
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    )
    return [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        for name in names.split()
    ]


def _get_boilerplate_level(tokens: set[str], boilerplate_words: frozenset[str]) -> int:
    if tokens.isdisjoint(boilerplate_words):
        return _CLEAR
    return (
        _HINTED
        if tokens - boilerplate_words - _LAYOUT_WORDS - _ARTICLE_WORDS
        else _NAMED
    )
