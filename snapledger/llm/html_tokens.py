"""Tokenize HTML into tags and text runs, annotated with their structural context.

The scan runs in linear time and accepts any input, including unclosed or misnested elements.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, replace
from itertools import accumulate

# HTML elements, grouped by their effect on the surrounding text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr q rp rt ruby s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_CLOSING_TAGS = (PROSE_TAGS - {"br"}) | frozenset(
    "address article aside details div fieldset footer form header main nav section table".split()
)
_HIDDEN_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"

# Tags, and keywords in `class`, `id` or `role`, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<unseen>{_HIDDEN_TAGS_PATTERN})(?=[\s/>])(?![^>]*/>).*?(?:</(?P=unseen)\s*>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as `has-sidebar` describe an element's context, not its own role.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|category|tag)[-_][\w-]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")


@dataclass
class Token:
    """Either a tag, with its name in `tag`, or a run of decoded `text`.

    `is_apart` is true outside the landmarks or, if there are none, outside the headline's block.
    """

    tag: str = ""
    text: str = ""
    n_words: int = 0
    in_link: bool = False
    in_landmark: bool = False
    is_apart: bool = False


@dataclass
class _Element:
    """An HTML element and its token range.

    `names` holds the words in its class, id and role; `label` is its tag plus those raw values.
    """

    tag: str
    label: str
    names: frozenset[str]
    is_furniture: bool
    first: int
    end: int | None = None

    @property
    def landmark_rank(self) -> int:
        """Return how strongly the markup indicates main content, or 0 for a non-landmark."""
        if self.tag in ("article", "main"):
            return 3 if self.tag == "article" else 2
        return int(
            self.tag not in ("html", "body") and bool(self.names & _CONTENT_NAMES)
        )


def tokenize_page(page: str) -> list[Token]:
    """Tokenize the visible content. Boilerplate, such as menus or ads, keeps only its outer tags."""
    tokens, elements = _scan(page)
    boilerplate_mask = _element_token_mask(
        _find_boilerplate(tokens, elements), len(tokens)
    )
    for token, is_boilerplate in zip(tokens, boilerplate_mask):
        token.n_words *= not is_boilerplate
    visible_elements = [
        element for element in elements if not boilerplate_mask[element.first]
    ]
    landmarks = _find_landmarks(tokens, visible_elements)
    if blocks := landmarks or _find_headline_blocks(tokens, visible_elements):
        for token, in_block in zip(tokens, _element_token_mask(blocks, len(tokens))):
            token.in_landmark, token.is_apart = (
                in_block and bool(landmarks),
                not in_block,
            )
    return [
        token
        for token, is_boilerplate in zip(tokens, boilerplate_mask)
        if not is_boilerplate
    ]


def render_plain_text(tokens: list[Token]) -> str:
    """Render tokens as one line per non-empty block, with whitespace collapsed."""
    blocks: list[list[str]] = [[]]
    for token in tokens:
        if not token.tag:
            blocks[-1].append(token.text)
        elif token.tag not in INLINE_TAGS:
            blocks.append([])
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _scan(page: str) -> tuple[list[Token], list[_Element]]:
    tokens: list[Token] = []
    elements: list[_Element] = []
    open_elements: list[_Element] = []
    depth: Counter[str] = Counter()

    def add_text(raw_text: str) -> None:
        if raw_text:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw_text))
            tokens.append(Token("", text, len(text.split()), depth["a"] > 0))

    def close_element(tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        target_depth = depth[tag] - 1
        while depth[tag] > target_depth >= 0:
            element = open_elements.pop()
            element.end = len(tokens)
            depth[element.tag] -= 1

    offset = 0
    for match in _MARKUP.finditer(page):
        add_text(page[offset : match.start()])
        offset = match.end()
        if not match["tag"]:
            continue
        tag, attributes = match["tag"].lower(), match["attributes"]
        if tag in _PARAGRAPH_CLOSING_TAGS and not match["slash"]:
            close_element("p")
        if (
            match["slash"]
            or tag == "a"
            or (tag == "li" and open_elements and open_elements[-1].tag == "li")
        ):
            close_element(tag)
        if not (
            match["slash"]
            or tag in _VOID_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            in_article = depth["article"] + depth["main"] > 0
            open_elements.append(
                _create_element(tag, attributes, in_article, len(tokens))
            )
            elements.append(open_elements[-1])
            depth[tag] += 1
        tokens.append(Token(tag))
    add_text(page[offset:])
    for element in open_elements:
        element.end = len(tokens)
    return tokens, elements


def _create_element(
    tag: str, attributes: str, in_article: bool, start_index: int
) -> _Element:
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    names = frozenset(
        part.lower() for part in _NAME_PART.findall(_MODIFIER.sub("", raw_names))
    )
    boilerplate_markers = (names & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
    if in_article or names & _CONTENT_NAMES - {"main"}:
        boilerplate_markers -= {
            "header"
        }  # An article's own header contains its headline.
    is_hidden = "hidden" in attr_values or bool(
        _HIDING_STYLE.search(attr_values.get("style", ""))
    )
    is_boilerplate = tag not in ("html", "body") and (
        is_hidden or bool(boilerplate_markers)
    )
    return _Element(tag, f"{tag} {raw_names}", names, is_boilerplate, start_index)


def _find_boilerplate(tokens: list[Token], elements: list[_Element]) -> list[_Element]:
    """Return the boilerplate elements, excluding page wrappers such as an enclosing form."""
    word_sums = _word_prefix_sums(tokens)
    main_sums = _tag_prefix_sums(tokens, "main")
    headline_sums = _tag_prefix_sums(tokens, "h1")

    def wraps_page(element: _Element) -> bool:
        has_most_words = 2 * _count_in_element(word_sums, element) > word_sums[-1]
        has_article = (
            has_most_words
            and _count_in_element(headline_sums, element) > 0
            and element.tag != "header"
        )
        return has_article or _count_in_element(main_sums, element) > 0

    return [
        element
        for element in elements
        if element.is_furniture and not wraps_page(element)
    ]


def _find_landmarks(tokens: list[Token], elements: list[_Element]) -> list[_Element]:
    """Return the highest-ranked landmarks with a headline or at least a third of the words."""
    word_sums = _word_prefix_sums(tokens)
    headline_sums = _tag_prefix_sums(tokens, "h1")
    for rank in (3, 2, 1):
        candidates = [element for element in elements if element.landmark_rank == rank]
        n_words = sum(_count_in_element(word_sums, element) for element in candidates)
        has_headline = rank > 1 and any(
            _count_in_element(headline_sums, element) for element in candidates
        )
        if n_words and (has_headline or 3 * n_words >= word_sums[-1]):
            return (
                candidates
                if rank > 1
                else candidates
                + _find_preceding_headline(candidates[0], tokens, elements)
            )
    return []


def _find_preceding_headline(
    body: _Element, tokens: list[Token], visible_elements: list[_Element]
) -> list[_Element]:
    """If `body` has no `<h1>`, return the one directly before it, extended to the start of `body`."""
    prev_index = body.first - 1
    while prev_index >= 0 and not (
        tokens[prev_index].tag or tokens[prev_index].n_words
    ):
        prev_index -= 1
    if any(token.tag == "h1" for token in tokens[body.first : body.end]):
        return []
    preceding_headlines = (
        element
        for element in visible_elements
        if element.tag == "h1" and element.end == prev_index
    )
    return [replace(headline, end=body.first + 1) for headline in preceding_headlines]


def _find_headline_blocks(
    tokens: list[Token], elements: list[_Element]
) -> list[_Element]:
    """Return the smallest block with a headline and body text, plus all blocks sharing its label.

    Excluding headlines, the block must contain at least a tenth of the page's words, and the blocks
    with that label must together contain at least a third.
    """
    headline_mask = _element_token_mask(
        [element for element in elements if element.tag == "h1"], len(tokens)
    )
    word_sums = _word_prefix_sums(
        [
            Token() if in_headline else token
            for token, in_headline in zip(tokens, headline_mask)
        ]
    )
    headline_sums = _tag_prefix_sums(tokens, "h1")
    word_counts_by_label = Counter()
    for element in elements:
        word_counts_by_label[element.label] += _count_in_element(word_sums, element)

    def is_headline_block(element: _Element) -> bool:
        scaled_word_count = min(
            10 * _count_in_element(word_sums, element),
            3 * word_counts_by_label[element.label],
        )
        has_headline = (
            element.tag not in INLINE_TAGS
            and _count_in_element(headline_sums, element) > 0
        )
        return has_headline and scaled_word_count >= word_sums[-1] > 0

    smallest_block = min(
        filter(is_headline_block, elements),
        key=lambda block: block.end - block.first,
        default=None,
    )
    return [
        element
        for element in elements
        if smallest_block and element.label == smallest_block.label
    ]


def _word_prefix_sums(tokens: list[Token]) -> list[int]:
    return [0, *accumulate(0 if token.in_link else token.n_words for token in tokens)]


def _tag_prefix_sums(tokens: list[Token], tag: str) -> list[int]:
    return [0, *accumulate(token.tag == tag for token in tokens)]


def _count_in_element(prefix_sums: list[int], element: _Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first + 1]


def _element_token_mask(elements: list[_Element], n_tokens: int) -> list[bool]:
    """Return a mask of the tokens between the opening and closing tags of any given element."""
    depth_deltas = [0] * (n_tokens + 1)
    for element in elements:
        depth_deltas[element.first + 1] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
