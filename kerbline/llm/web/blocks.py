"""HTML parsing into leaf blocks (text runs between block-level tags) and their features."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

from kerbline.llm.web.regions import (
    CONTENT_REGIONS,
    Attributes,
    RegionNode,
    Setting,
    match_regions,
    resolve_settings,
)

# Standard HTML elements, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_BLOCK_LEVEL_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li
    main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead tr
    ul""".split()
)
# Open elements that each start tag implicitly closes in addition to <p>, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_ASIDE_FEATURES = frozenset({"in comments", "in sidebar"})
_TITLE_FEATURES = frozenset({"in header", "under h1"})
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings. Eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A block's text and features, with character references decoded and whitespace collapsed."""

    text: str
    features: list[str]


class _Element(NamedTuple):
    """An open element and its inherited state. ``block`` is the depth of the nearest block."""

    tag: str = "body"
    block: int = 0
    ancestors: frozenset[str] = frozenset()
    part: int = 0
    shown: bool = True


class _RawBlock(NamedTuple):
    """A parsed block before region resolution, which requires the whole page."""

    text: str
    element: _Element
    shape: list[str]

    def placed_in(self, setting: Setting) -> Block:
        """Build a ``Block``, crossing local features with the region since their meaning varies."""
        local_features = [
            "any",
            self.element.tag,
            f"within {setting.outer}",
            *self.shape,
        ]
        context_features = [
            *self.element.ancestors,
            *(f"in {name}" for name in setting.regions),
        ]
        return Block(
            self.text,
            [
                *context_features,
                *(f"{setting.inner}: {name}" for name in local_features),
            ],
        )


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order. Tolerates malformed or truncated HTML."""
    parser = _BlockParser()
    # Append an end tag so the parser flushes text that could be a truncated character reference.
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(r"&#\1", html).removeprefix("\ufeff") + "</html>"
    )
    parser.end_block()
    settings = resolve_settings(parser.parts)
    blocks = [leaf.placed_in(settings[leaf.element.part]) for leaf in parser.leaves]
    body_candidates = [block for block in blocks if _is_body_candidate(block.features)]
    for region_feature in (f"in {name}" for name in CONTENT_REGIONS):
        if any(region_feature in block.features for block in body_candidates):
            for block in blocks:
                if region_feature not in block.features:
                    block.features.append(f"not {region_feature}")
    return blocks


def _is_body_candidate(features: list[str]) -> bool:
    """Return whether a block can be used to locate the main text.

    Teasers, comments and titles are excluded because they can also be marked up as articles.
    """
    is_title = (
        not _TITLE_FEATURES.isdisjoint(features) and "under article" not in features
    )
    return _ASIDE_FEATURES.isdisjoint(features) and not is_title


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.leaves: list[_RawBlock] = []
        self.parts = [RegionNode()]
        self._open = [_Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: Attributes) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[self._open[-1].block].tag == implied_end_tag:
                    self._close(self._open[-1].block)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, block_depth, ancestors, region_index, is_visible = self._open[-1]
        # In code blocks, a class such as "comment" is only used for syntax highlighting.
        is_highlighting = tag == "span" and (
            self._depths["pre"] or self._depths["code"]
        )
        regions = [] if is_highlighting else match_regions(tag, attrs)
        # An inline element starts its own block only if it matches a boilerplate region.
        if tag in _BLOCK_LEVEL_TAGS or (regions and regions[0] not in CONTENT_REGIONS):
            self.end_block()
            block_depth = len(self._open)
            ancestors |= {f"under {tag}" if tag in _BLOCK_LEVEL_TAGS else "inline"}
            if regions:
                self.parts.append(RegionNode(region_index, tag, regions))
                region_index = len(self.parts) - 1
        is_visible = (
            is_visible and tag not in _NON_RENDERED_TAGS and not _is_hidden(attrs)
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            _Element(tag, block_depth, ancestors, region_index, is_visible)
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
        depths = self._depths.get(tag)
        # A misnested inline tag does not close the blocks opened inside it.
        if depths and (
            tag in _BLOCK_LEVEL_TAGS
            or tag in _NON_RENDERED_TAGS
            or not self._spans_blocks(tag)
        ):
            self._close(depths[-1])

    def handle_data(self, data: str) -> None:
        if self._open[-1].shown:
            self._texts.append(data)
            self._linked_chars += len(data.strip()) if self._depths["a"] else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        """Flush the buffered text into a new block."""
        if not self._texts:
            return
        words = "".join(self._texts).split()
        if words:
            text = " ".join(words)
            element = self._open[self._open[-1].block]
            features = _text_features(text, len(words), self._linked_chars)
            self.leaves.append(_RawBlock(text, element, features))
            if element.tag == "h1":
                self.parts[element.part].has_headline = True
            elif 2 * self._linked_chars < len(text):
                self.parts[element.part].prose += len(text)
        self._texts, self._linked_chars = [], 0

    def _spans_blocks(self, tag: str) -> bool:
        """Return whether the current block opened inside this inline tag and needs an end tag."""
        block_depth = self._open[-1].block
        return block_depth > self._depths[tag][-1] and self._open[
            block_depth
        ].tag not in ("p", *_IMPLIED_END_TAGS)

    def _close(self, depth: int) -> None:
        if self._open[-1].block >= depth:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _is_hidden(attrs: Attributes) -> bool:
    return any(
        key == "hidden"
        or (key == "style" and _HIDDEN_STYLE_PATTERN.search(value or ""))
        for key, value in attrs
    )


def _text_features(text: str, word_count: int, linked_chars: int) -> list[str]:
    """Return language-independent text features."""
    return [
        f"words {min(word_count.bit_length(), 7)}",
        f"links {min(4, -(-4 * linked_chars // len(text)))}",
        f"sentence {text[-1] in '.!?'}",
        f"rights {'©' in text}",
    ]
