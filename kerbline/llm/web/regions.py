"""Classify HTML elements into page regions based on their tags and attributes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Maps each region to its common tags and class, id or role keywords. If an element matches several
# regions, the first takes precedence. All regions except the content regions are boilerplate.
REGIONS = {
    "comments": (
        (),
        "comment comments reply replies respond responses discussion reviews",
    ),
    "advert": (
        (),
        "ad ads advert adverts advertisement sponsor sponsored promo banner",
    ),
    "notice": (
        ("dialog",),
        "notice cookie cookies consent gdpr alert modal popup disclaimer dialog",
    ),
    "sidebar": (
        ("aside",),
        "sidebar aside widget related recommended share social complementary",
    ),
    "menu": (
        ("nav", "menu"),
        "nav navbar navigation menu breadcrumb breadcrumbs pagination skip tags toolbar",
    ),
    "footer": (("footer",), "footer foot copyright legal contentinfo"),
    "form": (
        ("form", "button", "label", "select", "textarea"),
        "form search login newsletter subscribe signup",
    ),
    "header": (("header",), "header masthead topbar logo"),
    "article": (("article",), "article post entry story"),
    "main": (("main",), "main content"),
}
CONTENT_REGIONS = ("article", "main")

Attributes = list[tuple[str, str | None]]

_REGION_BY_TAG = {tag: name for name, (tags, _) in REGIONS.items() for tag in tags}
_REGION_BY_WORD = {
    word: name for name, (_, words) in REGIONS.items() for word in words.split()
}
_NAME_ATTRIBUTES = ("class", "role", "itemprop")
# On headings and links, or when long, these attributes repeat the text rather than name a region.
_LABEL_ATTRIBUTES = ("id", "aria-label")
_QUOTING_TAGS = frozenset("a h1 h2 h3 h4 h5 h6".split())
_MAX_LABEL_WORDS = 3
# Modifier classes such as has-sidebar or tag-social do not identify the element's region.
_MODIFIER = re.compile(r"(?<![A-Za-z])(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Prefixes and suffixes to strip from compound names such as mainmenu and commentlist.
_AFFIX = re.compile(
    r"^(?:main|page|site|top|sub|left|right)|(?:area|box|list|wrap|wrapper)$"
)


@dataclass
class RegionNode:
    """An element matching ``regions``, nested in the node at index ``parent``. Node 0 is the page.

    ``prose`` and ``has_headline`` exclude blocks that belong to descendant nodes.
    """

    parent: int = 0
    tag: str = "body"
    regions: Sequence[str] = ()
    prose: int = 0
    has_headline: bool = False


class Setting(NamedTuple):
    """The regions enclosing a block: the full set, the innermost region and its parent."""

    regions: frozenset[str] = frozenset()
    inner: str = "none"
    outer: str = "none"

    def entering(self, region: str) -> "Setting":
        """Return the setting inside a nested element of ``region``."""
        if region == self.inner:
            return self
        return Setting(self.regions | {region}, region, self.inner)

    @property
    def in_furniture(self) -> bool:
        """Whether the block is in a boilerplate region, excluding an article's own header."""
        boilerplate = self.regions.difference(CONTENT_REGIONS)
        return bool(
            boilerplate - {"header"} if self.outer in CONTENT_REGIONS else boilerplate
        )


def match_regions(tag: str, attributes: Attributes) -> list[str]:
    """Return the regions that match an element's tag and attributes, in ``REGIONS`` order."""
    matches = {_REGION_BY_TAG.get(tag)}
    for key, value in attributes:
        if value and (
            key in _NAME_ATTRIBUTES
            or (key in _LABEL_ATTRIBUTES and tag not in _QUOTING_TAGS)
        ):
            words = _NAME_WORD.findall(_MODIFIER.sub("", value))
            if key in _NAME_ATTRIBUTES or len(words) <= _MAX_LABEL_WORDS:
                matches.update(_lookup_region(word.lower()) for word in words)
    return [name for name in REGIONS if name in matches] if any(matches) else []


def resolve_settings(nodes: Sequence[RegionNode]) -> list[Setting]:
    """Return the ``Setting`` for the blocks in each node.

    Names can be misleading: ``sidebar-left`` may be a layout wrapper around the article, and
    ``comments-open`` the article itself. If no headline lies outside boilerplate, such wrappers
    keep only their content regions.
    """
    settings = _inherit_settings(nodes, frames=set())
    content_nodes = [
        node for node, setting in zip(nodes, settings) if not setting.in_furniture
    ]
    if any(node.has_headline for node in content_nodes):
        return settings
    return _inherit_settings(
        nodes, _find_layout_wrappers(nodes, sum(node.prose for node in content_nodes))
    )


def _lookup_region(word: str) -> str | None:
    return _REGION_BY_WORD.get(word) or _REGION_BY_WORD.get(_AFFIX.sub("", word))


def _inherit_settings(nodes: Sequence[RegionNode], frames: set[int]) -> list[Setting]:
    settings = [Setting()]
    for index, node in enumerate(nodes[1:], 1):
        setting = settings[node.parent]
        regions = [
            name
            for name in node.regions
            if name in CONTENT_REGIONS or index not in frames
        ]
        # An article-header belongs to the article even when it is a sibling element.
        if regions[:2] == ["header", "article"]:
            setting = setting.entering("article")
        settings.append(setting.entering(regions[0]) if regions else setting)
    return settings


def _find_layout_wrappers(nodes: Sequence[RegionNode], content_prose: int) -> set[int]:
    """Return the indices of nodes that wrap an article or page with a headline.

    A wrapper must contain more prose than ``content_prose``, the amount outside boilerplate.
    """
    subtree_prose = [node.prose for node in nodes]
    has_headline = [node.has_headline for node in nodes]
    total_prose = sum(subtree_prose)
    wraps_content = [False] * len(nodes)
    wrappers = set()
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        is_content = (
            node.regions[-1] in CONTENT_REGIONS or subtree_prose[index] == total_prose
        )
        wraps_content[index] |= has_headline[index] and is_content
        # Trust semantic tags, except for form, which some sites use to wrap the whole page.
        may_be_wrapper = _REGION_BY_TAG.get(node.tag) in (
            None,
            "form",
            *CONTENT_REGIONS,
        )
        if (
            wraps_content[index]
            and may_be_wrapper
            and subtree_prose[index] > content_prose
        ):
            wrappers.add(index)
        subtree_prose[node.parent] += subtree_prose[index]
        has_headline[node.parent] |= has_headline[index]
        wraps_content[node.parent] |= wraps_content[index]
    return wrappers
