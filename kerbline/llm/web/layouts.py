"""Synthetic labelled pages for an unlabelled crawl: random common layouts with placeholder text.

Block features do not depend on vocabulary, so placeholder text is as good for training as real text.
"""

import string
from random import Random

from kerbline.llm.web.regions import REGIONS

LabelledPage = tuple[str, list[str]]

# HTML templates for article blocks, weighted towards plain paragraphs.
_ARTICLE_BLOCKS = (
    *["<p>{}</p>"] * 10,
    "<div>{}</div>",
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<ul><li>{}</li></ul>",
    "<ol><li>{}</li></ol>",
    "<dl><dd>{}</dd></dl>",
    "<pre>{}</pre>",
    "<blockquote><p>{}</p></blockquote>",
    "<section><p>{}</p></section>",
    "<figure><figcaption>{}</figcaption></figure>",
    "<table><tbody><tr><td>{}</td></tr></tbody></table>",
    "<hr>{}<hr>",
)
_GENERIC_CONTAINERS = (*["<div>{}</div>"] * 3, "<table><tr><td>{}</td></tr></table>")
_REGIONS_BEFORE_ARTICLE = ("notice", "header", "menu", "form", "advert", "sidebar")
_REGIONS_WITHIN_ARTICLE = ("advert", "sidebar", "form", "notice", "menu")
_REGIONS_AFTER_ARTICLE = (
    "sidebar",
    "comments",
    "advert",
    "form",
    "menu",
    "footer",
    "notice",
)


def generate_synthetic_pages(count: int, seed: int = 0) -> list[LabelledPage]:
    """Generate ``count`` HTML pages, each paired with the text of its main content blocks."""
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._main_blocks: list[str] = []

    def page(self) -> LabelledPage:
        regions = [
            name
            for name, prob in (("article", 0.65), ("main", 0.5))
            if self._chance(prob)
        ]
        body = self._article(marked=bool(regions))
        for name in regions:
            boilerplate = self._some(("footer", "comments", "sidebar"), 0.2)
            if name != regions[0] and self._chance(0.3):
                boilerplate = f"<div>{self._prose()}</div>{boilerplate}"
            body = self._wrapped(name, body + boilerplate)
        before, after = self._some(_REGIONS_BEFORE_ARTICLE, 0.45), self._some(
            _REGIONS_AFTER_ARTICLE, 0.45
        )
        if self._chance(0.4):
            wrap = self._random.choice(_GENERIC_CONTAINERS).format
            before, body = before + wrap(self._links()), wrap(body)
            after += wrap(self._links()) if self._chance(0.6) else ""
            after += wrap(f"© {self._words(2, 12)}")
        if "article" in regions and self._chance(0.4):
            before, after = (
                f"<div>{self._prose()}</div>{html}" for html in (before, after)
            )
        wrapper = self._random.choices(
            ("{}", "<div>{}</div>", "<form>{}</form>"), (10, 10, 1)
        )[0]
        return (
            f"<html><body>{wrapper.format(before + body + after)}</body></html>",
            self._main_blocks,
        )

    def _article(self, marked: bool) -> str:
        headline = f"<h1>{self._main(self._words(1, 14) + self._random.choice(('', '.')))}</h1>"
        parts = [
            (
                f"<header>{headline}</header>"
                if marked and self._chance(0.25)
                else headline
            )
        ]
        for _ in range(self._random.randint(0 if marked else 2, 12)):
            text = self._sentence(terse=self._chance(0.4 if marked else 0.2))
            text = self._main(f"© {text}" if marked and self._chance(0.02) else text)
            first, space, rest = text.partition(" ")
            if self._chance(0.15):
                text = f"<a href='/'>{first}</a>{space}{rest}"
            parts.append(self._random.choice(_ARTICLE_BLOCKS).format(text))
            parts.append(self._some(_REGIONS_WITHIN_ARTICLE, 0.025))
        return "".join(parts)

    def _some(self, regions: tuple[str, ...], probability: float) -> str:
        sampled = [name for name in regions if self._chance(probability)]
        return "".join(self._wrapped(name, self._filling(name)) for name in sampled)

    def _filling(self, region: str) -> str:
        if region in ("comments", "sidebar") and self._chance(0.5):
            inner_region = self._random.choice(("article", "main", region))
            title = f"<h1>{self._words(1, 9)}</h1>" if self._chance(0.3) else ""
            return "".join(
                self._wrapped(inner_region, title + self._prose()) for _ in range(2)
            )
        if region != "form" and self._chance(0.1):
            return self._wrapped("main", self._prose())
        if self._chance(0.7 if region == "menu" else 0.2):
            return self._links()
        if region == "header":
            return self._random.choice(("<h1>{}</h1>", "<p>{}</p>", "{}")).format(
                self._words(1, 9)
            )
        return (
            self._prose()
            if self._chance(0.6)
            else self._sentence(terse=self._chance(0.3))
        )

    def _wrapped(self, region: str, inner_html: str) -> str:
        tags, keywords = REGIONS[region]
        if tags and self._chance(0.5):
            tag = tags[0] if self._chance(0.7) else self._random.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        container_tags = (
            ("div", "div", "section") if "<" in inner_html else ("div", "p", "span")
        )
        tag = self._random.choice(container_tags)
        css_class = self._random.choice(keywords.split())
        return f"<{tag} class='{css_class}'>{inner_html}</{tag}>"

    def _links(self) -> str:
        links = [
            f"<a href='/'>{self._words(1, 5)}</a>"
            for _ in range(self._random.randint(2, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _prose(self) -> str:
        blocks = self._random.choices(_ARTICLE_BLOCKS, k=self._random.randint(1, 4))
        return "".join(
            block.format(self._sentence(terse=self._chance(0.3))) for block in blocks
        )

    def _sentence(self, terse: bool) -> str:
        words = (
            self._words(1, 6)
            if terse
            else self._words(7, self._random.choice((30, 90)))
        )
        return words + ("." if self._chance(0.5 if terse else 0.9) else "")

    def _words(self, min_words: int, max_words: int) -> str:
        word = "".join(self._random.choices(string.ascii_lowercase, k=6))
        return " ".join([word] * self._random.randint(min_words, max_words))

    def _main(self, text: str) -> str:
        self._main_blocks.append(text)
        return text

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
