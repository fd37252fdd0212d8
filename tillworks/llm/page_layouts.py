"""Generate synthetic labelled pages by rendering a page's paragraphs in common web layouts.

Crawled pages with article markup come from few templates, so a model trained on them does not
generalize to other pages. This module renders the same text with semantic tags, descriptive class
names or generic containers, surrounded by varied boilerplate. Labels are known by construction.
"""

import random
from collections.abc import Sequence
from html import escape

# Maps each page part to its semantic tag and a typical CSS class.
_PARTS = {
    "advert": ("div", "ad-slot"),
    "article": ("article", "post"),
    "comment": ("article", "comment"),
    "comments": ("section", "comments"),
    "footer": ("footer", "site-footer"),
    "header": ("header", "site-header"),
    "main": ("main", "content"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice"),
    "sidebar": ("aside", "sidebar"),
    "teaser": ("article", "teaser"),
}

_FILLER_PARAGRAPHS = 50
_FILLER_CHARS = 1500


def select_filler(paragraphs: Sequence[str]) -> list[str]:
    """Limit the number and length of paragraphs to keep generated pages small."""
    return [text[:_FILLER_CHARS].rstrip() for text in paragraphs[:_FILLER_PARAGRAPHS]]


def generate_page(paragraphs: Sequence[str], seed: str) -> tuple[str, str]:
    """Generate a page from ``paragraphs`` and return its HTML and main text."""
    layout = _Layout(paragraphs, random.Random(seed))
    return layout.page(), "\n\n".join(layout.content)


class _Layout:
    def __init__(self, paragraphs: Sequence[str], rng: random.Random) -> None:
        self.content: list[str] = []
        self._paragraphs, self._draw = paragraphs, rng
        self._style = rng.choice(
            ["semantic", "semantic", "named", "nameless", "nameless"]
        )
        self._plain_box = rng.choice(["div", "div", "div", "td"])

    def page(self) -> str:
        article = self._article()
        main_template = self._box("main", "{}") if self._chance(0.5) else "{}"
        # Many real pages use descriptive markup only for the article.
        if self._chance(0.3):
            self._style = "nameless"
        top = self._some(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        middle = self._some(self._menu, self._advert, chance=0.15) + article
        middle += self._some(
            self._advert, self._comments, self._form, self._teasers, chance=0.3
        )
        middle = main_template.format(middle) + self._some(
            self._sidebar, self._comments, chance=0.3
        )
        for _ in range(self._draw.choice([0, 0, 1, 2])):
            middle = f"<div>{middle}</div>"
        bottom = self._some(self._form, self._footer, self._footer, self._notice)
        table_prefix = "<table><tr>" if self._plain_box == "td" else ""
        return f"<html><body>{table_prefix}{top}{middle}{bottom}</body></html>"

    def _article(self) -> str:
        is_marked_up = self._style != "nameless"
        title = self._kept(self._draw.choice(["h1", "h1", "h1", "h2"]), self._phrase())
        if self._style == "semantic" and self._chance(0.3):
            title = f"<header>{title}</header>"
        tag = self._draw.choice(["p", "p", "p", "div"])
        body = ""
        for _ in range(self._draw.choice([1, 1, 2, 3])):
            blocks = self._kept(tag, self._paragraph())
            for _ in range(self._draw.choice([0, 1, 3, 6])):
                use_paragraph = self._chance(0.7)
                blocks += (
                    self._kept(tag, self._paragraph())
                    if use_paragraph
                    else self._insert()
                )
                blocks += self._some(
                    self._advert, self._sidebar, self._form, chance=0.04 * is_marked_up
                )
            wrapper = self._draw.choice(
                ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
            )
            body += wrapper.format(blocks)
        footer = self._some(
            self._menu, self._footer, self._comments, chance=0.12 * is_marked_up
        )
        article = title + body + footer + self._some(self._links, chance=0.15)
        return (
            article
            if is_marked_up and self._chance(0.1)
            else self._box("article", article)
        )

    def _insert(self) -> str:
        """Render non-paragraph article content, such as a subheading, quote, list or table."""
        wrapper, tag, count = self._draw.choice(
            [
                ("{}", "h2", 1),
                ("{}", "pre", 1),
                ("<blockquote>{}</blockquote>", "p", 1),
                ("<figure>{}</figure>", "figcaption", 1),
                ("<ul>{}</ul>", "li", 3),
                ("<table><tr>{}</tr></table>", "td", 3),
            ]
        )
        return wrapper.format(
            "".join(self._kept(tag, self._phrase()) for _ in range(count))
        )

    def _kept(self, tag: str, text: str) -> str:
        self.content.append(text)
        return f"<{tag}>{self._styled(text)}</{tag}>"

    def _styled(self, text: str) -> str:
        """HTML-escape the text, randomly adding a link or emphasis spans."""
        words = escape(text).split(" ")
        if self._chance(0.2):
            start = self._draw.randrange(len(words))
            words[start : start + 3] = [
                f'<a href="/">{" ".join(words[start : start + 3])}</a>'
            ]
        if self._chance(0.05):
            words[:20:2] = [f'<span class="em">{word}</span>' for word in words[:20:2]]
        return " ".join(words)

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _header(self) -> str:
        site_name = self._other(self._draw.choice(["h1", "div", "div"]), self._phrase())
        return self._box("header", site_name + self._some(self._remark, self._menu))

    def _footer(self) -> str:
        return self._box("footer", self._remark() + self._some(self._links))

    def _notice(self) -> str:
        return self._box(
            "notice", self._remark() + "<button>OK</button>" * self._chance(0.5)
        )

    def _advert(self) -> str:
        if self._style != "nameless" and self._chance(0.3):
            return f'<p class="sponsored">{self._other("b", self._phrase(40))}</p>'
        return self._box(
            "advert", self._draw.choice([self._remark, self._remark, self._link])()
        )

    def _sidebar(self) -> str:
        heading = self._other("h3", self._phrase())
        return self._box(
            "sidebar", heading + self._some(self._links, self._remark, self._remark)
        )

    def _teasers(self) -> str:
        teasers = (f"<h2>{self._link()}</h2>{self._remark()}" for _ in range(2))
        return "".join(self._box("teaser", teaser) for teaser in teasers)

    def _form(self) -> str:
        return f"<form>{self._remark()}{self._other('label', self._phrase())}<input></form>"

    def _comments(self) -> str:
        comments = (
            self._box(
                "comment",
                f"<div>{self._link()}</div>" * self._chance(0.7) + self._remark(),
            )
            for _ in range(self._draw.randint(1, 5))
        )
        return self._box(
            "comments", self._other("h3", self._phrase()) + "".join(comments)
        )

    def _remark(self) -> str:
        tag = self._draw.choice(["p", "p", "span"])
        return self._other(tag, self._phrase(self._draw.choice([12, 25, 60])))

    def _links(self) -> str:
        links = [self._link() for _ in range(self._draw.randint(2, 5))]
        return (
            " | ".join(links)
            if self._chance(0.4)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _link(self) -> str:
        return f'<a href="/">{self._other("b", self._phrase(4))}</a>'

    def _other(self, tag: str, text: str) -> str:
        # Append a dagger so boilerplate text never exactly matches an article block.
        return f"<{tag}>{self._styled(text)}&dagger;</{tag}>"

    def _box(self, part: str, inner_html: str) -> str:
        tag, css_class = _PARTS[part]
        if self._style == "nameless":
            container_tag = self._plain_box if "<td>" not in inner_html else "div"
            return f"<{container_tag}>{inner_html}</{container_tag}>"
        if self._style == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{css_class}">{inner_html}</div>'

    def _some(self, *renderers, chance: float = 0.5) -> str:
        return "".join(render() for render in renderers if self._chance(chance))

    def _paragraph(self) -> str:
        return self._draw.choice(self._paragraphs)

    def _phrase(self, max_words: int = 10) -> str:
        return " ".join(
            self._paragraph().split(" ")[: self._draw.randint(1, max_words)]
        )

    def _chance(self, chance: float) -> bool:
        return self._draw.random() < chance
