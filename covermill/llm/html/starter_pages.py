"""Generate synthetic labelled pages by filling common site layouts with random words.

Pages that can be labelled from their markup do not cover ``div``-only layouts, or comments and ads inside an
article. Synthetic pages cover these cases so that the extractor can handle them without manually labelled data.
"""

from __future__ import annotations

import random
import string

# Common class and id names for each layout role.
_NAMES_BY_ROLE = {
    "frame": "page wrapper container site layout row inner column box block",
    "article": "content post entry story article-body entry-content post-content main text body-copy",
    "menu": "nav navbar navigation menu main-menu breadcrumb breadcrumbs pagination toolbar links",
    "header": "header site-header masthead topbar top branding logo",
    "footer": "footer site-footer foot bottom copyright legal colophon contentinfo",
    "sidebar": "sidebar side aside widget rail related related-posts recommended popular teaser complementary",
    "notice": "cookie cookies cookie-banner consent gdpr notice alert popup modal dialog paywall disclaimer",
    "advert": "ad ads advert advertisement ad-slot sponsor sponsored promo banner",
    "form": "newsletter subscribe signup search login",
    "sharing": "share sharing social tags",
    "comments": "comments comment comment-list discussion replies reply responses feedback thread",
}
# Semantic HTML tag for each role that has one.
_TAGS_BY_ROLE = {
    "article": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "advert": "aside",
    "form": "form",
}


class _PageGenerator:
    """Generates a single page and records its main-text blocks."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._uses_elements, self._uses_names = self._chance(0.45), self._chance(0.7)
        self._paragraph = "p" if self._chance(0.9) else "div"
        self.main_text: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _count(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        choices = self._random.choices
        return " ".join(
            "".join(choices(string.ascii_lowercase, k=2 + i % 7))
            for i in self._count(min_words, max_words)
        )

    def _wrap(self, role: str, inner_html: str, always_named: bool = False) -> str:
        tag = _TAGS_BY_ROLE.get(role) if self._uses_elements else None
        use_role_class = (self._uses_names or always_named) and not (
            tag and self._chance(0.7)
        )
        random_class = f' class="{self._words(1, 2)}"' * self._chance(0.3)
        class_attr = (
            f' class="{self._random.choice(_NAMES_BY_ROLE[role].split())}"'
            if use_role_class
            else random_class
        )
        tag = tag or self._random.choice(
            ["div", "div", "div", "section" if "<" in inner_html else "p"]
        )
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>' for _ in self._count(2, 7)
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _remark(self, max_words: int) -> str:
        return self._random.choice(["<p>{}</p>", "{}"]).format(
            self._words(3, max_words)
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._uses_elements else "div"]
        )
        format_author = self._random.choice(
            ["<b>{}</b>", '<a href="/">{}</a>', ""]
        ).format
        comments = (
            f"<{tag}>{format_author(self._words(1, 2))} {self._remark(80)}</{tag}>"
            for _ in self._count(1, 6)
        )
        return f"<h3>{self._words(1, 2)}</h3>" * self._chance(0.6) + "".join(comments)

    def _sidebar(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>{self._links(9) if self._chance(0.6) else self._remark(60)}"

    def _surrounding(self, role: str, in_article: bool) -> str:
        inner_html = {
            "menu": lambda: self._links(2),
            "sharing": lambda: self._links(1),
            "header": lambda: f"<h1>{self._words(1, 3)}</h1>" * self._chance(0.2)
            + self._remark(8)
            + self._links(2),
            "footer": lambda: self._remark(30) + self._links(2) * self._chance(0.5),
            "sidebar": self._sidebar,
            "form": lambda: f"<form>{self._remark(20)}<input><button>{self._words(1, 1)}</button></form>",
            "comments": self._comments,
        }.get(role, lambda: self._remark(35))()
        # Without a class name or links, boilerplate would be indistinguishable from the surrounding paragraphs.
        return self._wrap(
            role,
            inner_html,
            always_named=in_article and role not in ("menu", "sharing", "form"),
        )

    def _some(self, probability: float, *roles: str, in_article: bool = False) -> str:
        return "".join(
            self._surrounding(role, in_article)
            for role in roles
            if self._chance(probability)
        )

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(1, 3) if len(text) > 30 and self._chance(0.25) else ""
        self.main_text.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _passage(self) -> str:
        def build_group(outer_tag: str, tag: str, max_words: int) -> str:
            return f"<{outer_tag}>{''.join(self._block(tag, 1, max_words) for _ in self._count(1, 4))}</{outer_tag}>"

        builders = [
            lambda: self._block(self._random.choice(["h2", "h3", "h4", "p"]), 1, 8),
            lambda: self._block(
                self._random.choice(["blockquote", "pre", "div"]), 4, 60
            ),
            lambda: build_group(self._random.choice(["ul", "ol"]), "li", 16),
            lambda: build_group(
                self._random.choice(["section", "div", "blockquote"]), "p", 70
            ),
            lambda: build_group(
                *self._random.choice(
                    [("figure", "figcaption"), ("dl", "dt"), ("dl", "dd")]
                ),
                12,
            ),
            lambda: f"<table><tbody>{build_group('tr', 'th', 2)}{build_group('tr', 'td', 4)}</tbody></table>",
        ]
        return (
            self._block(self._paragraph, 2, 90)
            if self._chance(0.6)
            else self._random.choice(builders)()
        )

    def _article(self) -> str:
        headline = (
            self._block("h1" if self._chance(0.85) else "h2", 2, 12)
            if self._chance(0.9)
            else ""
        )
        if self._uses_elements and self._chance(0.3):
            headline = f"<header>{headline}</header>"
        boilerplate = "advert", "sidebar", "form", "sharing", "notice", "menu"
        body = "".join(
            self._passage() + self._some(0.04, *boilerplate, in_article=True)
            for _ in self._count(1, 9)
        )
        if self._chance(0.3):
            body = f'<div class="{self._random.choice(_NAMES_BY_ROLE["article"].split())}">{body}</div>'
        footer = self._some(0.2, "sharing", "footer", "comments", in_article=True)
        return self._wrap("article", headline + body + footer)

    def html(self) -> str:
        """Generate the full HTML document."""
        column = (
            self._some(0.2, "menu", "advert")
            + self._article()
            + self._some(0.35, "sidebar", "comments", "form")
        )
        if self._chance(0.6):
            column = (
                f"<main>{column}</main>"
                if self._uses_elements
                else self._wrap("frame", column)
            )
        columns = [
            self._some(0.25, "sidebar", "menu"),
            column,
            self._some(0.4, "sidebar", "advert"),
        ]
        content = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._chance(0.08)
            else "".join(columns)
        )
        header = self._some(0.6, "notice", "header", "menu", "advert")
        footer = self._some(0.6, "footer", "notice")
        body = (
            header
            + (self._wrap("frame", content) if self._chance(0.4) else content)
            + footer
        )
        return f"<html><body>{self._wrap('frame', body) if self._chance(0.3) else body}</body></html>"


def generate_synthetic_pages(count: int) -> list[tuple[str, str]]:
    """Generate ``count`` deterministic ``(html, main_text)`` pairs."""
    return [
        (page.html(), "\n".join(page.main_text))
        for page in map(_PageGenerator, range(count))
    ]
