"""Labelled pages to train the main text extractor on, composed from common page layouts.

A page takes a container for its article and surrounds it with menus,
headers, sidebars, notices, adverts, forms, comments and footers, in the tags
and under the names that sites commonly use.  The words are invented: only
structure, lengths and marks matter to the extractor.
"""

from __future__ import annotations

import html
import random

ARTICLES = ["article", "main", "div class=content", "div id=content", "div class='post entry'", "div class=entry-content",
            "div class=article-body", "div class=story-text", "section class=post-content", "div role=main", "div class=text"]
WRAPPERS = ["", "", "div class=page", "div id=wrapper", "div class=container", "div class='row layout'", "main"]

# Many sites give the article a container without a name, or with one that says nothing.
PLAIN_ARTICLES = ["", "div", "section", "center", "td", "div class={}", "div id={}", "section class={}", "div class='{} {}'"]

# Surroundings by what they hold: link lists, short remarks, prose, or fields to fill in.
LINKS = ["nav", "nav class=menu", "ul class=menu", "div class=navigation", "div id=navbar", "div class=breadcrumbs", "header",
         "div class=related", "aside class=related-posts", "div class=tags", "div class='share social'", "div class=pagination",
         "div class=sitemap"]
REMARKS = ["header", "div class=header", "div id=masthead", "footer", "div class=footer", "div id=footer", "div class=copyright",
           "div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=sponsored", "div class=promo",
           "div class=banner", "div class=notice", "div class='cookie consent'", "div role=alert", "div class=popup",
           "div class=newsletter"]
PROSE = ["aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=cookie-notice", "div class=comments",
         "section id=comments", "ol class=comment-list", "div class=comment", "div class=replies", "section class=discussion",
         "div class=responses", "div class=advertorial", "aside class=ad", "footer", "div class=disclaimer"]
FIELDS = ["form", "form class=search", "form id=login", "div class=subscribe", "form class=comment-form"]


def _tagged(opening: str, content: str) -> str:
    return f"<{opening}>{content}</{opening.split(' ')[0]}>" if opening else content


class _Writer:
    """Writes one page and notes the blocks that are its main text."""

    def __init__(self, random_numbers: random.Random):
        self.random, self.main = random_numbers, []

    def words(self, least: int, most: int) -> str:
        draw = self.random
        words = ["".join(draw.choice("aeiourstlnmd") for _ in range(draw.randint(1, 10))) for _ in range(draw.randint(least, most))]
        return " ".join(words).capitalize()

    def sentences(self, least: int, most: int) -> str:
        return " ".join(self.words(3, 20) + self.random.choice("....!?") for _ in range(self.random.randint(least, most)))

    def own(self, text: str) -> str:
        self.main.append(text)
        return html.escape(text)

    def surrounding(self) -> str:
        kind = self.random.choice([LINKS, LINKS, REMARKS, REMARKS, PROSE, PROSE, FIELDS])
        opening = self.random.choice(kind)
        if kind is LINKS:
            item = self.random.choice(["li", "span", "div"])
            content = " ".join(f"<{item}><a href=#>{self.words(1, 4)}</a></{item}>" for _ in range(self.random.randint(2, 7)))
        elif kind is REMARKS:
            content = self.random.choice(["", "&copy; "]) + self.random.choice([self.words(1, 8), self.sentences(1, 2)])
        elif kind is FIELDS:
            content = f"<label>{self.words(1, 3)}</label><input name=q><button>{self.words(1, 2)}</button><p>{self.sentences(1, 1)}</p>"
        else:
            inner = self.random.choice(["p", "p", "div", "li"])
            heading = f"<h3>{self.words(1, 3)}</h3>" if self.random.random() < 0.4 else ""
            content = heading + "".join(f"<{inner}>{self.sentences(1, 5)}</{inner}>" for _ in range(self.random.randint(1, 4)))
        return _tagged(opening, content)

    def article_part(self) -> str:
        kind = self.random.random()
        if kind < 0.58:
            inner = self.own(self.sentences(1, 9) if kind < 0.47 else self.words(1, 9))
            return self.random.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<div>{}</div>", "<p>{}"]).format(inner)
        if kind < 0.67:
            return f"<h2>{self.own(self.words(1, 9))}</h2>"
        if kind < 0.74:
            return "<ul>" + "".join(f"<li>{self.own(self.words(2, 15))}</li>" for _ in range(self.random.randint(2, 5))) + "</ul>"
        if kind < 0.79:
            return f"<blockquote>{self.own(self.sentences(1, 3))}</blockquote>"
        if kind < 0.82:
            return f"<pre>{self.own(self.words(3, 12))}</pre>"
        if kind < 0.85:
            return f"<figure><img src=x><figcaption>{self.own(self.words(3, 12))}</figcaption></figure>"
        if kind < 0.88:
            return "<table><tr>" + "".join(f"<td>{self.own(self.words(1, 4))}</td>" for _ in range(4)) + "</tr></table>"
        return self.surrounding()

    def page(self) -> tuple[str, str]:
        before = "".join(self.surrounding() for _ in range(self.random.randint(0, 4)))
        title = f"<h1>{self.own(self.words(2, 14))}</h1>"
        parts = "".join(self.article_part() for _ in range(self.random.randint(0, 12)))
        inside = self.surrounding() if self.random.random() < 0.3 else ""
        container = self.random.choice(self.random.choice([ARTICLES, PLAIN_ARTICLES])).format(self.words(1, 1), self.words(1, 1))
        article = _tagged(container, self.random.choice([title, f"<header>{title}</header>"]) + parts + inside)
        after = "".join(self.surrounding() for _ in range(self.random.randint(0, 4)))
        body = _tagged(self.random.choice(WRAPPERS), before + article + after)
        return f"<!DOCTYPE html><html><head><title>x</title></head><body>{body}</body></html>", "\n\n".join(self.main)


def labelled_pages(count: int = 600, seed: int = 1) -> list[tuple[str, str]]:
    """``count`` pages as (html, main text), the same ones for the same seed."""
    return [_Writer(random.Random(f"{seed}-{i}")).page() for i in range(count)]
