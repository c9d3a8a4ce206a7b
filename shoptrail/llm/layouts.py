"""Labelled page layouts on which the page extractor learns.

Pages are put together from common site parts under the names that sites give
them. Their text is filler; what is learned is where main text stands.
"""

from __future__ import annotations

import random

FILLER = (
    "the river ran past an old mill where people from both towns used to meet on market days "
    "and talk about weather prices and whatever else had happened since they last saw each other"
).split()

#: Class names of parts that are not main text, by the tag that often carries them.
SIDE_PARTS = {
    "div": (
        "ad", "ads advert", "advertisement", "banner promo", "sponsored", "sidebar", "side-bar widget", "cookie-notice",
        "notice", "consent", "newsletter signup", "popup", "menu", "nav navbar", "breadcrumbs", "header", "site-header",
        "footer", "site-footer", "comments", "comment", "related", "share social", "login", "search-form",
    ),
    "section": ("comments", "related", "newsletter", "ads", "comment-list", "notice"),
    "aside": ("", "sidebar", "related", "ad"),
    "nav": ("", "menu", "breadcrumbs"),
    "header": ("", "site-header"),
    "footer": ("", "site-footer"),
    "form": ("", "search", "login"),
    "ul": ("menu", "nav", "social", "comments"),
}
#: Tags and class names of what holds the main text.
MAIN_PARTS = (
    ("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "article-body"), ("div", "post-content"),
    ("section", "article"), ("div", "entry-content"), ("div", "story text"),
)


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join(rng.choices(FILLER, k=rng.randint(low, high))).capitalize()


def _side(rng: random.Random) -> str:
    tag = rng.choice(list(SIDE_PARTS))
    name = rng.choice(SIDE_PARTS[tag])
    inner = []
    for _ in range(rng.randint(1, 5)):
        text = _words(rng, 1, 30 if rng.random() < 0.4 else 6) + rng.choice(["", ".", " ©"])
        item = rng.choice(["li", "p", "div", "span"]) if tag != "ul" else "li"
        inner.append(f"<{item}>" + (f'<a href="/x">{text}</a>' if rng.random() < 0.5 else text) + f"</{item}>")
    return f'<{tag} class="{name}">' + "".join(inner) + f"</{tag}>"


def _main(rng: random.Random) -> str:
    parts = []
    for _ in range(rng.randint(1, 9)):
        tag = rng.choices(["p", "h2", "li", "blockquote", "pre", "td"], [12, 2, 2, 1, 1, 1])[0]
        text = _words(rng, 1, 60) + rng.choice([".", ".", "", ":", "!"])
        parts.append(f"<{tag} data-main>{text}</{tag}>")
        if rng.random() < 0.1:
            links = (f'<li data-main><a href="/x">{_words(rng, 1, 9)}</a></li>' for _ in range(rng.randint(1, 5)))
            parts.append(f"<ul>{''.join(links)}</ul>")
    return "".join(parts)


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """Pages in which each block of main text has the attribute data-main."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        title = f"<h1 data-main>{_words(rng, 2, 12)}</h1>"
        inside = [_main(rng), *(_side(rng) for _ in range(rng.choice([0, 1, 2, 4])))]
        if len(inside) > 1 and rng.random() < 0.5:
            inside.append(_main(rng))
        main = title + "".join(inside)
        for tag, name in rng.sample(MAIN_PARTS, rng.choice([1, 1, 2, 3])):
            main = f'<{tag} class="{name}">{main}</{tag}>'
        body = [*(_side(rng) for _ in range(rng.randint(0, 3))), main]
        body += [_side(rng) for _ in range(rng.randint(0, 3))]
        pages.append(f"<html><body>{''.join(body)}</body></html>")
    return pages
