"""Composes web pages whose main text is known, as training material for main-text extraction.

The pages are made up: nonsense words in the layouts that sites use. Elements that hold main text
carry the attribute ``data-main``, which no feature looks at.
"""

from __future__ import annotations

import random

MAIN_NAMES = ("content", "post", "entry", "article-body", "story", "main-content", "post-content", "text", "page", "")
PARTS = {
    "menu": ("nav", "menu", "navbar", "breadcrumbs", "main-menu", "pagination", "toc"),
    "header": ("header", "masthead", "site-header", "topbar", "branding"),
    "footer": ("footer", "site-footer", "colophon", "copyright", "legal"),
    "side": ("sidebar", "widget", "related", "recommended", "popular-posts", "more-stories"),
    "notice": ("cookie-notice", "consent", "alert", "newsletter", "popup", "subscribe", "notice", "banner"),
    "advert": ("ad", "ads", "advert", "sponsored", "promo", "ad-slot", "advertisement"),
    "share": ("share", "social", "follow-us"),
    "comments": ("comments", "comment-list", "replies", "discussion", "responses"),
    "form": ("search", "login", "signup", "contact-form"),
}
TAGS = {"menu": ("nav", "div", "ul"), "header": ("header", "div"), "footer": ("footer", "div"), "side": ("aside", "div"),
        "notice": ("div", "section", "aside"), "advert": ("div", "aside", "section"), "share": ("div", "ul"),
        "comments": ("section", "div", "ol"), "form": ("form", "div")}


class PageComposer:
    """Writes one page after another from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        r = self.random
        made = ["".join(r.choice("bdfklmnrstv") + r.choice("aeiouéö") for _ in range(r.randint(1, 4)))
                for _ in range(r.randint(least, most))]
        for i in range(0, len(made), r.randint(4, 14)):
            made[i] = made[i].capitalize()
            made[i - 1] += r.choice(".,.?!")
        return " ".join(made)

    def links(self, least: int, most: int) -> str:
        return "".join(f'<li><a href="/{i}">{self.words(1, 4)}</a></li>' for i in range(self.random.randint(least, most)))

    def part(self, kind: str) -> str:
        """A part of the page that is not main text; named by its class, its id or its tag alone."""
        r = self.random
        tag, name = r.choice(TAGS[kind]), r.choice(PARTS[kind])
        named = "" if tag in ("nav", "header", "footer", "aside", "form") and r.random() < 0.5 else r.choice(
            (f' class="{name}"', f' id="{name}"', f' class="{name} {r.choice("abc")}{r.randint(1, 9)}"'))
        text = r.choice((self.words(1, 12), self.words(5, 45), f"<p>{self.words(3, 40)}</p>"))
        inner = {
            "menu": self.links(2, 12) if tag == "ul" else f"<ul>{self.links(2, 12)}</ul>",
            "header": r.choice((f"<h1>{self.words(1, 4)}</h1>", f"<div>{self.words(1, 6)}</div><p>{self.words(2, 9)}</p>")),
            "footer": f"&copy; {self.words(1, 20)}" + r.choice(("", f"<p>{self.words(4, 30)}</p>", f"<ul>{self.links(2, 6)}</ul>")),
            "side": f"<h3>{self.words(1, 4)}</h3>" + r.choice((f"<ul>{self.links(3, 9)}</ul>", text)),
            "notice": text + r.choice(("", "<button>Ok</button>")),
            "advert": text + r.choice(("", f'<a href="/x">{self.words(1, 3)}</a>')),
            "share": self.links(2, 5),
            "comments": f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f'<{"li" if tag == "ol" else "div"} class="comment"><b>{self.words(1, 2)}</b><p>{self.words(3, 70)}</p></{"li" if tag == "ol" else "div"}>'
                for _ in range(r.randint(1, 7))),
            "form": f'<label>{self.words(1, 3)}</label><input type="text"><p>{self.words(2, 12)}</p><button>{self.words(1, 2)}</button>',
        }[kind]
        return f"<{tag}{named}>{inner}</{tag}>"

    def main(self) -> str:
        r = self.random
        size = r.choice((3, 15, 60, 150))
        blocks = [f"<h1 data-main>{self.words(1, 14)}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.choice((1, 2, 4, 8, 15))):
            text = self.words(1, size)
            blocks.append(r.choice((
                f"<p data-main>{text}</p>", f"<p data-main>{text}</p>", f"<p data-main>{text}</p>", f"<p data-main><b>{text}<br>",
                f'<p data-main>{text} <a href="/y">{self.words(1, 4)}</a> {self.words(1, 9)}</p>', f"<h2 data-main>{self.words(1, 8)}</h2>",
                f"<blockquote data-main>{text}</blockquote>", f"<pre data-main>{text}</pre>", f"<div data-main>{text}</div>",
                f"<ul><li data-main>{text}</li><li data-main>{self.words(1, 20)}</li></ul>",
                f"<table><tr><td data-main>{self.words(1, 6)}</td><td data-main>{self.words(1, 6)}</td></tr></table>")))
        for kind in ("advert", "share", "notice", "side", "form"):
            if r.random() < 0.12:
                blocks.insert(r.randint(0, len(blocks)), self.part(kind))
        if r.random() < 0.1:
            blocks.append(self.part("comments"))
        tag = r.choice(("article", "article", "main", "div", "section"))
        name = r.choice(MAIN_NAMES)
        return f'<{tag}{f" class={chr(34)}{name}{chr(34)}" if name and r.random() < 0.6 else ""}>{"".join(blocks)}</{tag}>'

    def page(self) -> str:
        r = self.random
        before = [self.part(k) for k in ("header", "menu", "notice", "advert", "form", "side") if r.random() < 0.5]
        after = [self.part(k) for k in ("comments", "share", "side", "advert", "notice", "form", "footer") if r.random() < 0.45]
        r.shuffle(before)
        body = "".join([*before, self.main(), *after])
        if r.random() < 0.4:
            body = f'<div class="{r.choice(("wrapper", "container", "page", "site", "row"))}">{body}</div>'
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{body}</body></html>"
