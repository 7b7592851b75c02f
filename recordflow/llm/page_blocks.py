"""Leaf blocks of HTML pages, and labelled pages to learn from."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Elements whose start or end also ends a block of text.
BLOCK_TAGS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary table tbody td
    tfoot th thead tr ul""".split())
# Elements without text of the page.
HIDDEN_TAGS = set("head script style template noscript iframe object svg canvas audio video datalist".split())
EMPTY_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
# An opening tag here closes an open one of the same group.
CLOSED_BY_NEXT = [{"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
LABEL = "data-main"
# Of ancestors with the same tag and names, only so many of the innermost are kept: more say nothing new, and pages may nest them without end.
ALIKE = 3


@lru_cache(maxsize=10_000)
def name_words(names: str) -> tuple[str, ...]:
    return tuple(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))


@dataclass(slots=True)
class Block:
    text: str
    path: tuple[tuple[str, tuple[str, ...]], ...]  # its ancestors, outermost first: tag, and words of class, id and role
    linked: int  # characters inside links
    label: int | None = None  # of labelled pages: 1 for main text


class BlockParser(HTMLParser):
    """Collects ``blocks``.  Broken markup never fails: unknown ends are ignored, missing ones implied."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: tag, path down to it, and label.
        self.open: list[tuple[str, tuple, int | None]] = []
        self.parts: list[str] = []
        self.links = self.hidden = self.linked = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def flush(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            _, path, label = self.open[-1] if self.open else ("", (), None)
            self.blocks.append(Block(text, path, self.linked, label))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            for group in CLOSED_BY_NEXT:
                if tag in group:
                    self.close_open(group, BLOCK_TAGS - group - {"p"})
        elif tag == "br":
            self.parts.append(" ")
        if tag in EMPTY_TAGS:
            return
        if tag == "body":
            # Whatever was left open before the body is over.
            self.open, self.hidden = [], 0
        _, path, label = self.open[-1] if self.open else ("", (), None)
        found = dict(attrs) if tag in BLOCK_TAGS or LABEL in dict(attrs) else {}
        if tag in BLOCK_TAGS:
            here = tag, name_words(" ".join(found.get(k) or "" for k in ("class", "id", "role"))) if found else ()
            if path.count(here) == ALIKE:
                at = path.index(here)
                path = path[:at] + path[at + 1:]
            path += (here,)
        # Pages that were not made for training may use the attribute for something else.
        self.open.append((tag, path, {"0": 0, "1": 1}.get(found.get(LABEL), label)))
        self.links += tag == "a"
        self.hidden += tag in HIDDEN_TAGS

    def close_open(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost open element among ``tags`` with all inside it, unless one of ``limits`` comes first."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                for tag, _, _ in self.open[at:]:
                    self.links -= tag == "a"
                    self.hidden -= tag in HIDDEN_TAGS
                del self.open[at:]
                return
            if self.open[at][0] in limits:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        self.close_open({tag}, set() if tag in BLOCK_TAGS | HIDDEN_TAGS else BLOCK_TAGS)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def page_blocks(html: str | None) -> list[Block]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


# What surrounds the article of a labelled page: elements that may hold it, words for class names, and words of its texts.
SURROUNDINGS = {
    "menu": ("nav div ul", "nav menu navbar navigation breadcrumb breadcrumbs topbar tabs", "home about contact news products login"),
    "header": ("header div", "header masthead banner logo site top branding", "welcome search login"),
    "footer": ("footer div", "footer bottom copyright legal colophon", "copyright rights reserved privacy terms imprint ©"),
    "sidebar": ("aside div section", "sidebar widget related recommended popular trending rail secondary tags", "related more popular read also"),
    "notice": ("div section dialog aside", "cookie cookies consent notice gdpr alert popup modal overlay privacy", "cookies accept we use agree settings"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo promotion adsense sponsor", "sponsored advertisement buy now offer"),
    "form": ("form div", "form newsletter subscribe signup search login", "subscribe email submit sign up name password"),
    "comments": ("section div ol", "comments comment replies reply discussion responses respond disqus", "reply says posted comment"),
    "share": ("div ul", "share social sharing follow buttons", "share tweet follow print"),
}
ARTICLE_NAMES = "content post entry article story body text main".split()


def labelled_pages(count: int = 400, seed: int = 1) -> list[str]:
    """Made-up pages in many layouts whose elements say by an attribute whether they belong to the article.

    Words are invented, so that a model learns markup and the shape of text, not a language.
    """
    draw = random.Random(seed)

    def sentence(least: int, most: int) -> str:
        made = ["".join(draw.choice("bdfgklmnprstvw") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(least, most))]
        return " ".join(made).capitalize() + draw.choice([".", ".", ".", "!", "?"])

    def prose(sentences: int) -> str:
        text = " ".join(sentence(4, 16) for _ in range(draw.randint(1, sentences)))
        return f"<a href='#'>{text[:12]}</a>{text[12:]}" if draw.random() < 0.2 else text

    def element(tag: str, names: list[str], inside: str, label: int) -> str:
        name = f" {draw.choice(['class', 'class', 'id'])}='{'-'.join(draw.sample(names, min(len(names), draw.randint(1, 2))))}'" if names else ""
        return f"<{tag}{name} {LABEL}={label}>{inside}</{tag}>"

    def around(kind: str) -> str:
        tags, names, terms = (x.split() for x in SURROUNDINGS[kind])
        tag = draw.choice(tags)
        said = lambda: " ".join(draw.sample(terms, min(len(terms), draw.randint(1, 3))))
        if kind == "comments" or draw.random() < 0.35:
            inside = "".join(f"<{t}>{prose(3)}</{t}>" for t in draw.choices(["p", "div"], k=draw.randint(1, 4)))
            inside = inside if kind == "comments" or draw.random() < 0.5 else prose(2)
        elif draw.random() < 0.6:
            inside = "<ul>" + "".join(f"<li><a href='#'>{sentence(1, 4)[:-1]}</a></li>" for _ in range(draw.randint(2, 8))) + "</ul>"
        else:
            inside = f"<p>{said()} {sentence(1, 6)}</p>" + "<button>OK</button>" * (kind in ("notice", "form"))
        # The elements made for a purpose often have no name, plain ones always do.
        return element(tag, [] if tag in ("nav", "header", "footer", "aside", "form") and draw.random() < 0.6 else names, inside, 0)

    def article(bare: bool) -> str:
        parts = [f"<h1>{sentence(3, 10)[:-1]}</h1>"]
        if draw.random() < 0.2:
            parts = [f"<header>{parts[0]}<p>{sentence(2, 8)}</p></header>"]
        for _ in range(draw.randint(1, 10)):
            kind = draw.random()
            parts.append(f"<p>{prose(6)}</p>" if kind < 0.7 else f"<h2>{sentence(1, 6)[:-1]}</h2><p>{prose(4)}</p>" if kind < 0.8 else
                         f"<blockquote>{prose(2)}</blockquote>" if kind < 0.85 else f"<figure><figcaption>{sentence(2, 8)}</figcaption></figure>" if kind < 0.88 else
                         f"<table><tr><td>{sentence(1, 3)}</td><td>{sentence(1, 3)}</td></tr></table>" if kind < 0.91 else
                         f"<{draw.choice(['ul', 'ol'])}>" + "".join(f"<li>{sentence(1, 9)}</li>" for _ in range(draw.randint(2, 5))) + "</ul>")
        for _ in range(draw.choice([0, 0, 1, 2])):
            parts.insert(draw.randint(1, len(parts)), around(draw.choice(["advert", "share", "sidebar", "notice", "form", "comments", "footer"])))
        if bare:
            return "".join(parts)
        tag = draw.choice(["article", "article", "main", "div", "div", "section"])
        return element(tag, [] if tag in ("article", "main") and draw.random() < 0.6 else ARTICLE_NAMES, "".join(parts), 1)

    pages = []
    for _ in range(count):
        before = [around(k) for k in draw.sample(["menu", "header", "notice", "advert", "sidebar", "share"], draw.randint(0, 4))]
        after = [around(k) for k in draw.sample(["comments", "sidebar", "form", "footer", "notice", "advert", "share", "menu"], draw.randint(0, 5))]
        # Some articles stand in the body itself, and some pages are only a piece of text.
        bare = draw.random() < 0.15
        if bare and draw.random() < 0.4:
            pages.append(f"<span {LABEL}=1>{draw.choice([prose(5), article(True)])}")
            continue
        page = "".join([*before, article(bare), *after])
        if not bare and draw.random() < 0.4:
            page = element("div", ["page", "wrapper", "container", "site", "content"], page, 0)
        pages.append(f"<html><body {LABEL}={int(bare)}>{page}</body></html>")
    return pages
