"""Made-up page layouts with known main text, to train the block labeller on.

Sites name the parts of a page in many ways. Each layout picks names for its parts at
random and fills them with blocks of real pages, so that the labeller learns what names,
words, lengths and neighbours say about a block instead of one site's template.
"""

from __future__ import annotations

import random

from audience_analytics.llm.html_blocks import Block

# Ways to mark each part of a page: tags, and class or ID parts with a leading dot.
MAIN = ["article", "main", "main article", "div .content", "div .main .content", "div .post", "div .entry .content", "div .article .body", "section .story", "div .text", "article .post .hentry"]
MENU = ["nav ul li", "nav", "div .menu", "ul .nav li", "div .navbar ul li", "div .breadcrumb", "div .topbar", "ol .breadcrumbs li", "div .navigation", "div .pagination", "div .skip .link"]
HEADER = ["header", "div .header", "div .masthead", "header .site .header", "div .logo", "div .banner"]
FOOTER = ["footer", "div .footer", "footer .site .footer", "div .copyright", "div .legal", "div .colophon"]
SIDEBAR = ["aside", "div .sidebar", "aside .widget", "div .widget", "div .related", "section .related .posts", "div .recommended", "div .trending", "div .popular", "aside .side", "div .rail"]
NOTICE = ["div .cookie .notice", "div .cookie", "div .cookies", "div .consent", "div .alert", "div .notice", "div .notification", "div .popup", "div .modal", "div .gdpr", "div .message", "div .paywall", "div .subscribe", "div .newsletter"]
ADVERT = ["div .ad", "div .ads", "div .advert", "div .advertisement", "div .sponsored", "div .promo", "aside .ad", "ins .adsbygoogle", "div .sponsor", "div .promotion", "section .promoted"]
FORM = ["form", "form label", "form .search", "form button", "fieldset label", "form .login", "div .form", "div .signup"]
COMMENTS = ["section .comments", "div .comments", "div .comment", "ol .comment .list li", "ul .comments li", "div .comment .body", "div .discussion", "div .replies", "div .disqus .thread", "section .reader .comments", "div .respond"]
SHARE = ["div .share", "div .social", "ul .share li", "div .tags", "div .byline .share"]
WRAPPERS = ["div", "div .wrapper", "div .container", "div .page", "div .row", "section", "div .site", "div .col", "div .inner"]
MAIN_BLOCKS = ["p", "p", "p", "p", "p b", "h2", "h3", "ul li", "ol li", "blockquote p", "blockquote", "pre", "table tr td", "figure figcaption", "div", "section p", "dl dd"]
# Words that such parts carry on real pages; every other word comes from the sampled blocks.
WORDS = {
    "menu": "home about contact news archive next previous menu categories".split(),
    "footer": "copyright rights reserved privacy terms imprint sitemap".split(),
    "notice": "cookies accept we use this site consent decline settings".split(),
    "comment": "reply says posted ago thanks agree comment report".split(),
    "form": "search submit email name password send subscribe".split(),
}


def make_layout(rng: random.Random, texts: list[str]) -> list[tuple[Block, bool]]:
    """One page as blocks in order, each with whether it belongs to the main text."""
    outer = frozenset({"html", "body", *(rng.choice(WRAPPERS).split() if rng.random() < 0.5 else [])})
    page: list[tuple[Block, bool]] = []

    def add(marks: str, most: int, length: int, main: bool = False, words: str = "", links: float = 0.0, around: str = "") -> None:
        part = outer | set(marks.split()) | set(around.split())
        for _ in range(rng.randint(1, most)):
            text = rng.choice(texts)
            start = rng.randrange(len(text))
            text = text[start : start + rng.randint(1, length)].strip() or text[:length]
            if words and rng.random() < 0.6:
                text = " ".join(rng.choices(WORDS[words], k=rng.randint(1, 5))) + " " + text[: rng.randint(0, 40)]
            own = rng.choice(MAIN_BLOCKS).split() if main else rng.choice(["", "", "p", "span", "div", "li", "h3"]).split()
            page.append((Block(text, part | set(own), len(text) if rng.random() < links else 0), main))

    page.append((Block(rng.choice(texts)[:80], frozenset({"html", "head", "title"}), 0), False))
    for marks, chance, words, links in ((NOTICE, 0.3, "notice", 0.2), (HEADER, 0.5, "menu", 0.5), (MENU, 0.9, "menu", 0.95), (ADVERT, 0.5, "", 0.3), (FORM, 0.2, "form", 0.0), (SIDEBAR, 0.2, "", 0.7)):
        if rng.random() < chance:
            add(rng.choice(marks), 6, 60, words=words, links=links)
    main = rng.choice(MAIN)
    page.append((Block(rng.choice(texts)[:90], outer | set(main.split()) | {"h1"}, 0), True))
    for _ in range(rng.randint(1, 4)):
        add(main, 6, 600, main=True, links=0.03)
        if rng.random() < 0.35:
            marks, words = rng.choice([(ADVERT, ""), (SHARE, "menu"), (SIDEBAR, ""), (FORM, "form"), (NOTICE, "notice")])
            add(rng.choice(marks), 3, 150, words=words, links=0.4, around=main)
    for marks, chance, words, length, links in ((SHARE, 0.3, "menu", 40, 0.8), (COMMENTS, 0.45, "comment", 300, 0.1), (SIDEBAR, 0.4, "", 200, 0.6), (FORM, 0.25, "form", 60, 0.0), (ADVERT, 0.3, "", 200, 0.3), (NOTICE, 0.2, "notice", 150, 0.2), (FOOTER, 0.95, "footer", 120, 0.4)):
        if rng.random() < chance:
            inside = main if marks is COMMENTS and rng.random() < 0.3 else ""
            add(rng.choice(marks), 6, length, words=words, links=links, around=inside)
    return page
