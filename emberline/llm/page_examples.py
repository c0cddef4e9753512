"""Labelled example pages from which the extractor of main text learns.

The pages are put together at random from the layouts below, with made-up
words. ``data-main`` marks what belongs to the main text (yes) and what doesn't (no).
"""

from __future__ import annotations

import random

# What encloses the main text, as tag and attributes.
MAIN = """article|article class="post"|article class="article-body"|main|main id="content"|div id="content"|
div class="post-content"|div class="entry-content"|div class="article-text"|div class="story-body"|div role="main"|
section class="article"|section id="main"|div itemprop="articleBody"|div class="text"|div|td class="content"|
div class="page-body"|article class="blog-entry"|div class="main-column" """
# Parts that are not main text, by what they hold.
LINKS = """nav|nav class="menu"|ul class="menu"|div class="navbar"|div id="navigation"|div class="nav"|
div class="breadcrumbs"|div class="pagination"|ul class="breadcrumb"|div class="related"|aside class="related-posts"|
div class="recommended"|div class="share"|div class="social-links"|ul class="tags"|div class="toolbar"|nav role="navigation"|
div class="topics"|div id="menu"|section class="more-stories"|div class="popular"|div class="trending" """
SHORT = """header|header class="site-header"|div id="header"|div class="masthead"|div class="logo"|footer|
footer class="site-footer"|div id="footer"|div class="footer"|div class="copyright"|div class="legal"|aside|
div class="sidebar"|div id="sidebar"|aside class="widget"|div class="ad"|div class="ads"|div class="advert"|
div class="advertisement"|div class="sponsored"|div class="promo"|div class="banner"|div id="ad-top"|ins class="ads"|
div class="cookie-notice"|div class="cookie-banner"|div class="consent"|div class="notice"|div class="alert"|
div role="alert"|div class="newsletter"|div class="subscribe"|div class="popup"|div class="modal"|div role="dialog"|
div class="paywall"|div class="gdpr"|div class="message"|section class="warning"|
div class="disclaimer"|div role="complementary"|div role="banner"|div role="contentinfo" """
FORMS = """form|form class="search"|form id="login"|div class="search-box"|form class="contact"|div class="comment-form"|
fieldset|form role="search"|div class="signup" """
COMMENTS = """div id="comments"|section class="comments"|div class="comment-list"|ol class="comments"|div class="replies"|
div class="reader-comments"|section id="discussion"|div class="reviews"|ul class="comment-thread"|div class="responses" """

SOUNDS = "a e i o u an er in on st th re la mi do ka lo vi ne ra sch ent ou".split()


def openers(layouts: str) -> list[str]:
    return [part.strip() for part in layouts.split("|")]


class Writer:
    """Writes random pages; equal seeds write equal pages."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        return " ".join("".join(self.draw.choices(SOUNDS, k=self.draw.randint(1, 4)))
                        for _ in range(self.draw.randint(least, most))).capitalize()

    def prose(self) -> str:
        return self.words(1, self.draw.choice([2, 8, 30, 120, 300]))

    def element(self, opener: str, inside: str, main: bool) -> str:
        return f'<{opener} data-main="{"yes" if main else "no"}">{inside}</{opener.split()[0]}>'

    def aside(self, kinds: str = "LLSSSFC") -> str:
        """A part that is not main text: Links, Short text, a Form or Comments."""
        kind = self.draw.choice(kinds)
        if kind == "L":
            links = [f'<a href="/">{self.words(1, self.draw.choice([1, 3, 10]))}</a>' for _ in range(self.draw.randint(1, 12))]
            items = "".join(f"<li>{a}</li>" for a in links)
            return self.element(self.draw.choice(openers(LINKS)),
                                self.draw.choice([" ".join(links), items, f"<ul>{items}</ul>"]), False)
        if kind == "S":
            text = self.words(1, self.draw.choice([4, 12, 40]))
            text = self.draw.choice([text, f"<p>{text}</p>", f"&copy; {text}", f"<h3>{text}</h3><p>{text}</p>",
                                     f'{text} <a href="/">{self.words(1, 3)}</a>'])
            return self.element(self.draw.choice(openers(SHORT)), text, False)
        if kind == "F":
            fields = "".join(f'<label>{self.words(1, 3)}</label><input name="f">'
                             for _ in range(self.draw.randint(1, 5)))
            return self.element(self.draw.choice(openers(FORMS)), fields + "<button>ok</button>", False)
        said = [f'<div class="comment"><p>{self.prose()}</p></div>' if self.draw.random() < 0.5 else
                f"<li><b>{self.words(1, 2)}</b> <p>{self.prose()}</p></li>" for _ in range(self.draw.randint(1, 8))]
        return self.element(self.draw.choice(openers(COMMENTS)), "".join(said), False)

    def block(self) -> str:
        """One block of main text."""
        kind = self.draw.random()
        if kind < 0.72:
            text = self.prose()
            return self.draw.choice([f"<p>{text}</p>"] * 4 + [f"<p>{text}", f"<p><b>{text}<br>", f"<div>{text}</div>",
                                                              f'<p>{text} <a href="/">{self.words(1, 3)}</a></p>'])
        text = self.words(1, 12)
        items = "".join(f"<li>{self.prose()}</li>" for _ in range(self.draw.randint(1, 6)))
        cells = "".join(f"<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr>" for _ in range(3))
        return self.draw.choice([f"<h2>{text}</h2>", f"<h3>{text}</h3>", f"<ul>{items}</ul>", f"<ol>{items}</ol>",
                                 f"<blockquote><p>{text}</p></blockquote>", f"<pre>{text}</pre>",
                                 f"<table>{cells}</table>", f"<figure><figcaption>{text}</figcaption></figure>",
                                 f"<section><h2>{text}</h2><p>{self.prose()}</p></section>"])

    def page(self) -> str:
        draw = self.draw
        title = f"<h1>{self.words(1, 14)}</h1>"
        blocks = [draw.choice([title, title, f"<header>{title}</header>", ""])]
        for _ in range(draw.choice([1, 2, 5, 10, 25])):
            blocks.append(self.block())
            if draw.random() < 0.04:
                blocks.append(self.aside())
        opener = draw.choice(openers(MAIN))
        body = self.element(opener, "".join(blocks), True)
        if opener.startswith("td"):
            body = f"<table><tr>{body}</tr></table>"
        around = [self.aside() for _ in range(draw.randint(0, 4))], [self.aside() for _ in range(draw.randint(0, 4))]
        inside = "".join(around[0]) + body + "".join(around[1])
        for _ in range(draw.randint(0, 2)):
            inside = f'<div class="{draw.choice(["wrapper", "container", "page", "row", "layout"])}">{inside}</div>'
        top = self.aside("LS") if draw.random() < 0.7 else ""
        bottom = self.aside("LS") if draw.random() < 0.7 else ""
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{top}{inside}{bottom}</body></html>"


def example_pages(count: int = 1500, seed: int = 1) -> list[str]:
    """``count`` labelled pages."""
    writer = Writer(seed)
    return [writer.page() for _ in range(count)]
