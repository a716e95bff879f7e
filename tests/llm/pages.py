"""Web pages with known main text. All content, including notices and comments, is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable

from tests.llm.corpus import random_text

ONE, TWO, NOISE = (f"{random_text(seed, 45)}." for seed in range(3))
MENU = "<ul>" + "<li><a href=/>Home</a>" * 5 + "</ul>"
LINKED_LINE = "<p><a href=/>the report</a></p>"
LINKED_SENTENCE = "<p><a href=/>Ten things that you have always wanted to know.</a></p>"
# HTML fragments that can appear mid-article and are part of the main text.
BODY_FRAGMENTS = {
    "short lines": "<p>Yes</p><ul><li>an item</ul>",
    "long list": "<ul>" + "<li>salt" * 25 + "</ul>",
    "table": "<table>" + "<tr><td>1<td>2" * 6 + "</table><pre>x = 1</pre>",
    "verse": "<p>la la</p>" * 12,
    "linked line": LINKED_LINE,
    "linked sentence": LINKED_SENTENCE,
    "list with a link": "<ul><li>salt<li><a href=/>pepper</a><li>oil</ul>",
    "short sentences": "<ol>" + "<li>Stir." * 9 + "</ol>",
    "anchored sections": f"""<section id=side-effects><h2>Side effects</h2><p>Few</p></section>
        <section id=search><h3>Search</h3><p>{random_text(3, 12)}.</p></section>""",
    "section with a list": "<section id=legal-steps><ul>"
    + "<li>sign" * 8
    + "</ul></section>",
    "responses": f"<h2>Responses</h2><p>{random_text(4, 30)}.</p><ul>{'<li>none' * 5}</ul>",
    "recipe": "<p>We use cookies and cream.</p>",
}
# HTML fragments that can appear mid-article but are not part of the main text.
BOILERPLATE = {
    "advert": "<div class=ad>Buy.</div>",
    "long advert": f"<p class=ad-slot>{NOISE}</p>",
    "label": "<p>Advertisement</p>",
    "sponsor": f"<p>Sponsored: {NOISE}</p>",
    "consent": f"<p>We use cookies to improve your experience. {NOISE}</p>",
    "box": f"<aside><h3>More</h3><p>{NOISE}</p></aside>",
    "sign-up": f"<form><p>{NOISE}</p><input></form>",
    "menu": MENU,
    "menu with a plain item": MENU.replace("</ul>", f"<li>You are here{MENU[4:]}"),
    "teasers": f"<div>{LINKED_SENTENCE * 5}</div>",
    "headlines": f"<div>{LINKED_LINE * 5}</div>",
    "buttons": "<div class=share-fancy><a href=/>Post</a> <a href=/>Mail</a></div>",
}


def build_article(fragment: str = BODY_FRAGMENTS["short lines"]) -> str:
    return f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2>{fragment}<p>{TWO}</p>"


def extract_visible_text(markup: str) -> str:
    return " ".join(re.sub("<[^>]*>", " ", markup).split())


def build_page_layouts(article: str) -> dict[str, str]:
    """Return full HTML pages containing ``article``, keyed by layout name."""
    wrapped = article.replace("<p>", "<div><div><p>").replace("</p>", "</div></div>")
    sections = article.replace("</h1>", "</h1><section>")
    sections = sections.replace("</h2>", "</h2></section><section>", 1)
    return {
        "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{article}
            </article><section id=comments><article><p>{NOISE * 9}</article></section></main>
            <aside><p>{NOISE}</aside><footer>{NOISE}</footer>""",
        "class names": f"""<div class=cookieBar>{NOISE}</div><div class="page has-sidebar">
            <div class=post>{article}</div><div class=sidebar><p>{NOISE}</div></div>""",
        "no hints": f"""<div>{MENU}</div><div><div>{article}</div><div>{MENU}<p>Buy one today.</p>
            </div></div><div><p>This site stores small files. All rights reserved.</p></div>""",
        "unmarked comments": f"""<div><div>{article}</div>
            <div><div><b>Kim</b><p>{NOISE}</div><div><b>Sam</b><p>{NOISE}</div></div></div>""",
        "comments under a heading": f"<div>{article}<h3>2 Comments</h3><p>{NOISE}<p>{NOISE}</div>",
        "inside a form": f"""<form><div>{MENU}</div><div>{article}</div>
            <input><button>Go</button></form>""",
        "table": f"<table><tr><td>{MENU}<td>{article}<tr><td>Contact us</table>",
        "clutter in the article": f"""<article>{article.replace("<h2>", f"{BOILERPLATE['advert']}<h2>")}
            <script>"</p>"</script><p hidden>no</p><p>Advertisement</p>
            <form><p>{NOISE}</form><footer>no</footer>""",
        "flat": f"<div>We store small files.</div>{MENU}{article}<div>{NOISE}</div>",
        "site name as headline": f"""<div><div><h1>Site</h1>{MENU}</div><div class=c7ad1>{article}
            </div><div><p>{NOISE}<p>{NOISE}</div></div>""",
        "sections": f"{MENU}<div>{sections}</section></div><div>{NOISE}</div>",
        "wrapped paragraphs": f"{MENU}<div>{wrapped}</div><p>{NOISE}",
        "line breaks": f"""<div>{MENU}</div><div>{re.sub("<(?!/?h1)[^>]*>", "<br>", article)}</div>
            <div>{NOISE}</div>""",
        "comments in main": f"<main><div>{article}</div><div>{f'<p>{NOISE}' * 3}</div></main>",
        "title apart": f"""<nav>{MENU}</nav>
            <div><div>{article.replace("</h1>", "</h1></div><div>")}""",
    }


def build_labelled_pages(
    fragments: Iterable[str] = BODY_FRAGMENTS.values(),
) -> list[tuple[str, str]]:
    """Return ``(html, main_text)`` pairs covering every layout and boilerplate fragment."""
    pages = [
        (page, extract_visible_text(build_article(fragment)))
        for fragment in fragments
        for page in build_page_layouts(build_article(fragment)).values()
    ]
    pages += [
        (
            f"<article>{build_article(fragment)}</article>",
            extract_visible_text(build_article(fragment)),
        )
        for fragment in fragments
    ]
    for boilerplate in BOILERPLATE.values():
        pages += [
            (
                f"<article>{build_article(boilerplate)}{boilerplate}</article>",
                extract_visible_text(build_article("")),
            )
        ] * 3
    return pages
