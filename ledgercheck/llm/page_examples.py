"""Generated web pages whose main text is known, for training.

The words are random; layouts mix the usual ways to mark up articles and what
surrounds them.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "ka lo mi ren tas vor del une sha pri gol em ti bra nu ost fel qui dar wen".split()


def labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, set[str]]]:
    """Pages as HTML, each with the set of its main text blocks."""
    draws = random.Random(seed)
    for _ in range(count):
        main: set[str] = set()
        title = _words(draws, 3, 12)
        page = [f"<!DOCTYPE html><html><head><title>{title} - site</title><style>p{{}}</style></head><body>"]
        page += [_around(draws) for _ in range(draws.randint(1, 5))]
        page.append(_article(draws, title, main))
        page += [_around(draws) for _ in range(draws.randint(0, 5))]
        yield "".join(page) + "</body></html>", main


def _words(draws: random.Random, low: int, high: int, end: str = "") -> str:
    return " ".join("".join(draws.choices(SYLLABLES, k=draws.randint(1, 4))) for _ in range(draws.randint(low, high))).capitalize() + end


def _prose(draws: random.Random) -> str:
    return " ".join(_words(draws, 1, 25, ".") for _ in range(draws.choice((1, 1, 2, 4, 8))))


def _article(draws: random.Random, title: str, main: set[str]) -> str:
    def said(tag: str, text: str) -> str:
        main.add(text)
        return f"<{tag}>{text}</{tag}>"

    opened, closed = draws.choice((
        ("<article>", "</article>"), ("<article class='post'>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
        ("<div class='content'>", "</div>"), ("<div id='main-content'><div class='entry'>", "</div></div>"), ("<section class='story'>", "</section>"),
        ("<div>", "</div>"),
    ))
    parts = [draws.choice(("{}", "<header>{}</header>")).format(said("h1", title))] if draws.random() < 0.9 else []
    for _ in range(draws.randint(1, 10)):
        kind = draws.random()
        if kind < 0.75:
            parts.append(said("p", _prose(draws)))
        elif kind < 0.82:
            parts.append(said(draws.choice(("h2", "h3")), _words(draws, 1, 8)))
        elif kind < 0.88:
            parts.append("<ul>" + "".join(said("li", _words(draws, 2, 15, draws.choice(("", ".")))) for _ in range(3)) + "</ul>")
        elif kind < 0.91:
            parts.append(said("blockquote", _prose(draws)))
        else:
            parts.append(_inside(draws))
    return opened + "".join(parts) + closed


def _inside(draws: random.Random) -> str:
    """What interrupts an article without being part of it."""
    return draws.choice((
        f"<div class='ad'>{_prose(draws)}</div>", f"<aside><p>{_prose(draws)}</p></aside>", f"<div class='share'><a href='#'>{_words(draws, 1, 2)}</a></div>",
        f"<form><label>{_words(draws, 1, 6)}</label><button>{_words(draws, 1, 2)}</button></form>", f"<div class='related'><a href='#'>{_words(draws, 3, 9)}</a></div>",
        f"<div class='newsletter'><p>{_prose(draws)}</p></div>",
    ))


def _around(draws: random.Random) -> str:
    """Menus, headers, notices, adverts, comments and the like."""
    links = "".join(f"<li><a href='/'>{_words(draws, 1, 3)}</a></li>" for _ in range(draws.randint(2, 8)))
    comments = "".join(draws.choice(("<div class='comment'><p>{}</p></div>", "<article class='comment'><p>{}</p></article>", "<li><p>{}</p></li>")).format(_prose(draws)) for _ in range(3))
    return draws.choice((
        f"<nav><ul>{links}</ul></nav>", f"<div class='menu'><ul>{links}</ul></div>", f"<header><a href='/'>{_words(draws, 1, 3)}</a><p>{_words(draws, 2, 9)}</p></header>",
        f"<div id='header'>{_prose(draws)}</div>", f"<div class='ad'>{_prose(draws)}</div>", f"<div class='sponsored'><p>{_prose(draws)}</p></div>",
        f"<aside><h3>{_words(draws, 1, 4)}</h3><p>{_prose(draws)}</p></aside>", f"<div class='sidebar'><h2>{_words(draws, 1, 3)}</h2><ul>{links}</ul><p>{_prose(draws)}</p></div>",
        f"<div class='cookie-notice'><p>{_prose(draws)}</p><button>ok</button></div>", f"<section id='comments'><h2>{_words(draws, 1, 2)}</h2>{comments}</section>",
        f"<div class='comments'>{comments}</div>", f"<form><p>{_prose(draws)}</p><label>{_words(draws, 1, 4)}</label></form>",
        f"<footer>&copy; {_words(draws, 1, 3)} &middot; {_prose(draws)}</footer>", f"<footer><p>{_prose(draws)}</p></footer>", f"<div class='footer'>{_prose(draws)}</div>",
    ))
