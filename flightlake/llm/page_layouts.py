"""Synthetic web pages with known main text, for training extraction without annotated data.

A page uses semantic tags, descriptive classes or neither, and may mark up everything except its
article. Boilerplate appears around and inside the article, and is often longer than it. Some
wrappers have misleading class names.
"""

from random import Random

from flightlake.llm.dom import CUES

_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    **{r: r for r in ("header", "footer", "form")},
}
_NEUTRAL_NAMES = (
    "wrapper",
    "container",
    "row",
    "col-8",
    "inner",
    "box",
    "text",
    "x7f2",
)
_MISLEADING_NAMES = ("has-sidebar", "with-ads", "content-sidebar-wrap", "nav-open")


def generated_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _PageGenerator(Random(seed))
    return generator.html(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.main_blocks = []
        self.n_blocks = 0
        self.style = rng.choice(["tags", "tags", "classes", "classes", "bare"])
        self.names_article = self.style != "bare" and self.chance(0.85)
        self.paragraph_frame = "<div>{}</div>" if self.chance(0.15) else "<p>{}</p>"

    def html(self) -> str:
        body = self.some("advert", "menu", "notice", chance=0.15) + self.article()
        body += self.some("comment", "related", "advert", "form", chance=0.25)
        if self.names_article and self.chance(0.35):
            body = self.framed(body, "<main>{}</main>", '<div id="content">{}</div>')
        if self.style == "bare" and self.chance(0.2):
            cells = f"<td>{self.links()}</td><td>{body}</td><td><a>{self.text(1, 4)}</a></td>"
            body = (
                f"<table><tr>{cells}</tr><tr><td>{self.text(1, 12)}</td></tr></table>"
            )
        body = (
            self.some("sidebar", "advert")
            + self.wrapped(body)
            + self.some("sidebar", "comment")
        )
        body = self.stray() + body + self.stray()
        if self.chance(0.1):
            class_name = self.random.choice(_MISLEADING_NAMES)
            body = f'<div class="{class_name}">{body}</div>'
        body = self.some(
            "notice", "header", "menu", "advert", chance=0.55
        ) + self.wrapped(body)
        body = self.wrapped(
            body + self.some("form", "notice") + self.some("footer", chance=0.8)
        )
        return f"<html><body>{f'<form>{body}</form>' if self.chance(0.04) else body}</body></html>"

    def article(self) -> str:
        is_bare = self.style == "bare"
        has_cue = self.names_article
        title = f"<h1>{self.text(1, 12, main=True)}</h1>" if self.chance(0.85) else ""
        if title and has_cue and self.chance(0.2):
            title = self.box("header", title)
        parts = [self.paragraph(25 if is_bare else 1)]
        for _ in range(self.some_number(1, 40) - (not is_bare)):
            roles = ("advert", "related", "sidebar", "form", "notice", "menu")
            parts += self.some(*roles, chance=0.012), self.article_part()
        body = self.wrapped("".join(parts))
        if has_cue and self.chance(0.3):
            body = self.box("content", body)
        body = (
            title
            + body
            + self.some("related", "footer", "comment", chance=0.1 * (not is_bare))
        )
        if self.style == "tags" and has_cue:
            return self.framed(body, *["<article>{}</article>"] * 3, "<main>{}</main>")
        return (
            body
            if not has_cue and self.chance(0.2)
            else self.box("content", body, has_cue)
        )

    def article_part(self) -> str:
        def generate_elements(tag: str, max_words: int) -> str:
            count = self.random.randint(2, 4)
            return "".join(
                f"<{tag}>{self.text(1, max_words, True)}</{tag}>" for _ in range(count)
            )

        match self.random.randrange(24):
            case 0 | 1:
                return f"<h2>{self.text(1, 9, main=True)}</h2>"
            case 2:
                return f"<ul>{generate_elements('li', 25)}</ul>"
            case 3:
                return f"<table><tr>{generate_elements('th', 3)}</tr><tr>{generate_elements('td', 9)}</tr></table>"
            case 4:
                return f"<section>{generate_elements('p', 90)}</section>"
            case 5 | 6:
                tag = self.random.choice(["blockquote", "pre", "figure", "div"])
                return f"<{tag}>{self.text(2, 90, main=True)}</{tag}>"
            case 7:
                return f"{self.text(2, 90, main=True)}<br>"
            case 8:
                return f"<p>{self.text(1, 60, main=True)}<br>{self.text(1, 60, main=True)}</p>"
        return self.paragraph(1 if self.chance(0.4) else 15)

    def paragraph(self, min_words: int) -> str:
        max_words = 2000 if self.chance(0.03) else 150
        return self.paragraph_frame.format(self.text(min_words, max_words, main=True))

    def some(self, *roles: str, chance: float = 0.3) -> str:
        return "".join(self.clutter(role) for role in roles if self.chance(chance))

    def clutter(self, role: str) -> str:
        """Generate a boilerplate block for ``role``.

        Without a tag or class cue, only links and short lines are distinguishable from an article.
        """
        has_cue = self.style != "bare" or role in (
            "comment",
            "notice",
            "advert",
            "form",
        )
        if role == "comment":
            templates = ["<div>{}</div>", "{}", "<li>{}</li>", "<article>{}</article>"]
            templates += [
                '<div class="comment">{}</div>',
                '<div class="content">{}</div>',
            ]
            template = self.random.choice(templates)
            count = self.some_number(1, 10)
            inner_html = "".join(template.format(self.lines(150)) for _ in range(count))
        elif (
            role == "menu"
            or self.chance(0.3)
            or not has_cue
            and role in ("sidebar", "related")
        ):
            inner_html = self.links()
        else:
            inner_html = self.lines(
                120 if has_cue else 12
            ) + self.links() * self.chance(0.3)
        if has_cue and role in ("sidebar", "related") and self.chance(0.15):
            inner_html = f"<article>{inner_html}</article>"
        if self.chance(0.3):
            tag = "h1" if role == "header" and has_cue else "h3"
            inner_html = f"<{tag}>{self.text(1, 4)}</{tag}>{inner_html}"
        return self.box(role, self.wrapped(inner_html), has_cue)

    def stray(self) -> str:
        """Randomly emit unmarked text, which is boilerplate only because the article is marked."""
        return f"<div>{self.lines(60)}</div>" * (
            self.names_article and self.chance(0.2)
        )

    def lines(self, max_words: int) -> str:
        if self.chance(0.4):
            return self.text(1, max_words) + "<br>"
        return "".join(
            f"<p>{self.text(1, max_words)}</p>" for _ in range(self.some_number(1, 4))
        )

    def links(self) -> str:
        templates = [("<ul>{}</ul>", "<li>{}</li>"), ("<div>{}</div>", "{} | ")]
        list_template, item_template = self.random.choice(templates)
        links = (f"<a>{self.text(1, 6)}</a>" for _ in range(self.random.randint(2, 7)))
        return list_template.format("".join(map(item_template.format, links)))

    def box(self, role: str, inner_html: str, has_cue: bool = True) -> str:
        if not has_cue:
            return f"<div>{inner_html}</div>"
        if self.style != "classes" and role in _SEMANTIC_TAGS and self.chance(0.85):
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        prefix = self.random.choice(["", "", "", "", "site-", "post-"])
        return f'<div class="{prefix}{self.random.choice(CUES[role].split())}">{inner_html}</div>'

    def framed(self, inner_html: str, *templates: str) -> str:
        return self.random.choice(templates).format(inner_html)

    def wrapped(self, inner_html: str) -> str:
        while self.chance(0.25):
            inner_html = (
                f'<div class="{self.random.choice(_NEUTRAL_NAMES)}">{inner_html}</div>'
            )
        return inner_html

    def text(self, min_words: int, max_words: int, main: bool = False) -> str:
        """Generate uniquely numbered filler text; only its length and links affect the features."""
        self.n_blocks += 1
        words = [
            str(self.n_blocks),
            *["lorem"] * (self.some_number(min_words, max_words) - 1),
        ]
        if main:
            self.main_blocks.append(" ".join(words))
        if self.chance(0.15):
            n_linked = self.some_number(
                1, len(words) // (3 if self.style == "bare" else 1) + 1
            )
            words = ["<a>", *words[:n_linked], "</a>", *words[n_linked:]]
        return " ".join(words)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some_number(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly between ``low`` and ``high``."""
        return int(low * (high / low) ** self.random.random())
