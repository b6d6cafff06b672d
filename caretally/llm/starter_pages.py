"""Synthetic labelled pages built from common layouts, used for training until a crawl is labelled.

The text is placeholder, since the model uses structure and lengths. A page marks its components with
semantic tags, descriptive class names, or not at all, so the model cannot overfit to a single signal.
"""

from collections.abc import Callable
from random import Random

LABEL_ATTRIBUTE = "data-label"

# The semantic tag, if any, and typical class names of each page component.
_PART_MARKUP = {
    "article": ("article", "content post entry-content article-body story"),
    "column": ("main", "main container wrapper page content"),
    "title": ("header", "entry-header post-head title"),
    "menu": ("nav", "menu navbar breadcrumb"),
    "header": ("header", "header masthead site-header main-header"),
    "footer": ("footer", "footer site-footer copyright"),
    "sidebar": ("aside", "sidebar widget"),
    "related": ("aside", "related share tags"),
    "notice": ("div", "cookie-banner notice alert"),
    "advert": ("div", "ad sponsored promo"),
    "form": ("form", "newsletter search login"),
    "comments": ("section", "comments discussion"),
    "comment": ("article", "comment reply"),
}
# Ids and classes of article sections that resemble those of boilerplate components.
_MISLEADING_ATTRIBUTES = (
    "id=discussion",
    "id=related-work",
    "id=social-policy",
    "class=market-share",
)


def generate_starter_pages(count: int, seed: int = 0) -> list[str]:
    """Generate pages with main text marked ``data-label="content"``, deterministically per seed."""
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._style = rng.choice(["semantic", "named", "mixed", "bare"])
        self._is_terse = self._style != "bare" and self._chance(0.1)

    def page(self) -> str:
        if self._chance(0.06):
            fragment = (
                self._prose() if self._chance(0.3) else self._repeat(self._remark, 1, 3)
            )
            return self._nested(
                self._content(self._random.choice(["body", "div"]), fragment)
            )
        before = self._some(
            self._notice, self._header, self._menu, self._advert, chance=0.55
        )
        after = self._some(self._comments, chance=0.5)
        after += self._some(self._related, self._form, self._advert, chance=0.3)
        footer = self._some(self._footer, chance=0.8) + self._some(
            self._notice, chance=0.2
        )
        article = self._article() if self._style == "bare" or self._chance(0.9) else ""
        columns = [article, self._some(self._sidebar, self._menu, chance=0.4)]
        if self._chance(0.5):
            breadcrumbs = self._some(self._menu, chance=0.2)
            columns[0] = self._part("column", breadcrumbs + columns[0] + after)
            after = ""
        self._random.shuffle(columns)
        if self._chance(0.12):
            cells = "".join(f"<td>{column}</td>" for column in columns)
            columns = [f"<table><tr>{cells}</tr></table>"]
        if self._chance(0.06):
            before = after = footer = ""
        body = self._nested(before + self._nested("".join(columns)) + after + footer)
        if article and self._chance(0.1):
            misleading_tag = self._random.choice(["form", "div class=sidebar-left"])
            body = f"<{misleading_tag}>{body}</{misleading_tag}>"
        return f"<body>{body}</body>" if self._chance(0.9) else body

    def _article(self) -> str:
        title_tag = self._random.choice(["h1"] * 4 + ["h2"])
        title = (
            self._content(title_tag, self._words(2, 12)) if self._chance(0.85) else ""
        )
        if self._chance(0.2):
            title = self._part("title", title)
        tag = self._random.choice(["p"] * 7 + ["div"])
        blocks = [
            self._block(tag) for _ in range(self._random.choice([0, 1, 2, 3, 5, 8, 14]))
        ]
        blocks.insert(
            0, self._content(tag, self._prose()) if self._chance(0.97) else ""
        )
        if self._chance(0.2):
            section_tag = self._random.choice(["section", "div"])
            parts = (
                self._heading() + "".join(blocks[i::3])
                for i in range(min(3, len(blocks)))
            )
            blocks = [self._section(section_tag, part) for part in parts]
        elif self._chance(0.2):
            part = self._heading() + self._repeat(lambda: self._block(tag), 1, 3)
            section = self._section(
                self._random.choice(["section"] * 3 + ["div"]), part
            )
            blocks.insert(self._random.randint(1, len(blocks)), section)
        for build in (
            self._advert,
            self._related,
            self._form,
            self._sidebar,
            self._hidden,
        ):
            if self._chance(0.05 if self._style == "bare" else 0.2):
                blocks.insert(
                    self._random.randint(0, len(blocks)), self._aside(build())
                )
        if self._style != "bare":
            builders = [
                self._footer,
                lambda: self._comments(may_be_unmarked=False),
                self._notice,
            ]
            blocks += [self._aside(build()) for build in builders if self._chance(0.15)]
        body = "".join(blocks)
        layout = self._random.random()
        if layout < 0.07:
            return title + body
        if layout < 0.17:
            return title + self._story(body)
        if layout < 0.35:
            return self._story(title + self._story(body, tag="div"))
        if layout < 0.41 and self._style == "named":
            return (
                self._story(title + self._block(tag))
                + self._advert()
                + self._story(body)
            )
        unwrapped_text = self._prose() if self._chance(0.15) else ""
        is_main = self._style == "semantic" and self._chance(0.3)
        return self._story(title + unwrapped_text + body, "main" if is_main else None)

    def _section(self, tag: str, inner: str) -> str:
        attribute = (
            self._random.choice(_MISLEADING_ATTRIBUTES) if self._chance(0.5) else ""
        )
        return self._labelled(f"<{tag} {attribute}>{inner}</{tag}>", "content")

    def _story(self, inner: str, tag: str | None = None) -> str:
        return self._labelled(self._part("article", inner, tag), "content")

    def _block(self, paragraph_tag: str) -> str:
        other_tags = ["h2", "h3", "ul", "blockquote", "pre", "table", "figure"]
        tag = self._random.choice([paragraph_tag] * 12 + other_tags)
        if tag in ("h2", "h3"):
            inner = self._words(1, 8)
        elif tag == "ul":
            inner = self._repeat(lambda: f"<li>{self._prose(20)}</li>", 2, 5)
        elif tag == "table":
            row = "<tr><td>{}</td><td>{}</td></tr>"
            inner = self._repeat(
                lambda: row.format(self._words(1, 4), self._words(1, 9)), 1, 4
            )
        elif tag == "figure":
            inner = f"<img><figcaption>{self._words(3, 15)}</figcaption>"
        elif tag == "blockquote":
            inner = f"<p>{self._prose()}</p>"
        elif tag == "div" and self._chance(0.4):
            inner = self._prose() + self._block(tag)
        else:
            inner = self._prose() + self._some(self._inline_insert, chance=0.06)
        return self._content(tag, inner)

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "p", "a href"])
        site_name = f"<{tag}>{self._words(1, 4)}</{tag}>" + self._some(
            self._remark, chance=0.4
        )
        return self._part(
            "header", site_name + self._some(self._menu, self._form, chance=0.5)
        )

    def _footer(self) -> str:
        line = self._random.choice(["© ", "© ", ""]) + self._words(2, 25)
        extras = self._some(self._remark, lambda: self._links(2), chance=0.4)
        return self._part(
            "footer", (line if self._chance(0.5) else f"<p>{line}</p>") + extras
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            self._remark, self._remark, self._related, self._advert, chance=0.5
        )
        return self._part("sidebar", self._heading() + (widgets or self._links(6)))

    def _related(self) -> str:
        def build_teaser() -> str:
            return (
                f"<div><h3><a href>{self._words(3, 9)}</a></h3>{self._remark()}</div>"
            )

        entries = (
            self._repeat(build_teaser, 2, 4) if self._chance(0.3) else self._links(9)
        )
        return self._part("related", self._heading() + entries)

    def _notice(self) -> str:
        text = self._random.choice(["cookies ", ""]) + self._words(6, 45)
        action = self._random.choice(["<button>xx</button>", " <a href>xxxx</a>", ""])
        return self._part(
            "notice", (text if self._chance(0.5) else f"<p>{text}</p>") + action
        )

    def _advert(self) -> str:
        text = self._random.choice(["Sponsored ", "", ""]) + self._words(2, 25)
        if self._style != "bare" and self._chance(0.25):
            return self._part("advert", text, tag="p")
        variants = [text, f"<p>{text}</p>", f"<a href>{text}</a>"]
        return self._part("advert", self._random.choice(variants))

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 5)}</label><input><button>{self._words(1, 2)}</button>"
        inner = self._some(self._remark, chance=0.5) + fields
        return self._part(
            "form", inner, tag=self._random.choice(["form", "form", "div"])
        )

    def _hidden(self) -> str:
        tag = self._random.choice(["div", "p"])
        return f"<{tag} hidden>{self._prose()}</{tag}>"

    def _inline_insert(self) -> str:
        tag = self._random.choice(["button", "span hidden", "span class=ad"])
        return self._aside(f"<{tag}>{self._words(1, 8)}</{tag}>") + self._words(1, 30)

    def _comments(self, may_be_unmarked: bool = True) -> str:
        bylines = [
            "<div>{}</div>",
            "<p><a href>{}</a></p>",
            "<b>{}</b> says:",
            "<b>{}</b>",
            "",
        ]
        byline = self._random.choice(bylines)
        min_words = self._random.choice([3, 50])
        tag = self._random.choice([None, None, "li"])

        def build_comment() -> str:
            inner = (
                byline.format(self._words(1, 3))
                + f"<p>{self._words(min_words, 200)}</p>"
            )
            return self._part("comment", inner, tag)

        entries = self._repeat(build_comment, 1, 7)
        entries = f"<ol>{entries}</ol>" if tag else entries
        reply_form = self._some(self._form, chance=0.3)
        if self._style == "semantic" and may_be_unmarked and self._chance(0.4):
            return f"<section>{self._heading()}{entries}{reply_form}</section>"
        return self._part("comments", self._heading() + entries + reply_form)

    def _part(self, name: str, inner: str, tag: str | None = None) -> str:
        semantic_tag, classes = _PART_MARKUP[name]
        style = self._style
        if style == "mixed":
            unmarked_styles = (
                ["bare"] if name in ("article", "column", "comment") else []
            )
            style = self._random.choice(["semantic", "named", "both", *unmarked_styles])
        tag = tag or (semantic_tag if style in ("semantic", "both") else "div")
        is_semantic = (
            style == "semantic"
            and tag == semantic_tag
            and tag not in ("div", "section")
        )
        if is_semantic or style == "bare":
            return f"<{tag}>{inner}</{tag}>"
        return f"<{tag} class={self._random.choice(classes.split())}>{inner}</{tag}>"

    def _content(self, tag: str, inner: str) -> str:
        return self._labelled(f"<{tag}>{inner}</{tag}>", "content")

    def _aside(self, element: str) -> str:
        return self._labelled(element, "boilerplate")

    @staticmethod
    def _labelled(element: str, label: str) -> str:
        return element.replace(">", f' {LABEL_ATTRIBUTE}="{label}">', 1)

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._repeat(
                lambda: f"<a href>{self._words(1, max_words)}</a> | ", 2, 6
            )
        items = self._repeat(
            lambda: f"<li><a href>{self._words(1, max_words)}</a></li>", 2, 5
        )
        return f"<ul>{items}</ul>"

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.6) else ""

    def _remark(self) -> str:
        return f"<p>{self._words(4, 100)}</p>"

    def _prose(self, max_words: int = 300) -> str:
        link = (
            f" <a href>{self._words(1, 6)}</a> {self._words(1, 9)}"
            if self._chance(0.2)
            else ""
        )
        keyword = " subscribe" if self._chance(0.05) else ""
        if self._style != "bare" and self._chance(0.04):
            return f"<a href>{self._words(2, 12)}</a>"
        if self._is_terse:
            return self._words(1, 6) + keyword
        return self._words(1 if self._chance(0.2) else 12, max_words) + link + keyword

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            ["xxxxx"]
            * int(min_words * (max_words / min_words) ** self._random.random() + 0.5)
        )

    def _nested(self, inner: str) -> str:
        depth = self._random.choice([0, 0, 0, 1, 2, 4])
        return "<div>" * depth + inner + "</div>" * depth

    def _some(self, *builders: Callable[[], str], chance: float) -> str:
        return "".join(build() for build in builders if self._chance(chance))

    def _repeat(self, build: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
