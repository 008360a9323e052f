"""Synthetic training pages for users without labelled data: common layouts, randomised with placeholder text.

The model uses only markup and text lengths, so it learns as much from these as from real pages with the same structure.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartlake.llm.pages.features import LABEL_ATTRIBUTE
from cartlake.llm.tasks import map_batches

# Maps each page component to its semantic element and commonly used class names.
_MARKUP = {
    "header": ("header", ["header", "masthead", "site-header"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs"]),
    "notice": ("div", ["cookie-notice", "alert", "popup"]),
    "advert": ("div", ["ad", "promo", "sponsored-content"]),
    "sidebar": ("aside", ["sidebar", "related-posts", "widget"]),
    "comments": ("section", ["comments", "discussion"]),
    "comment": ("article", ["comment", "comment-body", "item"]),
    "footer": ("footer", ["footer", "copyright"]),
    "article": ("article", ["post", "story", "entry-content"]),
    "section": ("section", ["part", "text"]),
    "main": ("main", ["main", "container", "content has-sidebar"]),
}


def labelled_layouts(spark: SparkSession, count: int) -> DataFrame:
    """Generate `count` labelled pages in an `html` column. The output is deterministic."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [pa.array([Layout(seed).page() for seed in batch["id"].to_pylist()])],
                ["html"],
            )

    return map_batches(
        spark.range(count, numPartitions=1 + count // 250),
        generate_pages,
        "html string",
    )


class Layout:
    """Seeded page generator for one site's markup style: semantic elements, descriptive class names, or neither."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = self._random.choice(
            ["semantic", "semantic", "named", "named", "opaque", "bare"]
        )
        self._site, self._title = self._words(1, 3, "site"), self._words(1, 14, "title")

    def page(self) -> str:
        head = (
            f"<title>{self._title}{self._maybe(0.5, f' | {self._site}')}</title>"
            * self._chance(0.85)
        )
        if self._chance(0.08):
            return f"{head}{self._article(bare=True)}"
        if self._chance(0.08):
            columns = [
                self._links(1, 3),
                self._article(bare=True),
                self._maybe(0.4, self._blurb(2, 30)),
            ]
            return head + self._grid(
                self._maybe(0.5, self._site) + self._links(1, 2),
                columns,
                self._blurb(2, 30),
            )
        article = self._article() * (
            self._style in ("opaque", "bare") or self._chance(0.93)
        )
        top = self._some(0.55, self._notice, self._header, self._menu, self._advert)
        columns = [
            article + self._some(0.4, self._advert, self._comments, self._form),
            self._some(0.5, self._sidebar),
        ]
        self._random.shuffle(columns)
        bottom = self._some(0.25, self._form, self._notice) + self._some(
            0.85, self._footer
        )
        if self._chance(0.12):
            body = self._grid(top, columns, bottom)
        elif self._chance(0.5) and article:
            body = top + self._box("main", "".join(columns)) + bottom
        else:
            body = top + "".join(columns) + bottom
        return head + self._random.choice(
            ["{}"] * 6 + ["<div>{}</div>"] * 3 + ["<form>{}</form>"]
        ).format(body)

    def _grid(self, top: str, columns: list[str], bottom: str) -> str:
        return f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"

    def _article(self, bare: bool = False) -> str:
        heading_tag = self._random.choice(["h1"] * 5 + ["h2"])
        headline = self._maybe(0.85, self._content(heading_tag, self._title))
        if self._chance(0.2):
            headline = self._box("header", headline)
        paragraph_tag = self._random.choice(["p"] * 7 + ["div"])
        sections = [
            self._paragraphs(paragraph_tag)
            for _ in range(self._random.choice([1, 1, 1, 2, 3]))
        ]
        if self._chance(0.25):
            open_tag, close_tag = self._box("section", "\0").split("\0")
            sections = [open_tag + section + close_tag for section in sections]
        if bare:
            return headline + "".join(sections)
        has_cues = self._style in ("semantic", "named")
        extra_builders = (self._advert, self._sidebar, self._notice) if has_cues else ()
        text = "".join(
            section + self._some(0.08, self._menu, self._form, *extra_builders)
            for section in sections
        )
        text += self._some(0.12, self._footer, self._comments) * has_cues
        return (
            headline + self._box("article", text)
            if self._chance(0.1)
            else self._box("article", headline + text)
        )

    def _paragraphs(self, tag: str) -> str:
        block_builders = [
            lambda: self._content(
                self._random.choice(["h2", "h3", "h4"]), self._words(1, 8)
            ),
            lambda: self._content(
                self._random.choice(["ul", "ol"]),
                self._repeat(2, 6, "<li>{}</li>", 1, 20),
            ),
            lambda: self._content(
                "blockquote",
                self._repeat(1, 2, self._random.choice(["<p>{}</p>", "{}"]), 4, 60),
            ),
            lambda: self._content("pre", self._words(2, 60)),
            lambda: self._content(
                "table", self._repeat(1, 4, "<tr><th>{0}</th><td>{0}</td></tr>", 1, 6)
            ),
            lambda: self._content(
                "dl", self._repeat(1, 3, "<dt>term</dt><dd>{}</dd>", 3, 20)
            ),
            lambda: self._content(
                "figure", f"<img><figcaption>{self._words(3, 15)}</figcaption>"
            ),
        ]
        blocks = []
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 9])):
            link = self._maybe(0.25, f" {self._link(1, 5)} {self._words(1, 20)}")
            blocks.append(
                self._content(
                    tag, self._words(1, self._random.choice([6, 40, 100, 200])) + link
                )
            )
            blocks.append(self._maybe(0.2, self._random.choice(block_builders)()))
        return "".join(blocks)

    def _header(self) -> str:
        template = self._random.choice(
            ['<h1><a href="/">{}</a></h1>', '<a href="/">{}</a>', "<h1>{}</h1>", "{}"]
        )
        tagline = self._maybe(0.5, f"<p>{self._words(3, 14)}</p>")
        return self._box(
            "header",
            template.format(self._site) + tagline + self._some(0.4, self._menu),
        )

    def _menu(self) -> str:
        return self._box("menu", self._links(1, 2))

    def _notice(self) -> str:
        return self._box(
            "notice", self._blurb(8, 60) + self._maybe(0.5, "<button>word</button>")
        )

    def _advert(self) -> str:
        return self._box(
            "advert", self._blurb(2, 35) + self._maybe(0.5, self._link(1, 5))
        )

    def _sidebar(self) -> str:
        teasers = "".join(
            f"<div>{self._link(3, 9)}{self._blurb(8, 40)}</div>" for _ in range(3)
        )
        body = self._random.choice(
            [self._links(2, 10), teasers, self._blurb(10, 90) + self._links(1, 4)]
        )
        return self._box(
            "sidebar", self._maybe(0.6, f"<h3>{self._words(1, 3)}</h3>") + body
        )

    def _comments(self) -> str:
        author = self._random.choice(
            [
                "<b>name</b>",
                '<a href="/">name</a>',
                "<h4>name</h4>",
                "<div>name</div>",
                "",
            ]
        )
        open_tag, close_tag = self._box("comment", "\0").split("\0")
        thread = "".join(
            open_tag + author + self._blurb(4, 110) + close_tag
            for _ in range(self._random.randint(1, 7))
        )
        return self._box(
            "comments",
            self._maybe(0.6, "<h2>word</h2>") + thread + self._some(0.3, self._form),
        )

    def _form(self) -> str:
        return f"<form>{self._maybe(0.6, self._blurb(4, 30))}<label>word</label><input><button>word</button></form>"

    def _footer(self) -> str:
        return self._box(
            "footer", self._blurb(3, 45) + self._maybe(0.5, self._links(1, 2))
        )

    def _box(self, component: str, inner_html: str) -> str:
        element, css_classes = _MARKUP[component]
        tag = "div"
        css_class = self._random.choice(css_classes)
        if self._style == "semantic":
            tag = element
            css_class = css_class * (
                element == "div" or component == "comments" or self._chance(0.2)
            )
        elif self._style != "named":
            css_class = f"c{list(_MARKUP).index(component)}" * (self._style == "opaque")
        return (
            f'<{tag} class="{css_class}">{inner_html}</{tag}>'
            if css_class
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def _content(self, tag: str, inner_html: str) -> str:
        return f'<{tag} {LABEL_ATTRIBUTE}="1">{inner_html}</{tag}>'

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._random.randint(1, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.35)
            else f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _blurb(self, min_words: int, max_words: int) -> str:
        return self._random.choice(["<p>{}</p>", "<p>{}</p>", " {} "]).format(
            self._words(min_words, max_words)
        )

    def _repeat(
        self, min_count: int, max_count: int, template: str, *word_range: int
    ) -> str:
        return "".join(
            template.format(self._words(*word_range))
            for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int, word: str = "words") -> str:
        return " ".join([word] * self._random.randint(min_words, max_words))

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _maybe(self, probability: float, markup: str) -> str:
        return markup * self._chance(probability)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
