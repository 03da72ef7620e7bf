"""Generate labelled synthetic pages to train an extractor when no labelled real pages exist.

Like real sites, the pages vary in their use of semantic elements and descriptive class names,
wrapper depth, article length, and the boilerplate around and inside the article. Words are random
letters because no feature depends on word content.
"""

import random
import string
from collections.abc import Callable, Iterator

from quotelake.llm.extraction.cues import CUE_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_NEUTRAL_NAMES = (
    "wrap",
    "container",
    "row",
    "col",
    "inner",
    "box",
    "grid",
    "c1",
    "x7",
    "",
)
_WRAPPER_NAMES = (
    "page",
    "content",
    "main",
    "site",
    "with-sidebar",
    "has-nav",
    "layout",
)


def generate_example_pages(count: int, seed: int) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs for `count` synthetic pages."""
    for page_index in range(count):
        generator = _PageGenerator(random.Random(f"{seed}/{page_index}"))
        yield generator.render(), "\n\n".join(generator.blocks)


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.dice, self.blocks = rng, []
        # Per-site probabilities of using (a semantic element, a descriptive class name).
        styles = [(1, 0.9), (0.9, 0.6), (0, 1), (0, 0.9), (0.4, 0.7), (0, 0)]
        self.semantic, self.telling = rng.choice(styles)
        self.paragraph_words = rng.choice([6, 15, 40, 60, 120])
        self.paragraph_tag = "div" if self.chance(0.2) else "p"
        self.paragraph_wrappers = rng.choice([0] * 10 + [1, 2])

    def render(self) -> str:
        if self.chance(0.03):
            return self.main_text(self.paragraph_words)
        if self.chance(0.08):
            return self.maybe(0.4, self.title) + self.body()
        top = self.some(
            (0.4, self.notice), (0.7, self.header), (0.7, self.menu), (0.4, self.advert)
        )
        middle = self.maybe(0.93, self.article)
        middle += self.some((0.3, self.related), (0.5, self.comments), (0.2, self.form))
        if self.chance(0.5):
            middle = (
                f"<main>{middle}</main>"
                if self.chance(self.semantic)
                else self.wrap(middle)
            )
        sidebar = self.maybe(0.6, self.sidebar)
        columns = self.dice.sample([middle, sidebar], 2)
        if self.chance(0.06):
            middle = (
                f"<table><tr><td>{columns[0]}</td><td>{columns[1]}</td></tr></table>"
            )
        else:
            middle = self.wrap("".join(columns))
        bottom = self.some((0.2, self.advert), (0.9, self.footer), (0.2, self.notice))
        page = self.wrap(top + middle + bottom)
        return f"<form><input>{page}</form>" if self.chance(0.04) else page

    def article(self) -> str:
        title = self.maybe(0.85, self.title)
        if self.telling and self.chance(0.25):
            title += self.named("extras", self.words(5), "p", always=True)
        if self.chance(0.3):
            title = self.named(self.dice.choice(["header", "header", None]), title)
        body = self.maybe(0.97, self.body)
        if self.chance(0.35):
            body = self.named("content", body)
        if self.telling:
            body += self.some(
                (0.15, self.related), (0.15, self.comments), (0.15, self.footer)
            )
        prefix, content = (title, body) if self.chance(0.1) else ("", title + body)
        if self.chance(self.semantic):
            tag = self.dice.choice(["article", "article", "article", "main"])
            return prefix + self.named("content", content, tag)
        return prefix + (
            content if self.chance(0.08) else self.named("content", content)
        )

    def title(self) -> str:
        tag = "h1" if self.chance(0.85) else "h2"
        return f"<{tag}>{self.main_text(7, is_link=self.chance(0.12))}</{tag}>"

    def body(self) -> str:
        if self.chance(0.15):
            tag = self.dice.choice(["section", "div"])
            return self.repeat(
                2, 4, lambda: f"<{tag}>{self.repeat(1, 4, self.passage)}</{tag}>"
            )
        return self.paragraph() + self.repeat(
            0, self.dice.choice([0, 2, 6, 12, 30]), self.passage
        )

    def passage(self) -> str:
        def make_renderer(tag: str, num_words: int) -> Callable[[], str]:
            return lambda: f"<{tag}>{self.main_text(num_words)}</{tag}>"

        def render_row() -> str:
            return f"<tr>{self.repeat(2, 3, make_renderer('td', 2))}</tr>"

        extra_renderers = [
            make_renderer("h2", 4),
            make_renderer("h3", 3),
            make_renderer("blockquote", 20),
            make_renderer("pre", 12),
            make_renderer(self.paragraph_tag, 2),
            lambda: f"<blockquote>{self.repeat(1, 2, self.paragraph)}</blockquote>",
            lambda: f"<ul>{self.repeat(2, 5, make_renderer('li', self.dice.choice([2, 10])))}</ul>",
            lambda: f"<table>{self.repeat(1, 3, render_row)}</table>",
            lambda: f"<figure><img>{make_renderer('figcaption', 8)()}</figure>",
        ]
        noise_renderers = [self.related, self.form, self.hidden]
        if self.telling:
            noise_renderers += [self.advert, self.advert, self.notice, self.sidebar]
        extra = self.dice.choice(extra_renderers)
        noise = self.dice.choice(noise_renderers)
        return (
            self.maybe(0.3, extra)
            + self.maybe(0.1, noise)
            + self.maybe(0.9, self.paragraph)
        )

    def paragraph(self) -> str:
        text = self.main_text(
            self.paragraph_words, self.paragraph_tag == "p" and self.chance(0.03)
        )
        block = f"<{self.paragraph_tag}>{text}</{self.paragraph_tag}>"
        return (
            "<div>" * self.paragraph_wrappers
            + block
            + "</div>" * self.paragraph_wrappers
        )

    def main_text(self, median_words: int, is_link: bool = False) -> str:
        """Record an article text block and return its HTML, which may link some or all words."""
        self.blocks.append(self.words(median_words))
        words = self.blocks[-1].split()
        num_linked = (
            self.dice.randint(0, min(len(words) * 2 // 3, 12))
            if self.chance(0.25)
            else 0
        )
        num_linked = len(words) if is_link else num_linked
        return f"<a href=x>{' '.join(words[:num_linked])}</a> {' '.join(words[num_linked:])}"

    def header(self) -> str:
        tag = self.dice.choice(["div", "p", "h1", "h2"])
        site_name = self.link(2) if self.chance(0.6) else self.words(2)
        extras = self.some(
            (0.4, lambda: self.prose(8)), (0.4, self.menu), (0.2, self.form)
        )
        return self.named("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def menu(self) -> str:
        return self.named("menu", self.links(1))

    def related(self) -> str:
        heading = self.maybe(0.6, lambda: f"<h3>{self.words(2)}</h3>")
        role = self.dice.choice(["sidebar", "extras"])
        return self.named(role, heading + self.links(self.dice.choice([1, 7])))

    def sidebar(self) -> str:
        def render_teaser() -> str:
            tag = "article" if self.chance(self.semantic / 2) else "div"
            return f"<{tag}><h3>{self.link(5)}</h3>{self.prose(20)}</{tag}>"

        parts = self.some(
            (0.7, self.related), (0.6, lambda: self.prose(35)), (0.3, render_teaser)
        )
        return self.named("sidebar", parts + self.maybe(0.3, self.advert))

    def footer(self) -> str:
        line = self.words(14) if self.chance(0.5) else self.prose(14)
        return self.named("footer", self.maybe(0.5, lambda: self.links(2)) + line)

    def notice(self) -> str:
        button = self.dice.choice(
            ["", f"<button>{self.words(1)}</button>", self.link(2)]
        )
        text = self.words(25) if self.chance(0.5) else self.prose(25)
        return self.named("notice", f"{text} {button}", always=self.telling > 0)

    def advert(self) -> str:
        text = self.dice.choice([self.words, self.prose, self.link])(
            self.dice.choice([4, 12, 30])
        )
        return self.named("advert", text, always=self.telling > 0)

    def hidden(self) -> str:
        return f"<div hidden>{self.prose(20)}</div>"

    def form(self) -> str:
        fields = f"{self.maybe(0.6, lambda: self.prose(14))}<label>{self.words(2)}</label><input>"
        return self.named("form", fields, "form" if self.chance(0.8) else "div")

    def comments(self) -> str:
        tag = self.dice.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        render_author = self.dice.choice([self.link, self.words, lambda _: ""])
        num_words = self.dice.choice([10, 30, 90])
        role = self.dice.choice(["comments", "comments", None])

        def render_comment() -> str:
            text = self.repeat(1, 2, lambda: self.prose(num_words))
            text = self.named("content", text) if self.chance(0.2) else text
            return self.named(role, f"<div>{render_author(2)}</div>{text}", tag)

        heading = self.maybe(0.7, lambda: f"<h3>{self.words(2)}</h3>")
        thread = (
            heading + self.repeat(1, 6, render_comment) + self.maybe(0.3, self.form)
        )
        return self.named("comments", thread, always=self.telling > 0)

    def named(
        self, role: str | None, content: str, tag: str = "div", always: bool = False
    ) -> str:
        """Wrap `content` in an element whose tag or class may indicate its `role`."""
        class_name = self.dice.choice(_NEUTRAL_NAMES)
        if tag == "div" and role in _SEMANTIC_TAGS and self.chance(self.semantic):
            tag = _SEMANTIC_TAGS[role]
        if role and (
            always or self.chance(self.telling if tag == "div" else self.telling / 2)
        ):
            class_name = self.dice.choice(CUE_KEYWORDS[role].split())
            class_name += self.dice.choice(
                ["", "", "", "", "-box", "-content", " post-area"]
            )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def wrap(self, content: str) -> str:
        for _ in range(self.dice.choice([0, 0, 1, 1, 2])):
            class_names = (
                _WRAPPER_NAMES if self.chance(self.telling / 2) else _NEUTRAL_NAMES
            )
            content = f'<div class="{self.dice.choice(class_names)}">{content}</div>'
        return content

    def links(self, num_words: int) -> str:
        if self.chance(0.35):
            return self.repeat(
                2, 7, lambda: self.link(num_words) + self.dice.choice([" ", " | "])
            )
        return f"<ul>{self.repeat(2, 7, lambda: '<li>' + self.link(num_words))}</ul>"

    def link(self, num_words: int) -> str:
        return f"<a href=x>{self.words(num_words)}</a>"

    def prose(self, num_words: int) -> str:
        return f"<p>{self.words(num_words)}</p>"

    def words(self, median_words: int) -> str:
        count = max(round(median_words * self.dice.lognormvariate(0, 0.6)), 1)
        word = "".join(
            self.dice.choices(string.ascii_lowercase, k=self.dice.randint(3, 8))
        )
        return " ".join([word] * count)

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability

    def maybe(self, probability: float, renderer: Callable[[], str]) -> str:
        return renderer() if self.chance(probability) else ""

    def some(self, *options: tuple[float, Callable[[], str]]) -> str:
        """Render the options in random order, including each with its given probability."""
        return "".join(
            self.maybe(*option) for option in self.dice.sample(options, len(options))
        )

    def repeat(
        self, min_count: int, max_count: int, renderer: Callable[[], str]
    ) -> str:
        return "".join(
            renderer() for _ in range(self.dice.randint(min_count, max_count))
        )
