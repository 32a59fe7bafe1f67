"""Synthetic pages with varied layouts and known main text, for training without manual labels.

Layouts vary as real sites do: semantic tags, descriptive or meaningless class names, wrappers
with misleading names, and ads, forms and comments inside or outside the article.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Collection

from tripmart.llm.html.features import (
    ARTICLE_TOKENS,
    COMMENT_TOKENS,
    BOILERPLATE_TOKENS,
)

HtmlFactory = Callable[[], str]

_WRAPPER_NAMES = (
    "page",
    "wrapper",
    "container",
    "row",
    "content",
    "has-sidebar",
    "with-ads",
)


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    site = _SyntheticSite(seed)
    return site.page(), "\n".join(site.main_blocks)


class _SyntheticSite:
    def __init__(self, seed: int) -> None:
        self.dice = random.Random(seed)
        self.main_blocks: list[str] = []
        self.uses_tags = self.dice.choice([0.0, 0.6, 1.0])
        self.uses_names = self.dice.choice([0.0, 0.7, 1.0, 1.0])
        self.is_tabular = not self.uses_tags and self.chance(0.3)
        self.paragraph_words = self.dice.choice([12, 60, 60, 120, 300])

    def page(self) -> str:
        main_column = (
            self.perhaps(0.2, self.links)
            + self.perhaps(0.4, self.notice)
            + self.article()
        )
        main_column += self.shuffled(
            (0.4, self.comments), (0.3, self.teasers), (0.2, self.form)
        )
        if self.chance(0.6):
            main_column = self.part("main", ARTICLE_TOKENS, main_column)
        columns = [
            self.perhaps(0.25, self.sidebar),
            main_column,
            self.perhaps(0.4, self.sidebar),
        ]
        top = self.shuffled((0.3, self.notice), (0.6, self.masthead), (0.6, self.links))
        bottom = self.shuffled((0.9, self.footer), (0.25, self.notice))
        body = self.wrapped(top + self.wrapped("".join(columns)) + bottom)
        if self.is_tabular:
            rows = (
                "<tr><td>" + "</td><td>".join(cells)
                for cells in ([top], columns, [bottom])
            )
            body = f"<table>{'</td></tr>'.join(rows)}</table>"
        if self.chance(0.04):
            body = f"<form><input type=hidden>{body}</form>"
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{body}</body></html>"

    def article(self) -> str:
        heading_tag = self.dice.choices(["h1", "h2", None], [16, 2, 2])[0]
        header = self.kept(heading_tag, self.phrase(1, 14)) if heading_tag else ""
        header += self.perhaps(
            0.25, lambda: self.named("p", BOILERPLATE_TOKENS, self.words(2, 8))
        )
        if self.chance(0.25):
            header = self.part("header", {"entry-header", "title", "headline"}, header)
        body = "".join(self.section() for _ in range(self.dice.choice([1, 1, 1, 2, 4])))
        if self.chance(0.35):
            body = self.part("div", ARTICLE_TOKENS, body)
        body += self.shuffled(
            (0.15, self.links), (0.1, self.teasers), (0.15, self.comments)
        )
        if self.chance(0.1):
            return header + self.part("article", ARTICLE_TOKENS, body)
        return self.part("article", ARTICLE_TOKENS, header + body)

    def section(self) -> str:
        paragraph_tag = self.dice.choices(["p", "div", "span"], [18, 1, 1])[0]

        def make_paragraph() -> str:
            text = self.prose(1, self.dice.choice([6, *[self.paragraph_words] * 5]))
            return self.kept(paragraph_tag, text) + "<br><br>" * (
                paragraph_tag == "span"
            )

        def make_list() -> str:
            return f"<ul>{self.several(2, 6, lambda: self.kept('li', self.phrase(1, 20)))}</ul>"

        def make_table() -> str:
            def make_row() -> str:
                return f"<tr>{self.several(3, 3, lambda: self.kept('td', self.words(1, 4)))}</tr>"

            return f"<table>{self.several(1, 4, make_row)}</table>"

        weights = {
            make_paragraph: 60,
            lambda: self.kept(self.dice.choice(["h2", "h3"]), self.phrase(1, 9))
            + make_paragraph(): 8,
            lambda: self.kept(
                self.dice.choice(["blockquote", "pre"]), self.phrase(3, 40)
            ): 3,
            lambda: f"<blockquote>{self.kept('p', self.prose(3, 40))}</blockquote>": 2,
            lambda: f"<figure><img>{self.kept('figcaption', self.phrase(3, 15))}</figure>": 2,
            make_list: 4,
            make_table: 2,
            lambda: self.named(
                self.dice.choice(["div", "p"]), BOILERPLATE_TOKENS, self.prose(1, 40)
            ): 2,
            lambda: self.named(
                "div", BOILERPLATE_TOKENS | COMMENT_TOKENS, self.blurb()
            ): 3,
            lambda: f"<{(tag := self.dice.choice(['aside', 'footer']))}>{self.blurb()}</{tag}>": 2,
            self.form: 1,
        }
        count = self.dice.choice([0, 1, 2, 4, 6, 10, 20])
        factories = [
            make_paragraph,
            *self.dice.choices(list(weights), list(weights.values()), k=count),
        ]
        blocks = "".join(factory() for factory in factories)
        return (
            self.part("section", {"section", "text"}, blocks)
            if self.chance(0.25)
            else blocks
        )

    def masthead(self) -> str:
        tag = self.dice.choice(["div", "div", "p", "h1"])
        site_link = self.link(1, 3)
        content = (
            f"<{tag}>{site_link if self.chance(0.6) else self.words(1, 2)}</{tag}>"
        )
        content += self.shuffled((0.3, self.blurb), (0.5, self.links), (0.2, self.form))
        return self.part("header", BOILERPLATE_TOKENS, content)

    def footer(self) -> str:
        content = self.shuffled((1, self.blurb), (0.4, self.links), (0.2, self.blurb))
        return self.part("footer", BOILERPLATE_TOKENS, content)

    def sidebar(self) -> str:
        widgets = (
            (0.6, self.blurb),
            (0.6, self.links),
            (0.3, self.teasers),
            (0.3, self.notice),
        )
        return self.part(
            "aside",
            BOILERPLATE_TOKENS,
            self.perhaps(0.5, self.title) + self.shuffled(*widgets),
        )

    def links(self) -> str:
        max_words = self.dice.choice([1, 3, 10])
        if self.chance(0.3):
            return self.part(
                "nav",
                BOILERPLATE_TOKENS,
                self.several(2, 8, lambda: self.link(1, 3) + " | "),
            )
        items = self.several(1, 9, lambda: f"<li>{self.link(1, max_words)}</li>")
        return self.part(
            "nav",
            BOILERPLATE_TOKENS,
            f"{self.perhaps(0.2, self.title)}<ul>{items}</ul>",
        )

    def notice(self) -> str:
        actions = self.shuffled(
            (0.3, lambda: self.link(1, 4)), (0.3, lambda: "<button>OK</button>")
        )
        return self.part("div", BOILERPLATE_TOKENS, self.blurb() + actions)

    def form(self) -> str:
        intro = self.perhaps(0.4, self.title) + self.perhaps(0.6, self.blurb)
        fields = f"<label>{self.words(1, 4)}</label><input><button>Send</button>"
        if self.chance(0.7):
            return f"<form>{intro}{fields}</form>"
        return self.part("div", BOILERPLATE_TOKENS, f"{intro}<form>{fields}</form>")

    def teasers(self) -> str:
        template = self.part(
            "article", {"card", "item", "post", "teaser"}, "<h3>{}</h3><p>{}</p>"
        )
        cards = self.several(
            1, 5, lambda: template.format(self.link(2, 10), self.prose(4, 40))
        )
        return self.part(
            "aside", BOILERPLATE_TOKENS, self.perhaps(0.6, self.title) + cards
        )

    def comments(self) -> str:
        body = self.dice.choice(
            ["<p>{1}</p>", self.part("div", ARTICLE_TOKENS, "<p>{1}</p>")]
        )
        byline = self.dice.choice(
            ["", "", "<b>{0}</b>", "<div>{0}</div>", "<h4>{0}</h4>"]
        )
        template = self.part(
            self.dice.choice(["article", "div", "li"]), COMMENT_TOKENS, byline + body
        )
        template = byline + body if self.chance(0.25) else template
        max_words = self.dice.choice([20, 60, 150, 300])
        entries = self.several(
            1, 8, lambda: template.format(self.words(1, 4), self.prose(2, max_words))
        )
        content = self.perhaps(0.7, self.title) + entries + self.perhaps(0.3, self.form)
        return self.part("section", COMMENT_TOKENS, content)

    def blurb(self) -> str:
        """Generate boilerplate text that occasionally resembles article content."""
        if self.chance(0.12):
            return self.several(
                1, 5, lambda: f"<p>{self.prose(10, 2 * self.paragraph_words)}</p>"
            )
        text = self.prose(1, self.dice.choice([12, 30, 80]))
        return f"<p>{text}</p>" if self.chance(0.6) else text + " "

    def title(self) -> str:
        tag = self.dice.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self.words(1, 3)}</{tag}>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def kept(self, tag: str, text: str) -> str:
        """Record and render a main text block, sometimes linking or emphasizing a few words."""
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 3 and self.chance(0.25):
            i = self.dice.randrange(len(words) - 2)
            inline_tag = self.dice.choice(["a", "a", "em"])
            words[i : i + 3] = [
                f"<{inline_tag}>{' '.join(words[i : i + 3])}</{inline_tag}>"
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def part(self, tag: str, class_names: Collection[str], content: str) -> str:
        """Render a page region with a semantic tag, a descriptive class name, both or neither."""
        if (
            self.is_tabular
            and tag in ("header", "nav", "article", "footer")
            and self.chance(0.6)
        ):
            return f"<hr>{content}<hr>"
        tag = tag if self.chance(self.uses_tags) else "div"
        class_probability = 1.0 if tag in ("div", "section", "li") else 0.5
        if self.chance(self.uses_names * class_probability):
            return self.named(tag, class_names, content)
        return self.named(tag, {"", "x" + self.words(1, 1)}, content)

    def named(self, tag: str, class_names: Collection[str], content: str) -> str:
        return (
            f'<{tag} class="{self.dice.choice(sorted(class_names))}">{content}</{tag}>'
        )

    def wrapped(self, content: str) -> str:
        for _ in range(self.dice.choice([0, 0, 1, 2])):
            content = self.named("div", _WRAPPER_NAMES, content)
        return content

    def prose(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + "." * self.chance(0.85)

    def phrase(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + "." * self.chance(0.3)

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.dice.choices(
            range(2, 10), k=self.dice.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.dice.choices(string.ascii_lowercase, k=n)) for n in lengths
        )

    def several(self, min_count: int, max_count: int, factory: HtmlFactory) -> str:
        return "".join(
            factory() for _ in range(self.dice.randint(min_count, max_count))
        )

    def shuffled(self, *options: tuple[float, HtmlFactory]) -> str:
        return "".join(
            self.perhaps(*option) for option in self.dice.sample(options, len(options))
        )

    def perhaps(self, probability: float, factory: HtmlFactory) -> str:
        return factory() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability
