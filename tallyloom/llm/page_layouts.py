"""Synthetic training pages with known main text, built by placing real paragraphs in random layouts.

Crawled pages are unlabelled, and labels can only be inferred from clean markup. Synthetic pages cover the hard cases
for the labeller: boilerplate inside the article, misleadingly named wrappers, and layouts with uninformative names.
"""

from __future__ import annotations

import html
import random
import string
from collections.abc import Callable, Sequence

from tallyloom.llm.page_blocks import Page, parse_page
from tallyloom.llm.page_features import ROLE_WORDS

# Unicode private-use character that marks the main text until the page has been split into blocks.
_LABEL_MARKER = "\ue000"

# Semantic HTML tags for each role.
_SEMANTIC_TAGS = {
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "teaser": ("aside", "section", "div"),
    "advert": ("aside", "div", "div"),
    "comment": ("section", "div"),
    "story": ("article", "article", "main", "section"),
}

# Common boilerplate phrases for each role.
_BOILERPLATE_PHRASES = {
    "notice": (
        "We use cookies to improve your experience.",
        "By using this site you accept our privacy policy.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save today!"),
    "teaser": (
        "Related articles",
        "Read more",
        "Most popular",
        "Share this",
        "You may also like",
    ),
    "form": (
        "Subscribe to our newsletter",
        "Sign up",
        "Email address",
        "Search",
        "Log in",
    ),
    "comment": ("Comments", "Leave a reply", "Reply", "says:"),
    "footer": ("All rights reserved.", "Privacy policy", "Terms of use", "Contact us"),
}


def generate_synthetic_page(
    paragraphs: Sequence[str], seed: int
) -> tuple[Page, list[int]]:
    """Return a page built from the given non-empty paragraphs, and its block labels (1 for main text, else 0)."""
    page = parse_page(_SyntheticPageGenerator(paragraphs, seed).page())
    labels = [int(_LABEL_MARKER in block.text) for block in page.blocks]
    for block in page.blocks:
        block.text = block.text.replace(_LABEL_MARKER, "")
        block.link_chars = min(block.link_chars, len(block.text))
    return page, labels


class _SyntheticPageGenerator(random.Random):
    """Generates one page. Rates of semantic tags and descriptive names are sampled once to mimic a site's style."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        super().__init__(seed)
        self._paragraphs = paragraphs
        self._semantic, self._telling = self.choice(
            [(1, 1), (1, 0.6), (0, 1), (0.5, 0.8), (0, 0.4), (0, 0)]
        )
        self._prose_tag = self.choice(["p", "p", "p", "p", "div"])
        self._styling = self.choice([0, 0, 0, 0.15, 1])

    def page(self) -> str:
        after_article = self._some(
            0.4, self._teasers, self._comments, self._form, self._advert
        )
        main_column = (
            self._some(0.15, self._menu, self._advert, self._notice)
            + self._story()
            + after_article
        )
        if self._chance(0.5):
            main_column = (
                self._part("story", main_column)
                if self._chance(0.6)
                else self._plain(main_column)
            )
        columns = [
            self._some(0.25, self._sidebar),
            main_column,
            self._some(0.4, self._sidebar),
        ]
        if self._chance(0.1):
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        else:
            middle = self._wrapped("".join(columns))
        top = (
            self._some(0.3, self._notice)
            + self._some(0.7, self._header, self._menu)
            + self._some(0.3, self._advert)
        )
        body = self._wrapped(
            top + middle + self._some(0.9, self._footer) + self._some(0.2, self._notice)
        )
        return f"<html><body>{f'<form>{body}</form>' if self._chance(0.03) else body}</body></html>"

    def _story(self) -> str:
        heading_tag = self.choice(["h1"] * 7 + ["h2", "", ""])
        title = heading_tag and self._plain(self._main(self._words(3, 12)), heading_tag)
        head = title + self._some(0.25, self._byline)
        if self._chance(0.25):
            head = self._part("header", head)
        noise_rate = self.choice([0, 0, 0.04, 0.1])
        passages = [
            self._passage()
            + self._some(
                noise_rate,
                self._advert,
                self._advert,
                self._teasers,
                self._form,
                self._notice,
            )
            for _ in range(self.choice([1, 1, 2, 3, 4, 6, 9, 14, 24]))
        ]
        if self._chance(0.2):
            step = self.randint(1, 4)
            tag = self.choice(["section", "div"])
            passages = [
                self._plain("".join(passages[i : i + step]), tag)
                for i in range(0, len(passages), step)
            ]
        elif self._chance(0.08):
            passages = [f"{_LABEL_MARKER}{self._prose()}<br>" for _ in passages]
        body = "".join(passages)
        if self._chance(0.4):
            body = self._part("story", body, "div")
        tail = self._some(
            0.12, self._teasers, self._comments, self._footer, self._sidebar
        )
        if self._chance(0.1):
            return head + self._part("story", body + tail)
        return self._part("story", self._some(0.08, self._menu) + head + body + tail)

    def _passage(self) -> str:
        def build_items(tag: str) -> str:
            return self._several(
                2, 4, lambda: f"<{tag}>{self._main(self._words(1, 14))}</{tag}>"
            )

        builder_weights: dict[Callable[[], str], int] = {
            lambda: "": 24,
            lambda: self._plain(
                _LABEL_MARKER + self._words(1, 8), self.choice(["h2", "h2", "h3", "h4"])
            ): 4,
            lambda: self._plain(build_items("li"), self.choice(["ul", "ol"])): 2,
            lambda: self._plain(
                self.choice(["{}", "<p>{}</p>"]).format(_LABEL_MARKER + self._prose()),
                "blockquote",
            ): 2,
            lambda: self._plain(_LABEL_MARKER + self._words(3, 30), "pre"): 1,
            lambda: self._plain(build_items(self.choice(["dt", "dd"])), "dl"): 1,
            lambda: self._plain(
                f"<tr>{build_items(self.choice(['td', 'th']))}<tr>{build_items('td')}",
                "table",
            ): 1,
            lambda: f"<figure><img><figcaption>{_LABEL_MARKER}{self._words(3, 12)}</figcaption></figure>": 1,
        }
        extra = self.choices(list(builder_weights), list(builder_weights.values()))[0]()
        paragraph = self._plain(
            self._main(self._prose()), self._prose_tag if self._chance(0.97) else "div"
        )
        return extra + paragraph if extra.startswith("<h") else paragraph + extra

    def _main(self, text: str) -> str:
        """Mark main text, sometimes wrapping it in an inline element or, if it is short, a link, as real sites do."""
        if len(text) < 30 and "<" not in text and self._chance(0.05):
            return f"<a href>{_LABEL_MARKER}{text}</a>"
        tag = self.choice(["span", "span", "font", "em"])
        return (
            self._plain(_LABEL_MARKER + text, tag)
            if self._chance(self._styling)
            else _LABEL_MARKER + text
        )

    def _header(self) -> str:
        site_name = self._link(1, 3) if self._chance(0.5) else self._words(1, 3)
        branding = self._plain(site_name, self.choice(["h1", "div", "p"]))
        return self._part(
            "header",
            branding
            + self._some(0.4, lambda: self._line("header"), self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _byline(self) -> str:
        return self._part(
            "byline",
            f"By {self._words(1, 2)} {self._date()}",
            self.choice(["p", "div"]),
        )

    def _notice(self) -> str:
        button = self.choice(["", "<button>Accept</button>", self._link(1, 2)])
        return self._part("notice", self._line("notice") + button)

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._several(
                1, 2, lambda: self.choice([self._line("advert"), self._link(2, 10)])
            ),
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            content = self._plain(self._link(2, 9), "h3") + self._some(
                0.7, lambda: f"<p>{self._words(8, 40)}</p>"
            )
            return self._plain(content, self.choice(["div", "article"]))

        listing = (
            self._links(2, 9)
            if self._chance(0.6)
            else self._several(1, 4, build_teaser)
        )
        return self._part(
            "teaser", self._some(0.6, lambda: self._caption("teaser")) + listing
        )

    def _sidebar(self) -> str:
        def build_about() -> str:
            return self._wrapped(
                self._some(0.6, lambda: self._caption("sidebar"))
                + f"<p>{self._prose()}</p>"
            )

        widgets = self._several(
            1,
            3,
            lambda: self.choice(
                [build_about, build_about, self._teasers, self._advert, self._menu]
            )(),
        )
        return self._part("sidebar", widgets)

    def _form(self) -> str:
        fields = self._several(
            1, 2, lambda: f"<label>{self._phrase('form', 1, 3)}</label><input>"
        )
        content = f"{self._some(0.6, lambda: self._line('form'))}{fields}<button>{self._phrase('form', 1, 2)}</button>"
        return self._part("form", content, "form")

    def _comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        has_author = self._chance(0.8)
        has_reply = self._chance(0.4)

        def build_comment() -> str:
            author = self._plain(
                (
                    f"{self._link(1, 2)} {self._date()}"
                    if has_reply
                    else self._words(1, 2)
                ),
                "span",
            )
            body = self._several(
                1,
                2,
                lambda: f"<p>{self._prose() if self._chance(0.5) else self._words(2, 30)}</p>",
            )
            return self._part(
                "comment",
                author * has_author + body + "<a href>Reply</a>" * has_reply,
                tag,
            )

        thread = self._several(1, 6, build_comment)
        caption = self._some(0.7, lambda: self._caption("comment"))
        return self._part(
            "comment", caption + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        )

    def _footer(self) -> str:
        def build_copyright() -> str:
            text = f"&copy; {self._words(1, 3)} {self._phrase('footer', 2, 16)}"
            return (
                self._plain(text, self.choice(["p", "p", "span", "small", "address"]))
                if self._chance(0.6)
                else text
            )

        lines = self._some(
            0.5, lambda: self._links(1, 3), lambda: self._line("footer")
        ) + self._some(0.8, build_copyright)
        return (
            self._part("footer", lines)
            if self._chance(0.96)
            else f"<hr><address>{self._words(3, 12)}</address>"
        )

    def _part(self, role: str, content: str, tag: str | None = None) -> str:
        """Wrap content in an element that indicates its role through its tag, its class name, both or neither."""
        is_semantic = (
            tag is None and role in _SEMANTIC_TAGS and self._chance(self._semantic)
        )
        tag = self.choice(_SEMANTIC_TAGS[role]) if is_semantic else tag or "div"
        if not self._chance(self._telling) or (
            is_semantic and tag not in ("div", "section") and self._chance(0.6)
        ):
            return self._plain(content, tag)
        qualifier = self.choice(
            ["", "", self._nonsense(), self.choice(ROLE_WORDS["story"].split())]
        )
        return f'<{tag} class="{self.choice(ROLE_WORDS[role].split())} {qualifier}">{content}</{tag}>'

    def _plain(self, content: str, tag: str = "div") -> str:
        class_attr = (
            f' class="{self._nonsense()}"'
            if self._chance(0.7 if tag == "div" else 0.15)
            else ""
        )
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        return self._wrapped(self._plain(content)) if self._chance(0.35) else content

    def _links(self, min_words: int, max_words: int) -> str:
        links = [self._link(min_words, max_words) for _ in range(self.randint(2, 6))]
        if self._chance(0.6):
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self.choice([" ", " | ", "<br>"]).join(links)

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href>{self._words(min_words, max_words)}</a>"

    def _line(self, role: str) -> str:
        text = self._prose() if self._chance(0.15) else self._phrase(role, 3, 25)
        return self.choice(["{} ", "<p>{}</p>", "<span>{}</span> "]).format(text)

    def _caption(self, role: str) -> str:
        return self._plain(self._phrase(role, 1, 3), self.choice(["h2", "h3", "h4"]))

    def _phrase(self, role: str, min_words: int, max_words: int) -> str:
        return (
            self.choice(_BOILERPLATE_PHRASES[role])
            if role in _BOILERPLATE_PHRASES and self._chance(0.4)
            else self._words(min_words, max_words)
        )

    def _prose(self) -> str:
        """Return a full paragraph, sometimes with typical boilerplate cues: a link, a date or a copyright sign."""
        text = self._words(400, 400) + self._some(
            0.15, lambda: f" {self._link(1, 4)} {self._words(400, 400)}"
        )
        return (
            text
            + self._some(0.01, lambda: " &copy;")
            + self._some(0.06, lambda: f" {self._date()}")
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self.randint(min_words, max_words)
        return html.escape(
            " ".join(self.choice(self._paragraphs).split(maxsplit=count)[:count])
        ).replace(_LABEL_MARKER, "?")

    def _date(self) -> str:
        return f"{self.randint(2000, 2030)}-{self.randint(1, 12):02d}-{self.randint(1, 28):02d}"

    def _nonsense(self) -> str:
        return "".join(self.choices(string.ascii_lowercase, k=5))

    def _chance(self, probability: float) -> bool:
        return self.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(builder() for _ in range(self.randint(min_count, max_count)))
