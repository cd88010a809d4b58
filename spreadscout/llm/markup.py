"""Parse an HTML page into lines of text and classify each line by its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line kinds, from most to least likely to be main text.
PROSE = "P"  # Prose inside a marked article.
ARTICLE = "A"  # Other text inside a marked article.
MAIN = "M"  # Other text in the marked main region.
PLAIN = "T"  # Text with no semantic markup.
LINKS = "L"  # Mostly links, outside an article.
BOILERPLATE = "F"  # Marked as a menu, advert, comment or similar.

# Tags grouped by their role in text extraction, based on the HTML standard.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes xmp".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header"
    " hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog button select label template svg canvas object audio"
    " video".split()
)
# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th"), "a": ("a",)}
# Keywords in a class, id or role that indicate boilerplate, then full names that indicate content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related share sidebar social"
    " sponsor sponsored subscribe widget".split()
)
_ARTICLE_NAME = re.compile(
    r"article|(article|entry|post|story)[-_]*(body|content|text)"
)
_MAIN_NAME = re.compile(r"main([-_]*content)?")
# Names like `has-sidebar` or `tag-cookies` describe an element's context or topic, not its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

# Matches a comment, declaration or tag, including one truncated at the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|=|[^>=]++)*+)>?|/[^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


class Line(NamedTuple):
    """The kind and text of one block."""

    kind: str
    text: str


class _Element(NamedTuple):
    """An open element and the flags that apply to its text. `furniture` means boilerplate."""

    name: str
    furniture: bool = False
    form: bool = False
    main: bool = False
    article: bool = False
    prose: bool = False
    link: bool = False

    @property
    def is_content(self) -> bool:
        """Whether the element's text can be part of the main text."""
        return not self.furniture and not self.form


def parse_page_lines(html: str) -> list[Line]:
    """Return the page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser, pos = _LineParser(), 0
    while tag := _MARKUP.search(html, pos):
        if tag.start() > pos:
            parser.text(html[pos : tag.start()])
        pos = tag.end()
        closing_slash, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if closing_slash:
            parser.close(name)
        elif name in _RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END[name].search(html, pos).end()
        else:
            parser.open(name, attributes)
    parser.text(html[pos:])
    parser.end_line()
    return parser.lines


class _LineParser:
    """Tracks the stack of open elements and collects lines, tolerating bad HTML like a browser."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("")]
        self._n_open = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append((text, self._open[-1]))

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
            if name != "br" and self._n_open["p"]:
                self.close("p")
        while self._open[-1].name in _IMPLIED_END_TAGS.get(name, ()):
            self.close(self._open[-1].name)
        if name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            self._open.append(_create_child_element(self._open[-1], name, attributes))
            self._n_open[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
        n_open = self._n_open[name]
        while n_open and self._n_open[name] == n_open:
            self._n_open[self._open.pop().name] -= 1

    def end_line(self) -> None:
        fragments, self._pieces = self._pieces, []
        text_elements = [
            element for text, element in fragments if text and not text.isspace()
        ]
        if not text_elements:
            return
        content_element = next(
            (element for element in text_elements if element.is_content), None
        )
        if content_element:
            fragments = [fragment for fragment in fragments if fragment[1].is_content]
        line = " ".join("".join([text for text, _ in fragments]).split())
        link_chars = sum(
            len(text.strip()) for text, element in fragments if element.link
        )
        self.lines.append(
            Line(_classify_line(content_element, 2 * link_chars > len(line)), line)
        )


def _classify_line(content_element: _Element | None, mostly_links: bool) -> str:
    if not content_element:
        return BOILERPLATE
    if content_element.article:
        return PROSE if content_element.prose and not mostly_links else ARTICLE
    if mostly_links:
        return LINKS
    return MAIN if content_element.main else PLAIN


def _create_child_element(parent: _Element, name: str, attributes: str) -> _Element:
    # A header inside an article holds its title, so it is not boilerplate.
    is_boilerplate = name in _BOILERPLATE_TAGS and not (
        name == "header" and parent.article
    )
    is_main = name == "main"
    is_article = name == "article"
    if (
        attributes
        and (is_main or not parent.furniture)
        and name not in ("html", "body")
    ):
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes.lower())
        }
        labels = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        semantic_labels = " ".join(
            label for label in labels if not label.startswith(_MODIFIER_PREFIXES)
        )
        keywords = _BOILERPLATE_KEYWORDS.intersection(
            re.findall("[a-z0-9]+", semantic_labels)
        )
        hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
        is_boilerplate = is_boilerplate or bool(
            hidden or (keywords - {"header"} if parent.article else keywords)
        )
        is_main = is_main or any(map(_MAIN_NAME.fullmatch, labels))
        is_article = is_article or any(map(_ARTICLE_NAME.fullmatch, labels))
    # Some sites wrap the whole page in a form, or in a layout container named after its sidebar,
    # so content elements can reset those inherited flags.
    return _Element(
        name,
        is_boilerplate or (parent.furniture and name != "main"),
        name == "form" or (parent.form and not is_main and not is_article),
        parent.main or is_main,
        parent.article or is_article,
        parent.prose or name in _PROSE_TAGS,
        parent.link or name == "a",
    )
