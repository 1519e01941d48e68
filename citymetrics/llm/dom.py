"""Parse possibly malformed HTML into a tree of block elements and their text in document order.

Inline elements create no nodes: their text is merged into the enclosing block, and their tags are
recorded as its formatting. Parsing takes linear time and uses no recursion.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from citymetrics.llm.batches import BoundedCache

# Element kinds, inferred from the markup alone.
BOX, PARAGRAPH, TITLE, ARTICLE, MAIN, HEADER, FURNITURE = range(7)

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp
    rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tags and class, id or role keywords that commonly identify page sections.
_KIND_OF_TAG = {
    **dict.fromkeys("p pre blockquote h2 h3 h4 h5 h6".split(), PARAGRAPH),
    **dict.fromkeys(
        "aside button dialog footer form label menu nav select svg".split(), FURNITURE
    ),
    "h1": TITLE,
    "article": ARTICLE,
    "main": MAIN,
    "header": HEADER,
}
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset(["article", "entry", "post", "story"])

_MARKUP = re.compile(
    r"""<(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <!--(?:-?>|.*?(?:-->|\Z))
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or tag-cookies do not indicate the element's own kind.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _classify_element(start_tag: str) -> tuple[str, int]:
    """Return an element's label and kind. The label is stable across the pages of a site."""
    tag, _, raw_attrs = start_tag.partition(" ")
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    classes, id_attr, role = (
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    # Strip numbers from IDs and long numbers from classes: they usually identify posts, not sections.
    names = [
        *sorted(re.sub(r"\d{3,}|-\d+", "", classes).split()),
        re.sub(r"\d+", "", id_attr),
    ]
    identifiers = f"{_QUALIFIER.sub('', classes)} {id_attr} {role}"
    words = {word.lower() for word in _NAME_WORD.findall(identifiers)}

    kind = MAIN if role == "main" else _KIND_OF_TAG.get(tag, BOX)
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        kind = FURNITURE
    elif words & _BOILERPLATE_WORDS and kind != MAIN and tag not in _HEADING_TAGS:
        kind = FURNITURE
    elif kind == HEADER or (kind == BOX and "header" in words):
        kind = BOX if words & _CONTENT_WORDS else HEADER
    return ".".join([tag, *filter(None, names)]), kind


@dataclass(eq=False)
class Element:
    tag: str
    label: str
    kind: int
    children: list["Element"] = field(default_factory=list)
    inline_tags: set[str] = field(default_factory=set)


@dataclass
class TextBlock:
    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed page: its ``root`` element and text ``blocks``, with HTML entities decoded."""

    def __init__(self, source: str, tag_cache: BoundedCache | None = None):
        self.root = Element("", "", BOX)
        self.blocks: list[TextBlock] = []
        self._descriptions = Page.descriptions() if tag_cache is None else tag_cache
        self._open = [("", self.root)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        position = 0
        while markup := _MARKUP.search(source, position):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in _DOCUMENT_TAGS:
                continue
            if tag in _VOID_TAGS:
                self._add_text(" " if tag in ("br", "hr") else "")
            elif closing_slash:
                self._end(tag)
            elif tag not in _NON_RENDERED_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = (
                    _NON_RENDERED_END_PATTERNS[tag].search(source, position).end()
                )
        self._add_text(source[position:])
        self._end_block()

    @staticmethod
    def descriptions() -> BoundedCache:
        """Create a cache of start tag classifications that can be shared across pages."""
        return BoundedCache(_classify_element, capacity=50_000, longest_key=200)

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append(html.unescape(text))
            if self._open_tags["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(TextBlock(self._open[-1][1], text, link_chars))
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        label, kind = self._descriptions[f"{tag} {attributes}"]
        element = self._open[-1][1]
        if tag in _INLINE_TAGS and kind != FURNITURE:
            element.inline_tags.add(tag)
        else:
            self._end_block()
            tags_to_close = (
                () if tag in _INLINE_TAGS else {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            )
            while (parent := self._open[-1][1]).tag in tags_to_close:
                self._end(parent.tag)
            parent.children.append(element := Element(tag, label, kind))
        self._open.append((tag, element))
        self._open_tags[tag] += 1
        if attributes[-2:] in ("/", " /", '"/', "'/"):
            self._end(tag)

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            current_tag, element = self._open[-1]
            if element is not self._open[-2][1]:
                # A misnested inline end tag does not close blocks opened after its start tag.
                if tag in _INLINE_TAGS and current_tag not in _INLINE_TAGS:
                    return
                self._end_block()
            self._open.pop()
            self._open_tags[current_tag] -= 1
            if current_tag == tag:
                return
