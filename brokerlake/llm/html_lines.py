"""Extract text lines from an HTML page, annotated with layout and boilerplate signals from the markup."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

# Elements that end a line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements that define page layout rather than text structure.
_LAYOUT_TAGS = frozenset("article body div header main section".split())
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})
# Elements, ARIA roles, and class or id words that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe topbar".split()
)

# Every alternative can also terminate at the end of input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | [!?/][^>]* (?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Splits names such as `site-footer` or `adSlot` into words, skipping modifiers such as `has-sidebar`.
_NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
# Eight digits already exceed the Unicode range, and Python's int() rejects strings with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

UNDECLARED, MAIN, ARTICLE = range(3)


class Line(NamedTuple):
    """The text of one block.

    Lines with the same layout share a `style` hash. `region` is the page region declared by the markup, and
    `is_furniture` marks boilerplate.
    """

    text: str
    style: int
    region: int
    is_furniture: bool
    is_link: bool


@dataclass(slots=True)
class _Element:
    tag: str = ""
    style: int = 0
    region: int = UNDECLARED
    block_depth: int = 0
    in_link: bool = False
    # Id of the innermost enclosing boilerplate element, which may be this element itself.
    furniture: int = 0


def extract_text_lines(page: str | None) -> list[Line]:
    """Return the page's lines in order, with character references decoded and whitespace collapsed.

    Accepts any string. Unclosed elements end with their parent, and unmatched end tags are ignored.
    """
    parser, position = _LineParser(), 0
    for match in _MARKUP_PATTERN.finditer(page or ""):
        if match.start() > position:
            parser.read_text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.read_text((page or "")[position:])
    return parser.lines()


class _LineParser:
    """Track the stack of open elements and accumulate text into lines."""

    def __init__(self) -> None:
        self._stack = [_Element()]
        self._open_tags = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._blocks: list[list[tuple[str, _Element]]] = []
        self._furniture_count = 0
        self._wrappers = {0}

    def read_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._parts.append((text, self._stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                (block := self._stack[self._stack[-1].block_depth]).tag, ()
            ):
                self.close(block.tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._stack[-1]
        style_key, region, is_boilerplate = _classify_start_tag(
            tag, attributes, parent.region == ARTICLE
        )
        if region == MAIN or (tag == "h1" and parent.region == ARTICLE):
            # Ancestors of the main region or the article title are wrappers, not boilerplate, regardless of name.
            self._spare_wrappers()
        self._furniture_count += is_boilerplate
        self._open_tags[tag] += 1
        self._stack.append(
            _Element(
                tag,
                zlib.crc32(style_key, parent.style),
                max(region, parent.region),
                len(self._stack) if tag in _BLOCK_TAGS else parent.block_depth,
                parent.in_link or tag == "a",
                self._furniture_count if is_boilerplate else parent.furniture,
            )
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._stack.pop().tag] -= 1

    def lines(self) -> list[Line]:
        self._end_line()
        return [line for parts in self._blocks if (line := self._line_of(parts))]

    def _end_line(self) -> None:
        if self._parts:
            self._blocks.append(self._parts)
            self._parts = []

    def _spare_wrappers(self) -> None:
        ancestor_ids = (element.furniture for element in reversed(self._stack))
        self._wrappers |= set(
            takewhile(
                lambda boilerplate_id: boilerplate_id not in self._wrappers,
                ancestor_ids,
            )
        )

    def _line_of(self, parts: list[tuple[str, _Element]]) -> Line | None:
        """Build a line from a block's non-boilerplate text, falling back to its boilerplate if there is none."""
        content_parts = [
            (text, element)
            for text, element in parts
            if element.furniture in self._wrappers
        ]
        for selected in (content_parts, parts):
            if text := " ".join("".join([text for text, _ in selected]).split()):
                non_link_text = "".join(
                    [text for text, element in selected if not element.in_link]
                )
                has_link = any(element.in_link for _, element in selected)
                is_link = has_link and not any(map(str.isalnum, non_link_text))
                return Line(
                    text,
                    selected[0][1].style,
                    selected[0][1].region,
                    selected is parts,
                    is_link,
                )
        return None


@lru_cache(maxsize=1024)
def _classify_start_tag(
    tag: str, attributes: str, in_article: bool
) -> tuple[bytes, int, bool]:
    """Return a start tag's contribution to the style hash, its declared region, and whether it marks boilerplate."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "").lower()
    style_key = (
        f"{tag}.{classes}/".encode()
        if tag in _LAYOUT_TAGS or (classes and tag in _BLOCK_TAGS)
        else b""
    )
    if tag in ("html", "body") or "main" in (tag, role):
        return style_key, MAIN if "main" in (tag, role) else UNDECLARED, False
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(f"{classes} {attrs.get('id', '')}")
    }
    boilerplate_signals = (
        (words & _BOILERPLATE_WORDS)
        | ({tag} & _BOILERPLATE_TAGS)
        | ({role} & _BOILERPLATE_ROLES)
    )
    if in_article:
        boilerplate_signals.discard("header")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_article = "article" in (tag, role) or attrs.get("itemprop") == "articleBody"
    return (
        style_key,
        ARTICLE if is_article else UNDECLARED,
        bool(boilerplate_signals) or is_hidden,
    )
