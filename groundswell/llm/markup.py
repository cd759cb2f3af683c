"""Parse possibly malformed HTML into a tree of block elements and their text blocks, in linear time."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum

# HTML tags, grouped by parsing behavior and content type.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_NON_TEXT_TAGS = frozenset(
    "template svg select button object canvas audio video datalist".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog search".split())
_CONTENT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot "
    "tr th td details summary address".split()
)
_BLOCK_TAGS = (
    _NON_TEXT_TAGS
    | _BOILERPLATE_TAGS
    | _CONTENT_TAGS
    | frozenset("div section article main center fieldset".split())
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# Keywords in a class, id, role or custom tag that indicate ads, user comments and other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus giscus replies respond utterances".split()
)
_AD_OR_COMMENT_WORDS = _ADVERT_WORDS | _COMMENT_WORDS
_BOILERPLATE_WORDS = _AD_OR_COMMENT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup related share sidebar signup social "
    "subscribe toolbar widget".split()
)
# Keywords that indicate main content, and neutral ones that only describe layout or position.
_CONTENT_WORDS = frozenset(
    "article body content entry main page post story text".split()
)
_NEUTRAL_WORDS = _CONTENT_WORDS | frozenset(
    "area articles bar block bottom box buttons container icons left links list posts right section stories "
    "thread tools top wrap wrapper".split()
)
# A name with one of these prefixes describes the element's state or topic, as in "has-sidebar".
_QUALIFIER_WORDS = frozenset("has with without no is tag category".split())

_HTML_TOKEN_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|(?<!-)visibility\s*+:\s*+hidden", re.IGNORECASE
)
# Truncate to eight digits, which already exceeds the largest code point: int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class BoilerplateLevel(IntEnum):
    """How strongly an element's own markup indicates that it is boilerplate."""

    NONE = 0
    # An ambiguous name such as "content-sidebar-wrap", or a form, which some sites wrap around the whole page.
    SLIGHT = 1
    NAMED = 2
    # Ads and comments, which can vary between pages as much as the article does.
    FOREIGN = 3
    # A semantic boilerplate tag, such as <nav> or <footer>.
    CERTAIN = 4


@dataclass(slots=True)
class Branch:
    """A tree node that groups the page elements with the same label path from the root."""

    parent: int
    label: str
    in_article: bool = False
    suspicion: BoilerplateLevel = BoilerplateLevel.NONE
    # Whether the branch contains a mostly numeric table cell.
    has_figures: bool = False
    # Child labels in document order, with consecutive duplicates removed.
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


@dataclass(slots=True)
class _Element:
    tag: str
    branch: int
    is_unseen: bool
    seen: Counter | None = None


@dataclass(slots=True)
class _SkippedElement:
    """An inline element whose text is skipped. If left unclosed, it ends with its enclosing block at ``depth``."""

    tag: str
    depth: int
    unclosed: int = 1


class ParsedPage:
    """An HTML page parsed into ``branches`` (parents first) and ``blocks`` of (branch, text) in document order.

    Inline elements do not split a block, and their text is dropped if they are hidden or ads. Within an
    article, plain paragraphs, headings, lists and tables are merged into the enclosing branch, so that they
    are kept or dropped together.
    """

    def __init__(self, markup: str) -> None:
        self.branches = [Branch(-1, "")]
        self.blocks: list[tuple[int, str]] = []
        self._numbers: dict[tuple[int, str], int] = {}
        self._open = [_Element("", 0, False)]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._in_link = False
        self._skipped: _SkippedElement | None = None
        self._cleared = {-1}

        position = 0
        while token := _HTML_TOKEN_PATTERN.search(markup, position):
            if token.start() > position:
                self._text(markup[position : token.start()])
            position = token.end()
            closing_slash, tag, raw_attributes = token.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS or _is_custom_boilerplate_tag(tag):
                self._close(tag) if closing_slash else self._start(tag, raw_attributes)
            elif tag in ("br", "hr"):
                self._text(" ")
            elif (
                tag in _RAW_TEXT_TAGS
                and not closing_slash
                and not raw_attributes.endswith("/")
            ):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(markup, position)
                position = end_match.start() if end_match else len(markup)
            elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
                self._inline(tag, raw_attributes, bool(closing_slash))
        self._text(markup[position:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        element = self._open[-1]
        if not element.is_unseen and not self._skipped:
            self._pending.append(
                html.unescape(
                    _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw_text)
                    if "&#" in raw_text
                    else raw_text
                )
            )
            if self._in_link:
                self.branches[element.branch].link_chars += len(
                    self._pending[-1].strip()
                )

    def _inline(self, tag: str, raw_attributes: str, is_closing: bool) -> None:
        if tag == "a":
            self._in_link = not is_closing and "href" in raw_attributes.lower()
        if self._skipped:
            if tag == self._skipped.tag:
                self._skipped.unclosed += -1 if is_closing else 1
                if not self._skipped.unclosed:
                    self._skipped = None
        elif raw_attributes and not is_closing and not raw_attributes.endswith("/"):
            attributes = _parse_attributes(raw_attributes)
            if _is_hidden(attributes) or any(
                _ADVERT_WORDS & name
                for name in _tokenize_attribute_names(attributes, "class")
            ):
                self._skipped = _SkippedElement(tag, len(self._open))

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                element = self._open[-1]
                self.blocks.append((element.branch, text))
                self.branches[element.branch].chars += len(text)
                if element.tag == "td" and 2 * sum(map(str.isdigit, text)) >= len(text):
                    self.branches[element.branch].has_figures = True
            self._pending.clear()

    def _close(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
            tag = self._open[-1].tag
        if self._open_tags[tag]:
            self._end_block()
            while (closed_tag := self._open.pop().tag) != tag:
                self._open_tags[closed_tag] -= 1
            self._open_tags[tag] -= 1
            self._in_link = False
            if self._skipped and len(self._open) < self._skipped.depth:
                self._skipped = None
        elif tag == "p":
            self._end_block()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if (tag == "svg" or "-" in tag) and raw_attributes.endswith("/"):
            return
        self._end_block()
        while tag not in _NON_TEXT_TAGS and (
            self._open[-1].tag == "p"
            or self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._open[-1].tag)
        attributes = _parse_attributes(raw_attributes)
        parent_element = self._open[-1]
        is_hidden = (
            parent_element.is_unseen or _is_hidden(attributes) or tag in _NON_TEXT_TAGS
        )
        self._open.append(
            _Element(
                tag,
                (
                    parent_element.branch
                    if is_hidden
                    else self._branch(parent_element, tag, attributes)
                ),
                is_hidden,
            )
        )
        self._open_tags[tag] += 1

    def _branch(
        self, parent_element: _Element, tag: str, attributes: dict[str, str]
    ) -> int:
        """Return the branch index for a new child of ``parent_element``, creating the branch if needed."""
        parent_branch = self.branches[parent_element.branch]
        names = _tokenize_attribute_names(
            attributes, "class"
        ) + _tokenize_attribute_names(attributes, "role")
        # A heading or section id is usually derived from its title, so its words do not indicate the element's role.
        has_title_id = tag in _HEADING_TAGS or tag == "section"
        names += [
            name
            for name in _tokenize_attribute_names(attributes, "id")
            if not has_title_id or _is_boilerplate_name(name)
        ]
        words = set().union(*names)
        is_main = tag == "main" or attributes.get("role") == "main"
        if is_main or tag == "h1" and parent_branch.in_article:
            self._clear_wrappers(parent_element.branch)
        is_article_content = parent_branch.in_article and (
            tag in _CONTENT_TAGS or tag in ("section", "header")
        )
        boilerplate_level = (
            BoilerplateLevel.NONE
            if is_main
            else _classify_boilerplate(tag, names, parent_branch.in_article)
        )
        label = " ".join([tag, *sorted(words)])
        if parent_branch.style[-1:] != [label]:
            parent_branch.style.append(label)
        if is_article_content and _BOILERPLATE_WORDS.isdisjoint(words):
            return parent_element.branch
        if label in ("div", "section", "td"):
            # Unnamed containers can only be distinguished by their position among siblings.
            parent_element.seen = parent_element.seen or Counter()
            parent_element.seen[label] += 1
            label = f"{label} {parent_element.seen[label]}"
        branch_index = self._numbers.setdefault(
            (parent_element.branch, label), len(self.branches)
        )
        if branch_index == len(self.branches):
            in_article = parent_branch.in_article or is_main or tag == "article"
            self.branches.append(
                Branch(parent_element.branch, label, in_article, boilerplate_level)
            )
        return branch_index

    def _clear_wrappers(self, branch_index: int) -> None:
        """Reset the boilerplate level of a branch and its ancestors, unless it is ``CERTAIN``.

        A form or a container with a boilerplate-like name is not boilerplate if it wraps the main content.
        """
        while branch_index not in self._cleared:
            self._cleared.add(branch_index)
            branch = self.branches[branch_index]
            if branch.suspicion != BoilerplateLevel.CERTAIN:
                branch.suspicion = BoilerplateLevel.NONE
            branch_index = branch.parent


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if raw_attributes
        else {}
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )


def _is_custom_boilerplate_tag(tag: str) -> bool:
    return "-" in tag and not _BOILERPLATE_WORDS.isdisjoint(tag.split("-"))


def _classify_boilerplate(
    tag: str, names: list[set[str]], in_article: bool
) -> BoilerplateLevel:
    if (
        tag in _BOILERPLATE_TAGS
        and tag != "form"
        and not (tag == "header" and in_article)
    ):
        return BoilerplateLevel.CERTAIN
    if "-" in tag:
        names = [*names, set(tag.split("-"))]
    words = set().union(*names)
    if words & _AD_OR_COMMENT_WORDS:
        return BoilerplateLevel.FOREIGN
    # Match more strictly inside an article, where a name such as "market-share" probably describes the topic.
    if (
        any(map(_is_boilerplate_name, names))
        if in_article
        else words & _BOILERPLATE_WORDS or "header" in words
    ):
        return (
            BoilerplateLevel.SLIGHT
            if words & _CONTENT_WORDS
            else BoilerplateLevel.NAMED
        )
    return BoilerplateLevel.SLIGHT if tag == "form" else BoilerplateLevel.NONE


def _is_boilerplate_name(name: set[str]) -> bool:
    return (
        bool(name & _BOILERPLATE_WORDS) and name - _BOILERPLATE_WORDS <= _NEUTRAL_WORDS
    )


def _tokenize_attribute_names(attributes: dict[str, str], key: str) -> list[set[str]]:
    """Split each name in the attribute ``key`` into a set of words, dropping numbers since they vary between pages."""
    names = []
    for name in attributes.get(key, "").split():
        words = [word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", name)]
        if words and words[0] not in _QUALIFIER_WORDS:
            names.append(
                {
                    stem
                    for word in words
                    if (stem := word.rstrip("0123456789")).isalpha()
                }
            )
    return names
