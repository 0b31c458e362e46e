"""Parse HTML, including malformed markup, into text blocks with their tag paths."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements whose content is not markup and is never rendered as text.
RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noframes"
# Elements that delimit a text block. All others are treated as inline.
BLOCK_TAGS = set(
    """address article aside audio blockquote body button canvas caption center dd details dialog
    div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend
    li main menu nav object ol p pre section select summary svg table tbody td template tfoot th
    thead tr ul video""".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Block elements that can be nested in a paragraph without closing it.
EMBEDDED_TAGS = set(
    "audio button canvas label object select svg template video".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = EMBEDDED_TAGS | set(
    "aside dialog fieldset footer form header menu nav".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright disclaimer disqus
    footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# Keywords that can also appear on a page wrapper, as in "content-sidebar-wrap". An element counts
# as a wrapper if it contains nearly all of the page's text and at least one landmark.
LAYOUT_KEYWORDS = {"footer", "header", "menu", "nav", "navbar", "sidebar"}
LANDMARK_TAGS = {"article", "aside", "footer", "h1", "header"}
WRAPPER_RATIO_THRESHOLD = 0.9
# Inline elements whose text is skipped if they are hidden or labeled as an ad.
INLINE_CONTAINER_TAGS = {"ins", "small", "span"}
INLINE_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement sponsored template".split()
)
# Classes that describe the state or the topic of an element, such as "has-sidebar" or "tag-ads".
QUALIFIED_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")

MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <[!?][^>]*+>?
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncates character references to eight digits. That is already outside the Unicode range, and
# Python raises an error when parsing integers with several thousand digits.
DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    path: int
    text: str
    link_chars: int


class TagPath(NamedTuple):
    """A tag path from the root, stored as its last tag and the index of its parent path.

    Attributes:
        declared: Label of the innermost classified element on the path: ``article``,
            ``furniture`` (boilerplate), ``form``, ``heading`` (an article's header), or empty.
    """

    parent: int
    tag: str
    declared: str


class Page:
    """A parsed page: ``blocks`` in document order, and ``paths`` with parents before children.

    Elements with the same tag, classes, role and parent path share a path.
    """

    def __init__(self, source: str):
        self.paths = [TagPath(0, "body", "")]
        self.blocks: list[Block] = []
        self._path_index: dict[tuple, int] = {}
        self._roles: list[set[str]] = [set()]
        self._open = [0]
        self._muted_boxes = 0
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._is_in_link = 0, False
        position = 0
        for match in MARKUP.finditer(source):
            self._add_text(source[position : match.start()])
            position = match.end()
            if match["tag"]:
                self._add_tag(
                    match["tag"].lower(), match["attributes"], bool(match["slash"])
                )
        self._add_text(source[position:])
        self._end_block()
        if not any(path.declared == "article" for path in self.paths):
            self._look_inside_frames()

    def _look_inside_frames(self) -> None:
        """Reclassify all paths so that ``div`` and ``form`` page wrappers are not boilerplate."""
        char_counts = [0] * len(self.paths)
        has_landmark = [False] * len(self.paths)
        for block in self.blocks:
            char_counts[block.path] += len(block.text)
        non_root_paths = list(enumerate(self.paths))[1:]
        for index, (parent, tag, _) in reversed(non_root_paths):
            char_counts[parent] += char_counts[index]
            has_landmark[parent] |= has_landmark[index] or tag in LANDMARK_TAGS
        for index, (parent, tag, _) in non_root_paths:
            roles = self._roles[index]
            is_wrapper = (
                has_landmark[index]
                and char_counts[index] >= WRAPPER_RATIO_THRESHOLD * char_counts[0]
            )
            if is_wrapper and tag in ("div", "form"):
                roles = roles - LAYOUT_KEYWORDS - {tag}
            label = _classify_element(tag, roles, self.paths[parent].declared)
            self.paths[index] = TagPath(parent, tag, label)

    def _add_text(self, text: str) -> None:
        if text and not self._muted_boxes:
            self._pieces.append(html.unescape(DECIMAL_REFERENCE.sub(r"&#\1", text)))
            self._link_chars += self._is_in_link and len(self._pieces[-1].strip())

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self._is_in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in INLINE_CONTAINER_TAGS and self._muted_boxes:
            self._muted_boxes += -1 if is_end_tag else 1
        elif (
            tag in INLINE_CONTAINER_TAGS
            and not is_end_tag
            and not attributes.endswith("/")
        ):
            self._muted_boxes = int(
                not INLINE_BOILERPLATE_KEYWORDS.isdisjoint(
                    _parse_classes_and_role(tag, attributes)[1]
                )
            )
        elif tag in ("br", "hr", "body"):
            self._end_block()
        elif tag in BLOCK_TAGS and is_end_tag:
            self._end_block()
            while self._open_tags[tag] and self._close_innermost() != tag:
                pass
        elif tag in BLOCK_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._end_block()
            self._open_element(tag, attributes)

    def _open_element(self, tag: str, attributes: str) -> None:
        tags_to_close = (
            set() if tag in EMBEDDED_TAGS else {"p", *IMPLIED_END_TAGS.get(tag, ())}
        )
        while self.paths[self._open[-1]].tag in tags_to_close:
            self._close_innermost()
        parent = self._open[-1]
        classes, roles = _parse_classes_and_role(tag, attributes)
        path = TagPath(
            parent, tag, _classify_element(tag, roles, self.paths[parent].declared)
        )
        index = self._path_index.setdefault(
            (path, classes, frozenset(roles)), len(self.paths)
        )
        if index == len(self.paths):
            self.paths.append(path)
            self._roles.append(roles)
        self._open.append(index)
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        tag = self.paths[self._open.pop()].tag
        self._open_tags[tag] -= 1
        self._is_in_link = False
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._muted_boxes = [], 0, 0


def _parse_classes_and_role(tag: str, attributes: str) -> tuple[str, set[str]]:
    """Return an element's class attribute and the keywords that identify its role."""
    if not attributes:
        return "", {tag}
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return "", {"template"}
    # The id of a heading or section is usually its title, which says nothing about its role.
    role_attributes = (
        ["class", "role"] if tag in HEADING_TAGS else ["class", "role", "id"]
    )
    role_text = QUALIFIED_CLASS.sub(
        "", " ".join(values.get(name, "") for name in role_attributes)
    )
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", role_text)
    }
    return (
        values.get("class", ""),
        {tag, values.get("role", "")} | words & BOILERPLATE_KEYWORDS,
    )


def _classify_element(tag: str, roles: set[str], parent_label: str) -> str:
    """Classify an element from its tag, its role keywords and its parent's label."""
    if "main" in roles:
        return "article"
    if parent_label == "furniture":
        return parent_label
    if boilerplate_roles := roles & BOILERPLATE_TAGS or roles & BOILERPLATE_KEYWORDS:
        if boilerplate_roles == {"header"} and parent_label in ("article", "heading"):
            return "article" if tag in HEADING_TAGS else "heading"
        return "form" if boilerplate_roles == {"form"} else "furniture"
    return (
        "article"
        if "article" in roles or parent_label == "heading" and tag in HEADING_TAGS
        else parent_label
    )
