"""Parse a web page into a tree of scored elements, in linear time and tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape

MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
# A numeric character reference that is far out of range and may exceed Python's int parsing limit.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Void elements have no content. Raw text content is neither parsed as markup nor extracted.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe".split()
}
# Container elements can hold an article. Block elements separate blocks of text.
CONTAINER_TAGS = set("article main section div td center form".split())
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr "
    "ul".split()
)
# Open block elements that each start tag implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "nav aside footer menu dialog button select label template svg canvas object video "
    "audio".split()
)
BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search menu menubar dialog alertdialog alert "
    "form".split()
)
BOILERPLATE_WORD_PATTERN = re.compile(
    r"(?:advert|comment(?!ary)|cookie|footer|promo|related|sidebar|sponsor)\w*"
    r"|\w*(?:nav|menu|footer|sidebar)|ads?(?:box|slot|unit)?"
    r"|(?:navbar|navigation|breadcrumb|pagination|pager|toolbar|topbar|masthead|foot|side|aside"
    r"|widget|recommended|trending|share|sharing|social|banner|consent|gdpr|notice|alert|popup"
    r"|modal|newsletter|subscribe|signup|login|reply|replies|respond|discussion|copyright)s?"
)
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Modifier classes such as `has-sidebar` or `tag-social` describe the page, not the element itself.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a container's score that propagates to its nearest ancestor container.
SCORE_PROPAGATION_WEIGHTS = dict.fromkeys(CONTAINER_TAGS, 0.5) | {"section": 0.8}
# Score multiplier for text in the same container as the headline.
HEADLINE_PROXIMITY_BOOST = 3


class ElementKind(Enum):
    PLAIN = auto()
    HEADER = auto()
    SUSPECT = auto()
    CLUTTER = auto()


@dataclass(frozen=True)
class TagInfo:
    """Properties parsed from a start tag.

    `steps` holds the exact path step, with all classes and ids, and the generalised step, which
    omits those containing digits because they often differ between pages.
    """

    tag: str
    steps: tuple[str, str]
    kind: ElementKind = ElementKind.PLAIN
    bonus: float = 1.0


@lru_cache(maxsize=4096)
def _parse_tag_info(tag: str, attributes: str) -> TagInfo:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    selectors = [f".{name}" for name in sorted(set(attrs.get("class", "").split()))]
    selectors += [f"#{name}" for name in attrs.get("id", "").split()]
    stable_selectors = [name for name in selectors if not re.search(r"\d", name)]
    semantic_names = " ".join(
        name for name in selectors if not MODIFIER_CLASS_PATTERN.search(name[1:])
    )
    words = {
        word.lower()
        for word in re.findall(r"(?<!\d)(?:[A-Z]?[a-z]+|[A-Z]+)", semantic_names)
    }
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden = is_hidden or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    if is_hidden or tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES:
        kind = ElementKind.CLUTTER
    elif tag == "form" or any(map(BOILERPLATE_WORD_PATTERN.fullmatch, words)):
        kind = ElementKind.SUSPECT
    else:
        is_header = tag == "header" or tag in CONTAINER_TAGS and "header" in words
        kind = ElementKind.HEADER if is_header else ElementKind.PLAIN
    has_content_hint = (
        tag == "main" or attrs.get("role") == "main" or words & CONTENT_WORDS
    )
    bonus = 2.5 if tag == "article" else 1.25 if has_content_hint else 1.0
    return TagInfo(
        tag, (tag + "".join(selectors), tag + "".join(stable_selectors)), kind, bonus
    )


@dataclass(slots=True, eq=False)
class Element:
    look: TagInfo
    parent: Element | None
    first_piece: int
    end_piece: int | None = None
    children: list[Element] = field(default_factory=list)
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    n_links: int = 0
    headline: Element | None = None
    has_main: bool = False
    in_content: bool = False
    kind: ElementKind = ElementKind.PLAIN
    score: float = 0.0
    place: int = 0

    @property
    def steps(self) -> tuple[str, str]:
        """The exact and generalised path steps.

        For a `div` or `td` with no class or id, the exact step includes its position among such
        siblings.
        """
        exact, generalised = self.look.steps
        return f"{exact}:{self.place}" if self.place else exact, generalised


class Page:
    def __init__(self, html: str):
        self.root = Element(TagInfo("body", ("body", "body")), None, 0)
        self.elements = [self.root]
        self.pieces: list[tuple[str, Element]] = []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._parse(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html))
        self._measure()
        self._mark_clutter()
        self._score()

    def best_container(self) -> Element | None:
        """Return the container most likely to hold the article, based on this page alone."""
        candidates = (
            element for element in self.elements if element.kind is ElementKind.PLAIN
        )
        containers = [
            element for element in candidates if element.look.tag in CONTAINER_TAGS
        ] + [self.root]
        best = max(containers, key=lambda element: element.score * element.look.bonus)
        return best if best.score else None

    def paths(self, element: Element) -> tuple[str, str]:
        """Return the exact and generalised paths from the body to an element."""
        steps = []
        while element:
            steps.append(element.steps)
            element = element.parent
        exact, generalised = zip(*reversed(steps))
        return " ".join(exact), " ".join(generalised)

    def find(self, path: str) -> list[Element]:
        """Return the top-scoring non-boilerplate match for `path` and any with the same `steps`."""
        matches = [self.root]
        for step in path.split(" ")[1:]:
            matches = [
                child for e in matches for child in e.children if step in child.steps
            ]
        matches = [element for element in matches if element.kind is ElementKind.PLAIN]
        best = max(matches, key=lambda element: element.score, default=None)
        return [element for element in matches if element.steps == best.steps]

    def text(self, containers: Sequence[Element]) -> str:
        """Return the containers' text without boilerplate.

        A headline that precedes the first container within its parent is prepended.
        """
        first = containers[0]
        parent = containers[0].parent
        headline = parent.headline if parent and not first.headline else None
        if headline and headline.first_piece < first.first_piece:
            if headline.parent is parent or parent.in_content:
                containers = [headline, *containers]
        fragments = (
            unescape(text) if owner.kind is ElementKind.PLAIN else ""
            for element in containers
            for text, owner in self.pieces[element.first_piece : element.end_piece]
        )
        return " ".join("".join(fragments).split())

    def _parse(self, html: str) -> None:
        pos = 0
        while markup := MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if closing:
                self._end(tag)
            elif tag in RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            else:
                self._start(tag, attributes)
            if tag in BLOCK_TAGS:
                self.pieces.append((" ", self.root))
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        owner = self._open[-1]
        self.pieces.append((text, owner))
        if self._depths["a"]:
            owner.link_chars += len(text.strip())
        else:
            owner.own_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        if tag in BLOCK_TAGS:
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._open[self._block_depths[-1]].look.tag
            ) == "p" or open_tag in tags_to_close:
                self._close(self._block_depths[-1])
            self._block_depths.append(len(self._open))
        element = Element(
            _parse_tag_info(tag, attributes), self._open[-1], len(self.pieces)
        )
        element.parent.children.append(element)
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _end(self, tag: str) -> None:
        """Handle an end tag, ignoring it if unmatched or if inline and inside an open container.

        An inline end tag does not close the innermost open block if that block is a container.
        """
        if depths := self._depths[tag]:
            block_depth = self._block_depths[-1]
            if (
                tag in BLOCK_TAGS
                or depths[-1] > block_depth
                or self._open[block_depth].look.tag not in CONTAINER_TAGS
            ):
                self._close(depths[-1])

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end_piece = len(self.pieces)
            self._depths[element.look.tag].pop()
            if element.look.tag in BLOCK_TAGS:
                self._block_depths.pop()

    def _measure(self) -> None:
        for element in reversed(self.elements):
            tag = element.look.tag
            element.chars += element.own_chars
            element.has_main |= tag == "main"
            unnamed = (
                child
                for child in element.children
                if child.look.steps[0] in ("div", "td")
            )
            for position, child in enumerate(unnamed, 1):
                child.place = position
            element.headline = element if tag == "h1" else element.headline
            if parent := element.parent:
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.n_links += element.n_links + (tag == "a")
                parent.has_main |= element.has_main
                parent.headline = parent.headline or element.headline

    def _mark_clutter(self) -> None:
        """Mark suspect elements and link lists as boilerplate, unless they wrap the article.

        For a header inside the article, only the headline is kept.
        """
        for element in self.elements[1:]:
            tag_info, parent = element.look, element.parent
            element.in_content = parent.in_content or tag_info.bonus > 1
            mostly_links = (
                element.n_links >= 3 and element.link_chars > 4 * element.chars
            )
            is_menu = (
                mostly_links
                and tag_info.tag != "p"
                and tag_info.bonus == 1
                and not element.headline
            )
            wraps_article = (
                element.has_main
                or element.headline
                and 2 * element.chars > self.root.chars
            )
            if ElementKind.CLUTTER in (parent.kind, tag_info.kind):
                element.kind = ElementKind.CLUTTER
            elif (
                tag_info.kind is ElementKind.SUSPECT or is_menu
            ) and not wraps_article:
                element.kind = ElementKind.CLUTTER
            elif tag_info.kind is ElementKind.HEADER:
                element.kind = (
                    ElementKind.HEADER if element.in_content else ElementKind.CLUTTER
                )
            elif tag_info.tag != "h1":
                element.kind = parent.kind

    def _score(self) -> None:
        """Score each container by its non-link text and propagate decayed scores to ancestors."""
        container_of = {self.root: self.root}
        for element in self.elements[1:]:
            is_container = (
                element.look.tag in CONTAINER_TAGS
                and element.kind is not ElementKind.HEADER
            )
            container_of[element] = (
                element if is_container else container_of[element.parent]
            )
        content_elements = [
            element for element in self.elements if element.kind is ElementKind.PLAIN
        ]
        headline_containers = {
            container_of[element]
            for element in content_elements
            if element.look.tag == "h1"
        }
        for element in content_elements:
            near_headline = (
                container_of[element] in headline_containers
                and element.look.tag != "h1"
            )
            container_of[element].score += element.own_chars * (
                HEADLINE_PROXIMITY_BOOST if near_headline else 1
            )
        for element in reversed(self.elements[1:]):
            container_of[element.parent].score += (
                SCORE_PROPAGATION_WEIGHTS.get(element.look.tag, 0) * element.score
            )
