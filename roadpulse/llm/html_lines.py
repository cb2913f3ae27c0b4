"""Extract lines of visible text from HTML and classify each line by its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line types inferred from markup: boilerplate, unclassified text, and article paragraphs or headings.
FURNITURE, UNMARKED, PROSE = range(3)

# Void elements have no content, hidden elements are not rendered, and inline elements do not break a line.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Elements whose end tag is optional before a sibling with the same tag.
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Modifier classes such as `has-sidebar` or `tag-social` describe the content and do not indicate boilerplate.
_MODIFIER_PREFIX_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")


class _Scope(NamedTuple):
    tag: str = ""
    hidden: bool = False
    furniture: bool = False
    # Marked as boilerplate on or inside the article element, rather than only by an outer wrapper.
    inner_furniture: bool = False
    # 2 inside an explicitly marked article, 1 elsewhere in the main content, otherwise 0.
    article: int = 0
    prose: bool = False
    link: bool = False
    # Inside the article's header, where everything except the headline is boilerplate.
    heading_only: bool = False


def _enter_scope(parent: _Scope, tag: str, attributes: dict[str, str]) -> _Scope:
    matched_names = set()
    role = attributes.get("role", "").lower()
    if attributes and tag not in ("html", "body", "main"):
        labels = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        labels = " ".join(
            label
            for label in labels.split()
            if not _MODIFIER_PREFIX_PATTERN.search(label)
        )
        matched_names = _BOILERPLATE_NAMES.intersection(
            map(str.lower, _NAME_WORD_PATTERN.findall(labels))
        )
    markers = {
        *matched_names,
        *_BOILERPLATE_TAGS.intersection([tag]),
        *_BOILERPLATE_ROLES.intersection([role]),
    }
    is_article_header = parent.article > 0 and markers == {"header"}
    is_boilerplate = bool(markers) and not is_article_header and tag not in _INLINE_TAGS
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    article_level = max(parent.article, 2 if is_article else int("main" in (tag, role)))
    return _Scope(
        tag,
        hidden=parent.hidden or tag in _HIDDEN_TAGS or is_hidden,
        furniture=parent.furniture or is_boilerplate,
        inner_furniture=parent.inner_furniture
        or (is_boilerplate and article_level > 0),
        article=article_level,
        prose=parent.prose or tag in _PROSE_TAGS,
        link=parent.link or (tag == "a" and "href" in attributes),
        heading_only=(parent.heading_only or is_article_header)
        and tag not in ("h1", "h2"),
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.scopes = [_Scope()]
        self.open_tags = Counter()
        # Text fragments of the current line, and the link flags of those containing alphanumeric characters.
        self.parts, self.linking = [], set()
        self.lines: list[tuple[str, _Scope]] = []

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            scope = self.scopes[-1]
            is_menu_entry = (
                self.linking == {True} and not scope.article and scope.tag != "h1"
            )
            if scope.heading_only or is_menu_entry:
                scope = scope._replace(furniture=True, inner_furniture=True)
            self.lines.append((text, scope))
        self.parts, self.linking = [], set()

    def handle_starttag(self, tag, attrs):
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._in_hidden_element()
        )
        if is_block:
            self.end_line()
        if tag in _VOID_TAGS:
            return
        if is_block and tag != "button" and self.open_tags["p"]:
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self.scopes[-1].tag == tag:
            self.handle_endtag(tag)
        self.scopes.append(
            _enter_scope(
                self.scopes[-1], tag, {name: value or "" for name, value in attrs}
            )
        )
        self.open_tags[tag] += 1

    def _in_hidden_element(self) -> bool:
        return self.scopes[-1].hidden and any(
            self.open_tags[tag] for tag in _HIDDEN_TAGS
        )

    def handle_endtag(self, tag):
        if tag not in _INLINE_TAGS and not self.scopes[-1].hidden:
            self.end_line()
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            closed_tag = self.scopes.pop().tag
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data):
        if not self.scopes[-1].hidden:
            self.parts.append(data)
            if any(map(str.isalnum, data)):
                self.linking.add(self.scopes[-1].link)

    def parse_marked_section(self, i, report=1):
        """Treat `<![...>` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i)


def text_lines(html: str) -> list[tuple[str, int]]:
    """Return each block's decoded, whitespace-normalised text and line type. Malformed HTML is parsed best-effort."""
    parser = _LineParser()
    parser.feed(_OVERLONG_ENTITY_PATTERN.sub(r"&#\1", html))
    # Discard everything after an unterminated tag or comment, as browsers do.
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_line()
    lines = parser.lines
    if all(scope.furniture for _, scope in lines):
        # A form or layout class wrapping the whole page should not mark the article as boilerplate.
        lines = [
            (text, scope._replace(furniture=scope.inner_furniture or not scope.article))
            for text, scope in lines
        ]
    max_article_level = max(
        (scope.article for _, scope in lines if not scope.furniture), default=0
    )

    def classify_line(scope: _Scope) -> int:
        if scope.furniture or scope.article < max_article_level:
            return FURNITURE
        return PROSE if scope.article and scope.prose else UNMARKED

    return [(text, classify_line(scope)) for text, scope in lines]
