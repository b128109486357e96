"""Strip HTML markup and extract a page's text lines along with their layout context.

Lines are split on block elements rather than source newlines, so minified and formatted HTML give the same lines.
"""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CODE_TAGS = frozenset("code pre".split())
_TABLE_HEADER_TAGS = frozenset("th thead tr".split())
_CONTAINER_TAGS = frozenset("article center div main td".split())
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address blockquote body caption dd details dl dt fieldset figcaption figure hgroup hr html li ol p pre "
        "section summary table tbody tfoot th thead tr ul".split()
    )
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})

# Class, id and role keywords that indicate secondary content, boilerplate and layout-only names, respectively.
_SECONDARY_CONTENT_WORDS = frozenset(
    "comment comments commentlist discussion disqus recommended related replies reply".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright dialog foot footer gdpr header masthead menu menubar modal nav "
    "navbar navigation newsletter notice pager pagination popup promo share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_LAYOUT_WORDS = frozenset("and category has no tag with without".split())
_NON_ARTICLE_WORDS = _SECONDARY_CONTENT_WORDS | _BOILERPLATE_WORDS

# Keywords that tie a header to an article, and section names that may appear in the name of a full-page wrapper.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_WRAPPER_WORDS = frozenset(
    "comments footer header menu nav navbar navigation side sidebar".split()
)

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_IN_MAIN, _IN_ARTICLE = 1, 2


@dataclass(slots=True)
class Element:
    """An open HTML element and the context that its text inherits.

    `block` is the nearest block-level tag, and `box` is the number of that block's container (0 for the page root).
    `enclosed` flags an article nested in boilerplate, and `in_header` flags an article header.
    `box_depth` is the nesting depth of the innermost container, counted from the page root.
    """

    tag: str = ""
    number: int = 0
    excluded: bool = False
    furniture: bool = False
    enclosed: bool = False
    in_header: bool = False
    in_code: bool = False
    in_link: bool = False
    emphasis: int = 0
    article: int = 0
    block: str = ""
    box: int = 0
    inner_box: int = 0
    box_depth: int = 0


@dataclass(slots=True)
class Line:
    """The text of a block, with its non-link character count and containing element.

    `shared_depth` is the number of ancestor elements this line shares with the previous line.
    """

    text: str
    plain_chars: int
    place: Element
    shared_depth: int

    @property
    def is_heading(self) -> bool:
        return self.place.block in _HEADING_TAGS

    @property
    def is_title(self) -> bool:
        return self.place.block == "h1" and self.plain_chars > 0

    @property
    def flow(self) -> int:
        """Group id shared by lines in the same article or paragraphs directly in the same container; otherwise 0."""
        return self.place.article or (
            0 if self.place.block in _CONTAINER_TAGS else self.place.box
        )


def extract_lines(html: str, min_paragraph_chars: int) -> list[Line]:
    """Extract text lines, skipping scripts, forms, menus, comments and other boilerplate.

    If the page marks up its article or main content, only those lines are returned. If the first pass finds no body
    text (a line of at least `min_paragraph_chars`), the page is parsed again. The second pass treats a form or a
    container such as "content-sidebar-wrap" as a full-page wrapper if it contains a title and body text.
    """

    def has_body(lines: list[Line]) -> bool:
        body = (line for line in lines if not line.is_heading)
        return any(
            line.plain_chars >= (1 if line.place.article else min_paragraph_chars)
            for line in body
        )

    first_pass = _LineExtractor(min_paragraph_chars)
    lines = first_pass.read(html)
    if first_pass.around_lost_text and not has_body(lines):
        lines = _LineExtractor(
            min_paragraph_chars, wrappers=first_pass.around_lost_text
        ).read(html)
    # If the page has its own title and body, drop untitled articles in a sidebar or footer as teasers.
    unenclosed_lines = [line for line in lines if not line.place.enclosed]
    if {line.place.enclosed for line in lines if line.is_title} == {False} and has_body(
        unenclosed_lines
    ):
        lines = unenclosed_lines
    max_emphasis = max(
        (line.place.emphasis for line in lines if line.plain_chars), default=0
    )
    return [line for line in lines if line.place.emphasis == max_emphasis]


class _LineExtractor(HTMLParser):
    """Parser that extracts the text lines of a single page.

    `around_lost_text` collects the numbers of elements that contain a title followed by a dropped paragraph.
    """

    def __init__(
        self, min_paragraph_chars: int, wrappers: Collection[int] = ()
    ) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.around_lost_text: set[int] = set()
        self._paragraph_chars = min_paragraph_chars
        self._wrappers = wrappers
        self._title_depth = self._lost_chars = 0
        self._open = [Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._plain_chars = self._elements = self._least_depth = 0
        self._shared_depth: int | None = None
        self._current = Element()

    def read(self, html: str) -> list[Line]:
        # Treat unknown marked sections as comments, as browsers do. HTMLParser may otherwise raise an error.
        self.feed(html.replace("<![", "<!_["))
        self.close()
        self.end_line()
        return self.lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close_last()
        elif tag == "br":
            self._pieces.append(" ")
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_tags[tag] and self._close_last() != tag:
            pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.block == "h1":
            self._title_depth = len(self._open)
        if element.excluded or element.furniture:
            if self._title_depth and element.block == "p" and not element.in_link:
                self._note_lost(data)
            return
        self._pieces.append(data)
        if num_chars := len(data.strip()):
            if self._shared_depth is None:
                self._shared_depth = self._least_depth
            self._current, self._least_depth = element, len(self._open)
            self._plain_chars += 0 if element.in_link else num_chars

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    min(self._plain_chars, len(text)),
                    self._current,
                    self._shared_depth,
                )
            )
        self._pieces, self._plain_chars, self._lost_chars, self._shared_depth = (
            [],
            0,
            0,
            None,
        )

    def _note_lost(self, data: str) -> None:
        self._lost_chars += len(data.strip())
        if self._lost_chars >= self._paragraph_chars:
            for depth in reversed(range(self._title_depth)):
                if self._open[depth].number in self.around_lost_text:
                    break
                self.around_lost_text.add(self._open[depth].number)

    def _close_last(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        self._title_depth = min(self._title_depth, len(self._open))
        return tag

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        self._elements += 1
        is_wrapper = self._elements in self._wrappers
        hints = _get_section_hints(tag, attrs, parent)
        non_article_hints = (
            hints - _WRAPPER_WORDS if is_wrapper else hints
        ) & _NON_ARTICLE_WORDS
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
        is_main = tag == "main" or attrs.get("role") == "main"
        is_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
            is_wrapper and tag == "form"
        )
        section_types = (
            non_article_hints | {tag} if is_boilerplate_tag else non_article_hints
        )
        belongs_to_article = not parent.furniture and bool(
            parent.emphasis or hints & _ARTICLE_WORDS
        )
        in_header = section_types <= {"header"} and (
            parent.in_header or bool(section_types) and belongs_to_article
        )
        is_boilerplate = parent.furniture or bool(section_types)
        if is_article or is_main:
            # The whole page may be nested in a form, or in a wrapper named after its sidebar.
            is_boilerplate = bool(non_article_hints)
        elif (tag == "h1" and parent.emphasis) or (tag in _HEADING_TAGS and in_header):
            is_boilerplate = False
        return Element(
            tag=tag,
            number=self._elements,
            excluded=parent.excluded
            or is_hidden
            or tag in _NON_CONTENT_TAGS
            or not non_article_hints.isdisjoint(_SECONDARY_CONTENT_WORDS),
            furniture=is_boilerplate,
            enclosed=parent.enclosed or (is_article and parent.furniture),
            in_header=in_header,
            in_code=parent.in_code or tag in _CODE_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attrs),
            emphasis=max(parent.emphasis, is_article * _IN_ARTICLE, is_main * _IN_MAIN),
            article=parent.article or is_article * self._elements,
            block=tag if tag in _BLOCK_TAGS else parent.block,
            box=parent.inner_box if tag in _BLOCK_TAGS else parent.box,
            inner_box=self._elements if tag in _CONTAINER_TAGS else parent.inner_box,
            box_depth=(
                len(self._open) + 1 if tag in _CONTAINER_TAGS else parent.box_depth
            ),
        )


def _get_section_hints(
    tag: str, attrs: dict[str, str | None], parent: Element
) -> set[str]:
    """Return the class, itemprop, role and id keywords that indicate which page section an element is.

    Syntax-highlighting spans are ignored, as is "header" on the header of an article's table. So is a heading id
    such as "side-effects", which only repeats the heading text as a link anchor.
    """
    is_highlight_span = parent.in_code and tag == "span"
    if not attrs or tag in ("html", "body") or is_highlight_span:
        return set()
    hints = _tokenize_names(
        " ".join(attrs.get(key) or "" for key in ("class", "itemprop", "role"))
    )
    id_hints = _tokenize_names(attrs.get("id") or "")
    if (
        id_hints <= _NON_ARTICLE_WORDS
        or (tag if tag in _BLOCK_TAGS else parent.block) not in _HEADING_TAGS
    ):
        hints |= id_hints
    return (
        hints - {"header"} if parent.emphasis and tag in _TABLE_HEADER_TAGS else hints
    )


def _tokenize_names(names: str) -> set[str]:
    words = set()
    for name in names.split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if parts.isdisjoint(_LAYOUT_WORDS):
            words |= parts
    return words
