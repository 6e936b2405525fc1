"""A forgiving HTML reader that keeps what text extraction needs."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>|[^<]+|<",
    re.DOTALL)
_MARKS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
BLOCK = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
                  "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p "
                  "pre section summary table tbody td tfoot th thead tr ul".split())
#: Open elements that a new element of the same line ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPE = frozenset("ul ol dl table select body html article main section div".split())


class Element:
    """An element: its tag, its class, id and role as one text, and its children in order."""

    __slots__ = ("tag", "marks", "hidden", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.children: list[Element | str] = []
        self.marks = " ".join(a or b or c for _, a, b, c in _MARKS.findall(attributes)).lower() if attributes else ""
        self.hidden = bool(attributes) and bool(_HIDDEN.search(attributes))

    def elements(self) -> Iterator[Element]:
        """This element and all below it, in page order."""
        waiting = [self]
        while waiting:
            element = waiting.pop()
            yield element
            waiting += [c for c in reversed(element.children) if isinstance(c, Element)]


def parse(page: str) -> Element:
    """The tree of a page; missing and crossed end tags are put right as browsers do."""
    root = Element("html")
    stack = [root]
    at, lower = 0, None
    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        if token[2] is None:
            if not token[0].startswith("<") or token[0] == "<":
                stack[-1].children.append(html.unescape(token[0]))
            continue
        tag = token[2].lower()
        if token[1]:
            if any(e.tag == tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag == "html":
            continue
        if tag in BLOCK:
            _end(stack, {"p"})
        if tag in _ENDS:
            _end(stack, _ENDS[tag])
        element = Element(tag, token[3])
        stack[-1].children.append(element)
        if tag in RAW:
            lower = lower if lower is not None else page.lower()
            end = lower.find(f"</{tag}", at) if len(lower) == len(page) else page.find(f"</{tag}", at)
            at = len(page) if end < 0 else end
        elif tag not in VOID:
            stack.append(element)
    return root


def _end(stack: list[Element], tags: set[str]) -> None:
    """Close the innermost open element of ``tags``, unless a container lies between."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in _SCOPE:
            return
