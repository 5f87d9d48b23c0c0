"""Splitting HTML into its leaf blocks of text, each with the path of elements around it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Elements inside a line of text. All others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without content of their own, and elements whose content is code and not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset({"script", "style"})
# Elements whose own parts stand in a line of text and may close themselves.
DRAWN = frozenset({"math", "svg"})
# An opening tag of the first kind ends an open element of the second kind.
CLOSED_BY = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|[^<]++|<""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_PART = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Block:
    text: str
    path: frozenset[str]
    in_links: int


def _element_names(tag: str, attributes: str) -> frozenset[str]:
    """The tag, and each part of its classes, ID and role with a leading dot."""
    names = {tag}
    for _, value in _NAMES.findall(attributes):
        names.update("." + part for part in _PART.findall(value.lower()))
    return frozenset(names)


def leaf_blocks(html: str) -> list[Block]:
    """Blocks of text in page order, with character references decoded and white space joined.

    Unclosed and crossing tags are repaired roughly as browsers do. Comments and the content
    of scripts and styles are left out; blocks without text do not appear.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = []
    pieces: list[str] = []
    linked = 0
    path = frozenset()

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, path, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close_to(depth: int) -> None:
        nonlocal path
        del stack[depth:]
        path = stack[-1][1] if stack else frozenset()

    at = 0
    while (token := _TOKEN.match(html, at)) is not None:
        at = token.end()
        tag = token["tag"]
        if tag is None:
            piece = token[0]
            if not piece.startswith("<") or piece == "<":
                pieces.append(piece)
                if any(name == "a" for name, _ in stack[-4:]):
                    linked += len(piece)
            continue
        tag = tag.lower()
        if tag in RAW:
            if not token["end"] and not token["attributes"].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            pieces.append(" ")
            continue
        drawn = tag in DRAWN or (not path.isdisjoint(DRAWN) and tag not in ENDS_PARAGRAPH and tag not in CLOSED_BY)
        block = tag not in INLINE and not drawn
        if block:
            flush()
        elif drawn or tag == "br":
            pieces.append(" ")
        if token["end"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    close_to(depth)
                    break
                if not block and not drawn and stack[depth][0] not in INLINE:
                    break
            continue
        ended = CLOSED_BY.get(tag, frozenset()) | ({"p"} if tag in ENDS_PARAGRAPH else frozenset())
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in ended:
                close_to(depth)
                break
            if stack[depth][0] not in INLINE:
                break
        if tag not in VOID and not (drawn and token["attributes"].endswith("/")):
            path = path | _element_names(tag, token["attributes"])
            stack.append((tag, path))
    flush()
    return blocks
