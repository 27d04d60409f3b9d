"""Split an HTML page into text blocks, each annotated with its markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Matches a comment, declaration, or tag as (slash, name, attributes), even if truncated at EOF.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integers with thousands of digits; eight digits already exceed any code point.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# End tag patterns for raw text elements, whose content is neither markup nor article text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _name_set("iframe noembed noframes noscript script style textarea title")
}
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_CONTAINER_TAGS = _name_set(
    "article aside body center div footer form header main nav section td"
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | _name_set(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr html"
        " legend li menu ol p pre summary table tbody tfoot th thead tr ul"
    )
)
# Boilerplate is detected by tag, by ARIA role, or by a word in the class or id.
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer form label menu nav object select svg template video"
)
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb"
    " breadcrumbs comment comments consent cookie cookies copyright disclaimer foot footer gdpr"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies reply share sharing side sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget"
)
# In "has-sidebar" or "category-social", the boilerplate word does not describe the element itself.
_QUALIFIERS = _name_set("category has no tag with without")
_ARTICLE_NAMES = re.compile(
    r"(?i)(?<!\S)(?:article|entry|main|post|story)(?:[-_]*(?:body|content|text))?(?!\S)"
)


class ElementContext(NamedTuple):
    """The markup context inside an open element.

    ``container`` and ``furniture`` are the offsets of the nearest enclosing container and
    boilerplate elements, and ``heading`` is the heading level. Each is 0 outside such an element.
    """

    tag: str = ""
    container: int = 0
    furniture: int = 0
    article: bool = False
    header: bool = False
    heading: int = 0
    link: bool = False


@dataclass(frozen=True)
class Block:
    text: str
    link_density: float
    setting: ElementContext


def _is_boilerplate(tag: str, attributes: dict[str, str], names: str) -> bool:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        return True
    word_sets = (
        {part.lower() for part in _NAME_PARTS.findall(name)} for name in names.split()
    )
    return any(
        words & _BOILERPLATE_WORDS and not words & _QUALIFIERS for words in word_sets
    )


def _enter_element(
    parent: ElementContext, tag: str, raw_attrs: str, position: int
) -> ElementContext:
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    names = "" if tag in ("html", "body") else names
    is_main = "main" in (tag, attributes.get("role"))
    boilerplate_offset = (
        position if _is_boilerplate(tag, attributes, names) else parent.furniture
    )
    return ElementContext(
        tag,
        position if tag in _CONTAINER_TAGS else parent.container,
        0 if is_main else boilerplate_offset,
        parent.article
        or is_main
        or tag == "article"
        or bool(_ARTICLE_NAMES.search(names)),
        not is_main
        and (
            parent.header or tag == "header" or "header" in _NAME_PARTS.findall(names)
        ),
        int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
        parent.link or (tag == "a" and "href" in attributes),
    )


def split_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed.

    Block-level tags and double line breaks end a block. Unclosed and unmatched tags are tolerated.
    Runs in time linear in the length of the page.
    """
    blocks: list[Block] = []
    stack, open_tags = [ElementContext()], Counter()
    runs: list[tuple[str, ElementContext]] = []

    def flush_block() -> None:
        outermost = min(
            (context.furniture for text, context in runs if text.strip()), default=0
        )
        retained = [
            (text, context) for text, context in runs if context.furniture <= outermost
        ]
        if block_text := " ".join("".join(text for text, _ in retained).split()):
            link_chars = sum(
                len(" ".join(text.split()))
                for text, context in retained
                if context.link
            )
            context = next(context for text, context in retained if text.strip())
            blocks.append(Block(block_text, link_chars / len(block_text), context))
        runs.clear()

    def close_element(tag: str) -> None:
        closed = None
        while open_tags[tag] and closed != tag:
            closed = stack.pop().tag
            open_tags[closed] -= 1

    position, last_tag = 0, ""
    while position < len(html):
        match = _MARKUP.search(html, position)
        if text := html[position : match.start() if match else None]:
            runs.append((unescape(_LONG_NUMBER.sub(r"&#\1", text)), stack[-1]))
        if not match:
            break
        position, (closing, tag, raw_attrs) = match.end(), match.groups("")
        tag = tag.lower()
        if runs and (
            tag in _BLOCK_TAGS or (tag == last_tag == "br" and not text.strip())
        ):
            flush_block()
        last_tag = tag
        if tag == "br":
            runs.append((" ", stack[-1]))
        elif closing:
            close_element(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (raw_attrs.endswith("/") and tag != "a")
        ):
            if tag in _BLOCK_TAGS:
                close_element("p")
            if tag == "a" or (
                tag == stack[-1].tag and tag in ("dd", "dt", "li", "td", "th")
            ):
                close_element(tag)
            stack.append(_enter_element(stack[-1], tag, raw_attrs, position))
            open_tags[tag] += 1
    flush_block()
    return blocks
