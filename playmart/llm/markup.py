"""Parse possibly malformed HTML into lines of text, each linked to its enclosing element."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# HTML tags, grouped by how they affect text flow.
RAW_TEXT_TAGS = set("script style title textarea noscript iframe xmp".split())
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p li dt dd ul ol dl pre blockquote table thead tbody tfoot tr td th "
    "caption figure figcaption address summary details hr".split()
)
BOILERPLATE_TAGS = set("nav aside footer menu dialog".split())
LAYOUT_TAGS = BOILERPLATE_TAGS | set(
    "html body div section article main center fieldset header form".split()
)
CONTROL_TAGS = set("button select label svg canvas template object audio video".split())
BLOCK_TAGS = PARAGRAPH_TAGS | LAYOUT_TAGS
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = set("p li dt dd td th tr a".split())

# Keywords in class, id and role attributes that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar "
    "masthead footer contentinfo sidebar aside complementary widget related recommended "
    "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup "
    "login search share sharing social comment comments reply replies respond copyright".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)
         (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier and taxonomy classes (e.g. "has-sidebar") don't describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element with context inherited from its ancestors.

    `block` is the nearest block tag and `box` the nearest layout element, including this element.
    `doubt` is a boilerplate score: 1 if the tag or attributes suggest boilerplate, and 2 if the tag
    is in `BOILERPLATE_TAGS`. Elements with the same tags and classes up to the root share a `path`.
    """

    name: str
    parent: "Element | None" = None
    block: str = ""
    box: "Element | None" = None
    article: "Element | None" = None
    path: int = 0
    doubt: int = 0
    in_content: bool = False
    in_link: bool = False
    hidden: bool = False


@dataclass(eq=False)
class Line:
    """The text of a block. `linked` is the number of characters inside links."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def parse_page(page: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements, with parents before their children."""
    current = Element("page")
    current.box = current
    elements, lines, open_tags = [current], [], Counter()
    line = None

    def close_element(name: str) -> None:
        nonlocal current
        while open_tags[name]:
            closed, current = current, current.parent
            open_tags[closed.name] -= 1
            if closed.name == name:
                return

    for text, name, is_end_tag, attributes in _tokenise_html(page):
        if not current.hidden and (line or text.strip()):
            if line is None:
                lines.append(line := Line(current))
            line.parts.append(text)
            line.linked += len(text.strip()) * current.in_link
        if name == "br" and line:
            # A single <br> is whitespace; two in a row end the paragraph.
            is_double_break = line.parts[-2:-1] == ["\n"] and not text.strip()
            line.parts.append("\n")
            line = None if is_double_break else line
        if name in BLOCK_TAGS and not current.hidden:
            line = None
        if is_end_tag:
            close_element(name)
        elif (
            name
            and name not in VOID_TAGS
            and not (name == "svg" and attributes.endswith("/"))
        ):
            if (
                name in IMPLICITLY_CLOSED_TAGS
                and current.name == name
                or name in BLOCK_TAGS
                and open_tags["p"]
            ):
                close_element(name if current.name == name else "p")
            current = _create_element(name, attributes, current)
            elements.append(current)
            open_tags[name] += 1
    for line in lines:
        line.text = " ".join(
            html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", "".join(line.parts))).split()
        )
    return [line for line in lines if line.text], elements


def _create_element(name: str, raw_attributes: str, parent: Element) -> Element:
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    labels = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    words = {
        word.lower() for word in _NAME_PART.findall(_MODIFIER_CLASS.sub("", labels))
    }
    has_boilerplate_keyword = bool(words & BOILERPLATE_KEYWORDS) and name not in (
        "html",
        "body",
        *HEADING_TAGS,
    )
    is_page_header = not parent.in_content and (name == "header" or "header" in words)
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    tag_and_role = (name, attributes.get("role"))
    element = Element(
        name,
        parent,
        block=name if name in BLOCK_TAGS else parent.block,
        path=hash((parent.path, name, attributes.get("class", ""))),
        doubt=(
            2
            if name in BOILERPLATE_TAGS
            else int(has_boilerplate_keyword or is_page_header or name == "form")
        ),
        in_content=parent.in_content
        or "article" in tag_and_role
        or "main" in tag_and_role,
        in_link=parent.in_link
        and name not in BLOCK_TAGS
        or name == "a"
        and "href" in attributes,
        hidden=parent.hidden or is_hidden or name in CONTROL_TAGS,
    )
    element.box = element if name in LAYOUT_TAGS else parent.box
    element.article = element if "article" in tag_and_role else parent.article
    return element


def _tokenise_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name, is end tag, raw attributes) for each tag."""
    position = 0
    while tag := _MARKUP.search(page, position):
        text = page[position : tag.start()]
        position = tag.end()
        name = (tag["name"] or "").lower()
        if name in RAW_TEXT_TAGS:
            if not tag["end"]:
                end_tag = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(
                    page, position
                )
                position = end_tag.start() if end_tag else len(page)
            name = ""
        yield text, name, bool(name and tag["end"]), tag["attributes"] or ""
    yield page[position:], "", False, ""
