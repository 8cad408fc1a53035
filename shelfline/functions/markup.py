"""Reading captured HTML: a small element tree and the fixed lookups the catalog needs.

This is the only per-row Python in the library. It runs inside Arrow-batched
``mapInArrow`` tasks (see ``shelfline.operators.passes``); everything that
follows a lookup (price assembly, fact keys, map folding, JSON keys, URL
resolution) is done with native Spark column expressions.

Reading rules:

* tag and attribute names ignore case; character entities are decoded in
  text and attribute values;
* ``script`` and ``style`` content and comments are neither elements nor text;
* void elements have no children; an end tag closes the most recent open
  element of that name together with everything opened inside it, and an end
  tag with no open element of that name is ignored (so unclosed elements end
  with their parent);
* class matching uses whitespace-separated tokens, case-sensitive;
* "node text" strips every descendant text node (``str.strip``) and joins the
  pieces with no separator: ``<b>Slim</b> Fit`` reads ``SlimFit``.
"""

from __future__ import annotations

import json
import re
from html import unescape

# HTML void elements: they never hold children.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose content is raw text, never markup or readable text.
RAW_TEXT_TAGS = frozenset(("script", "style"))


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        cls = attrs.get("class")
        self.classes = frozenset(cls.split()) if cls else _NO_CLASSES

    def get(self, name: str):
        return self.attrs.get(name)


_NO_CLASSES = frozenset()


class _Tree:
    """Tree under construction: open-element stack, document-order element list."""

    __slots__ = ("root", "stack", "elements", "text_break", "target")

    def __init__(self):
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.elements: list[Element] = []
        # A comment ends a text node even though it is dropped.
        self.text_break = False
        self.target = None

    def start(self, tag: str, attrs: dict, self_closing: bool) -> Element:
        parent = self.stack[-1]
        el = Element(tag, attrs, parent)
        parent.children.append(el)
        self.elements.append(el)
        if not self_closing and tag not in VOID_TAGS:
            self.stack.append(el)
        return el

    def end(self, tag: str) -> None:
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                del stack[i:]
                return

    def data(self, text: str) -> None:
        parent = self.stack[-1]
        if parent.tag in RAW_TEXT_TAGS:
            return
        kids = parent.children
        if kids and not self.text_break and isinstance(kids[-1], str):
            kids[-1] = kids[-1] + text
        else:
            kids.append(text)
        self.text_break = False


# Start tag: name, then attribute text up to the first '>' outside quotes. Only a '=' opens a quote.
_START_TAG = re.compile(r"""<([a-zA-Z][^\t\n\r\f />\x00]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>""")
_END_TAG = re.compile(r"</([a-zA-Z][^\t\n\r\f />\x00]*)[^>]*>")
_ATTR = re.compile(r"""((?<=['"\s/])[^\s/>][^\s/=>]*)(?:\s*=+\s*('[^']*'|"[^"]*"|(?!['"])[^>\s]*))?""")
_RAW_END = {t: re.compile(r"</%s(?=[\t\n\r\f />])" % t, re.I) for t in RAW_TEXT_TAGS}


def _attrs(html: str, start: int, stop: int) -> dict:
    values = {}
    for name, value in _ATTR.findall(html, start, stop):
        if not value:
            value = ""
        else:
            q = value[0]
            if (q == '"' or q == "'") and len(value) >= 2 and value[-1] == q:
                value = value[1:-1]
            if "&" in value:
                value = unescape(value)
        values[name.lower()] = value
    return values


def parse(html: str, stop_at_id: str | None = None) -> _Tree:
    """Build the element tree of ``html`` with the reading rules above.

    With ``stop_at_id``, reading stops as soon as the first element with that
    id is complete (closed, or void); ``tree.target`` is that element.
    """
    tree = _Tree()
    target = None
    target_depth = 0
    stack = tree.stack
    elements = tree.elements
    n = len(html)
    i = 0
    last_close = html.rfind(">")
    find = html.find
    start_tag = _START_TAG.match
    end_tag = _END_TAG.match
    void, raw = VOID_TAGS, RAW_TEXT_TAGS
    while i < n:
        j = find("<", i)
        if j < 0:
            text = html[i:]
            tree.data(unescape(text) if "&" in text else text)
            break
        if j > i:
            text = html[i:j]
            tree.data(unescape(text) if "&" in text else text)
        c = html[j + 1:j + 2]
        if c == "/":
            m = end_tag(html, j)
            if m is not None:
                tag = m.group(1).lower()
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].tag == tag:
                        del stack[k:]
                        break
                i = m.end()
                if target is not None and len(stack) < target_depth:
                    break
                continue
            k = find(">", j)
            if k < 0:
                tree.data(html[j:])
                break
            i = k + 1
            continue
        if c == "!":
            if html.startswith("<!--", j):
                k = find("-->", j + 4)
                tree.text_break = True
                i = n if k < 0 else k + 3
            else:
                k = find(">", j)
                i = n if k < 0 else k + 1
            continue
        if c == "?":
            k = find(">", j)
            i = n if k < 0 else k + 1
            continue
        m = start_tag(html, j) if j < last_close and c.isascii() and c.isalpha() else None
        if m is None:
            tree.data("<")
            i = j + 1
            continue
        tag = m.group(1).lower()
        a_start, a_stop = m.span(2)
        if a_stop > a_start:
            self_closing = html[a_stop - 1] == "/"
            attrs = _attrs(html, a_start, a_stop)
        else:
            self_closing = False
            attrs = {}
        parent = stack[-1]
        el = Element(tag, attrs, parent)
        parent.children.append(el)
        elements.append(el)
        i = m.end()
        opens = not self_closing and tag not in void
        if stop_at_id is not None and target is None and attrs.get("id") == stop_at_id:
            target = el
            if not opens:
                break
            target_depth = len(stack) + 1
        if opens:
            stack.append(el)
            if tag in raw:
                r = _RAW_END[tag].search(html, i)
                i = n if r is None else r.start()
    tree.target = target
    return tree


def node_text(el: Element) -> str:
    """Every descendant text node stripped, joined with no separator."""
    parts: list[str] = []
    todo = [el]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            s = node.strip()
            if s:
                parts.append(s)
        elif node.tag not in RAW_TEXT_TAGS:
            todo.extend(reversed(node.children))
    return "".join(parts)


def raw_text(el: Element) -> str:
    """All descendant text, unstripped (used for 'contains' tests)."""
    parts: list[str] = []
    todo = [el]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag not in RAW_TEXT_TAGS:
            todo.extend(reversed(node.children))
    return "".join(parts)


def collapsed_text(el: Element) -> str:
    """All descendant text with whitespace runs collapsed to one space, trimmed."""
    return " ".join(raw_text(el).split())


def descendants(el: Element):
    todo = list(reversed(el.children))
    while todo:
        node = todo.pop()
        if isinstance(node, Element):
            yield node
            todo.extend(reversed(node.children))


def _first(elements, pred):
    for el in elements:
        if pred(el):
            return el
    return None


def _buttons(elements) -> list:
    """Buttons whose class attribute mentions 'a-button-text' (interstitial candidates)."""
    out = []
    for el in elements:
        if el.tag == "button":
            cls = el.attrs.get("class")
            if cls is not None and "a-button-text" in cls:
                out.append({"css_class": cls, "text": collapsed_text(el), "alt": el.attrs.get("alt")})
    return out


def read_listing(html: str) -> dict:
    """Result anchors (href per anchor, None when absent), next-link flag and buttons."""
    tree = parse(html)
    hrefs = []
    has_next = False
    for el in tree.elements:
        if el.tag != "a":
            continue
        cls = el.classes
        if "a-link-normal" in cls and "s-no-outline" in cls:
            hrefs.append(el.attrs.get("href"))
        if "s-pagination-next" in cls and "s-pagination-disabled" not in cls:
            has_next = True
    return {"hrefs": hrefs, "has_next": has_next, "buttons": _buttons(tree.elements)}


def read_links(html: str) -> dict:
    """The hrefs of all links on the page that have one."""
    return {"hrefs": [el.attrs["href"] for el in parse(html).elements if el.tag == "a" and el.attrs.get("href")]}


def _about_list(elements) -> Element | None:
    # First ul that is a later sibling of an h3 whose text contains 'About this item'.
    for el in elements:
        if el.tag != "ul" or el.parent is None:
            continue
        for sib in el.parent.children:
            if sib is el:
                break
            if isinstance(sib, Element) and sib.tag == "h3" and "About this item" in raw_text(sib):
                return el
    # Else the first ul inside an element with id 'feature-bullets'.
    for el in elements:
        if el.tag != "ul":
            continue
        p = el.parent
        while p is not None:
            if p.attrs.get("id") == "feature-bullets":
                return el
            p = p.parent
    return None


def _fact_pairs(elements) -> list:
    pairs = []
    for row in elements:
        if "product-facts-detail" not in row.classes:
            continue
        found = {}
        for side in ("a-col-left", "a-col-right"):
            # First span.a-color-base (document order) under an a-col-* element of the row.
            hit = None
            for d in descendants(row):
                if d.tag == "span" and "a-color-base" in d.classes:
                    p = d.parent
                    while p is not None:
                        if side in p.classes:
                            hit = d
                            break
                        if p is row:
                            break
                        p = p.parent
                    if hit is not None:
                        break
            found[side] = hit
        left, right = found["a-col-left"], found["a-col-right"]
        if left is not None and right is not None:
            pairs.append({"label": node_text(left), "value": node_text(right)})
    return pairs


def _no_constant(name: str):
    raise ValueError(name)


def first_json_key(raw: str | None) -> str | None:
    """First key, in source order, of a JSON object; None for {}, other values and invalid JSON."""
    try:
        value = json.loads(raw or "", parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return next(iter(value), None) if isinstance(value, dict) else None


def read_product(html: str) -> dict:
    """Raw texts and attributes of the fixed product-page targets.

    None means the element (or attribute) is absent; '' means present but empty.
    """
    tree = parse(html)
    els = tree.elements

    def text_of(pred):
        el = _first(els, pred)
        return None if el is None else node_text(el)

    title = text_of(lambda e: e.attrs.get("id") == "productTitle")
    whole = text_of(lambda e: "a-price-whole" in e.classes)
    fraction = text_of(lambda e: "a-price-fraction" in e.classes)
    symbol = text_of(lambda e: "a-price-symbol" in e.classes)
    rating = text_of(lambda e: e.tag == "span" and "a-icon-alt" in e.classes)
    brand = text_of(lambda e: e.attrs.get("id") == "bylineInfo")
    color = text_of(
        lambda e: (e.tag == "span" and "selection" in e.classes)
        or e.attrs.get("id") == "inline-twister-expanded-dimension-text-color_name"
    )
    ul = _about_list(els)
    bullets = None
    if ul is not None:
        bullets = [node_text(d) for d in descendants(ul) if d.tag == "span" and "a-list-item" in d.classes]
    img = _first(els, lambda e: e.attrs.get("id") in ("landingImage", "imgTag"))
    dynamic = None if img is None else img.attrs.get("data-a-dynamic-image")
    return {
        "title_raw": title,
        "price_whole": whole,
        "price_fraction": fraction,
        "price_symbol": symbol,
        "rating_raw": rating,
        "brand_raw": brand,
        "color_raw": color,
        "fact_pairs": _fact_pairs(els),
        "bullets": bullets,
        "list_items": [node_text(e) for e in els if "a-list-item" in e.classes],
        "has_image_el": img is not None,
        "image_hires": None if img is None else img.attrs.get("data-old-hires"),
        "image_src": None if img is None else img.attrs.get("src"),
        "image_dynamic": dynamic,
        "image_dynamic_key": first_json_key(dynamic),
        "buttons": _buttons(els),
    }


def read_title(html: str) -> dict:
    """Node text of the first productTitle element (None if absent), reading no further than it."""
    tree = parse(html, stop_at_id="productTitle")
    return {"title_raw": None if tree.target is None else node_text(tree.target)}


def has_title_element(html: str) -> bool:
    """Whether an element with id 'productTitle' exists, by the same reader as the title itself.

    Without the id's text or a numeric character reference that could spell it, no element has it.
    """
    if "productTitle" not in html and "&#" not in html:
        return False
    return parse(html, stop_at_id="productTitle").target is not None
