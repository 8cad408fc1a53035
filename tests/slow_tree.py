"""A slow, independent element-tree builder on Python's html.parser, used to check the fast reader."""

from html.parser import HTMLParser

from shelfline.functions.markup import RAW_TEXT_TAGS, VOID_TAGS


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []


class SlowTree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]
        self.elements = []
        self.text_break = False

    def _open(self, tag, attrs):
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        el = Node(tag, values, self.stack[-1])
        self.stack[-1].children.append(el)
        self.elements.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.tag in RAW_TEXT_TAGS:
            return
        kids = parent.children
        if kids and isinstance(kids[-1], str) and not self.text_break:
            kids[-1] += data
        else:
            kids.append(data)
        self.text_break = False

    def handle_comment(self, data):
        self.text_break = True


def slow_tree(html):
    t = SlowTree()
    t.feed(html)
    t.close()
    return t


def shape(tree):
    """Comparable form: per element its tag, attributes, parent position and children."""
    index = {id(e): i for i, e in enumerate(tree.elements)}
    out = []
    for e in tree.elements:
        kids = [c if isinstance(c, str) else ("el", index[id(c)]) for c in e.children]
        out.append((e.tag, sorted(e.attrs.items()), index.get(id(e.parent), -1), kids))
    return out
