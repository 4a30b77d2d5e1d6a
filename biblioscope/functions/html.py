"""Pulling raw strings out of stored HTML pages.

Spark has no HTML parser (``xpath`` throws on ordinary HTML), so this is the
one step that runs Python: the standard library's tokenizer builds a small
element tree per page inside an Arrow-batched pandas UDF, and only the raw
text nodes and attributes the extractors need are returned.  Every rule
applied to those strings afterwards (trimming, year patterns, defaults, link
rewriting) is a native Spark expression.

Tree building follows the usual HTML recovery rules closely enough for
search-result markup: void elements never nest, a new block element closes an
open paragraph, a new ``li`` closes the open one, stray end tags are ignored,
``script``/``style`` content is text rather than markup, entities are decoded
and a truncated page keeps whatever was open when it ended.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table ul".split())
RAW_TEXT = frozenset(("script", "style"))


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.classes = frozenset((attrs.get("class") or "").split())

    def texts(self) -> list[str]:
        """Direct text nodes, in order."""
        return [c for c in self.children if isinstance(c, str)]

    def all_text(self) -> str:
        """All text inside the element, child elements included, in order."""
        out = []
        for c in self.children:
            out.append(c if isinstance(c, str) else c.all_text())
        return "".join(out)

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            n = stack.pop()
            yield n
            stack.extend(c for c in reversed(n.children) if isinstance(c, Node))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root
        self._text_open = False

    def _open_tags(self):
        n = self.cur
        while n is not None and n is not self.root:
            yield n
            n = n.parent

    def _close(self, tag: str, stop_at: frozenset = frozenset()) -> bool:
        for n in self._open_tags():
            if n.tag == tag:
                self.cur = n.parent
                return True
            if n.tag in stop_at:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        self._text_open = False
        if tag in CLOSES_P:
            self._close("p", frozenset(("div", "li", "td", "th", "section", "article", "body")))
        if tag == "li":
            self._close("li", frozenset(("ul", "ol")))
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.cur.tag == tag:
            self.cur = self.cur.parent

    def handle_endtag(self, tag):
        self._text_open = False
        if tag not in VOID:
            self._close(tag)

    def handle_data(self, data):
        if self.cur.tag in RAW_TEXT:
            return
        if self._text_open and self.cur.children and isinstance(self.cur.children[-1], str):
            self.cur.children[-1] += data
        else:
            self.cur.children.append(data)
            self._text_open = True

    def handle_comment(self, data):
        self._text_open = False


#: A tag that the end of a cut page leaves open.
UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")


def parse(html: str | None) -> Node:
    b = _TreeBuilder()
    if html:
        try:
            b.feed(UNFINISHED_TAG.sub("", html))
            b.close()
        except Exception:  # malformed input keeps what was built so far
            pass
    return b.root


def _first(nodes, pred):
    for n in nodes:
        if pred(n):
            return n
    return None


def listing_entries(html: str | None, all_text: bool = False) -> list[dict]:
    """Raw fields of every ``li.arxiv-result`` entry, in document order.

    By default an element's text is its direct text nodes, as the crawler
    read them, so inline markup cuts a title short.  With ``all_text`` each
    element contributes its whole text instead, child elements included.
    """
    def texts(n: Node) -> list[str]:
        return [n.all_text()] if all_text else n.texts()

    root = parse(html)
    out = []
    for li in root.iter():
        if li.tag != "li" or "arxiv-result" not in li.classes:
            continue
        desc = list(li.iter())
        lt = _first(desc, lambda n: n.tag == "p" and "list-title" in n.classes)
        link = _first(lt.iter(), lambda n: n.tag == "a") if lt is not None else None
        title_p = _first(desc, lambda n: n.tag == "p" and {"title", "is-5"} <= n.classes)
        date_p = _first(desc, lambda n: n.tag == "p" and "is-size-7" in n.classes)
        names, seen = [], set()
        for p in desc:
            if p.tag == "p" and "authors" in p.classes:
                for a in p.iter():
                    if a.tag == "a" and id(a) not in seen:
                        seen.add(id(a))
                        names.extend(texts(a))
        title_nodes = texts(title_p) if title_p is not None else []
        date_nodes = texts(date_p) if date_p is not None else []
        out.append({
            "href": link.attrs.get("href") if link is not None else None,
            "author_links": len(seen),
            "title_node": title_nodes[0] if title_nodes else None,
            "date_node": date_nodes[0] if date_nodes else None,
            "names": names,
            "full_nodes": [t for n in desc if n.tag == "span" and "abstract-full" in n.classes
                           for t in texts(n)],
            "short_nodes": [t for n in desc if n.tag == "span" and "abstract-short" in n.classes
                            for t in texts(n)],
        })
    return out


def detail_fields(html: str | None) -> dict:
    """Raw link and title strings of a digital-library page."""
    root = parse(html)
    nodes = list(root.iter())
    h2_links, all_links, h1_text, doc_title = [], [], None, None
    for n in nodes:
        if n.tag == "a" and "href" in n.attrs:
            all_links.append(n.attrs["href"])
        elif n.tag == "h2":
            h2_links.extend(a.attrs["href"] for a in n.iter() if a.tag == "a" and "href" in a.attrs)
        elif n.tag == "h1" and h1_text is None:
            t = n.texts()
            if t:
                h1_text = t[0]
        if doc_title is None and "document-title" in n.classes:
            for s in n.iter():
                if s.tag == "span" and s.texts():
                    doc_title = s.texts()[0]
                    break
    return {"h2_links": h2_links, "all_links": all_links, "h1_text": h1_text,
            "doc_title_text": doc_title}
