"""Review extraction from stored HTML pages, using the standard library's ``html.parser``.

Spark has no HTML parser, so this is the only per-row Python step in the review jobs. It is
a small helper called page by page; everything before and after it is Spark. Each page
is parsed into a flat list of elements (tag, classes, id and descendant text). A selector
cascade then picks the review elements in document order.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Stage A: for each word in order, p elements whose class contains it, else div elements whose
# class contains it, else any element whose id contains it.
STAGE_A_WORDS = ["comment", "review", "feedback", "testimonial"]
# Stage B, used only when stage A finds no element: these tags, each with these exact classes.
STAGE_B_TAGS = ["div", "p", "span"]
STAGE_B_CLASSES = ["review-content", "review-text", "comment-content", "comment-text"]


class _Element:
    __slots__ = ("tag", "classes", "class_text", "id", "start", "end")

    def __init__(self, tag: str, attrs: dict[str, str], start: int):
        self.tag = tag
        self.class_text = attrs.get("class") or ""
        self.classes = self.class_text.split()
        self.id = attrs.get("id") or ""
        self.start = start
        self.end = start


class _Collector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[_Element] = []
        self.stack: list[_Element] = []
        self.chunks: list[str] = []

    def handle_starttag(self, tag, attrs):
        el = _Element(tag, {k: (v or "") for k, v in attrs}, len(self.chunks))
        self.elements.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.elements.append(_Element(tag, {k: (v or "") for k, v in attrs}, len(self.chunks)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                for el in self.stack[i:]:
                    el.end = len(self.chunks)
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.chunks.append(data)

    def finish(self):
        self.close()
        for el in self.stack:
            el.end = len(self.chunks)
        self.stack = []


def _text(c: _Collector, el: _Element) -> str:
    return "".join(c.chunks[el.start:el.end]).strip()


def extract(html: str | None) -> list[str]:
    """Review texts of one page by the selector cascade; blanks dropped, repeats kept once."""
    if not html:
        return []
    c = _Collector()
    try:
        c.feed(html)
        c.finish()
    except Exception:
        return []
    found: list[_Element] = []
    for word in STAGE_A_WORDS:
        sets = (
            [e for e in c.elements if e.tag == "p" and word in e.class_text],
            [e for e in c.elements if e.tag == "div" and word in e.class_text],
            [e for e in c.elements if word in e.id],
        )
        hit = next((s for s in sets if s), None)
        if hit:
            found = hit
            break
    if not found:
        for tag in STAGE_B_TAGS:
            for cls in STAGE_B_CLASSES:
                found.extend(e for e in c.elements if e.tag == tag and cls in e.classes)
    out: list[str] = []
    seen: set[str] = set()
    for e in found:
        t = _text(c, e)
        if t and t not in seen:
            seen.add(t)
            out.append(t)
    return out
