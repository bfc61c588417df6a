"""Plain-Python statements of the rules, used as brute-force references."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

STRIP = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def canonical(raw: str) -> dict:
    s = raw.strip()
    space = " " in s
    d = s.replace(" ", "-")
    cut = d.count("-") >= 2
    code = "-".join(d.split("-")[:2]) if cut else d
    return {"code": code, "space_replaced": space, "cut": cut,
            "letters_only": code.isalpha(), "too_short": len(code) < 6}


def clean(x) -> str:
    return re.sub("[^a-z0-9]", "", (x or "").lower())


def boundary(text: str, word: str) -> bool:
    return re.search(r"\b" + re.escape(word) + r"\b", text) is not None


def netloc(url) -> str:
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", url or "")
    return m.group(1) if m else ""


def www(h: str) -> str:
    return h if h.startswith("www.") else "www." + h


def greedy(edges: list[tuple[str, str, int]], max_rounds=None) -> list[tuple[str, int]]:
    carries: dict[str, set] = {}
    first: dict[str, int] = {}
    for h, c, p in edges:
        carries.setdefault(h, set()).add(c)
        first[h] = min(first.get(h, p), p)
    covered: set = set()
    out = []
    while max_rounds is None or len(out) < max_rounds:
        best = None
        for h in carries:
            if any(h == o for o, _ in out):
                continue
            n = len(carries[h] - covered)
            key = (-n, first[h], h)
            if best is None or key < best[0]:
                best = (key, h, n)
        if best is None or best[2] == 0:
            break
        out.append((best[1], best[2]))
        covered |= carries[best[1]]
    return out


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.metas, self.imgs, self.h1 = [], [], None
        self._in_h1 = 0
        self._pieces = []

    def handle_starttag(self, tag, attrs):
        a = {}
        for k, v in attrs:
            a.setdefault(k, v)
        if tag == "meta":
            self.metas.append(a)
        elif tag == "img":
            self.imgs.append(a)
        elif tag == "h1" and self.h1 is None and not self._in_h1:
            self._in_h1 = 1

    def handle_endtag(self, tag):
        if tag == "h1" and self._in_h1:
            self._in_h1 = 0
            self.h1 = "".join(p.strip() for p in self._pieces)

    def handle_data(self, data):
        if self._in_h1:
            self._pieces.append(data)


def page_model(url: str, html: str) -> dict:
    p = _Page()
    p.feed(html)
    p.close()
    if p._in_h1 and p.h1 is None:
        p.h1 = "".join(x.strip() for x in p._pieces)

    def meta(prop):
        for m in p.metas:
            if m.get("property") == prop:
                return (m.get("content") or "").strip()
        return ""

    title = meta("og:title")
    name = title if title else (p.h1 or "")
    cands = []
    for i, a in enumerate(p.imgs):
        src = a.get("src") or ""
        src = urljoin(url, src) if src else (a.get("data-src") or "")
        ok = (src != "" and not src.startswith("data:")
              and not any(h in src for h in ("facebook.com", "google.", "gstatic.com", "twitter.com", "doubleclick.net"))
              and re.search(r"\.(jpe?g|png|webp)(\?|$)", src, re.I) is not None)
        if ok:
            cands.append((i, src))
    return {"name": name, "og_image": meta("og:image"), "candidates": cands}
