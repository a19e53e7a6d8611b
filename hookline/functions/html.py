"""Reducing one HTML page to its title, text, forms and iframes.

This is the one per-row Python helper in the feature pipeline: tokenizing
HTML (comments, script and style bodies, three quoting styles, ``>`` inside
quotes, entities, unclosed forms) is a stateful scan that SQL expressions
cannot express faithfully.  It runs inside ``mapInArrow`` on Arrow batches,
so Spark partitions the pages and the output is a compact struct that all
page features are then computed from in the JVM.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa

PAGE_SCHEMA = (
    "title string, text string, "
    "forms array<struct<action:string,inputs:array<struct<type:string,name:string,id:string>>>>, "
    "iframes array<struct<style:string,width:string,height:string>>"
)



def _record(*names: str) -> pa.DataType:
    return pa.struct([(name, pa.string()) for name in names])


# The same columns as Arrow types.
PAGE_TYPES = {
    "title": pa.string(), "text": pa.string(),
    "forms": pa.list_(pa.struct([("action", pa.string()), ("inputs", pa.list_(_record("type", "name", "id")))])),
    "iframes": pa.list_(_record("style", "width", "height")),
}

_RAW_TEXT = ("script", "style")


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[str] = []
        self.buf: list[str] = []
        self.raw_text: str | None = None
        self.title: str | None = None
        self.title_buf: list[str] | None = None
        self.title_done = False
        self.forms: list[dict] = []
        self.open_forms: list[int] = []
        self.iframes: list[dict] = []

    def _flush(self) -> None:
        if self.buf:
            text = "".join(self.buf)
            self.buf = []
            if text:
                self.nodes.append(text)

    def handle_starttag(self, tag, attrs):
        self._flush()
        values = {}
        for key, value in attrs:
            values[key] = value or ""  # an attribute without a value is there, but empty
        if tag in _RAW_TEXT:
            self.raw_text = tag
        elif tag == "title" and not self.title_done and self.title_buf is None:
            self.title_buf = []
        elif tag == "form":
            self.forms.append({"action": values.get("action"), "inputs": []})
            self.open_forms.append(len(self.forms) - 1)
        elif tag == "input":
            item = {"type": values.get("type"), "name": values.get("name"), "id": values.get("id")}
            for index in self.open_forms:
                self.forms[index]["inputs"].append(item)
        elif tag == "iframe":
            self.iframes.append({"style": values.get("style"), "width": values.get("width"),
                                 "height": values.get("height")})

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in _RAW_TEXT:
            self.raw_text = None
        elif tag == "form" and self.open_forms:
            self.open_forms.pop()
        elif tag == "title" and self.title_buf is not None:
            self._end_title()

    def _end_title(self) -> None:
        self.title = "".join(self.title_buf or [])
        self.title_buf = None
        self.title_done = True

    def handle_endtag(self, tag):
        self._flush()
        if tag in _RAW_TEXT:
            self.raw_text = None
        elif tag == "form" and self.open_forms:
            self.open_forms.pop()
        elif tag == "title" and self.title_buf is not None:
            self._end_title()

    def handle_data(self, data):
        if self.raw_text is not None:
            return
        self.buf.append(data)
        if self.title_buf is not None:
            self.title_buf.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()


def parse_page(html: str | None) -> dict:
    """Title, visible text (nodes joined by one space), forms and iframes of a page."""
    if html is None:
        return {"title": None, "text": None, "forms": None, "iframes": None}
    parser = _PageParser()
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        pass
    parser._flush()
    if parser.title_buf is not None:
        parser._end_title()
    return {"title": parser.title, "text": " ".join(parser.nodes),
            "forms": parser.forms, "iframes": parser.iframes}
