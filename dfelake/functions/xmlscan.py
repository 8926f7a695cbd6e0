"""Structural scan of one XML document: well-formedness and the information node.

Spark's XML reader is lenient (it accepts trailing content after the document
element and cannot search an arbitrary envelope), so the two structural
decisions are made here with the standard-library expat parser, one document
at a time. Everything after that, i.e. reading
the 142 item-table fields, runs in the JVM on the slice located here.

Two things cannot be read from a slice of the text: entities and default
attributes that the document declares at its top, and the fields of a
referenced paper invoice (refNF) in the order they were written. For the few
documents that have either, the information node is written out again with
both resolved.
"""

from __future__ import annotations

import json
import re
import sys
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import types as T
from pyspark.sql.functions import udf

from dfelake.functions.shipping import ship_by_value

STRUCTURE_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("info_element", T.StringType()),
        T.StructField("info_id", T.StringType()),
        T.StructField("info_start", T.IntegerType()),
        T.StructField("info_length", T.IntegerType()),
        T.StructField("info_text", T.StringType()),
    ]
)


_WHITE = " \t\r\n"
_DECLARATION = re.compile(rb"(?:\xef\xbb\xbf)?<\?xml\s[^>]*>")
_FIRST_NAME = re.compile(rb"<([^\s/>]+)")
#: What may hold the look of tags (comments, sections, declarations, instructions), and what has to be written out again.
_UNUSUAL = re.compile(rb"<(?:[!?]|det\s*/?>|refNF[\s/>])")


def _find_info_node(names: list[str], children: list[list[int]], structured: list[bool]) -> int | None:
    """Depth-first, parent before children, same-named siblings visited together.

    A node matches when exactly one child is named ide and that child has
    child elements or attributes.
    """
    if not names:
        return None
    pending = [0]
    while pending:
        node = pending.pop()
        kids = children[node]
        ide = [c for c in kids if names[c] == "ide"]
        if len(ide) == 1 and structured[ide[0]]:
            return node
        if kids:
            groups: dict[str, list[int]] = {}
            for c in kids:
                groups.setdefault(names[c], []).append(c)
            ordered = [c for members in groups.values() for c in members]
            pending.extend(reversed(ordered))
    return None


def write_element(data: bytes, wanted: int) -> str:
    """Element number ``wanted`` (from 0, in document order) as text that needs no declarations.

    Declared entities and default attributes are filled in. The children of
    a refNF become its text: a JSON object of names and texts, in order. An
    empty det right below the element is left out.
    """
    parts: list[str] = []
    open_names: list[str] = []
    number = -1
    fields: dict[str, str] | None = None
    item_at = 0

    def start(name, attrs):
        nonlocal number, fields, item_at
        number += 1
        if not open_names and number != wanted:
            return
        open_names.append(name)
        if len(open_names) == 2:
            item_at = len(parts)
        if fields is None:
            parts.append("<" + name + "".join(f" {k}={quoteattr(v)}" for k, v in attrs.items()) + ">")
            if name == "refNF":
                fields = {}
        elif open_names[-2] == "refNF":
            fields[name] = ""

    def characters(value):
        if fields is None:
            if open_names:
                parts.append(escape(value, {"\r": "&#13;"}))
        elif open_names[-2] == "refNF":
            fields[open_names[-1]] += value

    def end(name):
        nonlocal fields
        if not open_names:
            return
        open_names.pop()
        if fields is not None and name == "refNF":
            texts = {k: v.strip() for k, v in fields.items()}
            parts.append(escape(json.dumps(texts, ensure_ascii=False, separators=(",", ":"))))
            fields = None
        if fields is None:
            parts.append(f"</{name}>")
        if len(open_names) == 1 and name == "det" and parts[item_at] == "<det>":
            if not "".join(parts[item_at + 1 : -1]).replace("&#13;", "").strip(_WHITE):
                del parts[item_at:]

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = characters
    parser.Parse(data, True)
    return "".join(parts)


def _quick_scan(data: bytes) -> tuple[str, str, str | None, int, int] | None:
    """Root, information node, its Id and its first and last byte, where a well-formed document's only ide tells them.

    Most documents are like that, and no handler is called for their many
    elements. None for all others, which take the full search.
    """
    declared = _DECLARATION.match(data)
    body = declared.end() if declared else 0
    ide = data.find(b"<ide>", body)
    if ide < 0 or data.count(b"<ide", body) > 1 or data.startswith(b"/", data.find(b"<", ide + 1) + 1):
        return None
    if _UNUSUAL.search(data, body):
        return None
    begin = data.rfind(b"<", body, ide)
    if begin < 0 or data.startswith(b"/", begin + 1):
        return None
    opened: list[tuple[str, dict[str, str]]] = []
    closed: list[str] = []
    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = lambda name, attrs: opened.append((name, attrs))
    parser.EndElementHandler = closed.append
    try:
        parser.Parse(data[begin:ide], False)
    except expat.ExpatError:
        return None
    if closed or not opened:
        return None
    name, attrs = opened[0]
    tag = name.encode("utf-8")
    end = data.find(b"</" + tag, ide)
    if data.find(b"<" + tag, begin + 1, end) >= 0:
        return None
    root = _FIRST_NAME.search(data, body).group(1).decode("utf-8")
    return root, name, attrs.get("Id"), begin, data.index(b">", end) + 1


def scan_document(text: str | None) -> tuple:
    """(status, root, error, found, info_element, info_id, info_start, info_length, info_text).

    info_start is the 0-based code-point offset of the information node's
    start tag in ``text`` and info_length its length in code points, so the
    JVM can cut the element out with ``substring``. info_text is the element
    written out again where the slice alone would not do, else None.
    """
    if text is None:
        return (None,) * 9
    data = text.encode("utf-8")
    try:
        expat.ParserCreate("utf-8").Parse(data, True)
    except expat.ExpatError as exc:
        return ("malformed", None, str(exc), None, None, None, None, None, None)
    if found := _quick_scan(data):
        root, name, info_id, begin, close = found
        return ("ok", root, None, True, name, info_id, *_characters(data, begin, close), None)
    return _full_scan(data)


def _characters(data: bytes, begin: int, close: int) -> tuple[int, int]:
    """Offset and length in code points of some of the bytes."""
    return len(data[:begin].decode("utf-8")), len(data[begin:close].decode("utf-8"))


def _full_scan(data: bytes) -> tuple:
    """:func:`scan_document` for any well-formed document."""
    names: list[str] = []
    children: list[list[int]] = []
    structured: list[bool] = []
    ids: list[str | None] = []
    starts: list[int] = []
    ends: list[int] = []
    stack: list[int] = []
    doctypes: list[str] = []
    parser = expat.ParserCreate("utf-8")

    def start(name, attrs, _len=len, _append=names.append):
        idx = _len(names)
        _append(name)
        starts.append(parser.CurrentByteIndex)
        ends.append(-1)
        children.append([])
        structured.append(bool(attrs))
        ids.append(attrs.get("Id") if attrs else None)
        if stack:
            parent = stack[-1]
            children[parent].append(idx)
            structured[parent] = True
        stack.append(idx)

    def end(name):
        ends[stack.pop()] = parser.CurrentByteIndex

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.StartDoctypeDeclHandler = lambda name, *rest: doctypes.append(name)
    parser.Parse(data, True)
    root = names[0]
    node = _find_info_node(names, children, structured)
    if node is None:
        return ("ok", root, None, False, None, None, None, None, None)
    # An item without attributes and child elements may be empty.
    bare_item = any(names[c] == "det" and not structured[c] for c in children[node])
    if doctypes or bare_item or "refNF" in names:
        return ("ok", root, None, True, names[node], ids[node], None, None, write_element(data, node))
    begin = starts[node]
    close = data.index(b">", ends[node]) + 1
    return ("ok", root, None, True, names[node], ids[node], *_characters(data, begin, close), None)


#: :func:`scan_document` over a column of decoded documents. Plain Python functions get
#: rows a hundred at a time, where Arrow batches would hold thousands of whole documents.
xml_structure = udf(scan_document, STRUCTURE_TYPE, useArrow=False)


ship_by_value(sys.modules[__name__])
