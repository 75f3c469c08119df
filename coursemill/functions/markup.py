"""Per-document tokenizing helpers for XML, HTML and slide decks.

Spark has no mixed-content XML reader, no HTML tokenizer and no HTML entity
table, so these steps run as small Python functions applied through
Arrow UDFs. Each helper turns one document into flat fields or
a list of flat records; the jobs in ``coursemill.operators`` do the joins,
explodes, defaults and aggregations in Spark.

XML names are matched by local name, so plain and namespaced exports read
alike. "Text" of an element is its text before the first child, stripped;
"inner" is that text plus its serialised children; "cleaned" is entities
unescaped once, whitespace runs collapsed to one space, and stripped.
"""

from __future__ import annotations

import html as _html
import io
import re
import zipfile
from html.parser import HTMLParser
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

_WS_RE = re.compile(r"\s+")


# --------------------------------------------------------------------------
# plain helpers
# --------------------------------------------------------------------------
def clean(text) -> str:
    """Unescape entities once, collapse whitespace, strip; None becomes ''."""
    if not text:
        return ""
    return _WS_RE.sub(" ", _html.unescape(text)).strip()


def _local(tag) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


# Elements inside one another that a document may have. Course exports have some tens; steps that
# follow a branch down stay far below Python's limit of nested calls.
MAX_XML_DEPTH = 500


def parse_xml(data):
    """Parse bytes into an element tree with namespaces stripped from names.

    A document nested deeper than ``MAX_XML_DEPTH`` is an error like a malformed one.
    """
    root = ET.fromstring(data)
    level, depth = [root], 1
    while level:
        if depth > MAX_XML_DEPTH:
            raise ValueError(f"elements are nested more than {MAX_XML_DEPTH} levels deep")
        for el in level:
            el.tag = _local(el.tag)
            if el.attrib and any("}" in k for k in el.attrib):
                el.attrib = {_local(k): v for k, v in el.attrib.items()}
        level, depth = [child for el in level for child in el], depth + 1
    return root


def text_of(el, default=None):
    if el is None or not el.text or not el.text.strip():
        return default
    return el.text.strip()


def inner(el) -> str:
    if el is None:
        return ""
    parts = [el.text or ""]
    for child in el:
        parts.append(ET.tostring(child, encoding="unicode", method="html"))
    return "".join(parts)


def first(el, name):
    """First descendant (document order, self excluded) with this local name."""
    for x in el.iter(name):
        if x is not el:
            return x
    return None


def children(el, name):
    return [c for c in el if c.tag == name]


_BODY_OPEN = re.compile(r"<body\b[^>]*>", re.I)
_BODY_CLOSE = re.compile(r"</body\s*>", re.I)


def body_inner(doc: str):
    """Inner markup of the body element, or None when there is no body tag."""
    m = _BODY_OPEN.search(doc)
    if not m:
        return None
    rest = doc[m.end():]
    c = None
    for c in _BODY_CLOSE.finditer(rest):
        pass
    if c is not None:
        return rest[:c.start()]
    end = re.search(r"</html\s*>", rest, re.I)
    return rest[:end.start()] if end else rest


def _decode(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


# A parsed document takes many times its bytes as Python objects, so only so many of a batch are parsed
# at a time. The others are Arrow data, before and after.
DOCUMENTS_AT_ONCE = 100


def _apply(function, arrow_type: pa.DataType, columns) -> pa.Array:
    parts = [pa.array([function(*row) for row in zip(*(c.slice(at, DOCUMENTS_AT_ONCE).to_pylist() for c in columns))],
                      arrow_type)
             for at in range(0, len(columns[0]), DOCUMENTS_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], arrow_type)


def document_udf(function, return_type: T.DataType):
    """A column function that applies ``function`` to each document: its bytes or text, and any further arguments."""
    arrow_type = to_arrow_type(return_type)

    def one(a: pa.Array) -> pa.Array:
        return _apply(function, arrow_type, [a])

    def two(a: pa.Array, b: pa.Array) -> pa.Array:
        return _apply(function, arrow_type, [a, b])

    return F.arrow_udf(one if function.__code__.co_argcount == 1 else two, return_type)


# --------------------------------------------------------------------------
# manifests
# --------------------------------------------------------------------------
NODE = T.StructType([
    T.StructField("org_pos", T.IntegerType()),
    T.StructField("path", T.ArrayType(T.IntegerType())),
    T.StructField("identifier", T.StringType()),
    T.StructField("identifierref", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("n_children", T.IntegerType()),
])
RESOURCE = T.StructType([
    T.StructField("ord", T.IntegerType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("file_hrefs", T.ArrayType(T.StringType())),
])
MANIFEST = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("root_name", T.StringType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("has_org", T.BooleanType()),
    T.StructField("unwrap_any", T.BooleanType()),
    T.StructField("unwrap_untitled", T.BooleanType()),
    T.StructField("nodes", T.ArrayType(NODE)),
    T.StructField("resources", T.ArrayType(RESOURCE)),
])


def manifest_record(data) -> dict:
    """Header, flattened organization trees and resources of one manifest."""
    try:
        root = parse_xml(data)
    except Exception as e:  # malformed or truncated manifest
        return {"ok": False, "error": str(e), "nodes": [], "resources": []}
    title = None
    meta = children(root, "metadata")
    if meta:
        lom = first(meta[0], "lom")
        if lom is not None:
            for g in children(lom, "general"):
                for t in children(g, "title"):
                    for s in children(t, "string"):
                        title = title or text_of(s)
        if not title:
            for t in meta[0].iter("title"):
                for s in children(t, "string"):
                    title = title or text_of(s)
    if not title:
        for t in children(root, "title"):
            title = title or text_of(t)
    nodes = []
    orgs_parent = children(root, "organizations")
    orgs = [o for p in orgs_parent for o in children(p, "organization")]
    unwrap_any = unwrap_untitled = False

    def walk(el, org_pos, path):
        for i, it in enumerate(children(el, "item")):
            p = path + [i]
            tnodes = children(it, "title")
            nodes.append({"org_pos": org_pos, "path": p,
                          "identifier": it.get("identifier", ""),
                          "identifierref": it.get("identifierref") or None,
                          "title": text_of(tnodes[0]) if tnodes else None,
                          "n_children": len(children(it, "item"))})
            walk(it, org_pos, p)

    for k, org in enumerate(orgs):
        walk(org, k, [])
        if k == 0:
            top = children(org, "item")
            if len(top) == 1 and children(top[0], "item"):
                unwrap_any = True
            if len(top) == 1 and not children(top[0], "title"):
                unwrap_untitled = True
    resources = []
    for i, r in enumerate(root.iter("resource")):
        resources.append({"ord": i, "identifier": r.get("identifier", ""),
                          "type": r.get("type", ""), "href": r.get("href") or None,
                          "file_hrefs": [f.get("href") for f in children(r, "file")
                                         if f.get("href") is not None]})
    return {"ok": True, "error": None, "root_name": root.tag,
            "identifier": root.get("identifier") or None, "title": title,
            "has_org": bool(orgs), "unwrap_any": unwrap_any, "unwrap_untitled": unwrap_untitled,
            "nodes": nodes, "resources": resources}


parse_manifest_udf = document_udf(manifest_record, MANIFEST)


# --------------------------------------------------------------------------
# wiki pages, assignments, quizzes, discussions, web links, orphans
# --------------------------------------------------------------------------
XML_PAGE = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("state", T.StringType()),
])


def xml_page_record(data) -> dict:
    try:
        root = parse_xml(data)
    except Exception as e:
        return {"ok": False, "error": str(e)}
    t = first(root, "title") if root.tag != "title" else root
    body = first(root, "body")
    if body is not None:
        text = clean(inner(body))
    else:
        tx = first(root, "text")
        text = clean(text_of(tx, "")) if tx is not None else ""
    st = first(root, "workflow_state")
    state = (text_of(st, "active") or "active").lower() if st is not None else "active"
    return {"ok": True, "error": None, "title": text_of(t) if t is not None else None,
            "body": text, "state": state if state in ("unpublished", "deleted") else "active"}


parse_xml_page_udf = document_udf(xml_page_record, XML_PAGE)


HTML_PAGE = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("body", T.StringType()),
])


def html_page_record(data) -> dict:
    doc = _decode(data)
    if doc is None:
        return {"ok": False, "body": None}
    b = body_inner(doc)
    if b is None or b == "":
        return {"ok": True, "body": clean(doc)}
    return {"ok": True, "body": b}


parse_html_page_udf = document_udf(html_page_record, HTML_PAGE)


def html_fallback(data):
    """Body of an HTML file if it has one, else the whole file (undecodable: null)."""
    doc = _decode(data)
    return None if doc is None else body_inner(doc) or doc


def title_underscore(stem):
    """File stem with ``_`` as spaces, title-cased as Python does (hyphens kept)."""
    return None if stem is None else stem.replace("_", " ").title()


def title_from_stem(stem):
    """File stem with ``-`` and ``_`` as spaces, title-cased as Python does."""
    return None if stem is None else title_underscore(stem.replace("-", " "))


html_fallback_udf = document_udf(html_fallback, T.StringType())
title_from_stem_udf = document_udf(title_from_stem, T.StringType())
title_underscore_udf = document_udf(title_underscore, T.StringType())


ASSIGNMENT = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("points_text", T.StringType()), T.StructField("grading_type", T.StringType()),
    T.StructField("submission_types", T.StringType()), T.StructField("state", T.StringType()),
])


def assignment_record(data) -> dict:
    try:
        root = parse_xml(data)
    except Exception as e:
        return {"ok": False, "error": str(e)}

    def txt(name):
        el = first(root, name)
        return text_of(el) if el is not None else None

    st = (txt("workflow_state") or "active").lower()
    return {"ok": True, "error": None, "title": txt("title"),
            "description": clean(txt("description")),
            "points_text": txt("points_possible"), "grading_type": txt("grading_type"),
            "submission_types": txt("submission_types"),
            "state": st if st in ("unpublished", "deleted") else "active"}


parse_assignment_udf = document_udf(assignment_record, ASSIGNMENT)


QUIZ = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("quiz_type", T.StringType()), T.StructField("points_text", T.StringType()),
    T.StructField("time_limit_text", T.StringType()), T.StructField("attempts_text", T.StringType()),
    T.StructField("shuffle", T.BooleanType()), T.StructField("show_correct", T.StringType()),
])


def quiz_record(data) -> dict:
    try:
        root = parse_xml(data)
    except Exception as e:
        return {"ok": False, "error": str(e)}

    def txt(name):
        el = first(root, name) if root.tag != name else root
        return text_of(el) if el is not None else None

    title = None
    for el in root.iter("title"):
        title = text_of(el)
        if title:
            break
    desc = ""
    for name in ("description", "rubric"):
        el = first(root, name)
        if el is not None:
            desc = clean(_html.unescape(el.text)) if el.text else ""
            break
    sh = txt("shuffle_answers")
    return {"ok": True, "error": None, "title": title, "description": desc,
            "quiz_type": txt("quiz_type"), "points_text": txt("points_possible"),
            "time_limit_text": txt("time_limit"), "attempts_text": txt("allowed_attempts"),
            "shuffle": (sh or "").lower() == "true", "show_correct": txt("show_correct_answers")}


parse_quiz_udf = document_udf(quiz_record, QUIZ)


ANSWER = T.StructType([
    T.StructField("answer_pos", T.IntegerType()),
    T.StructField("answer_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("correct", T.BooleanType()),
])
QUESTION = T.StructType([
    T.StructField("q_ord", T.IntegerType()),
    T.StructField("question_id", T.StringType()),
    T.StructField("question_type", T.StringType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("points_possible", T.DoubleType()),
    T.StructField("feedback", T.StringType()),
    T.StructField("answers", T.ArrayType(ANSWER)),
])
QUESTION_FILE = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("questions", T.ArrayType(QUESTION)),
])

_NO_CHOICES = ("essay_question", "file_upload_question", "text_only_question")


def _meta_field(el, label):
    for f in el.iter("qtimetadatafield"):
        lab = first(f, "fieldlabel")
        if lab is not None and text_of(lab) == label:
            ent = first(f, "fieldentry")
            return text_of(ent) if ent is not None else None
    return None


def _num(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def question_record(el, stem) -> dict:
    qid = el.get("identifier") or el.get("ident") or stem
    body = first(el, "itemBody")
    if body is not None:
        prompt = clean(inner(body))
    else:
        mat = None
        for pres in el.iter("presentation"):
            mat = first(pres, "material")
            if mat is not None:
                break
        if mat is not None:
            mt = first(mat, "mattext")
            prompt = clean(text_of(mt, "") if mt is not None else text_of(mat, ""))
        else:
            qt = first(el, "question_text")
            prompt = clean(text_of(qt, "")) if qt is not None else ""
    qtype_el = first(el, "question_type")
    qtype = text_of(qtype_el) if qtype_el is not None else _meta_field(el, "question_type")
    if qtype:
        qtype = qtype.lower()
    else:
        rd = first(el, "responseDeclaration")
        card = rd.get("cardinality", "single") if rd is not None else None
        qtype = {"multiple": "multiple_answers_question",
                 "single": "multiple_choice_question"}.get(card, "essay_question")
    points = None
    ms = first(el, "maxScore")
    if ms is not None:
        points = _num(text_of(ms, "1"))
    if points is None:
        pp = first(el, "points_possible")
        ptxt = text_of(pp, "1") if pp is not None else _meta_field(el, "points_possible")
        if ptxt is not None:
            points = _num(ptxt)
    if points is None:
        points = 1.0
    fb = first(el, "generalFeedback")
    if fb is None:
        fb = first(el, "modalFeedback")
    feedback = clean(text_of(fb, "")) if fb is not None else ""
    # Answer key: correctResponse values, or the first varequal of a respcondition
    # whose first setvar is exactly 100.
    keys = set()
    for cr in el.iter("correctResponse"):
        for v in cr.iter("value"):
            if v.text is not None:
                keys.add(v.text.strip())
    for rc in el.iter("respcondition"):
        sv = first(rc, "setvar")
        if sv is not None and (sv.text or "").strip() == "100":
            ve = first(rc, "varequal")
            if ve is not None and ve.text is not None:
                keys.add(ve.text.strip())
    answers = []
    if qtype not in _NO_CHOICES:
        choices = [x for x in el.iter("simpleChoice")]
        if not choices:
            choices = [lbl for lid in el.iter("response_lid") for lbl in lid.iter("response_label")]
        if not choices:
            choices = list(el.iter("response_choice"))
        for ch in choices:
            aid = ch.get("identifier") or ch.get("ident") or ""
            mt = first(ch, "mattext")
            text = clean(mt.text) if mt is not None else ""
            if not text:
                text = clean(inner(ch))
            if not aid and not text:
                continue
            answers.append({"answer_pos": len(answers), "answer_id": aid or None,
                            "text": text or aid, "correct": aid in keys if aid else False})
    return {"question_id": qid, "question_type": qtype, "prompt": prompt,
            "points_possible": points, "feedback": feedback, "answers": answers}


def question_file_record(data, stem) -> dict:
    try:
        root = parse_xml(data)
    except Exception as e:
        return {"ok": False, "error": str(e), "questions": []}
    items = [x for x in root.iter() if x.tag in ("item", "assessmentItem")]
    if not items:
        items = [root]
    out = []
    for i, it in enumerate(items):
        rec = question_record(it, stem)
        rec["q_ord"] = i
        out.append(rec)
    return {"ok": True, "error": None, "questions": out}


parse_questions_udf = document_udf(question_file_record, QUESTION_FILE)


TOPIC = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("body", T.StringType()),
])


def discussion_record(data) -> dict:
    try:
        root = parse_xml(data)
    except Exception as e:
        return {"ok": False, "error": str(e)}
    t = first(root, "title")
    tx = first(root, "text")
    body = clean(text_of(tx, "")) if tx is not None else "<p>Discussion topic</p>"
    return {"ok": True, "error": None, "title": text_of(t) if t is not None else None, "body": body}


parse_discussion_udf = document_udf(discussion_record, TOPIC)


LINK = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("url", T.StringType()),
])


def weblink_record(data) -> dict:
    try:
        root = parse_xml(data)
    except Exception as e:
        return {"ok": False, "error": str(e)}
    t = first(root, "title")
    u = first(root, "url")
    url = None
    if u is not None:
        url = (u.get("href") or "").strip() or (u.text or "").strip() or None
    return {"ok": True, "error": None, "title": text_of(t) if t is not None else None, "url": url}


parse_weblink_udf = document_udf(weblink_record, LINK)


ORPHAN = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("body", T.StringType()),
])
# Elements that may hold the title or the text of an unreferenced file, the preferred ones first.
TITLE_ELEMENTS = ["title", "h1", "heading", "name", "slide-title", "presentation-title"]
TEXT_ELEMENTS = ["body", "content", "text", "description", "slide-content", "notes", "p"]


def orphan_xml_record(data) -> dict:
    """Title and text of an XML file of unknown kind, from one walk over its elements."""
    try:
        root = parse_xml(data)
    except Exception as e:
        return {"ok": False, "error": str(e)}
    titles, texts = {}, {}
    for el in root.iterfind(".//*"):
        if el.tag in TITLE_ELEMENTS and text_of(el):
            titles.setdefault(el.tag, text_of(el))
        if el.tag in TEXT_ELEMENTS:
            texts.setdefault(el.tag, []).append(inner(el))
    body = clean("\n".join(t for name in TEXT_ELEMENTS for t in texts.get(name, [])))
    if not body:
        whole = "".join(root.itertext()).strip()
        body = clean(f"<p>{whole}</p>") if len(whole) > 10 else ""
    return {"ok": True, "error": None, "body": body,
            "title": next((titles[name] for name in TITLE_ELEMENTS if name in titles), None)}


parse_orphan_xml_udf = document_udf(orphan_xml_record, ORPHAN)


def clean_bytes(data):
    """Cleaned UTF-8 text of member bytes (undecodable: null)."""
    doc = _decode(data)
    return None if doc is None else clean(doc)


clean_udf = document_udf(clean, T.StringType())
clean_bytes_udf = document_udf(clean_bytes, T.StringType())


# --------------------------------------------------------------------------
# slide decks
# --------------------------------------------------------------------------
SLIDE = T.StructType([
    T.StructField("slide_no", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("body_text", T.StringType()),
    T.StructField("notes", T.StringType()),
])
DECK = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("slides", T.ArrayType(SLIDE)),
])
_SLIDE_RE = re.compile(r"^ppt/slides/slide(\d+)\.xml$")


def _shape_paragraphs(sp):
    paras = []
    for p in sp.iter("p"):
        paras.append("".join(t.text or "" for t in p.iter("t")))
    return paras


def _is_title(sp) -> bool:
    for ph in sp.iter("ph"):
        if ph.get("type") in ("title", "ctrTitle"):
            return True
    return False


def deck_record(data) -> dict:
    """Slides of a .pptx archive: title placeholder text, other text shapes, notes."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(bytes(data)))
        names = zf.namelist()
        slides = sorted(((int(m.group(1)), n) for n in names for m in [_SLIDE_RE.match(n)] if m))
        out = []
        for no, name in slides:
            root = parse_xml(zf.read(name))
            title, body = "", []
            for sp in root.iter("sp"):
                paras = _shape_paragraphs(sp)
                if _is_title(sp):
                    title = "\n".join(paras).strip() if not title else title
                elif any(x.strip() for x in paras):
                    body.append("\n".join(paras))
            notes = None
            rel_name = f"ppt/slides/_rels/slide{no}.xml.rels"
            if rel_name in names:
                rel_root = parse_xml(zf.read(rel_name))
                for r in rel_root.iter("Relationship"):
                    if r.get("Type", "").endswith("/notesSlide"):
                        target = r.get("Target", "")
                        path = "ppt/" + target.replace("../", "") if target.startswith("../") else "ppt/slides/" + target
                        if path in names:
                            nroot = parse_xml(zf.read(path))
                            texts = []
                            for sp in nroot.iter("sp"):
                                if any(ph.get("type") == "body" for ph in sp.iter("ph")):
                                    texts.append("\n".join(_shape_paragraphs(sp)))
                            nt = "\n".join(texts).strip()
                            notes = nt or None
            out.append({"slide_no": no, "title": title, "body_text": "\n".join(body), "notes": notes})
        return {"ok": True, "error": None, "slides": out}
    except Exception as e:
        return {"ok": False, "error": str(e), "slides": []}


parse_deck_udf = document_udf(deck_record, DECK)


# --------------------------------------------------------------------------
# native export module files
# --------------------------------------------------------------------------
NATIVE_ITEM = T.StructType([
    T.StructField("module_pos", T.IntegerType()), T.StructField("module_title", T.StringType()),
    T.StructField("item_pos", T.IntegerType()), T.StructField("item_title", T.StringType()),
    T.StructField("content_type", T.StringType()),
])
NATIVE = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("items", T.ArrayType(NATIVE_ITEM)),
])


def native_modules_record(data) -> dict:
    try:
        root = parse_xml(data)
    except Exception:
        return {"ok": False, "items": []}
    out = []
    mods = [m for m in root.iter("module")]
    for mi, m in enumerate(mods):
        mt = first(m, "title")
        mtitle = text_of(mt) if mt is not None else None
        for ii, it in enumerate([x for x in m.iter("item")]):
            it_t = first(it, "title")
            ct = first(it, "content_type")
            out.append({"module_pos": mi, "module_title": mtitle, "item_pos": ii,
                        "item_title": text_of(it_t) if it_t is not None else None,
                        "content_type": text_of(ct) if ct is not None else None})
    return {"ok": True, "items": out}


parse_native_modules_udf = document_udf(native_modules_record, NATIVE)


# --------------------------------------------------------------------------
# HTML: link table, plain text, sanitiser
# --------------------------------------------------------------------------
LINK_TAGS = {"a": "href", "img": "src", "video": "src", "source": "src", "iframe": "src", "embed": "src"}
LINK_ROW = T.StructType([
    T.StructField("ord", T.IntegerType()), T.StructField("tag", T.StringType()),
    T.StructField("link", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("offset", T.IntegerType()), T.StructField("length", T.IntegerType()),
])
_ATTR_RE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*('[^']*'|"[^"]*"|(?![\'"])[^>\s]*))?""")


class _LinkParser(HTMLParser):
    def __init__(self, doc):
        super().__init__(convert_charrefs=True)
        self.doc = doc
        self.line_starts = [0]
        for i, ch in enumerate(doc):
            if ch == "\n":
                self.line_starts.append(i + 1)
        self.rows = []
        self.open_a = []

    def _offset(self):
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _emit(self, tag, attrs):
        want = LINK_TAGS.get(tag)
        if want is None:
            return None
        raw = self.get_starttag_text() or ""
        start = self._offset()
        name_end = 1 + len(tag)
        for m in _ATTR_RE.finditer(raw, name_end):
            if m.group(1).lower() == want and m.group(2) is not None:
                v = m.group(2)
                vstart = m.start(2)
                if v[:1] in ("'", '"'):
                    v, vstart = v[1:-1], vstart + 1
                row = {"ord": len(self.rows), "tag": tag, "link": _html.unescape(v),
                       "text": None, "offset": start + vstart, "length": len(v)}
                self.rows.append(row)
                return row
        return None

    def handle_starttag(self, tag, attrs):
        row = self._emit(tag, attrs)
        if tag == "a":
            self.open_a.append([row, []])

    def handle_startendtag(self, tag, attrs):
        self._emit(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a" and self.open_a:
            row, buf = self.open_a.pop()
            if row is not None:
                row["text"] = "".join(buf).strip()

    def handle_data(self, data):
        for _, buf in self.open_a:
            buf.append(data)

    def close(self):
        super().close()
        while self.open_a:
            self.handle_endtag("a")


def link_rows(doc):
    if doc is None:
        return []
    p = _LinkParser(doc)
    try:
        p.feed(doc)
        p.close()
    except Exception:
        pass
    return p.rows


link_table_udf = document_udf(link_rows, T.ArrayType(LINK_ROW))


class _TextParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def visible_text(doc) -> str:
    """The text nodes of an HTML document outside scripts and styles, joined as they stand."""
    p = _TextParser()
    p.feed(doc or "")
    p.close()
    return "".join(p.parts)


visible_text_udf = document_udf(visible_text, T.StringType())


# Tags kept by the sanitiser.
ALLOWED_TAGS = [
    "p", "br", "strong", "b", "em", "i", "u", "s", "strike", "sub", "sup",
    "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "a", "img",
    "table", "thead", "tbody", "tr", "th", "td", "blockquote", "pre", "code",
    "span", "div", "hr", "iframe", "video", "audio", "source", "figure", "figcaption",
]
# Attributes kept anywhere: they tell readers and screen readers about the text.
ANY_TAG_ATTRS = {"title", "lang", "dir"}
# Attributes that only work on some tags: where a link or medium is, how a player shows it, how cells span.
# Styles and classes go, since they belong to the system that the page came from.
ATTR_TAGS = {
    "href": {"a"},
    "src": {"img", "iframe", "video", "audio", "source"},
    "poster": {"video"},
    "type": {"source"},
    "alt": {"img"},
    "controls": {"video", "audio"},
    "allowfullscreen": {"iframe"},
    "width": {"img", "video", "iframe"},
    "height": {"img", "video", "iframe"},
    "start": {"ol"},
    "scope": {"th"},
    "colspan": {"th", "td"},
    "rowspan": {"th", "td"},
}
_URL_ATTRS = ("href", "src", "poster")
_VOID = {"br", "hr", "img", "source"}


class _Sanitizer(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out = []
        self.skip = 0
        self.allowed = set(ALLOWED_TAGS)

    def _attrs(self, tag, attrs):
        parts = []
        for k, v in attrs:
            if k not in ANY_TAG_ATTRS and tag not in ATTR_TAGS.get(k, ()):
                continue
            v = v or ""
            if k in _URL_ATTRS and re.sub(r"[\s\x00-\x1f]", "", v).lower().startswith(("javascript:", "vbscript:", "data:text")):
                continue
            parts.append(f' {k}="{_html.escape(v, quote=True)}"')
        return "".join(parts)

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        if not self.skip and tag in self.allowed:
            self.out.append(f"<{tag}{self._attrs(tag, attrs)}>")

    def handle_startendtag(self, tag, attrs):
        if not self.skip and tag in self.allowed:
            self.out.append(f"<{tag}{self._attrs(tag, attrs)}>")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            if self.skip:
                self.skip -= 1
            return
        if not self.skip and tag in self.allowed and tag not in _VOID:
            self.out.append(f"</{tag}>")

    def handle_data(self, data):
        if not self.skip:
            self.out.append(_html.escape(data, quote=False))


def sanitize(doc):
    if doc is None:
        return None
    p = _Sanitizer()
    p.feed(doc)
    p.close()
    return "".join(p.out)


sanitize_udf = document_udf(sanitize, T.StringType())
