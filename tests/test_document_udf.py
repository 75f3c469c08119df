"""Parsers hold few parsed documents of a batch at a time."""

import weakref

import pyarrow as pa
from pyspark.sql import types as T

from coursemill.functions.markup import DOCUMENTS_AT_ONCE, document_udf
from coursemill.plans import shredded


class Parsed(dict):
    pass


def test_few_parsed_documents_are_held_at_a_time():
    held, most = weakref.WeakValueDictionary(), 0

    def parse(data):
        nonlocal most
        record = Parsed(ok=data is not None, words=(data or b"").decode().split())
        held[id(record)] = record
        most = max(most, len(held))
        return record

    schema = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType()),
                           T.StructField("words", T.ArrayType(T.StringType()))])
    documents = [None if i % 7 == 0 else b"some text %d" % i for i in range(1050)]
    parsed = document_udf(parse, schema).func(pa.array(documents, pa.binary()))
    assert parsed.to_pylist() == [{"ok": d is not None, "error": None, "words": (d or b"").decode().split()}
                                  for d in documents]
    assert most <= 2 * DOCUMENTS_AT_ONCE


def test_references_in_items_are_parsed_once(monkeypatch):
    written = []
    monkeypatch.setattr(shredded, "item_refs", lambda items: f"references of {items}")
    monkeypatch.setattr(shredded, "materialize", lambda df: written.append(df) or df)
    tables = shredded.Shredded(None)
    tables.__dict__["curriculum_items"] = "items"
    assert tables.item_refs == tables.item_refs == "references of items"
    assert written == ["references of items"]
