"""The filter audit against a plain count over every order."""

from __future__ import annotations

import re

from starlayer.llm.audit import audit_filters


def _failed(rows, text, doc_id):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
              "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}
    return "".join(f for f, bad in checks.items() if bad)


def test_audit_of_no_documents_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
