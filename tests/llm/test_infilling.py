"""Fill-in-the-middle text against a plain version, and back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.infilling import ExceptionIndex, move_middles, original_text

#: Made-up texts: no line feed at the end, empty lines, characters of one to four bytes, marks in the text.
ODD = ["one line", "a\nb\nc", "a\nb\nc\n", "\n\n\n", "", None, "é\nдва 中\n😀😀\nend", "has <M> inside\nand more", "same\ntwice\n", "same\ntwice\n", "x" * 70000 + "\nй\n" * 9]


def expected(doc_id: int, text: str | None, unit: str, percent: int) -> tuple:
    text = text or ""
    units = list(text) if unit == "char" else re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k: 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("unit", "percent"), [("line", 100), ("char", 60)])
def test_every_text_is_cut_as_drawn_and_can_be_rebuilt(documents, unit, percent):
    texts = ODD * 4
    moved = move_middles(documents(texts), seed=7, unit=unit, percent=percent)
    rows = moved.withColumn("restored", original_text(F.col("output"), F.col("form"))).sort("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [expected(k, t, unit, percent) for k, t in enumerate(texts)]
    assert [r.restored for r in rows] == [t or "" for t in texts]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_empty_table_and_missing_ids(documents):
    assert move_middles(documents(["a"]).limit(0), seed=7).count() == 0
    rows = move_middles(documents(["a\nb", "a\nb"]).withColumn("doc_id", F.lit(None).cast("long")), seed=7).collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_index_converts_both_ways():
    text = "aé中😀b\nдa" * 3
    index = ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    places = np.array([len(text[:k].encode()) for k in chars])
    assert (index.bytes_before(chars) == places).all() and (index.chars_before(places) == chars).all()
