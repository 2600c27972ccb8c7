"""Cut documents against a plain version with lists of lines, and the way back to the text."""

import hashlib
import random
import re

import duckdb

from tillhouse.llm import fill_in_middle as M


def expected(doc_id, text, percent=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", text, None, None, None
    if h[3] % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", prefix, middle, suffix
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", prefix, middle, suffix


def made_up_texts():
    draw = random.Random(3)
    pieces = ["\n", "\n\n", "a line", " ", "$1", "\\", "é", "\U0001f600", "\r\n", "<", "<S", ">", " ", "字"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(300)]
    return texts + [None, "", "\n", "one", "one", "before <M> after\n", "l\n" * 200_000, "x" * 500_000, "é\n" * 3 + "<P"]


def test_equals_lists_of_lines(spark):
    texts = made_up_texts()
    rows = [*enumerate(texts), (None, "a\nb\nc"), (3, texts[3])]
    docs = spark.createDataFrame([(i, text, "own") for i, text in rows], "doc_id long, text string, form string")
    for percent in (100, 40):
        found = M.restore(M.transform(docs, percent=percent)).collect()
        got = sorted(((r.doc_id, (r.n, r.form, r.output, r.prefix, r.middle, r.suffix)) for r in found), key=repr)
        assert got == sorted(((i, expected(i, text, percent)) for i, text in rows), key=repr)
        assert sorted(r.restored for r in found) == sorted(text or "" for _, text in rows)


def test_query_equals_its_sql(spark, tmp_path):
    spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents.parquet/*.parquet'")
        want = db.execute(M.LINES_CUT_BY_DIGEST).fetchall()
    assert sorted(map(tuple, M.run_fill_in_middle(spark, str(tmp_path)).collect())) == sorted(want)


def test_empty_table(documents):
    assert M.restore(M.transform(documents("x").limit(0))).count() == 0
