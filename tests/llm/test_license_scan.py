"""Licence phrases against a plain word search; labels of typical notices."""

import random
import re

import pytest

from tillhouse.llm import license_scan as L
from tillhouse.llm.license_rules import PLAIN_PHRASES, signature_rules


@pytest.fixture(scope="module")
def scanned(spark, tmp_path_factory):
    def run(texts):
        folder = tmp_path_factory.mktemp("licences")
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        return {r.doc_id: r for r in L.run_license_scan(spark, str(folder)).collect()}

    return run


def test_phrases_equal_plain_search(scanned):
    draw = random.Random(8)
    pieces = ["CC", "by", "mit", "License", "apache", "GNU general public", "x", "é", "İ", "2.0", "", "cc-by", "MIT\nlicense"]
    texts = [None, "", " ", "..."] + [draw.choice([" ", ", ", "\n"]).join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(500)]
    rows = scanned(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = {(j, label) for phrase, label in PLAIN_PHRASES.items() for j in range(len(words)) if words[j : j + len(phrase.split())] == phrase.split()}
        places = sorted(j for j, _ in at)
        assert rows[i].n_words == len(words), text
        assert (rows[i].n_base, rows[i].first_word, rows[i].last_word) == (len(at), places[0] if places else None, places[-1] if places else None), text
        assert rows[i].base_labels == ",".join(sorted({label for _, label in at}))
        assert {label for _, label in at} <= set(rows[i].labels.split(","))
        assert 0 <= rows[i].score <= 1


NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GPLv2 or later": "gpl-2.0-or-later",
    "the GNU Lesser General Public License v2.1 only": "lgpl-2.1-only",
    "Released under the MIT License.": "mit",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
    "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa-3.0",
    "BSD 3-Clause License": "bsd-3-clause",
    "The licence of a driver": "",
}


def test_labels_of_notices(scanned):
    assert len(signature_rules()) > 200
    rows = scanned(list(NOTICES))
    assert [rows[i].labels for i in range(len(NOTICES))] == list(NOTICES.values())
