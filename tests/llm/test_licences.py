"""Licence texts typed in other ways, and texts that only resemble one."""

from pathlib import Path

from pyspark.sql import functions as F

from tillroll.llm import licences
from tillroll.llm.licences import known_licences, licensed_texts

MIT = (Path(licences.__file__).parent / "licence_texts" / "MIT.txt").read_text()


def test_other_typing_is_recognised_and_other_texts_are_not(spark, docs_of):
    retyped = MIT.replace("<year> <copyright holders>", "2019, 2021 A Nyone").upper().replace("SUBLICENSE", "sub-licence").replace(". ", ".\n  * ")
    rows = [
        (1, MIT),
        (2, retyped),
        (3, MIT.replace("free of charge", "for a fee")),
        (4, "Some text.\n\n  released under the MIT licence\nMore text."),
        (5, "Not released under the MIT License."),
        (6, "LICENSED UNDER CC BY-NC 4.0"),
        (7, None),
        (8, " \n.\n"),
        (None, "Licensed under CC BY 4.0.\nLicensed under CC BY 4.0."),
        (9, "(c) 2020 A. Nyone\n"),
    ]
    clash = docs_of(rows + rows[:1]).withColumn("digest", F.lit(1)).withColumn("whole", F.lit("x"))
    found = sorted(((r.doc_id or 0), r.licence_id, r.whole) for r in licensed_texts(clash, known_licences(spark)).collect())
    assert found == [
        (0, "CC-BY-4.0", False), (1, "MIT", True), (2, "MIT", True), (4, "MIT", False), (6, "CC-BY-NC-4.0", False), (6, "CC-BY-NC-4.0", True),
    ]


def test_full_texts_and_titles(spark, docs_of):
    text = {p.stem: p.read_text() for p in (Path(licences.__file__).parent / "licence_texts").iterdir()}
    untitled = MIT.partition("\n")[2]
    bsd = text["BSD-3-Clause"].replace("name of the copyright holder", "name of Example\n Works").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    rows = [(name, t) for name, t in text.items()]
    rows += [("MIT", untitled), ("MIT", "The MIT License (MIT)\n" + untitled), ("BSD-3-Clause", bsd), ("Apache-2.0", text["Apache-2.0"].partition("APPENDIX")[0])]
    rows += [(None, "An essay on licences.\n" + untitled), (None, text["Apache-2.0"] + "\nAn essay.")]
    found = licensed_texts(docs_of([(i, t) for i, (_, t) in enumerate(rows)]), known_licences(spark)).where("whole").collect()
    assert sorted((r.doc_id, r.licence_id) for r in found) == [(i, name) for i, (name, _) in enumerate(rows) if name]


def test_copyright_lines_without_a_year(spark, docs_of):
    held = MIT.partition("Copyright")[0], MIT.partition("holders>\n")[2]
    lines = ["Copyright (c) Example, Inc. and its affiliates.\n", "Copyright © 2019 A Nyone\nCopyright (C) Example Works\n"]
    found = licensed_texts(docs_of([(i, line.join(held)) for i, line in enumerate(lines)]), known_licences(spark)).where("whole").collect()
    assert sorted((r.doc_id, r.licence_id) for r in found) == [(0, "MIT"), (1, "MIT")]


def test_very_long_texts(spark, docs_of):
    rows = [(1, "0 1 0 1\n" * 200_000), (2, "The MIT License\n" * 100_000 + MIT), (3, "word " * 500_000)]
    found = licensed_texts(docs_of(rows), known_licences(spark)).where("whole").collect()
    assert [(r.doc_id, r.licence_id) for r in found] == [(2, "MIT")]


def test_empty_table(spark, docs_of):
    assert licensed_texts(docs_of([]), known_licences(spark)).count() == 0
