import re

from payforge.llm.license_scan import CONTAINMENT, TEMPLATES, document_licenses, find_licenses, template_table


def shingles(text):
    words = re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", (text or "").lower())
    return [tuple(words[i : i + 3]) for i in range(len(words) - 2)]


def test_notices_are_found_wherever_they_stand(spark):
    filler = [f"w{i}" for i in range(60)]
    rows, want = [(0, None, "x"), (1, "", "x"), (2, "the MIT", "x"), (3, " ".join(filler) * 300, "x")], set()
    for name, texts in TEMPLATES.items():
        for k, text in enumerate(texts):
            for before in range(7):
                key = len(rows)
                rows.append((key, " ".join([*filler[:before], text.upper() if k else text, *filler[before:]]), "x"))
                want.add((key, name))
    df = spark.createDataFrame(rows, "doc_id long, text string, shingles string")
    got = {(r.doc_id, r.license): r for r in find_licenses(df, template_table(spark)).collect()}
    assert want <= set(got)
    for key, name in got:  # nothing but what brute force finds too
        held = set(shingles(rows[key][1]))
        assert max(len(held & set(shingles(t))) / len(set(shingles(t))) for t in TEMPLATES[name]) >= CONTAINMENT
    assert find_licenses(df.limit(0), template_table(spark)).isEmpty()


def test_short_notices_are_found_in_every_place(spark):
    rows = [(i, " ".join([*(f"w{k}" for k in range(i)), "Some", "rights", "kept", "x" * (i % 2), "now"])) for i in range(400)]
    templates = template_table(spark, {"one": ("Some rights kept",), "two": ("w7 some rights kept",)})
    got = {(r.doc_id, r.license, r.at_word) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), templates).collect()}
    assert got == {(i, "one", i) for i in range(400)} | {(8, "two", 7)}


def test_each_rights_line_of_the_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    lines = {
        "MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "All rights reserved": "All rights reserved.",
    }
    got = {(r.doc_id, r.license) for r in document_licenses(spark, folder).collect()}
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, line in lines.items():
        want = {(r.doc_id, name) for r in documents.filter(documents.text.contains(line)).collect()}
        assert want and want == {x for x in got if x[1] == name}


def test_license_lines_of_the_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.doc_id for r in document_licenses(spark, folder).collect()}
    texts = spark.read.parquet(f"{folder}/documents.parquet").filter("text ilike '%licensed under%' or text ilike '%MIT License%' or text ilike '%all rights reserved%'")
    assert got == {r.doc_id for r in texts.collect()} and got
