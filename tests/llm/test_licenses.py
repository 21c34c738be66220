"""Licence statements are found however they are spelled, and only where a part of a text says nothing else."""

import json
from pathlib import Path

from clickweave.llm import licenses
from clickweave.llm.licenses import find_licenses, known_notices, licensed_documents


def test_scan(spark, tmp_path):
    cases = [
        (None, ""),
        ("", ""),
        ("Some prose.\nLicensed under the Apache License, Version 2.0.\nMore.", "Apache-2.0"),
        ("LICENCED!! UNDER!! THE!! MIT!! LICENCE!!", "MIT"),
        ("He said it was released under the MIT License.", ""),
        ("a\n\nCopyright (c) 1999 Somebody\nReleased under the\n  MIT license\n\nb", "MIT"),
        ("Licensed under CC BY 4.0\nReleased under CC0 1.0.\n" + "x " * 100_000, "CC-BY-4.0,CC0-1.0"),
        ("Copyright 2001 X", ""),
    ]
    docs = [(i, t, "own") for i, (t, _) in enumerate(cases)] + [(3, cases[3][0], "own"), (None, cases[3][0], "own")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, licenses string")
    frame.drop("licenses").write.parquet(str(tmp_path / "documents.parquet"))
    rows = licensed_documents(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.licenses) for r in rows) == sorted(
        [(False, i, found) for i, (_, found) in enumerate(cases)] + [(False, 3, "MIT"), (True, 0, "MIT")]
    )
    whole = find_licenses(frame, known_notices(spark))
    assert set(whole.columns) == set(frame.columns) and whole.count() == len(docs)
    own = spark.createDataFrame([("X", "prose; some"), ("Y", "Prose some!"), ("Z", None)], "license_id string, text string")
    assert find_licenses(spark.createDataFrame([(1, "PROSE: some")], "doc_id long, text string"), own).first().licenses == ["X", "Y"]
    assert find_licenses(frame.limit(0), own).count() == 0 == sum(len(r.licenses) for r in find_licenses(frame, own.limit(0)).collect())


def test_full_texts_and_file_headers(spark):
    texts = json.loads(Path(licenses.__file__).with_name("license_texts.json").read_text("utf-8"))
    header = """# Copyright 2020 Somebody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.

import os
"""
    title, body = texts["MIT"][2].split("\n\n", 1)
    cases = [(header, "Apache-2.0"), (f"{title}\n\nCopyright (c) 2020 Somebody\n\n{body}\n", "MIT"), (body.replace("\nAUTHORS OR COPYRIGHT", " AUTHORS OR\nCOPYRIGHT"), "MIT")]
    cases += [(texts[name][0], name) for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "BSD-2-Clause", "BSD-3-Clause")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in find_licenses(docs, known_notices(spark), ["doc_id"]).collect()}
    assert all(name in found[i] for i, (_, name) in enumerate(cases)), found
