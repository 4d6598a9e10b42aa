import math
import re
import textwrap
from collections import Counter

import pytest

from meterhouse.llm.license_templates import TEMPLATES, load_full_texts
from meterhouse.llm.licenses import UNKNOWN, read_templates, scan_licenses
from tests.llm.corpus import (
    collect_by_doc_id,
    apply_random_edits,
    generate_random_text,
    table,
    add_conflicting_columns,
)
from tests.support import to_multiset

FILES_SCHEMA = "doc_id long, repository string, path string, text string"
LICENSE_TEXTS = dict(reversed(TEMPLATES))


def test_files_use_own_license_or_inherit_from_nearest_directory(spark, rng):
    header = "".join(f" * {line}\n" for line in LICENSE_TEXTS["LGPL-2.1"].splitlines())
    cases = [
        (
            "r",
            "LICENSE",
            "Copyright 2020 A. Name\n\n" + LICENSE_TEXTS["MIT"],
            "MIT",
            "LICENSE",
        ),
        ("r", "./src//deep/a.c", "int main;", "MIT", "LICENSE"),
        ("r", "src/license.py", "print('driving license')", "MIT", "LICENSE"),
        ("r", "src/b.c", f"/*\n{header} */\nint b;", "LGPL-2.1", "src/b.c"),
        (
            "r",
            "c",
            "# x\n" * 30_000 + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "c",
        ),
        (
            "r",
            "lib/COPYING.txt",
            LICENSE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "lib/COPYING.txt",
        ),
        ("r", "lib/x/d.c", None, "BSD-3-Clause", "lib/COPYING.txt"),
        ("r", "library/e.c", "", "MIT", "LICENSE"),
        (
            "r",
            "lib/own/Licence",
            generate_random_text(rng, 90),
            UNKNOWN,
            "lib/own/Licence",
        ),
        ("r", "lib/own/f.c", "", UNKNOWN, "lib/own/Licence"),
        ("r", None, "", None, None),
        ("other", "src/a.c", "", None, None),
        (
            None,
            "LICENSE-APACHE",
            LICENSE_TEXTS["Apache-2.0"],
            "Apache-2.0",
            "LICENSE-APACHE",
        ),
        (None, "LICENSE-MIT", LICENSE_TEXTS["MIT"], "MIT", "LICENSE-MIT"),
        (None, "g.c", "", "MIT", "LICENSE-MIT"),
        (None, "h.c", "// SPDX-License-Identifier: GPL-2.0", "GPL-2.0", "h.c"),
    ]
    cases_with_ids = [*enumerate(cases), (1, cases[1]), (None, cases[3])]
    files = table(spark, [(i, *case[:3]) for i, case in cases_with_ids], FILES_SCHEMA)
    result = scan_licenses(add_conflicting_columns(files, "license folder row"))
    assert to_multiset(result, "doc_id", "license", "license_path") == Counter(
        (i, *case[3:]) for i, case in cases_with_ids
    )


def test_detects_wrapped_headers_without_line_comment_markers(spark, rng):
    # The copyright holder and the code surrounding the headers are synthetic.
    copyright_notice = "Copyright 2020 A. Name\nAll rights reserved.\n"
    code = textwrap.fill(generate_random_text(rng, 600), 72)
    layouts = '"""{}"""', "<!--\n{}\n-->", "/* {} */", "\n{}\n", "{}"
    cases = [("LICENSE", LICENSE_TEXTS["MIT"], "MIT", "own")]
    for name, template in TEMPLATES[:12]:
        sentences = re.split(r"(?<=[a-zA-Z][.:])\s", template)
        for paragraphs in [template], sentences:
            header = copyright_notice + "\n\n".join(
                textwrap.fill(text, 72) for text in paragraphs
            )
            cases += [
                ("a", f"{code}\n{layout.format(header)}\n{code}", name, "own")
                for layout in layouts
            ]
    cases.append(
        ("b", f"{code}\n\nCheck the driving license.\n\n{code}", "MIT", "inherited")
    )
    files = table(
        spark, [(i, "r", *case[:2]) for i, case in enumerate(cases)], FILES_SCHEMA
    )
    actual = collect_by_doc_id(scan_licenses(files), "license", "origin")
    assert actual == {i: case[2:] for i, case in enumerate(cases)}


def test_full_license_texts_are_inherited_and_variants_are_unknown(spark):
    texts = load_full_texts()
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} < set(
        texts
    )
    # The retitled license and the copyright holder are synthetic.
    texts[UNKNOWN] = texts["GPL-3.0"].replace("GNU GENERAL", "GNU NETWORK GENERAL")
    rows = [
        (None, name, "COPYING", f"(c) 2020 A. Name\n\n{text}")
        for name, text in texts.items()
    ]
    rows += [(i, name, "src/a.c", "int a;") for i, name in enumerate(texts)]
    result = scan_licenses(table(spark, rows, FILES_SCHEMA)).filter(
        "doc_id is not null"
    )
    assert collect_by_doc_id(result, "license") == dict(enumerate(texts))


def test_cosine_similarity_matches_reference_tfidf(spark, tmp_path, rng):
    shared_prefix = generate_random_text(rng, 30)
    templates = {
        name: f"{shared_prefix} {generate_random_text(rng, 40, 'abc')}"
        for name in ("A", "B", "C")
    }
    for name, text in templates.items():
        (tmp_path / f"{name}.txt").write_text(text)

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def to_tfidf(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (doc_freq[term] or 3)))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine(a, b):
        return sum(weight * b.get(term, 0) for term, weight in a.items())

    texts = [
        apply_random_edits(rng, text, n_edits)
        for text in templates.values()
        for n_edits in (0, 5, 20)
    ]
    files = table(
        spark,
        [(i, str(i), "LICENSE", text) for i, text in enumerate(texts)],
        FILES_SCHEMA,
    )
    actual = collect_by_doc_id(
        scan_licenses(files, read_templates(spark, tmp_path), 0.1), "cosine", "license"
    )
    for i, text in enumerate(texts):
        best_score, name = max(
            (cosine(to_tfidf(text), to_tfidf(t)), name) for name, t in templates.items()
        )
        assert actual[i] == (pytest.approx(best_score), name)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).count() == 0
