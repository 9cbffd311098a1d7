import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from reviewtide.llm import license_texts as texts
from reviewtide.llm import queries
from reviewtide.llm.licenses import find_notices, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
)


def bigrams(text):
    words = text.split()
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    templates = [
        (f"L{size}", generate_text(size, size).replace(".", ""))
        for size in (2, 3, 5, 9, 17, 60)
    ]
    lines = []
    for _, template in templates * 60:
        words = replace_random_words(template, rng.random(), rng.randint(0, 1)).split()
        padding = (
            generate_text(rng.random(), rng.randint(0, len(words)))
            .replace(".", "")
            .split()
        )
        lines.append(" ".join(words[rng.randint(0, len(words) // 2) :] + padding))
    expected = []
    for doc_id, line_bigrams in enumerate(map(bigrams, lines)):
        scores = [
            (
                -2
                * len(line_bigrams & bigrams(text))
                / (len(line_bigrams) + len(bigrams(text))),
                name,
            )
            for name, text in templates
        ]
        if -min(scores)[0] >= threshold:
            expected.append((doc_id, lines[doc_id], min(scores)[1], -min(scores)[0]))
    actual = find_notices(
        make_documents_df(spark, enumerate(lines)), templates, threshold
    ).collect()
    assert 20 < len(expected) < len(lines) and to_sorted_tuples(
        actual
    ) == to_sorted_tuples(expected)


def test_detects_notices_in_sentences_lines_comments_and_whole_files(spark):
    # The copyright holders are fictional.
    header = textwrap.indent(texts.GNU_HEADER.format("Lesser General", "2.1"), "# ")
    bsd_sections = [texts.BSD_TWO_CLAUSES, texts.BSD_THIRD_CLAUSE, texts.BSD_DISCLAIMER]
    cases = {
        f"{generate_text(1, 90)}\nReleased under the MIT licence.\n{generate_text(2, 90)}": [
            "MIT"
        ],
        f"{generate_text(1, 90)}. LICENSED UNDER CC BY-NC-SA 3.0! {generate_text(2, 90)}": [
            "CC-BY-NC-SA-3.0"
        ],
        f"# Copyright (c) 2020 A Holder\n#\n{header}\n#\n# {generate_text(3, 300)}": [
            "LGPL-2.1"
        ],
        f"Copyright 2020 A Holder\n\n{replace_random_words(texts.MIT_GRANT, 1, 9)}\n\n{texts.MIT_CONDITIONS_AND_DISCLAIMER}": [
            "MIT"
        ],
        "\n\n".join(bsd_sections): ["BSD-3-Clause"],
        "\n\n".join(bsd_sections[::2]): ["BSD-2-Clause"],
        "© 2021 A Holder, all rights reserved\n// SPDX-License-Identifier: Apache-2.0": [
            "Apache-2.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "She was released under the terms of her driving license.": [],
        "Released under the Imaginary License": [],
    }
    actual = sorted(scan_licenses(make_documents_df(spark, enumerate(cases))).collect())
    assert [row.licenses for row in actual] == list(cases.values())


def test_detects_every_template_embedded_in_long_text(spark):
    templates = texts.build_standard_templates()
    rows = []
    for doc_id, (_, template_text) in enumerate(templates):
        paragraphs = "\n\n".join(textwrap.wrap(template_text, 100))
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 200 + doc_id)} {paragraphs} {generate_text(-doc_id, 300)}",
            )
        )
    actual = sorted(scan_licenses(make_documents_df(spark, rows)).collect())
    assert [row[1:] for row in actual] == [(name, 1.0, [name]) for name, _ in templates]


def test_embedded_notices_suppress_overlapping_but_not_adjacent_matches(spark):
    bsd_text = f"{texts.BSD_TWO_CLAUSES}\n\n{texts.BSD_DISCLAIMER}"
    # Synthetic corruption of the license text.
    corrupted_text = replace_random_words(bsd_text, 1, 8)
    cases = {
        f"{bsd_text}\n\n{generate_text(1, 300)}": ["BSD-2-Clause"],
        "This project is licensed under the MIT License - see the LICENSE file for details": [
            "MIT"
        ],
        f"{generate_text(1, 250)} {corrupted_text} released under the MIT License": [
            "BSD-2-Clause",
            "MIT",
        ],
        f"{generate_text(1, 50)} licensed under CC BY 4.0 licensed under CC BY-SA 4.0 {generate_text(2, 50)}": [
            "CC-BY-4.0",
            "CC-BY-SA-4.0",
        ],
        f"{generate_text(1, 50)} this project is licensed under the Imaginary License {generate_text(2, 50)}": [],
        f"{generate_text(1, 50)} and as far as we know this project is licensed under the": [],
    }
    actual = sorted(scan_licenses(make_documents_df(spark, enumerate(cases))).collect())
    assert [row.licenses for row in actual] == list(cases.values())


def test_detects_license_text_on_copyright_lines(spark):
    # The copyright holders and the Acme license are fictional.
    mit_text = " ".join(
        f"{texts.MIT_GRANT} {texts.MIT_CONDITIONS_AND_DISCLAIMER}".split()
    )
    cases = [
        f"Copyright (c) 2020 Acme {mit_text}",
        "Copyright 2020 Acme | Released under the MIT License",
        f"© 2020 {generate_text(1, 40).replace('.', '')}, released under the MIT licence. {generate_text(2, 40)}",
        "Released under\nCopyright 2020 Acme\nthe MIT License",
    ]
    actual = scan_licenses(make_documents_df(spark, enumerate(cases))).collect()
    assert [row[1:] for row in actual] == [("MIT", 1.0, ["MIT"])] * len(cases)
    custom_license = "Copyright 2020 Acme, whose anvils anyone may borrow"
    actual = scan_licenses(
        make_documents_df(spark, [(1, custom_license)]), [("Acme", custom_license)]
    ).collect()
    assert actual == [(1, "Acme", 1.0, ["Acme"])]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_without_python_udfs(spark, capsys, rows):
    licensed_rows = [
        (77, f"{generate_text(1, 30_000)}\nLicensed under the ISC License")
    ] * len(rows[:2])
    docs_df = make_documents_df(spark, rows + licensed_rows).withColumns(
        {"license": F.lit(1), "words": F.lit(2)}
    )
    scanned_df = scan_licenses(docs_df)
    expected = [(doc_id, None, None, []) for doc_id, _ in rows]
    expected += [(77, "ISC", 1.0, ["ISC"])] * len(licensed_rows)
    assert to_sorted_tuples(scanned_df.collect()) == to_sorted_tuples(expected)
    scanned_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_query_detects_all_license_notices_in_sample_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    actual = (
        queries.document_licenses(spark, sample_dir).join(docs_df, "doc_id").collect()
    )
    assert len(actual) == docs_df.count()
    for row in actual:
        assert bool(row.license) == bool(
            re.search("(?i)license|rights reserved", row.text)
        )
