"""Tests for cosine-similarity license matching and inheritance from the nearest license file."""

import math
import textwrap
from collections import Counter
from random import Random
from unittest.mock import patch

import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows
from tierlake.llm.corpus import stored
from tierlake.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from tierlake.llm.licenses import scan_licenses

SCHEMA = "doc_id bigint, path string, text string"
LONGEST_TEMPLATES = dict(
    sorted(standard_templates(), key=lambda template: len(template[1]))
)


def make_license_header(license_id: str) -> str:
    """Build a header from the license's longest template, with a fictional copyright holder."""
    wrapped = textwrap.indent(
        textwrap.fill(" ".join(LONGEST_TEMPLATES[license_id].split()), 60), "# "
    )
    return f"# Copyright (c) 2031 Nobody Ltd.\n# All rights reserved.\n#\n{wrapped}\n\nx = 1\n"


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_file_header_takes_precedence_over_nearest_license_file(spark):
    mit = ("MIT", "inherited", "a/LICENSE")
    gpl = ("GPL-2.0", "inherited", "a/b/COPYING.txt")
    no_license = (None, "none", None)
    long_text = f"{generate_text(120_000, 1)}\nLicensed under CC BY-SA 4.0."
    cases = [
        ("a/LICENSE", make_license_header("MIT"), ("MIT", "license_file", "a/LICENSE")),
        (
            "a/b/COPYING.txt",
            make_license_header("GPL-2.0"),
            ("GPL-2.0", "license_file", "a/b/COPYING.txt"),
        ),
        ("a/b/c/d/deep.py", "x = 1", gpl),
        ("a/b/c/d/deep.py", "x = 1", gpl),
        ("/a//b/c/LICENSE", "An unreadable licence of somebody's own making.", gpl),
        (
            "a/bb/license.py",
            make_license_header("BSD-3-Clause"),
            ("BSD-3-Clause", "header", "a/bb/license.py"),
        ),
        (
            "a/bb/prose.txt",
            "They lost their fishing license, and all grazing rights too.",
            mit,
        ),
        ("a/long.txt", long_text, ("CC-BY-SA-4.0", "header", "a/long.txt")),
        (
            "z/closed.txt",
            "© Nobody. All rights reserved.",
            (ALL_RIGHTS_RESERVED, "header", "z/closed.txt"),
        ),
        ("t/LICENSE-MIT", "MIT License", ("MIT", "license_file", "t/LICENSE-MIT")),
        ("t/LICENSE-ISC", "ISC License", ("ISC", "license_file", "t/LICENSE-ISC")),
        ("t/tied.c", "", ("ISC", "inherited", "t/LICENSE-ISC")),
        (None, "// SPDX-License-Identifier: MPL-2.0", ("MPL-2.0", "header", None)),
        ("", None, no_license),
        *((f"a/odd/{i}", text, mit) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    licenses_df = scan_licenses(
        create_documents_df(spark, [(None, *case[:2]) for case in cases], SCHEMA)
    )
    assert_same_rows(
        licenses_df.drop("similarity"),
        [(None, path, *expected) for path, _, expected in cases],
    )


def test_distinguishes_similar_licenses(spark):
    files_df = create_documents_df(
        spark,
        [
            (1, license_id, make_license_header(license_id))
            for license_id in LONGEST_TEMPLATES
        ],
        SCHEMA,
    )
    assert_same_rows(
        scan_licenses(files_df).select("path", "license"),
        zip(LONGEST_TEMPLATES, LONGEST_TEMPLATES),
    )


def test_identifies_license_from_each_template(spark):
    cases = [*standard_templates(), ("GPL-3.0", "Distributed under the GNU GPL v3")]
    cases += [(None, "Version 2.0"), (None, "Submit the disc.")]
    input_rows = [
        (doc_id, "a.c", " ".join(text.split()))
        for doc_id, (_, text) in enumerate(cases)
    ]
    licenses_df = scan_licenses(create_documents_df(spark, input_rows, SCHEMA))
    assert_same_rows(
        licenses_df.select("doc_id", "license"),
        enumerate(license_id for license_id, _ in cases),
    )


def test_custom_templates_match_without_legal_keywords(spark):
    # These licenses are fictional.
    templates = {
        "tea": "Keep this note and buy me a tea",
        "frei": "Zur freien Verwendung für alle",
    }
    files_df = create_documents_df(
        spark, [(1, license_id, text) for license_id, text in templates.items()], SCHEMA
    )
    licenses_df = scan_licenses(files_df, templates.items())
    assert_same_rows(licenses_df.select("path", "license"), zip(templates, templates))


def test_similarity_is_the_cosine_of_tf_idf_vectors(spark):
    templates = {"one": "free free licence for all", "two": "closed licence for none"}
    notice = "a free licence for all for ever"

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def compute_normalized_tf_idf(text: str) -> Counter:
        doc_frequencies = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(3 / (doc_frequencies[term] + 1)))
            for term, count in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    cosine = sum(
        w * compute_normalized_tf_idf(notice)[term]
        for term, w in compute_normalized_tf_idf(templates["one"]).items()
    )
    files_df = create_documents_df(
        spark, [(1, "LICENSE", notice), (2, "x/y", None)], SCHEMA
    )
    for row in scan_licenses(files_df, templates.items(), min_similarity=0.1).collect():
        assert (row.license, row.similarity) == ("one", pytest.approx(cosine, abs=1e-6))


def test_prose_containing_template_words_is_not_materialized(spark):
    lines = [
        f"{generate_text(15, n)} was one for the {generate_text(15, -n)}"
        for n in range(1, 1_001)
    ]
    files_df = create_documents_df(
        spark, [(1, "a.txt", "\n".join([*lines, "MIT License"]))], SCHEMA
    )
    row_counts = []

    def materialize_and_count(df):
        materialized_df = stored(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    with patch("tierlake.llm.licenses.stored", materialize_and_count):
        assert scan_licenses(files_df).first().license == "MIT"
    assert sum(row_counts) < 3_000


def test_min_similarity_drops_exactly_the_matches_below_threshold(spark):
    rng, texts = Random(1), []
    for license_id, template in standard_templates():
        for seed in range(4 * (license_id != ALL_RIGHTS_RESERVED)):
            words = template.split() * rng.randint(1, 3)
            texts.append(
                " ".join([*words, generate_text(rng.randint(0, 3 * len(words)), seed)])
            )
    files_df = create_documents_df(
        spark, [(n, "a.c", text) for n, text in enumerate(texts)], SCHEMA
    )
    expected = (
        scan_licenses(files_df, min_similarity=0).filter("similarity >= 0.5").collect()
    )
    assert 50 < len(expected) < len(texts) - 50
    assert_same_rows(scan_licenses(files_df).dropna(subset="license"), expected)


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(create_documents_df(spark, [], SCHEMA)).isEmpty()
