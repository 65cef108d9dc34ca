"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.llm.made_up import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows
from tierlake.llm import corpus, queries
from tierlake.llm.corpus import BENCHMARK, DOCUMENTS
from tierlake.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    build_templates,
)
from tierlake.llm.licenses import scan_licenses
from tierlake.sources.tables import create_small_dataframe

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. Later {} walks the same {} {} back home."
    " How far did they walk in all?"
).format
ORIGINAL_QUESTION = QUESTION_TEMPLATE("Ada", 3, "miles", "Ben", "Ada", 3, "miles")


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, None),
        (3, "too short"),
        (None, generate_text(70, 902)),
    ]
    items += [
        (4, "Sum up 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"),
        (5, generate_text(60, 5)),
    ]
    return create_documents_df(spark, items, BENCHMARK.schema)


def test_numbers_names_and_units_become_placeholders(spark):
    docs = create_documents_df(
        spark, [(1, "If Zoë pays $1,200.50 for TWO kg, HOW much?")]
    )
    expected = "if <name> pays <unit> <number> for <number> <unit> how much"
    assert build_templates(docs, "doc_id").first().template == expected.split()


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_flags_only_verbatim_and_consistently_reparameterised_matches(spark, benchmark):
    variant = QUESTION_TEMPLATE("Noor", "7.5", "km", "Li", "Noor", "7.5", "km")
    verbatim = (True, False)
    reparameterised = (True, True)
    clean = (False, False)
    cases = [
        (f"{generate_text(120_000, 1)} {ORIGINAL_QUESTION}", verbatim),
        (ORIGINAL_QUESTION.upper().replace(" ", "!! "), verbatim),
        (ORIGINAL_QUESTION.lower(), verbatim),
        (" ".join(generate_text(60, 5).split()[20:33]), verbatim),
        (QUESTION_TEMPLATE("Ada", 3, "miles", "Ben", "Ada", 4, "miles"), verbatim),
        (f"{generate_text(9, 2)} {variant} {generate_text(9, 3)}", reparameterised),
        (
            f"{variant} {QUESTION_TEMPLATE('Al', 'two', 'feet', 'Jo', 'Al', 'two', 'feet')}",
            reparameterised,
        ),
        (QUESTION_TEMPLATE("Noor", 7, "km", "Li", "Li", 7, "km"), clean),
        (QUESTION_TEMPLATE("Noor", 7, "km", "Li", "Noor", 9, "km"), clean),
        (QUESTION_TEMPLATE("Noor", 7, "km", "Noor", "Noor", 7, "km"), clean),
        (" ".join(generate_text(60, 5).split()[20:32]), clean),
        (" ".join(map(str, range(100))), clean),
    ]
    docs = create_documents_df(
        spark, [*enumerate(text for text, _ in cases), *edge_case_rows()]
    )
    flagged_df = flag_contamination(docs, benchmark)
    expected = [(doc_id, *flags) for doc_id, (_, flags) in enumerate(cases)]
    expected += [(doc_id, *clean) for doc_id, _ in edge_case_rows()]
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "reparameterised"), expected
    )
    assert flagged_df.where("doc_id = 3").first()[2:4] == (1, 13 / 60)


def test_flags_copies_of_short_and_placeholder_heavy_items(spark):
    items = [
        "Sum up 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15",
        "What is 12 + 7 * 3 - 4 / 2 + 9 - 1 + 5?",
        "Did Alan Turing meet Kurt Goedel, Alonzo Church or John Nash in Princeton, New Jersey?",
        "31 + 41 + 59 + 26 + 53 + 58 + 97 + 93 + 23 = ?",
        "Who wrote Middlemarch?",
        "What is 17 * 23?",
    ]
    case_transforms = (str, str.lower, str.upper, str.title)
    copies = items + [
        f"{generate_text(9, 1)} {transform(item)} {generate_text(9, 2)}"
        for item in items
        for transform in case_transforms
    ]
    clean_texts = [
        "What is 1 + 2 * 3 - 5 / 8 + 9 - 6 + 4?",
        "Who wrote Emma?",
        "What is 17",
    ]
    clean_texts += [" ".join(map(str, range(100)))]
    benchmark = create_documents_df(spark, enumerate(items), BENCHMARK.schema)
    flagged_df = flag_contamination(
        create_documents_df(spark, enumerate(copies + clean_texts)), benchmark
    )
    expected = [(True, 1, 1.0, False)] * len(copies) + [(False, 0, 0.0, False)] * len(
        clean_texts
    )
    assert_same_rows(
        flagged_df, [(doc_id, *values) for doc_id, values in enumerate(expected)]
    )


def test_keeps_clean_rows_and_preserves_columns(spark, benchmark):
    docs = create_documents_df(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (None, ORIGINAL_QUESTION),
            (2, None),
            (3, "a"),
            (3, "a"),
        ],
    )
    assert_same_rows(drop_contaminated(docs, benchmark), docs.where("doc_id > 1"))


def test_handles_empty_benchmark_or_documents(spark, benchmark):
    empty_benchmark_df = create_small_dataframe(spark, [], BENCHMARK.schema)
    flagged_df = flag_contamination(
        create_documents_df(spark, [(1, ORIGINAL_QUESTION)]), empty_benchmark_df
    )
    assert collect_sorted_rows(flagged_df) == [(1, False, 0, 0.0, False)]
    assert flag_contamination(create_documents_df(spark, []), benchmark).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_tables):
    items = [row.text for row in BENCHMARK.read(spark, sample_tables).collect()]
    docs = DOCUMENTS.read(spark, sample_tables).collect()
    expected = [(row.doc_id, any(item in row.text for item in items)) for row in docs]
    flagged_df = queries.benchmark_contamination(spark, sample_tables)
    assert_same_rows(flagged_df.select("doc_id", "contaminated"), expected)


def test_decontamination_and_license_scans_avoid_python_udfs_and_cross_joins(
    spark, benchmark
):
    docs = create_documents_df(spark, [(1, ORIGINAL_QUESTION)]).withColumn(
        "path", col("text")
    )
    with patch.object(
        corpus, "materialize", wraps=corpus.materialize
    ) as materialize_spy:
        result_dfs = [flag_contamination(docs, benchmark), scan_licenses(docs)]
    plans = "".join(
        map(
            physical_plan,
            result_dfs + [call.args[0] for call in materialize_spy.mock_calls],
        )
    )
    assert re.findall(r".*(?:Python|Pandas|Arrow|Cartesian|NestedLoop).*", plans) == []
