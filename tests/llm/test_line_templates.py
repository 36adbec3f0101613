"""Test template line deduplication against handwritten cases and a brute-force reference."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, collect_column, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tickwright.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    recurring_templates,
)

TREE_CONFIGS = [TemplateTree(), TemplateTree(leaf_tokens=1)]


def template_matches(template: tuple, candidate: tuple, tree: TemplateTree) -> bool:
    is_covered = any(template) and all(
        t in (None, c) for t, c in zip(template, candidate)
    )
    match_count = sum(t == c for t, c in zip(template, candidate))
    return (
        template == candidate
        or is_covered
        and match_count >= tree.similarity * len(candidate)
    )


def brute_force(rows: list[tuple], tree: TemplateTree) -> list[tuple]:
    leaves = defaultdict(list)
    for doc_id, text in rows:
        for line_idx, line in enumerate(text.split("\n")):
            tokens = line.split()
            masked = [None if re.search("[0-9]", token) else token for token in tokens]
            tokens = masked if 2 * masked.count(None) <= len(tokens) else tokens
            if tokens:
                leaves[len(tokens), *tokens[: tree.leading_tokens]].append(
                    (doc_id, line_idx, tokens)
                )

    dropped = set()
    for (length, *_), lines in leaves.items():
        lines_by_template = defaultdict(set)
        support = Counter(field for *_, tokens in lines for field in enumerate(tokens))
        for doc_id, line_idx, tokens in lines:
            counts = [support[field] for field in enumerate(tokens)]
            baseline_support = sorted(counts, reverse=True)[
                math.ceil(tree.similarity * length) - 1
            ]
            template = tuple(
                t if 2 * n > baseline_support else None for t, n in zip(tokens, counts)
            )
            lines_by_template[template].add((doc_id, line_idx))

        min_documents = max(
            tree.min_documents, tree.short_min_documents * (length <= tree.short_tokens)
        )
        for template in lines_by_template:
            matches = set().union(
                *(
                    lines_by_template[c]
                    for c in lines_by_template
                    if template_matches(template, c, tree)
                )
            )
            if len({n for n, _ in matches}) >= min_documents:
                dropped |= matches

    return [
        (
            n,
            "\n".join(
                line for i, line in enumerate(text.split("\n")) if (n, i) not in dropped
            ),
        )
        for n, text in rows
    ]


@pytest.mark.parametrize("tree", TREE_CONFIGS)
def test_drops_template_lines_and_keeps_prose_and_numeric_data(spark, tree):
    rng = random.Random(8)
    bodies = [
        f"The other {random_text(rng, 6)}\n\n{n} {n + 1} {n * 7}" for n in range(4)
    ]
    names = ("ana", "bo", "cy", "di")
    rows = [
        (
            n,
            f"Page {n} of 9\n{bodies[n]}\nPosted by {names[n]} in the daily market news\r",
        )
        for n in range(4)
    ]
    cleaned_df = drop_template_lines(documents(spark, rows), tree)
    assert collect_column(cleaned_df, "text", "doc_id") == bodies
    assert collect_rows(cleaned_df.select("n_lines", "dropped_lines").distinct()) == [
        (5, [0, 4])
    ]


@pytest.mark.parametrize("leaf_tokens", [1, 400, 10**6])
def test_matches_brute_force_regardless_of_leaf_partitioning(
    spark, tiny_sizes, leaf_tokens
):
    rng = random.Random(9)

    def make_line() -> str:
        choices = (
            ["a"],
            ["b", "b", "7"],
            ["c"] * 5 + ["d"],
            "efghijk",
            "lm",
            ["n", "n", "x1"],
        )
        return (
            " ".join(map(rng.choice, choices[: rng.randint(0, 6)]))
            + " "
            + random_text(rng, 1)
        )

    rows = [
        (n, "\n".join([make_line(), random_text(rng, 5), make_line()]))
        for n in range(150)
    ]
    tree = TemplateTree(min_documents=12, leaf_tokens=leaf_tokens)
    expected = brute_force(rows, tree)
    assert 10 < sum(before != after for before, after in zip(rows, expected)) < 140
    cleaned_df = drop_template_lines(documents(spark, rows), tree)
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("tree", TREE_CONFIGS)
def test_drops_lines_shared_by_two_documents_unless_very_short(spark, tree):
    rng = random.Random(10)
    shared_line = random_text(rng, 60)
    bodies = [f"{random_text(rng, 30)}\nThank you" for _ in range(2)]
    rows = [
        (n, f"{shared_line}\n{text}\nShare this page") for n, text in enumerate(bodies)
    ]
    cleaned_df = drop_template_lines(documents(spark, rows), tree)
    assert collect_column(cleaned_df, "text", "doc_id") == bodies
    assert collect_column(cleaned_df, "dropped_lines", "doc_id") == [[0, 3], [0, 3]]


@pytest.mark.parametrize(
    "tree", [TemplateTree(), TemplateTree(min_documents=3, leaf_tokens=1)]
)
def test_most_common_field_value_counts_toward_wildcard_template(spark, tree):
    rows = [
        (n, f"Posted by {name} in the news")
        for n, name in enumerate(["bo", "ana", "ana"])
    ]
    rows.append((3, "Posted by ana in the forum"))
    # Not recurring: variants within a single document, or words replacing too many numeric fields.
    unchanged_rows = [(4, "Sent by cy today\nSent by cy today\nSent by di today")]
    unchanged_rows += [(5, "Up to 5 10"), (6, "Up to no good")]
    cleaned_df = drop_template_lines(documents(spark, rows + unchanged_rows), tree)
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(n, "") for n, _ in rows] + unchanged_rows
    )


def test_common_and_rare_values_share_template_for_report_and_keep_first(spark):
    docs_df = documents(
        spark, [(n, f"Sent by {name} from my phone") for n, name in enumerate("abb")]
    )
    assert collect_rows(recurring_templates(docs_df)) == [
        ("Sent by <*> from my phone", 3)
    ]
    cleaned_df = drop_template_lines(docs_df, keep_first=True)
    assert collect_column(cleaned_df, "text", "doc_id") == [
        "Sent by a from my phone",
        "",
        "",
    ]


def test_reported_templates_show_variable_fields_as_wildcards(spark):
    rows = [
        (n, f"Page {n} of 9\nSent by {name} from my phone")
        for n, name in enumerate("abc")
    ]
    expected = [("Page <*> of 9", 3), ("Sent by <*> from my phone", 3)]
    assert_same_rows(
        recurring_templates(documents(spark, [*rows, (7, "Page one")])), expected
    )


def test_keep_first_preserves_lines_in_lowest_id_document(spark):
    docs_df = documents(
        spark, [(None, "all the same"), *((n, "all the same") for n in (9, 4, 6))]
    )
    cleaned_df = drop_template_lines(docs_df, keep_first=True, report=False)
    assert cleaned_df.columns == docs_df.columns
    assert collect_column(cleaned_df, "text", "doc_id") == ["", "all the same", "", ""]


def test_edge_case_and_duplicate_rows_are_unchanged(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "twice\ntwice\ntwice")] * 4,
        (None, "twice"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(drop_template_lines(docs_df, report=False), docs_df)
    assert collect_rows(drop_template_lines(documents(spark, []))) == []


def test_handles_document_with_many_lines(spark):
    numeric_text = "\n".join(f"{n} {n}" for n in range(60_000))
    rows = [
        (1, numeric_text.replace("\n", "\nread more\n")),
        (2, "read more"),
        (3, "read more"),
    ]
    assert collect_column(drop_template_lines(documents(spark, rows)), "text") == [
        "",
        "",
        numeric_text,
    ]
