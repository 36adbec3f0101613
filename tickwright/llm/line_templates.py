"""Remove boilerplate lines using log-parser-style template mining.

Lines are grouped in a fixed-depth parse tree: first by token count, then by their leading tokens.
Tokens containing a digit are masked as wildcards up front. Within a leaf, a token's support is the
number of lines that have it at the same position. A given fraction of a line's highest-support
tokens sets its baseline support, and tokens with at most half that support also become wildcards.
The masked line is called its form. Unlike incremental clustering, this is order-independent.

A field's most common value can remain constant in a form. Each form is therefore a template that
also matches the other forms in its leaf that contain all its constant tokens, provided it has any,
and agree with it in the given fraction of positions. Documents are counted across all these forms.

Only token hashes are shuffled to the leaves. A leaf is normally generalised in a single task.
Skewed leaves are processed with aggregations and joins instead, which yields the same templates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickwright.llm import arrays
from tickwright.llm.frames import (
    document_key,
    unnest_columns,
    sanitize_text,
    nest_columns,
)
from tickwright.scaling.groups import lookup
from tickwright.session import cut_lineage, get_shuffle_partitions

_WILDCARD = 0
_LINE_KEYS = ("key", "line")
_FIELD_KEYS = ("leaf", "place", "token")
# A leaf with fewer lines than this is not worth splitting just to balance the tasks.
_MIN_SKEWED_LEAF_SIZE = 1000
_COMPARISON_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and recurrence thresholds for template mining.

    A template recurs if it appears in at least ``min_documents`` documents. Lines of up to
    ``short_tokens`` tokens often match by chance, so they must also appear in at least
    ``short_min_documents`` documents.

    Lines of the same template agree in token count, in their first ``leading_tokens`` tokens and
    in at least a ``similarity`` fraction of all tokens. ``leaf_tokens`` is the maximum size, in
    tokens, of a leaf processed in a single task. It does not affect the results.
    """

    min_documents: int = 2
    leading_tokens: int = 2
    similarity: float = 0.7
    leaf_tokens: int = 1_000_000
    short_tokens: int = 2
    short_min_documents: int = 3

    def __post_init__(self) -> None:
        if (
            self.min_documents < 2
            or self.leading_tokens < 0
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "need min_documents >= 2, leading_tokens >= 0 and 0 < similarity <= 1"
            )

    def recurs(self, length: Column, n_documents: Column) -> Column:
        """Check whether a template of ``length`` tokens appears in enough documents to recur."""
        is_significant = (length > self.short_tokens) | (
            n_documents >= self.short_min_documents
        )
        return (n_documents >= self.min_documents) & is_significant


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    report: bool = True,
) -> DataFrame:
    """Remove lines that match a recurring template from the ``text`` column.

    Lines are split on line feeds. Every row is kept, even if all its lines are removed. Blank
    lines are always kept, and texts with nothing to remove, including nulls, are unchanged. Rows
    with the same id and text count as one document, so duplicate rows and lines repeated within
    a document do not make a template recur.

    With ``keep_first``, a template is kept in the document with the lowest id (nulls last).
    ``report`` adds the original ``n_lines`` and the zero-based indices of the ``dropped_lines``.
    """
    dropped = recurring_lines(docs, tree, keep_first)
    dropped_by_doc = dropped.groupBy("key").agg(
        sort_array(collect_set("line")).alias("dropped")
    )
    # With both sides freshly shuffled, Spark can split a partition skewed by duplicate rows.
    joined_df = nest_columns(docs, key=document_key()).join(
        cut_lineage(dropped_by_doc), "key", "left"
    )
    joined_df = joined_df.withColumn("lines", split(sanitize_text("row.text"), "\n"))
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(transform(kept_indices, lambda i: col("lines")[i]), "\n")
    results = {"text": when(isnull("dropped"), col("row.text")).otherwise(cleaned_text)}
    if report:
        results["n_lines"] = when(col("row.text") != "", size("lines")).otherwise(0)
        results["dropped_lines"] = coalesce("dropped", array())
    return unnest_columns(joined_df, **results)


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring ``template`` and its ``n_lines`` to preview what would be dropped.

    Templates are rendered with ``<*>`` at positions where their lines differ.
    """
    grouped = recurring_lines(docs, tree).groupBy("key")
    matches_by_doc = grouped.agg(collect_set(struct("line", "template")).alias("found"))
    texts = docs.select(
        document_key().alias("key"), split(sanitize_text(), "\n").alias("lines")
    )
    lines = texts.join(cut_lineage(matches_by_doc), "key").select(
        "lines", inline("found")
    )
    tokens = regexp_extract_all(col("lines")[col("line")], lit(r"\S+"), 0)
    display_token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        "<*>"
    )
    ordered_tokens = sort_array(collect_list(struct("place", "shown")))["shown"]
    return (
        lines.select(
            col("template").alias("hash"), posexplode(tokens).alias("place", "token")
        )
        .groupBy("hash", "place")
        .agg(display_token.alias("shown"), count("*").alias("n_lines"))
        .groupBy("hash")
        .agg(
            array_join(ordered_tokens, " ").alias("template"),
            F.max("n_lines").alias("n_lines"),
        )
        .drop("hash")
    )


def recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Return the document ``key``, ``line`` number and ``template`` hash of each line to drop.

    A line matching several recurring templates is assigned the one that matches the most forms.
    """
    line_templates = cut_lineage(_line_templates(docs, tree))
    lines = line_templates.filter("form = template").drop("template")
    form_templates = cut_lineage(line_templates.select("form", "template").distinct())

    # The first few documents per form determine whether a template recurs and its first document.
    sort_key = struct(isnull("key.doc_id"), "key")
    rank = row_number().over(Window.partitionBy("form").orderBy(sort_key))
    ranked_docs = (
        lines.select("form", "length", "key").distinct().withColumn("rank", rank)
    )
    top_docs = ranked_docs.filter(
        col("rank") <= max(tree.min_documents, tree.short_min_documents)
    )
    recurring = (
        lookup(form_templates, top_docs, ["form"])
        .groupBy("template", "length")
        .agg(
            count_distinct("key").alias("documents"),
            count_if(col("rank") == 1).alias("forms"),
            F.min(sort_key).alias("first"),
        )
        .filter(tree.recurs(col("length"), col("documents")))
        .select("template", "forms", "first")
    )
    first_key = F.min("first")["key"].alias("first")
    best_template = F.max(struct("forms", "template"))["template"].alias("template")
    best_matches = (
        lookup(form_templates, recurring, ["template"])
        .groupBy("form")
        .agg(first_key, best_template)
    )
    matched_lines = lookup(lines, best_matches, ["form"])
    return matched_lines.filter("key != first" if keep_first else "true").select(
        *_LINE_KEYS, "template"
    )


def _line_templates(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the ``length`` and ``form`` of each line that may recur, plus its templates.

    Each line has one row with its own form as the ``template``. Additional rows, one per pair,
    map a ``form`` to every other ``template`` that matches it.
    """
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, line int, leaf long, tokens array<int>"
    lines = texts.mapInArrow(
        partial(_parse_lines, leading_tokens=tree.leading_tokens), schema
    )

    def generalise_by_partition(df: DataFrame) -> DataFrame:
        leaves = df.repartition("leaf").sortWithinPartitions("leaf")
        output_schema = (
            f"key {key_type}, line int, length int, form long, template long"
        )
        return leaves.mapInArrow(partial(_generalise_leaves, tree=tree), output_schema)

    skewed_leaves = _find_skewed_leaves(lines, tree)
    if skewed_leaves.isEmpty():
        return generalise_by_partition(lines)
    flagged_df = lookup(
        lines, skewed_leaves.withColumn("is_crowded", lit(True)), ["leaf"], "left"
    )
    unskewed_df = generalise_by_partition(
        flagged_df.filter(isnull("is_crowded")).drop("is_crowded")
    )
    return unskewed_df.union(
        _generalise_by_joins(cut_lineage(flagged_df.filter("is_crowded")), tree)
    )


def _find_skewed_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the leaves that exceed the per-task token limit or the average partition size."""
    aggregations = (count("*").alias("lines"), F.sum(size("tokens")).alias("tokens"))
    sizes = cut_lineage(lines.groupBy("leaf").agg(*aggregations))
    lines_per_task = (
        sizes.agg(F.sum("lines")).first()[0] or 0
    ) / get_shuffle_partitions(lines.sparkSession)
    is_skewed = (col("tokens") > tree.leaf_tokens) | (
        col("lines") > max(lines_per_task, _MIN_SKEWED_LEAF_SIZE)
    )
    return sizes.filter(is_skewed).select("leaf")


def _parse_lines(
    batches: Iterator[pa.RecordBatch], leading_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield the leaf and the token hashes of every non-blank line."""
    for batch in batches:
        for rows, texts in arrays.iter_text_chunks(batch["text"]):
            lines = pc.split_pattern(texts, "\n")
            words = arrays.split_words(lines.flatten())
            n_lines = arrays.list_lengths(lines)
            lengths = arrays.list_lengths(words)
            encoded = words.flatten().dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            tokens = arrays.hash_strings(encoded.dictionary).astype(np.int32)[word_ids]

            # Mostly numeric lines are data, so only their exact duplicates count as boilerplate.
            has_digit = pc.match_substring_regex(encoded.dictionary, "[0-9]")
            is_number = has_digit.to_numpy(zero_copy_only=False)[word_ids]
            is_prose = 2 * arrays.sums_by_list(is_number, lengths) <= lengths
            tokens[is_number & np.repeat(is_prose, lengths)] = _WILDCARD

            path = np.zeros((len(lengths), 1 + leading_tokens), np.int32)
            path[:, 0], starts = lengths, arrays.lengths_to_offsets(lengths)[:-1]
            for depth in range(leading_tokens):
                path[lengths > depth, 1 + depth] = tokens[
                    starts[lengths > depth] + depth
                ]
            paths = arrays.to_binary_array(
                path.ravel(), np.full(len(path), path.shape[1])
            )
            parsed = {
                "key": batch["key"][rows].take(arrays.parent_indices(n_lines)),
                "line": arrays.concat_ranges(0, n_lines).astype(np.int32),
                "leaf": arrays.hash_strings(paths).view(np.int64),
                "tokens": arrays.to_list_array(tokens, lengths),
            }
            yield pa.record_batch(parsed).filter(lengths > 0)


def _generalise_leaves(
    batches: Iterator[pa.RecordBatch], tree: TemplateTree
) -> Iterator[pa.RecordBatch]:
    for leaves in arrays.rebatch_by_group(batches, ["leaf"]):
        _, sizes = arrays.find_runs(leaves["leaf"].to_numpy())
        can_recur = sizes >= tree.min_documents
        lines = leaves.filter(np.repeat(can_recur, sizes))
        sizes = sizes[can_recur]
        token_lists = lines["tokens"].combine_chunks()
        tokens = token_lists.flatten().to_numpy()
        lengths = arrays.list_lengths(token_lists)
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        line_idx = arrays.parent_indices(lengths)

        # Identify each position in a leaf by its token offset in the leaf's first line.
        positions = arrays.concat_ranges(
            np.repeat(starts[arrays.lengths_to_offsets(sizes)[:-1]], sizes), lengths
        )
        field_ids = _assign_field_ids(positions, tokens)
        support = np.bincount(field_ids)[field_ids]
        support_desc = -np.sort((line_idx << 32) - support) & 0xFFFFFFFF
        baseline_support = support_desc[
            starts + np.ceil(tree.similarity * lengths).astype(int) - 1
        ]
        masked_tokens = np.where(
            2 * support > baseline_support[line_idx], tokens, _WILDCARD
        )

        hashes = arrays.hash_strings(
            arrays.to_binary_array(masked_tokens, lengths)
        ).view(np.int64)
        forms, first_rows, line_to_form = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        line_forms = lines.select(_LINE_KEYS).append_column(
            "length", pa.array(lengths, pa.int32())
        )
        line_forms = line_forms.append_column("form", pa.array(hashes))
        may_recur = np.bincount(line_to_form) > 1
        token_idx = arrays.concat_ranges(starts[first_rows], lengths[first_rows])
        for form_idx, template_idx in _match_templates(
            positions[token_idx],
            masked_tokens[token_idx],
            lengths[first_rows],
            tree.similarity,
        ):
            may_recur[form_idx] = may_recur[template_idx] = True
            matches = line_forms.take(first_rows[form_idx]).append_column(
                "template", pa.array(forms[template_idx])
            )
            yield from matches.to_batches()
        self_matches = line_forms.append_column("template", line_forms["form"])
        yield from self_matches.filter(may_recur[line_to_form]).to_batches()


def _assign_field_ids(positions: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Assign a dense zero-based id to each distinct (position, token) pair."""
    return (
        pa.array(positions << 32 | tokens.view(np.uint32))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _match_templates(
    positions: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of distinct forms where the second is a template matching the first.

    A template is only compared with forms that contain its rarest constant token and whose
    wildcard positions, as a 64-bit mask, are a subset of its own.
    """
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    is_wildcard = tokens == _WILDCARD
    n_wildcards = arrays.sums_by_list(is_wildcard, lengths)
    wildcard_masks = np.bitwise_or.reduceat(
        is_wildcard.astype(np.int64) << (positions & 63), starts
    )
    templates = np.flatnonzero((n_wildcards > 0) & (n_wildcards < lengths))

    field_ids = _assign_field_ids(positions, tokens)
    counts = np.bincount(field_ids)
    frequency_keys = np.where(
        is_wildcard, np.iinfo(np.int64).max, counts[field_ids] << 32 | field_ids
    )
    anchors = np.minimum.reduceat(frequency_keys, starts)[templates] & 0xFFFFFFFF
    anchor_offsets = np.flatnonzero(np.isin(field_ids, anchors))
    anchor_offsets = anchor_offsets[np.argsort(field_ids[anchor_offsets])]
    candidate_forms = starts.searchsorted(anchor_offsets, "right") - 1
    candidate_starts = field_ids[anchor_offsets].searchsorted(anchors)
    n_candidates = counts[anchors]

    for chunk in arrays.chunk_slices(
        n_candidates * lengths[templates], _COMPARISON_BATCH_TOKENS
    ):
        form_idx = candidate_forms[
            arrays.concat_ranges(candidate_starts[chunk], n_candidates[chunk])
        ]
        template_idx = np.repeat(templates[chunk], n_candidates[chunk])
        may_match = (n_wildcards[form_idx] < n_wildcards[template_idx]) & (
            (wildcard_masks[form_idx] & ~wildcard_masks[template_idx]) == 0
        )
        form_idx, template_idx = form_idx[may_match], template_idx[may_match]
        n_tokens = lengths[template_idx]
        form, template = (
            tokens[arrays.concat_ranges(starts[idx], n_tokens)]
            for idx in (form_idx, template_idx)
        )
        mismatches = arrays.sums_by_list(
            (form != template) & (template != _WILDCARD), n_tokens
        )
        is_match = (mismatches == 0) & (
            arrays.sums_by_list(form == template, n_tokens) >= similarity * n_tokens
        )
        yield form_idx[is_match], template_idx[is_match]


def _generalise_by_joins(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Generalise leaves of any size, as a join-based equivalent of ``_generalise_leaves``.

    Identical lines are deduplicated first, so no collected group is larger than a single line.
    """
    lines = lines.withColumn("shape", xxhash64("tokens"))
    line_counts = cut_lineage(lines.groupBy("leaf", "shape", "tokens").count())
    fields = line_counts.select(
        "leaf", "shape", "count", posexplode("tokens").alias("place", "token")
    )
    support_df = lookup(
        fields,
        fields.groupBy(*_FIELD_KEYS).agg(F.sum("count").alias("support")),
        _FIELD_KEYS,
    )

    ordered_fields = sort_array(
        collect_list(struct("place", "token", "support"))
    ).alias("fields")
    baseline_rank = ceil(size("fields") * tree.similarity).cast("int")
    baseline_support = element_at(
        sort_array("fields.support", asc=False), baseline_rank
    )
    mask_expr = (
        f"transform(fields, f -> if(2 * f.support > backbone, f.token, {_WILDCARD}))"
    )
    forms = cut_lineage(
        support_df.groupBy("leaf", "shape")
        .agg(ordered_fields)
        # Unlike a plain column, the output of explode() is not re-evaluated for every token.
        .withColumn("backbone", explode(array(baseline_support)))
        .select("leaf", "shape", expr(mask_expr).alias("tokens"))
        .withColumn("form", xxhash64("tokens"))
    )
    line_lengths = lines.select(*_LINE_KEYS, size("tokens").alias("length"), "shape")
    line_forms = lookup(line_lengths, forms.select("shape", "form"), ["shape"])
    self_matches = line_forms.select(
        *_LINE_KEYS, "length", "form", col("form").alias("template")
    )
    matches = _match_templates_by_joins(
        cut_lineage(forms.drop("shape").distinct()), tree.similarity
    )
    return self_matches.unionByName(matches, allowMissingColumns=True)


def _match_templates_by_joins(forms: DataFrame, similarity: float) -> DataFrame:
    """Pair each ``form`` with every other ``template`` that matches it, for leaves of any size.

    The join key is the template's rarest constant token plus the form's rarest wildcard position
    (``gap``, or -1 if it has none). Tokens are joined in only for the candidate pairs.
    """
    fields = forms.select("leaf", "form", posexplode("tokens").alias("place", "token"))
    is_wildcard = col("token") == _WILDCARD
    form_features = cut_lineage(
        lookup(fields, fields.groupBy(*_FIELD_KEYS).count(), _FIELD_KEYS)
        .groupBy("form")
        .agg(
            min_by(struct(*_FIELD_KEYS), when(~is_wildcard, col("count"))).alias(
                "anchor"
            ),
            min_by("place", when(is_wildcard, col("count"))).alias("gap"),
            collect_list(when(is_wildcard, col("place"))).alias("places"),
            expr(f"bit_or(shiftleft(bigint(token = {_WILDCARD}), place % 64))").alias(
                "gaps"
            ),
        )
        .fillna(-1, "gap")
    )
    form_keys = forms.join(form_features, "form").select(
        "leaf", "form", "gap", "gaps", posexplode("tokens").alias("place", "token")
    )
    template_keys = form_features.filter("gap >= 0 AND anchor IS NOT NULL").selectExpr(
        "anchor.*",
        "explode(array_append(places, -1)) AS gap",
        "form AS template",
        "gaps AS open",
    )
    candidates = lookup(form_keys, template_keys, [*_FIELD_KEYS, "gap"]).filter(
        "form != template AND (gaps & ~open) = 0"
    )
    token_matches = zip_with(
        "tokens", "pattern", lambda x, y: (x == y) | (y == _WILDCARD)
    )
    exact_matches = array_remove(
        zip_with("tokens", "pattern", lambda x, y: x == y), False
    )
    return (
        cut_lineage(candidates.select("form", "template"))
        .join(forms.select("form", "tokens"), "form")
        .join(forms.selectExpr("form AS template", "tokens AS pattern"), "template")
        .filter(
            array_min(token_matches)
            & (size(exact_matches) >= similarity * size("tokens"))
        )
        .select("form", "template")
    )
