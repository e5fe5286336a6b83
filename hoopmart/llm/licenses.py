"""License notice detection by an exact set-similarity join (Xiao, Wang, Lin and Yu, 2008) in native Spark expressions.

Texts are split into overlapping blocks of words, and a block matches a template if it contains a given percentage of
the template's distinct words. With words sorted by ascending corpus frequency, a matching block must contain one of
the template's first few words (its prefix). Only these rare words are used as join keys, and length and positional
filters prune most candidates before their overlap is computed. None of the filters causes false negatives.

The words of a short template can co-occur in a block by chance, so a match is only labeled if some span of the block
also meets the same threshold on word-level edit similarity.

The corpus is read and tokenized once. Frequency counts and joins use a staged copy that keeps only template words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.text import let, literal, literal_array, is_in
from hoopmart.llm.corpus import persist_result
from hoopmart.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from hoopmart.operators.frames import aggregate, evaluate_once

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The templates are broadcast and their words are inlined in the query plan, so their total size is capped.
MAX_TEMPLATE_WORDS = 50_000

_LOWERCASE_TEXT_EXPR = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_EXPR = f"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {literal(WORD_PATTERN)}, 0)"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    percent: int = 90,
) -> DataFrame:
    """Detect license notices and phrases in each (``doc_id``, ``text``) row.

    Returns ``doc_id`` and ``n_words``; for phrases, the occurrence count ``n_base``, the first and last start positions
    ``first_word`` and ``last_word`` (zero-based, null if none) and their ``base_labels``; for all matches, ``labels``
    and the highest ``similarity`` as ``score`` (0 if nothing matches). Both label lists are sorted and comma-separated.

    Blocks are twice as long as the longest template and overlap by half, so a notice always fits within one block,
    regardless of line breaks. Null text is treated as empty, and long texts are not truncated. IDs are only passed
    through, so they may be null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    tokenized, matches = _join_blocks_to_templates(documents, templates, percent)
    match_summary = aggregate(
        matches.filter(f"100 * (size(wording) - edits) >= {percent} * size(wording)"),
        ["row_number"],
        "sum(size(places)) AS n_base",
        "min(array_min(places)) AS first_word",
        "max(array_max(places)) AS last_word",
        "array_join(sort_array(collect_set(label) FILTER (WHERE is_phrase)), ',') AS base_labels",
        "array_join(sort_array(collect_set(label)), ',') AS labels",
        "max(similarity) AS score",
    )
    result = (
        tokenized.select("row_number", "doc_id", "n_words")
        .join(match_summary, "row_number", "left")
        .drop("row_number")
    )
    return result.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def find_matching_blocks(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    percent: int = 90,
) -> DataFrame:
    """Return every block that meets a template's containment threshold: the evidence behind ``scan_licenses``.

    Returns ``doc_id``, the block's ``start`` word offset and ``words``, the ``template`` index, its ``label``, the
    ``containment`` and, for phrases, the start positions in the block's first half (``places``). ``similarity`` is one
    minus the smallest word-level edit distance from the template to any span of the block, normalized by template
    length. Words that appear in no template are returned as empty strings.
    """
    matches = _join_blocks_to_templates(documents, templates, percent)[1]
    return matches.select(
        "doc_id",
        "start",
        "words",
        "template",
        "label",
        "containment",
        "similarity",
        "places",
    )


def tokenize_template(template: LicenseTemplate) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        template.text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def _join_blocks_to_templates(
    documents: DataFrame, templates: Sequence[LicenseTemplate], percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tokenized documents with row IDs, and their blocks joined to the matching templates."""
    template_tokens = [tokenize_template(template) for template in templates]
    if (
        not 0 < percent <= 100
        or not template_tokens
        or not all(template_tokens)
        or sum(map(len, template_tokens)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"give a percent from 1 to 100 and templates with words, at most {MAX_TEMPLATE_WORDS} in all"
        )
    stride = max(map(len, template_tokens))
    vocabulary = sorted({word for tokens in template_tokens for word in tokens})
    tokenized = persist_result(_tokenize_with_vocabulary(documents, vocabulary))
    words_by_frequency = _sort_vocabulary_by_frequency(tokenized, vocabulary)
    prefix_index, prefix_words = _build_prefix_index(
        documents.sparkSession, templates, words_by_frequency, percent
    )

    is_prefix_word = f"word -> {is_in('word', prefix_words)}"
    block_expr = (
        f"struct(bigint(at) AS start, slice(words, at + 1, {2 * stride}) AS words)"
    )
    blocks_expr = (
        f"transform(sequence(0, size(words) - 1, {stride}), at -> {block_expr})"
    )
    blocks_expr = (
        f"filter({blocks_expr}, block -> exists(block.words, {is_prefix_word}))"
    )

    # ``array_intersect`` preserves the order of its first array, so ``ordered`` is the block's word set, rarest first.
    block_sets = tokenized.filter(f"exists(words, {is_prefix_word})").selectExpr(
        "row_number", "doc_id", f"inline({blocks_expr})"
    )
    block_sets = evaluate_once(
        block_sets,
        "ordered",
        f"array_intersect({literal_array(words_by_frequency)}, words)",
    )
    candidates = (
        block_sets.selectExpr("*", "posexplode(ordered) AS (position, word)")
        .join(F.broadcast(prefix_index), "word")
        .filter("size(ordered) >= needed")
        .filter(
            "least(size(ordered) - position, size(template_set) - template_position) >= needed"
        )
        # Deduplicate pairs that share several prefix words by keeping only the row for the first one.
        .filter(
            "NOT arrays_overlap(slice(template_set, 1, template_position), ordered)"
        )
    )
    overlap_expr = "size(array_intersect(template_set, ordered))"
    is_phrase_start = "is_phrase AND slice(words, at + 1, size(wording)) = wording"
    phrase_offsets_expr = f"filter(sequence(0, {stride - 1}), at -> {is_phrase_start})"
    matches = candidates.filter(f"{overlap_expr} >= needed").selectExpr(
        "*",
        f"{overlap_expr} / size(template_set) AS containment",
        f"transform({phrase_offsets_expr}, at -> start + at) AS places",
    )
    matches = matches.filter("NOT is_phrase OR size(places) > 0")
    matches = evaluate_once(
        matches, "edits", f"IF(is_phrase, 0, {_edit_distance_expr()})"
    )
    return tokenized, matches.selectExpr(
        "*", "(size(wording) - edits) / size(wording) AS similarity"
    )


def _edit_distance_expr() -> str:
    """Build SQL for the minimum word-level edit distance between ``wording`` and any span of ``words`` (Sellers, 1980).

    For each prefix of ``wording``, ``costs`` holds the minimum edit distance to a span ending at the current word.
    """
    cell_cost_expr = "least(done.costs[j] + int(wording[j] <> token), done.costs[j + 1] + 1, so_far[j] + 1)"
    costs_expr = f"aggregate(sequence(0, size(wording) - 1), array(0), (so_far, j) -> array_append(so_far, {cell_cost_expr}))"
    merge_expr = let(
        "costs",
        costs_expr,
        "struct(costs AS costs, least(done.fewest, element_at(costs, -1)) AS fewest)",
    )
    initial_expr = (
        "struct(sequence(0, size(wording)) AS costs, size(wording) AS fewest)"
    )
    return f"aggregate(words, {initial_expr}, (done, token) -> {merge_expr}).fewest"


def _tokenize_with_vocabulary(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Tokenize each text into ``words`` and assign a row ID.

    Out-of-vocabulary words never contribute to an overlap, so they become empty strings that preserve word positions.
    """
    return evaluate_once(
        documents.select("doc_id", "text"), "words", _WORDS_EXPR
    ).selectExpr(
        "monotonically_increasing_id() AS row_number",
        "doc_id",
        "bigint(size(words)) AS n_words",
        f"transform(words, word -> IF({is_in('word', vocabulary)}, word, '')) AS words",
    )


def _sort_vocabulary_by_frequency(
    tokenized: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency."""
    occurrences = tokenized.selectExpr("explode(words) AS word").filter("word <> ''")
    frequencies = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (frequencies.get(word, 0), word))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    words_by_frequency: list[str],
    percent: int,
) -> tuple[DataFrame, list[str]]:
    """Return an inverted index with one row per template and prefix word, and the list of distinct prefix words."""
    ranks = {word: rank for rank, word in enumerate(words_by_frequency)}
    rows, prefix_words = [], set()
    for template_index, template in enumerate(templates):
        tokens = tokenize_template(template)
        sorted_tokens = sorted(set(tokens), key=ranks.get)
        min_overlap = (
            len(sorted_tokens)
            if template.is_phrase
            else -(-percent * len(sorted_tokens) // 100)
        )
        prefix_words.update(sorted_tokens[: len(sorted_tokens) - min_overlap + 1])
        array_literals = f"{literal_array(tokens)}, {literal_array(sorted_tokens)}"
        rows.append(
            f"({template_index}, {literal(template.label)}, {template.is_phrase}, {array_literals}, {min_overlap})"
        )
    template_table = spark.sql(
        f"VALUES {', '.join(rows)} AS t(template, label, is_phrase, wording, template_set, needed)"
    )
    prefix_expr = "slice(template_set, 1, size(template_set) - needed + 1)"
    return template_table.selectExpr(
        "*", f"posexplode({prefix_expr}) AS (template_position, word)"
    ), sorted(prefix_words)
