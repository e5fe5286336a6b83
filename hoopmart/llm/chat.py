"""Format conversations as training text with a loss mask, and parse them back, using only native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import let, literal, is_in
from hoopmart.llm.corpus import Workspace
from hoopmart.operators.frames import aggregate, evaluate_once, union_all
from hoopmart.operators.ordered import number_rows


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens that delimit a block of consecutive turns with the same role.

    A block is rendered as ``start``, the role, ``body``, the turn texts joined by ``between``, and ``end``.

    To prevent token injection, these tokens and the tokenizer's ``reserved`` tokens are escaped in texts and roles: a
    backslash is inserted after the token's first character, in addition to any already there. Other text is unchanged.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    between: str = "<|im_next|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "<|endoftext|>",
        "[INST]",
        "[/INST]",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        if len(set(self.controls)) < len(self.controls) or any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "control strings must differ, and contain no backslash and none of their first characters"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.between, self.end, *self.reserved)

    def escape(self, text: str) -> str:
        return (
            f"regexp_replace({text}, {literal(self._opener('*'))}, {literal(r'$1\\')})"
        )

    def unescape(self, text: str) -> str:
        return f"regexp_replace({text}, {literal(self._opener('+') + r'\\')}, {literal('$1')})"

    def _opener(self, quantifier: str) -> str:
        """Build a regex capturing a special token's first character. ``quantifier`` applies to backslashes after it."""
        patterns = (
            rf"{re.escape(token[0])}(?=\\{quantifier}{re.escape(token[1:])})"
            for token in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1_000
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) rows as ``conv_id``, ``part``, ``formatted``, ``loss_spans``.

    ``loss_spans`` holds the 0-based ``start`` and the ``length``, in code points, of each text from a trained role,
    excluding special tokens. Conversations longer than ``max_turns`` are split into parts numbered from 0, so that no
    task has to hold one in full; all others have only part 0. Concatenating the parts gives exactly the unsplit text.
    If a part starts mid-block, ``open_role`` holds that block's role.

    Turns are ordered by ``turn`` with nulls last, and ties are broken by role and text. Null roles and texts are
    treated as empty, and long texts are never split. Duplicate rows are kept as separate turns, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives an empty result.
    """
    entry = "struct(turn IS NULL AS is_last, turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS entry"
    parts = _split_into_parts(turns.selectExpr("conv_id", entry), max_turns)
    escaped = f"struct(t.role, {template.escape('t.role')} AS header, {template.escape('t.text')} AS text)"
    df = aggregate(
        parts,
        ["conv_id", "part"],
        "sort_array(collect_list(entry)) AS entries",
        "max(role_before) AS role_before",
        "max(role_after) AS role_after",
    ).filter("size(entries) > 0")
    df = df.selectExpr(
        "*", "IF(role_before = entries[0].role, role_before, NULL) AS open_role"
    )
    df = evaluate_once(df, "turns", f"transform(entries, t -> {escaped})")
    df = evaluate_once(df, "blocks", _merge_adjacent_turns())
    start, body, between, end = map(literal, template.controls[:4])
    prefix = f"IF(n = 0 AND open_role IS NOT NULL, {between}, concat({start}, b.header, {body}))"
    suffix = f"IF(n = size(blocks) - 1 AND role_after <=> b.role, '', {end})"
    block = f"concat({prefix}, array_join(b.texts, {between}), {suffix})"
    formatted = f"array_join(transform(blocks, (b, n) -> {block}), '') AS formatted"
    return df.selectExpr(
        "conv_id",
        "part",
        formatted,
        f"{_loss_spans_expr(template)} AS loss_spans",
        "open_role",
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations``, adding the ``turns`` and ``loss_text`` columns.

    ``turns`` holds the ``role`` and ``text`` of each original turn. ``loss_text`` concatenates the unescaped text of
    all loss spans.
    """
    start, body, between, end = (
        literal(re.escape(token)) for token in template.controls[:4]
    )
    header = f"concat({template.escape('open_role')}, {literal(template.body)})"
    full_text = f"IF(open_role IS NULL, formatted, concat({header}, substring(formatted, {len(template.between) + 1})))"
    blocks = (
        f"filter(split({full_text}, concat({start}, '|', {end})), block -> block <> '')"
    )
    turn = f"struct({template.unescape('halves[0]')} AS role, {template.unescape('piece')} AS text)"
    block_turns = let(
        "halves",
        f"split(block, {body})",
        f"transform(split(halves[1], {between}), piece -> {turn})",
    )
    span_text = template.unescape("substring(formatted, span.start + 1, span.length)")
    return formatted.withColumns(
        {
            "turns": F.expr(f"flatten(transform({blocks}, block -> {block_turns}))"),
            "loss_text": F.expr(
                f"array_join(transform(loss_spans, span -> {span_text}), '')"
            ),
        }
    )


def _split_into_parts(entries: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn a ``part``, and add null-entry boundary rows with each part's ``role_before`` or ``role_after``.

    Only conversations longer than ``max_turns`` need row numbering.
    """
    unsplit_exprs = (
        "*",
        "0L AS part",
        "string(NULL) AS role_before",
        "string(NULL) AS role_after",
    )
    sizes = aggregate(entries, ["conv_id AS long_id"], "count(*) AS size").filter(
        f"size > {max_turns}"
    )
    oversized, metrics = Workspace(entries.sparkSession).stage_measured(
        sizes, conversations="count(*)"
    )
    if not metrics["conversations"]:
        return entries.selectExpr(*unsplit_exprs)
    join_condition = F.expr("conv_id <=> long_id")
    numbered = number_rows(
        entries.join(oversized, join_condition, "left_semi"),
        "number",
        ["entry"],
        ["conv_id"],
    )
    part = f"(number - 1) DIV {max_turns}"
    offset = f"(number - 1) % {max_turns}"
    first_turns = numbered.filter(f"{offset} = 0")
    last_turns = numbered.filter(f"{offset} = {max_turns - 1}")
    return union_all(
        [
            entries.join(oversized, join_condition, "left_anti").selectExpr(
                *unsplit_exprs
            ),
            numbered.selectExpr("conv_id", "entry", f"{part} AS part"),
            first_turns.selectExpr(
                "conv_id", f"{part} - 1 AS part", "entry.role AS role_after"
            ),
            last_turns.selectExpr(
                "conv_id", f"{part} + 1 AS part", "entry.role AS role_before"
            ),
        ]
    )


def _merge_adjacent_turns() -> str:
    """Build SQL that groups consecutive same-role ``turns`` into blocks of ``role``, ``header`` and ``texts``."""
    boundaries = "filter(sequence(0, size(turns)), i -> NOT get(turns, i - 1).role <=> get(turns, i).role)"
    texts = "transform(sequence(head, heads[i + 1] - 1), at -> turns[at].text)"
    block = f"struct(turns[head].role AS role, turns[head].header AS header, {texts} AS texts)"
    return let(
        "heads",
        boundaries,
        f"transform(slice(heads, 1, size(heads) - 1), (head, i) -> {block})",
    )


def _loss_spans_expr(template: ChatTemplate) -> str:
    """Build SQL that computes the loss spans by accumulating the lengths of each text and its preceding delimiters."""
    prefix_length = (
        f"{len(template.end + template.start + template.body)} + length(b.header)"
    )
    prefix_length = f"IF(n = 0 AND open_role IS NOT NULL, {len(template.end + template.between)}, {prefix_length})"
    gap = f"IF(i = 0, {prefix_length}, {len(template.between)})"
    is_trained = is_in("b.role", template.trained_roles)
    segment = (
        f"struct({gap} AS gap, length(text) AS length, {is_trained} AS is_trained)"
    )
    segments = f"flatten(transform(blocks, (b, n) -> transform(b.texts, (text, i) -> {segment})))"
    initial = f"struct({-len(template.end)} AS at, CAST(array() AS array<struct<start: int, length: int>>) AS spans)"
    span = "struct(done.at + s.gap AS start, s.length AS length)"
    spans = f"IF(s.is_trained, array_append(done.spans, {span}), done.spans)"
    return f"aggregate({segments}, {initial}, (done, s) -> struct(done.at + s.gap + s.length AS at, {spans} AS spans)).spans"
