"""Detect and redact credentials using only native Spark expressions.

High-recall regexes extract candidates, including checksums, identifiers and placeholders. A random forest trained on
labelled findings then separates secrets from these false positives. Its features cover the candidate's length,
character class transitions and dictionary coverage, the document path, and the surrounding words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import let, literal
from hoopmart.llm.corpus import Workspace, get_unique_column_name, with_text
from hoopmart.llm.forest import Forest
from hoopmart.operators.frames import evaluate_once
from hoopmart.storage.staging import Staging

REDACTED = "<SECRET>"
CONTEXT_CHARS = 40

_TOKEN = r"[A-Za-z0-9+/_-]"
_FLAG = r"--[\w-]{2,40} "
# Exclude plain words by requiring a digit, a symbol, or an uppercase letter after the first character.
_NON_WORD_LOOKAHEAD = r"(?=[A-Z]?+[a-z]*+[A-Z0-9_+/@#%!-])"
_MIN_CANDIDATE_LENGTH = 6
_CANDIDATE = "|".join(
    [
        # The body of a private key.
        r"(?<=PRIVATE KEY-----\s)[A-Za-z0-9+/=\s]{40,}+(?=-----END)",
        # A quoted value after a name or a command-line flag.
        rf"""(?<=["'])(?<=[=:] ?["']|{_FLAG}["'])[^\s"']{{8,}}+(?=["'])""",
        # An unquoted value in the same position, unless it is itself an assignment.
        rf"""(?<=[= ]){_NON_WORD_LOOKAHEAD}(?<==|[=:] |{_FLAG})(?![\w-]++=[^=\s])[!#-%(-+\--:<-~]{{8,}}+""",
        # The content of an XML tag, and the password in a URL.
        rf"(?<=>){_NON_WORD_LOOKAHEAD}[^\s<>]{{8,}}+(?=</)",
        r"(?<=:)(?<=://[^\s:/@]{1,40}:)[^\s:/@]{6,}+(?=@)",
        # Any long token containing a digit or an uppercase letter, optionally followed by long dot-separated segments.
        rf"(?<!{_TOKEN})(?={_TOKEN}{{20}})(?=.[a-z+/_-]*+[A-Z0-9]){_TOKEN}++(?:\.{_TOKEN}{{16,}}+)*+={{0,2}}",
    ]
)
# Candidates never start directly after a letter, so a single lookbehind rejects most positions cheaply.
_PATTERN = literal(rf"(?<![A-Za-z])(?:{_CANDIDATE})")

# Common words in identifiers and placeholders.
_DICTIONARY = """
    access account admin api application auth build cache change class client code config connection content
    controller create data default demo dummy enter env example factory fake file get handler here index input
    insert key list local manager model module name none null object pass password path placeholder private project
    provider public redacted release replace request resource response sample secret server service session set
    settings string test the this todo token type update user value version word xxx your
""".split()
# Well-known key prefixes used by credential issuers.
_ISSUER_PREFIXES = (
    r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ"
)
_SECRET_NAMES = r"secret|token|passw|pwd|api.?key|access.?key|private.key|credential|auth|bearer|://[^\s:/@]+:$"
_BENIGN_NAMES = r"sha\d*|md5|commit|checksum|hash|digest|etag|uuid|id|revision|version|integrity|name|path|url|date"


def _matches(text_expr: str, pattern: str) -> str:
    return f"double({text_expr} RLIKE {literal(pattern)})"


def _match_ratio_expr(pattern: str) -> str:
    return f"regexp_count(c.value, {literal(pattern)}) / length(c.value)"


def _coverage_expr(pattern: str) -> str:
    return (
        f"1 - length(regexp_replace(c.value, {literal(pattern)}, '')) / length(c.value)"
    )


# SQL expressions over a struct ``c`` with the candidate's ``value``, its ``before`` and ``after`` context and ``path``.
FEATURES = {
    "length": "double(length(c.value))",
    "digits": _match_ratio_expr("[0-9]"),
    "signs": _match_ratio_expr("[^A-Za-z0-9]"),
    "letter_digit_transitions": _match_ratio_expr(
        "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
    ),
    "case_transitions": _match_ratio_expr("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
    "repetitions": _match_ratio_expr(r"(.)(?=\1)"),
    "dictionary_coverage": _coverage_expr(
        f"(?i){'|'.join(sorted(_DICTIONARY, key=len, reverse=True))}"
    ),
    "has_issuer_prefix": _matches("c.value", f"^({_ISSUER_PREFIXES})"),
    "is_reference": _matches("c.value", r"^[$<{%]|\(.*\)$"),
    "is_assigned_to": _matches(
        "concat(right(c.value, 1), c.after)", r"""^(=[^\s=]|.["']? ?[=:>])"""
    ),
    "path_is_sample": _matches(
        "c.path", r"(?i)test|example|sample|fixture|docs?\b|readme|\.lock$"
    ),
    "path_is_settings": _matches(
        "c.path", r"(?i)\.env|config|settings|credential|deploy|\.(ya?ml|ini|pem)$"
    ),
    "secret_name_before": _matches(
        "c.before", rf"(?i)({_SECRET_NAMES})[\w-]*(\W+is)?\W*$"
    ),
    "secret_word_nearby": _matches(
        "concat(c.after, ' ', c.before)", f"(?i){_SECRET_NAMES}"
    ),
    "harmless_name_before": _matches(
        "c.before", rf"((?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:{_BENIGN_NAMES})\W*$"
    ),
    "example_word_nearby": _matches(
        "concat(c.before, ' ', c.after)",
        r"(?i)\b(e\.g\.|for example|placeholder|dummy)",
    ),
}


def train_secret_forest(
    findings: DataFrame,
    num_trees: int = 16,
    max_depth: int = 8,
    max_examples: int = 50_000,
) -> Forest:
    """Train a random forest on findings (``value``, ``before``, ``after``, ``path``) labelled by ``is_secret``.

    Uses at most ``max_examples`` distinct findings, sampled by hash. Findings without a value or a label are dropped,
    and other nulls are treated as empty strings. Raises ValueError if no findings remain.
    """
    context_fields = ", ".join(
        f"coalesce({name}, '') AS {name}" for name in ("before", "after", "path")
    )
    valid_df = findings.filter("value <> '' AND is_secret IS NOT NULL")
    distinct_df = valid_df.selectExpr(
        f"struct(value, {context_fields}) AS c", "double(is_secret) AS label"
    ).distinct()
    sample_df = distinct_df.orderBy(F.xxhash64("c", "label")).limit(max_examples)
    with Workspace(findings.sparkSession) as workspace:
        features_df = sample_df.selectExpr(
            "label", *(f"{sql} AS {name}" for name, sql in FEATURES.items())
        )
        training_df, metrics = workspace.stage_measured(
            features_df, findings="count(*)"
        )
        if not metrics["findings"]:
            raise ValueError("there are no labelled findings to learn from")
        return Forest.fit(training_df, list(FEATURES), num_trees, max_depth)


def redact_secrets(
    documents: DataFrame,
    forest: Forest,
    path_expr: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``REDACTED`` and add the columns ``n_candidates`` and ``n_secrets``.

    ``path_expr`` is a SQL expression for the document's source path; a null path is treated as empty. ``n_chars``, if
    present, is updated to match the redacted text. A null text stays null and has no candidates. Each text is scanned
    in full by a single task, however long it is. Rows are processed independently, so ids and duplicates have no
    effect. Existing columns with the two new names are overwritten. Empty input returns an empty DataFrame.
    """
    scan_col = get_unique_column_name(documents, "scan")
    arrays_to_count = {
        "n_candidates": f"{scan_col}.found",
        "n_secrets": f"filter({scan_col}.found, {_is_secret(threshold)})",
    }
    redacted_df = _apply_redaction(documents, forest, path_expr, threshold, scan_col)
    return redacted_df.withColumns(
        {name: F.expr(f"bigint(size({sql}))") for name, sql in arrays_to_count.items()}
    ).drop(scan_col)


def with_redacted_text(
    documents: DataFrame,
    forest: Forest,
    path_expr: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Redact secrets like ``redact_secrets``, but return only the input columns."""
    scan_col = get_unique_column_name(documents, "scan")
    return _apply_redaction(documents, forest, path_expr, threshold, scan_col).drop(
        scan_col
    )


def find_secret_candidates(
    documents: DataFrame, forest: Forest, staging: Staging, path_expr: str = "source"
) -> DataFrame:
    """Return one row per candidate, to be reviewed and labelled for ``train_secret_forest``.

    The columns are ``doc_id``, ``start`` (zero-based code point offset), ``value``, ``before``, ``after``, ``path`` and
    ``probability``. The values may be live credentials, so they are stored in the caller's ``staging`` and deleted when
    it closes.
    """
    scanned_df = evaluate_once(
        documents.selectExpr("doc_id", "text", f"{path_expr} AS path"),
        "scan",
        _scan(forest, "path"),
    )
    indexed_df = scanned_df.selectExpr(
        "doc_id", "monotonically_increasing_id() AS text_id", "scan"
    )
    candidates_df = indexed_df.selectExpr("*", "posexplode(scan.found) AS (number, c)")
    candidates_df = staging.stage(
        candidates_df.selectExpr(
            "doc_id", "text_id", "number", "length(scan.gaps[number]) AS gap", "c.*"
        )
    )
    start_expr = "sum(gap + length(value)) OVER (PARTITION BY text_id ORDER BY number) - length(value)"
    return candidates_df.selectExpr(
        "doc_id",
        f"{start_expr} AS start",
        "value",
        "before",
        "after",
        "path",
        "probability",
    )


def candidates(path_expr: str) -> str:
    """Return SQL for a struct of the candidates in ``text`` (``found``) and the segments around them (``gaps``).

    The ``before`` and ``after`` context comes from the original text and can include other candidates, because a long
    variable name is itself a candidate and helps classify the value that follows it.
    """
    max_neighbours = CONTEXT_CHARS // _MIN_CANDIDATE_LENGTH + 1
    before_segment = f"concat(right(gaps[k], {CONTEXT_CHARS}), IF(k < i, right(proposed[k], {CONTEXT_CHARS}), ''))"
    after_segment = f"concat(IF(k > i, left(proposed[k], {CONTEXT_CHARS}), ''), left(gaps[k + 1], {CONTEXT_CHARS}))"
    before_expr = f"array_join(transform(sequence(greatest(i - {max_neighbours}, 0), i), k -> {before_segment}), '')"
    after_expr = f"array_join(transform(sequence(i, least(i + {max_neighbours}, size(proposed) - 1)), k -> {after_segment}), '')"
    candidate_expr = f"""struct(one AS value, right({before_expr}, {CONTEXT_CHARS}) AS before,
        left({after_expr}, {CONTEXT_CHARS}) AS after, coalesce(string({path_expr}), '') AS path)"""
    gaps_expr = f"IF(size(proposed) > 0, split(text, {_PATTERN}), array())"
    result_expr = let(
        "gaps",
        gaps_expr,
        f"struct(transform(proposed, (one, i) -> {candidate_expr}) AS found, gaps AS gaps)",
    )
    return let(
        "proposed",
        f"regexp_extract_all(coalesce(text, ''), {_PATTERN}, 0)",
        result_expr,
    )


def _is_secret(threshold: float) -> str:
    return f"c -> c.probability >= {literal(float(threshold))}"


def _apply_redaction(
    documents: DataFrame,
    forest: Forest,
    path_expr: str,
    threshold: float,
    scan_col: str,
) -> DataFrame:
    replacement_expr = f"IF(c.probability >= {literal(float(threshold))}, {literal(REDACTED)}, c.value)"
    redacted_expr = f"array_join(zip_with({scan_col}.gaps, {scan_col}.found, (gap, c) -> concat_ws('', gap, {replacement_expr})), '')"
    text_expr = (
        f"IF(exists({scan_col}.found, {_is_secret(threshold)}), {redacted_expr}, text)"
    )
    return with_text(
        evaluate_once(documents, scan_col, _scan(forest, path_expr)), text_expr
    )


def _scan(forest: Forest, path_expr: str) -> str:
    """Return SQL for the ``candidates`` struct with a predicted ``probability`` added to each candidate."""
    probability_expr = let(
        "features",
        f"array({', '.join(FEATURES.values())})",
        forest.probability("features"),
    )
    scored_expr = f"transform(parts.found, c -> struct(c.value, c.before, c.after, c.path, {probability_expr} AS probability))"
    return let(
        "parts",
        candidates(path_expr),
        f"struct({scored_expr} AS found, parts.gaps AS gaps)",
    )
