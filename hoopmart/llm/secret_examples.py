"""Synthetic labelled findings for training the secret scanner until a team has reviewed findings of its own.

Texts are generated deterministically from hashes of the row id and cover common credential types and false positives.
Candidates are extracted with the scanner's own patterns, so the training data matches what the forest sees at
inference time. None of the credentials are real.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.text import let, literal_array
from hoopmart.llm.secret_scan import candidates
from hoopmart.operators.frames import evaluate_once

_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    '{name} = "{value}"',
    "{name} = '{value}'",
    '"{name}": "{value}",',
    "{name}: {value}",
    "<{name}>{value}</{name}>",
    "--{name} {value}",
    "--{name}={value}",
)
# A context pairs the templates that a value can appear in with the suffixes of the names it can be assigned to.
_Context = tuple[Sequence[str], Sequence[str]]
_SECRET_CONTEXT: _Context = (
    (
        *_ASSIGNMENT_TEMPLATES,
        "Authorization: Bearer {value}",
        "the password is {value}",
    ),
    (
        "token",
        "secret",
        "password",
        "passwd",
        "api key",
        "access token",
        "secret key",
        "access key",
        "client secret",
    ),
)
_BENIGN_CONTEXT: _Context = (
    (*_ASSIGNMENT_TEMPLATES, *["{name} {value}"] * 3),
    (
        "commit",
        "sha256",
        "checksum",
        "id",
        "request id",
        "etag",
        "md5",
        "revision",
        "integrity",
    ),
)
_NEUTRAL_CONTEXT: _Context = (
    (*_ASSIGNMENT_TEMPLATES, *["{value}", "\n{value}", "see {value}", "({value})"] * 2),
    ("value", "result", "colour", "item"),
)
_URL_CONTEXT: _Context = (
    ("postgres://{name}:{value}@db.example/main", "https://{name}:{value}@example.com"),
    ("app",),
)
_KEY_FILE_CONTEXT: _Context = (
    ("-----BEGIN PRIVATE KEY-----\n{value}-----END PRIVATE KEY-----",),
    ("",),
)
_NAME_PREFIXES = (
    "",
    "",
    "",
    "",
    "db ",
    "mail ",
    "cloud storage ",
    "payment service ",
    "production database ",
    "my app ",
    "nightly backup job ",
    "k8s cluster operator ",
)
_FILLER_TEXTS = (
    "",
    "\n",
    "then run the job ",
    "export ",
    "as shown here, ",
    "    ",
    "write to ann@example.com ",
    "der die und ",
    "the token has expired for this ",
    "for example ",
    'TOKEN = "<SECRET>"\n',
    "BUILD_ID=20240105_1730\n",
)
_PLACEHOLDERS = (
    "your_api_key_here",
    "YOUR-TOKEN-HERE",
    "<insert-token>",
    "${DB_PASSWORD}",
    "{{secrets.token}}",
    "changeme",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "00000000000000000000000000000000",
    "************",
    "example-secret-key",
    "<SECRET>",
    "settings.API_KEY",
    "get_token(user)",
    "placeholder",
    "REPLACE_THIS_VALUE",
    "test_password",
)
_NAME_PARTS = (
    "Request",
    "Handler",
    "Factory",
    "Session",
    "Manager",
    "Default",
    "Client",
    "Abstract",
    "Stream",
    "Buffer",
    "Utf8",
    "_connection",
    "_pool",
    "_v2",
    "/resources",
    "/Images",
    "-release",
    "-2024",
    "_MAX",
    "_TIMEOUT",
)
_PATHS = ("", "web", "forum", "src/main.py", "notes.txt")
_SETTINGS_PATHS = (".env", "config/settings.py", "deploy/values.yaml")
_SAMPLE_PATHS = ("docs/setup.md", "README.md", "tests/fixtures.py", "poetry.lock")


def generate_seed_findings(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate deterministic labelled findings from ``count`` synthetic texts.

    Returns the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.
    """
    hex_digits = f"left(sha2(string(id), 512), {_random_choice_expr('hex', (20, 24, 32, 40, 48, 64))})"
    hex_digits = f"IF({_random_choice_expr('case', (0, 0, 0, 1))} = 1, upper({hex_digits}), {hex_digits})"
    uuid = "regexp_replace(md5(string(id)), '(.{8})(.{4})(.{4})(.{4})(.{12})', '$1-$2-$3-$4-$5')"
    random_key = _random_string_expr(_random_choice_expr("key", (20, 24, 32, 40, 64)))
    prefixed_key = f"concat({_random_choice_expr('issuer', ('ghp_', 'glpat-', 'sk-', 'sk_live_', 'AIza', 'xoxb-', 'eyJ'))}, {random_key})"
    access_key_id = f"concat('AKIA', upper({_random_string_expr('16')}))"
    base64_key = "left(base64(unhex(sha2(string(id), 256))), 40)"
    short_key = _random_string_expr(_random_choice_expr("short key", (10, 12, 14, 16)))
    password = f"concat({_random_string_expr(_random_choice_expr('password', (6, 8, 10, 14)))}, {_random_choice_expr('sign', '!#%_+x')}, id % 100)"
    identifier = f"concat({', '.join(_random_choice_expr(f'name {i}', _NAME_PARTS) for i in range(4))})"
    date_or_number = "IF(id % 3 = 0, string(date_add(DATE '2001-01-01', int(id))), string(abs(xxhash64(id))))"
    placeholder = _random_choice_expr("placeholder", _PLACEHOLDERS)
    example_specs = [
        *(
            (True, value, _SECRET_CONTEXT)
            for value in (hex_digits, random_key, base64_key, uuid, password, short_key)
        ),
        *(
            (True, value, context)
            for value in (prefixed_key, access_key_id)
            for context in (_SECRET_CONTEXT, _NEUTRAL_CONTEXT)
        ),
        *((True, value, _URL_CONTEXT) for value in (password, short_key)),
        (
            True,
            f"repeat({_random_string_expr('64')} || '\\n', {_random_choice_expr('lines', (3, 13, 25))})",
            _KEY_FILE_CONTEXT,
        ),
        *(
            (False, value, _BENIGN_CONTEXT)
            for value in (hex_digits, random_key, uuid, date_or_number)
        ),
        *(
            (False, value, _NEUTRAL_CONTEXT)
            for value in (hex_digits, random_key, uuid, date_or_number, identifier)
        ),
        *((False, value, _SECRET_CONTEXT) for value in (placeholder, identifier)),
        (False, placeholder, _URL_CONTEXT),
    ]
    example_expr = f"array({', '.join(_example_expr(*spec) for spec in example_specs)})[int(id % {len(example_specs)})]"
    texts_df = evaluate_once(spark.range(count), "example", example_expr).selectExpr(
        "example.*", f"{_example_text_expr()} AS text"
    )
    candidates_df = texts_df.selectExpr(
        "planted", "is_secret", f"inline(({candidates('path')}).found)"
    )
    label_expr = "is_secret AND (contains(planted, value) OR contains(value, planted)) AS is_secret"
    return candidates_df.selectExpr("value", "before", "after", "path", label_expr)


def _example_expr(is_secret: bool, value_expr: str, context: _Context) -> str:
    likely_paths, unlikely_paths = (
        (_SETTINGS_PATHS, _SAMPLE_PATHS)
        if is_secret
        else (_SAMPLE_PATHS, _SETTINGS_PATHS)
    )
    path = _random_choice_expr(
        "path", (*_PATHS * 3, *likely_paths * 2, *unlikely_paths)
    )
    template = _random_choice_expr("form", context[0])
    name_suffix = _random_choice_expr("noun", context[1])
    return f"struct({value_expr} AS planted, {template} AS form, {name_suffix} AS noun, {path} AS path, {is_secret} AS is_secret)"


def _example_text_expr() -> str:
    """Return SQL that renders the ``example`` struct as text, using one of four common naming conventions."""
    camel_case = "left(words, 1) || substring(replace(initcap(words), ' '), 2)"
    styles = f"array(replace(words, ' ', '_'), upper(replace(words, ' ', '_')), replace(words, ' ', '-'), {camel_case})"
    name = let(
        "words",
        f"{_random_choice_expr('owner', _NAME_PREFIXES)} || example.noun",
        f"{styles}[{_random_choice_expr('style', range(4))}]",
    )
    rendered = f"replace(replace(example.form, '{{name}}', {name}), '{{value}}', example.planted)"
    return f"concat({_random_choice_expr('before', _FILLER_TEXTS)}, {rendered}, ' ', {_random_choice_expr('after', _FILLER_TEXTS)})"


def _random_choice_expr(salt: str, choices: Sequence) -> str:
    return (
        f"{literal_array(choices)}[int(pmod(xxhash64('{salt}', id), {len(choices)}))]"
    )


def _random_string_expr(length_expr: str) -> str:
    """Return SQL for a pseudorandom alphanumeric string of up to 64 characters."""
    return f"left(regexp_replace(base64(unhex(sha2(string(id), 512))), '[^A-Za-z0-9]', ''), {length_expr})"
