"""All credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from string import ascii_letters, digits

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor

from hoopmart.llm import queries
from hoopmart.llm.forest import Forest
from hoopmart.llm.secret_examples import generate_seed_findings
from hoopmart.llm.secret_scan import (
    redact_secrets,
    find_secret_candidates,
    train_secret_forest,
    with_redacted_text,
)
from hoopmart.storage.staging import Staging
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    count_rows,
    documents,
    generate_words,
)

HEX = "0123456789abcdef"
ALPHANUMERIC = ascii_letters + digits
# Each entry holds a template, then the alphabet and length of the random value substituted into it.
SECRET_TEMPLATES = [
    ('then token = "{}" is set', HEX, 40),
    ("MAIL_API_KEY={}\n", ALPHANUMERIC, 28),
    ("curl -H 'Authorization: Bearer {}'", ALPHANUMERIC, 44),
    ("mysql://root:{}@db.example/shop", ALPHANUMERIC, 14),
    (
        "-----BEGIN RSA PRIVATE KEY-----\n{}-----END RSA PRIVATE KEY-----",
        ALPHANUMERIC + "+/\n",
        900,
    ),
]
NON_SECRET_TEMPLATES = [
    ("fixed in commit {} last week", HEX, 40),
    ('{{"sha256": "{}"}}', HEX, 64),
    ("ticket {} was closed", HEX, 24),
    ('api_key = "your-api-key-here"{}', " ", 1),
    ("call AbstractRequestHandlerFactory{} first", digits, 1),
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_seed_findings(spark))


def test_redacts_unseen_secrets_and_preserves_similar_non_secrets(spark, forest):
    rng, rows, expected = random.Random(1), [], {}
    for doc_id in range(400):
        template, alphabet, length = spec = (SECRET_TEMPLATES + NON_SECRET_TEMPLATES)[
            doc_id % 10
        ]
        template = f"{' '.join(generate_words(doc_id, 12))} {template} {' '.join(generate_words(-doc_id, 12))}"
        rows.append((doc_id, template.format("".join(rng.choices(alphabet, k=length)))))
        expected[doc_id] = (
            template.format("<SECRET>") if spec in SECRET_TEMPLATES else rows[-1][1]
        )
    redacted_df = redact_secrets(documents(spark, rows), forest)
    assert_no_python_udfs(redacted_df)
    mismatches = Counter(
        row.doc_id % 10
        for row in redacted_df.collect()
        if row.text != expected[row.doc_id]
    )
    assert mismatches.total() <= 8, mismatches


def test_redacts_values_of_long_keys_xml_tags_and_cli_flags(spark, forest):
    templates = [
        ("AWS_SECRET_ACCESS_KEY={}", ALPHANUMERIC + "+/", 40),
        ('GITHUB_PERSONAL_ACCESS_TOKEN = "{}"', HEX, 40),
        ("DATABASE_ADMIN_PASSWORD={}", ALPHANUMERIC, 14),
        ('"stripeWebhookSigningSecret": "{}"', ALPHANUMERIC, 32),
        ("<password>{}</password>", ALPHANUMERIC, 14),
        ("mysql --password {}", ALPHANUMERIC, 14),
        ('sync --registry-token "{}"', ALPHANUMERIC, 18),
        ("env: SECRET_KEY={}", ALPHANUMERIC, 24),
    ]
    rng, rows, expected = random.Random(4), [], {}
    for doc_id in range(60 * len(templates)):
        template, alphabet, length = templates[doc_id % len(templates)]
        doc_template = f"{' '.join(generate_words(doc_id, 12))}\n{template}\n{' '.join(generate_words(-doc_id, 12))}"
        rows.append(
            (doc_id, doc_template.format("".join(rng.choices(alphabet, k=length))))
        )
        expected[doc_id] = doc_template.format("<SECRET>")
    redacted_rows = redact_secrets(documents(spark, rows), forest).collect()
    mismatches = Counter(
        templates[row.doc_id % len(templates)][0]
        for row in redacted_rows
        if row.text != expected[row.doc_id]
    )
    assert max(mismatches.values(), default=0) <= 3, mismatches


def test_forest_sql_expression_matches_fitted_model(spark):
    rng = random.Random(5)
    points = [
        [rng.uniform(-1e-5, 1e-5), rng.random(), float(rng.randrange(2))]
        for _ in range(300)
    ]
    rows = [
        (point, Vectors.dense(point), float(rng.random() < point[1] * (point[0] > 0)))
        for point in points
    ]
    train_df = spark.createDataFrame(rows, ["point", "features", "label"])
    model = RandomForestRegressor(numTrees=5, maxDepth=6, seed=1).fit(train_df)
    max_error_expr = f"max(abs(prediction - {Forest.of(model).probability('point')}))"
    assert model.transform(train_df).selectExpr(max_error_expr).first()[0] < 1e-12


def test_handles_edge_case_texts_and_reports_correct_offsets(spark, forest):
    token = "".join(random.Random(2).choices(HEX, k=40))
    long_text = "é😀 " * 200_000 + f'commit {token}, token = "{token}"\n' * 500
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, (1, long_text)]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    expected_text = long_text.replace(f'"{token}"', '"<SECRET>"')
    redacted_df = with_redacted_text(docs_df, forest)
    assert redacted_df.columns == docs_df.columns
    assert count_rows(
        redacted_df.filter("n_chars <=> length(text)"), "doc_id", "text"
    ) == Counter([*EDGE_CASE_TEXTS, (1, expected_text)])
    assert count_rows(redact_secrets(docs_df, forest), "n_candidates", "n_secrets") == {
        (0, 0): len(EDGE_CASE_TEXTS),
        (1000, 500): 1,
    }
    with Staging(spark) as staging:
        findings = find_secret_candidates(docs_df, forest, staging).collect()
    assert all(
        row.before + row.value + row.after == long_text[row.start - 40 : row.start + 80]
        for row in findings
    )
    assert len({row.start for row in findings}) == 1000
    assert all(
        long_text[row.start :].startswith(row.value) and row.value == token
        for row in findings
    )


def test_forest_learns_path_features_from_labelled_findings(spark, forest):
    rng = random.Random(3)
    paths = ["tests/data.py", ".env"]
    rows = [
        (doc_id, f'token = "{"".join(rng.choices(HEX, k=32))}"', paths[doc_id % 2])
        for doc_id in range(200)
    ]
    with Staging(spark) as staging:
        findings_df = find_secret_candidates(
            documents(spark, rows[:150]), forest, staging
        )
        retrained_forest = train_secret_forest(
            findings_df.selectExpr("*", "path = '.env' AS is_secret")
        )
    redacted_df = redact_secrets(documents(spark, rows[150:]), retrained_forest)
    assert count_rows(redacted_df, "source", "n_secrets") == {
        ("tests/data.py", 0): 25,
        (".env", 1): 25,
    }


def test_empty_tables(spark, forest):
    assert redact_secrets(documents(spark, []), forest).count() == 0
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_forest(generate_seed_findings(spark, 0))


def test_query_detects_only_token_assignments(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = count_rows(
        docs_df, "doc_id", "regexp_count(lower(text), 'token = \"[0-9a-f]{40}\"')"
    )
    assert (
        count_rows(queries.secret_scan(spark, data_dir), "doc_id", "n_secrets")
        == expected
    )
