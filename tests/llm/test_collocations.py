import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from hoopmart.llm import collocations as mining
from hoopmart.llm import queries
from hoopmart.llm.collocations import rank_collocations, find_frequent_phrases
from tests.llm.corpora import assert_matches_sql, count_rows, table

RANKED_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "occurrences",
    "left_count",
    "right_count",
    "lang_words",
    "score",
)


def documents(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string())


def generate_texts(seed: int, count: int) -> list[tuple]:
    """Generate (text, lang) rows from a small vocabulary and a few fixed phrases, using every separator type."""
    rng = random.Random(seed)
    vocabulary = [
        "a",
        "B",
        "É",
        "é",
        "x y",
        "new york",
        "once upon a time there was",
        "la la la",
        *"cdefghij",
    ]
    separators = [" "] * 20 + ["  ", "\t", *".,;:!?\n\v\f\r", ". "]

    def generate_text() -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(40))
        )

    return [
        (generate_text(), rng.choice(["en", "en", "de", "und", None]))
        for _ in range(count)
    ]


def count_ngrams(rows, max_words=5) -> Counter:
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall(r"[^ \t]+", segment)
            spans = (
                (start, size)
                for size in range(1, max_words + 1)
                for start in range(len(words) - size + 1)
            )
            counts.update(
                (lang or "und", *words[start : start + size]) for start, size in spans
            )
            counts[(lang or "und",)] += len(words)
    return counts


def brute_force_collocations(rows, min_count, top_n, percent=100) -> Counter:
    counts = count_ngrams(rows)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    padded_candidates = [
        (lang, f" {' '.join(words)} ", count)
        for (lang, *words), count in candidates.items()
    ]
    scored = []
    for (lang, *words), freq in candidates.items():
        padded = f" {' '.join(words)} "
        superphrase_freqs = (
            f
            for other_lang, other, f in padded_candidates
            if other_lang == lang and padded in other and padded != other
        )
        if not any(100 * f >= percent * freq for f in superphrase_freqs):
            splits = [
                (k, counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (1000 * freq * counts[lang,] // (n_left * n_right), k, n_left, n_right)
                for k, n_left, n_right in splits
            )
            scored.append((lang, -score, -freq, padded[1:-1].encode(), left, right))
    ranks, ranked = Counter(), Counter()
    for lang, score, freq, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        ranked[
            lang,
            ranks[lang],
            phrase.decode(),
            -freq,
            left,
            right,
            counts[lang,],
            -score,
        ] += (
            ranks[lang] <= top_n
        )
    return +ranked


def expected_phrases(rows, min_count, max_words=5) -> Counter:
    counts = count_ngrams(rows, max_words)
    frequent = (
        (key, count)
        for key, count in counts.items()
        if len(key) > 1 and count >= min_count
    )
    return Counter(
        (key[0], " ".join(key[1:]), len(key) - 1, count, counts[key[:1]])
        for key, count in frequent
    )


EDGE_CASE_ROWS = [
    (None, "en"),
    ("", None),
    (" .\t", "fr"),
    ("la " * 30_000, "de"),
    *[("New York, new york", "en")] * 3,
]
ROWS = generate_texts(1, 300) + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def phrases(spark):
    return find_frequent_phrases(documents(spark, ROWS), min_count=6)


def test_counts_match_brute_force(phrases):
    assert count_rows(phrases.drop("opened")) == expected_phrases(ROWS, 6)


def test_scans_are_shared_across_ngram_lengths(phrases):
    first_scan_by_length = count_rows(phrases.groupBy("words").min("opened"))
    assert first_scan_by_length == Counter(
        (n_words, n_words - 1) for n_words in range(1, 6)
    )
    assert phrases.filter("words = 3").select("opened").distinct().count() > 1


@pytest.mark.parametrize(("top", "percent"), [(2_000, 100), (7, 100), (2_000, 60)])
def test_collocations_match_brute_force(phrases, top, percent):
    assert count_rows(
        rank_collocations(phrases, top, percent), *RANKED_COLUMNS
    ) == brute_force_collocations(ROWS, 6, top, percent)


@pytest.mark.parametrize(("shards", "sketch_bytes"), [(1, 1 << 20), (2, 1), (4, 256)])
def test_counts_are_independent_of_shard_count_and_sketch_size(
    spark, shards, sketch_bytes
):
    rows = generate_texts(2, 120)
    result_df = find_frequent_phrases(
        documents(spark, rows), 9, 3, shards, sketch_bytes
    )
    assert count_rows(result_df.drop("opened")) == expected_phrases(rows, 9, 3)


def test_prunes_phrases_with_rare_words_and_stops_scanning_early(spark, monkeypatch):
    def spy_scan(*args):
        scan_counts.append(
            count_rows(original_scan(*args).filter("words > 0"), "words")
        )
        return original_scan(*args)

    original_scan, scan_counts = mining._scan, []
    monkeypatch.setattr(mining, "_scan", spy_scan)
    rows = [
        (" ".join(f"w{doc_id}x{pos}" for pos in range(50)) + ". hello", "en")
        for doc_id in range(40)
    ]
    assert count_rows(
        find_frequent_phrases(documents(spark, rows), 2, shards=2),
        "phrase",
        "occurrences",
    ) == {("hello", 40): 1}
    assert [set(counts) for counts in scan_counts] == [{(1,)}, {(1,)}, set()]


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 9_007_199_254_740_993
    freq = 3_000_000_000_007
    left = 4_000_000_000_009
    right = 5_000_000_000_011
    rows = [
        ("en", "x y", 2, freq, total_words),
        ("en", "x", 1, left, total_words),
        ("en", "y", 1, right, total_words),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, words int, occurrences long, lang_words long"
    )
    assert count_rows(rank_collocations(counts_df), "score") == {
        (1000 * freq * total_words // (left * right),): 1
    }


def test_invalid_utf8_is_counted_as_raw_bytes(spark):
    # Simulate corrupt input by appending an invalid UTF-8 byte.
    corrupt_df = documents(spark, [("a", "en")] * 2).selectExpr(
        "text || ' ' || CAST(X'FF' AS string) AS text", "lang"
    )
    result_df = find_frequent_phrases(corrupt_df, 2, max_words=2, shards=1)
    assert count_rows(result_df, "hex(phrase)") == Counter(
        [("61",), ("FF",), ("6120FF",)]
    )


def test_empty_input_and_invalid_shard_count(spark):
    assert not count_rows(
        rank_collocations(find_frequent_phrases(documents(spark, [])))
    )
    with pytest.raises(ValueError, match="positive"):
        find_frequent_phrases(documents(spark, []), shards=0)


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.phrase_collocations(spark, data_dir), "phrase_collocations", data_dir
    )
