"""Tests for URL filtering. All hostnames are synthetic."""

import math
import random
import re
from itertools import product

import pytest

from marketloom.llm import queries
from marketloom.llm.segmentation import count_words, segment
from marketloom.llm.url_filter import (
    SPAM_WORDS,
    fit_url_model,
    classify_urls,
    label_by_seed_words,
    tokenize_urls,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    rows_by_id,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder, create_df, collect_rows

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
RULES_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}
WORD_COUNTS_SCHEMA = {"word": "string", "count": "bigint"}


def column(spark, name, values):
    return create_df(spark, [(value,) for value in values], {name: "string"})


def all_segmentations(name):
    for splits in product([False, True], repeat=len(name) - 1):
        yield "".join(
            " " * split + letter for split, letter in zip((False, *splits), name)
        ).split()


def test_viterbi_finds_most_likely_segmentation(unmerged):
    rng = random.Random(1)

    def generate_strings(count, max_length):
        return {
            "".join(rng.choices("abcd", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    counts = {
        word: rng.randint(1, 500)
        for word in sorted(generate_strings(40, 4) - {"c", "d"})
    }
    total = sum(counts.values()) + 2

    def log_prob(words):
        return sum(
            math.log(counts.get(word, 0.1 ** len(word)) / total) for word in words
        )

    names = generate_strings(150, 9)
    counts_df = create_df(unmerged, list(counts.items()), WORD_COUNTS_SCHEMA)
    actual = rows_by_id(
        segment(column(unmerged, "name", [*names, *names, "", None]), counts_df), "name"
    )
    assert set(actual) == names
    for name, row in actual.items():
        assert "".join(row.words) == name
        assert log_prob(row.words) == pytest.approx(
            max(map(log_prob, all_segmentations(name)))
        )


def test_known_word_containing_seed_word_is_not_split(spark):
    texts = column(spark, "text", ["The best Specialist.", "A bonus", None])
    names = column(spark, "name", ["bestcasinobonus", "thespecialist", "qqzpokerzzq"])
    actual = segment(names, count_words(texts, SPAM_WORDS))
    assert sorted(row.words for row in actual.collect()) == [
        ["best", "casino", "bonus"],
        ["qqz", "poker", "zzq"],
        ["the", "specialist"],
    ]


def test_model_blocks_held_out_hosts_by_seed_word_cooccurrence(spark):
    rng = random.Random(2)
    spam_words = "bonus lucky spin cash winner jackpots deal vip".split()
    benign_words = "garden library school river museum bakery science town".split()
    shared_words = "best my the online".split()

    def generate_urls(count, words, *seed_words):
        for n in range(count):
            parts = [
                *rng.sample(words, 2),
                rng.choice(shared_words),
                *rng.sample(seed_words, bool(seed_words)),
            ]
            yield f"http://{''.join(rng.sample(parts, len(parts)))}.test/{rng.choice(words)}-{n}"

    counts = count_words(
        column(spark, "text", [" ".join(spam_words + benign_words + shared_words)]),
        SPAM_WORDS,
    )
    training = column(
        spark,
        "url",
        [
            *generate_urls(60, spam_words, "casino", "poker"),
            *generate_urls(400, benign_words),
        ],
    )
    model = fit_url_model(label_by_seed_words(tokenize_urls(training, counts)))
    expected = dict.fromkeys(generate_urls(50, spam_words), "block") | dict.fromkeys(
        generate_urls(50, benign_words), "allow"
    )
    held_out = column(spark, "url", expected)
    classified = classify_urls(
        held_out,
        tokenize_urls(held_out, counts),
        create_df(spark, [], RULES_SCHEMA),
        model,
    )
    assert dict(collect_rows(classified.select("url", "verdict"))) == expected


def test_host_without_seed_word_is_not_automatically_labelled_allow(spark):
    expected = {f"lucky-spin-casino{n}.test": "block" for n in range(10)}
    expected |= {f"garden{n}.test": "allow" for n in range(40)}
    expected |= {
        "lucky-spin.test": None,
        "free-bets.test": "block",
        "m.ads-track.test": "block",
    }
    expected |= {"adult-education.test": "allow", "roads.test": "allow"}
    urls = column(spark, "url", [f"http://{host}/" for host in expected])
    labelled = label_by_seed_words(
        tokenize_urls(urls, create_df(spark, [("ads", 9)], WORD_COUNTS_SCHEMA))
    )
    assert dict(collect_rows(labelled.select("host", "label"))) == expected


def test_handles_edge_case_rules_and_preserves_extra_columns(spark):
    rules = [("A.test", None, "allow"), ("a.test", "", "block"), (None, "/", "block")]
    rules += [
        ("test", "/x/", "block"),
        ("b.test", "/", "allow"),
        ("c.test", "/", None),
    ] * 2
    urls = column(spark, "url", ["x://a.test", "x://b.test/x/", "x://c.test/"])
    urls = with_clashing_columns(urls, "host", "path", "rule", "verdict", "label")
    tokenized = tokenize_urls(urls, create_df(spark, [], WORD_COUNTS_SCHEMA))
    model = fit_url_model(label_by_seed_words(tokenized))
    rows = (
        classify_urls(urls, tokenized, create_df(spark, rules, RULES_SCHEMA), model)
        .orderBy("url")
        .collect()
    )
    expected = [("a.test", "block"), ("b.test/", "allow"), (None, "allow")]
    assert [(row.rule, row.verdict) for row in rows] == expected
    assert_clashing_columns_preserved(rows)


def test_url_parsing_and_rules_match_reference(unmerged, tmp_path):
    urls = [
        None,
        "",
        "example.net/en/",
        "http://net",
        "http://NET/",
        "http://xnet/",
        "://.net/",
    ]
    urls += [
        "a://Example.NET/en/x?/",
        "a://example.net/EN/",
        "a://example.net:80/en/",
        "a:///fr/",
    ]
    urls += [
        "a://É.org/fr/#b://c",
        "a://org?/fr/",
        "a://notexample.com/de/",
        "a://x\n.org/fr/\n",
    ]
    urls += [
        f"a://{'casino' * 3000}.test/{'p/' * 20_000}",
        "a://a.test/",
        "a://a.test/",
    ]
    pages = collect_rows(queries.read_table(unmerged, data_folder("sf0.01"), "pages"))
    pages += [(None, url, None) for url in urls]
    create_df(unmerged, pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")

    def build_expected_row(page_id, url, _):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        is_spam = re.search("casino|pills|spam|free-bets|ads-track|adult-x", host)
        fallback = (None, "block" if is_spam else "allow")
        return (
            page_id,
            host,
            path,
            *max(matching_rules, key=lambda rule: len(rule[0]), default=fallback),
        )

    actual = queries.url_filter_report(unmerged, str(tmp_path)).collect()
    assert_same_rows(
        [row[:5] for row in actual], [build_expected_row(*page) for page in pages]
    )


def test_empty_input(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.url_filter_report(spark, str(tmp_path)).collect() == []
