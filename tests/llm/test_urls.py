"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tarnworks.llm.columns import character_entropy
from tarnworks.llm.definitions import URL_FILTER_VERDICTS
from tarnworks.llm.jobs import URL_RULES, page_verdicts
from tarnworks.llm.trees import fit_trees
from tarnworks.llm.urls import (
    Rule,
    apply_rules,
    filter_urls,
    fit_url_classifier,
    with_features,
)
from tests.llm.support import (
    assert_no_python_or_cross_join,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    collect_rows,
    table,
    evaluate_expression,
    write_tables,
)

RULES = [Rule.parse(rule) for rule in URL_RULES]
RULE_MATCH_CASES = [
    (
        "http://A.Example.NET/en/1?x=/de/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?/en/", "example.net", "", None, None),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, None),
    ("x://org/fr/#a://example.com/de/", "org", "/fr/", "org/fr/", "allow"),
    (
        "http://\N{KELVIN SIGN}\n.internet/",
        "\N{KELVIN SIGN}\n.internet",
        "/",
        None,
        None,
    ),
    ("example.com/de/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, urls):
    return with_conflicting_columns(
        table(spark, list(enumerate(urls)), "page_id long, url string")
    )


def random_url(rng, kind):
    name = random_text(rng, 2).replace(" ", "")
    if kind == "tracker":
        return f"http://{rng.getrandbits(48):x}.{name}.example/c?id={rng.getrandbits(60)}&a=1&b=2"
    return f"https://www.{name}.{'spam' if kind == 'bad suffix' else 'shop'}/{random_text(rng, 3).replace(' ', '/')}.html"


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        pages(spark, [url for url, *_ in RULE_MATCH_CASES]), RULES
    ).drop("url")
    assert_same_rows(
        result_df,
        [
            (page_id, *expected)
            for page_id, (_, *expected) in enumerate(RULE_MATCH_CASES)
        ],
    )


def test_block_rule_wins_ties_and_invalid_rules_raise(spark):
    rules = [Rule.parse("allow a.example/"), Rule.parse("block example/ab")]
    assert (
        apply_rules(pages(spark, ["x://a.example/abc"]), rules).first().verdict
        == "block"
    )
    with pytest.raises(ValueError, match="must read"):
        Rule.parse("deny example/")


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, -1])
def test_classifier_generalizes_to_unseen_urls(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "tarnworks.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    rng = random.Random(1)
    verdicts = {"tracker": "block", "bad suffix": "block", "article": "allow"}
    train_rows = [
        (random_url(rng, kind), verdict)
        for kind, verdict in verdicts.items()
        for _ in range(150)
    ]
    train_rows += [(None, "allow"), ("x://a/", None), train_rows[0]]
    classifier = fit_url_classifier(
        with_conflicting_columns(
            table(spark, train_rows, "url string, verdict string")
        ),
        trees=4,
    )

    unseen_urls = [random_url(rng, kind) for kind in verdicts for _ in range(30)]
    verdicts_df = filter_urls(
        pages(spark, [*unseen_urls, None, "", "x://a/" + "b/" * 200_000]),
        [],
        classifier,
    )
    assert_no_python_or_cross_join(verdicts_df)
    assert final_plan(verdicts_df).count("Join") == 1
    actual = sorted(
        collect_rows(verdicts_df.select("page_id", "verdict", "block_score"))
    )
    assert [verdict for _, verdict, _ in actual[:90]] == ["block"] * 60 + ["allow"] * 30
    assert len(actual) == 93 and all(0 <= score <= 1 for _, _, score in actual)


def test_features_match_python_reference(spark):
    def extract_suffixes(url):
        host, path = urlsplit(url)[1:3]
        host_suffixes = [
            ".".join(host.split(".")[-num_labels:]) for num_labels in (1, 2, 3)
        ]
        return [
            *enumerate(
                [
                    *host_suffixes,
                    path.partition(".")[2],
                    path.split("/")[1] if path.count("/") > 1 else "",
                ]
            )
        ]

    def compute_entropy(text):
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    def compute_expected_features(url):
        _, host, path, query, _ = urlsplit(url)
        features = [*map(len, (url, host, path, query))]
        features += [host.count(".") + 1, path.rstrip("/").count("/"), query.count("=")]
        features += [
            *(sum(map(str.isdigit, text)) / len(text) for text in (url, host)),
            host.count("-") / len(host),
        ]
        features += [compute_entropy(url), compute_entropy(host)]
        for suffix in extract_suffixes(url):
            verdicts = [
                verdict
                for train_url, verdict in train_rows
                if suffix in extract_suffixes(train_url)
            ]
            features += [
                math.log1p(len(verdicts)),
                (verdicts.count("block") + 2) / (len(verdicts) + 4),
            ]
        return [float(value) for value in features]

    rng = random.Random(3)
    urls = [
        random_url(rng, kind) for kind in ("tracker", "bad suffix", "article") * 20
    ] + ["http://a-b.shop/ka/"]
    train_rows = [(url, rng.choice(["allow", "block"])) for url in urls[:40] + urls[:5]]
    classifier = fit_url_classifier(
        table(spark, train_rows, "url string, verdict string"), trees=1
    )
    features_df = with_features(
        pages(spark, urls).select("url"), classifier.suffixes, classifier.kinds, lit(-1)
    )
    assert_same_rows(
        features_df.select("url", "features"),
        [(url, compute_expected_features(url)) for url in urls],
    )


def test_reviewed_labels_generalize_to_other_hosts_but_rules_do_not(spark, tmp_path):
    rng = random.Random(4)
    urls = [
        f"http://{host}/{lang}/{n}"
        for host in ("a.test", "b.test")
        for lang in ("de", "en")
        for n in range(30)
    ]
    urls += [random_url(rng, "tracker") for _ in range(10)]
    verdicts = {"tracker": "block", "article": "allow"}
    reviewed = [
        (random_url(rng, kind), verdict)
        for kind, verdict in verdicts.items()
        for _ in range(40)
    ]
    tables = {
        "pages": pages(spark, urls),
        "reviewed": table(spark, reviewed, "url string, verdict string"),
    }
    source = write_tables(tmp_path, **tables)

    def get_blocked_page_ids(labeled_table):
        verdicts_df = page_verdicts(spark, source, ["block a.test/de/"], labeled_table)
        return {
            row.page_id
            for row in verdicts_df.filter(
                "verdict = 'block' AND host != 'a.test'"
            ).collect()
        }

    assert get_blocked_page_ids(None) == set() and get_blocked_page_ids(
        "reviewed"
    ) >= set(range(120, 130))


def test_class_balancing_does_not_inflate_scores(spark):
    rng = random.Random(5)
    train_rows = [
        (f"http://a.test/{i}", "block" if rng.random() < 0.2 else "allow")
        for i in range(1000, 4000)
    ]
    train_df = table(spark, train_rows, "url string, verdict string")
    classifier = fit_url_classifier(train_df, max_per_verdict=500, trees=2, depth=1)
    verdicts_df = filter_urls(pages(spark, ["http://a.test/5678"]), [], classifier)
    assert verdicts_df.first().block_score == pytest.approx(0.2, abs=0.1)


def test_only_rules_block_without_training_labels(spark):
    classifier = fit_url_classifier(table(spark, [], "url string, verdict string"))
    pages_df = pages(spark, ["x://a.net/", "x://a.com/"])
    verdicts_df = filter_urls(pages_df.union(pages_df), RULES, classifier).select(
        "page_id", "verdict"
    )
    assert_same_rows(verdicts_df, [(0, "block"), (1, "allow")] * 2)
    assert filter_urls(pages(spark, []), RULES, classifier).isEmpty()


def test_tree_expression_matches_gbt_probabilities(spark):
    rng = random.Random(2)
    points = [[rng.randrange(10) / 3, rng.randrange(10) * 1e-5] for _ in range(300)]
    rows = [(int((x > 1.5) != (y > 3e-5)), [x, y]) for x, y in points]
    train_df = table(spark, sorted(rows), "label int, features array<double>")
    estimator = GBTClassifier(maxIter=3)
    vectors_df = train_df.coalesce(1).withColumns(
        {"raw": col("features"), "features": array_to_vector("features")}
    )
    predictions_df = estimator.fit(vectors_df).transform(vectors_df)
    difference = (
        fit_trees(train_df, estimator).chance(col("raw"))
        - vector_to_array("probability")[1]
    )
    assert predictions_df.agg(F.max(F.abs(difference))).first()[0] < 1e-9


def test_entropy(spark):
    assert evaluate_expression(
        spark, character_entropy(col("value")), ["", "aaa", "abab", "abcd", None]
    ) == [0, 0, 1, 2, 0]
    high_entropy_text = "".join(map(chr, range(0x20000, 0x20000 + 4096))) * 100
    assert evaluate_expression(
        spark, character_entropy(col("value")), [high_entropy_text]
    ) == [12]


def test_page_verdicts_match_reference_sql(spark, source):
    verdicts_df = page_verdicts(spark, source)
    assert {verdict for (verdict,) in collect_rows(verdicts_df.select("verdict"))} == {
        "allow",
        "block",
    }
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    ).drop("block_score")
    assert_matches_sql(rule_verdicts_df, URL_FILTER_VERDICTS, source)
