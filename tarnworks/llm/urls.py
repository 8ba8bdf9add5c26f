"""Allowing or blocking pages by their URL: hand-written rules first, gradient-boosted trees for all other URLs.

The trees see only lexical features: lengths, depths, digit ratios, entropy, the number of parameters, and how often
labeled URLs with the same suffixes were blocked. Everything that touches the pages is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    length,
    lit,
    log1p,
    posexplode,
    regexp_count,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    when,
)

from tarnworks.functions.numbers import hash_bucket
from tarnworks.llm.columns import as_text, ascii_lower, character_entropy, match_ratio
from tarnworks.llm.training import count_labels, sample_per_label
from tarnworks.llm.trees import TreeEnsemble, feature_vector, fit_trees
from tarnworks.operators.joins import keyed_join, materialize_for_join
from tarnworks.workspace import scratch_table

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
SUFFIX_KINDS = ("top_level", "domain", "site", "extension", "section")
NUM_FOLDS = 4
# A suffix's block rate is judged as if it had also been seen this often with each label.
PRIOR_COUNT = 2


class Rule(NamedTuple):
    """A verdict on ``host`` and all its subdomains, for URLs whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, text: str) -> Rule:
        """Read a rule like ``block example.com/de/``."""
        verdict, _, target = text.strip().partition(" ")
        host, slash, path = target.strip().partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"A rule must read 'allow HOST/PATH' or 'block HOST/PATH', not {text!r}"
            )
        return cls(verdict, host.lower(), slash + path)


@dataclass(frozen=True)
class UrlClassifier:
    """Boosted trees, and per suffix of some ``kinds`` and fold how many labeled URLs were ``seen`` and ``blocked``."""

    trees: TreeEnsemble
    suffixes: DataFrame
    kinds: Sequence[str]


def apply_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Per row its id, ``url``, ``host`` and ``path``, and the longest fitting ``rule`` with its ``verdict``, or nulls.

    The host follows the first ``://`` and has A to Z lower-cased. Host and path are empty for a URL that is null or
    has no ``://``. Between rules of equal length, blocking wins.
    """
    rows = _with_url_parts(
        pages.select(col(id_column).alias("id"), as_text(url_column).alias("url"))
    )

    def ruling(rule: Rule) -> Column:
        on_host = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        return when(
            on_host & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )

    by_precedence = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    found = coalesce(*map(ruling, by_precedence), lit(None).cast("array<string>"))
    return rows.select(
        col("id").alias(id_column),
        "url",
        "host",
        "path",
        found[0].alias("rule"),
        found[1].alias("verdict"),
    )


def fit_url_classifier(
    labeled: DataFrame,
    *,
    url_column: str = "url",
    verdict_column: str = "verdict",
    suffix_kinds: Sequence[str] = SUFFIX_KINDS,
    max_per_verdict: int = 20_000,
    trees: int = 16,
    depth: int = 3,
    seed: int = 0,
) -> UrlClassifier:
    """Learn from URLs whose verdict is ``allow`` or ``block``; other rows are ignored.

    Suffix statistics cover all of them. The trees are fitted on at most ``max_per_verdict`` distinct URLs of each
    verdict, whose statistics leave out their own fold, so that a rare suffix can't give its label away. Scores are
    corrected for what the sample left out, so they mean the same for any number of URLs.
    """
    verdict = col(verdict_column)
    rows = labeled.filter(verdict.isin(ALLOW, BLOCK))
    rows = rows.select(
        as_text(url_column).alias("url"), (verdict == BLOCK).cast("int").alias("label")
    )
    fold = hash_bucket(["url"], NUM_FOLDS)

    def per_fold(counted: Column) -> Column:
        return array(
            *(
                count_if(counted & (col("fold") == number))
                for number in range(NUM_FOLDS)
            )
        )

    suffixes = materialize_for_join(
        _with_url_parts(rows)
        .select(
            "label",
            fold.alias("fold"),
            explode(_suffix_keys(suffix_kinds)).alias("suffix"),
        )
        .groupBy("suffix")
        .agg(
            per_fold(lit(True)).alias("seen"),
            per_fold(col("label") == 1).alias("blocked"),
        )
    )
    counts = count_labels(rows)
    sample = scratch_table(sample_per_label(rows, counts, max_per_verdict, seed))
    learner = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=seed
    )
    fitted = fit_trees(
        with_features(sample, suffixes, suffix_kinds, without_fold=fold), learner
    )
    if fitted.boosted:
        sampled = count_labels(sample)
        fitted = fitted.with_odds_times(counts[1] / sampled[1] * sampled[0] / counts[0])
    return UrlClassifier(fitted, suffixes, suffix_kinds)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Per row its id, ``host``, ``path``, ``rule``, ``verdict`` and the trees' ``block_score`` from 0 to 1.

    The verdict is the rule's; without one, a score of ``threshold`` or more blocks. A null URL is scored as an empty
    one, repeated rows stay repeated, and a classifier that saw no blocked URL blocks nothing.
    """
    ruled = apply_rules(
        pages, rules, id_column=id_column, url_column=url_column
    ).withColumnRenamed(id_column, "id")
    scored = with_features(
        ruled, classifier.suffixes, classifier.kinds, without_fold=lit(-1)
    )
    scored = scored.withColumn("block_score", classifier.trees.chance(col("features")))
    verdict = coalesce(
        "verdict", when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        col("id").alias(id_column),
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "block_score",
    )


def with_features(
    rows: DataFrame, suffixes: DataFrame, kinds: Sequence[str], without_fold: Column
) -> DataFrame:
    """Add each ``url``'s ``features``.

    Statistics are looked up once per distinct combination of suffixes, so the rows are shuffled once at most.
    """
    url, host, path, query = map(col, ("url", "host", "path", "query"))
    features = {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": regexp_count(host, lit(r"[^.]+")),
        "path_depth": regexp_count(path, lit(r"[^/]+")),
        "parameters": regexp_count(query, lit(r"[^&;]+")),
        "url_digits": match_ratio(url, "[0-9]"),
        "host_digits": match_ratio(host, "[0-9]"),
        "host_hyphens": match_ratio(host, "-"),
        "url_entropy": character_entropy(url),
        "host_entropy": character_entropy(host),
    }

    def total(per_fold: Column) -> Column:
        counted = F.filter(per_fold, lambda _, fold: fold != without_fold)
        return coalesce(
            aggregate(counted, lit(0.0), lambda so_far, count: so_far + count), lit(0.0)
        )

    rows = _with_url_parts(rows).withColumn("suffixes", _suffix_keys(kinds))
    wanted = (
        rows.select("suffixes")
        .distinct()
        .select("suffixes", posexplode("suffixes").alias("place", "suffix"))
    )
    in_order = sort_array(collect_list(struct("place", "seen", "blocked"))).alias(
        "counts"
    )
    combinations = (
        keyed_join(wanted, suffixes, ["suffix"], "left")
        .groupBy("suffixes")
        .agg(in_order)
    )
    for place, kind in enumerate(kinds):
        seen, blocked = (
            total(col("counts")[place][name]) for name in ("seen", "blocked")
        )
        features[f"{kind}_seen"] = log1p(seen)
        features[f"{kind}_blocked"] = (blocked + PRIOR_COUNT) / (seen + 2 * PRIOR_COUNT)
    return keyed_join(
        rows, materialize_for_join(combinations), ["suffixes"]
    ).withColumn("features", feature_vector(features))


def _with_url_parts(rows: DataFrame) -> DataFrame:
    host, path, query = (
        regexp_extract("url", URL_PATTERN, group) for group in (1, 2, 3)
    )
    return rows.withColumns({"host": ascii_lower(host), "path": path, "query": query})


def _suffix_keys(kinds: Sequence[str]) -> Column:
    """One key for each of ``kinds``: the host's last one, two and three labels, and the path's two ends."""
    endings = [substring_index("host", ".", -labels) for labels in (1, 2, 3)]
    endings += [
        regexp_extract("path", r"\.(\w{1,8})\z", 1),
        regexp_extract("path", r"\A/([^/]*)/", 1),
    ]
    return array(
        *(concat(lit(f"{kind}:"), endings[SUFFIX_KINDS.index(kind)]) for kind in kinds)
    )
