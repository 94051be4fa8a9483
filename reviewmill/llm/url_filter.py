"""URL classification using explicit rules and a trie of path templates learned for each host.

1. Numbers and ids in a path become typed wildcards. Equal normalised paths form one leaf of the host's trie.
2. At every node, branches are merged into the wildcard ``*`` if they are among many small branches, or if their
   label distribution matches their siblings'. A branch whose labels differ significantly is never merged.
   Merging a level combines the subtrees below it, so this step repeats until no segment changes.
3. A template is blocked if its bad-label rate, smoothed towards the host's rate, reaches a threshold.

A few labelled pages therefore classify all URLs of their template. Everything runs inside the JVM, and no step
collects a whole host into one task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from reviewmill.llm.expressions import ascii_lower, let, prefix_sums
from reviewmill.scale.fixpoint import iterate_until_converged
from reviewmill.scale.joins import (
    HotKeys,
    compute_hot_key_threshold,
    salted_join,
    with_group_aggregates,
)
from reviewmill.scale.scratch import ScratchDir

MIN_PURITY = 0.8
# Pseudo-count that shrinks a template's bad-label rate towards its host's, and a host's rate towards zero.
SMOOTHING = 2.0
# A segment is variable if its node has at least this many branches and it has at most 1/MIN_VARIANTS of their pages.
MIN_VARIANTS = 10
# Minimum number of labels required to compare a fixed segment with its siblings.
MIN_LABELS = 5
# Critical value of the squared z-score, at the 5% level, above which a branch differs from its siblings.
CHI_SQUARED_THRESHOLD = 3.84
# Words typical of gambling, pharmacy, adult and link-farm spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


class Rule(NamedTuple):
    """A verdict, allow or block, for a host with all its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    min_purity: float = MIN_PURITY,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, template and purity for each row of ``page_id`` and ``url``.

    ``is_bad`` is the page's label, or null if it is unlabelled. The longest matching rule applies, with ties
    going to the first. If no rule matches, a URL is blocked when its ``purity``, the smoothed bad-label rate of
    its template, is at least ``min_purity``.

    A null URL or one without ``://`` has an empty host and path. URLs are never truncated. Duplicate rows are
    each counted and get the same verdict, null ids are treated like any other id, and empty input returns no rows.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    scratch = ScratchDir(pages.sparkSession)
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        is_bad.alias("is_bad"),
    )
    urls = urls.withColumn("shape", _normalise_path(col("path")))
    urls = scratch.keep(urls.withColumn("leaf", unhex(md5(concat("host", "shape")))))

    leaves = urls.groupBy("leaf", "host", split("shape", "/").alias("segments")).agg(
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    wildcard_count = F.sum(size(F.filter("segments", lambda segment: segment == "*")))
    leaves = iterate_until_converged(
        leaves, lambda trie: _with_merged_branches(trie, scratch), wildcard_count
    )
    hot_leaves = HotKeys(
        leaves, ["leaf"], col("pages"), compute_hot_key_threshold(urls)
    )
    scored_urls = hot_leaves.join(
        urls, _compute_template_purity(leaves), ["page_id", "path"]
    )

    with_rules = scored_urls.withColumn("ruling", _match_longest_rule(rules))
    learned_verdict = when(col("purity") >= min_purity, "block").otherwise("allow")
    verdict = coalesce("ruling.verdict", learned_verdict).alias("verdict")
    return with_rules.select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def contains_spam_words(html: Column, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return whether a fetched page contains a spam word, as a weak label. Null for a page without content."""
    return when(
        length(html) > 0, html.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])")
    )


def _normalise_path(path: Column) -> Column:
    """Replace hexadecimal ids with ``{id}`` and numbers with ``{n}``, and strip trailing slashes."""
    without_ids = regexp_replace(
        path, r"(?<=/)(?=[0-9-]*+[a-fA-F])[0-9a-fA-F-]{16,}+(?![^/.])", "{id}"
    )
    return rtrim(regexp_replace(without_ids, "[0-9]+", "{n}"), lit("/"))


def _with_merged_branches(leaves: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Replace each leaf's segments with ``*`` wherever its branch is merged with siblings."""
    segments = col("segments")
    count_columns = ("pages", "labelled", "bad")
    edges = leaves.select(
        "leaf", *count_columns, inline(_build_trie_edges(col("host"), segments))
    ).filter(col("depth") > 0)
    branches = scratch.advance(
        edges.groupBy("node", "segment").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
    )
    with_node_totals = with_group_aggregates(
        branches,
        ["node"],
        ["segment"],
        count("*").alias("branches"),
        count_if(col("labelled") >= MIN_LABELS).alias("known_branches"),
        *(F.sum(name).alias(f"node_{name}") for name in count_columns),
    )
    is_variable = (col("branches") >= MIN_VARIANTS) & (
        col("pages") * MIN_VARIANTS <= col("node_pages")
    )
    is_comparable = (col("labelled") >= MIN_LABELS) & (col("known_branches") > 1)
    merged_branches = with_node_totals.filter(
        (is_variable | is_comparable) & ~_differs_from_siblings()
    ).select("node", "segment")

    merged_edges = salted_join(edges, merged_branches, ["node", "segment"], ["leaf"])
    merged_depths = merged_edges.groupBy("leaf").agg(
        collect_list("depth").alias("depths")
    )
    wildcarded_segments = transform(
        segments,
        lambda segment, depth: when(array_contains("depths", depth), "*").otherwise(
            segment
        ),
    )
    return (
        leaves.join(merged_depths, "leaf", "left")
        .withColumn("segments", wildcarded_segments)
        .drop("depths")
    )


def _build_trie_edges(host: Column, segments: Column) -> Column:
    """Return each path segment with its depth and parent ``node``. The host is the root.

    A node's key is the cumulative XOR of the hashes from the root, which avoids rehashing a deep path at every level.
    """

    def hash_segment(segment: Column, depth: Column) -> Column:
        return xxhash64(depth, when(depth == 0, host).otherwise(segment))

    def build_edges(node_keys: Column) -> Column:
        def build_edge(segment: Column, depth: Column) -> Column:
            return struct(
                get(node_keys, depth - 1).alias("node"),
                segment.alias("segment"),
                depth.alias("depth"),
            )

        return transform(segments, build_edge)

    return let(
        prefix_sums(
            transform(segments, hash_segment),
            lambda current, preceding: current.bitwiseXOR(preceding),
        ),
        build_edges,
    )


def _differs_from_siblings() -> Column:
    """Compare a branch's bad-label rate with that of its siblings using a two-proportion z-test."""
    branch_count = col("labelled")
    sibling_count = col("node_labelled") - col("labelled")
    rate_diff = try_divide("bad", branch_count) - try_divide(
        col("node_bad") - col("bad"), sibling_count
    )
    pooled_rate = try_divide("node_bad", "node_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), branch_count) + try_divide(lit(1), sibling_count))
    )
    return coalesce(
        rate_diff * rate_diff > CHI_SQUARED_THRESHOLD * variance, lit(False)
    )


def _compute_template_purity(leaves: DataFrame) -> DataFrame:
    """Return each leaf's template and that template's smoothed bad-label rate."""
    with_template = leaves.withColumn("template", array_join("segments", "/")).drop(
        "segments"
    )
    with_totals = with_template
    for level, key in {"template": ["host", "template"], "host": ["host"]}.items():
        totals = with_template.groupBy(key).agg(
            *(F.sum(name).alias(f"{level}_{name}") for name in ("labelled", "bad"))
        )
        with_totals = HotKeys.measure(with_template, key).join(
            with_totals, totals, ["leaf"]
        )
    host_bad_rate = col("host_bad") / (col("host_labelled") + SMOOTHING)
    purity = (col("template_bad") + SMOOTHING * host_bad_rate) / (
        col("template_labelled") + SMOOTHING
    )
    return with_totals.select("leaf", "template", purity.alias("purity"))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
