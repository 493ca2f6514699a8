"""Allow or block URLs by host and path rules, using only built-in Spark functions.

With its labels reversed, a host is a prefix of all its subdomains: ``org.example.`` is a prefix of
``org.example.blog.``. One prefix join (see ``prefix_join``) matches each URL to the hosts that have
rules. A second finds, for each of those hosts, the rules whose path is a prefix of the URL's path.
This scales to rule lists of any size and avoids skew when most URLs share a host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    right,
    split,
    struct,
    translate,
)

from tillroll.llm.prefix_join import with_prefix_stack
from tillroll.runtime.scratch import Scratch, Workspace
from tillroll.runtime.storage import unique_name

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(host: Column) -> Column:
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reversed_host() -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _path_key(host_key: Column) -> Column:
    return concat(host_key, lit("/"), "path").alias("key")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host")).alias("host")
    path = coalesce("path", lit("")).alias("path")
    is_valid = col("verdict").isin(ALLOW, BLOCK) & col("host").rlike(r"\A[^/?#]+\z")
    return rules.filter(is_valid).select("verdict", host, path).distinct()


def _match_best_rules(
    urls: DataFrame, rules: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the best rule's ``length``, ``host_length`` and ``verdict`` for each matched URL."""
    rule_hosts = rules.select(
        _reversed_host().alias("key"), lit("").alias("tag")
    ).distinct()
    host_matches = with_prefix_stack(
        urls.select("number", "path", _reversed_host().alias("key")), rule_hosts
    )
    host_matches = host_matches.withColumn(
        "key_length", explode("stack.length")
    ).select(
        "number",
        (col("key_length") - 1).alias("host_length"),
        _path_key(left("key", "key_length")),
    )
    rule_paths = rules.select(_path_key(_reversed_host()), col("verdict").alias("tag"))
    matches = with_prefix_stack(workspace.keep(host_matches), rule_paths).select(
        "*", inline("stack")
    )
    # Exclude the key's extra dot and slash from the length. "block" sorts after "allow".
    rank = struct(
        (col("length") - 2).alias("length"), "host_length", col("tag").alias("verdict")
    )
    return (
        matches.groupBy("number")
        .agg(F.max(rank).alias("best"))
        .select("number", "best.*")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Classify each row's ``url``, returning its id, ``host``, ``path``, matched ``rule`` and
    ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A to Z lowercased; the
    path runs from there to a ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule wins; ties go to the longer host, then to a block
    rule. If none matches, ``rule`` is null and the verdict is ``default``. A null rule path is
    treated as empty, rules are deduplicated, and rules without a plain host or a known verdict are
    ignored. URLs are never truncated. Null and duplicate ids are preserved, and other columns are
    dropped.
    """
    spark = pages.sparkSession
    url = coalesce("url", lit(""))
    result_workspace = Workspace(spark, unique_name())
    urls = result_workspace.keep(
        pages.select(
            monotonically_increasing_id().alias("number"),
            col(id_column).alias("id"),
            _ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
            regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        )
    )
    with Scratch(spark) as scratch:
        best_rules = result_workspace.keep(
            _match_best_rules(urls, scratch.keep(_normalize_rules(rules)), scratch)
        )
    rule_path = left("path", col("length") - col("host_length"))
    return urls.join(best_rules, "number", "left").select(
        col("id").alias(id_column),
        "host",
        "path",
        concat(right("host", "host_length"), rule_path).alias("rule"),
        coalesce("verdict", lit(default)).alias("verdict"),
    )
