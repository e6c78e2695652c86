"""Allow or block pages by rules on their host and path, with built-in expressions only.

A URL is expanded into the expressions under which a rule could list it: each suffix of its host with
each prefix of its path. Short hash prefixes, which stay small even for a very long list of rules,
discard nearly all of these. Full digests confirm the rest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.frames import unwrap_rows, with_working_columns
from viewtally.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SCOPE_KEY = ["host_end", "path_start"]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the deciding `rule` and its `verdict` to every row of `pages`, by its `url`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A-Z in lower case; the path
    follows up to `?`, `#` or the end. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule fits its host and all subdomains
    if the path starts with its own. The longest rule wins; of equally long ones the one with the longer
    host, and then block. Where none fits, `rule` is null and the verdict is `default`.

    A rule with a null or empty path fits every path. One without a host, with another verdict, or with
    a path that does not start with `/` fits nothing. Repeated rules count once, repeated pages are each
    returned, and columns of `pages` with the names of the results are replaced.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    listed = Lookup(
        _prepare_rules(rules),
        ["digest"],
        labels=F.collect_set("labels"),
        path_lengths=F.collect_set("path_length"),
    )
    labels = listed.figures["labels"] or [1]
    path_lengths = listed.figures["path_lengths"] or [0]

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    # No rule looks further than this, so the many URLs of a hot host are expanded once.
    host_end = F.substring_index("host", ".", -max(labels))
    path_start = F.left("path", F.lit(max(path_lengths)))
    scoped = with_working_columns(pages, host=host, path=path).withColumns(
        {"host_end": host_end, "path_start": path_start}
    )
    expressions = _expand_scopes(
        scoped.select(_SCOPE_KEY).distinct(), labels, path_lengths
    )

    prefix = (
        F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10)
        .cast("bigint")
        .alias("prefix")
    )
    prefixes = Lookup(listed.table.select(prefix).distinct(), ["prefix"])
    likely = prefixes.join(expressions.select("*", prefix), "left_semi")
    precedence = F.struct(F.length("rule"), F.col("labels"), F.col("verdict") == BLOCK)
    winners = (
        listed.join(likely)
        .groupBy(_SCOPE_KEY)
        .agg(F.max_by(F.struct("rule", "verdict"), precedence).alias("winner"))
    )
    return unwrap_rows(
        Lookup(winners, _SCOPE_KEY).join(scoped, "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    usable = rules.filter(
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return usable.select(
        _digest(rule).alias("digest"),
        rule.alias("rule"),
        "verdict",
        F.array_size(_host_labels(host)).alias("labels"),
        F.length(path).alias("path_length"),
    ).distinct()


def _expand_scopes(
    scopes: DataFrame, labels: list[int], path_lengths: list[int]
) -> DataFrame:
    """The digest of every host suffix with every path prefix, of the sizes that occur among the rules."""
    parts = _host_labels(F.col("host_end"))
    path = F.col("path_start")
    suffixes = F.transform(
        F.filter(F.lit(sorted(labels)), lambda count: count <= F.array_size(parts)),
        lambda count: F.array_join(F.slice(parts, -count, count), "."),
    )
    prefixes = F.transform(
        F.filter(F.lit(sorted(path_lengths)), lambda length: length <= F.length(path)),
        lambda length: F.left(path, length),
    )
    expanded = scopes.withColumn("suffix", F.explode(suffixes)).withColumn(
        "start", F.explode(prefixes)
    )
    return expanded.select(
        *_SCOPE_KEY, _digest(F.concat("suffix", "start")).alias("digest")
    )


def _host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _ascii_lower(value: Column) -> Column:
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
