"""Allow and block lists for URLs, matched by sorting rather than by broadcasting the list.

Reversing a host's labels (``www.example.com`` gives ``com.example.www.``) makes a domain a prefix
of all its subdomains. One sorted sweep finds the listed domains around each host, and a second
finds, under each of those, the listed paths around the URL's path. Both are built-in operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.frames import materialize, text_or_empty, unique_column_name
from threadtone.llm.prefix_join import join_prefixes
from threadtone.operators.joins import skew_safe_join

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the ``rule`` that decides, and its ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict``, and may be of any size. A rule fits its
    host and all subdomains if the URL's path starts with the rule's. The longest rule wins, then
    the one with the longer host, then block over allow. Without a fitting rule, ``rule`` is null
    and the verdict is ``default``, so an empty list decides nothing.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A to Z lower-cased. A null
    URL, or one without ``://``, has an empty host and path. A rule without a path fits every path,
    and one without a host or verdict is ignored. Every row of ``pages`` gives one row, repeats
    included, so an empty table gives an empty one. URLs of any length are matched whole. Other
    columns stay, unless they have one of the four names.
    """
    url = text_or_empty("url")
    pages = pages.drop("rule", "verdict").withColumns(
        {
            "host": _lower(F.regexp_extract(url, _URL_PATTERN, 1)),
            "path": F.regexp_extract(url, _URL_PATTERN, 2),
        }
    )
    key = unique_column_name(pages, "address")
    decisions = _match_rules(
        materialize(pages.select("host", "path").distinct()), _normalize_rules(rules)
    )
    return (
        skew_safe_join(
            pages.withColumn(key, F.concat("host", "path")),
            decisions.withColumnRenamed("address", key).hint("merge"),
            key,
            "left",
        )
        .drop(key)
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower(F.col("host"))
    path = text_or_empty("path")
    return rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        _host_key(host).alias("domain"),
        _path_key(_host_key(host), path).alias("prefix"),
        F.concat(host, path).alias("rule"),
        "verdict",
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning ``rule`` and its ``verdict`` for each ``address`` that some rule fits."""
    hosts = addresses.withColumn("key", _host_key(F.col("host")))
    domains = join_prefixes(
        hosts.select("key"), rules.select(F.col("domain").alias("prefix"))
    )
    probes = materialize(
        skew_safe_join(hosts, domains.hint("merge"), "key").select(
            F.concat("host", "path").alias("address"),
            _path_key(F.col("prefix"), F.col("path")).alias("key"),
        )
    )
    paths = join_prefixes(probes.select("key"), rules.select("prefix"))
    listed = skew_safe_join(paths, rules.distinct().hint("merge"), "prefix")
    fitting = skew_safe_join(probes, listed.hint("merge"), "key")
    precedence = F.struct(
        F.length("rule"),
        F.length("domain"),
        F.col("verdict") == BLOCK,
        "verdict",
        "rule",
    )
    best = fitting.groupBy("address").agg(F.max(precedence).alias("best"))
    return best.select("address", "best.rule", "best.verdict")


def _lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit("/"), path)
