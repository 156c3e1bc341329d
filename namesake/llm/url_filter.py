"""URL allow and block rules, matched by a sort-merge range join using only Spark SQL functions.

Reversing the labels of `example.net` gives `net.example.`, a prefix of all its subdomains. Keys
sharing a prefix form an interval, and any two such intervals are nested or disjoint. A sweep over
the sorted URLs and interval endpoints tracks the stack of open intervals, which are the matching
rules. One sweep matches hosts and a second matches paths. No rule list is broadcast, at any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesake.llm.corpus import pack_other_columns
from namesake.operators.skew import skew_join
from namesake.runtime import pin

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_VERDICTS = ("allow", "block")
_ADDED_COLUMNS = ("host", "path", "rule", "verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to every row of `pages`.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then
    the longer host, then block. If no rule matches, `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. A rule with a null path matches
    every path, and one with a null host or verdict is ignored. Duplicate rows are preserved, and
    existing columns with the same names as the added ones are overwritten.
    """
    parsed = pages.select(
        pack_other_columns(pages, _ADDED_COLUMNS).alias("page"),
        _ascii_lower(_extract_url_part(url_col, 1)).alias("host"),
        _extract_url_part(url_col, 2).alias("path"),
    )
    best_rules = pin(
        _match_best_rules(
            pin(parsed.select("host", "path").distinct()), _normalize_rules(rules)
        )
    )
    joined = skew_join(parsed, best_rules, ["host", "path"], "left")
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return joined.select("page.*", "host", "path", "rule", verdict)


def _extract_url_part(url_col: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _HOST_AND_PATH, group), F.lit(""))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER, _LOWER)


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules, returning `host_key`, `path`, `rule` and `verdict`."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    error = F.raise_error(
        F.concat(F.lit("A rule must allow or block, not "), "verdict")
    )
    normalized = rules.dropna(subset=["host", "verdict"]).select(
        _host_key(host).alias("host_key"),
        path.alias("path"),
        F.concat(host, path).alias("rule"),
        F.when(F.col("verdict").isin(*_VERDICTS), F.col("verdict"))
        .otherwise(error)
        .alias("say"),
    )
    return pin(
        normalized.groupBy("host_key", "path", "rule").agg(
            F.max("say").alias("verdict")
        )
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    # Hosts never contain "#", so the path keys of different hosts cannot overlap.
    def build_path_key(host_key: str, path: str) -> Column:
        return F.concat(host_key, F.lit("#"), path)

    host_matches = _prefix_join(
        urls.select(_host_key(F.col("host")), F.struct("host", "path")),
        rules.select("host_key").distinct().select("host_key", "host_key"),
    )
    precedence = F.struct(
        F.length("rule").alias("length"),
        F.length("host_key").alias("depth"),
        "rule",
        "verdict",
    )
    path_matches = _prefix_join(
        pin(
            host_matches.select(
                build_path_key("owner", "point.path").alias("key"), "point"
            )
        ),
        rules.select(build_path_key("host_key", "path"), precedence),
    )
    best_rules = path_matches.groupBy("point.host", "point.path").agg(
        F.max("owner").alias("best")
    )
    return best_rules.select("host", "path", "best.rule", "best.verdict")


def _prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each (key, `point`) to every (distinct prefix, `owner`) that its key starts with."""
    start = F.col("key").cast("binary")
    # Byte FF never occurs in UTF-8, so this sorts immediately after all keys with the prefix.
    end = F.concat(start, F.lit(b"\xff"))
    prefixes = prefixes.toDF("key", "owner")
    endpoints = prefixes.select(
        start.alias("at"), F.lit(1).alias("step"), "owner"
    ).union(prefixes.select(end, F.lit(-1), "owner"))
    endpoints = pin(
        _add_running_aggregates(
            endpoints, ["at"], F.sum, depth=F.col("step").cast("long")
        )
    )
    max_depth = endpoints.agg(F.max("depth")).first()[0] or 1

    # Store the stack as one column per level, holding the latest interval opened at that depth.
    levels = {
        f"level_{depth}": F.when(
            (F.col("step") == 1) & (F.col("depth") == depth), F.struct("at", "owner")
        )
        for depth in range(1, max_depth + 1)
    }
    top = F.when(F.isnotnull("step"), F.struct("at", "depth"))
    events = endpoints.unionByName(
        points.toDF("key", "point").select(start.alias("at"), "point"),
        allowMissingColumns=True,
    )
    sweep_state = _add_running_aggregates(
        events, ["at", F.asc_nulls_first("point")], F.max, top=top, **levels
    )
    stack = F.slice(
        F.array(*(F.col(name).owner for name in levels)), 1, F.col("top.depth")
    )
    return sweep_state.filter(F.isnotnull("point")).select(
        "point", F.explode(stack).alias("owner")
    )


def _add_running_aggregates(
    rows: DataFrame, order_by: Sequence[Column | str], agg_func, **values: Column
) -> DataFrame:
    """Add the global running `agg_func` (`F.sum` or `F.max`) of each value, sorted by `order_by`.

    Range partitions are processed in parallel, each seeded with a row aggregating all earlier ones.
    """
    partitioned = pin(
        rows.repartitionByRange(*order_by).withColumns(
            {"range": F.spark_partition_id(), **values}
        )
    )
    totals = partitioned.groupBy("range").agg(
        *(agg_func(name).alias(name) for name in values)
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds = totals.withColumns(
        {name: agg_func(name).over(preceding_window) for name in values}
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(F.desc_nulls_last("carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(
            seeds.withColumn("carried", F.lit(True)), allowMissingColumns=True
        )
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter(F.isnull("carried"))
        .drop("range", "carried")
    )
