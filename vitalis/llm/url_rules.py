"""Allow and block rules for URLs, applied by one sorted sweep."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.workspace import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = "id long, host string, path string, rule string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased, with any port or user) between the first
    `://` and the next `/`, `?`, `#` or end, and the path from there up to `?`,
    `#` or the end; both empty for null or without `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each ended by a dot, so
    that a domain's key begins the keys of all its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


class HostRules:
    """The rules of one host: verdicts by path."""

    def __init__(self, key: str, host: str):
        self.key, self.host = key, host
        self.verdicts: dict[str, str] = {}
        self.sizes: list[int] = []

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        if len(path) not in self.sizes:
            insort(self.sizes, len(path))

    def longest(self, path: str) -> str | None:
        """The longest of the host's paths that begins `path`."""
        return next((path[:n] for n in reversed(self.sizes) if n <= len(path) and path[:n] in self.verdicts), None)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    `rules` has (host, path, verdict). A rule fits its host and all subdomains
    when the URL's path starts with the rule's path; the one with the longest
    host and path wins, and of equal rules the last verdict in alphabetical
    order (block before allow). Without a fitting rule, `rule` is null and the
    verdict is `default`; so it is for null and malformed URLs.

    Pages are sorted by key in ranges across the cluster, a host with very
    many pages over several ranges. Each rule covers an interval of keys and
    goes to the ranges that it overlaps."""
    host, path = host_and_path(F.col(url))
    keyed = pages.select(F.col(page_id).alias("id"), host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    keyed = materialize(keyed.repartitionByRange("key", "path", "id").withColumn("range", F.spark_partition_id()))
    # One row for each partition of the sort.
    spans = keyed.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").collect()
    lows, highs, numbers = [s.low for s in spans], [s.high for s in spans], [s.range for s in spans]

    @F.arrow_udf("array<int>")
    def ranges_with(keys: pa.Array) -> pa.Array:
        found = []
        for key in keys.to_pylist():
            end = key + "\U0010ffff"
            found.append(numbers[bisect_left(highs, key) : bisect_right(lows, end)])
        return pa.array(found, pa.list_(pa.int32()))

    placed = (
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .where("host is not null").withColumn("key", host_key(F.col("host")))
        .withColumn("range", F.explode(ranges_with("key")))
    )
    both = keyed.withColumn("verdict", F.lit(None).cast("string")).withColumn("is_page", F.lit(True)).unionByName(
        placed.withColumn("id", F.lit(None).cast("long")).withColumn("is_page", F.lit(False))
    )
    swept = both.repartition("range").sortWithinPartitions("range", "key", "is_page", "verdict").mapInArrow(
        lambda batches: _sweep(batches, default), VERDICTS
    )
    return swept.withColumnRenamed("id", page_id)


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Judge pages in key order, keeping a stack of the rules' hosts that
    contain the current key, each with its paths."""
    stack: list[HostRules] = []
    current = None
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("range", "key", "is_page", "id", "host", "path", "verdict"))
        judged = []
        for number, key, is_page, page, host, path, verdict in zip(*columns):
            if number != current:
                current, stack = number, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if is_page:
                judged.append((page, host, path, *_longest(stack, path, default)))
            else:
                if not stack or stack[-1].key != key:
                    stack.append(HostRules(key, host))
                stack[-1].add(path, verdict)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*judged) if judged else [()] * 5, [pa.int64()] + [pa.string()] * 4)],
            ["id", "host", "path", "rule", "verdict"],
        )


def _longest(stack: list[HostRules], path: str, default: str) -> tuple[str | None, str]:
    """The longest rule on the stack that fits `path`, and its verdict."""
    best, verdict = None, default
    for rules in stack:
        found = rules.longest(path)
        if found is not None and (best is None or len(rules.host) + len(found) >= len(best)):
            best, verdict = rules.host + found, rules.verdicts[found]
    return best, verdict
