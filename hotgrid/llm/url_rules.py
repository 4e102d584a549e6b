"""Judge urls by host and path rules with a sort-merge range join.

The labels of a host in reverse order make a key under which a host and all its subdomains
are one interval. Urls are sorted by key into ranges; each range also gets the rules whose
intervals reach into it. One sweep over a range keeps a stack of the rules whose intervals
are open, each nested in the one below, and looks only there for the longest that fits.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import text as T
from hotgrid.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Labels in reverse order, each with a closing dot: a prefix of the keys of all subdomains."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


class OpenRules:
    """The rules open at the current key, from the widest host to the narrowest."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def move(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, []))
        _, paths, sizes = self.stack[-1]
        if len(path) not in sizes:
            insort(sizes, len(path))
        paths[path] = min(paths.get(path, (rule, verdict)), (rule, verdict))

    def longest(self, path: str) -> tuple[str | None, str | None]:
        best: tuple[str | None, str | None] = (None, None)
        for _, paths, sizes in self.stack:
            for size in reversed(sizes):
                found = paths.get(path[:size]) if size <= len(path) else None
                if found:
                    if best[0] is None or len(found[0]) >= len(best[0]):
                        best = found
                    break
        return best


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules, part = OpenRules(), None
    for batch in batches:
        urls, found = [], []
        columns = (batch.column(c).to_pylist() for c in ("part", "key", "path", "rule", "verdict", "is_url"))
        for i, (own, key, path, rule, verdict, is_url) in enumerate(zip(*columns, strict=True)):
            if own != part:
                rules, part = OpenRules(), own
            rules.move(key)
            if is_url:
                urls.append(i)
                found.append(rules.longest(path))
            else:
                rules.add(key, path, rule, verdict)
        kept = batch.take(pa.array(urls, pa.int64()))
        texts = [pa.array([f[k] for f in found], pa.string()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([kept.column("row"), kept.column("host"), kept.column("path"), *texts], names=["row", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: list[str] | None = None, otherwise: str = "allow") -> DataFrame:
    """The verdict of the longest rule that fits each url, one row per input row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    if the url's path starts with the rule's path. The rule with the longest text wins, of
    equals the one with the longer host. Returns ``row`` (the kept input columns), ``host``,
    ``path``, ``rule`` (host and path as one text, null if none fits) and ``verdict``
    (``otherwise`` if none fits).

    Null urls and those without ``://`` have an empty host and path. Rules with a null host,
    path or verdict are ignored; of equal rules with different verdicts, the first in the
    alphabet holds. Repeated urls each get a row.
    """
    spark = pages.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(T.column(url).cast("string"))
    columns = pages.columns if keep is None else keep
    split = pages.select(F.struct(*[T.column(c) for c in columns]).alias("row"), host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("spread"))
    keyed = split.withColumn("key", host_key(F.col("host")))
    # the path and a running number spread one host, or one url, over several ranges
    placed = keyed.repartitionByRange(n, "key", "path", "spread").drop("spread").withColumn("part", F.spark_partition_id())
    placed = stored(placed, "urls-by-host")
    ranges = sorted(tuple(r) for r in placed.groupBy("part").agg(F.min("key"), F.max("key")).collect())
    lows, highs = [r[1] for r in ranges], [r[2] for r in ranges]

    def reach(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each rule for every range that its interval reaches into."""
        for batch in batches:
            keys = batch.column("key").to_pylist()
            spans = [range(bisect_left(highs, k), bisect_right(lows, k + chr(0x10FFFF))) for k in keys]
            rows = pa.array([i for i, span in enumerate(spans) for _ in span], pa.int64())
            parts = pa.array([ranges[p][0] for span in spans for p in span], pa.int32())
            copies = batch.take(rows)
            yield pa.RecordBatch.from_arrays([*copies.columns, parts], names=[*copies.schema.names, "part"])

    rule_host = F.translate(F.col("host"), UPPER, LOWER)
    stated = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
    stated = stated.select(host_key(rule_host).alias("key"), "path", F.concat(rule_host, "path").alias("rule"), "verdict")
    spread = stated.mapInArrow(reach, "key string, path string, rule string, verdict string, part int")
    none = F.lit(None).cast("string")
    urls = placed.select("part", "key", "path", "host", "row", none.alias("rule"), none.alias("verdict"), F.lit(True).alias("is_url"))
    both = urls.unionByName(spread.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
    swept = both.repartition(n, "part").sortWithinPartitions("part", "key", "is_url")
    found = swept.mapInArrow(_sweep, T.result_schema(placed, "host string, path string, rule string, verdict string"))
    return found.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
