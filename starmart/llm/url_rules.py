"""Allow and block rules for urls, matched by a sort-merge range join.

A host written backwards, label by label, puts a domain and all its subdomains
into one interval of the sorted keys. Urls and rules are cut into key ranges
and sorted; a sweep keeps a stack of the nested hosts with rules around the
current url.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLED = 40  # urls sampled for each key range
DEFAULT_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
                 ("com", "/fr/", "allow"), ("com", "/de/", "block")]
COLUMNS = ["part", "key", "page_id", "host", "path", "verdict"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def host_key(host: Column) -> Column:
    """``a.example.org`` as ``org.example.a.``: a prefix of the keys of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _in_ranges(rows: DataFrame, bounds: list[str], rules: bool) -> DataFrame:
    """Add each row's key range; a rule goes to every range that its subdomains reach."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            first = [bisect_right(bounds, k) for k in keys]
            last = [bisect_right(bounds, k + "\U0010FFFF") for k in keys] if rules else first
            taken = pa.array([i for i, (a, b) in enumerate(zip(first, last)) for _ in range(a, b + 1)], pa.int64())
            parts = [p for a, b in zip(first, last) for p in range(a, b + 1)]
            yield pa.record_batch([pa.array(parts, pa.int32()), *batch.take(taken).columns], COLUMNS)

    return rows.select(COLUMNS[1:]).mapInArrow(
        placed, "part int, key string, page_id long, host string, path string, verdict string")


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    part, stack = None, []  # nested (host key, {path: (rule, verdict)}, path lengths)
    for batch in batches:
        out = []
        for at, key, page_id, host, path, verdict in zip(*(batch.column(c).to_pylist() for c in COLUMNS)):
            if at != part:
                part, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                stack[-1][1][path] = (host + path, verdict)
                stack[-1][2].add(len(path))
                continue
            fits = [rules[path[:n]] for _, rules, lengths in stack for n in lengths
                    if n <= len(path) and path[:n] in rules]
            rule, verdict = max(fits, key=lambda r: (len(r[0]), r[0])) if fits else (None, default)
            out.append((page_id, host, path, rule, verdict))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            zip(*out) if out else [[]] * 5, [pa.int64()] + [pa.string()] * 4)],
            ["page_id", "host", "path", "rule", "verdict"])


def apply_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` (host, path, verdict) fit a host and its subdomains if the url's
    path starts with theirs. The longest rule wins, then the one that sorts
    last; of rules with the same host and path, block wins. A url no rule fits,
    null included, gets ``default``.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("verdict"))
    # The suffix splits a host with very many urls over several ranges.
    urls = urls.withColumn("key", F.concat(host_key(F.col("host")), F.lit("\0"), F.hex(F.xxhash64("page_id", "path"))))
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(r.key for r in urls.select("key").orderBy(F.xxhash64("key")).limit(SAMPLED * ranges).collect())
    bounds = sample[SAMPLED::SAMPLED]
    wanted = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .select(host_key(F.col("host")).alias("key"), F.lit(None).cast("long").alias("page_id"),
                      "host", "path", "verdict"))
    rows = _in_ranges(urls, bounds, rules=False).unionByName(_in_ranges(wanted, bounds, rules=True))
    return (rows.repartition("part").sortWithinPartitions("part", "key")
            .mapInArrow(lambda batches: _sweep(batches, default),
                        "page_id long, host string, path string, rule string, verdict string"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule and verdict for the url of every web page."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return apply_rules(spark.read.parquet(f"{root}/pages.parquet"), rules)
