"""Judge URLs by allow and block rules for hosts and paths, as a sort-merge range join.

A host is written with its labels reversed and a closing dot (``org.example.``).  A rule
for a host and all its subdomains then covers one interval of keys.  URLs and rules are
dealt into ranges of keys, a rule into each range that its interval touches, and sorted.
One sweep over a range keeps a stack of the rules whose intervals are open.  They are
nested, so the innermost host comes first, and of its rules the longest path that fits.

Very frequent hosts span several ranges, over which their URLs are spread.

A null URL, or one without ``://``, has an empty host and path and fits no rule.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_AFTER = chr(0x10FFFF)


def split_url(url) -> tuple:
    """Host with A-Z lower-cased, and path without query and fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host):
    """``blog.example.org`` as ``org.example.blog.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches):
    """Rows sorted by range and key, rules before URLs; yields the URLs with the rule that fits."""
    now, stack = None, []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["range"] != now:
                now, stack = row["range"], []
            while stack and not row["key"].startswith(stack[-1][0]):
                stack.pop()
            if row["verdict"] is not None:
                if not stack or stack[-1][0] != row["key"]:
                    stack.append((row["key"], []))
                stack[-1][1].append((row["path"], row["host"] + row["path"], row["verdict"]))
                continue
            fits = next((max(own, key=lambda r: len(r[0])) for _, rules in reversed(stack)
                         if (own := [r for r in rules if row["path"].startswith(r[0])])), (None, None, None))
            out.append((row["page_id"], row["host"], row["path"], fits[1], fits[2]))
        columns = zip(*out) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.string()] * 4])],
                                         ["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Per row of ``pages``: page_id, host, path, the rule that fits best and its verdict.

    ``rules`` has host, path and verdict.  Of the rules that fit, the longest host wins and
    then the longest path.  A URL that fits none has a null rule and gets ``default``.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col(url))
    urls = pages.select(F.col(page_id).cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumns({"key": host_key(F.col("host")), "verdict": F.lit(None).cast("string")})

    # A sample of the keys gives the range limits; it affects only how even the ranges are.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, 50 * parts / max(1, pages.count()))
    sample = sorted(r["key"] for r in urls.select("key").sample(share, seed=7).collect())
    cuts = [sample[len(sample) * i // parts] for i in range(1, parts)] if sample else []

    def ranges(batches):
        for batch in batches:
            first = [bisect_left(cuts, k) for k in batch["key"].to_pylist()]
            last = [bisect_right(cuts, k if v is None else k + _AFTER)
                    for k, v in zip(batch["key"].to_pylist(), batch["verdict"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                                             [*batch.schema.names, "first", "last"])

    schema = "page_id long, host string, path string, key string, verdict string"
    own = rules.select(F.lit(None).cast("long").alias("page_id"), "host", "path",
                       host_key(F.col("host")).alias("key"), "verdict")
    spread = F.col("first") + F.pmod(F.xxhash64("page_id", "path"), F.col("last") - F.col("first") + 1).cast("int")
    dealt = (urls.mapInArrow(ranges, f"{schema}, first int, last int").withColumn("range", spread)
             .unionByName(own.mapInArrow(ranges, f"{schema}, first int, last int")
                          .withColumn("range", F.explode(F.sequence("first", "last")))))
    return (dealt.drop("first", "last").repartition(parts, "range")
            .sortWithinPartitions("range", "key", F.col("verdict").isNull(), "path")
            .mapInArrow(_sweep, "page_id long, host string, path string, rule string, verdict string")
            .fillna(default, ["verdict"]))
