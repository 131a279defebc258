"""Allow and block rules for urls, kept in a cascade of Bloom filters.

A rule is a host with a path prefix. The keys that urls could match form the
complete universe of the corpus, so a cascade can be exact: the first filter
holds the listed keys, the next one those other keys that the first lets
through by mistake, the next one the listed keys that this one holds by
mistake, and so on until no mistake is left. Tasks then need a few bits per
rule and no join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

class Bloom:
    """A set of keys in a bit array; ``salt`` makes levels independent."""

    def __init__(self, keys: list[str], rate: float, salt: int) -> None:
        share = -np.log(rate) / np.log(2) ** 2
        self.size = max(64, int(len(keys) * share * 1.2))
        self.count = max(1, round(-np.log2(rate)))
        self.salt = salt
        self.bits = np.zeros(self.size, dtype=bool)
        for key in keys:
            self.bits[self._places(key)] = True

    def _places(self, key: str) -> list[int]:
        h = xxhash.xxh3_128_intdigest(key.encode(), seed=self.salt)
        a, b = h >> 64, (h & (2**64 - 1)) | 1
        return [(a + k * b) % self.size for k in range(self.count)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[p] for p in self._places(key))


class Cascade:
    """Exact membership for all keys of a known universe."""

    def __init__(self, first: Bloom, listed: list[str], mistaken: list[str]) -> None:
        self.levels = [first]
        inside, outside = listed, mistaken
        while outside:
            level = Bloom(outside, 0.5, len(self.levels))
            self.levels.append(level)
            inside, outside = outside, [key for key in inside if key in level]

    def __contains__(self, key: str) -> bool:
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {c: c + 32 for c in range(65, 91)}


def keys_of(host: str, path: str, lengths: list[int], labels: int) -> list[str]:
    """All rules a url could match: its host and parent domains of up to ``labels``
    labels, each with the path prefixes of the lengths that occur in rules;
    longest first."""
    ending = host.rsplit(".", labels)[-labels:]
    hosts = [".".join(ending[k:]) for k in range(len(ending))]
    found = {h + path[:n] for h in hosts if h for n in lengths if n <= len(path)}
    return sorted(found, key=lambda k: (-len(k), k))


def judge_urls(
    pages: DataFrame, allow: list[str], block: list[str], *, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Judge every url by the longest rule that fits.

    Rules are written as host and path, like ``example.com/en/``. A rule fits
    its host and all subdomains when the url's path starts with the rule's.
    Returns ``id``, ``host``, ``path``, ``rule`` and ``verdict``; a url that no
    listed key covers has no rule and is allowed. Null urls and those without
    ``://`` have an empty host and path. A rule in both lists blocks.

    The first filter lets through about as many unlisted keys as there are
    rules, however many keys the corpus has; only those leave the tasks.
    """
    listed = sorted({*allow, *block})
    lengths = sorted({len(rule) - rule.find("/") for rule in listed if "/" in rule} | {0 for rule in listed if "/" not in rule})
    labels = max((rule.partition("/")[0].count(".") + 1 for rule in listed), default=1)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    universe = max(1, rows.count()) * 4 * max(1, len(lengths))
    first = Bloom(listed, float(np.clip(len(listed) / universe, 1e-9, 0.5)), 0)

    def let_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {k for url in set(batch.column(0).to_pylist()) for k in keys_of(*split_url(url), lengths, labels)}
            yield pa.record_batch([pa.array([k for k in keys if k in first], pa.string())], names=["key"])

    through = rows.select("url").mapInArrow(let_through, "key string").distinct()
    mistaken = sorted({r.key for r in through.where(~F.col("key").isin(listed)).collect()})
    any_rule = Cascade(first, listed, mistaken)
    others = [rule for rule in listed if rule not in set(block)]
    blocking = Bloom(sorted(set(block)), 0.5, 0)
    blocked = Cascade(blocking, sorted(set(block)), [rule for rule in others if rule in blocking])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule = next((k for k in keys_of(host, path, lengths, labels) if k in any_rule), None)
                out.append((host, path, rule, "block" if rule is not None and rule in blocked else "allow"))
            columns = zip(*out) if out else [[]] * 4
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, pa.string()) for c in columns)], names=["id", "host", "path", "rule", "verdict"]
            )

    kind = pages.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")
