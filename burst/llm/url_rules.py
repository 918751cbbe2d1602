"""Allow and block rules for urls, looked up in cascades of Bloom filters.

A rule names a host and the beginning of a path.  The keys that could fit a
url are its host and parent domains joined with the beginnings of its path.
A cascade's first filter holds the listed keys, the second the keys of the
corpus that pass the first without being listed, the third the listed keys
that pass the second, and so on until nothing passes wrongly.  As it is
built over every key of the corpus it answers exactly for each of them, in
plain column expressions and without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burst.operators.components import stored

HASHES = 4
BITS_PER_KEY = 10
# The first filter meets every key of the corpus.  It is sparse, so that the second,
# which holds what wrongly passes it, stays small: some 15 in a million keys, and next
# to none where few rules leave the least size nearly empty.
FIRST_BITS_PER_KEY, FIRST_LEAST_WORDS = 64, 1024
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit: the host and its parent domains, each with the path's beginnings of the rules' lengths."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.array_distinct(F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)), lambda s: s.isNotNull()))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s)))))


class BloomFilter:
    """A filter as 64-bit words that a plan holds as one literal."""

    def __init__(self, keys: DataFrame, level: int, bits_per_key: int = BITS_PER_KEY, least_words: int = 1):
        self.level, self.words = level, least_words + keys.count() * bits_per_key // 64
        bit = keys.select(F.explode(self._places(F.col("key"))).alias("at"))
        rows = bit.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).collect()
        held = {r.word: r.bits for r in rows}
        self.literal = F.split(F.lit(",".join(str(held.get(k, 0)) for k in range(self.words))), ",").cast("array<bigint>")

    def _places(self, key: Column) -> Column:
        return F.array(*(F.pmod(F.xxhash64(key, F.lit(self.level * HASHES + k)), F.lit(self.words * 64)) for k in range(HASHES)))

    def might_hold(self, key: Column) -> Column:
        return F.forall(self._places(key), lambda at: F.getbit(F.get(self.literal, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1)


class Cascade:
    """Exact membership in ``listed`` (key) for every key of ``universe`` (key)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = listed.distinct()
        self.levels = [BloomFilter(inside, 0, FIRST_BITS_PER_KEY, FIRST_LEAST_WORDS)]
        outside = stored(universe.where(self.levels[0].might_hold(F.col("key"))).distinct().join(inside, "key", "left_anti"))
        while not outside.isEmpty():
            self.levels.append(BloomFilter(outside, len(self.levels)))
            inside, outside = outside, stored(inside.where(self.levels[-1].might_hold(F.col("key"))))

    def holds(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.might_hold(key) & ~answer
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` holds (rule, verdict): a host, then the beginning of a path,
    and ``allow`` or ``block``.  A rule fits its host and all subdomains;
    the longest that fits decides, ``default`` where none does.  A rule
    listed as both blocks.  A null url, or one without ``://``, has an
    empty host that no rule fits.  Existing columns of those names are
    replaced; the rule list must fit the driver as one literal, some 64
    bits a rule.
    """
    rules = rules.where(F.length("rule") > 0).select(F.col("rule").alias("key"), "verdict")
    lengths = sorted(r[0] for r in rules.select(F.length(F.regexp_replace("key", "^[^/]*", ""))).distinct().collect())
    split = pages.withColumn("host", F.coalesce(url_host(F.col("url")), F.lit(""))).withColumn("path", F.coalesce(url_path(F.col("url")), F.lit("")))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    universe = split.select(F.explode(keys).alias("key"))
    block, allow = (Cascade(rules.where(F.col("verdict") == v).select("key"), universe) for v in ("block", "allow"))
    fitting = F.filter(keys, lambda k: block.holds(k) | allow.holds(k))
    rule = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("length"), k.alias("rule"))))["rule"]
    judged = split.withColumn("rule", rule)
    verdict = F.when(F.col("rule").isNull(), default).when(block.holds(F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("verdict", verdict)
