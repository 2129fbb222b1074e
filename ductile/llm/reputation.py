"""URL filter: fixed rules first, then the reputation of the host.

Reputation is learned from pages with a known outcome. A host with few
labelled pages says little by itself, so its share of bad pages is drawn
towards that of its registered domain, the domain's towards its public
suffix, and the suffix's towards the whole web, each as far as the data
warrant. A host is blocked when even the low end of what its share may be is
too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ductile.llm.rows import packed, unpacked
from ductile.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A host is blocked when its share of bad pages is above MOST_BAD with about 95 % confidence.
MOST_BAD = 0.5
DEVIATIONS = 1.645
ADDED = ["host", "path", "rule", "bad_at_least", "verdict"]


def url_host(url: Column) -> Column:
    """Host of a URL with ASCII letters in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules, such as ``example.com/en/``, that fits; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, rest = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _suffix(host: Column, suffixes: Sequence[str]) -> Column:
    known = [F.when((host == s) | host.endswith("." + s), F.lit(s)) for s in sorted(suffixes, key=len, reverse=True)]
    return F.coalesce(*known, F.substring_index(host, ".", -1))


def _strength(groups: DataFrame) -> float:
    """Pages that a group's prior counts for, from how much more groups differ from it than chance allows.

    ``groups`` has ``n`` pages, ``k`` bad ones and the expected share ``p``. This is the
    moment estimate of a beta-binomial's concentration.
    """
    chance = F.col("p") * (1 - F.col("p"))
    row = groups.agg(
        F.sum((F.col("k") - F.col("n") * F.col("p")) ** 2 - F.col("n") * chance).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * chance).alias("scale"),
    ).first()
    likeness = (row["excess"] or 0.0) / row["scale"] if row["scale"] else 0.0
    return 1 / min(max(likeness, 0.001), 0.5) - 1


def host_reputation(pages: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior share of bad pages of every host.

    ``pages`` has ``host`` and ``bad`` (true, false, or null where unknown).
    ``suffixes`` lists public suffixes of more than one label. Returns
    ``host``, ``n_labelled``, ``n_bad``, ``bad_share`` (posterior mean) and
    ``bad_at_least`` (its lower bound). Hosts without labelled pages have the
    reputation of their domain. Pages are counted in each task before the
    shuffle; the levels above work on one row per host.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    hosts = (
        pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("bigint")), F.lit(0)).alias("k"))
        .withColumn("suffix", _suffix(F.col("host"), suffixes))
        .withColumn("_below", F.expr("substring(host, 1, length(host) - length(suffix) - 1)"))
        .withColumn("domain", F.when(F.col("_below") == "", F.col("host")).otherwise(
            F.concat_ws(".", F.substring_index("_below", ".", -1), "suffix"))).drop("_below")
        # Every level reads this table again, and not the pages.
        .checkpoint()
    )
    overall = hosts.agg(F.sum("k").alias("k"), F.sum("n").alias("n")).first()
    share = ((overall["k"] or 0) + 0.5) / ((overall["n"] or 0) + 1)
    level = hosts.select("host", "domain", "suffix", "n", "k")
    prior = F.lit(share)
    parents = None
    for name, above in (("suffix", None), ("domain", "suffix")):
        groups = level.groupBy(*([name] if above is None else [name, above])).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        groups = groups.withColumn("p", prior) if parents is None else groups.join(parents, above)
        m = _strength(groups)
        parents = groups.select(name, ((F.col("k") + m * F.col("p")) / (F.col("n") + m)).alias("p"))
    judged = level.join(parents, "domain")
    m = _strength(judged)
    a, b = F.col("k") + m * F.col("p"), F.col("n") - F.col("k") + m * (1 - F.col("p"))
    deviation = F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
    return judged.select("host", F.col("n").alias("n_labelled"), F.col("k").alias("n_bad"), (a / (a + b)).alias("bad_share"),
                         F.greatest(F.lit(0.0), a / (a + b) - DEVIATIONS * deviation).alias("bad_at_least"))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], suffixes: Sequence[str] = (),
               url: str = "url", bad: str = "bad", most_bad: float = MOST_BAD) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``bad_at_least`` and ``verdict`` (allow or block) to every page.

    The longest fitting rule decides; without one, the host's reputation does.
    Null URLs and URLs without ``://`` have an empty host and path, no rule,
    and share the reputation of that empty host. Repeated rows are judged alike.
    An input column named like an added one is kept with ``_input`` after its name.
    """
    read = pages.select(packed(pages), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    known = host_reputation(read.select("host", F.col("_row")[bad].alias("bad")), suffixes).select("host", "bad_at_least")
    decided = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isin(*block), "block")
    return (
        read.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allow, *block]))
        .join(known, "host")
        .withColumn("verdict", F.coalesce(decided, F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")))
        .select(*unpacked(pages.columns, ADDED), *ADDED)
    )
