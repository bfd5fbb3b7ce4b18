"""URL filtering with explicit rules and mined associations.

Explicit rules decide the pages they fit. Those decisions are labels: FP-
growth finds the combinations of URL tokens that go with a block, and the
combinations with enough support, confidence and lift judge the pages that
no explicit rule fits. A token that is on blocked and allowed pages alike
has no lift, however common it is. Each combination is found through its
rarest part.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.llm.common import checkpointed
from agrilens.operators.messages import join_small

BLOCKED = "=block"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def first_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host/path -> verdict) that fits ``host`` and ``path``, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits.append(F.when(on_host & F.startswith("path", F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens() -> Column:
    """Tokens of a URL: its host's labels, the path's folders and the names of its parameters."""
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    folders = F.split(F.regexp_extract("path", r"^/(.*)/", 1), "/")
    folders = F.transform(folders, lambda x: F.concat(F.lit("path:"), x))
    names = F.transform(F.regexp_extract_all("url", F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
                        lambda x: F.concat(F.lit("query:"), x))
    tokens = F.concat(labels, folders, F.coalesce(names, F.array().cast("array<string>")))
    return F.array_distinct(F.filter(tokens, lambda x: ~x.rlike(":$")))


def token_groups(labelled: DataFrame) -> DataFrame:
    """Every token's number of pages (``n``) and blocked pages (``blocked``), and its ``pages`` as a fingerprint.

    Tokens with equal counts and fingerprints (two sums of 64-bit hashes) are on the same pages.
    """
    hashes = [F.sum(F.xxhash64("url", F.lit(seed)).cast("decimal(20)")) for seed in (1, 2)]
    return labelled.select("url", "verdict", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), F.count_if(F.col("verdict") == "block").alias("blocked"), F.struct(*hashes).alias("pages"))


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """Token combinations that go with a block, as ``rule``: an array of groups of tokens.

    ``labelled`` has ``url``, ``tokens`` and ``verdict``. A combination must
    be on a share ``support`` of the pages, be blocked with ``confidence``, and
    be blocked more often than pages are on the whole (a lift above 1); one
    that contains another such combination is dropped.

    The number of combinations doubles with every token that pages share, so
    FP-growth gets no token that can't matter: one that is a rule by itself is
    in no other rule, a rare one is in none, and tokens that are always on the
    same pages are one group, of which a page needs any.
    """
    groups = checkpointed(token_groups(labelled))
    total, blocked = labelled.agg(F.count("*"), F.count_if(F.col("verdict") == "block")).first()
    frequent = groups.where(F.col("blocked") >= math.ceil(support * total))
    alone = (F.col("blocked") / F.col("n") >= confidence) & (F.col("blocked") * total > F.col("n") * blocked)
    single = frequent.where(alone).select(F.array(F.array("token")).alias("rule"))
    merged = checkpointed(frequent.where(~alone).groupBy("n", "blocked", "pages").agg(
        F.array_sort(F.collect_list("token")).alias("members")).select(F.col("members")[0].alias("token"), "members"))

    left = [r.token for r in merged.collect()]  # at most a page's mean number of tokens / support
    items = F.filter("tokens", lambda t: t.isin(left))
    items = F.when(F.col("verdict") == "block", F.array_append(items, F.lit(BLOCKED))).otherwise(items)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(labelled.select(items.alias("items")))
    blocking = model.associationRules.where((F.col("consequent")[0] == BLOCKED) & (F.col("lift") > 1))
    found = checkpointed(blocking.select(F.array_sort("antecedent").alias("tokens")))
    shorter = found.select(F.col("tokens").alias("part"), F.col("tokens")[0].alias("token"))
    inside = (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
    longer = found.select("tokens", F.explode("tokens").alias("token")).join(shorter, "token").where(inside)
    smallest = found.join(longer.select("tokens").distinct(), "tokens", "left_anti")
    joint = smallest.select("tokens", F.explode("tokens").alias("token")).join(merged, "token")
    return single.unionByName(joint.groupBy("tokens").agg(F.collect_list("members").alias("rule")).select("rule"))


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values whose ``tokens`` hold one of every group of a rule.

    Each rule is found through its rarest group. Up to 100,000 entries of
    this index are broadcast, so that a token of most URLs fills no single task.
    """
    words = urls.select("url", "tokens", F.explode("tokens").alias("token"))
    counts = words.groupBy("token").count()
    groups = rules.select("rule", F.explode("rule").alias("members"))
    sizes = (groups.withColumn("token", F.explode("members")).join(counts, "token", "left")
             .groupBy("rule", "members").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count")))
    rarest = sizes.groupBy("rule").agg(F.min_by("members", F.struct("count", "members")).alias("members"))
    index = rarest.select("rule", F.explode("members").alias("token"))
    met = join_small(words, index, "token", "inner")
    return met.where(F.forall("rule", lambda members: F.arrays_overlap(members, "tokens"))).select("url").distinct()


def judge_urls(pages: DataFrame, rules: dict[str, str], support: float = 0.002, confidence: float = 0.9) -> DataFrame:
    """Allow or block every page.

    ``rules`` maps a host and path, such as ``example.com/en/``, to
    ``allow`` or ``block``. A rule fits its host and all subdomains if the
    page's path begins with the rule's; the longest decides. A page that no
    rule fits is blocked if a mined combination matches it, else allowed.
    Where all decided pages are blocked, nothing sets any of them apart, and
    no combination is mined.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (or null) and
    ``verdict``. Null URLs and texts without ``://`` have an empty host and
    path and are allowed. Repeated rows are judged each, an empty table
    gives an empty result, and other columns are ignored.
    """
    host, path = url_parts("url")
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", first_rule(rules))
    verdict = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    parts = parts.withColumn("verdict", verdict)
    tokens = parts.where("host != ''").select("url", "verdict", url_tokens().alias("tokens"))
    labelled = tokens.where("verdict is not null")
    mined = mine_rules(labelled, support, confidence)
    blocked = matched(tokens.where("verdict is null"), mined).withColumn("mined", F.lit("block"))
    return parts.join(blocked, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict"))
