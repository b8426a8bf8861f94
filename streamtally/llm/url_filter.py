"""URL filtering by fixed host and path rules, and by association rules mined from labels.

Fixed rules decide first.  For all other URLs, FP-growth finds combinations of URL tokens
(host names, path words, file endings, query keys) that occur mostly on bad pages.  Tokens that the
same bad URLs hold are mined as one, as their combinations say nothing new.  A rule is kept if
enough bad URLs hold it, few others do, and no shorter rule says the same.  Each rule is filed under its rarest token; a URL looks up its tokens there and
is blocked if it has all tokens of a rule found.

Only built-in column functions and Spark's own FP-growth are used.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.frames import land, read_table, unused

# (host, path, verdict): a rule holds for the host and its subdomains and for paths that start so.
FIXED_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
MIN_CONFIDENCE = 0.6
MIN_PAGES = 20  # different bad URLs behind a rule, however many are labelled
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    return F.expr(f"if(instr(`{url}`, '://') > 0, substring(`{url}`, instr(`{url}`, '://') + 3), '')")


def url_tokens(url: str) -> Column:
    """Distinct tokens of a URL: host and parent domains, path words, file ending, query keys."""
    host, rest = url_host(url), F.lower(_after_scheme(url))
    labels = F.split(host, r"\.")
    names = F.transform(labels, lambda label: F.concat(F.lit("host:"), label))
    words = F.transform(F.split(F.lower(url_path(url)), r"[^\p{L}\p{N}]+"), lambda word: F.concat(F.lit("path:"), word))
    keys = F.transform(F.regexp_extract_all(rest, F.lit(r"[?&]([^=&#]+)"), 1), lambda key: F.concat(F.lit("query:"), key))
    every = F.concat(F.array(F.concat(F.lit("site:"), host)), names, words, keys)
    return F.array_distinct(F.filter(every, lambda token: ~token.endswith(":")))


def mine_rules(
    labelled: DataFrame, url_col: str = "url", bad_col: str = "bad", min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that mark bad URLs.

    ``labelled`` has labelled URLs and a boolean column that is true for bad ones; rows with a null in either
    are left out.  Copies of a URL count as one, which is bad if any of them is.  Combinations are mined from the bad URLs alone, so other
    URLs only affect a rule's confidence if they hold its tokens.  Returns ``rule array<string>,
    confidence double, pages long`` (bad URLs behind the rule).  Fewer than ``min_pages`` bad rows give
    an empty table.  A rule that contains all tokens of another rule of the same or higher confidence
    is dropped.
    """
    known = labelled.select(F.col(f"`{url_col}`").alias("url"), F.col(f"`{bad_col}`").alias("bad")).dropna()
    tokens = known.groupBy("url").agg(F.max("bad").alias("bad")).select("url", url_tokens("url").alias("items"), "bad")
    tokens = land(tokens, "url-tokens")
    bad, good = tokens.where("bad"), tokens.where("not bad").select("items")
    held = land(good.select(F.explode("items").alias("token")).groupBy("token").agg(F.count("*").alias("urls")), "url-token-counts")
    common = (
        bad.select(F.explode("items").alias("token"), F.xxhash64("url").alias("key"))
        .groupBy("token").agg(F.count("*").alias("pages"), F.expr("bit_xor(key)").alias("mixed"), F.expr("bit_xor(xxhash64(key))").alias("mixed_again"))
        .where(F.col("pages") >= min_pages)
        .join(held, "token", "left")
    )
    # Tokens with equal numbers are on the same URLs; the one that the fewest other URLs have stands for them.
    same = ["pages", "mixed", "mixed_again"]
    common = land(common.select("token", *same, F.struct(F.coalesce("urls", F.lit(0)), "token").alias("place")), "url-tokens-in-common")
    if common.isEmpty():
        return labelled.sparkSession.createDataFrame([], "rule array<string>, confidence double, pages long")
    chosen = common.groupBy(*same).agg(F.min_by("token", "place").alias("token")).select("token")
    items = bad.select("url", F.explode("items").alias("token")).join(chosen, "token").groupBy("url").agg(F.collect_list("token").alias("items"))
    # half a page less, so that rounding never asks for one more
    found = FPGrowth(itemsCol="items", minSupport=(min_pages - 0.5) / items.count()).fit(items).freqItemsets
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("rule"), F.col("freq").alias("pages"))
    sets = land(sets.union(common.select(F.array("token"), "pages")), "url-token-sets")
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")
    filed = sets.select("rule", F.explode("rule").alias("token")).join(held, "token", "left").groupBy("rule").agg(rarest)
    looked_up = good.select("items", F.explode("items").alias("token")).join(filed, "token")
    others = looked_up.where(F.size(F.array_except("rule", "items")) == 0).groupBy("rule").agg(F.count("*").alias("others"))
    confidence = F.col("pages") / (F.col("pages") + F.coalesce("others", F.lit(0)))
    rules = land(
        sets.join(others, "rule", "left").select("rule", confidence.alias("confidence"), "pages").where(F.col("confidence") >= min_confidence), "url-rules"
    )
    # A rule's parts differ from it in one token each: it is enough to look those up.
    parts = rules.select("rule", "confidence", F.explode("rule").alias("left_out")).select(
        F.col("rule").alias("whole"), F.col("confidence").alias("reached"), F.array_remove("rule", F.col("left_out")).alias("rule")
    )
    implied = parts.join(rules, "rule").where("confidence >= reached").select(F.col("whole").alias("rule")).distinct()
    return rules.join(implied, "rule", "left_anti")


def matched_urls(urls: DataFrame, rules: DataFrame, url_col: str) -> DataFrame:
    """The distinct URLs that hold all tokens of at least one rule, as ``url string``."""
    tokens = urls.select(F.col(f"`{url_col}`").alias("url")).distinct().withColumn("tokens", url_tokens("url"))
    spread = rules.select("rule", F.explode("rule").alias("token"))
    common = spread.groupBy("token").agg(F.count("*").alias("rules"))
    filed = spread.join(common, "token").groupBy("rule").agg(F.min_by("token", F.struct("rules", "token")).alias("token"))
    looked_up = tokens.select("url", "tokens", F.explode("tokens").alias("token")).join(filed, "token")
    return looked_up.where(F.size(F.array_except("rule", "tokens")) == 0).select("url").distinct()


def _fixed(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fixed rule that fits, written as host and path, and its verdict."""
    name = verdict = F.lit(None).cast("string")
    for own, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        name, verdict = F.when(fits, own + start).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def judge_urls(urls: DataFrame, labelled: DataFrame, url_col: str = "url", rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Allow or block every URL.

    Adds ``host``, ``path``, ``rule`` (the fixed rule that decided, or null) and ``verdict`` to the
    columns of ``urls``; names it has already get underscores.  A URL without a fixed rule is blocked
    if a mined rule matches it, and allowed otherwise.  Null URLs and texts without ``://`` have
    an empty host and path and are allowed.  Repeated URLs get equal verdicts.
    """
    host, path, rule, verdict, hit = unused(urls, "host", "path", "rule", "verdict", "hit")
    mined = mine_rules(labelled)
    parsed = urls.withColumns({host: url_host(url_col), path: url_path(url_col)})
    name, says = _fixed(F.col(host), F.col(path), FIXED_RULES if rules is None else rules)
    decided = parsed.withColumns({rule: name, verdict: says})
    blocked = matched_urls(decided.where(F.col(verdict).isNull()), mined, url_col).select(F.col("url").alias(hit))
    return decided.join(blocked, decided[url_col] == blocked[hit], "left").select(
        *(decided[c] for c in urls.columns), host, path, rule,
        F.coalesce(verdict, F.when(F.col(hit).isNotNull(), "block").otherwise("allow")).alias(verdict),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page: page_id, host, path, rule, verdict.

    Rules are mined from pages whose id carries a label; low-quality and toxic ones are bad.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    labels = read_table(spark, base_dir, "labels").selectExpr("doc_id as page_id", "quality = 0 or toxic = 1 as bad")
    return judge_urls(pages, pages.join(labels, "page_id").select("url", "bad")).drop("url")
