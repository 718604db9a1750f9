"""Allow or block URLs by rules, and those that no rule covers by a model of what the rules say.

The URLs that a rule decides are the labelled examples.  Gradient-boosted trees learn from
how they look: lengths, depth, share of digits, entropy, number of parameters, and how
often URLs of the same suffix are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.operators.durable import freeze
from duka.sources.tables import read_table

#: (host and start of the path, verdict); a rule covers the host's subdomains too.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

_FEATURES = ("length", "host_length", "path_length", "depth", "host_labels", "digits", "entropy", "parameters", "hyphens", "blocked_share")


def url_host(url: Column) -> Column:
    """From the first :// up to / ? # or the end, A to Z lower-cased; empty without a ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ? # or the end; empty without a ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that covers a URL, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _looks(url: Column, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    length = F.char_length(url)
    characters = F.array_distinct(F.split(url, ""))
    share = lambda c: (length - F.char_length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(characters, F.lit(0.0), lambda sum_, c: sum_ - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    counted = lambda text, pattern: F.char_length(F.regexp_replace(text, pattern, ""))
    return {
        "length": length,
        "host_length": F.char_length(host),
        "path_length": F.char_length(path),
        "depth": counted(path, "[^/]"),
        "host_labels": counted(host, "[^.]"),
        "digits": F.when(length > 0, counted(url, "[^0-9]") / length).otherwise(0.0),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": counted(url, "[^=]"),
        "hyphens": counted(url, "[^-]"),
    }


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES, most_labelled: int = 50_000) -> DataFrame:
    """The pages with host, path, rule, verdict and blocked_probability, which replace columns so named.

    The verdict is that of the longest rule that covers the URL.  Where none does, rule is
    null and the verdict is the model's.  How often a suffix is blocked is counted on all URLs
    that rules decide; the model is fitted on at most ``most_labelled`` of them, chosen by
    their hash.  If those are all allowed, or all
    blocked, so are the others; if there are none, everything is allowed.
    """
    own = ("host", "path", "rule", "verdict", "blocked_probability")
    kept = [c for c in pages.columns if c not in own]
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rows = pages.select(*kept, host.alias("host"), path.alias("path"))
    rows = rows.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumns({f"_{name}": c.cast("double") for name, c in _looks(F.col(url), F.col("host"), F.col("path")).items()})
    rows = rows.withColumn("_suffix", F.substring_index("host", ".", -1))

    looks = [f"_{name}" for name in _FEATURES[:-1]]
    decided = rows.filter("_rule is not null").select(
        F.col(url).alias("_url"), "_suffix", *looks, (F.col("_rule.verdict") == "block").cast("double").alias("_blocked")
    )
    counts = lambda df: df.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.coalesce(F.sum("_blocked"), F.lit(0.0))).first()
    # A covered host ends like its rule, so there are no more suffixes than rules.
    by_suffix = freeze(decided.groupBy("_suffix").agg(F.count("*").alias("_n"), F.sum("_blocked").alias("_blocked")), "url-suffixes")
    all_decided, all_blocked = counts(by_suffix)
    overall = all_blocked / all_decided if all_decided else 0.0
    suffixes = by_suffix.select("_suffix", ((F.col("_blocked") + 10 * overall) / (F.col("_n") + 10)).alias("_blocked_share"))

    labelled = freeze(decided.orderBy(F.xxhash64("_url"), "_url").limit(most_labelled), "labelled-urls")
    total, blocked = counts(labelled.withColumn("_n", F.lit(1)))
    with_share = lambda df: df.join(F.broadcast(suffixes), "_suffix", "left").fillna({"_blocked_share": overall})

    if 0 < blocked < total:
        assembler = VectorAssembler(inputCols=[f"_{name}" for name in _FEATURES], outputCol="_features")
        trees = GBTClassifier(featuresCol="_features", labelCol="_blocked", maxIter=10, maxDepth=4, seed=5)
        trees.setPredictionCol("_predicted").setRawPredictionCol("_raw").setProbabilityCol("_probability")
        model = trees.fit(assembler.transform(with_share(labelled)))
        scored = model.transform(assembler.transform(with_share(rows)))
        scored = scored.withColumn("blocked_probability", vector_to_array("_probability")[1])
    else:
        scored = rows.withColumn("blocked_probability", F.lit(blocked / total if total else 0.0))
    learned = F.when(F.col("blocked_probability") > 0.5, "block").otherwise("allow")
    return scored.select(
        *kept, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", learned).alias("verdict"), "blocked_probability",
    )


def url_verdicts_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL, and by which rule."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_probability")
