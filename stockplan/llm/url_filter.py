"""Allowing or blocking URLs: host and path rules first, gradient-boosted trees for the rest.

The trees see only how a URL is written: lengths, depth, share of digits, entropy of its characters,
number of parameters, and how common and how often blocked its host's suffixes are. They learn from
URLs with a known verdict; ``judge_pages`` takes those that its rules decide.

Defined results for odd input: a null URL, or one without ``://``, has an empty host and path, so no
rule fits it and the trees judge it like any other. Repeated rows are judged alike. Without any known
verdict every URL that no rule decides is allowed, and with only one kind of verdict it gets that one.
URLs of any length are read whole. Other columns of the input are not read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.llm.texts import stored

ALLOW, BLOCK = "allow", "block"

# How many labels of a host make a suffix: "org" and "example.org".
SUFFIX_LABELS = (1, 2)
LEXICAL = ("url_length", "host_length", "path_length", "host_labels", "depth", "digit_ratio", "entropy", "parameters")
SUFFIX_STATISTICS = tuple(f"{name}_{n}" for n in SUFFIX_LABELS for name in ("share", "block_rate"))

# A suffix with few known verdicts is drawn to the overall rate, as if it had so many more of them.
PRIOR_WEIGHT = 20.0


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        of_host = (host == self.host) | F.endswith(host, F.lit(f".{self.host}"))
        return of_host & F.startswith(path, F.lit(self.path))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL; both empty if it has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substr(url, F.length(rest) + F.lit(4)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + F.lit(1)), "^[^?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def longest_rule(rules: list[Rule], host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        found = F.when(rule.fits(host, path), F.lit(value(rule))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character, from the shares of the text's distinct characters."""
    n = F.length(text).cast("double")
    used = F.transform(F.array_distinct(F.split(text, "")),
                       lambda c: (n - F.length(F.replace(text, c, F.lit("")))))
    bits = F.aggregate(used, F.lit(0.0), lambda total, k: total - F.when(k > 0, k / n * F.log2(k / n)).otherwise(0.0))
    return F.when(n > 0, bits).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the writing of a URL shows, by the names in ``LEXICAL``."""
    text = F.coalesce(url, F.lit(""))
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    found = {
        "url_length": F.length(text), "host_length": F.length(host), "path_length": F.length(path),
        "host_labels": F.size(F.filter(F.split(host, r"\."), lambda label: label != "")),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")),
        "digit_ratio": F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1)),
        "entropy": _entropy(text),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")),
    }
    return {name: found[name].cast("double") for name in LEXICAL}


def _suffix(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


@dataclass
class UrlModel:
    """Trees and the suffix statistics that they were trained with; ``constant`` stands in for no trees."""

    trees: GBTClassificationModel | None
    constant: str = ALLOW
    suffixes: dict[int, tuple[DataFrame, DataFrame | None]] = field(default_factory=dict)
    overall: dict[int, tuple[float, float]] = field(default_factory=dict)


def _suffix_statistics(urls: DataFrame, labels: int,
                       most: int) -> tuple[tuple[DataFrame, DataFrame | None], tuple[float, float]]:
    """Share of all URLs and rate of blocked ones for every suffix.

    The ``most`` most common suffixes come as a small table of their own, all others as a stored
    one, or None if there are no others.
    """
    blocked = F.count_if(F.col("verdict") == BLOCK)
    counts = stored(urls.groupBy(_suffix(F.col("host"), labels).alias("suffix")).agg(
        F.count("*").alias("n"), F.count("verdict").alias("known"), blocked.alias("blocked")), "host-suffixes")
    n, known, bad, entries = counts.agg(F.sum("n"), F.sum("known"), F.sum("blocked"), F.count("*")).first()
    rate = bad / known
    smooth = (F.col("blocked") + PRIOR_WEIGHT * rate) / (F.col("known") + PRIOR_WEIGHT)
    statistics = [(F.col("n") / n).alias(f"share_{labels}"), smooth.alias(f"block_rate_{labels}")]
    top = counts.orderBy(F.desc("n"), "suffix").limit(most).select("suffix", *statistics).collect()
    common = urls.sparkSession.createDataFrame(top, f"suffix string, share_{labels} double, block_rate_{labels} double")
    others = None
    if entries > most:
        others = counts.join(F.broadcast(common.select("suffix")), "suffix", "left_anti").select("suffix", *statistics)
    return (common, others), (0.0, rate)


def _with_other_suffixes(found: DataFrame, others: DataFrame, labels: int) -> DataFrame:
    """Fill in the statistics of suffixes that are not among the common ones."""
    share, rate, suffix = f"share_{labels}", f"block_rate_{labels}", f"suffix_{labels}"
    # URLs with a common suffix match nothing here; a slash, which no host holds, and a row number spread them.
    key = F.when(F.col(share).isNull(), F.col(suffix)).otherwise(
        F.concat(F.lit("/"), F.monotonically_increasing_id().cast("string")))
    others = others.select(F.col("suffix").alias("other_suffix"), F.col(share).alias("other_share"),
                           F.col(rate).alias("other_rate"))
    return (found.withColumn("suffix_key", key).join(others, F.col("suffix_key") == F.col("other_suffix"), "left")
            .withColumns({share: F.coalesce(share, "other_share"), rate: F.coalesce(rate, "other_rate")})
            .drop("suffix_key", "other_suffix", "other_share", "other_rate"))


def _with_features(urls: DataFrame, model: UrlModel, keep: list[str]) -> DataFrame:
    lexical = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    found = urls.select(*keep, *[_suffix(F.col("host"), n).alias(f"suffix_{n}") for n in SUFFIX_LABELS],
                        *[c.alias(name) for name, c in lexical.items()])
    for n, (common, others) in model.suffixes.items():
        found = found.join(F.broadcast(common.withColumnRenamed("suffix", f"suffix_{n}")), f"suffix_{n}", "left")
        if others is not None:
            found = _with_other_suffixes(found, others, n)
    share = {f"share_{n}": model.overall[n][0] for n in SUFFIX_LABELS}
    return found.fillna(share | {f"block_rate_{n}": model.overall[n][1] for n in SUFFIX_LABELS})


def _as_vectors(table: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[*LEXICAL, *SUFFIX_STATISTICS], outputCol="features").transform(table)


def train_url_model(urls: DataFrame, rows: int = 100_000, suffixes: int = 10_000, trees: int = 20,
                    depth: int = 4) -> UrlModel:
    """Trees trained on the URLs (``url, host, path``) whose ``verdict`` is known.

    ``rows`` bounds the URLs that the trees are fitted on, chosen evenly by a hash; suffix counts
    cover all URLs. The ``suffixes`` most common ones are looked up in memory, the rest by a join.
    """
    kinds = [row["verdict"] for row in urls.where("verdict is not null").select("verdict").distinct().collect()]
    if len(kinds) < 2:
        return UrlModel(None, constant=kinds[0] if kinds else ALLOW)
    model = UrlModel(None)
    for n in SUFFIX_LABELS:
        model.suffixes[n], model.overall[n] = _suffix_statistics(urls, n, suffixes)
    chosen = urls.where("verdict is not null").orderBy(F.xxhash64("url"), "url").limit(rows)
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    table = _with_features(chosen.select("url", "host", "path", label), model, ["label"])
    fitting = _as_vectors(table).select("label", "features").persist()
    try:
        model.trees = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(fitting)
    finally:
        fitting.unpersist()
    return model


def model_verdicts(urls: DataFrame, model: UrlModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every URL, its ``block_score`` (0 to 1) and ``model_verdict``."""
    if model.trees is None:
        return urls.select(*keep, F.lit(float(model.constant == BLOCK)).alias("block_score"),
                           F.lit(model.constant).alias("model_verdict"))
    scored = model.trees.transform(_as_vectors(_with_features(urls, model, keep)))
    score = vector_to_array("probability")[1]
    return scored.select(*keep, score.alias("block_score"),
                         F.when(score >= 0.5, BLOCK).otherwise(ALLOW).alias("model_verdict"))


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every page's ``page_id, host, path, rule, verdict`` and the trees' ``block_score``.

    The longest fitting rule decides; the trees, trained on what the rules decide, judge the rest.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.select("*", longest_rule(rules, F.col("host"), F.col("path"), lambda r: r.name).alias("rule"),
                         longest_rule(rules, F.col("host"), F.col("path"), lambda r: r.verdict).alias("verdict"))
    judged = model_verdicts(ruled, train_url_model(ruled), ["page_id", "host", "path", "rule", "verdict"])
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("verdict", "model_verdict").alias("verdict"), "block_score")
