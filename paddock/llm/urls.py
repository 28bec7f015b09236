"""URL filter: rules first, gradient-boosted trees on lexical features for the rest.

Everything runs as DataFrame expressions and Spark ML; no Python touches a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs to learn from; of more, those with the least hashes are taken.
SAMPLE_ROWS = 50_000
TREES, DEPTH = 10, 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts like the rule's."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.pattern.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def features(url: Column) -> dict[str, Column]:
    """Lexical features of a URL; a null one counts as empty."""
    url = F.coalesce(url, F.lit(""))
    host, path, length = host_of(url), path_of(url), F.greatest(F.length(url), F.lit(1))
    labels = F.split(host, r"\.")
    suffix = F.element_at(labels, -1)
    count = lambda of, what: (F.length(of) - F.length(F.translate(of, what, ""))).cast("double")
    shares = [count(url, c) / length for c in "abcdefghijklmnopqrstuvwxyz0123456789/.-_?&=%#:"]
    entropy = sum((F.when(p > 0, -p * F.log2(p)).otherwise(0.0) for p in shares), F.lit(0.0))
    return {
        "length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": count(path, "/"),
        "labels": F.size(labels).cast("double"),
        "digit_ratio": count(url, "0123456789") / length,
        "hyphens": count(url, "-"),
        "entropy": entropy,
        "parameters": count(url, "=") + count(url, "&"),
        "secure": F.lower(url).startswith("https").cast("double"),
        "first_folder": F.pmod(F.xxhash64(F.split_part(path, F.lit("/"), F.lit(2))), F.lit(32)).cast("double"),
        "suffix_length": F.length(suffix).cast("double"),
        "suffix_vowels": count(suffix, "aeiou"),
        "suffix_kind": F.pmod(F.xxhash64(suffix), F.lit(32)).cast("double"),
    }


def _featured(df: DataFrame, url_col: str) -> tuple[DataFrame, list[str]]:
    columns = {f"__{n}": c for n, c in features(F.col(url_col)).items()}
    return df.withColumns(columns), list(columns)


def train(labelled: DataFrame, url_col: str = "url", label_col: str = "label",
          sample_rows: int = SAMPLE_ROWS) -> PipelineModel | float:
    """Boosted trees from URLs with a 0/1 label (1: allow).

    Rows with a null label are left out. If only one label occurs, it is the
    model; without any row, everything is allowed.
    """
    sample = (labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label"))
              .dropna(subset=["label"]).orderBy(F.xxhash64("url"), "url").limit(sample_rows))
    sample, names = _featured(sample, "url")
    sample = sample.cache()
    kinds = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return kinds[0] if kinds else 1.0
    vector = VectorAssembler(inputCols=names, outputCol="__features", handleInvalid="keep")
    trees = GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__allow",
                          maxIter=TREES, maxDepth=DEPTH, seed=1)
    trees.setRawPredictionCol("__raw").setProbabilityCol("__both")
    model = PipelineModel([vector, trees.fit(vector.transform(sample))])
    sample.unpersist()
    return model


def judge(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url",
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides. The URLs that rules decide are the
    labelled ones, from which trees learn to judge the others; those have a
    null ``rule``. A null URL and one without ``://`` have an empty host and
    path and are judged by the trees too.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    rule = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.pattern)):
        rule = F.when(r.fits(host, path), F.lit(r.pattern)).otherwise(rule)
    ruled = F.lit(None).cast("string")
    for r in rules:
        ruled = F.when(F.col("rule") == r.pattern, F.lit(r.verdict)).otherwise(ruled)
    known = pages.withColumns({"host": host, "path": path, "rule": rule})
    label = (ruled == "allow").cast("double")
    model = train(known.where("rule IS NOT NULL").select(url_col, label.alias("label")),
                  url_col, "label", sample_rows)
    if isinstance(model, float):
        judged = known.withColumn("__allow", F.lit(model))
    else:
        judged = model.transform(_featured(known, url_col)[0])
    learnt = F.when(F.col("__allow") > 0.5, "allow").otherwise("block")
    return judged.withColumn("verdict", F.coalesce(ruled, learnt)).select(*dict.fromkeys([*known.columns, "verdict"]))
