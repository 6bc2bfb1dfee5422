"""Allow or block URLs: first by rules, then by a logistic regression.

The regression sees the hashed character 3- to 5-grams of host and path, so a new host that
is spelled like known bad ones is found too.  It learns from a small labelled table.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 15

# Made-up addresses of the kinds to block and to keep.
BLOCKED = """
http://cheap-pills.example/buy http://spam-farm.example/a http://casino-bonus.example/play http://best-pills.example/order
http://free-casino.example/slots http://win-money.example/now http://adult-cams.example/live http://xxx-videos.example/hot
http://payday-loans.example/apply http://replica-watches.example/sale http://seo-links.example/farm http://link-farm.example/dir
http://www.cheap-meds.example/pharmacy http://poker-bonus.example/join http://spam-links.example/page http://porn-tube.example/watch
http://pills-online.example/cheap http://crack-keygen.example/download http://free-spins.example/bonus http://hot-singles.example/dating
http://content-farm.example/spam http://cheap-viagra.example/ http://betting-tips.example/odds http://warez-torrent.example/files
""".split()
ALLOWED = """
http://www.library.example/en/12 http://blog.gardening.example/fr/roses http://news.example/en/2020/item http://m.weather.example/de/7
https://docs.python.example/tutorial https://university.example/research http://museum.example/es/visit https://recipes.example/bread
http://city-hall.example/office https://www.science.example/en/345.html http://history.example/fr/99/ https://open-data.example/tables
http://blog.travel.example/es/533/ https://health.example/advice http://schools.example/maths https://m.radio.example/en/25
http://www.court.example/rulings https://books.example/review http://farm-museum.example/en/1 https://hiking-trails.example/map
http://theatre.example/plays https://www.bank.example/help http://birds.example/en/heron https://forum.bikes.example/t/88
""".split()


class Rule(NamedTuple):
    """Fits a host and all its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
         Rule("net", "/es/", "block"), Rule("net", "/fr/", "block"))


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z folded; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _features(urls: DataFrame) -> DataFrame:
    marked = F.split(F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$")), "")
    # Each gram is put together from single characters: cutting it from the text would count through the text again.
    gram = lambda chars, at, n: F.concat_ws("", *[F.get(chars, at + k) for k in range(n)])
    grams = lambda chars: F.flatten(F.transform(chars, lambda _, at: F.array(*[gram(chars, at, n) for n in (3, 4, 5)])))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    return hashing.transform(urls.withColumn("_grams", F.flatten(F.transform(F.array(marked), grams))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table (url, label) that the library brings along; label 1 is to be blocked."""
    return spark.createDataFrame([(u, 1.0) for u in BLOCKED] + [(u, 0.0) for u in ALLOWED], "url string, label double")


def trained(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression on a table (url, label) of up to some thousand rows."""
    known = _features(labelled.select("label", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    return LogisticRegression(featuresCol="_features", regParam=0.01, maxIter=50).fit(known)


def filtered(pages: DataFrame, model: LogisticRegressionModel, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block), which replace columns of those names.

    The longest rule that fits decides, and without one the model.  The rules become one expression,
    which suits up to some hundred.  A null URL, or one without ``://``, has an empty host and path,
    and the model judges it like any other.  Each row is judged on its own.
    """
    out = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    ordered = sorted(rules, key=lambda r: (-len(r.host) - len(r.path), r))
    first = lambda value: F.coalesce(F.lit(None).cast("string"), *[
        F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in ordered])
    scored = model.transform(_features(out))
    bad = vector_to_array("probability")[1] >= 0.5
    return scored.withColumns({"rule": first(lambda r: r.host + r.path), "verdict": F.coalesce(
        first(lambda r: r.verdict), F.when(bad, "block").otherwise("allow"))}).select(
        *[c for c in out.columns if c not in ("rule", "verdict")], "rule", "verdict")


def url_report(spark, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return filtered(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), trained(labelled_urls(spark))).select(
        "page_id", "host", "path", "rule", "verdict")
