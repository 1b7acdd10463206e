"""URL filtering by rules and by a classifier of character n-grams.

Rules name a host, with all its subdomains, and the start of a path; the
longest rule that fits decides.  Where none fits, a logistic regression on
hashed character n-grams of host and path does.  It is trained on a small table
of labelled URLs, which never grows with the pages.

Defined results: a null URL, or one without ``://``, has an empty host and path
and is allowed; repeated rows are judged each on its own; an empty table gives
an empty result; existing columns with a result's name are replaced.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.frames import with_workers

#: Made-up URLs of unwanted pages: shops of doubtful pills, betting, adult pages, trackers, link farms, malware.
BLOCKED = """
https://cheap-meds-online.test/buy/viagra https://pills-shop.test/order https://www.discount-pills.test/en/12
http://buycheappills.test/cialis?aff=9 https://casino-royal.test/slots https://www.online-casino.test/bonus
http://wincasino.test/en/7 https://best-bets.test/odds https://free-betting.test/tips http://bets-today.test/live
https://poker-win.test/jackpot https://adult-videos.test/watch https://www.adult-cam.test/live/3
http://xxx-tube.test/en/4 https://porn-free.test/video https://hot-sex.test/chat https://ads-server.test/click
http://track-ads.test/pixel?id=7 https://adtrack.test/banner https://clicktracker.test/redirect?u=1
https://spam-links.test/page https://link-farm.test/seo/88 http://seo-spam.test/backlinks
https://free-money.test/win-now https://win-prize.test/claim http://crack-keygen.test/download
https://free-warez.test/serial https://payday-loans.test/apply http://replica-watches.test/cheap
https://farm-of-links.test/spam https://www.spam-farms.test/en/1 https://adult-x-rated.test/de/30
http://m.adult-dating.test/fr/12 https://blog.spam-pages.test/en/77?page=2 https://adserver-tracking.test/en/2
"""
#: Made-up URLs of ordinary pages.
ALLOWED = """
https://www.city-news.test/en/2021/05/council-meeting https://blog.gardening.test/roses https://museum.test/de/visit
https://www.university.test/physics/lecture-3 https://weather.test/fr/paris https://recipes.test/en/bread.html
http://m.travel.test/es/sevilla https://docs.library.test/manual?page=2 https://www.history.test/en/rome/
https://shop.books.test/item/4411 https://forum.cycling.test/thread/92#top https://health.test/en/sleep
https://school.test/timetable https://www.orchestra.test/concerts https://blog.northern.test/en/450?page=2&ref=x
https://thethirst.test/en/68.html https://erinton.test/de/17 https://www.thaneor.test/fr/220?utm_source=feed
http://blog.inesther.test/en/9/ https://m.stationery.test/en/301#top https://farmers-market.test/tomatoes
https://betterment.test/about https://trackandfield.test/results https://windmill.test/en/mills
https://adulteducation.test/courses https://freedom.test/essays https://linksgolf.test/course
https://www.parliament.test/debates/2020 https://science.test/es/agua https://www.bakery.test/en/opening-hours
https://chess.test/en/openings https://railway.test/de/fahrplan https://translation.test/fr/dictionnaire
https://www.astronomy.test/en/moon.html https://rivers.test/en/148 https://painting.test/en/oil
"""
#: Hosts and starts of paths, each with its verdict.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

BUCKETS = 1 << 16
#: The value of an n-gram that a URL has: small, so that gradient steps stay stable.
SCALE = 0.1


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host_: Column, path_: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule, with its verdict, that fits a host and path; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host_ == domain) | host_.endswith("." + domain)) & path_.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(host_: str, path_: str) -> np.ndarray:
    """Buckets of the 3- to 5-character n-grams of a host without its last label, and of a path."""
    parts = ("h", f".{host_.rpartition('.')[0] or host_}."), ("p", path_.lower())
    return np.array(sorted({zlib.crc32(f"{kind}{part[i:i + n]}".encode()) % BUCKETS
                            for kind, part in parts for n in (3, 4, 5) for i in range(len(part) - n + 1)}), dtype=np.int64)


def fit(labelled: Sequence[tuple[str, str, bool]], rounds: int = 2000, rate: float = 10.0, penalty: float = 1e-4) -> np.ndarray:
    """Weights, with the constant last, of a logistic regression on ``(host, path, blocked)`` rows."""
    rows = [_grams(h, p) for h, p, _ in labelled]
    y = np.array([blocked for *_, blocked in labelled], dtype=float)
    x = np.zeros((len(rows), BUCKETS + 1), dtype=np.float32)
    for k, grams in enumerate(rows):
        x[k, grams] = SCALE
    x[:, -1] = 1
    used = np.flatnonzero(x.any(axis=0))
    x, w = x[:, used], np.zeros(len(used))
    for _ in range(rounds):
        w -= rate * (x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + penalty * w)
    weights = np.zeros(BUCKETS + 1)
    weights[used] = w
    return weights


def score(weights: np.ndarray, host_: str, path_: str) -> float:
    """The probability that a URL is unwanted."""
    grams = _grams(host_, path_)
    return float(1 / (1 + np.exp(-(SCALE * weights[grams].sum() + weights[-1]))))


def judge(pages: DataFrame, labelled: DataFrame | None = None, url: str = "url",
          rules: Sequence[tuple[str, str]] = RULES, max_labelled: int = 10_000) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the classifier's ``score``.

    ``labelled`` holds ``url`` and ``blocked``; at most ``max_labelled`` of its
    rows are learned from.  Without it the classifier learns from this module's table.
    """
    if labelled is None:
        labelled = pages.sparkSession.createDataFrame(
            [(u, True) for u in BLOCKED.split()] + [(u, False) for u in ALLOWED.split()], "url string, blocked boolean")
    weights = fit([tuple(r) for r in labelled.select(
        host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "blocked").dropna().limit(max_labelled).collect()])

    @F.pandas_udf("double")
    def scored(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([score(weights, h, p) if h or p else 0.0 for h, p in zip(hosts, paths)], dtype=float)

    found = fitting_rule(F.col("host"), F.col("path"), rules)
    source = F.col(f"`{url}`")
    return (with_workers(pages).withColumns({"host": host(source), "path": path(source)})
            .withColumns({"rule": found["rule"], "score": scored("host", "path"), "verdict": found["verdict"]})
            .withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))))
