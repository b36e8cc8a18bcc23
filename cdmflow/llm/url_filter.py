"""Judge URLs by rules, and by character models of what the rules accept and reject."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Longest context of the models in characters.
ORDER = 5
#: Characters that a URL can have; the last level of smoothing spreads over them.
ALPHABET = 256
START, END = "\x02", "\x03"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL, both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule, such as ("allow", "example.org/en/"), that fits a URL, and its verdict.

    A rule fits its host and all subdomains if the path starts with its path.
    """
    rule = verdict = F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: (len(r[1]), r)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


class Markov:
    """Two character models of variable order, one of accepted and one of rejected URLs."""

    def __init__(self, grams: pd.DataFrame):
        self.next: dict[str, np.ndarray] = {}
        self.all: dict[str, np.ndarray] = {}
        for gram, *n in grams.itertuples(index=False):
            self.next[gram] = np.array(n, float)
            self.all[gram[:-1]] = self.all.get(gram[:-1], 0) + self.next[gram]
        self.known: dict[str, float] = {}
        self.limit = 0.0

    def ratio(self, gram: str) -> float:
        """Log of how much likelier the last character is after the others in accepted URLs."""
        if gram not in self.known:
            p = np.full(2, 1 / ALPHABET)
            for k in range(len(gram) - 1, -1, -1):
                if gram[k:-1] not in self.all:
                    break
                p = (self.next.get(gram[k:], 0) + 2 * p) / (self.all[gram[k:-1]] + 2)
            self.known[gram] = math.log(p[0] / p[1])
        return self.known[gram]

    def score(self, url: str | None) -> float:
        """Mean log-likelihood difference per character; above 0 speaks for accepted."""
        text = START + (url or "") + END
        return sum(self.ratio(text[max(0, i - ORDER) : i + 1]) for i in range(1, len(text))) / (len(text) - 1)


def fit(urls: DataFrame, per_class: int = 10_000) -> Markov | None:
    """Learn from judged URLs (url, verdict): at most ``per_class`` of each verdict, chosen by a hash.

    Spark counts the character sequences of four fifths of them. The limit is set
    on the last fifth, where it gives the two kinds the most equal and fewest
    errors. Without URLs of both kinds there is no model.
    """
    known = urls.where("url is not null").select("url", "verdict").distinct()
    sample = [known.where(F.col("verdict") == v).orderBy(F.xxhash64("url"), "url").limit(per_class) for v in ("allow", "block")]
    sample = sample[0].union(sample[1]).withColumn("test", F.crc32(F.col("url").cast("binary")) % 5 == 0)
    text = F.concat(F.lit(START), "url", F.lit(END))
    ends = F.sequence(F.lit(2), F.length("url") + 2)
    grams = F.flatten(F.transform(ends, lambda i: F.transform(F.sequence(F.lit(1), F.least(i, F.lit(ORDER + 1))), lambda n: F.substring(text, i - n + 1, n))))
    count = [F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")]
    counted = sample.where("not test").select("verdict", F.explode(grams).alias("gram")).groupBy("gram").agg(*count).toPandas()
    test = sample.where("test").toPandas()
    if counted.empty or not counted.allow.any() or not counted.block.any():
        return None
    model = Markov(counted)
    if test.verdict.nunique() == 2:
        score = np.array([model.score(u) for u in test.url])
        good = (test.verdict == "allow").to_numpy()
        limits = np.quantile(score, np.linspace(0, 1, 101))
        error = [np.mean(score[good] < x) + np.mean(score[~good] >= x) for x in limits]
        best = limits[np.flatnonzero(np.isclose(error, min(error)))]
        model.limit = float((best[0] + best[-1]) / 2)
    model.known = {}
    return model


def accepted(url: Column, model: Markov | None) -> Column:
    """Whether the models accept a URL; without a model, all are."""

    @pandas_udf("boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series([model is None or model.score(u) >= model.limit for u in urls], dtype=bool)

    return of(url)
