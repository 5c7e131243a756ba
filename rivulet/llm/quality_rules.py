"""Quality rules whose cutoffs are set so that few good documents are rejected.

A rule rejects a document whose measure reaches a cutoff.  Labelled documents decide
how low the cutoff may go: it is certified if, were more than the allowed share of
good documents rejected, so few rejections among the labelled ones would be less
likely than the allowed error (an exact binomial test).  Cutoffs are tested from the
most lenient one on until the first that fails, which needs no correction; the error
is divided among all rules and strata, so all of them hold at once.  Of the certified
cutoffs a rule takes the one that pays most, and none if none pays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import new_run_dir

SPACE = r"\x20\x09-\x0D"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Steps of a measure; a cutoff is one of them.
LEVELS = 64
#: Good documents may be rejected by all rules of a stratum together, and the chance that this fails anywhere.
MOST_REJECTED, ERROR = 0.02, 0.05
#: Low-quality documents that must go for each good one that does.
WORTH = 10


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """Add what the rules look at, all as long:

    - ``n_words`` and ``word_chars``: the words (runs without ASCII white space) and their code points;
    - ``n_symbols``: characters of ``#*$%&|<>``;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words in runs of three that occur twice or more in the text.

    A null text has no words and no lines.  Columns of these names are replaced.  Write the
    result before filtering by it: Spark would move a filter below the steps built here
    and compute them once for each time the filter names them.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    letters = whole
    for space in " \t\n\x0b\f\r":
        letters = F.replace(letters, F.lit(space), F.lit(""))
    df = df.drop(*MEASURES)
    kept = df.columns
    df = df.withColumns({
        "_words": F.array_remove(F.split(whole, f"[{SPACE}]+"), ""),
        "_lines": lines,
        "word_chars": F.length(letters).cast("long"),
        "n_symbols": (F.size(F.split(whole, r"[#*$%&|<>]", -1)) - 1).cast("long"),
    })
    runs = F.arrays_zip("_words", F.slice("_words", 2, 1 << 30), F.slice("_words", 3, 1 << 30))
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.when(F.size("_words") >= 3, F.slice(F.transform(runs, lambda run: F.xxhash64(run)), F.lit(1), F.size("_words") - 2)),
    })
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.sort_array(F.transform("_hashes", lambda hash, at: F.struct(hash.alias("hash"), at.alias("at"))))
    df = df.withColumn("_runs", F.when(repeats, placed))
    twice = lambda x, i: F.when((x["hash"] == F.get("_runs", i - 1)["hash"]) | (x["hash"] == F.get("_runs", i + 1)["hash"]), x["at"])
    df = df.withColumn("_repeated", F.array_compact(F.transform("_runs", twice)))
    covered = F.array_distinct(F.flatten(F.transform("_repeated", lambda at: F.array(at, at + 1, at + 2))))
    return df.select(*kept, *MEASURES[:-1], F.when(F.size("_repeated") > 0, F.size(covered)).otherwise(0).cast("long").alias("n_repeat_words"))


#: What each rule measures, as a level from 0 to LEVELS - 1 that is higher for worse documents.
RULES = {
    "symbols": ("n_symbols", "n_words", 32),
    "repeated_lines": ("n_dup_lines", "n_words", 8 * LEVELS),
    "repeated_words": ("n_repeat_words", "n_words", LEVELS),
    "long_words": ("word_chars", "n_words", 4),
}


def _level(rule: str) -> Column:
    part, whole, scale = RULES[rule]
    return F.least(F.lit(LEVELS - 1), F.floor(scale * F.col(part) / F.greatest(whole, F.lit(1)))).cast("int")


def _log_factorial(n: Column) -> Column:
    """Exact to double precision: by the factorial up to 20, by Stirling's series beyond."""
    series = n * F.log(n) - n + F.log(2 * F.lit(3.141592653589793) * n) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The chance of at most ``k`` successes in ``n`` trials of chance ``p``, for ``k`` below the mean; above it, 1.

    Terms are added from the largest one, ``k``, downwards; those left out are together
    below 1e-40 of it.
    """
    k, n = k.cast("double"), n.cast("double")
    largest = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.least(k, 15 * F.sqrt(k) + 50).cast("int")
    down = lambda s, i: F.struct(
        (s["term"] * (k - i + 1) / (n - k + i) * ((1 - p) / p)).alias("term"),
        (s["sum"] + s["term"] * (k - i + 1) / (n - k + i) * ((1 - p) / p)).alias("sum"),
    )
    one = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    total = F.when(steps >= 1, F.aggregate(F.sequence(F.lit(1), F.greatest(steps, F.lit(1))), one, down, lambda s: s["sum"])).otherwise(1.0)
    return F.when(k >= n * p, 1.0).otherwise(largest * total)


def cutoffs(labelled: DataFrame, stratum: str, good: str, most_rejected: float = MOST_REJECTED, error: float = ERROR) -> DataFrame:
    """One row per stratum (null is one too) with the certified level of each rule, null where a rule is not used.

    ``labelled`` has the measures and the boolean column ``good``; rows where that is null
    are ignored.  A stratum with too few labelled documents to certify anything has no rule.
    """
    levels = F.explode(F.array(*(F.struct(F.lit(r).alias("_rule"), _level(r).alias("_level")) for r in RULES)))
    counts = labelled.where(F.col(good).isNotNull()).select(F.col(stratum).alias("_stratum"), F.col(good).alias("_good"), levels.alias("_x")).select("_stratum", "_good", "_x.*")
    counts = counts.groupBy("_stratum", "_rule", "_level").agg(F.count_if("_good").alias("_good"), F.count_if(~F.col("_good")).alias("_bad"))
    per_rule = Window.partitionBy("_stratum", "_rule")
    above = per_rule.orderBy(F.desc("_level"))
    strata = counts.agg(F.count_distinct(F.coalesce(F.col("_stratum").cast("string"), F.lit("\0"))).alias("_strata"))
    tested = counts.select(
        "_stratum", "_rule", "_level",
        F.sum("_good").over(per_rule).alias("_n"),
        F.sum("_good").over(above).alias("_wrong"),
        F.sum("_bad").over(above).alias("_right"),
    ).where("_level > 0").join(F.broadcast(strata))
    chance = binomial_tail(F.col("_wrong"), F.col("_n"), most_rejected / len(RULES))
    tested = tested.withColumn("_fails", (chance > error / len(RULES) / F.col("_strata")).cast("int"))
    tested = tested.withColumn("_failed", F.sum("_fails").over(above))
    gain = F.col("_right") - WORTH * F.col("_wrong")
    useful = tested.where((F.col("_failed") == 0) & (gain > 0))
    best = useful.groupBy("_stratum", "_rule").agg(F.max_by("_level", F.struct(gain, "_level")).alias("_level"))
    return best.groupBy("_stratum").pivot("_rule", list(RULES)).agg(F.first("_level"))


def judged(df: DataFrame, limits: DataFrame, stratum: str) -> DataFrame:
    """Add ``rejected_by``: the names of the rules that reject a measured document, in order.

    ``limits`` comes from :func:`cutoffs`.  Documents of a stratum without limits pass.
    """
    limits = limits.select(F.col("_stratum").alias("_of"), *(F.col(r).alias(f"_{r}") for r in RULES))
    fired = F.array_compact(F.array(*(F.when(_level(r) >= F.col(f"_{r}"), F.lit(r)) for r in RULES)))
    joined = df.drop("rejected_by").join(limits, F.col(stratum).eqNullSafe(F.col("_of")), "left")
    return joined.withColumn("rejected_by", fired).drop("_of", *(f"_{r}" for r in RULES))


def apply_rules(measures: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang", quality: str = "quality") -> DataFrame:
    """Add ``rejected_by`` to rows that have the measures of :func:`measured`.

    ``labels`` has ``key`` and ``quality`` (1 is good) for some of the documents; the
    cutoffs are set on all of these.  Repeated labels of a document count once; if they
    differ, it counts as good.
    """
    once = labels.groupBy(F.col(key).alias("_key")).agg((F.max(quality) == 1).alias("_good_one"))
    slim = measures.select(F.col(key).alias("_key"), F.col(stratum).alias("_stratum_of"), *MEASURES)
    path = new_run_dir(measures.sparkSession, "cutoffs")
    cutoffs(slim.join(once, "_key"), "_stratum_of", "_good_one").write.parquet(path)
    return judged(measures, measures.sparkSession.read.parquet(path), stratum)
