"""Which URLs to crawl or keep: rules for hosts and paths, and a language model for the rest.

Two Markov models over the characters of URLs, one for accepted and one for rejected
ones, learn from the URLs that rules decide. Each predicts a character from up to two
before it, and falls back to shorter contexts as far as a context is rare (Witten-Bell
smoothing). A URL is judged by the difference of its log-likelihoods per character,
against a threshold calibrated on decided URLs that the models have not seen.

The models have one weight for each three symbols of a fixed alphabet, so they do not
grow with the data: scoring is one expression over a constant array, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.llm.tables import read_corpus_table

#: Host, path and verdict of each rule.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The first symbol stands for the beginning and for all other characters, 0 for any digit.
ALPHABET = "*" + LOWER + "0/.-_:?=&#%"
SYMBOLS = len(ALPHABET)


def url_host(url: Column) -> Column:
    """What stands after the first :// up to / ? # or the end, A to Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Name and verdict of the longest rule that fits a host or a parent domain and begins the path; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, start, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _symbols(url: Column) -> Column:
    """The URL in the alphabet, with two symbols for its beginning."""
    text = F.translate(F.translate(url, UPPER, LOWER), "123456789", "000000000")
    return F.concat(F.lit("**"), F.regexp_replace(text, r"[^a-z0/.\-_:?=&#%]", "*"))


def _weights(decided: DataFrame) -> DataFrame:
    """For every three symbols (code), how much likelier the third is after the other two in accepted URLs (weight)."""
    grams = decided.select("verdict", F.explode(F.expr("transform(sequence(1, length(symbols) - 2), i -> substring(symbols, i, 3))")).alias("gram"))
    place = lambda k: F.instr(F.lit(ALPHABET), F.substring("gram", k, 1)) - 1
    counts = grams.groupBy("verdict", "gram").count()
    counts = counts.select("verdict", (place(1) * SYMBOLS**2 + place(2) * SYMBOLS + place(3)).cast("long").alias("code"), "count")
    cells = decided.sparkSession.range(SYMBOLS**3).withColumnRenamed("id", "code").withColumn("verdict", F.explode(F.array(F.lit("allow"), F.lit("block"))))
    cells = cells.join(counts, ["verdict", "code"], "left").select(
        "verdict", "code", F.coalesce("count", F.lit(0)).alias("n"),
        F.floor(F.col("code") / SYMBOLS).alias("ab"), (F.col("code") % SYMBOLS**2).alias("bc"), (F.floor(F.col("code") / SYMBOLS) % SYMBOLS).alias("b"), (F.col("code") % SYMBOLS).alias("c"),
    )
    total = lambda *keys: F.sum("n").over(Window.partitionBy("verdict", *keys))
    kinds = lambda *keys: F.size(F.collect_set(F.when(F.col("n") > 0, F.col("c"))).over(Window.partitionBy("verdict", *keys)))
    likely = F.lit(1 / SYMBOLS)
    for joint, given in ((["c"], []), (["bc"], ["b"]), (["code"], ["ab"])):
        seen = total(*given) + kinds(*given)
        likely = F.when(seen > 0, (total(*joint) + kinds(*given) * likely) / seen).otherwise(likely)
    sign = F.when(F.col("verdict") == "allow", 1).otherwise(-1)
    return cells.select("code", (sign * F.log(likely)).alias("part")).groupBy("code").agg(F.sum("part").alias("weight"))


def url_scorer(decided: DataFrame) -> Column:
    """Fit the models on URLs with a verdict; the mean weight of the characters of a column `symbols`.

    Only the SYMBOLS ** 3 weights reach the driver, whatever the size of the table.
    """
    cells = _weights(decided).agg(F.array_sort(F.collect_list(F.struct("code", "weight"))).alias("cells"))
    text = cells.select(F.array_join(F.transform("cells", lambda cell: cell["weight"].cast("decimal(9,4)").cast("string")), ",")).first()[0]
    weights = F.split(F.lit(text), ",").cast("array<double>")
    code = lambda state, char: state["before"] * SYMBOLS + F.instr(F.lit(ALPHABET), char) - 1
    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum"))
    step = lambda state, char: F.struct((code(state, char) % SYMBOLS**2).cast("int").alias("before"), (state["sum"] + F.get(weights, code(state, char))).alias("sum"))
    return F.aggregate(F.split(F.substring("symbols", 3, 1 << 30), ""), start, step, lambda state: state["sum"]) / F.greatest(F.length("symbols") - 2, F.lit(1))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, url_col: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and score to each row.

    The longest fitting rule decides; else the models do: `allow` from the threshold on.
    score is the log-likelihood difference per character less the threshold. A null or
    empty URL that no rule fits has score null and is blocked. If the rules decide no URL
    of one kind, the models have nothing to compare and all other URLs are allowed. Rows
    that repeat are each judged; columns of these names are replaced.
    """
    url = F.col(url_col).cast("string")
    # The caller's columns stay together in `row`, apart from those made here.
    judged = pages.select(F.struct("*").alias("row"), F.coalesce(url, F.lit("")).alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
    decided = judged.where("fits is not null").select(F.col("fits.verdict").alias("verdict"), _symbols(F.col("url")).alias("symbols"), (F.crc32("url") % 2).alias("half"))
    score = url_scorer(decided.where("half = 0"))
    spread = decided.where("half = 1").select("verdict", score.alias("score")).groupBy("verdict").agg(F.avg("score"), F.stddev_pop("score"))
    known = {r[0]: (r[1], r[2] + 1e-9) for r in spread.collect()}
    # As many spreads away from the mean of either kind, so both kinds err alike.
    (high, up), (low, down) = (known[k] for k in ("allow", "block")) if len(known) == 2 else ((-1e9, 1.0), (-1e9, 1.0))
    threshold = (high * down + low * up) / (up + down)
    judged = judged.withColumn("symbols", _symbols(F.col("url"))).withColumn("score", F.when(F.col("url") != "", score - threshold))
    verdict = F.coalesce(F.col("fits.verdict"), F.when(F.col("score") >= 0, "allow"), F.lit("block"))
    kept = [F.col("row").getField(c).alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    return judged.select(*kept, "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"), "score")


def filter_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL with its verdict, by rule or by the character models."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages").select("page_id", "url"))
