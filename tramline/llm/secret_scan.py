"""Secrets in texts: known forms, and strings that look random.

Assignments, access keys and long hexadecimal runs are found by their form.
Any other long run of letters, digits and ``+/_=-`` is tested for randomness
in the encoding that it seems to be written in: chi-squared for even use of the
alphabet, the number of runs above and below its middle, and the correlation
of neighbours. Strings that people write fail one of the tests. How small a
chance counts as a failure is set over the whole corpus for each length class,
so that at most a given share of the strings put aside as written ones are
random after all (Benjamini and Hochberg, 1995).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramline.graph.iterate import materialize
from tramline.session import path_join

#: Forms by kind, in the order in which spans at one place are listed.
FORMS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
KINDS = [*FORMS, "random"]
#: Assigned values are at least so long.
VALUE_LENGTH = 6
#: Long runs with a digit or with letters of both cases, the candidates for random strings.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?:(?=[A-Za-z+/_=-]{0,200}[0-9])"
             r"|(?=[a-z+/_=-]{0,200}[A-Z])(?=[A-Z+/_=-]{0,200}[a-z]))[A-Za-z0-9+/_=-]{20,}")
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE32 = [_UPPER + "234567", _DIGITS + _UPPER[:22], _DIGITS + "ABCDEFGHJKMNPQRSTVWXYZ"]
#: Alphabets of encodings from the narrowest; a string is tested in the first that has all its characters. The last
#: one is for strings in no known encoding.
ALPHABETS = [_DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", *_BASE32, *[a.lower() for a in _BASE32], _DIGITS + _LOWER,
             _DIGITS + _UPPER, _UPPER + _LOWER, "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz",
             _DIGITS + _UPPER + _LOWER, _DIGITS + _UPPER + _LOWER + "+/", _DIGITS + _UPPER + _LOWER + "-_",
             _DIGITS + _UPPER + _LOWER + "+/_=-"]
#: At most this share of the strings judged to be written by people may be random.
FALSE_DISCOVERIES = 0.05
_SPAN = "array<struct<start:int,rank:int,end:int,found:string>>"


def spans(text: str, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """The matches of a pattern as (start, rank, end, found), in code points with the end exclusive.

    Matches whose ``group`` is shorter than ``least`` are left out.
    """
    matches = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    # The text between matches, and the matches, take turns.
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.coalesce(F.length(row["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), row["found"].alias("found"))
        keep = F.length(row["value"]) >= max(least, 1)
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(F.col(text).rlike(pattern), F.aggregate(matches, empty, add, lambda state: state["spans"])).otherwise(
        F.array().cast(_SPAN))


def _upper_tail(z: Column) -> Column:
    """The chance of a standard normal value above z, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def chances(strings: DataFrame) -> DataFrame:
    """How likely a random string looks as uneven as each distinct ``found``: (found, n, chance).

    The chance is the least of the three tests' chances, times three. Padding
    at the end, and dashes between hexadecimal digits, are not tested; ``n`` is
    the length without them.
    """
    # Digits and dashes alone are dates and numbers, whose dashes stay.
    dashed = F.col("found").rlike("^(?=.*[A-Fa-f])([0-9a-f-]+|[0-9A-F-]+)$")
    tested = F.when(dashed, F.replace("found", F.lit("-"), F.lit(""))).otherwise(F.regexp_replace("found", "(?<!=)={1,6}$", ""))
    alphabet = F.coalesce(*[F.when(F.translate("tested", a, "") == "", F.lit(a)) for a in ALPHABETS])
    rows = (strings.select("found", tested.alias("tested")).filter("tested <> ''")
            .select("found", "tested", F.length("tested").alias("n"), alphabet.alias("alphabet"))
            .select("found", "n", F.length("alphabet").alias("size"),
                    F.expr("transform(split(tested, ''), c -> locate(c, alphabet) - 1)").alias("codes")))
    pairs = rows.select("found", "n", "size", F.explode(F.arrays_zip(
        F.col("codes").alias("code"), F.slice("codes", 2, F.col("n")).alias("after"))).alias("pair"))
    code, after, middle = F.col("pair.code"), F.col("pair.after"), (F.col("size") - 1) / 2
    sums = (pairs.groupBy("found", "n", "size", code.alias("code"))
            .agg(F.count(F.lit(1)).alias("k"), F.count_if((code > middle) != (after > middle)).alias("turns"),
                 F.sum((code - middle) * (after - middle)).alias("product"))
            .groupBy("found", "n", "size")
            .agg(F.sum(F.col("k") * F.col("k")).alias("squares"), F.sum("turns").alias("turns"),
                 F.sum("product").alias("product")))
    n, size = F.col("n"), F.col("size")
    freedom = size - 1
    part = 2 / (9 * freedom)
    uneven = (F.pow((size * F.col("squares") / n - n) / freedom, F.lit(1 / 3)) - (1 - part)) / F.sqrt(part)
    turns = F.abs(F.col("turns") - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.abs(F.col("product")) / ((size * size - 1) / 12) / F.sqrt(n - 1)
    least = F.least(_upper_tail(uneven), 2 * _upper_tail(turns), 2 * _upper_tail(serial))
    return sums.select("found", "n", F.greatest(F.least(3 * least, F.lit(1.0)), F.lit(1e-30)).alias("chance"))


def random_strings(strings: DataFrame) -> DataFrame:
    """The strings that are not put aside as written by people, by length class over all of them."""
    tested = chances(strings).withColumns({
        "length_class": F.floor(F.log2(F.col("n") / 10.0) * 2), "bin": F.floor(-10 * F.log10("chance"))})
    bins = tested.groupBy("length_class", "bin").agg(F.count(F.lit(1)).alias("k"))
    by_class = Window.partitionBy("length_class")
    # Bin b holds chances up to 10 ** (-b / 10); the bins from b on are the smallest chances.
    bins = bins.withColumns({"all": F.sum("k").over(by_class), "least": F.sum("k").over(by_class.orderBy(F.desc("bin")))})
    limits = (bins.filter(F.pow(F.lit(10.0), -F.col("bin") / 10) * F.col("all") <= FALSE_DISCOVERIES * F.col("least"))
              .groupBy("length_class").agg(F.min("bin").alias("limit")))
    return tested.join(limits, "length_class", "left").filter("limit is null or bin < limit").select("found")


def _listed(found: str) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text, a row for each row of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id; n_assign, n_access and n_hex, the numbers of spans of the
    known forms; base_sha256, the checksum of their list; and spans, all spans
    as kind:start:end by start. Random-looking strings are added where they
    overlap no span of a known form. Null texts count as empty.
    """
    spark = docs.sparkSession
    scanned = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    scanned = scanned.select(
        "doc_id", spans("text", FORMS["assign"], "assign", 2, VALUE_LENGTH).alias("assign"),
        spans("text", FORMS["access"], "access").alias("access"), spans("text", FORMS["hex"], "hex").alias("hex"),
        spans("text", CANDIDATE, "random").alias("candidates"))
    scanned = scanned.withColumns({"row": F.monotonically_increasing_id(), "base": F.concat("assign", "access", "hex")})
    scanned = materialize(spark, scanned, "secret-spans")

    free = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    candidates = scanned.select("row", F.explode(free).alias("span"))
    random = random_strings(candidates.select("span.found").distinct())
    added = (candidates.join(random, F.col("span.found") == random["found"]).groupBy("row")
             .agg(F.collect_list("span").alias("added")))
    everything = scanned.join(added, "row", "left").withColumn(
        "every", F.concat("base", F.coalesce("added", F.array().cast(_SPAN))))
    return everything.select("doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in FORMS],
                             F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("every").alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of the documents table; see :func:`find_secrets`."""
    return find_secrets(spark.read.parquet(path_join(data_dir, "documents.parquet")))
