"""Secrets in texts: known forms of credentials, and random strings told by character statistics.

Two Markov models of character pairs are trained from labelled samples, one of random strings and one
of ordinary words. Generated samples are always among them, so that texts without any known form of a
credential are judged as well. A long string whose characters follow each other as in the first rather than in
the second (by the ratio of their likelihoods) is reported as well, whatever it is called. All work
is done by built-in functions.
"""

from __future__ import annotations

import math
import random
import string
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import corpus_table, stored

#: Known forms in the order of ties: pattern, group that holds the secret, its least length.
FORMS = {
    "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
               r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: Where none of these occurs, a text holds no match of the form that counts.
SIGNS = {
    "assign": r"(?:[dDtTnNyY])[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6}",
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24}",
    "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16}",
}
#: Long strings with letters that the models judge.
STRING, LEAST_STRING = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}", 16
#: Characters in those strings have codes from FIRST on, SPAN at most.
FIRST, SPAN = 43, 80
#: A string is reported if its log-likelihood ratio is at least this for each pair of characters.
LEAST_RATIO = 0.5
#: Characters of generated random strings, and words of generated identifiers.
ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/_-",
             string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits)
NAMES = (
    "access account action active address after amount application archive array article async available "
    "average backup balance base before binary block branch buffer build button cache callback category "
    "change channel character check client close cluster collection column command comment common component "
    "config connection container content context control count country create current customer data database "
    "date default delete department description detail device directory display document domain download "
    "driver element email employee enable encoding endpoint engine entity error event example exception "
    "execute export extension factory feature field file filter folder format function gateway general "
    "generate global group handler header height history host identifier image import index information "
    "initial input instance integer interface internal invalid item job journal key label language last "
    "latest layout length level library limit link list local location logger maximum member memory message "
    "method minimum model module monitor month name network next node notification number object offset "
    "operation option order output package page parameter parent parse partition path pattern payment "
    "percent permission picture platform plugin point policy position previous price private process product "
    "profile project property protocol provider public quality quantity query queue random range read record "
    "reference region register release remote render report repository request resource response result "
    "return review role root route runtime schedule schema scope screen script search section security "
    "select sequence server service session setting share signal simple single size source standard start "
    "state static status storage stream string structure style subject summary support switch system table "
    "target task template test text thread time timeout title total track transaction transfer type unique "
    "update upload user usual utility valid value variable vector version view warehouse warning week width "
    "window worker workflow write year zone").split()


#: Matches whose places are added up together.
RUN = 64


def no_spans() -> Column:
    return F.array().cast("array<struct<start:long,end:long,value:string>>")


def spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that don't overlap: array of ``start, end`` (code points) and ``value``.

    The gaps between matches come from splitting the text by the same pattern; positions are sums
    over gaps and matches, first within runs of matches, then over the runs before.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), value.alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), no_spans().alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        return F.when(part["match"].isNull(), state).otherwise(F.struct(
            end.alias("at"), F.concat(state["found"], F.array(F.struct(
                begin.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("found")))

    def follow(state: Column, run: Column) -> Column:
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["found"], F.array(F.struct(
            state["at"].alias("before"), run["found"].alias("found")))).alias("found"))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / RUN).cast("int")), lambda run: run * RUN + 1)
    runs = F.transform(runs, lambda first: F.aggregate(F.slice(parts, first, RUN), start, add))
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(
        "array<struct<before:long,found:array<struct<start:long,end:long,value:string>>>>").alias("found"))
    many = F.flatten(F.transform(F.aggregate(runs, none, follow, lambda state: state["found"]), lambda run: F.transform(
        run["found"], lambda s: F.struct((s["start"] + run["before"]).alias("start"), (s["end"] + run["before"]).alias("end"),
                                         s["value"].alias("value")))))
    return F.when(F.size(whole) > RUN, many).otherwise(F.aggregate(parts, start, add, lambda state: state["found"]))


def candidates(documents: DataFrame) -> DataFrame:
    """Per row ``doc_id`` and for each form, and for long strings, the array of its spans."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = {kind: (pattern, group, least) for kind, (pattern, group, least) in FORMS.items()}
    found["random"] = (STRING, 0, LEAST_STRING)

    def matches(kind: str, pattern: str, group: int, least: int) -> Column:
        long_enough = F.filter(spans(text, pattern, group), lambda s: F.length(s["value"]) >= least)
        return F.when(text.rlike(SIGNS[kind]), long_enough).otherwise(no_spans()).alias(kind)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            *[matches(kind, *form) for kind, form in found.items()])


def pairs(value: Column) -> Column:
    """Codes of all neighbouring characters of ``value``, a number for each two."""
    codes = F.transform(F.split(value, ""), lambda c: F.greatest(F.least(F.ascii(c) - FIRST, F.lit(SPAN - 1)), F.lit(0)))
    n = F.greatest(F.length(value) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, 1, n), F.slice(codes, 2, n), lambda a, b: a * SPAN + b)


def generated_strings(n: int = 2_000) -> Iterator[tuple[str, bool]]:
    """Labelled samples, the same each time: ``n`` random strings and ``n`` identifiers."""
    make = random.Random(1)
    for i in range(n):
        yield "".join(make.choices(ALPHABETS[i % len(ALPHABETS)], k=32)), True
        names = make.choices(NAMES, k=4)
        if i % 5 == 0:                           # camel case
            yield names[0] + "".join(map(str.capitalize, names[1:])), False
        elif i % 5 == 1:                         # constants
            yield "_".join(names).upper(), False
        else:
            day = f"{make.randint(1990, 2039)}-{make.randint(1, 12):02}-{make.randint(1, 28):02}"
            yield "_-/"[i % 5 - 2].join([*names, day]), False


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios for all pairs of characters, from ``value, is_secret`` and generated samples.

    Counts are smoothed by half an occurrence.
    """
    counted = samples.where("value is not null").select("is_secret", F.explode(pairs(F.col("value"))).alias("pair"))
    counts = {True: [0.5] * SPAN ** 2, False: [0.5] * SPAN ** 2}
    for value, is_secret in generated_strings():
        for a, b in zip(value, value[1:]):
            counts[is_secret][(ord(a) - FIRST) * SPAN + ord(b) - FIRST] += 1
    for row in counted.groupBy("is_secret", "pair").count().collect():  # SPAN squared rows a kind at most
        counts[row["is_secret"]][row["pair"]] += row["count"]

    def conditional(pair_counts: list[float]) -> list[float]:
        rows = [sum(pair_counts[a * SPAN:(a + 1) * SPAN]) for a in range(SPAN)]
        return [math.log(n / rows[i // SPAN]) for i, n in enumerate(pair_counts)]

    return [a - b for a, b in zip(conditional(counts[True]), conditional(counts[False]))]


def labelled_strings(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Labelled samples from the texts themselves, as ``value, is_secret``.

    Values of the known forms are secrets; words of letters only, of the documents that hold such
    values, are not.
    """
    secrets = reduce(DataFrame.unionByName, [
        found.select(F.explode(kind).alias("s")).select(F.col("s.value").alias("value"), F.lit(True).alias("is_secret"))
        for kind in FORMS])
    words = documents.select(F.explode(F.regexp_extract_all(
        F.col("text"), F.lit(r"(?<![^\s])[A-Za-z]{8,}(?![^\s.,])"), F.lit(0))).alias("value"),
        F.lit(False).alias("is_secret"))
    return secrets.unionByName(words)


def find_secrets(documents: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """Secrets of each row of ``documents`` (``doc_id, text``).

    ``ratios`` come from ``train``; without them they are trained from the documents. Null texts
    count as empty. Repeated rows and null ids are kept; other columns are ignored.

    Returns ``doc_id, assign, access, hex, random``, arrays of ``start, end, value`` in code points;
    ``random`` are strings that only the models tell and that no other span touches.
    """
    found = stored(candidates(documents))
    if ratios is None:
        ratios = train(labelled_strings(found, documents))
    table = F.lit(ratios)
    ratio = lambda value: F.aggregate(pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / (
        F.length(value) - 1)
    known = F.concat(*FORMS)
    return found.withColumn("random", F.filter("random", lambda s: (ratio(s["value"]) >= LEAST_RATIO) & ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))


def listed(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans by start, then in the order of ``kinds``."""
    def tag(at: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), F.lit(at).alias("at"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    tagged = F.concat(*[tag(at, kind) for at, kind in enumerate(kinds)])
    return F.array_join(F.transform(F.array_sort(tagged), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(corpus_table(spark, root, "documents"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMS],
        F.sha2(listed(list(FORMS)), 256).alias("base_sha256"), listed([*FORMS, "random"]).alias("spans"))
