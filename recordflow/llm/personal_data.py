"""Personal data: identifiers of known form, and others learned from their contexts.

Four strict patterns find seeds.  The words in front of seeds (cues) are lexical patterns: a cue that nearly always stands before an
identifier, such as "phone:", speaks for other strings after it that only look like one.  Cues and strings form a
graph in which confidence is passed to and fro for a few rounds: trusted strings make new cues of the words before them.
Strings that end up above the threshold are added wherever they occur.

Everything is DataFrame code.  Long runs of characters take linear time: patterns start only where a run starts and never give back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")
# What each kind looks like, to be checked further by ``holds``.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Strings that may be such data in another form, if their context says so: a written-out address, numbers in groups.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}+(?::{1,2}[0-9A-Fa-f]{1,4}+){3,7}+",
    "card": r"(?<![0-9+.-])[0-9]{4}+(?:[ -]?[0-9]{4}+){2}+[ -]?[0-9]{1,7}+(?![0-9])",
    "phone": r"(?<![0-9+.(-])\(?[0-9]{2,5}+\)?(?:[ .-][0-9]{2,5}+){2,4}+(?![0-9])",
}
# A text can only match if it holds one of these, which are quick to look for.
STRICT_HINT = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
LOOSE_HINT = {"email": r"[\[(]at[\])]", "ip": "[0-9A-Fa-f]:[0-9A-Fa-f:]", "card": "[0-9]{4}", "phone": "[0-9]{2}"}
# What stands before a match: a whole word and white space, or, in the same word, letters or digits and one other character.
CUE = r"(?:^|[\x20\x09-\x0D])([^\x20\x09-\x0D]{1,40}+)[\x20\x09-\x0D]++$"
GLUED_CUE = r"(?:^|[\x20\x09-\x0D])([\p{L}\p{N}]{0,38}+[^\p{L}\p{N}\x20\x09-\x0D])$"
# The same form wherever it stands in a text, at the start of a longer word.
GLUED_USE = r"(?<![^\x20\x09-\x0D])[\p{L}\p{N}]{0,38}+[^\p{L}\p{N}\x20\x09-\x0D](?=[^\x20\x09-\x0D])"
CONFIDENT = 0.8
LEAST_SEEDS = 3
ROUNDS = 3


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits pass the check sum of payment cards."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def holds(kind: str) -> Callable[[Column], Column]:
    """The condition beyond its form that a span of a strict pattern must meet."""
    return lambda span: is_valid(kind, span["match"])


def is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        short = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
        return F.forall(short, lambda part: (F.length(part) <= 3) & (F.right(F.concat(F.lit("000"), part), F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits(match)).between(16, 19), passes_luhn(digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(digits(match)).between(8, 15)
    return F.lit(True)


def spans(text: Column, pattern: str) -> Column:
    """All matches from left to right: structs of start, end (in code points), match and cue, the word before it."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string,cue:string>>").alias("found"))

    def add(line: Column, pair: Column) -> Column:
        begin = line["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        before = F.lower(F.right(pair["gap"], F.lit(60)))
        cue = F.concat(F.regexp_extract(before, CUE, 1), F.regexp_extract(before, GLUED_CUE, 1))
        return F.struct(end.alias("at"), F.array_append(line["found"], F.struct(
            begin.alias("start"), end.alias("end"), pair["match"].alias("match"), cue.alias("cue"))).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.aggregate(pairs, start, add, lambda line: line["found"])


def find_spans(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): a row number, the sure spans of each kind, and possible others."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,match:string,cue:string>>")
    base = documents.select("doc_id", text.alias("text"), *[
        F.when(text.rlike(STRICT_HINT[k]), F.filter(spans(text, STRICT[k]), holds(k))).otherwise(none).alias(k) for k in KINDS])
    sure = base.withColumn("sure", F.concat(*KINDS))
    apart = lambda m: ~F.exists("sure", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    maybe = sure.select("*", *[F.when(F.col("text").rlike(LOOSE_HINT[k]), F.filter(spans(F.col("text"), LOOSE[k]), apart)).otherwise(none).alias(f"maybe_{k}") for k in KINDS])
    return maybe.select("doc_id", F.monotonically_increasing_id().alias("row"), *KINDS, *[f"maybe_{k}" for k in KINDS])


def trusted_strings(found: DataFrame, documents: DataFrame) -> DataFrame:
    """(kind, match) of strings that are identifiers of that kind by their form or by the cues before them, in all documents."""
    every = F.explode(F.concat(*[each(F.col(name), k, "match", "cue", seed=F.lit(name == k)) for k in KINDS for name in (k, f"maybe_{k}")]))
    graph = saved(found.select(every.alias("m")).select("m.*").where("cue != ''").groupBy("kind", "match", "cue", "seed").agg(F.count("*").alias("n")), "pattern-graph")
    said = F.explode(F.concat(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), F.regexp_extract_all(F.lower("text"), F.lit(GLUED_USE), F.lit(0)))).alias("cue")
    # Words are counted before they are joined, so that only counts are shuffled.
    uses = documents.select(said).groupBy("cue").agg(F.count("*").alias("uses"))
    edges = saved(graph.join(uses, "cue"), "scored-graph")
    trust = edges.where("seed").select("kind", "match", F.lit(1.0).alias("trust")).distinct()
    for _ in range(ROUNDS):
        patterns = edges.join(trust, ["kind", "match"]).groupBy("kind", "cue", "uses").agg(
            F.least(F.lit(0.999), F.sum(F.col("n") * F.col("trust")) / F.col("uses")).alias("confidence"),
            F.sum((F.col("trust") >= CONFIDENT).cast("long")).alias("strings")).where(F.col("strings") >= LEAST_SEEDS)
        # Each cue speaks once for a string, however often it stands before it.
        doubt = F.exp(F.sum(F.log(1 - F.col("confidence"))))
        trust = saved(edges.join(patterns.select("kind", "cue", "confidence"), ["kind", "cue"], "left").groupBy("kind", "match").agg(
            F.when(F.max("seed"), 1.0).otherwise(1 - F.coalesce(doubt, F.lit(1.0))).alias("trust")).where("trust > 0"), "trust")
    return trust.where(F.col("trust") >= CONFIDENT).select("kind", "match")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id and, for each kind, the sure spans and those ``more_`` that contexts add.

    A null text is empty.  Spans are structs of start and end in code points, the match, and the word before it.
    """
    found = saved(find_spans(documents), "personal-data")
    trusted = trusted_strings(found, documents)
    more = found.select("row", F.explode(F.concat(*[each(F.col(f"maybe_{k}"), k) for k in KINDS])).alias("m")).select("row", "m.*")
    added = more.join(trusted, ["kind", "match"]).groupBy("row").agg(*[F.collect_list(F.when(F.col("kind") == k, F.col("span"))).alias(f"more_{k}") for k in KINDS])
    return found.select("doc_id", "row", *KINDS).join(added, "row", "left").select("doc_id", *KINDS, *[F.coalesce(f"more_{k}", F.slice(k, 1, 0)).alias(f"more_{k}") for k in KINDS])


def each(spans: Column, kind: str, *fields: str, **more: Column) -> Column:
    """The spans as structs of their kind, some of their fields and more columns; without fields, of the whole ``span``."""
    return F.transform(spans, lambda m: F.struct(F.lit(kind).alias("kind"), *([m[f].alias(f) for f in fields] or [m["match"].alias("match"), m.alias("span")]),
                                                 *[c.alias(name) for name, c in more.items()]))


def span_list(columns: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans by kind and start, joined by commas."""
    def name(kind: str) -> Callable[[Column], Column]:
        return lambda m: F.concat_ws(":", F.lit(kind), m["start"].cast("string"), m["end"].cast("string"))

    return F.array_join(F.concat(*[F.transform(F.array_sort(found), name(k)) for k, found in columns.items()]), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the sure spans, and the list of all."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(span_list({k: F.col(k) for k in KINDS}).cast("binary"), 256).alias("base_sha256"),
                        span_list({k: F.concat(k, f"more_{k}") for k in KINDS}).alias("spans"))
