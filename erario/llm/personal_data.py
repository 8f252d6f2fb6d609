"""Find personal data in texts, and learn from it where more is written.

Emails, IP addresses, card and phone numbers are recognised by their form and
checked (ranges, digit counts, check digits). They seed a bootstrap: the word
and the two words before an entity are lexical patterns, and patterns and the
things they introduce form a graph. Scores go back and forth in it: a pattern is as good
as the instances it introduces, an instance as good as the patterns that do.
What counts is how much of a pattern's occurrences in the whole corpus
introduces such things, so common words that also stand before numbers never
become patterns. Patterns that end with a high score mark identifiers whose form
alone says nothing (``id`` spans).

Everything is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.joins import bounded_broadcast
from erario.session import new_run_dir

FORMAL_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FORMAL_KINDS, "id")

# A match can only begin where the one before it ended or where no character
# of the same run stands before it, so long runs are read once.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "id": r"(?:\G|(?<![A-Za-z0-9]))[A-Za-z]{0,4}[0-9](?:[./-]?+[0-9A-Za-z])++",
}
_HINTS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9][ -]?[0-9]", "phone": "[+][0-9]", "id": "[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"
_CONTEXT_CHARS = 60
#: Digits an identifier needs to be considered.
_ID_DIGITS = 6


def _matches(text: Column, kind: str) -> Column:
    """Successive matches of a kind's pattern: place, value and the text shortly before."""
    values = F.regexp_extract_all(text, F.lit(_PATTERNS[kind]), F.lit(0))
    gaps = F.split(text, _PATTERNS[kind], -1)
    steps = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda x: x["value"].isNotNull())

    def add(found: Column, step: Column) -> Column:
        start = found["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"),
            F.right(F.concat(found["tail"], step["gap"]), F.lit(_CONTEXT_CHARS)).alias("before"),
        )
        tail = F.right(F.concat(found["tail"], step["gap"], step["value"]), F.lit(_CONTEXT_CHARS))
        return F.struct(end.alias("at"), tail.alias("tail"), F.concat(found["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("tail"), F.array().cast(_SPANS).alias("spans"))
    spans = F.aggregate(steps, start, add, lambda found: found["spans"])
    return F.when(text.rlike(_HINTS[kind]), spans).otherwise(F.array().cast(_SPANS))


def _valid(span: Column, kind: str) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    if kind == "ip":
        return span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.length(digits) >= _ID_DIGITS if kind == "id" else F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, kind), lambda span: _valid(span, kind))


def formal_spans(text: Column) -> Column:
    """Checked emails, IP addresses, card and phone numbers of a text, with their contexts."""
    return F.concat(*(_spans(text, kind) for kind in FORMAL_KINDS))


def _spaced(text: Column) -> Column:
    """Lower case, with a blank after every label sign that something follows."""
    return F.lower(F.regexp_replace(text, r"(?<=[:=#])(?=\S)", " "))


def _patterns(before: Column) -> Column:
    """The last word and the last two words before an entity; empty where there are fewer or the entity continues a word."""
    before = _spaced(before)
    one = F.regexp_extract(before, r"(?<!\S)(\S{1,25})(?:\s+|(?<=[:=#]))$", 1)
    two = F.regexp_extract(before, r"(?<!\S)(\S{1,25}\s+\S{1,25})(?:\s+|(?<=[:=#]))$", 1)
    return F.array(*(F.struct(F.lit(n).alias("words"), F.regexp_replace(p, r"\s+", " ").alias("pattern")) for n, p in ((1, one), (2, two))))


def _occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of ``patterns`` occurs in all ``texts``, whatever follows."""
    words = F.split(_spaced(F.col("text")), r"\s+")
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    found = texts.where("text is not null").select(words.alias("words")).select(F.explode(F.concat("words", pairs)).alias("pattern"))
    return found.join(bounded_broadcast(patterns), "pattern").groupBy("pattern").agg(F.count("*").alias("total"))


def _trusted_patterns(contexts: DataFrame, least: float, rounds: int) -> DataFrame:
    """Patterns scored over ``contexts`` (``words, pattern, total, instance, n, seed``), each pair once.

    Patterns of one and of two words tell of the same occurrences, so the
    stronger evidence of the two counts. A pattern needs a final score of ``least``.
    """

    def scored(belief: Column) -> Column:
        return (F.sum(F.col("n") * belief) / F.greatest(F.max("total"), F.sum("n"))).alias("score")

    patterns = contexts.groupBy("pattern").agg(scored(F.col("seed").cast("double")))
    for _ in range(rounds):
        each = F.log1p(-F.least("score", F.lit(0.999)))
        doubt = F.least(*(F.sum(F.when(F.col("words") == n, each).otherwise(0.0)) for n in (1, 2)))
        instances = contexts.join(patterns, "pattern").groupBy("instance").agg(F.when(F.max("seed"), 1.0).otherwise(1 - F.exp(doubt)).alias("belief"))
        patterns = contexts.join(instances, "instance").groupBy("pattern").agg(scored(F.col("belief")))
    return patterns.where(F.col("score") >= least).select("pattern")


def row_key(id_column: Column, text: Column) -> Column:
    """Identifies a document by its id and text, so that ids may be null or repeated."""
    return F.xxhash64(id_column, text)


def personal_data(documents: DataFrame, least: float = 0.9, support: int = 5, rounds: int = 3) -> DataFrame:
    """Spans of personal data in every text of ``documents`` (``id``, ``text``).

    Returns ``id``, ``row`` (see ``row_key``) and ``spans``, structs of
    ``kind, start, end``, in code points. Null and empty texts have none, and
    repeated rows get equal spans. ``id`` spans never overlap the others.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "personal")
    text = F.coalesce("text", F.lit(""))
    read = documents.select("id", row_key(F.col("id"), F.col("text")).alias("row"), formal_spans(text).alias("formal"), _spans(text, "id").alias("others"))
    apart = F.filter("others", lambda o: ~F.exists("formal", lambda s: (s["start"] < o["end"]) & (s["end"] > o["start"])))
    read.withColumn("others", apart).write.parquet(f"{folder}/spans")
    read = spark.read.schema(read.schema).parquet(f"{folder}/spans")

    spans = read.select("row", F.explode(F.concat("formal", "others")).alias("span")).select(
        "row", "span.kind", "span.start", "span.end", F.xxhash64("span.value").alias("instance"), F.inline(_patterns(F.col("span.before")))
    ).where("pattern != ''")
    seeded = spans.where("kind != 'id'").groupBy("pattern").agg(F.count_distinct("instance").alias("seeds")).where(F.col("seeds") >= support)
    seeded.select("pattern").write.parquet(f"{folder}/seeded")
    seeded = spark.read.schema("pattern string").parquet(f"{folder}/seeded")
    contexts = spans.join(_occurrences(documents, seeded), "pattern").groupBy("words", "pattern", "total", "instance").agg(
        F.count("*").alias("n"), F.max(F.col("kind") != "id").alias("seed")
    )
    contexts.write.parquet(f"{folder}/contexts")
    trusted = _trusted_patterns(spark.read.schema(contexts.schema).parquet(f"{folder}/contexts"), least, rounds)
    learned = (
        spans.where("kind = 'id'").join(trusted, "pattern")
        .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("learned"))
    )
    formal = F.transform("formal", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return read.join(learned, "row", "left").select(
        "id", "row", F.when(F.col("learned").isNull(), formal).otherwise(F.concat(formal, "learned")).alias("spans")
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cover(done: Column, span: Column) -> Column:
        until = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(
            span["start"] >= done["at"],
            F.struct(span["end"].alias("at"), F.concat(done["text"], until, F.lit("<"), F.upper(span["kind"]), F.lit(">")).alias("text")),
        ).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    rest = F.aggregate(ordered, start, cover, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
