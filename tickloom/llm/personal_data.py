"""Personal data in texts: known formats, and identifiers found by their context.

Addresses, numbers and cards of known formats are the seeds. The words that stand
before seeds are patterns; a pattern is trusted as far as what follows it in the whole
corpus is personal data. Trusted patterns mark unknown identifiers, which in turn
support further patterns, for a few rounds. Built-in Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import saved
from tickloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
ROUNDS = 3
MIN_CONFIDENCE = 0.7
MIN_INSTANCES = 3
# Patterns have at most 40 characters; up to so many of them are broadcast.
MAX_BROADCAST_PATTERNS = 500_000

# A match starts at the first character of its run or right after the match before it,
# so long runs are read once.
_EMAIL_CHAR = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_EMAIL_CHAR})|\G){_EMAIL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    OTHER: r"(?<![\p{L}0-9_@.+-])[\p{L}_-]{0,12}[0-9][\p{L}0-9_-]{4,40}(?![\p{L}0-9_@-])",
}
# A text without this cannot hold the kind.
_HINTS = {"email": "@", "ip": ".", "phone": "+"}


def _is_valid(kind: Column, value: Column) -> Column:
    """The checks that a format's match must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    parts = F.split(value, r"\.")
    # Luhn: every second digit from the right is doubled, and its digits are summed.
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))).otherwise(d.cast("int")))
    luhn = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0
    small = F.forall(parts, lambda p: F.length(F.ltrim(F.regexp_replace(p, "^0+", ""))) <= 3) \
        & F.forall(parts, lambda p: F.right(p, F.lit(9)).cast("long") <= 255)
    return F.when(kind == "ip", small).when(kind == "card", n.between(16, 19) & luhn) \
        .when(kind == "phone", n.between(8, 15)).otherwise(True)


def _matches(texts: DataFrame) -> DataFrame:
    """Every match of every pattern in ``texts(doc_id, key, text)``, with place and context."""
    found = []
    for kind, pattern in PATTERNS.items():
        text = F.when(F.col("text").contains(_HINTS[kind]), F.col("text")) if kind in _HINTS else F.col("text")
        # The parts between matches give the places; only their ends are kept as context.
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(
            F.length(g).alias("size"), F.right(g, F.lit(40)).alias("tail")))
        found.append(F.struct(F.lit(kind).alias("kind"), gaps.alias("gaps"),
                              F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")))
    rows = texts.select("doc_id", "key", F.explode(F.array(*found)).alias("m")).where("size(m.values) > 0") \
        .select("doc_id", "key", "m.kind", F.posexplode(F.arrays_zip("m.gaps", "m.values")).alias("n", "pair")) \
        .where("pair.values is not null").dropDuplicates(["doc_id", "key", "kind", "n"])
    so_far = Window.partitionBy("doc_id", "key", "kind").orderBy("n")
    value = F.col("pair.values")
    return rows.withColumn("end", F.sum(F.col("pair.gaps.size") + F.length(value)).over(so_far)).select(
        "doc_id", "key", "kind", value.alias("value"), (F.col("end") - F.length(value)).alias("start"), "end",
        F.lower(F.regexp_extract("pair.gaps.tail", r"(\S*\p{L}\S*)\s*$", 1)).alias("before")) \
        .where(_is_valid(F.col("kind"), F.col("value")))


def trusted_patterns(texts: DataFrame, found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score the graph of patterns and instances; return the ``before`` words to trust.

    A pattern's confidence is the personal part of all that follows the word in the
    corpus. What follows a trusted pattern counts as personal in the next round, so it
    can win trust for patterns that no known format follows. Each different instance
    of a pattern counts once, however often it is copied.
    """
    pairs = saved(found.where("before != ''").groupBy("before", "value").agg(
        F.max((F.col("kind") != OTHER).cast("double")).alias("seed")), "pattern-pairs")
    pairs = pairs.join(pairs.groupBy("before").count().where(F.col("count") >= MIN_INSTANCES).select("before"), "before", "left_semi")
    # Only patterns that share instances with seeds, over a step for each round, can win trust.
    candidates = saved(pairs.where("seed > 0").select("before").distinct(), "patterns")
    for _ in range(rounds - 1):
        reached = pairs.join(candidates, "before", "left_semi").select("value").distinct()
        candidates = saved(pairs.join(reached, "value", "left_semi").select("before").distinct(), "patterns")
    if candidates.limit(MAX_BROADCAST_PATTERNS + 1).count() <= MAX_BROADCAST_PATTERNS:
        candidates = F.broadcast(candidates)
    words = F.split(F.lower("text"), r"\s+")
    followers = texts.select(F.explode(F.arrays_zip(words.alias("before"), F.slice(words, 2, 1 << 30).alias("next"))).alias("w")) \
        .select("w.before", "w.next").where("next is not null").join(candidates, "before") \
        .groupBy("before").agg(F.approx_count_distinct("next", 0.02).alias("followers"))
    graph = saved(pairs.join(followers, "before"), "pattern-graph")
    accepted = graph.where("seed > 0").select("value").distinct()
    for _ in range(rounds):
        marked = graph.join(accepted.withColumn("known", F.lit(1)), "value", "left")
        trusted = saved(marked.groupBy("before").agg(
            (F.count("known") / F.greatest(F.count(F.lit(1)), F.max("followers"))).alias("confidence"))
            .where(F.col("confidence") >= MIN_CONFIDENCE).select("before"), "trusted-patterns")
        accepted = graph.where("seed > 0").select("value").union(
            graph.join(trusted, "before", "left_semi").select("value")).distinct()
    return trusted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``docs(doc_id, text)``: ``doc_id, key, kind, start, end, value``.

    Places count characters. ``kind`` is one of ``KINDS``, or ``OTHER`` for identifiers
    that only their context gives away. ``key`` is a hash of the text, so rows of the
    same id with other texts stay apart. Null and empty texts have no rows, and rows
    repeated as a whole count once. Other columns are ignored.
    """
    texts = docs.where("text != ''").select("doc_id", F.xxhash64("text").alias("key"), "text")
    found = saved(_matches(texts), "identifiers")
    trusted = trusted_patterns(texts, found)
    known = found.where(F.col("kind") != OTHER)
    new = found.where(F.col("kind") == OTHER).join(trusted, "before", "left_semi")
    inside = known.select("doc_id", "key", F.col("start").alias("s"), F.col("end").alias("e"))
    new = new.join(inside, new.doc_id.eqNullSafe(inside.doc_id) & (new.key == inside.key)
                   & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")), "left_anti")
    columns = ["doc_id", "key", "kind", "start", "end", "value"]
    return known.select(columns).union(new.select(columns))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every row of ``documents``: counts, a digest of known formats, all spans."""
    docs = read_table(spark, base_dir, "documents")
    rank = F.array_position(F.array(*map(F.lit, (*KINDS, OTHER))), F.col("kind"))
    span = F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string"))
    by_document = find_personal_data(docs).groupBy("doc_id", "key").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in KINDS],
        F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", span.alias("span")))).alias("found"))
    base = F.filter("found", lambda x: x["rank"] <= len(KINDS))
    every = docs.select("doc_id", F.xxhash64("text").alias("key"))
    joined = every.join(by_document, every.doc_id.eqNullSafe(by_document.doc_id) & (every.key == by_document.key), "left")
    return joined.select(
        every.doc_id, *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce(F.array_join(base["span"], ","), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(F.array_join(F.col("found.span"), ","), F.lit("")).alias("spans"))
