"""Finding personal data, and the terms around it that would give it away.

Four kinds of identifiers are found by pattern. Removing them is not always enough: a name
or place that occurs in hardly any document but those with a phone number still reveals it.
From co-occurrence in whole documents, each term that shares one with an identifier gets a
disclosure: the share of the identifier's information content that seeing the term provides.
Terms above a threshold are marked wherever they occur, and ``redacted`` replaces both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_analytics.llm.storage import stored
from audience_analytics.llm.text import filled

# Identifier patterns by kind, in the order in which spans are listed. Quantifiers never give
# back what they took, and a run of characters is only tried from its start (or from the end
# of the match before it, \G), so that long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
# A text without this string has no match, which is quicker to see.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}

# A run of letters and combining marks.
TERM = r"[\p{L}\p{M}]++"
# Share of an identifier's information content from which a term reveals it.
DISCLOSURE = 0.8
# Rows of 64 bits in the table that rules out most other terms. It is sent to every executor.
FILTER_ROWS = 1 << 18


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out once, however often it is used.

    Spark repeats an expression at each of its uses within functions on arrays.
    """
    return F.transform(F.array(value), use)[0]


def prefix_sums(values: Column) -> Column:
    """For each element the sum of those before it, in blocks so that long arrays stay cheap."""

    def sums(block: Column) -> Column:
        return F.aggregate(
            block, F.array(F.lit(0)), lambda done, value: F.concat(done, F.array(F.element_at(done, -1) + value))
        )

    def joined(blocks: Column) -> Column:
        offsets = sums(F.transform(blocks, lambda block: F.element_at(block, -1)))
        before = F.zip_with(
            blocks,
            F.slice(offsets, F.lit(1), F.size(blocks)),
            lambda block, offset: F.transform(F.slice(block, F.lit(1), F.size(block) - 1), lambda value: value + offset),
        )
        return F.flatten(before)

    starts = F.sequence(F.lit(0), F.size(values) - 1, F.lit(256))
    blocks = F.transform(starts, lambda start: sums(F.slice(values, start + 1, F.lit(256))))
    return F.when(F.size(values) > 0, bound(blocks, joined)).otherwise(F.array().cast("array<int>"))


def located(text: Column, pattern: Column) -> Column:
    """All matches of a pattern as (start, end, value), in code points, end exclusive."""

    def placed(values: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.char_length)
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: gap + F.char_length(value))
        ends = bound(steps, lambda steps: F.zip_with(prefix_sums(steps), steps, lambda before, step: before + step))
        return F.zip_with(
            ends,
            values,
            lambda end, value: F.struct((end - F.char_length(value)).alias("start"), end.alias("end"), value.alias("value")),
        )

    return bound(F.regexp_extract_all(text, pattern, F.lit(0)), placed)


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right is doubled."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, at: F.when(at % 2 == 0, digit.cast("int")).otherwise(digit.cast("int") * 2 - F.when(digit >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's pattern is one: value ranges, digit counts, check digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.char_length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def identifiers(text: Column, kind: str) -> Column:
    """Valid identifiers of a kind as (kind, start, end, value), where kind is its position."""
    found = F.filter(located(text, F.lit(PATTERNS[kind])), lambda match: is_valid(kind, match["value"]))
    marked = F.transform(found, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"], m["end"], m["value"]))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>")
    return F.when(text.contains(NEEDED.get(kind, "")) & text.rlike(PATTERNS[kind]), marked).otherwise(none)


def revealing_terms(texts: DataFrame) -> DataFrame:
    """The distinct terms, in lower case, that reveal an identifier of (key, text, found) rows.

    One more document than counted is taken to hold the term without the identifier, so that
    a rare term needs a large corpus to be evidence.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), F.lower))
    entities = F.array_distinct(F.transform("found", lambda span: F.concat_ws(":", span["kind"], span["value"])))
    holders = stored(texts.where(F.size("found") > 0).select("key", entities.alias("entities"), words.alias("words")), "texts-with-identifiers")
    # Identifiers that occur in the same texts are revealed by the same terms, and count as one.
    places = holders.select("key", F.explode("entities").alias("entity")).groupBy("entity", "key").agg(F.count(F.lit(1)).alias("copies"))
    entity_docs = places.groupBy("entity").agg(
        F.struct(F.sum("copies").alias("docs"), F.min("key"), F.sum(F.xxhash64("key").cast("decimal(20,0)"))).alias("occurring")
    )
    occurring = places.join(entity_docs, "entity").select("key", "occurring").distinct()
    pairs = (
        holders.join(occurring, "key")
        .select("occurring", F.explode("words").alias("term"))
        .groupBy("occurring", "term")
        .agg(F.count(F.lit(1)).alias("pair_docs"))
    )
    term_docs = texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_docs"))
    total = texts.agg(F.count(F.lit(1)).alias("docs"))
    information = F.log(F.col("docs") / F.col("occurring.docs"))
    gained = information + F.log(F.col("pair_docs") / (F.col("term_docs") + 1))
    revealing = pairs.join(term_docs, "term").join(F.broadcast(total)).where(gained >= information * DISCLOSURE)
    return revealing.select("term").distinct()


def perhaps_among(words: DataFrame, terms: DataFrame) -> DataFrame:
    """The rows whose ``word``, in lower case, may be one of the terms; none of the terms is missed.

    Each term sets one bit of a table of at most ``FILTER_ROWS`` rows, however many terms there
    are. More terms let more other words pass, so the result still has to be joined.
    """

    def placed(df: DataFrame, term: Column) -> DataFrame:
        place = F.pmod(F.xxhash64(term), F.lit(FILTER_ROWS * 64))
        return df.withColumn("bit", (place % 64).cast("int")).withColumn("row", F.floor(place / 64))

    table = placed(terms, F.col("term")).groupBy("row").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    met = placed(words, F.lower("word")).join(F.broadcast(table), "row")
    return met.where(F.getbit("bits", F.col("bit")) == 1).select(*words.columns)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find identifiers and revealing terms in the whole text of every row.

    Returns ``<id_col>``, ``text`` and ``spans``, an array of (kind, start, end) ordered by kind
    (position in ``KINDS``) and start, in code points with the end exclusive. Null and empty
    texts have no spans. IDs may be null or repeated, as spans follow from the text alone; every
    input row gives one row; other columns are ignored; an empty table gives an empty result.

    A term that reveals an identifier anywhere is marked in all texts, except within an
    identifier. Document counts cover the whole corpus; each task sends one row per distinct term.
    """
    texts = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))
    found = F.concat(*[identifiers(F.col("text"), kind) for kind in PATTERNS])
    texts = texts.select("id", "text", F.unhex(F.md5("text")).alias("key"), found.alias("found"))
    revealing = stored(revealing_terms(texts), "revealing-terms")
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))
    terms = (
        perhaps_among(texts.select("key", F.explode(words).alias("word")), revealing)
        .join(revealing, F.lower("word") == F.col("term"))
        .groupBy(F.col("key").alias("term_key"))
        .agg(F.array_sort(F.collect_set("word")).alias("words"))
    )
    # Finding only the revealing words of a text is much quicker than placing all its words.
    whole = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.array_join("words", "|"), F.lit(r")(?![\p{L}\p{M}])"))
    kind = F.lit(KINDS.index("term")).alias("kind")

    def apart(term: Column) -> Column:
        return ~F.exists("found", lambda span: (span["start"] < term["end"]) & (term["start"] < span["end"]))

    base = F.transform("found", lambda s: F.struct(s["kind"], s["start"], s["end"]))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    marked = F.transform(F.filter(located(F.col("text"), whole), apart), lambda t: F.struct(kind, t["start"], t["end"]))
    return texts.join(terms, F.col("key") == F.col("term_key"), "left").select(
        F.col("id").alias(id_col), "text", F.concat(base, F.when(F.col("words").isNotNull(), marked).otherwise(none)).alias("spans")
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    in_order = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        label = F.element_at(names, span["kind"] + 1)
        begins = span["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(begins, F.concat(done["text"], before, label)).otherwise(done["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(in_order, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))))
