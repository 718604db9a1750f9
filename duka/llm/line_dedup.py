"""Find lines that repeat an earlier line, exactly or but for one word, and drop them.

Edits are counted in words: one may be added, removed or replaced.  Two lines are that
close if they become equal by deleting at most one word from each, so each line emits a
hashed key for every way of deleting one word, and equal keys meet.  Only the earliest
line of each key goes on as a partner, so a key shared by very many lines makes no pairs.
Every pair is then checked word by word.

Deleting every word of every line would be wasteful, because nearly all lines have no
close partner.  One edit leaves the beginning or the end of a line as it was, so only
lines that share a beginning or an end with another one emit their deletions, and only
for the part that may differ.

Everything runs as DataFrame operations.  Texts are split into lines once; from then on
lines are hashes and positions, and only those that may have a close partner are looked
up in their texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duka.operators.durable import freeze
from duka.sources.tables import read_table

_LINES = 1 << 31  # positions in one document
_NO_KEY = 1 << 62


def _has_text(line: Column) -> Column:
    return line.rlike(r"\S")


def _number_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``_document``, a number that orders documents by key and tells apart those that share one.

    Rows that are equal in key and text have the same number.  Null keys come last, and
    keys that aren't whole numbers in a fixed order of their own.
    """
    own = F.xxhash64(text)
    place = F.col(key).cast("bigint") if isinstance(docs.schema[key].dataType, T.IntegralType) else F.when(F.col(key).isNotNull(), F.xxhash64(key))
    place = F.coalesce(place, F.lit(_NO_KEY) + F.shiftrightunsigned(own, 2)).cast("decimal(19,0)")
    number = place * F.lit(_LINES).cast("decimal(10,0)") + F.pmod(own, F.lit(_LINES)).cast("decimal(10,0)")
    return docs.withColumn("_document", number.cast("decimal(30,0)"))


def _line_of(at: Column) -> Column:
    return F.pmod(at, F.lit(_LINES).cast("decimal(10,0)"))


def _document_of(at: Column) -> Column:
    return ((at - _line_of(at)) / F.lit(_LINES).cast("decimal(10,0)")).cast("decimal(30,0)")


def _lines(docs: DataFrame, text: str, min_words: int) -> DataFrame:
    """(_document, line_no, at, h, g, parts) of lines that aren't blank.

    h and g identify a line's text, at orders lines over all documents, and parts are the
    hashes of its beginning and end if it is long enough to be compared but for one word.
    """
    lines = docs.select("_document", F.posexplode(F.split(text, "\n")).alias("line_no", "line")).filter(_has_text(F.col("line")))
    lines = lines.withColumn("words", F.char_length("line") - F.char_length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    at = (F.col("_document") * F.lit(_LINES).cast("decimal(10,0)") + F.col("line_no")).cast("decimal(38,0)")
    return lines.select(
        "_document", "line_no", at.alias("at"), F.xxhash64("line").alias("h"), F.hash("line").alias("g"),
        F.when(F.col("words") >= min_words, _part_keys()).alias("parts"),
    )


def _shared_words(words: Column) -> Column:
    """How many words at the beginning, and at the end, to compare: under half, and nearly always the same for n and n - 1."""
    return F.when(words < 9, F.floor((words - 1) / 2)).otherwise(4 * F.floor((words - 1) / 8)).cast("int")


def _part_keys() -> Column:
    """Hashes of a line's beginning and end, in the lengths that it and lines one word shorter use."""
    own, shorter = _shared_words(F.col("words")), _shared_words(F.col("words") - 1)
    keys = []
    for n, wanted in ((own, own > 0), (shorter, (shorter > 0) & (shorter != own))):
        for begins in (True, False):
            part = F.call_function("substring_index", F.col("line"), F.lit(" "), n if begins else -n)
            hashed = F.xxhash64(F.lit(begins), n, part)
            keys.append(F.when(wanted, F.struct(F.lit(begins).alias("begins"), n.alias("n"), hashed.alias("part"))))
    return F.filter(F.array(*keys), lambda k: k.isNotNull())


def _deletions() -> Column:
    """One key for each word that may differ: the hash of the line without it.

    The hash adds up those of all runs of three words, so leaving one word out changes a
    few terms only and a line of n words costs n steps.  Each term has 40 bits to keep
    the sum in range.
    """
    term = lambda *words: F.shiftrightunsigned(F.xxhash64(*words), 24)
    word = lambda i: F.get("padded", i)
    total = F.aggregate(F.sequence(F.lit(0), F.col("words") + 1), F.lit(0).cast("bigint"), lambda t, i: t + term(word(i), word(i + 1), word(i + 2)))

    def without(total: Column, i: Column) -> Column:  # i counts from 0 in the line, whose words start at 2 in padded
        a, b, c, d, e = (word(i + k) for k in range(5))
        return total - term(a, b, c) - term(b, c, d) - term(c, d, e) + term(a, b, d) + term(b, d, e)

    places = F.filter(
        F.sequence(F.lit(0), F.col("words") - 1),
        lambda i: (F.col("same_begin") & (i >= F.col("n"))) | (F.col("same_end") & (i < F.col("words") - F.col("n"))),
    )
    one = F.transform(F.array(total), lambda t: F.transform(places, lambda i: F.struct(i.alias("i"), without(t, i).alias("sum"))))[0]
    replaced = F.transform(one, lambda x: F.struct(F.lit("replaced").alias("role"), F.xxhash64(F.col("words") - 1, x["sum"], x["i"]).alias("variant")))
    longer = F.transform(one, lambda x: F.struct(F.lit("longer").alias("role"), F.xxhash64(F.col("words") - 1, x["sum"]).alias("variant")))
    shorter = F.array(F.struct(F.lit("shorter").alias("role"), F.xxhash64(F.col("words"), total).alias("variant")))
    return F.concat(replaced, longer, shorter)


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words become equal by changing, adding or removing one word."""
    place = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")  # of the first difference, from 1
    after = lambda words, i: F.slice(words, i, F.greatest(F.size(words) - i + 1, F.lit(0)))
    longer = F.size(a) - F.size(b)
    return (
        F.when(place == 0, True)
        .when(longer == 0, after(a, place + 1) == after(b, place + 1))
        .when(longer == 1, after(a, place + 1) == after(b, place))
        .when(longer == -1, after(a, place) == after(b, place + 1))
        .otherwise(False)
    )


def _look_up(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` lines, each at its position ``first``, with their texts as ``line``."""
    own = wanted.withColumn("line_no", _line_of(F.col("first")).cast("int"))
    own = own.groupBy(_document_of(F.col("first")).alias("_document")).agg(F.collect_list(F.struct(*wanted.columns, "line_no")).alias("wanted"))
    found = lambda lines: F.transform("wanted", lambda w: F.struct(w.alias("w"), F.get(lines, w["line_no"]).alias("line")))
    # The one-element array keeps the text from being split again for each line.
    looked = F.transform(F.array(F.split(F.col(text), "\n")), found)[0]
    lines = docs.select("_document", text).join(own, "_document").select(F.explode(looked).alias("x"))
    return lines.select(*[F.col(f"x.w.{c}") for c in wanted.columns], "x.line").dropDuplicates(["first"])


def _near_lines(docs: DataFrame, text: str, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """(first, partner): distinct lines, by first position, and the earliest line before them one edit away."""
    parts = lines.filter("parts IS NOT NULL").select("h", "g", F.explode("parts").alias("k")).select("h", "g", "k.*")
    shared = parts.groupBy("part").agg(F.min("h").alias("low"), F.max("h").alias("high")).filter("low <> high").select("part")
    likely = parts.join(shared, "part").groupBy("h", "g").agg(
        F.max("begins").alias("same_begin"), F.max(~F.col("begins")).alias("same_end"), F.min("n").alias("n")
    )
    likely = freeze(likely.join(firsts.select("h", "g", "first"), ["h", "g"]).drop("h", "g"), "likely-lines")
    blank = F.array(F.lit(""), F.lit(""))
    words = F.split("line", " ")
    near = _look_up(docs, text, likely).select("first", F.size(words).alias("words"), "same_begin", "same_end", "n", F.concat(blank, words, blank).alias("padded"))
    near = freeze(near, "likely-texts")

    variants = freeze(near.select("first", F.explode(_deletions()).alias("v")).select("first", "v.*"), "deletions")
    least = lambda role: F.min(F.when(F.col("role") == role, F.col("first")))
    met = variants.groupBy("variant").agg(
        least("replaced").alias("replaced"), least("longer").alias("longer"), least("shorter").alias("shorter"),
        F.min("first").alias("low"), F.max("first").alias("high"),
    ).filter("low <> high")
    partner = F.when(F.col("role") == "replaced", F.col("replaced")).when(F.col("role") == "longer", F.col("shorter")).otherwise(F.col("longer"))
    pairs = variants.join(met, "variant").select("first", partner.alias("partner")).filter("partner < first").distinct()
    texts = near.select("first", "padded")
    other = texts.select(F.col("first").alias("partner"), F.col("padded").alias("other"))
    checked = pairs.join(texts, "first").join(other, "partner").filter(_one_edit_apart(F.col("padded"), F.col("other")))
    return checked.groupBy("first").agg(F.min("partner").alias("partner"))


def _repeats(docs: DataFrame, text: str, lines: DataFrame) -> DataFrame:
    """(_document, line_no, origin, exact) of lines that repeat the earlier one at ``origin``."""
    firsts = freeze(lines.groupBy("h", "g").agg(F.min("at").alias("first"), F.count("*").alias("copies")), "first-lines")
    near = _near_lines(docs, text, lines, firsts)
    origins = firsts.join(near, "first", "left").filter("copies > 1 OR partner IS NOT NULL")
    origins = freeze(origins.select("h", "g", F.coalesce("partner", "first").alias("origin"), F.col("partner").isNull().alias("exact")), "origins")
    found = lines.select("_document", "line_no", "h", "g", "at").join(origins, ["h", "g"]).filter("at > origin")
    return found.select("_document", "line_no", "origin", "exact")


def find_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 8) -> DataFrame:
    """One row per line that repeats an earlier one: key, line_no, first_key, first_line_no, exact.

    Earlier means in a document with a smaller key, or further up in the same one; lines
    count from 0.  first_key and first_line_no name the earliest line that is equal or one
    word apart, whether or not that line repeats yet another.  Lines of fewer than
    ``min_words`` words say too little to be compared but for one word, so they repeat only
    equal lines.  Blank lines never count as repeated.  Words are what single spaces separate.

    Null texts have no lines.  Documents with a null key come last.  Documents that share a
    key are told apart by their texts; those equal in both count as one.
    """
    docs = _number_documents(docs.select(key, text), key, text)
    found = _repeats(docs, text, freeze(_lines(docs, text, max(3, min_words)), "lines"))
    keys = docs.select("_document", key).dropDuplicates(["_document"])
    firsts = keys.select(F.col("_document").alias("_first"), F.col(key).alias("first_key"))
    found = found.join(keys, "_document").withColumn("_first", _document_of(F.col("origin"))).join(firsts, "_first")
    return found.select(key, "line_no", "first_key", _line_of(F.col("origin")).cast("int").alias("first_line_no"), "exact")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 8) -> DataFrame:
    """The documents without lines that repeat an earlier one (see ``find_repeated_lines``).

    Columns stay as they are.  A document that loses lines and has only blank ones left is
    dropped, so a copy disappears whole; one that had no text before stays.  Of rows that
    are equal in key and text, one stays.
    """
    numbered = _number_documents(docs, key, text)
    lines = freeze(_lines(numbered, text, max(3, min_words)), "lines")
    gone = _repeats(numbered.select("_document", text), text, lines).groupBy("_document").agg(F.collect_set("line_no").alias("_gone"))
    joined = numbered.join(gone, "_document", "left")
    left = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("_gone", i))
    kept = joined.withColumn("_left", F.when(F.col("_gone").isNotNull(), left))
    kept = kept.filter(F.col("_left").isNull() | F.exists("_left", _has_text))
    kept = kept.withColumn(text, F.coalesce(F.array_join("_left", "\n"), F.col(text)))

    repeated = freeze(lines.groupBy("at").agg(F.count("*").alias("n")).filter("n > 1").select(_document_of(F.col("at")).alias("_document")).distinct(), "repeated-rows")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_document", "left_semi").dropDuplicates(["_document"])
        kept = kept.join(repeated, "_document", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def documents_without_repeats_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
