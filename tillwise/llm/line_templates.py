"""Boilerplate lines, recognised by templates that recur across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.scratch import saved

BLANKS = " \t\r\f\x0b"
FIELD = "<*>"
#: Letters of scripts that put no spaces between words; two of them count as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def masked(words: Column) -> Column:
    """Words of a line; those with a digit are variable fields."""
    return F.transform(words, lambda w: F.when(w.rlike("[0-9]"), FIELD).otherwise(w))


def wording(line: Column, similarity: float) -> Column:
    """Hash of a line without its words with digits, or of the whole line if too few others are left."""
    numbers = r"[^ 0-9]*+[0-9][^ ]*+"
    few = F.regexp_count(line, F.lit(numbers)) <= (1 - similarity) * word_count(line)
    return F.when(line.rlike("[0-9]") & few, F.xxhash64(F.regexp_replace(line, numbers, FIELD))).otherwise(F.xxhash64(line))


def word_count(line: Column) -> Column:
    """Number of words between single spaces, without splitting the line."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 5, min_words: int = 5,
                         depth: int = 3, min_share: float = 0.2, similarity: float = 0.8, long_words: int = 50, long_docs: int = 2,
                         short_docs: int = 50) -> DataFrame:
    """``docs`` without the lines whose template recurs, and the numbers of those lines in ``dropped_lines``.

    A tree of fixed depth files each line of ``min_words`` or more words by its word count and
    its first ``depth`` words. Within a leaf a word is fixed at its place if ``min_share`` of
    the lines have it there; all other words are variable fields. A line follows the
    template of its fixed words if they make up ``similarity`` of it, otherwise it stands for
    itself. Templates that occur in ``min_docs`` unrelated documents are dropped everywhere but
    in the document with the smallest id, so no wording is lost. For lines of ``long_words`` or
    more words ``long_docs`` documents are enough, since passages of that length do not recur by chance.

    Long lines are also compared outside the tree, by all their words without digits.
    Shorter lines than ``min_words`` are compared in the same way and need ``short_docs``
    documents, since headings and the like recur by chance. Lines in scripts without spaces
    are treated likewise, with the limit for their length. Lines without any letter, such as
    brackets and rules, give a text its form and stay.

    Copies of a document are not unrelated: documents count as one if their other lines
    have the same smallest hash. Whole copies thus stay for document-level deduplication.
    Null texts stay null; a text may become empty, but no row is dropped. Repeated
    rows are treated alike. A former column ``dropped_lines`` is replaced.
    """
    text, key = F.col(text_col), ["id", "text_hash"]
    hashes = F.transform(F.filter("lines", lambda x: F.btrim(x, F.lit(BLANKS)) != ""), lambda x: F.xxhash64(x))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("lines"))
    # The two smallest hashes are found before the lines are spread: beside a generator they would be found again for every line.
    texts = texts.withColumn("hashes", hashes).withColumn("low", F.array_min("hashes"))
    texts = texts.withColumn("next", F.array_min(F.array_remove("hashes", F.col("low"))))
    lines = texts.select(*key, "low", "next", F.posexplode("lines").alias("line_no", "line"))
    first_words = masked(F.slice(F.split("line", " ", depth + 1), 1, depth))
    unspaced = F.when(F.octet_length("line") > F.char_length("line"), F.regexp_count("line", F.lit(UNSPACED)) / 2).otherwise(0)
    lines = lines.filter(F.col("line").rlike(r"\p{L}") | ((word_count(F.col("line")) >= min_words) & (F.btrim("line", F.lit(BLANKS)) != "")))
    lines = lines.withColumn("unspaced", unspaced)
    has_words = word_count(F.col("line")) >= min_words
    # Indentation counts as words in a leaf, but does not make a line long.
    may_be_long = word_count(F.col("line")) + F.col("unspaced") >= long_words
    is_long = F.when(may_be_long, F.regexp_count("line", F.lit(f"[^{BLANKS}]+")) + F.col("unspaced") >= long_words)
    least = F.when(is_long, long_docs).when(F.col("unspaced") >= min_words, min_docs).when(~has_words, short_docs)
    lines = lines.withColumn("least", least).select(
        *key, "line_no", F.when(has_words, F.col("line")).alias("line"), F.when(has_words, F.xxhash64(word_count(F.col("line")), first_words)).alias("leaf"),
        "least", F.when(F.col("least").isNotNull(), wording(F.col("line"), similarity)).alias("wording"),
        F.when(F.xxhash64("line") == F.col("low"), F.coalesce("next", "low")).otherwise(F.col("low")).alias("family"))

    lines = saved(lines, "lines")
    leaves = lines.filter("leaf IS NOT NULL").groupBy("leaf", "family").agg(F.count(F.lit(1)).alias("n")).groupBy("leaf").agg(
        F.count(F.lit(1)).alias("families"), F.sum("n").alias("leaf_lines")).filter(F.col("families") >= min_docs)
    filed = saved(lines.drop("least", "wording").join(saved(leaves.select("leaf", "leaf_lines"), "line-leaves"), "leaf"), "lines")

    words = filed.select("leaf", "leaf_lines", F.posexplode(masked(F.split("line", " "))).alias("place", "word"))
    counted = words.groupBy("leaf", "place", "word").agg(F.count(F.lit(1)).alias("n"), F.max("leaf_lines").alias("leaf_lines"))
    common = F.when(F.col("n") >= min_share * F.col("leaf_lines"), F.col("word"))
    places = counted.groupBy("leaf", "place").agg(F.collect_list(common).alias("fixed"))
    fixed = saved(places.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("place", "fixed"))).alias("places")).select(
        "leaf", F.col("places.fixed").alias("fixed")), "line-words")

    pattern = F.transform(masked(F.split("line", " ")), lambda w, k: F.when(F.array_contains(F.get("fixed", k), w), w).otherwise(FIELD))
    follows = F.size(F.filter("pattern", lambda w: w != FIELD)) >= similarity * F.size("pattern")
    placed = saved(filed.join(fixed, "leaf").withColumn("pattern", pattern).select(
        *key, "line_no", "family", F.lit(min_docs).alias("least"), F.when(follows, F.xxhash64("pattern")).otherwise(F.xxhash64("line")).alias("template")), "line-templates")
    # Wordings are compared by hash alone, so their lines are not moved.
    placed = placed.unionByName(lines.filter("wording IS NOT NULL").select(*key, "line_no", "family", "least", F.col("wording").alias("template")))

    recurring = placed.groupBy("template", "family").agg(F.min(F.struct(*key)).alias("first"), F.min("least").alias("least")).groupBy("template").agg(
        F.count(F.lit(1)).alias("families"), F.min("first").alias("first"), F.min("least").alias("least")).filter("families >= least")
    dropped = placed.join(saved(recurring.select("template", "first"), "line-templates"), "template").filter(~F.struct(*key).eqNullSafe(F.col("first")))
    dropped = dropped.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash")).agg(F.array_sort(F.collect_set("line_no")).alias("_dropped"))

    joined = docs.drop("dropped_lines").join(dropped, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_text_hash")), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, k: ~F.array_contains("_dropped", k)), "\n")
    columns = [F.when(F.col("_dropped").isNull(), text).otherwise(kept).alias(text_col) if c == text_col else F.col(c) for c in docs.columns if c != "dropped_lines"]
    return joined.select(*columns, F.coalesce("_dropped", F.array().cast("array<int>")).alias("dropped_lines"))
