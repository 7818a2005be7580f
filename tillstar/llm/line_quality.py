"""Quality rules on text: word statistics and lines that a host repeats.

A page's menu, notice or footer stands in many documents of its host.
Normalised lines are hashed, the distinct documents of each host that hold a
line are counted, and lines above the limit are removed.  A document that has
lost most of its text with them is rejected, and so is one that fails the
base rules on length and repetition.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.staging import read, staged

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A line is boilerplate in a host when more than this many of its documents hold it ...
LINE_DOCUMENTS = 20
# ... and these are also more than this share of the host's documents.
LINE_SHARE = 0.001
# A document is depleted when boilerplate lines held more than this share of its letters.
MAX_REMOVED = 0.5


def split_words(text: Column) -> Column:
    """The runs of non-blank characters (blank: space and \\x09 to \\x0D)."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def count_repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text.

    Each window becomes its whole 64-bit hash and its position.  After
    sorting, equal windows are neighbours, so the work is that of sorting,
    however long the text is.
    """
    windows = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                           i.cast("bigint").alias("at"))))

    def repeated(s: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(s) - 2),
                         lambda i: F.get(s, i).hash == F.get(s, i + 1).hash)
        both = F.flatten(F.transform(first, lambda i: F.array(F.get(s, i).at, F.get(s, i + 1).at)))
        return F.sort_array(F.array_distinct(both))

    def covered(starts: Column) -> Column:
        # A window adds the words that the window before it has not covered.
        zero = F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(
            starts, zero,
            lambda a, x: F.struct(x.alias("last"), (a.n + F.least(F.lit(3), x - a.last)).alias("n")),
            lambda a: a.n)

    # A transform over a one-element array names a value, so that it is computed once.
    found = F.transform(F.array(windows), lambda s: covered(repeated(s)))
    return F.when(F.size(words) < 4, F.lit(0).cast("bigint")).otherwise(F.get(found, F.lit(0)))


def normal_line(line: Column) -> Column:
    """A line as it is compared: trimmed, in lower case, with single blanks."""
    return F.lower(F.regexp_replace(F.btrim(line, F.lit(BLANKS)), r"[\x20\x09-\x0D]+", " "))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Per document: ``host``, base statistics and ``lines`` (hash, letters) with a word.

    A null text counts as empty and a null ``source`` is a host of its own.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents.select("doc_id", F.col("source").alias("host"), text.alias("text"))
    docs = docs.select(
        "doc_id", "host", "text", split_words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"),
                 lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("rows"))
    docs = docs.withColumn("n_words", F.size("words").cast("bigint"))
    normal = F.transform("rows", normal_line)
    return docs.select(
        "doc_id", "host", "n_words",
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("bigint")
        .alias("n_symbols"),
        (F.size("rows") - F.size(F.array_distinct("rows"))).cast("bigint").alias("n_dup_lines"),
        count_repeated_words(F.col("words")).alias("n_repeat_words"),
        F.transform(normal, lambda x: F.struct(
            F.xxhash64(x).alias("line"), F.length(x).alias("letters"))).alias("lines"))


def frequent_lines(stats: DataFrame, min_documents: int = LINE_DOCUMENTS,
                   min_share: float = LINE_SHARE) -> DataFrame:
    """``(host, line, n_documents)`` of the lines above both limits of their host.

    Each document counts once per line, and counts are combined before the
    shuffle, so a line that a third of all documents hold costs one row per task.
    """
    host = F.coalesce(F.xxhash64("host"), F.lit(0)).alias("host")
    once = stats.select(host, F.col("host").isNull().alias("no_host"),
                        F.explode(F.array_distinct("lines.line")).alias("line"))
    counts = (once.groupBy("host", "no_host", "line").agg(F.count(F.lit(1)).alias("n_documents"))
              .where(F.col("n_documents") > min_documents))
    sizes = stats.select(host, F.col("host").isNull().alias("no_host")).groupBy(
        "host", "no_host").agg(F.count(F.lit(1)).alias("n_host"))
    return (counts.join(sizes, ["host", "no_host"])
            .where(F.col("n_documents") > min_share * F.col("n_host"))
            .drop("n_host"))


def judge_lines(documents: DataFrame, min_documents: int = LINE_DOCUMENTS,
                min_share: float = LINE_SHARE, max_removed: float = MAX_REMOVED) -> DataFrame:
    """One row per document with its statistics, what boilerplate held, and the verdict.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, n_removed_lines, removed_letters.  Null
    and empty texts fail the base rules.  Each row is a document of its own
    and is judged by its own text, whether its id is null, repeated or neither.
    """
    # Numbers of rows stay as they are once written.
    stats = staged(text_statistics(documents).withColumn(
        "row", F.monotonically_increasing_id()), "line-quality")
    return _judged(stats, min_documents, min_share, max_removed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_lines", "removed_letters")


def _judged(stats: DataFrame, min_documents: int, min_share: float, max_removed: float) -> DataFrame:
    """The numbered rows of ``stats`` with the verdict and ``removed``, the hashes of their frequent lines."""
    frequent = frequent_lines(stats, min_documents, min_share)
    lines = stats.select("row", F.coalesce(F.xxhash64("host"), F.lit(0)).alias("host"),
                         F.col("host").isNull().alias("no_host"), F.inline("lines"))
    removed = (lines.join(frequent, ["host", "no_host", "line"])
               .groupBy("row").agg(F.count(F.lit(1)).alias("n_removed_lines"),
                                   F.sum("letters").alias("removed_letters"),
                                   F.collect_set("line").alias("removed")))
    letters = F.aggregate("lines", F.lit(0).cast("bigint"), lambda a, x: a + x.letters)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        stats.withColumn("letters", letters).drop("lines", "host")
        .join(removed, "row", "left")
        .na.fill(0, ["n_removed_lines", "removed_letters"])
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed")
                    & (F.col("removed_letters") <= max_removed * F.col("letters")))
    )


def without_frequent_lines(documents: DataFrame, min_documents: int = LINE_DOCUMENTS,
                           min_share: float = LINE_SHARE, max_removed: float = MAX_REMOVED) -> DataFrame:
    """The kept documents, with all their columns, and no frequent line of their host in ``text``.

    The other lines stay as they are, those without a word too.
    """
    # All columns travel in one struct, so none can clash with those of the verdict.
    rows = staged(documents.select(F.monotonically_increasing_id().alias("row"),
                                   F.struct("*").alias("document")), "line-quality-documents")
    stats = staged(text_statistics(rows.select(
        F.col("row").alias("doc_id"), "document.source", "document.text")).withColumnRenamed(
        "doc_id", "row"), "line-quality")
    kept = _judged(stats, min_documents, min_share, max_removed).where("kept").select("row", "removed")
    text = F.col("document.text")
    lines = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("removed", F.xxhash64(normal_line(x))))
    return rows.join(kept, "row").select(F.col("document").withField("text", F.when(
        F.col("removed").isNull(), text).otherwise(F.array_join(lines, "\n"))).alias("document")).select("document.*")


def document_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the corpus by the base rules and its host's repeated lines."""
    return judge_lines(read(spark, root, "documents"))
