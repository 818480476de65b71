"""Quality rules for documents: word statistics and cross-document line frequency.

Lines that stand in many different documents of one host are boilerplate.
They are removed, and a document that has little else is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.common import WORD, bind, read_documents
from tillpoint.sources.sinks import materialize

MIN_WORDS = 20  # in a document, and in what is left of it
REPEAT_WINDOW = 8  # words
MAX_REPEATED = 30  # percent of the words in repeated windows
MAX_DOCUMENTS = 20  # of one host that may share a line
MIN_LEFT = 30  # percent of the words that must be left without shared lines


def word_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", others: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: id, host, word statistics and the distinct normalised lines.

    ``n_repeat_words`` counts the words inside 8-word windows that occur more
    than once in the text.  NULL texts count as blank ones, with all counts 0.
    ``others`` names columns of ``docs`` to keep.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        hashed = F.array_distinct(F.transform(lines, lambda line: F.xxhash64(_normalised(line))))
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), hashed.alias("lines"))

    return (
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("host"),
            *others,
            F.xxhash64(text).alias("text_hash"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            bind(words, counts).alias("words"),
            bind(lines, of_lines).alias("by_line"),
        )
        .select("id", "host", *others, "text_hash", "words.*", "n_symbols", "by_line.*")
    )


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window that occurs at least twice, the first occurrence included."""
    last = F.size(words) - REPEAT_WINDOW

    def covered(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def starts(s: Column) -> Column:
            def same(x: Column, i: Column) -> Column:
                return F.coalesce(F.get(s, i)["hash"] == x["hash"], F.lit(False))

            twins = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.sort_array(F.transform(twins, lambda x: x["at"]))

        def total(at: Column) -> Column:
            gaps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)).cast("long"))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

        repeated = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeated, bind(bind(ordered, starts), total)).otherwise(F.lit(0).cast("long"))

    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, REPEAT_WINDOW)))
    return F.when(last > 0, bind(windows, covered)).otherwise(F.lit(0).cast("long"))


def _normalised(line: Column) -> Column:
    """Lower case, digits as 0, single spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"[\x20\x09-\x0D]+", " "))


def without_lines(text: Column, shared: Column) -> Column:
    """``text`` without the lines whose normalised form has a hash in ``shared``; NULL removes none."""
    left = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(shared, F.xxhash64(_normalised(line))))
    return F.when(shared.isNull(), text).otherwise(F.array_join(left, "\n"))


def judge_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Word statistics of each document with ``text``, ``base_failed``, ``shared_words`` and ``kept``.

    ``text`` is what is left of the document without the lines that more than
    MAX_DOCUMENTS different texts of its host contain, and ``shared_words`` counts
    the words removed; copies of a text count once, since whole copies are for
    deduplication.  A document is kept if it passes the base rules and enough of it
    is left.  A NULL host is a host of its own; NULL texts stay NULL.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(source_column).alias("host"))
    names = {"id_column": "id", "text_column": "text", "source_column": "host"}
    lines = materialize(word_statistics(source, **names).select("id", "host", "text_hash", F.explode("lines").alias("line")), "lines")
    # Counting starts before the shuffle.
    frequent = lines.groupBy(F.col("host").alias("on_host"), F.col("line").alias("often")).agg(F.countDistinct("text_hash").alias("texts"))
    same = F.col("host").eqNullSafe(F.col("on_host")) & (F.col("line") == F.col("often"))
    found = lines.join(frequent.where(F.col("texts") > MAX_DOCUMENTS), same)
    found = found.groupBy(F.col("id").alias("of_id"), F.col("host").alias("of_host"), F.col("text_hash").alias("of_text"))
    shared = materialize(found.agg(F.collect_set("line").alias("shared")), "shared-lines")
    own = F.col("id").eqNullSafe(F.col("of_id")) & F.col("host").eqNullSafe(F.col("of_host"))
    own &= F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("of_text")
    # Shared lines grow with the corpus, so they are never broadcast.
    left = source.join(shared.hint("merge"), own, "left").withColumn("left", without_lines(F.col("text"), F.col("shared")))
    left = left.withColumn("n_left", F.when(F.col("shared").isNotNull(), F.size(F.regexp_extract_all("left", F.lit(WORD), F.lit(0)))))
    judged = word_statistics(left, **names, others=("left", "n_left")).withColumn("n_left", F.coalesce("n_left", "n_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    enough = (F.col("n_left") >= MIN_WORDS) & (100 * F.col("n_left") >= MIN_LEFT * F.col("n_words"))
    return (
        judged.withColumn("shared_words", F.col("n_words") - F.col("n_left"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & enough)
        .withColumnRenamed("left", "text")
        .drop("lines", "text_hash", "host", "n_left")
    )


def line_quality(spark, data_dir):
    """The documents without lines that many share, and which of them pass the word rules and have enough text left."""
    judged = judge_lines(read_documents(spark, data_dir))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "shared_words", "text"
    )
