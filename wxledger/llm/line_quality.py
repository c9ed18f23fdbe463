"""Quality rules: word statistics of each text, and lines that many documents share.

A line that occurs in many documents of one host is boilerplate: menus, cookie
notices, licence lines.  Such lines are removed, and a document of which little
is left is rejected.  Everything runs on Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.common import WHITE, WHITE_RUN, stored
from wxledger.session import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Buckets of marks (4 KiB each) up to which they are sent to all executors.
MAX_BUCKETS = 1 << 14


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE))


def _joined(runs: str, by: int) -> Column:
    """Hashes of runs of twice the length, from those of the run here and the one ``by`` words on."""
    return F.transform(runs, lambda run, i: F.xxhash64(run, F.get(runs, i + by)))


def _repeats(runs: str) -> Column:
    return F.size(F.array_distinct(runs)) < F.size(runs)


def _with_word_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Each array gets a projection of its own, which keeps it from being computed
    anew for every element that a later step looks up in it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = _trim(text)
    no_strings = F.array().cast("array<string>")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_trim(line)) > 0)
    step = docs.withColumns(
        {
            "_words": F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE_RUN)).otherwise(no_strings),
            "_lines": lines,
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        }
    )
    step = step.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_run1": F.transform("_words", lambda word: F.xxhash64(word)),
        }
    ).drop("_words")
    # The hash of the run of words from each position on, its length doubled each time.
    step = step.withColumn("_run2", _joined("_run1", 1)).drop("_run1")
    step = step.withColumn("_run4", F.slice(_joined("_run2", 2), 1, F.greatest(F.col("n_words") - 3, F.lit(0)).cast("int"))).drop("_run2")
    # Texts that repeat no four words repeat no eight.
    step = step.withColumn("_runs", F.when(_repeats("_run4"), _joined("_run4", 4))).drop("_run4")
    step = step.withColumn("_runs", F.slice("_runs", 1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)).cast("int")))
    # Only texts with a repeated run pay for sorting their runs.
    repeated = _repeats("_runs")
    pairs = F.array_sort(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    step = step.withColumn("_sorted", F.when(repeated, pairs)).drop("_runs")

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["run"] == b["run"], F.lit(False))

    twice = F.filter(
        "_sorted",
        lambda s, k: same(s, F.get("_sorted", k - 1)) | same(s, F.get("_sorted", k + 1)),
    )
    step = step.withColumn("_starts", F.array_sort(F.transform(twice, lambda s: s["at"]))).drop("_sorted")
    covered = F.aggregate(
        F.transform(
            "_starts",
            lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - at, F.lit(WINDOW))),
        ),
        F.lit(0),
        lambda total, n: total + n,
    )
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def _plain(line: Column) -> Column:
    """A line in lower case, each number as 0: "Page 3" and "page 14" are one line."""
    return F.lower(F.regexp_replace(_trim(line), "[0-9]+", "0"))


def _line_hashes() -> Column:
    """Hash and length of each distinct line."""
    plain = F.transform("_lines", _plain)
    return F.transform(
        F.array_distinct(plain), lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars"))
    )


def _without_lines(text: str, gone: str) -> Column:
    """The text without the lines whose hashes are in ``gone``; unchanged where that is null."""
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(gone, F.xxhash64(_plain(line))))
    return F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))


def _with_removed(measured: DataFrame, removed: DataFrame) -> DataFrame:
    """Join what is removed to its rows, so that texts which stay as they are don't move.

    A bitmap of one bit a row tells them apart.  Where it would be too large to send to
    all executors, all rows take part in the join.
    """
    bucket, bit = F.bitmap_bucket_number("_row"), F.bitmap_bit_position("_row")
    if removed.select(bucket).distinct().count() > MAX_BUCKETS:
        return measured.join(removed, "_row", "left")
    marks = removed.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    rows = measured.withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket", "left")
    touched = rows.filter(marked).drop("_bucket", "_bits").join(removed, "_row")
    return touched.unionByName(rows.filter(~marked).drop("_bucket", "_bits"), allowMissingColumns=True)


def quality_verdicts(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_share: float = 0.05,
    min_documents: int = 20,
    max_boilerplate: float = 0.8,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Judge each document and remove its boilerplate lines.

    Returns doc_id, statistics of the text as given, base_failed, kept, and text: what
    remains without the removed lines, also of documents that are rejected.

    ``docs`` has doc_id, text and the column named by ``host``; of its other columns, the
    result has those named by ``carried``.  A document fails the base rules with fewer than ``min_words`` words,
    or when over ``max_repeat_percent`` of its words lie in repeated runs of eight.

    A line is boilerplate when over ``max_share`` of the different texts of one host have
    it, and over ``min_documents`` of them: few texts tell little.  It stays in the document with the smallest doc_id, so that of an article with
    many near copies one remains, and is removed from all others.  A document is
    rejected when over ``max_boilerplate`` of the chars in its lines are removed.

    A null text counts as empty and fails the base rules.  Null hosts form one host.
    Rows that repeat are judged, and returned, one by one.
    """
    stats = _with_word_statistics(
        docs.select(
            "doc_id",
            "text",
            F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"),
            *[F.col(c).alias(f"_carried_{c}") for c in carried],
        )
    ).withColumn("_hashes", _line_hashes())
    measured = stored(
        stats.select(
            F.monotonically_increasing_id().alias("_row"),
            "doc_id",
            "_host",
            F.xxhash64("text").alias("_text"),
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_hashes",
            "text",
            *[f"_carried_{c}" for c in carried],
        ),
        "line_quality",
    )
    limits = measured.groupBy("_host").agg(
        F.greatest(F.count_distinct("_text") * max_share, F.lit(min_documents)).alias("most")
    )
    lines = measured.select("_row", "doc_id", "_host", "_text", F.inline("_hashes"))
    boilerplate = (
        lines.groupBy("_host", "line", "_text")
        .agg(F.min("doc_id").alias("first"))
        .groupBy("_host", "line")
        .agg(F.count("*").alias("texts"), F.min("first").alias("first"))
        .filter(F.col("texts") > min_documents)
        .join(limits, "_host")
        .filter(F.col("texts") > F.col("most"))
        .select("_host", "line", "first")
    )
    removed = (
        lines.join(boilerplate, ["_host", "line"])
        .filter(F.col("doc_id") != F.col("first"))
        .groupBy("_row")
        .agg(F.sum("chars").alias("_removed"), F.collect_set("line").alias("_gone"))
    )
    chars = F.aggregate("_hashes", F.lit(0).cast("long"), lambda total, h: total + h["chars"])
    base_failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent
    )
    removed_chars = F.coalesce(F.col("_removed"), F.lit(0)).cast("long")
    return (
        _with_removed(measured.withColumn("line_chars", chars).drop("_hashes"), stored(removed, "boilerplate"))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & (removed_chars <= F.col("line_chars") * max_boilerplate)).alias("kept"),
            "line_chars",
            removed_chars.alias("boilerplate_chars"),
            _without_lines("text", "_gone").alias("text"),
            *[F.col(f"_carried_{c}").alias(c) for c in carried],
        )
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict and cleaned text of every document of the documents table."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
