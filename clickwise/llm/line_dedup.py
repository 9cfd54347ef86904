"""Removal of lines that many sites share.

A line seen on several sites is boilerplate: a licence, a cookie notice, a
passage copied around.  How many sites carry a line is first estimated with
one HyperLogLog sketch per line, merged by aggregation, so a line in a third of
all documents costs no more than its sketch.  Only lines whose estimate lies
near the threshold get an exact count of their distinct sites.

Long shared lines are prose, not labels: an article that many sites copied.
One document keeps them, so that the article itself stays in the corpus.  A
passage of more than fifty words is no coincidence: any second document that
has it, on the same site or another, is enough to make it a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.frames import column, free_name
from clickwise.sources.sinks import persist_table

MIN_SITES = 5
MIN_WORDS = 4
PROSE_WORDS = 20  # lines from this length on stay in one document
PASSAGE_WORDS = 51  # and from this length on no other document may have them
SKETCH_BITS = 8  # log2 of the sketch's registers
# Three standard errors of such a sketch: 3 * 1.04 / sqrt(2 ** 8).
MARGIN = 0.2


def line_key(line: Column) -> Column:
    """The hash under which a line is compared: white space at its ends aside."""
    return F.xxhash64(F.trim(line))


def _has_words(line: Column, count: int) -> Column:
    return line.rlike(rf"^\s*+(?:\S++\s++){{{count - 1}}}\S")


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Each document's distinct lines of at least ``min_words`` words."""
    long_enough = F.filter(F.split("text", "\n"), lambda line: _has_words(line, min_words))
    return docs.select("doc_id", "source", F.explode(F.array_distinct(F.transform(
        long_enough, lambda line: F.struct(
            line_key(line).alias("line"), _has_words(line, PROSE_WORDS).alias("prose"),
            _has_words(line, PASSAGE_WORDS).alias("passage"))))).alias("of")
    ).select("doc_id", "source", "of.*")


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """The keys of the lines that at least ``min_sites`` sources carry, and of
    the passages that more than one document has.

    ``prose`` tells the long ones, and ``keeper`` is the smallest id of the
    documents that have the line.  Documents without a source are no site's
    and count for none."""
    lines = _lines(docs, min_words)
    spread = persist_table(docs.sparkSession, "lines", (
        lines.groupBy("line", "prose", "passage").agg(
            F.hll_sketch_agg("source", SKETCH_BITS).alias("sites"),
            F.min("doc_id").alias("keeper"), F.count(F.lit(1)).alias("copies"))
        .select("line", "prose", "keeper", F.hll_sketch_estimate("sites").alias("sites"),
                (F.col("passage") & (F.col("copies") > 1)).alias("copied"))
        .filter(F.col("copied") | (F.col("sites") >= min_sites * (1 - MARGIN)))))
    sure = F.col("copied") | (F.col("sites") > min_sites * (1 + MARGIN))
    near = (lines.filter(F.col("source").isNotNull()).join(spread.filter(~sure), "line", "left_semi")
            .select("line", "source").distinct())
    exact = near.groupBy("line").count().filter(F.col("count") >= min_sites)
    return spread.filter(sure).union(spread.filter(~sure).join(exact, "line", "left_semi")).select(
        "line", "prose", "keeper")


def drop_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES,
                      min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without the lines that many sites share and without
    passages copied from another document.

    A shared line of PROSE_WORDS words or more stays in the document with the
    smallest id; if no document with it has an id, it stays in all of them.

    All columns stay; ``text`` loses the shared lines, and a new column (named
    ``dropped_lines``, or with underscores in front if taken) counts them.
    Lines under ``min_words`` words are never dropped.  A null text stays null;
    a text made of shared lines only becomes empty.  Repeated rows are treated
    alike; documents without an id are cleaned too.
    """
    shared = persist_table(docs.sparkSession, "lines", shared_lines(docs, min_sites, min_words))
    kept = F.col("prose") & F.col("doc_id").eqNullSafe(F.col("keeper"))
    found = (_lines(docs, min_words).select("doc_id", "line").join(shared, "line").filter(~kept).groupBy("doc_id")
             .agg(F.collect_set("line").alias("lines")))
    doc, keys = free_name(docs, "shared_doc"), free_name(docs, "shared_keys")
    found = found.toDF(doc, keys)
    joined = docs.join(found, column("doc_id").eqNullSafe(column(doc)), "left")
    lines = F.split("text", "\n")
    stays = F.filter(lines, lambda line: ~F.array_contains(column(keys), line_key(line)))
    text = F.when(column(keys).isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    count = F.when(column(keys).isNull(), 0).otherwise(F.size(lines) - F.size(stays)).cast("bigint")
    return joined.select(*[text.alias(c) if c == "text" else column(c) for c in docs.columns],
                         count.alias(free_name(docs, "dropped_lines")))


def deduplicated_lines(docs: DataFrame) -> DataFrame:
    """Per document its text without shared lines and how many were dropped."""
    return drop_shared_lines(docs.select("doc_id", "source", "text")).select(
        "doc_id", "text", "dropped_lines")
