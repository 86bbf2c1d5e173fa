"""Line dedup: drop lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import read_table, settle, word_count


def _line_key(line: Column) -> Column:
    """Hash of a line without its outer white space; null for one without a letter or digit."""
    bare = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(bare.rlike(r"[\p{L}\p{N}]"), F.xxhash64(bare))


def drop_boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text",
                           max_ratio: float = 0.01, min_pages: int = 3) -> DataFrame:
    """Remove the lines that stand on more than `max_ratio` of a site's pages.

    A line counts once per page, and only if at least `min_pages` pages of the
    site have it.  Returns the columns of `docs` with the text rewritten, plus
    `dropped_lines` (long).

    - Blank lines, and those of signs alone like the brackets of code, are neither counted nor dropped.
    - A page with most of its words in such lines is a copy of a page, perhaps with
      an edited line, not furniture around one: it stays whole, for near-duplicate
      removal to judge.
    - A null text stays null; pages without a site form a site of their own.
    - Repeated rows count as pages of their own; other columns pass through.

    A site has at most (mean lines per page) / `max_ratio` such lines, so its
    list fits into one row.
    """
    pages = docs.select(F.col(site).alias("site"), F.split(text, "\n").alias("lines"))
    totals = docs.groupBy(F.col(site).alias("site")).agg(F.count(F.lit(1)).alias("pages"))
    seen = (pages.select("site", F.explode(F.array_distinct(F.transform("lines", _line_key))).alias("line"))
            .where(F.col("line").isNotNull())
            .groupBy("site", "line").agg(F.count(F.lit(1)).alias("with_line"))
            .where(F.col("with_line") >= min_pages))
    totals = totals.withColumnRenamed("site", "of_site")
    frequent = settle(
        seen.join(totals, F.col("site").eqNullSafe(F.col("of_site")))
        .where(F.col("with_line") > max_ratio * F.col("pages"))
        .groupBy(F.col("site")).agg(F.collect_list("line").alias("frequent")), "frequent-lines")

    marked = (docs.select(F.struct("*").alias("doc"), F.col(site).alias("of_site"), F.split(text, "\n").alias("lines"))
              .join(frequent, F.col("of_site").eqNullSafe(F.col("site")), "left"))
    kept = F.filter("lines", lambda line: ~F.coalesce(
        F.array_contains(F.col("frequent"), _line_key(line)), F.lit(False)))
    marked = marked.withColumn("kept", F.when(F.col("frequent").isNotNull(), kept))
    rest = F.array_join("kept", "\n")
    cut = F.coalesce(F.when(F.size("kept") < F.size("lines"),
                            2 * word_count(rest) >= word_count(F.col("doc")[text])), F.lit(False))
    new_text = F.when(cut, rest).otherwise(F.col("doc")[text])
    dropped = F.when(cut, F.size("lines") - F.size("kept")).otherwise(0).cast("long")
    return marked.select(F.col("doc").withField(text, new_text).alias("doc"), dropped.alias("dropped_lines"))


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a hundredth of its documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs).select("doc.*", "dropped_lines")
