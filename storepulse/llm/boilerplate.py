"""Remove boilerplate lines shared by many sites, such as notices, menus and footers.

Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches have a bounded size
and support partial aggregation, so even a line found in a third of all documents produces only one
row per task. Exact counts are computed only for lines whose estimate is close to the threshold.
Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import document_key
from storepulse.operators.skew import lookup_join
from storepulse.session import staged, written

# Estimates within this many standard errors of the threshold fall back to an exact count.
MARGIN_STANDARD_ERRORS = 6

TRIM_CHARS = " \t\r\f\v"


def explode_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line: ``doc``, ``line_no``, ``line_hash`` and hashed ``site``.

    Text is split on line feeds and ``line_no`` is zero-based. Lines are compared by the 64-bit hash
    of their trimmed text.
    """
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    keyed = docs.select(
        document_key().alias("doc"), site_hash.alias("site"), _split_lines("text")
    )
    lines = keyed.select("doc", "site", F.posexplode("lines").alias("line_no", "line"))
    content = F.btrim("line", F.lit(TRIM_CHARS))
    line_hash = F.xxhash64(content).alias("line_hash")
    return lines.filter(content != "").select("doc", "line_no", line_hash, "site")


def widespread_lines(
    occurrences: DataFrame, min_sites: int, precision: int = 10
) -> DataFrame:
    """Return each ``line_hash`` from :func:`explode_lines` found on at least ``min_sites`` sites.

    ``sites`` is the distinct site count, exact if ``is_exact`` and approximate otherwise. Null
    sites are ignored. Each sketch has ``2 ** precision`` registers.
    """
    site_lines = occurrences.filter("site IS NOT NULL").select(
        "line_hash", "site", "doc", "line_no"
    )
    margin = max(1.0, min_sites * MARGIN_STANDARD_ERRORS * 1.04 / 2 ** (precision / 2))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("sites")
    estimates = site_lines.groupBy("line_hash").agg(estimate)
    with staged(estimates.filter(F.col("sites") >= min_sites - margin)) as candidates:
        is_above_margin = F.col("sites") > min_sites + margin
        borderline = candidates.filter(~is_above_margin).select("line_hash")
        exact_counts = (
            lookup_join(site_lines, borderline, ["line_hash"], "left_semi")
            .groupBy("line_hash")
            .agg(F.count_distinct("site").alias("sites"), F.lit(True).alias("is_exact"))
            .filter(F.col("sites") >= min_sites)
        )
        approx_counts = candidates.filter(is_above_margin).withColumn(
            "is_exact", F.lit(False)
        )
        return written(approx_counts.unionByName(exact_counts), "widespread-lines")


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 10, site_col: str = "source", precision: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the cleaned ``text`` for each input row.

    Lines shared by at least ``min_sites`` distinct values of ``site_col`` are removed everywhere,
    including from documents with a null site. Blank lines and lines repeated within a single site
    are kept. Null text stays null; null and empty texts have zero lines. Duplicate rows are
    preserved.
    """
    with staged(explode_lines(docs, site_col)) as occurrences:
        boilerplate = widespread_lines(occurrences, min_sites, precision).select(
            "line_hash"
        )
        matches = lookup_join(occurrences, boilerplate, ["line_hash"], "left_semi")
        matches_by_doc = matches.groupBy("doc").agg(
            F.collect_set("line_no").alias("removed")
        )
        removals = written(matches_by_doc, "boilerplate")

    joined = docs.select(document_key().alias("doc"), "text").join(
        removals, "doc", "left"
    )
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    cleaned = F.array_join(
        F.transform(kept_line_nos, lambda i: F.get("lines", i)), "\n"
    )
    return joined.select("*", _split_lines("text")).select(
        "doc.doc_id",
        F.when(F.col("text") != "", F.size("lines"))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(cleaned)
        .alias("text"),
    )


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n").alias("lines")
