"""Remove boilerplate lines that appear on a large fraction of a site's pages, using only built-in functions.

Counting shuffles only line hashes, after partial aggregation. Regardless of page count, a site has fewer boilerplate
lines than its mean lines per page divided by the ratio, so they fit in a single row that is joined to every page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    when,
    xxhash64,
)

from boostframe.functions.columns import bind, named
from boostframe.llm.arrays import sorted_contains
from boostframe.llm.shapes import text_or_empty
from boostframe.plans.joins import ROW_OVERHEAD_BYTES, lookup_join
from boostframe.plans.lineage import stage


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate_lines(
    pages: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    max_ratio: float = 0.01,
    min_pages: int = 3,
    count_copies_once: bool = False,
    dropped_col: str | None = "n_dropped",
) -> DataFrame:
    """Remove lines from `text_col` that appear on more than `max_ratio` of their host's pages.

    All rows and columns are preserved; `dropped_col`, if given, is added or replaced with the number of lines removed.
    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept, as are lines on fewer than
    `min_pages` pages or exactly at the ratio. A line counts once per page. Every row counts as a page, including
    duplicates and rows with null text, which remains null. With `count_copies_once`, identical texts on a host count
    as one page, so a heavily duplicated page is not mistaken for boilerplate. Pages with a null host form one site.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    site_key = xxhash64(named(host_col)).alias("site")
    text = text_or_empty(text_col)
    line_hashes = array_remove(
        array_distinct(transform(split(text, "\n"), _line_hash)), _line_hash(lit(""))
    )
    hashed_pages = pages.select(
        site_key, xxhash64(text).alias("page"), line_hashes.alias("lines")
    )
    if count_copies_once:
        hashed_pages = stage(
            hashed_pages.dropDuplicates(["site", "page"]), "distinct-pages"
        )
    boilerplate = _find_boilerplate_hashes(hashed_pages, max_ratio, min_pages)
    table_bytes = (
        boilerplate.agg(F.sum(ROW_OVERHEAD_BYTES + 8 * size("boilerplate"))).first()[0]
        or 0
    )

    def filter_lines(all_lines: Column) -> Column:
        content_lines = F.filter(
            all_lines,
            lambda line: ~sorted_contains(col("boilerplate"), _line_hash(line)),
        )
        return bind(
            content_lines,
            lambda lines: _result_struct(
                array_join(lines, "\n"), size(all_lines) - size(lines)
            ),
        )

    raw_text = col("page")[text_col]
    skip_filter = col("boilerplate").isNull() | raw_text.isNull()
    result = when(skip_filter, _result_struct(raw_text, lit(0))).otherwise(
        bind(split(raw_text, "\n"), filter_lines)
    )
    joined = lookup_join(
        pages.select(site_key, struct("*").alias("page")),
        boilerplate,
        ["site"],
        table_bytes,
    )
    columns = {name: col("page")[name] for name in pages.columns} | {
        text_col: col("outcome.text")
    }
    if dropped_col:
        columns[dropped_col] = col("outcome.dropped")
    return joined.withColumn("outcome", result).select(
        *(value.alias(name) for name, value in columns.items())
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(
        trim(replace(replace(line, lit("\r"), lit(" ")), lit("\t"), lit(" ")))
    )


def _result_struct(text: Column, dropped_count: Column) -> Column:
    return struct(text.alias("text"), dropped_count.cast("long").alias("dropped"))


def _find_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted boilerplate line hashes for each site that has any."""
    site_counts = pages.groupBy("site").agg(count("*").alias("site_pages"))
    site_counts = stage(
        site_counts.filter(col("site_pages") >= min_pages), "site-pages"
    )
    line_counts = (
        pages.select("site", explode_outer("lines").alias("line"))
        .groupBy("site", "line")
        .agg(count("line").alias("line_pages"))
        .filter(col("line_pages") >= min_pages)
    )
    frequent = lookup_join(
        stage(line_counts, "repeated-lines"),
        site_counts,
        ["site"],
        site_counts.count() * ROW_OVERHEAD_BYTES,
    ).filter(col("line_pages") / col("site_pages") > max_ratio)
    return stage(
        frequent.groupBy("site").agg(
            sort_array(collect_list("line")).alias("boilerplate")
        ),
        "boilerplate",
    )
