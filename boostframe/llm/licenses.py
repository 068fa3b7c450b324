"""Finding license wordings in documents by diagonal voting, with built-in functions only.

Every word k-gram of a document that also stands in a template votes for a diagonal: its position in the document
minus its position in the template. A copy puts all its votes on one diagonal, and each added or missing word moves
the later votes to a neighbouring one. Only the votes are shuffled, once, by document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from boostframe.functions.columns import named
from boostframe.llm.arrays import positions
from boostframe.llm.license_texts import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from boostframe.llm.shapes import text_or_empty
from boostframe.plans.joins import ROW_OVERHEAD_BYTES, lookup_join
from boostframe.sources.tables import create_small_dataframe

# ASCII letters and digits, and everything beyond ASCII.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_TEMPLATE_COLUMNS = ("template", "label", "exact", "template_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    gram_words: int = 3,
    min_score: float = 0.8,
    max_shift: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, n_words and licenses, an array of (start, end, label, template, exact, score) in that order.

    Words are compared without regard to case; start and end count words from 0, end exclusive, and `template` is a
    position in `templates`. Diagonals are merged if they are at most `max_shift` words apart, and no further than
    the template's tolerance allows. The score is the number of words that span and template share in order, over
    the longer of the two. It must be 1 for an exact template and `min_score` for the others, of which only the best
    are kept where several start at the same word.

    There is one row for each distinct pair of id and text, so repeated rows count once and a null id is an id like
    any other. A null or empty text has no words and no licenses.
    """
    index, sizes, index_bytes = _build_template_index(docs, templates, gram_words)
    text = text_or_empty(text_col)
    words = docs.select(
        named(id_col).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        _tokenize(text).alias("words"),
    )
    grams = _explode_ngrams(words.withColumn("n_words", F.size("words")), sizes)
    # A document's first gram stays even without a match, to carry its word count to the result.
    votes = lookup_join(grams, index, ["gram"], index_bytes).filter(
        "template IS NOT NULL OR position = 0"
    )
    genuine = F.slice(
        array(*map(_word_column, range(max(sizes)))), 1, F.size("wording")
    ) == col("wording")
    vote = when(
        genuine,
        struct("position", "template_position", F.size("wording").alias("length")),
    )
    diagonal = col("position") - col("template_position")
    diagonals = (
        votes.select(
            *_DOCUMENT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            diagonal.alias("diagonal"),
            vote.alias("vote"),
        )
        .repartition(*_DOCUMENT_COLUMNS)
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal")
        .agg(collect_set("vote").alias("votes"))
    )
    needed = when(col("exact"), 1.0).otherwise(min_score)
    tolerance = least(lit(max_shift), F.round((1 - needed) * col("template_words"), 6))
    spans = _align_bands(_merge_diagonals(diagonals, tolerance))
    best = col("score") == F.max("score").over(
        Window.partitionBy(*_DOCUMENT_COLUMNS, "start", "exact")
    )
    found = when(
        (col("score") >= needed) & best,
        struct("start", "end", "label", "template", "exact", "score"),
    )
    return (
        spans.select(*_DOCUMENT_COLUMNS, found.alias("found"))
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list("found")).alias("licenses"))
        .drop("text_hash")
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _word_column(offset: int) -> str:
    return f"word_{offset}"


def _explode_ngrams(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """A row per position and gram size, with the gram's hash and its words; at least one for every input row."""
    names = [_word_column(offset) for offset in range(max(sizes))]
    hashes = [xxhash64(names[0])]
    for name in names[1:]:
        hashes.append(xxhash64(hashes[-1], name))
    return (
        rows.withColumn(
            "position", explode(positions(greatest(F.size("words"), lit(1))))
        )
        .withColumns(
            {
                name: get("words", col("position") + offset)
                for offset, name in enumerate(names)
            }
        )
        .select(
            "*",
            posexplode(array(*(hashes[size - 1] for size in sizes))).alias(
                "size_no", "gram"
            ),
        )
    )


def _build_template_index(
    docs: DataFrame, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, list[int], int]:
    """Every gram of every template, the gram sizes in use, and a bound on the index's bytes.

    A template with fewer than `gram_words` words is a single, shorter gram.
    """
    rows = [(number, *template) for number, template in enumerate(templates)]
    table = create_small_dataframe(
        docs.sparkSession,
        rows,
        "template int, label string, text string, exact boolean",
    )
    table = table.withColumn("words", _tokenize(col("text"))).withColumn(
        "template_words", F.size("words")
    )
    lengths = [length for (length,) in table.select("template_words").collect()]
    if not lengths or not all(lengths):
        raise ValueError("there must be templates, and each must have a word")
    sizes = sorted({min(length, gram_words) for length in lengths})
    size = least("template_words", lit(gram_words))
    index = (
        _explode_ngrams(table, sizes)
        .filter(
            (get(lit(sizes), "size_no") == size)
            & (col("position") + size <= col("template_words"))
        )
        .withColumn("wording", F.slice("words", col("position") + 1, size))
        .select(
            "gram",
            *_TEMPLATE_COLUMNS,
            col("position").alias("template_position"),
            "wording",
        )
    )
    index_bytes = sum(
        length * (2 * ROW_OVERHEAD_BYTES + len(template.label.encode()))
        + gram_words * len(template.text.encode())
        for length, template in zip(lengths, templates)
    )
    return index, sizes, index_bytes


def _merge_diagonals(diagonals: DataFrame, tolerance: Column) -> DataFrame:
    """Pool the votes of each run of diagonals that lie within `tolerance` of their neighbours."""
    ascending = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    apart = col("diagonal") - lag("diagonal").over(ascending) > tolerance
    return (
        diagonals.withColumn("apart", apart)
        .withColumn("band", count_if("apart").over(ascending))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _align_bands(bands: DataFrame) -> DataFrame:
    """Align each band's span with its template: a word counts once, and only if it advances in both of them."""

    def reached(end: Column, template_end: Column, shared: Column) -> Column:
        return struct(
            end.alias("end"), template_end.alias("template_end"), shared.alias("shared")
        )

    def advance(so_far: Column, vote: Column) -> Column:
        end = vote.position + vote.length
        template_end = vote.template_position + vote.length
        gain = least(vote.length, end - so_far.end, template_end - so_far.template_end)
        return when(
            gain > 0, reached(end, template_end, so_far.shared + gain)
        ).otherwise(so_far)

    aligned = aggregate("votes", reached(lit(0), lit(0), lit(0)), advance)
    longer = greatest("template_words", col("aligned.end") - col("start"))
    return bands.withColumns(
        {"aligned": aligned, "start": get("votes", 0).position}
    ).withColumns({"end": col("aligned.end"), "score": col("aligned.shared") / longer})
