"""Remove boilerplate lines shared by many sites, such as menus, cookie notices and licence headers.

The number of distinct sites per line is estimated with HyperLogLog sketches, which use bounded
space per line and can be merged by aggregation, including across crawls. Exact counts are computed
only where the estimate is within the error margin of the threshold. Everything is native Spark SQL.

Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage
returns. Blank lines are always kept. All documents with a null site count as one site.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame

from rigsight.llm.corpus import (
    TEXT_DIGEST,
    restore_original_columns,
    nest_original_columns,
)
from rigsight.operators.groups import join_summary, summarize
from rigsight.workspace import Scratch, store

# A sketch has at most 2 ** 12 registers. Estimates within five standard errors of the threshold get an exact count.
_REGISTER_BITS = 12
_HLL_ERROR_MARGIN = 5 * 1.04 / math.sqrt(1 << _REGISTER_BITS)

_LINES = r"split(text, '\n')"
_TRIMMED_LINE = r"btrim(line, ' \t\r')"


def _explode_line_hashes(docs: DataFrame, owner_expr: str) -> DataFrame:
    """Return one row per non-blank line, with its position, its hash and the document's ``owner_expr`` value."""
    return (
        docs.selectExpr(f"{owner_expr} AS owner", "text")
        .selectExpr("owner", f"posexplode({_LINES}) AS (line_no, line)")
        .filter(f"{_TRIMMED_LINE} != ''")
        .selectExpr("owner", "line_no", f"xxhash64({_TRIMMED_LINE}) AS line_hash")
    )


def sketch_sites(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Build a HyperLogLog sketch of the distinct ``sites`` for each ``line_hash``."""
    lines = _explode_line_hashes(docs, f"xxhash64({site_col})")
    return summarize(
        lines, ["line_hash"], sites=f"hll_sketch_agg(owner, {_REGISTER_BITS})"
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches from subsets of a corpus into one sketch per ``line_hash``."""
    return summarize(
        reduce(DataFrame.unionByName, sketches),
        ["line_hash"],
        sites="hll_union_agg(sites)",
    )


def find_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 5,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and whether that count ``is_exact`` for lines on at least ``min_sites`` sites.

    Passing precomputed ``sketches`` of the same documents saves one scan of the texts.
    """
    sketches = sketch_sites(docs, site_col) if sketches is None else sketches
    margin = math.ceil(_HLL_ERROR_MARGIN * min_sites)
    with Scratch(docs.sparkSession) as scratch:
        estimates = sketches.selectExpr(
            "line_hash", "hll_sketch_estimate(sites) AS n_sites"
        )
        candidates = scratch.store(estimates.filter(f"n_sites >= {min_sites - margin}"))
        above_margin = candidates.filter(f"n_sites > {min_sites + margin}").selectExpr(
            "*", "false AS is_exact"
        )
        borderline = candidates.filter(f"n_sites <= {min_sites + margin}").select(
            "line_hash"
        )
        occurrences = join_summary(
            _explode_line_hashes(docs, f"xxhash64({site_col})"),
            borderline,
            ["line_hash"],
        )
        exact_counts = summarize(
            occurrences, ["line_hash"], n_sites="count(DISTINCT owner)", is_exact="true"
        )
        return store(
            above_margin.unionByName(exact_counts.filter(f"n_sites >= {min_sites}"))
        )


def remove_lines(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Remove the ``boilerplate`` lines from ``text``, and add ``n_lines`` (before removal) and ``n_removed``.

    The remaining lines keep their order and content. If all lines are removed, the text becomes empty.
    A null text stays null and has zero lines. ``n_chars`` is updated to the new length.
    """
    matched_lines = join_summary(
        _explode_line_hashes(docs, TEXT_DIGEST),
        boilerplate.select("line_hash"),
        ["line_hash"],
    )
    lines_to_remove = store(
        summarize(matched_lines, ["owner"], removed="collect_set(line_no)")
    )
    joined = join_summary(
        nest_original_columns(docs, owner=TEXT_DIGEST),
        lines_to_remove,
        ["owner"],
        "left",
    )
    joined = joined.selectExpr("*", "original.text AS text").selectExpr(
        "*", f"{_LINES} AS lines"
    )
    remaining_lines = "transform(array_except(sequence(0, array_size(lines) - 1), removed), line_no -> lines[line_no])"
    return restore_original_columns(
        joined.selectExpr(
            "*",
            rf"if(removed IS NULL, text, array_join({remaining_lines}, '\n')) AS cleaned",
        ),
        text="cleaned",
        n_chars="bigint(length(cleaned))",
        n_lines="coalesce(array_size(lines), 0)",
        n_removed="coalesce(array_size(removed), 0)",
    )


def remove_boilerplate(
    docs: DataFrame, site_col: str = "source", min_sites: int = 5
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from all documents; see :func:`remove_lines`."""
    return remove_lines(docs, find_boilerplate(docs, site_col, min_sites))
