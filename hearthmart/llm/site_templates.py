"""Extract the main text of web pages by removing each site's boilerplate.

Every element subtree is hashed, and Spark counts the hashes per host. Subtrees shared by many of a host's pages form
its template (Gibson, Punera and Tomkins: The volume and evolution of web page templates, 2005). Menus, adverts and
comments may not repeat often enough to qualify, so they are also detected from their markup.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.documents import pack_rows, unpack_rows
from hearthmart.llm.page_outline import IN_ARTICLE, Outline
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import attach
from hearthmart.runtime.workspace import StagedTable, stage

_AUTHORITY_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^]]*]|[^/?#:]*)"
)
_HOST = f"lower(regexp_extract(nvl(row.url, ''), r'{_AUTHORITY_PATTERN}'))"
_PAGE_HASH = "xxhash64(row.html)"
_SUBTREES_SCHEMA = (
    "host string, page bigint, version bigint, inner array<bigint>, outer array<bigint>"
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site's template.

    A subtree qualifies if it appears on more than ``min_share`` of a host's pages and on at least ``min_pages``.
    Outside articles, it also qualifies if it appears on at least ``min_section_pages``, regardless of host size.
    """

    min_share: float = 0.5
    min_pages: int = 3
    # Minimum page count needed to override markup that places a subtree inside an article.
    min_article_pages: int = 12
    # Detects per-section and per-language templates, but must preserve text shared by a few revisions of one page.
    min_section_pages: int = 12


def find_site_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> StagedTable:
    """Return each page's ``template`` subtree hashes, keyed by ``host`` and ``page`` (the hash of its HTML).

    Pages with no template subtrees are omitted. Pages with identical text count once, so duplicated articles are
    not mistaken for templates. Counts are partially aggregated before each shuffle and keyed by subtree to avoid
    skew from large hosts. A host's template grows with its number of sections, so each page gets only the hashes
    that it contains.
    """
    keyed_pages = pack_rows(pages).selectExpr(
        f"{_HOST} AS host", f"{_PAGE_HASH} AS page", "row.html AS html"
    )
    hashed = stage(
        keyed_pages.where("host != '' AND html IS NOT NULL").mapInArrow(
            _hash_subtrees, _SUBTREES_SCHEMA
        )
    )
    exploded = hashed.rows.selectExpr(
        "host",
        "version",
        "stack(3, true, inner, false, outer, false, array(bigint(NULL))) AS (in_article, subtrees)",
    ).selectExpr("host", "version", "in_article", "explode(subtrees) AS subtree")
    # Every page has a null sentinel subtree, whose count is the host's page total.
    page_counts = aggregate(
        exploded, ["host", "subtree", "in_article"], n_pages="count(DISTINCT version)"
    )
    meets_min_pages = (
        f"n_pages >= IF(in_article, {rule.min_article_pages}, {rule.min_pages})"
    )
    frequent_subtrees = stage(
        page_counts.where(f"subtree IS NULL OR {meets_min_pages}")
    )
    host_totals = frequent_subtrees.rows.where("subtree IS NULL").selectExpr(
        "host", "n_pages AS host_pages"
    )
    candidates = attach(
        frequent_subtrees.rows.where("subtree IS NOT NULL"), host_totals, ["host"]
    )
    is_section_template = F.expr(
        f"NOT in_article AND n_pages >= {rule.min_section_pages}"
    )
    is_host_template = F.col("n_pages") > rule.min_share * F.col("host_pages")
    template_subtrees = stage(
        candidates.where(is_host_template | is_section_template).select(
            "host", "subtree"
        )
    )
    page_subtrees = hashed.rows.selectExpr(
        "host", "page", "explode(concat(inner, outer)) AS subtree"
    )
    matched = attach(page_subtrees, template_subtrees, ["host", "subtree"])
    templates = stage(
        aggregate(matched, ["host", "page"], template="collect_set(subtree)")
    )
    for table in (hashed, frequent_subtrees, template_subtrees):
        table.discard()
    return templates


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return every row of ``pages`` with its main ``text``. Requires ``url`` and ``html`` columns.

    Text comes from the page's articles, falling back to its main element and then its body. The host's template is
    removed, along with menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles.
    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in document order.

    Null and empty pages produce empty text. Long pages are never truncated. A page whose URL is null or has no host
    has no template. Duplicate rows get the same text, extra columns pass through, and empty input produces an
    empty result.
    """

    @F.pandas_udf("string")
    def extract_text(html_docs: pd.Series, templates: pd.Series) -> pd.Series:
        hash_sets = (
            frozenset(() if template is None else template.tolist())
            for template in templates
        )
        return pd.Series(
            [
                Outline(html or "").main_text(hashes)
                for html, hashes in zip(html_docs, hash_sets)
            ],
            dtype=object,
        )

    keyed_pages = pack_rows(pages).selectExpr(
        "row", f"{_HOST} AS host", f"{_PAGE_HASH} AS page"
    )
    with_templates = attach(
        keyed_pages, find_site_templates(pages, rule), ["host", "page"], "left"
    )
    return unpack_rows(
        with_templates.withColumn("main_text", extract_text("row.html", "template")),
        text="main_text",
    )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's keys, its text hash, and the hashes of its subtrees inside and outside articles."""
    for batch in batches:
        text_hashes, article_hashes, non_article_hashes = [], [], []
        for html in batch["html"]:
            outline = Outline(html.as_py())
            text = outline.main_text().encode()
            text_hashes.append(len(text) << 32 | crc32(text))
            article_hashes.append(
                list(
                    {tree.hash for tree in outline.subtrees if tree.scope == IN_ARTICLE}
                )
            )
            non_article_hashes.append(
                list(
                    {tree.hash for tree in outline.subtrees if tree.scope != IN_ARTICLE}
                )
            )
        hash_arrays = (
            pa.array(hashes, pa.list_(pa.int64()))
            for hashes in (article_hashes, non_article_hashes)
        )
        columns = [batch["host"], batch["page"], text_hashes, *hash_arrays]
        yield pa.record_batch(columns, ["host", "page", "version", "inner", "outer"])
