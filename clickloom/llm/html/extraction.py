"""Extract the main text of web pages: count tokens per host, infer templates, and apply them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from clickloom.llm.common.batches import slice_text_batches
from clickloom.llm.common.documents import text_or_empty
from clickloom.llm.common.joins import join_skewed_groups
from clickloom.llm.html.blocks import PageParser
from clickloom.llm.html.templates import (
    TokenCounts,
    extract_article_text,
    count_tokens,
    infer_template,
    infer_single_page_template,
)
from clickloom.runtime.scratch import ScratchFolder, materialize
from clickloom.runtime.session import fits_broadcast

PAGES_PER_SALT = 200
MAX_SALTED_HOSTS = 100_000
_HOST_PATTERN = r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_TOKEN_SCHEMA = (
    "host long, token long, parent long, name string, labelled boolean, "
    "pages long, occurrences long, vector long, text long, linked long"
)


def infer_templates(
    pages: DataFrame, min_pages: int = 5, min_share: float = 0.01
) -> DataFrame:
    """Return a (host, pages, roles) template for each host with enough rows in `pages` (url, html).

    A token is frequent if it appears on at least `min_pages` of its host's pages and on at least a
    `min_share` fraction of them. This caps a template at `1 / min_share` times the token count of an
    average page, regardless of host size. Pages are not shuffled: each task pre-aggregates its counts.
    """
    tokens = (
        _select_with_host(pages)
        .select("host", "text")
        .mapInArrow(_count_tokens, _TOKEN_SCHEMA)
    )
    token_totals = tokens.groupBy("host", "token", "parent", "name", "labelled").agg(
        F.sum("pages").alias("pages"),
        F.sum("occurrences").alias("occurrences"),
        F.xxhash64(F.sum(F.col("vector").cast("decimal(20, 0)"))).alias("vector"),
        F.sum("text").alias("text"),
        F.sum("linked").alias("linked"),
    )
    with ScratchFolder(pages.sparkSession, "templates") as scratch:
        candidates = scratch.keep(token_totals.filter(F.col("pages") >= min_pages))
        host_stats = candidates.groupBy("host").agg(
            F.count("*").alias("members"), F.max("pages").alias("host_pages")
        )
        frequent_tokens = join_skewed_groups(
            candidates, scratch.keep(host_stats), "host"
        ).filter(F.col("pages") >= min_share * F.col("host_pages"))
        schema = "host long, pages long, roles map<long, int>"
        return materialize(
            frequent_tokens.groupBy("host").applyInArrow(_infer_host_template, schema)
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, url, text, by_host) for each row of `pages` (page_id, url, html).

    `text` is the article's text blocks in document order, joined by single spaces. Menus, headers,
    footers, sidebars, notices, ads, forms, scripts, markup and comments are removed. `templates`
    defaults to `infer_templates(pages)`. If the host has no template, or its template yields no text,
    extraction falls back to a template inferred from the page's own markup, and `by_host` is false.

    Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. Pages
    with a null URL are treated as one host. Duplicate rows and null IDs are preserved.
    """
    templates = infer_templates(pages) if templates is None else templates
    keyed_pages = _select_with_host(pages, F.col("page_id").cast("long"))
    if fits_broadcast(templates):
        joined = keyed_pages.join(F.broadcast(templates), "host", "left")
    else:
        joined = _join_salted(keyed_pages, templates)
    schema = "page_id long, url string, text string, by_host boolean"
    return joined.select("page_id", "url", "text", "host", "roles").mapInArrow(
        _extract_text_batches, schema
    )


def _select_with_host(pages: DataFrame, *columns) -> DataFrame:
    host = F.xxhash64(F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)))
    html = text_or_empty("html").cast("binary")
    return pages.select(
        *columns, F.col("url").cast("string"), host.alias("host"), html.alias("text")
    )


def _join_salted(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Left join pages to templates. To limit skew, the largest hosts get one salt per `PAGES_PER_SALT` pages."""
    largest_hosts = templates.orderBy(F.desc("pages"), "host").limit(MAX_SALTED_HOSTS)
    salts = F.broadcast(
        largest_hosts.select(
            "host", F.ceil(F.col("pages") / PAGES_PER_SALT).alias("salts")
        )
    )
    num_salts = F.coalesce("salts", F.lit(1))
    replicated = templates.join(salts, "host", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(1), num_salts))
    )
    salt = F.pmod(F.xxhash64("page_id", "url", F.spark_partition_id()), num_salts) + 1
    return (
        pages.join(salts, "host", "left")
        .withColumn("salt", salt)
        .join(replicated, ["host", "salt"], "left")
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = PageParser()
    dtypes = [pa.int64()] * 3 + [pa.string(), pa.bool_()] + [pa.int64()] * 5
    for batch in slice_text_batches(batches):
        rows = [
            (host, *counts)
            for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist())
            for counts in count_tokens(
                parser.read(html.decode(errors="replace")), xxh32_intdigest(html)
            )
        ]
        columns = [pa.array(values, dtype) for values, dtype in zip(zip(*rows), dtypes)]
        yield pa.record_batch(columns, ["host", *TokenCounts._fields])


def _infer_host_template(tokens: pa.Table) -> pa.Table:
    rows = zip(*(tokens[name].to_pylist() for name in TokenCounts._fields))
    roles = infer_template(map(TokenCounts._make, rows))
    roles_array = pa.array([list(roles.items())], pa.map_(pa.int64(), pa.int32()))
    return pa.table(
        {
            "host": tokens["host"][:1],
            "pages": tokens["host_pages"][:1],
            "roles": roles_array,
        }
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parser = PageParser()
    for batch in slice_text_batches(batches):
        template_cache = {}
        texts = []
        used_host_template = []
        for i, (host, html) in enumerate(
            zip(batch["host"].to_pylist(), batch["text"].to_pylist())
        ):
            if host not in template_cache:
                template_cache[host] = dict(batch["roles"][i].as_py() or [])
            page = parser.read(html.decode(errors="replace"))
            text = extract_article_text(page, template_cache[host])
            texts.append(
                text or extract_article_text(page, infer_single_page_template(page))
            )
            used_host_template.append(bool(text))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "by_host": used_host_template,
            }
        )
