"""Extract the main text of web pages using per-host consensus on the content path.

Single-page heuristics are unreliable: a comment section may be longer than the article. Instead,
each page votes for the tag-and-class path of its best container, votes are aggregated per host,
and a second pass extracts the text at the top-ranked paths. Votes are partially aggregated before
the shuffle, and a host's pages are never collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from rankloom.llm.html_page import Page
from rankloom.llm.support import (
    Batches,
    broadcast_if_small,
    map_stream,
    or_empty,
    store,
)
from rankloom.session import BROADCAST_BYTES
from rankloom.tasks import Columns

HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, path string, by_consensus boolean"
)
# Memory overhead per path step in a `PathTrie`, excluding the step's text.
STEP_BYTES = 256


class PathTrie:
    """A trie of a host's paths, so that matching only traverses those present on the page."""

    def __init__(self, paths: Sequence[str] = ()):
        self._paths = paths
        self._nodes: dict[tuple[int, str], int] = {}
        self._places: dict[int, int] = {}
        for rank, path in enumerate(paths):
            node = 0
            for step in path.split(" ")[1:]:
                node = self._nodes.setdefault((node, step), len(self._nodes) + 1)
            self._places.setdefault(node, rank)

    def paths_on(self, page: Page) -> list[str]:
        """Return the paths that match an element of the page, in their original order."""
        ranks, stack = set(), [(0, page.root)]
        while stack:
            node, element = stack.pop()
            if node in self._places:
                ranks.add(self._places[node])
            for child in element.children:
                next_nodes = {self._nodes.get((node, step)) for step in child.steps}
                stack += [(next_node, child) for next_node in next_nodes if next_node]
        return [self._paths[rank] for rank in sorted(ranks)]


def _extract_host() -> Column:
    return lower(regexp_extract(or_empty("url"), HOST_PATTERN, 1)).alias("host")


def find_consensus_paths(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return (host, n_votes, paths), listing the paths with at least `min_votes`, best first.

    Each page votes for its exact path and, at half weight, for its generalised path. Class names
    containing digits are therefore trusted when most pages agree on them. Ties are broken by path
    in lexicographic order.
    """

    def emit_votes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            pages = map(Page, batch["html"].to_pylist())
            paths = [
                page.paths(best) if (best := page.best_container()) else ()
                for page in pages
            ]
            yield {
                "host": batch["host"],
                "paths": pa.array(paths, pa.list_(pa.string())),
            }

    valid_pages = pages.select(_extract_host(), "html").where(
        "host != '' AND html IS NOT NULL"
    )
    vote_counts = (
        map_stream(valid_pages, emit_votes, "host string, paths array<string>")
        .select("host", posexplode(array_distinct("paths")).alias("level", "path"))
        .groupBy("host", "path")
        .agg(count("*").alias("n_votes"), F.sum(2 - col("level")).alias("weight"))
        .where(col("n_votes") >= min_votes)
    )
    ranked_paths = sort_array(collect_list(struct(-col("weight"), "path")))
    return vote_counts.groupBy("host").agg(
        F.sum("n_votes").alias("n_votes"), ranked_paths["path"].alias("paths")
    )


def extract_main_text(
    pages: DataFrame, consensus: DataFrame | None = None, pages_per_task: int = 10_000
) -> DataFrame:
    """Return (page_id, url, text, path, by_consensus) for each row of (page_id, url, html).

    The text is the article with boilerplate and markup removed, character references decoded and
    blocks joined by single spaces. Each page uses the top-ranked path of its host that it matches.
    If none matches, or the page has no URL, it falls back to its own best container. Null or empty
    HTML and boilerplate-only pages yield an empty text and a null path. Duplicate rows each vote
    and each produce an output row. Other columns are ignored.

    `consensus` may be the stored output of `find_consensus_paths` from an earlier crawl. If it is
    too large to broadcast, large hosts are salted into groups of about `pages_per_task` pages. A
    host's paths are shuffled once per group rather than once per page.
    """
    if consensus is None:
        consensus = store(find_consensus_paths(pages), "host-paths")
    pages_with_host = pages.select(
        "page_id", "url", _extract_host(), or_empty("html").alias("html")
    )
    steps = concat_ws(" ", "host", "paths")
    row_bytes = 2 * octet_length(steps) + STEP_BYTES * size(split(steps, " "))
    if (consensus.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.of(
        pages.sparkSession
    ):
        return _extract_with_broadcast(pages_with_host, consensus)
    return _extract_with_shuffle(pages_with_host, consensus, pages_per_task)


def _extract_with_broadcast(pages: DataFrame, consensus: DataFrame) -> DataFrame:
    paths = dict(consensus.select("host", "paths").collect())
    broadcast_paths = pages.sparkSession.sparkContext.broadcast(paths)

    def extract(batches: Batches) -> Iterator[Columns]:
        host_paths = broadcast_paths.value
        empty_trie = PathTrie()
        get_trie = cache(lambda host: PathTrie(host_paths[host]))
        for batch in batches:
            tries = (
                get_trie(h) if h in host_paths else empty_trie
                for h in batch["host"].to_pylist()
            )
            yield _build_output_columns(
                batch, list(map(_extract_page, batch["html"].to_pylist(), tries))
            )

    return map_stream(pages, extract, EXTRACTED_SCHEMA)


def _extract_with_shuffle(
    pages: DataFrame, consensus: DataFrame, pages_per_task: int
) -> DataFrame:
    """Partition by (host, salt) and extract the text while streaming each partition.

    Each group's pages are sorted after a header row that has the host's paths and a null `html`.
    """
    hosts = consensus.withColumn("n_salts", ceil(col("n_votes") / pages_per_task))
    large_hosts = hosts.where("n_salts > 1").select("host", "n_salts")
    salts = explode(sequence(lit(0), col("n_salts") - 1))
    page_hash = xxhash64("page_id", "url")
    salt = when(col("host") == "", page_hash).otherwise(
        pmod(page_hash, coalesce("n_salts", lit(1)))
    )
    joined = pages.join(
        broadcast_if_small(large_hosts, octet_length("host") + 64), "host", "left"
    )
    salted = joined.select(*pages.columns, salt.alias("salt")).unionByName(
        hosts.select("host", "paths", salts.alias("salt")), allowMissingColumns=True
    )
    partitioned = salted.repartition("host", "salt").sortWithinPartitions(
        "host", isnotnull("html")
    )

    def extract(batches: Batches) -> Iterator[Columns]:
        trie_by_host, empty_trie = {}, PathTrie()
        for batch in batches:
            results = []
            for host, html, paths in zip(
                batch["host"].to_pylist(), batch["html"], batch["paths"]
            ):
                if html.is_valid:
                    results.append(
                        _extract_page(html.as_py(), trie_by_host.get(host, empty_trie))
                    )
                elif host not in trie_by_host:
                    trie_by_host = {host: PathTrie(paths.as_py())}
            if results:
                yield _build_output_columns(
                    batch.filter(batch["html"].is_valid()), results
                )

    return map_stream(partitioned, extract, EXTRACTED_SCHEMA)


def _build_output_columns(
    batch: pa.RecordBatch, results: list[tuple[str, str | None, bool]]
) -> Columns:
    columns = dict(zip(("text", "path", "by_consensus"), map(list, zip(*results))))
    return {"page_id": batch["page_id"], "url": batch["url"], **columns}


def _extract_page(html: str, winners: PathTrie) -> tuple[str, str | None, bool]:
    page = Page(html)
    for path in winners.paths_on(page):
        if containers := page.find(path):
            return page.text(containers), path, True
    if best := page.best_container():
        path = page.paths(best)[0]
        return page.text(page.find(path)), path, False
    return "", None, False
