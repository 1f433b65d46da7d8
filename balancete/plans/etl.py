"""The quarterly ETL as composable DataFrame plans.

registry:      listing page -> first data link -> registry file -> records -> clean rows -> last row per key
consolidation: ledger lines (or unpacked archive records) -> clean -> claim filter -> registry lookup

The consolidation is narrow end to end: the only join is the registry lookup,
broadcast after its size is measured, so ledger lines are never shuffled.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import ledger, registry
from ..operators.listings import REGISTRY_PAGE_URL, first_data_link
from ..sources import archives, csvfiles
from ..sources.html import extract_links
from .sizing import durable, lookup_side, measure

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ registry

def registry_file_url(listing_pages: DataFrame, page_url: str = REGISTRY_PAGE_URL) -> DataFrame:
    """One-column frame (``file_url``) naming the current registry file."""
    links = extract_links(listing_pages.filter(F.col("page_url") == page_url))
    return first_data_link(links).select(F.col("url").alias("file_url"))


def registry_records(registry_files: DataFrame, file_urls: DataFrame | None = None,
                     header_only: bool = False) -> DataFrame:
    """Records of registry files (all of them, or those named in ``file_urls``)."""
    files = registry_files
    if file_urls is not None:
        files = files.join(file_urls, "file_url", "left_semi")
    return csvfiles.split_records(files.select(F.col("file_url").alias("source"), "content"), header_only)


def current_registry_rows(listing_pages: DataFrame, registry_files: DataFrame,
                          page_url: str = REGISTRY_PAGE_URL) -> DataFrame:
    """Parsed rows of the current registry file, before deduplication."""
    return registry.registry_rows(registry_records(registry_files, registry_file_url(listing_pages, page_url)))


def registry_rows_of(registry_files: DataFrame, url_suffix: str) -> DataFrame:
    """Parsed rows of the registry file whose URL ends in ``url_suffix``."""
    picked = registry_files.filter(F.col("file_url").endswith(url_suffix)).select("file_url")
    return registry.registry_rows(registry_records(registry_files, picked))


@dataclass
class RegistryBuild:
    registry: DataFrame  # one clean row per reg_ans, checkpointed
    roles: DataFrame     # header chosen for each role of the current file
    rows: int            # number of registry rows
    size: int            # approximate bytes, as measured for the broadcast decision


def build_registry(listing_pages: DataFrame, registry_files: DataFrame,
                   page_url: str = REGISTRY_PAGE_URL, report: bool = True) -> RegistryBuild:
    """One clean registry row per operator from the current registry file.

    The result is written to the checkpoint folder once and measured once, so
    the lookup that follows reads a materialised table of known size. With
    ``report`` the chosen header per role and the row count are logged.
    """
    file_url = registry_file_url(listing_pages, page_url)
    reg = durable(registry.dedupe_last(registry.registry_rows(registry_records(registry_files, file_url))))
    roles = registry.column_roles(registry_records(registry_files, file_url, header_only=True))
    rows, size = measure(reg)
    if report:
        chosen = {r["role"]: r["header"] for r in roles.collect()}  # five rows per file
        log.info("registry columns by role: %s; %d registry rows", chosen, rows)
    return RegistryBuild(reg, roles, rows, size)


def _lookup(registry_df, materialized: bool) -> DataFrame:
    if isinstance(registry_df, RegistryBuild):
        return lookup_side(registry_df.registry, materialize=False, size=(registry_df.rows, registry_df.size))
    return lookup_side(registry_df, materialize=not materialized)


# ------------------------------------------------------------------ consolidation

def enriched(claims: DataFrame, registry_df: DataFrame | RegistryBuild, materialized: bool = True) -> DataFrame:
    """Claim rows with their operator's registry data (and ``matched``)."""
    return ledger.enrich_with_registry(claims, _lookup(registry_df, materialized))


def consolidate_lines(lines: DataFrame, registry_df: DataFrame | RegistryBuild, keep: tuple[str, ...] = (),
                      materialized: bool = True) -> DataFrame:
    """Landed ledger lines -> enriched claim-expense rows (with ``matched``).

    ``keep`` names extra columns carried through (``folder``, ``file_name``,
    ``line_no`` or any ledger column). ``materialized`` says the registry frame
    is already checkpointed (as :func:`build_registry` returns it).
    """
    extra = tuple(k for k in keep if k not in ("folder", "file_name", "line_no"))
    cleaned = ledger.clean_ledger_lines(lines, keep=extra)
    claims = ledger.claim_lines(cleaned, keep=keep)
    return enriched(claims, registry_df, materialized)


def unpack_chosen_archives(raw_zone: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Parsed rows (records, members, unreadable markers) of the chosen archives.

    Archives are spread one per task: the chosen list is tiny (paths only), so
    its count sets the partition number of the content shuffle.
    """
    chosen = archives.select_archives(raw_zone) if chosen is None else chosen
    chosen = durable(chosen)
    n = max(chosen.count(), 1)
    return archives.unpack_archives(archives.with_content(chosen, raw_zone, partitions=n))


def consolidate_records(records: DataFrame, registry_df: DataFrame | RegistryBuild, keep: tuple[str, ...] = (),
                        materialized: bool = True) -> DataFrame:
    """Landed archive records -> enriched claim-expense rows (with ``matched``)."""
    cleaned = ledger.clean_records(records, keep=keep)
    claims = ledger.claim_lines(cleaned, keep=keep)
    return enriched(claims, registry_df, materialized)
