"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads the landed tables (``ledger_lines``, ``raw_zone``,
``registry_files``, ``listing_pages``) from ``root`` and returns a lazy
DataFrame; nothing is collected. Jobs that must write (tables, CSV exports,
streaming sinks) write under a fresh folder in the session's checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.taxid import cnpj_is_valid
from ..operators import ledger as ledger_ops
from ..operators import accounts, development, listings, registry, registry_history, reports, soundness
from ..sources import archives, tables
from ..sources.html import extract_links as _extract_links
from . import etl


# ------------------------------------------------------------------ shared inputs

def _registry_build(spark: SparkSession, root: str) -> etl.RegistryBuild:
    return etl.build_registry(tables.listing_pages(spark, root), tables.registry_files(spark, root))


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return _registry_build(spark, root).registry


def _enriched(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Consolidated claim lines with ``matched`` (and ``keep`` columns)."""
    return etl.consolidate_lines(tables.ledger_lines(spark, root), _registry_build(spark, root), keep=keep)


def _consolidated(spark: SparkSession, root: str) -> DataFrame:
    return ledger_ops.consolidated_view(_enriched(spark, root))


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return ledger_ops.fact_rows(_enriched(spark, root))


def _totals_and_dim(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Per-quarter totals and the operator dimension, both from one aggregation of the lines.

    The aggregate (operators x quarters rows) is checkpointed once, so reports
    that need totals and the dimension read the ledger a single time.
    """
    from .sizing import durable

    periods = durable(reports.operator_periods(_enriched(spark, root)))
    return reports.totals_of(periods), reports.dimension_of(periods)


def _place(spark: SparkSession, job: str, target: str | None) -> str:
    """The folder a job writes to: ``target``, or a fresh one where none is given."""
    from .sizing import work_dir

    return target.rstrip("/") if target else work_dir(spark, job)


def _published(enriched: DataFrame, out: str) -> DataFrame:
    """Write the consolidated table once; export the stage CSV and count matches from what was written."""
    from ..sources import stage_csv

    enriched.write.parquet(f"{out}/table")
    table = enriched.sparkSession.read.parquet(f"{out}/table")
    stage_csv.export_stage_csv(table, f"{out}/stage_csv")
    reports.match_audit(table).write.parquet(f"{out}/match_audit")
    return table


def _totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.entity_period_totals(_facts(spark, root))


# ------------------------------------------------------------------ ledger lines

def clean_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed ledger line normalised: key, period, parsed amount, claim flag."""
    return ledger_ops.clean_ledger_lines(tables.ledger_lines(spark, root))


def kept_rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines and lines kept by the claim filter."""
    return reports.kept_rows_per_file(clean_ledger_lines(spark, root))


def amount_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: balances that could not be read as money."""
    return reports.amount_parse_audit(clean_ledger_lines(spark, root))


def duplicate_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines landed more than once (all columns equal), with their copy count."""
    lines = tables.ledger_lines_together(spark, root)
    return (
        lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("folder", "file_name", "line_no", "copies")
    )


def period_folder_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per download folder: its year and period, suffix, label check, files, lines and load times."""
    from ..functions.periods import folder_is_suffixed, folder_period, folder_year

    per = tables.ledger_lines(spark, root).groupBy("folder").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    ano, tri = folder_year("folder"), folder_period("folder")
    label_ok = F.coalesce(
        tri.rlike(r"^[1-4]T[0-9]{4}$") & (F.substring(tri, 3, 4).cast("int") == ano), F.lit(False))
    return per.select("folder", ano.alias("ano"), tri.alias("trimestre"),
                      folder_is_suffixed("folder").alias("suffixed"), label_ok.alias("label_ok"),
                      "files", "lines", "first_loaded_at", "last_loaded_at")


def late_row_report(spark: SparkSession, root: str, grace_days: int = 90) -> DataFrame:
    """Per quarter: lines, lines landed more than ``grace_days`` after the quarter closed."""
    from ..functions.periods import QUARTER_LABEL, quarter_end

    raw = tables.ledger_lines(spark, root)
    cleaned = ledger_ops.clean_ledger_lines(raw, keep=("loaded_at",))
    q = cleaned.filter(F.col("trimestre").rlike(QUARTER_LABEL))
    deadline = quarter_end(F.col("trimestre")) + F.make_interval(days=F.lit(grace_days))
    return q.groupBy("trimestre").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("loaded_at") > deadline).alias("late_lines"),
        F.max("loaded_at").alias("last_loaded_at"))


def claim_account_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per account code and quarter: claim lines, total and distinct operators."""
    from ..functions.text import strip_unicode

    raw = tables.ledger_lines(spark, root).withColumn(
        "cd_conta_contabil", strip_unicode(F.col("cd_conta_contabil")))
    return reports.claim_account_totals(ledger_ops.clean_ledger_lines(raw, keep=("cd_conta_contabil",)))


def account_hierarchy_totals(spark: SparkSession, root: str) -> DataFrame:
    """Claim totals per quarter rolled up along the account codes, parents not counted on top of children."""
    return accounts.hierarchy_totals(_claims_with_account(spark, root))


def _claims_with_account(spark: SparkSession, root: str) -> DataFrame:
    from ..functions.text import strip_unicode

    raw = tables.ledger_lines(spark, root).withColumn("conta", strip_unicode("cd_conta_contabil"))
    return ledger_ops.clean_ledger_lines(raw, keep=("conta",)).filter("is_claim")


def _lines_in_force(lines: DataFrame, keep: tuple = (), claims_only: bool = False) -> DataFrame:
    """Cleaned lines, each once, without those that a rectified filing has replaced."""
    from ..functions.periods import folder_is_rectified
    from .sizing import lookup_side

    cleaned = ledger_ops.clean_ledger_lines(lines, keep=keep).withColumn("restated", folder_is_rectified("folder"))
    refiled = cleaned.filter("restated and reg_key <> '' and trimestre is not null").select("reg_key", "trimestre").distinct()
    kept = ledger_ops.in_force(cleaned.filter("is_claim") if claims_only else cleaned, lookup_side(refiled))
    return kept.dropDuplicates(["folder", "file_name", "line_no"])


def balance_rollforward(spark: SparkSession, root: str) -> DataFrame:
    """Every operator's accounts rolled forward, checked against the closing balance of the quarter before."""
    from ..functions.money import parse_amount
    from ..functions.text import strip_unicode

    opening = parse_amount("vl_saldo_inicial").getField("valor").alias("inicial")
    account = strip_unicode("cd_conta_contabil").alias("conta")
    lines = _lines_in_force(tables.ledger_lines_together(spark, root), keep=(account, opening))
    return accounts.rollforward(lines)


def chart_of_accounts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The account dimension: names, hierarchy and use of every account code.

    Writes ``accounts`` into ``target``, which must not hold an earlier run.
    """
    from .sizing import durable

    out = f"{_place(spark, 'chart_of_accounts', target)}/accounts"
    described = durable(accounts.described_accounts(tables.ledger_lines_together(spark, root)))
    accounts.chart_of_accounts(described).write.parquet(out)
    return spark.read.parquet(out)


def project_final_claims(spark: SparkSession, root: str, now: str = "4T2025") -> DataFrame:
    """Claim totals per quarter as late filings landed, and as they will end, seen from the quarter ``now``."""
    from ..functions.periods import folder_is_rectified

    cleaned = ledger_ops.clean_ledger_lines(tables.ledger_lines(spark, root), keep=("loaded_at",))
    return development.projected_totals(cleaned.filter(F.col("is_claim") & ~folder_is_rectified("folder")), now)


def quarantine_ledger_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Set aside unsound ledger lines; one row per line and reason.

    Writes ``sound`` (lines as landed, each once) and ``quarantine`` (the others, with
    their faults and copies) into ``target``, which must not hold an earlier run.
    """
    from .sizing import lookup_side

    out = _place(spark, "ledger_gate", target)
    build = _registry_build(spark, root)
    known = lookup_side(build.registry, materialize=False, size=(build.rows, build.size))
    checked = soundness.with_faults(tables.ledger_lines_together(spark, root), known)
    soundness.sound_lines(checked).write.parquet(f"{out}/sound")
    soundness.quarantined_lines(checked).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(
        "folder", "file_name", "line_no", F.explode("faults").alias("reason"), "copies")


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Claims as first filed and as restated, for every operator's quarter that was filed again."""
    from ..functions.periods import folder_is_rectified

    cleaned = ledger_ops.clean_ledger_lines(tables.ledger_lines(spark, root))
    claims = ledger_ops.claim_lines(cleaned.withColumn("restated", folder_is_rectified("folder")), keep=("restated",))
    return reports.restatement_impact(claims)


# ------------------------------------------------------------------ consolidation and audits

def consolidate_landed_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All landed ledger lines as the consolidated, registry-enriched claim-expense table.

    Writes ``table``, ``stage_csv``, ``match_audit`` and ``kept_rows_per_file``
    into ``target``, which must not hold an earlier run.
    """
    out = _place(spark, "consolidated_lines", target)
    table = _published(_enriched(spark, root), out)
    kept_rows_per_file(spark, root).write.parquet(f"{out}/kept_rows_per_file")
    return ledger_ops.consolidated_view(table)


def consolidate_in_force(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Consolidated claims without double counting: each landed line once, rectified filings in place of replaced ones.

    Writes ``table`` into ``target``, which must not hold an earlier run.
    """
    once = ledger_ops.claim_lines(_lines_in_force(tables.ledger_lines_together(spark, root), claims_only=True))
    out = f"{_place(spark, 'claims_in_force', target)}/table"
    ledger_ops.consolidated_view(etl.enriched(once, _registry_build(spark, root))).write.parquet(out)
    return spark.read.parquet(out)


def match_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.match_audit(_enriched(spark, root))


def unmatched_keys(spark: SparkSession, root: str) -> DataFrame:
    return reports.unmatched_keys(_enriched(spark, root))


def period_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_coverage(_enriched(spark, root))


def fact_expenses(spark: SparkSession, root: str) -> DataFrame:
    return _facts(spark, root)


def dimension_operators(spark: SparkSession, root: str) -> DataFrame:
    return ledger_ops.dimension_rows(_enriched(spark, root))


# ------------------------------------------------------------------ reports

def entity_period_totals(spark: SparkSession, root: str) -> DataFrame:
    return _totals(spark, root)


def period_means(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_means(_totals(spark, root))


def consistent_entities(spark: SparkSession, root: str) -> DataFrame:
    return reports.consistent_entities(_totals(spark, root))


def count_above_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_above_average(_facts(spark, root))


def top_growth(spark: SparkSession, root: str) -> DataFrame:
    """Top five operators by claim-expense growth from 1T2025 to 3T2025."""
    totals, dim = _totals_and_dim(spark, root)
    return reports.top_growth_from_totals(totals, dim)


def growth_all_entities(spark: SparkSession, root: str) -> DataFrame:
    totals, dim = _totals_and_dim(spark, root)
    return reports.growth_all_entities(totals, dim)


def growth_between_quarters(spark: SparkSession, root: str, start: str = "1T2025", end: str = "3T2025",
                            base: float = 1000) -> DataFrame:
    """Growth between any two quarters, operators ranked by absolute and by relative change."""
    totals, dim = _totals_and_dim(spark, root)
    return reports.growth_between_quarters(totals, dim, start, end, base)


def growth_dropouts(spark: SparkSession, root: str) -> DataFrame:
    return reports.growth_dropouts(_totals(spark, root))


def top_growth_by_state(spark: SparkSession, root: str) -> DataFrame:
    totals, dim = _totals_and_dim(spark, root)
    return reports.top_growth_by_state(totals, dim)


def quarter_over_quarter_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarter_over_quarter_growth(_totals(spark, root))


def top_regions(spark: SparkSession, root: str) -> DataFrame:
    """Top five states by claim expenses, with mean per entry and per operator."""
    totals, dim = _totals_and_dim(spark, root)
    return reports.top_regions_from_totals(totals, dim)


def region_totals(spark: SparkSession, root: str) -> DataFrame:
    totals, dim = _totals_and_dim(spark, root)
    return reports.region_totals_from_totals(totals, dim)


def region_report_formatted(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_report_formatted(top_regions(spark, root))


def state_period_totals(spark: SparkSession, root: str) -> DataFrame:
    totals, dim = _totals_and_dim(spark, root)
    return reports.state_period_totals_from_totals(totals, dim)


def category_period_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_period_totals(_consolidated(spark, root))


def market_share_by_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.market_share_by_period(_totals(spark, root))


def entity_quarterly_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.entity_quarterly_stats(_totals(spark, root))


def expense_stats(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Statistics per company name and state, also written as a new CSV version below ``target``/stats_csv."""
    from ..sources import stage_csv
    from .sizing import durable

    stats = durable(reports.expense_stats(_consolidated(spark, root)))
    stage_csv.publish_csv(stats.toDF(*[c.upper() for c in stats.columns]),
                          f"{_place(spark, 'expense_stats', target)}/stats_csv")
    return stats


def top_expense_groups(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_expense_groups(reports.expense_stats(_consolidated(spark, root)))


def namesake_groups(spark: SparkSession, root: str) -> DataFrame:
    return reports.namesake_groups(dimension_operators(spark, root))


def approx_entities_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_entities_by_state(_consolidated(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_amount_quantiles(_consolidated(spark, root))


# ------------------------------------------------------------------ registry

def build_registry(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per operator from the current registry file."""
    return _registry(spark, root)


def registry_column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Header chosen for each role, for every downloaded registry file."""
    return registry.column_roles(etl.registry_records(tables.registry_files(spark, root), header_only=True))


def registry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    rows = etl.current_registry_rows(tables.listing_pages(spark, root), tables.registry_files(spark, root))
    return registry.duplicate_keys(rows)


def _previous_registry(spark: SparkSession, root: str) -> DataFrame:
    return registry.dedupe_last(etl.registry_rows_of(tables.registry_files(spark, root), "/operadoras_ativas_2024.csv"))


def registry_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return registry.snapshot_diff(_previous_registry(spark, root), _registry(spark, root))


def validate_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    return registry.validate_tax_ids(_registry(spark, root))


def tax_id_summary(spark: SparkSession, root: str) -> DataFrame:
    return registry.tax_id_summary(validate_tax_ids(spark, root))


def valid_company_stats(spark: SparkSession, root: str) -> DataFrame:
    """Expense statistics restricted to operators whose tax id passes the check digits."""
    return reports.expense_stats(_consolidated(spark, root).filter(cnpj_is_valid("cnpj")))


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The operators of every dated registry snapshot, written once."""
    from .sizing import durable

    files = tables.registry_snapshots(spark, root)
    roles = registry.column_roles(etl.registry_records(files, header_only=True))
    chosen = durable(registry_history.chosen_snapshots(files.select("file_url", "reference_date", "fetched_at"), roles))
    rows = registry.registry_rows(etl.registry_records(files, chosen.select("file_url")))
    return durable(registry_history.snapshot_rows(rows, chosen))


def versioned_operator_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every version of an operator's registry data and the period it was in force."""
    return registry_history.versions(_snapshots(spark, root))


def registry_history_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an operator's tax id, state or category, with the snapshot that introduced it."""
    return registry_history.changes(_snapshots(spark, root))


def consolidate_as_registered(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated claim lines with the operator's data as registered at the end of the line's quarter."""
    from .sizing import lookup_side

    claims = ledger_ops.claim_lines(ledger_ops.clean_ledger_lines(tables.ledger_lines(spark, root)))
    return registry_history.enrich_as_registered(claims, lookup_side(versioned_operator_dimension(spark, root)))


def filing_compliance(spark: SparkSession, root: str, grace_days: int = 90) -> DataFrame:
    """Per quarter, which operators filed on time, late or not at all, and which filed without being registered."""
    from ..functions.periods import QUARTER_LABEL
    from .sizing import durable

    cleaned = ledger_ops.clean_ledger_lines(tables.ledger_lines(spark, root), keep=("loaded_at",))
    # Copies of a line count once; the first step also spreads an operator that holds very many lines.
    once = cleaned.filter(F.col("trimestre").rlike(QUARTER_LABEL)).groupBy(
        "trimestre", "reg_key", "folder", "file_name", "line_no").agg(F.min("loaded_at").alias("loaded_at"))
    filed = durable(once.groupBy("trimestre", F.col("reg_key").alias("reg_ans")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("loaded_at").alias("first_loaded_at")))
    registered = registry_history.registered_quarters(
        versioned_operator_dimension(spark, root).filter("reg_ans <> ''"), filed.select("trimestre").distinct())
    return registry_history.compliance(filed.filter("reg_ans <> ''"), registered, grace_days)


# ------------------------------------------------------------------ listings

def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return _extract_links(tables.listing_pages(spark, root))


def classify_links(spark: SparkSession, root: str) -> DataFrame:
    return listings.classify_links(extract_links(spark, root))


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    return listings.resolve_links(extract_links(spark, root))


def latest_years(spark: SparkSession, root: str) -> DataFrame:
    return listings.latest_years(extract_links(spark, root))


def first_data_link(spark: SparkSession, root: str) -> DataFrame:
    return listings.first_data_link(extract_links(spark, root))


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    return listings.archive_manifest(tables.listing_pages(spark, root))


def pending_archives(spark: SparkSession, root: str) -> DataFrame:
    return listings.pending_archives(archive_manifest(spark, root), tables.raw_zone(spark, root))


def crawl_listing_tree(spark: SparkSession, root: str) -> DataFrame:
    return listings.crawl_listing_tree(tables.listing_pages(spark, root))


# ------------------------------------------------------------------ archives

def select_archives(spark: SparkSession, root: str) -> DataFrame:
    return archives.select_archives(tables.raw_zone(spark, root))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    from .sizing import durable

    return durable(etl.unpack_chosen_archives(tables.raw_zone(spark, root)))


def _landed(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the landing table, the quarantine list and the counts per member of the chosen archives; returns the table."""
    parsed = _parsed(spark, root)
    archives.rejects(parsed).write.parquet(f"{out}/quarantine")
    archives.kept_rows_per_member(parsed).write.parquet(f"{out}/kept_rows_per_member")
    archives.landed_records(parsed).write.parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def land_archive_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The chosen archives' data records; writes ``records``, ``quarantine`` and ``kept_rows_per_member`` into ``target``."""
    return _landed(spark, root, _place(spark, "landed_records", target))


def archive_member_inventory(spark: SparkSession, root: str) -> DataFrame:
    return archives.member_inventory(_parsed(spark, root))


def kept_rows_per_member(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV member of the chosen archives: its records and how many name a claim account."""
    return archives.kept_rows_per_member(_parsed(spark, root))


def archive_rejects(spark: SparkSession, root: str) -> DataFrame:
    return archives.rejects(_parsed(spark, root))


def consolidate_expenses(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The quarterly ETL from downloaded archives: unpack, decode, parse, filter, clean, enrich.

    Writes ``records``, ``quarantine``, ``table``, ``stage_csv``, ``match_audit``
    and ``kept_rows_per_member`` into ``target``, which must not hold an earlier run.
    """
    out = _place(spark, "consolidated_archives", target)
    records = _landed(spark, root, out)
    table = _published(etl.consolidate_records(records, _registry_build(spark, root)), out)
    return ledger_ops.consolidated_view(table)


# ------------------------------------------------------------------ stage CSV and star schema

def _export(spark: SparkSession, root: str, target: str | None = None) -> str:
    from ..sources import stage_csv

    stage_dir = _place(spark, "stage_csv", target)
    stage_csv.export_stage_csv(_enriched(spark, root), stage_dir)
    return stage_dir


def export_consolidated_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the consolidated stage CSV; returns its records read back as text.

    An export into a ``target`` used before takes the place of the earlier one.
    """
    from ..sources import stage_csv

    stage_dir = _export(spark, root, target)
    return stage_csv.read_stage_text(spark, stage_csv.latest_version(spark, stage_dir))


def stage_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the stage CSV, then read it back as typed consolidated rows."""
    from ..sources import stage_csv

    stage_dir = _export(spark, root)
    return stage_csv.read_stage_typed(spark, stage_csv.latest_version(spark, stage_dir))


WAREHOUSE_DATABASE = "balancete_warehouse"


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Replace the dimension, fact and statistics tables; one row per table with rows loaded."""
    from . import warehouse
    from .sizing import durable, work_dir

    enriched = durable(_enriched(spark, root))  # three tables are made from it
    return warehouse.load_star_schema(
        ledger_ops.dimension_rows(enriched), ledger_ops.fact_rows(enriched),
        reports.expense_stats(ledger_ops.consolidated_view(enriched)),
        WAREHOUSE_DATABASE, work_dir(spark, "warehouse"))


def reports_from_loaded_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the star schema, then run the growth, state and above-average reports on the stored tables."""
    load_star_schema(spark, root)
    return reports.star_schema_reports(
        spark.table(f"{WAREHOUSE_DATABASE}.despesas"), spark.table(f"{WAREHOUSE_DATABASE}.operadoras"))


LATE_CUTOFF = "2025-01-01 00:00:00+00:00"


def merge_late_filings(spark: SparkSession, root: str, cutoff: str = LATE_CUTOFF, target: str | None = None) -> DataFrame:
    """Merge the filings loaded since ``cutoff`` into the fact table stored in ``target``; returns the table.

    A target without a table starts with the facts loaded before ``cutoff``.
    """
    from . import stored_table, warehouse

    out = _place(spark, "facts", target)
    lines = tables.ledger_lines(spark, root)
    reg = _registry_build(spark, root)
    before = F.col("loaded_at") < F.to_timestamp(F.lit(cutoff))
    if not stored_table.exists(spark, out):
        warehouse.store_facts(out, ledger_ops.fact_rows(etl.consolidate_lines(lines.filter(before), reg)))
    warehouse.merge_late_filings(out, ledger_ops.fact_rows(etl.consolidate_lines(lines.filter(~before), reg)))
    return warehouse.read_facts(spark, out)


def upsert_registry_dimension(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the current registry into the operator dimension stored in ``target``; returns the dimension.

    A target without a dimension starts with last year's snapshot.
    """
    from . import stored_table, warehouse

    out = _place(spark, "dimension", target)
    if not stored_table.exists(spark, out):
        warehouse.store_dimension(out, _previous_registry(spark, root))
    warehouse.upsert_registry_dimension(out, _registry(spark, root))
    return warehouse.read_dimension(spark, out)


# ------------------------------------------------------------------ streaming and restartable ingestion
# A job called again with the same ``target`` folder continues there: finished input is not read again.

def stream_consolidate_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Consolidate ledger lines as a stream into a file sink; returns the sink's rows."""
    from ..streaming import ledger_stream

    lines = tables.read_table_stream(spark, root, tables.LEDGER_LINES)
    out = _place(spark, "stream_lines", target)
    q = ledger_stream.consolidate_stream(lines, _registry(spark, root), f"{out}/sink", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/sink")


def stream_period_totals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Running totals per operator and quarter kept by a stateful stream; returns the keyed table."""
    from ..streaming import ledger_stream

    lines = tables.read_table_stream(spark, root, tables.LEDGER_LINES)
    out = _place(spark, "stream_totals", target)
    q = ledger_stream.period_totals_stream(lines, _registry(spark, root), f"{out}/updates", f"{out}/checkpoint")
    q.awaitTermination()
    return ledger_stream.latest_totals(spark, f"{out}/updates")


def stream_archive_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Watch the raw area as a stream and consolidate each readable archive once."""
    from ..streaming import ledger_stream

    raw = tables.read_table_stream(spark, root, tables.RAW_ZONE)
    out = _place(spark, "stream_archives", target)
    q = ledger_stream.archive_stream(raw, _registry(spark, root), f"{out}/sink", f"{out}/checkpoint")
    q.awaitTermination()
    return ledger_stream.archive_stream_rows(spark, f"{out}/sink")


def resume_consolidation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Consolidate all chosen archives with per-group commits; returns the committed table."""
    from ..streaming import incremental

    return incremental.resume_consolidation(
        tables.raw_zone(spark, root), _registry(spark, root), _place(spark, "resume", target))


def incremental_archive_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One incremental run over the raw area as it is now; returns the table after the run."""
    from ..streaming import incremental

    return incremental.incremental_ingest(
        tables.raw_zone(spark, root), _registry(spark, root), _place(spark, "incremental", target))


def refresh_all(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The whole chain: manifest, registry, archives, landed lines, statistics, star-schema load, reports.

    The star schema is loaded from the landed lines; the archives are consolidated
    beside them. Writes what each consolidation promises into ``archives`` and
    ``lines`` below ``target``, which must not hold an earlier run. Returns one row
    per step with the rows it produced.
    """
    from . import warehouse
    from .sizing import work_dir

    out = _place(spark, "refresh", target)
    manifest = archive_manifest(spark, root).count()
    build = _registry_build(spark, root)
    records = _landed(spark, root, f"{out}/archives")
    unpacked = _published(etl.consolidate_records(records, build), f"{out}/archives")
    landed = _published(etl.consolidate_lines(tables.ledger_lines(spark, root), build), f"{out}/lines")
    loaded = {r["table_name"]: r["rows"] for r in warehouse.load_star_schema(
        ledger_ops.dimension_rows(landed), ledger_ops.fact_rows(landed),
        reports.expense_stats(ledger_ops.consolidated_view(landed)),
        WAREHOUSE_DATABASE, work_dir(spark, "warehouse")).collect()}
    found = reports.star_schema_reports(
        spark.table(f"{WAREHOUSE_DATABASE}.despesas"), spark.table(f"{WAREHOUSE_DATABASE}.operadoras"))
    rows = {r["report"]: r["rows"] for r in found.groupBy("report").agg(
        F.count_distinct("position").alias("rows")).collect()}  # three reports
    steps = [
        ("archive_manifest", manifest),
        ("build_registry", build.rows),
        ("land_archive_records", records.count()),
        ("archive_rejects", spark.read.parquet(f"{out}/archives/quarantine").count()),
        ("consolidate_expenses", unpacked.count()),
        ("consolidate_landed_lines", loaded["despesas"]),
        ("expense_stats", loaded["despesas_agregadas"]),
        ("dimension_operators", loaded["operadoras"]),
        *[(report, rows.get(report, 0)) for report in ("top_growth", "top_regions", "count_above_average")],
    ]
    return spark.createDataFrame(steps, "step string, rows bigint")


def archive_landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter: claim lines and totals unpacked from the archives against the landed ledger lines.

    Spots quarters whose landing is incomplete or loaded twice (complements and
    re-filings land as extra lines), without needing the registry.
    """
    records = archives.landed_records(_parsed(spark, root))
    archived = ledger_ops.claim_lines(ledger_ops.clean_records(records))
    landed = ledger_ops.claim_lines(ledger_ops.clean_ledger_lines(tables.ledger_lines(spark, root)))
    return reports.reconcile_periods(
        archived.withColumnRenamed("valor", "valor_despesa"), landed.withColumnRenamed("valor", "valor_despesa"))
