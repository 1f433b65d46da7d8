"""Jobs that write: every promised output is there, and a second run continues the first."""

from __future__ import annotations

import os

import pytest

from balancete.plans import jobs
from balancete.sources import archives, stage_csv


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_consolidation_of_lines_writes_table_export_and_counts(spark, root, scratch_dir):
    out = f"{scratch_dir}/lines"
    rows = jobs.consolidate_landed_lines(spark, root, out).count()
    assert rows == jobs.clean_ledger_lines(spark, root).filter("is_claim").count() > 0
    assert stage_csv.read_stage_text(spark, stage_csv.latest_version(spark, f"{out}/stage_csv")).count() == rows
    assert spark.read.parquet(f"{out}/match_audit").collect() == jobs.match_audit(spark, root).collect()
    kept = spark.read.parquet(f"{out}/kept_rows_per_file")
    assert sorted(kept.collect()) == sorted(jobs.kept_rows_per_file(spark, root).collect())


def test_consolidation_of_archives_writes_quarantine_and_rows_per_member(spark, root, scratch_dir):
    out = f"{scratch_dir}/archives"
    rows = jobs.consolidate_expenses(spark, root, out).count()
    per_member = spark.read.parquet(f"{out}/kept_rows_per_member")
    assert per_member.agg({"kept_rows": "sum"}).first()[0] == rows > 0
    assert per_member.agg({"records": "sum"}).first()[0] == spark.read.parquet(f"{out}/records").count()
    members = jobs.archive_member_inventory(spark, root).select("archive_path", "member", "records")
    assert sorted(per_member.select(members.columns).collect()) == sorted(members.collect())
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert sorted(quarantine.collect(), key=str) == sorted(jobs.archive_rejects(spark, root).collect(), key=str)
    assert archives.select_archives(spark.read.parquet(f"{root}/raw_zone.parquet")).count() > 0


def test_statistics_are_written_with_upper_case_headers(spark, root, scratch_dir):
    jobs.expense_stats(spark, root, scratch_dir)
    stats = jobs.expense_stats(spark, root, scratch_dir).collect()  # takes the place of the first run's file
    written = spark.read.options(header=True, sep=";", escape='"').csv(
        stage_csv.latest_version(spark, f"{scratch_dir}/stats_csv"))
    assert written.columns == [c.upper() for c in stats[0].asDict()]
    assert sorted(r["TOTAL_DESPESAS"] for r in written.collect()) == sorted(str(r["total_despesas"]) for r in stats)


def test_a_second_export_takes_the_place_of_the_first(spark, root, scratch_dir):
    out = f"{scratch_dir}/export"
    first = jobs.export_consolidated_csv(spark, root, out).count()
    version = stage_csv.latest_version(spark, out)
    assert jobs.export_consolidated_csv(spark, root, out).count() == first
    assert stage_csv.latest_version(spark, out) > version


@pytest.mark.parametrize("job", [jobs.stream_consolidate_lines, jobs.stream_archive_ingest,
                                 jobs.resume_consolidation, jobs.incremental_archive_ingest])
def test_a_second_run_reads_no_finished_input_again(spark, root, scratch_dir, job):
    files = lambda: {f for d, _, names in os.walk(scratch_dir) for f in names
                     if f.startswith("part-") and os.path.getsize(os.path.join(d, f))}
    first = sorted(job(spark, root, scratch_dir).collect(), key=str)
    written = files()
    assert sorted(job(spark, root, scratch_dir).collect(), key=str) == first != []
    assert files() == written


def test_merging_late_filings_goes_on_in_the_same_table(spark, root, scratch_dir):
    first = sorted(jobs.merge_late_filings(spark, root, target=scratch_dir).collect(), key=str)
    before = {r["reg_ans"] for r in first}
    # A later cutoff merges fewer filings, into the table as the first run left it.
    again = sorted(jobs.merge_late_filings(spark, root, "2100-01-01 00:00:00+00:00", scratch_dir).collect(), key=str)
    assert again == first and before


def test_reports_on_stored_tables_equal_the_direct_ones(spark, root):
    found = {(r["report"], r["position"], r["measure"]): (r["label"], r["value"])
             for r in jobs.reports_from_loaded_tables(spark, root).collect()}
    growth, regions = jobs.top_growth(spark, root).collect(), jobs.top_regions(spark, root).collect()
    want = {("count_above_average", 1, "qtd_operadoras_consistentes"):
            (None, float(jobs.count_above_average(spark, root).first()[0]))}
    for report, rows, label in (("top_growth", growth, "razao_social"), ("top_regions", regions, "uf")):
        for place, row in enumerate(rows, start=1):
            want |= {(report, place, m): (row[label], float(v)) for m, v in row.asDict().items() if m != label}
    assert found == want


def test_growth_between_a_quarter_and_itself_is_nothing(spark, root):
    rows = jobs.growth_between_quarters(spark, root, "2T2024", "2T2024").collect()
    assert rows and all((r["variacao"], r["crescimento_pct"], r["rank_variacao"], r["rank_crescimento"]) == (0, 0, 1, 1)
                        for r in rows)
    rows = jobs.growth_between_quarters(spark, root).collect()
    for r in rows:
        assert r["variacao"] == r["valor_final"] - r["valor_inicial"]
        assert r["rank_variacao"] == 1 + sum(o["variacao"] > r["variacao"] for o in rows)
        assert r["rank_crescimento"] == 1 + sum(o["crescimento_pct"] > r["crescimento_pct"] for o in rows)
