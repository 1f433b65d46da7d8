"""Statistics and reports over consolidated claim expenses and the star schema.

Plans aggregate before they join: line-level facts are first reduced to one
row per operator (and quarter), which Spark does partially inside each task,
so a hot operator costs one row per task, and only those small totals meet the
dimension. Money sums are exact decimals; means, deviations and percentages
are doubles computed from the exact sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import TOTAL, format_brl, round_half_even_2
from ..functions.periods import QUARTER_LABEL, quarter_index

NOT_AVAILABLE = "ND"


def _exact_sum(col: str) -> F.Column:
    return F.sum(col).cast(TOTAL)


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


# ---------------------------------------------------------------- building blocks

def entity_period_totals(facts: DataFrame) -> DataFrame:
    """Total and line count per operator and quarter label (nulls are groups)."""
    return facts.groupBy("reg_ans", "trimestre").agg(
        _exact_sum("valor_despesa").alias("total"), F.count(F.lit(1)).alias("lines"))


def operator_periods(enriched: DataFrame) -> DataFrame:
    """Per (reg_ans, trimestre): total, lines and the operator's attributes, in one aggregation.

    A key's lines all carry the same attributes (one registry row), so adding
    them to the grouping keys does not split groups; it keeps the aggregation
    hash-based (numeric buffers only) instead of sort-based. Per-quarter totals
    and the operator dimension are both projections of this small result.
    """
    return enriched.groupBy("reg_ans", "trimestre", "cnpj", "razao_social", "uf", "modalidade").agg(
        _exact_sum("valor_despesa").alias("total"), F.count(F.lit(1)).alias("lines"))


def totals_of(periods: DataFrame) -> DataFrame:
    """Per-quarter totals (``reg_ans, trimestre, total, lines``) from :func:`operator_periods`."""
    return periods.select("reg_ans", "trimestre", "total", "lines")


def dimension_of(periods: DataFrame) -> DataFrame:
    """The operator dimension from :func:`operator_periods`: one row per reg_ans."""
    return periods.select("reg_ans", "cnpj", "razao_social", "uf", "modalidade").distinct()


def period_means(totals: DataFrame) -> DataFrame:
    """Market mean of operator totals per quarter, over operators present in it."""
    return totals.groupBy("trimestre").agg(
        F.count(F.lit(1)).alias("operators"), F.sum("total").alias("_sum")
    ).select("trimestre", "operators", _ratio(F.col("_sum"), F.col("operators")).alias("mean_total"))


def _above_mean_periods(totals: DataFrame) -> DataFrame:
    """(reg_ans, trimestre) rows strictly above their quarter's mean, compared exactly."""
    t = totals.filter(F.col("trimestre").isNotNull())
    sums = t.groupBy("trimestre").agg(F.count(F.lit(1)).alias("operators"), F.sum("total").alias("period_sum"))
    j = t.join(sums, "trimestre")
    # total > period_sum / operators  <=>  total * operators > period_sum (exact decimals)
    return j.filter(F.col("total") * F.col("operators") > F.col("period_sum")).select("reg_ans", "trimestre")


def consistent_entities(totals: DataFrame, min_periods: int = 2) -> DataFrame:
    """Operators above the quarterly market mean in at least ``min_periods`` quarters."""
    return (
        _above_mean_periods(totals).groupBy("reg_ans").agg(F.count(F.lit(1)).alias("periods_above"))
        .filter(F.col("periods_above") >= min_periods)
    )


def count_above_average(facts: DataFrame, min_periods: int = 2) -> DataFrame:
    """One row: how many operators beat the quarterly mean in ``min_periods``+ quarters."""
    consistent = consistent_entities(entity_period_totals(facts), min_periods)
    return consistent.agg(F.count(F.lit(1)).alias("qtd_operadoras_consistentes"))


# ---------------------------------------------------------------- growth

def period_pair(totals: DataFrame, start: str, end: str) -> DataFrame:
    """Per non-null operator: its ``start`` and ``end`` quarter totals (null where absent).

    One conditional aggregation over the per-quarter totals, so both quarters
    come from a single pass instead of a self-join.
    """
    t = totals.filter(F.col("reg_ans").isNotNull() & F.col("trimestre").isin(start, end))
    return t.groupBy("reg_ans").agg(
        F.sum(F.when(F.col("trimestre") == start, F.col("total"))).cast(TOTAL).alias("start_total"),
        F.sum(F.when(F.col("trimestre") == end, F.col("total"))).cast(TOTAL).alias("end_total"),
    )


def percent_change(start: str, end: str) -> Column:
    """Change in percent, rounded once to 2 decimals, halves away from zero; null from a zero start.

    Worked out on the decimals: a quotient in floating point would miss exact halves.
    """
    hundredths = F.expr(f"(20000 * abs({end} - {start}) + abs({start})) div (2 * abs({start}))")
    sign = F.signum(F.col(end) - F.col(start)) * F.signum(F.col(start))
    return F.when(F.col(start) != 0, sign * hundredths / 100)


def growth_all_entities(totals: DataFrame, dim: DataFrame, start: str = "1T2025", end: str = "3T2025",
                        min_base: float = 1000) -> DataFrame:
    """Growth between two quarters for every operator with both totals and start total above ``min_base``."""
    pair = period_pair(totals, start, end).filter(
        F.col("start_total").isNotNull() & F.col("end_total").isNotNull() & (F.col("start_total") > F.lit(min_base)))
    pct = percent_change("start_total", "end_total")
    named = pair.join(dim.select("reg_ans", "razao_social"), "reg_ans")
    return named.select("reg_ans", "razao_social", F.col("start_total").alias("valor_inicial"),
                        F.col("end_total").alias("valor_final"), pct.alias("crescimento_pct"))


def top_growth_from_totals(totals: DataFrame, dim: DataFrame, start: str = "1T2025", end: str = "3T2025",
                           min_base: float = 1000, k: int = 5) -> DataFrame:
    """Top ``k`` operators by percentage growth (ties by key), from per-quarter totals."""
    g = growth_all_entities(totals, dim, start, end, min_base)
    return g.orderBy(F.col("crescimento_pct").desc(), F.col("reg_ans")).limit(k).select(
        "razao_social", "valor_inicial", "valor_final", "crescimento_pct")


def top_growth(facts: DataFrame, dim: DataFrame, start: str = "1T2025", end: str = "3T2025",
               min_base: float = 1000, k: int = 5) -> DataFrame:
    """Top ``k`` operators by percentage growth from ``start`` to ``end`` (ties by key)."""
    return top_growth_from_totals(entity_period_totals(facts), dim, start, end, min_base, k)


def growth_between_quarters(totals: DataFrame, dim: DataFrame, start: str, end: str, min_base: float = 1000) -> DataFrame:
    """Growth between any two quarters, with every operator's rank by absolute and by relative change.

    Equal changes share a rank. The ranking sees one row per operator, not the expense lines.
    """
    growth = growth_all_entities(totals, dim, start, end, min_base).withColumn(
        "variacao", (F.col("valor_final") - F.col("valor_inicial")).cast(TOTAL))
    growth = growth.withColumn("crescimento_pct", F.col("crescimento_pct").cast("double"))

    def rank(by: str) -> Column:
        return F.rank().over(Window.orderBy(F.desc(by)))

    return growth.select("reg_ans", "razao_social", "valor_inicial", "valor_final", "variacao", "crescimento_pct",
                         rank("variacao").alias("rank_variacao"), rank("crescimento_pct").alias("rank_crescimento"))


def growth_dropouts(totals: DataFrame, start: str = "1T2025", end: str = "3T2025") -> DataFrame:
    """Operators with a total in exactly one of the two compared quarters."""
    in_s, in_e = F.col("start_total").isNotNull(), F.col("end_total").isNotNull()
    # A present total is never null (sums of non-null amounts), so presence is non-nullness.
    return period_pair(totals, start, end).filter(in_s != in_e).select(
        "reg_ans", in_s.alias("in_start"), in_e.alias("in_end"), "start_total", "end_total")


def top_growth_by_state(totals: DataFrame, dim: DataFrame, start: str = "1T2025", end: str = "3T2025",
                        min_base: float = 1000, k: int = 3) -> DataFrame:
    """The ``k`` fastest-growing operators in each state."""
    g = growth_all_entities(totals, dim, start, end, min_base).join(dim.select("reg_ans", "uf"), "reg_ans")
    g = g.filter(F.col("uf").isNotNull() & (F.col("uf") != NOT_AVAILABLE))
    w = Window.partitionBy("uf").orderBy(F.col("crescimento_pct").desc(), F.col("reg_ans"))
    return g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "uf", F.col("rank").cast("int").alias("rank"), "reg_ans", "razao_social", "crescimento_pct")


def quarter_over_quarter_growth(totals: DataFrame) -> DataFrame:
    """Growth of each operator from one calendar quarter to the next one."""
    t = totals.filter(F.col("reg_ans").isNotNull() & F.col("trimestre").rlike(QUARTER_LABEL)).select(
        "reg_ans", "trimestre", "total", quarter_index("trimestre").alias("qi"))
    before = Window.partitionBy("reg_ans").orderBy("qi")
    earlier = [F.lag(c).over(before).alias(f"prev_{c}") for c in ("qi", "trimestre", "total")]
    pairs = t.select("*", *earlier).filter(F.col("prev_qi") == F.col("qi") - 1)
    return pairs.select("reg_ans", "trimestre", "prev_trimestre", "prev_total", "total",
                        percent_change("prev_total", "total").alias("growth_pct"))


def restatement_impact(claims: DataFrame) -> DataFrame:
    """Per operator and quarter with a rectified filing: claims as first filed, as restated, and the difference.

    ``claims`` has ``reg_ans, trimestre, valor_despesa, restated``.
    """
    def part(restated: bool) -> tuple[Column, Column]:
        mine = F.col("restated") == restated
        total = F.coalesce(F.sum(F.when(mine, F.col("valor_despesa"))), F.lit(0)).cast(TOTAL)
        return F.count_if(mine), total

    (first_lines, first), (later_lines, later) = part(False), part(True)
    per = claims.groupBy("reg_ans", "trimestre").agg(
        first_lines.alias("original_lines"), later_lines.alias("restated_lines"),
        first.alias("original_total"), later.alias("restated_total"))
    return per.filter("restated_lines > 0").withColumn(
        "difference", (F.col("restated_total") - F.col("original_total")).cast(TOTAL))


# ---------------------------------------------------------------- states and categories

def _operator_states(totals: DataFrame, dim: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Operator-level totals (per ``by``) with the operator's state; 'ND' and null states dropped."""
    per_op = totals.filter(F.col("reg_ans").isNotNull()).groupBy("reg_ans", *by).agg(
        F.sum("total").alias("total"), F.sum("lines").alias("lines"))
    states = dim.filter(F.col("reg_ans").isNotNull()).select("reg_ans", "uf")
    return per_op.join(states, "reg_ans").filter(F.col("uf") != NOT_AVAILABLE)


def region_totals_from_totals(totals: DataFrame, dim: DataFrame) -> DataFrame:
    """Per state: total, mean per fact row and mean per distinct operator."""
    j = _operator_states(totals, dim, ())
    agg = j.groupBy("uf").agg(F.sum("total").alias("t"), F.sum("lines").alias("n"), F.count(F.lit(1)).alias("ops"))
    return agg.select(
        "uf", F.col("t").cast(TOTAL).alias("total_despesas"),
        _ratio(F.col("t"), F.col("n")).alias("media_por_lancamento"),
        _ratio(F.col("t"), F.col("ops")).alias("media_por_operadora"))


def region_totals(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per state: total, mean per fact row and mean per distinct operator."""
    return region_totals_from_totals(entity_period_totals(facts), dim)


def top_regions_from_totals(totals: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the greatest total claim expenses (ties by state)."""
    return region_totals_from_totals(totals, dim).orderBy(F.col("total_despesas").desc(), F.col("uf")).limit(k)


def top_regions(facts: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the greatest total claim expenses (ties by state)."""
    return top_regions_from_totals(entity_period_totals(facts), dim, k)


def region_report_formatted(regions: DataFrame) -> DataFrame:
    """State report with money rendered as ``R$ 1,234.50``."""
    return regions.select("uf", format_brl("total_despesas").alias("total_fmt"),
                          format_brl("media_por_operadora").alias("media_fmt"))


def state_period_totals(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per state and quarter: total and distinct operators."""
    return state_period_totals_from_totals(entity_period_totals(facts), dim)


def state_period_totals_from_totals(totals: DataFrame, dim: DataFrame) -> DataFrame:
    """Per state and quarter: total and distinct operators, from per-quarter totals."""
    j = _operator_states(totals, dim, ("trimestre",))
    return j.groupBy("uf", "trimestre").agg(
        F.sum("total").cast(TOTAL).alias("total_despesas"), F.count(F.lit(1)).alias("operators"))


def category_period_totals(consolidated: DataFrame) -> DataFrame:
    """Per plan category and quarter: total, lines and distinct operators."""
    per_op = consolidated.groupBy("modalidade", "trimestre", "reg_ans").agg(
        F.sum("valor_despesa").alias("t"), F.count(F.lit(1)).alias("n"))
    return per_op.groupBy("modalidade", "trimestre").agg(
        F.sum("t").cast(TOTAL).alias("total_despesas"), F.sum("n").alias("lines"),
        F.count("reg_ans").alias("operators"))


def approx_entities_by_state(consolidated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct operators per state (HyperLogLog++, mergeable per task)."""
    rows = consolidated.filter(F.col("uf").isNotNull() & F.col("reg_ans").isNotNull())
    return rows.groupBy("uf").agg(F.approx_count_distinct("reg_ans", rsd).alias("operators_approx"))


def approx_amount_quantiles(consolidated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of entry amounts per quarter (mergeable sketches)."""
    q = F.percentile_approx(F.col("valor_despesa").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = consolidated.filter(F.col("trimestre").isNotNull()).groupBy("trimestre").agg(q.alias("q"))
    return agg.select("trimestre", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- statistics per company

def expense_stats(consolidated: DataFrame) -> DataFrame:
    """Statistics per company name and state, largest total first.

    Rows with a null or empty name (white-space names stay) or a null state are
    left out. ``media_trimestral`` is the mean per entry (not per quarter) and
    ``desvio_padrao`` the sample deviation, 0 for one-row groups; both rounded
    to 2 places, ties to even. Operators sharing a name and state form one group.
    """
    rows = consolidated.filter(
        F.col("razao_social").isNotNull() & (F.col("razao_social") != "") & F.col("uf").isNotNull())
    agg = rows.groupBy("razao_social", "uf").agg(
        _exact_sum("valor_despesa").alias("total_despesas"),
        F.count(F.lit(1)).alias("qtd_lancamentos"),
        F.stddev_samp(F.col("valor_despesa").cast("double")).alias("sd"),
    )
    return agg.select(
        "razao_social", "uf", "total_despesas",
        round_half_even_2(_ratio(F.col("total_despesas"), F.col("qtd_lancamentos"))).alias("media_trimestral"),
        round_half_even_2(F.coalesce(F.col("sd"), F.lit(0.0))).alias("desvio_padrao"),
        "qtd_lancamentos",
    ).orderBy(F.col("total_despesas").desc(), "razao_social", "uf")


def top_expense_groups(stats: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` statistics rows in report order."""
    return stats.orderBy(F.col("total_despesas").desc(), "razao_social", "uf").limit(k)


def entity_quarterly_stats(totals: DataFrame) -> DataFrame:
    """Per operator, statistics over its quarterly totals (a true mean per quarter)."""
    t = totals.filter(F.col("trimestre").isNotNull())
    agg = t.groupBy("reg_ans").agg(
        F.count(F.lit(1)).alias("periods"), F.sum("total").alias("_sum"),
        F.stddev_samp(F.col("total").cast("double")).alias("sd"),
        F.min("total").alias("min_total"), F.max("total").alias("max_total"))
    return agg.select(
        "reg_ans", "periods", F.col("_sum").cast(TOTAL).alias("total"),
        _ratio(F.col("_sum"), F.col("periods")).alias("mean_per_period"),
        F.coalesce(F.col("sd"), F.lit(0.0)).alias("stddev_per_period"),
        "min_total", "max_total")


def market_share_by_period(totals: DataFrame) -> DataFrame:
    """Each operator's share of its quarter's total; null when that total is 0."""
    t = totals.filter(F.col("trimestre").isNotNull())
    sums = t.groupBy("trimestre").agg(F.sum("total").alias("period_total"))
    j = t.join(sums, "trimestre")
    share = F.when(F.col("period_total") != 0, _ratio(F.col("total"), F.col("period_total")))
    return j.select("reg_ans", "trimestre", "total", share.alias("share"))


def namesake_groups(dim: DataFrame) -> DataFrame:
    """Company names held by two or more operators in one state."""
    d = dim.filter(F.col("razao_social").isNotNull() & (F.col("razao_social") != "") & F.col("uf").isNotNull())
    return d.groupBy("razao_social", "uf").agg(F.count_distinct("reg_ans").alias("operators")).filter(
        F.col("operators") >= 2)


def star_schema_reports(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """The growth, state and above-average reports in one long table: report, position, label, measure, value."""
    totals = entity_period_totals(facts)

    def long(report: str, rows: DataFrame, order: list[Column], label: Column, measures: list[str]) -> DataFrame:
        # A report has a handful of rows, so numbering them needs no partitions.
        placed = rows.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
            F.lit(report).alias("report"), "position", label.cast("string").alias("label"),
            *[F.col(m).cast("double").alias(m) for m in measures])
        return placed.unpivot(["report", "position", "label"], measures, "measure", "value")

    by_growth = [F.desc("crescimento_pct"), F.asc("reg_ans")]
    growth = growth_all_entities(totals, dim).orderBy(*by_growth).limit(5)
    regions = top_regions_from_totals(totals, dim)
    count = count_above_average(facts)
    return (
        long("top_growth", growth, by_growth, F.col("razao_social"), ["valor_inicial", "valor_final", "crescimento_pct"])
        .unionByName(long("top_regions", regions, [F.desc("total_despesas"), F.asc("uf")], F.col("uf"),
                          ["total_despesas", "media_por_lancamento", "media_por_operadora"]))
        .unionByName(long("count_above_average", count, [F.lit(1)], F.lit(None), ["qtd_operadoras_consistentes"])))


# ---------------------------------------------------------------- audits of the consolidation

def match_audit(enriched: DataFrame) -> DataFrame:
    """One row: consolidated rows without a registry match, and all rows."""
    return enriched.agg(F.count_if(~F.col("matched")).alias("unmatched_rows"),
                        F.count(F.lit(1)).alias("total_rows"))


def unmatched_keys(enriched: DataFrame) -> DataFrame:
    """Keys the registry does not know, with their lines, total and distinct quarters."""
    rows = enriched.filter(~F.col("matched"))
    per_q = rows.groupBy("reg_ans", "trimestre").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_despesa").alias("t"))
    return per_q.groupBy("reg_ans").agg(
        F.sum("n").alias("lines"), F.sum("t").cast(TOTAL).alias("total_despesas"),
        F.count("trimestre").alias("periods"))


def period_coverage(enriched: DataFrame) -> DataFrame:
    """Per quarter: lines, operators, matched operators, unmatched lines and total."""
    per_op = enriched.groupBy("trimestre", "reg_ans", "matched").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_despesa").alias("t"))
    return per_op.groupBy("trimestre").agg(
        F.sum("n").alias("lines"),
        F.count("reg_ans").alias("operators"),
        F.count(F.when(F.col("matched"), F.col("reg_ans"))).alias("matched_operators"),
        F.coalesce(F.sum(F.when(~F.col("matched"), F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched_lines"),
        F.sum("t").cast(TOTAL).alias("total_despesas"))


def kept_rows_per_file(cleaned: DataFrame) -> DataFrame:
    """Per landed file: its lines and how many passed the claim filter (0 included)."""
    return cleaned.groupBy("folder", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_claim")).alias("kept_rows"))


def amount_parse_audit(cleaned: DataFrame) -> DataFrame:
    """Per landed file: lines, unreadable balances, and unreadable balances on claim lines."""
    bad = ~F.col("amount_ok")
    return cleaned.groupBy("folder", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("failed"),
        F.count_if(bad & F.col("is_claim")).alias("failed_claim"))


def claim_account_totals(cleaned: DataFrame) -> DataFrame:
    """Per account code and quarter: claim lines, total and distinct operators.

    ``cleaned`` must carry a trimmed ``cd_conta_contabil`` column.
    """
    per_op = cleaned.filter(F.col("is_claim")).groupBy("cd_conta_contabil", "trimestre", "reg_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("t"))
    return per_op.groupBy("cd_conta_contabil", "trimestre").agg(
        F.sum("n").alias("lines"), F.sum("t").cast(TOTAL).alias("total"), F.count("reg_key").alias("operators"))



def reconcile_periods(archived: DataFrame, landed: DataFrame) -> DataFrame:
    """Per quarter label: claim lines and totals from two sources side by side, with differences.

    Both inputs carry ``trimestre`` and ``valor_despesa`` (claim rows). A quarter
    present in only one source shows zeros for the other.
    """
    def per_period(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("trimestre").agg(
            F.count(F.lit(1)).alias(f"{prefix}_lines"), _exact_sum("valor_despesa").alias(f"{prefix}_total"))

    a, b = per_period(archived, "archive"), per_period(landed, "landed")
    j = a.join(b, a["trimestre"].eqNullSafe(b["trimestre"]), "full_outer")
    zero = F.lit(0).cast(TOTAL)
    return j.select(
        F.coalesce(a["trimestre"], b["trimestre"]).alias("trimestre"),
        F.coalesce("archive_lines", F.lit(0)).alias("archive_lines"),
        F.coalesce("archive_total", zero).alias("archive_total"),
        F.coalesce("landed_lines", F.lit(0)).alias("landed_lines"),
        F.coalesce("landed_total", zero).alias("landed_total"),
        (F.coalesce("landed_lines", F.lit(0)) - F.coalesce("archive_lines", F.lit(0))).alias("line_diff"),
        (F.coalesce("landed_total", zero) - F.coalesce("archive_total", zero)).cast(TOTAL).alias("total_diff"),
    )
