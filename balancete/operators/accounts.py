"""Reports along the hierarchy of account codes, where a code's prefixes are its parents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from ..functions.periods import quarter_index
from ..functions.text import contains_any_upper, readable, strip_unicode


def hierarchy_totals(claims: DataFrame) -> DataFrame:
    """Claim totals per quarter for every account code and its parents, each amount counted once.

    ``claims`` has ``reg_key, trimestre, conta, valor``. An operator may file a parent
    account beside its children, which carry the same amount again; such parents are
    left out. Lines without a code count under a null one at level 0.

    Lines are first summed per operator, quarter and code. In code order all codes with a
    given prefix follow it directly, so one look at the next code tells a parent.
    """
    per_code = claims.groupBy("reg_key", "trimestre", F.nullif("conta", F.lit("")).alias("conta")).agg(
        F.sum("valor").alias("total"), F.count(F.lit(1)).alias("lines"))
    following = F.lead("conta").over(Window.partitionBy("reg_key", "trimestre").orderBy(F.asc_nulls_first("conta")))
    parent = F.coalesce(following.startswith(F.col("conta")), F.lit(False))
    leaves = per_code.withColumn("parent", parent).filter(~F.col("parent")).groupBy("trimestre", "conta").agg(
        F.sum("total").alias("total"), F.sum("lines").alias("lines"))
    length = F.coalesce(F.char_length("conta"), F.lit(0))
    levels = F.when(length == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), length))
    raised = leaves.withColumn("nivel", F.explode(levels)).withColumn("conta", F.col("conta").substr(F.lit(1), F.col("nivel")))
    return raised.groupBy("trimestre", "conta", "nivel").agg(
        F.sum("total").cast(TOTAL).alias("total"), F.sum("lines").alias("lines"))


def rollforward(lines: DataFrame) -> DataFrame:
    """Opening balance, movement and closing balance of every operator's accounts, quarter by quarter.

    ``lines`` has ``reg_key, conta, trimestre, inicial, valor``. ``gap`` is what the opening
    balance differs by from the closing balance of the calendar quarter just before; it is
    null where that quarter was not filed. Null keys and accounts are values of their own.
    """
    sums = lines.groupBy(F.col("reg_key").alias("reg_ans"), F.nullif("conta", F.lit("")).alias("conta"), "trimestre").agg(
        F.sum("inicial").cast(TOTAL).alias("opening"), F.sum("valor").cast(TOTAL).alias("closing"))
    by_quarter = Window.partitionBy("reg_ans", "conta").orderBy("_quarter")
    follows = F.lag("_quarter").over(by_quarter) == F.col("_quarter") - 1
    rows = sums.withColumn("_quarter", quarter_index("trimestre")).withColumn(
        "previous_closing", F.when(follows, F.lag("closing").over(by_quarter)))
    return rows.select("reg_ans", "conta", "trimestre", "opening", (F.col("closing") - F.col("opening")).cast(TOTAL).alias("movement"),
                       "closing", "previous_closing", (F.col("opening") - F.col("previous_closing")).cast(TOTAL).alias("gap"))


def described_accounts(lines: DataFrame) -> DataFrame:
    """One row per account code of landed lines: its commonest readable name, lines and claim lines.

    A line that was landed several times counts once. Ties between names go to the first
    in code point order; an account without any description has a null name.
    """
    once = lines.select("folder", "file_name", "line_no", strip_unicode("cd_conta_contabil").alias("conta"), "descricao").filter(
        "conta <> ''").dropDuplicates(["folder", "file_name", "line_no"])
    texts = once.groupBy("conta", "descricao").agg(F.count(F.lit(1)).alias("lines"))
    claim = contains_any_upper(strip_unicode("descricao"))
    names = texts.groupBy("conta", F.nullif(F.upper(strip_unicode(readable("descricao"))), F.lit("")).alias("name")).agg(
        F.sum("lines").alias("lines"), F.sum(F.when(claim, F.col("lines")).otherwise(0)).alias("claim_lines"))
    commonest = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("lines")).alias("rank"), "name")))
    return names.groupBy("conta").agg(commonest["name"].alias("name"), F.sum("lines").alias("lines"),
                                      F.sum("claim_lines").alias("claim_lines"))


def chart_of_accounts(described: DataFrame) -> DataFrame:
    """Accounts with their place in the hierarchy, in which a code's prefixes are its parents.

    ``described`` has one row per ``conta``. Codes are short, so every code is joined to
    the codes among its prefixes: the longest is its parent, their number its depth.
    """
    length = F.char_length("conta")
    prefixes = described.filter(length > 1).select("conta", F.explode(F.sequence(F.lit(1), length - 1)).alias("n")).select(
        "conta", F.col("conta").substr(F.lit(1), F.col("n")).alias("parent"))
    above = prefixes.join(described.select(F.col("conta").alias("parent")), "parent").groupBy("conta").agg(
        F.max("parent").alias("parent"), F.count(F.lit(1)).alias("above"))  # of two prefixes the longer one is greater
    parents = above.select(F.col("parent").alias("conta"), F.lit(False).alias("leaf")).distinct()
    return described.join(above, "conta", "left").join(parents, "conta", "left").select(
        "conta", "name", "parent", (F.coalesce("above", F.lit(0)) + 1).cast("int").alias("depth"),
        F.coalesce("leaf", F.lit(True)).alias("leaf"), "lines", "claim_lines")
