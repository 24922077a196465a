"""Lending totals for every drill-down by place, industry, program and year."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import text as T
from creditlens.plans.marts import MONEY, state_regions
from creditlens.plans.sketches import borrower_identity
from creditlens.session import cut_lineage, sized_broadcast

DIMENSIONS = ["region", "state", "sector", "program", "fiscal_year"]
#: A task spreads about so many rows over all levels, and holds the different ones.
ROWS_PER_TASK = 50_000
#: Dimensions chosen on each level. A state lies in one region, so it never stands without it.
LEVELS = [{*place, *(d for d, chosen in zip(DIMENSIONS[2:], choice, strict=True) if chosen)}
          for place in ((), ("region",), ("region", "state")) for choice in product((False, True), repeat=3)]


def _on_all_levels() -> Column:
    """The row's cell on each level, with 'ALL' for dimensions that the level leaves out."""
    return F.inline(F.array(*[F.struct(*[(F.col(d) if d in level else F.lit("ALL")).alias(d) for d in DIMENSIONS])
                              for level in LEVELS]))


def _count_distinct(cells: DataFrame, name: str, measure: str, tasks: int) -> DataFrame:
    """Different values of ``name`` in the cells of all levels.

    Rows of one value are brought together once. Each cell then counts a value within one task, and these counts add
    up. So the rows spread over the levels are never shuffled. A value that very many loans share comes as one row a cell.
    """
    seen = cells.filter(F.col(name).isNotNull()).select(*DIMENSIONS, name).distinct().repartition(tasks, name)
    spread = seen.select(name, _on_all_levels()).distinct()
    return spread.groupBy(DIMENSIONS).agg(F.count("*").alias(measure))


def funding_cube(staged: DataFrame, geo: DataFrame) -> DataFrame:
    """Loans, amount, lenders and borrowers for each combination of values on 24 levels.

    Unknown values are 'UNKNOWN'. Loans and amounts of a level add up to those of the row with 'ALL'
    throughout; distinct lenders and borrowers don't.
    """
    regions = sized_broadcast(state_regions(geo).withColumnRenamed("state", "of_state"))
    values = {"region": F.col("region"), "state": F.col("borrstate"), "sector": F.col("sector"), "program": F.col("program"),
              "fiscal_year": T.fiscal_year("approvaldate").cast("string")}
    loans = staged.join(regions, F.col("borrstate") == F.col("of_state"), "left").select(
        *[F.coalesce(v, F.lit("UNKNOWN")).alias(d) for d, v in values.items()],
        "grossapproval", T.lender_key("lender").alias("lender"), borrower_identity(staged).alias("borrower"))
    # what is counted, once for each combination that occurs
    cells = cut_lineage(loans.groupBy(*DIMENSIONS, "lender", "borrower").agg(
        F.count("*").alias("n_loans"), F.sum("grossapproval").cast(MONEY).alias("amount")))
    sums = (cells.groupBy(DIMENSIONS).agg(F.sum("n_loans").alias("n_loans"), F.sum("amount").cast(MONEY).alias("amount"))
            .select("n_loans", "amount", _on_all_levels()))
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism, cells.count() // ROWS_PER_TASK)
    parts = [sums, _count_distinct(cells, "lender", "n_lenders", tasks), _count_distinct(cells, "borrower", "n_borrowers", tasks)]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.groupBy(DIMENSIONS).agg(*[
        F.coalesce(F.sum(c).cast(t), F.lit(0).cast(t)).alias(c)
        for c, t in (("n_loans", "long"), ("amount", MONEY), ("n_lenders", "long"), ("n_borrowers", "long"))])
