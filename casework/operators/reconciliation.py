"""Compare two versions of the fact, and bring a stored fact in line with an edited catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.rules import ELAPSED, Rules
from casework.schemas import FACT_COLUMNS


def compare_facts(maintained: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Requests whose distinct rows differ between two facts: ``sr_number, finding, maintained_status, rebuilt_status``.

    ``missing`` requests are in the rebuilt fact only, ``surplus`` ones in the maintained fact only, ``outdated`` ones in
    both with other rows. Ages of open requests don't count, since they depend on the day of the run. Nulls equal nulls.
    """
    compared = [c for c in FACT_COLUMNS if c != "open_days"]
    side = lambda fact, old: fact.select(*compared, F.lit(old).alias("old"))
    # One exchange by request serves both groupings; a request has few rows in a fact.
    both = side(maintained, True).unionByName(side(rebuilt, False)).repartition("sr_number")
    rows = both.groupBy(*compared).agg(F.bool_or("old").alias("in_old"), F.bool_or(~F.col("old")).alias("in_new"))

    def status(present: str) -> Column:
        is_open = F.bool_or(F.when(F.col(present), F.col("status") == "Open"))
        return F.when(is_open, "Open").when(F.bool_or(present), "Completed")

    found = rows.groupBy("sr_number").agg(
        F.bool_or(F.col("in_old") != F.col("in_new")).alias("differs"), status("in_old").alias("maintained_status"), status("in_new").alias("rebuilt_status")
    )
    finding = F.when(F.col("maintained_status").isNull(), "missing").when(F.col("rebuilt_status").isNull(), "surplus").otherwise("outdated")
    return found.where("differs").select("sr_number", finding.alias("finding"), "maintained_status", "rebuilt_status")


def _catalog_lines(categories: DataFrame, rules: Rules) -> DataFrame:
    """Distinct catalog lines of wanted types; ``line`` identifies one within its type, nulls included."""
    lines = categories.select("sr_type", "sr_category", "sr_subcategory").distinct()
    return lines.where(~F.col("sr_type").isin(*rules.excluded_types)).withColumn("line", _line())


def _line() -> Column:
    return F.to_json(F.struct("sr_category", "sr_subcategory"))


def recategorise(fact: DataFrame, categories: DataFrame, rules: Rules = ELAPSED) -> tuple[DataFrame, DataFrame]:
    """The fact with the categories of the current catalog, and the rows that leave it.

    Rows under a line that the catalog still has stay unchanged. For every line of its type that a request lacks, it gets a copy of
    its smallest row of that type (other columns in table order, nulls first). Other rows leave, as do all rows of unwanted
    types. A second run changes nothing.
    """
    lines = _catalog_lines(categories, rules)
    known = lines.select("sr_type", "line", F.lit(True).alias("stays"))
    tagged = fact.select(*FACT_COLUMNS).withColumn("line", _line()).join(known, ["sr_type", "line"], "left")
    copied = [c for c in FACT_COLUMNS if c not in ("sr_category", "sr_subcategory")]
    # The lines kept by one request and type are at most those of the catalog.
    requests = tagged.groupBy("sr_number", "sr_type").agg(
        F.min(F.struct(*copied)).alias("row"), F.collect_set(F.when(F.col("stays"), F.col("line"))).alias("lines")
    )
    lacking = requests.select("row", "lines", F.col("sr_type")).join(lines, "sr_type").where(~F.array_contains("lines", F.col("line")))
    added = lacking.select("row.*", "sr_category", "sr_subcategory").select(*FACT_COLUMNS)
    return tagged.where("stays").select(*FACT_COLUMNS).unionByName(added), tagged.where("stays IS NULL").select(*FACT_COLUMNS)


# Reference SQL: history under the current catalog.
RECATEGORISE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM request_categories WHERE sr_type <> 'Aircraft Noise Complaint'),
f AS (
  SELECT h.*, EXISTS (SELECT 1 FROM c WHERE c.sr_type = h.sr_type AND c.sr_category IS NOT DISTINCT FROM h.sr_category
                      AND c.sr_subcategory IS NOT DISTINCT FROM h.sr_subcategory) AS stays
  FROM fact_history h
),
s AS (
  SELECT * EXCLUDE (rn, sr_category, sr_subcategory, stays) FROM (
    SELECT *, row_number() OVER (PARTITION BY sr_number, sr_type ORDER BY status NULLS FIRST, created_date NULLS FIRST,
      completion_days NULLS FIRST, closed_date NULLS FIRST, open_days NULLS FIRST, street_address NULLS FIRST,
      area_number NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS rn FROM f) WHERE rn = 1
)
SELECT * EXCLUDE (stays) FROM f WHERE stays
UNION ALL
SELECT s.sr_number, s.sr_type, s.status, s.created_date, s.completion_days, s.closed_date, s.open_days, c.sr_category, c.sr_subcategory,
       s.street_address, s.area_number, s.latitude, s.longitude
FROM s JOIN c ON c.sr_type = s.sr_type
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.stays AND f.sr_number = s.sr_number AND f.sr_type = s.sr_type
                  AND f.sr_category IS NOT DISTINCT FROM c.sr_category AND f.sr_subcategory IS NOT DISTINCT FROM c.sr_subcategory)
"""
