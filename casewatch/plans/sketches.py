"""Approximate aggregations using sketches whose size doesn't grow with the store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from casewatch.codes import IS_SUSPECT
from casewatch.functions import exprs
from casewatch.operators.cohorts import (
    select_drug_names,
    deduplicate_patients,
    select_reaction_terms,
    get_suspect_reports,
)
from casewatch.operators.pairing import pair_in_reports
from casewatch.sources.scratch import materialize_lookup, materialize
from casewatch.sources.tables import Source, open_tables

# A HyperLogLog sketch with 2**13 registers takes at most 8 KB and has a standard error of 1.2%.
HLL_BITS = 13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def approx_report_counts(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Estimate distinct report counts by manufacturer and generic name, by each separately, and in total.

    Writes one sketch per manufacturer and generic name to the new directory `out` and rolls these up to every grain.
    """
    sketches = (
        open_tables(spark, source)
        .drugs.where("manufacturer_name IS NOT NULL AND generic_name IS NOT NULL")
        .groupBy("manufacturer_name", "generic_name")
        .agg(
            *exprs(
                "count(*) AS drug_rows",
                f"hll_sketch_agg(report_id, {HLL_BITS}) AS sketch",
            )
        )
    )
    return roll_up_sketches(materialize(sketches, out))


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches, from one or more loads, at all four grains."""
    return (
        sketches.cube("manufacturer_name", "generic_name")
        .agg(
            *exprs(
                "array('both', 'manufacturer', 'generic', 'total')[CAST(grouping_id() AS int)] AS grain",
                "sum(drug_rows) AS drug_rows",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_reports",
            )
        )
        .where("drug_rows > 0")
        .select(
            "grain", "manufacturer_name", "generic_name", "drug_rows", "approx_reports"
        )
    )


def approx_patient_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate patient age and weight quantiles per suspect drug. Results are observed values, not interpolated."""
    tables = open_tables(spark, source)
    probabilities = (
        f"array({', '.join(f'{probability}D' for probability in QUANTILES.values())})"
    )
    return (
        get_suspect_reports(tables.reports, tables.drugs)
        .join(deduplicate_patients(tables.patients), "report_id")
        .selectExpr(
            "generic_name",
            "stack(2, 'age_years', double(age_years), 'weight_kg', double(weight_kg)) AS (measure, value)",
        )
        .where("value IS NOT NULL")
        .groupBy("generic_name", "measure")
        .agg(
            *exprs(
                "count(*) AS n",
                f"percentile_approx(value, {probabilities}, {QUANTILE_ACCURACY}) AS quantiles",
            )
        )
        .selectExpr(
            "generic_name",
            "measure",
            "n",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_pairs(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find the heavy hitters: suspect drug-reaction pairs that account for more than 1 / `one_in` of all pairs.

    A pair can only exceed the threshold if the marginal totals of its drug and reaction do, which holds for fewer
    than `one_in` of each. The first pass finds these candidates without generating pairs. The second counts only
    their pairs, so the number of counters is bounded regardless of vocabulary size, and the counts are exact.
    """
    tables = open_tables(spark, source)
    sides = {
        "generic_name": select_drug_names(tables.drugs, IS_SUSPECT),
        "reaction_term": select_reaction_terms(tables.reactions),
    }
    report_items = reduce(
        DataFrame.union,
        (df.selectExpr("*", f"'{column}' AS side") for column, df in sides.items()),
    )
    counts_per_report = materialize_lookup(
        report_items.groupBy("report_id")
        .agg(
            *exprs(
                "count_if(side = 'generic_name') AS names",
                "count_if(side = 'reaction_term') AS terms",
            )
        )
        .join(tables.reports, "report_id", "left_semi")
    )
    margins = materialize(
        report_items.toDF("report_id", "value", "side")
        .join(counts_per_report, "report_id")
        .groupBy("side", "value")
        .agg(expr("sum(IF(side = 'generic_name', terms, names)) AS pairs"))
    )
    total_pairs = margins.selectExpr("coalesce(sum(pairs), 0) DIV 2").first()[0]
    candidates = margins.where(f"pairs > {total_pairs // one_in}L")
    drug_names, terms = (
        df.join(
            broadcast(
                candidates.where(f"side = '{column}'").selectExpr(f"value AS {column}")
            ),
            column,
            "left_semi",
        )
        for column, df in sides.items()
    )
    return (
        pair_in_reports(tables.reports, drug_names, terms, repeats="count")
        .groupBy(*sides)
        .agg(expr("sum(pairs) AS approx_n"))
        .where(f"approx_n > {total_pairs // one_in}L")
        .selectExpr("*", f"{total_pairs}L AS total_pairs")
    )
