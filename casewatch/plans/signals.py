"""Signal detection: find drug-reaction pairs that are reported more often than expected from the rest of the store.

A case is a stored report with at least one suspect generic name and one reaction term. A signal only warrants
further investigation; spontaneous reports cannot show that a drug caused a reaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from casewatch.codes import IS_INTERACTING, IS_SUSPECT
from casewatch.functions import exprs
from casewatch.functions.arithmetic import exact_product
from casewatch.operators.cohorts import (
    select_drug_names,
    deduplicate_patients,
    select_reaction_terms,
)
from casewatch.operators.contingency import (
    CELL,
    FOUR_FIELDS,
    count_cases,
    or_any,
    with_margins,
)
from casewatch.operators.pairing import pair_in_reports, generate_pairs_within_groups
from casewatch.operators.shrinkage import fit_prior, with_ebgm
from casewatch.sources.scratch import materialize_lookup, materialize
from casewatch.sources.tables import Source, open_tables

# The screening rule of Evans, Waller and Davis (2001): at least three cases, a PRR of 2 and a chi-square of 4.
MIN_CASES = 3
MIN_RATIO = 2
MIN_CHI_SQUARE = 4

_RATIO_IS_HIGH = (
    f"{exact_product('a', 'c + d')} >= {exact_product(f'{MIN_RATIO} * c', 'a + b')}"
)

# Three sex categories (male, female, unknown) by four age groups.
_STRATA = range(12)
_STRATUM_EXPR = """
    CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 4 ELSE 8 END
    + CASE WHEN age_years < 18 THEN 0 WHEN age_years < 65 THEN 1 WHEN age_years >= 65 THEN 2 ELSE 3 END"""


def disproportionality_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Screen every drug-reaction pair with at least `MIN_CASES` cases for disproportionate reporting.

    Returns the 2x2 contingency table, the proportional reporting ratio (PRR), the reporting odds ratio (ROR) with its
    lower 95% confidence limit, and chi-square with Yates' correction. Each statistic is null on division by zero.
    """
    tables = open_tables(spark, source)
    counts = materialize(count_cases(tables.reports, tables.drugs, tables.reactions))
    abs_determinant = (
        f"CAST(abs({exact_product('a', 'd')} - {exact_product('b', 'c')}) AS double)"
    )
    log_ror_std_error = (
        "sqrt(1 / a + try_divide(1, b) + try_divide(1, c) + try_divide(1, d))"
    )
    return (
        with_margins(counts, keep=f"n >= {MIN_CASES}")
        .selectExpr(*CELL, *FOUR_FIELDS, "all_n")
        .selectExpr(
            "*",
            "try_divide(1D * a * (c + d), 1D * c * (a + b)) AS prr",
            "try_divide(1D * a * d, 1D * b * c) AS ror",
            f"""try_divide(all_n * pow(greatest(0, {abs_determinant} - all_n / 2), 2),
                           1D * (a + b) * (c + d) * (a + c) * (b + d)) AS chi_square""",
        )
        .selectExpr(
            *CELL,
            "a",
            "b",
            "c",
            "d",
            "prr",
            "ror",
            f"ror * exp(-1.96D * {log_ror_std_error}) AS ror_lower",
            "chi_square",
            f"({_RATIO_IS_HIGH} AND chi_square >= {MIN_CHI_SQUARE}) IS TRUE AS is_signal",
        )
    )


def stratified_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute crude and Mantel-Haenszel adjusted odds ratios to expose signals confounded by sex and age.

    Counts are held in arrays indexed by stratum, so strata in which a pair has no cases still contribute to its sums.
    """
    tables = open_tables(spark, source)
    reports = tables.reports.join(
        deduplicate_patients(tables.patients), "report_id", "left"
    )
    count_expr = (
        f"array({', '.join(f'count_if(stratum = {stratum})' for stratum in _STRATA)})"
    )
    counts = count_cases(
        reports.selectExpr("report_id", f"{_STRATUM_EXPR} AS stratum"),
        tables.drugs,
        tables.reactions,
        count=count_expr,
    )
    count_columns = ("n", "name_n", "term_n", "all_n")

    def sum_strata(column: str) -> str:
        return f"({' + '.join(f'{column}[{stratum}]' for stratum in _STRATA)})"

    def odds_ratio(strata: list[list[str]]) -> str:
        concordant = (
            f"1D * {a} * ({n} - {name_n} - {term_n} + {a}) / greatest({n}, 1)"
            for a, name_n, term_n, n in strata
        )
        discordant = (
            f"1D * ({name_n} - {a}) * ({term_n} - {a}) / greatest({n}, 1)"
            for a, name_n, term_n, n in strata
        )
        return f"try_divide({' + '.join(concordant)}, {' + '.join(discordant)})"

    return with_margins(
        materialize(counts), keep=f"{sum_strata('n')} >= {MIN_CASES}"
    ).selectExpr(
        *CELL,
        f"{sum_strata('n')} AS case_count",
        f"{odds_ratio([[sum_strata(column) for column in count_columns]])} AS crude_ror",
        f"{odds_ratio([[f'{column}[{stratum}]' for column in count_columns] for stratum in _STRATA])} AS adjusted_ror",
    )


def signal_onset(spark: SparkSession, source: Source) -> DataFrame:
    """Find the first quarter in which each drug-reaction pair met both the case count and PRR thresholds.

    A pair is tested in each quarter in which it has a case, using running totals of the quarterly counts.
    """
    tables = open_tables(spark, source)
    dated_reports = tables.reports.where("receipt_date IS NOT NULL").selectExpr(
        "report_id", "trunc(receipt_date, 'quarter') AS quarter"
    )
    cumulative_counts = count_cases(
        dated_reports, tables.drugs, tables.reactions, by=["quarter"]
    ).selectExpr(
        *CELL,
        "quarter",
        "sum(n) OVER (PARTITION BY generic_name, reaction_term ORDER BY quarter) AS n",
    )
    return (
        with_margins(
            materialize(cumulative_counts.where(f"n >= {MIN_CASES}")), by=["quarter"]
        )
        .selectExpr(*CELL, "quarter", *FOUR_FIELDS)
        .selectExpr("*", f"{_RATIO_IS_HIGH} AS passes")
        .groupBy(*CELL)
        .agg(
            *exprs(
                "min(quarter) FILTER (WHERE passes) AS onset_quarter",
                "min(a) FILTER (WHERE passes) AS cases_at_onset",
                "max(a) AS cases_total",
                "max_by(passes, quarter) AS still_signal",
            )
        )
        .where("onset_quarter IS NOT NULL")
    )


def empirical_bayes_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each pair's observed-to-expected ratio, shrunk towards a prior fitted on all pairs.

    Shrinkage stops a pair with one case and a tiny expected count from outranking one with hundreds of cases.
    """
    tables = open_tables(spark, source)
    counts = materialize(count_cases(tables.reports, tables.drugs, tables.reactions))
    pairs = materialize(
        with_margins(counts).selectExpr(
            *CELL, "n", "1D * name_n * term_n / all_n AS expected"
        )
    )
    prior = fit_prior(pairs)
    return with_ebgm(pairs, prior).withColumn("prior", lit(list(prior)))


def interaction_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Screen for reactions reported more often with two suspect or interacting drugs together than with either alone.

    `excess` compares the pair's case count with the count expected from the higher of the two single-drug rates.
    Drugs with fewer than `MIN_CASES` reports for a term are pruned before pairing, which does not change the result.
    """
    tables = open_tables(spark, source)
    drug_names = select_drug_names(
        tables.drugs, f"{IS_SUSPECT} OR {IS_INTERACTING}", "drug"
    )
    terms = or_any(select_reaction_terms(tables.reactions), "reaction_term")
    drug_reactions = materialize(
        pair_in_reports(tables.reports, drug_names, terms, repeats="drop").selectExpr(
            "report_id",
            "drug",
            "reaction_term IS NULL AS any_term",
            "coalesce(reaction_term, '') AS reaction_term",
        )
    )
    term_keys = ["any_term", "reaction_term"]
    drug_counts = materialize_lookup(
        drug_reactions.groupBy("drug", *term_keys)
        .agg(expr("count(*) AS n"))
        .where(f"n >= {MIN_CASES}")
    )
    pair_counts = materialize(
        generate_pairs_within_groups(
            drug_reactions.join(drug_counts, ["drug", *term_keys]),
            ["report_id", *term_keys],
            "drug",
        )
        .groupBy("drug_a", "drug_b", *term_keys, "n_a", "n_b")
        .agg(expr("count(*) AS n"))
        .where(f"n >= {MIN_CASES}")
    )
    totals = pair_counts.where("any_term").selectExpr(
        "drug_a", "drug_b", "n AS pair_reports", "n_a AS all_a", "n_b AS all_b"
    )
    rate_exprs = (
        f"coalesce(try_divide(n_{side} - n, all_{side} - pair_reports), 0D) AS rate_{side}"
        for side in "ab"
    )
    return (
        pair_counts.where("NOT any_term")
        .join(totals, ["drug_a", "drug_b"])
        .selectExpr(
            "drug_a", "drug_b", "reaction_term", "n", "pair_reports", *rate_exprs
        )
        .selectExpr(
            "*",
            "(n + 0.5D) / (pair_reports * greatest(rate_a, rate_b) + 0.5D) AS excess",
        )
    )
