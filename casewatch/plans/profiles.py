"""Build complete dashboard pages as nested rows and JSON documents that any front end can serve."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from casewatch.codes import IS_CONCOMITANT, IS_SUSPECT
from casewatch.functions import exprs
from casewatch.functions.lists import collect_ordered_list
from casewatch.operators import panels
from casewatch.operators.cohorts import (
    KPI_COLUMNS,
    KPI_COUNTS,
    select_drug_names,
    select_reaction_terms,
    get_suspect_reports,
)
from casewatch.operators.pairing import pair_in_reports
from casewatch.operators.ranking import top_n_per_group
from casewatch.plans import dashboard
from casewatch.plans.loads import run_top_up
from casewatch.session import run_concurrently
from casewatch.sources.scratch import materialize, new_scratch_path
from casewatch.sources.store import Store
from casewatch.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

_KPI_STRUCT = f"struct({', '.join(KPI_COLUMNS)}) AS kpis"


def overview_json(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Return the overview page as one row and write it as a JSON document to the new directory `out`.

    The row contains the KPIs, drug summary cards, top drugs, top reactions and most recent reports.
    """
    tables = open_tables(spark, source)
    cohort, recent_reports = run_concurrently(
        spark,
        lambda: panels.materialize_cohort(
            tables.watchlist, tables.reports, tables.drugs
        ),
        lambda: dashboard.recent_reports(spark, tables),
    )
    drug_kpis = panels.kpis(cohort, tables.watchlist)
    cards = panels.build_summary_cards(
        drug_kpis, panels.top_reactions(cohort, tables.reactions, limit=1)
    )
    sections = [
        dashboard.kpis_overall(spark, tables).select(*KPI_COLUMNS),
        _collect_ordered_list(cards, "ord", "drug_summary"),
        _collect_ordered_list(
            panels.top_reported_drugs(drug_kpis), "rank", "top_drugs"
        ),
        _collect_ordered_list(
            dashboard.top_reactions_overall(spark, tables), "rank", "top_reactions"
        ),
        _collect_ordered_list(recent_reports, "rank", "recent_reports"),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
    overview = materialize(
        unioned.selectExpr(
            *(f"any_value({name}, true) AS {name}" for name in unioned.columns)
        )
    )
    _write_json_documents(overview, out or new_scratch_path(spark, "overview"))
    return overview


def drug_profile_json(
    spark: SparkSession, source: Source, out: str | None = None, slug: str | None = None
) -> DataFrame:
    """Return one profile per watchlist drug and write each as a JSON document to `out/slug=<slug>`.

    A profile contains the KPIs, top reactions, co-medications and timeline. `out` must not already exist.
    """
    tables = open_tables(spark, source, slug)
    cohort = panels.materialize_cohort(tables.watchlist, tables.reports, tables.drugs)
    sections = {
        "reactions": (
            panels.top_reactions(cohort, tables.reactions),
            "reaction_term, n",
            "rank",
        ),
        "comeds": (
            panels.top_comedications(cohort, tables.drugs),
            "co_drug, co_occurrences",
            "rank",
        ),
        "timeline": (panels.timeline(cohort), "quarter, n", "quarter"),
    }
    profiles = panels.kpis(cohort, tables.watchlist)
    for name, (df, fields, order_by) in sections.items():
        collected = df.groupBy("slug").agg(
            expr(f"{collect_ordered_list(f'struct({fields})', order_by)} AS {name}")
        )
        profiles = profiles.join(collected, "slug", "left")
    coalesce_exprs = (f"coalesce({name}, array()) AS {name}" for name in sections)
    profiles = materialize(profiles.selectExpr("slug", *KPI_COLUMNS, *coalesce_exprs))
    _write_json_documents(profiles, out or new_scratch_path(spark, "profiles"), "slug")
    return profiles


def refresh_one_drug(
    spark: SparkSession,
    source: Source,
    brand: str | None = None,
    generic: str | None = None,
    slug: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Run a top-up load for one search target into the store at `out` and compare a drug's profile before and after.

    The target defaults to the first top-up target, and `slug` defaults to its brand. The new profile is written under
    `out/profiles`. Returns the before and after counts per `section` and `label`, null where a profile has no such
    entry. If the slug is not on the watchlist, logs a warning, skips the load and returns an empty DataFrame.
    """
    tables = open_tables(spark, source)
    if brand is None:
        first_target = (
            tables.search_targets.where("phase = 'topup'").orderBy("target_id").first()
        )
        brand, generic = (
            (first_target.brand, first_target.generic) if first_target else (None, None)
        )
    slug = brand if slug is None else slug
    if brand is None or tables.watchlist.where(col("slug") == slug).isEmpty():
        log.warning("not found: %r is not a watched drug with a search target", slug)
        return spark.createDataFrame(
            [], "slug string, section string, label string, n_before long, n_after long"
        )

    store = Store(spark, out).or_working_copy(tables)
    target = spark.range(1, numPartitions=1).toDF("target_id")
    target = target.withColumns({"brand": lit(brand), "generic": lit(generic or "")})
    previous_tables = store.tables().replacing(watchlist=tables.watchlist)
    before, _ = run_concurrently(
        spark,
        lambda: drug_profile_json(spark, previous_tables, slug=slug),
        lambda: run_top_up(store, tables, target),
    )
    output_path = f"{store.root}/profiles/version-{store.current().number}"
    after = drug_profile_json(
        spark, store.tables().replacing(watchlist=tables.watchlist), output_path, slug
    )
    return _counts(before, "n_before").join(
        _counts(after, "n_after"), ["slug", "section", "label"], "full"
    )


def drug_series(
    spark: SparkSession, source: Source, slug: str | None = None
) -> DataFrame:
    """Return each watchlist drug's KPIs and four chart series, as parallel `labels` and `counts` arrays."""
    tables = open_tables(spark, source, slug)
    cohort = panels.materialize_cohort(tables.watchlist, tables.reports, tables.drugs)
    # Unranked series are sorted by label, which is chronological for dates.
    series_dfs = {
        "reactions": panels.top_reactions(cohort, tables.reactions),
        "comeds": panels.top_comedications(cohort, tables.drugs),
        "timeline": panels.timeline(cohort).selectExpr(
            "slug", "0", "CAST(quarter AS string)", "n"
        ),
        "sex": panels.count_by_sex(cohort, tables.patients).selectExpr(
            "slug", "0", "sex", "n"
        ),
    }
    series = (
        reduce(
            DataFrame.union,
            (
                df.selectExpr("*", f"'{name}' AS series")
                for name, df in series_dfs.items()
            ),
        )
        .toDF("slug", "rank", "point", "n", "series")
        .groupBy("slug", "series")
        .agg(
            expr(
                f"{collect_ordered_list('struct(point, n)', 'rank, point, n')} AS points"
            )
        )
    )
    return (
        panels.kpis(cohort, tables.watchlist)
        .withColumn("series", explode(lit(list(series_dfs))))
        .join(series, ["slug", "series"], "left")
        .selectExpr(
            "slug",
            "series",
            "coalesce(points.point, array()) AS labels",
            "coalesce(points.n, array()) AS counts",
            *KPI_COLUMNS,
        )
    )


def profiles_for_all_generics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the KPIs, top reactions and top co-medications per suspect generic name, counting distinct reports."""
    tables = open_tables(spark, source)
    kpis = (
        get_suspect_reports(tables.reports, tables.drugs)
        .groupBy("generic_name")
        .agg(
            *exprs(
                "count(*) AS report_count",
                "count_if(serious) AS serious_count",
                "count_if(serious_death) AS death_count",
            )
        )
    )
    # Union reactions and co-medications, flagged by `is_reaction`, to pair and rank them in one pass.
    terms = select_reaction_terms(tables.reactions).selectExpr(
        "report_id", "reaction_term AS name", "true AS is_reaction"
    )
    terms_and_comeds = terms.union(
        select_drug_names(tables.drugs, IS_CONCOMITANT).selectExpr("*", "false")
    )
    counts = (
        pair_in_reports(
            tables.reports,
            select_drug_names(tables.drugs, IS_SUSPECT),
            terms_and_comeds,
            repeats="drop",
        )
        .groupBy("generic_name", "is_reaction", "name")
        .agg(expr("count(*) AS n"))
    )
    rank_filters = {
        "reactions": f"is_reaction AND rank <= {panels.TOP_REACTIONS}",
        "comeds": f"NOT is_reaction AND rank <= {panels.TOP_COMEDICATIONS}",
    }
    top_lists = (
        top_n_per_group(
            counts,
            "generic_name, is_reaction",
            "n DESC, name",
            max(panels.TOP_REACTIONS, panels.TOP_COMEDICATIONS),
        )
        .groupBy("generic_name")
        .agg(
            *exprs(
                *(
                    f"{collect_ordered_list('struct(name, n)', 'rank', condition)} AS {name}"
                    for name, condition in rank_filters.items()
                )
            )
        )
    )
    return kpis.join(top_lists, "generic_name", "left").selectExpr(
        *kpis.columns,
        *(f"coalesce({name}, array()) AS {name}" for name in rank_filters),
    )


def _counts(profiles: DataFrame, name: str) -> DataFrame:
    """Flatten profiles to one row per `slug`, `section` and `label`, with the count in the column given by `name`."""
    sections = (
        f"""array({", ".join(f"struct('kpis', '{kpi}', {kpi} AS col3)" for kpi in KPI_COUNTS)})""",
        "transform(reactions, entry -> struct('reactions', entry.reaction_term AS col2, entry.n AS col3))",
        "transform(comeds, entry -> struct('comeds', entry.co_drug AS col2, entry.co_occurrences AS col3))",
        "transform(timeline, entry -> struct('timeline', string(entry.quarter) AS col2, entry.n AS col3))",
    )
    return profiles.selectExpr(
        "slug", f"inline(concat({', '.join(sections)})) AS (section, label, {name})"
    )


def _collect_ordered_list(rows: DataFrame, order_by: str, name: str) -> DataFrame:
    fields = ", ".join(column for column in rows.columns if column != order_by)
    return rows.selectExpr(
        f"{collect_ordered_list(f'struct({fields})', order_by)} AS {name}"
    )


def _write_json_documents(pages: DataFrame, path: str, *partition_columns: str) -> None:
    documents = pages.selectExpr(_KPI_STRUCT, f"* EXCEPT ({', '.join(KPI_COLUMNS)})")
    documents.write.partitionBy(*partition_columns).json(path, ignoreNullFields=False)
