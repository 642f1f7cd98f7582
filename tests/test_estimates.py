"""Test sketches, samples and fitted estimates against exact results."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caretally.model import EXTRACT, FACT
from caretally.plans.estimates import forecast, missing_months, sampling, sketches
from caretally.sources.tables import read_star, read_table
from tests.builders import make_extract_row, make_df, month, read_rows, make_star
from tests.comparison import assert_same_rows, query

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward"], indirect=True
)


@pytest.mark.parametrize("data_dir", ["large", "awkward"], indirect=True)
def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    exact = query(
        data_dir,
        """
        SELECT especialidade, period, count(*), count(DISTINCT cnes_codigo),
            count(DISTINCT (cnes_codigo, cod_procedimento))
        FROM (
            SELECT *, unnest([(competencia::TEXT)[:7], (competencia::TEXT)[:4], 'all']) AS period
            FROM view_rows
        )
        GROUP BY ALL
        """,
    )
    actual = {
        row[:2]: row[2:]
        for row in sketches.approx_active_facilities(spark, data_dir).collect()
    }
    assert len(actual) == len(exact)
    expected = exact.iloc[:, 2:].to_numpy()
    errors = np.abs(
        np.array([actual[row[:2]] for row in exact.itertuples(index=False)]) - expected
    )
    relative_errors = np.where(errors <= 2, 0, errors / expected)[:, 1:]
    assert not errors[:, 0].any()
    assert relative_errors.max() <= 0.15 and (relative_errors <= 0.05).mean() >= 0.95


def test_duplicate_facts_do_not_change_distinct_counts(spark, medium_dir):
    star = read_star(spark, medium_dir)
    duplicated = star.replace(FACT, star[FACT].union(star[FACT]).repartition(5))
    assert_same_rows(
        *[
            sketches.estimate_active_counts(tables).drop("facts").collect()
            for tables in (star, duplicated)
        ]
    )


@pytest.mark.parametrize("data_dir", ["large", "awkward"], indirect=True)
def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    facts = query(
        data_dir,
        "SELECT * FROM fato_atendimento JOIN dim_procedimento USING (procedimento_id)",
    )
    quantities = facts.groupby("cod_procedimento").quantidade.apply(sorted)
    actual = sketches.approx_quantity_quantiles(spark, data_dir).collect()
    assert len(actual) == len(quantities)
    for row in actual:
        values = quantities[row.cod_procedimento]
        assert (row.facts, row.min_quantity, row.max_quantity) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * row.facts)
            max_rank = math.ceil((quantile + 0.005) * row.facts)
            assert row[name] in values[max(min_rank, 1) - 1 : max_rank]
        assert row.p50 <= row.p90 <= row.p99


def test_quantiles_are_exact_across_int32_range(spark):
    values = [-(2**31), *[-1] * 30, *range(0, 68 * 30_000, 30_000), 2**31 - 1]
    actual_df = sketches.compute_quantity_quantiles(
        make_star(spark, [{"quantity": value} for value in values])
    )
    assert actual_df.collect() == [
        ("0301", 100, *[values[i] for i in (0, 99, 49, 89, 98)])
    ]


@pytest.mark.parametrize(
    ("data_dir", "one_in"),
    [("medium", 5000), ("large", 5000), ("awkward", 100)],
    indirect=["data_dir"],
)
def test_frequent_pairs_are_found_and_counted_exactly(spark, data_dir, one_in):
    pairs = query(
        data_dir, "SELECT cnes_codigo, cod_procedimento FROM kept_rows"
    ).dropna()
    counts = Counter(pairs.itertuples(index=False))
    expected = [
        (*pair, count, len(pairs))
        for pair, count in counts.items()
        if count * one_in >= len(pairs)
    ]
    assert expected
    assert_same_rows(
        sketches.find_frequent_pairs(
            read_table(spark, data_dir, EXTRACT), one_in
        ).collect(),
        expected,
    )


def test_hash_bucket_prefilter_keeps_pairs_at_threshold(spark):
    counts = {
        "hot": 100_000,
        **{f"just {n}": 3000 for n in range(20)},
        **{f"short {n}": 2999 for n in range(20)},
    }
    codes = [code for code, count in counts.items() for _ in range(count)]
    codes += map(str, range(300_000 - len(codes)))
    rows = [
        make_extract_row(1, line, cod_procedimento=code)
        for line, code in enumerate(codes)
    ]
    actual = sketches.find_frequent_pairs(
        make_df(spark, EXTRACT, rows), one_in=100
    ).collect()
    assert_same_rows(
        actual,
        [
            ("0000001", code, count, 300_000)
            for code, count in counts.items()
            if count >= 3000
        ],
    )


def test_frequent_pairs_with_mostly_invalid_rows(spark, medium_dir):
    facility = F.when(F.col("linha") == 2, "0000001 Posto")
    extract_df = read_table(spark, medium_dir, EXTRACT).withColumns(
        {"estabelecimento_cnes": facility, "cod_procedimento": F.lit("1")}
    )
    valid_count = extract_df.where("linha = 2").count()
    assert sketches.find_frequent_pairs(extract_df, one_in=2).collect() == [
        ("0000001", "1", valid_count, valid_count)
    ]


@parametrize_datasets
def test_audit_sample_is_uniform_unmodified_and_deterministic(spark, data_dir):
    rows = sorted(tuple(row.values()) for row in read_rows(data_dir, EXTRACT))
    sample = sorted(sampling.audit_sample(spark, data_dir).collect())
    for file_id in {row[0] for row in rows}:
        position_by_row = {
            row[1:]: i for i, row in enumerate(row for row in rows if row[0] == file_id)
        }
        file_sample = [row for row in sample if row.arquivo_id == file_id]
        assert [row[1:3] for row in file_sample] == [
            (n + 1, len(position_by_row)) for n in range(min(100, len(position_by_row)))
        ]
        positions = [position_by_row[row[3:]] for row in file_sample]
        assert positions == sorted(set(positions))
        if len(position_by_row) >= 1000:
            quartiles = Counter(
                4 * position // len(position_by_row) for position in positions
            )
            assert all(5 <= quartiles[quartile] <= 50 for quartile in range(4))
    repartitioned_df = read_table(spark, data_dir, EXTRACT).repartition(7)
    assert sorted(sampling.sample_per_file(repartitioned_df).collect()) == sample


@parametrize_datasets
def test_series_preview_is_within_sampling_error(spark, data_dir):
    view = query(
        data_dir,
        "SELECT competencia, categoria, quantidade::DOUBLE AS amount FROM view_rows",
    )
    months = query(
        data_dir, "SELECT DISTINCT competencia FROM fato_atendimento"
    ).competencia.dt.date
    actual = sampling.approx_series_preview(spark, data_dir).collect()
    assert sorted(row.competencia for row in actual) == sorted(months)
    assert abs(
        sum(row.sampled_rows for row in actual) - len(view) / 10
    ) <= 2 * math.sqrt(len(view))
    within_bounds = []
    for row in actual:
        rows = view[view.competencia == pd.Timestamp(row.competencia)]
        subsets = [
            rows,
            rows[rows.categoria == "Ambulatorial"],
            rows[rows.categoria == "Emergencia"],
        ]
        for estimate, subset in zip(row[2:], subsets):
            within_bounds.append(
                abs(estimate - subset.amount.sum()) <= 9 * np.linalg.norm(subset.amount)
            )
    assert np.mean(within_bounds) >= 0.85


def pivot_by_month(pdf: pd.DataFrame, key: str) -> pd.DataFrame:
    """Pivot summed quantities to one row per key and one column per month, zero-filling gaps."""
    pdf["month"] = (pdf.competencia.dt.year - 2020) * 12 + pdf.competencia.dt.month - 1
    totals = (
        pdf.astype({"quantidade": float})
        .groupby([key, "month"], dropna=False)
        .quantidade.sum()
    )
    return (
        totals.unstack()
        .reindex(columns=range(pdf.month.min(), pdf.month.max() + 1))
        .fillna(0)
    )


def solve_exact_least_squares(design: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve the normal equations by Gauss-Jordan elimination, using fractions to avoid rounding."""
    augmented = np.vectorize(Fraction)(np.column_stack([design, targets]).astype(float))
    system = augmented[:, :-1].T @ augmented
    for pivot in range(len(system)):
        pivot_row = system[pivot] / system[pivot, pivot]
        system -= np.outer(system[:, pivot], pivot_row)
        system[pivot] = pivot_row
    return system[:, -1]


@parametrize_datasets
def test_forecast_matches_least_squares_fit(spark, data_dir):
    history = pivot_by_month(
        query(data_dir, "SELECT * FROM view_rows"), "especialidade"
    )
    months = np.arange(history.columns[0], history.columns[-1] + 13)
    design = np.column_stack([months, np.eye(12, dtype=int)[months % 12]])
    expected = []
    for specialty, series in history.iterrows():
        fitted = (
            design[-12:] @ solve_exact_least_squares(design[:-12], series.to_numpy())
        ).astype(float)
        expected += [
            (
                None if pd.isna(specialty) else specialty,
                month(month_idx),
                horizon,
                value if value >= 0.0001 else 0.0,
            )
            for horizon, (month_idx, value) in enumerate(
                zip(months[-12:].tolist(), fitted.tolist()), 1
            )
        ]
    assert_same_rows(
        forecast.forecast_specialty_volume(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize(("months", "rows"), [(23, 0), (24, 12)])
def test_forecast_requires_two_years_of_history(spark, months, rows):
    star = make_star(spark, [{"month": 0}, {"month": months - 1}])
    assert len(forecast.forecast_next_year(star).collect()) == rows


@parametrize_datasets
def test_imputed_months_match_iterative_proportional_fitting(spark, data_dir):
    facts_sql = "SELECT * FROM fato_atendimento JOIN dim_estabelecimento USING (estabelecimento_id)"
    table = pivot_by_month(
        query(data_dir, f"{facts_sql} WHERE quantidade > 0"), "cnes_codigo"
    )
    table = table.loc[:, table.any()]
    values = table.to_numpy()
    observed_mask, month_factors = values > 0, np.ones(values.shape[1])
    for _ in range(5000):
        facility_factors = values.sum(axis=1) / (observed_mask @ month_factors)
        month_factors = values.sum(axis=0) / (facility_factors @ observed_mask)
    expected = [
        (
            code,
            month(table.columns[i]),
            float(factor * month_factors[i]),
            int(observed.sum()),
        )
        for code, factor, observed in zip(table.index, facility_factors, observed_mask)
        for i in range(*np.flatnonzero(observed)[[0, -1]])
        if not observed[i]
    ]
    assert expected
    assert_same_rows(
        missing_months.estimate_missing_months(spark, data_dir).collect(), expected
    )


def test_missing_months_are_imputed_only_within_connected_component(spark):
    chain = [
        {"code": f"link{step}", "month": step + offset, "quantity": 3 if offset else 1}
        for step in range(20)
        for offset in (0, 1)
    ]
    with_gap = [
        {"code": "skipper", "month": month_idx, "quantity": 2} for month_idx in (0, 23)
    ]
    disconnected = [{"code": "island", "month": 22}]
    actual_df = missing_months.impute_missing_months(
        make_star(spark, chain + with_gap + disconnected)
    )
    assert_same_rows(
        actual_df.collect(),
        [("skipper", month(n), 2.0 * 3**n, 2) for n in range(1, 21)],
    )


def test_audit_sample_prefilters_before_ranking_and_keeps_lowest_hashes(
    spark, monkeypatch
):
    ranked_counts = []
    top_per_group = sampling.top_per_group

    def spy_top_per_group(df, *args):
        ranked_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(sampling, "top_per_group", spy_top_per_group)
    sizes = [1, 100, 101, 20_000]
    lines = F.explode(F.sequence(F.lit(1).cast("bigint"), "linha"))
    files_df = make_df(spark, EXTRACT, [make_extract_row(size, size) for size in sizes])
    extract_df = files_df.withColumn("linha", lines)
    sample = (
        sampling.sample_per_file(extract_df)
        .select("arquivo_id", "file_rows", "linha")
        .collect()
    )
    key_cols = "arquivo_id", "linha"
    hashes = sorted(
        extract_df.select(sampling.uniform_hash(*key_cols), *key_cols).collect()
    )
    expected = [
        [(n, n, line) for _, file_id, line in hashes if file_id == n][:100]
        for n in sizes
    ]
    assert sorted(sample) == sorted(sum(expected, []))
    assert ranked_counts[0] < 500
