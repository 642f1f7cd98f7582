"""Test peer search, clustering, classification and linkage against brute force and holdout data."""

import numpy as np
import pytest

from caretally.model import EXTRACT, FACT, REGIONAL
from caretally.operators import neighbours
from caretally.plans.learning import profiles, succession, uninformed_care
from caretally.sources.tables import read_star
from tests.builders import make_extract_row, make_df, month, make_star, write_folder
from tests.comparison import assert_same_rows, query


def mix(data_dir, level):
    totals = query(
        data_dir,
        f"""
        SELECT cnes_codigo, {level} AS axis, sum(quantidade)::DOUBLE AS amount
        FROM fato_atendimento
        JOIN dim_estabelecimento USING (estabelecimento_id)
        JOIN dim_procedimento USING (procedimento_id)
        WHERE quantidade > 0 AND {level} IS NOT NULL
        GROUP BY ALL
        """,
    )
    return totals.pivot(index="cnes_codigo", columns="axis", values="amount").fillna(0)


def assert_peers_near_optimal(peers, amounts):
    unit_vectors = amounts.to_numpy() / np.linalg.norm(amounts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    peers = peers.toPandas().sort_values(["cnes_codigo", "rank_no"])
    assert list(zip(peers.cnes_codigo, peers.rank_no)) == [
        (code, n) for code in amounts.index for n in range(1, 6)
    ]
    assert not peers.duplicated(["cnes_codigo", "peer_codigo"]).any()
    expected_scores = cosines[
        amounts.index.get_indexer(peers.cnes_codigo),
        amounts.index.get_indexer(peers.peer_codigo),
    ]
    assert np.abs(expected_scores - peers.similarity).max() < 1e-6
    peer_scores = peers.similarity.to_numpy().reshape(-1, 5)
    assert (np.diff(peer_scores) <= 0).all()
    assert (
        np.sort(cosines)[:, -5:].mean(axis=1) - peer_scores.mean(axis=1) <= 0.02
    ).all()


@pytest.mark.parametrize("data_dir", ["small", "large", "awkward"], indirect=True)
def test_peers_are_near_optimal(spark, data_dir):
    assert_peers_near_optimal(
        profiles.similar_facilities(spark, data_dir), mix(data_dir, "cod_subgrupo")
    )


def test_splitting_oversized_cells_into_blocks_preserves_peers(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_SIZE", 8)
    assert_peers_near_optimal(
        profiles.similar_facilities(spark, medium_dir), mix(medium_dir, "cod_subgrupo")
    )


@pytest.mark.parametrize("facilities", [1, 3, 500])
def test_facilities_with_identical_profiles_are_peers(spark, facilities):
    star = make_star(
        spark, [{"code": f"{i:07d}", "quantity": i + 1} for i in range(facilities)]
    )
    peers = profiles.find_peers(star).collect()
    assert len(
        {(row.cnes_codigo, row.peer_codigo) for row in peers}
    ) == facilities * min(5, facilities - 1)
    assert all(
        row.similarity == pytest.approx(1) and row.cnes_codigo != row.peer_codigo
        for row in peers
    )


@pytest.mark.parametrize("data_dir", ["medium", "large", "awkward"], indirect=True)
def test_clusters_are_compact_and_converged(spark, data_dir):
    amounts = mix(data_dir, "cod_grupo")
    shares = amounts.div(amounts.sum(axis=1), axis=0)
    actual = (
        profiles.facility_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("cnes_codigo")
        .sort_index()
    )
    assert actual.total.to_dict() == amounts.sum(axis=1).to_dict()
    centroids = shares.groupby(actual.cluster_no).mean()
    assert list(centroids.index) == list(range(len(centroids))) and len(centroids) <= 8
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(actual)), actual.cluster_no]
    assert np.allclose(assigned_distances, actual.distance)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    if len(actual) >= 100:
        assert (
            assigned_distances.sum()
            <= 0.4 * ((shares - shares.mean()) ** 2).to_numpy().sum()
        )


def test_clusters_are_independent_of_fact_partitioning(spark, medium_dir):
    star = read_star(spark, medium_dir)
    repartitioned = star.replace(FACT, star[FACT].repartition(5))
    assert_same_rows(
        profiles.cluster_facilities(star).collect(),
        profiles.cluster_facilities(repartitioned).collect(),
    )


def test_single_facility_forms_one_cluster(spark):
    assert profiles.cluster_facilities(
        make_star(spark, [{"quantity": 4}])
    ).collect() == [("0000001", 4, 0, 0.0)]


def log_loss(labels, probabilities):
    return -np.mean(
        labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
    )


@pytest.mark.parametrize(
    ("data_dir", "has_signal"),
    [("medium", True), ("awkward", False)],
    indirect=["data_dir"],
)
def test_classifier_scores_expected_facts_and_beats_baseline(
    spark, data_dir, has_signal
):
    facts = query(
        data_dir,
        """
        SELECT DISTINCT atendimento_id, cod_carater_atendimento AS care,
            datediff('month', competencia, max(competencia) OVER ()) < 6 AS recent
        FROM view_rows
        """,
    )
    labelled = facts[facts.care.isin(["01", "02", "03", "04", "05", "06"])]
    expected = [
        (row.atendimento_id, "holdout", int(row.care != "01"))
        for row in labelled[labelled.recent].itertuples()
    ]
    expected += [
        (fact_id, "uninformed", None)
        for fact_id in facts.atendimento_id[facts.care == "99"]
    ]
    result = uninformed_care.classify(read_star(spark, data_dir))
    assert_same_rows(result.scores.drop("probability").collect(), expected)
    scores = result.scores.toPandas()
    assert scores.probability.between(0, 1, inclusive="neither").all()
    holdout = scores.dropna()
    base_rate = (labelled.care[~labelled.recent] != "01").mean()
    assert result.log_loss == pytest.approx(
        log_loss(holdout.label, holdout.probability)
    )
    assert result.baseline_log_loss == pytest.approx(log_loss(holdout.label, base_rate))
    assert (result.log_loss <= 0.85 * result.baseline_log_loss) == has_signal


def test_holdout_labels_do_not_leak_into_training(spark):
    def predict_probabilities(holdout_care_type):
        visits = [
            {"month": 0, "care": "02"},
            {"month": 9, "care": holdout_care_type},
            {"code": "new", "care": "99"},
        ]
        return (
            uninformed_care.classify(make_star(spark, visits))
            .scores.drop("label")
            .collect()
        )

    assert_same_rows(predict_probabilities("01"), predict_probabilities("02"))


def test_codes_are_linked_only_when_name_procedure_mix_and_timing_match(spark):
    histories = [
        ("0000001", "Hospital São Brás", range(0, 10), "0301"),
        ("0000002", "HOSPITAL SAO BRAS", range(11, 20), "0301"),
        ("0000011", "Posto Outro Ramo", range(0, 10), "0301"),
        ("0000012", "Posto Outro Ramo", range(10, 36), "0202"),
        ("0000021", "Posto Lado a Lado", range(0, 30), "0301"),
        ("0000022", "Posto Lado a Lado", range(10, 36), "0301"),
        ("0000031", "Posto Muito Depois", range(0, 5), "0301"),
        ("0000032", "Posto Muito Depois", range(20, 36), "0301"),
        ("0000041", "Unidade Móvel", range(0, 10), "0401"),
        ("0000042", "Unidade Móvel", range(10, 36), "0401"),
        *[(f"10000{n:02d}", "Unidade Móvel", range(0, 10), "0301") for n in range(30)],
        *[(f"20000{n:02d}", "Unidade Móvel", range(10, 36), "0301") for n in range(30)],
    ]
    visits = [
        {"code": code, "name": name, "month": month_idx, "subgroup": subgroup}
        for code, name, months, subgroup in histories
        for month_idx in months
    ]
    extract_rows = [
        make_extract_row(
            1,
            line,
            ano_mes=f"{month(month_idx):%Y%m}",
            estabelecimento_cnes="0000003 Hospital São Brás",
        )
        for line, month_idx in enumerate([12, *list(range(20, 36)) * 3])
    ]
    actual = succession.find_successions(
        make_star(spark, visits), make_df(spark, EXTRACT, extract_rows)
    ).collect()
    assert len(actual) == len(histories) + 1
    linked = [row for row in actual if row.status == "linked"]
    assert {row.cnes_codigo: (row.predecessor, row.group_code) for row in linked} == {
        "0000001": (None, "0000001"),
        "0000002": ("0000001", "0000001"),
        "0000003": ("0000002", "0000001"),
        "0000041": (None, "0000041"),
        "0000042": ("0000041", "0000041"),
    }
    assert {row.cnes_codigo for row in actual if row.status == "ambiguous"} == {
        code for code, *_ in histories[10:]
    }


def link_same_name_codes(spark, mixes):
    """Link facility codes that share a name, given each code's visit counts by subgroup.

    Codes from 2000000 upward become active after the others.
    """
    visits = [
        {
            "code": code,
            "name": "Unidade Móvel",
            "month": month_idx,
            "subgroup": f"03{i:02d}",
        }
        for code, counts in mixes.items()
        for month_idx in (range(5) if code < "2" else range(5, 10))
        for i, count in enumerate(counts)
        for _ in range(count)
    ]
    return succession.find_successions(
        make_star(spark, visits), make_df(spark, EXTRACT, [])
    ).collect()


def test_same_name_codes_with_different_procedure_mixes_are_distinct(spark):
    mixes = {
        "1000001": [1],
        "1000002": [0, 1],
        "2000001": [0, 0, 1],
        "2000002": [0, 0, 0, 1],
    }
    assert [row.status for row in link_same_name_codes(spark, mixes)] == [
        "distinct"
    ] * 4


@pytest.mark.parametrize("crowd", [2, 64])
def test_same_name_codes_with_same_top_subgroups_link_to_correct_successors(
    spark, monkeypatch, crowd
):
    pair_counts = []
    original_offers = succession._offers

    def spy_offers(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_offers(pairs_df, *args)

    monkeypatch.setattr(succession, "_offers", spy_offers)
    mixes = {
        f"{prefix}{i:06d}": [6, 5, 4, *[3 * (i >> bit & 1) for bit in range(6)]]
        for prefix in "12"
        for i in range(crowd)
    }
    links = {
        row.cnes_codigo: row.predecessor
        for row in link_same_name_codes(spark, mixes)
        if row.predecessor
    }
    assert links == {f"2{i:06d}": f"1{i:06d}" for i in range(crowd)}
    assert pair_counts[0] <= 2 * crowd * succession.SuccessionCriteria().rivals


def test_regional_codes_are_linked_despite_name_variants_and_zero_quantities(
    spark, tmp_path
):
    histories = [
        ("0000001", "Policlínica Melmabetânia", range(0, 8), "0301"),
        ("0000002", " POLI. MELMABETANIA", range(8, 16), " 0301 "),
        ("0000003", "Poli. Melmabetnia", range(17, 30), "0301"),
        ("0000004", None, range(8, 30), None),
        ("0000005", "Policlínica Jonecanhol", range(8, 30), "0301"),
        ("0000006", "Policlínica Zuvapivés", range(0, 8), "0301"),
    ]
    rows = [
        (
            len(histories) * month_idx + i,
            month(month_idx),
            code,
            name,
            subgroup,
            int(month_idx in months),
        )
        for i, (code, name, months, subgroup) in enumerate(histories)
        for month_idx in range(30)
    ]
    actual_df = succession.link_regional_facilities(
        spark, write_folder(tmp_path, {REGIONAL: rows})
    )
    links = actual_df.select("cnes_codigo", "predecessor").dropna().collect()
    assert dict(links) == {"0000002": "0000001", "0000003": "0000002"}
