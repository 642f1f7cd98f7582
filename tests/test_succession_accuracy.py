"""Record linkage accuracy for re-registered facilities, measured by splitting stored histories.

The new facility codes and name changes are synthetic.
"""

from datetime import date
from random import Random

import pandas as pd
import pytest

from caretally.model import EXTRACT, FACILITY, FACT
from caretally.plans.learning import succession
from caretally.sources.tables import read_star
from tests.builders import make_df, read_rows

NAME_TRANSFORMS = (
    str,
    str.upper,
    lambda name: f"{name} Ltda",
    lambda name: f"Novo {name} Anexo",
    lambda name: name.partition(" ")[2],
)


@pytest.fixture(scope="module")
def planted(spark, large_dir):
    """Return a star with ~20% of long-active facilities recoded, and a new-to-old code mapping."""
    rng, facts = Random(1), read_rows(large_dir, FACT)
    facilities = read_rows(large_dir, FACILITY)
    active_months = (
        pd.DataFrame(facts, dtype=object).groupby(FACILITY.id).competencia.nunique()
    )
    next_id = max(facility[FACILITY.id] for facility in facilities) + 1
    cutovers, predecessors = {}, {}
    for facility in list(facilities):
        if active_months.get(facility[FACILITY.id], 0) >= 24 and rng.random() < 0.2:
            new_id = next_id + len(cutovers)
            new_code = f"N{len(cutovers):06d}"
            cutovers[facility[FACILITY.id]] = date(2022, rng.randint(1, 9), 1), new_id
            predecessors[new_code] = facility[FACILITY.code]
            facilities.append(
                (new_id, new_code, rng.choice(NAME_TRANSFORMS)(facility["nome"]))
            )
    for fact in facts:
        cutover_date, new_id = cutovers.get(fact[FACILITY.id], (date.max, None))
        if fact["competencia"] >= cutover_date:
            fact[FACILITY.id] = new_id
    star = read_star(spark, large_dir).replace(FACT, make_df(spark, FACT, facts))
    return star.replace(FACILITY, make_df(spark, FACILITY, facilities)), predecessors


def test_find_successions_meets_precision_and_recall_thresholds(spark, planted):
    star, predecessors = planted
    matches = succession.find_successions(star, make_df(spark, EXTRACT, [])).dropna(
        subset="predecessor"
    )
    predicted_links = set(
        map(tuple, matches.select(FACILITY.code, "predecessor").collect())
    )
    true_positives = len(predicted_links & predecessors.items())
    assert len(predecessors) >= 100
    assert true_positives >= 0.98 * len(predicted_links)
    assert true_positives >= 0.9 * len(predecessors)
