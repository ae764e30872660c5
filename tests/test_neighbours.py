"""Neighbours found through trees, compared with the distances of all pairs."""

import numpy as np
import pytest
from riskloom.plans import modeling
from tests.conftest import scale_dir

POINT = "key long, f array<double>, asks boolean, answers boolean"


def share_within_reach(found, keys, rows, asks, answers, k):
    """Share of found neighbours no farther than the true k-th; checks counts, distances and ranks on the way."""
    place = {key: i for i, key in enumerate(keys)}
    by_key = {}
    for r in found:
        by_key.setdefault(r[0], []).append(r)
    assert by_key.keys() == {k for k, a in zip(keys, asks) if a}
    hits = total = 0
    for key, rows_found in by_key.items():
        others = [i for i in range(len(keys)) if answers[i] and keys[i] != key]
        all_dist = np.sort(np.sqrt(((rows[others] - rows[place[key]]) ** 2).sum(1)))[:k]
        rows_found.sort(key=lambda r: r[1])
        assert [r[1] for r in rows_found] == list(range(1, len(all_dist) + 1))
        assert len({r[2] for r in rows_found}) == len(all_dist) and key not in {r[2] for r in rows_found}
        assert [r[3] for r in rows_found] == sorted(r[3] for r in rows_found)
        for r in rows_found:
            assert r[3] == pytest.approx(np.sqrt(((rows[place[r[2]]] - rows[place[key]]) ** 2).sum()), abs=1e-9)
            hits, total = hits + (r[3] <= all_dist[-1] + 1e-9), total + 1
    return hits / total


def test_look_alikes_are_near_and_not_known_to_be_risky(spark):
    found = modeling.look_alike_users(spark, scale_dir("sf0.01")).collect()
    users = modeling.feature_frame(spark, scale_dir("sf0.01")).select("user_id", "is_fraud_risk", *modeling.LIKENESS).toPandas()
    rows = users[modeling.LIKENESS].to_numpy(float)
    spread = rows.std(0)
    rows = (rows - rows.mean(0)) / np.where(spread > 0, spread, 1)
    risky = users["is_fraud_risk"].tolist()
    assert share_within_reach([tuple(r) for r in found], users["user_id"].tolist(), rows, risky, [not r for r in risky], 5) >= 0.9
