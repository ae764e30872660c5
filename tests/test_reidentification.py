"""Users singled out by readable columns, counted again in plain Python."""

from collections import Counter
from itertools import combinations

import pytest

from riskloom.plans import privacy
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_singled_out_users_equal_a_plain_count(spark, scale):
    users = []
    for row in spark.read.parquet(f"{scale_dir(scale)}/user_profiles.parquet").collect():
        address = row["address"].asDict() if row["address"] else {}
        users.append({**dict.fromkeys(("street", "city", "postal_code")), **row.asDict(), **address})
    names = [name.split(".")[-1] for name in privacy.READABLE_COLUMNS]
    expected = {}
    for group in [(n,) for n in names] + list(combinations(names, 2)):
        values = [tuple(u[n] for n in group) for u in users]
        counts = Counter(v for v in values if all(x is not None and x == x for x in v))
        expected["+".join(group)] = sum(counts.values()), sum(n == 1 for n in counts.values())
    got = privacy.reidentification_risk(spark, scale_dir(scale)).collect()
    assert len(got) == 78 and {r[0]: (r[1], r[2]) for r in got} == expected
