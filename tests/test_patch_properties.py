"""Generated patches: applying one twice equals applying it once, null leaves a value and any other value wins."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldbook.operators.relational import apply_patch, to_patch
from tests.helpers import rows_of

VALUES = st.one_of(st.none(), st.sampled_from(["", " ", "x", "y", "區"]))
ROWS = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), VALUES, VALUES), max_size=6,
                unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=ROWS, patch=ROWS)
def test_patch_is_idempotent_and_sparse(spark, target, patch):
    schema = "id string, a string, b string"
    t = spark.createDataFrame(target, schema)
    p = spark.createDataFrame(patch, schema)
    once = apply_patch(t, p, "id")
    assert rows_of(apply_patch(once, p, "id")) == rows_of(once)
    got = {r.id: (r.a, r.b) for r in once.collect()}
    before = {k: (a, b) for k, a, b in target}
    for k, a, b in patch:
        old = before.get(k)
        for i, v in enumerate((a, b)):
            if v is not None:
                assert got[k][i] == v
            elif old is not None:
                assert got[k][i] == old[i]
            else:
                assert got[k][i] == ""
    sparse = to_patch(p, "id")
    assert all(v is None or v != "" for r in sparse.collect() for v in (r.a, r.b))
