"""Properties of the merge: it equals replaying the log into a dict, batch
boundaries do not matter, and replaying a batch changes nothing."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators.merge import merge_changes

CHANGES = "id long, v string, _lsn long, _op string, _ord int"
STORED = "id long, v string, _lsn long"

change = st.tuples(
    st.sampled_from([1, 1, 1, 2, 3, 4]),          # key 1 is hot
    st.text(alphabet="abé", max_size=3),
    st.integers(min_value=1, max_value=40),
    st.sampled_from(["I", "U", "D"]),
    st.integers(min_value=0, max_value=2))


def replay(changes):
    """Apply changes in (position, order) order to a dict."""
    state = {}
    for key, v, lsn, op, _ in sorted(changes, key=lambda c: (c[2], c[4])):
        if op == "D":
            state.pop(key, None)
        else:
            state[key] = (v, lsn)
    return state


def distinct_positions(changes):
    """One change per (key, position, order): a log never holds two
    different changes of one key at one place."""
    seen, out = set(), []
    for c in changes:
        if (c[0], c[2], c[4]) not in seen:
            seen.add((c[0], c[2], c[4]))
            out.append(c)
    return out


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, max_size=25), st.integers(min_value=0, max_value=25))
def test_merge_equals_replay_for_any_cut(spark, changes, cut):
    changes = distinct_positions(changes)
    cols = ["id", "v", "_lsn"]
    empty = spark.createDataFrame([], STORED)
    whole = merge_changes(empty, spark.createDataFrame(changes, CHANGES), ["id"], cols)
    expected = replay(changes)
    assert {r.id: (r.v, r._lsn) for r in whole.collect()} == expected

    first = sorted(changes, key=lambda c: (c[2], c[4]))[:cut]
    rest = sorted(changes, key=lambda c: (c[2], c[4]))[cut:]
    step = merge_changes(empty, spark.createDataFrame(first, CHANGES), ["id"], cols,
                         keep_tombstones=True)
    step = merge_changes(step, spark.createDataFrame(rest, CHANGES), ["id"], cols,
                         keep_tombstones=True)
    again = merge_changes(step, spark.createDataFrame(rest, CHANGES), ["id"], cols,
                          keep_tombstones=True)
    for df in (step, again):
        live = {r.id: (r.v, r._lsn) for r in df.collect() if not r._deleted}
        assert live == expected
